"""Check that estimates stay within their documented error bounds of the exact values."""

from collections import Counter, defaultdict
from itertools import compress, product

import pytest

from pickrank.operators import estimates
from pickrank.queries import estimates as queries
from tests.brute_force import dated_picks, top_tens
from tests.helpers import assert_same_rows, make_input_df, collect_rows, read_table_rows


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_ticker_reach_is_within_tolerance(spark, folders, tables):
    brokers = defaultdict(set)
    months = defaultdict(set)
    for broker, ticker, month in dated_picks(folders[tables]):
        for period in (month[:4], "all"):
            brokers[ticker, period].add(broker)
            months[ticker, period].add(month)
    actual = collect_rows(queries.approx_ticker_reach(spark, folders[tables]))
    assert_same_rows(
        [row[:3] for row in actual],
        [(*key, len(distinct_months)) for key, distinct_months in months.items()],
    )
    assert all(
        count == pytest.approx(len(brokers[ticker, period]), rel=0.02)
        for ticker, period, _, count in actual
    )


def test_ticker_reach_with_high_broker_cardinality(spark):
    picks_df = spark.range(150_000).selectExpr(
        "string(id % 100000) AS broker", "'X' AS ticker", "'2024-01' AS ref_month"
    )
    assert [
        row[3] for row in collect_rows(estimates.approx_ticker_reach(picks_df))
    ] == [pytest.approx(100_000, rel=0.03)] * 2


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_volume_percentiles_are_within_rank_tolerance(spark, folders, tables):
    volume_by_ticker = dict(read_table_rows(folders[tables], "liquidity"))
    volumes_by_month = defaultdict(list)
    for _, ticker, month in dated_picks(folders[tables]):
        if (volume_by_ticker.get(ticker) or 0) > 0:
            volumes_by_month[month].append(volume_by_ticker[ticker])
    actual = collect_rows(
        queries.approx_pick_volume_percentiles(spark, folders[tables])
    )
    assert_same_rows(
        [row[:2] for row in actual],
        [(month, len(values)) for month, values in volumes_by_month.items()],
    )
    for month, count, *percentiles in actual:
        for quantile, estimate in zip((0.1, 0.5, 0.9), percentiles, strict=True):
            assert estimate in volumes_by_month[month]
            assert (
                sum(value < estimate for value in volumes_by_month[month])
                <= (quantile + 0.01) * count
            )
            assert (
                sum(value <= estimate for value in volumes_by_month[month])
                >= (quantile - 0.01) * count
            )


def test_consensus_stability_against_all_broker_subsets(spark, folders):
    liquidity = read_table_rows(folders["odd"], "liquidity")
    brokers = [f"Casa {letter * 3} Capital" for letter in "adefghij"]
    picks = [pick for pick in dated_picks(folders["odd"]) if pick[0] in brokers]
    top_ten_counts = Counter()
    for mask in product([False, True], repeat=len(brokers)):
        subset = set(compress(brokers, mask))
        top_ten_counts.update(
            (row[0], row[2])
            for row in top_tens(
                [pick for pick in picks if pick[0] in subset], liquidity
            )
        )

    liquidity_df = make_input_df(spark, "liquidity", liquidity)
    actual = collect_rows(
        estimates.consensus_stability(
            make_input_df(spark, "picks", picks), liquidity_df
        )
    )
    assert_same_rows(
        [row[:4] for row in actual], [row[:4] for row in top_tens(picks, liquidity)]
    )
    errors = [
        abs(probability - top_ten_counts[month, ticker] / 2 ** len(brokers))
        for month, _, ticker, _, probability in actual
    ]
    assert max(errors) <= 0.15 and sum(error > 0.1 for error in errors) <= 0.05 * len(
        errors
    )
    assert_same_rows(
        estimates.consensus_stability(
            make_input_df(spark, "picks", picks * 2).repartition(3), liquidity_df
        ),
        actual,
    )
