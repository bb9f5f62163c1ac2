"""Check the core reports against hand-computed results and row order for three brokers over three months."""

import pytest

from pickrank.operators import consensus
from pickrank.operators.changes import summarize_holding_periods, portfolio_changes
from pickrank.operators.picks import (
    broker_coverage,
    broker_ledger,
    collect_broker_portfolios,
)
from pickrank.operators.requests import find_months_to_fetch
from tests.helpers import assert_same_rows, make_input_df, make_picks_df, collect_rows


@pytest.fixture
def picks(spark):
    portfolios = [
        ("2023-01", "A", "AAA3 BBB4 BBB4"),
        ("2023-01", "B", "AAA3 CCC3"),
        ("2023-01", "C", "AAA3 DDD3"),
        ("2023-02", "A", "CCC3 BBB4"),
        ("2023-02", "C", "CCC3 DDD3 EEE3"),
        ("2023-03", "B", "CCC3 EEE3"),
    ]
    return make_picks_df(spark, portfolios)


@pytest.fixture
def liquidity(spark):
    return make_input_df(
        spark,
        "liquidity",
        [("AAA3", 100), ("BBB4", 500), ("CCC3", 1234567), ("DDD3", None), ("ZZZ3", 9)],
    )


def test_top_n_ranks_by_votes_volume_and_ticker_with_strict_limit(picks, liquidity):
    assert collect_rows(consensus.consensus_top_n(picks, liquidity, n=3)) == [
        ("2023-03", 1, "CCC3", 1, 1234567),
        ("2023-03", 2, "EEE3", 1, 0),
        ("2023-02", 1, "CCC3", 2, 1234567),
        ("2023-02", 2, "BBB4", 1, 500),
        ("2023-02", 3, "DDD3", 1, 0),
        ("2023-01", 1, "AAA3", 3, 100),
        ("2023-01", 2, "CCC3", 1, 1234567),
        ("2023-01", 3, "BBB4", 1, 500),
    ]


@pytest.mark.parametrize(
    ("month", "tickers"),
    [
        ("2023-02", "CCC3 BBB4"),
        (None, "CCC3 CCC3 AAA3 EEE3 BBB4 CCC3"),
        ("", "CCC3 CCC3 AAA3 EEE3 BBB4 CCC3"),
        ("x' OR '1' = '1", ""),
    ],
)
def test_lookup_returns_rows_in_rank_order(picks, liquidity, month, tickers):
    result_df = consensus.consensus_lookup(
        consensus.consensus_top_n(picks, liquidity, n=2), month
    )
    assert [row[0] for row in collect_rows(result_df)] == tickers.split()


def test_report_formats_rank_unanimity_and_volume(picks, liquidity):
    flagged_df = consensus.flag_unanimous(
        consensus.consensus_top_n(picks, liquidity, n=2), broker_coverage(picks)
    )
    expected = [
        ("2023-03", "#1", "CCC3", 1, "(UNANIMIDADE)", "R$ 1.234.567,00"),
        ("2023-03", "#2", "EEE3", 1, "(UNANIMIDADE)", ""),
        ("2023-02", "#1", "CCC3", 2, "(UNANIMIDADE)", "R$ 1.234.567,00"),
        ("2023-02", "#2", "BBB4", 1, "", "R$ 500,00"),
        ("2023-01", "#1", "AAA3", 3, "(UNANIMIDADE)", "R$ 100,00"),
        ("2023-01", "#2", "CCC3", 1, "", "R$ 1.234.567,00"),
    ]
    assert_same_rows(consensus.format_consensus_report(flagged_df), expected)


def test_coverage_lists_newest_month_first(picks):
    assert collect_rows(broker_coverage(picks)) == [
        ("2023-03", 1, ["B"]),
        ("2023-02", 2, ["A", "C"]),
        ("2023-01", 3, ["A", "B", "C"]),
    ]


def test_ledger_and_portfolios_preserve_duplicates(picks):
    assert sorted(collect_rows(broker_ledger(picks).filter("broker = 'A'"))) == [
        (3, "2023-02", "A", "BBB4"),
        (4, "2023-02", "A", "CCC3"),
        (8, "2023-01", "A", "AAA3"),
        (9, "2023-01", "A", "BBB4"),
        (10, "2023-01", "A", "BBB4"),
    ]
    assert sorted(
        collect_rows(collect_broker_portfolios(picks).filter("broker = 'A'"))
    ) == [
        ("2023-01", "A", ["AAA3", "BBB4", "BBB4"]),
        ("2023-02", "A", ["BBB4", "CCC3"]),
    ]


def test_changes_compare_with_previous_portfolio_across_skipped_month(picks):
    assert [" ".join(row) for row in collect_rows(portfolio_changes(picks))] == [
        "2023-03 B EEE3 Entrada",
        "2023-03 B CCC3 Manutenção",
        "2023-03 B AAA3 Saída",
        "2023-02 A CCC3 Entrada",
        "2023-02 A BBB4 Manutenção",
        "2023-02 A AAA3 Saída",
        "2023-02 C CCC3 Entrada",
        "2023-02 C EEE3 Entrada",
        "2023-02 C DDD3 Manutenção",
        "2023-02 C AAA3 Saída",
        "2023-01 A AAA3 Entrada",
        "2023-01 A BBB4 Entrada",
        "2023-01 B AAA3 Entrada",
        "2023-01 B CCC3 Entrada",
        "2023-01 C AAA3 Entrada",
        "2023-01 C DDD3 Entrada",
    ]


def test_skipped_month_does_not_end_holding_period(picks):
    assert sorted(
        collect_rows(summarize_holding_periods(picks).filter("broker = 'B'"))
    ) == [
        ("B", "AAA3", "2023-01", "2023-01", 1, "2023-03"),
        ("B", "CCC3", "2023-01", "2023-03", 2, None),
        ("B", "EEE3", "2023-03", "2023-03", 1, None),
    ]


def test_fetches_missing_months_and_current_month(spark, picks):
    requests_df = make_input_df(
        spark,
        "run_requests",
        [(1, "https://a.example//", "2022-11"), (2, "https://a.example/", None)],
    )
    assert sorted(
        collect_rows(find_months_to_fetch(requests_df, picks, "2023-03"))
    ) == [
        (1, "2022-11", "https://a.example/historico/11/2022"),
        (1, "2022-12", "https://a.example/historico/12/2022"),
        (1, "2023-03", "https://a.example/historico/3/2023"),
        (2, "2023-03", "https://a.example/"),
    ]
