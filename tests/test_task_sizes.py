"""Partition counts scale with data size, and results do not depend on partitioning."""

import random
import re
from collections import Counter
from operator import itemgetter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pickrank.jobs import upkeep
from pickrank.jobs.saving import append_picks
from pickrank.models import next_picks
from pickrank.operators import (
    agreement,
    changes,
    consensus,
    lookalikes,
    pages,
    parsing,
    sites,
)
from pickrank.plans import joins, spreading
from pickrank.plans.lineage import materialize
from pickrank.queries import all_queries
from pickrank.session import clone_session
from pickrank.sources.inputs import read_input
from pickrank.sources.tables import CHANGES, LIQUIDITY
from tests import made_up
from tests.helpers import (
    assert_same_rows,
    executed_plan,
    pick_rows,
    make_picks_df,
    collect_rows,
)
from tests.test_queries_match_sql import assert_matches_sql


@pytest.fixture
def small_tasks(monkeypatch):
    """Lower the task size limits so a small table spans many tasks and its larger brokers become hot keys."""
    monkeypatch.setattr(spreading, "TASK_ROWS", 40)
    monkeypatch.setattr(spreading, "TASK_BYTES", 500)


def verify_and_get_plan(spark, data_dir, query_name):
    """Check a query's result against its reference SQL and return the final executed plan."""
    result_df = all_queries()[query_name](spark, data_dir)
    assert_matches_sql(result_df, data_dir, query_name)
    return executed_plan(result_df).partition("== Initial Plan ==")[0]


def max_fixed_shuffle_partitions(plan):
    """Return the largest partition count among the plan's shuffles that AQE cannot coalesce."""
    return max(map(int, re.findall(r"(\d+)\), REPARTITION_BY_NUM", plan)), default=0)


def test_colocate_by_key_splits_hot_key_and_collapses_duplicate_rows(
    spark, monkeypatch
):
    monkeypatch.setattr(spreading, "TASK_ROWS", 1_000)
    items_df = spark.range(20_000).selectExpr(
        "IF(id < 5000, id % 500, -1) AS key", "least(id, 14999) AS item"
    )
    colocated_df = spreading.colocate_by_key(
        items_df,
        "key",
        "item",
        spark.range(-1, 500).selectExpr("id AS key", "-id AS fact"),
    )
    sizes = [
        size
        for _, size in collect_rows(
            colocated_df.filter("fact = -key").groupBy(F.spark_partition_id()).count()
        )
    ]
    assert sum(sizes) == 15_000 and max(sizes) < 3_000


def test_next_picks_prunes_most_blocks_and_matches_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(1)
    scored_counts = []
    best_products = next_picks._best_products
    broker_factors = np.c_[
        rng.normal(size=(30, 3)) * np.geomspace(0.01, 4, 30)[:, None], np.ones(30)
    ]
    ticker_factors = np.c_[
        rng.normal(size=(400, 3)), -3 * np.log(rng.permutation(400) + 1)
    ]
    holdings = [
        set(rng.choice(400, 398 if broker == 0 else 5, replace=False).tolist())
        for broker in range(30)
    ]
    monkeypatch.setattr(next_picks, "_SCORING_BLOCK", 8)
    monkeypatch.setattr(
        next_picks,
        "_best_products",
        lambda *args: scored_counts.append(args[0].count()) or best_products(*args),
    )

    broker_rows = [
        (f"B{b}", len(holdings[b]), broker_factors[b].tolist()) for b in range(30)
    ]
    ranked_df = next_picks._rank_top_tickers(
        spark.createDataFrame(broker_rows, ["broker", "ever_held", "vector"]),
        spark.createDataFrame(
            [(f"T{t}", ticker_factors[t].tolist()) for t in range(400)],
            ["ticker", "vector"],
        ),
        spark.createDataFrame(
            [(f"B{b}", f"T{t}") for b in range(30) for t in holdings[b]],
            ["broker", "ticker"],
        ),
        spark.createDataFrame([], "broker STRING, ticker STRING, score DOUBLE"),
        3,
    )
    top_tickers = [
        [
            t
            for t in np.argsort(-ticker_factors @ broker_factors[b])
            if t not in holdings[b]
        ][:3]
        for b in range(30)
    ]
    expected = [
        (f"B{b}", rank, f"T{t}")
        for b in range(30)
        for rank, t in enumerate(top_tickers[b], 1)
    ]
    assert_same_rows(ranked_df.select("broker", "rank", "ticker"), expected)
    assert 30 < sum(scored_counts) < 30 * 50 / 3


def test_restate_changes_matches_sql_with_skewed_brokers(spark, folders, small_tasks):
    verify_and_get_plan(spark, folders["odd"], "restate_changes")


def test_restated_labels_avoid_ticker_shuffle_and_preserve_unaffected_portfolios(spark):
    existing = [("2024-01", "A", "X Y"), ("2024-03", "A", "X"), ("2024-03", "B", "Z")]
    scope = [("2024-01", "A", False), ("2024-02", "A", True), ("2024-03", "A", True)]
    labels_df = spark.createDataFrame(
        changes.compute_change_labels(make_picks_df(spark, existing)).toArrow()
    )
    scope = spark.createDataFrame(scope, ["ref_month", "broker", "is_outdated"])
    restated_df = changes.restated_labels(
        labels_df, make_picks_df(spark, [*existing, ("2024-02", "A", "X")]), scope
    )
    assert sorted(collect_rows(restated_df)) == [
        ("2024-01", "A", "X", "Entrada", "Entrada"),
        ("2024-01", "A", "Y", "Entrada", "Entrada"),
        ("2024-02", "A", "X", None, "Manutenção"),
        ("2024-02", "A", "Y", None, "Saída"),
        ("2024-03", "A", "X", "Manutenção", "Manutenção"),
        ("2024-03", "A", "Y", "Saída", None),
        ("2024-03", "B", "Z", "Entrada", "Entrada"),
    ]
    assert not re.search(r"hashpartitioning\(.*ticker", executed_plan(restated_df))


@pytest.mark.parametrize("limit", [10, 1_000])
def test_authority_consensus_matches_sql_with_array_and_join_strategies(
    spark, tmp_path, monkeypatch, limit
):
    monkeypatch.setattr(agreement, "MAX_ARRAY_PICKS", limit)
    portfolios = [("2024-01", f"B{i}", f"A T{i % 3} T{i % 5}") for i in range(12)]
    portfolios += [("2024-02", "B1", "A A B"), ("2024-02", "B2", "B C D")]
    plan = verify_and_get_plan(
        spark,
        made_up.write_tables(tmp_path, {"picks": pick_rows(portfolios)}),
        "authority_consensus",
    )
    assert "FlatMapGroupsInArrow" in plan and ("Join" in plan) == (limit == 10)


def test_normalized_consensus_partitions_scale_with_input_size(
    spark, folders, small_tasks
):
    assert (
        max_fixed_shuffle_partitions(
            verify_and_get_plan(spark, folders["odd"], "normalized_consensus")
        )
        > 4
    )


def counting_parser():
    """Return a stub parser that emits one portfolio, named after the number of its results still in memory."""
    live_counts = Counter()

    class TrackedResult(list):
        def __del__(self):
            live_counts["results"] -= 1

    def parse(html, **kwargs):
        live_counts["results"] += 1
        return TrackedResult([(str(live_counts["results"]), ["T"])])

    return parse


@pytest.fixture
def long_pages(spark):
    """Return 2,000 synthetic 10 kB pages in a single partition."""
    columns = [
        "id AS fetch_id",
        "id AS fetched_at",
        "'s' AS site",
        "'2024-01' AS ref_month",
    ]
    return spark.range(0, 2_000, 1, 1).selectExpr(
        *columns, "repeat('x', 10000) AS html"
    )


def test_parsing_bounds_results_in_memory(long_pages):
    result_schema = "found ARRAY<STRUCT<alive: STRING, tickers: ARRAY<STRING>>>"
    for parsed_df in (
        parsing.parse_html(long_pages, counting_parser(), result_schema),
        parsing.parse_until_first_match(
            long_pages, ["fetch_id"], counting_parser(), result_schema
        ),
    ):
        live_counts = dict(
            collect_rows(parsed_df.selectExpr("fetch_id", "int(found[0].alive)"))
        )
        assert (
            sorted(live_counts) == list(range(2_000))
            and max(live_counts.values()) < 300
        )


def test_turnover_partitions_scale_with_input_size(spark, folders, small_tasks):
    assert (
        max_fixed_shuffle_partitions(
            verify_and_get_plan(spark, folders["odd"], "broker_turnover")
        )
        > 8
    )


def test_portfolio_changes_partitions_scale_with_input_size(
    spark, folders, small_tasks
):
    assert (
        max_fixed_shuffle_partitions(
            verify_and_get_plan(spark, folders["odd"], "portfolio_changes")
        )
        > 8
    )


def test_momentum_partitions_scale_with_input_size(spark, folders, small_tasks):
    assert (
        max_fixed_shuffle_partitions(
            verify_and_get_plan(spark, folders["odd"], "ticker_momentum")
        )
        > 8
    )


def test_dissimilar_pairs_sharing_popular_picks_are_pruned_before_shuffle(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(2)
    candidate_dfs = []
    find_candidates = lookalikes._meetings
    ticker_lists = [rng.sample(range(100), 24) for _ in range(700)]
    ticker_lists += [
        tickers[:16] + list(range(100, 108)) for tickers in ticker_lists[:20]
    ]
    portfolios = [
        ("2024-01", f"B{broker}", " ".join(map(str, tickers)))
        for broker, tickers in enumerate(ticker_lists)
    ]
    monkeypatch.setattr(
        lookalikes,
        "_meetings",
        lambda *args: candidate_dfs.append(find_candidates(*args)) or candidate_dfs[0],
    )
    verify_and_get_plan(
        spark,
        made_up.write_tables(tmp_path, {"picks": pick_rows(portfolios)}),
        "approx_similar_brokers",
    )
    assert 20 <= candidate_dfs[0].count() < 700 * 24


def test_revision_detection_bounds_portfolios_in_memory(long_pages, monkeypatch):
    monkeypatch.setattr("pickrank.functions.markup.broker_blocks", counting_parser())
    assert (
        sites.detect_page_revisions(long_pages)
        .selectExpr("max(int(broker))")
        .first()[0]
        < 300
    )


def test_reconciliation_partitions_scale_with_input_size(spark, small_tasks):
    shared_tickers = [f"T{i}" for i in range(300)]
    stored_portfolios = [
        ("2024-01", "A", " ".join([*shared_tickers, "OLD"])),
        ("2024-02", "A", "X"),
        ("2024-01", "B", "X"),
    ]
    snapshots_df = spark.createDataFrame(
        [("2024-01", [("A", [*shared_tickers, "NEW", "NEW"]), ("C", ["X"])])],
        "ref_month STRING, portfolios ARRAY<STRUCT<broker: STRING, tickers: ARRAY<STRING>>>",
    )
    mismatches_df = sites.reconcile_store_with_pages(
        make_picks_df(spark, stored_portfolios), snapshots_df
    )
    assert sorted(collect_rows(mismatches_df)) == [
        ("2024-01", "A", "NEW", "pages"),
        ("2024-01", "A", "OLD", "store"),
    ]
    assert max_fixed_shuffle_partitions(executed_plan(mismatches_df)) > 15


def test_extraction_bounds_portfolios_in_memory(long_pages, monkeypatch):
    monkeypatch.setattr("pickrank.functions.markup.broker_blocks", counting_parser())
    row_count, max_live_count = (
        pages.extract_portfolios(long_pages)
        .selectExpr("count(*)", "max(int(broker))")
        .first()
    )
    assert row_count == 2_000 and max_live_count < 300


def test_compaction_partitions_scale_with_input_size(spark, folders, small_tasks):
    compacted_df = all_queries()["compact_picks"](spark, folders["odd"])
    assert_matches_sql(compacted_df, folders["odd"], "compact_picks")
    assert (
        len(compacted_df.inputFiles())
        == spreading.estimate_partition_count(
            read_input(spark, folders["odd"], "picks")
        )
        > 4
    )


def test_mention_counts_avoid_grouping_by_article_and_ticker(
    spark, folders, small_tasks
):
    plan = executed_plan(
        all_queries()["article_ticker_mentions"](spark, folders["odd"])
    )
    assert max_fixed_shuffle_partitions(plan) > 4
    assert not re.search(r"keys=\[url[^\]]*ticker", plan)


def test_view_partitions_scale_with_input_size(spark, folders, small_tasks):
    assert (
        max_fixed_shuffle_partitions(
            verify_and_get_plan(spark, folders["odd"], "open_warehouse")
        )
        > 4
    )


def test_changes_view_in_new_session_handles_gaps_and_skew_without_ticker_shuffle(
    spark, store
):
    skewed_df = spark.range(spreading.TASK_ROWS + 1).selectExpr(
        "'Enorme' AS broker",
        "string(id % 30 + id % 3) AS ticker",
        "'2024-0' || (id % 3 * 2 + 1) AS ref_month",
    )
    month_steps = [
        (month, step) for step in range(1, 5) for month in range(1, 10, step)
    ]
    picks_df = skewed_df.union(
        make_picks_df(
            spark,
            [
                (f"2024-0{month}", f"B{step}", f"A T{month}")
                for month, step in month_steps
            ],
        )
    )
    store.open()
    append_picks(store, picks_df)
    view_df = clone_session(spark).table("changes")
    assert collect_rows(view_df) == collect_rows(changes.portfolio_changes(picks_df))
    assert not re.search(r"hashpartitioning\(.*ticker", executed_plan(view_df))


def test_next_picks_excludes_held_tickers_without_ticker_shuffle(
    spark, small_tasks, settings, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(next_picks, "materialize", lambda df: df)
    brokers_df = spark.range(20).selectExpr(
        "string(id) AS broker", "5L AS ever_held", "array(1D, 1D) AS vector"
    )
    tickers_df = spark.range(9).selectExpr(
        "string(id) AS ticker", "array(double(-id), 0D) AS vector"
    )
    holdings_df = materialize(
        spark.range(100).selectExpr(
            "string(id DIV 5) AS broker", "string(id % 5) AS ticker"
        )
    )
    ranked_df = next_picks._rank_top_tickers(
        brokers_df,
        tickers_df,
        holdings_df,
        holdings_df.withColumn("score", F.lit(0.0)).limit(0),
        1,
    )
    assert_same_rows(
        ranked_df.select("broker", "ticker"),
        [(str(broker), "5") for broker in range(20)],
    )
    assert not re.search(
        r"hashpartitioning\(broker#\d+, ticker#", executed_plan(ranked_df)
    )


@pytest.mark.parametrize(
    ("words", "most_compared"), [(1, 60), (joins.MAX_BROADCAST_ROWS, 3)]
)
def test_restate_changes_limits_comparisons_and_preserves_other_labels(
    spark, store, monkeypatch, words, most_compared
):
    existing = [
        (month, f"B{i}", "X Y")
        for month in ("2024-01", "2024-02", "2024-3")
        for i in range(100)
    ]
    late, compared_dfs = [("2024-3", "B7", "Z")], []
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", words)
    monkeypatch.setattr(
        upkeep,
        "restated_labels",
        lambda *args: compared_dfs.append(changes.restated_labels(*args))
        or compared_dfs[0],
    )
    append_picks(store, make_picks_df(spark, existing))
    assert collect_rows(upkeep.restate_changes(store, make_picks_df(spark, late))) == [
        ("2024-3", "B7", "Z", None, "Entrada")
    ]
    assert_same_rows(
        store.read(CHANGES),
        changes.compute_change_labels(make_picks_df(spark, existing + late)),
    )
    assert compared_dfs[0].count() <= most_compared


def test_portfolio_changes_sort_partitions_scale_with_input_size(
    spark, folders, small_tasks
):
    labels_df = all_queries()["portfolio_changes"](spark, folders["odd"])
    rows = collect_rows(labels_df)
    assert rows == sorted(
        sorted(rows, key=itemgetter(1, 3, 2)), key=itemgetter(0), reverse=True
    )
    assert (
        int(
            re.search(
                r"rangepartitioning\(.*, (\d+)\), REPARTITION_BY_NUM",
                executed_plan(labels_df),
            )[1]
        )
        > 4
    )


def test_sketch_comparison_codegen_stays_below_jit_method_size_limit(
    spark, settings, monkeypatch, capsys
):
    settings({"spark.sql.adaptive.enabled": "false"})
    candidate_dfs = []
    find_candidates = lookalikes._meetings
    monkeypatch.setattr(
        lookalikes,
        "_meetings",
        lambda *args: candidate_dfs.append(find_candidates(*args)) or candidate_dfs[0],
    )
    lookalikes.similar_brokers(
        make_picks_df(spark, [("2024-01", "A", "X Y"), ("2024-01", "B", "X Z")]),
        min_picks=1,
    )
    candidate_dfs[0].explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8_000
    )


def test_consensus_view_colocates_portfolios_and_deduplicates_skewed_portfolio(
    spark, store
):
    skewed_df = spark.range(spreading.TASK_ROWS + 1).selectExpr(
        "'Enorme' AS broker", "'T' || id % 30 AS ticker", "'2024-01' AS ref_month"
    )
    small_portfolios = [
        (month, f"B{i}", f"T1 T1 T{i}")
        for month in ("2024-01", "2024-02")
        for i in range(5)
    ]
    picks_df = skewed_df.union(make_picks_df(spark, small_portfolios))
    store.open()
    append_picks(store, picks_df)
    view_df = spark.table("consensus")
    assert collect_rows(view_df) == collect_rows(
        consensus.consensus_top_n(picks_df, store.read(LIQUIDITY))
    )
    assert not re.search(
        r"hashpartitioning\([^)]*broker#\d+, ticker#", executed_plan(view_df)
    )
