"""Tests for the correctness of plan helpers and the scalability of physical plans."""

import random
import re
from itertools import pairwise
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pickrank.jobs.saving import append_picks
from pickrank.operators.picks import broker_ledger
from pickrank.plans import ordering
from pickrank.plans.components import connected_components
from pickrank.plans.joins import TILE_ROWS, lookup_join, tiled_join
from pickrank.plans.lineage import (
    IterationCheckpointer,
    materialize,
    materialize_result,
    create_scratch_folder,
    shared_folder,
)
from pickrank.queries import all_queries
from pickrank.sources.catalog import RUN_LENGTH
from pickrank.sources.inputs import read_input
from pickrank.sources.warehouse import Warehouse
from tests import brute_force
from tests.helpers import assert_same_rows, executed_plan, collect_rows


def largest_task_share(df):
    partition_sizes = [
        size for _, size in collect_rows(df.groupBy(F.spark_partition_id()).count())
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def skewed(spark):
    """Return 30,000 rows, half of which share a single key."""
    return spark.range(0, 30_000, 1, 8).selectExpr(
        "IF(id % 2 = 0, 500, id % 997) AS key", "id"
    )


def test_lookup_join_allows_aqe_skew_split_against_own_aggregate(settings, skewed):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10KB",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB",
        }
    )
    assert "skew=true" in executed_plan(
        lookup_join(skewed, skewed.groupBy("key").count(), ["key"])
    )


def test_tiled_join_distributes_hot_key_across_partitions(spark):
    size = 16 * TILE_ROWS
    left, right = (
        spark.range(size).selectExpr(
            "id DIV 1000000 AS key", f"{size} AS n", f"id AS {x}"
        )
        for x in "ab"
    )
    joined = tiled_join(left.filter("a < 50"), right, ["key"], "n")
    assert collect_rows(joined.agg(F.count("*"), F.count_distinct("a", "b"))) == [
        (50 * size, 50 * size)
    ]
    assert largest_task_share(joined) < 0.6


@pytest.mark.parametrize(("ahead", "shift"), [(False, F.lag), (True, F.lead)])
def test_adjacent_value_matches_window_lag_and_lead(skewed, ahead, shift):
    df = skewed.withColumn("value", F.expr("nullif(id % 5, 0)"))
    expected = df.withColumn(
        "near", shift("value").over(Window.partitionBy("key").orderBy("id"))
    )
    assert_same_rows(
        ordering.with_adjacent_value(df, ["key"], ["id"], "value", "near", ahead),
        expected,
    )


def ledger_view(picks):
    warehouse = Warehouse(
        picks.sparkSession, create_scratch_folder(picks.sparkSession).path
    )
    append_picks(warehouse, picks)
    warehouse.open()
    return picks.sparkSession.table("ledger")


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_ledger_is_sorted_and_matches_view(spark, settings, folders, tables):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    picks = read_input(spark, folders[tables], "picks")
    assert collect_rows(broker_ledger(picks)) == sorted(
        collect_rows(ledger_view(picks))
    )


@pytest.mark.parametrize("number_lines", [broker_ledger, ledger_view])
def test_ledger_distributes_duplicate_rows_across_partitions(
    spark, settings, number_lines
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    size = 30 * RUN_LENGTH + 7
    picks = spark.range(size).selectExpr(
        "'A' AS broker", "string(least(id, 999)) AS ticker", "'2024-01' AS ref_month"
    )
    ledger = number_lines(picks)
    summary = ledger.selectExpr(
        "count(*)", "count(DISTINCT line_no)", "min(line_no)", "max(line_no)"
    )
    assert collect_rows(summary) == [(size, size, 1, size)]
    assert largest_task_share(ledger.filter("line_no > 0")) < 0.6


@pytest.mark.parametrize("shape", ["sorted chain", "shuffled chain", "sparse"])
def test_connected_components(spark, shape):
    rng, nodes = random.Random(3), range(300)
    edges = {
        "sorted chain": list(pairwise(nodes)),
        "shuffled chain": list(pairwise(rng.sample(nodes, 300))),
        "sparse": [(rng.choice(nodes), rng.choice(nodes)) for _ in range(200)],
    }[shape]
    components = brute_force.components(nodes, edges)
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert_same_rows(
        connected_components(spark.createDataFrame(edges, "a INT, b INT")), expected
    )


def test_only_latest_checkpoint_and_result_remain_on_disk(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("pickrank.plans.lineage.shared_folder", lambda _: str(tmp_path))
    checkpointer, state = IterationCheckpointer(spark), spark.range(1)
    for _ in range(3):
        state = checkpointer.advance(state.selectExpr("id + 1 AS id"))
    assert collect_rows(
        materialize_result(spark, lambda: materialize(materialize(state)))
    ) == [(3,)]
    assert len(list(tmp_path.rglob("_SUCCESS"))) == 2


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=context
    )
    assert shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_top_n_limits_before_shuffle_and_uses_no_python_udfs(spark, folders):
    plan = executed_plan(all_queries()["consensus_top_n"](spark, folders["sf0.001"]))
    assert re.search("WindowGroupLimit .* 10, Partial", plan)
    assert "Python" not in plan and "Arrow" not in plan


@pytest.mark.parametrize(
    "name", ["consensus_top_n", "portfolio_changes", "liquidity_gaps", "site_consensus"]
)
def test_queries_do_not_force_broadcast_of_unbounded_tables(
    spark, settings, folders, name
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert "Broadcast" not in executed_plan(
        all_queries()[name](spark, folders["sf0.001"])
    )


def test_broker_statement_pushes_down_filter_and_skips_window(spark, folders):
    plan = executed_plan(
        all_queries()["sql_broker_statement"](spark, folders["sf0.001"])
    )
    assert "EqualTo(broker," in plan
    assert "Window" not in plan
