"""Check that store updates are atomic, rewrite only the affected data and never delete files."""

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pickrank.jobs import saving, volumes
from pickrank.operators import views
from pickrank.operators.batches import batch_picks
from pickrank.plans.joins import lookup_join
from pickrank.queries import all_queries
from pickrank.queries.listings import stored_months
from pickrank.queries.trial import create_trial_store
from pickrank.session import clone_session
from pickrank.sources.inputs import read_input
from pickrank.sources.store import UNDATED, ConflictError, Store
from pickrank.sources.tables import BROKEN_PICKS, LIQUIDITY, PICKS
from pickrank.sources.warehouse import Warehouse
from tests.helpers import (
    assert_same_rows,
    executed_plan,
    make_input_df,
    make_picks_df,
    collect_rows,
    read_table_rows,
)

OLD = [("A", "X", "2024-01"), ("B", "X", "2024-01"), ("A", "X", "2024-02")]
OLD_UNDATED = [
    ("A", "X", None),
    ("A", None, ""),
    (None, "X", "a/b=c"),
    ("A", "X", UNDATED),
]


@pytest.fixture(params=["written", "adopted"])
def filled(request, spark, store, tmp_path):
    picks = make_input_df(spark, "picks", OLD + OLD_UNDATED)
    with store.update() as update:
        if request.param == "written":
            update.append(PICKS, picks)
        else:
            picks.write.parquet(str(tmp_path / "export"))
            update.adopt(PICKS, str(tmp_path / "export"))
    return store


def test_missing_store_reads_as_empty_and_is_not_created(spark, store):
    assert store.read(LIQUIDITY).dtypes == [
        ("ticker", "string"),
        ("avg_daily_volume", "bigint"),
    ]
    assert (
        collect_rows(store.read(PICKS))
        == collect_rows(stored_months(spark, store.path))
        == []
    )
    assert not Path(store.path).exists()


def test_join_with_missing_table_is_optimized_away(spark, store):
    plan = executed_plan(
        lookup_join(
            store.read(PICKS),
            make_input_df(spark, "picks", OLD),
            ["broker"],
            "left_anti",
        )
    )
    assert "Join" not in plan


def test_null_empty_and_malformed_months_round_trip(filled):
    assert_same_rows(filled.read(PICKS), OLD + OLD_UNDATED)
    assert_same_rows(filled.read(PICKS, {UNDATED, "2024-02"}), OLD[2:] + OLD_UNDATED)
    assert_same_rows(filled.read(PICKS, {"2024-01"}), OLD[:2])
    assert collect_rows(filled.read(PICKS, set())) == []


def test_replace_months_preserves_other_months_and_earlier_snapshots(spark, filled):
    snapshot_df = filled.read(PICKS)
    new_rows = [("C", "Y", "2024-01"), ("C", "Y", "")]
    with filled.update() as update:
        update.replace_months(PICKS, make_input_df(spark, "picks", new_rows))
    assert_same_rows(
        filled.read(PICKS),
        new_rows + [row for row in OLD + OLD_UNDATED if row[2] not in ("2024-01", "")],
    )
    assert_same_rows(snapshot_df, OLD + OLD_UNDATED)


def test_merge_upserts_and_deletes(spark, filled):
    changes = make_input_df(
        spark,
        "picks",
        [("A", "Y", "2024-01"), ("A", None, "2024-02"), ("A", "Z", "2024-03")],
    )
    with filled.update() as update:
        update.merge(
            PICKS, changes, ["ref_month", "broker"], keep=F.isnotnull("ticker")
        )
    assert_same_rows(
        filled.read(PICKS),
        [("A", "Y", "2024-01"), OLD[1], ("A", "Z", "2024-03"), *OLD_UNDATED],
    )


def test_repeated_appends_trigger_compaction(spark, filled, monkeypatch):
    monkeypatch.setattr("pickrank.sources.store.MAX_APPENDS", 2)
    new_rows = [("C", str(number), "2024-01") for number in range(4)]
    for row in new_rows:
        with filled.update() as update:
            update.append(PICKS, make_input_df(spark, "picks", [row]))
    assert len(filled.latest().folders(PICKS.name, {"2024-01"})) <= 2
    assert_same_rows(filled.read(PICKS), OLD + OLD_UNDATED + new_rows)


def test_failed_update_commits_no_writes(spark, filled):
    with pytest.raises(Exception, match="disk full"), filled.update() as update:
        update.append(BROKEN_PICKS, make_input_df(spark, "picks", OLD))
        update.overwrite(PICKS, make_input_df(spark, "picks", OLD[:1]))
        update.append(
            PICKS,
            make_input_df(spark, "picks", OLD).withColumn(
                "broker", F.raise_error("disk full")
            ),
        )
    assert_same_rows(filled.read(PICKS), OLD + OLD_UNDATED)
    assert collect_rows(filled.read(BROKEN_PICKS)) == []


def test_conflicting_update_fails_and_preserves_first_commit(spark, store):
    with pytest.raises(ConflictError), store.update() as outer_update:
        outer_update.append(PICKS, make_input_df(spark, "picks", OLD[:1]))
        with store.update() as inner_update:
            inner_update.append(PICKS, make_input_df(spark, "picks", OLD[1:]))
    assert_same_rows(store.read(PICKS), OLD[1:])


def test_concurrent_updates_to_different_tables_succeed(spark, store):
    with store.update() as outer_update:
        outer_update.append(PICKS, make_input_df(spark, "picks", OLD))
        with store.update() as inner_update:
            inner_update.append(
                LIQUIDITY, make_input_df(spark, "liquidity", [("X", 1)])
            )
    assert_same_rows(store.read(PICKS), OLD)
    assert collect_rows(store.read(LIQUIDITY)) == [("X", 1)]


def test_adopt_raises_if_table_exists(filled):
    with pytest.raises(ValueError, match="already"), filled.update() as update:
        update.adopt(PICKS, "elsewhere")


def test_replaced_folders_are_listed_as_unused_but_not_deleted(spark, store):
    with store.update() as update:
        update.append(PICKS, make_input_df(spark, "picks", OLD))
    january_paths = store.latest().folders(PICKS.name, {"2024-01"})
    assert store.unused_paths() == []
    with store.update() as update:
        update.replace_months(PICKS, make_input_df(spark, "picks", OLD[:1]))
    assert store.unused_paths() == [
        f"{store.path}/_versions/0000000001.json",
        *january_paths,
    ]
    assert Path(january_paths[0]).is_dir()


def test_warehouse_starts_empty_and_views_reflect_later_writes(spark, store):
    store.open()
    assert {count for _, _, count in collect_rows(views.count_object_rows(spark))} == {
        0
    }
    with Warehouse(spark, store.path).update() as update:
        update.append(
            PICKS,
            make_input_df(
                spark,
                "picks",
                OLD + [("d'Ouro", "Y", None), ("d'Ouro", "Y", "2023-01")],
            ),
        )
    counts = {
        "picks": 5,
        "liquidity": 0,
        "ledger": 5,
        "coverage": 3,
        "consensus": 3,
        "changes": 4,
    }
    assert {
        name: count for name, _, count in collect_rows(views.count_object_rows(spark))
    } == counts
    store.open()
    assert {
        name: count for name, _, count in collect_rows(views.count_object_rows(spark))
    } == counts
    assert collect_rows(views.get_broker_ledger(spark, "d'Ouro")) == [
        ("2023-01", "d'Ouro", "Y"),
        (None, "d'Ouro", "Y"),
    ]
    assert collect_rows(views.get_month_changes(spark, "2024-02", "Manutenção")) == [
        ("2024-02", "A", "X", "Manutenção")
    ]


def test_month_filter_on_consensus_view_prunes_partitions(spark, store, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    with store.update() as update:
        update.append(PICKS, make_input_df(spark, "picks", OLD))
    store.open()
    plan = executed_plan(
        spark.sql("SELECT * FROM consensus WHERE ref_month = '2024-02'")
    )
    assert re.search(r"PartitionFilters: \[[^\]]*part#\d+, 1, 7\) = 2024-02", plan)


def test_detects_commits_from_other_writers_without_relisting_versions(
    spark, store, monkeypatch
):
    other_writer = Store(spark, store.path)
    with store.update() as update:
        update.create(PICKS)
    assert store.latest().number == other_writer.latest().number == 1
    monkeypatch.delattr(Store, "_version_names")
    for version in (2, 3):
        with other_writer.update() as update:
            update.notes(PICKS)["number"] = version
    assert store.latest().number == 3


def test_views_match_reports(spark, folders):
    reports = {
        "coverage": "broker_coverage",
        "consensus": "consensus_top_n",
        "changes": "portfolio_changes",
    }
    create_trial_store(spark, folders["odd"], PICKS, LIQUIDITY).open()
    for view, name in reports.items():
        report = all_queries()[name](spark, folders["odd"])
        assert spark.table(view).dtypes == report.dtypes
        assert collect_rows(spark.table(view)) == collect_rows(report)


def test_base_store_writes_are_visible_across_sessions(spark, filled, tmp_path):
    existing_session = clone_session(spark)
    filled.open()
    assert_same_rows(existing_session.table("picks"), OLD + OLD_UNDATED)
    writer = Store(clone_session(spark), filled.path)
    saving.replace_loaded_months(
        writer, make_input_df(writer.spark, "picks", [("C", "Y", "2024-01")])
    )
    volumes.merge_liquidity(
        writer, make_input_df(writer.spark, "liquidity_feed", [(1, "Y", 7, None)])
    )
    saving.append_picks(
        Store(spark, str(tmp_path / "unrelated")), make_input_df(spark, "picks", OLD)
    )
    counts = {
        "picks": 6,
        "liquidity": 1,
        "ledger": 6,
        "coverage": 3,
        "consensus": 3,
        "changes": 3,
    }
    for session in (existing_session, clone_session(spark)):
        assert {
            name: count
            for name, _, count in collect_rows(views.count_object_rows(session))
        } == counts


def test_reopened_warehouse_matches_fresh_build_from_final_tables(spark, folders):
    reopened_rows = collect_rows(
        all_queries()["reopen_warehouse"](spark, folders["odd"])
    )
    fresh_store = create_trial_store(spark, folders["odd"], PICKS, LIQUIDITY)
    saving.append_picks(
        fresh_store, batch_picks(read_input(spark, folders["odd"], "portfolio_batches"))
    )
    volumes.merge_liquidity(
        fresh_store, read_input(spark, folders["odd"], "liquidity_feed")
    )
    fresh_store.open()
    pick_count = read_table_rows(folders["odd"], "picks").count(
        ("Sozinha", "AAAA3", "2023-03")
    )
    assert ("2023-03", 1, pick_count, ["AAAA3"], 1, 0, 0) in [
        row[:4] + row[5:] for row in reopened_rows
    ]
    assert_same_rows(views.summarize_months(spark), reopened_rows)


def shuffle_row_counts(df, column):
    """Run the query and return the number of rows written by each shuffle whose output includes `column`."""
    df.collect()
    counts = []
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "Exchange" and f"{column}#" in node.output().toString():
            counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        children = node.children()
        stack += (
            [node.plan()]
            if "QueryStage" in node.nodeName()
            else map(children.apply, range(children.size()))
        )
    return counts


def test_views_shuffle_only_tickers_required_by_query(spark, store, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monthly = [(f"2024-{month:02d}", "A", f"KEPT T{month}") for month in range(1, 13)]
    saving.append_picks(
        store,
        make_picks_df(
            spark, [*monthly, ("2024-02", "B", "OLD"), ("2024-09", "B", "NEW OLD")]
        ),
    )
    store.open()
    entries = views.get_month_changes(spark, "2024-09", "Entrada")
    assert max(shuffle_row_counts(entries, "ticker")) == 7
    assert [row[1:3] for row in collect_rows(entries)] == [("A", "T9"), ("B", "NEW")]
    assert shuffle_row_counts(spark.sql("SELECT count(*) FROM ledger"), "ticker") == []
