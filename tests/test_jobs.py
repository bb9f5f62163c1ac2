"""Check the state of the store after initial, repeated and interrupted batch job runs."""

from pathlib import Path

import pytest

from pickrank.functions import markup
from pickrank.jobs import loading, requests, saving, upkeep, volumes
from pickrank.operators.batches import batch_picks
from pickrank.operators.changes import compute_change_labels
from pickrank.queries.trial import create_trial_store
from pickrank.sources import tables
from pickrank.sources.inputs import read_files, read_input
from tests.helpers import (
    assert_same_rows,
    at,
    make_input_df,
    make_picks_df,
    collect_rows,
    read_table_rows,
)
from tests.made_up import render_portfolio_page

SITE = "https://a.example/lista"
MONTH = "2024-05"


def fetches(spark, *pages):
    """Build a DataFrame of fetches during `MONTH` from `(url_suffix, status, portfolios...)` tuples in fetch order."""
    return make_input_df(
        spark,
        "portfolio_pages",
        [
            (
                fetch_id,
                SITE + url_suffix,
                at(f"{MONTH}-10"),
                status,
                render_portfolio_page(*portfolios).encode(),
            )
            for fetch_id, (url_suffix, status, *portfolios) in enumerate(pages)
        ],
    )


def call(batch_id, day, is_append, tickers):
    return (
        batch_id,
        at(f"{MONTH}-{day:02d}"),
        MONTH,
        is_append,
        [("A", tickers.split())],
    )


def stored_tickers(store):
    return " ".join(
        sorted(ticker for _, ticker, _ in collect_rows(store.read(tables.PICKS)))
    )


@pytest.fixture
def odd(spark, folders):
    return lambda name: read_input(spark, folders["odd"], name)


@pytest.fixture
def odd_store(spark, folders):
    return create_trial_store(spark, folders["odd"], tables.PICKS, tables.LIQUIDITY)


def test_refresh_creates_store_and_rerun_publishes_same_report(spark, store):
    pages_df = fetches(
        spark,
        ("", 200, ("A", "OLD3")),
        ("/", 200, ("A", "X3 Y3"), ("B", "X3")),
        ("", 200),
    )
    expected = [
        (MONTH, 1, "X3", 2, 0, 2, "(UNANIMIDADE)", ""),
        (MONTH, 2, "Y3", 1, 0, 2, "", ""),
    ]
    for _ in range(2):
        loading.refresh_current_month(store, pages_df, MONTH)
        assert collect_rows(loading.read_published_report(store, MONTH)) == expected


@pytest.mark.parametrize(
    ("mode", "tickers"), [("append", "APRIL3 GONE3 X3"), ("replace", "APRIL3 X3")]
)
def test_refresh_appends_to_or_replaces_current_month_picks(
    spark, store, mode, tickers
):
    saving.append_picks(
        store, make_picks_df(spark, [("2024-04", "A", "APRIL3"), (MONTH, "A", "GONE3")])
    )
    loading.refresh_current_month(
        store, fetches(spark, ("", 200, ("A", "X3"))), MONTH, mode
    )
    assert stored_tickers(store) == tickers


def test_loads_with_no_portfolios_fail_without_writing(spark, store):
    pages_df = fetches(
        spark,
        ("", 503, ("A", "X3")),
        ("", 200),
        ("/historico/5/2024", 404, ("A", "X3")),
    )
    with pytest.raises(loading.NoPortfoliosError):
        loading.refresh_current_month(store, pages_df, MONTH)
    with pytest.raises(loading.NoPortfoliosError):
        loading.backfill_history(store, pages_df, "all", MONTH)
    assert not Path(store.path).exists()


@pytest.mark.parametrize(
    ("typed", "month"), [("all", "2022-01"), ("2023", "2023-01"), ("2024-5", MONTH)]
)
def test_resolves_valid_start_month(spark, typed, month):
    assert loading.resolve_start_month(spark, typed, MONTH) == month


@pytest.mark.parametrize(
    ("typed", "reason"),
    [("ontem", "malformed"), ("2024-03-01", "malformed"), ("2024-13", "no_such_month")]
    + [("2021", "too_early"), ("2024-06", "in_the_future")],
)
def test_backfill_rejects_invalid_start_month(spark, store, typed, reason):
    with pytest.raises(ValueError, match=reason):
        loading.backfill_history(store, fetches(spark), typed, MONTH)


def test_backfill_skips_stored_months_and_retries_failed_ones(spark, store, stopping):
    saving.append_picks(store, make_picks_df(spark, [("2024-04", "A", "FINAL3")]))
    pages = [
        ("/historico/1/2024", 200, ("A", "EARLY3")),
        ("/historico/2/2024", 200, ("A", "FEB3")),
        ("/historico/3/2024", 500, ("A", "STALE3")),
        ("/historico/4/2024", 200, ("A", "LATE3")),
        ("/historico/5/2024", 200, ("A", "NOW3")),
    ]
    with stopping():
        loading.backfill_history(store, fetches(spark, *pages), "2024-02", MONTH)
    assert stored_tickers(store) == "FINAL3"
    loading.backfill_history(store, fetches(spark, *pages), "2024-02", MONTH)
    assert stored_tickers(store) == "FEB3 FINAL3 NOW3"
    pages.append(("/historico/3/2024", 200, ("A", "MARCH3")))
    loading.backfill_history(store, fetches(spark, *pages), "2024-02", MONTH)
    assert stored_tickers(store) == "FEB3 FINAL3 MARCH3 NOW3 NOW3"
    assert collect_rows(loading.read_published_report(store, MONTH)) == [
        (MONTH, 1, "NOW3", 1, 0, 1, "(UNANIMIDADE)", "")
    ]


def test_backfill_parses_older_pages_only_when_latest_is_empty(
    spark, store, tmp_path, monkeypatch
):
    parse_count = spark.sparkContext.accumulator(0)
    scanned_file_counts = set()
    original_broker_blocks = markup.broker_blocks
    original_best_pages = loading.best_pages

    def broker_blocks_spy(html, **layout):
        parse_count.add(1)
        return original_broker_blocks(html, **layout)

    def best_pages_spy(attempts_df, layout):
        scan = attempts_df._jdf.queryExecution().sparkPlan().collectLeaves().head()
        scanned_file_counts.add(scan.selectedPartitions().totalNumberOfFiles())
        return original_best_pages(attempts_df, layout)

    monkeypatch.setattr(markup, "broker_blocks", broker_blocks_spy)
    monkeypatch.setattr(loading, "best_pages", best_pages_spy)
    non_empty_pages = [
        (f"/historico/{month}/2024", 200, ("A", "X3")) for month in (5, 5, 5, 4, 1, 1)
    ]
    pages_df = fetches(spark, *non_empty_pages, ("/historico/4/2024", 200))
    for predicate in ("url LIKE '%/1/2024'", "url NOT LIKE '%/1/2024'"):
        pages_df.filter(predicate).coalesce(1).write.mode("append").parquet(
            str(tmp_path / "archive")
        )
    archive_df = read_files(spark, str(tmp_path / "archive"), "portfolio_pages")
    outcomes_df = loading.backfill_history(store, archive_df, "2024-03", MONTH).select(
        "outcome", "attempts", "fetch_id"
    )
    assert parse_count.value == 3 and scanned_file_counts == {1}
    assert_same_rows(
        outcomes_df, [("loaded", 3, 2), ("loaded", 2, 3), ("not_fetched", 0, None)]
    )


def test_empty_backfill_reports_outcomes_in_error(spark, store):
    pages_df = fetches(
        spark,
        ("/historico/4/2024", 200),
        ("/historico/4/2024", 500),
        ("/historico/5/2024", 404),
    )
    with pytest.raises(loading.NoPortfoliosError) as exc_info:
        loading.backfill_history(store, pages_df, "2024-04", MONTH)
    expected = [
        (SITE, "2024-04", "empty", 2, 0, 200, 0),
        (SITE, MONTH, "failed", 1, 2, 404, 0),
    ]
    assert_same_rows(exc_info.value.outcomes, expected)


def test_requests_are_processed_exactly_once_across_interruptions(
    spark, store, stopping
):
    pages_df = fetches(
        spark, ("", 200, ("A", "BASE3")), ("/historico/4/2024", 200, ("A", "APRIL3"))
    )
    queue = [
        (1, SITE, "2030"),
        (2, f"{SITE}/", "2024-04"),
        (3, SITE, None),
        (4, SITE, "2024-04"),
    ]
    for after in (False, True):
        with stopping(after):
            requests.run_load_requests(
                store, make_input_df(spark, "run_requests", queue[:3]), pages_df, MONTH
            )
    outcomes_df = requests.run_load_requests(
        store, make_input_df(spark, "run_requests", queue), pages_df, MONTH
    )
    expected = [
        (1, "rejected", 0, 0, 0),
        (2, "ok", 2, 1, 1),
        (3, "ok", 1, 1, 1),
        (4, "failed", 1, 0, 0),
    ]
    assert_same_rows(outcomes_df, expected)
    assert stored_tickers(store) == "APRIL3 BASE3"
    assert collect_rows(
        loading.read_published_report(store, MONTH).select("ticker")
    ) == [("BASE3",)]


def test_plan_fetches_stores_rejected_requests(spark, store):
    requests_df = make_input_df(
        spark, "run_requests", [(1, SITE, "2030"), (2, SITE, None)]
    )
    assert collect_rows(loading.plan_fetches(store, requests_df, MONTH)) == [
        (2, MONTH, SITE)
    ]
    assert collect_rows(store.read(tables.REJECTED_REQUESTS)) == [
        (1, SITE, "2030", "in_the_future")
    ]


def test_replay_applies_each_batch_exactly_once_including_late_arrivals(
    spark, store, stopping
):
    saving.append_picks(store, make_picks_df(spark, [("2024-01", "A", "old")]))
    batches = [call(1, 10, True, "a a"), call(2, 11, False, "")]
    for after in (False, True):
        with stopping(after):
            saving.replay_save_calls(
                store, make_input_df(spark, "portfolio_batches", batches)
            )
    for incoming_batch, expected in [
        (call(1, 10, True, "a a"), "a a old"),
        (call(3, 2, True, "b"), "a a b old"),
        (call(4, 5, False, "c"), "a a c"),
        (call(5, 4, True, "d"), "a a c"),
        (call(6, 5, True, "e"), "a a c e"),
    ]:
        batches.append(incoming_batch)
        saving.replay_save_calls(
            store, make_input_df(spark, "portfolio_batches", batches)
        )
        assert stored_tickers(store) == expected


IDEMPOTENT_JOBS = {
    "replace months": lambda store, read_table: saving.replace_loaded_months(
        store, batch_picks(read_table("portfolio_batches"))
    ),
    "upsert portfolios": lambda store, read_table: saving.upsert_portfolios(
        store, read_table("portfolio_batches")
    ),
    "resolve conflicts": lambda store, read_table: saving.resolve_site_conflicts(
        store, read_table("portfolio_pages")
    ),
    "load news": lambda store, read_table: saving.load_news_picks(
        store, read_table("article_pages")
    ),
    "refresh top tens": lambda store, read_table: upkeep.refresh_top_tens(
        store, batch_picks(read_table("portfolio_batches"))
    ),
    "compact": lambda store, read_table: upkeep.compact_picks(store),
    "merge volumes": lambda store, read_table: volumes.merge_liquidity(
        store, read_table("liquidity_feed")
    ),
    "upsert volumes": lambda store, read_table: volumes.upsert_liquidity(
        store, read_table("liquidity_feed")
    ),
}


@pytest.mark.parametrize("job", IDEMPOTENT_JOBS)
def test_job_is_atomic_and_idempotent(odd_store, odd, stopping, job):
    def snapshot_store():
        checked_tables = (tables.PICKS, tables.LIQUIDITY, tables.BROKEN_PICKS)
        return [
            sorted(collect_rows(odd_store.read(table)), key=repr)
            for table in checked_tables
        ]

    initial_state = snapshot_store()
    with stopping():
        IDEMPOTENT_JOBS[job](odd_store, odd)
    assert snapshot_store() == initial_state
    IDEMPOTENT_JOBS[job](odd_store, odd)
    first_run_state = snapshot_store()
    IDEMPOTENT_JOBS[job](odd_store, odd)
    assert snapshot_store() == first_run_state != initial_state


def test_compaction_accounts_for_every_row(odd_store, folders):
    compacted_rows = collect_rows(
        upkeep.compact_picks(odd_store).select(
            "broker", "ticker", "ref_month", "copies"
        )
    )
    assert_same_rows(odd_store.read(tables.PICKS), [row[:3] for row in compacted_rows])
    restored_rows = [
        row[:3] for row in compacted_rows for _ in range(row[3])
    ] + collect_rows(odd_store.read(tables.BROKEN_PICKS))
    assert_same_rows(restored_rows, read_table_rows(folders["odd"], "picks"))


def test_validation_stores_accepted_picks_and_raw_rejected_entries(spark, store):
    batches = [
        (
            1,
            at("2024-05-01"),
            MONTH,
            True,
            [("A", ["AAAA3", "aaaa3", "AAAA3"]), ("", ["BBBB3"])],
        ),
        (2, at("2024-05-01"), "5/2024", True, [("A", [])]),
    ]
    for incoming_batches in (batches[:1], batches, batches[1:]):
        saving.validate_portfolios(
            store, make_input_df(spark, "portfolio_batches", incoming_batches)
        )
    assert collect_rows(store.read(tables.ACCEPTED_PICKS)) == [
        (1, 1, 1, "A", "AAAA3", MONTH)
    ]
    assert sorted(collect_rows(store.read(tables.REJECTED_ENTRIES))) == [
        (1, 1, 2, "A", "aaaa3", MONTH, "bad_ticker", None),
        (1, 1, 3, "A", "AAAA3", MONTH, "repeated", None),
        (1, 2, 0, "", None, MONTH, "no_broker", '{"broker":"","tickers":["BBBB3"]}'),
        (2, 0, 0, None, None, "5/2024", "bad_month", '[{"broker":"A","tickers":[]}]'),
    ]


def test_liquidity_jobs_store_returned_rows(odd_store, odd):
    upserted_df = volumes.upsert_liquidity(odd_store, odd("liquidity_feed"))
    assert_same_rows(
        odd_store.read(tables.LIQUIDITY),
        upserted_df.select("ticker", "avg_daily_volume"),
    )
    measured_df = volumes.measure_liquidity(odd_store, odd("stock_trades"), "2026-08")
    assert_same_rows(
        odd_store.read(tables.LIQUIDITY),
        measured_df.select("ticker", "avg_daily_volume"),
    )


def test_refresh_top_tens_rewrites_only_affected_partitions(spark, odd_store):
    upkeep.publish_top_tens(odd_store)
    initial_partitions = set(odd_store.latest().folders(tables.TOP_TENS.name))
    new_picks_df = make_picks_df(
        spark, [("2026-05", f"Nova {n}", "NEW3") for n in range(30)]
    )
    upkeep.refresh_top_tens(odd_store, new_picks_df)
    changed_partitions = initial_partitions ^ set(
        odd_store.latest().folders(tables.TOP_TENS.name)
    )
    assert {Path(folder).name for folder in changed_partitions} == {"part=2026-05"}
    first_run_rows = collect_rows(odd_store.read(tables.TOP_TENS))
    assert ("2026-05", 1, "NEW3", 30, 0) in first_run_rows
    upkeep.refresh_top_tens(odd_store, new_picks_df)
    assert_same_rows(odd_store.read(tables.TOP_TENS), first_run_rows)


def test_restated_labels_match_full_recompute(odd_store, odd):
    upkeep.publish_changes(odd_store)
    late_picks_df = batch_picks(odd("portfolio_batches"))
    assert (
        upkeep.restate_changes(odd_store, late_picks_df)
        .filter("new_status IS NULL")
        .count()
        > 0
    )
    assert_same_rows(
        odd_store.read(tables.CHANGES),
        compute_change_labels(odd_store.read(tables.PICKS)),
    )
    assert upkeep.restate_changes(odd_store, late_picks_df).count() == 0


def test_retry_after_interruption_preserves_corrections_without_duplicating_picks(
    spark, store, stopping
):
    saving.append_picks(store, make_picks_df(spark, [(MONTH, "A", "X3")]))
    upkeep.publish_changes(store)
    late_picks_df = make_picks_df(spark, [("2024-04", "A", "X3")])
    with stopping(after=True):
        upkeep.restate_changes(store, late_picks_df)
    upkeep.restate_changes(store, late_picks_df)
    assert stored_tickers(store) == "X3 X3"
    expected = [
        (2, "2024-04", "A", "X3", None, "Entrada"),
        (2, MONTH, "A", "X3", "Entrada", "Manutenção"),
    ]
    assert_same_rows(store.read(tables.CORRECTIONS), expected)
