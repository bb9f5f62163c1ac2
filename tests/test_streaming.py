"""Streaming output in the store must not depend on arrival order, batch boundaries or restarts."""

import os

import pyarrow.parquet as pq
import pytest

from pickrank.jobs.saving import append_picks
from pickrank.queries.trial import create_trial_store
from pickrank.sources import tables
from pickrank.sources.inputs import stream_files, stream_input
from pickrank.streaming import market, pages, portfolios
from tests.helpers import (
    assert_same_rows,
    at,
    make_picks_df,
    collect_rows,
    read_table_rows,
)
from tests.made_up import arrow_table, render_portfolio_page


def refresh(store, fetches):
    return pages.stream_refresh(store, fetches, "2026-08")


# Maps each streaming job to its input table and the tables it maintains.
STREAMS = {
    refresh: ("portfolio_pages", [tables.PICKS]),
    pages.stream_fetch_health: ("portfolio_pages", [tables.FETCH_HEALTH]),
    portfolios.stream_consensus: (
        "portfolio_batches",
        [tables.LIVE_TOP_TENS, tables.VOTES],
    ),
    portfolios.stream_portfolio_changes: (
        "portfolio_batches",
        [tables.LIVE_CHANGES, tables.LATEST_PICKS],
    ),
    market.stream_liquidity_history: (
        "liquidity_feed",
        [tables.VOLUME_VERSIONS, tables.FIGURES],
    ),
    market.stream_daily_traded_value: (
        "stock_trades",
        [tables.DAILY_VALUES, tables.SEEN_TRADES],
    ),
}


class Inbox:
    """A file-source input directory for one streaming job."""

    def __init__(self, store, job, base_dir):
        self.store = store
        self.job = job
        self.folder = base_dir / "inbox"
        self.table = STREAMS[job][0]
        self.folder.mkdir()

    def deliver(self, rows):
        file_index = len(list(self.folder.iterdir()))
        pq.write_table(
            arrow_table(self.table, rows), self.folder / f"{file_index}.parquet"
        )
        return self

    def stream(self):
        return stream_files(
            self.store.spark, str(self.folder), self.table, files_per_batch=1
        )

    def run(self):
        self.job(self.store, self.stream()).awaitTermination()


@pytest.mark.parametrize("job", STREAMS)
def test_incremental_runs_with_restarts_match_single_run(
    spark, folders, tmp_path, stopping, job
):
    source, output_tables = STREAMS[job]
    baseline, incremental = (
        create_trial_store(spark, folders["odd"], tables.PICKS, tables.LIQUIDITY)
        for _ in range(2)
    )
    job(baseline, stream_input(spark, folders["odd"], source)).awaitTermination()

    inbox = Inbox(incremental, job, tmp_path)
    rows = read_table_rows(folders["odd"], source)
    inbox.deliver(rows[3::4]).deliver([]).run()
    with stopping(after=True):
        inbox.deliver(rows[1::4]).run()
    inbox.deliver(rows[2::4]).run()
    with stopping():
        inbox.deliver(rows[::4]).run()
    inbox.run()

    for table in output_tables:
        assert_same_rows(incremental.read(table), baseline.read(table))


def test_refresh_updates_month_after_restart_and_ignores_stale_pages(store, tmp_path):
    def make_fetch_rows(fetch_id, day, ticker):
        body = render_portfolio_page(("A", ticker)).encode()
        return [
            (
                fetch_id,
                "https://a.example/historico/3/2024",
                at(f"2026-08-{day}"),
                200,
                body,
            )
        ]

    inbox = Inbox(store, refresh, tmp_path)
    for rows, ticker in [
        (make_fetch_rows(1, 11, "B3"), "B3"),
        (make_fetch_rows(2, 12, "C3"), "C3"),
        (make_fetch_rows(3, 10, "A3"), "C3"),
    ]:
        inbox.deliver(rows).run()
        assert collect_rows(store.read(tables.PICKS)) == [("A", ticker, "2024-03")]


def test_late_liquidity_records_split_and_merge_versions(store, tmp_path):
    january, february, march = (at(f"2024-0{month}-01") for month in (1, 2, 3))
    merged_versions = [("X", january, None, 5)]
    split_versions = [
        ("X", january, february, 5),
        ("X", february, march, 7),
        ("X", march, None, 5),
    ]
    inbox = Inbox(store, market.stream_liquidity_history, tmp_path)
    for rows, expected in [
        ([(1, "X", 5, january), (2, "X", 5, march)], merged_versions),
        ([(3, "X", 7, february)], split_versions),
        ([(4, "X", 5, february)], merged_versions),
    ]:
        inbox.deliver(rows).run()
        assert_same_rows(store.read(tables.VOLUME_VERSIONS).drop("ref_month"), expected)


def test_traded_value_exceeding_64_bits_is_stored_exactly(store, tmp_path):
    trade = (1, "X", at("2024-01-02"), 2**62, 2**62)
    Inbox(store, market.stream_daily_traded_value, tmp_path).deliver([trade]).run()
    assert collect_rows(
        store.read(tables.DAILY_VALUES).select("trades", "value_cents")
    ) == [(1, 2**124)]


def test_ingests_new_file_with_old_modification_time(store, tmp_path):
    inbox = Inbox(store, pages.stream_fetch_health, tmp_path)
    fetch = ("https://a.example/x", at("2024-01-02"), 200, b"")
    inbox.deliver([(1, *fetch)]).run()
    inbox.deliver([(2, *fetch)])
    os.utime(inbox.folder / "1.parquet", (1e9, 1e9))
    inbox.run()
    assert collect_rows(store.read(tables.FETCH_HEALTH).select("fetches")) == [(2,)]


def test_running_stream_ingests_new_files(store, tmp_path):
    inbox = Inbox(store, pages.stream_fetch_health, tmp_path)
    query = pages.stream_fetch_health(store, inbox.stream(), every="1 second")
    try:
        for count in (1, 2):
            inbox.deliver(
                [(count, "https://a.example/x", at("2024-01-02"), None, None)]
            )
            query.processAllAvailable()
            assert collect_rows(
                store.read(tables.FETCH_HEALTH).select("host", "no_answer")
            ) == [("a.example", count)]
    finally:
        query.stop()


def partitions_changed_by(inbox, rows):
    """Ingest the rows and return the names of the added or rewritten partitions, by table."""
    before = inbox.store.latest()
    inbox.deliver(rows).run()
    after = inbox.store.latest()
    changed = {
        name: set(before.folders(name)) ^ set(after.folders(name))
        for name in after.tables
    }
    return {
        name: {path.rpartition("=")[2] for path in paths}
        for name, paths in changed.items()
        if paths
    }


def count_changed_subpartitions(inbox, rows):
    """Ingest the rows and count the changed subpartitions per table. A full month partition counts as 100."""
    changed = partitions_changed_by(inbox, rows)
    return {
        name: sum(1 if "~" in partition else 100 for partition in partitions)
        for name, partitions in changed.items()
    }


def test_refresh_rewrites_only_affected_bucket_and_skips_stale_pages(
    spark, store, tmp_path
):
    def make_fetch_row(fetch_id, site, day):
        body = render_portfolio_page((f"B{site}", f"T{day}")).encode()
        return fetch_id, f"https://{site}.example", at(f"2026-08-{day}"), 200, body

    inbox = Inbox(store, refresh, tmp_path)
    inbox.deliver([make_fetch_row(site, site, 11) for site in range(30)]).run()
    assert count_changed_subpartitions(inbox, [make_fetch_row(30, 0, 10)]) == {}
    assert count_changed_subpartitions(inbox, [make_fetch_row(31, 0, 12)]) == {
        "picks": 1,
        "snapshots": 1,
    }
    append_picks(store, make_picks_df(spark, [("2026-08", "Stray", "X")]))
    inbox.deliver([make_fetch_row(32, 1, 12)]).run()
    expected = [
        (f"B{site}", "T12" if site < 2 else "T11", "2026-08") for site in range(30)
    ]
    assert_same_rows(store.read(tables.PICKS), expected)


def make_single_pick_batch(batch_id, broker, month, ticker):
    return (
        batch_id,
        at("2026-08-01"),
        f"2026-0{month}",
        True,
        [(f"B{broker}", [f"T{ticker}"])],
    )


# For each job: the initial rows, one new row, and the expected count of changed subpartitions per table.
INCREMENTAL_UPDATE_CASES = {
    portfolios.stream_consensus: (
        [make_single_pick_batch(n, n, 5, n) for n in range(30)],
        make_single_pick_batch(99, 0, 5, 1),
        {"seen_picks": 1, "votes": 1, "live_top_tens": 100},
    ),
    portfolios.stream_portfolio_changes: (
        [make_single_pick_batch(n, n // 3, 5 + n % 3, n) for n in range(90)],
        make_single_pick_batch(99, 0, 6, 99),
        {"latest_picks": 1, "live_changes": 2},
    ),
    market.stream_liquidity_history: (
        [(n, f"T{n // 3}", n, at(f"2026-0{5 + n % 3}-01")) for n in range(90)],
        (99, "T0", 99, at("2026-06-15")),
        {"figures": 1, "volume_versions": 3},
    ),
    market.stream_daily_traded_value: (
        [(n, "T", at(f"2026-05-{10 + n}"), 1, 1) for n in range(9)],
        (99, "T", at("2026-05-12"), 1, 1),
        {"seen_trades": 1, "daily_values": 1},
    ),
}


@pytest.mark.parametrize("job", INCREMENTAL_UPDATE_CASES)
def test_single_row_update_rewrites_only_affected_partitions(store, tmp_path, job):
    initial_rows, new_row, expected = INCREMENTAL_UPDATE_CASES[job]
    inbox = Inbox(store, job, tmp_path)
    inbox.deliver(initial_rows).run()
    assert count_changed_subpartitions(inbox, [new_row]) == expected
