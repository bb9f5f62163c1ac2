"""Streaming jobs for fetched portfolio pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pickrank.functions.months import FIRST_MONTH, month_of
from pickrank.functions.urls import host_of, is_http_error
from pickrank.jobs.loading import validate_month, open_months
from pickrank.operators.batches import flatten_portfolios
from pickrank.operators.pages import (
    FETCH_ORDER,
    SNAPSHOT_KEY,
    Layout,
    pages_with_portfolios,
    scan_pages,
)
from pickrank.plans.joins import get_shuffle_partitions
from pickrank.plans.ranking import latest_per_group
from pickrank.sources.store import (
    Store,
    Update,
    month_part,
    partition_name,
    collect_partition_names,
)
from pickrank.sources.tables import FETCH_HEALTH, PICKS, SNAPSHOTS
from pickrank.streaming.sink import (
    subpartition_like,
    with_hash_buckets,
    start_update_stream,
)


def stream_refresh(
    store: Store,
    fetches: DataFrame,
    current_month: str,
    layout: Layout = Layout(),
    every: str | None = None,
) -> StreamingQuery:
    """Keep the store's open months in sync with the latest snapshot of each site.

    Open months are the current month and any missing from the store on the first run. They are persisted,
    so a restart does not treat a partially loaded month as complete. Each `current_month` gets its
    own stream. Snapshots are persisted too, so a late-arriving older page never overwrites a newer one.
    """
    validate_month(current_month)
    stream_name = f"refresh-{current_month}"
    with store.update() as initial_update:
        metadata = initial_update.notes(SNAPSHOTS)
        if stream_name not in metadata:
            metadata[stream_name] = open_months(
                initial_update, FIRST_MONTH, current_month
            )
    pages = scan_pages(fetches).filter(F.col("ref_month").isin(metadata[stream_name]))
    # A micro-batch may be a single file, and parsing costs far more than the shuffle that parallelizes it.
    pages = pages.repartition(get_shuffle_partitions(pages), "fetch_id")
    return start_update_stream(
        pages_with_portfolios(pages, layout),
        store,
        stream_name,
        _upsert_site_snapshots,
        every,
    )


def _upsert_site_snapshots(update: Update, pages: DataFrame) -> None:
    """Upsert the latest site snapshots, rewriting only the affected buckets. Stale or duplicate pages are ignored."""
    snapshots_table = with_hash_buckets(update, SNAPSHOTS, "site")

    def get_latest_snapshots(partitions: set[str]) -> DataFrame:
        stored = update.read(snapshots_table, partitions).withColumn(
            "is_stored", F.lit(True)
        )
        incoming = pages.filter(
            partition_name(snapshots_table).isin(*partitions)
        ).withColumn("is_stored", F.lit(False))
        return latest_per_group(
            stored.unionByName(incoming), SNAPSHOT_KEY, [*FETCH_ORDER, "is_stored"]
        )

    changed_partitions = collect_partition_names(pages, snapshots_table)
    if overlapping := changed_partitions & update.written_partitions(snapshots_table):
        changed_partitions = changed_partitions - overlapping | collect_partition_names(
            get_latest_snapshots(overlapping).filter("NOT is_stored"), snapshots_table
        )
    update.replace_partitions(
        snapshots_table, get_latest_snapshots(changed_partitions), changed_partitions
    )

    # Overwrite the whole month if this stream has not populated it yet or another job has written to it.
    picks_partitions = update.written_partitions(PICKS)
    bucketed_months = set(map(month_part, picks_partitions)) - picks_partitions
    stale_partitions = {
        name if month_part(name) in bucketed_months else month_part(name)
        for name in changed_partitions
    }
    picks = flatten_portfolios(update.read(snapshots_table, stale_partitions))
    update.replace_partitions(
        subpartition_like(PICKS, snapshots_table), picks, stale_partitions
    )


def weekly_fetch_health(fetches: DataFrame) -> DataFrame:
    """Aggregate fetch counts, failures by type and bytes received per host and week (starting Monday)."""
    fetch_date = F.col("fetched_at").cast("date")
    body_size = F.coalesce(F.length("body"), F.lit(0))
    is_error = is_http_error(F.col("http_status"))
    by_host_week = fetches.groupBy(
        host_of(F.col("url")).alias("host"),
        (fetch_date - F.weekday(fetch_date)).alias("week_start"),
    )
    return by_host_week.agg(
        F.count("*").alias("fetches"),
        F.count_if(F.isnull("http_status")).alias("no_answer"),
        F.count_if(is_error).alias("http_errors"),
        F.count_if(~is_error & (body_size == 0)).alias("empty_bodies"),
        F.sum(body_size).alias("body_bytes"),
    )


def stream_fetch_health(
    store: Store, fetches: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain the table of `weekly_fetch_health` metrics. Running counts are kept in streaming state."""

    def upsert_metrics(update: Update, weekly_metrics: DataFrame) -> None:
        metrics_with_month = weekly_metrics.withColumn(
            "ref_month", month_of(F.col("week_start"))
        )
        update.merge(FETCH_HEALTH, metrics_with_month, ["host", "week_start"])

    return start_update_stream(
        weekly_fetch_health(fetches), store, "fetch-health", upsert_metrics, every
    )
