"""A `foreachBatch` sink that writes a stream to a store.

Each micro-batch is one atomic store update. Spark may replay a micro-batch after a restart, so every
job's batch handler is idempotent: reprocessing rows leaves the store unchanged. Together,
these give exactly-once results.

No job sets a watermark, because rows must be counted however late they arrive. Streaming state could
therefore never be evicted, so row-level state is kept in tables instead. Their months are subpartitioned
by hash bucket or day, and a micro-batch reads and rewrites only the subpartitions it can affect.
"""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pickrank.plans.lineage import materialize, short_lived_results
from pickrank.sources.store import Store, Update, collect_partition_names
from pickrank.sources.tables import UNDATED, Table

# Number of hash buckets for a stream's tables. It is read on the first run and fixed from then on.
BUCKETS_SETTING = "spark.pickrank.streamBuckets"
DEFAULT_BUCKETS = 8

LIVE_MONTHS = 3


def start_update_stream(
    df: DataFrame,
    store: Store,
    stream_name: str,
    batch_handler: Callable[[Update, DataFrame], object],
    every: str | None,
) -> StreamingQuery:
    """Apply `batch_handler` to each micro-batch's new or changed rows, resuming from the `stream_name` checkpoint.

    With a trigger interval such as `every="5 minutes"`, the stream keeps running. Without one, it
    processes the available data and stops.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with short_lived_results(store.spark), store.update() as update:
            # Run the handler in the store's session, since the stream's may have adaptive query execution disabled.
            batch_handler(update, materialize(batch_df, store.spark))

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{store.path}/_streams/{stream_name}")
        .foreachBatch(process_batch)
        .trigger(**trigger)
        .start()
    )


def with_hash_buckets(update: Update, table: Table, column: str) -> Table:
    """Return the table definition subpartitioned into hash buckets on `column`."""
    configured_buckets = int(
        update.store.spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS))
    )
    return replace(
        table,
        piece=f"pmod(xxhash64({column}), {update.notes(table).setdefault('buckets', configured_buckets)})",
    )


def subpartition_recent_months(
    update: Update, table: Table, first_batch: DataFrame
) -> Table:
    """Return the table definition subpartitioned only from the last `LIVE_MONTHS` months of its first batch onward.

    The first micro-batch may backfill years of history, which rarely changes and is best stored in few files.
    """
    metadata = update.notes(table)
    if not update.written_partitions(table):
        metadata["live_from"] = min(
            sorted(collect_partition_names(first_batch) - {UNDATED})[-LIVE_MONTHS:],
            default="",
        )
    return replace(
        table, piece=f"IF(ref_month < '{metadata['live_from']}', NULL, {table.piece})"
    )


def subpartition_like(table: Table, reference_table: Table) -> Table:
    """Return the table definition subpartitioned like `reference_table`, so that their partition names match."""
    return replace(table, piece=reference_table.piece)
