"""Streaming jobs for trades and volume measurements."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pickrank.functions.months import month_of
from pickrank.jobs.upkeep import append_unseen_rows
from pickrank.operators.liquidity import filter_valid_volumes, volume_versions
from pickrank.operators.trades import add_to_daily_values, filter_valid_trades
from pickrank.plans.joins import lookup_join
from pickrank.sources.store import (
    UNDATED,
    Store,
    Update,
    month_part,
    collect_partition_names,
)
from pickrank.sources.tables import DAILY_VALUES, FIGURES, SEEN_TRADES, VOLUME_VERSIONS
from pickrank.streaming.sink import (
    subpartition_like,
    subpartition_recent_months,
    with_hash_buckets,
    start_update_stream,
)


def stream_daily_traded_value(
    store: Store, trades: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain each ticker's daily trade count, traded value and closing price from deduplicated trades."""
    trades_with_month = filter_valid_trades(trades).withColumn(
        "ref_month", month_of(F.col("traded_at"))
    )
    return start_update_stream(
        trades_with_month, store, "daily-traded-value", _add_trades, every
    )


def _add_trades(update: Update, trades: DataFrame) -> None:
    state_table = subpartition_recent_months(
        update, replace(SEEN_TRADES, piece="day(trade_date)"), trades
    )
    new_trades, changed_partitions = append_unseen_rows(
        update,
        state_table,
        trades.withColumn("trade_date", F.to_date("traded_at")),
        ["trade_id"],
    )
    daily_values = add_to_daily_values(
        update.read(DAILY_VALUES, changed_partitions), new_trades
    )
    values_with_month = daily_values.withColumn(
        "ref_month", month_of(F.col("trade_date"))
    )
    update.replace_partitions(
        subpartition_like(DAILY_VALUES, state_table),
        values_with_month,
        changed_partitions,
    )


def stream_liquidity_history(
    store: Store, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain the SCD Type 2 table `volume_versions`. A late measurement may split a version or merge two."""
    feed_with_month = filter_valid_volumes(feed).withColumn(
        "ref_month", month_of(F.col("measured_at"))
    )
    return start_update_stream(
        feed_with_month, store, "liquidity-history", _update_liquidity_history, every
    )


def _update_liquidity_history(update: Update, figures: DataFrame) -> None:
    """Recompute the versions that had not ended before their ticker's earliest new measurement.

    Versions are partitioned by end month and ticker hash bucket, so older history
    and other buckets are never read.
    """
    state_table = subpartition_recent_months(
        update, with_hash_buckets(update, FIGURES, "ticker"), figures
    )
    new_measurements, changed_partitions = append_unseen_rows(
        update, state_table, figures, ["update_id"]
    )
    if not changed_partitions:
        return
    earliest_by_ticker = new_measurements.groupBy("ticker").agg(
        F.min("measured_at").alias("since")
    )
    months = F.lit(
        sorted({UNDATED, *map(month_part, update.written_partitions(FIGURES))})
    )
    affected_ticker_months = earliest_by_ticker.withColumn(
        "ref_month", F.explode(months)
    ).filter(F.col("ref_month") >= month_of(F.col("since")))
    affected_partitions = collect_partition_names(affected_ticker_months, state_table)
    stored_versions = lookup_join(
        update.read(VOLUME_VERSIONS, affected_partitions),
        earliest_by_ticker,
        ["ticker"],
    )
    is_affected = F.expr(
        "since IS NOT NULL AND (valid_to IS NULL OR valid_to >= since)"
    )

    # Seed the recomputation with the version in effect at the time, instead of rereading earlier measurements.
    effective_versions = stored_versions.filter(is_affected).filter(
        "valid_from < since"
    )
    seed_measurements = effective_versions.selectExpr(
        "ticker", "valid_from AS measured_at", "avg_daily_volume", "0L AS update_id"
    )
    later_measurements = lookup_join(
        update.read(FIGURES, affected_partitions), earliest_by_ticker, ["ticker"]
    ).filter("measured_at >= since")
    recomputed_versions = volume_versions(
        seed_measurements.union(later_measurements.select(seed_measurements.columns))
    )
    versions = recomputed_versions.union(
        stored_versions.filter(~is_affected).select(recomputed_versions.columns)
    )
    versions_with_month = versions.withColumn("ref_month", month_of(F.col("valid_to")))
    update.replace_partitions(
        subpartition_like(VOLUME_VERSIONS, state_table),
        versions_with_month,
        affected_partitions,
    )
