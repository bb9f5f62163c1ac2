"""Traded volumes used as ranking tiebreakers, derived from a volume feed or from raw trades."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickrank.functions.months import in_month_range, shift_month
from pickrank.operators.trades import deduplicate_valid_trades, trade_value
from pickrank.plans.ordering import with_adjacent_value
from pickrank.plans.ranking import latest_per_group

VOLUME_UPDATE_ORDER = ["measured_at", "update_id"]


def filter_valid_volumes(feed: DataFrame) -> DataFrame:
    """Return the feed rows with a non-null ticker and a non-negative volume."""
    return feed.filter(F.col("ticker").isNotNull() & (F.col("avg_daily_volume") >= 0))


def get_new_ticker_volumes(liquidity: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the first volume received, valid or not, for each ticker missing from `liquidity`."""
    updates_by_ticker = feed.filter(F.col("ticker").isNotNull()).groupBy("ticker")
    first_volumes = updates_by_ticker.agg(
        F.min_by("avg_daily_volume", "update_id").alias("avg_daily_volume")
    )
    return first_volumes.join(liquidity, "ticker", "left_anti")


def upsert_latest_volumes(liquidity: DataFrame, feed: DataFrame) -> DataFrame:
    """Upsert each ticker's latest valid volume into `liquidity`, adding its `update_id` and the `action` taken."""
    latest = latest_per_group(
        filter_valid_volumes(feed), ["ticker"], VOLUME_UPDATE_ORDER
    )
    existing = liquidity.select(
        "ticker", F.col("avg_daily_volume").alias("stored"), F.lit(True).alias("known")
    )
    volume = F.coalesce("avg_daily_volume", "stored")
    action = (
        F.when(F.col("known").isNull(), "inserted")
        .when(volume.eqNullSafe(F.col("stored")), "unchanged")
        .otherwise("updated")
    )
    return existing.join(latest, "ticker", "full").select(
        "ticker", volume.alias("avg_daily_volume"), "update_id", action.alias("action")
    )


def volumes_from_trades(
    trades: DataFrame, current_month: str, lookback_months: int = 12
) -> DataFrame:
    """Compute each ticker's mean traded value per market day over the `lookback_months` before `current_month`.

    A market day is a date with any valid trade, so days on which a ticker did not trade count as zero.
    The mean is computed exactly and rounded down to whole currency units.
    """
    in_period = in_month_range(
        F.col("traded_at"),
        shift_month(current_month, -lookback_months),
        shift_month(current_month, -1),
    )
    daily_totals = (
        deduplicate_valid_trades(trades.filter(in_period))
        .groupBy("ticker", F.col("traded_at").cast("date").alias("trade_date"))
        .agg(F.sum(trade_value()).alias("cents"))
    )
    totals = daily_totals.groupBy("ticker").agg(
        F.count("*").alias("days_traded"), F.sum("cents").alias("cents")
    )
    return totals.withColumn(
        "market_days", daily_totals.select(F.count_distinct("trade_date")).scalar()
    ).selectExpr(
        "ticker", "days_traded", "cents DIV (100 * market_days) AS avg_daily_volume"
    )


def volume_versions(feed: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each ticker's volume; `valid_to` is null for the current version.

    Updates with the same timestamp are deduplicated to the last one received. An update that leaves
    the volume unchanged does not create a version.
    """
    updates = (
        filter_valid_volumes(feed)
        .groupBy("ticker", F.col("measured_at").alias("valid_from"))
        .agg(F.max_by("avg_daily_volume", "update_id").alias("avg_daily_volume"))
    )
    with_previous = with_adjacent_value(
        updates, ["ticker"], ["valid_from"], "avg_daily_volume", "earlier"
    )
    changes = with_previous.filter(
        ~F.col("avg_daily_volume").eqNullSafe(F.col("earlier"))
    ).drop("earlier")
    versions = with_adjacent_value(
        changes, ["ticker"], ["valid_from"], "valid_from", "valid_to", ahead=True
    )
    return versions.select("ticker", "valid_from", "valid_to", "avg_daily_volume")
