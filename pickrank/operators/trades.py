"""Compute traded values, closing prices and returns from raw trades."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pickrank.functions.months import month_to_index, month_of


def filter_valid_trades(trades: DataFrame) -> DataFrame:
    """Return trades with a non-null ticker and a positive price and size, including redelivered duplicates."""
    return trades.filter(
        F.col("ticker").isNotNull() & (F.col("price_cents") > 0) & (F.col("shares") > 0)
    )


def deduplicate_valid_trades(trades: DataFrame) -> DataFrame:
    """Deduplicate valid trades on all columns, since a redelivered trade is an exact duplicate."""
    return filter_valid_trades(trades).distinct()


def trade_value() -> Column:
    """Return a trade's value in cents, as a decimal wide enough to avoid overflow."""
    return F.col("price_cents").cast("decimal(19, 0)") * F.col("shares").cast(
        "decimal(19, 0)"
    )


def add_to_daily_values(daily_values: DataFrame, new_trades: DataFrame) -> DataFrame:
    """Merge new trades into each ticker's daily `trades` count, `value_cents` and `last_trade`."""
    increments = new_trades.select(
        "ticker",
        F.col("traded_at").cast("date").alias("trade_date"),
        F.lit(1).alias("trades"),
        trade_value().alias("value_cents"),
        F.struct("traded_at", "trade_id", "price_cents").alias("last_trade"),
    )
    return (
        increments.union(daily_values.select(increments.columns))
        .groupBy("ticker", "trade_date")
        .agg(
            F.sum("trades").alias("trades"),
            F.sum("value_cents").alias("value_cents"),
            F.max("last_trade").alias("last_trade"),
        )
    )


def monthly_returns(trades: DataFrame) -> DataFrame:
    """Compute each ticker's `gross_return`: its monthly close divided by the previous calendar month's close."""
    monthly_closes = (
        filter_valid_trades(trades)
        .groupBy("ticker", month_of(F.col("traded_at")).alias("ref_month"))
        .agg(F.max_by("price_cents", F.struct("traded_at", "trade_id")).alias("close"))
    )
    previous_month_window = (
        Window.partitionBy("ticker")
        .orderBy(month_to_index(F.col("ref_month")))
        .rangeBetween(-1, -1)
    )
    returns = monthly_closes.withColumn(
        "gross_return", F.col("close") / F.max("close").over(previous_month_window)
    )
    return returns.drop("close").filter(F.col("gross_return").isNotNull())
