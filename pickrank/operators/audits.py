"""Data quality checks for stored picks and audits of the rankings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pickrank.functions.months import is_valid_month
from pickrank.functions.names import is_known_broker, is_ticker
from pickrank.operators.consensus import TOP_N, rank_votes, count_ticker_votes
from pickrank.operators.picks import (
    PICK_KEY,
    filter_valid_picks,
    build_month_calendar,
    get_portfolio_keys,
)


def picks_quality(picks: DataFrame) -> DataFrame:
    """Count rows, duplicates, missing broker names and malformed tickers per raw `ref_month`, including null."""
    row_count = F.col("copies")
    return (
        picks.groupBy(PICK_KEY)
        .agg(F.count("*").alias("copies"))
        .groupBy("ref_month")
        .agg(
            is_valid_month(F.col("ref_month")).alias("valid_month"),
            F.sum(row_count).alias("pick_rows"),
            F.sum(row_count - 1).alias("repeated_rows"),
            F.sum(
                F.when(is_known_broker(F.col("broker")), 0).otherwise(row_count)
            ).alias("nameless_rows"),
            F.sum(F.when(is_ticker(F.col("ticker")), 0).otherwise(row_count)).alias(
                "odd_ticker_rows"
            ),
        )
    )


def liquidity_gaps(picks: DataFrame, liquidity: DataFrame, n: int = TOP_N) -> DataFrame:
    """Report picked tickers with missing or non-positive volume, with their vote totals and months in the top `n`.

    These tickers lose every volume tiebreak.
    """
    votes = count_ticker_votes(picks)
    totals = votes.groupBy("ticker").agg(
        F.count("*").alias("months"), F.sum("votes").alias("total_votes")
    )
    top_n_counts = (
        rank_votes(votes, liquidity, n)
        .groupBy("ticker")
        .agg(F.count("*").alias("top_ten_months"))
    )
    volume = F.col("avg_daily_volume")
    reason = (
        F.when(F.isnull("known"), "absent")
        .when(volume.isNull(), "unknown")
        .when(volume <= 0, "not_positive")
    )
    return (
        totals.join(liquidity.withColumn("known", F.lit(True)), "ticker", "left")
        .select("ticker", reason.alias("reason"), "months", "total_votes")
        .filter(F.isnotnull("reason"))
        .join(top_n_counts, "ticker", "left")
        .fillna({"top_ten_months": 0})
    )


def missing_publishers(picks: DataFrame, lookback_months: int = 3) -> DataFrame:
    """Find brokers with no portfolio in a stored month that had one in the prior `lookback_months` stored months."""
    calendar = F.broadcast(build_month_calendar(picks).select("ref_month", "position"))
    broker_window = Window.partitionBy("broker").orderBy("position")
    gaps = (
        get_portfolio_keys(filter_valid_picks(picks))
        .join(calendar, "ref_month")
        .select(
            "broker",
            "position",
            F.col("ref_month").alias("last_month"),
            F.lead("ref_month").over(broker_window).alias("back_month"),
            F.least(
                F.lead("position").over(broker_window) - F.col("position") - 1,
                F.lit(lookback_months),
            ).alias("gap"),
        )
        .filter(F.col("gap") > 0)
    )
    return (
        gaps.withColumn("months_missed", F.explode(F.sequence(F.lit(1), "gap")))
        .withColumn("position", F.col("position") + F.col("months_missed"))
        .join(calendar, "position")
        .select("ref_month", "broker", "last_month", "months_missed", "back_month")
    )


def tiebreak_audit(picks: DataFrame, liquidity: DataFrame, n: int = TOP_N) -> DataFrame:
    """Report which sort key ranked each top-`n` ticker above the next, and how many tickers share its vote count."""
    votes = count_ticker_votes(picks)
    ties = votes.groupBy("ref_month", "votes").agg(F.count("*").alias("tied_tickers"))
    rank_window = Window.partitionBy("ref_month").orderBy("rank")
    decided_by = (
        F.when(F.col("next.votes") != F.col("votes"), "votes")
        .when(F.col("next.tiebreak_volume") != F.col("tiebreak_volume"), "volume")
        .when(F.isnotnull("next"), "ticker")
    )
    return (
        rank_votes(votes, liquidity, n + 1)
        .withColumn(
            "next",
            F.lead(F.struct("ticker", "votes", "tiebreak_volume")).over(rank_window),
        )
        .filter(F.col("rank") <= n)
        .join(ties, ["ref_month", "votes"], "left")
        .withColumns({"next_ticker": F.col("next.ticker"), "decided_by": decided_by})
        .select(
            "ref_month",
            "rank",
            "ticker",
            "votes",
            "next_ticker",
            "decided_by",
            "tied_tickers",
        )
    )
