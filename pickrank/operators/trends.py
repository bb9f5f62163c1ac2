"""Consensus trends across stored months. Months missing from the store are skipped."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pickrank.functions.labels import change_status
from pickrank.operators.changes import collect_months_held
from pickrank.operators.consensus import TOP_N, rank_votes, count_ticker_votes
from pickrank.operators.picks import filter_valid_picks, build_month_calendar


def _rankings_with_month_index(
    picks: DataFrame, liquidity: DataFrame, n: int
) -> DataFrame:
    """Return each valid month's ranking and `position`. The result is small enough for an unpartitioned window."""
    rankings = rank_votes(count_ticker_votes(filter_valid_picks(picks)), liquidity, n)
    return rankings.withColumn(
        "position", F.dense_rank().over(Window.orderBy("ref_month"))
    )


def consensus_moves(
    picks: DataFrame, liquidity: DataFrame, n: int = TOP_N
) -> DataFrame:
    """Return the tickers that entered, stayed in or left the ranking each month: the trades needed to track it."""
    next_month = F.max("ref_month").over(Window.orderBy("position").rangeBetween(1, 1))
    return (
        _rankings_with_month_index(picks, liquidity, n)
        .withColumn("next_month", next_month)
        .selectExpr(
            "ticker",
            "stack(2, ref_month, rank, NULL, next_month, NULL, rank) AS (ref_month, now, before)",
        )
        .filter(F.isnotnull("ref_month"))
        .groupBy("ref_month", "ticker")
        .agg(F.max("now").alias("rank"), F.max("before").alias("previous_rank"))
        .withColumn(
            "status", change_status(F.isnotnull("rank"), F.isnotnull("previous_rank"))
        )
    )


def consensus_streaks(
    picks: DataFrame, liquidity: DataFrame, n: int = TOP_N
) -> DataFrame:
    """Find each ticker's streaks of consecutive stored months in the ranking, and flag those that are ongoing."""
    appearance_number = F.row_number().over(
        Window.partitionBy("ticker").orderBy("position")
    )
    return (
        _rankings_with_month_index(picks, liquidity, n)
        .withColumn("is_latest", F.rank().over(Window.orderBy(F.desc("position"))) == 1)
        .withColumn("streak", F.col("position") - appearance_number)
        .groupBy("ticker", "streak")
        .agg(
            F.min("ref_month").alias("first_month"),
            F.max("ref_month").alias("last_month"),
            F.count("*").alias("months"),
            F.min("rank").alias("best_rank"),
            F.max("is_latest").alias("ongoing"),
        )
        .drop("streak")
    )


def vote_share_trend(picks: DataFrame, window_months: int = 3) -> DataFrame:
    """Compute each ticker's monthly vote share, with its rolling mean and distinct broker count over `window_months`.

    To count a broker once per window, each pick contributes to the broker count only until that broker
    picks the ticker again. Picks are pre-aggregated, so only the counts are exploded across windows.
    """
    calendar = F.broadcast(build_month_calendar(picks))
    next_positions = calendar.selectExpr(
        "ref_month AS next_month", "position AS next_position"
    )
    vote_counts = (
        collect_months_held(filter_valid_picks(picks))
        .select("ticker", "held", F.posexplode("held").alias("nth", "ref_month"))
        .groupBy(
            "ticker", "ref_month", F.get("held", F.col("nth") + 1).alias("next_month")
        )
        .agg(F.count("*").alias("brokers"))
        .join(calendar, "ref_month")
        .join(next_positions, "next_month", "left")
        .withColumn(
            "stands",
            F.least(F.col("next_position") - F.col("position"), F.lit(window_months)),
        )
    )
    rolling_totals = (
        vote_counts.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(window_months - 1)))
        )
        .groupBy("ticker", (F.col("position") + F.col("age")).alias("position"))
        .agg(
            F.expr("sum(IF(age = 0, brokers, 0))").alias("votes"),
            F.expr("sum(brokers / broker_count)").alias("shares"),
            F.expr("sum(IF(age < stands, brokers, 0))").alias("rolling_brokers"),
        )
    )
    return rolling_totals.join(calendar, "position").select(
        "ref_month",
        "ticker",
        "votes",
        (F.col("votes") / F.col("broker_count")).alias("share"),
        (F.col("shares") / F.least("position", F.lit(window_months))).alias(
            "rolling_share"
        ),
        "rolling_brokers",
    )
