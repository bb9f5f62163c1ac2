"""Monthly consensus ranking: one vote per broker and ticker, with ties broken by traded volume."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pickrank.functions.labels import format_currency, unanimity_label
from pickrank.operators.picks import ballots
from pickrank.plans.ranking import top_per_group

TOP_N = 10

RANKING_COLUMNS = ["ref_month", "rank", "ticker", "votes", "tiebreak_volume"]


def count_ticker_votes(picks: DataFrame) -> DataFrame:
    """Count the distinct brokers that picked each ticker in each month."""
    return (
        ballots(picks).groupBy("ref_month", "ticker").agg(F.count("*").alias("votes"))
    )


def ranking_order() -> list[Column]:
    """Return the sort keys: votes and volume descending, then ticker to make ranks deterministic."""
    return [F.desc("votes"), F.desc("tiebreak_volume"), F.asc("ticker")]


def with_tiebreak_volume(votes: DataFrame, liquidity: DataFrame) -> DataFrame:
    """Add each ticker's `tiebreak_volume`, defaulting to 0 when unknown."""
    volumes = liquidity.select(
        "ticker", F.col("avg_daily_volume").alias("tiebreak_volume")
    )
    return votes.join(volumes, "ticker", "left").withColumn(
        "tiebreak_volume", F.coalesce("tiebreak_volume", F.lit(0))
    )


def rank_votes(
    votes: DataFrame,
    liquidity: DataFrame,
    n: int = TOP_N,
    group_cols: Sequence[str] = ("ref_month",),
) -> DataFrame:
    """Return the top `n` tickers in each group of vote counts, with `tiebreak_volume` and `rank`."""
    return top_per_group(
        with_tiebreak_volume(votes, liquidity), group_cols, ranking_order(), n
    )


def consensus_top_n(
    picks: DataFrame, liquidity: DataFrame, n: int = TOP_N
) -> DataFrame:
    """Return each month's `n` most recommended tickers, latest month first. Ties do not extend the cutoff."""
    return (
        rank_votes(count_ticker_votes(picks), liquidity, n)
        .select(RANKING_COLUMNS)
        .orderBy(F.desc("ref_month"), "rank")
    )


def consensus_lookup(consensus: DataFrame, month: str | None = None) -> DataFrame:
    """Return one month's consensus in rank order, or all months interleaved by rank if no month is given."""
    selected = consensus.filter(F.col("ref_month") == month) if month else consensus
    return selected.orderBy("rank", F.desc("ref_month")).select(
        "ticker", "votes", "tiebreak_volume"
    )


def flag_unanimous(consensus: DataFrame, coverage: DataFrame) -> DataFrame:
    """Add the month's `broker_count` from `coverage`, and flag rows as `unanimous` where the votes equal it."""
    joined = consensus.join(
        coverage.select("ref_month", "broker_count"), "ref_month", "left"
    )
    return joined.withColumn(
        "unanimous", F.col("votes").eqNullSafe(F.col("broker_count"))
    )


def format_consensus_report(flagged: DataFrame) -> DataFrame:
    """Format the flagged consensus for display: ranks as `#1`, a unanimity label and volumes as currency."""
    return flagged.select(
        "ref_month",
        F.concat(F.lit("#"), F.col("rank").cast("string")).alias("position"),
        "ticker",
        "votes",
        unanimity_label(F.col("unanimous")).alias("unanimity"),
        format_currency(F.col("tiebreak_volume")).alias("volume_text"),
    )


def build_load_report(consensus: DataFrame, loaded_portfolios: int) -> DataFrame:
    """Build the report for one load, measuring unanimity against the number of portfolios in that load."""
    return consensus.select(
        *RANKING_COLUMNS,
        F.lit(loaded_portfolios).cast("long").alias("loaded_portfolios"),
        unanimity_label(F.col("votes") == loaded_portfolios).alias("unanimity"),
        format_currency(F.col("tiebreak_volume")).alias("volume_text"),
    )
