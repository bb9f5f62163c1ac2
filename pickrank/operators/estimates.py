"""Approximate metrics with known error, computed with sketches or resampling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickrank.operators.consensus import (
    TOP_N,
    ranking_order,
    count_ticker_votes,
    with_tiebreak_volume,
)
from pickrank.operators.picks import TICKER_MONTH_KEY, ballots, filter_valid_picks
from pickrank.operators.variants import ALL_TIME
from pickrank.plans.joins import lookup_join
from pickrank.plans.lineage import materialize
from pickrank.plans.ranking import top_per_group

_TRIALS_PER_HASH = 32


def approx_ticker_reach(picks: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct brokers and count distinct months for each ticker, per year and all-time.

    Yearly HyperLogLog sketches are merged into the all-time one, so the picks are read once. The default
    precision has a standard error under 1%. Month counts are exact, using a 12-bit mask per year.
    """
    yearly_sketches = (
        filter_valid_picks(picks)
        .groupBy("ticker", F.substring("ref_month", 1, 4).alias("year"))
        .agg(
            F.expr("bit_count(bit_or(shiftleft(1, int(right(ref_month, 2)))))").alias(
                "months"
            ),
            # Hash the broker names because the sketch ignores empty strings.
            F.hll_sketch_agg(F.xxhash64("broker"), precision).alias("brokers"),
        )
    )
    return (
        yearly_sketches.withColumn(
            "period", F.explode(F.array("year", F.lit(ALL_TIME)))
        )
        .groupBy("ticker", "period")
        .agg(
            F.sum("months").alias("months"),
            F.hll_sketch_estimate(F.hll_union_agg("brokers")).alias("approx_brokers"),
        )
    )


def approx_pick_volume_percentiles(
    picks: DataFrame, liquidity: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Estimate the p10, p50 and p90 volume over each month's votes, with a rank error of `1 / accuracy`."""
    volumes = ballots(filter_valid_picks(picks)).join(
        liquidity.filter(F.col("avg_daily_volume") > 0), "ticker"
    )
    monthly_stats = volumes.groupBy("ref_month").agg(
        F.count("*").alias("pick_count"),
        F.percentile_approx("avg_daily_volume", [0.1, 0.5, 0.9], accuracy).alias("at"),
    )
    return monthly_stats.selectExpr(
        "ref_month", "pick_count", "at[0] AS p10", "at[1] AS p50", "at[2] AS p90"
    )


def consensus_stability(
    picks: DataFrame, liquidity: DataFrame, n: int = TOP_N, trials: int = 256
) -> DataFrame:
    """Estimate each ranked ticker's probability of staying in the top `n` when brokers are sampled at 50%.

    The standard error is at most `0.5 / sqrt(trials)`. Sampling is hash-based, so results are deterministic.
    The top `n` are simulated first to find their minimum vote count across trials. A ticker with fewer
    total votes can never outrank any of them, so it is pruned without affecting the result.
    """
    picks = filter_valid_picks(picks)
    votes = materialize(with_tiebreak_volume(count_ticker_votes(picks), liquidity))
    top_tickers = materialize(top_per_group(votes, ["ref_month"], ranking_order(), n))
    vote_thresholds = (
        _simulate_trial_votes(picks, top_tickers, trials)
        .groupBy("ref_month")
        .agg(F.min("votes").alias("floor"))
    )
    candidates = materialize(
        votes.join(F.broadcast(vote_thresholds), "ref_month").filter("votes >= floor")
    )
    trial_votes = _simulate_trial_votes(picks, candidates, trials).filter(
        F.col("votes") > 0
    )
    top_n_counts = (
        top_per_group(trial_votes, ["ref_month", "trial"], ranking_order(), n)
        .groupBy(TICKER_MONTH_KEY)
        .count()
    )
    probability = (F.zeroifnull("count") / trials).alias("stay_chance")
    return top_tickers.join(top_n_counts, TICKER_MONTH_KEY, "left").select(
        "ref_month", "rank", "ticker", "votes", probability
    )


def _simulate_trial_votes(
    picks: DataFrame, tickers: DataFrame, trials: int
) -> DataFrame:
    """Count votes per trial for the given ticker-months. Each portfolio is sampled using one hash bit per trial."""
    matching_votes = ballots(
        lookup_join(
            picks, tickers.select(TICKER_MONTH_KEY), TICKER_MONTH_KEY, "left_semi"
        )
    )
    vote_sums_sql = ", ".join(
        f"sum(shiftright(coins, {bit}) & 1)" for bit in range(_TRIALS_PER_HASH)
    )
    return (
        matching_votes.withColumn(
            "first_trial", F.explode(F.lit(list(range(0, trials, _TRIALS_PER_HASH))))
        )
        .withColumn("coins", F.xxhash64("ref_month", "broker", "first_trial"))
        .groupBy(*TICKER_MONTH_KEY, "first_trial")
        .agg(F.expr(f"array({vote_sums_sql})").alias("heads"))
        .join(tickers.select(*TICKER_MONTH_KEY, "tiebreak_volume"), TICKER_MONTH_KEY)
        .select("*", F.posexplode("heads").alias("bit", "votes"))
        .select(
            *TICKER_MONTH_KEY,
            "tiebreak_volume",
            (F.col("first_trial") + F.col("bit")).alias("trial"),
            "votes",
        )
        .filter(F.col("trial") < trials)
    )
