"""Broker agreement metrics and agreement-weighted consensus scores."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickrank.operators.consensus import TOP_N, rank_votes, count_ticker_votes
from pickrank.operators.picks import (
    PORTFOLIO_KEY,
    TICKER_MONTH_KEY,
    ballots,
    count_brokers_by_month,
    filter_valid_picks,
    get_portfolio_keys,
)
from pickrank.plans.joins import lookup_join, get_shuffle_partitions
from pickrank.plans.lineage import materialize
from pickrank.plans.spreading import repartition_by_key

# Months with at most this many picks are processed as in-memory arrays, at about 40 bytes per pick.
MAX_ARRAY_PICKS = 10_000_000


def broker_agreement(
    picks: DataFrame, liquidity: DataFrame, n: int = TOP_N
) -> DataFrame:
    """Measure how much each portfolio overlaps with the others in the same month.

    `agreement` is the mean share of other brokers holding its tickers, or null if there are no other brokers.
    """
    picks = filter_valid_picks(picks)
    votes = count_ticker_votes(picks)
    top_tickers = rank_votes(votes, liquidity, n).select(*TICKER_MONTH_KEY, "rank")
    return (
        lookup_join(ballots(picks), votes, TICKER_MONTH_KEY)
        .join(F.broadcast(top_tickers), TICKER_MONTH_KEY, "left")
        .groupBy(PORTFOLIO_KEY)
        .agg(
            F.count("*").alias("ticker_count"),
            F.count("rank").alias("in_top_ten"),
            F.count_if(F.col("votes") == 1).alias("lone_picks"),
            F.avg(F.col("votes") - 1).alias("other_holders"),
        )
        .join(F.broadcast(count_brokers_by_month(picks)), "ref_month")
        .withColumn(
            "agreement", F.try_divide("other_holders", F.col("broker_count") - 1)
        )
        .drop("other_holders", "broker_count")
    )


def authority_consensus(picks: DataFrame, iterations: int = 10) -> DataFrame:
    """Score each month's tickers, weighting each broker's votes by its agreement with the other brokers.

    Brokers start with equal weights. Each iteration sets a ticker's score to the sum of its brokers'
    weights, then a broker's weight to the mean score of its tickers. Scores sum to 1 within a month.

    Months are independent, so each runs all its iterations in a single task with no shuffle between
    them. Months too large for one task fall back to an equivalent join-based implementation.

    Every step is linear, so scores are normalised only at the end. They grow by at most a factor of the
    broker count per iteration, so a double allows 30 iterations with a billion brokers without overflow.
    """
    picks = filter_valid_picks(picks)
    pick_counts = picks.groupBy("ref_month").count()
    large_months = [
        row.ref_month
        for row in pick_counts.filter(F.col("count") > MAX_ARRAY_PICKS).collect()
    ]
    is_large = F.col("ref_month").isin(large_months)
    scores = _compute_scores_with_arrays(picks.filter(~is_large), iterations)
    return (
        scores.union(_compute_scores_with_joins(picks.filter(is_large), iterations))
        if large_months
        else scores
    )


def _compute_scores_with_arrays(picks: DataFrame, iterations: int) -> DataFrame:
    def score_month(table: pa.Table) -> pa.Table:
        sizes = pc.list_value_length(table["tickers"]).to_numpy()
        tickers = pc.list_flatten(table["tickers"]).dictionary_encode().combine_chunks()
        ticker_ids = tickers.indices.to_numpy()
        offsets = np.cumsum(sizes) - sizes
        votes = np.bincount(ticker_ids)
        scores = votes.astype(float)
        for _ in range(iterations - 1):
            weights = np.add.reduceat(scores[ticker_ids], offsets) / sizes
            scores = np.bincount(ticker_ids, np.repeat(weights, sizes))
        arrays = (
            pa.repeat(table["ref_month"][0], len(votes)),
            tickers.dictionary,
            votes,
            scores / scores.sum(),
        )
        return pa.table(arrays, ["ref_month", "ticker", "votes", "score"])

    portfolios = (
        repartition_by_key(picks, PORTFOLIO_KEY)
        .groupBy(PORTFOLIO_KEY)
        .agg(F.collect_set("ticker").alias("tickers"))
    )
    by_month = (
        portfolios.drop("broker")
        .repartition(get_shuffle_partitions(picks), "ref_month")
        .groupBy("ref_month")
    )
    return by_month.applyInArrow(
        score_month, "ref_month STRING, ticker STRING, votes BIGINT, score DOUBLE"
    )


def _compute_scores_with_joins(picks: DataFrame, iterations: int) -> DataFrame:
    """Iterate over an edge list of integer surrogate keys, in one plan that shuffles the edges only twice."""
    portfolios = materialize(
        get_portfolio_keys(picks).withColumn("voter", F.monotonically_increasing_id())
    )
    tickers = materialize(
        count_ticker_votes(picks).withColumn("choice", F.monotonically_increasing_id())
    )
    edges = materialize(
        lookup_join(
            lookup_join(ballots(picks), portfolios, PORTFOLIO_KEY),
            tickers,
            TICKER_MONTH_KEY,
        ).select("voter", "choice")
    )
    scores = tickers.select("choice", F.col("votes").cast("double").alias("score"))
    for _ in range(iterations - 1):
        weights = (
            lookup_join(edges, scores, ["choice"])
            .groupBy("voter")
            .agg(F.avg("score").alias("weight"))
        )
        scores = (
            lookup_join(edges, weights, ["voter"])
            .groupBy("choice")
            .agg(F.sum("weight").alias("score"))
        )
    scores = materialize(tickers.join(scores, "choice"))
    totals = scores.groupBy("ref_month").agg(F.sum("score").alias("total"))
    return scores.join(F.broadcast(totals), "ref_month").selectExpr(
        *TICKER_MONTH_KEY, "votes", "score / total AS score"
    )
