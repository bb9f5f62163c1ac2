"""Ticker co-occurrence and frequent itemsets, using only portfolios of known brokers in valid months."""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickrank.operators.picks import (
    PORTFOLIO_KEY,
    filter_known_broker_picks,
    ballots,
    get_portfolio_keys,
)
from pickrank.plans.joins import lookup_join, get_shuffle_partitions, tiled_join
from pickrank.plans.lineage import materialize
from pickrank.plans.subsets import expand_combinations

# A broker with any portfolio larger than this is "wide": its pairs are looked up instead of enumerated.
MAX_NARROW_PORTFOLIO = 256

_PAIR_KEY = ["ticker_a", "ticker_b"]


def ticker_pairs(
    picks: DataFrame, min_brokers: int = 5, max_narrow_size: int = MAX_NARROW_PORTFOLIO
) -> DataFrame:
    """Return the ticker pairs held together by at least `min_brokers` brokers, with their `lift`.

    The result is exact, but very large portfolios are never exploded into all their pairs. Tickers with
    too few brokers are pruned first. Candidate pairs come from narrow brokers, whose portfolio sizes are
    bounded, and are then checked against wide brokers; see `_count_wide_pairs`.
    """
    picks = filter_known_broker_picks(picks)
    holdings = materialize(ballots(picks))
    tickers = materialize(
        holdings.groupBy("ticker")
        .agg(F.count("*").alias("holding"), F.count_distinct("broker").alias("brokers"))
        .filter(F.col("brokers") >= min_brokers)
        .drop("brokers")
    )
    holdings = lookup_join(holdings, tickers.select("ticker"), ["ticker"], "left_semi")
    wide_portfolios = (
        holdings.groupBy(PORTFOLIO_KEY).count().filter(F.col("count") > max_narrow_size)
    )
    wide_brokers = materialize(
        wide_portfolios.groupBy("broker").agg(F.max("count").alias("width"))
    )

    pairs = _sum_pair_counts(
        _count_narrow_pairs(
            lookup_join(holdings, wide_brokers, ["broker"], "left_anti")
        )
    )
    if not wide_brokers.isEmpty():
        pairs = materialize(pairs)
        wide_holdings = materialize(
            lookup_join(holdings, wide_brokers, ["broker"], "inner")
        )
        pairs = _sum_pair_counts(
            pairs.unionByName(_count_wide_pairs(wide_holdings, pairs, min_brokers))
        )

    pairs = pairs.filter(F.col("broker_count") >= min_brokers)
    for side in _PAIR_KEY:
        pairs = lookup_join(pairs, tickers.toDF(side, f"holding_{side}"), [side])
    n_portfolios = (
        get_portfolio_keys(picks).select(F.count("*").cast("double")).scalar()
    )
    lift = (
        F.col("portfolios")
        * n_portfolios
        / (F.col("holding_ticker_a").cast("double") * F.col("holding_ticker_b"))
    )
    return pairs.select(*_PAIR_KEY, "broker_count", "portfolios", lift.alias("lift"))


def _sum_pair_counts(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(_PAIR_KEY).agg(
        *[F.sum(name).alias(name) for name in ("broker_count", "portfolios")]
    )


def _count_pairs_per_broker(cooccurrences: DataFrame) -> DataFrame:
    pair_counts = cooccurrences.groupBy("broker", *_PAIR_KEY).agg(
        F.count("*").alias("portfolios")
    )
    return pair_counts.select(*_PAIR_KEY, F.lit(1).alias("broker_count"), "portfolios")


def _count_narrow_pairs(holdings: DataFrame) -> DataFrame:
    """Count each narrow broker's pairs in one task without shuffling them, since its row count is bounded."""
    portfolios = holdings.repartition(
        get_shuffle_partitions(holdings), "broker"
    ).groupBy("broker", "ref_month")
    baskets = portfolios.agg(F.sort_array(F.collect_list("ticker")).alias("tickers"))
    return _count_pairs_per_broker(
        expand_combinations(
            expand_combinations(baskets, "tickers", "ticker_a"), "tickers", "ticker_b"
        )
    )


def _count_wide_pairs(
    holdings: DataFrame, candidates: DataFrame, min_brokers: int
) -> DataFrame:
    """Count the contribution of wide brokers to every pair that can reach `min_brokers`.

    A pair absent from the narrow brokers' `candidates` can only qualify if both tickers have at least
    `min_brokers` wide holders (`is_crowded`), so only those tickers enter the tiled self-join. Any other
    ticker has fewer wide holders, so its candidate pairs are checked directly by intersecting the months
    in which each of those brokers held the two tickers.
    """
    ticker_flags = holdings.groupBy("ticker").agg(
        (F.count_distinct("broker") >= min_brokers).alias("is_crowded")
    )
    holdings = lookup_join(holdings, ticker_flags, ["ticker"])
    join_sides = [
        holdings.filter("is_crowded").select(
            *PORTFOLIO_KEY, "width", F.col("ticker").alias(side)
        )
        for side in _PAIR_KEY
    ]
    enumerated_counts = _count_pairs_per_broker(
        tiled_join(*join_sides, PORTFOLIO_KEY, "width").filter("ticker_a < ticker_b")
    )

    months_held = holdings.groupBy("broker", "ticker", "is_crowded").agg(
        F.collect_list("ref_month").alias("months")
    )
    partners = months_held.select(
        "broker",
        F.col("ticker").alias("partner"),
        F.col("months").alias("partner_months"),
    )
    directed_pairs = candidates.selectExpr(
        *_PAIR_KEY,
        "stack(2, ticker_a, ticker_b, ticker_b, ticker_a) AS (ticker, partner)",
    )
    lookup_counts = (
        directed_pairs.join(months_held.filter("NOT is_crowded"), "ticker")
        .join(partners, ["broker", "partner"])
        .groupBy("broker", *_PAIR_KEY)
        .agg(
            F.max(F.size(F.array_intersect("months", "partner_months"))).alias(
                "portfolios"
            )
        )
        .filter("portfolios > 0")
    )
    return enumerated_counts.union(
        lookup_counts.select(*_PAIR_KEY, F.lit(1), "portfolios")
    )


def frequent_baskets(
    picks: DataFrame, min_support: Fraction = Fraction(1, 100), max_size: int = 4
) -> DataFrame:
    """Find the itemsets of two to `max_size` tickers that occur in at least `min_support` of all portfolios.

    Itemsets are extended one ticker at a time, and only while frequent (Apriori). At most
    `mean portfolio size / min_support` tickers can be frequent, which bounds the size of each filtered
    portfolio, and identical filtered portfolios are merged into one weighted row. MLlib's FP-growth has no
    itemset size limit, so one large, widely duplicated portfolio would make it enumerate every subset.
    """
    picks = filter_known_broker_picks(picks)
    n_portfolios = get_portfolio_keys(picks).count()
    is_frequent = F.col("portfolios") >= math.ceil(min_support * n_portfolios)
    tickers = (
        ballots(picks)
        .groupBy("ticker")
        .agg(F.count("*").alias("portfolios"))
        .filter(is_frequent)
    )
    baskets = materialize(
        lookup_join(
            picks, materialize(tickers.select("ticker")), ["ticker"], "left_semi"
        )
        .groupBy(PORTFOLIO_KEY)
        .agg(F.sort_array(F.collect_set("ticker")).alias("rest"))
        .groupBy("rest")
        .agg(F.count("*").alias("copies"))
    )
    item_cols, itemsets = ["ticker_1"], []
    candidates = expand_combinations(baskets, "rest", item_cols[0])
    for size in range(2, max_size + 1):
        item_cols.append(f"ticker_{size}")
        candidates = expand_combinations(candidates, "rest", item_cols[-1])
        frequent = materialize(
            candidates.groupBy(item_cols)
            .agg(F.sum("copies").alias("portfolios"))
            .filter(is_frequent)
        )
        itemsets.append(
            frequent.select(F.array(*item_cols).alias("tickers"), "portfolios")
        )
        candidates = lookup_join(
            candidates, frequent.select(item_cols), item_cols, "left_semi"
        )
    return reduce(DataFrame.union, itemsets).withColumn(
        "support", F.col("portfolios") / n_portfolios
    )
