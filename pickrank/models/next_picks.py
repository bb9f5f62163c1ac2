"""Recommend the tickers that each broker is most likely to add next.

A broker-ticker score is the affinity from a matrix factorisation of all earlier picks, plus the fitted
log odds that the broker adds the ticker, which capture repeat picks and popularity. Tickers are scored
in blocks, highest estimated score first. A block is pruned for a broker only if none of its tickers can
reach that broker's top N, so the results match exhaustive scoring.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pickrank.functions.months import month_to_index, month_range, shift_month
from pickrank.models.fitting import fit_log_odds
from pickrank.operators.picks import PICK_KEY, filter_known_broker_picks
from pickrank.plans.joins import lookup_join, get_shuffle_partitions
from pickrank.plans.lineage import materialize
from pickrank.plans.ordering import with_row_number
from pickrank.plans.ranking import top_per_group
from pickrank.plans.spreading import colocate_by_key, repartition_by_key

OWN_FEATURES = ["was_held", "log_times_held", "held_share", "recency"]
FEATURES = [*OWN_FEATURES, "log_votes", "log_reach"]

# Half-life, in months, of a pick's weight in the implicit ratings.
TASTE_HALF_LIFE = 24

# Brokers or tickers per block, for ALS training and for the scoring matrix product respectively.
_FITTING_BLOCK = 100_000
_SCORING_BLOCK = 2_048

_TILE = ["broker_block", "ticker_block"]

# Scores are compared to seven decimals, so two scores that differ by this margin cannot tie.
_TIE_MARGIN = 1e-6


def recommend_next_picks(
    picks: DataFrame,
    month: str,
    n: int = 10,
    rank: int = 10,
    training_months: int = 1,
    training_tickers: int = 20,
) -> DataFrame:
    """Return the top `n` tickers outside the portfolio of each broker in `month`, ignoring later picks.

    Latent factors and features use the full history. Feature weights are fitted on the brokers' additions
    in the last `training_months`, among their previously held tickers and the `training_tickers` most popular.
    """
    months = month_range(shift_month(month, -training_months), month)
    states = materialize(
        _build_holding_states(
            filter_known_broker_picks(picks).filter(F.col("ref_month") <= month), months
        )
    )
    current = states.filter(F.col("as_of") == month)
    brokers = materialize(
        with_row_number(
            _aggregate_broker_features(current), ["broker"], "broker_id"
        ).drop("as_of")
    )
    tickers = materialize(
        with_row_number(
            _aggregate_ticker_features(current), ["ticker"], "ticker_id"
        ).drop("as_of")
    )
    n_brokers = brokers.count()
    n_tickers = tickers.count()
    if not n_brokers:
        return current.select("broker", F.lit(1).cast("long").alias("rank"), "ticker")
    log_odds = _fit_weights(states.filter(F.col("as_of") < month), training_tickers)

    als = ALS(
        rank=rank,
        maxIter=6,
        regParam=0.01,
        implicitPrefs=True,
        seed=0,
        checkpointInterval=-1,
    )
    als.setNumUserBlocks(math.ceil(n_brokers / _FITTING_BLOCK)).setNumItemBlocks(
        math.ceil(n_tickers / _FITTING_BLOCK)
    )
    ratings = lookup_join(
        lookup_join(current, brokers, ["broker"]), tickers, ["ticker"]
    )
    model = als.fit(
        ratings.selectExpr(
            "broker_id AS user", "ticker_id AS item", "float(liking) AS rating"
        )
    )

    def with_vector(
        df: DataFrame, factors: DataFrame, join_key: str, bias: Column
    ) -> DataFrame:
        vector = F.array_append(F.col("vector").cast("array<double>"), bias)
        return materialize(
            df.join(factors.toDF(join_key, "vector"), join_key).withColumn(
                "vector", vector
            )
        )

    # Append the log odds as a bias factor, so a single dot product scores a ticker the broker has never held.
    never_held = dict.fromkeys(OWN_FEATURES, F.lit(0))
    brokers = with_vector(
        brokers.filter("is_present"), model.userFactors, "broker_id", F.lit(1.0)
    )
    tickers = with_vector(
        tickers.withColumns(never_held), model.itemFactors, "ticker_id", log_odds
    ).drop(*never_held)

    dropped = lookup_join(
        current.filter("NOT holds"),
        brokers.withColumnRenamed("vector", "taste"),
        ["broker"],
        "inner",
    )
    affinity = sum(
        F.col("taste")[factor] * F.col("vector")[factor] for factor in range(rank)
    )
    dropped_scores = _with_features(lookup_join(dropped, tickers, ["ticker"])).select(
        "broker", "ticker", affinity + log_odds
    )
    return _rank_top_tickers(brokers, tickers, current, dropped_scores, n).select(
        "broker", "rank", "ticker"
    )


def _build_holding_states(picks: DataFrame, months: list[str]) -> DataFrame:
    """Aggregate each broker-ticker history `as_of` each of `months`, with next month's holding as `holds_next`."""
    age = month_to_index(F.col("as_of")) - month_to_index(F.col("ref_month"))
    # Fixed-point weights (integer millionths) make the sum order-independent, so reruns are deterministic.
    decayed_weight = F.greatest(
        F.floor(1e6 * F.pow(0.5, F.col("age") / TASTE_HALF_LIFE) + 0.5), F.lit(1)
    )
    holdings = colocate_by_key(picks.select(PICK_KEY), "broker", "ticker").distinct()
    history = (
        holdings.withColumn("as_of", F.explode(F.lit(months)))
        .withColumn("age", age)
        .filter("age >= -1")
    )
    states = history.groupBy("as_of", "broker", "shard", "ticker").agg(
        F.expr("count_if(age >= 0) AS times_held"),
        F.expr("bool_or(age = 0) AS holds"),
        F.expr("bool_or(age = -1) AS holds_next"),
        F.expr("max(IF(age > 0, 1 / age, 0)) AS recency"),
        (F.sum(decayed_weight) / 1e6).alias("liking"),
    )
    return states.drop("shard")


def _aggregate_broker_features(states: DataFrame) -> DataFrame:
    return states.groupBy("as_of", "broker").agg(
        F.count("*").alias("ever_held"),
        F.max("times_held").alias("most_held"),
        F.bool_or("holds").alias("is_present"),
        F.bool_or("holds_next").alias("is_present_next"),
    )


def _aggregate_ticker_features(states: DataFrame) -> DataFrame:
    return states.groupBy("as_of", "ticker").agg(
        F.expr("log1p(count_if(holds)) AS log_votes"),
        F.expr("log1p(count_if(times_held > 0)) AS log_reach"),
    )


def _with_features(choices: DataFrame) -> DataFrame:
    return choices.fillna(0, ["times_held", "recency"]).selectExpr(
        "*",
        "int(times_held > 0) AS was_held",
        "log1p(times_held) AS log_times_held",
        "times_held / most_held AS held_share",
    )


def _fit_weights(states: DataFrame, n_popular_tickers: int) -> Column:
    brokers = materialize(
        _aggregate_broker_features(states).filter("is_present AND is_present_next")
    )
    tickers = materialize(_aggregate_ticker_features(states))
    popular = top_per_group(
        tickers, ["as_of"], [F.desc("log_votes"), F.col("ticker")], n_popular_tickers
    )
    popular_candidates = brokers.join(F.broadcast(popular), "as_of").select(
        "as_of", "broker", "ticker", "rank"
    )
    choices = states.join(popular_candidates, ["as_of", "broker", "ticker"], "full")
    choices = choices.filter(
        "holds IS NOT TRUE AND (times_held > 0 OR rank IS NOT NULL)"
    )
    examples = lookup_join(
        lookup_join(choices, brokers, ["as_of", "broker"], "inner"),
        tickers,
        ["as_of", "ticker"],
    )
    return fit_log_odds(
        _with_features(examples), FEATURES, F.expr("holds_next IS TRUE")
    )


def _rank_top_tickers(
    brokers: DataFrame,
    tickers: DataFrame,
    known_pairs: DataFrame,
    scored: DataFrame,
    n: int,
) -> DataFrame:
    """Rank each broker's top `n` among its `scored` tickers and all tickers absent from its `known_pairs`.

    The first ticker block sets the broker's pruning threshold, `floor`: its `n`th best score so far. A score
    is at most the ticker's log odds plus the product of the factor norms (Cauchy-Schwarz), which prunes
    most of the remaining blocks.
    """

    def update_top_n(current_top: DataFrame, visits: DataFrame) -> DataFrame:
        candidates = _exclude_known_tickers(
            _best_products(visits, tickers, n), known_pairs
        )
        return top_per_group(
            candidates.union(current_top),
            ["broker"],
            [F.round("score", 7).desc(), F.asc("ticker")],
            n,
        )

    norm = F.expr(
        "sqrt(aggregate(slice(vector, 1, size(vector) - 1), 0D, (total, x) -> total + x * x))"
    )
    log_odds = F.element_at("vector", -1)
    estimated_score = log_odds + norm * brokers.agg(F.avg(norm)).first()[0]
    tickers = tickers.select("ticker", "vector", estimated_score.alias("promise"))
    tickers = with_row_number(tickers, [F.desc("promise"), "ticker"], "place")
    tickers = tickers.selectExpr(
        "ticker", "vector", f"int((place - 1) DIV {_SCORING_BLOCK}) AS ticker_block"
    )
    first_block_visits = materialize(
        brokers.withColumns({"ticker_block": F.lit(0), "floor": F.lit(-math.inf)})
    )
    top_n = materialize(update_top_n(scored, first_block_visits))

    blocks = tickers.filter("ticker_block > 0").groupBy("ticker_block")
    blocks = materialize(
        blocks.agg(F.max(log_odds).alias("odds"), F.max(norm).alias("longest"))
    )
    max_log_odds, max_norm = blocks.agg(F.max("odds"), F.max("longest")).first()
    if max_log_odds is None:
        return top_n
    thresholds = top_n.filter(F.col("rank") == n).select(
        "broker", (F.col("score") - _TIE_MARGIN).alias("floor")
    )
    visits = materialize(
        brokers.join(thresholds, "broker", "left")
        .withColumns({"floor": F.coalesce("floor", F.lit(-math.inf)), "length": norm})
        .filter(max_log_odds + max_norm * F.col("length") >= F.col("floor"))
        .join(blocks, F.expr("odds + longest * length >= floor"))
    )
    return top_n if visits.isEmpty() else update_top_n(top_n.drop("rank"), visits)


def _exclude_known_tickers(candidates: DataFrame, known_pairs: DataFrame) -> DataFrame:
    """Anti join `candidates` against `known_pairs`, keeping each broker's rows colocated.

    Colocated rows compress well, and only each broker's top candidates have to be shuffled again.
    """
    combined = candidates.unionByName(
        known_pairs.selectExpr("broker", "ticker", "true AS is_known"),
        allowMissingColumns=True,
    )
    pairs = repartition_by_key(combined, ["broker"]).groupBy("broker", "ticker")
    flagged = pairs.agg(
        F.max("score").alias("score"), F.max("is_known").alias("is_known")
    )
    return flagged.filter(F.isnull("is_known")).drop("is_known")


def _best_products(visits: DataFrame, tickers: DataFrame, n: int) -> DataFrame:
    """For each broker-block pair in `visits`, return the top `ever_held + n` tickers scoring at least `floor`.

    This limit leaves room for the broker's top `n` never-held tickers. Each ticker block is replicated
    once per block of brokers scored against it.
    """

    def score_tile(broker_batch: pa.Table, ticker_batch: pa.Table) -> pa.Table:
        ticker_batch = ticker_batch.sort_by("ticker")
        ticker_matrix = np.array(ticker_batch["vector"].to_pylist())
        scores = (
            np.array(broker_batch["vector"].to_pylist()).reshape(
                -1, ticker_matrix.shape[1]
            )
            @ ticker_matrix.T
        )
        rows, ranks = np.nonzero(
            np.arange(len(ticker_matrix))
            < broker_batch["ever_held"].to_numpy()[:, None] + n
        )
        columns = np.argsort(-scores.round(7), axis=1, kind="stable")[rows, ranks]
        arrays = (
            broker_batch["broker"].take(rows),
            ticker_batch["ticker"].take(columns),
            scores[rows, columns],
        )
        meets_threshold = (
            scores[rows, columns] >= broker_batch["floor"].to_numpy()[rows]
        )
        return pa.table(arrays, ["broker", "ticker", "score"]).filter(meets_threshold)

    replica_counts = materialize(
        visits.groupBy("ticker_block").agg(
            F.ceil(F.count("*") / _SCORING_BLOCK).alias("copies")
        )
    )

    def group_by_tile(df: DataFrame, block_expr: str):
        tiles = lookup_join(df, replica_counts, ["ticker_block"], "inner").withColumn(
            "broker_block", F.expr(block_expr)
        )
        return (
            tiles.drop("copies")
            .repartition(get_shuffle_partitions(df), *_TILE)
            .groupBy(*_TILE)
        )

    visits = visits.select("broker", "ever_held", "vector", "floor", "ticker_block")
    tiles = group_by_tile(visits, "pmod(xxhash64(broker), copies)").cogroup(
        group_by_tile(tickers, "explode(sequence(0, copies - 1))")
    )
    return tiles.applyInArrow(score_tile, "broker STRING, ticker STRING, score DOUBLE")
