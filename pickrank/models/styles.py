"""Cluster brokers into investment styles based on the tickers they recommend."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickrank.operators.changes import collect_months_held
from pickrank.operators.picks import filter_known_broker_picks, get_portfolio_keys
from pickrank.plans.joins import lookup_join
from pickrank.plans.lineage import IterationCheckpointer, materialize

# Number of distinct profiles sampled for the initial centroids. Later iterations use every broker.
SEED_CANDIDATES = 400

# Stop iterating once at most this fraction of brokers would be reassigned.
CONVERGENCE_TOLERANCE = 0.02
MAX_ITERATIONS = 30


def build_broker_profiles(picks: DataFrame, min_months: int) -> DataFrame:
    """Return months held per ticker, L2-normalised as `weight`, for brokers with at least `min_months` portfolios."""
    picks = filter_known_broker_picks(picks)
    holdings = collect_months_held(picks).withColumn("held", F.size("held"))
    norms = holdings.groupBy("broker").agg(
        F.sqrt(F.sum(F.col("held") ** 2)).alias("length")
    )
    month_counts = (
        get_portfolio_keys(picks).groupBy("broker").agg(F.count("*").alias("months"))
    )
    brokers = norms.join(month_counts.filter(F.col("months") >= min_months), "broker")
    return lookup_join(holdings, brokers, ["broker"], "inner").selectExpr(
        "broker", "months", "ticker", "held", "held / length AS weight"
    )


def broker_style_clusters(
    picks: DataFrame, n_clusters: int = 8, min_months: int = 6
) -> DataFrame:
    """Return each broker's `style` cluster and the squared `distance` from its profile to the centroid.

    Runs k-means over all tickers. Centroids are stored with one row per ticker, so each iteration takes
    two joins and nothing has to fit in memory. There are never more clusters than distinct profiles.
    """
    profiles = materialize(build_broker_profiles(picks, min_months))
    checkpointer = IterationCheckpointer(picks.sparkSession)
    if profiles.isEmpty():
        return profiles.selectExpr("broker", "months", "0 AS style", "0D AS distance")
    assignments = _initialize_clusters(profiles, n_clusters).selectExpr(
        "broker", "style AS nearest", "int(NULL) AS style"
    )
    for iteration in range(MAX_ITERATIONS):
        stats = (
            assignments.groupBy("nearest")
            .agg(F.count("*"), F.expr("count_if(NOT style <=> nearest)"))
            .collect()
        )
        sizes = {style: size for style, size, _ in sorted(stats)}
        # The first iteration uses centroids from the seed sample only and leaves the other brokers unassigned.
        if iteration > 1 and sum(
            n_reassigned for _, _, n_reassigned in stats
        ) <= CONVERGENCE_TOLERANCE * sum(sizes.values()):
            break
        assignments = checkpointer.advance(
            _compute_centroid_distances(
                profiles, assignments.selectExpr("broker", "nearest AS style"), sizes
            )
        )
    return assignments.select("broker", "months", "style", "distance")


def _compute_centroid_distances(
    profiles: DataFrame, assignments: DataFrame, sizes: dict[int, int]
) -> DataFrame:
    """Return each broker's squared `distance` to the centroid of its assigned `style`, and its `nearest` style."""
    weight = F.col("weight")
    cluster_ids = F.lit(list(sizes))
    mean_weights = [
        F.sum(F.when(F.col("style") == style, weight).otherwise(0)) / size
        for style, size in sizes.items()
    ]
    centroids = (
        lookup_join(profiles, assignments, ["broker"], "inner")
        .groupBy("ticker")
        .agg(F.array(*mean_weights).alias("means"))
    )
    centroid_cols = [F.col("means")[i] for i in range(len(sizes))]
    squared_norms = centroids.agg(
        F.array(*(F.sum(mean**2) for mean in centroid_cols))
    ).scalar()
    dot_products = F.array(
        *(F.sum(weight * F.zeroifnull(mean)) for mean in centroid_cols)
    ).alias("overlaps")
    # Round to remove summation-order noise, so that identical profiles get the same nearest cluster.
    distances = F.zip_with(
        "overlaps",
        "lengths",
        lambda dot, sq_norm: F.abs(F.round(1 - 2 * dot + sq_norm, 10)),
    )
    return (
        lookup_join(profiles, centroids, ["ticker"])
        .groupBy("broker", "months")
        .agg(dot_products)
        .withColumn("lengths", squared_norms)
        .select("broker", "months", distances.alias("distances"))
        .join(assignments, "broker", "left")
        .withColumn(
            "distance",
            F.try_element_at(
                F.map_from_arrays(cluster_ids, "distances"), F.col("style")
            ),
        )
        .withColumn(
            "nearest",
            F.element_at(
                cluster_ids,
                F.expr("int(array_position(distances, array_min(distances)))"),
            ),
        )
    )


def _initialize_clusters(profiles: DataFrame, n_clusters: int) -> DataFrame:
    """Return `(broker, style)` for a sample of distinct profiles, using Ward linkage from their dot products."""
    digest = F.bit_xor(F.xxhash64("ticker", F.round("weight", 9))).alias("digest")
    deduplicated = (
        profiles.groupBy("broker")
        .agg(digest)
        .groupBy("digest")
        .agg(F.min("broker").alias("broker"))
    )
    seed_brokers = [
        row.broker for row in deduplicated.orderBy("digest").take(SEED_CANDIDATES)
    ]
    broker_indices = profiles.sparkSession.createDataFrame(
        list(enumerate(seed_brokers)), "number INT, broker STRING"
    )
    sample = profiles.join(F.broadcast(broker_indices), "broker").select(
        "ticker", "number", "weight"
    )
    pairs = sample.join(
        sample.toDF("ticker", "other", "other_weight"), "ticker"
    ).groupBy("number", "other")
    rows, columns, dot_products = (
        pairs.agg(F.round(F.sum(F.expr("weight * other_weight")), 10)).toArrow().columns
    )

    costs = np.ones((len(seed_brokers),) * 2)
    sizes = np.ones(len(seed_brokers))
    labels = np.arange(len(seed_brokers))
    costs[rows.to_numpy(), columns.to_numpy()] -= dot_products.to_numpy()
    np.fill_diagonal(costs, np.inf)
    for _ in range(len(seed_brokers) - n_clusters):
        a, b = np.unravel_index(costs.argmin(), costs.shape)
        merged_costs = (
            (sizes + sizes[a]) * costs[a]
            + (sizes + sizes[b]) * costs[b]
            - sizes * costs[a, b]
        )
        costs[a] = costs[:, a] = merged_costs / (sizes + sizes[a] + sizes[b])
        costs[b] = costs[:, b] = np.inf
        sizes[a], labels[labels == b] = sizes[a] + sizes[b], a
    assignments = zip(
        seed_brokers, np.unique(labels, return_inverse=True)[1].tolist(), strict=True
    )
    return profiles.sparkSession.createDataFrame(
        list(assignments), "broker STRING, style INT"
    )
