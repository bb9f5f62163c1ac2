"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each step is a per-node minimum
and a join, so a high-degree node is partially aggregated before the shuffle and split across tasks in the join.
The number of edges never grows, and long chains converge in a roughly logarithmic number of steps.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickrank.plans.joins import lookup_join
from pickrank.plans.lineage import IterationCheckpointer


def build_star_edges(
    members: DataFrame, bucket_cols: Sequence[str], node_col: str
) -> DataFrame:
    """Link each node to its bucket's minimum node, connecting the bucket without enumerating all pairs."""
    bounds = members.groupBy(*bucket_cols).agg(
        F.min(node_col).alias("least"), F.max(node_col).alias("greatest")
    )
    multi_node_buckets = bounds.filter(F.col("least") < F.col("greatest")).drop(
        "greatest"
    )
    # Force a sort-merge join: buckets usually come from exploding a few rows, so Spark would wrongly broadcast them.
    return lookup_join(
        members, multi_node_buckets.hint("merge"), bucket_cols, "inner"
    ).select(node_col, "least")


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return `(node, leader)` for a two-column edge list, where `leader` is the component's minimum node.

    Leaders and isolated nodes have no row of their own.
    """
    src_col, dst_col = input_edges.columns
    edges = input_edges.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("leader"),
    )
    checkpointer = IterationCheckpointer(input_edges.sparkSession)
    while True:
        edges = checkpointer.advance(
            edges.filter(F.col("node") != F.col("leader")).distinct()
        )
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        F.stack(F.lit(2), "node", "leader", "leader", "node").alias("node", "neighbour")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("degree"), F.min("neighbour").alias("least"))
    )
    return nodes.filter(
        (F.col("degree") > 1) & (F.col("least") < F.col("node"))
    ).isEmpty()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("leader").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "leader")
    return lookup_join(edges, min_neighbours, ["leader"]).select(
        "node", F.coalesce("least", "leader").alias("leader")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    src_node = F.when(F.col("leader") == F.col("least"), F.col("node")).otherwise(
        F.col("leader")
    )
    return (
        lookup_join(edges, _min_neighbours(edges), ["node"])
        .select(src_node, "least")
        .toDF("node", "leader")
    )
