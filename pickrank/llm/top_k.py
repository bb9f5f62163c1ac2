"""Exact nearest neighbour search by inner product, using distributed radix selection.

Queries and candidates are hash-partitioned into blocks, and each block pair (tile) is scored with one
matrix multiplication. The score matrix is never stored or shuffled. Each iteration aggregates, across
all tiles, a histogram of the next bits of the scores that could still be a query's k-th highest, then
selects the bin containing it. Once all bits are known, a final pass keeps the scores above that
threshold and fills the remaining slots with ties in ascending id order.
"""

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pickrank.plans.joins import get_shuffle_partitions
from pickrank.plans.lineage import IterationCheckpointer, materialize
from pickrank.plans.ranking import top_per_group
from pickrank.sources.inputs import empty_frame

QUERY_BLOCK = 512
CANDIDATE_BLOCK = 4096
HISTOGRAM_BITS = 11

# Below this squared norm, scores and the differences between them fit in 64 bits.
_MAX_SQUARED_LENGTH = 2.0**61
_EXACT_IN_DOUBLE = 2**53


def quantize_embeddings(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Quantize each component `x` of `embedding` to `floor(scale * x)`, returning `(vec_id, vector)`.

    A row is dropped if its id, vector or any component is null, a component is not finite, or the
    norm is large enough for scores to overflow 64 bits. Rows are deduplicated by id, keeping the
    vector that sorts last. Other columns are ignored.
    """
    scaled = embeddings.select(
        "vec_id",
        F.transform("embedding", lambda x: x.cast("double") * scale).alias("scaled"),
    )
    # The norm check also rejects null and non-finite values, which make the sum null, NaN or infinite.
    valid = scaled.filter(
        F.col("vec_id").isNotNull()
        & (_squared_norm(F.col("scaled")) < _MAX_SQUARED_LENGTH)
    )
    vector = F.max(F.transform("scaled", lambda x: F.floor(x))).alias("vector")
    return materialize(
        valid.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(vector)
    )


def top_k_neighbours(
    queries: DataFrame, candidates: DataFrame, k: int = 10
) -> DataFrame:
    """Return up to `k` highest-scoring candidates per query as `(query_id, rank, vec_id, score)`.

    Both inputs must be in the format produced by `quantize_embeddings`. A candidate with the query's
    own id is excluded, ties are broken by ascending `vec_id`, and shorter vectors are treated as
    zero-padded. The result is empty if either input is empty.
    """
    (n_queries, max_query_norm), (n_candidates, max_candidate_norm) = map(
        _get_count_and_max_norm, (queries, candidates)
    )
    if not n_queries or not n_candidates or k < 1:
        return empty_frame(
            queries.sparkSession,
            "query_id BIGINT, rank INT, vec_id BIGINT, score BIGINT",
        )
    bound = math.ceil(max_query_norm * max_candidate_norm * (1 + 1e-9)) + 1
    grid = math.ceil(n_queries / QUERY_BLOCK), math.ceil(n_candidates / CANDIDATE_BLOCK)
    queries = queries.select(F.col("vec_id").alias("query_id"), "vector")

    # `prefix` holds the known leading bits of (k-th score + `bound`); `wanted` is its rank among scores with that prefix.
    state = queries.select(
        "query_id",
        F.lit(0).cast("long").alias("prefix"),
        F.lit(k).cast("long").alias("wanted"),
    )
    checkpointer = IterationCheckpointer(queries.sparkSession)
    for shift in reversed(range(0, (2 * bound).bit_length(), HISTOGRAM_BITS)):
        histogram_fn = partial(_build_score_histogram, bound, shift, HISTOGRAM_BITS)
        schema = "query_id BIGINT, wanted BIGINT, prefix BIGINT, n BIGINT"
        state = checkpointer.advance(
            _select_rank_bins(
                _map_block_pairs(
                    queries.join(state, "query_id"),
                    candidates,
                    grid,
                    histogram_fn,
                    schema,
                )
            )
        )

    schema = "query_id BIGINT, vec_id BIGINT, score BIGINT"
    top_candidates = _map_block_pairs(
        queries.join(state, "query_id"),
        candidates,
        grid,
        partial(_select_top_k_candidates, bound),
        schema,
    )
    ranked = top_per_group(
        top_candidates, ["query_id"], [F.desc("score"), F.col("vec_id")], k
    )
    return ranked.select("query_id", F.col("rank").cast("int"), "vec_id", "score")


def _squared_norm(vector: Column) -> Column:
    return F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)


def _get_count_and_max_norm(vectors: DataFrame) -> tuple[int, float]:
    return tuple(
        vectors.agg(F.count("*"), F.sqrt(F.max(_squared_norm(F.col("vector"))))).first()
    )


def _select_rank_bins(histograms: DataFrame) -> DataFrame:
    """Select the bin containing each query's target rank, or its lowest bin if there are too few scores."""
    bins = histograms.groupBy("query_id", "wanted", "prefix").agg(F.sum("n").alias("n"))
    n_above = F.sum("n").over(
        Window.partitionBy("query_id").orderBy(F.desc("prefix"))
    ) - F.col("n")
    eligible_bins = bins.withColumn("wanted", F.col("wanted") - n_above).filter(
        F.col("wanted") > 0
    )
    return eligible_bins.groupBy("query_id").agg(
        F.min("prefix").alias("prefix"), F.min("wanted").alias("wanted")
    )


def _map_block_pairs(
    queries: DataFrame,
    candidates: DataFrame,
    grid: tuple[int, int],
    tile_fn: Callable[..., pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `tile_fn` to every pair of a query block and a candidate block."""

    def group_by_tile(df: DataFrame, key: str, axis: int):
        coords = [
            F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))) for n_blocks in grid
        ]
        coords[axis] = F.pmod(F.xxhash64(key), F.lit(grid[axis])).cast("int")
        # Alias the columns to avoid ambiguous references when both sides come from the same table.
        columns = [F.col(name).alias(name) for name in df.columns]
        tiled = df.select(
            *columns, coords[0].alias("tile_row"), coords[1].alias("tile_column")
        )
        # Tiles are small but expensive to score, so AQE must not coalesce their partitions.
        return tiled.repartition(
            get_shuffle_partitions(df), "tile_row", "tile_column"
        ).groupBy("tile_row", "tile_column")

    tiles = group_by_tile(queries, "query_id", 0).cogroup(
        group_by_tile(candidates.select("vec_id", "vector"), "vec_id", 1)
    )
    return tiles.applyInArrow(lambda left, right: tile_fn(left, right), schema)


def _to_matrix(vectors: pa.Table) -> np.ndarray:
    lists = vectors["vector"].combine_chunks()
    lengths = lists.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return matrix


def _compute_shifted_scores(
    bound: int, queries: pa.Table, candidates: pa.Table
) -> np.ndarray:
    """Compute inner products offset by `bound` to make them positive. Self-matches are set to -1."""
    left = _to_matrix(queries)
    right = _to_matrix(candidates)
    n_dims = min(left.shape[1], right.shape[1])
    exact_dtype = np.float64 if bound < _EXACT_IN_DOUBLE else np.int64
    scores = (
        left[:, :n_dims].astype(exact_dtype) @ right[:, :n_dims].T.astype(exact_dtype)
    ).astype(np.int64)
    scores += bound
    scores[
        queries["query_id"].to_numpy()[:, None] == candidates["vec_id"].to_numpy()
    ] = -1
    return scores


def _build_score_histogram(
    bound: int, shift: int, bits: int, queries: pa.Table, candidates: pa.Table
) -> pa.Table:
    """Count a tile's scores by their next `bits` bits. Bins below its top `wanted` cannot be selected and are pruned."""
    ids, prefixes, target_ranks = (
        queries[name].to_numpy() for name in ("query_id", "prefix", "wanted")
    )
    digits = (_compute_shifted_scores(bound, queries, candidates) >> shift) - (
        prefixes[:, None] << bits
    )
    flat_indices = (digits + (np.arange(len(ids))[:, None] << bits))[
        digits >> bits == 0
    ]
    counts = np.bincount(flat_indices, minlength=len(ids) << bits).reshape(
        len(ids), 1 << bits
    )
    n_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
    rows, bins = np.nonzero((counts > 0) & (n_above < target_ranks[:, None]))
    next_prefixes = (prefixes[rows] << bits) + bins
    return pa.table(
        {
            "query_id": ids[rows],
            "wanted": target_ranks[rows],
            "prefix": next_prefixes,
            "n": counts[rows, bins],
        }
    )


def _select_top_k_candidates(
    bound: int, queries: pa.Table, candidates: pa.Table
) -> pa.Table:
    """Return a tile's candidates that exceed each query's k-th score, plus up to `wanted` ties."""
    candidates = candidates.sort_by("vec_id")
    scores = _compute_shifted_scores(bound, queries, candidates)
    kth_scores, max_ties = (
        queries[name].to_numpy()[:, None] for name in ("prefix", "wanted")
    )
    ties = scores == kth_scores
    rows, columns = np.nonzero(
        (scores > kth_scores) | ties & (ties.cumsum(axis=1) <= max_ties)
    )
    result_arrays = (
        queries["query_id"].take(rows),
        candidates["vec_id"].take(columns),
        scores[rows, columns] - bound,
    )
    return pa.table(result_arrays, ["query_id", "vec_id", "score"])
