"""Near-duplicate document detection using min-max hashing and locality-sensitive hashing (LSH).

Under a random permutation, two sets have the same minimum with a probability equal to their Jaccard
similarity, and likewise the same maximum. Keeping both gives two signature values for each hash
evaluation, still unbiased and with slightly less variance (Ji et al., "Min-Max Hash for Jaccard
Similarity", 2013). Documents whose signatures match in a band share an LSH bucket.

Buckets can be heavily skewed, so their candidate pairs are never materialized. They are resolved in
stages that preserve connectivity, and every edge is verified on the full shingle sets:

1. Link identical sets by digest and keep one representative.
2. Compare each bucket member with the pivot (minimum id). This resolves large clusters in linear time.
3. In unresolved buckets, keep only documents that share enough shingles with other groups. This
   prunes documents that only have a passage in common, also in linear time.
4. Compare the rest exactly, in bounded-size tiles (block pairs) that each return a spanning forest.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickrank.llm.batches import (
    combine_hashes,
    ngram_hashes,
    map_texts,
    text_bytes,
    word_hashes,
)
from pickrank.plans.components import connected_components, build_star_edges
from pickrank.plans.joins import broadcast_if_small, lookup_join
from pickrank.plans.lineage import materialize, materialize_result
from pickrank.plans.ranking import top_per_group

BLOCK_SHINGLES = 400_000
BLOCK_DOCUMENTS = 1_000

_STEP = 4096


@dataclass(frozen=True)
class MinMaxHasher:
    """Shingling, LSH banding and Jaccard threshold for near-duplicate detection.

    With the default 40 bands, a pair at exactly 75% similarity has a false negative rate of 3 in 10 million.
    """

    shingle_words: int = 5
    min_percent: int = 75
    permutations: int = 80
    band_rows: int = 4
    seed: int = 0

    def __post_init__(self):
        if self.permutations % self.band_rows:
            raise ValueError("permutations must be a multiple of band_rows")
        coeffs = np.random.default_rng(self.seed).integers(
            2**32, size=(2, self.permutations, 1), dtype=np.uint32
        )
        object.__setattr__(self, "_factors", coeffs[0] | 1)
        object.__setattr__(self, "_offsets", coeffs[1])

    def shingles(self, text: bytes) -> np.ndarray:
        """Return sorted, distinct shingle hashes. A text shorter than a shingle yields one, or none if it has no words."""
        words = word_hashes(text)
        hashes = np.sort(
            ngram_hashes(words, min(self.shingle_words, len(words)) or 1).view(np.int64)
        )
        return np.delete(hashes, np.flatnonzero(hashes[1:] == hashes[:-1]))

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the minimum of a non-empty set under each permutation, followed by the maxima."""
        minima, maxima = [], []
        for start in range(0, len(shingles), _STEP):
            permuted = self._factors * shingles[start : start + _STEP].astype(np.uint32)
            permuted += self._offsets
            minima.append(permuted.min(axis=1))
            maxima.append(permuted.max(axis=1))
        return np.concatenate([np.minimum.reduce(minima), np.maximum.reduce(maxima)])

    def buckets(self, shingles: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per signature band, or no keys for an empty set."""
        if not len(shingles):
            return shingles
        bands = self.signature(shingles).reshape(-1, self.band_rows)
        return combine_hashes(np.arange(len(bands), dtype=np.uint64), *bands.T).view(
            np.int64
        )

    def is_similar(self, overlap, left_size, right_size):
        """Check whether two sets with `overlap` common shingles meet the Jaccard threshold. Accepts columns or arrays."""
        return overlap * 100 >= (left_size + right_size - overlap) * self.min_percent


DEFAULT_HASHER = MinMaxHasher()


def find_near_duplicate_groups(
    docs: DataFrame, hasher: MinMaxHasher = DEFAULT_HASHER
) -> DataFrame:
    """Cluster near duplicates and return `(doc_id, n_shingles, component_id, kept, n_rows)` per document.

    `component_id` is the minimum id in the connected component, and `kept` marks that document. Null
    texts and texts without words match nothing. The `n_rows` rows sharing an id count as one document,
    with the edges of all its texts and the largest shingle count. Rows with a null id are excluded,
    empty input gives empty output, and columns other than `doc_id` and `text` are ignored.
    """
    texts = docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), text_bytes()
    )

    def fingerprint_text(text: bytes) -> tuple:
        shingles = hasher.shingles(text)
        return (
            len(shingles),
            xxhash.xxh3_128_digest(shingles.tobytes()),
            hasher.buckets(shingles),
        )

    def build_groups() -> DataFrame:
        fingerprints = materialize(
            map_texts(
                texts,
                fingerprint_text,
                "n_shingles BIGINT, digest BINARY, buckets ARRAY<BIGINT>",
            )
        )
        non_empty = fingerprints.filter(F.col("n_shingles") > 0)
        exact_edges = build_star_edges(
            non_empty.select("doc_id", "digest"), ["digest"], "doc_id"
        )
        unique_docs = non_empty.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"), F.first("buckets").alias("buckets")
        )
        components = connected_components(
            exact_edges.union(_find_near_duplicate_edges(texts, unique_docs, hasher))
        ).toDF("doc_id", "leader")
        sizes = fingerprints.groupBy("doc_id").agg(
            F.max("n_shingles").alias("n_shingles"), F.count("*").alias("n_rows")
        )
        component_id = F.coalesce("leader", "doc_id").alias("component_id")
        is_kept = F.col("leader").isNull().alias("kept")
        return sizes.join(components, "doc_id", "left").select(
            "doc_id", "n_shingles", component_id, is_kept, "n_rows"
        )

    return materialize_result(docs.sparkSession, build_groups)


def drop_near_duplicates(
    docs: DataFrame, hasher: MinMaxHasher = DEFAULT_HASHER
) -> DataFrame:
    """Keep the document with the minimum id in each near-duplicate group, with all its columns.

    For duplicate ids, the row whose text sorts last is kept. All rows with a null id are kept.
    """
    groups = find_near_duplicate_groups(docs, hasher)
    has_duplicate_id = F.col("n_rows") > 1
    rows = docs.select("doc_id", F.struct("*").alias("row"))

    def filter_by_ids(ids_df: DataFrame, how: str) -> DataFrame:
        return lookup_join(
            rows, broadcast_if_small(ids_df.select("doc_id")), ["doc_id"], how
        )

    unique_id_rows = filter_by_ids(
        groups.filter(~F.col("kept") | has_duplicate_id), "left_anti"
    )
    duplicate_id_rows = filter_by_ids(
        groups.filter(F.col("kept") & has_duplicate_id), "left_semi"
    )
    order_by = [F.desc("row.text"), F.to_json("row")]
    return unique_id_rows.union(
        top_per_group(duplicate_id_rows, ["doc_id"], order_by, 1).drop("rank")
    ).select("row.*")


def _find_near_duplicate_edges(
    texts: DataFrame, unique_docs: DataFrame, hasher: MinMaxHasher
) -> DataFrame:
    """Return enough verified edges to connect all similar documents that share a bucket."""

    def compute_shingles(text: bytes) -> tuple:
        shingles = hasher.shingles(text)
        return len(shingles), shingles

    members = _find_multi_label_buckets(
        unique_docs.select(
            F.explode("buckets").alias("bucket"),
            "doc_id",
            F.col("doc_id").alias("label"),
        )
    )
    candidate_ids = broadcast_if_small(materialize(members.select("doc_id").distinct()))
    candidates = lookup_join(texts, candidate_ids, ["doc_id"], "left_semi").distinct()
    shingle_sets = materialize(
        map_texts(candidates, compute_shingles, "size BIGINT, shingles ARRAY<BIGINT>")
    )

    non_pivots = members.filter(F.col("doc_id") != F.col("pivot")).drop("label")
    pairs = lookup_join(
        non_pivots.select("doc_id", "pivot").distinct(),
        shingle_sets,
        ["doc_id"],
        "inner",
    )
    pairs = lookup_join(
        pairs,
        shingle_sets.toDF("pivot", "pivot_size", "pivot_shingles"),
        ["pivot"],
        "inner",
    )
    overlap = F.size(F.array_intersect("shingles", "pivot_shingles")).cast("long")
    pivot_edges = pairs.filter(
        hasher.is_similar(overlap, F.col("size"), F.col("pivot_size"))
    )
    pivot_edges = materialize(pivot_edges.select("doc_id", "pivot"))

    labels = pivot_edges.groupBy("doc_id").agg(F.min("pivot").alias("label"))
    members = _find_multi_label_buckets(
        lookup_join(non_pivots, labels, ["doc_id"]).withColumn(
            "label", F.coalesce("label", "doc_id")
        )
    )
    members = _find_multi_label_buckets(
        lookup_join(
            members,
            _filter_by_shingle_overlap(members, shingle_sets, hasher),
            ["doc_id"],
            "left_semi",
        )
    )
    return pivot_edges.union(
        _tile_links(
            _assign_block_pairs(
                _group_overlapping_buckets(members, shingle_sets), shingle_sets
            ),
            hasher,
        )
    )


def _find_multi_label_buckets(members: DataFrame) -> DataFrame:
    """Return `(bucket, doc_id, label)` for buckets with multiple labels, adding the minimum id as `pivot`.

    Documents with the same label are already connected, so single-label buckets can be skipped.
    """
    members = members.select("bucket", "doc_id", "label")
    has_multiple_labels = (F.min("label") < F.max("label")).alias("is_divided")
    buckets = (
        members.groupBy("bucket")
        .agg(F.min("doc_id").alias("pivot"), has_multiple_labels)
        .filter("is_divided")
    )
    return materialize(
        lookup_join(
            members, buckets.drop("is_divided").hint("merge"), ["bucket"], "inner"
        )
    )


def _filter_by_shingle_overlap(
    members: DataFrame, shingle_sets: DataFrame, hasher: MinMaxHasher
) -> DataFrame:
    """Return the ids of members whose shingle overlap with all other labels combined meets the threshold."""
    labelled = lookup_join(
        shingle_sets, members.select("doc_id", "label").distinct(), ["doc_id"], "inner"
    )
    shingles = labelled.select(
        "doc_id", "label", "size", F.explode("shingles").alias("shingle")
    )
    shingle_flags = shingles.groupBy("shingle").agg(
        (F.min("label") < F.max("label")).alias("is_shared")
    )
    shared_shingles = lookup_join(
        shingles,
        shingle_flags.filter("is_shared").select("shingle").hint("merge"),
        ["shingle"],
        "left_semi",
    )
    counts = shared_shingles.groupBy("doc_id", "size").count()
    return counts.filter(
        hasher.is_similar(F.col("count"), F.col("count"), F.col("size"))
    ).select("doc_id")


def _group_overlapping_buckets(
    members: DataFrame, shingle_sets: DataFrame
) -> DataFrame:
    """Group overlapping buckets into families, returning `(family, doc_id, label, load)`.

    Buckets are never split, and `load` is the block capacity a document uses. Similar documents share
    many buckets, so grouping shuffles a shingle set once per family instead of once per bucket.
    """
    min_pivots = members.groupBy("doc_id").agg(F.min("pivot").alias("nearest"))
    bucket_families = (
        lookup_join(members, min_pivots, ["doc_id"])
        .groupBy("bucket")
        .agg(F.min("nearest").alias("family"))
    )
    families = (
        lookup_join(members, bucket_families, ["bucket"])
        .select("family", "doc_id", "label")
        .distinct()
    )
    load = F.sum(F.greatest("size", F.lit(BLOCK_SHINGLES // BLOCK_DOCUMENTS))).alias(
        "load"
    )
    return materialize(
        lookup_join(
            families, shingle_sets.groupBy("doc_id").agg(load), ["doc_id"], "inner"
        )
    )


def _assign_block_pairs(families: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    """Hash-partition each family into blocks and replicate each shingle set to its `(low, high)` block pairs.

    The label with the highest load in a family (`core`) gets dedicated blocks, which are not paired with each other.
    """
    label_loads = families.groupBy("family", "label").agg(F.sum("load").alias("load"))
    block_counts = label_loads.groupBy("family").agg(
        F.max(F.struct("load", "label"))["label"].alias("core"),
        F.ceil(F.max("load") / BLOCK_SHINGLES).alias("core_blocks"),
        F.ceil((F.sum("load") - F.max("load")) / BLOCK_SHINGLES).alias("loose_blocks"),
    )
    in_core = F.col("label") == F.col("core")
    id_hash = F.xxhash64("doc_id")
    n_core = F.col("core_blocks")
    n_other = F.col("loose_blocks")
    assignments = lookup_join(families, block_counts, ["family"]).select(
        "family",
        "doc_id",
        F.when(in_core, n_other + F.pmod(id_hash, n_core))
        .otherwise(F.pmod(id_hash, n_other))
        .alias("block"),
        F.when(in_core, n_other).otherwise(n_other + n_core).alias("partners"),
    )
    paired = lookup_join(assignments, shingle_sets, ["doc_id"], "inner")
    paired = paired.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), F.col("partners") - 1))
    )
    low = F.least("block", "partner").alias("low")
    high = F.greatest("block", "partner").alias("high")
    return paired.select("family", low, high, "block", "doc_id", "size", "shingles")


def _tile_links(tiles: DataFrame, hasher: MinMaxHasher) -> DataFrame:
    def build_spanning_forest(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("doc_id").combine_chunks()
        ids, sizes, blocks = (
            tile[name].to_numpy() for name in ("doc_id", "size", "block")
        )
        left, right = (
            np.flatnonzero(blocks == tile[side][0].as_py()) for side in ("low", "high")
        )
        overlap = _intersection_sizes(
            tile["shingles"].chunk(0).flatten().to_numpy(), sizes, left, right
        )
        adjacency = np.zeros((len(ids), len(ids)), bool)
        adjacency[np.ix_(left, right)] = hasher.is_similar(
            overlap, sizes[left, None], sizes[None, right]
        )
        roots = _label_components(adjacency | adjacency.T)
        is_non_root = roots != np.arange(len(ids))
        return pa.table({"doc_id": ids[is_non_root], "root": ids[roots[is_non_root]]})

    return tiles.groupBy("family", "low", "high").applyInArrow(
        build_spanning_forest, "doc_id BIGINT, root BIGINT"
    )


def _intersection_sizes(
    shingles: np.ndarray, sizes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count shingles shared by distinct sets in `left` and `right` by multiplying incidence matrices."""
    order = np.argsort(shingles)
    values = shingles[order]
    set_indices = np.arange(len(sizes)).repeat(sizes)[order]
    is_first = np.r_[True, values[1:] != values[:-1]]
    is_shared = ~(is_first & np.r_[is_first[1:], True])
    set_indices = set_indices[is_shared]
    columns = np.cumsum(is_first[is_shared]) - 1
    overlap = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, columns.max(initial=-1) + 1, _STEP):
        chunk = slice(*np.searchsorted(columns, [start, start + _STEP]))
        incidence = np.zeros((len(sizes), columns[chunk][-1] - start + 1), np.float32)
        incidence[set_indices[chunk], columns[chunk] - start] = 1
        overlap += (incidence[left] @ incidence[right].T).astype(np.int64)
    return overlap


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with the minimum node in its connected component."""
    roots = np.arange(len(adjacency))
    unvisited = adjacency.any(axis=1)
    for root in np.flatnonzero(unvisited):
        frontier = [root] if unvisited[root] else []
        while len(frontier):
            roots[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots
