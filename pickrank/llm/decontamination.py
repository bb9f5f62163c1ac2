"""Detect benchmark test items in training documents.

An item has leaked into a document if the document contains a given fraction of its word shingles. Jaccard
similarity is unsuitable because items are much smaller than documents, so the search uses containment
MinHash (Broder, "On the Resemblance and Containment of Documents", 1997): the fraction of an item's
smallest hashes found in a document estimates the fraction of all its shingles found there.

No single sketch length suits both ten and ten thousand shingles, so items are partitioned by size.
A partition's upper bound sets its sketch length, and its lower bound sets the minimum document size.
A document's sketch consists of its hashes up to the maximum sketch hash of the partitions it qualifies for.
Candidate pairs with enough matching sketch entries are then verified against their full shingle sets.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pickrank.llm.columns import let, or_empty
from pickrank.plans.joins import broadcast_if_small, lookup_join
from pickrank.plans.lineage import materialize, materialize_result
from pickrank.plans.ranking import top_per_group

# Maximum number of 64-bit rows in the bitmap prefilter. Caps its broadcast size for any benchmark.
FILTER_ROWS = 2**21

_PARTITION_GROWTH = 1.25
_TEMPLATE_ITEMS = 16


@dataclass(frozen=True)
class ContainmentRule:
    """Shingle size, containment threshold and maximum sketch length for leak detection.

    Up to `max_sketch`, a sketch is longer than the number of shingles a leak may be missing, so there are no
    false negatives. For larger items, the false negative probability is below `(1 - containment) ** max_sketch`.
    """

    shingle_words: int = 5
    min_percent: int = 50
    max_sketch: int = 40

    def runs(self, words: Column) -> Column:
        """Return each n-gram of `shingle_words` words as a struct, in order."""
        count = F.greatest(F.size(words) - self.shingle_words + 1, F.lit(0))
        return F.arrays_zip(
            *(F.slice(words, offset + 1, count) for offset in range(self.shingle_words))
        )

    def words_of(self, ngram: Column) -> list[Column]:
        """Return the words of an n-gram struct produced by `runs`."""
        return [ngram[str(i)] for i in range(self.shingle_words)]

    def shingles(self, text: Column) -> Column:
        """Return the text's word shingles as space-separated strings, in order."""
        return F.transform(
            let(_tokenize_words(text), self.runs),
            lambda ngram: F.concat_ws(" ", *self.words_of(ngram)),
        )

    def needed(self, size: Column) -> Column:
        """Return the minimum number of matching shingles for an item with `size` shingles."""
        return F.ceil(size.cast("long") * self.min_percent / 100)


DEFAULT_CONTAINMENT_RULE = ContainmentRule()


def find_leaks(
    docs: DataFrame, items: DataFrame, rule: ContainmentRule = DEFAULT_CONTAINMENT_RULE
) -> DataFrame:
    """Return `(doc_id, version, item_id, containment)` for each benchmark item found in a document.

    `docs` requires `doc_id` and `text`, and `items` requires `item_id` and `text`; other columns are ignored.
    `version` is the `xxhash64` of the document's text and distinguishes rows with duplicate or null ids.
    Words are case-insensitive sequences of letters and digits, so punctuation and whitespace are ignored.
    On either side, texts that are null or shorter than a shingle never match. Duplicate rows count once,
    and an item with several texts gets its highest containment. If either input is empty, so is the result.
    """
    doc_texts = docs.select("doc_id", F.xxhash64("text").alias("version"), "text")
    hashed_items = items.select("item_id", F.xxhash64("text").alias("item"), "text")

    def compute_leaks() -> DataFrame:
        item_texts = hashed_items.select("item", "text").distinct()
        item_shingles = item_texts.select(
            "item", F.array_distinct(rule.shingles(F.col("text"))).alias("wanted")
        )
        item_shingles = materialize(
            item_shingles.withColumn("size", F.size("wanted"))
        ).filter(F.col("size") > 0)
        candidates = materialize(
            _find_candidate_pairs(
                doc_texts, materialize(_build_item_sketches(item_shingles, rule)), rule
            )
        )

        candidate_docs = lookup_join(
            doc_texts,
            broadcast_if_small(candidates.drop("item")),
            ["doc_id", "version"],
            "left_semi",
        )
        pairs = lookup_join(candidates, item_shingles, ["item"], "inner")
        doc_shingles = candidate_docs.distinct().select(
            "doc_id", "version", rule.shingles(F.col("text")).alias("present")
        )
        overlaps = lookup_join(
            pairs, doc_shingles, ["doc_id", "version"], "inner"
        ).select(
            "doc_id",
            "version",
            "item",
            "size",
            F.size(F.array_intersect("present", "wanted")).alias("shared"),
        )
        leaks = overlaps.filter(F.col("shared") >= rule.needed(F.col("size")))
        return (
            lookup_join(
                leaks,
                hashed_items.select("item", "item_id").distinct(),
                ["item"],
                "inner",
            )
            .groupBy("doc_id", "version", "item_id")
            .agg(F.max(F.col("shared") / F.col("size")).alias("containment"))
        )

    return materialize_result(docs.sparkSession, compute_leaks)


def flag_contaminated(
    docs: DataFrame, items: DataFrame, rule: ContainmentRule = DEFAULT_CONTAINMENT_RULE
) -> DataFrame:
    """Return `(doc_id, contaminated, n_items, containment)` for every row of `docs`, using `find_leaks`.

    `containment` is the maximum over the document's leaked items, or 0 if there are none.
    """
    leaks_by_doc = find_leaks(docs, items, rule).groupBy("doc_id", "version")
    summary = leaks_by_doc.agg(
        F.count("*").alias("n_items"), F.max("containment").alias("containment")
    )
    return lookup_join(
        docs.select("doc_id", F.xxhash64("text").alias("version")),
        summary,
        ["doc_id", "version"],
    ).select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        F.coalesce("containment", F.lit(0.0)).alias("containment"),
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rule: ContainmentRule = DEFAULT_CONTAINMENT_RULE
) -> DataFrame:
    """Drop the rows of `docs` in which `find_leaks` detects a leak, preserving all columns."""
    leaks = broadcast_if_small(
        find_leaks(docs, items, rule).select("doc_id", "version").distinct()
    )
    keyed_docs = docs.select(
        "doc_id", F.xxhash64("text").alias("version"), F.struct("*").alias("row")
    )
    return lookup_join(keyed_docs, leaks, ["doc_id", "version"], "left_anti").select(
        "row.*"
    )


def _tokenize_words(text: Column) -> Column:
    return F.regexp_extract_all(
        F.lower(or_empty(text)), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )


def _build_item_sketches(item_shingles: DataFrame, rule: ContainmentRule) -> DataFrame:
    """Return `(hash, item, partition, needed, min_hits)` for each entry of each item's sketch."""
    size = F.col("size")
    partition = F.greatest(
        F.ceil(F.pow(_PARTITION_GROWTH, F.ceil(F.log(_PARTITION_GROWTH, size)))), size
    )
    full_recall_length = F.col("partition") - rule.needed(F.col("partition")) + 1
    items = item_shingles.withColumns(
        {"partition": partition, "needed": rule.needed(size)}
    )
    items = items.withColumn(
        "length", F.least(full_recall_length, size, F.lit(rule.max_sketch))
    )
    words = [F.split("shingle", " ")[i] for i in range(rule.shingle_words)]
    hashes = items.withColumn("shingle", F.explode("wanted")).withColumn(
        "hash", F.xxhash64(*words)
    )

    # A template shingle shared by many items would pair each of them with every document containing it.
    # Rank these shingles last when any choice of sketch entries guarantees full recall.
    template_hashes = (
        hashes.groupBy("hash").count().filter(F.col("count") > _TEMPLATE_ITEMS)
    )
    is_deprioritized = F.col("count").isNotNull() & (
        full_recall_length <= rule.max_sketch
    )
    sort_keys = [is_deprioritized, F.col("hash")]
    ranked = top_per_group(
        lookup_join(hashes, template_hashes, ["hash"]),
        ["item"],
        sort_keys,
        rule.max_sketch,
    )
    min_hits = F.greatest(F.col("length") - (size - F.col("needed")), F.lit(1)).alias(
        "min_hits"
    )
    return ranked.filter(F.col("rank") <= F.col("length")).select(
        "hash", "item", "partition", "needed", min_hits
    )


def _find_candidate_pairs(
    doc_texts: DataFrame, sketches: DataFrame, rule: ContainmentRule
) -> DataFrame:
    """Return `(doc_id, version, item)` for pairs whose sketches share at least `min_hits` hashes."""
    # Size bounds grow geometrically, so this collects fewer than a hundred rows.
    partition_stats = (
        sketches.groupBy("partition").agg(F.min("needed"), F.max("hash")).collect()
    )
    hash_cutoffs = [
        F.when(F.size("words") >= min_overlap, F.lit(max_hash))
        for _, min_overlap, max_hash in partition_stats
    ]
    # Keep the cutoff non-nullable, or Spark adds a null filter that re-tokenizes the text for each size partition.
    hash_cutoff = F.coalesce(F.array_max(F.array(*hash_cutoffs)), F.lit(-(2**63)))
    doc_hashes = (
        doc_texts.withColumn("words", _tokenize_words(F.col("text")))
        .withColumn("ceiling", hash_cutoff)
        .select(
            "doc_id",
            "version",
            "ceiling",
            F.explode(rule.runs(F.col("words"))).alias("run"),
        )
        .select(
            "doc_id",
            "version",
            "ceiling",
            F.xxhash64(*rule.words_of(F.col("run"))).alias("hash"),
        )
        .filter(F.col("hash") <= F.col("ceiling"))
    )

    slot = F.pmod(F.shiftright("hash", 6), F.lit(FILTER_ROWS)).alias("slot")
    bitmask = F.expr("shiftleft(1L, int(hash & 63))")
    bitmap = sketches.groupBy(slot).agg(F.bit_or(bitmask).alias("bits"))
    prefiltered = (
        doc_hashes.select("*", slot)
        .join(F.broadcast(bitmap), "slot")
        .filter(F.col("bits").bitwiseAND(bitmask) != 0)
    )

    hits = lookup_join(
        prefiltered.select("doc_id", "version", "hash").distinct(),
        sketches,
        ["hash"],
        "inner",
    )
    hit_counts = hits.groupBy("doc_id", "version", "item", "min_hits").count()
    return hit_counts.filter(F.col("count") >= F.col("min_hits")).select(
        "doc_id", "version", "item"
    )
