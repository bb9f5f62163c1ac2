"""Remove boilerplate by deduplicating lines that appear on many different sites.

Line frequency is measured in distinct sites, so a footer repeated a million times on one site is kept,
while a cookie notice on a thousand sites is removed. Site counts are estimated with one HyperLogLog sketch
per line hash. Sketches are merged before and after the shuffle, so each task emits one small row per
line regardless of how often it occurs. Only lines with an estimate near the threshold are counted exactly.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickrank.llm.columns import let
from pickrank.plans.joins import broadcast_if_small, lookup_join
from pickrank.plans.lineage import materialize, materialize_result

MIN_SITES = 10
SKETCH_BITS = 10

_STANDARD_ERRORS = 6
_PADDING = " \t\r\f\v\u00a0"


def build_line_sketches(docs: DataFrame, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """Return `(line, sites, first_doc)`: each line hash with an HLL sketch of its sites and its minimum `doc_id`.

    Sketches from multiple crawls can be merged with `hll_union_agg`.
    """
    site_sketch = F.hll_sketch_agg("site", sketch_bits).alias("sites")
    return (
        _explode_line_hashes(docs)
        .groupBy("line")
        .agg(site_sketch, F.min("doc_id").alias("first_doc"))
    )


def find_boilerplate_lines(
    docs: DataFrame, min_sites: int = MIN_SITES, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Return `(line, first_doc)` for each line hash that appears on at least `min_sites` sites."""
    error_margin = 1 + min_sites * _STANDARD_ERRORS * 1.04 / math.sqrt(2**sketch_bits)

    def compute_boilerplate() -> DataFrame:
        estimate = F.hll_sketch_estimate("sites").alias("sites")
        approx_counts = build_line_sketches(docs, sketch_bits).select(
            "line", "first_doc", estimate
        )
        candidates = materialize(
            approx_counts.filter(F.col("sites") >= min_sites - error_margin)
        )
        near_threshold = candidates.filter(
            F.col("sites") <= min_sites + error_margin
        ).select("line")
        exact_counts = (
            lookup_join(
                _explode_line_hashes(docs),
                broadcast_if_small(near_threshold),
                ["line"],
                "left_semi",
            )
            .groupBy("line")
            .agg(
                F.min("doc_id").alias("first_doc"),
                F.count_distinct("site").alias("sites"),
            )
        )
        above_threshold = candidates.filter(F.col("sites") > min_sites + error_margin)
        return above_threshold.unionByName(
            exact_counts.filter(F.col("sites") >= min_sites)
        ).drop("sites")

    return materialize_result(docs.sparkSession, compute_boilerplate)


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = MIN_SITES,
    keep_first: bool = False,
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """Remove boilerplate lines from `text` and add `n_lines` and `n_removed`, keeping every row of `docs`.

    `docs` requires `doc_id`, `text` and `source` (the site). Lines are split on line feeds and compared after
    trimming whitespace; blank lines are always kept. With `keep_first`, each line is kept in the document
    with the lowest id, so that an article syndicated across many sites is not lost from the corpus.

    Null text stays null and has zero lines. Null sources count as one site. Duplicate rows and null ids
    are processed normally, and empty input is supported. Other columns pass through, but existing
    `n_lines` and `n_removed` columns are overwritten.
    """
    boilerplate = broadcast_if_small(
        find_boilerplate_lines(docs, min_sites, sketch_bits)
    )
    matches = lookup_join(_explode_line_hashes(docs), boilerplate, ["line"], "inner")
    if keep_first:
        matches = matches.filter(~F.col("doc_id").eqNullSafe(F.col("first_doc")))
    positions_to_drop = matches.groupBy("doc_id", "version").agg(
        F.collect_set("position").alias("cuts")
    )

    def drop_matched_lines(lines):
        positions_to_keep = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "cuts"
        )
        return F.array_join(
            F.transform(positions_to_keep, lambda position: lines[position]), "\n"
        )

    text = F.col("row.text")
    lines = F.split("row.text", "\n")
    cleaned_row = (
        F.col("row")
        .withField(
            "text",
            F.when(F.col("cuts").isNull(), text).otherwise(
                let(lines, drop_matched_lines)
            ),
        )
        .withField("n_lines", F.coalesce(F.array_size(lines), F.lit(0)).cast("long"))
        .withField("n_removed", F.coalesce(F.array_size("cuts"), F.lit(0)).cast("long"))
    )
    keyed_docs = docs.select(
        "doc_id", F.xxhash64("text").alias("version"), F.struct("*").alias("row")
    )
    return (
        lookup_join(keyed_docs, positions_to_drop, ["doc_id", "version"])
        .select(cleaned_row.alias("row"))
        .select("row.*")
    )


def _explode_line_hashes(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line with its hash. `version` distinguishes texts that share a `doc_id`."""
    keyed_docs = docs.select(
        "doc_id",
        "text",
        F.xxhash64("text").alias("version"),
        F.xxhash64("source").alias("site"),
    )
    lines = keyed_docs.select(
        "doc_id",
        "version",
        "site",
        F.posexplode(F.split("text", "\n")).alias("position", "line"),
    )
    trimmed = F.btrim("line", F.lit(_PADDING))
    return lines.filter(trimmed != "").withColumn("line", F.xxhash64(trimmed))
