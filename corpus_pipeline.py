"""Pipeline that turns raw documents into training tokens.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory, and processes
the full output of the previous stage. Every stage except the last returns only the columns of
`documents`. Empty input produces empty output at every stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickrank.llm import bpe, decontamination, language, line_dedup, near_dedup
from pickrank.llm.tables import DOCUMENT_COLUMNS, read_table
from pickrank.plans.joins import broadcast_if_small, lookup_join
from pickrank.plans.lineage import (
    IterationCheckpointer,
    materialize,
    short_lived_results,
)


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set `lang` to the detected language and drop documents without one, such as null or empty texts.

    The model is fitted on the labelled documents in `sf_dir`. Duplicate rows and null ids get no special handling.
    """
    model = language.fit_language_model(read_table(spark, sf_dir, "documents"))
    docs = docs.select(
        *DOCUMENT_COLUMNS,
        F.xxhash64("text", F.isnull("text"), "source").alias("version")
    )
    predictions = language.identify_languages(
        language.extract_document_signals(docs),
        model,
        carry=["doc_id", "version", "lang"],
    )
    # Join back only rejections and changed labels, so the document text rarely needs a shuffle.
    changes = predictions.filter(
        ~F.col("accepted") | ~F.col("lang").eqNullSafe(F.col("language"))
    )
    changes = materialize(
        changes.select("doc_id", "version", "language", "accepted").distinct()
    )
    joined = lookup_join(docs, broadcast_if_small(changes), ["doc_id", "version"])
    accepted_docs = joined.filter(F.coalesce("accepted", F.lit(True)))
    return accepted_docs.withColumn("lang", F.coalesce("language", "lang")).select(
        *DOCUMENT_COLUMNS
    )


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines shared by many sources, keeping each only in its first document.

    Drops documents left blank and recomputes `n_chars`. Duplicate rows and already null or blank texts are kept.
    """
    cleaned = line_dedup.remove_boilerplate(
        docs.select(*DOCUMENT_COLUMNS), keep_first=True
    )
    filtered_docs = cleaned.filter(
        (F.col("n_removed") == 0) | F.col("text").rlike(r"(?U)\S")
    )
    return filtered_docs.withColumn("n_chars", F.length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster. Documents with no words or no id are always kept."""
    return near_dedup.drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains a `benchmark` item, regardless of id. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs.select(*DOCUMENT_COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `(doc_id, lang, source, token_ids, n_tokens)` for each row. Null or empty text yields no tokens."""
    encoded = bpe.encode_texts(
        docs, bpe.Tokenizer(bpe.read_ranks()), carry=["doc_id", "lang", "source"]
    )
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, checkpointing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer(spark)
    for _, stage in STAGES:
        with short_lived_results(spark):
            docs = checkpointer.advance(stage(spark, docs, sf_dir))
    return docs
