"""Schemas and reader for the corpus preparation input tables."""

from pyspark.sql import DataFrame, SparkSession

from pickrank.sources.inputs import table_path

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "labels": "doc_id BIGINT, quality BIGINT, toxic BIGINT",
    "benchmark": "item_id BIGINT, text STRING",
    "embeddings": "vec_id BIGINT, embedding ARRAY<DOUBLE>",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
}

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table `name` from `data_dir` with its declared schema. Narrower numeric types are widened."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
