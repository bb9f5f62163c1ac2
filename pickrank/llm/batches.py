"""Helpers for applying Python functions to text in size-bounded Arrow batches."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from pickrank.llm.columns import or_empty

BATCH_BYTES = 4 << 20


def text_bytes() -> Column:
    """Cast the `text` column to UTF-8 bytes, treating null as empty."""
    return or_empty("text").cast("binary").alias("text")


def split_batches(
    batches: Iterator[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices with at most `max_bytes` of `text`, excluding each slice's first row."""
    for batch in batches:
        slice_ids = np.cumsum(pc.binary_length(batch["text"]).to_numpy()) // max_bytes
        _, offsets, lengths = np.unique(
            slice_ids, return_index=True, return_counts=True
        )
        yield from map(batch.slice, offsets, lengths)


def map_texts(df: DataFrame, func: Callable[..., tuple], result_ddl: str) -> DataFrame:
    """Apply `func` to `text`, which must be non-null, and replace that column with those in `result_ddl`."""
    result_fields = StructType.fromDDL(result_ddl)
    arrow_types = [to_arrow_type(field.dataType) for field in result_fields]
    schema = StructType([*df.drop("text").schema, *result_fields])

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            result_columns = zip(*map(func, batch["text"].to_pylist()), strict=True)
            yield pa.record_batch(
                [
                    *batch.drop_columns("text").columns,
                    *map(pa.array, result_columns, arrow_types),
                ],
                schema.names,
            )

    return df.mapInArrow(process_batches, schema)


def word_hashes(text: bytes) -> np.ndarray:
    """Return a 64-bit hash of each word, after lowercasing ASCII letters and splitting on ASCII whitespace."""
    words = text.lower().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def combine_hashes(*arrays: np.ndarray) -> np.ndarray:
    """Combine equal-length unsigned integer arrays element-wise into 64-bit hashes."""
    combined = np.full(len(arrays[0]), len(arrays), np.uint64)
    for array in arrays:
        combined = (combined ^ array) * np.uint64(0x9E3779B97F4A7C15)
        combined ^= combined >> np.uint64(32)
    return combined


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Combine word hashes into one hash per n-gram. The result is empty if there are fewer than `n` words."""
    num_ngrams = max(len(hashes) - n + 1, 0)
    return combine_hashes(
        *(hashes[offset : offset + num_ngrams] for offset in range(n))
    )
