"""Apply a Python parser to each page in an HTML column."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# A batch can hold thousands of pages, whose results take several times the memory of the HTML as Python
# objects. To limit memory use, batches are processed in slices of about this many bytes.
SLICE_BYTES = 1_000_000

_Batches = Iterator[pa.RecordBatch]


def _with_batch_slicing(
    parse_batches: Callable[[_Batches], _Batches],
) -> Callable[[_Batches], _Batches]:
    def slice_batches(batches: _Batches) -> _Batches:
        for batch in batches:
            rows_per_slice = max(1, len(batch) * SLICE_BYTES // max(1, batch.nbytes))
            for start in range(0, len(batch), rows_per_slice):
                yield batch.slice(start, rows_per_slice)

    return lambda batches: parse_batches(slice_batches(batches))


def parse_html(
    pages: DataFrame, parser: Callable[[str], object], result_ddl: str
) -> DataFrame:
    """Replace the `html` column with `parser(html)`, using the column name and type in `result_ddl`.

    Pages are sent to Python in Arrow batches without a shuffle, and nulls are preserved. Spark cannot
    push filters or projections through this step, so apply them first.
    """
    field = StructType.fromDDL(result_ddl)[0]
    name = field.name
    arrow_type = to_arrow_type(field.dataType)

    def parse_batches(batches: _Batches) -> _Batches:
        for batch in batches:
            values = [
                parser(html.as_py()) if html.is_valid else None
                for html in batch["html"]
            ]
            yield batch.append_column(name, pa.array(values, arrow_type)).drop_columns(
                "html"
            )

    schema = StructType([*pages.drop("html").schema, field])
    return pages.withColumn("html", F.make_valid_utf8("html")).mapInArrow(
        _with_batch_slicing(parse_batches), schema
    )


def parse_until_first_match(
    pages: DataFrame,
    group_cols: Sequence[str],
    parser: Callable[[str], list],
    result_ddl: str,
) -> DataFrame:
    """Parse like `parse_html`, but after a non-empty result, drop consecutive pages of the same group unparsed."""
    field = StructType.fromDDL(result_ddl)[0]
    name = field.name
    arrow_type = to_arrow_type(field.dataType)

    def parse_batches(batches: _Batches) -> _Batches:
        matched_key = None
        for batch in batches:
            results = {}
            for row_index, key in enumerate(batch.select(group_cols).to_pylist()):
                if key != matched_key:
                    results[row_index] = parser(batch["html"][row_index].as_py())
                    matched_key = key if results[row_index] else None
            parsed = batch.drop_columns("html").take(
                pa.array(list(results), pa.int64())
            )
            yield parsed.append_column(
                name, pa.array(list(results.values()), arrow_type)
            )

    return pages.mapInArrow(
        _with_batch_slicing(parse_batches),
        StructType([*pages.drop("html").schema, field]),
    )
