"""Distributed `row_number`, `lag` and `lead` for data too large to sort in one task.

A window sorts each of its partitions in a single task. Here the data is split into range partitions of similar
size, each is numbered independently, and a summary with one row per partition provides their offsets.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pickrank.plans.lineage import checkpoint


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Sort `df` and add a global 1-based row number as `output_col`. The sort runs eagerly, with one shuffle.

    The slices are the sort's own range partitions. A unique final sort key lets duplicate rows
    span multiple partitions, and the checkpoint ensures both sides of the join see the same partitioning.
    """
    ordered = df.withColumn("_id", F.monotonically_increasing_id()).orderBy(
        *order_by, "_id"
    )
    ordered = checkpoint(
        ordered.withColumns(
            {"slice": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    sizes = ordered.groupBy("slice").agg(
        F.count("*").alias("size"), F.max("_id").alias("last_id")
    )
    offsets = sizes.select(
        "slice",
        (F.sum("size").over(Window.orderBy("slice")) - F.col("last_id")).alias(
            "_shift"
        ),
    )
    return ordered.join(F.broadcast(offsets), "slice", "left").select(
        F.expr("_id + _shift").alias(output_col), *df.columns
    )


def with_adjacent_value(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
    ahead: bool = False,
) -> DataFrame:
    """Add `output_col` with `value_col` from the group's previous row, or its next row if `ahead` is true.

    Equivalent to `lag` or `lead`, but scales to any group size by self-joining on adjacent row numbers.
    """
    numbered = with_row_number(df, [*group_by, *order_by], "_number")
    shifted = numbered.select(
        (F.col("_number") + (-1 if ahead else 1)).alias("_number"),
        *group_by,
        F.col(value_col).alias(output_col)
    )
    return numbered.join(shifted, ["_number", *group_by], "left").select(
        *df.columns, output_col
    )
