"""Top-N selection per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top `n` rows of each group, with a 1-based `rank` column.

    Filtering on the row number before casting it lets Spark keep only `n` rows per group and task before the
    shuffle, so large groups do not cause skew.
    """
    ranked = df.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    )
    return ranked.filter(F.col("rank") <= n).withColumn(
        "rank", F.col("rank").cast("long")
    )


def latest_per_group(
    df: DataFrame, group_by: Sequence[str], recency_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row of each group, ordering by `recency_cols` descending."""
    return top_per_group(df, group_by, [F.desc(name) for name in recency_cols], 1).drop(
        "rank"
    )
