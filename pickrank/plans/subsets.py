"""Enumeration of small combinations from short sorted arrays, one element at a time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def expand_combinations(df: DataFrame, array_col: str, output_col: str) -> DataFrame:
    """Explode `array_col` into `output_col`, keeping only the subsequent elements in `array_col`.

    Applying this k times yields each k-element combination once. Filter between steps to prune
    candidates that cannot qualify.
    """
    exploded = df.select("*", F.posexplode(array_col).alias("_pos", output_col))
    return exploded.withColumn(
        array_col, F.slice(array_col, F.col("_pos") + 2, F.size(array_col))
    ).drop("_pos")
