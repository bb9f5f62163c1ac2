"""Repartitioning helpers that scale the partition count with data size.

Spark sizes tasks by compressed bytes, and picks compress about 30x. An aggregation with nearly as many groups
as rows would hold tens of millions of them per task and gain little from partial aggregation. After
repartitioning with these helpers it needs no further shuffle, and task size stays constant as the table grows.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pickrank.plans.joins import get_shuffle_partitions
from pickrank.sources.files import total_bytes

# Target task size, in rows and in the approximate Parquet bytes for that many picks.
TASK_ROWS = 500_000
TASK_BYTES = 2_000_000


def colocate_by_key(
    df: DataFrame, key: str, shard_by: str, lookup_df: DataFrame | None = None
) -> DataFrame:
    """Repartition `df` by `key` and left-join `lookup_df` (one row per key), if given. Eagerly counts rows per key.

    Keys with more than `TASK_ROWS` rows are deduplicated, then salted into shards by the `shard_by` column.
    Group by the key and `shard` to avoid another shuffle. Rows with the same key stay together,
    so they compress far better than in a shuffle by all columns. Keys must not be null.
    """
    hot_keys_agg = F.collect_list(F.when(F.col("count") > TASK_ROWS, F.col(key)))
    counts = df.groupBy(key).count()
    total_rows, max_key_rows, hot_keys = counts.agg(
        F.zeroifnull(F.sum("count")), F.zeroifnull(F.max("count")), hot_keys_agg
    ).first()
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_rows / TASK_ROWS),
    )
    is_hot = F.col(key).isin(hot_keys)
    num_shards = F.when(is_hot, math.ceil(4 * max_key_rows / TASK_ROWS)).otherwise(1)
    if hot_keys:
        df = df.filter(~is_hot).union(df.filter(is_hot).distinct())
    salted = df.withColumn("shard", F.pmod(F.hash(shard_by), num_shards)).repartition(
        num_partitions, key, "shard"
    )
    if lookup_df is None:
        return salted
    replicated = lookup_df.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), num_shards - 1))
    ).repartition(num_partitions, key, "shard")
    joined = salted.join(replicated.hint("shuffle_hash"), [key, "shard"], "left")
    lookup_cols = lookup_df.drop(key).columns
    # The generator stops a later filter on the lookup columns from becoming a join key and forcing another shuffle.
    return joined.select(
        *joined.drop(*lookup_cols).columns, F.inline(F.array(F.struct(*lookup_cols)))
    )


def estimate_partition_count(df: DataFrame) -> int:
    """Estimate the partition count as the total size of the input files divided by `TASK_BYTES`, rounded up."""
    return math.ceil(total_bytes(df.sparkSession, df.inputFiles()) / TASK_BYTES)


def repartition_by_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Repartition by a high-cardinality `key` based on input size. Input that fits one task is left unchanged."""
    num_partitions = estimate_partition_count(df)
    return (
        df.repartition(max(num_partitions, get_shuffle_partitions(df)), *key)
        if num_partitions > 1
        else df
    )


def range_partition_and_sort(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Sort `df` globally by `order_by`, using range partitions sized by `estimate_partition_count`."""
    num_partitions = estimate_partition_count(df)
    if num_partitions <= 1:
        return df.orderBy(*order_by)
    return df.repartitionByRange(
        max(num_partitions, get_shuffle_partitions(df)), *order_by
    ).sortWithinPartitions(*order_by)
