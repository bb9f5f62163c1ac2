"""Joins on potentially skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TILE_ROWS = 128
MAX_BROADCAST_ROWS = 1_000_000


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to `lookup_df`, which has one row per key, so that a hot key can be split across tasks.

    Adaptive query execution (AQE) splits a skewed partition only when both sides come directly from a shuffle.
    A side that was just aggregated by the join key does not, so a plain join would send all
    rows of a hot key to one task. Null-safe equality forces a new shuffle on both sides.
    There is no broadcast hint: Spark broadcasts `lookup_df` only if it is small enough.
    """
    key_aliases = {name: f"_lookup_{name}" for name in key}
    join_conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in key_aliases.items()
    ]
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a narrow, materialized DataFrame and add a broadcast hint if it is within `MAX_BROADCAST_ROWS`.

    This avoids shuffling the other side of the join, which may hold full documents. Above the limit,
    the DataFrame is returned unchanged.
    """
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into possible matches and definite non-matches against `keys_df`.

    Each key sets one bit in a broadcast bitmap of bounded size. The false positive rate grows with
    the number of keys, so possible matches still need an exact check.
    """
    bit_index = F.pmod(F.xxhash64(*keys_df.columns), F.lit(64 * MAX_BROADCAST_ROWS))
    word_index = F.shiftright(bit_index, 6)
    bit_offset = (bit_index % 64).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_offset)
    bitmap = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    joined = df.join(F.broadcast(bitmap), word_index == F.col("_word"), "left")
    might_match = F.getbit("_bits", bit_offset).eqNullSafe(1)
    return joined.filter(might_match).select(df.columns), joined.filter(
        ~might_match
    ).select(df.columns)


def tiled_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], size_col: str
) -> DataFrame:
    """Perform a salted many-to-many inner join that spreads a hot key's output across tasks.

    Both sides must have `size_col`, the exact or estimated number of `right` rows for the key. Those
    rows are hashed into tiles, and each `left` row is replicated to every tile. The partition count is fixed
    because AQE would coalesce the partitions based on their small input size.
    """
    num_tiles = F.ceil(F.col(size_col) / TILE_ROWS)
    right = right.withColumn("_tile", F.pmod(F.xxhash64(*right.columns), num_tiles))
    left = left.withColumn("_tile", F.explode(F.sequence(F.lit(0), num_tiles - 1)))
    join_keys = [*key, "_tile"]
    left, right = (
        side.drop(size_col).repartition(get_shuffle_partitions(side), *join_keys)
        for side in (left, right)
    )
    return left.join(right.hint("merge"), join_keys).drop("_tile")
