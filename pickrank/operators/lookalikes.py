"""Detect brokers that are not independent: spelling variants of one firm, or firms that copy each other."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pickrank.functions.names import normalize_broker
from pickrank.operators.picks import (
    PICK_KEY,
    PORTFOLIO_KEY,
    TICKER_MONTH_KEY,
    filter_known_broker_picks,
    ballots,
)
from pickrank.plans.components import connected_components, build_star_edges
from pickrank.plans.joins import lookup_join, get_shuffle_partitions, tiled_join
from pickrank.plans.lineage import materialize
from pickrank.plans.ranking import top_per_group
from pickrank.plans.spreading import colocate_by_key
from pickrank.plans.subsets import expand_combinations

_FINGERPRINT = ["size", "hash_1", "hash_2"]
_PAIR = ["broker_a", "broker_b"]

# Extend prefixes beyond the required length by this fraction of the history. A true match then has at least
# that much prefix overlap, which distinguishes it from two brokers that share a rare pick by chance.
_PREFIX_MARGIN = 0.05

# Picks with more votes than this are hot keys. Their broker pairs are pruned using sketches of this many 64-bit words.
_MAX_QUIET_VOTES = 128
_SKETCH_WORDS = 32
_SKETCH = [f"word_{index}" for index in range(_SKETCH_WORDS)]

# Few hot-key pairs pass the sketch filter, so their join tiles are this many times the usual size.
_CROWD_TILES = 16


def _fingerprint_aggs(*member_cols: str) -> list[Column]:
    """Return aggregates that compute a 128-bit fingerprint of a group's distinct members without collecting them."""
    hashes = [
        F.bit_xor(F.xxhash64(F.lit(seed), *member_cols)).alias(f"hash_{seed}")
        for seed in (1, 2)
    ]
    return [F.count("*").alias("size"), *hashes]


def _parity_sketch_aggs(*member_cols: str) -> list[Column]:
    """Return aggregates that flip one bit per distinct member, so Hamming distance is at most the symmetric difference size."""
    position = F.pmod(F.hash(*member_cols), F.lit(64 * _SKETCH_WORDS))
    word_index = F.shiftright(position, 6)
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), position % 64)
    return [
        F.bit_xor((word_index == index).cast("long") * bit_mask).alias(name)
        for index, name in enumerate(_SKETCH)
    ]


def _with_component_leader(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    components = connected_components(edges).withColumnRenamed("node", node_col)
    return lookup_join(df, components, [node_col]).withColumn(
        "leader", F.coalesce("leader", node_col)
    )


def broker_alias_groups(picks: DataFrame, min_length: int = 8) -> DataFrame:
    """Map each broker spelling to its canonical name, the most frequent spelling in its group.

    Spellings are linked if they are equal after normalization, or have at least `min_length` characters and
    an edit distance of 1. Two names are one edit apart exactly if they have the same prefix and suffix around
    some character or gap. Those serve as blocking keys, which avoids pairwise comparison.
    """
    spellings = (
        picks.filter(F.isnotnull("broker"))
        .groupBy("broker")
        .agg(F.count("*").alias("uses"))
    )
    spellings = spellings.withColumn("name", normalize_broker(F.col("broker")))
    spellings = materialize(spellings.withColumn("name_id", F.md5("name")))
    blocking_keys = (
        spellings.select("name", "name_id")
        .filter(F.length("name") >= min_length)
        .distinct()
        .repartition(get_shuffle_partitions(picks))
        .withColumn("cut", F.explode(F.sequence(F.lit(0), F.length("name"))))
        .withColumn("skipped", F.explode(F.lit([0, 1])))
        .selectExpr(
            "name_id",
            "cut",
            "md5(left(name, cut) || substr(name, cut + skipped + 1)) AS around",
        )
    )
    members = _with_component_leader(
        spellings,
        "name_id",
        build_star_edges(blocking_keys, ["cut", "around"], "name_id"),
    )
    groups = members.groupBy("leader").agg(
        F.min(F.struct(-F.col("uses"), "broker")).broker.alias("canonical"),
        F.count("*").alias("spellings"),
    )
    return lookup_join(members, groups, ["leader"]).select(
        "broker", "canonical", "spellings"
    )


def broker_copy_groups(
    picks: DataFrame, min_months: int = 3, min_tickers: int = 5
) -> DataFrame:
    """Group brokers linked, directly or transitively, by identical portfolios in at least `min_months` months."""
    portfolios = (
        ballots(filter_known_broker_picks(picks))
        .groupBy(PORTFOLIO_KEY)
        .agg(*_fingerprint_aggs("ticker"))
    )
    portfolios = materialize(
        portfolios.select(
            "broker",
            "size",
            F.concat_ws(" ", "ref_month", *_FINGERPRINT).alias("portfolio"),
        )
    )
    edges = _find_copy_edges(
        portfolios.filter(F.col("size") >= min_tickers).drop("size"), min_months
    )
    members = _with_component_leader(
        portfolios.select("broker").distinct(), "broker", edges
    )
    sizes = members.groupBy("leader").agg(F.count("*").alias("group_size"))
    return lookup_join(members, sizes, ["leader"]).select(
        "broker", F.col("leader").alias("group_name"), "group_size"
    )


def _find_copy_edges(portfolios: DataFrame, min_months: int) -> DataFrame:
    """Return enough edges to connect all brokers that share `min_months` portfolios, without enumerating all pairs.

    Each portfolio's holders are compared with one anchor, the holder with the most shared portfolios.
    Those that match are connected through it. Any missing edge must involve an unmatched holder, so the
    rest are found by bucketing on only those portfolio combinations that an unmatched holder has.
    """
    duplicate_portfolios = portfolios.groupBy("portfolio").count().filter("count > 1")
    shared_portfolios = materialize(
        lookup_join(portfolios, duplicate_portfolios, ["portfolio"], "left_semi")
        .withColumn("shares", F.count("*").over(Window.partitionBy("broker")))
        .filter(F.col("shares") >= min_months)
    )
    anchors = top_per_group(
        shared_portfolios, ["portfolio"], [F.desc("shares"), F.asc("broker")], 1
    )
    anchor_pairs = materialize(
        lookup_join(
            shared_portfolios,
            anchors.selectExpr("portfolio", "broker AS anchor"),
            ["portfolio"],
        )
        .withColumn(
            "meetings", F.count("*").over(Window.partitionBy("broker", "anchor"))
        )
        .withColumn(
            "is_stray",
            (F.col("meetings") < min_months) & (F.col("broker") != F.col("anchor")),
        )
    )
    portfolios_by_broker = anchor_pairs.groupBy("broker").agg(
        F.sort_array(F.collect_list("portfolio")).alias("rest"),
        F.collect_list(F.when(F.col("is_stray"), F.col("portfolio"))).alias("failed"),
    )
    bucket_cols = ["portfolio_1"]
    combinations = expand_combinations(portfolios_by_broker, "rest", bucket_cols[0])
    for size in range(2, min_months + 1):
        bucket_cols.append(f"portfolio_{size}")
        combinations = expand_combinations(combinations, "rest", bucket_cols[-1])
        unmatched_buckets = (
            combinations.filter(F.array_contains("failed", F.col(bucket_cols[0])))
            .select(bucket_cols)
            .distinct()
        )
        combinations = lookup_join(
            combinations, materialize(unmatched_buckets), bucket_cols, "left_semi"
        )
    return (
        anchor_pairs.filter("NOT is_stray")
        .select("broker", "anchor")
        .union(build_star_edges(combinations, bucket_cols, "broker"))
    )


def similar_brokers(
    picks: DataFrame, min_similarity: Fraction = Fraction(1, 2), min_picks: int = 20
) -> DataFrame:
    """Find broker pairs whose `(ref_month, ticker)` sets have a Jaccard `similarity` of at least `min_similarity`.

    There are no false negatives. Brokers with identical histories are deduplicated for the search and expanded
    at the end; until then, numeric IDs replace broker names. Candidates are joined only on their rarest picks,
    see `_find_candidate_pairs`.
    """
    picks = filter_known_broker_picks(picks).select(
        F.col("broker").alias("name"), *TICKER_MONTH_KEY
    )
    broker_ids = materialize(
        picks.select("name")
        .distinct()
        .withColumn("broker", F.monotonically_increasing_id())
    )
    history = materialize(
        colocate_by_key(picks, "name", "ticker", broker_ids).distinct().select(PICK_KEY)
    )
    brokers = (
        history.groupBy("broker")
        .agg(*_fingerprint_aggs(*TICKER_MONTH_KEY))
        .filter(F.col("size") >= min_picks)
    )
    fingerprint_groups = brokers.groupBy(_FINGERPRINT).agg(
        F.min("broker").alias("original"), F.count("*").alias("equals")
    )
    brokers = lookup_join(brokers, fingerprint_groups, _FINGERPRINT).select(
        "broker", "original", "equals", "size"
    )
    brokers = materialize(brokers.join(broker_ids, "broker"))
    representatives = brokers.filter("broker = original")

    candidates = materialize(
        _find_candidate_pairs(
            history, representatives.select("broker", "size"), float(min_similarity)
        )
    )
    candidate_brokers = candidates.select(
        F.explode(F.array(*_PAIR)).alias("broker")
    ).distinct()
    candidate_history = lookup_join(history, candidate_brokers, ["broker"], "left_semi")
    sides = [
        candidate_history.select(F.col("broker").alias(side), *TICKER_MONTH_KEY)
        for side in _PAIR
    ]
    matches = (
        candidates.join(sides[0], "broker_a")
        .join(sides[1], ["broker_b", *TICKER_MONTH_KEY])
        .groupBy(*_PAIR, "sizes")
        .agg(F.count("*").alias("shared"))
        .selectExpr(*_PAIR, "shared", "sizes - shared AS either")
        .filter(
            F.col("shared") * min_similarity.denominator
            >= F.col("either") * min_similarity.numerator
        )
        .union(
            representatives.filter("equals > 1").select(
                "broker", "original", "size", "size"
            )
        )
    )

    matches_with_counts = lookup_join(
        matches,
        representatives.selectExpr("broker AS broker_b", "equals"),
        ["broker_b"],
    )
    left_members = matches_with_counts.join(
        brokers.selectExpr("original AS broker_a", "name AS one"), "broker_a"
    )
    right_members = brokers.selectExpr(
        "original AS broker_b", "equals", "name AS other"
    )
    return (
        tiled_join(left_members, right_members, ["broker_b"], "equals")
        .filter("broker_a != broker_b OR one < other")
        .selectExpr(
            "least(one, other) AS broker_a",
            "greatest(one, other) AS broker_b",
            "shared",
            "shared / either AS similarity",
        )
    )


def _with_frequency_bucket(history: DataFrame) -> DataFrame:
    """Return shared picks with their `votes` and `grade`, one of a few thousand frequency buckets from rare to common."""
    votes = (
        history.groupBy(TICKER_MONTH_KEY)
        .agg(F.count("*").alias("votes"))
        .filter("votes > 1")
    )
    frequency_bucket = F.floor(16 * F.log2("votes")) * 4 + F.pmod(
        F.xxhash64(*TICKER_MONTH_KEY), F.lit(4)
    )
    return lookup_join(history, votes, TICKER_MONTH_KEY, "inner").withColumn(
        "grade", frequency_bucket
    )


def _find_candidate_pairs(
    history: DataFrame, brokers: DataFrame, similarity: float
) -> DataFrame:
    """Find candidate pairs of similar brokers by prefix filtering (Xiao et al., WWW 2008).

    With picks ordered from rare to common, similar histories must overlap within a short prefix of
    the smaller one and a longer prefix of the other. The most common picks fall outside the short
    prefixes, so they produce no join matches. A prefix ends at a frequency bucket (`grade`) derived from
    the broker's per-bucket counts, so no history has to be sorted in a single task.
    """
    suffix_window = Window.partitionBy("broker").orderBy(F.desc("grade"))
    bucketed_picks = materialize(_with_frequency_bucket(history))
    counts = bucketed_picks.groupBy("broker", "grade").count().join(brokers, "broker")
    counts = counts.withColumn("left", F.sum("count").over(suffix_window))

    def get_prefix_boundary(min_overlap: float) -> Column:
        in_prefix = F.col("left") >= (min_overlap - _PREFIX_MARGIN) * F.col("size")
        return F.max(
            F.when(
                in_prefix,
                F.struct("grade", (F.col("left") - F.col("count")).alias("outside")),
            )
        )

    prefixes = counts.groupBy("broker", "size").agg(
        get_prefix_boundary(2 * similarity / (1 + similarity)).alias("prefix_a"),
        get_prefix_boundary(similarity).alias("prefix_b"),
    )
    prefix_picks = materialize(
        lookup_join(bucketed_picks, materialize(prefixes), ["broker"], "inner").filter(
            "grade <= prefix_b.grade"
        )
    )
    max_suffix_overlap = F.expr(
        "IF(prefix_a.grade <= prefix_b.grade, prefix_a.outside, prefix_b.outside)"
    )
    return (
        _meetings(prefix_picks, history, similarity)
        .groupBy(
            *_PAIR,
            F.expr("size_a + size_b").alias("sizes"),
            max_suffix_overlap.alias("unseen"),
        )
        .count()
        .filter(
            F.col("count") + F.col("unseen") + 1
            > similarity / (1 + similarity) * F.col("sizes")
        )
        .select(*_PAIR, "sizes")
    )


def _meetings(rarest: DataFrame, history: DataFrame, similarity: float) -> DataFrame:
    """Return one row per broker pair and shared prefix pick, pruning pairs that cannot reach `similarity`.

    Brokers with few rare picks have popular ones in their prefixes, which become hot keys in the self-join.
    Those pairs are dropped during the join if the Hamming distance between their sketches exceeds the
    number of picks by which similar histories can differ.
    """

    def build_join_sides(
        df: DataFrame, shared_cols: list[str], side_cols: list[str]
    ) -> list[DataFrame]:
        return [
            df.filter(f"grade <= prefix_{side}.grade").selectExpr(
                *shared_cols,
                f"prefix_{side}",
                *[f"{name} AS {name}_{side}" for name in side_cols],
            )
            for side in "ab"
        ]

    is_cold_key = F.col("votes") <= _MAX_QUIET_VOTES
    smaller, larger = build_join_sides(
        rarest.filter(is_cold_key), TICKER_MONTH_KEY, ["broker", "size"]
    )
    hot_picks = rarest.filter(~is_cold_key)
    sketches = materialize(
        history.groupBy("broker").agg(*_parity_sketch_aggs(*TICKER_MONTH_KEY))
    )
    # Use a struct of non-null words: comparing arrays or nullable words generates too much code for the JVM to compile.
    sketch = F.struct(
        *[F.coalesce(word, F.lit(0)).alias(word) for word in _SKETCH]
    ).alias("sketch")
    hot_key_sizes = hot_picks.groupBy(TICKER_MONTH_KEY).agg(
        (F.count("*") / _CROWD_TILES).alias("crowd")
    )
    hot_picks = lookup_join(
        lookup_join(hot_picks, hot_key_sizes, TICKER_MONTH_KEY),
        sketches.select("broker", sketch),
        ["broker"],
        "inner",
    )
    hot_pairs = tiled_join(
        *build_join_sides(
            hot_picks, [*TICKER_MONTH_KEY, "crowd"], ["broker", "size", "sketch"]
        ),
        TICKER_MONTH_KEY,
        "crowd",
    )

    size_a, size_b = F.col("size_a"), F.col("size_b")
    passes_size_filter = F.expr(
        "size_a < size_b OR size_a = size_b AND broker_a < broker_b"
    ) & (size_a + 1 > similarity * size_b)
    hamming_distance = F.expr(
        " + ".join(f"bit_count(sketch_a.{word} ^ sketch_b.{word})" for word in _SKETCH)
    )
    passes_sketch_filter = hamming_distance - 1 < (1 - similarity) / (
        1 + similarity
    ) * (size_a + size_b)
    cold_pairs = smaller.join(larger, TICKER_MONTH_KEY).filter(passes_size_filter)
    return cold_pairs.union(
        hot_pairs.filter(passes_size_filter & passes_sketch_filter).select(
            cold_pairs.columns
        )
    )
