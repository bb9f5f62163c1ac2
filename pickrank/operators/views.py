"""The four warehouse views and the most common analyst queries against them.

A catalog stores a view as SQL text, so these are SQL equivalents of `broker_ledger`, `broker_coverage`,
`consensus_top_n` and `portfolio_changes`, structured to allow predicate pushdown to the file scans.
"""

from pyspark.sql import DataFrame, SparkSession

from pickrank.functions.labels import ADDED, KEPT, REMOVED
from pickrank.operators.consensus import TOP_N
from pickrank.plans.spreading import TASK_ROWS
from pickrank.sources.catalog import quote_identifier

CATALOG_OBJECTS = {
    "picks": "table",
    "liquidity": "table",
    "ledger": "view",
    "coverage": "view",
    "consensus": "view",
    "changes": "view",
}

_COMPLETE_PICKS_CTE = """complete AS (
    SELECT * FROM {database}.picks WHERE ref_month IS NOT NULL AND broker IS NOT NULL AND ticker IS NOT NULL
)"""

# Unless a query selects `line_no`, this optimizes to a plain scan. Otherwise the data is range-partitioned
# into slices, so the only unpartitioned window processes just one row per month and slice.
_LEDGER_SQL = """
WITH runs AS (
    SELECT ref_month, broker IS NULL AS no_broker, broker, ticker IS NULL AS no_ticker, ticker, run, count(*) AS lines
    FROM {database}.picks_by_run GROUP BY ALL
), sliced AS (
    SELECT *, spark_partition_id() AS slice
    FROM (SELECT /*+ REPARTITION_BY_RANGE(ref_month, no_broker, broker, no_ticker, ticker, run) */ * FROM runs)
), slices AS (
    SELECT ref_month AS month, slice AS number,
           sum(sum(lines)) OVER (ORDER BY ref_month DESC NULLS LAST, slice) - sum(lines) AS start
    FROM sliced GROUP BY ref_month, slice
), placed AS (
    SELECT struct(ref_month, broker, ticker, run) AS place,
           start - lines + sum(lines) OVER (
               PARTITION BY ref_month, slice ORDER BY no_broker, broker, no_ticker, ticker, run
           ) AS lines_before
    FROM sliced JOIN slices ON ref_month <=> month AND slice = number
)
SELECT (SELECT max(lines_before) FROM placed WHERE place = own_place) + copy AS line_no, ref_month, broker, ticker
FROM (
    SELECT *, struct(ref_month, broker, ticker, run) AS own_place,
           row_number() OVER (PARTITION BY ref_month, broker, ticker, run ORDER BY run) AS copy
    FROM {database}.picks_by_run
)
"""

_COVERAGE_SQL = f"""
WITH {_COMPLETE_PICKS_CTE}
SELECT ref_month, count(*) AS broker_count, sort_array(collect_list(broker)) AS brokers
FROM (SELECT DISTINCT ref_month, broker FROM complete) GROUP BY ref_month ORDER BY ref_month DESC
"""

# Shuffling by portfolio keeps its picks together, which compresses far better than shuffling by ticker. Only
# portfolio buckets with more than `TASK_ROWS` rows are salted into shards; a month has at most 256 buckets.
_CONSENSUS_SQL = f"""
WITH {_COMPLETE_PICKS_CTE}, bucketed AS (
    SELECT *, pmod(xxhash64(broker), 256) AS bucket FROM complete
), hot AS (
    SELECT ref_month, bucket, ceil(count(*) / {TASK_ROWS}) AS shards
    FROM bucketed GROUP BY ref_month, bucket HAVING shards > 1
), dealt AS (
    SELECT /*+ BROADCAST(hot), REPARTITION({{tasks}}, ref_month, broker, shard) */
           ref_month, broker, ticker, pmod(hash(ticker), coalesce(shards, 1)) AS shard
    FROM bucketed LEFT JOIN hot USING (ref_month, bucket)
), votes AS (
    SELECT ref_month, ticker, votes, coalesce(avg_daily_volume, 0) AS tiebreak_volume
    FROM (SELECT ref_month, ticker, count(*) AS votes FROM (SELECT DISTINCT * FROM dealt) GROUP BY ref_month, ticker)
    LEFT JOIN {{database}}.liquidity USING (ticker)
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY ref_month ORDER BY votes DESC, tiebreak_volume DESC, ticker) AS place
    FROM votes
)
SELECT ref_month, bigint(place) AS rank, ticker, votes, tiebreak_volume
FROM ranked WHERE place <= {TOP_N} ORDER BY ref_month DESC, rank
"""

# Each pick counts in its own month and in its broker's next publication month. Both are assigned before the shuffle so
# that month filters can be pushed down. `usual` holds each month's most common next month, which covers most brokers.
# The rest are recorded in `pausing`, a Bloom filter of 262,144 bits per month, and only picks that pass it are looked
# up. Neither table grows with the number of brokers, and each pick has at most three copies. Brokers with more than
# `TASK_ROWS` rows are salted into shards.
_CHANGES_SQL = f"""
WITH {_COMPLETE_PICKS_CTE}, steps AS (
    SELECT broker, ref_month, lag(ref_month) OVER (PARTITION BY broker ORDER BY ref_month) AS previous_month
    FROM complete GROUP BY broker, ref_month
), usual AS (
    SELECT previous_month, mode(ref_month, true) AS ref_month FROM steps GROUP BY previous_month
), pauses AS (
    SELECT /*+ BROADCAST(usual) */ steps.* FROM steps JOIN usual USING (previous_month)
    WHERE steps.ref_month != usual.ref_month
), pausing AS (
    SELECT previous_month, pmod(xxhash64(broker), 4096) AS word, bit_or(shiftleft(1L, pmod(hash(broker), 64))) AS bits
    FROM pauses GROUP BY ALL
), marked AS (
    SELECT /*+ BROADCAST(pausing) */ previous_month, broker, ticker
    FROM complete JOIN pausing ON ref_month = previous_month AND pmod(xxhash64(broker), 4096) = word
    WHERE getbit(bits, pmod(hash(broker), 64)) = 1
), sifted AS (
    SELECT ref_month, ref_month AS source_month, broker, ticker FROM complete
    UNION ALL
    SELECT /*+ BROADCAST(usual) */ usual.ref_month, previous_month, broker, ticker
    FROM complete JOIN usual ON complete.ref_month = previous_month
    UNION ALL
    SELECT ref_month, previous_month, broker, ticker FROM marked JOIN pauses USING (previous_month, broker)
), hot AS (
    SELECT broker, ceil(count(*) / {TASK_ROWS}) AS shards FROM complete GROUP BY broker HAVING shards > 1
), dealt AS (
    SELECT /*+ BROADCAST(hot), REPARTITION({{tasks}}, ref_month, broker, shard) */
           ref_month, source_month, broker, ticker, pmod(hash(ticker), coalesce(shards, 1)) AS shard
    FROM sifted LEFT JOIN hot USING (broker)
), compared AS (
    SELECT /*+ BROADCAST(hot), REPARTITION({{tasks}}, ref_month, broker, shard) */
           ref_month, previous_month, broker, explode(sequence(0, coalesce(shards, 1) - 1)) AS shard
    FROM steps LEFT JOIN hot USING (broker)
)
SELECT /*+ SHUFFLE_HASH(compared) */ ref_month, broker, ticker,
       CASE bit_or(IF(source_month = ref_month, 1, 2))
           WHEN 1 THEN '{ADDED}' WHEN 2 THEN '{REMOVED}' ELSE '{KEPT}'
       END AS status
FROM dealt JOIN compared USING (ref_month, broker, shard) WHERE source_month IN (ref_month, previous_month)
GROUP BY ref_month, broker, shard, ticker ORDER BY ref_month DESC, broker, status, ticker
"""

VIEWS = {
    "ledger": _LEDGER_SQL,
    "coverage": _COVERAGE_SQL,
    "consensus": _CONSENSUS_SQL,
    "changes": _CHANGES_SQL,
}


def count_object_rows(spark: SparkSession, database: str = "default") -> DataFrame:
    """Return the row count of each table and view in `CATALOG_OBJECTS`, queried through the catalog."""
    count_queries = [
        f"SELECT '{name}' AS object_name, '{kind}' AS kind, count(*) AS row_count FROM {quote_identifier(database)}.{name}"
        for name, kind in CATALOG_OBJECTS.items()
    ]
    return spark.sql(" UNION ALL ".join(count_queries))


def summarize_months(spark: SparkSession, database: str = "default") -> DataFrame:
    """Return one row per month in `coverage`, joined with monthly aggregates of the other views."""
    return spark.sql(
        f"""
        WITH lines AS (
            SELECT ref_month, count(*) AS ledger_rows FROM {quote_identifier(database)}.ledger GROUP BY ref_month
        ), lists AS (
            SELECT ref_month, sort_array(collect_list(struct(rank, ticker, tiebreak_volume))) AS top
            FROM {quote_identifier(database)}.consensus GROUP BY ref_month
        ), labels AS (
            SELECT ref_month, count_if(status = :added) AS added, count_if(status = :kept) AS kept,
                   count_if(status = :removed) AS removed
            FROM {quote_identifier(database)}.changes GROUP BY ref_month
        )
        SELECT ref_month, broker_count, ledger_rows, top.ticker AS top_tickers, top.tiebreak_volume AS top_volumes,
               added, kept, removed
        FROM {quote_identifier(database)}.coverage
        JOIN lines USING (ref_month) JOIN lists USING (ref_month) JOIN labels USING (ref_month)
        """,
        args={"added": ADDED, "kept": KEPT, "removed": REMOVED},
    )


def get_month_changes(
    spark: SparkSession, month: str, status: str, database: str = "default"
) -> DataFrame:
    """Return the rows of the `changes` view for the given month and status."""
    return spark.sql(
        f"""
        SELECT ref_month, broker, ticker, status
        FROM {quote_identifier(database)}.changes
        WHERE ref_month = :month AND status = :status
        """,
        args={"month": month, "status": status},
    )


def get_broker_ledger(
    spark: SparkSession, broker: str, database: str = "default"
) -> DataFrame:
    """Return the rows of the `ledger` view that match `broker` exactly, latest month first."""
    return spark.sql(
        f"""
        SELECT ref_month, broker, ticker
        FROM {quote_identifier(database)}.ledger
        WHERE broker = :broker
        ORDER BY ref_month DESC NULLS LAST, ticker NULLS LAST
        """,
        args={"broker": broker},
    )
