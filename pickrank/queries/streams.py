"""Queries that run each streaming job until it has processed all available input files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickrank.operators.picks import complete
from pickrank.queries.sql_parts import (
    BATCH_PICKS,
    DEDUPLICATED_TRADES,
    LATEST_PICKS,
    RANKINGS,
    ballots,
    labels,
)
from pickrank.queries.trial import CURRENT_MONTH, create_trial_store
from pickrank.sources import tables
from pickrank.sources.inputs import stream_input
from pickrank.streaming import market, pages, portfolios


def stream_refresh(
    spark: SparkSession, data_dir: str, current_month: str = CURRENT_MONTH
) -> DataFrame:
    """Stream pages into the store's open months and return vote and row counts per month and ticker."""
    store = create_trial_store(spark, data_dir, tables.PICKS)
    pages.stream_refresh(
        store, stream_input(spark, data_dir, "portfolio_pages"), current_month
    ).awaitTermination()
    grouped_picks = complete(store.read(tables.PICKS)).groupBy("ref_month", "ticker")
    return grouped_picks.agg(
        F.count_distinct("broker").alias("votes"), F.count("*").alias("pick_rows")
    )


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly counts of timeouts, HTTP errors and empty responses per host."""
    store = create_trial_store(spark, data_dir)
    pages.stream_fetch_health(
        store, stream_input(spark, data_dir, "portfolio_pages")
    ).awaitTermination()
    return store.read(tables.FETCH_HEALTH).drop("ref_month")


STREAM_FETCH_HEALTH_SQL = """
SELECT if(contains(url, '://'), split_part(substr(url, strpos(url, '://') + 3), '/', 1), '') AS host,
       date_trunc('week', fetched_at)::DATE AS week_start, count(*) AS fetches,
       count(*) FILTER (http_status IS NULL) AS no_answer,
       count(*) FILTER (http_status BETWEEN 400 AND 599) AS http_errors,
       count(*) FILTER (http_status NOT BETWEEN 400 AND 599 AND (body IS NULL OR body = '')) AS empty_bodies,
       coalesce(sum(octet_length(body)), 0)::BIGINT AS body_bytes
FROM portfolio_pages GROUP BY ALL
"""


def stream_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top ten, updated incrementally as batches stream into a store with no picks."""
    store = create_trial_store(spark, data_dir, tables.LIQUIDITY)
    portfolios.stream_consensus(
        store, stream_input(spark, data_dir, "portfolio_batches")
    ).awaitTermination()
    return store.read(tables.LIVE_TOP_TENS)


STREAM_CONSENSUS_SQL = (
    f"WITH {BATCH_PICKS}, {ballots('batch_picks')}, {RANKINGS} SELECT * FROM top_ten"
)


def stream_portfolio_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change labels, updated incrementally as late or revised portfolios arrive."""
    store = create_trial_store(spark, data_dir)
    batches = stream_input(spark, data_dir, "portfolio_batches")
    portfolios.stream_portfolio_changes(store, batches).awaitTermination()
    return store.read(tables.LIVE_CHANGES)


STREAM_PORTFOLIO_CHANGES_SQL = f"""
WITH {BATCH_PICKS}, {LATEST_PICKS}, {ballots("newest_picks")}, {labels()}
SELECT ref_month, broker, ticker, status FROM labels
"""


def stream_liquidity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of each ticker's tie-break volume with validity intervals (SCD Type 2)."""
    store = create_trial_store(spark, data_dir)
    market.stream_liquidity_history(
        store, stream_input(spark, data_dir, "liquidity_feed")
    ).awaitTermination()
    return store.read(tables.VOLUME_VERSIONS).drop("ref_month")


STREAM_LIQUIDITY_HISTORY_SQL = """
WITH figures AS (
    SELECT ticker, measured_at, last(avg_daily_volume ORDER BY update_id) AS volume
    FROM liquidity_feed WHERE ticker IS NOT NULL AND avg_daily_volume >= 0 GROUP BY ALL
),
starts AS (
    SELECT * FROM figures
    QUALIFY volume IS DISTINCT FROM lag(volume) OVER (PARTITION BY ticker ORDER BY measured_at)
)
SELECT ticker, measured_at AS valid_from,
       lead(measured_at) OVER (PARTITION BY ticker ORDER BY measured_at) AS valid_to, volume AS avg_daily_volume
FROM starts
"""


def stream_daily_traded_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's daily trade count, traded value and closing price. Values that overflow BIGINT are null."""
    store = create_trial_store(spark, data_dir)
    market.stream_daily_traded_value(
        store, stream_input(spark, data_dir, "stock_trades")
    ).awaitTermination()
    return store.read(tables.DAILY_VALUES).select(
        "ticker",
        "trade_date",
        "trades",
        F.col("value_cents").try_cast("long").alias("value_cents"),
        F.col("last_trade.price_cents").alias("close_cents"),
    )


STREAM_DAILY_TRADED_VALUE_SQL = f"""
WITH {DEDUPLICATED_TRADES}
SELECT ticker, traded_at::DATE AS trade_date, count(*) AS trades,
       try_cast(sum(price_cents::HUGEINT * shares) AS BIGINT) AS value_cents,
       last(price_cents ORDER BY traded_at, trade_id) AS close_cents
FROM trades GROUP BY ALL
"""
