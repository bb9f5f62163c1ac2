"""Queries that maintain the liquidity table of tie-break volumes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickrank.jobs import volumes
from pickrank.queries.sql_parts import DEDUPLICATED_TRADES
from pickrank.queries.trial import CURRENT_MONTH, create_trial_store
from pickrank.sources.inputs import read_input
from pickrank.sources.tables import LIQUIDITY


def merge_liquidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new tickers from the feed and return the liquidity table with an `inserted` flag."""
    store = create_trial_store(spark, data_dir, LIQUIDITY)
    existing_tickers = store.read(LIQUIDITY).select(
        "ticker", F.lit(False).alias("inserted")
    )
    volumes.merge_liquidity(store, read_input(spark, data_dir, "liquidity_feed"))
    return (
        store.read(LIQUIDITY)
        .join(existing_tickers, "ticker", "left")
        .fillna({"inserted": True})
    )


MERGE_LIQUIDITY_SQL = """
SELECT ticker, avg_daily_volume, false AS inserted FROM liquidity
UNION ALL
SELECT ticker, first(avg_daily_volume ORDER BY update_id), true
FROM liquidity_feed ANTI JOIN liquidity USING (ticker) WHERE ticker IS NOT NULL GROUP BY ticker
"""


def upsert_liquidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each ticker's latest valid volume and return the liquidity table with the `action` taken per row."""
    store = create_trial_store(spark, data_dir, LIQUIDITY)
    return volumes.upsert_liquidity(
        store, read_input(spark, data_dir, "liquidity_feed")
    )


UPSERT_LIQUIDITY_SQL = """
WITH newest AS (
    SELECT * FROM liquidity_feed WHERE ticker IS NOT NULL AND avg_daily_volume >= 0
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY measured_at DESC, update_id DESC) = 1
)
SELECT ticker, coalesce(n.avg_daily_volume, l.avg_daily_volume) AS avg_daily_volume, update_id,
       CASE WHEN l.ticker IS NULL THEN 'inserted'
            WHEN n.ticker IS NULL OR n.avg_daily_volume = l.avg_daily_volume THEN 'unchanged'
            ELSE 'updated' END AS action
FROM liquidity l FULL JOIN newest n USING (ticker)
"""


def liquidity_from_trades(
    spark: SparkSession, data_dir: str, current_month: str = CURRENT_MONTH
) -> DataFrame:
    """Compute a liquidity table from the trades in the twelve months before `current_month`."""
    trades = read_input(spark, data_dir, "stock_trades")
    return volumes.measure_liquidity(
        create_trial_store(spark, data_dir), trades, current_month
    )


LIQUIDITY_FROM_TRADES_SQL = f"""
WITH {DEDUPLICATED_TRADES},
past_year AS (
    SELECT *, traded_at::DATE AS day FROM trades
    WHERE day >= DATE '{CURRENT_MONTH}-01' - INTERVAL 12 MONTH AND day < DATE '{CURRENT_MONTH}-01'
)
SELECT ticker, count(DISTINCT day) AS days_traded,
       (sum(price_cents::HUGEINT * shares) // (SELECT 100 * count(DISTINCT day) FROM past_year))::BIGINT
           AS avg_daily_volume
FROM past_year GROUP BY ticker
"""
