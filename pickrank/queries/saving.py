"""Queries that write batches of extracted portfolios to the store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickrank.jobs import saving
from pickrank.operators.batches import ACCEPTED, batch_picks, has_picks
from pickrank.operators.picks import PORTFOLIO_KEY, collect_broker_portfolios
from pickrank.queries.sql_parts import (
    ALL_PICKS,
    BATCH_PICKS,
    NAMED_BROKER,
    LATEST_PICKS,
    NO_NULLS,
    VALID_MONTH,
    VALID_TICKER,
)
from pickrank.queries.trial import CURRENT_MONTH, create_trial_store
from pickrank.sources.inputs import read_input
from pickrank.sources.tables import ACCEPTED_PICKS, PICKS, REJECTED_ENTRIES

_ENTRY_KEY = ["batch_id", "portfolio_pos", "ticker_pos"]


def flatten_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each batch into one pick per ticker entry, with the batch's month."""
    picks = batch_picks(read_input(spark, data_dir, "portfolio_batches"))
    return picks.select(*_ENTRY_KEY, "broker", "ticker", "ref_month")


FLATTEN_PORTFOLIOS_SQL = f"""
WITH {BATCH_PICKS} SELECT batch_id, portfolio_pos, ticker_pos, broker, ticker, ref_month FROM batch_picks
"""


def append_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the picks from all batches, including duplicates, and return the stored picks."""
    store = create_trial_store(spark, data_dir, PICKS)
    saving.append_picks(
        store, batch_picks(read_input(spark, data_dir, "portfolio_batches"))
    )
    return store.read(PICKS)


APPEND_PICKS_SQL = f"WITH {BATCH_PICKS}, {ALL_PICKS} SELECT * FROM all_picks"


def overwrite_picks(
    spark: SparkSession, data_dir: str, month: str = CURRENT_MONTH
) -> DataFrame:
    """Overwrite the picks table with the batches for `month`, then with empty batches (a no-op), and return it."""
    store = create_trial_store(spark, data_dir, PICKS)
    batches = read_input(spark, data_dir, "portfolio_batches")
    saving.overwrite_picks(
        store, batch_picks(batches.filter(F.col("ref_month") == month))
    )
    saving.overwrite_picks(store, batch_picks(batches.filter(~has_picks())))
    return store.read(PICKS)


OVERWRITE_PICKS_SQL = f"""
WITH {BATCH_PICKS}, saved AS (SELECT broker, ticker, ref_month FROM batch_picks WHERE ref_month = '{CURRENT_MONTH}')
SELECT * FROM saved UNION ALL SELECT broker, ticker, ref_month FROM picks WHERE NOT EXISTS (FROM saved)
"""


def replace_loaded_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite each month that has at least one pick in the batches and return the stored picks."""
    store = create_trial_store(spark, data_dir, PICKS)
    saving.replace_loaded_months(
        store, batch_picks(read_input(spark, data_dir, "portfolio_batches"))
    )
    return store.read(PICKS)


REPLACE_LOADED_MONTHS_SQL = f"""
WITH {BATCH_PICKS}
SELECT broker, ticker, ref_month FROM batch_picks
UNION ALL
SELECT broker, ticker, ref_month FROM picks ANTI JOIN batch_picks USING (ref_month)
"""


def replay_save_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full log of appends, overwrites and empty saves, and return the stored picks."""
    store = create_trial_store(spark, data_dir, PICKS)
    saving.replay_save_calls(store, read_input(spark, data_dir, "portfolio_batches"))
    return store.read(PICKS)


REPLAY_SAVE_CALLS_SQL = f"""
WITH {BATCH_PICKS}, overwrites AS (SELECT DISTINCT saved_at, batch_id FROM batch_picks WHERE NOT is_append)
SELECT broker, ticker, ref_month FROM picks WHERE NOT EXISTS (FROM overwrites)
UNION ALL
SELECT broker, ticker, ref_month FROM batch_picks p
WHERE NOT EXISTS (FROM overwrites o WHERE (o.saved_at, o.batch_id) > (p.saved_at, p.batch_id))
"""


def upsert_broker_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest version of each portfolio and return the stored portfolios with their source `batch_id`."""
    store = create_trial_store(spark, data_dir, PICKS)
    versions = saving.upsert_portfolios(
        store, read_input(spark, data_dir, "portfolio_batches")
    )
    return collect_broker_portfolios(store.read(PICKS), repeats=False).join(
        versions, PORTFOLIO_KEY, "left"
    )


UPSERT_BROKER_PORTFOLIOS_SQL = f"""
WITH {BATCH_PICKS}, {LATEST_PICKS},
store AS (
    SELECT ref_month, broker, ticker, batch_id FROM newest_picks
    UNION ALL
    SELECT ref_month, broker, ticker, NULL FROM picks ANTI JOIN newest_picks USING (ref_month, broker)
)
SELECT ref_month, broker, list_sort(list(DISTINCT ticker)) AS tickers, batch_id
FROM store WHERE {NO_NULLS} GROUP BY ALL
"""


def validate_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every batch entry and read the results back from the accepted and rejected tables."""
    store = create_trial_store(spark, data_dir)
    saving.validate_portfolios(store, read_input(spark, data_dir, "portfolio_batches"))
    accepted = store.read(ACCEPTED_PICKS).select(
        *_ENTRY_KEY, F.lit(ACCEPTED).alias("verdict")
    )
    return accepted.union(store.read(REJECTED_ENTRIES).select(accepted.columns))


VALIDATE_PORTFOLIOS_SQL = f"""
WITH {BATCH_PICKS}
SELECT batch_id, 0 AS portfolio_pos, 0 AS ticker_pos, if({VALID_MONTH}, 'no_portfolios', 'bad_month') AS verdict
FROM batches WHERE NOT {VALID_MONTH} OR coalesce(len(portfolios), 0) = 0
UNION ALL
SELECT batch_id, portfolio_pos, 0, if({NAMED_BROKER}, 'no_tickers', 'no_broker') AS verdict
FROM (SELECT *, portfolio.broker AS broker FROM batch_portfolios)
WHERE {VALID_MONTH} AND (verdict = 'no_broker' OR coalesce(len(portfolio.tickers), 0) = 0)
UNION ALL
SELECT batch_id, portfolio_pos, ticker_pos,
       CASE WHEN NOT {VALID_TICKER} THEN 'bad_ticker'
            WHEN ticker_pos > min(ticker_pos) OVER (PARTITION BY batch_id, portfolio_pos, ticker) THEN 'repeated'
            ELSE 'ok' END
FROM batch_entries WHERE {VALID_MONTH} AND {NAMED_BROKER}
"""
