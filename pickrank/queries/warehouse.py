"""SQL queries over the warehouse tables and views."""

from pyspark.sql import DataFrame, SparkSession

from pickrank.functions.labels import ADDED
from pickrank.jobs import saving, volumes
from pickrank.operators import views
from pickrank.operators.batches import batch_picks
from pickrank.queries.sql_parts import BALLOTS, RANKINGS, labels
from pickrank.queries.trial import (
    CURRENT_MONTH,
    register_trial_store,
    create_trial_store,
)
from pickrank.session import clone_session
from pickrank.sources.inputs import read_input
from pickrank.sources.store import Store
from pickrank.sources.tables import LIQUIDITY, PICKS

DEFAULT_BROKER = "Pogizi Teluci Patrimônio"


def open_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the warehouse twice (setup is idempotent) and return row counts for its two tables and four views."""
    warehouse = create_trial_store(spark, data_dir, PICKS, LIQUIDITY)
    register_trial_store(warehouse)
    return views.count_object_rows(spark, register_trial_store(warehouse))


OPEN_WAREHOUSE_SQL = f"""
WITH {BALLOTS}, {RANKINGS}, {labels()}
SELECT 'picks' AS object_name, 'table' AS kind, count(*) AS row_count FROM picks
UNION ALL SELECT 'liquidity', 'table', count(*) FROM liquidity
UNION ALL SELECT 'ledger', 'view', count(*) FROM picks
UNION ALL SELECT 'coverage', 'view', count(*) FROM months
UNION ALL SELECT 'consensus', 'view', count(*) FROM top_ten
UNION ALL SELECT 'changes', 'view', count(*) FROM labels
"""


def reopen_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the four views in one session, write from a second, and return their monthly summary from a third."""
    warehouse = create_trial_store(spark, data_dir, PICKS, LIQUIDITY)
    database = register_trial_store(warehouse)
    writer_session = clone_session(spark)
    store = Store(writer_session, warehouse.path)
    saving.append_picks(
        store, batch_picks(read_input(writer_session, data_dir, "portfolio_batches"))
    )
    volumes.merge_liquidity(
        store, read_input(writer_session, data_dir, "liquidity_feed")
    )
    return views.summarize_months(clone_session(spark), database)


def sql_month_entries(
    spark: SparkSession, data_dir: str, month: str = CURRENT_MONTH, status: str = ADDED
) -> DataFrame:
    """Query the `changes` view for each broker's tickers in `month` with the given `status`: added, kept or removed."""
    database = register_trial_store(create_trial_store(spark, data_dir, PICKS))
    return views.get_month_changes(spark, month, status, database)


SQL_MONTH_ENTRIES_SQL = f"""
WITH {BALLOTS}, {labels()}
SELECT ref_month, broker, ticker, status FROM labels WHERE ref_month = '{CURRENT_MONTH}' AND status = '{ADDED}'
"""


def sql_broker_statement(
    spark: SparkSession, data_dir: str, broker: str = DEFAULT_BROKER
) -> DataFrame:
    """Query the `ledger` view for all of one broker's picks."""
    database = register_trial_store(create_trial_store(spark, data_dir, PICKS))
    return views.get_broker_ledger(spark, broker, database)


SQL_BROKER_STATEMENT_SQL = (
    f"SELECT ref_month, broker, ticker FROM picks WHERE broker = '{DEFAULT_BROKER}'"
)
