"""Basic listings of the stored picks."""

from pyspark.sql import DataFrame, SparkSession

from pickrank.operators import picks
from pickrank.queries.sql_parts import BALLOTS, NO_NULLS
from pickrank.sources.inputs import read_input


def stored_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct months in the picks table, or an empty result if the table does not exist yet."""
    return picks.get_stored_months(
        read_input(spark, data_dir, "picks", missing_ok=True)
    )


STORED_MONTHS_SQL = "SELECT DISTINCT ref_month FROM picks WHERE ref_month <> ''"


def broker_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored row, numbered by month descending, then broker and ticker."""
    return picks.broker_ledger(read_input(spark, data_dir, "picks"))


BROKER_LEDGER_SQL = """
SELECT row_number() OVER (ORDER BY ref_month DESC NULLS LAST, broker NULLS LAST, ticker NULLS LAST) AS line_no,
       ref_month, broker, ticker
FROM picks
"""


def broker_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and list of brokers that published in each month."""
    return picks.broker_coverage(read_input(spark, data_dir, "picks"))


BROKER_COVERAGE_SQL = f"""
WITH {BALLOTS}
SELECT ref_month, count(DISTINCT broker) AS broker_count, list_sort(list(DISTINCT broker)) AS brokers
FROM ballots GROUP BY ALL
"""


def broker_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each broker's monthly portfolio as a sorted array of tickers."""
    return picks.collect_broker_portfolios(read_input(spark, data_dir, "picks"))


BROKER_PORTFOLIOS_SQL = f"""
SELECT ref_month, broker, list_sort(list(ticker)) AS tickers FROM picks WHERE {NO_NULLS} GROUP BY ALL
"""
