"""Portfolio changes: the tickers that brokers add, keep and remove."""

from pyspark.sql import DataFrame, SparkSession

from pickrank.operators import changes
from pickrank.queries.sql_parts import BALLOTS, DATED_BALLOTS, labels
from pickrank.sources.inputs import read_input


def portfolio_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each ticker as added, kept or removed relative to the same broker's previous portfolio."""
    return changes.portfolio_changes(read_input(spark, data_dir, "picks"))


PORTFOLIO_CHANGES_SQL = (
    f"WITH {BALLOTS}, {labels()} SELECT ref_month, broker, ticker, status FROM labels"
)


def ticker_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the brokers that added, kept or removed each ticker per month, with the net change."""
    return changes.ticker_momentum(read_input(spark, data_dir, "picks"))


TICKER_MOMENTUM_SQL = f"""
WITH {DATED_BALLOTS}, {labels()}
SELECT ref_month, ticker, count(*) FILTER (status = 'Entrada') AS added,
       count(*) FILTER (status = 'Manutenção') AS kept, count(*) FILTER (status = 'Saída') AS removed,
       added - removed AS net
FROM labels GROUP BY ref_month, ticker
"""


def broker_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each broker's portfolio turnover between consecutive publications."""
    return changes.broker_turnover(read_input(spark, data_dir, "picks"))


BROKER_TURNOVER_SQL = f"""
WITH {DATED_BALLOTS}, {labels()}
SELECT broker, ref_month, previous_month, count(*) FILTER (status <> 'Saída') AS ticker_count,
       count(*) FILTER (status = 'Entrada') AS added, count(*) FILTER (status = 'Saída') AS removed,
       if(previous_month IS NULL, NULL, (added + removed) / (ticker_count + count(*) FILTER (status <> 'Entrada')))
           AS turnover
FROM labels GROUP BY broker, ref_month, previous_month
"""


def holding_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holding periods for each broker and ticker, with their entry and exit months."""
    return changes.summarize_holding_periods(read_input(spark, data_dir, "picks"))


HOLDING_SPELLS_SQL = f"""
WITH {DATED_BALLOTS}, {labels()},
spells AS (
    SELECT *, max(ref_month) FILTER (status = 'Entrada') OVER (PARTITION BY broker, ticker ORDER BY ref_month)
        AS first_month
    FROM labels
)
SELECT broker, ticker, first_month, max(ref_month) FILTER (status <> 'Saída') AS last_month,
       count(*) FILTER (status <> 'Saída') AS portfolios, max(ref_month) FILTER (status = 'Saída') AS exit_month
FROM spells GROUP BY ALL
"""
