"""Queries for consensus trends over time and backtested returns."""

from pyspark.sql import DataFrame, SparkSession

from pickrank.operators import performance, trends
from pickrank.queries.sql_parts import DATED_BALLOTS, RANKINGS, RETURNS
from pickrank.sources.inputs import read_input, read_inputs


def consensus_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tickers that entered, stayed in or left the top ten each month."""
    return trends.consensus_moves(*read_inputs(spark, data_dir, "picks", "liquidity"))


CONSENSUS_MOVES_SQL = f"""
WITH {DATED_BALLOTS}, {RANKINGS},
earlier AS (
    SELECT later.ref_month, ticker, rank AS previous_rank
    FROM top_ten JOIN months USING (ref_month) JOIN months later ON later.nth = months.nth + 1
)
SELECT ref_month, ticker, rank, previous_rank,
       CASE WHEN previous_rank IS NULL THEN 'Entrada' WHEN rank IS NULL THEN 'Saída' ELSE 'Manutenção' END AS status
FROM top_ten FULL JOIN earlier USING (ref_month, ticker)
"""


def consensus_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's streaks of consecutive stored months in the top ten."""
    return trends.consensus_streaks(*read_inputs(spark, data_dir, "picks", "liquidity"))


CONSENSUS_STREAKS_SQL = f"""
WITH {DATED_BALLOTS}, {RANKINGS},
listed AS (
    SELECT *, nth - row_number() OVER (PARTITION BY ticker ORDER BY nth) AS streak
    FROM top_ten JOIN months USING (ref_month)
)
SELECT ticker, min(ref_month) AS first_month, max(ref_month) AS last_month, count(*) AS months,
       min(rank) AS best_rank, max(ref_month) = (SELECT max(ref_month) FROM ballots) AS ongoing
FROM listed GROUP BY ticker, streak
"""


def vote_share_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of brokers that recommend each ticker and its rolling mean over three stored months."""
    return trends.vote_share_trend(read_input(spark, data_dir, "picks"))


VOTE_SHARE_TREND_SQL = f"""
WITH {DATED_BALLOTS}, {RANKINGS}
SELECT this.ref_month, ticker,
       count(*) FILTER (seen.nth = this.nth) AS votes,
       count(*) FILTER (seen.nth = this.nth) / this.broker_count AS share,
       sum(1 / seen.broker_count) / least(this.nth, 3) AS rolling_share,
       count(DISTINCT broker) AS rolling_brokers
FROM months this
JOIN months seen ON seen.nth BETWEEN this.nth - 2 AND this.nth
JOIN ballots ON ballots.ref_month = seen.ref_month
GROUP BY this.ref_month, this.nth, this.broker_count, ticker
"""


def consensus_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest an equal-weighted portfolio of each month's top ten."""
    return performance.consensus_backtest(
        *read_inputs(spark, data_dir, "picks", "liquidity", "stock_trades")
    )


CONSENSUS_BACKTEST_SQL = f"""
WITH {DATED_BALLOTS}, {RANKINGS}, {RETURNS}
SELECT ref_month, count(earned) AS priced, coalesce(avg(earned), 1) AS gross_return,
       product(coalesce(avg(earned), 1)) OVER (ORDER BY ref_month) AS growth
FROM top_ten LEFT JOIN monthly_returns USING (ref_month, ticker) GROUP BY ref_month
"""
