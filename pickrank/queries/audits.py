"""Data quality checks on the stored picks and the rankings."""

from pyspark.sql import DataFrame, SparkSession

from pickrank.operators import audits
from pickrank.queries.sql_parts import (
    BALLOTS,
    DATED_BALLOTS,
    NAMED_BROKER,
    RANKINGS,
    VALID_MONTH,
    VALID_TICKER,
)
from pickrank.sources.inputs import read_input, read_inputs


def picks_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the picks by month: duplicates, missing broker names, malformed tickers and malformed months."""
    return audits.picks_quality(read_input(spark, data_dir, "picks"))


PICKS_QUALITY_SQL = f"""
SELECT ref_month, {VALID_MONTH} AS valid_month, count(*) AS pick_rows,
       count(*) - count(DISTINCT [broker, ticker]) AS repeated_rows,
       count(*) - count(*) FILTER ({NAMED_BROKER}) AS nameless_rows,
       count(*) FILTER (NOT {VALID_TICKER}) AS odd_ticker_rows
FROM picks GROUP BY ref_month
"""


def liquidity_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recommended tickers that lose tie-breaks because their volume is missing or not positive."""
    return audits.liquidity_gaps(*read_inputs(spark, data_dir, "picks", "liquidity"))


LIQUIDITY_GAPS_SQL = f"""
WITH {BALLOTS}, {RANKINGS}
SELECT r.ticker,
       CASE WHEN l.ticker IS NULL THEN 'absent' WHEN avg_daily_volume IS NULL THEN 'unknown'
            ELSE 'not_positive' END AS reason,
       count(*) AS months, sum(votes)::BIGINT AS total_votes, count(*) FILTER (rank <= 10) AS top_ten_months
FROM ranked r LEFT JOIN liquidity l ON l.ticker = r.ticker
WHERE tiebreak_volume <= 0 GROUP BY ALL
"""


def missing_publishers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each month, find recently active brokers that did not publish a portfolio."""
    return audits.missing_publishers(read_input(spark, data_dir, "picks"))


MISSING_PUBLISHERS_SQL = f"""
WITH {DATED_BALLOTS}, {RANKINGS},
published AS (SELECT DISTINCT broker, ref_month, nth FROM ballots JOIN months USING (ref_month)),
absent AS (
    SELECT m.ref_month, broker, max(p.ref_month) AS last_month, min(m.nth - p.nth)::INT AS months_missed
    FROM months m JOIN published p ON p.nth BETWEEN m.nth - 3 AND m.nth
    GROUP BY ALL HAVING months_missed > 0
)
SELECT a.*, min(p.ref_month) AS back_month
FROM absent a LEFT JOIN published p ON p.broker = a.broker AND p.ref_month > a.ref_month GROUP BY ALL
"""


def tiebreak_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether votes, volume or alphabetical order ranked each top-ten ticker above the next one."""
    return audits.tiebreak_audit(*read_inputs(spark, data_dir, "picks", "liquidity"))


TIEBREAK_AUDIT_SQL = f"""
WITH {BALLOTS}, {RANKINGS}
SELECT a.ref_month, a.rank, a.ticker, a.votes, b.ticker AS next_ticker,
       CASE WHEN a.votes <> b.votes THEN 'votes' WHEN a.tiebreak_volume <> b.tiebreak_volume THEN 'volume'
            WHEN a.ticker <> b.ticker THEN 'ticker' END AS decided_by,
       (SELECT count(*) FROM votes v WHERE v.ref_month = a.ref_month AND v.votes = a.votes) AS tied_tickers
FROM top_ten a LEFT JOIN ranked b ON b.ref_month = a.ref_month AND b.rank = a.rank + 1
"""
