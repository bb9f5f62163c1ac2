"""Queries for alternative methods of aggregating votes into a consensus."""

from pyspark.sql import DataFrame, SparkSession

from pickrank.functions.months import FIRST_MONTH
from pickrank.operators import agreement, variants
from pickrank.queries.sql_parts import DATED_BALLOTS, RANKINGS, VALID_MONTH, ballots
from pickrank.queries.trial import CURRENT_MONTH
from pickrank.sources.inputs import read_input, read_inputs


def pooled_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recommended tickers for each quarter, each year and the full history."""
    return variants.pooled_consensus(
        *read_inputs(spark, data_dir, "picks", "liquidity")
    )


POOLED_CONSENSUS_SQL = f"""
WITH {DATED_BALLOTS},
periods AS (
    SELECT *, unnest([ref_month[:4] || '-Q' || (ref_month[6:]::INT + 2) // 3, ref_month[:4], 'all']) AS period
    FROM ballots
),
pooled AS (SELECT period, ticker, count(*) AS votes, count(DISTINCT broker) AS broker_count FROM periods GROUP BY ALL)
SELECT period,
       row_number() OVER (PARTITION BY period ORDER BY votes DESC, coalesce(avg_daily_volume, 0) DESC, ticker) AS rank,
       ticker, votes, broker_count
FROM pooled LEFT JOIN liquidity USING (ticker)
QUALIFY rank <= 10
"""


def carry_forward_consensus(
    spark: SparkSession, data_dir: str, current_month: str = CURRENT_MONTH
) -> DataFrame:
    """Return the top ten for every calendar month, carrying portfolios forward for up to two months."""
    return variants.carry_forward_consensus(
        *read_inputs(spark, data_dir, "picks", "liquidity"), current_month
    )


CARRY_FORWARD_CONSENSUS_SQL = f"""
WITH {ballots(condition=VALID_MONTH, name="published")},
calendar AS (
    SELECT strftime(day, '%Y-%m') AS ref_month, strftime(day - INTERVAL 2 MONTH, '%Y-%m') AS oldest
    FROM generate_series(DATE '{FIRST_MONTH}-01', DATE '{CURRENT_MONTH}-01', INTERVAL 1 MONTH) days (day)
),
ballots AS (
    SELECT c.ref_month, broker, ticker, p.ref_month < c.ref_month AS carried
    FROM calendar c JOIN published p ON p.ref_month BETWEEN c.oldest AND c.ref_month
    QUALIFY p.ref_month = max(p.ref_month) OVER (PARTITION BY c.ref_month, broker)
), {RANKINGS}
SELECT top_ten.*, count(*) FILTER (carried) AS carried_votes
FROM top_ten JOIN ballots USING (ref_month, ticker) GROUP BY ALL
"""


def normalized_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top ten after normalizing broker names and tickers."""
    return variants.normalized_consensus(
        *read_inputs(spark, data_dir, "picks", "liquidity")
    )


NORMALIZED_CONSENSUS_SQL = rf"""
WITH cleaned AS (
    SELECT ref_month,
           trim(regexp_replace(lower(strip_accents(broker)), '[\t-\r\x85\pZ]+', ' ', 'g')) AS broker,
           regexp_replace(upper(regexp_replace(ticker, '[^A-Za-z0-9]', '', 'g')), '([0-9])F$', '\1') AS ticker
    FROM picks
), {ballots("cleaned", VALID_MONTH + " AND ticker <> ''")}, {RANKINGS}
SELECT * FROM top_ten
"""


def consensus_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top ten, breaking ties with the volumes known as of month end."""
    return variants.consensus_point_in_time(
        *read_inputs(spark, data_dir, "picks", "liquidity_feed")
    )


CONSENSUS_POINT_IN_TIME_SQL = f"""
WITH {DATED_BALLOTS}, {RANKINGS},
known AS (
    SELECT v.*, coalesce(avg_daily_volume, 0) AS tiebreak_volume, update_id
    FROM votes v LEFT JOIN (SELECT * FROM liquidity_feed WHERE avg_daily_volume >= 0) f
        ON f.ticker = v.ticker AND strftime(measured_at, '%Y-%m') <= ref_month
    QUALIFY row_number() OVER (PARTITION BY ref_month, v.ticker ORDER BY measured_at DESC, update_id DESC) = 1
)
SELECT ref_month,
       row_number() OVER (PARTITION BY ref_month ORDER BY votes DESC, tiebreak_volume DESC, ticker) AS rank,
       ticker, votes, tiebreak_volume, update_id
FROM known QUALIFY rank <= 10
"""


def split_vote_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's average portfolio, weighting brokers equally regardless of portfolio size."""
    return variants.split_vote_weights(read_input(spark, data_dir, "picks"))


SPLIT_VOTE_WEIGHTS_SQL = f"""
WITH {DATED_BALLOTS}, {RANKINGS},
shares AS (SELECT *, 1 / count(*) OVER (PARTITION BY ref_month, broker) AS share FROM ballots)
SELECT ref_month, ticker, count(*) AS votes, sum(share / broker_count) AS weight
FROM shares JOIN months USING (ref_month) GROUP BY ALL
"""


def authority_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly ticker scores, weighting each broker's votes by its agreement with the other brokers."""
    return agreement.authority_consensus(read_input(spark, data_dir, "picks"))


_AUTHORITY_ITERATION = """
scores_{this} AS MATERIALIZED (
    SELECT ref_month, ticker, count(*) AS votes,
           sum(weight) / sum(sum(weight)) OVER (PARTITION BY ref_month) AS score
    FROM ballots JOIN weights_{last} USING (ref_month, broker) GROUP BY ref_month, ticker
),
weights_{this} AS MATERIALIZED (
    SELECT ref_month, broker, avg(score) AS weight
    FROM ballots JOIN scores_{this} USING (ref_month, ticker) GROUP BY ALL
)"""

AUTHORITY_CONSENSUS_SQL = f"""
WITH {DATED_BALLOTS}, weights_0 AS (SELECT DISTINCT ref_month, broker, 1::DOUBLE AS weight FROM ballots),
{",".join(_AUTHORITY_ITERATION.format(last=iteration, this=iteration + 1) for iteration in range(10))}
SELECT * FROM scores_10
"""
