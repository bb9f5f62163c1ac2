"""Broker comparisons: agreement, performance and duplicate detection."""

from pyspark.sql import DataFrame, SparkSession

from pickrank.operators import agreement, lookalikes, performance, variants
from pickrank.queries.sql_parts import (
    ATTRIBUTED_BALLOTS,
    DATED_BALLOTS,
    NAMED_BROKER,
    RANKINGS,
    RETURNS,
    VALID_MONTH,
    ballots,
)
from pickrank.sources.inputs import read_input, read_inputs


def broker_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how closely each broker's portfolio agrees with other brokers' recommendations."""
    return agreement.broker_agreement(
        *read_inputs(spark, data_dir, "picks", "liquidity")
    )


BROKER_AGREEMENT_SQL = f"""
WITH {DATED_BALLOTS}, {RANKINGS}
SELECT ref_month, broker, count(*) AS ticker_count, count(*) FILTER (rank <= 10) AS in_top_ten,
       count(*) FILTER (votes = 1) AS lone_picks, avg((votes - 1) / nullif(broker_count - 1, 0)) AS agreement
FROM ballots JOIN ranked USING (ref_month, ticker) JOIN months USING (ref_month) GROUP BY ALL
"""


def broker_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each broker's portfolio returns, both absolute and relative to its peers."""
    return performance.broker_scorecard(
        *read_inputs(spark, data_dir, "picks", "stock_trades")
    )


BROKER_SCORECARD_SQL = f"""
WITH {DATED_BALLOTS}, {RETURNS},
portfolios AS (
    SELECT broker, avg(earned) AS own, avg(avg(earned)) OVER (PARTITION BY ref_month) AS peers
    FROM ballots JOIN monthly_returns USING (ref_month, ticker) GROUP BY ref_month, broker
)
SELECT broker, count(*) AS months, product(own) AS growth, avg(own / peers) AS versus_peers
FROM portfolios GROUP BY ALL
"""


def broker_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every spelling of a broker's name, including typos, to one canonical name."""
    return lookalikes.broker_alias_groups(read_input(spark, data_dir, "picks"))


def broker_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group brokers that republish each other's portfolios, directly or transitively."""
    return lookalikes.broker_copy_groups(read_input(spark, data_dir, "picks"))


_COPY_GROUPS_CTES = f"""
{ballots(condition=f"{VALID_MONTH} AND {NAMED_BROKER}", name="named")},
lists AS (
    SELECT ref_month, broker, list_sort(list(ticker)) AS tickers FROM named GROUP BY ALL HAVING count(*) >= 5
),
links AS (
    SELECT a.broker, b.broker AS other FROM lists a JOIN lists b USING (ref_month, tickers)
    GROUP BY ALL HAVING count(*) >= 3
),
reached (broker, member) AS (
    SELECT broker, broker FROM named
    UNION
    SELECT reached.broker, other FROM reached JOIN links ON links.broker = member
),
copy_groups AS (SELECT broker, min(member) AS group_name, count(*) AS group_size FROM reached GROUP BY ALL)"""

BROKER_COPY_GROUPS_SQL = f"WITH RECURSIVE {_COPY_GROUPS_CTES} SELECT * FROM copy_groups"


def independent_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top ten, counting brokers that republish each other's portfolios as one voter."""
    picks, liquidity = read_inputs(spark, data_dir, "picks", "liquidity")
    duplicate_brokers = lookalikes.broker_copy_groups(picks).filter(
        "broker != group_name"
    )
    return variants.independent_consensus(picks, liquidity, duplicate_brokers)


INDEPENDENT_CONSENSUS_SQL = f"""
WITH RECURSIVE {_COPY_GROUPS_CTES}, {ballots(condition=VALID_MONTH, name="published")},
ballots AS (
    SELECT ref_month, coalesce(group_name, p.broker) AS broker, ticker, count(*) - 1 AS echoes
    FROM published p LEFT JOIN copy_groups g ON g.broker = p.broker GROUP BY ALL
), {RANKINGS}
SELECT top_ten.*, sum(echoes)::BIGINT AS echoed_votes FROM top_ten JOIN ballots USING (ref_month, ticker) GROUP BY ALL
"""


def approx_similar_brokers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of brokers whose pick histories have a Jaccard similarity of at least 0.5."""
    return lookalikes.similar_brokers(read_input(spark, data_dir, "picks"))


APPROX_SIMILAR_BROKERS_SQL = f"""
WITH {ATTRIBUTED_BALLOTS},
histories AS (SELECT *, count(*) OVER (PARTITION BY broker) AS size FROM ballots QUALIFY size >= 20)
SELECT a.broker AS broker_a, b.broker AS broker_b, count(*) AS shared,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM histories a JOIN histories b USING (ref_month, ticker)
WHERE a.broker < b.broker
GROUP BY a.broker, b.broker, a.size, b.size HAVING similarity >= 0.5
"""
