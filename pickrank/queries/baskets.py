"""Market basket analysis of tickers that are recommended together."""

from pyspark.sql import DataFrame, SparkSession

from pickrank.operators import baskets
from pickrank.queries.sql_parts import ATTRIBUTED_BALLOTS
from pickrank.sources.inputs import read_input


def ticker_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticker pairs held together by at least five brokers, with their lift."""
    return baskets.ticker_pairs(read_input(spark, data_dir, "picks"))


TICKER_PAIRS_SQL = f"""
WITH {ATTRIBUTED_BALLOTS},
held AS (SELECT *, count(*) OVER (PARTITION BY ticker) AS holding FROM ballots)
SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(DISTINCT broker) AS broker_count, count(*) AS portfolios,
       count(*) * (SELECT count(DISTINCT (ref_month, broker)) FROM ballots) / (a.holding * b.holding) AS lift
FROM held a JOIN held b USING (ref_month, broker)
WHERE a.ticker < b.ticker
GROUP BY a.ticker, b.ticker, a.holding, b.holding HAVING broker_count >= 5
"""


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets of two to four tickers with at least 1% support across portfolios."""
    return baskets.frequent_baskets(read_input(spark, data_dir, "picks"))


FREQUENT_BASKETS_SQL = f"""
WITH RECURSIVE {ATTRIBUTED_BALLOTS},
total AS (SELECT count(DISTINCT (ref_month, broker)) FROM ballots),
held AS (SELECT * FROM ballots QUALIFY 100 * count(*) OVER (PARTITION BY ticker) >= (FROM total)),
subsets AS (
    SELECT ref_month, broker, [ticker] AS tickers FROM held
    UNION ALL
    SELECT ref_month, broker, list_append(tickers, ticker) FROM subsets JOIN held USING (ref_month, broker)
    WHERE ticker > tickers[-1] AND len(tickers) < 4
)
SELECT tickers, count(*) AS portfolios, count(*) / (FROM total) AS support
FROM subsets WHERE len(tickers) > 1 GROUP BY tickers HAVING 100 * count(*) >= (FROM total)
"""
