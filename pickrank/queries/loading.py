"""Queries that run the load jobs, from fetched pages to the published ranking."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickrank.functions.months import FIRST_MONTH, month_range
from pickrank.jobs import loading, saving
from pickrank.jobs import requests as request_queue
from pickrank.operators import requests
from pickrank.operators.consensus import (
    RANKING_COLUMNS,
    consensus_top_n,
    count_ticker_votes,
)
from pickrank.operators.picks import TICKER_MONTH_KEY
from pickrank.queries.trial import (
    CURRENT_MONTH,
    register_trial_store,
    create_trial_store,
)
from pickrank.sources.inputs import read_for_parsing, read_input, read_inputs
from pickrank.sources.tables import LIQUIDITY, PICKS


def refresh_current_month(
    spark: SparkSession, data_dir: str, current_month: str = CURRENT_MONTH
) -> DataFrame:
    """Load the current month's pages into the store (the default run) and return that month's report."""
    store = create_trial_store(spark, data_dir, PICKS, LIQUIDITY)
    loading.refresh_current_month(
        store, read_input(spark, data_dir, "portfolio_pages"), current_month
    )
    return loading.read_published_report(store, current_month)


def backfill_history(
    spark: SparkSession,
    data_dir: str,
    start: str = requests.FULL_HISTORY,
    current_month: str = CURRENT_MONTH,
) -> DataFrame:
    """Backfill the months missing from the store and return each month's top ten with a `backfilled` flag."""
    store = create_trial_store(spark, data_dir, PICKS, LIQUIDITY)
    unloaded_months = loading.find_unloaded_months(
        store.latest(), month_range(FIRST_MONTH, current_month)
    )
    loading.backfill_history(
        store, read_input(spark, data_dir, "portfolio_pages"), start, current_month
    )
    consensus = consensus_top_n(store.read(PICKS), store.read(LIQUIDITY))
    return consensus.withColumn("backfilled", F.col("ref_month").isin(unloaded_months))


def backfill_outcomes(
    spark: SparkSession,
    data_dir: str,
    start: str = requests.FULL_HISTORY,
    current_month: str = CURRENT_MONTH,
) -> DataFrame:
    """Run a backfill and return the outcome per site and requested month: loaded, empty, failed or not fetched."""
    store = create_trial_store(spark, data_dir, PICKS)
    fetches = read_input(spark, data_dir, "portfolio_pages")
    try:
        return loading.backfill_history(store, fetches, start, current_month)
    except loading.NoPortfoliosError as error:
        return error.outcomes


def run_load_requests(
    spark: SparkSession, data_dir: str, current_month: str = CURRENT_MONTH
) -> DataFrame:
    """Process the queued load requests in order and return each request's outcome and what it loaded."""
    store = create_trial_store(spark, data_dir, PICKS, LIQUIDITY)
    fetches = read_input(spark, data_dir, "portfolio_pages")
    return request_queue.run_load_requests(
        store, read_input(spark, data_dir, "run_requests"), fetches, current_month
    )


def load_news_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the portfolios found only in news articles and return each month's top ten with its `news_votes`."""
    store = create_trial_store(spark, data_dir, PICKS, LIQUIDITY)
    appended = saving.load_news_picks(
        store, read_for_parsing(spark, data_dir, "article_pages")
    )
    news_votes = count_ticker_votes(appended).withColumnRenamed("votes", "news_votes")
    consensus = consensus_top_n(store.read(PICKS), store.read(LIQUIDITY))
    return consensus.join(news_votes, TICKER_MONTH_KEY, "left").select(
        *RANKING_COLUMNS, F.zeroifnull("news_votes").alias("news_votes")
    )


def first_history_load(
    spark: SparkSession,
    data_dir: str,
    start: str = "2024-03",
    current_month: str = CURRENT_MONTH,
) -> DataFrame:
    """Run the initial load from history pages, register the store in the catalog and return counts per month."""
    months = month_range(
        loading.resolve_start_month(spark, start, current_month), current_month
    )
    store = create_trial_store(spark, data_dir)
    fetches = read_input(spark, data_dir, "portfolio_pages")
    outcomes = loading.backfill_history(store, fetches, start, current_month)
    page_counts = outcomes.groupBy("ref_month").agg(
        F.count_if(F.col("portfolios") > 0).alias("pages_loaded")
    )
    register_trial_store(store)
    pick_counts = (
        store.read(PICKS)
        .groupBy("ref_month")
        .agg(
            F.count("*").alias("pick_rows"),
            F.count_distinct("broker").alias("broker_count"),
            F.count_distinct("ticker").alias("ticker_count"),
        )
    )
    calendar = spark.range(1).select(F.explode(F.lit(months)).alias("ref_month"))
    return calendar.join(
        page_counts.join(pick_counts, "ref_month"), "ref_month", "left"
    ).fillna(0)


def missing_months(
    spark: SparkSession, data_dir: str, current_month: str = CURRENT_MONTH
) -> DataFrame:
    """Return the months that each valid load request still has to fetch, with their URLs."""
    store = create_trial_store(spark, data_dir, PICKS)
    return loading.plan_fetches(
        store, read_input(spark, data_dir, "run_requests"), current_month
    )


_VALIDATED_REQUESTS_CTES = f"""
typed AS (
    SELECT *, regexp_extract(
        if(history_from = 'all', '{FIRST_MONTH}', coalesce(history_from, '{CURRENT_MONTH}')),
        '^([0-9]{{4}})(?:-([0-9]{{1,2}}))?$', ['year', 'month']
    ) AS part
    FROM run_requests
),
checked AS (
    SELECT *, part.year || '-' || if(part.month = '', '01', lpad(part.month, 2, '0')) AS start,
           CASE WHEN part.year = '' THEN 'malformed' WHEN start[6:] NOT BETWEEN '01' AND '12' THEN 'no_such_month'
                WHEN start < '{FIRST_MONTH}' THEN 'too_early' WHEN start > '{CURRENT_MONTH}' THEN 'in_the_future'
           END AS reason
    FROM typed
)"""

MISSING_MONTHS_SQL = f"""
WITH {_VALIDATED_REQUESTS_CTES},
open_months AS (
    SELECT day, strftime(day, '%Y-%m') AS ref_month
    FROM generate_series(DATE '{FIRST_MONTH}-01', DATE '{CURRENT_MONTH}-01', INTERVAL 1 MONTH) days (day)
    WHERE ref_month NOT IN (SELECT ref_month FROM picks WHERE ref_month <> '{CURRENT_MONTH}')
)
SELECT request_id, ref_month,
       if(history_from IS NULL, base_url, rtrim(base_url, '/') || strftime(day, '/historico/%-m/%Y')) AS url
FROM checked JOIN open_months ON ref_month >= start WHERE reason IS NULL
"""


def rejected_requests(
    spark: SparkSession, data_dir: str, current_month: str = CURRENT_MONTH
) -> DataFrame:
    """Return the invalid load requests with their rejection reasons."""
    return requests.rejected_requests(
        read_input(spark, data_dir, "run_requests"), current_month
    )


REJECTED_REQUESTS_SQL = f"""
WITH {_VALIDATED_REQUESTS_CTES} SELECT request_id, base_url, history_from, reason FROM checked WHERE reason IS NOT NULL
"""


def fetch_backlog(
    spark: SparkSession, data_dir: str, current_month: str = CURRENT_MONTH
) -> DataFrame:
    """Return the distinct URLs that the valid requests need, with attempt and failure counts."""
    run_requests, picks, fetches = read_inputs(
        spark, data_dir, "run_requests", "picks", "portfolio_pages"
    )
    return requests.fetch_backlog(
        requests.find_months_to_fetch(run_requests, picks, current_month), fetches
    )


FETCH_BACKLOG_SQL = f"""
SELECT waiting.*, count(fetch_id) AS attempts,
       count(fetch_id) FILTER (http_status IS NULL OR http_status BETWEEN 400 AND 599) AS failures,
       max(fetched_at) AS last_attempt
FROM (SELECT rtrim(url, '/') AS url, ref_month, count(*) AS requests FROM ({MISSING_MONTHS_SQL}) GROUP BY ALL) waiting
LEFT JOIN portfolio_pages p ON rtrim(p.url, '/') = waiting.url GROUP BY ALL
"""
