"""Validate load requests and find the months they still need to fetch."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pickrank.functions.months import (
    FIRST_MONTH,
    is_valid_month,
    month_to_index,
    index_to_month,
)
from pickrank.functions.urls import history_url, is_http_error, strip_trailing_slashes
from pickrank.operators.picks import get_stored_months

FULL_HISTORY = "all"


def parse_start_month(raw_month: Column, first_month: str = FIRST_MONTH) -> Column:
    """Parse `all`, `YYYY`, `YYYY-M` or `YYYY-MM` as `YYYY-MM` without range checks. Other formats return null."""
    padded = F.concat(
        F.substring(raw_month, 1, 5), F.lpad(F.substring(raw_month, 6, 2), 2, "0")
    )
    return (
        F.when(raw_month == FULL_HISTORY, first_month)
        .when(raw_month.rlike(r"\A[0-9]{4}\z"), F.concat(raw_month, F.lit("-01")))
        .when(raw_month.rlike(r"\A[0-9]{4}-[0-9]{1,2}\z"), padded)
    )


def start_month_error(
    start_month: Column, current_month: str, first_month: str = FIRST_MONTH
) -> Column:
    """Return the validation error code for a `parse_start_month` result, or null if it is valid."""
    return (
        F.when(start_month.isNull(), "malformed")
        .when(~is_valid_month(start_month), "no_such_month")
        .when(start_month < first_month, "too_early")
        .when(start_month > current_month, "in_the_future")
    )


def validate_requests(
    requests: DataFrame, current_month: str, first_month: str = FIRST_MONTH
) -> DataFrame:
    """Add each request's `start` month, and the `reason` if it is rejected."""
    start_month = parse_start_month(
        F.coalesce("history_from", F.lit(current_month)), first_month
    )
    return requests.withColumn("start", start_month).withColumn(
        "reason", start_month_error(F.col("start"), current_month, first_month)
    )


def rejected_requests(
    requests: DataFrame, current_month: str, first_month: str = FIRST_MONTH
) -> DataFrame:
    """Return the requests that fail validation, each with its `reason`."""
    return (
        validate_requests(requests, current_month, first_month)
        .filter(F.col("reason").isNotNull())
        .drop("start")
    )


def find_months_to_fetch(
    requests: DataFrame,
    picks: DataFrame,
    current_month: str,
    first_month: str = FIRST_MONTH,
) -> DataFrame:
    """Return the months that each valid request needs to fetch, with their URLs.

    A past month with any stored row is treated as final and skipped. The current month is always
    refetched: from the base URL if the request asks for no history, otherwise from its history URL.
    """
    month = F.col("ref_month")
    finalized_months = get_stored_months(picks).filter(
        is_valid_month(month) & (month < current_month)
    )
    month_indices = F.sequence(
        month_to_index(F.col("start")), month_to_index(F.lit(current_month))
    )
    requested_months = (
        validate_requests(requests, current_month, first_month)
        .filter(F.col("reason").isNull())
        .withColumn("number", F.explode(month_indices))
        .withColumn("ref_month", index_to_month(F.col("number")))
    )
    base_url = F.col("base_url")
    url = F.when(F.col("history_from").isNull(), base_url).otherwise(
        history_url(base_url, month)
    )
    return requested_months.join(
        F.broadcast(finalized_months), "ref_month", "left_anti"
    ).select("request_id", month, url.alias("url"))


def fetch_backlog(months_to_fetch: DataFrame, fetches: DataFrame) -> DataFrame:
    """Aggregate `find_months_to_fetch` output by URL and month, with pending `requests` counts and fetch history.

    A fetcher can use this backlog to avoid duplicate requests and to back off from URLs with many `failures`.
    """
    normalized_url = strip_trailing_slashes(F.col("url")).alias("url")
    is_failure = F.isnull("http_status") | is_http_error(F.col("http_status"))
    fetch_stats = fetches.groupBy(normalized_url).agg(
        F.count("*").alias("attempts"),
        F.count_if(is_failure).alias("failures"),
        F.max("fetched_at").alias("last_attempt"),
    )
    pending_urls = months_to_fetch.groupBy(normalized_url, "ref_month").agg(
        F.count("*").alias("requests")
    )
    return pending_urls.join(fetch_stats, "url", "left").fillna(
        {"attempts": 0, "failures": 0}
    )
