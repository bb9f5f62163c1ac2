"""Filters and basic aggregations for the picks table.

The table has no primary key or constraints: reruns create duplicate rows, any column can be null, and
a month can be any string. String comparisons are always exact, by code point.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pickrank.functions.months import is_valid_month
from pickrank.functions.names import is_known_broker
from pickrank.plans.ordering import with_row_number
from pickrank.plans.spreading import repartition_by_key

# Key columns for a pick, a portfolio, and a ticker's monthly vote count.
PICK_KEY = ["ref_month", "broker", "ticker"]
PORTFOLIO_KEY = ["ref_month", "broker"]
TICKER_MONTH_KEY = ["ref_month", "ticker"]


def complete(picks: DataFrame) -> DataFrame:
    """Drop picks with a null key column. Empty strings are kept, and months are not validated."""
    return picks.filter(
        "ref_month IS NOT NULL AND broker IS NOT NULL AND ticker IS NOT NULL"
    )


def filter_valid_picks(picks: DataFrame) -> DataFrame:
    """Return complete picks with a valid month, for calendar-based calculations."""
    return complete(picks).filter(is_valid_month(F.col("ref_month")))


def filter_known_broker_picks(picks: DataFrame) -> DataFrame:
    """Return valid picks whose broker identifies a single firm, for comparing or modelling brokers."""
    return filter_valid_picks(picks).filter(is_known_broker(F.col("broker")))


def ballots(picks: DataFrame) -> DataFrame:
    """Deduplicate complete picks so that each broker has one vote per ticker and month."""
    return repartition_by_key(complete(picks).select(PICK_KEY), PICK_KEY).distinct()


def get_portfolio_keys(picks: DataFrame) -> DataFrame:
    """Return the distinct `(ref_month, broker)` portfolio keys."""
    return complete(picks).select(PORTFOLIO_KEY).distinct()


def count_brokers_by_month(picks: DataFrame) -> DataFrame:
    """Count the brokers that published a portfolio in each month."""
    return (
        get_portfolio_keys(picks)
        .groupBy("ref_month")
        .agg(F.count("*").alias("broker_count"))
    )


def get_stored_months(picks: DataFrame) -> DataFrame:
    """Return the distinct stored months, which a backfill skips. Nulls and empty strings are excluded."""
    return picks.select("ref_month").filter(F.col("ref_month") != "").distinct()


def build_month_calendar(picks: DataFrame) -> DataFrame:
    """Return the valid months that have picks, with their `broker_count` and 1-based `position`."""
    return count_brokers_by_month(filter_valid_picks(picks)).withColumn(
        "position", F.row_number().over(Window.orderBy("ref_month"))
    )


def broker_ledger(picks: DataFrame) -> DataFrame:
    """Assign every row a `line_no`, ordered by month descending, then broker and ticker, with nulls last."""
    sort_order = [
        F.desc_nulls_last("ref_month"),
        F.asc_nulls_last("broker"),
        F.asc_nulls_last("ticker"),
    ]
    return with_row_number(picks.select(PICK_KEY), sort_order, "line_no")


def broker_coverage(picks: DataFrame) -> DataFrame:
    """Return the count and sorted array of brokers that published in each month, latest month first.

    Each month's array must fit in a single row. `get_portfolio_keys` and `count_brokers_by_month`
    provide the same data without that limit.
    """
    by_month = get_portfolio_keys(picks).groupBy("ref_month")
    return by_month.agg(
        F.count("*").alias("broker_count"),
        F.sort_array(F.collect_list("broker")).alias("brokers"),
    ).orderBy(F.desc("ref_month"))


def collect_broker_portfolios(picks: DataFrame, repeats: bool = True) -> DataFrame:
    """Collect a sorted array of tickers per broker and month, keeping duplicates if `repeats` is true."""
    tickers = F.collect_list("ticker") if repeats else F.collect_set("ticker")
    return (
        complete(picks)
        .groupBy(PORTFOLIO_KEY)
        .agg(F.sort_array(tickers).alias("tickers"))
    )
