"""Load fetched portfolio pages into the store: refresh the current month or backfill missing history."""

import logging
import re
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickrank.functions.months import MONTH_PATTERN, in_month_range, month_range
from pickrank.operators import requests as load_requests
from pickrank.operators.batches import flatten_portfolios
from pickrank.operators.consensus import (
    build_load_report,
    rank_votes,
    count_ticker_votes,
)
from pickrank.operators.pages import (
    Layout,
    best_pages,
    summarize_load_outcomes,
    add_snapshot_keys,
)
from pickrank.operators.picks import get_stored_months
from pickrank.sources.inputs import filter_with_file_pruning
from pickrank.sources.store import Store, Update, Version, month_part
from pickrank.sources.tables import LIQUIDITY, PICKS, REJECTED_REQUESTS, REPORTS

log = logging.getLogger(__name__)

Mode = Literal["append", "replace"]


class NoPortfoliosError(RuntimeError):
    """No target page contained a portfolio, so nothing was written. `outcomes` holds each page's load outcome."""

    def __init__(self, outcomes: DataFrame):
        super().__init__("None of the wanted pages holds a portfolio")
        self.outcomes = outcomes


def refresh_current_month(
    store: Store,
    fetches: DataFrame,
    current_month: str,
    mode: Mode = "append",
    layout: Layout = Layout(),
) -> DataFrame:
    """Load each site's latest base page for the current month and publish that month's report.

    With `append`, existing picks still count as votes; with `replace`, the loaded picks overwrite
    them. In both modes a rerun produces the same report. Returns the `summarize_load_outcomes`
    result for the sites fetched in that month.
    """
    validate_month(current_month)
    current_fetches = add_snapshot_keys(
        fetches.filter(
            in_month_range(F.col("fetched_at"), current_month, current_month)
        )
    )
    return _load_snapshots(
        store,
        current_fetches,
        current_fetches.filter(~F.col("is_history")),
        [current_month],
        mode,
        layout,
    )


def backfill_history(
    store: Store,
    fetches: DataFrame,
    start: str,
    current_month: str,
    mode: Mode = "append",
    layout: Layout = Layout(),
) -> DataFrame:
    """Backfill missing months since `start` and reload the current month, using history pages.

    `start` is `all`, `YYYY` or `YYYY-MM`. Pages for months already stored are filtered out before
    parsing. A month without a usable page stays missing and is retried on the next run. Publishes the
    current month's report and returns the `summarize_load_outcomes` result for every site in the archive.
    """
    first_month = resolve_start_month(store.spark, start, current_month)
    target_months = open_months(store.latest(), first_month, current_month)
    is_target_page = F.col("is_history") & F.col("ref_month").isin(target_months)
    attempts = filter_with_file_pruning(
        fetches, lambda df: add_snapshot_keys(df).filter(is_target_page)
    )
    return _load_snapshots(
        store, add_snapshot_keys(fetches), attempts, target_months, mode, layout
    )


def publish_report(update: Update, month: str, portfolio_count: int) -> None:
    """Rank the picks for `month` in the pending update and overwrite that month's report partition."""
    update.create(LIQUIDITY)
    consensus = rank_votes(
        count_ticker_votes(update.read(PICKS, {month})), update.read(LIQUIDITY)
    )
    update.replace_partitions(
        REPORTS, build_load_report(consensus, portfolio_count), {month}
    )


def read_published_report(store: Store, month: str) -> DataFrame:
    """Read the latest published report for `month`, ordered by rank."""
    return store.read(REPORTS, {month}).orderBy("rank")


def plan_fetches(store: Store, requests: DataFrame, current_month: str) -> DataFrame:
    """Store rejected requests with their reasons and return the pages to fetch for the valid requests."""
    validate_month(current_month)
    with store.update() as update:
        update.overwrite(
            REJECTED_REQUESTS, load_requests.rejected_requests(requests, current_month)
        )
    return load_requests.find_months_to_fetch(
        requests, store.read(PICKS), current_month
    )


def validate_month(month: str) -> None:
    """Raise `ValueError` unless `month` is a valid `YYYY-MM`."""
    if not re.fullmatch(MONTH_PATTERN, month):
        raise ValueError(f"Expected a month as YYYY-MM, got {month!r}")


def resolve_start_month(spark: SparkSession, start: str, current_month: str) -> str:
    """Resolve a user-supplied `start` to a month using the request validation rules, or raise `ValueError`."""
    validate_month(current_month)
    request = spark.sql(
        "VALUES (:start) AS request (history_from)", args={"start": start}
    )
    (validated,) = load_requests.validate_requests(request, current_month).collect()
    if validated.reason:
        raise ValueError(f"History cannot start at {start!r}: {validated.reason}")
    return validated.start


def find_unloaded_months(version: Version, months: list[str]) -> list[str]:
    """Return the `months` with no stored picks. Uses partition metadata, but adopted files must be scanned."""
    written = set(map(month_part, version.written_partitions(PICKS)))
    unwritten = [month for month in months if month not in written]
    adopted = {
        row.ref_month
        for row in get_stored_months(version.read(PICKS, unwritten)).collect()
    }
    return [month for month in unwritten if month not in adopted]


def open_months(version: Version, first_month: str, current_month: str) -> list[str]:
    """Return the past months since `first_month` with no stored picks, followed by the current month."""
    return [
        *find_unloaded_months(version, month_range(first_month, current_month)[:-1]),
        current_month,
    ]


def _load_snapshots(
    store: Store,
    sites: DataFrame,
    attempts: DataFrame,
    months: list[str],
    mode: Mode,
    layout: Layout,
) -> DataFrame:
    """Store the snapshots selected from `attempts` and publish the report for the last month in `months`."""
    if mode not in ("append", "replace"):
        raise ValueError(f"Expected mode 'append' or 'replace', got {mode!r}")
    pages = best_pages(attempts, layout)
    outcomes = summarize_load_outcomes(sites, months, attempts, pages)
    portfolio_counts = dict(
        pages.groupBy("ref_month").agg(F.sum(F.size("portfolios"))).collect()
    )
    for month in months:
        if not portfolio_counts.get(month):
            log.warning(
                "Nothing to load for %s: %s",
                month,
                "no portfolios" if month in portfolio_counts else "no page",
            )
    if not any(portfolio_counts.values()):
        raise NoPortfoliosError(outcomes)

    with store.update() as update:
        write = update.append if mode == "append" else update.replace_months
        write(PICKS, flatten_portfolios(pages))
        publish_report(update, months[-1], portfolio_counts.get(months[-1], 0))
    log.info("Loaded %d portfolios into %s", sum(portfolio_counts.values()), store.path)
    return outcomes
