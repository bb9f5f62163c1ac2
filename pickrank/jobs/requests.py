"""Process the queue of user-submitted load requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickrank.functions.months import FIRST_MONTH
from pickrank.functions.urls import strip_trailing_slashes
from pickrank.jobs.loading import validate_month, open_months, publish_report
from pickrank.operators.batches import flatten_portfolios
from pickrank.operators.pages import (
    SNAPSHOT_KEY,
    Layout,
    add_snapshot_keys,
    select_site_snapshots,
)
from pickrank.operators.requests import validate_requests
from pickrank.plans.joins import lookup_join
from pickrank.plans.lineage import materialize, short_lived_results
from pickrank.sources.store import Store
from pickrank.sources.tables import PICKS, REQUEST_OUTCOMES

_PAGE_KEY = [*SNAPSHOT_KEY, "is_history"]


def run_load_requests(
    store: Store,
    requests: DataFrame,
    fetches: DataFrame,
    current_month: str,
    layout: Layout = Layout(),
) -> DataFrame:
    """Process the requests as if sequentially by `request_id` and return the outcome of each.

    A request appends its site's snapshot for the current month and for each past month since its start
    that is not yet stored. A past month is loaded only by the first request able to load it, so taking
    the minimum id per month replaces sequential processing. `outcome` is `rejected`, `failed` (no page
    loaded) or `ok`. Outcomes are committed with the picks and the current month's report, and a
    request with a recorded outcome is never reprocessed.
    """
    validate_month(current_month)
    with short_lived_results(store.spark), store.update() as update:
        months = open_months(update, FIRST_MONTH, current_month)
        pending_requests = validate_requests(
            requests.join(update.read(REQUEST_OUTCOMES), "request_id", "left_anti"),
            current_month,
        )
        requested_pages = _expand_requests_to_pages(pending_requests, months)
        keyed_fetches = add_snapshot_keys(fetches).filter(
            F.col("ref_month").isin(months)
        )
        snapshots = select_site_snapshots(
            lookup_join(
                keyed_fetches,
                requested_pages.select(_PAGE_KEY).distinct(),
                _PAGE_KEY,
                "left_semi",
            ),
            layout,
            _PAGE_KEY,
        )
        pick_counts = snapshots.select(
            *_PAGE_KEY,
            "fetch_id",
            F.size(F.flatten("portfolios.tickers")).alias("picks")
        )
        required_pages = materialize(
            _drop_redundant_pages(
                lookup_join(requested_pages, pick_counts, _PAGE_KEY), current_month
            )
        )

        pages = snapshots.select("fetch_id", "ref_month", "portfolios")
        if update.append(
            PICKS,
            flatten_portfolios(
                lookup_join(
                    required_pages.select("fetch_id"), pages, ["fetch_id"], "inner"
                )
            ),
        ):
            (portfolio_count,) = (
                pages.filter(F.col("ref_month") == current_month)
                .agg(F.sum(F.size("portfolios")))
                .first()
            )
            publish_report(update, current_month, portfolio_count or 0)
        update.append(
            REQUEST_OUTCOMES,
            _summarize_request_outcomes(pending_requests, required_pages),
        )
    return store.read(REQUEST_OUTCOMES).join(requests, "request_id", "left_semi")


def _expand_requests_to_pages(
    validated_requests: DataFrame, months: list[str]
) -> DataFrame:
    months_since_start = F.filter(F.lit(months), lambda month: month >= F.col("start"))
    return validated_requests.filter(F.isnull("reason")).select(
        "request_id",
        strip_trailing_slashes(F.col("base_url")).alias("site"),
        F.explode(months_since_start).alias("ref_month"),
        F.isnotnull("history_from").alias("is_history"),
    )


def _drop_redundant_pages(requested_pages: DataFrame, current_month: str) -> DataFrame:
    """Drop pages for past months that an earlier request already loads."""
    loadable_pages = requested_pages.filter(
        F.isnotnull("fetch_id") & (F.col("ref_month") != current_month)
    )
    first_requests = loadable_pages.groupBy("ref_month").agg(
        F.min("request_id").alias("first")
    )
    return requested_pages.join(
        F.broadcast(first_requests), "ref_month", "left"
    ).filter("first IS NULL OR request_id <= first")


def _summarize_request_outcomes(
    validated_requests: DataFrame, required_pages: DataFrame
) -> DataFrame:
    counts = required_pages.groupBy("request_id").agg(
        F.count("*").alias("months_needed"),
        F.count("fetch_id").alias("months_loaded"),
        F.sum("picks").alias("pick_rows"),
    )
    outcome = (
        F.when(F.isnotnull("reason"), "rejected")
        .when(F.col("months_loaded") > 0, "ok")
        .otherwise("failed")
    )
    return (
        validated_requests.join(counts, "request_id", "left")
        .fillna(0)
        .withColumn("outcome", outcome)
    )
