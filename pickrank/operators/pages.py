"""Extract portfolios and picks from the archive of fetched portfolio pages."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickrank import schemas
from pickrank.functions import markup, urls
from pickrank.functions.labels import UNKNOWN_BROKER
from pickrank.functions.months import month_of
from pickrank.operators.parsing import parse_html, parse_until_first_match
from pickrank.plans.lineage import materialize
from pickrank.plans.ranking import top_per_group

SNAPSHOT_KEY = ["site", "ref_month"]
FETCH_ORDER = ["fetched_at", "fetch_id"]


@dataclass(frozen=True)
class Layout:
    """HTML structure of a portfolio page: one `div` per broker, with one table row per ticker."""

    block_class: str = "bx-corretoras"
    name_attribute: str = "data-name"
    ticker_cell: int = 2
    fallback_name: str = UNKNOWN_BROKER


def add_snapshot_keys(fetches: DataFrame) -> DataFrame:
    """Add `site`, `ref_month` and `is_history` to fetches, including failed ones, without reading the body.

    History pages take their month from the URL and are dropped if it has none. All other pages use
    the month in which they were fetched.
    """
    url = urls.strip_trailing_slashes(F.col("url"))
    is_history = url.contains(urls.HISTORY_SEGMENT)
    month = F.when(is_history, urls.history_month(url)).otherwise(
        month_of(F.col("fetched_at"))
    )
    keyed_fetches = fetches.withColumns(
        {"site": urls.site_of(url), "ref_month": month, "is_history": is_history}
    )
    return keyed_fetches.filter(F.col("ref_month").isNotNull())


def scan_pages(fetches: DataFrame) -> DataFrame:
    """Add snapshot keys and decode successful fetches to `html`: as UTF-8 if fully valid, otherwise as ISO-8859-1."""
    return _decode_bodies(add_snapshot_keys(fetches))


def _decode_bodies(located: DataFrame) -> DataFrame:
    as_utf8 = F.col("body").cast("string")
    is_utf8 = F.is_valid_utf8(as_utf8)
    return located.filter(
        ~urls.is_http_error(F.col("http_status")) & F.col("body").isNotNull()
    ).select(
        *FETCH_ORDER,
        *SNAPSHOT_KEY,
        "is_history",
        F.when(is_utf8, "utf-8").otherwise("iso-8859-1").alias("encoding"),
        F.when(is_utf8, as_utf8)
        .otherwise(F.decode("body", "ISO-8859-1"))
        .alias("html"),
    )


def parse_pages(pages: DataFrame, layout: Layout = Layout()) -> DataFrame:
    """Parse each scanned page into a count of broker `blocks`, with those that contain a ticker as `portfolios`."""
    parser = partial(markup.broker_blocks, **asdict(layout))
    parsed = parse_html(
        pages.select(*SNAPSHOT_KEY, *FETCH_ORDER, "html"),
        parser,
        f"blocks {schemas.PORTFOLIO_LIST_TYPE}",
    )
    return parsed.select(
        *SNAPSHOT_KEY,
        *FETCH_ORDER,
        F.filter("blocks", lambda block: F.size(block.tickers) > 0).alias("portfolios"),
        F.size("blocks").alias("blocks"),
    )


def pages_with_portfolios(pages: DataFrame, layout: Layout = Layout()) -> DataFrame:
    """Parse scanned pages and return those with a non-empty `portfolios` array."""
    return parse_pages(pages, layout).drop("blocks").filter(F.size("portfolios") > 0)


def extract_portfolios(pages: DataFrame, layout: Layout = Layout()) -> DataFrame:
    """Return one row per portfolio in each scanned page, numbered in page order.

    Ticker order, spelling and duplicates are preserved, and blocks with the same name are not merged.
    """
    exploded = parse_pages(pages, layout).select(
        "fetch_id", *SNAPSHOT_KEY, F.posexplode("portfolios")
    )
    return exploded.select(
        "fetch_id", (F.col("pos") + 1).alias("block_pos"), *SNAPSHOT_KEY, "col.*"
    )


def best_pages(
    located: DataFrame,
    layout: Layout = Layout(),
    group: Sequence[str] = tuple(SNAPSHOT_KEY),
) -> DataFrame:
    """Select the latest page with a portfolio in each `group` of keyed fetches, falling back to the latest page.

    Parsing costs far more than shuffling a page, so each group is sorted latest first and parsing stops
    at the first page with a portfolio. The pages of a skewed URL are split across tasks, each of which
    contributes its best candidate.
    """
    sorted_fetches = located.hint("rebalance", *group).sortWithinPartitions(
        *group, *map(F.desc, FETCH_ORDER)
    )
    find_blocks = partial(markup.broker_blocks, **asdict(layout))

    def parse_portfolios(html: str) -> list[tuple[str, list[str]]]:
        return [(broker, tickers) for broker, tickers in find_blocks(html) if tickers]

    pages = _decode_bodies(sorted_fetches).select(*group, *FETCH_ORDER, "html")
    parsed = parse_until_first_match(
        pages, group, parse_portfolios, f"portfolios {schemas.PORTFOLIO_LIST_TYPE}"
    )
    order = [F.desc(F.size("portfolios") > 0), *map(F.desc, FETCH_ORDER)]
    return materialize(top_per_group(parsed, group, order, 1).drop("rank"))


def select_site_snapshots(
    located: DataFrame,
    layout: Layout = Layout(),
    group: Sequence[str] = tuple(SNAPSHOT_KEY),
) -> DataFrame:
    """Select each site's monthly snapshots: the `best_pages` that contain a portfolio."""
    return best_pages(located, layout, group).filter(F.size("portfolios") > 0)


def summarize_load_outcomes(
    sites: DataFrame,
    months: Sequence[str],
    attempts: DataFrame,
    selected_pages: DataFrame,
) -> DataFrame:
    """Summarize the load outcome per site and month, given the keyed fetch `attempts` and their `best_pages`.

    The `outcome` is `loaded`, `empty` if the pages contained no portfolio, `failed` if no attempt returned a
    page, or `not_fetched`. `fetch_id` and `http_status` come from the latest attempt with that outcome.
    """
    attempt_results = attempts.join(
        selected_pages.select("fetch_id", F.size("portfolios").alias("found")),
        "fetch_id",
        "left",
    )
    outcome_priority = (
        F.when(F.col("found") > 0, 3)
        .when(F.col("found") == 0, 2)
        .otherwise(1)
        .alias("progress")
    )
    best_attempt = F.max(
        F.struct(outcome_priority, *FETCH_ORDER, "http_status", "found")
    ).alias("furthest")
    attempt_summary = attempt_results.groupBy(SNAPSHOT_KEY).agg(
        F.count("*").alias("attempts"), best_attempt
    )
    expected_snapshots = (
        sites.select("site")
        .distinct()
        .withColumn("ref_month", F.explode(F.lit(list(months))))
    )
    return expected_snapshots.join(attempt_summary, SNAPSHOT_KEY, "left").select(
        *SNAPSHOT_KEY,
        F.lit(["not_fetched", "failed", "empty", "loaded"])[
            F.zeroifnull("furthest.progress")
        ].alias("outcome"),
        F.zeroifnull("attempts").alias("attempts"),
        "furthest.fetch_id",
        "furthest.http_status",
        F.zeroifnull("furthest.found").cast("long").alias("portfolios"),
    )
