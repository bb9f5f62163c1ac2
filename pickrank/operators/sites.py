"""Consensus, reconciliation, revision tracking and extraction quality metrics for source sites."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pickrank.functions.names import is_known_broker, is_ticker
from pickrank.operators.batches import flatten_portfolios
from pickrank.operators.consensus import RANKING_COLUMNS, TOP_N, rank_votes
from pickrank.operators.pages import (
    FETCH_ORDER,
    SNAPSHOT_KEY,
    pages_with_portfolios,
    parse_pages,
)
from pickrank.operators.picks import (
    PICK_KEY,
    PORTFOLIO_KEY,
    complete,
    get_portfolio_keys,
)
from pickrank.plans.joins import lookup_join
from pickrank.plans.lineage import materialize
from pickrank.plans.ordering import with_adjacent_value
from pickrank.plans.spreading import colocate_by_key


def site_consensus(
    snapshots: DataFrame, liquidity: DataFrame, n: int = TOP_N
) -> DataFrame:
    """Compute a separate consensus for each snapshot from `select_site_snapshots`.

    Unanimity is measured against the page's portfolio count, so a page that lists a broker twice has no unanimous picks.
    """
    counted_snapshots = snapshots.select(
        *SNAPSHOT_KEY, "portfolios", F.size("portfolios").cast("long").alias("listed")
    )
    grouped_picks = flatten_portfolios(counted_snapshots).groupBy(
        *SNAPSHOT_KEY, "listed", "ticker"
    )
    ranked = rank_votes(
        grouped_picks.agg(F.count_distinct("broker").alias("votes")),
        liquidity,
        n,
        SNAPSHOT_KEY,
    )
    return ranked.select(
        "site",
        *RANKING_COLUMNS,
        F.col("listed").alias("portfolios"),
        F.expr("votes = listed").alias("unanimous"),
    )


def reconcile_store_with_pages(picks: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the tickers found only in the stored or only in the published version of a portfolio.

    The published version is the union of all snapshots from `select_site_snapshots`. Portfolios
    missing entirely from either side are not compared.
    """
    published = flatten_portfolios(snapshots).select(PICK_KEY)
    stored = complete(picks).select(PICK_KEY)
    common_keys = get_portfolio_keys(published).join(
        get_portfolio_keys(stored), PORTFOLIO_KEY
    )
    tagged_picks = stored.withColumn("is_stored", F.lit(True)).union(
        published.withColumn("is_stored", F.lit(False))
    )
    common_months = common_keys.groupBy("broker").agg(
        F.collect_list("ref_month").alias("months")
    )
    comparable_picks = colocate_by_key(
        tagged_picks, "broker", "ticker", common_months
    ).filter(F.array_contains("months", F.col("ref_month")))
    unmatched_picks = _find_unmatched_keys(
        comparable_picks, [*PICK_KEY, "shard"], "is_stored"
    )
    return unmatched_picks.select(
        *PICK_KEY,
        F.when(F.col("is_stored"), "store").otherwise("pages").alias("found_in"),
    )


def resolve_portfolios_by_majority(snapshots: DataFrame) -> DataFrame:
    """Select the most common set of `tickers` across site snapshots for each known broker and month.

    Ties go to the latest version. `fetch_id` identifies the latest page with the selected version, and
    `disputed` lists the tickers found on only some of the `sites`. A version's size is bounded by its
    page, and identical versions are counted before the per-broker aggregation.
    """
    versions = (
        flatten_portfolios(snapshots)
        .filter(is_known_broker(F.col("broker")))
        .groupBy(*PORTFOLIO_KEY, *FETCH_ORDER)
        .agg(F.sort_array(F.collect_set("ticker")).alias("tickers"))
        .groupBy(*PORTFOLIO_KEY, "tickers")
        .agg(
            F.count("*").alias("showing"), F.max(F.struct(*FETCH_ORDER)).alias("newest")
        )
    )
    versions = materialize(versions)
    top_version = F.max(F.struct("showing", "newest", "tickers")).alias("winner")
    resolved_portfolios = versions.groupBy(PORTFOLIO_KEY).agg(
        top_version, F.sum("showing").alias("sites")
    )
    ticker_site_counts = (
        versions.withColumn("ticker", F.explode("tickers"))
        .groupBy(PICK_KEY)
        .agg(F.sum("showing").alias("showing"))
    )
    disputed = (
        lookup_join(
            ticker_site_counts, resolved_portfolios.drop("winner"), PORTFOLIO_KEY
        )
        .groupBy(PORTFOLIO_KEY)
        .agg(
            F.sort_array(
                F.collect_list(F.expr("IF(showing < sites, ticker, NULL)"))
            ).alias("disputed")
        )
    )
    return resolved_portfolios.join(disputed, PORTFOLIO_KEY).selectExpr(
        *PORTFOLIO_KEY,
        "winner.tickers",
        "winner.newest.fetch_id",
        "sites",
        "winner.showing AS agreeing_sites",
        "disputed",
    )


def detect_page_revisions(pages: DataFrame) -> DataFrame:
    """Return the picks added or removed between consecutive fetches of the same site and month.

    Pages are represented by a hash during the sort, and unchanged pages are never exploded, so
    repeatedly polled URLs are cheap to process.
    """
    parsed = materialize(pages_with_portfolios(pages))
    digest = F.sha2(F.to_json("portfolios"), 256).alias("digest")
    fetches = materialize(
        parsed.select(
            *SNAPSHOT_KEY, *FETCH_ORDER, F.struct("fetch_id", digest).alias("page")
        )
    )
    revisions = with_adjacent_value(
        fetches, SNAPSHOT_KEY, FETCH_ORDER, "page", "previous"
    ).filter(F.col("page.digest") != F.col("previous.digest"))
    revision_key = ["fetch_id", "previous_fetch_id", *SNAPSHOT_KEY]
    page_versions = revisions.withColumn(
        "previous_fetch_id", F.col("previous.fetch_id")
    ).select(
        *revision_key,
        F.stack(
            F.lit(2), "fetch_id", F.lit(True), "previous_fetch_id", F.lit(False)
        ).alias("id", "is_later"),
    )
    picks = flatten_portfolios(
        page_versions.join(
            parsed.select(F.col("fetch_id").alias("id"), "portfolios"), "id"
        )
    )
    return _find_unmatched_keys(
        picks, [*revision_key, "broker", "ticker"], "is_later"
    ).select(
        "fetch_id",
        "broker",
        "ticker",
        "previous_fetch_id",
        *SNAPSHOT_KEY,
        F.when(F.col("is_later"), "appeared").otherwise("withdrawn").alias("change"),
    )


def _find_unmatched_keys(
    df: DataFrame, key_cols: list[str], side_col: str
) -> DataFrame:
    """Return the keys whose rows all share one value of the boolean `side_col`, along with that value."""
    sides_by_key = df.groupBy(key_cols).agg(
        F.max(side_col).alias(side_col), F.min(side_col).alias("lesser")
    )
    return sides_by_key.filter(F.col(side_col) == F.col("lesser")).drop("lesser")


def audit_extraction(pages: DataFrame) -> DataFrame:
    """Count empty and malformed extraction results per site, which can indicate a layout change."""

    def sum_as(count: Column, name: str) -> Column:
        return F.sum(count).alias(name)

    portfolio_count = F.size("portfolios")
    tickers = F.flatten("portfolios.tickers")
    return (
        parse_pages(pages)
        .groupBy("site")
        .agg(
            F.count("*").alias("pages"),
            F.count_if(portfolio_count == 0).alias("empty_pages"),
            sum_as(F.col("blocks"), "blocks"),
            sum_as(F.col("blocks") - portfolio_count, "empty_blocks"),
            sum_as(
                F.size(
                    F.filter("portfolios.broker", lambda name: ~is_known_broker(name))
                ),
                "nameless_portfolios",
            ),
            sum_as(F.size(tickers), "tickers"),
            sum_as(
                F.size(F.filter(tickers, lambda ticker: ~is_ticker(ticker))),
                "odd_tickers",
            ),
        )
    )
