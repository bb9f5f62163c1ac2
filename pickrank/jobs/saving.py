"""Jobs that write extracted portfolios to the picks table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickrank.operators.articles import get_latest_articles
from pickrank.operators.batches import (
    ACCEPTED,
    SAVE_ORDER,
    validate_entries,
    deduplicate_batches,
    flatten_portfolios,
    has_picks,
    get_latest_versions,
)
from pickrank.operators.pages import Layout, add_snapshot_keys, select_site_snapshots
from pickrank.operators.picks import PORTFOLIO_KEY, complete, get_portfolio_keys
from pickrank.operators.prose import extract_article_portfolios
from pickrank.operators.sites import resolve_portfolios_by_majority
from pickrank.plans.joins import lookup_join
from pickrank.plans.lineage import materialize
from pickrank.sources.store import Store, collect_partition_names
from pickrank.sources.tables import (
    ACCEPTED_PICKS,
    CHECKED_BATCHES,
    PICKS,
    REJECTED_ENTRIES,
    REPLAYED_BATCHES,
)


def append_picks(store: Store, picks: DataFrame) -> None:
    """Append picks without deduplicating, creating the store if it does not exist."""
    with store.update() as update:
        update.append(PICKS, picks)


def overwrite_picks(store: Store, picks: DataFrame) -> None:
    """Overwrite the entire picks table. Empty input is a no-op."""
    with store.update() as update:
        update.overwrite(PICKS, picks, unless_empty=True)


def replace_loaded_months(store: Store, picks: DataFrame) -> None:
    """Overwrite only the months present in `picks`, so retries are idempotent and withdrawn picks are removed."""
    with store.update() as update:
        update.replace_months(PICKS, complete(picks))


def upsert_portfolios(store: Store, batches: DataFrame) -> DataFrame:
    """Upsert the latest portfolio version for each broker and month. Return each version's `batch_id`."""
    latest_versions = materialize(get_latest_versions(flatten_portfolios(batches)))
    with store.update() as update:
        update.merge(PICKS, latest_versions, PORTFOLIO_KEY)
    return latest_versions.select(*PORTFOLIO_KEY, "batch_id").distinct()


def resolve_site_conflicts(
    store: Store, fetches: DataFrame, layout: Layout = Layout()
) -> DataFrame:
    """Upsert the version most sites report for each broker and month. Return the resolved portfolios."""
    resolved_portfolios = materialize(
        resolve_portfolios_by_majority(
            select_site_snapshots(add_snapshot_keys(fetches), layout)
        )
    )
    with store.update() as update:
        update.merge(
            PICKS,
            resolved_portfolios.select(
                *PORTFOLIO_KEY, F.explode("tickers").alias("ticker")
            ),
            PORTFOLIO_KEY,
        )
    return resolved_portfolios


def load_news_picks(store: Store, articles: DataFrame) -> DataFrame:
    """Append deduplicated picks extracted from news articles, and return the appended rows.

    Articles are less reliable than portfolio pages, so any broker and month already stored is skipped.
    """
    extracted = extract_article_portfolios(get_latest_articles(articles))
    extracted = materialize(
        extracted.select(
            *PORTFOLIO_KEY, F.explode("tickers").alias("ticker")
        ).distinct()
    )
    with store.update() as update:
        existing_keys = get_portfolio_keys(
            update.read(PICKS, collect_partition_names(extracted))
        )
        new_picks = materialize(
            lookup_join(extracted, existing_keys, PORTFOLIO_KEY, "left_anti")
        )
        update.append(PICKS, new_picks)
    return new_picks


def replay_save_calls(store: Store, calls: DataFrame) -> None:
    """Replay a log of save calls, with the same result as applying them in chronological order.

    Only the last non-empty overwrite and subsequent calls matter, so the replay needs a single write.
    Applied batch IDs are committed together with their picks. Rerunning after a failure or on a longer
    log therefore applies exactly the missing calls, including late-arriving ones.
    """
    sort_key = F.struct(*SAVE_ORDER)
    last_overwrite = (
        calls.filter(~F.col("is_append") & has_picks()).select(F.max(sort_key)).scalar()
    )
    with store.update() as update:
        effective_calls = calls.withColumn("start", last_overwrite).filter(
            F.isnull("start") | (sort_key >= F.col("start"))
        )
        applied_batches = update.read(REPLAYED_BATCHES).withColumn(
            "is_applied", F.lit(True)
        )
        effective_calls = materialize(
            deduplicate_batches(effective_calls).join(
                applied_batches, "batch_id", "left"
            )
        )
        pending_calls = effective_calls.filter(F.isnull("is_applied"))
        if pending_calls.filter(sort_key == F.col("start")).isEmpty():
            update.append(PICKS, flatten_portfolios(pending_calls))
        else:
            update.overwrite(PICKS, flatten_portfolios(effective_calls))
        update.append(REPLAYED_BATCHES, pending_calls)


def validate_portfolios(store: Store, batches: DataFrame) -> None:
    """Append valid entries to the accepted picks, and quarantine the rest with their verdicts.

    Batches validated by an earlier run are skipped, so input can safely be redelivered or extended.
    """
    is_accepted = F.col("verdict") == ACCEPTED
    with store.update() as update:
        new_batches = batches.join(
            update.read(CHECKED_BATCHES), "batch_id", "left_anti"
        )
        validated_entries = materialize(validate_entries(new_batches))
        update.append(ACCEPTED_PICKS, validated_entries.filter(is_accepted))
        update.append(REJECTED_ENTRIES, validated_entries.filter(~is_accepted))
        update.append(CHECKED_BATCHES, new_batches.select("batch_id").distinct())
