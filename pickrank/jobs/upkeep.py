"""Maintenance jobs that clean the picks table and keep its derived tables in sync.

The top-tens and changes tables are updated incrementally for picks appended by this module. After
any other write, republish them in full.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickrank.functions.months import is_valid_month
from pickrank.operators.changes import (
    compute_change_labels,
    filter_changed_labels,
    portfolios_to_relabel,
    restated_labels,
)
from pickrank.operators.consensus import rank_votes, count_ticker_votes
from pickrank.operators.picks import (
    PICK_KEY,
    PORTFOLIO_KEY,
    complete,
    get_portfolio_keys,
)
from pickrank.plans.joins import split_by_bloom_filter
from pickrank.plans.lineage import materialize
from pickrank.plans.spreading import colocate_by_key, repartition_by_key
from pickrank.sources.store import (
    Store,
    Update,
    partition_name,
    collect_partition_names,
)
from pickrank.sources.tables import (
    BROKEN_PICKS,
    CHANGES,
    CORRECTIONS,
    LIQUIDITY,
    PICKS,
    TOP_TENS,
    Table,
)


def compact_picks(store: Store) -> DataFrame:
    """Deduplicate valid picks, and quarantine rows with a null field or an invalid month.

    Both tables are committed atomically, so a failure cannot lose picks. Returns the deduplicated rows
    with their original row counts in `copies`.
    """
    is_valid = (
        F.isnotnull("broker")
        & F.isnotnull("ticker")
        & is_valid_month(F.col("ref_month"))
    )
    with store.update() as update:
        picks = update.read(PICKS)
        deduplicated = materialize(
            repartition_by_key(picks.filter(is_valid), PICK_KEY)
            .groupBy(PICK_KEY)
            .agg(F.count("*").alias("copies"))
        )
        update.append(BROKEN_PICKS, picks.filter(~is_valid))
        update.overwrite(PICKS, deduplicated)
    return deduplicated


def publish_top_tens(store: Store) -> None:
    """Rebuild the top-tens table by ranking every stored month."""
    with store.update() as update:
        update.overwrite(
            TOP_TENS,
            rank_votes(count_ticker_votes(update.read(PICKS)), update.read(LIQUIDITY)),
        )


def refresh_top_tens(store: Store, new_picks: DataFrame) -> None:
    """Append picks not yet stored and re-rank only the affected months. Retries are idempotent.

    The top-tens table is built first if it does not exist.
    """
    if not store.latest().has(TOP_TENS):
        publish_top_tens(store)
    with store.update() as update:
        appended, affected_partitions = _append_missing(update, new_picks)
        ranked = rank_votes(
            count_ticker_votes(update.read(PICKS, affected_partitions)),
            update.read(LIQUIDITY),
        )
        update.replace_months(
            TOP_TENS,
            ranked.join(
                appended.select("ref_month").distinct(), "ref_month", "left_semi"
            ),
        )


def publish_changes(store: Store) -> None:
    """Rebuild the changes table by labelling every stored portfolio."""
    with store.update() as update:
        update.overwrite(CHANGES, compute_change_labels(update.read(PICKS)))


def restate_changes(store: Store, late_picks: DataFrame) -> DataFrame:
    """Append late-arriving picks not yet stored, and correct the change labels they invalidate.

    Returns the corrections, which are empty on a retry. They are also appended to the corrections table
    in the same update, tagged with the `store_version` they correct, so a failure cannot lose them. The
    changes table is built first if it does not exist.
    """
    if not store.latest().has(CHANGES):
        publish_changes(store)
    with store.update() as update:
        appended, _ = _append_missing(update, late_picks)
        corrections = update_change_labels(
            update, CHANGES, PICKS, get_portfolio_keys(update.read(PICKS)), appended
        )
        update.append(
            CORRECTIONS, corrections.withColumn("store_version", F.lit(update.number))
        )
    return corrections


def update_change_labels(
    update: Update,
    labels: Table,
    picks: Table,
    published: DataFrame,
    revised: DataFrame,
) -> DataFrame:
    """Incrementally update the `labels` table after the portfolios in `revised` have changed in `picks`.

    `published` must include every month of the revised brokers. Picks and labels are read only for the
    adjacent months, a Bloom filter prunes unrelated portfolios before the comparison, and only
    partitions containing a correction are rewritten.
    """
    required_portfolios = materialize(portfolios_to_relabel(published, revised))
    partitions = collect_partition_names(required_portfolios, picks)
    outdated_keys = required_portfolios.filter("is_outdated").select(PORTFOLIO_KEY)
    candidate_labels, _ = split_by_bloom_filter(
        update.read(labels, partitions), outdated_keys
    )
    candidate_picks, _ = split_by_bloom_filter(
        update.read(picks, partitions), required_portfolios.select(PORTFOLIO_KEY)
    )
    restated = materialize(
        restated_labels(candidate_labels, candidate_picks, required_portfolios)
    )
    corrections = filter_changed_labels(restated)
    changed_partitions = collect_partition_names(corrections, labels)
    labels_to_write = restated.filter(
        F.isnotnull("new_status") & partition_name(labels).isin(*changed_partitions)
    )
    _, unaffected_labels = split_by_bloom_filter(
        update.read(labels, changed_partitions), outdated_keys
    )
    labels_to_write = unaffected_labels.unionByName(
        labels_to_write.selectExpr(*PICK_KEY, "new_status AS status")
    )
    update.replace_partitions(labels, labels_to_write, changed_partitions)
    return corrections


def _append_missing(update: Update, picks: DataFrame) -> tuple[DataFrame, set[str]]:
    incoming = materialize(complete(picks).select(PICK_KEY))
    existing = complete(update.read(PICKS, collect_partition_names(incoming))).select(
        PICK_KEY
    )
    combined = existing.withColumn("is_stored", F.lit(True)).union(
        incoming.withColumn("is_stored", F.lit(False))
    )
    deduplicated = (
        colocate_by_key(combined, "broker", "ticker")
        .groupBy(*PICK_KEY, "shard")
        .agg(F.max("is_stored").alias("is_stored"))
    )
    new_picks = materialize(deduplicated.filter("NOT is_stored").select(PICK_KEY))
    return new_picks, update.append(PICKS, new_picks)


def append_unseen_rows(
    update: Update, table: Table, df: DataFrame, key: list[str]
) -> tuple[DataFrame, set[str]]:
    """Append the distinct rows whose `key` is not yet in `table`. Return those rows and their partitions.

    Rows that share a key must be exact duplicates, so an existing match can only be in the same partition.
    """
    # Semi-join on the batch's keys first, so a small batch can be broadcast instead of shuffling the table.
    existing_rows = update.read(table, collect_partition_names(df, table)).join(
        df.select(key).distinct(), key, "left_semi"
    )
    new_rows = materialize(df.distinct().join(existing_rows, key, "left_anti"))
    return new_rows, update.append(table, new_rows)
