"""Streaming jobs for batches of extracted portfolios."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pickrank.jobs.upkeep import update_change_labels, append_unseen_rows
from pickrank.operators.batches import (
    SAVE_ORDER,
    flatten_portfolios,
    get_latest_versions,
)
from pickrank.operators.consensus import rank_votes
from pickrank.operators.picks import (
    PICK_KEY,
    PORTFOLIO_KEY,
    TICKER_MONTH_KEY,
    get_portfolio_keys,
)
from pickrank.plans.joins import lookup_join
from pickrank.plans.lineage import materialize
from pickrank.sources import tables
from pickrank.sources.store import Store, Update, month_part, collect_partition_names
from pickrank.streaming.sink import (
    subpartition_like,
    with_hash_buckets,
    start_update_stream,
)


def stream_consensus(
    store: Store, batches: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain the consensus top tens across all batches received so far.

    Only previously unseen picks increment the stored vote counts. Counts never decrease, so a
    month's ranking can be updated from its previous top ten and the counts that changed.
    """
    return start_update_stream(
        flatten_portfolios(batches).select(PICK_KEY),
        store,
        "consensus",
        _update_rankings,
        every,
    )


def _update_rankings(update: Update, picks: DataFrame) -> None:
    new_picks, _ = append_unseen_rows(
        update, with_hash_buckets(update, tables.SEEN_PICKS, "broker"), picks, PICK_KEY
    )
    votes_table = with_hash_buckets(update, tables.VOTES, "ticker")
    changed_partitions = collect_partition_names(new_picks, votes_table)
    vote_counts = update.read(votes_table, changed_partitions).unionByName(
        new_picks.select(*TICKER_MONTH_KEY, F.lit(1).alias("votes"))
    )
    update.replace_partitions(
        votes_table,
        vote_counts.groupBy(TICKER_MONTH_KEY).agg(F.sum("votes").alias("votes")),
        changed_partitions,
    )

    months = set(map(month_part, changed_partitions))
    candidates = update.read(votes_table, changed_partitions).union(
        update.read(tables.LIVE_TOP_TENS, months).select(*TICKER_MONTH_KEY, "votes")
    )
    ranked = rank_votes(
        candidates.groupBy(TICKER_MONTH_KEY).agg(F.max("votes").alias("votes")),
        update.read(tables.LIQUIDITY),
    )
    update.replace_partitions(tables.LIVE_TOP_TENS, ranked, months)


def stream_portfolio_changes(
    store: Store, batches: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain the changes table from the latest portfolio version for each broker and month.

    A late or revised portfolio retracts the change labels it invalidates, both in its own month and in
    the broker's next one.
    """
    picks = flatten_portfolios(batches).select(*PICK_KEY, *SAVE_ORDER)
    return start_update_stream(
        picks, store, "portfolio-changes", _update_change_labels, every
    )


def _update_change_labels(update: Update, picks: DataFrame) -> None:
    latest_picks_table = with_hash_buckets(update, tables.LATEST_PICKS, "broker")
    stored_by_portfolio = update.read(
        latest_picks_table, collect_partition_names(picks, latest_picks_table)
    ).groupBy(PORTFOLIO_KEY)
    incoming_picks = lookup_join(
        get_latest_versions(picks),
        stored_by_portfolio.agg(F.max(F.struct(*SAVE_ORDER)).alias("stored")),
        PORTFOLIO_KEY,
    )
    revised_picks = materialize(
        incoming_picks.filter(
            F.isnull("stored") | (F.struct(*SAVE_ORDER) > F.col("stored"))
        ).drop("stored")
    )
    if update.merge(latest_picks_table, revised_picks, PORTFOLIO_KEY):
        broker_months_table = subpartition_like(
            tables.BROKER_MONTHS, latest_picks_table
        )
        append_unseen_rows(
            update,
            broker_months_table,
            get_portfolio_keys(revised_picks),
            PORTFOLIO_KEY,
        )
        broker_months = update.read(
            broker_months_table,
            collect_partition_names(revised_picks, broker_months_table),
        )
        update_change_labels(
            update,
            subpartition_like(tables.LIVE_CHANGES, latest_picks_table),
            latest_picks_table,
            broker_months,
            revised_picks,
        )
