"""Maintenance queries for the store and its derived tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickrank.jobs import upkeep
from pickrank.operators.batches import batch_picks, has_picks
from pickrank.queries.sql_parts import (
    ALL_PICKS,
    BATCH_PICKS,
    NO_NULLS,
    RANKINGS,
    VALID_MONTH,
    ballots,
    labels,
)
from pickrank.queries.trial import create_trial_store
from pickrank.sources.inputs import read_input
from pickrank.sources.tables import LIQUIDITY, PICKS, TOP_TENS


def compact_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate and invalid picks from the store and return the rest with their original count in `copies`."""
    return upkeep.compact_picks(create_trial_store(spark, data_dir, PICKS))


COMPACT_PICKS_SQL = f"""
SELECT ref_month, broker, ticker, count(*) AS copies FROM picks WHERE {NO_NULLS} AND {VALID_MONTH} GROUP BY ALL
"""


def refresh_consensus_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the batches and return the stored top tens, flagging the affected months as `refreshed`."""
    store = create_trial_store(spark, data_dir, PICKS, LIQUIDITY)
    batches = read_input(spark, data_dir, "portfolio_batches")
    upkeep.refresh_top_tens(store, batch_picks(batches))
    refreshed_months = (
        batches.filter(has_picks())
        .select("ref_month", F.lit(True).alias("refreshed"))
        .distinct()
    )
    return (
        store.read(TOP_TENS)
        .join(refreshed_months, "ref_month", "left")
        .fillna({"refreshed": False})
    )


REFRESH_CONSENSUS_TABLE_SQL = f"""
WITH {BATCH_PICKS}, {ALL_PICKS}, {ballots("all_picks")}, {RANKINGS}
SELECT *, ref_month IN (SELECT ref_month FROM batch_picks) AS refreshed FROM top_ten
"""


def restate_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply late-arriving batches and return the corrections to the published change labels."""
    store = create_trial_store(spark, data_dir, PICKS)
    return upkeep.restate_changes(
        store, batch_picks(read_input(spark, data_dir, "portfolio_batches"))
    )


RESTATE_CHANGES_SQL = f"""
WITH {BATCH_PICKS}, {ALL_PICKS},
{ballots("picks", name="old_ballots")}, {labels("old_ballots", "old_labels")},
{ballots("all_picks", name="new_ballots")}, {labels("new_ballots", "new_labels")}
SELECT ref_month, broker, ticker, o.status AS old_status, n.status AS new_status
FROM old_labels o FULL JOIN new_labels n USING (ref_month, broker, ticker)
WHERE o.status IS DISTINCT FROM n.status
"""
