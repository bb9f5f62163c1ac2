"""Detect the tickers that brokers add, keep and remove between consecutive portfolios.

A broker's previous portfolio is the last one it published, regardless of any gap in months.
Portfolio size is unbounded, so portfolios are never collected into arrays. Change labels are computed by
counting each pick in its own month and in the broker's next one. Holding periods are computed by collecting
the valid months in which a broker held a ticker, an array bounded by the number of calendar months.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pickrank.functions.labels import ADDED, KEPT, REMOVED, change_status
from pickrank.operators.picks import (
    PICK_KEY,
    PORTFOLIO_KEY,
    complete,
    filter_valid_picks,
    get_portfolio_keys,
)
from pickrank.plans.joins import lookup_join
from pickrank.plans.spreading import colocate_by_key, range_partition_and_sort


def collect_months_held(picks: DataFrame) -> DataFrame:
    """Collect the distinct months of each broker and ticker into the ascending array `held`."""
    return (
        complete(picks)
        .groupBy("broker", "ticker")
        .agg(F.sort_array(F.collect_set("ref_month")).alias("held"))
    )


def _build_broker_calendars(portfolios: DataFrame, *extra_aggs: Column) -> DataFrame:
    return portfolios.groupBy("broker").agg(
        F.sort_array(F.collect_list("ref_month")).alias("calendar"), *extra_aggs
    )


def compute_holding_periods(picks: DataFrame) -> DataFrame:
    """Return one row per holding period: a run of a broker's consecutive portfolios that contain a ticker.

    `calendar` lists the broker's publication months, and `editions` the calendar indexes of all months in
    which it held the ticker. `nth` is the 0-based period number; the period spans indexes `[start, exit)`.
    """
    month_indexes = F.transform(
        "held", lambda month: F.array_position("calendar", month).cast("int") - 1
    )
    return (
        lookup_join(
            collect_months_held(picks),
            _build_broker_calendars(get_portfolio_keys(picks)),
            ["broker"],
        )
        .withColumn("editions", month_indexes)
        .withColumn("following", F.transform("editions", lambda index: index + 1))
        .withColumn("exits", F.array_except("following", "editions"))
        .select(
            "*",
            F.posexplode(F.array_except("editions", "following")).alias("nth", "start"),
        )
        .selectExpr(
            "broker",
            "ticker",
            "calendar",
            "editions",
            "nth",
            "start",
            "exits[nth] AS exit",
        )
    )


def build_holding_history(picks: DataFrame) -> DataFrame:
    """Return each distinct pick with its holding period, calendar index (`edition`) and broker's `next_month`, if any."""
    holdings = compute_holding_periods(picks).withColumn(
        "edition", F.explode(F.sequence("start", F.col("exit") - 1))
    )
    return holdings.selectExpr(
        "*",
        "calendar[edition] AS ref_month",
        "get(calendar, edition + 1) AS next_month",
    )


def compute_change_labels(picks: DataFrame) -> DataFrame:
    """Compute the change `status` of every ticker in each portfolio or its predecessor. The output is unsorted.

    All tickers in a broker's first portfolio are additions. A removal is assigned to the later month,
    and a month in which the broker did not publish produces no removals.
    """
    holdings = colocate_by_key(
        complete(picks).select(PICK_KEY),
        "broker",
        "ticker",
        _build_broker_calendars(get_portfolio_keys(picks)),
    )
    return (
        _expand_to_next_month(holdings)
        .groupBy(*PICK_KEY, "shard")
        .agg(_aggregate_change_status(F.col("is_own")).alias("status"))
        .drop("shard")
    )


def _expand_to_next_month(df: DataFrame) -> DataFrame:
    """Emit each row for its own month (flagged `is_own`) and for the next month in its `calendar`, if any."""
    next_month = F.get(
        "calendar", F.array_position("calendar", F.col("own_month")).cast("int")
    )
    both_months = F.stack(
        F.lit(2), "own_month", F.lit(True), "next_month", F.lit(False)
    ).alias("ref_month", "is_own")
    df = df.withColumnRenamed("ref_month", "own_month").withColumn(
        "next_month", next_month
    )
    return df.select("*", both_months).filter(F.isnotnull("ref_month"))


def _aggregate_change_status(is_own_month: Column) -> Column:
    return change_status(F.max(is_own_month), ~F.min(is_own_month))


def portfolio_changes(picks: DataFrame) -> DataFrame:
    """Return `compute_change_labels` sorted by month descending, then broker, status and ticker."""
    return range_partition_and_sort(
        compute_change_labels(picks),
        [F.desc("ref_month"), "broker", "status", "ticker"],
    )


def _broker_month_window() -> WindowSpec:
    return Window.partitionBy("broker").orderBy("ref_month")


def portfolios_to_relabel(published: DataFrame, revised: DataFrame) -> DataFrame:
    """Select the `published` portfolios needed to recompute labels after those in `revised` have changed.

    A revision invalidates the labels of its own month and of the broker's next one. Those portfolios
    are flagged `is_outdated`; the unflagged ones are their comparison baselines.
    """
    revised = get_portfolio_keys(revised)
    months = published.join(revised.select("broker").distinct(), "broker", "left_semi")
    months = months.join(
        revised.withColumn("is_revised", F.lit(True)), PORTFOLIO_KEY, "left"
    )
    is_outdated = F.coalesce(
        "is_revised", F.lag("is_revised").over(_broker_month_window()), F.lit(False)
    )
    return (
        months.select(*PORTFOLIO_KEY, is_outdated.alias("is_outdated"))
        .withColumn("is_compared", F.lead("is_outdated").over(_broker_month_window()))
        .filter("is_outdated OR is_compared")
        .drop("is_compared")
    )


def restated_labels(
    labels: DataFrame, picks: DataFrame, relabel_scope: DataFrame
) -> DataFrame:
    """Return all published `labels` as `old_status`, with the `new_status` computed from `picks`.

    Only portfolios flagged as outdated by `portfolios_to_relabel` are recomputed; other labels keep their status.
    `old_status` is null for a label to insert, and `new_status` is null for a label to delete.
    """
    outdated_months = F.collect_list(
        F.when(F.col("is_outdated"), F.col("ref_month"))
    ).alias("outdated")
    combined = labels.select(*PICK_KEY, "status").unionByName(
        complete(picks).select(PICK_KEY), allowMissingColumns=True
    )
    combined = colocate_by_key(
        combined,
        "broker",
        "ticker",
        _build_broker_calendars(relabel_scope, outdated_months),
    )
    is_pick = F.isnull("status")
    status = F.col("status")
    old_status = change_status(F.max(status != REMOVED), F.max(status != ADDED))
    new_status = F.when(
        F.max("is_outdated"), _aggregate_change_status(F.when(is_pick, F.col("is_own")))
    ).otherwise(old_status)
    return (
        _expand_to_next_month(
            combined.filter(~is_pick | F.array_contains("calendar", F.col("ref_month")))
        )
        .withColumn("is_outdated", F.array_contains("outdated", F.col("ref_month")))
        .filter(F.when(is_pick, F.col("is_outdated")).otherwise(F.col("is_own")))
        .groupBy(*PICK_KEY, "shard")
        .agg(old_status.alias("old_status"), new_status.alias("new_status"))
        .drop("shard")
    )


def filter_changed_labels(restated: DataFrame) -> DataFrame:
    """Filter the output of `restated_labels` to rows whose status has changed."""
    return restated.filter(~F.col("old_status").eqNullSafe(F.col("new_status")))


def _status_counts() -> list[Column]:
    status_by_alias = {"added": ADDED, "kept": KEPT, "removed": REMOVED}
    return [
        F.count_if(F.col("status") == status).alias(name)
        for name, status in status_by_alias.items()
    ]


def ticker_momentum(picks: DataFrame) -> DataFrame:
    """Count the brokers that added, kept and removed each ticker in each valid month, and the net additions."""
    counts = (
        compute_change_labels(filter_valid_picks(picks))
        .groupBy("ref_month", "ticker")
        .agg(*_status_counts())
    )
    return counts.withColumn("net", F.col("added") - F.col("removed"))


def broker_turnover(picks: DataFrame) -> DataFrame:
    """Compute turnover against the previous portfolio: 0 if identical, 1 if disjoint, null for a broker's first."""
    counts = (
        compute_change_labels(filter_valid_picks(picks))
        .groupBy(PORTFOLIO_KEY)
        .agg(*_status_counts())
    )
    change_count = F.col("added") + F.col("removed")
    return counts.withColumn(
        "previous_month", F.lag("ref_month").over(_broker_month_window())
    ).select(
        "broker",
        "ref_month",
        "previous_month",
        (F.col("added") + F.col("kept")).alias("ticker_count"),
        "added",
        "removed",
        F.when(
            F.isnotnull("previous_month"),
            change_count / (change_count + 2 * F.col("kept")),
        ).alias("turnover"),
    )


def summarize_holding_periods(picks: DataFrame) -> DataFrame:
    """Return the month range and portfolio count of each holding period; `exit_month` is null for open periods."""
    return compute_holding_periods(filter_valid_picks(picks)).selectExpr(
        "broker",
        "ticker",
        "calendar[start] AS first_month",
        "calendar[exit - 1] AS last_month",
        "bigint(exit - start) AS portfolios",
        "get(calendar, exit) AS exit_month",
    )
