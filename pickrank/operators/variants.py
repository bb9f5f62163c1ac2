"""Alternative consensus calculations. All use valid months only."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pickrank.functions.months import FIRST_MONTH, month_to_index, index_to_month
from pickrank.functions.names import normalize_broker, normalize_ticker
from pickrank.operators.changes import build_holding_history
from pickrank.operators.consensus import (
    RANKING_COLUMNS,
    TOP_N,
    rank_votes,
    ranking_order,
    count_ticker_votes,
)
from pickrank.operators.liquidity import VOLUME_UPDATE_ORDER, filter_valid_volumes
from pickrank.operators.picks import (
    PORTFOLIO_KEY,
    ballots,
    count_brokers_by_month,
    filter_valid_picks,
)
from pickrank.plans.joins import lookup_join
from pickrank.plans.ranking import latest_per_group, top_per_group

ALL_TIME = "all"


def pooled_consensus(
    picks: DataFrame, liquidity: DataFrame, n: int = TOP_N
) -> DataFrame:
    """Rank tickers by total monthly votes for each quarter, each year and all time.

    Distinct broker counts are not additive across months, so they are computed after ranking, for the top
    tickers only. There are at most `3 * n` of those per valid month, which makes them safe to broadcast.
    """
    picks = filter_valid_picks(picks)
    month_index = month_to_index(F.col("ref_month"))
    period_votes = (
        count_ticker_votes(picks)
        .select("ticker", "votes", month_index.alias("number"), _explode_periods())
        .groupBy("period", "ticker")
        .agg(
            F.sum("votes").alias("votes"),
            F.min("number").alias("first"),
            F.max("number").alias("last"),
        )
    )
    top_tickers = (
        rank_votes(period_votes, liquidity, n, ["period"])
        .withColumn("number", F.explode(F.sequence("first", "last")))
        .withColumn("ref_month", index_to_month(F.col("number")))
    )
    return (
        picks.join(F.broadcast(top_tickers), ["ref_month", "ticker"])
        .groupBy("period", "rank", "ticker", "votes")
        .agg(F.count_distinct("broker").alias("broker_count"))
    )


def _explode_periods() -> Column:
    year = F.substring("ref_month", 1, 4)
    quarter = F.floor(month_to_index(F.col("ref_month")) % 12 / 3) + 1
    return F.stack(
        F.lit(3), F.concat(year, F.lit("-Q"), quarter), year, F.lit(ALL_TIME)
    ).alias("period")


def carry_forward_consensus(
    picks: DataFrame,
    liquidity: DataFrame,
    last_month: str,
    first_month: str = FIRST_MONTH,
    ttl_months: int = 3,
    n: int = TOP_N,
) -> DataFrame:
    """Rank every calendar month, keeping each portfolio active for `ttl_months` or until it is replaced.

    `carried_votes` counts votes carried forward from an earlier month's portfolio. Votes are
    aggregated by validity period before being exploded across months.
    """
    month_index = month_to_index(F.col("ref_month"))
    votes = (
        build_holding_history(filter_valid_picks(picks))
        .groupBy("ref_month", "ticker", "next_month")
        .agg(F.count("*").alias("brokers"))
        .withColumn(
            "stands",
            F.least(
                month_to_index(F.col("next_month")) - month_index, F.lit(ttl_months)
            ),
        )
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("stands") - 1)))
        .withColumn("ref_month", index_to_month(month_index + F.col("age")))
        .filter(F.col("ref_month").between(first_month, last_month))
        .groupBy("ref_month", "ticker")
        .agg(
            F.sum("brokers").alias("votes"),
            F.expr("sum(IF(age > 0, brokers, 0))").alias("carried_votes"),
        )
    )
    return rank_votes(votes, liquidity, n).select(*RANKING_COLUMNS, "carried_votes")


def normalize_picks(picks: DataFrame) -> DataFrame:
    """Normalize the broker names and tickers of valid picks, dropping tickers with no alphanumeric character."""
    valid_picks = filter_valid_picks(picks).filter(F.col("ticker").rlike("[A-Za-z0-9]"))
    broker_lookup = (
        valid_picks.select("broker")
        .distinct()
        .withColumn("clean_name", normalize_broker(F.col("broker")))
    )
    # Use a shuffle hash join: each task hashes a few broker names instead of sorting many picks.
    return lookup_join(
        valid_picks, broker_lookup.hint("shuffle_hash"), ["broker"]
    ).select(
        F.col("clean_name").alias("broker"),
        normalize_ticker(F.col("ticker")).alias("ticker"),
        "ref_month",
    )


def normalized_consensus(
    picks: DataFrame, liquidity: DataFrame, n: int = TOP_N
) -> DataFrame:
    """Compute the consensus after `normalize_picks`, so that spelling variants do not duplicate or split votes."""
    return rank_votes(count_ticker_votes(normalize_picks(picks)), liquidity, n).select(
        RANKING_COLUMNS
    )


def consensus_point_in_time(
    picks: DataFrame, volume_feed: DataFrame, n: int = TOP_N
) -> DataFrame:
    """Rank each month using the latest volume as of month end, identified by `update_id`.

    The feed is first reduced to the latest update per ticker and month. The as-of join is then a window
    over at most two rows per ticker and month, regardless of how many updates a ticker has.
    """
    measured_month_index = F.year("measured_at") * 12 + F.month("measured_at") - 1
    volumes = filter_valid_volumes(volume_feed).withColumn(
        "number", measured_month_index
    )
    volumes = latest_per_group(volumes, ["ticker", "number"], VOLUME_UPDATE_ORDER)
    votes = count_ticker_votes(filter_valid_picks(picks)).withColumn(
        "number", month_to_index(F.col("ref_month"))
    )
    as_of_window = (
        Window.partitionBy("ticker")
        .orderBy("number")
        .rangeBetween(Window.unboundedPreceding, 0)
    )
    forward_filled = votes.unionByName(volumes, allowMissingColumns=True).withColumns(
        {
            "tiebreak_volume": F.coalesce(
                F.last("avg_daily_volume", ignorenulls=True).over(as_of_window),
                F.lit(0),
            ),
            "update_id": F.last("update_id", ignorenulls=True).over(as_of_window),
        }
    )
    ranked = top_per_group(
        forward_filled.filter(F.isnotnull("votes")), ["ref_month"], ranking_order(), n
    )
    return ranked.select(*RANKING_COLUMNS, "update_id")


def split_vote_weights(picks: DataFrame) -> DataFrame:
    """Compute each month's average portfolio by splitting each broker's vote equally among its picks. Weights sum to 1."""
    picks = filter_valid_picks(picks)
    distinct_picks = ballots(picks)
    pick_weights = distinct_picks.groupBy(PORTFOLIO_KEY).agg(
        (1 / F.count("*")).alias("share")
    )
    return (
        lookup_join(distinct_picks, pick_weights, PORTFOLIO_KEY)
        .groupBy("ref_month", "ticker")
        .agg(F.count("*").alias("votes"), F.sum("share").alias("received"))
        .join(F.broadcast(count_brokers_by_month(picks)), "ref_month")
        .select(
            "ref_month",
            "ticker",
            "votes",
            (F.col("received") / F.col("broker_count")).alias("weight"),
        )
    )


def independent_consensus(
    picks: DataFrame, liquidity: DataFrame, broker_groups: DataFrame, n: int = TOP_N
) -> DataFrame:
    """Rank tickers with one vote per broker group, so that republished portfolios add no votes.

    `broker_groups` maps `broker` to `group_name`; an unmapped broker counts as its own group.
    `echoed_votes` is the number of additional votes the ticker receives in the standard consensus.
    """
    picks_with_groups = lookup_join(
        ballots(filter_valid_picks(picks)),
        broker_groups.select("broker", "group_name"),
        ["broker"],
    )
    independent_votes = F.count_distinct(F.coalesce("group_name", "broker"))
    votes = picks_with_groups.groupBy("ref_month", "ticker").agg(
        independent_votes.alias("votes"),
        (F.count("*") - independent_votes).alias("echoed_votes"),
    )
    return rank_votes(votes, liquidity, n).select(*RANKING_COLUMNS, "echoed_votes")
