"""Backtest consensus and broker portfolios. Returns are gross factors, where 1 means no change."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pickrank.operators.consensus import TOP_N, rank_votes, count_ticker_votes
from pickrank.operators.picks import PORTFOLIO_KEY, ballots, filter_valid_picks
from pickrank.operators.trades import monthly_returns
from pickrank.plans.joins import lookup_join


def consensus_backtest(
    picks: DataFrame, liquidity: DataFrame, trades: DataFrame, n: int = TOP_N
) -> DataFrame:
    """Compute the equal-weighted return of each month's top `n` tickers and the cumulative `growth`.

    Only tickers with a return for the month are included; `priced` counts them.
    """
    consensus_returns = (
        rank_votes(count_ticker_votes(filter_valid_picks(picks)), liquidity, n)
        .join(monthly_returns(trades), ["ref_month", "ticker"], "left")
        .groupBy("ref_month")
        .agg(
            F.count("gross_return").alias("priced"),
            F.coalesce(F.avg("gross_return"), F.lit(1.0)).alias("gross_return"),
        )
    )
    return consensus_returns.withColumn(
        "growth", F.product("gross_return").over(Window.orderBy("ref_month"))
    )


def broker_scorecard(picks: DataFrame, trades: DataFrame) -> DataFrame:
    """Compute each broker's compounded `growth` and its mean return relative to all portfolios of the same month."""
    pick_returns = lookup_join(
        ballots(filter_valid_picks(picks)),
        monthly_returns(trades),
        ["ref_month", "ticker"],
        "inner",
    )
    portfolio_returns = pick_returns.groupBy(PORTFOLIO_KEY).agg(
        F.avg("gross_return").alias("earned")
    )
    peer_returns = portfolio_returns.groupBy("ref_month").agg(
        F.avg("earned").alias("peers_earned")
    )
    return (
        portfolio_returns.join(F.broadcast(peer_returns), "ref_month")
        .groupBy("broker")
        .agg(
            F.count("*").alias("months"),
            F.product("earned").alias("growth"),
            F.avg(F.col("earned") / F.col("peers_earned")).alias("versus_peers"),
        )
    )
