"""Forecast the share of brokers that will pick each ticker next month."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pickrank.models.fitting import fit_ridge_regression
from pickrank.operators.consensus import count_ticker_votes
from pickrank.operators.picks import filter_valid_picks, build_month_calendar
from pickrank.plans.lineage import materialize

# Moving-average window lengths, in stored months. DEFAULT_SPAN defines a ticker's baseline share.
DEFAULT_SPAN = 6
SPANS = (2, DEFAULT_SPAN, 36)

# Baseline share boundaries for the niche, popular and majority-held tiers.
TIER_BOUNDS = (0.0, 0.05, 0.5, 1.0)

# Damping the predicted change costs little accuracy on average and limits the error in unusual months.
DAMPING = 0.7


def forecast_ticker_votes(picks: DataFrame, month: str) -> DataFrame:
    """Return `last_share` and next month's `forecast_share` for each ticker in `month`, ignoring later picks.

    A regression trained on all earlier months predicts the next change in share from its gaps to its
    short- and long-term moving averages. Each tier has its own coefficients, because niche tickers tend
    to revert to the mean while popular ones follow trends.
    """
    picks = filter_valid_picks(picks).filter(F.col("ref_month") <= month)
    share = F.col("share")
    shares = count_ticker_votes(picks).join(
        F.broadcast(build_month_calendar(picks)), "ref_month"
    )
    shares = shares.withColumn("share", F.col("votes") / F.col("broker_count"))

    def rolling_sum(start: int, end: int) -> Column:
        # Missing months count as a zero share, so use a range frame over positions rather than a row frame.
        return F.sum(share).over(
            Window.partitionBy("ticker").orderBy("position").rangeBetween(start, end)
        )

    means = {
        f"mean_{span}": rolling_sum(1 - span, 0) / F.least("position", F.lit(span))
        for span in SPANS
    }
    series = materialize(
        shares.withColumns(
            {**means, "step": F.coalesce(rolling_sum(1, 1), F.lit(0.0)) - share}
        )
    )
    gap_features = {
        f"gap_{tier}_{span}": F.expr(
            f"IF(mean_{DEFAULT_SPAN} > {low} AND mean_{DEFAULT_SPAN} <= {high}, mean_{span} - share, 0)"
        )
        for tier, (low, high) in enumerate(pairwise(TIER_BOUNDS))
        for span in SPANS
    }
    series = series.withColumns(gap_features)

    predicted_change = fit_ridge_regression(
        series.filter(F.col("ref_month") < month), list(gap_features), F.col("step")
    )
    forecast = F.greatest(
        F.lit(0.0), F.least(F.lit(1.0), share + DAMPING * predicted_change)
    )
    return series.filter(F.col("ref_month") == month).select(
        "ticker", share.alias("last_share"), forecast.alias("forecast_share")
    )
