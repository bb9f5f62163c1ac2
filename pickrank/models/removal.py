"""Predict the probability that a broker drops each ticker from its next portfolio."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pickrank.functions.months import shift_month
from pickrank.models.fitting import fit_probability
from pickrank.operators.changes import build_holding_history
from pickrank.operators.picks import PICK_KEY, filter_known_broker_picks
from pickrank.plans.joins import lookup_join
from pickrank.plans.lineage import materialize

FEATURES = ["broker_odds", "ticker_odds", "own_odds", "log_age", "log_times_held"]

# Pseudocounts that smooth every drop rate towards a prior of one in five.
_PRIOR_DROPPED, _PRIOR_KEPT = 1, 4


def predict_pick_removal(
    picks: DataFrame, month: str, training_months: int = 12
) -> DataFrame:
    """Predict the `removal_chance` of each pick in `month`, ignoring later picks.

    The features are the historical drop rates of the broker, the ticker and the broker-ticker pair,
    plus the holding duration. They are computed over the full history; their weights are fitted on
    the portfolio changes of the last `training_months`.
    """
    times_held = F.array_position("editions", F.col("edition"))
    history = materialize(
        build_holding_history(
            filter_known_broker_picks(picks).filter(F.col("ref_month") <= month)
        ).select(
            *PICK_KEY,
            F.when(
                F.isnotnull("next_month"), F.col("edition") + 1 == F.col("exit")
            ).alias("dropped"),
            _log_odds(F.col("nth"), times_held - 1).alias("own_odds"),
            F.log1p(F.col("edition") - F.col("start")).alias("log_age"),
            F.log(times_held).alias("log_times_held"),
        )
    )
    recent = history.filter(F.col("ref_month") >= shift_month(month, -training_months))
    for key in ("broker", "ticker"):
        recent = lookup_join(
            recent, _compute_historical_drop_odds(history, key), [key, "ref_month"]
        )
    recent = materialize(recent)
    probability = fit_probability(
        recent.filter(F.isnotnull("dropped")), FEATURES, F.col("dropped")
    )
    return recent.filter(F.col("ref_month") == month).select(
        "broker", "ticker", probability.alias("removal_chance")
    )


def _log_odds(n_dropped: Column, n_observed: Column) -> Column:
    return F.log((n_dropped + _PRIOR_DROPPED) / (n_observed - n_dropped + _PRIOR_KEPT))


def _compute_historical_drop_odds(history: DataFrame, key: str) -> DataFrame:
    """Compute the smoothed log odds of a drop per `key` and month, using only picks from earlier months."""
    monthly_counts = history.groupBy(key, "ref_month").agg(
        F.count_if("dropped").alias("dropped"), F.count("dropped").alias("decided")
    )
    cumulative_window = Window.partitionBy(key).orderBy("ref_month")
    n_dropped, n_observed = (
        F.sum(name).over(cumulative_window) - F.col(name)
        for name in ("dropped", "decided")
    )
    return monthly_counts.select(
        key, "ref_month", _log_odds(n_dropped, n_observed).alias(f"{key}_odds")
    )
