"""Approximate statistics and model-based queries."""

from pyspark.sql import DataFrame, SparkSession

from pickrank.models import forecast, next_picks, removal, styles
from pickrank.operators import estimates
from pickrank.queries.trial import LAST_TRAINING_MONTH
from pickrank.sources.inputs import read_input, read_inputs


def approx_ticker_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct brokers that have recommended each ticker, per year and overall."""
    return estimates.approx_ticker_reach(read_input(spark, data_dir, "picks"))


def approx_pick_volume_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of traded volume for each month's picks."""
    return estimates.approx_pick_volume_percentiles(
        *read_inputs(spark, data_dir, "picks", "liquidity")
    )


def consensus_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how consistently each ticker ranks in the top ten when about half of the brokers are sampled."""
    return estimates.consensus_stability(
        *read_inputs(spark, data_dir, "picks", "liquidity")
    )


def predict_pick_removal(
    spark: SparkSession, data_dir: str, month: str = LAST_TRAINING_MONTH
) -> DataFrame:
    """Predict the probability that each pick in `month` is removed from its broker's next portfolio."""
    return removal.predict_pick_removal(read_input(spark, data_dir, "picks"), month)


def recommend_next_picks(
    spark: SparkSession, data_dir: str, month: str = LAST_TRAINING_MONTH
) -> DataFrame:
    """Return the ten tickers that each broker active in `month` is most likely to add next."""
    return next_picks.recommend_next_picks(read_input(spark, data_dir, "picks"), month)


def forecast_ticker_votes(
    spark: SparkSession, data_dir: str, month: str = LAST_TRAINING_MONTH
) -> DataFrame:
    """Forecast the share of brokers that will recommend each ticker in the month after `month`."""
    return forecast.forecast_ticker_votes(read_input(spark, data_dir, "picks"), month)


def broker_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster brokers into eight investment styles based on the tickers they tend to recommend."""
    return styles.broker_style_clusters(read_input(spark, data_dir, "picks"))
