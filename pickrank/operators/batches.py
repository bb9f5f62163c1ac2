"""Flatten and validate the nested portfolio arrays in saved batches and parsed pages."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pickrank.functions.months import is_valid_month
from pickrank.functions.names import is_known_broker, is_ticker
from pickrank.operators.picks import PICK_KEY, PORTFOLIO_KEY, complete
from pickrank.plans.joins import lookup_join

SAVE_ORDER = ["saved_at", "batch_id"]

ACCEPTED = "ok"


def deduplicate_batches(batches: DataFrame) -> DataFrame:
    """Deduplicate batches by `batch_id`. A redelivered batch is an exact duplicate of the original row."""
    return batches.dropDuplicates(["batch_id"])


def flatten_portfolios(df: DataFrame) -> DataFrame:
    """Explode `portfolios` into one pick per ticker entry, preserving the other columns.

    `portfolio_pos` and `ticker_pos` are 1-based positions in the input arrays. Duplicates are kept;
    picks with a null field are dropped.
    """
    passthrough_cols = [name for name in df.columns if name != "portfolios"]
    portfolios = df.select(
        *passthrough_cols,
        F.posexplode("portfolios").alias("portfolio_pos", "portfolio"),
    )
    entries = portfolios.select(
        *passthrough_cols,
        (F.col("portfolio_pos") + 1).alias("portfolio_pos"),
        "portfolio.broker",
        F.posexplode("portfolio.tickers").alias("ticker_pos", "ticker"),
    )
    return complete(entries).withColumn("ticker_pos", F.col("ticker_pos") + 1)


def batch_picks(batches: DataFrame) -> DataFrame:
    """Deduplicate batches and flatten them into picks."""
    return flatten_portfolios(deduplicate_batches(batches))


def has_picks() -> Column:
    """Return a non-null predicate that is true if flattening a batch yields at least one pick."""

    def contains_pick(portfolio: Column) -> Column:
        return portfolio.broker.isNotNull() & F.exists(
            portfolio.tickers, lambda ticker: ticker.isNotNull()
        )

    return F.col("ref_month").isNotNull() & F.coalesce(
        F.exists("portfolios", contains_pick), F.lit(False)
    )


def get_latest_versions(picks: DataFrame) -> DataFrame:
    """Return the distinct picks of the latest flattened batch for each month and broker."""
    picks = picks.select(*PICK_KEY, *SAVE_ORDER)
    latest = picks.groupBy(PORTFOLIO_KEY).agg(
        F.max(F.struct(*SAVE_ORDER)).alias("call")
    )
    return lookup_join(
        picks,
        latest.select(*PORTFOLIO_KEY, "call.batch_id"),
        [*PORTFOLIO_KEY, "batch_id"],
        "left_semi",
    ).distinct()


def validate_entries(batches: DataFrame) -> DataFrame:
    """Return a validation `verdict` for each ticker entry, rejected portfolio and rejected batch.

    When an entire batch or portfolio is rejected, the positions within it are 0 and `original`
    contains it as JSON. Values are not trimmed or repaired.
    """
    portfolio = F.col("portfolio")
    batch_error = F.when(~is_valid_month(F.col("ref_month")), "bad_month").when(
        _is_empty(F.col("portfolios")), "no_portfolios"
    )
    portfolio_error = F.when(~is_known_broker(portfolio.broker), "no_broker").when(
        _is_empty(portfolio.tickers), "no_tickers"
    )
    ticker_window = Window.partitionBy("batch_id", "portfolio_pos", "ticker").orderBy(
        "ticker_pos"
    )
    ticker_error = F.when(~is_ticker(F.col("ticker")), "bad_ticker").when(
        F.row_number().over(ticker_window) > 1, "repeated"
    )

    validated = deduplicate_batches(batches).withColumns(
        {"verdict": batch_error, "original": F.lit(None)}
    )
    validated = _explode_items(
        validated, "portfolios", F.col("portfolios"), "portfolio"
    )
    validated = validated.withColumns(
        {"verdict": F.coalesce("verdict", portfolio_error), "broker": portfolio.broker}
    )
    validated = _explode_items(validated, "portfolio", portfolio.tickers, "ticker")
    return validated.withColumn(
        "verdict", F.coalesce("verdict", ticker_error, F.lit(ACCEPTED))
    )


def _explode_items(
    df: DataFrame, parent_col: str, items: Column, item_col: str
) -> DataFrame:
    """Replace `parent_col` with one numbered row per item, or with its JSON if the row is already rejected."""
    is_pending = F.isnull("verdict")
    position_col = f"{item_col}_pos"
    return (
        df.withColumn(
            "original",
            F.coalesce("original", F.when(~is_pending, F.to_json(parent_col))),
        )
        .select(
            "*",
            F.posexplode_outer(F.when(is_pending, items)).alias(position_col, item_col),
        )
        .withColumn(position_col, F.coalesce(F.col(position_col) + 1, F.lit(0)))
        .drop(parent_col)
    )


def _is_empty(items: Column) -> Column:
    return items.isNull() | (F.size(items) == 0)
