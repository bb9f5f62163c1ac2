"""Jobs that maintain the liquidity table, keeping tickers unique and non-null."""

from pyspark.sql import DataFrame

from pickrank.operators.liquidity import (
    get_new_ticker_volumes,
    upsert_latest_volumes,
    volumes_from_trades,
)
from pickrank.plans.lineage import materialize
from pickrank.sources.store import Store
from pickrank.sources.tables import LIQUIDITY


def merge_liquidity(store: Store, feed: DataFrame) -> None:
    """Insert new tickers from the feed. Existing rows are never updated, even if their volume is null."""
    with store.update() as update:
        update.append(LIQUIDITY, get_new_ticker_volumes(update.read(LIQUIDITY), feed))


def upsert_liquidity(store: Store, feed: DataFrame) -> DataFrame:
    """Upsert the latest valid volume for each ticker. Return the table's rows with the action taken on each."""
    with store.update() as update:
        volumes = materialize(upsert_latest_volumes(update.read(LIQUIDITY), feed))
        update.overwrite(LIQUIDITY, volumes)
    return volumes


def measure_liquidity(store: Store, trades: DataFrame, current_month: str) -> DataFrame:
    """Overwrite the table with volumes computed from the past year's trades. Return them with `days_traded`."""
    volumes = materialize(volumes_from_trades(trades, current_month))
    with store.update() as update:
        update.overwrite(LIQUIDITY, volumes, unless_empty=True)
    return volumes
