"""Table definitions for the store."""

from dataclasses import dataclass

from pickrank import schemas

# Partition for all rows without a valid month. It preserves the difference between null and empty months,
# which Spark's partition directories lose, and avoids creating a directory for each malformed value.
UNDATED = "undated"


@dataclass(frozen=True)
class Table:
    """A table definition. With `by_month`, the table is partitioned by `ref_month`.

    `piece` is a low-cardinality SQL expression giving each row's subpartition, or null for none.
    """

    name: str
    schema: str
    by_month: bool = True
    piece: str = "NULL"


_RANKING = (
    "ref_month STRING, rank BIGINT, ticker STRING, votes BIGINT, tiebreak_volume BIGINT"
)
_ENTRY = f"batch_id BIGINT, portfolio_pos INT, ticker_pos INT, {schemas.PICKS_SCHEMA}"

# Base tables from which everything else is derived.
PICKS = Table("picks", schemas.PICKS_SCHEMA)
LIQUIDITY = Table("liquidity", schemas.LIQUIDITY_SCHEMA, by_month=False)

# Published results.
TOP_TENS = Table("top_tens", _RANKING)
REPORTS = Table(
    "reports",
    f"{_RANKING}, loaded_portfolios BIGINT, unanimity STRING, volume_text STRING",
)
CHANGES = Table(
    "changes", "ref_month STRING, broker STRING, ticker STRING, status STRING"
)
CORRECTIONS = Table(
    "corrections",
    "store_version BIGINT, ref_month STRING, broker STRING, ticker STRING, old_status STRING, new_status STRING",
    by_month=False,
)
REQUEST_OUTCOMES = Table(
    "request_outcomes",
    "request_id BIGINT, outcome STRING, months_needed BIGINT, months_loaded BIGINT, pick_rows BIGINT",
    by_month=False,
)

# Streaming outputs, each derived only from its own stream's input.
LIVE_TOP_TENS = Table("live_top_tens", TOP_TENS.schema)
LIVE_CHANGES = Table("live_changes", CHANGES.schema)
DAILY_VALUES = Table(
    "daily_values",
    "ticker STRING, trade_date DATE, trades BIGINT, value_cents DECIMAL(38, 0), "
    "last_trade STRUCT<traded_at: TIMESTAMP_NTZ, trade_id: BIGINT, price_cents: BIGINT>, ref_month STRING",
)
VOLUME_VERSIONS = Table(
    "volume_versions",
    "ticker STRING, valid_from TIMESTAMP_NTZ, valid_to TIMESTAMP_NTZ, avg_daily_volume BIGINT, "
    "ref_month STRING",
)
FETCH_HEALTH = Table(
    "fetch_health",
    "host STRING, week_start DATE, fetches BIGINT, no_answer BIGINT, http_errors BIGINT, "
    "empty_bodies BIGINT, body_bytes BIGINT, ref_month STRING",
)

# Validated and quarantined input.
ACCEPTED_PICKS = Table("accepted_picks", _ENTRY)
REJECTED_ENTRIES = Table(
    "rejected_entries", f"{_ENTRY}, verdict STRING, original STRING", by_month=False
)
REJECTED_REQUESTS = Table(
    "rejected_requests",
    f"{schemas.INPUT_SCHEMAS['run_requests']}, reason STRING",
    by_month=False,
)
BROKEN_PICKS = Table("broken_picks", schemas.PICKS_SCHEMA, by_month=False)

# State tables for incremental jobs.
CHECKED_BATCHES = Table("checked_batches", "batch_id BIGINT", by_month=False)
REPLAYED_BATCHES = Table("replayed_batches", "batch_id BIGINT", by_month=False)
SEEN_PICKS = Table("seen_picks", schemas.PICKS_SCHEMA)
VOTES = Table("votes", "ref_month STRING, ticker STRING, votes BIGINT")
SNAPSHOTS = Table(
    "snapshots",
    "site STRING, ref_month STRING, fetched_at TIMESTAMP_NTZ, fetch_id BIGINT, "
    f"portfolios {schemas.PORTFOLIO_LIST_TYPE}",
)
LATEST_PICKS = Table(
    "latest_picks", f"{schemas.PICKS_SCHEMA}, saved_at TIMESTAMP_NTZ, batch_id BIGINT"
)
BROKER_MONTHS = Table(
    "broker_months", "ref_month STRING, broker STRING", by_month=False
)
FIGURES = Table(
    "figures", f"{schemas.INPUT_SCHEMAS['liquidity_feed']}, ref_month STRING"
)
SEEN_TRADES = Table("seen_trades", "trade_id BIGINT, trade_date DATE, ref_month STRING")
