"""Schemas of the input tables. Timestamps have no time zone and are interpreted as UTC."""

PICKS_SCHEMA = "broker STRING, ticker STRING, ref_month STRING"

LIQUIDITY_SCHEMA = "ticker STRING, avg_daily_volume BIGINT"

PORTFOLIO_LIST_TYPE = "ARRAY<STRUCT<broker: STRING, tickers: ARRAY<STRING>>>"

INPUT_SCHEMAS = {
    "picks": PICKS_SCHEMA,
    "liquidity": LIQUIDITY_SCHEMA,
    "portfolio_pages": "fetch_id BIGINT, url STRING, fetched_at TIMESTAMP_NTZ, http_status INT, body BINARY",
    "portfolio_batches": (
        "batch_id BIGINT, saved_at TIMESTAMP_NTZ, ref_month STRING, is_append BOOLEAN, "
        f"portfolios {PORTFOLIO_LIST_TYPE}"
    ),
    "run_requests": "request_id BIGINT, base_url STRING, history_from STRING",
    "article_pages": "article_id BIGINT, url STRING, fetched_at TIMESTAMP_NTZ, html STRING",
    "liquidity_feed": "update_id BIGINT, ticker STRING, avg_daily_volume BIGINT, measured_at TIMESTAMP_NTZ",
    "stock_trades": (
        "trade_id BIGINT, ticker STRING, traded_at TIMESTAMP_NTZ, price_cents BIGINT, shares BIGINT"
    ),
    "pages": "page_id BIGINT, url STRING, html STRING",
}
