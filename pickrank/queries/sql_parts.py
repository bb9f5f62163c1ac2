"""Common table expressions (CTEs) shared by the queries' DuckDB statements."""

VALID_MONTH = (
    "coalesce(regexp_full_match(ref_month, '[0-9]{4}-(0[1-9]|1[0-2])'), false)"
)
VALID_TICKER = "coalesce(regexp_full_match(ticker, '[A-Z]{4,5}[0-9]{1,2}'), false)"
NO_NULLS = "broker IS NOT NULL AND ticker IS NOT NULL AND ref_month IS NOT NULL"
NAMED_BROKER = "broker NOT IN ('', 'Desconhecida')"


def ballots(
    source: str = "picks", condition: str = "true", name: str = "ballots"
) -> str:
    """Build the CTE `name`, which selects the distinct picks in `source` that have no nulls and meet `condition`."""
    return f"{name} AS (SELECT DISTINCT ref_month, broker, ticker FROM {source} WHERE {NO_NULLS} AND {condition})"


BALLOTS = ballots()
DATED_BALLOTS = ballots(condition=VALID_MONTH)
ATTRIBUTED_BALLOTS = ballots(condition=f"{VALID_MONTH} AND {NAMED_BROKER}")

# Defines `votes`, `ranked` (the full ranking), `top_ten` and `months`. Requires `ballots`.
RANKINGS = """
votes AS (SELECT ref_month, ticker, count(*) AS votes FROM ballots GROUP BY ALL),
ranked AS (
    SELECT ref_month,
           row_number() OVER (PARTITION BY ref_month ORDER BY votes DESC, tiebreak_volume DESC, ticker) AS rank,
           ticker, votes, tiebreak_volume
    FROM (SELECT *, coalesce(avg_daily_volume, 0) AS tiebreak_volume FROM votes LEFT JOIN liquidity USING (ticker))
),
top_ten AS (SELECT * FROM ranked WHERE rank <= 10),
months AS (
    SELECT ref_month, count(DISTINCT broker) AS broker_count, row_number() OVER (ORDER BY ref_month) AS nth
    FROM ballots GROUP BY ref_month
)"""


def labels(source: str = "ballots", name: str = "labels") -> str:
    """Build the CTE `name` with each ticker's change status and `previous_month`. `source` must be deduplicated."""
    return f"""
{name}_steps AS (
    SELECT broker, ref_month, lag(ref_month) OVER (PARTITION BY broker ORDER BY ref_month) AS previous_month
    FROM {source} GROUP BY broker, ref_month
),
{name} AS (
    SELECT ref_month, broker, ticker, coalesce(later.previous_month, earlier.previous_month) AS previous_month,
           CASE WHEN earlier.ticker IS NULL THEN 'Entrada' WHEN later.ticker IS NULL THEN 'Saída'
                ELSE 'Manutenção' END AS status
    FROM (SELECT * FROM {source} JOIN {name}_steps USING (broker, ref_month)) later
    FULL JOIN (
        SELECT s.*, p.ticker FROM {name}_steps s
        JOIN {source} p ON p.broker = s.broker AND p.ref_month = s.previous_month
    ) earlier USING (ref_month, broker, ticker)
)"""


# Defines the deduplicated `batches`, unnested into `batch_portfolios`, `batch_entries` and the non-null `batch_picks`.
BATCH_PICKS = f"""
batches AS (SELECT DISTINCT * FROM portfolio_batches),
batch_portfolios AS (
    SELECT * EXCLUDE (portfolios), unnest(portfolios) AS portfolio,
           generate_subscripts(portfolios, 1)::INT AS portfolio_pos
    FROM batches
),
batch_entries AS (
    SELECT * EXCLUDE (portfolio), portfolio.broker AS broker, unnest(portfolio.tickers) AS ticker,
           generate_subscripts(portfolio.tickers, 1)::INT AS ticker_pos
    FROM batch_portfolios
),
batch_picks AS (SELECT * FROM batch_entries WHERE {NO_NULLS})"""

# Selects the picks from the latest batch for each month and broker. Requires `batch_picks`.
LATEST_PICKS = """
newest_picks AS (
    SELECT * FROM batch_picks
    QUALIFY rank() OVER (PARTITION BY ref_month, broker ORDER BY saved_at DESC, batch_id DESC) = 1
)"""

# Unions the stored picks with the picks from all batches. Requires `batch_picks`.
ALL_PICKS = """
all_picks AS (
    SELECT broker, ticker, ref_month FROM picks UNION ALL SELECT broker, ticker, ref_month FROM batch_picks
)"""

DEDUPLICATED_TRADES = """
trades AS (SELECT DISTINCT * FROM stock_trades WHERE ticker IS NOT NULL AND price_cents > 0 AND shares > 0)"""

# Defines `trades`, `closes` (monthly closing prices) and `monthly_returns`.
RETURNS = f"""{DEDUPLICATED_TRADES},
closes AS (
    SELECT ticker, date_trunc('month', traded_at) AS month, last(price_cents ORDER BY traded_at, trade_id) AS price
    FROM trades GROUP BY ALL
),
monthly_returns AS (
    SELECT a.ticker, strftime(a.month, '%Y-%m') AS ref_month, a.price / b.price AS earned
    FROM closes a JOIN closes b ON a.ticker = b.ticker AND a.month = b.month + INTERVAL 1 MONTH
)"""
