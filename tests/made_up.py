"""Small input tables covering edge cases. All names, pages and malformed bytes are synthetic test data."""

import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

_TEXT = pa.string()
_LONG = pa.int64()
_TIME = pa.timestamp("us")
_PORTFOLIOS_TYPE = pa.list_(
    pa.struct([("broker", _TEXT), ("tickers", pa.list_(_TEXT))])
)

COLUMNS = {
    "picks": dict(broker=_TEXT, ticker=_TEXT, ref_month=_TEXT),
    "liquidity": dict(ticker=_TEXT, avg_daily_volume=_LONG),
    "portfolio_pages": dict(
        fetch_id=_LONG,
        url=_TEXT,
        fetched_at=_TIME,
        http_status=pa.int32(),
        body=pa.binary(),
    ),
    "portfolio_batches": dict(
        batch_id=_LONG,
        saved_at=_TIME,
        ref_month=_TEXT,
        is_append=pa.bool_(),
        portfolios=_PORTFOLIOS_TYPE,
    ),
    "run_requests": dict(request_id=_LONG, base_url=_TEXT, history_from=_TEXT),
    "article_pages": dict(article_id=_LONG, url=_TEXT, fetched_at=_TIME, html=_TEXT),
    "liquidity_feed": dict(
        update_id=_LONG, ticker=_TEXT, avg_daily_volume=_LONG, measured_at=_TIME
    ),
    "stock_trades": dict(
        trade_id=_LONG, ticker=_TEXT, traded_at=_TIME, price_cents=_LONG, shares=_LONG
    ),
    "pages": dict(page_id=_LONG, url=_TEXT, html=_TEXT),
}

MONTHS = [
    "2021-12",
    "2022-01",
    "2025-09",
    "2025-10",
    "2025-12",
    "2026-01",
    "2026-05",
    "2026-06",
    "2026-08",
]
EDGE_CASE_MONTHS = [
    None,
    "",
    "2026-8",
    "2026-13",
    "08/2026",
    "2026-08\n",
    " 2026-08",
    "undated",
    "0000-01",
    "9999-12",
]
BROKERS = [f"Casa {letter * 3} Capital" for letter in "abcdefghijkl"] + [
    "Pogizi Teluci Patrimônio"
]
EDGE_CASE_BROKERS = [
    None,
    "",
    " ",
    "Desconhecida",
    "CASA  AAÁ\xa0Capital ",
    "Casa aaa Capitall",
    "Casa aab Capitall",
    "Pogizi Teluci Patrimo\N{COMBINING CIRCUMFLEX ACCENT}nio",
    "d'Ouro",
    "d'Oura",
    "\N{FULLWIDTH TILDE}",
    "📈",
]
TICKERS = [f"{letter * 4}{digit}" for letter in "ABCDEFGH" for digit in (3, 11)]
EDGE_CASE_TICKERS = [
    None,
    "",
    "-",
    "aaaa3",
    " AAAA3",
    "AAAA3F",
    "AAAA3*",
    "AAAA3\n",
    "\N{FULLWIDTH TILDE}",
    "📈",
]


def arrow_table(name, rows):
    columns = COLUMNS[name]
    return pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], pa.schema(columns)
    )


def write_tables(folder, tables):
    """Write every input table to `folder` as Parquet. Tables missing from `tables` are written empty."""
    for name in COLUMNS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def render_portfolio_page(*portfolios):
    """Render an HTML page from `(broker, "TICKER TICKER ...")` portfolio tuples."""
    blocks = []
    for broker, tickers in portfolios:
        name_attr = "" if broker is None else f' data-name="{broker}"'
        rows_html = "".join(
            f"<tr><td>Empresa</td><td> {ticker}&nbsp;</td></tr>"
            for ticker in tickers.split()
        )
        blocks.append(
            f'<div class="bx-corretoras"{name_attr}><table><tbody>{rows_html}</tbody></table></div>'
        )
    return f"<html><body>{''.join(blocks)}</body></html>"


def generate_edge_case_tables(seed=7):
    rng = random.Random(seed)
    volumes = [None, 0, -5, 100, 100, 100, 1_234_567, 2**63 - 1]
    history_starts = [
        None,
        "all",
        "ALL",
        "2024",
        "2026-8",
        "2026-09",
        "2025-13",
        "2025-0",
        "2021",
        "2024\n",
        "",
        "2024-",
    ]
    return {
        "picks": _random_picks(rng),
        "liquidity": [
            (ticker, rng.choice(volumes)) for ticker in TICKERS[:12] + ["", "ZZZZ9"]
        ],
        "portfolio_pages": [
            _random_fetch(rng, fetch_id) for fetch_id in rng.sample(range(150), 150)
        ],
        "portfolio_batches": _duplicate_and_shuffle(
            rng, [_random_batch(rng, batch_id) for batch_id in range(90)]
        ),
        "run_requests": [
            (n, "https://a.example/x" + "/" * (n % 3), start)
            for n, start in enumerate(history_starts)
        ],
        "article_pages": [_random_article(rng, article_id) for article_id in range(40)],
        "liquidity_feed": [
            (
                update_id,
                rng.choice(TICKERS[8:] * 2 + EDGE_CASE_TICKERS),
                rng.choice(volumes),
                _random_timestamp(rng),
            )
            for update_id in range(250)
        ],
        "stock_trades": _duplicate_and_shuffle(
            rng, [_random_trade(rng, trade_id) for trade_id in range(600)]
        ),
        "pages": [
            (1, None, "<p>Só um parágrafo."),
            (2, "sem-esquema", None),
            (3, "https://a.example", ""),
        ],
    }


def _random_timestamp(rng):
    """Sample from a small set of timestamps so that ties are common. Some fall on month boundaries."""
    month = rng.choice(
        [
            "2025-07",
            "2025-08",
            "2025-09",
            "2025-10",
            "2026-05",
            "2026-06",
            "2026-08",
            "2026-09",
        ]
    )
    return datetime.fromisoformat(f"{month}-01") + timedelta(
        seconds=rng.choice([-1, 0, 0, 200_000, 900_000])
    )


def _duplicate_and_shuffle(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 4)
    return rng.sample(rows, len(rows))


def _random_picks(rng):
    portfolios = {
        (broker, month): rng.sample(TICKERS, rng.randint(3, 8))
        for broker in BROKERS
        for month in rng.sample(MONTHS, 7)
    }
    # Build a chain of brokers with copied portfolios, plus one that falls a month short of the linking threshold.
    for target_idx, source_idx, months in [
        (1, 0, MONTHS),
        (2, 1, MONTHS[:3]),
        (3, 2, MONTHS[3:]),
        (4, 0, MONTHS[:2]),
    ]:
        for month in months:
            shared_tickers = portfolios.get((BROKERS[source_idx], month), [])
            shared_tickers = portfolios[BROKERS[source_idx], month] = sorted(
                {*shared_tickers, *TICKERS[:5]}
            )
            portfolios[BROKERS[target_idx], month] = shared_tickers
    picks = [
        (broker, ticker, month)
        for (broker, month), tickers in portfolios.items()
        for ticker in tickers
    ]
    picks += [
        (
            rng.choice(EDGE_CASE_BROKERS + BROKERS[8:]),
            rng.choice(EDGE_CASE_TICKERS + TICKERS),
            rng.choice(EDGE_CASE_MONTHS + MONTHS),
        )
        for _ in range(400)
    ]
    return _duplicate_and_shuffle(
        rng, picks + [(None, None, "2024-04"), ("Sozinha", "AAAA3", "2023-03")]
    )


def _random_batch(rng, batch_id):
    def random_portfolio():
        tickers = rng.choice(
            [None, [], *[rng.choices(TICKERS[:6] * 3 + EDGE_CASE_TICKERS, k=5)] * 6]
        )
        return (
            None
            if rng.random() < 0.1
            else (rng.choice(BROKERS[:3] * 5 + EDGE_CASE_BROKERS[:5]), tickers)
        )

    portfolios = rng.choice(
        [None, [], *[[random_portfolio() for _ in range(rng.randint(1, 4))]] * 8]
    )
    month = rng.choice((MONTHS[4:] + ["2026-03"]) * 3 + EDGE_CASE_MONTHS[:4])
    return batch_id, _random_timestamp(rng), month, rng.random() < 0.9, portfolios


def _random_fetch(rng, fetch_id):
    suffixes = [
        "",
        "",
        "/",
        "/historico/8/2026",
        "/historico/08/2026//",
        "/historico/3/2024",
        "/historico/4/2024",
    ]
    edge_case_suffixes = [
        "/historico/13/2026",
        "/historico/2026",
        "/historico/",
        "/Historico/3/2024",
        "/historico/5/2026\n",
    ]
    url = rng.choice(["https://a.example/x", "https://b.example", "c"]) + rng.choice(
        suffixes * 3 + edge_case_suffixes
    )
    brokers = rng.choices(BROKERS[:3] * 2 + [None, " ", "Ação"], k=rng.randint(0, 3))
    html = render_portfolio_page(
        *[(broker, " ".join(rng.choices(TICKERS + ["x"], k=6))) for broker in brokers]
    )
    body = rng.choice(
        [html.encode()] * 6
        + [html.encode("latin-1"), b"\xed\xa0\x80" + html.encode(), b"", None]
    )
    fetched_at = rng.choice(
        [datetime(2026, 8, 3), datetime(2026, 8, 9), _random_timestamp(rng)]
    )
    return (
        fetch_id,
        url,
        fetched_at,
        rng.choice([200] * 9 + [None, 304, 399, 400, 599, 600]),
        body,
    )


def _random_article(rng, article_id):
    ticker_a, ticker_b, noise_ticker = rng.sample(TICKERS, 3)
    article_html = f"<h1>Bolsa hoje</h1><p>{BROKERS[0]} indica {ticker_a} e <b>{ticker_b}</b>. {ticker_a}F, x{ticker_b} e ({ticker_a}) sobem."
    layouts = [
        f"<body><nav>{noise_ticker}</nav><article>{article_html}<div class='x ad'>{noise_ticker}</div></article></body>",
        f"<main>{article_html}<!-- {noise_ticker} --></main>{noise_ticker}",
        article_html,
        "<body><img src=a></body>",
        "",
        None,
    ]
    return (
        article_id,
        f"https://news.example/{rng.randrange(15)}",
        _random_timestamp(rng),
        rng.choice(layouts),
    )


def _random_trade(rng, trade_id):
    price = rng.choice([None, 0, *[rng.randint(100, 9000)] * 10])
    shares = rng.choice([None, -100, 10**13, *[rng.randint(1, 500)] * 10])
    return (
        trade_id,
        rng.choice(TICKERS * 3 + EDGE_CASE_TICKERS),
        _random_timestamp(rng),
        price,
        shares,
    )
