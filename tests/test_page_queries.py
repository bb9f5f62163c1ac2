"""Compare the portfolio page queries with pure Python reference implementations."""

import re
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from pickrank.functions.months import month_range
from pickrank.queries import articles, loading, pages, streams
from tests.brute_force import page_picks, scanned_pages, snapshots, top_tens
from tests.helpers import assert_same_rows, collect_rows, read_table_rows

CURRENT_MONTH = "2026-08"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, folders):
    return folders[request.param]


@pytest.fixture(scope="module")
def archive(folder):
    return scanned_pages(folder)


@pytest.fixture(scope="module")
def stored(folder):
    return read_table_rows(folder, "picks")


@pytest.fixture(scope="module")
def liquidity(folder):
    return read_table_rows(folder, "liquidity")


def open_months(stored):
    return set(month_range("2022-01", CURRENT_MONTH)) - {
        month for _, _, month in stored
    } | {CURRENT_MONTH}


def test_extract_portfolios(spark, folder, archive):
    expected = [
        (page.fetch_id, position, page.site, page.month, *portfolio)
        for page in archive
        for position, portfolio in enumerate(page.portfolios, 1)
    ]
    assert_same_rows(pages.extract_portfolios(spark, folder), expected)


def test_site_consensus(spark, folder, archive, liquidity):
    expected = [
        (page.site, *ranked, len(page.portfolios), ranked[3] == len(page.portfolios))
        for page in snapshots(archive)
        for ranked in top_tens(page_picks([page]), liquidity)
    ]
    assert_same_rows(pages.site_consensus(spark, folder), expected)


def test_reconcile_store_with_pages(spark, folder, archive, stored):
    sources = {
        "store": {pick for pick in stored if None not in pick},
        "pages": set(page_picks(snapshots(archive))),
    }
    common_keys = set.intersection(
        *[{(broker, month) for broker, _, month in picks} for picks in sources.values()]
    )
    expected = [
        (month, broker, ticker, source)
        for source, picks in sources.items()
        for broker, ticker, month in picks & (sources["store"] ^ sources["pages"])
        if (broker, month) in common_keys
    ]
    assert expected
    assert_same_rows(pages.reconcile_store_with_pages(spark, folder), expected)


def test_page_revisions(spark, folder, archive):
    fetch_history = defaultdict(list)
    for page in archive:
        if page.portfolios:
            fetch_history[page.site, page.month].append(page)
    expected = [
        (
            current.fetch_id,
            broker,
            ticker,
            previous.fetch_id,
            current.site,
            month,
            change,
        )
        for fetches in fetch_history.values()
        for previous, current in pairwise(fetches)
        for change, present_in, absent_from in [
            ("appeared", current, previous),
            ("withdrawn", previous, current),
        ]
        for broker, ticker, month in set(page_picks([present_in]))
        - set(page_picks([absent_from]))
    ]
    assert expected
    assert_same_rows(pages.page_revisions(spark, folder), expected)


def test_extraction_audit(spark, folder, archive):
    site_counts = defaultdict(list)
    for page in archive:
        tickers = [ticker for _, ticker, _ in page_picks([page])]
        unnamed = sum(broker in ("", "Desconhecida") for broker, _ in page.portfolios)
        malformed = sum(
            not re.fullmatch("[A-Z]{4,5}[0-9]{1,2}", ticker) for ticker in tickers
        )
        empty_blocks = len(page.blocks) - len(page.portfolios)
        site_counts[page.site].append(
            (
                1,
                not page.portfolios,
                len(page.blocks),
                empty_blocks,
                unnamed,
                len(tickers),
                malformed,
            )
        )
    expected = [
        (site, *map(sum, zip(*counts, strict=True)))
        for site, counts in site_counts.items()
    ]
    assert_same_rows(pages.extraction_audit(spark, folder), expected)


def test_refresh_current_month(spark, folder, archive, stored, liquidity):
    loaded = snapshots(
        [
            page
            for page in archive
            if page.month == CURRENT_MONTH and not page.is_history
        ]
    )
    portfolio_count = sum(len(page.portfolios) for page in loaded)
    expected = [
        (
            *(month, rank, ticker, votes, volume, portfolio_count),
            "(UNANIMIDADE)" * (votes == portfolio_count),
            f"R$ {volume:_},00".replace("_", ".") * (volume > 0),
        )
        for month, rank, ticker, votes, volume in top_tens(
            stored + page_picks(loaded), liquidity
        )
        if month == CURRENT_MONTH
    ]
    assert collect_rows(loading.refresh_current_month(spark, folder)) == expected


def test_backfill_history(spark, folder, archive, stored, liquidity):
    target_months = open_months(stored)
    existing_months = {month for _, _, month in stored}
    loaded = snapshots(
        [page for page in archive if page.is_history and page.month in target_months]
    )
    expected = [
        (*row, row[0] not in existing_months)
        for row in top_tens(stored + page_picks(loaded), liquidity)
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(loading.backfill_history(spark, folder), expected)


def test_first_history_load(spark, folder, archive):
    expected = []
    for month in month_range("2024-03", CURRENT_MONTH):
        loaded = snapshots(
            [page for page in archive if page.is_history and page.month == month]
        )
        picks = page_picks(loaded)
        brokers, tickers = ({pick[field] for pick in picks} for field in (0, 1))
        expected.append((month, len(loaded), len(picks), len(brokers), len(tickers)))
    assert_same_rows(loading.first_history_load(spark, folder), expected)
    assert spark.table("ledger").count() == sum(row[2] for row in expected)
    assert spark.table("liquidity").count() == 0


def test_stream_refresh(spark, folder, archive, stored):
    target_months = open_months(stored)
    loaded = snapshots([page for page in archive if page.month in target_months])
    replaced_months = {page.month for page in loaded}
    picks = [
        pick for pick in stored if None not in pick and pick[2] not in replaced_months
    ] + page_picks(loaded)
    votes, row_counts = (
        Counter((month, ticker) for _, ticker, month in rows)
        for rows in (set(picks), picks)
    )
    assert_same_rows(
        streams.stream_refresh(spark, folder),
        [(*key, votes[key], row_counts[key]) for key in votes],
    )


def test_backfill_outcomes(spark, folder, archive, stored):
    parsed = {page.fetch_id: len(page.portfolios) for page in archive}
    sites = set()
    attempts = defaultdict(list)
    for fetch_id, url, fetched_at, status, _ in read_table_rows(
        folder, "portfolio_pages"
    ):
        normalized_url = url.rstrip("/")
        portfolio_count = parsed.get(fetch_id, 0)
        if "/historico/" not in normalized_url:
            sites.add(normalized_url)
        elif match := re.fullmatch(
            r"(.*)/historico/(0?[1-9]|1[0-2])/([0-9]{4})", normalized_url, re.DOTALL
        ):
            sites.add(match[1])
            stage = (fetch_id in parsed) + bool(portfolio_count)
            attempts[match[1], f"{match[3]}-{match[2]:0>2}"].append(
                (stage, fetched_at, fetch_id, status, portfolio_count)
            )

    def summarize_attempts(month_attempts):
        if not month_attempts:
            return "not_fetched", 0, None, None, 0
        stage, _, *details = max(month_attempts)
        return ["failed", "empty", "loaded"][stage], len(month_attempts), *details

    expected = [
        (site, month, *summarize_attempts(attempts[site, month]))
        for month in open_months(stored)
        for site in sites
    ]
    assert_same_rows(loading.backfill_outcomes(spark, folder), expected)


def test_load_requests_match_sequential_execution(spark, folder, archive):
    requested = defaultdict(set)
    loaded = set()
    expected = []
    for request_id, month, _ in collect_rows(loading.missing_months(spark, folder)):
        requested[request_id].add(month)
    for request_id, url, start in sorted(read_table_rows(folder, "run_requests")):
        pending, source = requested[request_id] - (loaded - {CURRENT_MONTH}), (
            url.rstrip("/"),
            start is not None,
        )
        matched = snapshots(
            [
                page
                for page in archive
                if (page.site, page.is_history) == source and page.month in pending
            ]
        )
        loaded |= {page.month for page in matched}
        outcome = "ok" if matched else "failed" if pending else "rejected"
        expected.append(
            (request_id, outcome, len(pending), len(matched), len(page_picks(matched)))
        )
    assert_same_rows(loading.run_load_requests(spark, folder), expected)


def test_resolve_site_conflicts(spark, folder, archive):
    portfolio_versions = defaultdict(lambda: defaultdict(set))
    for page in snapshots(archive):
        for broker, ticker, month in page_picks([page]):
            if broker not in ("", "Desconhecida"):
                portfolio_versions[month, broker][page[:2]].add(ticker)
    expected = []
    for portfolio, versions in portfolio_versions.items():
        ticker_sets = list(versions.values())
        votes, best_page = max(
            (ticker_sets.count(tickers), page) for page, tickers in versions.items()
        )
        disputed = sorted(set.union(*ticker_sets) - set.intersection(*ticker_sets))
        expected.append(
            (
                *portfolio,
                sorted(versions[best_page]),
                best_page[1],
                len(ticker_sets),
                votes,
                disputed,
            )
        )
    assert_same_rows(pages.resolve_site_conflicts(spark, folder), expected)


def test_load_news_picks(spark, folder, stored, liquidity):
    existing_keys = {
        (broker, month) for broker, ticker, month in stored if ticker is not None
    }
    news_portfolios = collect_rows(articles.article_portfolios(spark, folder))
    new_picks = {
        (broker, ticker, month)
        for _, _, month, broker, tickers in news_portfolios
        for ticker in tickers
    }
    new_picks = {pick for pick in new_picks if (pick[0], pick[2]) not in existing_keys}
    votes = Counter((month, ticker) for _, ticker, month in new_picks)
    expected = [
        (*ranked, votes[ranked[0], ranked[2]])
        for ranked in top_tens([*stored, *new_picks], liquidity)
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(loading.load_news_picks(spark, folder), expected)
