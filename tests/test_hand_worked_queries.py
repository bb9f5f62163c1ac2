"""Check queries against hand-calculated results on a small synthetic dataset."""

import pytest

from pickrank.functions.labels import ADDED, KEPT, REMOVED
from pickrank.queries import all_queries
from tests.helpers import assert_same_rows, at, pick_rows
from tests.made_up import write_tables

X, Y, Z = "AAAA3", "BBBB3", "CCCC3"
MAY, JUNE, JULY, AUGUST = (f"2026-0{month}" for month in (5, 6, 7, 8))
SITE = "https://a.example"

# No broker published in July, and B skipped June. The rankings are X Y Z in May, X Z in June and Z X in August.
PORTFOLIOS = [
    (MAY, "A", f"{X} {Y}"),
    (MAY, "B", f"{X} {Z}"),
    (JUNE, "A", f"{X} {Z} {Z}"),
    (AUGUST, "A", Z),
    (AUGUST, "B", f"{X} {Z}"),
]
TABLES = {
    "picks": [*pick_rows(PORTFOLIOS), (None, None, None)],
    "liquidity": [(X, 100), (Y, None)],
    "liquidity_feed": [
        (1, Z, -5, at("2026-05-01")),
        (2, Z, 300, at("2026-05-31 23:59:59")),
        (3, X, 100, at("2026-06-01")),
        (4, Y, 7, at("2026-08-02")),
        (5, Y, 9, at("2026-08-02")),
        (6, None, 1, at("2026-08-02")),
    ],
    "portfolio_batches": [
        *[(1, at("2026-08-01"), AUGUST, True, [("A", [X, X])])] * 2,
        (2, at("2026-08-02"), AUGUST, True, [("A", [Y]), ("A", [X, None])]),
        (3, at("2026-08-03"), AUGUST, False, [("A", [])]),
        (4, at("2026-08-01"), JULY, True, [("B", [Z])]),
    ],
    # The price of X doubles in May and the price of Z halves in June. The trailing year has four trading days.
    "stock_trades": [
        (1, X, at("2026-04-30"), 1000, 10),
        (2, X, at("2026-05-04"), 1500, 10),
        *[(3, X, at("2026-05-29"), 2000, 10)] * 2,
        (4, Z, at("2026-05-29"), 100, 1),
        (5, Z, at("2026-06-30"), 50, 1),
        (6, X, at("2026-06-30"), 0, 5),
        (7, X, at("2026-08-03"), 900, 1),
    ],
    "run_requests": [(1, SITE, JUNE), (2, f"{SITE}/", JULY), (3, f"{SITE}/", None)],
    "portfolio_pages": [
        (1, f"{SITE}/historico/7/2026/", at("2026-08-01"), 500, None),
        (2, f"{SITE}/historico/7/2026", at("2026-08-02"), 200, b""),
    ],
}


def rows_with_month(**rows_by_month):
    """Flatten rows keyed by month name (`may`, `june`, etc.), prepending the month to each row."""
    months = {"may": MAY, "june": JUNE, "july": JULY, "august": AUGUST}
    return [
        (months[name], *row) for name, rows in rows_by_month.items() for row in rows
    ]


EXPECTED = {
    "overwrite_picks": [("A", X, AUGUST)] * 3 + [("A", Y, AUGUST)],
    "merge_liquidity": [(X, 100, False), (Y, None, False), (Z, -5, True)],
    "upsert_liquidity": [
        (X, 100, 3, "unchanged"),
        (Y, 9, 5, "updated"),
        (Z, 300, 2, "inserted"),
    ],
    "upsert_broker_portfolios": rows_with_month(
        may=[("A", [X, Y], None), ("B", [X, Z], None)],
        june=[("A", [X, Z], None)],
        july=[("B", [Z], 4)],
        august=[("A", [X, Y], 2), ("B", [X, Z], None)],
    ),
    "liquidity_from_trades": [(X, 3, 112), (Z, 2, 0)],
    "fetch_backlog": [
        (f"{SITE}/historico/7/2026", JULY, 2, 2, 1, at("2026-08-02")),
        (f"{SITE}/historico/8/2026", AUGUST, 2, 0, 0, None),
        (SITE, AUGUST, 1, 0, 0, None),
    ],
    "ticker_momentum": rows_with_month(
        may=[(X, 2, 0, 0, 2), (Y, 1, 0, 0, 1), (Z, 1, 0, 0, 1)],
        june=[(X, 0, 1, 0, 0), (Y, 0, 0, 1, -1), (Z, 1, 0, 0, 1)],
        august=[(X, 0, 1, 1, -1), (Z, 0, 2, 0, 0)],
    ),
    "broker_turnover": [
        ("A", MAY, None, 2, 2, 0, None),
        ("A", JUNE, MAY, 2, 1, 1, 0.5),
        ("A", AUGUST, JUNE, 1, 0, 1, 1 / 3),
        ("B", MAY, None, 2, 2, 0, None),
        ("B", AUGUST, MAY, 2, 0, 0, 0.0),
    ],
    "broker_agreement": rows_with_month(
        may=[("A", 2, 2, 1, 0.5), ("B", 2, 2, 1, 0.5)],
        june=[("A", 2, 2, 2, None)],
        august=[("A", 1, 1, 0, 1.0), ("B", 2, 2, 1, 0.5)],
    ),
    "broker_scorecard": [("A", 2, 1.0, 1.0), ("B", 1, 2.0, 1.0)],
    "frequent_baskets": [([X, Y], 1, 0.2), ([X, Z], 3, 0.6)],
    "pooled_consensus": [
        *[("2026-Q2", 1, X, 3, 2), ("2026-Q2", 2, Z, 2, 2), ("2026-Q2", 3, Y, 1, 1)],
        *[("2026-Q3", 1, Z, 2, 2), ("2026-Q3", 2, X, 1, 1)],
        *[
            (period, *row)
            for period in ("2026", "all")
            for row in [(1, X, 4, 2), (2, Z, 4, 2), (3, Y, 1, 1)]
        ],
    ],
    "carry_forward_consensus": rows_with_month(
        may=[(1, X, 2, 100, 0), (2, Y, 1, 0, 0), (3, Z, 1, 0, 0)],
        june=[(1, X, 2, 100, 1), (2, Z, 2, 0, 1)],
        july=[(1, X, 2, 100, 2), (2, Z, 2, 0, 2)],
        august=[(1, Z, 2, 0, 0), (2, X, 1, 100, 0)],
    ),
    "consensus_point_in_time": rows_with_month(
        may=[(1, X, 2, 0, None), (2, Z, 1, 300, 2), (3, Y, 1, 0, None)],
        june=[(1, Z, 1, 300, 2), (2, X, 1, 100, 3)],
        august=[(1, Z, 2, 300, 2), (2, X, 1, 100, 3)],
    ),
    "split_vote_weights": rows_with_month(
        may=[(X, 2, 0.5), (Y, 1, 0.25), (Z, 1, 0.25)],
        june=[(X, 1, 0.5), (Z, 1, 0.5)],
        august=[(X, 1, 0.25), (Z, 2, 0.75)],
    ),
    # In August, each iteration maps the scores of Z and X from (z, x) to (3z + x, z + x), up to normalization.
    "authority_consensus": rows_with_month(
        may=[(X, 2, 0.5), (Y, 1, 0.25), (Z, 1, 0.25)],
        june=[(X, 1, 0.5), (Z, 1, 0.5)],
        august=[(X, 1, 53_808 / 183_712), (Z, 2, 129_904 / 183_712)],
    ),
    "consensus_moves": rows_with_month(
        may=[(X, 1, None, ADDED), (Y, 2, None, ADDED), (Z, 3, None, ADDED)],
        june=[(X, 1, 1, KEPT), (Y, None, 2, REMOVED), (Z, 2, 3, KEPT)],
        august=[(X, 2, 1, KEPT), (Z, 1, 2, KEPT)],
    ),
    "consensus_streaks": [
        (X, MAY, AUGUST, 3, 1, True),
        (Y, MAY, MAY, 1, 2, False),
        (Z, MAY, AUGUST, 3, 1, True),
    ],
    "vote_share_trend": rows_with_month(
        may=[(X, 2, 1.0, 1.0, 2), (Y, 1, 0.5, 0.5, 1), (Z, 1, 0.5, 0.5, 1)],
        june=[(X, 1, 1.0, 1.0, 2), (Y, 0, 0.0, 0.25, 1), (Z, 1, 1.0, 0.75, 2)],
        august=[
            (X, 1, 0.5, 2.5 / 3, 2),
            (Y, 0, 0.0, 0.5 / 3, 1),
            (Z, 2, 1.0, 2.5 / 3, 2),
        ],
    ),
    "consensus_backtest": [
        (MAY, 1, 2.0, 2.0),
        (JUNE, 1, 0.5, 1.0),
        (AUGUST, 0, 1.0, 1.0),
    ],
    "picks_quality": [
        (MAY, True, 4, 0, 0, 0),
        (JUNE, True, 3, 1, 0, 0),
        (AUGUST, True, 3, 0, 0, 0),
        (None, False, 1, 0, 1, 1),
    ],
    "liquidity_gaps": [(Y, "unknown", 1, 1, 1), (Z, "absent", 3, 4, 3)],
    "missing_publishers": [(JUNE, "B", MAY, 1, AUGUST)],
    "tiebreak_audit": rows_with_month(
        may=[
            (1, X, 2, Y, "votes", 1),
            (2, Y, 1, Z, "ticker", 2),
            (3, Z, 1, None, None, 2),
        ],
        june=[(1, X, 1, Z, "volume", 2), (2, Z, 1, None, None, 2)],
        august=[(1, Z, 2, X, "votes", 1), (2, X, 1, None, None, 1)],
    ),
}


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, tmp_path, name):
    assert_same_rows(
        all_queries()[name](spark, write_tables(tmp_path, TABLES)), EXPECTED[name]
    )


def test_spelling_variants_do_not_duplicate_or_split_votes(spark, tmp_path):
    picks = [
        ("Ação  Capital", "aaaa3", MAY),
        (" ACAO Capital", "AAAA3F", MAY),
        ("B", " AAAA3*", MAY),
        ("B", "-", MAY),
    ]
    folder = write_tables(tmp_path, TABLES | {"picks": picks})
    assert_same_rows(
        all_queries()["normalized_consensus"](spark, folder), [(MAY, 1, X, 2, 100)]
    )


def test_copying_broker_is_flagged_as_similar_and_adds_no_independent_vote(
    spark, tmp_path
):
    identical_portfolios = [
        (month, broker, "T1 T2 T3 T4 T5 T6 T7")
        for month in (MAY, JUNE, JULY)
        for broker in "AB"
    ]
    folder = write_tables(
        tmp_path,
        {
            "picks": pick_rows(
                [*identical_portfolios, (AUGUST, "A", "T1 T2 T3"), (MAY, "C", "T7")]
            )
        },
    )
    assert_same_rows(
        all_queries()["approx_similar_brokers"](spark, folder),
        [("A", "B", 21, 21 / 24)],
    )
    may_top_two_df = all_queries()["independent_consensus"](spark, folder).filter(
        f"ref_month = '{MAY}' AND rank <= 2"
    )
    assert_same_rows(may_top_two_df, [(MAY, 1, "T7", 2, 0, 1), (MAY, 2, "T1", 1, 0, 1)])
