"""Model tests, with July held out for evaluation."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from pickrank.models.forecast import forecast_ticker_votes
from pickrank.models.next_picks import recommend_next_picks
from pickrank.models.removal import predict_pick_removal
from pickrank.models.styles import broker_style_clusters
from pickrank.queries import estimates as queries
from pickrank.sources.inputs import read_input
from tests.brute_force import dated_picks
from tests.helpers import assert_same_rows, make_picks_df, collect_rows

JUNE, JULY = "2026-06", "2026-07"


@pytest.fixture(scope="module")
def named(folders):
    return dated_picks(folders["sf0.1"], named=True)


def group_into_portfolios(picks, target_month):
    portfolios = defaultdict(set)
    for broker, ticker, month in picks:
        if month == target_month:
            portfolios[broker].add(ticker)
    return dict(portfolios)


def test_removal_probabilities_separate_removed_from_retained_picks(
    spark, folders, named
):
    predictions = collect_rows(queries.predict_pick_removal(spark, folders["sf0.1"]))
    july = group_into_portfolios(named, JULY)
    assert_same_rows(
        [row[:2] for row in predictions],
        [pick[:2] for pick in named if pick[2] == JUNE],
    )
    labeled = [
        (prob, ticker in july[broker])
        for broker, ticker, prob in predictions
        if broker in july
    ]
    removed, retained = (
        np.array([prob for prob, label in labeled if label is target])
        for target in (False, True)
    )
    assert (removed[:, None] > retained).mean() > 0.72
    assert np.mean([prob for prob, _ in labeled]) == pytest.approx(
        len(removed) / len(labeled), abs=0.03
    )


def test_recommendations_beat_popularity_baseline(spark, folders, named):
    june = group_into_portfolios(named, JUNE)
    july = group_into_portfolios(named, JULY)
    recommended = collect_rows(queries.recommend_next_picks(spark, folders["sf0.1"]))
    assert_same_rows(
        [row[:2] for row in recommended],
        [(broker, rank) for broker in june for rank in range(1, 11)],
    )
    assert len(
        {
            (broker, ticker)
            for broker, _, ticker in recommended
            if ticker not in june[broker]
        }
    ) == len(recommended)

    votes = Counter(ticker for tickers in june.values() for ticker in tickers)
    popular = sorted(votes, key=lambda ticker: (-votes[ticker], ticker))
    baseline = {
        broker: [ticker for ticker in popular if ticker not in held][:10]
        for broker, held in june.items()
    }
    baseline_hits = sum(
        ticker in july.get(broker, ()) for broker in june for ticker in baseline[broker]
    )
    assert (
        sum(ticker in july.get(broker, ()) for broker, _, ticker in recommended)
        > 1.1 * baseline_hits
    )


def test_recommends_all_remaining_tickers_when_broker_holds_nearly_all(spark):
    holdings = " ".join(f"T{number}" for number in range(40))
    picks = make_picks_df(
        spark,
        [
            ("2025-01", "Velha", "OLD1 OLD2"),
            (JUNE, "Cheia", holdings),
            (JULY, "Cheia", "NEW1"),
        ],
    )
    assert sorted(collect_rows(recommend_next_picks(picks, JUNE))) == [
        ("Cheia", 1, "OLD1"),
        ("Cheia", 2, "OLD2"),
    ]


def test_forecast_beats_last_value_baseline(spark, folders):
    picks, shares = dated_picks(folders["sf0.1"]), {}
    for month in (JUNE, JULY):
        portfolios = group_into_portfolios(picks, month)
        votes = Counter(ticker for tickers in portfolios.values() for ticker in tickers)
        shares[month] = {
            ticker: count / len(portfolios) for ticker, count in votes.items()
        }
    forecasts = collect_rows(queries.forecast_ticker_votes(spark, folders["sf0.1"]))
    assert_same_rows([row[:2] for row in forecasts], shares[JUNE].items())
    naive_sse, model_sse = (
        sum((row[i] - shares[JULY].get(row[0], 0)) ** 2 for row in forecasts)
        for i in (1, 2)
    )
    assert model_sse < 0.95 * naive_sse


@pytest.mark.parametrize(
    "model", [predict_pick_removal, recommend_next_picks, forecast_ticker_votes]
)
def test_models_ignore_future_picks_duplicates_and_row_order(spark, folders, model):
    picks = read_input(spark, folders["odd"], "picks")
    history_df = picks.filter(picks.ref_month <= JUNE)
    result = collect_rows(model(picks, JUNE))
    assert result and all(
        0 <= row[-1] <= 1 for row in result if model is not recommend_next_picks
    )
    assert_same_rows(model(history_df.union(history_df).repartition(3), JUNE), result)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_style_clusters_are_compact_with_exact_centroid_distances(
    spark, folders, tables
):
    picks = dated_picks(folders[tables], named=True)
    broker_months = defaultdict(set)
    for broker, _, month in picks:
        broker_months[broker].add(month)
    rows = collect_rows(queries.broker_style_clusters(spark, folders[tables]))
    assert_same_rows(
        [row[:2] for row in rows],
        [
            (name, len(months))
            for name, months in broker_months.items()
            if len(months) > 5
        ],
    )

    pick_counts = Counter(pick[:2] for pick in picks)
    tickers = sorted({pick[1] for pick in picks})
    profiles = np.array(
        [[pick_counts[row[0], ticker] for ticker in tickers] for row in rows],
        dtype=float,
    )
    profiles /= np.linalg.norm(profiles, axis=1, keepdims=True)
    cluster_ids, labels = np.unique([row[2] for row in rows], return_inverse=True)
    centroids = np.array(
        [profiles[labels == label].mean(axis=0) for label in range(len(cluster_ids))]
    )
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(rows)), labels]
    assert set(cluster_ids) <= set(range(8))
    assert [row[3] for row in rows] == pytest.approx(assigned_distances, abs=1e-9)
    assert (assigned_distances <= distances.min(axis=1) + 1e-9).mean() >= 0.95
    assert (
        assigned_distances.sum()
        <= 0.88 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    )


@pytest.mark.parametrize("held", ["X", "X Y"])
def test_identical_profiles_share_cluster_with_fewer_brokers_than_clusters(spark, held):
    portfolios = [
        (f"2024-0{month + 1}", name, held)
        for name, count in [("A", 6), ("B", 9)]
        for month in range(count)
    ]
    (_, _, style_a, distance), (_, _, style_b, _) = collect_rows(
        broker_style_clusters(make_picks_df(spark, portfolios))
    )
    assert style_a == style_b and distance == pytest.approx(0, abs=1e-9)


@pytest.mark.parametrize(
    ("kinds", "copies", "tickers"), [(2, 1, 2), (3, 1, 1), (7, 2, 3), (8, 20, 128)]
)
def test_disjoint_profiles_get_separate_clusters_regardless_of_ticker_count(
    spark, kinds, copies, tickers
):
    picks = spark.range(kinds * copies * tickers * 6).selectExpr(
        f"concat(id % {kinds}, ' ', id DIV {kinds} % {copies}) AS broker",
        f"concat(id % {kinds}, ' ', id DIV {kinds * copies} % {tickers}) AS ticker",
        f"concat('2024-0', 1 + id DIV {kinds * copies * tickers}) AS ref_month",
    )
    rows = collect_rows(broker_style_clusters(picks))
    assignments = {(broker[0], style) for broker, _, style, _ in rows}
    assert len({style for _, style in assignments}) == len(assignments) == kinds
    assert [distance for *_, distance in rows] == pytest.approx(
        [0] * kinds * copies, abs=1e-9
    )


def test_forecast_extrapolates_short_trend(spark):
    holdings = [
        (f"2026-0{month}", f"B{n}", "UP" if n <= month else "DOWN")
        for month in range(1, 7)
        for n in range(20)
    ]
    forecasts = collect_rows(
        forecast_ticker_votes(make_picks_df(spark, holdings), JUNE)
    )
    deltas = {
        ticker: forecast - last_share for ticker, last_share, forecast in forecasts
    }
    assert deltas["UP"] > 0.01 and deltas["DOWN"] < -0.01


def test_recommends_unpopular_ticker_held_by_similar_brokers(spark, monkeypatch):
    monkeypatch.setattr("pickrank.models.next_picks._SCORING_BLOCK", 64)
    mainstream = [
        (f"Comum {n}", " ".join(f"P{(n + offset) % 100}" for offset in range(5)))
        for n in range(200)
    ]
    niche = [(f"Nicho {n}", "N1 N2 N3 N4 RARE") for n in range(6)] + [
        ("Novata", "N1 N2 N3 N4")
    ]
    picks = make_picks_df(
        spark,
        [
            (month, *portfolio)
            for month in ("2026-04", "2026-05", JUNE)
            for portfolio in mainstream + niche
        ],
    )
    assert [
        broker
        for broker, _, ticker in collect_rows(recommend_next_picks(picks, JUNE))
        if ticker == "RARE"
    ] == ["Novata"]


def test_single_duplicate_among_distinct_profiles_shares_cluster_with_original(spark):
    holdings = [
        (f"B{n}", f"S{n % 8}A S{n % 8}B S{n % 8}C OWN{n}") for n in range(80)
    ] + [("Copy", "S0A S0B S0C OWN0")]
    picks = make_picks_df(
        spark,
        [
            (f"2024-0{month}", *portfolio)
            for month in range(1, 7)
            for portfolio in holdings
        ],
    )
    by_broker = {
        broker: values for broker, *values in collect_rows(broker_style_clusters(picks))
    }
    assert by_broker["Copy"] == by_broker["B0"]
