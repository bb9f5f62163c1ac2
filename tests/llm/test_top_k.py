"""Check that histogram-based top-k selection matches a full sort of the scores."""

import math
import random

import pytest

from pickrank.llm import top_k
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.made_up import table, with_clashing_columns


def reference_top_k(vectors, k):
    quantized = {
        vec_id: [math.floor(1024 * x) for x in vector] for vec_id, vector in vectors
    }
    for query_id, query in quantized.items():
        scores = [
            (-sum(map(math.prod, zip(query, candidate, strict=False))), vec_id)
            for vec_id, candidate in quantized.items()
        ]
        neighbours = sorted(pair for pair in scores if pair[1] != query_id)[:k]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(neighbours, 1)
        )


def run_top_k_search(spark, vectors, k):
    quantized_df = top_k.quantize_embeddings(
        with_clashing_columns(table(spark, "embeddings", vectors))
    )
    return top_k.top_k_neighbours(quantized_df, quantized_df, k)


@pytest.mark.parametrize("size", [0.002, 1.0, 500_000.0])
def test_handles_multiple_blocks_with_ties_across_score_magnitudes(
    spark, monkeypatch, size
):
    monkeypatch.setattr(top_k, "QUERY_BLOCK", 70)
    monkeypatch.setattr(top_k, "CANDIDATE_BLOCK", 40)
    rng = random.Random(8)
    vectors = [[rng.uniform(-size, size) for _ in range(4)] for _ in range(120)] + [
        [size] * 4
    ] * 60
    vectors = list(zip(rng.sample(range(-200, 200), 180), vectors, strict=True))
    assert_same_rows(run_top_k_search(spark, vectors, 10), reference_top_k(vectors, 10))


def test_handles_edge_case_rows_empty_blocks_and_fewer_than_k_candidates(
    spark, monkeypatch
):
    monkeypatch.setattr(top_k, "QUERY_BLOCK", 1)
    monkeypatch.setattr(top_k, "CANDIDATE_BLOCK", 1)
    valid_rows = [
        (1, [1.0, -0.0001]),
        (2, [0.5]),
        (3, []),
        (4, [0.0, 0.0]),
        (5, [-1.0, 2.0, 3.0]),
    ]
    dropped_rows = [
        (6, None),
        (7, [1.0, None]),
        (8, [math.nan]),
        (9, [-math.inf]),
        (10, [1e300]),
        (None, [1.0]),
        (2, [0.25]),
    ]
    assert_same_rows(
        run_top_k_search(spark, valid_rows * 2 + dropped_rows, 10),
        reference_top_k(valid_rows, 10),
    )


def test_single_vector_has_no_neighbours(spark):
    assert collect_rows(run_top_k_search(spark, [(1, [1.0])], 3)) == []
