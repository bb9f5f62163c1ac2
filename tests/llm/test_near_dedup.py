"""Test that near-duplicate groups match those from brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from pickrank.llm import near_dedup
from pickrank.llm.queries import near_duplicates
from tests import brute_force
from tests.helpers import assert_same_rows, collect_rows, read_table_rows
from tests.llm.made_up import generate_text, table, with_clashing_columns


def reference_groups(docs):
    def extract_shingles(text):
        words = (text or "").encode().lower().split()
        return {
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        } - {()}

    def is_similar(smaller, larger):
        return (
            smaller
            and 4 * len(smaller) >= 3 * len(larger)
            and 7 * len(smaller & larger) >= 3 * (len(smaller) + len(larger))
        )

    shingles = {doc_id: extract_shingles(text) for doc_id, text, *_ in docs}
    ids_by_size = sorted(shingles, key=lambda doc_id: len(shingles[doc_id]))
    groups = brute_force.components(
        shingles,
        [
            (a, b)
            for a, b in combinations(ids_by_size, 2)
            if is_similar(shingles[a], shingles[b])
        ],
    )
    return [
        (doc_id, len(shingles[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in groups.items()
    ]


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"w{rng.random()}"
    return " ".join(words)


def test_groups_match_reference_on_sample_data(spark, folders):
    expected = reference_groups(read_table_rows(folders["sf0.01"], "documents"))
    assert_same_rows(near_duplicates(spark, folders["sf0.01"]), expected)


def test_clusters_and_chains_near_threshold_match_reference_with_small_tiles(
    spark, monkeypatch
):
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 4_000)
    monkeypatch.setattr(near_dedup, "_STEP", 50)
    monkeypatch.setattr("pickrank.plans.joins.MAX_BROADCAST_ROWS", 0)
    rng = random.Random(5)
    chain = [generate_text("chain", 100)]
    for _ in range(40):
        chain.append(apply_random_edits(chain[-1], 2, rng))
    texts = chain + [
        apply_random_edits(generate_text("crowd", 120), rng.randint(1, 5), rng)
        for _ in range(300)
    ]
    texts += [
        f"{generate_text('passage', 90)} {generate_text(n, rng.randint(5, 60))}"
        for n in range(200)
    ]
    texts += [
        None,
        "",
        " \n",
        "",
        "A b",
        "a\tB ",
        "a b c",
        "É",
        "é",
        "a\xa0b",
        "1 2 3 4 5 6 7",
        "1 2 3 4 5 6 7 8",
    ]
    docs = list(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))
    groups_df = near_dedup.find_near_duplicate_groups(table(spark, "documents", docs))
    assert_same_rows(groups_df.drop("n_rows"), reference_groups(docs))


def test_near_duplicate_clusters_and_shared_passages_skip_tiled_comparison(
    spark, monkeypatch
):
    tile_counts = []
    original_tile_links = near_dedup._tile_links

    def spy_tile_links(tiles, hasher):
        tile_counts.append(tiles.count())
        return original_tile_links(tiles, hasher)

    monkeypatch.setattr(near_dedup, "_tile_links", spy_tile_links)
    rng = random.Random(6)
    texts = [
        apply_random_edits(generate_text("crowd", 150), 1, rng) for _ in range(1500)
    ]
    texts += [
        f"{generate_text('passage', 100)} {generate_text(seed, 40)}"
        for seed in range(1500)
    ]
    assert (
        near_dedup.find_near_duplicate_groups(
            table(spark, "documents", enumerate(texts))
        )
        .filter("kept")
        .count()
        == 1501
    )
    assert tile_counts == [0]


def test_retains_one_row_per_group(spark):
    long_text = generate_text("long", 200_000)
    retained_rows = [
        (1, long_text),
        (3, generate_text(3)),
        (5, "b"),
        (None, long_text),
        (None, long_text),
        (7, None),
        (8, None),
    ]
    dropped_rows = [
        (2, f"{long_text} more"),
        (3, generate_text(3)),
        (4, generate_text(3)),
        (4, generate_text(4)),
        (5, "a"),
        (6, generate_text(4)),
    ]
    docs_df = with_clashing_columns(
        table(spark, "documents", retained_rows + dropped_rows)
    )
    result_df = near_dedup.drop_near_duplicates(docs_df)
    assert result_df.columns == docs_df.columns
    assert_same_rows(
        collect_rows(result_df.select("doc_id", "text", "rank")),
        [(*row, "own rank") for row in retained_rows],
    )


def test_min_max_hash_estimate_is_unbiased_with_reduced_variance():
    hasher = near_dedup.MinMaxHasher()
    rng = np.random.default_rng(7)
    estimates = []
    for _ in range(3000):
        union = rng.integers(2**63, size=6)
        estimates.append(
            (hasher.signature(union[:4]) == hasher.signature(union[1:])).mean()
        )
    assert np.mean(estimates) == pytest.approx(0.5, abs=0.005)
    assert np.var(estimates) < 0.9 * 0.5 * 0.5 / (2 * hasher.permutations)
