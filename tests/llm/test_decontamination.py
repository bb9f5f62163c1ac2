"""Test that sketch-based search finds exactly the same benchmark leaks as brute-force pairwise comparison."""

import random
import re

import pytest

from pickrank.llm import decontamination
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.made_up import generate_text, table, with_clashing_columns


def shingles(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return {tuple(words[start : start + 5]) for start in range(len(words) - 4)}


@pytest.mark.parametrize("percent", [50, 80])
def test_leaks_match_brute_force_across_item_sizes_and_overlaps(spark, percent):
    rng = random.Random(4)
    template = "Which of the following answers to this question is right?"
    items = [
        generate_text(f"item {size}", size)
        for size in (5, 6, 7, 9, 14, 23, 40, 77, 150, 900)
    ]
    items += [f"{template} {generate_text(i, 1 + i)}" for i in range(20)]

    def perturb(item):
        rate = rng.choice([0, 0.02, 0.06, 0.12, 0.3])
        return " ".join(
            "other" if rng.random() < rate else word for word in item.split()
        )

    docs = [
        f"{generate_text(n, 50, 'pt')} {perturb(rng.choice(items))}\n{perturb(rng.choice(items))}"
        for n in range(300)
    ]
    item_shingle_sets = [shingles(item) for item in items]
    expected = [
        (doc_id, item_id, len(item_shingles & doc_shingles) / len(item_shingles))
        for doc_id, doc_shingles in enumerate(map(shingles, docs))
        for item_id, item_shingles in enumerate(item_shingle_sets)
        if 100 * len(item_shingles & doc_shingles) >= percent * len(item_shingles)
    ]
    input_dfs = table(spark, "documents", enumerate(docs)), table(
        spark, "benchmark", enumerate(items)
    )
    leaks_df = decontamination.find_leaks(
        *input_dfs, decontamination.ContainmentRule(min_percent=percent)
    )
    assert len(expected) > 200
    assert_same_rows(leaks_df.drop("version"), expected)


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_handles_edge_case_rows(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr("pickrank.plans.joins.MAX_BROADCAST_ROWS", broadcast_rows)
    item = "Qual é a capital do país mais populoso?"
    items = [(1, item), (1, item), (None, item), (2, None), (3, ""), (4, "too short")]
    long_text = (
        f"{generate_text(1, 200_000)} QUAL É,\na capital do país... mais populoso"
    )
    contaminated = [(1, long_text), (2, item), (2, item), (None, item)]
    clean = [(2, generate_text(2)), (None, "too short"), (3, None), (4, ""), (4, "")]
    base_dfs = [
        table(spark, "documents", contaminated + clean),
        table(spark, "benchmark", items),
    ]
    input_dfs = [with_clashing_columns(df) for df in base_dfs]

    expected = [(row[0], True, 2, 1.0) for row in contaminated] + [
        (row[0], False, 0, 0.0) for row in clean
    ]
    assert_same_rows(decontamination.flag_contaminated(*input_dfs), expected)
    retained_rows = collect_rows(
        decontamination.drop_contaminated(*input_dfs).select(
            "doc_id", "text", "version"
        )
    )
    assert_same_rows(retained_rows, [(*row, "own version") for row in clean])
