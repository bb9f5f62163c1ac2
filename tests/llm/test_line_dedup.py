"""Test that boilerplate lines are removed based on the number of distinct sites they appear on."""

import pytest
from pyspark.sql import functions as F

from pickrank.llm.line_dedup import (
    find_boilerplate_lines,
    build_line_sketches,
    remove_boilerplate,
)
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.made_up import table, with_clashing_columns

LONG_TEXT = "\n".join(f"line {i}\ncookies" for i in range(30_000))
DOCS = [
    (1, "one\ncookies\n\nfooter", None, "a"),
    (2, " cookies\r\ntwo\n\nfooter", None, "a"),
    (2, "cookies\nother text\nfooter", None, "b"),
    (3, "cookies", None, None),
    (3, "cookies", None, None),
    (None, "nameless\ncookies\n", None, "a"),
    (4, None, None, "c"),
    (5, "", None, "d"),
    (6, LONG_TEXT, None, "a"),
]


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_handles_edge_case_rows(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr("pickrank.plans.joins.MAX_BROADCAST_ROWS", broadcast_rows)
    cleaned_df = remove_boilerplate(
        with_clashing_columns(table(spark, "documents", DOCS)), min_sites=3
    )
    expected = [
        (1, "one\n\nfooter", 4, 1),
        (2, "two\n\nfooter", 4, 1),
        (2, "other text\nfooter", 3, 1),
        (3, "", 1, 1),
        (3, "", 1, 1),
        (None, "nameless\n", 3, 1),
        (4, None, 0, 0),
        (5, "", 1, 0),
        (6, LONG_TEXT.replace("\ncookies", ""), 60_000, 30_000),
    ]
    result_df = cleaned_df.select(
        "doc_id", "text", "n_lines", "n_removed", "cuts", "row"
    )
    assert_same_rows(result_df, [(*row, "own cuts", "own row") for row in expected])


def test_keep_first_retains_line_in_first_document(spark):
    docs_df = table(
        spark,
        "documents",
        [(doc_id, "story", None, str(doc_id)) for doc_id in (3, 1, 2)],
    )
    cleaned_df = remove_boilerplate(docs_df, min_sites=3, keep_first=True)
    assert sorted(collect_rows(cleaned_df.select("doc_id", "text"))) == [
        (1, "story"),
        (2, ""),
        (3, ""),
    ]


def test_exact_counts_correct_hll_estimates_near_threshold(spark):
    texts = [
        "\n".join(f"on {n_sites} sites" for n_sites in range(site + 1, 601))
        for site in range(600)
    ]
    docs_df = table(
        spark,
        "documents",
        [(site, text, None, f"site {site}") for site, text in enumerate(texts)],
    )
    estimated_df = build_line_sketches(docs_df, sketch_bits=7).filter(
        F.hll_sketch_estimate("sites") >= 250
    )
    expected_df = spark.range(250, 601).select(
        F.xxhash64(F.format_string("on %d sites", "id"))
    )
    assert estimated_df.count() != expected_df.count()
    assert_same_rows(
        find_boilerplate_lines(docs_df, min_sites=250, sketch_bits=7).select("line"),
        expected_df,
    )
