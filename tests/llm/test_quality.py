"""Test that the attention network learns passage importance from document-level labels."""

import zlib

import numpy as np
import pytest

from pickrank.llm import attention, quality
from pickrank.llm.queries import quality_scores
from tests.helpers import assert_same_rows, collect_rows, read_table_rows
from tests.llm.made_up import generate_text, table, with_clashing_columns, write_tables


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = attention.fit_attention([], np.array([]), features=5).weights
    weights = {
        name: rng.normal(0, 0.3, value.shape) for name, value in initial_weights.items()
    }
    instances = rng.normal(size=(9, 5))
    bag_sizes = np.array([1, 3, 5])
    labels = np.array([1, 0, 1])

    def loss(name, delta):
        scores = attention.forward(
            weights | {name: weights[name] + delta}, instances, bag_sizes
        ).scores
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in attention.gradients(
        weights, instances, bag_sizes, labels
    ).items():
        delta = rng.normal(0, 1e-6, gradient.shape)
        assert loss(name, delta) - loss(name, -delta) == pytest.approx(
            2 * (gradient * delta).sum(), rel=1e-4
        )


def test_attention_identifies_single_spam_passage(spark):
    def generate_document(doc_id):
        passages = [generate_text((doc_id, i), quality.PASSAGE_WORDS) for i in range(8)]
        if doc_id % 2:
            # Replace one passage with synthetic spam.
            passages[doc_id % 7] = " ".join(
                f"{word.upper()}$$$" for word in passages[0].split()
            )
        return "\n".join(passages)

    docs_df = table(
        spark,
        "documents",
        [(doc_id, generate_document(doc_id)) for doc_id in range(240)],
    )
    model = quality.fit_quality_model(
        docs_df, table(spark, "labels", [(n, 1 - n % 2) for n in range(200)])
    )
    for doc_id, score, n_passages, key_passage, _ in collect_rows(
        quality.score_quality(docs_df.filter("doc_id >= 200"), model)
    ):
        assert n_passages == 8
        assert (
            (score < 0.2 and key_passage == doc_id % 7) if doc_id % 2 else score > 0.8
        )


@pytest.mark.parametrize(
    "labels",
    [[], [(1, 1)], [(1, 1), (1, 0), (2, None), (None, 0), (3, 1), (4, 1), (9, 0)]],
)
def test_handles_edge_case_rows(spark, labels):
    docs = [
        (1, None),
        (2, ""),
        (2, " \n"),
        (3, "a"),
        (3, "a"),
        (None, "📈 b"),
        (4, "word " * 640_000),
    ]
    docs_df = with_clashing_columns(table(spark, "documents", docs))
    actual = collect_rows(
        quality.score_quality(
            docs_df, quality.fit_quality_model(docs_df, table(spark, "labels", labels))
        )
    )
    assert_same_rows(
        [(row[0], row[2]) for row in actual],
        [(n, 10_000 if n == 4 else 1) for n, _ in docs],
    )
    assert all(0 <= row[1] <= 1 if labels else row[1] == 0.5 for row in actual)


def test_classifies_held_out_documents_without_label_leakage(spark, folders, tmp_path):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 5 == 0

    docs, labels = (
        read_table_rows(folders["sf0.01"], name) for name in ("documents", "labels")
    )
    result_by_id = {
        row[0]: row for row in collect_rows(quality_scores(spark, folders["sf0.01"]))
    }
    assert [(row[0], is_held_out(row[0])) for row in docs] == [
        result_by_id[row[0]][:2] for row in docs
    ]
    assert (
        np.mean(
            [
                result_by_id[doc_id][3] == label
                for doc_id, label, _ in labels
                if is_held_out(doc_id)
            ]
        )
        > 0.95
    )

    flipped_labels = [
        (doc_id, label ^ is_held_out(doc_id)) for doc_id, label, _ in labels
    ]
    text_only_folder = write_tables(
        tmp_path, documents=[row[:2] for row in reversed(docs)], labels=flipped_labels
    )
    assert_same_rows(quality_scores(spark, text_only_folder), result_by_id.values())
