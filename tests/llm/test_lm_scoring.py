"""Test that cross-entropy scores match reference bigram models and separate in-domain from out-of-domain text."""

import math
import zlib
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from pickrank.llm import lm_scoring, vocabulary
from pickrank.llm.queries import target_likeness
from tests.helpers import assert_same_rows, collect_rows, read_table_rows
from tests.llm.made_up import generate_text, table, with_clashing_columns


def reference_scores(target, docs):
    def tokenize(text):
        return (text or "").encode().lower().split()

    def assign_fold(text):
        return zlib.crc32((text or "").encode()) % 2

    vocab = {
        word
        for word, n in Counter(
            word for _, text in target for word in tokenize(text)
        ).items()
        if n > 1
    }

    def extract_bigrams(text):
        return list(
            pairwise(
                [
                    "end",
                    *(word if word in vocab else "unknown" for word in tokenize(text)),
                    "end",
                ]
            )
        )

    def get_fold_bigrams(corpus, fold):
        return [
            pair
            for _, text in corpus
            if assign_fold(text) == fold
            for pair in extract_bigrams(text)
        ]

    def fit_model(corpus, fold):
        bigrams = get_fold_bigrams(corpus, fold)
        prior = lm_scoring.PRIOR_TOKENS
        scale = len(get_fold_bigrams(target, fold)) / len(bigrams)
        bigram_counts = Counter(bigrams)
        context_counts = Counter(a for a, _ in bigrams)
        token_counts = Counter(b for _, b in bigrams)

        def loss(context, token):
            unigram_prob = (scale * token_counts[token] + 1) / (
                scale * len(bigrams) + len(vocab) + 2
            )
            return -math.log2(
                (scale * bigram_counts[context, token] + prior * unigram_prob)
                / (scale * context_counts[context] + prior)
            )

        return loss

    models = [
        [fit_model(corpus, 1 - fold) for corpus in (target, docs)] for fold in (0, 1)
    ]
    losses = defaultdict(list)
    for doc_id, text in docs:
        losses[doc_id] += [
            [loss(*pair) for loss in models[assign_fold(text)]]
            for pair in extract_bigrams(text)
        ]
    for doc_id, doc_losses in losses.items():
        target_entropy, background_entropy = np.mean(doc_losses, axis=0).tolist()
        yield doc_id, len(
            doc_losses
        ), target_entropy, background_entropy, target_entropy - background_entropy


def scores(spark, target, docs):
    target, docs = (
        with_clashing_columns(table(spark, "documents", rows))
        for rows in (target, docs)
    )
    return collect_rows(lm_scoring.cross_entropy_difference(docs, target))


@pytest.mark.parametrize(("words", "counts"), [(10**6, 0), (120, 50), (1, 10**6)])
def test_edge_case_rows_match_reference_across_broadcast_limits(
    spark, monkeypatch, words, counts
):
    monkeypatch.setattr(vocabulary, "BROADCAST_WORDS", words)
    monkeypatch.setattr(lm_scoring, "BROADCAST_COUNTS", counts)
    target = [(doc_id, generate_text(doc_id, 200)) for doc_id in range(20)] + [
        (None, None)
    ]
    docs = target[:10] + [
        (doc_id, generate_text(doc_id, 80, "de")) for doc_id in range(20, 40)
    ]
    docs += [
        (40, None),
        (41, ""),
        (42, "THEthe er"),
        (42, "THEthe er"),
        (None, "a"),
        (None, "b"),
    ]
    docs += [(43, generate_text(0, 50_000))]
    assert_same_rows(scores(spark, target, docs), reference_scores(target, docs))


def test_retains_all_words_when_vocabulary_exceeds_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(vocabulary, "BROADCAST_WORDS", 70_000)
    words = [f"w{i}" for i in range(lm_scoring.BROADCAST_COUNTS + 5_000)]
    texts = [
        " ".join(words[max(start, 0) : start + 900])
        for start in range(-600, len(words), 300)
    ]
    docs = list(enumerate([*texts, generate_text(1), None]))
    in_target = F.when(F.col("doc_id") < len(texts), True)
    result_df = lm_scoring.cross_entropy_difference(
        with_clashing_columns(table(spark, "documents", docs)), in_target
    )
    assert_same_rows(result_df, reference_scores(docs[: len(texts)], docs))


def test_empty_input_returns_no_rows(spark):
    assert scores(spark, [], []) == []


def test_unseen_in_domain_texts_score_lower(spark):
    docs = [
        (doc_id, generate_text(doc_id, 200, "de" if doc_id % 2 else "en"))
        for doc_id in range(60)
    ]
    actual = scores(
        spark, [(0, generate_text(f"target {n}", 300)) for n in range(30)], docs
    )
    assert max(row[-1] for row in actual if row[0] % 2 == 0) < min(
        row[-1] for row in actual if row[0] % 2
    )


def test_scores_are_zero_when_target_is_empty(spark):
    assert {
        row[-1]
        for row in scores(
            spark, [], [(doc_id, generate_text(doc_id)) for doc_id in range(5)]
        )
    } == {0}


def test_high_quality_sample_documents_score_lower(spark, folders):
    score_by_id = {
        row[0]: row[-1]
        for row in collect_rows(target_likeness(spark, folders["sf0.01"]))
    }
    labels = read_table_rows(folders["sf0.01"], "labels")
    bad_scores, good_scores = (
        np.array(
            [score_by_id[doc_id] for doc_id, label, _ in labels if label == class_id]
        )
        for class_id in (0, 1)
    )
    assert len(score_by_id) == len(read_table_rows(folders["sf0.01"], "documents"))
    assert (good_scores[:, None] < bad_scores).mean() > 0.8
