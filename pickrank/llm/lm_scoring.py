"""Score documents by the cross-entropy difference between a target and a background language model.

See Moore and Lewis, "Intelligent Selection of Language Model Training Data" (2010). Both are word
bigram models with the same vocabulary and smoothing, and the background counts are scaled to the
size of the target corpus, so that any difference in loss comes from the training data alone.

Scoring a text with a model trained on it would let memorization mask that difference. Texts are therefore
split into two folds by content hash. Both folds are counted, and each text is scored with the other fold's counts.

Vocabulary size and bigram count are unbounded. To avoid skew, the most frequent bigrams (hot keys) are
aggregated and broadcast. All other bigram occurrences are shuffled once and counted within their partitions.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pickrank.llm.batches import split_batches, text_bytes
from pickrank.llm.vocabulary import build_vocabulary, unpack_tokens, hash_words_with_eos
from pickrank.plans.lineage import materialize

MIN_WORD_COUNT = 2
PRIOR_TOKENS = 200.0
# Broadcast the counts of up to this many words and this many bigrams.
BROADCAST_COUNTS = 100_000
TASK_TOKENS = 4_000_000

_MODELS = ("target", "background")
# One count column per model and fold. The `marks` bitmask has one bit for each, set if the text contributes to it.
_COUNTS = ("target_0", "target_1", "background_0", "background_1")
_HOT_REPEATS = 3
_COUNTING_BYTES = 8 << 20
_LISTING_BYTES = 1 << 20


def cross_entropy_difference(
    docs: DataFrame, target: DataFrame | Column, prior_tokens: float = PRIOR_TOKENS
) -> DataFrame:
    """Return `(doc_id, n_tokens, target_entropy, background_entropy, score)` for each document.

    The target model is trained on the `text` of `target`, and the background model on that of `docs`. If the
    target is a subset of `docs`, prefer passing it as a filter condition so that it is read only once.
    The vocabulary is every word seen at least twice in the target; other words map to a single unknown token.
    Bigram probabilities are smoothed towards unigram probabilities with weight `prior_tokens`. Entropies are
    in bits per token. `score` is `target_entropy - background_entropy`; lower means more similar to the target.

    Every text ends with an EOS token, so null or empty text has one token. Rows with the same id, including
    null, are scored as one document. A null condition is treated as false, and an empty target makes every
    score 0. Empty input produces empty output, and columns other than `doc_id` and `text` are ignored.
    """
    texts = _flag_texts(docs, target)
    in_vocabulary = F.col("target_0") + F.col("target_1") >= MIN_WORD_COUNT
    vocabulary = build_vocabulary(materialize(_count_words(texts)), in_vocabulary)
    vocab_size, *sums = vocabulary.tokens.agg(
        F.count("*"), *map(F.sum, _COUNTS)
    ).first()
    totals = {
        f"all_{name}": total or 0 for name, total in zip(_COUNTS, sums, strict=True)
    }

    n_tokens = max(
        totals[f"all_{model}_0"] + totals[f"all_{model}_1"] for model in _MODELS
    )
    n_partitions = max(
        math.ceil(n_tokens / TASK_TOKENS),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    bigrams = _join_bigram_counts(
        vocabulary.tokenize(texts), vocabulary.tokens, vocab_size, n_partitions
    )
    bigrams = bigrams.filter(
        _get_count_flag("background_0") + _get_count_flag("background_1") > 0
    )
    bigrams = bigrams.withColumns(
        {name: F.lit(total) for name, total in totals.items()}
    )
    losses = {
        model: F.sum(_bigram_loss(model, vocab_size, prior_tokens)) for model in _MODELS
    }
    entropies = [
        (loss / F.count("*")).alias(f"{model}_entropy")
        for model, loss in losses.items()
    ]
    scored = bigrams.groupBy("doc_id").agg(F.count("*").alias("n_tokens"), *entropies)
    return scored.withColumn(
        "score", F.col("target_entropy") - F.col("background_entropy")
    )


def _flag_texts(docs: DataFrame, target: DataFrame | Column) -> DataFrame:
    """Return `(doc_id, text, marks)` for both models' texts, where `marks` encodes model and fold membership."""

    def add_flags(df: DataFrame, doc_id: Column, **conditions: Column) -> DataFrame:
        bits = [
            F.when(condition, 1 << _COUNTS.index(f"{model}_0")).otherwise(0)
            for model, condition in conditions.items()
        ]
        df = df.select(
            doc_id.cast("long").alias("doc_id"), text_bytes(), sum(bits).alias("marks")
        )
        return df.withColumn("marks", F.expr("shiftleft(marks, int(crc32(text) % 2))"))

    if isinstance(target, Column):
        return add_flags(docs, F.col("doc_id"), target=target, background=F.lit(True))
    return add_flags(docs, F.col("doc_id"), background=F.lit(True)).union(
        add_flags(target, F.lit(None), target=F.lit(True))
    )


def _get_count_flag(count_col: str) -> Column:
    return F.getbit("marks", F.lit(_COUNTS.index(count_col)))


def _count_words(texts: DataFrame) -> DataFrame:
    """Count each `word` in the flagged texts, with one `_COUNTS` column per model and fold."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _COUNTING_BYTES):
            word_hashes = [
                hash_words_with_eos(text) for text in batch["text"].to_pylist()
            ]
            words, word_indices = np.unique(
                np.concatenate(word_hashes), return_inverse=True
            )
            flags = (
                batch["marks"]
                .to_numpy()
                .repeat([len(hashes) for hashes in word_hashes])
            )
            counts = [
                np.bincount(word_indices[flags >> bit & 1 > 0], minlength=len(words))
                for bit in range(len(_COUNTS))
            ]
            yield pa.record_batch([words, *counts], ["word", *_COUNTS])

    partial_counts = texts.mapInArrow(
        count_partition, ", ".join(f"{name} BIGINT" for name in ("word", *_COUNTS))
    )
    return partial_counts.groupBy("word").agg(
        *(F.sum(name).alias(name) for name in _COUNTS)
    )


def _join_bigram_counts(
    corpus: DataFrame, token_counts: DataFrame, size: int, tasks: int
) -> DataFrame:
    """Join each bigram occurrence in a tokenized corpus with the `_COUNTS` of the bigram and of its last word."""
    word_counts = token_counts.select(
        "token", *(F.col(name).alias(f"word_{name}") for name in _COUNTS)
    )
    last_word = F.col("bigram") % size
    is_common = F.col("token") <= BROADCAST_COUNTS
    bigrams = _explode_bigrams(corpus, size)
    hot_keys = F.broadcast(materialize(_find_hot_bigrams(corpus, size)))

    def add_window_counts(df: DataFrame, *keys: str) -> DataFrame:
        counts = {
            name: F.sum(_get_count_flag(name)).over(Window.partitionBy(*keys))
            for name in _COUNTS
        }
        return df.repartition(tasks, keys[0]).withColumns(counts)

    sums = [F.sum(_get_count_flag(name)).alias(name) for name in _COUNTS]
    hot_counts = (
        bigrams.join(hot_keys, "bigram", "left_semi")
        .groupBy("bigram")
        .agg(*sums)
        .withColumn("token", last_word)
    )
    hot_bigrams = bigrams.join(
        F.broadcast(materialize(hot_counts.join(word_counts.hint("merge"), "token"))),
        "bigram",
    )

    cold_bigrams = bigrams.join(hot_keys, "bigram", "left_anti").withColumn(
        "token", last_word
    )
    common_word_bigrams = add_window_counts(
        cold_bigrams.filter(is_common).drop("token"), "bigram"
    ).withColumn("token", last_word)
    common_word_bigrams = common_word_bigrams.join(
        F.broadcast(word_counts.filter(is_common)), "token"
    )
    # Rare words do not cause skew, so a single shuffle by word serves both the window counts and the join.
    rare_word_bigrams = add_window_counts(
        cold_bigrams.filter(~is_common), "token", "bigram"
    ).join(word_counts.hint("merge"), "token")
    return hot_bigrams.unionByName(common_word_bigrams).unionByName(rare_word_bigrams)


def _encode_bigrams(tokens: np.ndarray, size: int) -> np.ndarray:
    """Encode bigrams as `previous * size + token`. Expects complete, concatenated texts, so each starts after an EOS."""
    return np.roll(tokens, 1) * size + tokens


def _explode_bigrams(corpus: DataFrame, size: int) -> DataFrame:
    """Return `(doc_id, marks, bigram)` for each token in a tokenized corpus."""

    def explode_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _LISTING_BYTES):
            tokens, lengths = unpack_tokens(batch)
            metadata = batch.select(["doc_id", "marks"]).take(
                np.arange(len(lengths)).repeat(lengths)
            )
            yield pa.record_batch(
                [*metadata.columns, _encode_bigrams(tokens, size)],
                [*metadata.column_names, "bigram"],
            )

    return corpus.mapInArrow(
        explode_partition, "doc_id BIGINT, marks INT, bigram BIGINT"
    )


def _find_hot_bigrams(corpus: DataFrame, size: int) -> DataFrame:
    """Return the top `BROADCAST_COUNTS` bigrams by within-batch repeats. This affects only the join strategy."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            bigrams, counts = np.unique(
                _encode_bigrams(unpack_tokens(batch)[0], size), return_counts=True
            )
            is_frequent = counts >= _HOT_REPEATS
            yield pa.record_batch(
                {"bigram": bigrams[is_frequent], "n": counts[is_frequent]}
            )

    bigram_counts = (
        corpus.mapInArrow(count_partition, "bigram BIGINT, n BIGINT")
        .groupBy("bigram")
        .agg(F.sum("n").alias("n"))
    )
    return (
        bigram_counts.orderBy(F.desc("n"), "bigram")
        .limit(BROADCAST_COUNTS)
        .select("bigram")
    )


def _bigram_loss(model: str, size: int, prior_tokens: float) -> Column:
    """Return a bigram occurrence's contribution to its text's loss, in bits, using out-of-fold counts."""

    def get_out_of_fold_count(prefix: str) -> Column:
        count = F.when(
            _get_count_flag("background_0") == 1, F.col(f"{prefix}_1")
        ).otherwise(F.col(f"{prefix}_0"))
        return count.cast("double")

    scale = get_out_of_fold_count("all_target") / F.greatest(
        get_out_of_fold_count(f"all_{model}"), F.lit(1)
    )
    bigram_count, word_count, total_tokens = (
        get_out_of_fold_count(prefix + model) * scale
        for prefix in ("", "word_", "all_")
    )
    # The denominator would normally use the previous token's count. Each token in a text starts as many
    # bigrams as it ends, so using the current word's count gives the same total loss with a single lookup.
    return -F.log2(
        (bigram_count + prior_tokens * (word_count + 1) / (total_tokens + size))
        / (word_count + prior_tokens)
    )
