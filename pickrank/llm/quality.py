"""Document quality scoring with attention over passages.

Labels apply to whole documents, but quality problems are often confined to a small section. Each
document is therefore modelled as a bag of passages with their own features (multiple-instance learning),
and the attention network learns passage weights from the document labels. Scoring covers every passage
of every text, in one pass without a shuffle.
"""

import string

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pickrank.llm.attention import AttentionModel, fit_attention
from pickrank.llm.batches import ngram_hashes, map_texts, text_bytes, word_hashes
from pickrank.plans.joins import lookup_join
from pickrank.plans.lineage import materialize, short_lived_results

PASSAGE_WORDS = 64
MAX_TRAINING_DOCUMENTS = 6_000
MAX_TRAINING_PASSAGES = 50_000

# Byte classes, whitespace first. Unlisted ASCII bytes are symbols; non-ASCII bytes count as lowercase.
_BYTE_CLASSES = (
    " \t\v\f",
    "\r\n",
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".",
    ",;:'\"()-",
    "!?",
)
_NUM_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
_ASCII_TO_CLASS = {
    ord(character): class_id
    for class_id, characters in enumerate(_BYTE_CLASSES)
    for character in characters
}
_BYTE_TO_CLASS = np.uint8(
    [
        _ASCII_TO_CLASS.get(byte if byte < 128 else ord("a"), _NUM_BYTE_CLASSES - 1)
        for byte in range(256)
    ]
)
_WORD_LENGTH_BINS = np.array([2, 3, 4, 6, 8, 11, 16, 30])
_WORD_BUCKETS = 64
_NUM_REPETITION_FEATURES = 3
NUM_FEATURES = (
    _NUM_BYTE_CLASSES**2
    + len(_WORD_LENGTH_BINS)
    + 1
    + _WORD_BUCKETS
    + _NUM_REPETITION_FEATURES
)


def extract_passage_features(text: bytes) -> np.ndarray:
    """Split a text into equal-length passages and return a row of `NUM_FEATURES` features for each.

    The features are the relative frequencies of byte class bigrams, word lengths and hashed words, plus
    the repetition rates of consecutive words, words within the passage and 4-grams within the document.
    A text without words yields one row.
    """
    words = word_hashes(text)
    n_passages = max(-(-len(words) // PASSAGE_WORDS), 1)
    passage_ids = np.arange(len(words)) * n_passages // max(len(words), 1)
    classes = _BYTE_TO_CLASS[np.frombuffer(b"\n" + text + b"\n", np.uint8)]
    starts, ends = np.flatnonzero(np.diff(classes > 1)).reshape(-1, 2).T
    boundaries = starts[np.searchsorted(passage_ids, np.arange(1, n_passages))]
    byte_passage_ids = np.arange(n_passages).repeat(
        np.diff(boundaries, prepend=0, append=len(classes) - 1)
    )

    def compute_freqs(
        row_ids: np.ndarray, values: np.ndarray, n_bins: int
    ) -> np.ndarray:
        counts = np.bincount(
            row_ids * n_bins + values, minlength=n_passages * n_bins
        ).reshape(n_passages, n_bins)
        return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

    passage_word_keys = words + passage_ids.view(np.uint64)
    ngrams = ngram_hashes(words, 4)
    repeat_masks = (
        words[1:] == words[:-1],
        _duplicate_mask(passage_word_keys),
        _duplicate_mask(ngrams),
    )
    columns = [
        np.sqrt(
            compute_freqs(
                byte_passage_ids,
                classes[:-1] * _NUM_BYTE_CLASSES + classes[1:],
                _NUM_BYTE_CLASSES**2,
            )
        ),
        np.sqrt(
            compute_freqs(
                passage_ids,
                np.searchsorted(_WORD_LENGTH_BINS, ends - starts, "right"),
                len(_WORD_LENGTH_BINS) + 1,
            )
        ),
        compute_freqs(
            passage_ids, (words % _WORD_BUCKETS).view(np.int64), _WORD_BUCKETS
        ),
        *(
            compute_freqs(passage_ids[len(passage_ids) - len(mask) :], mask, 2)[:, 1:]
            for mask in repeat_masks
        ),
    ]
    return np.hstack(columns, dtype=np.float32)


def _duplicate_mask(values: np.ndarray) -> np.ndarray:
    is_duplicate = np.ones(len(values), bool)
    is_duplicate[np.unique(values, return_index=True)[1]] = False
    return is_duplicate


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_passages: int = MAX_TRAINING_PASSAGES,
) -> AttentionModel:
    """Train a model to predict `labels.quality` (0 or 1) from `docs.text`, joined on `doc_id`.

    Training samples whole documents by id hash, up to `max_documents` documents and `max_passages`
    passages in total. Documents exceeding a tenth of `max_passages` are excluded. Null labels and ids
    are ignored, conflicting labels resolve to the minimum, and duplicate ids use the text that sorts
    first. With no training examples, the model scores everything 0.5.
    """
    valid_labels = labels.filter(
        F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    sample_order = [F.xxhash64("doc_id"), F.col("doc_id")]

    def featurize(text: bytes) -> tuple:
        features = extract_passage_features(text)
        return len(features), features.ravel()

    with short_lived_results(docs.sparkSession):
        matched_labels = lookup_join(
            valid_labels, docs.select("doc_id").distinct(), ["doc_id"], "left_semi"
        )
        sample = materialize(matched_labels.orderBy(*sample_order).limit(max_documents))
        texts = docs.select("doc_id", text_bytes()).join(F.broadcast(sample), "doc_id")
        texts = texts.groupBy("doc_id", "quality").agg(F.min("text").alias("text"))
        bags = materialize(
            map_texts(texts, featurize, "passages BIGINT, features ARRAY<FLOAT>")
        )
        eligible_bags = bags.filter(F.col("passages") * 10 <= max_passages)
        running_totals = eligible_bags.select(
            "doc_id",
            F.sum("passages").over(Window.orderBy(*sample_order)).alias("so_far"),
        )
        within_budget = F.broadcast(
            running_totals.filter(F.col("so_far") <= max_passages)
        )
        examples = bags.join(within_budget, "doc_id", "left_semi").toArrow()

    order = np.argsort(examples["doc_id"].to_numpy())
    features = [
        examples["features"][i].values.to_numpy().reshape(-1, NUM_FEATURES)
        for i in order
    ]
    return fit_attention(features, examples["quality"].to_numpy()[order], NUM_FEATURES)


def score_quality(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """Score each row's `text` and return `(doc_id, score, n_passages, key_passage, key_attention)`.

    `score` is the probability of label 1. `key_passage` is the zero-based index of the first passage
    with the highest attention weight. Null or empty text is scored as a single empty passage.
    Duplicate rows and null ids are preserved, empty input gives empty output, and other columns
    are ignored.
    """

    def score_text(text: bytes) -> tuple:
        probability, attention = model.predict(extract_passage_features(text))
        return (
            probability,
            len(attention),
            int(attention.argmax()),
            float(attention.max()),
        )

    schema = "score DOUBLE, n_passages BIGINT, key_passage BIGINT, key_attention DOUBLE"
    return map_texts(docs.select("doc_id", text_bytes()), score_text, schema)
