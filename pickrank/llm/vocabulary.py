"""Build a distributed vocabulary and encode texts as token IDs.

The vocabulary grows with the corpus, so it is stored in a DataFrame. Only the most frequent words, which
would be hot join keys, are broadcast; the rest are resolved with a shuffle join. The broadcast threshold
does not affect the result.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pickrank.llm.batches import map_texts, word_hashes
from pickrank.plans.lineage import materialize, materialize_result
from pickrank.plans.ordering import with_row_number

UNKNOWN = 0
BROADCAST_WORDS = 1_000_000

_PACKED = np.dtype("<u4")
# Sentinel hash for the end-of-sequence (EOS) marker.
_END = 0


def hash_words_with_eos(text: bytes) -> np.ndarray:
    """Return the hash of each word in `text`, followed by the EOS marker."""
    return np.append(word_hashes(text).view(np.int64), _END)


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from word hashes to token IDs.

    `tokens` holds each `token` with its `word` hash and counts. `hot` is the `word` to `token` lookup
    table for the most frequent words, sorted by `word`.
    """

    tokens: DataFrame
    hot: pa.Table

    def tokenize(self, texts: DataFrame) -> DataFrame:
        """Encode rows of the corpus this vocabulary was built from, in the format `unpack_tokens` reads.

        `text` is replaced by the packed token IDs of the hot words, and `rare` lists the position and
        token ID of every other in-vocabulary word.
        """
        hot_hashes = self.hot["word"].to_numpy()
        hot_tokens = self.hot["token"].to_numpy().astype(_PACKED)

        def pack_tokens(text: bytes) -> tuple:
            hashes = hash_words_with_eos(text)
            hot_indices = np.minimum(
                np.searchsorted(hot_hashes, hashes), len(hot_hashes) - 1
            )
            tokens = hot_tokens[hot_indices]
            rare_positions = np.flatnonzero(hot_hashes[hot_indices] != hashes)
            tokens[rare_positions] = UNKNOWN
            return (
                tokens.tobytes(),
                rare_positions.astype(np.int32),
                hashes[rare_positions],
            )

        def encode_texts() -> DataFrame:
            packed = map_texts(
                texts, pack_tokens, "text BINARY, place ARRAY<INT>, word ARRAY<BIGINT>"
            )
            packed = materialize(
                packed.withColumn("row", F.monotonically_increasing_id())
            )
            rare_words = packed.select("row", F.inline(F.arrays_zip("place", "word")))
            matched = rare_words.join(
                self.tokens.select("word", "token").hint("merge"), "word"
            )
            rare_tokens = matched.groupBy("row").agg(
                F.collect_list(F.struct("place", "token")).alias("rare")
            )
            return (
                packed.drop("place", "word")
                .join(rare_tokens.hint("merge"), "row", "left")
                .drop("row")
            )

        return materialize_result(texts.sparkSession, encode_texts)


def build_vocabulary(counts: DataFrame, in_vocabulary: Column) -> Vocabulary:
    """Assign token IDs, from 1 by descending frequency, to EOS and each `word` that satisfies `in_vocabulary`.

    `counts` has one row per hash from `hash_words_with_eos` and any number of count columns. The `UNKNOWN`
    token has a null word and the summed counts of all out-of-vocabulary words.
    """
    count_cols = counts.drop("word").columns
    sort_order = [sum(map(F.col, count_cols)).desc(), F.col("word")]
    is_known = in_vocabulary | (F.col("word") == _END)
    unknown = counts.filter(~is_known).agg(
        F.lit(UNKNOWN).alias("token"), *(F.sum(name).alias(name) for name in count_cols)
    )
    known = with_row_number(counts.filter(is_known), sort_order, "token")
    tokens = materialize(known.unionByName(unknown, allowMissingColumns=True))

    hot_words = counts.orderBy(*sort_order).limit(BROADCAST_WORDS).select("word")
    hot_words = hot_words.join(
        F.broadcast(tokens.filter(F.col("token") <= BROADCAST_WORDS)), "word", "left"
    )
    return Vocabulary(
        tokens,
        hot_words.select("word", "token").fillna(UNKNOWN).toArrow().sort_by("word"),
    )


def unpack_tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token IDs of a batch of tokenized texts, and the token count of each text."""
    tokens = np.frombuffer(b"".join(batch["text"].to_pylist()), _PACKED).astype(
        np.int64
    )
    lengths = pc.binary_length(batch["text"]).to_numpy() // _PACKED.itemsize
    offsets = (np.cumsum(lengths) - lengths).repeat(
        batch["rare"].value_lengths().fill_null(0).to_numpy()
    )
    rare_tokens = batch["rare"].flatten()
    tokens[offsets + rare_tokens.field("place").to_numpy()] = rare_tokens.field(
        "token"
    ).to_numpy()
    return tokens, lengths
