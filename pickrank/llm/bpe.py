"""Byte-level BPE encoding and decoding as a tree reduction.

Token lists form a monoid: `join(encode(a), encode(b))` equals `encode(a + b)`, and the empty list is
the identity. A text can therefore be split anywhere, even mid-word, and its halves encoded independently
and joined. The lower levels of the tree run within a task; long texts are split into blocks that are
encoded by separate tasks and joined in a group-by.

A join re-encodes a window of tokens around the split point, expanding it until both boundaries are
stable. Tokens beyond a stable boundary are provably unchanged, for one of two reasons:

* The split pattern always splits there regardless of context, and BPE merges never cross a split.
* The boundary is well inside a run of one character class, hence inside a single pattern match, and
  the window's token at that boundary is unchanged. A token list is the BPE encoding of its bytes if and
  only if each adjacent pair is the encoding of its own bytes (Berglund and van der Merwe,
  "Formalizing BPE Tokenization", 2023), and the pair spanning the boundary already satisfied this.
"""

import base64
import os
import unicodedata
from collections.abc import Sequence
from functools import reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pickrank.llm.batches import map_texts
from pickrank.llm.columns import or_empty

# The stable-boundary rules are derived from this pattern, so it is not configurable.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
RANKS_FILE = "byte_bpe_50k.tiktoken"
LEAF_CHARS = 2048
BLOCK_CHARS = 65_536

# A contraction consumes at most two letters from a run, and a word at most one space.
_RUN_MARGIN = 3
_LONGEST_WINDOW = 131_072

# Supported output columns: token IDs; the IDs packed as little-endian uint32, the training shard
# format; and the decoded bytes, for round-trip validation.
OUTPUTS = {
    "token_ids": ("ARRAY<INT>", lambda tokenizer, ids: np.array(ids, np.int32)),
    "packed_ids": ("BINARY", lambda tokenizer, ids: np.array(ids, "<u4").tobytes()),
    "decoded": ("BINARY", lambda tokenizer, ids: tokenizer.decode(ids)),
}


def _character_class(character: str) -> str | None:
    """Classify a character as letter, number, space or other.

    Returns None for an unassigned code point, which another Unicode version may define.
    """
    category = unicodedata.category(character)
    if category[0] == "Z" or character in "\t\n\v\f\r\x85":
        return "space"
    return (
        None
        if category == "Cn"
        else {"L": "letter", "N": "number"}.get(category[0], "other")
    )


class Tokenizer:
    """A byte-level BPE tokenizer built from trained merge ranks. Its token lists form a monoid under `join`."""

    def __init__(self, ranks: dict[bytes, int], leaf_chars: int = LEAF_CHARS):
        self._leaves = tiktoken.Encoding(
            "leaves", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._leaf_chars = leaf_chars

    def encode(self, text: str) -> list[int]:
        """Encode text as token IDs. Special token strings are treated as ordinary text."""
        offsets = range(0, len(text), self._leaf_chars)
        return self.join_all(
            [
                self._leaves.encode_ordinary(text[offset : offset + self._leaf_chars])
                for offset in offsets
            ]
        )

    def decode(self, ids: list[int]) -> bytes:
        """Decode token IDs to bytes, which may end in an incomplete UTF-8 sequence."""
        if len(ids) <= self._leaf_chars:
            return self._leaves.decode_bytes(ids)
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])

    def join_all(self, parts: Sequence[list[int]]) -> list[int]:
        """Join the token lists of consecutive chunks into the encoding of the full text."""
        if len(parts) <= 1:
            return parts[0] if parts else []
        middle = len(parts) // 2
        return self.join(self.join_all(parts[:middle]), self.join_all(parts[middle:]))

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """Join the token lists of two texts into the encoding of their concatenation."""
        return self._join(left, right, self._encode_window)

    def _join(self, left: list[int], right: list[int], encode) -> list[int]:
        if not left or not right:
            return left or right
        start, end = len(left) - 1, 1
        while True:
            start, left_is_split = self._next_edge(left, start, -1)
            end, right_is_split = self._next_edge(right, end, 1)
            window = encode(
                self._leaves.decode_bytes(left[start:] + right[:end]).decode()
            )
            left_stable = left_is_split or window[0] == left[start]
            right_stable = right_is_split or window[-1] == right[end - 1]
            if left_stable and right_stable:
                return left[:start] + window + right[end:]
            start = start if left_stable else max(2 * start - len(left), 0)
            end = end if right_stable else min(2 * end, len(right))

    def _encode_window(self, text: str) -> list[int]:
        """Encode a window in chunks, since it may span a repeated-character run too long for the regex engine."""
        encode = self._leaves.encode_ordinary
        parts = (
            encode(text[offset : offset + _LONGEST_WINDOW])
            for offset in range(0, len(text), _LONGEST_WINDOW)
        )
        return reduce(lambda left, right: self._join(left, right, encode), parts)

    def _next_edge(self, ids: list[int], index: int, step: int) -> tuple[int, bool]:
        """Return the first potentially stable token boundary from `index`, and whether the pattern splits there."""
        context_size = 4 * _RUN_MARGIN
        while 0 < index < len(ids):
            next_bytes = self._leaves.decode_bytes(ids[index : index + context_size])
            if next_bytes[0] & 0xC0 != 0x80:
                before = self._leaves.decode_bytes(
                    ids[max(index - context_size, 0) : index]
                ).decode(errors="ignore")
                after = next_bytes.decode(errors="ignore")
                prev_class = _character_class(before[-1])
                next_class = _character_class(after[0])
                if (
                    prev_class
                    and next_class
                    and prev_class not in (next_class, "space")
                    and (before[-1], next_class) != ("'", "letter")
                ):
                    return index, True
                context = before[-_RUN_MARGIN:] + after[:_RUN_MARGIN]
                if (
                    prev_class
                    and [*map(_character_class, context)]
                    == [prev_class] * 2 * _RUN_MARGIN
                ):
                    return index, False
            index += step
        return index, True


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read merge ranks from a `.tiktoken` file, defaulting to `RANKS_FILE` in `$TOKENIZER_DIR`."""
    lines = (
        Path(path or Path(os.environ["TOKENIZER_DIR"], RANKS_FILE))
        .read_bytes()
        .splitlines()
    )
    return {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, filter(None, lines))
    }


def encode_texts(
    docs: DataFrame,
    tokenizer: Tokenizer,
    carry: Sequence[str] = ("doc_id",),
    outputs: Sequence[str] = ("token_ids",),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Tokenize each row's `text`, returning the passthrough columns in `carry` and the selected `OUTPUTS`.

    Only texts longer than `block_chars` characters are shuffled; the result is the same either way.
    Null or empty text yields no tokens, and invalid UTF-8 is replaced with U+FFFD. Duplicate rows and
    null IDs are preserved, empty input produces empty output, and other columns are ignored.
    """
    texts = docs.select(
        F.struct(*carry).alias("carried"),
        F.make_valid_utf8(or_empty("text")).alias("text"),
    )
    is_single_block = F.length("text") <= block_chars
    result_ddl = ", ".join(f"{name} {OUTPUTS[name][0]}" for name in outputs)

    def build_outputs(ids: list[int]) -> tuple:
        return tuple(OUTPUTS[name][1](tokenizer, ids) for name in outputs)

    def join_blocks(blocks: pa.Table) -> pa.Table:
        parts = [
            ids.values.to_numpy().tolist() for ids in blocks.sort_by("position")["ids"]
        ]
        values = [
            pa.array([value]) for value in build_outputs(tokenizer.join_all(parts))
        ]
        return pa.table(
            [blocks["carried"][:1], blocks["copies"][:1], *values],
            ["carried", "copies", *outputs],
        )

    long_texts = texts.filter(~is_single_block).withColumn(
        "version", F.sha2("text", 256)
    )
    exploded_blocks = F.posexplode(
        F.regexp_extract_all("text", F.lit(f"(?s).{{1,{block_chars}}}+"), 0)
    )
    # Collapsing duplicates into a count keeps one text per group, and the shuffle distributes blocks across tasks.
    blocks = (
        long_texts.select(
            "carried", "version", exploded_blocks.alias("position", "text")
        )
        .groupBy("carried", "version", "position", "text")
        .agg(F.count("*").alias("copies"))
    )
    blocks = map_texts(blocks, lambda text: (tokenizer.encode(text),), "ids ARRAY<INT>")
    schema = StructType(
        [*blocks.select("carried", "copies").schema, *StructType.fromDDL(result_ddl)]
    )
    joined = blocks.groupBy("carried", "version").applyInArrow(join_blocks, schema)
    long_encoded = joined.withColumn(
        "copies", F.explode(F.sequence(F.lit(1), "copies"))
    ).drop("copies")
    short_encoded = map_texts(
        texts.filter(is_single_block),
        lambda text: build_outputs(tokenizer.encode(text)),
        result_ddl,
    )
    return short_encoded.unionByName(long_encoded).select("carried.*", *outputs)


def decoded_bytes(token_ids: Column, tokenizer: Tokenizer) -> Column:
    """Decode a column of token ID arrays to bytes, preserving nulls."""

    @F.arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        texts = (
            tokenizer.decode(ids.values.to_numpy().tolist()) if ids.is_valid else None
            for ids in id_lists
        )
        return pa.array(texts, pa.binary())

    return decode(token_ids)
