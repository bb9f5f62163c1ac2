"""Validation and normalization of broker names and tickers."""

from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from pickrank.functions.labels import UNKNOWN_BROKER
from pickrank.functions.markup import collapse_spaces

TICKER_PATTERN = "[A-Z]{4,5}[0-9]{1,2}"


def is_known_broker(broker: Column) -> Column:
    """Return false for null, empty and placeholder names, each of which can represent many brokers."""
    return broker.isNotNull() & ~broker.isin("", UNKNOWN_BROKER)


def is_ticker(ticker: Column) -> Column:
    """Return true for 4-5 uppercase letters followed by 1-2 digits and false otherwise, never null."""
    return ticker.isNotNull() & ticker.rlike(rf"\A{TICKER_PATTERN}\z")


def normalize_ticker(ticker: Column) -> Column:
    """Uppercase a ticker and strip non-alphanumeric characters and the odd-lot `F` suffix."""
    cleaned = F.translate(
        F.regexp_replace(ticker, "[^A-Za-z0-9]+", ""), ascii_lowercase, ascii_uppercase
    )
    return F.when(is_ticker(ticker), ticker).otherwise(
        F.regexp_replace(cleaned, r"(?<=[0-9])F\z", "")
    )


def normalize_broker(broker: Column) -> Column:
    """Lowercase a broker name, strip accents and collapse whitespace.

    Spark has no Unicode decomposition, so this runs in Python, once per distinct name in each Arrow batch.
    """

    def normalize_batch(names: pa.Array) -> pa.Array:
        encoded = names.dictionary_encode()
        unaccented = pc.replace_substring_regex(
            pc.utf8_normalize(encoded.dictionary, "NFD"), r"\pM", ""
        )
        normalized = pa.array(
            [collapse_spaces(name.lower()) for name in unaccented.to_pylist()],
            pa.string(),
        )
        return normalized.take(encoded.indices)

    return F.arrow_udf(normalize_batch, "string")(broker)
