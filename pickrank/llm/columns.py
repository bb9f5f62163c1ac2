"""String and array column expressions that scale near-linearly with row size."""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_UTF32_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def or_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark would otherwise recompute it per reference and array element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute running totals of a null-free array. Uses stride doubling, since appending one at a time is quadratic."""

    def scan_step(totals: Column, stride: Column) -> Column:
        return F.transform(
            totals,
            lambda total, i: F.coalesce(
                combine(F.get(totals, i - stride), total), total
            ),
        )

    def scan(initial: Column) -> Column:
        levels = F.sequence(F.lit(0), F.log2(F.size(initial) + 1).cast("int"))
        return F.aggregate(
            F.transform(levels, lambda level: F.pow(2, level).cast("int")),
            initial,
            scan_step,
        )

    return let(values, scan)


def span(start: Column, end: Column) -> Column:
    """Build a half-open `[start, end)` span of zero-based code point offsets."""
    return F.struct(start.alias("start"), end.alias("end"))


def extract_substrings(text: Column, spans: Column) -> Column:
    """Extract the substring for each span. Fixed-width UTF-32 avoids rescanning `text` from the start each time."""

    def extract_span(utf32_text: Column, bounds: Column) -> Column:
        span_bytes = F.substring(
            utf32_text, bounds["start"] * 4 + 1, (bounds["end"] - bounds["start"]) * 4
        )
        # The decoder strips one leading BOM, so prepend one to preserve a U+FEFF that belongs to the text.
        return F.decode(F.concat(F.lit(_UTF32_BYTE_ORDER_MARK), span_bytes), "UTF-32")

    return let(
        F.encode(text, "UTF-32"),
        lambda utf32_text: F.transform(
            spans, lambda bounds: extract_span(utf32_text, bounds)
        ),
    )
