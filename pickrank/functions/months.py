"""Month helpers. Months are stored as `YYYY-MM` strings, which sort chronologically when valid."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Earliest month for which sites retain portfolios.
FIRST_MONTH = "2022-01"

# Only 120,000 strings match, so a DataFrame with a few rows per valid month stays small at any scale.
MONTH_PATTERN = "[0-9]{4}-(0[1-9]|1[0-2])"


def is_valid_month(month: Column) -> Column:
    """Return true for a well-formed `YYYY-MM` and false otherwise, never null."""
    return month.isNotNull() & month.rlike(rf"\A{MONTH_PATTERN}\z")


def month_of(timestamp: Column) -> Column:
    """Return the month of a date or `timestamp_ntz`, independent of the session time zone."""
    return F.substring(timestamp.cast("date").cast("string"), 1, 7)


def month_to_index(month: Column) -> Column:
    """Convert a valid month to the number of months since the start of year 0, for calendar arithmetic."""
    return (
        F.substring(month, 1, 4).try_cast("int") * 12
        + F.substring(month, 6, 2).try_cast("int")
        - 1
    )


def index_to_month(index: Column) -> Column:
    """Convert a month index to `YYYY-MM`; the inverse of `month_to_index`."""
    year = F.lpad(F.floor(index / 12).cast("string"), 4, "0")
    return F.concat(year, F.lit("-"), F.lpad((index % 12 + 1).cast("string"), 2, "0"))


def in_month_range(timestamp: Column, first_month: str, last_month: str) -> Column:
    """Check whether a `timestamp_ntz` is in the inclusive month range, in a form that allows predicate pushdown."""
    start, end = (
        F.lit(f"{month}-01").cast("timestamp_ntz")
        for month in (first_month, shift_month(last_month, 1))
    )
    return (timestamp >= start) & (timestamp < end)


def shift_month(month: str, offset: int) -> str:
    """Add `offset` months to `month`. The offset may be negative."""
    year, month_index = divmod(int(month[:4]) * 12 + int(month[5:]) - 1 + offset, 12)
    return f"{year:04d}-{month_index + 1:02d}"


def month_range(first_month: str, last_month: str) -> list[str]:
    """List the months from `first_month` to `last_month`, inclusive."""
    month_count = (
        (int(last_month[:4]) - int(first_month[:4])) * 12
        + int(last_month[5:])
        - int(first_month[5:])
        + 1
    )
    return [shift_month(first_month, offset) for offset in range(month_count)]
