"""Helpers for portfolio page URLs and HTTP status codes.

A site's base URL serves the current month. Past months are at `<base>/historico/<month>/<year>`.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

HISTORY_SEGMENT = "/historico/"

_HISTORY_SUFFIX_PATTERN = rf"{HISTORY_SEGMENT}(0?[1-9]|1[0-2])/([0-9]{{4}})\z"


def strip_trailing_slashes(url: Column) -> Column:
    """Strip trailing slashes to normalize site URLs for comparison."""
    return F.rtrim(url, F.lit("/"))


def history_url(base_url: Column, month: Column) -> Column:
    """Build a site's history URL for `month`. Sites expect the month number without zero padding."""
    month_number = F.ltrim(F.substring(month, 6, 2), F.lit("0"))
    suffix = F.concat(
        F.lit(HISTORY_SEGMENT), month_number, F.lit("/"), F.substring(month, 1, 4)
    )
    return F.concat(strip_trailing_slashes(base_url), suffix)


def history_month(url: Column) -> Column:
    """Extract the month from a history URL, or return null if it has no valid history suffix."""
    month_number = F.lpad(F.regexp_extract(url, _HISTORY_SUFFIX_PATTERN, 1), 2, "0")
    return F.when(
        url.rlike(_HISTORY_SUFFIX_PATTERN),
        F.concat(F.right(url, F.lit(4)), F.lit("-"), month_number),
    )


def site_of(url: Column) -> Column:
    """Strip the history suffix from a URL, if present."""
    return F.regexp_replace(url, _HISTORY_SUFFIX_PATTERN, "")


def host_of(url: Column) -> Column:
    """Extract the text between the first `://` and the next slash; empty if the URL has no scheme."""
    return F.regexp_extract(url, "://([^/]*)", 1)


def is_http_error(status: Column) -> Column:
    """Return true for 4xx and 5xx status codes, or null if there was no response."""
    return status.between(400, 599)
