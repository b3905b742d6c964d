"""Parsing of the crawler's timestamp formats, and timestamp arithmetic.

Timestamps are timezone-naive (`timestamp_ntz`). Nothing here depends on a time zone, and
unparseable text returns null instead of raising an error.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    floor,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    translate,
    when,
)

# Years outside this range come from sentinel values such as 0000-00-00 and 9999-12-31.
MIN_YEAR = 1678
MAX_YEAR = 2261

SECONDS_PER_DAY = 86_400
DAYS_PER_YEAR = 365

# Supported formats: Y-M-D or Y/M/D with an optional time, YYYYMMDD, and a date embedded in text.
_DELIMITED_TIMESTAMP_PATTERN = (
    r"\A[0-9]{4}([-/])[0-9]{1,2}\1[0-9]{1,2}(?: [0-9]{2}:[0-9]{2}(?::[0-9]{2})?)?\z"
)
_COMPACT_DATE_PATTERN = r"\A([0-9]{4})([0-9]{2})([0-9]{2})\z"
_EMBEDDED_DATE_PATTERN = r"[0-9]{4}[年-][0-9]{1,2}[月-][0-9]{1,2}"

_MAX_LONG = 2**63 - 1


def timestamp_literal(value: date | str | None) -> Column:
    """Build a `timestamp_ntz` literal. `F.lit` on a datetime would use the system time zone."""
    return lit(None if value is None else str(value)).cast("timestamp_ntz")


def parse_timestamp(text: Column) -> Column:
    """Parse the entire string as a timestamp, returning null if it is invalid."""
    normalized = when(
        text.rlike(_DELIMITED_TIMESTAMP_PATTERN), replace(text, lit("/"), lit("-"))
    ).when(
        text.rlike(_COMPACT_DATE_PATTERN),
        regexp_replace(text, _COMPACT_DATE_PATTERN, "$1-$2-$3"),
    )
    return when(_starts_with_valid_year(text), normalized.try_cast("timestamp_ntz"))


def parse_timestamp_lenient(text: Column) -> Column:
    """Try `parse_timestamp`, then fall back to the first embedded date, as in 成立于2010年3月5日."""
    embedded = translate(regexp_extract(text, _EMBEDDED_DATE_PATTERN, 0), "年月", "--")
    fallback = when(
        _starts_with_valid_year(embedded), embedded.try_cast("timestamp_ntz")
    )
    return coalesce(parse_timestamp(text), fallback)


def whole_days_between(start: Column, end: Column) -> Column:
    """Count the 24-hour days from `start` to `end`, rounding down: minus one hour gives -1."""
    return floor((end - start).cast("long") / SECONDS_PER_DAY)


def to_recency_key(timestamp: Column) -> Column:
    """Return negated epoch seconds as a sort key: latest timestamps first, nulls last."""
    return coalesce(
        (timestamp_literal("1970-01-01") - timestamp).cast("long"), lit(_MAX_LONG)
    )


def from_recency_key(recency_key: Column) -> Column:
    """Convert a `to_recency_key` value back to a timestamp, with second precision."""
    timestamp = timestamp_literal("1970-01-01") - recency_key.cast("interval second")
    return when(recency_key != _MAX_LONG, timestamp)


def _starts_with_valid_year(text: Column) -> Column:
    return text.substr(1, 4).between(str(MIN_YEAR), str(MAX_YEAR))
