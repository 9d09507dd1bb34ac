"""Parsing event-time text to UTC timestamps, one value at a time, as JVM expressions.

The feeds mix several spellings of one instant.  The ISO-8601 rule accepts a calendar
date ``yyyy-MM-dd``, optionally followed by ``T`` or one space and ``HH:mm``,
``HH:mm:ss`` or ``HH:mm:ss.f`` (1-9 fraction digits, truncated to microseconds),
optionally followed by ``Z`` or an offset ``+HH:mm`` / ``-HH:mm``.  A value without a
zone is UTC.  Everything else (invalid calendar dates, bare times, US-style dates, junk,
empty, null) becomes null; the row is kept by the caller.

Each value is matched against one regular expression, completed by the seconds and the
zone that it lacks, and cast to a timestamp, which rejects impossible dates.  Casts are
several times faster than parsing with a pattern.  No Python runs per row, and the result
does not depend on the session time zone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_8601_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}"
    r"(?:[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?(?:Z|[+-]\d{2}:\d{2})?)?\z"
)
# Java's \s: blank, tab, line feed, vertical tab, form feed, carriage return.
_OUTER_SPACE = " \t\n\u000b\f\r"


def strip_outer_space(c: Column) -> Column:
    """Remove leading and trailing white space (blanks, tabs, line breaks)."""
    return F.btrim(c, F.lit(_OUTER_SPACE))


def iso_shape(text: Column) -> Column:
    """True when the (already stripped) text has the ISO-8601 shape the parser accepts."""
    return text.rlike(ISO_8601_PATTERN)


def parse_iso_utc(c: Column) -> Column:
    """ISO-8601 text to a UTC timestamp, null when the value does not parse."""
    text = strip_outer_space(c)
    # yyyy-MM-ddTHH:mm has 16 characters.  A sign six from the end begins an offset.
    timed = F.when(F.substring(text, 17, 1) == ":", text).otherwise(
        F.concat(F.substring(text, 1, 16), F.lit(":00"), F.substring(text, 17, 6))
    )
    zoned = F.endswith(text, F.lit("Z")) | F.substring(text, -6, 1).isin("+", "-")
    complete = (
        F.when(F.length(text) == 10, F.concat(text, F.lit(" 00:00:00Z")))
        .when(zoned, timed)
        .otherwise(F.concat(timed, F.lit("Z")))
    )
    return F.when(iso_shape(text), complete.try_cast("timestamp"))


def parse_with_format_utc(c: Column, fmt: str) -> Column:
    """Whole-value parse with a Spark datetime pattern; the wall time is taken as UTC."""
    text = strip_outer_space(c)
    return F.try_to_timestamp(F.concat(text, F.lit("@+0000")), F.lit(fmt + "'@'xx"))


def parse_utc(c: Column, extra_formats: Sequence[str] = ()) -> Column:
    """ISO-8601 first, then each extra pattern in order; null if none parses."""
    attempts = [parse_iso_utc(c)] + [parse_with_format_utc(c, f) for f in extra_formats]
    return attempts[0] if len(attempts) == 1 else F.coalesce(*attempts)


def time_shape(c: Column) -> Column:
    """The text with every ASCII digit replaced by ``9``: a cheap format fingerprint."""
    return F.regexp_replace(c, "[0-9]", "9")
