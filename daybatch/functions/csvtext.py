"""Splitting one RFC-4180 record held as a string into its fields, JVM-side.

A field is either quoted (``"..."`` with ``""`` standing for one quote, commas and line
breaks allowed inside) or a run of characters up to the next comma.  The record is
scanned once by ``regexp_extract_all``; quoted fields are then unwrapped by
``transform``.  Fields are never trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field per match: a position at the record start or right after a comma, then a
# quoted field or an unquoted run.  The possessive loop needs no stack, so a quoted field may
# be of any length.  Text after a closing quote belongs to the field, and a quote that is
# never closed holds the rest of the record.
_FIELD = r'(?<=^|,)("(?:[^"]|"")*+(?:"[^,]*|\z)|[^,]*)'
_QUOTED = r'(?s)^"((?:[^"]|"")*+)"?(.*)\z'


def quote_parity(line: Column) -> Column:
    """1 when the text holds an odd number of double quotes, else 0.

    Doubled quotes inside a quoted field count twice, so the running parity over the
    lines of a file says whether a line break falls inside a quoted field.
    """
    quotes = F.length(line) - F.length(F.regexp_replace(line, '"', ""))
    return (quotes % 2).cast("int")


def split_record(record: Column) -> Column:
    """array<string> of the record's fields, quotes removed."""
    raw = F.regexp_extract_all(record, F.lit(_FIELD), 1)
    return F.transform(
        raw,
        lambda f: F.when(
            f.startswith('"'),
            F.concat(
                F.replace(F.regexp_extract(f, _QUOTED, 1), F.lit('""'), F.lit('"')), F.regexp_extract(f, _QUOTED, 2)
            ),
        ).otherwise(f),
    )
