"""Column-name standardization.

A name is stripped of outer white space, every run of characters other than Unicode
letters, digits and ``_`` becomes one ``_``, repeated ``_`` collapse, and the result is
lower-cased.  camelCase is not split and edge underscores stay, so ``Amount (USD)``
becomes ``amount_usd_``.  The rule is idempotent.

Two forms exist: a Python function for a DataFrame's own column names (metadata held by
the driver) and a Spark expression for header names that arrive as data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

try:
    import regex as _re

    _NON_WORD = _re.compile(r"[^\p{L}\p{N}_]+")
except ImportError:  # the standard module's \w is close enough without the regex package
    import re as _re

    _NON_WORD = _re.compile(r"[^\w]+")

_UNDERSCORES = _re.compile(r"_{2,}")

# Java regex for the same character classes, applied to header names held in columns.
_JAVA_NON_WORD = r"[^\p{L}\p{N}_]+"
# Every character that counts as white space when a name is stripped (the characters
# for which Python's ``str.isspace`` holds), so both forms strip the same characters.
WHITESPACE = "".join(chr(c) for c in range(0x3001) if chr(c).isspace())


class ColumnCollisionError(ValueError):
    """Two columns standardize to the same name."""


def standardize_name(name: str) -> str:
    stripped = str(name).strip()
    single = _NON_WORD.sub("_", stripped)
    return _UNDERSCORES.sub("_", single).lower()


def standardize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its standardized form; raise if two names collide."""
    new_names = [standardize_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for old, new in zip(df.columns, new_names):
        if new in seen:
            raise ColumnCollisionError(
                f"columns {seen[new]!r} and {old!r} both standardize to {new!r}"
            )
        seen[new] = old
    return df.toDF(*new_names)


def standardize_name_col(c: Column) -> Column:
    """The same rule as a JVM expression over a string column."""
    stripped = F.btrim(c, F.lit(WHITESPACE))
    single = F.regexp_replace(stripped, _JAVA_NON_WORD, "_")
    return F.lower(F.regexp_replace(single, "_{2,}", "_"))
