"""Per-value conversions for text fields and floating-point columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from daybatch.config import MISSING_TOKENS

WHOLE_NUMBER = r"^[+-]?[0-9]+\z"
# A plain decimal, optionally with an exponent: 12, -3.5, .5, 7., 1e3, 2.5E-2.
DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def null_tokens(c: Column, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """Null when the field text is one of the missing-value tokens."""
    return F.when(~c.isin(list(tokens)), c)


def to_long(c: Column) -> Column:
    """Whole-number text to bigint; anything else (and overflow) to null."""
    text = F.trim(c)
    return F.when(text.rlike(WHOLE_NUMBER), text.try_cast("bigint"))


def to_double(c: Column) -> Column:
    """Decimal or exponent text to double; ``1,234.50`` or ``12.5 USD`` and numbers
    beyond the range of doubles to null.

    The regex guard matters: a bare cast would accept texts such as ``1d``.
    """
    text = F.trim(c)
    number = F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))
    return F.when(F.abs(number) < float("inf"), number)


def nan_to_null(c: Column) -> Column:
    """NaN is a value to Spark but missing to the rules: normalise it to null."""
    return F.when(~F.isnan(c), c)
