"""Data-quality rules for transactions.

The rules never remove a row.  :func:`rule_counts` evaluates every rule in **one**
aggregate pass; the other functions return the violating rows or values for reports.

* ``null_values`` - some column holds a null (NaN counts as null).
* ``non_positive_amount`` - ``amount <= 0``; a null amount is no violation.
* ``invalid_currency`` - ``upper(currency)`` not in the allowed list; null violates,
  nothing is trimmed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybatch.config import ALLOWED_CURRENCIES

RULES = ("null_values", "non_positive_amount", "invalid_currency")


def is_missing(df: DataFrame, name: str) -> Column:
    """Null, or NaN for a floating-point column."""
    c = F.col(name)
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def any_missing(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    cols = list(columns or df.columns)
    cond = is_missing(df, cols[0])
    for c in cols[1:]:
        cond = cond | is_missing(df, c)
    return cond


def currency_not_allowed(allowed: Sequence[str] = ALLOWED_CURRENCIES) -> Column:
    return ~F.coalesce(F.upper(F.col("currency")).isin(list(allowed)), F.lit(False))


def non_positive() -> Column:
    return F.coalesce(F.col("amount") <= 0, F.lit(False))


def currency_bad_format() -> Column:
    """Not exactly three ASCII letters after upper-casing; null violates."""
    return ~F.coalesce(F.upper(F.col("currency")).rlike(r"^[A-Z]{3}\z"), F.lit(False))


def null_counts(df: DataFrame) -> DataFrame:
    """``(column_name, position, nulls)`` for every column, in table order, one pass."""
    aggs = [F.count_if(is_missing(df, c)).alias(f"c{i}") for i, c in enumerate(df.columns)]
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{c}', {i + 1}, c{i}" for i, c in enumerate(df.columns))
    return wide.selectExpr(
        f"stack({len(df.columns)}, {stack}) as (column_name, position, nulls)"
    ).withColumn("position", F.col("position").cast("int"))


def check_nulls(df: DataFrame) -> DataFrame:
    """Columns holding at least one null: ``(column_name, position, nulls)``."""
    return null_counts(df).filter(F.col("nulls") > 0)


def check_required(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """``(column_name, nulls, passed)`` for each required column."""
    present = [c for c in required if c in df.columns]
    return (
        null_counts(df.select(*present))
        .select("column_name", "nulls", (F.col("nulls") == 0).alias("passed"))
    )


def check_positive(df: DataFrame) -> DataFrame:
    """Rows whose amount is zero or negative (``-0.0`` included)."""
    return df.filter(F.col("amount") <= 0)


def violating_values(df: DataFrame, violates: Column) -> DataFrame:
    """``(currency, rows)``: each distinct violating value as spelled, null its own row,
    ordered by value with null last."""
    return (
        df.filter(violates)
        .groupBy("currency")
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy(F.asc_nulls_last("currency"))
    )


def check_allowed(df: DataFrame, allowed: Sequence[str] = ALLOWED_CURRENCIES) -> DataFrame:
    return violating_values(df, currency_not_allowed(allowed))


def check_format(df: DataFrame) -> DataFrame:
    return violating_values(df, currency_bad_format())


def _rule_aggs(df: DataFrame, allowed: Sequence[str]) -> list[Column]:
    aggs = [F.count(F.lit(1)).alias("rows"), F.count_if(any_missing(df)).alias("null_rows")]
    aggs += [F.count_if(is_missing(df, c)).alias(f"null_{i}") for i, c in enumerate(df.columns)]
    aggs.append(
        F.count_if(non_positive()).alias("non_positive_rows")
        if "amount" in df.columns
        else F.lit(None).cast("bigint").alias("non_positive_rows")
    )
    aggs.append(
        F.count_if(currency_not_allowed(allowed)).alias("invalid_currency_rows")
        if "currency" in df.columns
        else F.lit(None).cast("bigint").alias("invalid_currency_rows")
    )
    return aggs


def rule_counts(df: DataFrame, allowed: Sequence[str] = ALLOWED_CURRENCIES) -> DataFrame:
    """One row: ``rows``, ``null_rows``, one ``null_<column>`` per column,
    ``non_positive_rows`` and ``invalid_currency_rows`` (null when the column is absent).

    All rules share this single aggregate pass over the table.
    """
    return df.agg(*_rule_aggs(df, allowed))


def reasons(df: DataFrame, allowed: Sequence[str] = ALLOWED_CURRENCIES) -> Column:
    """Per row, the array of rules it breaks, in rule order (empty for a clean row)."""
    checks = [F.when(any_missing(df), F.lit("null_value"))]
    if "amount" in df.columns:
        checks.append(F.when(non_positive(), F.lit("non_positive_amount")))
    if "currency" in df.columns:
        checks.append(F.when(currency_not_allowed(allowed), F.lit("invalid_currency")))
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def with_reasons(df: DataFrame, allowed: Sequence[str] = ALLOWED_CURRENCIES) -> DataFrame:
    """Every row once, with ``reasons`` and ``rejected``."""
    return df.withColumn("reasons", reasons(df, allowed)).withColumn(
        "rejected", F.size("reasons") > 0
    )


def validation_report(df: DataFrame, allowed: Sequence[str] = ALLOWED_CURRENCIES) -> DataFrame:
    """One row per rule: ``rule, passed, violating_rows, detail, table_status``.

    Counts and the set of invalid spellings come from one aggregate pass.
    ``table_status`` is ``failed`` when any rule failed, else ``passed`` - the value
    every data row gets in ``validation_status``.  An empty table passes every rule.  A
    rule whose column is absent passes with a null count.
    """
    aggs = _rule_aggs(df, allowed)
    if "currency" in df.columns:
        bad = F.when(currency_not_allowed(allowed), F.col("currency"))
        aggs.append(F.array_sort(F.collect_set(bad)).alias("bad_values"))
        aggs.append(F.bool_or(F.col("currency").isNull()).alias("bad_null"))
    else:
        aggs.append(F.array().cast("array<string>").alias("bad_values"))
        aggs.append(F.lit(False).alias("bad_null"))
    counts = df.agg(*aggs)
    null_cols = F.concat_ws(
        ", ",
        F.filter(
            F.array(*[F.when(F.col(f"null_{i}") > 0, F.lit(c)) for i, c in enumerate(df.columns)]),
            lambda x: x.isNotNull(),
        ),
    )
    # Distinct violating values quoted and sorted, then null last when present.
    bad_text = F.concat_ws(
        ", ",
        F.transform("bad_values", lambda v: F.concat(F.lit("'"), v, F.lit("'"))),
        F.when(F.coalesce(F.col("bad_null"), F.lit(False)), F.lit("null")),
    )
    failed_any = (
        (F.col("null_rows") > 0)
        | F.coalesce(F.col("non_positive_rows") > 0, F.lit(False))
        | F.coalesce(F.col("invalid_currency_rows") > 0, F.lit(False))
    )
    rows = F.array(
        F.struct(
            F.lit("null_values").alias("rule"),
            F.col("null_rows").alias("violating_rows"),
            F.concat(F.lit("null values in columns: "), null_cols).alias("detail"),
        ),
        F.struct(
            F.lit("non_positive_amount").alias("rule"),
            F.col("non_positive_rows").alias("violating_rows"),
            F.format_string("%s rows with amount <= 0", F.col("non_positive_rows")).alias("detail"),
        ),
        F.struct(
            F.lit("invalid_currency").alias("rule"),
            F.col("invalid_currency_rows").alias("violating_rows"),
            F.concat(F.lit("currencies not allowed: "), bad_text).alias("detail"),
        ),
    )
    report = counts.select(
        F.inline(rows),
        F.when(failed_any, F.lit("failed")).otherwise(F.lit("passed")).alias("table_status"),
    ).withColumn("passed", F.coalesce(F.col("violating_rows") == 0, F.lit(True)))
    return report.select(
        "rule",
        "passed",
        "violating_rows",
        F.when(F.col("passed"), F.lit(None).cast("string")).otherwise(F.col("detail")).alias("detail"),
        "table_status",
    )


def stamp_status(df: DataFrame, status: str) -> DataFrame:
    """Add ``validation_status`` to every data row."""
    return df.withColumn("validation_status", F.lit(status))
