"""Profiling raw tables before any cleaning.

Every profile is a single aggregate pass (plus one grouped pass for duplicate counts),
turned from one wide row into one row per column with ``stack``.  Nothing but the
aggregate row reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybatch.functions.timeparse import parse_iso_utc, time_shape
from daybatch.functions.values import nan_to_null
from daybatch.operators.quality import is_missing


# Sketch size for distinct estimates: 2^14 buckets, about 0.8% standard error.
HLL_LG_K = 14


def _stack(wide: DataFrame, entries: list[list[str]], names: str) -> DataFrame:
    body = ", ".join(", ".join(e) for e in entries)
    return wide.selectExpr(f"stack({len(entries)}, {body}) as ({names})")


def _sql_text(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def schema_profile(df: DataFrame) -> DataFrame:
    """``(position, column_name, data_type, non_null, rows)``; empty strings count as values."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.count(F.col(c)).alias(f"n{i}") for i, c in enumerate(df.columns)]
    wide = df.agg(*aggs)
    entries = [
        [str(i + 1), _sql_text(f.name), _sql_text(f.dataType.simpleString()), f"n{i}", "rows"]
        for i, f in enumerate(df.schema.fields)
    ]
    return _stack(wide, entries, "position, column_name, data_type, non_null, rows").withColumn(
        "position", F.col("position").cast("int")
    )


def null_counts(df: DataFrame) -> DataFrame:
    """``(column_name, nulls)`` per column in table order; NaN counts as missing."""
    wide = df.agg(*[F.count_if(is_missing(df, c)).alias(f"m{i}") for i, c in enumerate(df.columns)])
    entries = [[_sql_text(c), f"m{i}"] for i, c in enumerate(df.columns)]
    return _stack(wide, entries, "column_name, nulls")


def _nan_as_null(df: DataFrame) -> DataFrame:
    from pyspark.sql import types as T

    return df.select(
        *[
            nan_to_null(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, (T.DoubleType, T.FloatType))
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def row_and_duplicate_counts(df: DataFrame) -> DataFrame:
    """One row ``(rows, duplicates)``: duplicates = rows minus distinct rows, nulls equal,
    NaN equal to NaN and to null.  One grouped pass with map-side combining."""
    grouped = _nan_as_null(df).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    return grouped.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        (F.coalesce(F.sum("n"), F.lit(0)) - F.count(F.lit(1))).cast("bigint").alias("duplicates"),
    )


def raw_profile(df: DataFrame) -> DataFrame:
    """Per column: ``position, column_name, data_type, non_null, nulls``, plus the table's
    ``rows`` and ``duplicate_rows`` on every row.

    One grouped pass: rows are first combined by full value (NaN as null), then the
    per-column counts are weighted sums over the distinct rows.
    """
    grouped = _nan_as_null(df).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    aggs = [
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
        (F.coalesce(F.sum("_n"), F.lit(0)) - F.count(F.lit(1))).cast("bigint").alias("duplicates"),
    ]
    for i, c in enumerate(df.columns):
        aggs += [
            F.coalesce(F.sum(F.when(F.col(c).isNotNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias(f"v{i}"),
            F.coalesce(F.sum(F.when(F.col(c).isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias(f"m{i}"),
        ]
    wide = grouped.agg(*aggs)
    entries = [
        [str(i + 1), _sql_text(f.name), _sql_text(f.dataType.simpleString()), f"v{i}", f"m{i}",
         "rows", "duplicates"]
        for i, f in enumerate(df.schema.fields)
    ]
    return _stack(
        wide, entries, "position, column_name, data_type, non_null, nulls, rows, duplicate_rows"
    ).withColumn("position", F.col("position").cast("int"))


def sketchable(c: Column, dtype) -> Column:
    """A column in a form the HLL sketch accepts (int, bigint, string or binary).

    Other types are counted through their text; doubles first fold -0.0 into 0.0, so the
    sketch counts the same values as an exact distinct count (NaN stays a value)."""
    from pyspark.sql import types as T

    if isinstance(dtype, (T.IntegerType, T.LongType, T.StringType, T.BinaryType)):
        return c
    if isinstance(dtype, (T.ShortType, T.ByteType)):
        return c.cast("int")
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.when(c == 0, F.lit(0.0)).otherwise(c).cast("string")
    return c.cast("string")


def approx_distinct(c: Column, lg_k: int = HLL_LG_K) -> Column:
    """Estimated distinct non-null values: a DataSketches HLL sketch of ``2^lg_k``
    buckets (relative standard error about ``1.04 / sqrt(2^lg_k)``), merged across
    tasks; memory per group is fixed however many rows it holds."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k))


def approx_distincts(df: DataFrame, table_name: str, lg_k: int = HLL_LG_K) -> DataFrame:
    """``(table_name, column_name, distinct_est, nulls)``: HLL estimate of distinct
    non-null values (NaN is a value) and the exact null count, in one pass."""
    aggs = []
    for i, f in enumerate(df.schema.fields):
        aggs += [
            approx_distinct(sketchable(F.col(f.name), f.dataType), lg_k).alias(f"d{i}"),
            F.count_if(F.col(f.name).isNull()).alias(f"m{i}"),
        ]
    wide = df.agg(*aggs)
    entries = [[_sql_text(table_name), _sql_text(c), f"d{i}", f"m{i}"] for i, c in enumerate(df.columns)]
    return _stack(wide, entries, "table_name, column_name, distinct_est, nulls")


def time_format_mix(df: DataFrame, dataset: str, column: str) -> DataFrame:
    """``(dataset, shape, rows, parsed)``: text shapes of a raw time column (digits as 9)."""
    return df.groupBy(time_shape(F.col(column)).alias("shape")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(parse_iso_utc(F.col(column))).alias("parsed"),
    ).select(F.lit(dataset).alias("dataset"), "shape", "rows", "parsed")


def window_position(ts: Column, start, end) -> DataFrame:
    """-1 before the window, 1 at or after its end, 0 inside, null for a null time."""
    return (
        F.when(ts < F.lit(start), -1).when(ts >= F.lit(end), 1).when(ts.isNotNull(), 0)
    )
