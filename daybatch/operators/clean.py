"""Cleaning operators: time parsing, NaN handling, whole-row dedup and run-day tagging.

All are narrow ``DataFrame -> DataFrame`` steps except :func:`dedup_rows`, which is one
hash aggregate (partial on the map side, then one shuffle on the full row).
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybatch.functions.timeparse import parse_utc
from daybatch.functions.values import nan_to_null

CLICK_COLUMNS = ("user_id", "session_id", "page_url", "click_time")
TXN_COLUMNS = ("transaction_id", "user_id", "amount", "currency", "txn_time")


def parse_time_column(df: DataFrame, column: str, extra_formats: Sequence[str] = ()) -> DataFrame:
    """Replace a text time column by its UTC timestamp; rows whose value does not parse
    keep a null.  Skipped (no change) when the column is absent."""
    if column not in df.columns:
        return df
    return df.withColumn(column, parse_utc(F.col(column), extra_formats))


def nan_amounts_to_null(df: DataFrame) -> DataFrame:
    """NaN in every double column becomes null."""
    doubles = {f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    if not doubles:
        return df
    return df.select(*[nan_to_null(F.col(c)).alias(c) if c in doubles else F.col(c) for c in df.columns])


def _known_first(feed: DataFrame, known: Sequence[str]) -> DataFrame:
    """The known columns that the feed has, in their usual order, then all others."""
    return feed.select(*[c for c in known if c in feed.columns], *[c for c in feed.columns if c not in known])


def clean_clickstream(feed: DataFrame, extra_formats: Sequence[str] = ()) -> DataFrame:
    """Clickstream with ``click_time`` parsed to UTC; values otherwise unchanged.  Columns may
    be missing, and further ones are kept."""
    return parse_time_column(_known_first(feed, CLICK_COLUMNS), "click_time", extra_formats)


def clean_transactions(feed: DataFrame, extra_formats: Sequence[str] = ()) -> DataFrame:
    """Transactions with ``txn_time`` parsed to UTC and NaN amounts null.  Columns may be
    missing, and further ones are kept."""
    return parse_time_column(
        nan_amounts_to_null(_known_first(feed, TXN_COLUMNS)), "txn_time", extra_formats
    )


def dedup_rows(df: DataFrame) -> DataFrame:
    """Keep one copy of rows equal in every column; nulls equal nulls.

    Grouping turns -0.0 into the equal 0.0, but Spark leaves grouping out for a single row, so
    it is done here for every row."""
    doubles = {f.name for f in df.schema.fields if isinstance(f.dataType, T.DoubleType)}
    if doubles:
        df = df.select(*[(df[f"`{c}`"] + F.lit(0.0)).alias(c) if c in doubles else df[f"`{c}`"] for c in df.columns])
    return df.dropDuplicates()


def with_ingest_date(df: DataFrame, day: date) -> DataFrame:
    """Tag every row with the processing day of the run (not the event day)."""
    return df.withColumn("ingest_date", F.lit(day).cast("date"))
