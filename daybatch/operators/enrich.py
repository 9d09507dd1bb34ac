"""USD enrichment: a left equi-join of transactions with one rate snapshot.

``amount_in_usd = amount / rate[upper(currency)]``.  The code is upper-cased for the
lookup only and never trimmed, so `` USD`` finds no rate.  The value is null when the
amount or code is null, the code has no entry, or the rate is 0; it is never rounded.

A rate snapshot holds one row per currency code of one document, so it is broadcast
after an explicit row-count check; a snapshot above the bound falls back to a shuffle
join, which is correct at any size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_MAX_ROWS = 200_000


def size_checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast hint only when the table has at most ``max_rows`` rows."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def enrich_usd(df: DataFrame, rates: DataFrame, checked: bool = True) -> DataFrame:
    """Add ``amount_in_usd``.  ``rates`` has ``currency`` and ``rate`` columns, one row per code.

    Row count and all other values are unchanged.  Skipped (no column added) when the
    table has no ``amount`` or no ``currency`` column.
    """
    if not {"amount", "currency"}.issubset(df.columns):
        return df
    r = rates.select(F.col("currency").alias("_code"), F.col("rate").alias("_rate"))
    if checked:
        r = size_checked_broadcast(r)
    joined = df.join(r, F.upper(df["currency"]) == F.col("_code"), "left")
    usd = F.try_divide(F.col("amount"), F.nullif(F.col("_rate"), F.lit(0.0)))
    return joined.withColumn("amount_in_usd", usd).drop("_code", "_rate")


def missing_rate_codes(df: DataFrame, rates: DataFrame) -> DataFrame:
    """``(code, rows)``: upper-cased currency values without an entry in the snapshot
    (null is a value of its own; a code whose rate is 0 is not missing), by code, null last."""
    codes = df.groupBy(F.upper("currency").alias("code")).agg(F.count(F.lit(1)).alias("rows"))
    r = size_checked_broadcast(rates.select(F.col("currency").alias("code")))
    return codes.join(r, "code", "left_anti").orderBy(F.asc_nulls_last("code"))
