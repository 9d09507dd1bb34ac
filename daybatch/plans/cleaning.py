"""Cleaning and profiling reports over the raw feeds.

Each public function takes ``(spark, tables_dir)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybatch.config import DEFAULT_SETTINGS, LoadWindow
from daybatch.functions.timeparse import parse_iso_utc, parse_utc
from daybatch.operators import profile
from daybatch.operators import quality
from daybatch.operators.clean import with_ingest_date as tag_ingest_date
from daybatch.plans.inputs import deduped_clicks, deduped_transactions
from daybatch.session import ensure_utc
from daybatch.sources import tables

# Extra time pattern tried after ISO-8601 by default: US-style month/day/year wall time.
US_MINUTE_FORMAT = "MM/dd/yyyy HH:mm"


def parse_click_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clickstream row with ``raw`` text and its ISO-8601 ``click_time_utc``."""
    ensure_utc(spark)
    feed = tables.clickstream_feed(spark, tables_dir)
    return feed.select(
        "user_id",
        "session_id",
        "page_url",
        F.col("click_time").alias("raw"),
        parse_iso_utc(F.col("click_time")).alias("click_time_utc"),
    )


def parse_txn_time(
    spark: SparkSession, tables_dir: str, extra_formats: Sequence[str] = (US_MINUTE_FORMAT,)
) -> DataFrame:
    """Every transaction row with ``raw`` text and ``txn_time_utc``: ISO-8601 first, then
    each extra pattern in order (wall time in UTC)."""
    ensure_utc(spark)
    feed = tables.txn_feed(spark, tables_dir)
    return feed.select(
        "transaction_id",
        F.col("txn_time").alias("raw"),
        parse_utc(F.col("txn_time"), extra_formats).alias("txn_time_utc"),
    )


def dedup_clickstream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deduped_clicks(spark, tables_dir)


def dedup_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deduped_transactions(spark, tables_dir)


def dedup_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(dataset, rows_in, rows_out, removed)`` for both feeds."""
    ensure_utc(spark)

    def stats(name: str, raw: DataFrame, deduped: DataFrame) -> DataFrame:
        rows_in = raw.agg(F.count(F.lit(1))).scalar()
        rows_out = deduped.agg(F.count(F.lit(1))).scalar()
        return spark.range(1).select(
            F.lit(name).alias("dataset"),
            rows_in.alias("rows_in"),
            rows_out.alias("rows_out"),
            (rows_in - rows_out).alias("removed"),
        )

    return stats(
        "clickstream", tables.clickstream_feed(spark, tables_dir), deduped_clicks(spark, tables_dir)
    ).unionByName(
        stats("transactions", tables.txn_feed(spark, tables_dir), deduped_transactions(spark, tables_dir))
    )


def with_ingest_date(spark: SparkSession, tables_dir: str, run_day: date | None = None) -> DataFrame:
    """Every raw transaction row, unchanged, tagged with the run day."""
    run_day = run_day or DEFAULT_SETTINGS.run_day
    return tag_ingest_date(tables.txn_feed(spark, tables_dir), run_day)


def schema_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.schema_profile(tables.clickstream_feed(spark, tables_dir))


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.null_counts(tables.txn_feed(spark, tables_dir))


def duplicate_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(table_name, rows, duplicates)`` for both raw feeds, without parsing."""
    parts = []
    for name in (tables.CLICKSTREAM_FEED, tables.TXN_FEED):
        counts = profile.row_and_duplicate_counts(tables.read_table(spark, tables_dir, name))
        parts.append(counts.select(F.lit(name).alias("table_name"), "rows", "duplicates"))
    return parts[0].unionByName(parts[1])


def raw_profile_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.raw_profile(tables.txn_feed(spark, tables_dir))


def approx_column_distincts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.approx_distincts(
        tables.clickstream_feed(spark, tables_dir), tables.CLICKSTREAM_FEED
    ).unionByName(profile.approx_distincts(tables.txn_feed(spark, tables_dir), tables.TXN_FEED))


def time_format_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.time_format_mix(
        tables.clickstream_feed(spark, tables_dir), "clickstream", "click_time"
    ).unionByName(profile.time_format_mix(tables.txn_feed(spark, tables_dir), "txn", "txn_time"))


def late_rows_report(spark: SparkSession, tables_dir: str, window: LoadWindow | None = None) -> DataFrame:
    """Per feed: rows, unparsed, early (before the window), future (at or after its end),
    earliest and latest parsed time.  Raw rows, duplicates kept."""
    ensure_utc(spark)
    window = window or DEFAULT_SETTINGS.window
    start = F.lit(window.first_day).cast("timestamp")
    end = F.lit(window.end_exclusive).cast("timestamp")

    def report(name: str, df: DataFrame, column: str) -> DataFrame:
        ts = parse_iso_utc(F.col(column))
        return df.select(ts.alias("t")).agg(
            F.lit(name).alias("dataset"),
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("t").isNull()).alias("unparsed"),
            F.count_if(F.col("t") < start).alias("early"),
            F.count_if(F.col("t") >= end).alias("future"),
            F.min("t").alias("earliest"),
            F.max("t").alias("latest"),
        )

    return report("clickstream", tables.clickstream_feed(spark, tables_dir), "click_time").unionByName(
        report("txn", tables.txn_feed(spark, tables_dir), "txn_time")
    )


def check_positive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_positive(deduped_transactions(spark, tables_dir))


def check_allowed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_allowed(deduped_transactions(spark, tables_dir), DEFAULT_SETTINGS.allowed_currencies)


def check_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_format(deduped_transactions(spark, tables_dir))


def check_required(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_required(
        deduped_transactions(spark, tables_dir), ("transaction_id", "amount", "currency")
    )


def hot_user_share(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """Users holding at least ``min_share`` of raw clickstream rows (null user one group).

    Counts per user are combined map-side, so a hot user costs one partial row per task.
    """
    feed = tables.clickstream_feed(spark, tables_dir)
    per_user = feed.groupBy("user_id").agg(F.count(F.lit(1)).alias("rows"))
    total = feed.agg(F.count(F.lit(1))).scalar()
    return (
        per_user.select("user_id", "rows", (F.col("rows") / total).alias("share"))
        .filter(F.col("share") >= min_share)
    )


def orphan_transaction_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buyers never seen in the clickstream, with their raw row and distinct-id counts."""
    txns = tables.txn_feed(spark, tables_dir).filter(F.col("user_id").isNotNull())
    clickers = tables.clickstream_feed(spark, tables_dir).select("user_id").distinct()
    per_user = txns.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_distinct("transaction_id").alias("distinct_ids"),
    )
    return per_user.join(clickers, "user_id", "left_anti")


def conflicting_transaction_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction ids with two or more rows after dedup."""
    d = deduped_transactions(spark, tables_dir)
    return (
        d.groupBy("transaction_id")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            (F.count_distinct("amount") + F.max(F.col("amount").isNull().cast("int"))).alias("amounts"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
        )
        .filter(F.col("versions") >= 2)
    )

