"""Transactions reports: USD enrichment, quality rules, quarantine, as-of rates, upserts.

Each public function takes ``(spark, tables_dir)`` and returns a DataFrame.  The run day
defaults to the last day of the load window.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybatch.config import DEFAULT_SETTINGS
from daybatch.functions.values import nan_to_null
from daybatch.operators import quality
from daybatch.operators.enrich import enrich_usd as add_usd, missing_rate_codes, size_checked_broadcast
from daybatch.plans.daily import RunPaths
from daybatch.plans.inputs import deduped_transactions, enriched_transactions
from daybatch.plans.rates import accepted, rates_table
from daybatch.plans.verify import compare_rows
from daybatch.session import ensure_utc, shared_work_dir, utc_now
from daybatch.sinks.rewrites import finish_rewrites, replace_partitions
from daybatch.sinks.storage import path_exists, remove_own_dir
from daybatch.sinks.tables import append_run_log, publish_day, read_day
from daybatch.sources import tables

log = logging.getLogger("daybatch")


def _day(run_day: date | None) -> date:
    return run_day or DEFAULT_SETTINGS.run_day


def enrich_usd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw transaction row (duplicates kept, NaN amounts null) with ``amount_in_usd``
    from the latest accepted snapshot."""
    ensure_utc(spark)
    feed = tables.txn_feed(spark, tables_dir)
    feed = feed.withColumn("amount", nan_to_null(F.col("amount")))
    return add_usd(feed, rates_table(spark, tables_dir))


def missing_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upper-cased currency values of all raw rows without an entry in the latest snapshot."""
    return missing_rate_codes(tables.txn_feed(spark, tables_dir), rates_table(spark, tables_dir))


def currency_spelling_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw spelling: rows, whether it converts (non-zero rate), whether it is allowed."""
    rates = rates_table(spark, tables_dir).filter(F.col("rate") != 0).select(
        F.col("currency").alias("code"), F.lit(True).alias("_has")
    )
    spellings = tables.txn_feed(spark, tables_dir).groupBy("currency").agg(
        F.count(F.lit(1)).alias("rows")
    )
    allowed = DEFAULT_SETTINGS.allowed_currencies
    return spellings.join(
        size_checked_broadcast(rates), F.upper(F.col("currency")) == F.col("code"), "left"
    ).select(
        "currency",
        "rows",
        F.coalesce(F.col("_has"), F.lit(False)).alias("has_rate"),
        F.coalesce(F.upper("currency").isin(list(allowed)), F.lit(False)).alias("allowed"),
    )


def check_nulls(spark: SparkSession, tables_dir: str, run_day: date | None = None) -> DataFrame:
    return quality.check_nulls(enriched_transactions(spark, tables_dir, _day(run_day)))


def validate_transactions(spark: SparkSession, tables_dir: str, run_day: date | None = None) -> DataFrame:
    """One report row per rule over the run day's cleaned, enriched transactions."""
    return quality.validation_report(
        enriched_transactions(spark, tables_dir, _day(run_day)), DEFAULT_SETTINGS.allowed_currencies
    )


def stamp_validation(df: DataFrame) -> DataFrame:
    """All rows with ``validation_status``, the status of the whole table."""
    status = quality.validation_report(df).select("table_status").limit(1).scalar()
    return df.withColumn("validation_status", status)


class ReconcileFailedError(RuntimeError):
    """Validation lost, added or changed rows; nothing may be written."""


def reconcile_counts(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    run_day: date | None = None,
    validate: Callable[[DataFrame], DataFrame] = stamp_validation,
) -> DataFrame:
    """Row counts of the cleaned table before and after ``validate``.

    Both tables are written and read back, so the counts are those of two results.  Equal counts
    are not enough: apart from its status, every row must come through unchanged.  The result is
    appended to the run log at ``<out_dir>/logs/run_log`` (``rows_in`` = rows before, ``rows_out``
    = rows after validation).  ``FAIL`` raises :class:`ReconcileFailedError` after logging,
    before any data is published."""
    day = _day(run_day)
    out_dir = out_dir or shared_work_dir(spark, "reconcile_counts")
    staging = RunPaths(out_dir).staging("reconcile")
    enriched_transactions(spark, tables_dir, day).write.parquet(f"{staging}/before")
    before = spark.read.parquet(f"{staging}/before")
    validate(before).write.parquet(f"{staging}/after")
    after = spark.read.parquet(f"{staging}/after")
    n_before, n_after = before.count(), after.count()
    differing = compare_rows(before, after.withColumn("ingest_date", F.lit(day))).where("status = 'FAIL'")
    status = "PASS" if n_before == n_after and differing.isEmpty() else "FAIL"
    remove_own_dir(spark, staging)
    append_run_log(spark, f"{out_dir}/logs/run_log", "transactions", day, n_before, n_after, status, utc_now())
    if status == "FAIL":
        raise ReconcileFailedError(f"validation changed the rows: {n_before} before, {n_after} after")
    return spark.createDataFrame(
        [("transactions", n_before, n_after, status)],
        "dataset string, rows_before bigint, rows_after bigint, status string",
    )


def quarantine_split(spark: SparkSession, tables_dir: str, run_day: date | None = None) -> DataFrame:
    """Every cleaned, enriched row once with ``reasons`` and ``rejected`` (lazy)."""
    return quality.with_reasons(
        enriched_transactions(spark, tables_dir, _day(run_day)), DEFAULT_SETTINGS.allowed_currencies
    )


def quarantine_transactions(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, run_day: date | None = None
) -> DataFrame:
    """Publish clean rows under the run day, write rejected rows with their reasons to the
    quarantine table, and return both read back."""
    day = _day(run_day)
    out_dir = out_dir or shared_work_dir(spark, "quarantine_transactions")
    staged = f"{out_dir}/staging"
    quarantine_split(spark, tables_dir, day).write.mode("overwrite").parquet(staged)
    split = spark.read.parquet(staged)
    publish_day(split.filter(~F.col("rejected")).drop("reasons", "rejected"), f"{out_dir}/published", day)
    publish_day(split.filter("rejected"), f"{out_dir}/quarantine", day)
    remove_own_dir(spark, staged)
    clean = read_day(spark, f"{out_dir}/published", day).drop("ingest_date").select(
        "*", F.array().cast("array<string>").alias("reasons"), F.lit(False).alias("rejected")
    )
    rejected = read_day(spark, f"{out_dir}/quarantine", day).drop("ingest_date")
    return clean.unionByName(rejected)


def usd_daily_totals(spark: SparkSession, tables_dir: str, run_day: date | None = None) -> DataFrame:
    df = enriched_transactions(spark, tables_dir, _day(run_day))
    return df.groupBy(
        F.to_date("txn_time").alias("day"), F.upper(F.trim("currency")).alias("currency")
    ).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count("amount_in_usd").alias("converted"),
        F.sum("amount_in_usd").alias("usd_total"),
        F.count_if(F.col("amount") < 0).alias("refunds"),
    )


def approx_amount_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per normalized currency: exact row count and approximate p50, p90, p99 of positive
    amounts.  ``percentile_approx`` keeps a bounded sketch per group and task, so a
    currency holding most rows costs no more memory than a small one."""
    d = deduped_transactions(spark, tables_dir).filter(
        (F.col("amount") > 0) & F.col("currency").isNotNull()
    )
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (
        d.groupBy(F.upper(F.trim("currency")).alias("currency"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(
            "currency",
            "n",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def enrich_usd_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Convert each deduplicated transaction with the rates of its own UTC day.

    The snapshot of a day is the accepted document with the latest snapshot day on or
    before it (ties: latest fetch).  The as-of step runs on the small table of distinct
    transaction days; the data rows then take two size-checked broadcast joins.
    """
    d = deduped_transactions(spark, tables_dir).withColumn("_txn_day", F.to_date("txn_time"))
    docs = accepted(spark, tables_dir).filter(F.col("snapshot_day").isNotNull())
    per_day = docs.groupBy("snapshot_day").agg(
        F.max_by(F.col("conversion_rates"), F.struct("fetched_at", "fetch_id")).alias("rates")
    )
    day_rates = per_day.select(
        F.col("snapshot_day").alias("_rate_day"),
        F.explode("rates").alias("_code", "_rate"),
    )
    txn_days = d.select(F.col("_txn_day").alias("day")).filter(F.col("day").isNotNull()).distinct()
    days = txn_days.select("day", F.lit(1).alias("_kind")).unionByName(
        per_day.select(F.col("snapshot_day").alias("day"), F.lit(0).alias("_kind"))
    )
    upto = Window.orderBy("day", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    mapping = (
        days.withColumn("rate_day", F.max(F.when(F.col("_kind") == 0, F.col("day"))).over(upto))
        .filter(F.col("_kind") == 1)
        .select(F.col("day").alias("_txn_day"), "rate_day")
    )
    # Bounded by days times currency codes, whatever the number of transactions.
    joined = d.join(size_checked_broadcast(mapping), "_txn_day", "left").join(
        size_checked_broadcast(day_rates, max_rows=2_000_000),
        (F.col("rate_day") == F.col("_rate_day")) & (F.upper(F.col("currency")) == F.col("_code")),
        "left",
    )
    return joined.select(
        "transaction_id",
        "amount",
        "currency",
        "txn_time",
        "rate_day",
        F.try_divide(F.col("amount"), F.nullif(F.col("_rate"), F.lit(0.0))).alias("amount_in_usd"),
    )


# ---- keyed upsert -------------------------------------------------------------------

# The keyed table is partitioned by ranges of this many ids.  New ids are the highest ones, so a
# batch touches the last ranges and those of its corrections.
IDS_PER_RANGE = 1 << 20

_VERSION = ["user_id", "amount", "currency", "txn_time"]


def _newest() -> Column:
    """The newest version of an id: later time wins (null oldest), then greater amount (null
    lowest), then smaller currency (null lowest), then smaller user_id.

    An aggregate, not a window: ``min_by`` over an order key in which the winning
    version is smallest combines partially on the map side, so an id with very many
    versions never has to be sorted in one task."""
    order = F.struct(
        F.col("txn_time").isNull(),
        -F.unix_micros("txn_time"),
        F.col("amount").isNull(),
        -F.col("amount"),
        F.col("currency").isNotNull(),
        F.col("currency"),
        F.col("user_id").isNotNull(),
        F.col("user_id"),
    )
    return F.min_by(F.struct(*_VERSION), order)


def merge_into(target_root: str, batch: DataFrame, ids_per_range: int = IDS_PER_RANGE) -> list[str]:
    """Upsert ``batch`` into the table at ``target_root``, one row per ``transaction_id``.

    An id that the table holds is replaced if the incoming version is newer; new ids are
    inserted and nothing is deleted.  Only the id ranges in which a row changes are rewritten,
    and their numbers are returned: the same batch again changes nothing.  A merge that was
    stopped is finished by the next one.  The table keeps the ``ids_per_range`` it began with."""
    spark = batch.sparkSession
    finish_rewrites(spark, target_root)
    id_range = F.floor(F.col("transaction_id") / ids_per_range)
    incoming = batch.select("transaction_id", *_VERSION).withColumn("id_range", id_range).withColumn("stored", F.lit(False))
    rows = incoming
    if path_exists(spark, target_root):
        touched = size_checked_broadcast(incoming.select("id_range").distinct())
        stored = spark.read.parquet(target_root).join(touched, "id_range", "left_semi")
        rows = incoming.unionByName(stored.withColumn("stored", F.lit(True)))
    old = F.max(F.when(F.col("stored"), F.struct(*_VERSION)))
    merged = rows.groupBy("id_range", "transaction_id").agg(_newest().alias("new"), old.alias("old"))
    merged = merged.select("id_range", "transaction_id", "new.*", (~F.col("new").eqNullSafe(F.col("old"))).alias("changed"))
    return replace_partitions(merged.hint("rebalance", "id_range"), target_root, "id_range")


def merged_transactions(spark: SparkSession, target_root: str) -> DataFrame:
    """The keyed table: one row per ``transaction_id``."""
    finish_rewrites(spark, target_root)
    return spark.read.parquet(target_root).select("transaction_id", *_VERSION)
