"""The daily jobs: rates, clickstream load, transactions load (plain or validation-gated)
and the whole daily run.

Layout of a run folder (on shared storage)::

    <root>/published/<dataset>/ingest_date=<day>/   published tables
    <root>/archive/rates/snapshot_date=<day>/        raw accepted rate documents
    <root>/logs/run_log/                             append-only run log
    <root>/logs/alert_log/                           append-only alert log
    <root>/staging/...                               per-run staging, removed after use

Each load is one lazy plan ending in a write.  Row counts for the run log come from the
footers of the stored files, before and after, so tasks that run again don't change them.  The gated load stages
the cleaned table once, evaluates every rule in one aggregate over the staged copy, and
publishes that same copy only when the gate passes.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybatch.config import DEFAULT_SETTINGS
from daybatch.functions.names import standardize_columns
from daybatch.operators.clean import clean_clickstream, clean_transactions, dedup_rows
from daybatch.operators.enrich import enrich_usd, missing_rate_codes
from daybatch.operators.quality import validation_report
from daybatch.plans import rates as rate_jobs
from daybatch.session import ensure_utc, shared_work_dir, utc_now
from daybatch.sinks.tables import (
    ALERT_LOG_SCHEMA,
    RUN_LOG_SCHEMA,
    append_alerts,
    append_run_log,
    publish_day,
    read_day,
    read_log,
    write_archive,
)
from daybatch.sinks.storage import path_exists, remove_own_dir
from daybatch.sources import tables

log = logging.getLogger("daybatch")


class ValidationFailedError(RuntimeError):
    """The quality gate failed; nothing was published for the day."""

    def __init__(self, message: str, log_row: DataFrame):
        super().__init__(message)
        self.log_row = log_row


@dataclass(frozen=True)
class RunPaths:
    root: str

    def published(self, dataset: str) -> str:
        return f"{self.root}/published/{dataset}"

    @property
    def run_log(self) -> str:
        return f"{self.root}/logs/run_log"

    @property
    def alert_log(self) -> str:
        return f"{self.root}/logs/alert_log"

    @property
    def archive(self) -> str:
        return f"{self.root}/archive/rates"

    def staging(self, name: str) -> str:
        return f"{self.root}/staging/{name}-{uuid.uuid4().hex[:12]}"


def _read_feed(spark: SparkSession, path: str, allow_empty: bool = False) -> DataFrame | None:
    """The feed under standardized column names, or None (with a warning) when it is missing
    or, unless ``allow_empty``, holds no rows."""
    if not path_exists(spark, path):
        log.warning("missing input: %s", path)
        return None
    feed = spark.read.parquet(path)
    if not allow_empty and feed.isEmpty():
        log.warning("empty input: %s", path)
        return None
    return standardize_columns(feed)


def log_failed_day(spark: SparkSession, paths: RunPaths, dataset: str, day: date, why: str) -> DataFrame:
    """Log a day that could not be loaded as failed, with an alert that says why."""
    log.error("%s for %s failed: %s", dataset, day, why)
    at = utc_now()
    _alert(spark, paths, f"{dataset}_daily_load", "missing_input", f"{dataset} for {day}: {why}", at)
    return append_run_log(spark, paths.run_log, dataset, day, 0, 0, "FAIL", at)


def _alert(spark: SparkSession, paths: RunPaths, job: str, rule: str, message: str, at: datetime) -> None:
    row = spark.createDataFrame([(job, rule, at, message)], ALERT_LOG_SCHEMA)
    append_alerts(row, paths.alert_log)


# ---- clickstream ----------------------------------------------------------------------

def load_clickstream(
    spark: SparkSession, feed_path: str, paths: RunPaths, run_day: date, logged_at: datetime | None = None
) -> DataFrame:
    """Parse, dedup and publish the clickstream under ``run_day``; append the run-log row
    (``PASS``, or ``0, 0, FAIL`` when the input is missing) and return it."""
    ensure_utc(spark)
    logged_at = logged_at or utc_now()
    feed = _read_feed(spark, feed_path)
    if feed is None:
        return append_run_log(spark, paths.run_log, "clickstream", run_day, 0, 0, "FAIL", logged_at)
    cleaned = dedup_rows(clean_clickstream(tables.spread_small_input(feed)))
    rows_in, rows_out = feed.count(), publish_day(cleaned, paths.published("clickstream"), run_day)
    log.info("clickstream %s: in %s, out %s, removed %s", run_day, rows_in, rows_out, rows_in - rows_out)
    return append_run_log(spark, paths.run_log, "clickstream", run_day, rows_in, rows_out, "PASS", logged_at)


def clickstream_daily_load(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, run_day: date | None = None
) -> DataFrame:
    """Daily clickstream job; returns the rows it published for the run day."""
    run_day = run_day or DEFAULT_SETTINGS.run_day
    paths = RunPaths(out_dir or shared_work_dir(spark, "clickstream_daily_load"))
    load_clickstream(spark, tables.table_path(tables_dir, tables.CLICKSTREAM_FEED), paths, run_day)
    if not path_exists(spark, paths.published("clickstream")):
        return spark.createDataFrame(
            [], "user_id bigint, session_id string, page_url string, click_time timestamp, ingest_date date"
        )
    return read_day(spark, paths.published("clickstream"), run_day)


# ---- transactions ---------------------------------------------------------------------

def _cleaned_transactions(feed: DataFrame, rates: DataFrame) -> DataFrame:
    """Parse, NaN to null, dedup, then enrich (dedup first: the join sees fewer rows)."""
    return enrich_usd(dedup_rows(clean_transactions(tables.spread_small_input(feed))), rates)


def _warn_missing_rates(published: DataFrame, rates: DataFrame) -> None:
    if "currency" not in published.columns:
        log.warning("no currency column; enrichment skipped")
        return
    codes = [r.code for r in missing_rate_codes(published, rates).select("code").toLocalIterator()]
    if codes:
        log.warning("no rates for currencies: %s", codes)


def load_transactions(
    spark: SparkSession,
    feed_path: str,
    rates: DataFrame,
    paths: RunPaths,
    run_day: date,
    logged_at: datetime | None = None,
) -> DataFrame:
    """Plain transactions load: parse, dedup, convert to USD, publish, log ``PASS``."""
    ensure_utc(spark)
    logged_at = logged_at or utc_now()
    feed = _read_feed(spark, feed_path)
    if feed is None:
        return append_run_log(spark, paths.run_log, "transactions", run_day, 0, 0, "FAIL", logged_at)
    rows_out = publish_day(_cleaned_transactions(feed, rates), paths.published("transactions"), run_day)
    rows_in = feed.count()
    _warn_missing_rates(read_day(spark, paths.published("transactions"), run_day), rates)
    return append_run_log(spark, paths.run_log, "transactions", run_day, rows_in, rows_out, "PASS", logged_at)


def _run_day_rates(spark: SparkSession, tables_dir: str, run_day: date, paths: RunPaths) -> DataFrame:
    """The run day's snapshot, staged once so every consumer reads the same small table."""
    staged = f"{paths.root}/rates/snapshot_for={run_day.isoformat()}"
    rates = rate_jobs.snapshot_for_day(spark, tables_dir, run_day)
    rates.write.mode("overwrite").parquet(staged)
    snapshot = spark.read.parquet(staged)
    if snapshot.isEmpty():
        raise rate_jobs.NoRateSnapshotError(f"no accepted rate document on or before {run_day}")
    return snapshot


def transactions_daily_load(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, run_day: date | None = None
) -> DataFrame:
    """Daily transactions job; returns the rows it published for the run day."""
    run_day = run_day or DEFAULT_SETTINGS.run_day
    paths = RunPaths(out_dir or shared_work_dir(spark, "transactions_daily_load"))
    rates = _run_day_rates(spark, tables_dir, run_day, paths)
    load_transactions(spark, tables.table_path(tables_dir, tables.TXN_FEED), rates, paths, run_day)
    if not path_exists(spark, paths.published("transactions")):
        return spark.createDataFrame(
            [],
            "transaction_id bigint, user_id bigint, amount double, currency string, "
            "txn_time timestamp, amount_in_usd double, ingest_date date",
        )
    return read_day(spark, paths.published("transactions"), run_day)


def load_validated_transactions(
    spark: SparkSession,
    feed_path: str,
    rates: DataFrame,
    paths: RunPaths,
    run_day: date,
    on_fail: str = "raise",
    logged_at: datetime | None = None,
    job: str = "validated_transactions_load",
) -> DataFrame:
    """Transactions load gated by the quality rules.

    The cleaned, enriched table is staged once.  All rules run in one aggregate over the
    staged copy, and the rows stored in the end must be as many as those validated.  ``PASS``
    publishes the staged copy (without a status column).  ``FAIL`` publishes nothing for
    the day (other days are untouched), appends one alert per failed rule and the run-log
    row, then raises :class:`ValidationFailedError` when ``on_fail="raise"``; with
    ``on_fail="warn"`` the table is published anyway and the log says ``FAIL``.  A
    missing input fails; an input with no rows passes every rule and publishes an empty
    day.
    """
    ensure_utc(spark)
    logged_at = logged_at or utc_now()
    feed = _read_feed(spark, feed_path, allow_empty=True)
    if feed is None:
        row = append_run_log(spark, paths.run_log, "transactions", run_day, 0, 0, "FAIL", logged_at)
        _alert(spark, paths, job, "missing_input", f"{job}: input {feed_path} is missing or empty", logged_at)
        if on_fail == "raise":
            raise ValidationFailedError("transactions input missing", row)
        return row

    staging = paths.staging("transactions")
    _cleaned_transactions(feed, rates).write.parquet(staging)
    staged = spark.read.parquet(staging)
    rows_in, rows_before = feed.count(), staged.count()
    failed_rules = [r for r in validation_report(staged).collect() if not r["passed"]]
    status, rows_after = "FAIL" if failed_rules else "PASS", rows_before

    if status == "PASS" or on_fail == "warn":
        rows_after = publish_day(staged, paths.published("transactions"), run_day)
        _warn_missing_rates(staged, rates)
        status = status if rows_after == rows_before else "FAIL"
    if status == "FAIL":
        for r in failed_rules:
            _alert(
                spark, paths, job, r["rule"],
                f"{job}: rule {r['rule']} failed on {r['violating_rows']} rows ({r['detail']})",
                logged_at,
            )
        if rows_before != rows_after:
            _alert(spark, paths, job, "reconcile_counts",
                   f"{job}: {rows_before} rows validated, {rows_after} published", logged_at)
    row = append_run_log(spark, paths.run_log, "transactions", run_day, rows_in, rows_before, status, logged_at)
    remove_own_dir(spark, staging)
    if status == "FAIL" and on_fail == "raise":
        raise ValidationFailedError(
            f"transactions for {run_day} failed: {[r['rule'] for r in failed_rules]}", row
        )
    return row


def validated_transactions_load(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    run_day: date | None = None,
    on_fail: str = "raise",
) -> DataFrame:
    """The gated transactions job; returns the run-log row it wrote.  A failed gate logs and
    alerts, publishes nothing and ends the job with ``ValidationFailedError``, which carries
    the row."""
    run_day = run_day or DEFAULT_SETTINGS.run_day
    paths = RunPaths(out_dir or shared_work_dir(spark, "validated_transactions_load"))
    rates = _run_day_rates(spark, tables_dir, run_day, paths)
    return load_validated_transactions(
        spark, tables.table_path(tables_dir, tables.TXN_FEED), rates, paths, run_day, on_fail
    )


# ---- staged feeds for reloading many days -------------------------------------------------

@dataclass(frozen=True)
class StagedFeed:
    """A feed cleaned and deduplicated once, with its raw and cleaned row counts."""

    path: str
    rows: DataFrame
    rows_in: int
    rows_out: int


def stage_feed(spark: SparkSession, feed_path: str, dataset: str, paths: RunPaths) -> StagedFeed | None:
    """Clean and deduplicate a feed once into a staging table (``None`` when missing or
    empty).  Transactions are staged before enrichment, since each day has its own
    snapshot.

    Every day stores these rows again, so they are laid out to take little room: the rows of
    a shopper and visit stand together, and publishing keeps that order."""
    ensure_utc(spark)
    feed = _read_feed(spark, feed_path)
    if feed is None:
        return None
    spread = tables.spread_small_input(feed)
    cleaned = clean_clickstream(spread) if dataset == "clickstream" else clean_transactions(spread)
    staging = paths.staging(dataset)
    rows = dedup_rows(cleaned)
    if "user_id" in rows.columns:
        order = [c for c in ("user_id", "session_id", "click_time", "txn_time") if c in rows.columns]
        rows = rows.hint("rebalance", "user_id").sortWithinPartitions(*order)
    rows.write.option("compression", "zstd").parquet(staging)
    rows = spark.read.parquet(staging)
    return StagedFeed(staging, rows, feed.count(), rows.count())


def publish_staged(
    spark: SparkSession,
    staged: StagedFeed | None,
    dataset: str,
    paths: RunPaths,
    run_day: date,
    rates: DataFrame | None = None,
    logged_at: datetime | None = None,
) -> DataFrame:
    """Publish a staged feed under ``run_day`` (transactions enriched with ``rates``) and
    append its run-log row; a missing feed logs ``0, 0, FAIL``."""
    logged_at = logged_at or utc_now()
    if staged is None:
        return append_run_log(spark, paths.run_log, dataset, run_day, 0, 0, "FAIL", logged_at)
    rows = staged.rows if rates is None else enrich_usd(staged.rows, rates)
    publish_day(rows, paths.published(dataset), run_day)
    return append_run_log(
        spark, paths.run_log, dataset, run_day, staged.rows_in, staged.rows_out, "PASS", logged_at
    )


# ---- rates and the whole run ------------------------------------------------------------

def ingest_rates(spark: SparkSession, tables_dir: str, paths: RunPaths, run_day: date) -> DataFrame:
    """Archive accepted documents per folder day and stage the run day's snapshot."""
    write_archive(rate_jobs.archive(spark, tables_dir), paths.archive)
    return _run_day_rates(spark, tables_dir, run_day, paths)


def daily_run(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, run_day: date | None = None
) -> DataFrame:
    """Rates, clickstream load and gated transactions load for one day; returns the
    run-log rows this run appended.  A failed dataset logs ``FAIL`` and raises an alert;
    the other dataset still runs."""
    run_day = run_day or DEFAULT_SETTINGS.run_day
    paths = RunPaths(out_dir or shared_work_dir(spark, "daily_run"))
    logged_at = utc_now()
    rates = ingest_rates(spark, tables_dir, paths, run_day)
    rows = [load_clickstream(spark, tables.table_path(tables_dir, tables.CLICKSTREAM_FEED), paths, run_day, logged_at)]
    if rows[0].first()["validation_status"] == "FAIL":
        _alert(spark, paths, "clickstream_daily_load", "missing_input", "clickstream_daily_load: input missing", logged_at)
    try:
        rows.append(
            load_validated_transactions(
                spark, tables.table_path(tables_dir, tables.TXN_FEED), rates, paths, run_day, "raise", logged_at
            )
        )
    except ValidationFailedError as failure:
        log.error("%s", failure)
        rows.append(failure.log_row)
    return rows[0].unionByName(rows[1])


def run_log_append(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, run_day: date | None = None
) -> DataFrame:
    """Run the clickstream load against an existing run log and return the whole log.

    The log lives at ``<out_dir>/logs/run_log``; when it does not exist yet it is created
    from the history table of earlier runs.  Earlier rows are never rewritten."""
    run_day = run_day or DEFAULT_SETTINGS.run_day
    paths = RunPaths(out_dir or shared_work_dir(spark, "run_log_append"))
    if not path_exists(spark, paths.run_log):
        history = tables.run_history(spark, tables_dir)
        history.select(*[F.col(f.name).cast(f.dataType) for f in RUN_LOG_SCHEMA.fields]).write.mode(
            "append"
        ).parquet(paths.run_log)
    load_clickstream(spark, tables.table_path(tables_dir, tables.CLICKSTREAM_FEED), paths, run_day)
    return read_log(spark, paths.run_log, RUN_LOG_SCHEMA)


def alert_log_append(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, run_day: date | None = None
) -> DataFrame:
    """Evaluate the transaction rules for the run day and append one alert per failed
    rule; return the rows this run appended (``rule, alerted_at, message``)."""
    from daybatch.plans.inputs import enriched_transactions

    run_day = run_day or DEFAULT_SETTINGS.run_day
    paths = RunPaths(out_dir or shared_work_dir(spark, "alert_log_append"))
    alerted_at = utc_now()
    job = "validated_transactions_load"
    report = validation_report(enriched_transactions(spark, tables_dir, run_day))
    alerts = report.filter(~F.col("passed")).select(
        F.lit(job).alias("job"),
        "rule",
        F.lit(alerted_at).cast("timestamp").alias("alerted_at"),
        F.format_string("%s: rule %s failed on %s rows", F.lit(job), F.col("rule"), F.col("violating_rows")).alias(
            "message"
        ),
    )
    append_alerts(alerts, paths.alert_log)
    return (
        read_log(spark, paths.alert_log, ALERT_LOG_SCHEMA)
        .filter(F.col("alerted_at") == F.lit(alerted_at).cast("timestamp"))
        .select("rule", "alerted_at", "message")
    )
