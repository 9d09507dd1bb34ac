"""Loads that start from folders of landed files: CSV feeds with headers of their own, and
exchange-rate answers as JSON files."""

from __future__ import annotations

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybatch.config import EXPECTED_COLUMNS, LoadWindow
from daybatch.functions.timeparse import parse_utc
from daybatch.operators.clean import dedup_rows
from daybatch.operators.enrich import size_checked_broadcast
from daybatch.plans.daily import RunPaths
from daybatch.plans.landed import warn_skipped_enrichment
from daybatch.plans.rates import NoRateSnapshotError
from daybatch.session import ensure_utc, utc_now
from daybatch.sinks.rewrites import finish_rewrites, replace_partitions
from daybatch.sinks.storage import remove_own_dir
from daybatch.sinks.tables import RUN_LOG_SCHEMA, append_run_log, publish_day
from daybatch.sources import landed
from daybatch.sources import rates as rate_docs
from daybatch.sources.zone import folder_texts, zone_lines

log = logging.getLogger("daybatch")

DATASETS = ("clickstream", "transactions")


def _records(spark: SparkSession, zone: str, dataset: str, paths: RunPaths) -> DataFrame | None:
    """The parsed records of a dataset's files, stored once; None without a data record."""
    ensure_utc(spark)
    lines = zone_lines(spark, zone, dataset, paths.staging(f"{dataset}-lines"))
    if lines is None:
        log.warning("missing input: %s/%s", zone, dataset)
        return None
    staged = paths.staging(f"{dataset}-records")
    landed.parsed_records(lines).write.parquet(staged)
    parsed = spark.read.parquet(staged)
    if parsed.isEmpty():
        log.warning("empty input: %s/%s", zone, dataset)
        return None
    return parsed


def _warn_skipped(parsed: DataFrame) -> None:
    both = landed.has_column("amount") & landed.has_column("currency")
    warn_skipped_enrichment(parsed.select("file_path", both.alias("enriched")).distinct())


def typed_rows(parsed: DataFrame, dataset: str) -> DataFrame:
    """The well-formed records of a dataset with typed columns and parsed times.

    Transactions keep all other values as ``extra``, sorted by name.  Of a name that a header
    repeats, only the first column counts."""
    if dataset == "clickstream":
        return landed.typed_clickstream(parsed).withColumn("click_time", parse_utc(F.col("click_time")))
    extra = F.array_sort(landed.other_fields(EXPECTED_COLUMNS[dataset], repeated=False))
    return landed.typed_transactions(parsed, extra.alias("extra")).withColumn("txn_time", parse_utc(F.col("txn_time")))


def _with_usd(rows: DataFrame, rates: DataFrame, *keys: str) -> DataFrame:
    """Add ``amount_in_usd`` by ``rates(currency, rate, *keys)``, one snapshot per value of the keys."""
    known = size_checked_broadcast(rates.select(F.col("currency").alias("code"), "rate", *keys), max_rows=2_000_000)
    usd = F.try_divide(F.col("amount"), F.nullif(F.col("rate"), F.lit(0.0)))
    joined = rows.withColumn("code", F.upper("currency")).join(known, ["code", *keys], "left")
    return joined.select(*rows.columns, usd.alias("amount_in_usd"))


def load_transaction_files(
    spark: SparkSession, zone: str, rates: DataFrame, paths: RunPaths, run_day: date, logged_at: datetime | None = None
) -> DataFrame:
    """Publish all transaction files of a landing zone under ``run_day``; return the run-log row.

    Columns are matched by standardized name.  One that a file lacks is null, and further ones
    are kept in ``extra``; files without amount or currency get no USD amount and a warning.
    Rows equal in all columns are published once.  Without a data record the day is logged as
    ``0, 0, FAIL`` and nothing is published."""
    logged_at = logged_at or utc_now()
    parsed = _records(spark, zone, "transactions", paths)
    if parsed is None:
        return append_run_log(spark, paths.run_log, "transactions", run_day, 0, 0, "FAIL", logged_at)
    _warn_skipped(parsed)
    rows = dedup_rows(typed_rows(parsed, "transactions").drop("file_path"))
    columns = [c for c in rows.columns if c != "extra"]
    rows = _with_usd(rows, rates).select(*columns, "amount_in_usd", "extra")
    rows_out = publish_day(rows, paths.published("transactions"), run_day)
    rows_in = parsed.where("not malformed").count()
    return append_run_log(spark, paths.run_log, "transactions", run_day, rows_in, rows_out, "PASS", logged_at)


def day_snapshots(accepted: DataFrame, window: LoadWindow) -> DataFrame:
    """``ingest_date, currency, rate``: for each day of the window, the rates of the accepted
    document with the latest update on or before it."""
    days = F.explode(F.sequence(F.greatest("snapshot_day", F.lit(window.first_day)), F.lit(window.last_day)))
    usable = accepted.where(F.col("snapshot_day") <= F.lit(window.last_day)).withColumn("ingest_date", days)
    latest = F.max_by("conversion_rates", F.struct("time_last_update_unix", "fetched_at", "fetch_id"))
    per_day = usable.groupBy("ingest_date").agg(latest.alias("rates"))
    return per_day.select("ingest_date", F.explode("rates").alias("currency", "rate"))


def load_landing_zone(
    spark: SparkSession, zone: str, accepted: DataFrame, paths: RunPaths, window: LoadWindow
) -> DataFrame:
    """Load every day of the window from its own folders, with the rates valid on that day.

    All days of a dataset are one Spark job: each file belongs to the day of its folder, and
    rows are deduplicated within their day.  A day is replaced as a whole and other days stay.
    Returns the run-log rows: a day without a data record is ``0, 0, FAIL`` and is not published."""
    calendar = spark.range(1).select(F.explode(F.sequence(F.lit(window.first_day), F.lit(window.last_day))).alias("ingest_date"))
    logged_at, logs = utc_now(), []
    for dataset in DATASETS:
        parsed = _records(spark, zone, dataset, paths)
        counts = calendar.limit(0).select("ingest_date", F.lit(0).alias("rows_in"), F.lit(0).alias("rows_out"))
        if parsed is not None:
            day = landed.day_of(F.col("file_path")).alias("ingest_date")
            parsed = parsed.where(day.between(F.lit(window.first_day), F.lit(window.last_day)) & ~F.col("malformed"))
            rows = typed_rows(parsed, dataset).select("*", day).drop("file_path")
            rows = dedup_rows(rows)
            if dataset == "transactions":
                _warn_skipped(parsed)
                rows = _with_usd(rows, day_snapshots(accepted, window), "ingest_date")
            came = parsed.groupBy(day).agg(F.count(F.lit(1)).alias("rows_in"))
            root = paths.published(dataset)
            finish_rewrites(spark, root)
            days = [r["ingest_date"] for r in came.select("ingest_date").collect()]
            replace_partitions(rows.hint("rebalance", "ingest_date"), root, "ingest_date", days)
            stored = spark.read.parquet(root).groupBy("ingest_date").agg(F.count(F.lit(1)).alias("rows_out"))
            counts = came.join(stored, "ingest_date")
        logs.append(calendar.join(counts, "ingest_date", "left").select(F.lit(dataset).alias("dataset"), "ingest_date", "rows_in", "rows_out"))
    both = logs[0].unionByName(logs[1]).withColumn("found", F.col("rows_in").isNotNull()).fillna(0)
    rows = both.withColumn("validation_status", F.when(F.col("found"), "PASS").otherwise("FAIL"))
    rows = rows.withColumn("logged_at", F.lit(logged_at))
    rows = [tuple(r) for r in rows.select(*RUN_LOG_SCHEMA.names).orderBy("ingest_date", "dataset").collect()]
    for dataset, day, *_, status, _ in rows:
        if status == "FAIL":
            log.warning("no %s for %s; nothing published", dataset, day)
    out = spark.createDataFrame(rows, RUN_LOG_SCHEMA)
    out.coalesce(1).write.mode("append").parquet(paths.run_log)
    return out


def load_rate_files(spark: SparkSession, folder: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Publish the rates of a folder ``<folder>/<yyyy-MM-dd>/<fetch id>.json`` by ``snapshot_date``.

    Returns ``(snapshot_date, currency, rate, fetch_id)`` of the days read, and the rejected files
    with their reason: ``unparsable`` if the text is not one JSON object, ``result`` if its
    result is not ``success``.  Of several accepted files of a day, the one updated last counts
    (ties: greatest fetch id).  Only days with an accepted file are replaced.  Fails if no file
    is accepted."""
    ensure_utc(spark)
    files = folder_texts(spark, folder).select(
        F.regexp_extract("file_path", r"([^/]*)\.json$", 1).try_cast("bigint").alias("fetch_id"),
        F.col("file_path").alias("landed_path"),
        F.lit(None).cast("timestamp").alias("fetched_at"),
        F.lit(200).alias("http_status"),
        "body",
    )
    staged = f"{RunPaths(out_dir).staging('rate-files')}"
    rate_docs.with_acceptance(rate_docs.parse_fetches(files)).drop("body").write.parquet(staged)
    judged = spark.read.parquet(staged)
    rejected = judged.where("not accepted").select(F.col("landed_path").alias("file_path"), "reason").collect()
    for row in rejected:
        log.warning("rejected rate file %s: %s", row["file_path"], row["reason"])
    latest = F.max_by(
        F.struct("conversion_rates", "fetch_id"), F.struct(F.coalesce("time_last_update_unix", F.lit(-(1 << 63))), "fetch_id")
    )
    chosen = judged.where("accepted and folder_day is not null").groupBy(F.col("folder_day").alias("snapshot_date")).agg(latest.alias("d"))
    rates = chosen.select("snapshot_date", F.explode("d.conversion_rates").alias("currency", "rate"), "d.fetch_id")
    days = [r["snapshot_date"] for r in chosen.select("snapshot_date").collect()]
    if not days:
        raise NoRateSnapshotError(f"no accepted rate file in {folder}")
    root = f"{out_dir}/published/rates"
    finish_rewrites(spark, root)
    replace_partitions(rates.hint("rebalance", "snapshot_date"), root, "snapshot_date", days)
    remove_own_dir(spark, staged)
    published = spark.read.parquet(root).where(F.col("snapshot_date").isin(days))
    return (
        published.select("snapshot_date", "currency", "rate", "fetch_id"),
        spark.createDataFrame(rejected, "file_path string, reason string"),
    )
