"""Jobs over landed CSV files (held as a table of physical lines).

Records are rebuilt and split by :mod:`daybatch.sources.landed`; every job here is a
grouped aggregate or a filter over those records, keyed by file.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybatch.config import DEFAULT_SETTINGS, EXPECTED_COLUMNS, LoadWindow
from daybatch.functions.values import null_tokens, to_double, to_long
from daybatch.session import ensure_utc, shared_work_dir, utc_now
from daybatch.sources import landed
from daybatch.sources import tables

log = logging.getLogger("daybatch")


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return tables.landed_lines(spark, tables_dir)


def _files(lines: DataFrame, dataset: str | None = None) -> DataFrame:
    files = landed.landed_files(lines)
    return files if dataset is None else files.filter(F.col("dataset") == dataset)


def csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed transaction files as typed rows (one per well-formed record)."""
    return landed.typed_transactions(landed.parsed_records(_lines(spark, tables_dir)))


def union_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All landed clickstream files as one table, repeated records kept, with the source
    file; columns matched by standardized name."""
    return landed.typed_clickstream(landed.parsed_records(_lines(spark, tables_dir)))


def _per_file_counts(parsed: DataFrame) -> DataFrame:
    return parsed.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(~F.col("malformed")).alias("loaded"),
        F.count_if(F.col("malformed")).alias("quarantined"),
    )


def file_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data records per landed file (0 for header-only files) and a total row with a null
    ``file_path``."""
    lines = _lines(spark, tables_dir)
    counts = _per_file_counts(landed.parsed_records(lines))
    per_file = _files(lines).join(counts, "file_path", "left").select(
        "file_path", F.coalesce("records", F.lit(0)).alias("rows")
    )
    return per_file.rollup("file_path").agg(F.sum("rows").alias("rows")).filter(
        F.col("file_path").isNotNull() | (F.grouping("file_path") == 1)
    ).select("file_path", F.col("rows").cast("bigint"))


def landed_csv_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load landed files: well-formed records per dataset (standardized, typed columns, any
    further fields by name; datasets without a schema as fields by name, under ``others``),
    malformed records with file and line number to a quarantine table, and per-file
    counts returned.  Header-only files produce no data and no error."""
    out_dir = out_dir or shared_work_dir(spark, "landed_csv_ingest")
    lines = _lines(spark, tables_dir)
    staged_path = f"{out_dir}/staging/records"
    landed.parsed_records(lines).write.mode("overwrite").parquet(staged_path)
    parsed = spark.read.parquet(staged_path)
    typed = {"clickstream": landed.typed_clickstream, "transactions": landed.typed_transactions}
    for dataset, rows in typed.items():
        others = landed.other_fields(EXPECTED_COLUMNS[dataset]).alias("other_fields")
        rows(parsed, others).write.mode("overwrite").parquet(f"{out_dir}/loaded/{dataset}")
    landed.other_datasets(parsed).write.mode("overwrite").partitionBy("dataset").parquet(f"{out_dir}/loaded/others")
    parsed.filter("malformed").select("file_path", "line_no", "record").write.mode("overwrite").parquet(
        f"{out_dir}/quarantine"
    )
    counts = _per_file_counts(parsed)
    return _files(lines).join(counts, "file_path", "left").select(
        "file_path",
        "dataset",
        F.coalesce("records", F.lit(0)).alias("records"),
        F.coalesce("loaded", F.lit(0)).alias("loaded"),
        F.coalesce("quarantined", F.lit(0)).alias("quarantined"),
    )


def _calendar(spark: SparkSession, window: LoadWindow) -> DataFrame:
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(window.first_day), F.lit(window.last_day))).alias("day")
    )


def optional_scan_days(spark: SparkSession, tables_dir: str, window: LoadWindow | None = None) -> DataFrame:
    """Per day of the window: landed clickstream files, their data records, and status
    MISSING (no file), EMPTY (no data record) or OK (lazy)."""
    window = window or DEFAULT_SETTINGS.window
    lines = _lines(spark, tables_dir)
    files = _files(lines, "clickstream")
    records = landed.parsed_records(lines).filter(F.col("dataset") == "clickstream").groupBy(
        "file_path"
    ).agg(F.count(F.lit(1)).alias("records"))
    per_day = (
        files.join(records, "file_path", "left")
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("files"), F.coalesce(F.sum("records"), F.lit(0)).alias("records"))
    )
    return (
        _calendar(spark, window)
        .join(per_day, "day", "left")
        .select(
            "day",
            F.coalesce("files", F.lit(0)).alias("files"),
            F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        )
        .withColumn(
            "status",
            F.when(F.col("files") == 0, "MISSING").when(F.col("records") == 0, "EMPTY").otherwise("OK"),
        )
    )


def optional_scan(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, window: LoadWindow | None = None
) -> DataFrame:
    """Find missing and empty clickstream days, warn, and log ``0, 0, FAIL`` for each."""
    out_dir = out_dir or shared_work_dir(spark, "optional_scan")
    days = optional_scan_days(spark, tables_dir, window)
    staged = f"{out_dir}/scan"
    days.write.mode("overwrite").parquet(staged)
    result = spark.read.parquet(staged)
    logged_at = utc_now()
    failed = result.filter(F.col("status") != "OK")
    for row in failed.select("day", "status").orderBy("day").toLocalIterator():
        log.warning("clickstream input for %s is %s; nothing published", row.day, row.status)
    failed.select(
        F.lit("clickstream").alias("dataset"),
        F.col("day").alias("ingest_date"),
        F.lit(0).cast("bigint").alias("rows_in"),
        F.lit(0).cast("bigint").alias("rows_out"),
        F.lit("FAIL").alias("validation_status"),
        F.lit(logged_at).cast("timestamp").alias("logged_at"),
    ).write.mode("append").parquet(f"{out_dir}/logs/run_log")
    return result


def optional_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed transaction file: which of enrichment and the currency rule can run."""
    lines = _lines(spark, tables_dir)
    headers = landed.file_headers(landed.landed_records(lines))
    files = _files(lines, "transactions").join(headers, "file_path", "left")
    has_amount = F.coalesce(F.array_contains("header_names", "amount"), F.lit(False))
    has_currency = F.coalesce(F.array_contains("header_names", "currency"), F.lit(False))
    out = files.select(
        "file_path",
        has_amount.alias("has_amount"),
        has_currency.alias("has_currency"),
        (has_amount & has_currency).alias("enriched"),
        has_currency.alias("currency_rule_run"),
    )
    warn_skipped_enrichment(out)
    return out


def warn_skipped_enrichment(report: DataFrame) -> None:
    """Warn once per landed file whose enrichment is skipped."""
    for row in report.filter(~F.col("enriched")).select("file_path").toLocalIterator():
        log.warning("no amount/currency columns in %s; enrichment skipped", row.file_path)


def _null_in_own_columns() -> Column:
    names = F.col("header_names")

    def value_missing(i: Column) -> Column:
        name = F.get(names, i)
        text = null_tokens(F.get(F.col("fields"), i))
        typed_missing = (
            F.when(name.isin("transaction_id", "user_id"), to_long(text).isNull())
            .when(name == "amount", to_double(text).isNull())
            .otherwise(text.isNull())
        )
        return typed_missing

    return F.exists(F.sequence(F.lit(0), F.size(names) - 1), value_missing)


def rule_report_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The transaction rules run per landed transaction file."""
    lines = _lines(spark, tables_dir)
    parsed = landed.parsed_records(lines).filter(
        (F.col("dataset") == "transactions") & ~F.col("malformed")
    )
    amount = to_double(landed.field_by_name("amount"))
    currency = landed.field_by_name("currency")
    has_currency = landed.has_column("currency")
    per_file = parsed.select(
        "file_path",
        _null_in_own_columns().alias("_null"),
        F.coalesce(amount <= 0, F.lit(False)).alias("_nonpos"),
        has_currency.alias("_has_cur"),
        (~F.coalesce(F.upper(currency).isin(list(DEFAULT_SETTINGS.allowed_currencies)), F.lit(False))).alias("_bad"),
    ).groupBy("file_path").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if("_null").alias("null_rows"),
        F.count_if("_nonpos").alias("non_positive"),
        F.when(F.bool_or("_has_cur"), F.count_if("_bad")).alias("invalid_currency"),
    )
    headers = landed.file_headers(landed.landed_records(lines)).select(
        "file_path", F.array_contains("header_names", "currency").alias("_file_has_cur")
    )
    out = (
        _files(lines, "transactions")
        .join(headers, "file_path", "left")
        .join(per_file, "file_path", "left")
        .select(
            "file_path",
            F.coalesce("records", F.lit(0)).alias("records"),
            F.coalesce("null_rows", F.lit(0)).alias("null_rows"),
            F.coalesce("non_positive", F.lit(0)).alias("non_positive"),
            F.when(
                F.coalesce("_file_has_cur", F.lit(False)), F.coalesce("invalid_currency", F.lit(0))
            ).alias("invalid_currency"),
        )
    )
    failed = (F.col("null_rows") > 0) | (F.col("non_positive") > 0) | F.coalesce(F.col("invalid_currency") > 0, F.lit(False))
    return out.withColumn("status", F.when(failed, "failed").otherwise("passed"))


def standardize_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file and header field: raw and standardized name, and name collisions."""
    return landed.header_fields(_lines(spark, tables_dir))


def header_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files grouped by dataset and standardized header, with expected names missing and
    unexpected names present."""
    lines = _lines(spark, tables_dir)
    headers = landed.file_headers(landed.landed_records(lines))
    expected = landed.expected_columns_table(spark)
    per_file = (
        _files(lines)
        .join(headers, "file_path")
        .join(F.broadcast(expected), "dataset", "left")
        .select(
            "dataset",
            F.array_join("header_names", ",").alias("header"),
            F.array_except(F.coalesce("expected", F.array().cast("array<string>")), "header_names").alias("missing"),
            F.filter("header_names", lambda n: ~F.coalesce(F.array_contains(F.col("expected"), n), F.lit(False))).alias("extra"),
        )
    )
    return per_file.groupBy("dataset", "header").agg(
        F.count(F.lit(1)).alias("files"), F.first("missing").alias("missing"), F.first("extra").alias("extra")
    )
