"""Loads and reports driven by when files and clicks arrive, not by when they happened."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybatch.functions.timeparse import parse_utc
from daybatch.operators.clean import CLICK_COLUMNS, clean_clickstream, dedup_rows
from daybatch.operators.enrich import size_checked_broadcast
from daybatch.plans.runlog import log_day, succeeded
from daybatch.session import ensure_utc, shared_work_dir
from daybatch.sinks.storage import path_exists
from daybatch.sinks.tables import publish_day
from daybatch.sources import landed, tables


def _absent(rows: DataFrame, earlier: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """The rows that ``earlier`` does not have; nulls are equal."""
    same = F.lit(True)
    for column in columns:
        same = same & rows[column].eqNullSafe(earlier[column])
    return rows.join(earlier, same, "left_anti")


def load_new_files(spark: SparkSession, lines: DataFrame, notices: DataFrame, run_day: date, out_dir: str) -> DataFrame:
    """Publish the click files that arrived before ``run_day`` and that no earlier run loaded.

    ``notices(file_path, arrived_at)`` may repeat; the earliest counts, and a file without one is
    not loaded.  A click that an earlier run published is left out.  The rows go to
    ``ingest_date=<run_day>`` and the names of the files to a record of the run.  Both depend only
    on earlier runs and replace what this one wrote before, so a run that was stopped or is
    repeated neither loses nor repeats rows.  Returns all published rows."""
    ensure_utc(spark)
    root, record = f"{out_dir}/published/clickstream", f"{out_dir}/loaded_files"
    before = F.col("ingest_date") < F.lit(run_day)
    arrived = notices.groupBy("file_path").agg(F.min("arrived_at").alias("arrived_at"))
    files = arrived.where(F.col("arrived_at") < F.lit(run_day).cast("timestamp")).select("file_path")
    files = files.where(landed.dataset_of(F.col("file_path")) == "clickstream")
    if path_exists(spark, record):
        files = files.join(spark.read.parquet(record).where(before).select("file_path"), "file_path", "left_anti")
    files = files.join(lines.select("file_path").distinct(), "file_path", "left_semi")
    staged = f"{shared_work_dir(spark, 'new-files')}/clicks"
    new = landed.typed_clickstream(landed.parsed_records(lines.join(files, "file_path", "left_semi")))
    new = new.withColumn("click_time", parse_utc(F.col("click_time"))).select(*CLICK_COLUMNS)
    dedup_rows(new).write.parquet(staged)
    rows = spark.read.parquet(staged)
    if path_exists(spark, root):
        # Only clicks of the same span of time can be equal: other files are skipped.
        first, last = rows.agg(F.min("click_time"), F.max("click_time")).first()
        within = F.col("click_time").isNull() | F.col("click_time").between(F.lit(first), F.lit(last))
        rows = _absent(rows, spark.read.parquet(root).where(before & within), CLICK_COLUMNS)
    publish_day(rows, root, run_day)
    publish_day(files, record, run_day)
    return spark.read.parquet(root).select(*CLICK_COLUMNS, "ingest_date")


def load_arrivals(spark: SparkSession, arrivals: DataFrame, batch_day: date, root: str) -> None:
    """Publish the clicks received on ``batch_day`` under the day they happened.

    A click that an earlier batch published is left out.  Each batch adds files of its own to the
    days that it has clicks for and touches no other file; run again, it replaces only these."""
    mine = arrivals.where(F.to_date("arrived_at") == F.lit(batch_day)).select(*CLICK_COLUMNS)
    rows = dedup_rows(clean_clickstream(mine)).withColumn("event_day", F.to_date("click_time"))
    if path_exists(spark, root):
        earlier = spark.read.parquet(root).where(F.col("batch_day") < F.lit(batch_day))
        rows = _absent(rows, earlier, ("event_day", *CLICK_COLUMNS))
    (
        rows.withColumn("batch_day", F.lit(batch_day))
        .hint("rebalance", "event_day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("event_day", "batch_day")
        .parquet(root)
    )


def clicks_by_event_day(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load all arrivals, one batch per day of arrival; per event day and batch, the clicks added
    and the total after it."""
    ensure_utc(spark)
    arrivals = spark.read.parquet(tables.table_path(tables_dir, "click_arrivals"))
    root = f"{out_dir or shared_work_dir(spark, 'clicks_by_event_day')}/published/clicks"
    for row in arrivals.select(F.to_date("arrived_at").alias("day")).distinct().orderBy("day").collect():
        load_arrivals(spark, arrivals, row["day"], root)
    schema = "user_id bigint, session_id string, page_url string, click_time timestamp, event_day date, batch_day date"
    added = spark.read.schema(schema).parquet(root).groupBy("event_day", "batch_day").agg(F.count(F.lit(1)).alias("added"))
    total = F.expr("sum(added) over (partition by event_day order by batch_day)")
    return added.withColumn("total", total)


def _first_run(runs: Column, arrived_at: Column) -> Column:
    return F.array_min(F.filter(runs, lambda run: run["logged_at"] >= arrived_at))["day"]


def late_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: when it first arrived, how many seconds after the end of its day, and the
    first successful daily run that could read it."""
    ensure_utc(spark)
    files = landed.landed_files(tables.landed_lines(spark, tables_dir))
    notices = spark.read.parquet(tables.table_path(tables_dir, "file_arrivals"))
    arrived = notices.groupBy("file_path").agg(F.min("arrived_at").alias("arrived_at"))
    # The run log has a few rows a day: all runs of a dataset fit one row.
    runs = tables.run_history(spark, tables_dir).where(succeeded()).groupBy("dataset").agg(
        F.collect_list(F.struct("logged_at", log_day().alias("day"))).alias("runs")
    )
    midnight = F.date_add("day", 1).cast("timestamp")
    delay = F.floor((F.unix_micros("arrived_at") - F.unix_micros(midnight)) / 1_000_000)
    return files.join(arrived, "file_path", "left").join(size_checked_broadcast(runs), "dataset", "left").select(
        "file_path", "dataset", "day", "arrived_at", delay.alias("delay_s"),
        _first_run(F.col("runs"), F.col("arrived_at")).alias("first_run"),
    )
