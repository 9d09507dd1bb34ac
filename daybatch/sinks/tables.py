"""Writers: day-partitioned publishing, append-only logs, CSV output and the rate archive.

Published tables are Parquet partitioned by ``ingest_date``.  A run replaces only its own
day through dynamic partition overwrite, so reruns are idempotent and other days stay
untouched.  Run and alert logs are append-only Parquet tables; a row is never rewritten.
"""

from __future__ import annotations

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybatch.sinks.rewrites import finish_rewrites
from daybatch.sinks.storage import data_files, path_exists

log = logging.getLogger("daybatch")

RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("dataset", T.StringType()),
        T.StructField("ingest_date", T.DateType()),
        T.StructField("rows_in", T.LongType()),
        T.StructField("rows_out", T.LongType()),
        T.StructField("validation_status", T.StringType()),
        T.StructField("logged_at", T.TimestampType()),
    ]
)

ALERT_LOG_SCHEMA = T.StructType(
    [
        T.StructField("job", T.StringType()),
        T.StructField("rule", T.StringType()),
        T.StructField("alerted_at", T.TimestampType()),
        T.StructField("message", T.StringType()),
    ]
)

# CSV has no null: a null is written as an unquoted empty field and an empty string as a
# quoted one (""), quotes are escaped by doubling, blanks are kept and timestamps keep
# microseconds and their offset.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
}
# Reading tells the two apart: the parser hands back ``nullValue`` for an unquoted empty
# field and ``emptyValue`` for a quoted one, so the null token is a text no field holds.
CSV_NULL_TOKEN = "\u0000\u0001null"
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": CSV_NULL_TOKEN,
    "emptyValue": "",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}


def publish_day(df: DataFrame, root: str, day: date) -> int:
    """Write ``df`` as the ``ingest_date=day`` partition of the table at ``root`` and return the
    number of rows now stored there.

    Only that day is replaced.  Spark's dynamic overwrite leaves a day alone when there are no
    rows for it, so its files are then still the old ones, and an empty dataset takes their
    place.  The count is read from the stored files: tasks that ran twice don't add to it."""
    spark = df.sparkSession
    finish_rewrites(spark, root)
    folder = f"{root.rstrip('/')}/ingest_date={day.isoformat()}"
    before = data_files(spark, folder)
    (
        df.withColumn("ingest_date", F.lit(day).cast("date"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "zstd")
        .partitionBy("ingest_date")
        .parquet(root)
    )
    if data_files(spark, folder) == before:
        df.drop("ingest_date").limit(0).write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder).count()


def read_day(spark: SparkSession, root: str, day: date) -> DataFrame:
    """Rows of one published day (partition pruning reads only that folder)."""
    return spark.read.parquet(root).filter(F.col("ingest_date") == F.lit(day).cast("date"))


def append_run_log(
    spark: SparkSession,
    log_path: str,
    dataset: str,
    ingest_date: date | None,
    rows_in: int,
    rows_out: int,
    status: str,
    logged_at: datetime,
) -> DataFrame:
    """Append one run-log row and return it as a DataFrame."""
    row = spark.createDataFrame(
        [(dataset, ingest_date, int(rows_in), int(rows_out), status, logged_at)], RUN_LOG_SCHEMA
    )
    row.write.mode("append").parquet(log_path)
    return row


def append_alerts(alerts: DataFrame, alert_path: str) -> None:
    """Append alert rows (``job, rule, alerted_at, message``) to the alert log."""
    alerts.select(*[F.col(f.name).cast(f.dataType) for f in ALERT_LOG_SCHEMA.fields]).write.mode(
        "append"
    ).parquet(alert_path)


def read_log(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The whole log, or an empty frame when it has never been written."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Headered CSV without an index column, one dataset folder."""
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)


def write_archive(archive: DataFrame, root: str) -> None:
    """Raw accepted documents, one per ``snapshot_date`` folder; a rerun replaces only
    the days it writes."""
    (
        archive.select("snapshot_date", "fetch_id", "body")
        .hint("rebalance", "snapshot_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("snapshot_date")
        .parquet(root)
    )


def write_batch(batch: DataFrame, root: str, batch_id: int) -> None:
    """Write the rows that a micro-batch changed to a folder of its own.  A batch that is
    replayed after a failure replaces only that folder; no earlier row is touched."""
    batch.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")


def newest_rows(spark: SparkSession, root: str, keys: list[str]) -> DataFrame:
    """The row of the latest batch for each key (nulls are equal) of a table written by
    :func:`write_batch`."""
    rows = spark.read.parquet(root)
    values = F.struct(*[c for c in rows.columns if c not in (*keys, "batch_id")])
    return rows.groupBy(*keys).agg(F.max_by(values, "batch_id").alias("newest")).select(*keys, "newest.*")
