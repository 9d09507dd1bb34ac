"""Checking published rows against the cleaned rows they should be."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybatch.plans.daily import RunPaths
from daybatch.session import utc_now
from daybatch.sinks.tables import append_alerts


def compare_rows(expected: DataFrame, published: DataFrame) -> DataFrame:
    """One row per ``ingest_date`` of ``published``: ``rows_expected, rows_published, missing,
    unexpected, status``.

    Rows are equal if all columns are (nulls equal), in any order.  Copies count: a row
    published twice is one too many.  Both tables meet in one aggregate that combines copies
    before the shuffle, so neither a common row nor the order of rows matters."""
    days = [F.lit(r["ingest_date"]) for r in published.select("ingest_date").distinct().collect()]
    columns = expected.columns
    per_day = expected.withColumn("ingest_date", F.explode(F.array(*days).cast("array<date>")))
    wanted = per_day.select("ingest_date", *columns, F.lit(1).alias("want"), F.lit(0).alias("have"))
    stored = published.select("ingest_date", *columns, F.lit(0).alias("want"), F.lit(1).alias("have"))
    per_row = wanted.unionByName(stored).groupBy("ingest_date", *columns).agg(
        F.sum("want").alias("want"), F.sum("have").alias("have")
    )
    more = lambda a, b: F.sum(F.greatest(F.col(a) - F.col(b), F.lit(0)))
    counts = per_row.groupBy("ingest_date").agg(
        F.sum("want").alias("rows_expected"),
        F.sum("have").alias("rows_published"),
        more("want", "have").alias("missing"),
        more("have", "want").alias("unexpected"),
    )
    same = (F.col("missing") == 0) & (F.col("unexpected") == 0)
    return counts.withColumn("status", F.when(same, "PASS").otherwise("FAIL"))


def verify_published(expected: DataFrame, paths: RunPaths, dataset: str) -> DataFrame:
    """Compare the published days of a dataset with ``expected``, read back from their files, and
    append an alert per day that differs.  Equal counts are not enough: lost rows that others
    replace, and altered ones, fail too."""
    spark = expected.sparkSession
    report = compare_rows(expected, spark.read.parquet(paths.published(dataset))).collect()
    result = spark.createDataFrame(
        report,
        "ingest_date date, rows_expected bigint, rows_published bigint, missing bigint, unexpected bigint, status string",
    )
    append_alerts(
        result.where("status = 'FAIL'").select(
            F.lit("verify_published").alias("job"),
            F.lit("published_rows").alias("rule"),
            F.lit(utc_now()).alias("alerted_at"),
            F.format_string(
                f"{dataset} for %s: %s rows missing, %s unexpected", "ingest_date", "missing", "unexpected"
            ).alias("message"),
        ),
        paths.alert_log,
    )
    return result
