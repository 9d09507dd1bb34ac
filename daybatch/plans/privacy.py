"""Erasing shoppers from everything published."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybatch.operators.enrich import size_checked_broadcast
from daybatch.plans.daily import RunPaths
from daybatch.sinks.rewrites import finish_rewrites, replace_partitions
from daybatch.sinks.storage import path_exists

DATASETS = ("clickstream", "transactions")
REPORT = "dataset string, ingest_date date, rows_before bigint, erased bigint, rows_after bigint"


def erase_users(
    spark: SparkSession, users: DataFrame | Sequence[int], out_dir: str, datasets: Sequence[str] = DATASETS
) -> DataFrame:
    """Remove every published row of the given shoppers; all other rows stay as they are.

    ``users`` is a list of ids or a table with ``user_id``.  Days without rows of theirs are not
    touched.  Rows without ``user_id`` stay, and ids without rows are no error.  A run that was
    stopped loses no other row; run again, it erases what is left.  Returns, per dataset and
    published day with rows, the rows before, erased and after, as counted on the stored files."""
    if not isinstance(users, DataFrame):
        users = spark.createDataFrame([(int(u),) for u in users], "user_id bigint")
    listed = size_checked_broadcast(users.select("user_id").where("user_id is not null").distinct())
    report = []
    for dataset in datasets:
        root = RunPaths(out_dir).published(dataset)
        if not path_exists(spark, root):
            continue
        finish_rewrites(spark, root)
        rows = spark.read.parquet(root)
        before = {r["ingest_date"]: r["count"] for r in rows.groupBy("ingest_date").count().collect()}
        theirs = rows.join(listed, "user_id", "left_semi").groupBy("ingest_date").count()
        erased = {r["ingest_date"]: r["count"] for r in theirs.collect()}
        if erased:
            others = rows.where(F.col("ingest_date").isin(list(erased))).join(listed, "user_id", "left_anti")
            replace_partitions(others.select(rows.columns), root, "ingest_date", list(erased))
        after = {r["ingest_date"]: r["count"] for r in spark.read.parquet(root).groupBy("ingest_date").count().collect()}
        report += [(dataset, day, n, erased.get(day, 0), after.get(day, 0)) for day, n in before.items()]
    return spark.createDataFrame(report, REPORT)
