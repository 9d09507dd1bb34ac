"""Replacing partitions of a published table so that a stop at any point loses no row.

The new rows are written once, in full, under ``<root>/_rewrites``, which readers of the table
skip.  Only then are the old partitions emptied, one after another, and the new files moved into
their place.  A small log beside them says which rewrites are staged, with the files that each
replaces, and which are applied.  A run stopped before the first entry has changed nothing.  One
stopped later left every row in a staged or a moved file, and whoever writes to the table next
finishes it first with :func:`finish_rewrites`.
"""

from __future__ import annotations

import json
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybatch.sinks.storage import data_files, move_file, path_exists, remove_own_dir, subfolders

log = logging.getLogger("daybatch")

_ENTRY = ["name", "partition_column", "partition_values", "replaced_files", "row_schema"]
_LOG_SCHEMA = (
    "name string, partition_column string, partition_values array<string>, replaced_files array<string>, "
    "row_schema string, state string"
)


def _folder(root: str) -> str:
    return f"{root.rstrip('/')}/_rewrites"


def _note(spark: SparkSession, root: str, *entry) -> None:
    spark.createDataFrame([entry], _LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{_folder(root)}/log")


def _files(spark: SparkSession, root: str, partition: str) -> set[str]:
    return {f"{partition}/{name}" for name in data_files(spark, f"{root}/{partition}")}


def _apply(
    spark: SparkSession, root: str, name: str, column: str, values: list[str], replaced: list[str], row_schema: str
) -> None:
    """Put the staged rows in place.  Doing so again, or after a stop midway, completes it."""
    nothing = spark.createDataFrame([], T.StructType.fromJson(json.loads(row_schema)))
    for partition in (f"{column}={value}" for value in values):
        new = f"{_folder(root)}/{name}/{partition}"
        # New files are moved only after all of the old ones are gone.
        if _files(spark, root, partition) & set(replaced) or not path_exists(spark, f"{root}/{partition}"):
            nothing.write.mode("overwrite").parquet(f"{root}/{partition}")
        for kind in subfolders(spark, new):
            for file in data_files(spark, f"{new}/{kind}"):
                move_file(spark, f"{new}/{kind}/{file}", f"{root}/{partition}/{kind.rpartition('=')[2]}-{file}")


def finish_rewrites(spark: SparkSession, root: str) -> None:
    """Put in place what a stopped run had staged in full."""
    if not path_exists(spark, f"{_folder(root)}/log"):
        return
    entries = spark.read.schema(_LOG_SCHEMA).parquet(f"{_folder(root)}/log")
    open_ = entries.groupBy(*_ENTRY).agg(F.count(F.lit(1)).alias("n")).where("n = 1")
    for entry in open_.select(*_ENTRY).collect():
        _apply(spark, root, *entry)
        _note(spark, root, *entry, "applied")
        log.warning(
            "finished a stopped rewrite of %s; its staging folder %s/%s is no longer needed", root, _folder(root), entry["name"]
        )


def replace_partitions(rows: DataFrame, root: str, column: str, values: list | None = None) -> list[str]:
    """Replace partitions of the table at ``root`` by ``rows`` and return their values.

    ``values`` names the partitions, those that end up empty included.  Without it, ``rows``
    has a boolean column ``changed``, which is not stored, and only partitions with a changed
    row are replaced.  Every task writes a file for each partition it has rows of, so rows that
    are spread over the tasks should come with a ``rebalance`` hint on ``column``.  ``rows`` may
    read from the table itself; call :func:`finish_rewrites` before reading."""
    spark, root, name = rows.sparkSession, root.rstrip("/"), uuid.uuid4().hex[:12]
    stage = f"{_folder(root)}/{name}"
    if values is not None:
        rows = rows.withColumn("changed", F.lit(True))
    rows.write.option("compression", "zstd").partitionBy(column, "changed").parquet(stage)
    if values is None:
        staged = subfolders(spark, stage)
        values = [p.partition("=")[2] for p in staged if "changed=true" in subfolders(spark, f"{stage}/{p}")]
    values = [str(value) for value in values]
    if values:
        replaced = sorted(file for value in values for file in _files(spark, root, f"{column}={value}"))
        entry = name, column, values, replaced, rows.drop(column, "changed").schema.json()
        _note(spark, root, *entry, "staged")
        _apply(spark, root, *entry)
        _note(spark, root, *entry, "applied")
    remove_own_dir(spark, stage)
    return values
