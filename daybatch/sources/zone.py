"""Reading landed files from folders: CSV files as numbered lines, JSON files as whole texts.

A landing zone is a folder ``<zone>/<dataset>/<yyyy-MM-dd>/<file>``.  Its files are named by
their path from the zone's own name on, such as ``landing/transactions/2025-09-30/a.csv``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybatch.sinks.storage import path_exists


def _file_name(depth: int) -> Column:
    """The last ``depth`` segments of the path of the file being read."""
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return F.substring_index(path, "/", -depth)


def zone_lines(spark: SparkSession, zone: str, dataset: str, staging: str) -> DataFrame | None:
    """``file_path, line_no, line`` of every file ``<zone>/<dataset>/<day>/*.csv``, or None if
    there is none.

    Spark's CSV reader takes one header for all files; here each has its own, so the lines are
    read as text.  Large files are read in blocks by many tasks.  Each task counts its lines,
    and a sum over the blocks of a file turns these counts into line numbers.  The lines are
    stored at ``staging`` first, so that all later steps see the same numbers."""
    if not path_exists(spark, f"{zone}/{dataset}"):
        return None
    text = (
        spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv")
        .text(f"{zone}/{dataset}")
    )
    text.select(
        _file_name(4).alias("file_path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line"),
    ).write.parquet(staging)
    lines = spark.read.parquet(staging)
    if lines.isEmpty():
        return None
    earlier = Window.partitionBy("file_path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file_path", "block").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    blocks = blocks.withColumn("lines_before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
    number = F.col("lines_before") + F.col("place") - F.col("first") + 1
    return lines.join(blocks, ["file_path", "block"]).select("file_path", number.alias("line_no"), "line")


def folder_texts(spark: SparkSession, folder: str) -> DataFrame:
    """``file_path, body``: the whole text of every JSON file under ``folder``; the name is
    ``<folder's name>/<day>/<file>``.  Meant for small files, each of which is one row."""
    texts = (
        spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.json")
        .text(folder, wholetext=True)
    )
    return texts.select(_file_name(3).alias("file_path"), F.col("value").alias("body"))
