"""Reading the project's source tables from a folder of Parquet tables.

Each table is ``<folder>/<name>.parquet``.  Reads are lazy: Catalyst prunes the columns
and pushes filters into the Parquet scan of whatever query uses them.
"""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from daybatch.session import ensure_utc

log = logging.getLogger("daybatch")

CLICKSTREAM_FEED = "clickstream_feed"
TXN_FEED = "txn_feed"
LANDED_LINES = "landed_lines"
RATE_FETCHES = "rate_fetches"
RUN_HISTORY = "run_history"

# The feeds grow with the shop's traffic; the rate fetches and the run history hold a
# few rows per day and are read as they are.
GROWING_TABLES = frozenset({CLICKSTREAM_FEED, TXN_FEED, LANDED_LINES})


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A source table; the session is pinned to UTC first, since every job reads event
    days and hours as UTC."""
    ensure_utc(spark)
    df = spark.read.parquet(table_path(tables_dir, name))
    return spread_small_input(df) if name in GROWING_TABLES else df


def spread_small_input(df: DataFrame) -> DataFrame:
    """Spread a read with fewer input splits than the cluster has cores over all cores.

    A feed landed as a few large Parquet row groups is read by a few tasks, and every
    per-row step before the first shuffle (time parsing, the map side of dedup) would run
    on those tasks alone.  A round-robin repartition costs one shuffle of the raw rows and
    is only taken for such inputs; a large feed of many files keeps its scan splits."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_optional(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame | None:
    """Read a dataset, or return None with a warning when the path does not exist."""
    try:
        return spark.read.format(fmt).options(**options).load(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            log.warning("missing input: %s", path)
            return None
        raise


def clickstream_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CLICKSTREAM_FEED)


def txn_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TXN_FEED)


def landed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LANDED_LINES)


def rate_fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, RATE_FETCHES)


def run_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, RUN_HISTORY)
