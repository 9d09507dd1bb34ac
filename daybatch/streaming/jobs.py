"""Continuous variants of the daily jobs, on Structured Streaming.

Every job reads its feed with ``readStream`` (new Parquet files of a folder, or one
file), keeps its progress in a checkpoint folder on shared storage and writes only
through exactly-once paths:

* append-only outputs use the file sink, whose commit log makes a retried micro-batch
  invisible until it commits;
* keyed results (hourly counts, the rate archive) write the totals that a micro-batch
  changed to a folder per batch id, and a reader takes the latest total of each key;
* split outputs (published and quarantine) write one folder per batch id in overwrite
  mode, so a replayed batch overwrites its own folder.

Unbounded dedup keeps one state entry per distinct row, with no time limit, as a feed
that re-delivers rows days later needs; state lives in RocksDB so it spills to local
disk instead of executor memory.  The watermarked job shows the bounded alternative.

The ``stream_*`` functions run their job until the available input is consumed
(``availableNow``) and return the output table read back.  Calling one again with the
same ``out_dir`` resumes from the checkpoint: nothing is lost or repeated.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, time, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from daybatch.config import DEFAULT_SETTINGS
from daybatch.operators import quality
from daybatch.operators.clean import clean_clickstream, clean_transactions, parse_time_column
from daybatch.operators.enrich import enrich_usd
from daybatch.plans.rates import rates_table
from daybatch.session import ensure_utc, shared_work_dir
from daybatch.sinks.storage import is_directory, path_exists
from daybatch.sinks.tables import newest_rows, write_batch
from daybatch.sources import rates as rate_docs
from daybatch.sources import tables

log = logging.getLogger("daybatch")

CLICK_FEED_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("page_url", T.StringType()),
        T.StructField("click_time", T.StringType()),
    ]
)
TXN_FEED_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("currency", T.StringType()),
        T.StructField("txn_time", T.StringType()),
    ]
)
RATE_FETCH_SCHEMA = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("landed_path", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_TXN_COLUMNS = ["transaction_id", "user_id", "amount", "currency", "txn_time"]
_CLICK_COLUMNS = ["user_id", "session_id", "page_url", "click_time"]
# How far the clock of a client may run ahead of the arrival of its clicks.
MOST_AHEAD = "1 hour"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session already chose a provider."""
    current = spark.conf.get(_PROVIDER_KEY, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(_PROVIDER_KEY, _ROCKSDB)
        spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")


@dataclass(frozen=True)
class StreamPaths:
    """Output and checkpoint folders of one streaming job."""

    root: str

    def output(self, name: str) -> str:
        return f"{self.root}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"


def read_feed_stream(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A Parquet feed as a stream; each new file becomes input of a later micro-batch.

    ``path`` is a folder of Parquet files, or one file: the stream source watches
    folders, so a file is watched as its folder filtered to that file name."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if not is_directory(spark, path):
        folder, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder or "/")
    return reader.parquet(path)


def run_available(query: StreamingQuery) -> None:
    """Wait until the query has consumed all input available at its start."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---- transformations on streams ----------------------------------------------------------

def dedup_clicks_stream(stream: DataFrame) -> DataFrame:
    """Parsed clicks; a row equal in all four columns to an earlier one is dropped.

    No watermark: the state holds every distinct row seen, so a re-delivery arriving
    any time later is still recognised."""
    return clean_clickstream(stream).dropDuplicates(_CLICK_COLUMNS)


def enriched_txn_stream(stream: DataFrame, rates: DataFrame) -> DataFrame:
    """Parsed, NaN-free transactions, exact repeats dropped, with ``amount_in_usd``.

    The snapshot is a static table joined to every micro-batch (broadcast after a size
    check); dedup runs before the join, which is the same as after it since the USD
    amount is a function of the row."""
    deduped = clean_transactions(stream).dropDuplicates(_TXN_COLUMNS)
    return enrich_usd(deduped, rates)


def hourly_user_counts(clicks: DataFrame) -> DataFrame:
    """Running ``(window_start, user_id, views)`` of parsed clicks with a time."""
    timed = clicks.filter(F.col("click_time").isNotNull())
    return timed.groupBy(
        F.window("click_time", "1 hour").start.alias("window_start"), "user_id"
    ).agg(F.count(F.lit(1)).alias("views"))


def latest_accepted_per_day(fetches: DataFrame) -> DataFrame:
    """Running best accepted response per folder day (latest ``fetched_at``, then the
    greatest ``fetch_id``)."""
    accepted = rate_docs.with_acceptance(rate_docs.parse_fetches(fetches)).filter(
        F.col("accepted") & F.col("folder_day").isNotNull()
    )
    best = F.max_by(
        F.struct("fetch_id", "body", "fetched_at"), F.struct("fetched_at", "fetch_id")
    )
    return accepted.groupBy(F.col("folder_day").alias("snapshot_date")).agg(best.alias("d")).select(
        "snapshot_date", "d.fetch_id", "d.body", "d.fetched_at"
    )


# ---- jobs ------------------------------------------------------------------------------------

def start_clickstream_ingest(spark: SparkSession, source: str, paths: StreamPaths) -> StreamingQuery:
    use_rocksdb_state(spark)
    stream = dedup_clicks_stream(read_feed_stream(spark, source, CLICK_FEED_SCHEMA))
    return (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", paths.checkpoint("clickstream"))
        .trigger(availableNow=True)
        .start(paths.output("published/clickstream"))
    )


def start_transactions_enrich(
    spark: SparkSession, source: str, rates: DataFrame, paths: StreamPaths
) -> StreamingQuery:
    use_rocksdb_state(spark)
    stream = enriched_txn_stream(read_feed_stream(spark, source, TXN_FEED_SCHEMA), rates)
    return (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", paths.checkpoint("transactions"))
        .trigger(availableNow=True)
        .start(paths.output("published/transactions"))
    )


def _quarantine_batch(paths: StreamPaths) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        with_reasons = quality.with_reasons(batch.select(*_TXN_COLUMNS, "amount_in_usd"))
        staged = with_reasons.persist()
        try:
            staged.filter(~F.col("rejected")).drop("reasons", "rejected").write.mode("overwrite").parquet(
                f"{paths.output('published/transactions')}/batch_id={batch_id}"
            )
            staged.filter("rejected").write.mode("overwrite").parquet(
                f"{paths.output('quarantine/transactions')}/batch_id={batch_id}"
            )
        finally:
            staged.unpersist()

    return write


def start_quarantine_transactions(
    spark: SparkSession, source: str, rates: DataFrame, paths: StreamPaths
) -> StreamingQuery:
    use_rocksdb_state(spark)
    stream = enriched_txn_stream(read_feed_stream(spark, source, TXN_FEED_SCHEMA), rates)
    return (
        stream.writeStream.foreachBatch(_quarantine_batch(paths))
        .outputMode("append")
        .option("checkpointLocation", paths.checkpoint("quarantine"))
        .trigger(availableNow=True)
        .start()
    )


def start_hourly_click_counts(spark: SparkSession, source: str, paths: StreamPaths) -> StreamingQuery:
    """Per (hour, user) running view counts; each batch writes the counts it changed."""
    use_rocksdb_state(spark)
    clicks = clean_clickstream(read_feed_stream(spark, source, CLICK_FEED_SCHEMA))
    return (
        hourly_user_counts(clicks)
        .writeStream.foreachBatch(lambda batch, i: write_batch(batch, paths.output("hourly_user_views"), i))
        .outputMode("update")
        .option("checkpointLocation", paths.checkpoint("hourly_user_views"))
        .trigger(availableNow=True)
        .start()
    )


def hourly_counts_from_table(user_views: DataFrame) -> DataFrame:
    """``(window_start, views, users)`` from the (hour, user) table; a null user adds
    views but is not a user."""
    return user_views.groupBy("window_start").agg(
        F.sum("views").cast("bigint").alias("views"), F.count("user_id").alias("users")
    )


def clicks_with_arrival(spark: SparkSession, source: str, arrived_by: datetime | None = None) -> DataFrame:
    """Parsed, timed clicks with ``ahead``: dated more than ``MOST_AHEAD`` after their arrival.

    A click arrives when its file was written.  Files that were copied later, as in a
    replay, do not tell; ``arrived_by`` then names the end of the period they cover."""
    feed = read_feed_stream(spark, source, CLICK_FEED_SCHEMA)
    arrival = F.lit(arrived_by).cast("timestamp") if arrived_by else F.col("_metadata.file_modification_time")
    timed = parse_time_column(feed.select(*_CLICK_COLUMNS, arrival.alias("arrival")), "click_time")
    ahead = F.col("click_time") > F.col("arrival") + F.expr(f"interval {MOST_AHEAD}")
    return timed.filter("click_time is not null").withColumn("ahead", ahead).drop("arrival")


def start_clicks_ahead(
    spark: SparkSession, source: str, paths: StreamPaths, arrived_by: datetime | None = None
) -> StreamingQuery:
    """Clicks dated after their own arrival, kept apart for inspection."""
    return (
        clicks_with_arrival(spark, source, arrived_by).filter("ahead").drop("ahead")
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", paths.checkpoint("clicks_ahead"))
        .trigger(availableNow=True)
        .start(paths.output("clicks_ahead"))
    )


def start_clickstream_watermarked(
    spark: SparkSession, source: str, paths: StreamPaths, delay: str = "2 hours", arrived_by: datetime | None = None
) -> StreamingQuery:
    """Dedup and hourly counts with state bounded by an event-time watermark.

    Event time is part of the dedup key, so dedup state older than the watermark is
    dropped; rows older than the watermark are dropped as too late.  Windows are
    appended once the watermark passes their end; users are estimated with
    HyperLogLog++ (exact distinct counts are not available on streams).  Clicks dated after
    their own arrival would move the watermark past all normal ones, so they are left to
    :func:`start_clicks_ahead`."""
    use_rocksdb_state(spark)
    clicks = clicks_with_arrival(spark, source, arrived_by).filter("not ahead").drop("ahead")
    deduped = clicks.withWatermark("click_time", delay).dropDuplicates(_CLICK_COLUMNS)
    hourly = deduped.groupBy(F.window("click_time", "1 hour")).agg(
        F.count(F.lit(1)).alias("views"), F.approx_count_distinct("user_id").alias("users_est")
    )
    return (
        hourly.select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "views",
            "users_est",
        )
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", paths.checkpoint("hourly_watermarked"))
        .trigger(availableNow=True)
        .start(paths.output("hourly_watermarked"))
    )


def start_rate_documents(spark: SparkSession, source: str, paths: StreamPaths) -> StreamingQuery:
    """Accept rate responses as they land and keep the best one per folder day."""
    use_rocksdb_state(spark)
    best = latest_accepted_per_day(read_feed_stream(spark, source, RATE_FETCH_SCHEMA))
    return (
        best.writeStream.foreachBatch(lambda batch, i: write_batch(batch, paths.output("archive/rates"), i))
        .outputMode("update")
        .option("checkpointLocation", paths.checkpoint("rate_documents"))
        .trigger(availableNow=True)
        .start()
    )


# ---- query wrappers: run to the end of the available input, return the output ---------------

def _paths(spark: SparkSession, name: str, out_dir: str | None) -> StreamPaths:
    ensure_utc(spark)
    return StreamPaths(out_dir or shared_work_dir(spark, name))


def stream_clickstream_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    paths = _paths(spark, "stream_clickstream_ingest", out_dir)
    run_available(start_clickstream_ingest(spark, tables.table_path(tables_dir, tables.CLICKSTREAM_FEED), paths))
    return spark.read.schema(
        "user_id bigint, session_id string, page_url string, click_time timestamp"
    ).parquet(paths.output("published/clickstream"))


def stream_transactions_enrich(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    paths = _paths(spark, "stream_transactions_enrich", out_dir)
    rates = rates_table(spark, tables_dir)
    run_available(
        start_transactions_enrich(spark, tables.table_path(tables_dir, tables.TXN_FEED), rates, paths)
    )
    return spark.read.schema(
        "transaction_id bigint, user_id bigint, amount double, currency string, "
        "txn_time timestamp, amount_in_usd double"
    ).parquet(paths.output("published/transactions"))


def stream_quarantine_transactions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    paths = _paths(spark, "stream_quarantine_transactions", out_dir)
    rates = rates_table(spark, tables_dir)
    run_available(
        start_quarantine_transactions(spark, tables.table_path(tables_dir, tables.TXN_FEED), rates, paths)
    )
    cols = "transaction_id bigint, user_id bigint, amount double, currency string, txn_time timestamp, amount_in_usd double"
    parts = []
    published = paths.output("published/transactions")
    if path_exists(spark, published):
        parts.append(
            spark.read.schema(cols).parquet(published).select(
                *_TXN_COLUMNS, "amount_in_usd",
                F.array().cast("array<string>").alias("reasons"), F.lit(False).alias("rejected"),
            )
        )
    quarantined = paths.output("quarantine/transactions")
    if path_exists(spark, quarantined):
        parts.append(
            spark.read.schema(cols + ", reasons array<string>, rejected boolean")
            .parquet(quarantined)
            .select(*_TXN_COLUMNS, "amount_in_usd", "reasons", "rejected")
        )
    if not parts:
        return spark.createDataFrame([], cols + ", reasons array<string>, rejected boolean")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stream_hourly_click_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    paths = _paths(spark, "stream_hourly_click_counts", out_dir)
    run_available(start_hourly_click_counts(spark, tables.table_path(tables_dir, tables.CLICKSTREAM_FEED), paths))
    table = paths.output("hourly_user_views")
    if not path_exists(spark, table):
        return spark.createDataFrame([], "window_start timestamp, views bigint, users bigint")
    return hourly_counts_from_table(newest_rows(spark, table, ["window_start", "user_id"]))


def stream_clickstream_watermarked(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    paths = _paths(spark, "stream_clickstream_watermarked", out_dir)
    source = tables.table_path(tables_dir, tables.CLICKSTREAM_FEED)
    window_end = datetime.combine(DEFAULT_SETTINGS.window.end_exclusive, time.min, timezone.utc)
    run_available(start_clicks_ahead(spark, source, paths, window_end))
    run_available(start_clickstream_watermarked(spark, source, paths, arrived_by=window_end))
    return spark.read.schema(
        "window_start timestamp, window_end timestamp, views bigint, users_est bigint"
    ).parquet(paths.output("hourly_watermarked"))


def stream_rate_documents(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    paths = _paths(spark, "stream_rate_documents", out_dir)
    run_available(start_rate_documents(spark, tables.table_path(tables_dir, tables.RATE_FETCHES), paths))
    archive = paths.output("archive/rates")
    if not path_exists(spark, archive):
        return spark.createDataFrame([], "snapshot_date date, fetch_id bigint, body string")
    return newest_rows(spark, archive, ["snapshot_date"]).select("snapshot_date", "fetch_id", "body")
