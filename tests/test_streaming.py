"""Streaming jobs: the appended result equals the batch definition, and a stop followed
by a restart from the checkpoint neither loses nor repeats rows.

Each test cuts a source table into several Parquet files in a fresh folder, streams the
first files, stops, lands the rest and restarts on the same checkpoint."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import data_root
from daybatch.operators.clean import clean_clickstream, clean_transactions, dedup_rows
from daybatch.operators.enrich import enrich_usd
from daybatch.plans.rates import rates_table
from daybatch.sinks.tables import newest_rows
from daybatch.sources import tables
from daybatch.streaming import jobs


def _split(src: str, folder, parts: int) -> list[str]:
    """Write ``src`` as ``parts`` Parquet files of consecutive rows; return their paths."""
    t = pq.read_table(src)
    step = -(-t.num_rows // parts)
    paths = []
    for i in range(parts):
        p = folder / f"part-{i:03d}.parquet"
        pq.write_table(t.slice(i * step, step), p)
        paths.append(p)
    return paths


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture()
def tables_dir():
    return str(data_root() / "sf0.01")


def test_clickstream_ingest_restart(spark, tmp_path, tables_dir):
    landing = tmp_path / "landing"
    landing.mkdir()
    staged = tmp_path / "staged"
    staged.mkdir()
    files = _split(tables.table_path(tables_dir, tables.CLICKSTREAM_FEED), staged, 3)
    paths = jobs.StreamPaths(str(tmp_path / "out"))
    files[0].rename(landing / files[0].name)
    jobs.run_available(jobs.start_clickstream_ingest(spark, str(landing), paths))
    for f in files[1:]:
        f.rename(landing / f.name)
    jobs.run_available(jobs.start_clickstream_ingest(spark, str(landing), paths))
    jobs.run_available(jobs.start_clickstream_ingest(spark, str(landing), paths))
    got = spark.read.parquet(paths.output("published/clickstream"))
    expected = dedup_rows(clean_clickstream(tables.clickstream_feed(spark, tables_dir)))
    assert _rows(got) == _rows(expected)


def test_transactions_enrich_and_quarantine_restart(spark, tmp_path, tables_dir):
    landing = tmp_path / "landing"
    landing.mkdir()
    staged = tmp_path / "staged"
    staged.mkdir()
    files = _split(tables.table_path(tables_dir, tables.TXN_FEED), staged, 2)
    rates = rates_table(spark, tables_dir)
    enrich_paths = jobs.StreamPaths(str(tmp_path / "enrich"))
    quarantine_paths = jobs.StreamPaths(str(tmp_path / "quarantine"))
    for f in files:
        f.rename(landing / f.name)
        jobs.run_available(jobs.start_transactions_enrich(spark, str(landing), rates, enrich_paths))
        jobs.run_available(jobs.start_quarantine_transactions(spark, str(landing), rates, quarantine_paths))
    expected = enrich_usd(dedup_rows(clean_transactions(tables.txn_feed(spark, tables_dir))), rates)
    got = spark.read.parquet(enrich_paths.output("published/transactions"))
    assert _rows(got) == _rows(expected)
    clean = spark.read.parquet(quarantine_paths.output("published/transactions")).drop("batch_id")
    rejected = spark.read.parquet(quarantine_paths.output("quarantine/transactions")).drop("batch_id")
    assert clean.count() + rejected.count() == expected.count()
    assert rejected.filter(F.size("reasons") == 0).count() == 0


def test_hourly_counts_restart(spark, tmp_path, tables_dir):
    landing = tmp_path / "landing"
    landing.mkdir()
    staged = tmp_path / "staged"
    staged.mkdir()
    files = _split(tables.table_path(tables_dir, tables.CLICKSTREAM_FEED), staged, 3)
    paths = jobs.StreamPaths(str(tmp_path / "out"))
    for f in files:
        f.rename(landing / f.name)
        jobs.run_available(jobs.start_hourly_click_counts(spark, str(landing), paths))
    got = jobs.hourly_counts_from_table(newest_rows(spark, paths.output("hourly_user_views"), ["window_start", "user_id"]))
    clicks = clean_clickstream(tables.clickstream_feed(spark, tables_dir)).filter(F.col("click_time").isNotNull())
    expected = clicks.groupBy(F.date_trunc("hour", "click_time").alias("window_start")).agg(
        F.count(F.lit(1)).alias("views"), F.count_distinct("user_id").alias("users")
    )
    assert _rows(got) == _rows(expected)


def test_rate_documents_replace_day(spark, tmp_path, tables_dir):
    landing = tmp_path / "landing"
    landing.mkdir()
    staged = tmp_path / "staged"
    staged.mkdir()
    files = _split(tables.table_path(tables_dir, tables.RATE_FETCHES), staged, 4)
    paths = jobs.StreamPaths(str(tmp_path / "out"))
    for f in files:
        f.rename(landing / f.name)
        jobs.run_available(jobs.start_rate_documents(spark, str(landing), paths))
    got = newest_rows(spark, paths.output("archive/rates"), ["snapshot_date"]).select("snapshot_date", "fetch_id", "body")
    from daybatch.plans.rates import archive

    expected = archive(spark, tables_dir).select("snapshot_date", "fetch_id", "body")
    assert _rows(got) == _rows(expected)


def test_watermark_drops_late_rows_and_emits_closed_windows(spark, tmp_path):
    # Made-up clicks: a first file in the morning, then a file with one row older than
    # the watermark and rows in the afternoon that move the watermark past noon.
    import pyarrow as pa

    names = ["user_id", "session_id", "page_url", "click_time"]
    landing = tmp_path / "landing"
    landing.mkdir()
    first = [(1, "a", "/p", "2025-09-01 10:05:00"), (2, "b", "/p", "2025-09-01 10:35:00"),
             (1, "a", "/p", "2025-09-01 10:05:00"), (3, "c", "/q", "2025-09-01 11:20:00"),
             (4, "d", "/q", "2025-09-01 12:40:00"), (8, "h", "/q", "2099-01-01 00:00:00")]
    second = [(5, "e", "/late", "2025-09-01 08:00:00"), (6, "f", "/p", "2025-09-01 15:10:00"),
              (7, "g", "/p", "2025-09-01 15:20:00")]
    paths = jobs.StreamPaths(str(tmp_path / "out"))
    pq.write_table(pa.Table.from_pylist([dict(zip(names, r)) for r in first]), landing / "b1.parquet")
    jobs.run_available(jobs.start_clickstream_watermarked(spark, str(landing), paths, "1 hour"))
    pq.write_table(pa.Table.from_pylist([dict(zip(names, r)) for r in second]), landing / "b2.parquet")
    jobs.run_available(jobs.start_clickstream_watermarked(spark, str(landing), paths, "1 hour"))
    out = {r["window_start"].hour: (r["views"], r["users_est"])
           for r in spark.read.parquet(paths.output("hourly_watermarked")).collect()}
    assert out == {10: (2, 2), 11: (1, 1), 12: (1, 1)}
    jobs.run_available(jobs.start_clicks_ahead(spark, str(landing), paths))
    assert [r["user_id"] for r in spark.read.parquet(paths.output("clicks_ahead")).collect()] == [8]
