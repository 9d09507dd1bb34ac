"""Erasing and merging rewrite published files: stopped at any step, they lose no row."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from daybatch.plans import privacy, transactions, verify
from daybatch.plans.daily import RunPaths
from daybatch.sinks import rewrites, tables as sinks

DAYS = dt.date(2025, 9, 1), dt.date(2025, 9, 2), dt.date(2025, 9, 3)


def _files(root: str) -> set[str]:
    return {os.path.join(d, f) for d, _, names in os.walk(root) for f in names if f.endswith(".parquet") and "_rewrites" not in d}


@pytest.fixture()
def published(spark, tmp_path):
    paths = RunPaths(str(tmp_path / "out"))
    users = [[1, 2, None, 2], [2, 2], [3, None]]
    for day, ids in zip(DAYS, users):
        rows = spark.createDataFrame([(u, i) for i, u in enumerate(ids)], "user_id bigint, n int")
        sinks.publish_day(rows, paths.published("clickstream"), day)
    return paths


def _left(spark, paths):
    rows = spark.read.parquet(paths.published("clickstream")).collect()
    return sorted((r["ingest_date"].day, r["n"]) for r in rows)


@pytest.mark.parametrize("step", ["_note", "_apply", "move_file", "remove_own_dir"])
def test_erasure_stopped_and_repeated(spark, published, monkeypatch, step):
    third = {f for f in _files(published.published("clickstream")) if "2025-09-03" in f}

    def stopped(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(rewrites, step, stopped)
    with pytest.raises(RuntimeError, match="stopped"):
        privacy.erase_users(spark, [2, 99], published.root)
    monkeypatch.undo()
    report = {(r["ingest_date"].day, r["rows_after"]) for r in privacy.erase_users(spark, [2, 99], published.root).collect()}
    assert report - {(2, 0)} == {(1, 2), (3, 2)}  # a day that is empty already may be left out
    assert _left(spark, published) == [(1, 0), (1, 2), (3, 0), (3, 1)]
    assert third <= _files(published.published("clickstream"))
    again = privacy.erase_users(spark, [2, 99], published.root).collect()
    assert all(r["erased"] == 0 and r["rows_before"] == r["rows_after"] for r in again)


def test_remaining_rows_are_written_once_and_moved(spark, published, monkeypatch):
    monkeypatch.setattr(rewrites, "remove_own_dir", lambda *_: None)
    privacy.erase_users(spark, [2], published.root)
    staged = os.path.join(published.published("clickstream"), "_rewrites")
    copies = [os.path.join(d, f) for d, _, names in os.walk(staged) for f in names if f.endswith(".parquet")]
    assert copies and all(os.path.dirname(f) == os.path.join(staged, "log") for f in copies)
    assert _left(spark, published) == [(1, 0), (1, 2), (3, 0), (3, 1)]


def test_a_later_load_is_not_undone_by_a_finished_rewrite(spark, published, monkeypatch):
    def stopped(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(rewrites, "_apply", stopped)
    with pytest.raises(RuntimeError):
        privacy.erase_users(spark, [2], published.root)
    monkeypatch.undo()
    new = spark.createDataFrame([(5, 50)], "user_id bigint, n int")
    sinks.publish_day(new, published.published("clickstream"), DAYS[0])
    rewrites.finish_rewrites(spark, published.published("clickstream"))
    assert _left(spark, published) == [(1, 50), (3, 0), (3, 1)]


def test_merge_rewrites_only_changed_ranges(spark, tmp_path, monkeypatch):
    ddl = "transaction_id bigint, user_id bigint, amount double, currency string, txn_time timestamp"
    t0, t1 = dt.datetime(2025, 8, 1), dt.datetime(2025, 9, 1)
    root = str(tmp_path / "keyed")
    transactions.merge_into(root, spark.createDataFrame([(i, 1, 1.0, "USD", t0) for i in range(30)], ddl), 10)
    before = _files(root)
    batch = spark.createDataFrame([(3, 1, 2.0, "USD", t1), (13, 1, 9.0, "USD", None), (41, 1, 2.0, None, None)], ddl)

    def stopped(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(rewrites, "_apply", stopped)
    with pytest.raises(RuntimeError):
        transactions.merge_into(root, batch, 10)
    monkeypatch.undo()
    transactions.merge_into(root, batch, 10)
    after = _files(root)
    assert {f for f in before if "id_range=0" not in f} <= after and not {f for f in before if "id_range=0" in f} & after
    assert transactions.merge_into(root, batch, 10) == [] and _files(root) == after
    stored = {r["transaction_id"]: r["amount"] for r in transactions.merged_transactions(spark, root).collect()}
    assert stored == {i: 1.0 for i in range(30)} | {3: 2.0, 41: 2.0}


def test_verification_finds_lost_altered_and_repeated_rows(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "c")], "id int, text string")
    paths = RunPaths(str(tmp_path / "out"))
    root = paths.published("table")
    altered = rows.withColumn("text", F.when(F.col("id") == 3, "d").otherwise(F.col("text")))
    for day, stored in zip(DAYS, (rows.orderBy(F.desc("id")), altered, rows.where("id < 3").union(rows.where("id = 2")))):
        sinks.publish_day(stored, root, day)
    report = {r["ingest_date"].day: tuple(r)[1:] for r in verify.verify_published(rows, paths, "table").collect()}
    assert report == {1: (4, 4, 0, 0, "PASS"), 2: (4, 4, 1, 1, "FAIL"), 3: (4, 4, 1, 1, "FAIL")}
    assert sinks.read_log(spark, paths.alert_log, sinks.ALERT_LOG_SCHEMA).count() == 2
