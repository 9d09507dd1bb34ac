"""Loads from folders of CSV and JSON files.  All files here are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from daybatch.config import LoadWindow
from daybatch.plans import landing
from daybatch.plans.daily import RunPaths
from daybatch.plans.deliveries import load_new_files
from daybatch.plans.rates import NoRateSnapshotError
from daybatch.sinks import tables as sinks
from daybatch.sources.zone import zone_lines

DAY = dt.date(2025, 9, 30)


def _write(root, files: dict[str, str]) -> str:
    for name, text in files.items():
        path = root / "landing" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    return str(root / "landing")


def _rates(spark):
    return spark.createDataFrame([("EUR", 0.5), ("USD", 1.0), ("XAU", 0.0)], "currency string, rate double")


def _logged(spark, paths):
    log = sinks.read_log(spark, paths.run_log, sinks.RUN_LOG_SCHEMA).orderBy("logged_at", "ingest_date", "dataset")
    return [(r["dataset"], r["ingest_date"], r["rows_in"], r["rows_out"], r["validation_status"]) for r in log.collect()]


def test_transaction_files_with_headers_of_their_own(spark, tmp_path, caplog):
    zone = _write(tmp_path, {
        "transactions/2025-09-01/a.csv": "﻿Transaction ID,User ID,Amount,Currency,Txn-Time\r\n1,7,2.5,eur,2025-09-01\r\n\r\n2,7,NA,USD,junk\r\n",
        "transactions/2025-09-02/b+c d.csv": 'Channel,Amount,Currency,transaction id,Note\nweb,2,EUR,3,"a, ""b""\nc"\n,2,EUR,3\n1,2,3,4,5,6\n',
        "transactions/2025-09-03/c.csv": "Transaction ID,Amount (USD),Txn-Time\n4,9,2025-09-03T10:00:00+02:00\n",
        "transactions/2025-09-03/d.csv": "txn_time,amount,currency,user_id,transaction_id\n2025-09-01T00:00:00Z,2.5,eur,7,1\n",
        "transactions/2025-09-03/blank.csv": "\n\n",
    })
    paths = RunPaths(str(tmp_path / "out"))
    with caplog.at_level("WARNING", logger="daybatch"):
        landing.load_transaction_files(spark, zone, _rates(spark), paths, DAY)
    rows = sinks.read_day(spark, paths.published("transactions"), DAY).collect()
    found = {
        (r["transaction_id"], r["user_id"], r["amount"], r["currency"], r["txn_time"], r["amount_in_usd"],
         tuple((e["name"], e["value"]) for e in r["extra"]))
        for r in rows
    }
    assert len(rows) == 5 and found == {
        (1, 7, 2.5, "eur", dt.datetime(2025, 9, 1), 5.0, ()),
        (2, 7, None, "USD", None, None, ()),
        (3, None, 2.0, "EUR", None, 4.0, (("channel", "web"), ("note", 'a, "b"\nc'))),
        (3, None, 2.0, "EUR", None, 4.0, ()),
        (4, None, None, None, dt.datetime(2025, 9, 3, 8), None, (("amount_usd_", "9"),)),
    }
    assert _logged(spark, paths) == [("transactions", DAY, 6, 5, "PASS")]
    assert [m for m in caplog.messages if "enrichment skipped" in m and "/c.csv" in m]


def test_missing_and_empty_folders_fail_the_day(spark, tmp_path):
    zone = _write(tmp_path, {"other/x.csv": "a\n1\n"})
    paths = RunPaths(str(tmp_path / "out"))
    landing.load_transaction_files(spark, zone, _rates(spark), paths, DAY)
    _write(tmp_path, {"transactions/2025-09-01/only_header.csv": "transaction_id,amount\n"})
    landing.load_transaction_files(spark, zone, _rates(spark), paths, DAY)
    assert _logged(spark, paths) == [("transactions", DAY, 0, 0, "FAIL")] * 2


def test_line_numbers_of_files_read_in_blocks(spark, tmp_path):
    texts = {f"clickstream/2025-09-01/{n}.csv": "".join(f"{n},{i}\n" for i in range(n)) for n in (3, 5000)}
    zone = _write(tmp_path, texts)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    try:
        lines = zone_lines(spark, zone, "clickstream", str(tmp_path / "staged")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    found = {(r["file_path"].split("/")[-1], r["line_no"], r["line"]) for r in lines}
    assert len(lines) == 5003 and found == {(f"{n}.csv", i + 1, f"{n},{i}") for n in (3, 5000) for i in range(n)}


def test_landing_zone_days_are_independent(spark, tmp_path):
    click = "user_id,session_id,page_url,click_time\n1,s,/a,2025-09-01\n1,s,/a,2025-09-01T00:00:00Z\n"
    zone = _write(tmp_path, {
        "clickstream/2025-09-01/a.csv": click,
        "clickstream/2025-09-01/b.csv": click,
        "clickstream/2025-09-02/a.csv": click,
        "transactions/2025-09-02/t.csv": "transaction_id,amount,currency\n1,3,EUR\n",
        "transactions/2025-09-03/t.csv": "transaction_id,amount,currency\n1,3,EUR\n",
        "transactions/2025-10-09/late.csv": "transaction_id,amount,currency\n1,3,EUR\n",
    })
    at = dt.datetime(2025, 9, 1)
    docs = spark.createDataFrame(
        [(1, at, 10, dt.date(2025, 8, 30), {"EUR": 1.0}), (2, at, 20, dt.date(2025, 9, 3), {"EUR": 2.0})],
        "fetch_id long, fetched_at timestamp, time_last_update_unix long, snapshot_day date, conversion_rates map<string,double>",
    )
    paths, window = RunPaths(str(tmp_path / "out")), LoadWindow(dt.date(2025, 9, 1), dt.date(2025, 9, 3))
    for _ in range(2):
        log = landing.load_landing_zone(spark, zone, docs, paths, window).collect()
        assert {(r["dataset"][0], r["ingest_date"].day, r["rows_in"], r["rows_out"], r["validation_status"]) for r in log} == {
            ("c", 1, 4, 1, "PASS"), ("c", 2, 2, 1, "PASS"), ("c", 3, 0, 0, "FAIL"),
            ("t", 1, 0, 0, "FAIL"), ("t", 2, 1, 1, "PASS"), ("t", 3, 1, 1, "PASS"),
        }
    usd = spark.read.parquet(paths.published("transactions")).select("ingest_date", "amount_in_usd").collect()
    assert {(r["ingest_date"].day, r["amount_in_usd"]) for r in usd} == {(2, 3.0), (3, 1.5)}


def test_rate_files(spark, tmp_path):
    def answer(updated, rate, result="success"):
        return f'{{\n "result": "{result}",\n "time_last_update_unix": {updated},\n "conversion_rates": {{"EUR": {rate}}}\n}}\n'

    root = tmp_path / "rates"
    files = {
        "2025-09-01/1.json": answer(5, 0.5), "2025-09-01/2.json": answer(9, 0.25), "2025-09-01/3.json": answer("null", 7),
        "2025-09-02/4.json": answer(9, 0), "2025-09-02/5.json": answer(99, 1, "error"), "2025-09-03/6.json": '{"result": "succ',
    }
    for name, text in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text(text)
    rates, rejected = landing.load_rate_files(spark, str(root), str(tmp_path / "out"))
    assert {tuple(r) for r in rates.collect()} == {(dt.date(2025, 9, 1), "EUR", 0.25, 2), (dt.date(2025, 9, 2), "EUR", 0.0, 4)}
    assert {(r["file_path"], r["reason"]) for r in rejected.collect()} == {
        ("rates/2025-09-02/5.json", "result"), ("rates/2025-09-03/6.json", "unparsable")
    }
    with pytest.raises(NoRateSnapshotError):
        landing.load_rate_files(spark, str(root / "2025-09-03"), str(tmp_path / "none"))


def test_new_files_are_loaded_once(spark, tmp_path, monkeypatch):
    def file(name, *urls):
        texts = ["user_id,session_id,page_url,click_time", *[f"1,,{u},2025-09-01" for u in urls]]
        return [(f"landing/clickstream/2025-09-01/{name}.csv", i + 1, t) for i, t in enumerate(texts)]

    lines = spark.createDataFrame(file("a", "/1", "/2", "/2") + file("b", "/2", "/3") + file("c", "/4"), "file_path string, line_no long, line string")
    notices = spark.createDataFrame(
        [(f"landing/clickstream/2025-09-01/{n}.csv", dt.datetime(2025, 9, day)) for n, day in (("a", 2), ("a", 9), ("b", 8), ("b", 12))],
        "file_path string, arrived_at timestamp",
    )
    out, first, second = str(tmp_path), dt.date(2025, 9, 5), dt.date(2025, 9, 10)

    def published(day):
        return sorted((r["page_url"], r["ingest_date"].day) for r in load_new_files(spark, lines, notices, day, out).collect())

    assert published(first) == [("/1", 5), ("/2", 5)]
    # The second run stops after publishing and before it records its files.
    from daybatch.plans import deliveries

    publish = deliveries.publish_day

    def stopped(rows, root, day):
        if root.endswith("loaded_files"):
            raise RuntimeError("stopped")
        return publish(rows, root, day)

    monkeypatch.setattr(deliveries, "publish_day", stopped)
    with pytest.raises(RuntimeError, match="stopped"):
        published(second)
    monkeypatch.undo()
    for day in (second, second, first):
        assert published(day) == [("/1", 5), ("/2", 5), ("/3", 10)]
