"""Landed CSV jobs against a brute-force reader: each file is rebuilt from its lines in
plain Python and parsed whole by the standard ``csv`` module."""

from __future__ import annotations

import csv
import io
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from conftest import data_root
from daybatch.functions.names import standardize_name
from daybatch.plans import landed
from daybatch.sources import landed as landed_source

TOKENS = {"", "NA", "N/A", "n/a", "null", "NaN", "-nan", "#N/A", "None", "<NA>"}
WHOLE = re.compile(r"^[+-]?[0-9]+$")
DECIMAL = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
FOLDERS = ("sf0.01", "odd")


def read_files(tables_dir: str) -> dict[str, list[list[str]]]:
    """``{file_path: records}``; the header is the first record, blank records dropped."""
    t = pq.read_table(f"{tables_dir}/landed_lines.parquet").to_pylist()
    lines = defaultdict(list)
    for r in t:
        lines[r["file_path"]].append((r["line_no"], r["line"]))
    files = {}
    for path, rows in lines.items():
        text = "\n".join(re.sub(r"\r\Z", "", line) for _, line in sorted(rows))
        text = text.removeprefix("﻿")
        files[path] = [rec for rec in csv.reader(io.StringIO(text, newline="")) if rec != []]
    return files


def _field(rec, header, name):
    if name not in header:
        return None
    i = header.index(name)
    v = rec[i] if i < len(rec) else None
    return None if v is None or v in TOKENS else v


def _long(v):
    v = None if v is None else v.strip(" ")
    if v is None or not WHOLE.match(v):
        return None
    n = int(v)
    return n if -(2**63) <= n < 2**63 else None


def _double(v):
    v = None if v is None else v.strip(" ")
    return float(v) if v is not None and DECIMAL.match(v) else None


def _typed(files, dataset):
    out = []
    for path, records in files.items():
        if path.split("/")[1] != dataset or not records:
            continue
        header = [standardize_name(h) for h in records[0]]
        for rec in records[1:]:
            if len(rec) > len(header):
                continue
            if dataset == "transactions":
                out.append((path, _long(_field(rec, header, "transaction_id")), _long(_field(rec, header, "user_id")),
                            _double(_field(rec, header, "amount")), _field(rec, header, "currency"),
                            _field(rec, header, "txn_time")))
            else:
                out.append((path, _long(_field(rec, header, "user_id")), _field(rec, header, "session_id"),
                            _field(rec, header, "page_url"), _field(rec, header, "click_time")))
    return Counter(out)


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    tables_dir = str(data_root() / request.param)
    return tables_dir, read_files(tables_dir)


def test_csv_scan_matches_python_reader(spark, folder):
    tables_dir, files = folder
    got = Counter(tuple(r) for r in landed.csv_scan(spark, tables_dir).collect())
    assert got == _typed(files, "transactions")


def test_union_batches_matches_python_reader(spark, folder):
    tables_dir, files = folder
    got = Counter(tuple(r) for r in landed.union_batches(spark, tables_dir).collect())
    assert got == _typed(files, "clickstream")


def test_file_row_counts(spark, folder):
    tables_dir, files = folder
    expected = {p: max(len(recs) - 1, 0) for p, recs in files.items()}
    got = {r["file_path"]: r["rows"] for r in landed.file_row_counts(spark, tables_dir).collect()}
    assert got.pop(None) == sum(expected.values())
    assert got == expected


def test_landed_csv_ingest_counts(spark, folder, out_dir):
    tables_dir, files = folder
    got = {r["file_path"]: (r["records"], r["loaded"], r["quarantined"])
           for r in landed.landed_csv_ingest(spark, tables_dir, out_dir).collect()}
    expected = {}
    for p, recs in files.items():
        width = len(recs[0]) if recs else 0
        bad = sum(1 for r in recs[1:] if len(r) > width)
        expected[p] = (max(len(recs) - 1, 0), max(len(recs) - 1, 0) - bad, bad)
    assert got == expected
    quarantined = spark.read.parquet(f"{out_dir}/quarantine")
    assert quarantined.count() == sum(v[2] for v in expected.values())
    loaded = spark.read.parquet(f"{out_dir}/loaded/transactions")
    assert loaded.count() == sum(_typed(files, "transactions").values())


def test_standardize_columns_headers(spark, folder):
    tables_dir, files = folder
    got = {(r["file_path"], r["position"]): (r["raw_name"], r["std_name"], r["collision"])
           for r in landed.standardize_columns(spark, tables_dir).collect()}
    expected = {}
    for p, recs in files.items():
        if not recs:
            continue
        std = [standardize_name(h) for h in recs[0]]
        for i, h in enumerate(recs[0]):
            expected[(p, i + 1)] = (h, std[i], std.count(std[i]) > 1)
    assert got == expected


def test_rule_report_header_only_files_pass(spark, folder):
    tables_dir, files = folder
    report = {r["file_path"]: r for r in landed.rule_report_by_file(spark, tables_dir).collect()}
    for p, recs in files.items():
        if p.split("/")[1] == "transactions" and len(recs) == 1:
            r = report[p]
            assert (r["records"], r["null_rows"], r["non_positive"], r["status"]) == (0, 0, 0, "passed")
    assert set(report) == {p for p in files if p.split("/")[1] == "transactions"}


def test_multiline_record_spanning_chunks(spark):
    # Made-up file: a quoted field with line breaks crosses the boundary of 2-line chunks.
    lines = ["Transaction ID,User ID,Amount,Currency,Txn-Time", '1,2,"3', "4", '5",USD,t', "", "6,7,8,EUR,u,extra"]
    df = spark.createDataFrame(
        [("landing/transactions/2025-09-01/transactions_0000001.csv", i + 1, line) for i, line in enumerate(lines)],
        "file_path string, line_no bigint, line string",
    )
    records = {r["line_no"]: r["record"] for r in landed_source.landed_records(df, chunk_lines=2).collect()}
    assert records == {1: lines[0], 2: '1,2,"3\n4\n5",USD,t', 5: "", 6: "6,7,8,EUR,u,extra"}


def _records_by_file(files, dataset):
    return {p: recs for p, recs in files.items() if p.split("/")[1] == dataset}


def test_optional_scan_days(spark, folder, out_dir):
    import datetime as dt

    tables_dir, files = folder
    clicks = _records_by_file(files, "clickstream")
    per_day: dict = {}
    for p, recs in clicks.items():
        day = dt.date.fromisoformat(p.split("/")[2])
        f, r = per_day.get(day, (0, 0))
        per_day[day] = (f + 1, r + max(len(recs) - 1, 0))
    got = {r["day"]: (r["files"], r["records"], r["status"])
           for r in landed.optional_scan(spark, tables_dir, out_dir).collect()}
    day, end = dt.date(2025, 6, 1), dt.date(2025, 9, 30)
    while day <= end:
        files_n, records_n = per_day.get(day, (0, 0))
        status = "MISSING" if files_n == 0 else ("EMPTY" if records_n == 0 else "OK")
        assert got.pop(day) == (files_n, records_n, status)
        day += dt.timedelta(days=1)
    assert got == {}
    logged = spark.read.parquet(f"{out_dir}/logs/run_log").collect()
    assert len(logged) == sum(1 for v in per_day.values() if v[1] == 0) + sum(
        1 for d in range(122) if (dt.date(2025, 6, 1) + dt.timedelta(days=d)) not in per_day
    )


def test_header_drift_report(spark, folder):
    tables_dir, files = folder
    expected_cols = {
        "clickstream": ["user_id", "session_id", "page_url", "click_time"],
        "transactions": ["transaction_id", "user_id", "amount", "currency", "txn_time"],
    }
    expected: dict = {}
    for p, recs in files.items():
        if not recs:
            continue
        dataset = p.split("/")[1]
        names = [standardize_name(h) for h in recs[0]]
        key = (dataset, ",".join(names))
        want = expected_cols.get(dataset, [])
        missing = [c for c in want if c not in names]
        extra = [n for n in names if n not in want]
        n, _, _ = expected.get(key, (0, None, None))
        expected[key] = (n + 1, missing, extra)
    got = {(r["dataset"], r["header"]): (r["files"], list(r["missing"]), list(r["extra"]))
           for r in landed.header_drift_report(spark, tables_dir).collect()}
    assert got == expected


def test_rule_report_matches_python(spark, folder):
    tables_dir, files = folder
    allowed = {"USD", "EUR", "GBP", "INR", "JPY"}
    expected = {}
    for p, recs in _records_by_file(files, "transactions").items():
        header = [standardize_name(h) for h in recs[0]] if recs else []
        rows = [r for r in recs[1:] if len(r) <= len(header)]
        nulls = nonpos = bad = 0
        for rec in rows:
            values = []
            for name in header:
                v = _field(rec, header, name)
                if name in ("transaction_id", "user_id"):
                    v = _long(v)
                elif name == "amount":
                    v = _double(v)
                values.append(v)
            nulls += any(v is None for v in values)
            amount = _double(_field(rec, header, "amount"))
            nonpos += amount is not None and amount <= 0
            cur = _field(rec, header, "currency")
            bad += cur is None or cur.upper() not in allowed
        invalid = bad if "currency" in header else None
        status = "failed" if nulls or nonpos or (invalid or 0) else "passed"
        expected[p] = (len(rows), nulls, nonpos, invalid, status)
    got = {r["file_path"]: (r["records"], r["null_rows"], r["non_positive"], r["invalid_currency"], r["status"])
           for r in landed.rule_report_by_file(spark, tables_dir).collect()}
    assert got == expected
