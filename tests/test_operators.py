"""Edge cases of the operators on small tables built here, odd rows included."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from daybatch.functions.names import ColumnCollisionError, standardize_columns, standardize_name
from daybatch.functions.timeparse import parse_utc
from daybatch.operators import profile, quality
from daybatch.operators.clean import clean_transactions, dedup_rows
from daybatch.operators.enrich import enrich_usd, missing_rate_codes
from daybatch.sources import rates as rate_docs

TXN_DDL = "transaction_id bigint, user_id bigint, amount double, currency string, txn_time string"


def test_standardize_names():
    raw = [" User ID ", "Session-ID", "Amt ($)", "userId", "a__b", "#id", "Café", "Amount (USD)"]
    assert [standardize_name(n) for n in raw] == [
        "user_id", "session_id", "amt_", "userid", "a_b", "_id", "café", "amount_usd_",
    ]
    assert all(standardize_name(standardize_name(n)) == standardize_name(n) for n in raw)


def test_standardize_collision(spark):
    df = spark.createDataFrame([(1, 2)], "`User ID` int, `user-id` int")
    with pytest.raises(ColumnCollisionError):
        standardize_columns(df)


def test_parse_utc_values(spark):
    texts = [
        "2025-09-07 10:00:00", "2025-09-07T10:00:00+05:30", "2025-09-07", " 2025-09-07T10:00Z ",
        "2025-09-07T10:00:00.1234567-05:00", "junk", "2025-02-30 00:00:00", "10:00:00",
        "09/07/2025 10:00", "", None, "NaT", "0000-00-00 00:00:00",
    ]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_utc(F.col("t"))).collect()]
    assert got[:5] == [
        dt.datetime(2025, 9, 7, 10, 0), dt.datetime(2025, 9, 7, 4, 30), dt.datetime(2025, 9, 7),
        dt.datetime(2025, 9, 7, 10, 0), dt.datetime(2025, 9, 7, 15, 0, 0, 123456),
    ]
    assert got[5:] == [None] * 8
    us = df.select(parse_utc(F.col("t"), ["MM/dd/yyyy HH:mm"])).collect()
    assert us[8][0] == dt.datetime(2025, 9, 7, 10, 0)


def test_dedup_merges_nulls_and_unparsable_times(spark):
    rows = [
        (1, 10, 5.0, "EUR", "junk"), (1, 10, 5.0, "EUR", "also junk"),
        (2, None, None, None, None), (2, None, None, None, None),
        (3, 10, 5.0, "eur", "2025-09-01"), (3, 10, 5.0, "EUR", "2025-09-01"),
        (4, 10, 5.0, "USD", "2025-09-01"), (4, 10, 6.0, "USD", "2025-09-01"),
        (5, 10, float("nan"), "USD", "2025-09-01 00:00:00"), (5, 10, None, "USD", "2025-09-01T00:00:00Z"),
    ]
    df = spark.createDataFrame(rows, TXN_DDL)
    out = dedup_rows(clean_transactions(df))
    assert out.count() == 7
    assert out.filter("transaction_id = 5").count() == 1


def test_duplicate_count_three_copies(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (1, "a"), (2, None), (2, None)], "k int, v string")
    row = profile.row_and_duplicate_counts(df).first()
    assert (row["rows"], row["duplicates"]) == (5, 3)


def test_rules_null_and_nan_amounts(spark):
    df = clean_transactions(spark.createDataFrame(
        [(1, 1, float("nan"), "USD", "2025-09-01"), (2, 1, None, "USD", "2025-09-01"),
         (3, 1, 0.0, "usd", "2025-09-01"), (4, 1, -0.0, "cad", "2025-09-01"), (5, 1, 3.0, None, "2025-09-01")],
        TXN_DDL,
    ))
    report = {r["rule"]: r for r in quality.validation_report(df).collect()}
    assert report["null_values"]["violating_rows"] == 3
    assert report["non_positive_amount"]["violating_rows"] == 2
    assert report["invalid_currency"]["violating_rows"] == 2
    assert report["invalid_currency"]["detail"] == "currencies not allowed: 'cad', null"
    assert {r["table_status"] for r in report.values()} == {"failed"}
    allowed = quality.check_allowed(df).collect()
    assert [(r["currency"], r["rows"]) for r in allowed] == [("cad", 1), (None, 1)]


def test_empty_table_passes(spark):
    df = spark.createDataFrame([], TXN_DDL)
    report = quality.validation_report(df).collect()
    assert len(report) == 3 and all(r["passed"] for r in report)
    assert {r["table_status"] for r in report} == {"passed"}


def test_reasons_in_rule_order(spark):
    df = spark.createDataFrame([(1, None, -2.0, "xxx", "t"), (2, 1, 5.0, "GBP", "t")], TXN_DDL)
    rows = {r["transaction_id"]: r for r in quality.with_reasons(df).collect()}
    assert rows[1]["reasons"] == ["null_value", "non_positive_amount", "invalid_currency"]
    assert rows[1]["rejected"] and rows[2]["reasons"] == [] and not rows[2]["rejected"]


def test_enrich_usd_cases(spark):
    rates = spark.createDataFrame([("EUR", 0.5), ("USD", 1.0), ("ZZZ", 0.0)], "currency string, rate double")
    df = spark.createDataFrame(
        [(1, 1, 10.0, "eur", "t"), (2, 1, 10.0, "ABC", "t"), (3, 1, 10.0, None, "t"),
         (4, 1, 10.0, " USD", "t"), (5, 1, 10.0, "ZZZ", "t"), (6, 1, None, "USD", "t"),
         (7, 1, -4.0, "EUR", "t")],
        TXN_DDL,
    )
    out = {r["transaction_id"]: r for r in enrich_usd(df, rates).collect()}
    assert len(out) == 7
    assert out[1]["amount_in_usd"] == 20.0 and out[1]["currency"] == "eur"
    assert [out[i]["amount_in_usd"] for i in (2, 3, 4, 5, 6)] == [None] * 5
    assert out[7]["amount_in_usd"] == -8.0
    missing = [r["code"] for r in missing_rate_codes(df, rates).collect()]
    assert missing == [" USD", "ABC", None]


def test_enrich_skipped_without_currency(spark):
    rates = spark.createDataFrame([("EUR", 0.5)], "currency string, rate double")
    df = spark.createDataFrame([(1, 2.0)], "transaction_id bigint, amount double")
    assert enrich_usd(df, rates).columns == ["transaction_id", "amount"]


def _doc(result="success", day_unix=1757203201, rates=None, extra=None):
    body = {
        "result": result, "base_code": "USD", "time_last_update_unix": day_unix,
        "time_next_update_unix": day_unix + 86400, "conversion_rates": rates or {"USD": 1, "EUR": 0.854},
    }
    body.update(extra or {})
    return json.dumps(body, indent=2)


def test_rate_acceptance_and_latest_snapshot(spark):
    fetched = dt.datetime(2025, 9, 7, 1, 0)
    rows = [
        (1, "api_currency/2025-09-07/rates.json", fetched, 200, _doc()),
        (2, "api_currency/2025-09-07/exchange_rates.json", fetched, 200, _doc()),
        (3, "api_currency/2025-09-08/rates.json", fetched, 200, _doc("error", extra={"error-type": "quota"})),
        (4, "api_currency/2025-09-08/rates.json", fetched, 503, _doc()),
        (5, "api_currency/2025-09-08/rates.json", fetched, 200, "<html>busy</html>"),
        (6, "api_currency/2025-09-08/rates.json", fetched, 200, _doc()[:40]),
        (7, "api_currency/2025-09-08/rates.json", fetched, 200, _doc(" success")),
    ]
    fetches = spark.createDataFrame(
        rows, "fetch_id bigint, landed_path string, fetched_at timestamp, http_status int, body string"
    )
    classified = {r["fetch_id"]: r["reason"] for r in rate_docs.with_acceptance(rate_docs.parse_fetches(fetches)).collect()}
    assert classified == {1: None, 2: None, 3: "result", 4: "status", 5: "unparsable", 6: "unparsable", 7: "result"}
    accepted = rate_docs.accepted_documents(fetches)
    snap = rate_docs.snapshot_rates(rate_docs.latest_snapshot(accepted)).collect()
    assert sorted((r["currency"], r["rate"]) for r in snap) == [("EUR", 0.854), ("USD", 1.0)]
    archive = rate_docs.archive_documents(accepted).collect()
    assert [(r["snapshot_date"], r["fetch_id"]) for r in archive] == [(dt.date(2025, 9, 7), 2)]


def test_raw_profile_counts_nan_as_null(spark):
    df = spark.createDataFrame([(1.0, "a"), (float("nan"), ""), (None, None), (None, None)], "x double, s string")
    rows = {r["column_name"]: r for r in profile.raw_profile(df).collect()}
    assert (rows["x"]["non_null"], rows["x"]["nulls"]) == (1, 3)
    assert (rows["s"]["non_null"], rows["s"]["nulls"]) == (2, 2)
    assert rows["x"]["duplicate_rows"] == 1


def test_null_counts_nan(spark):
    df = spark.createDataFrame([(float("nan"), " "), (1.0, "")], "x double, s string")
    got = {r["column_name"]: r["nulls"] for r in profile.null_counts(df).collect()}
    assert got == {"x": 1, "s": 0}
