"""Inputs and failures that must not lose data: long and broken CSV fields, half-valid rate
documents, unreadable metrics, other time zones, days without rates."""

from __future__ import annotations

import os
import time
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F
from daybatch.functions.csvtext import split_record
from daybatch.functions.values import to_double, to_long
from daybatch.plans import clickstream, landed
from daybatch.session import utc_now
from daybatch.sinks import tables as sinks
from daybatch.sources.rates import parse_fetches, with_acceptance


def test_records_with_long_unclosed_and_continued_fields(spark):
    long = "x,\n" * 50_000
    cases = {f'1,"{long}",2': ["1", long, "2"], '1,"abc"def,z': ["1", "abcdef", "z"], 'a,"b, c""': ["a", 'b, c"'], '"a""b",': ['a"b', ""]}
    df = spark.createDataFrame([(r,) for r in cases], "record string")
    assert [r[0] for r in df.select(split_record(F.col("record"))).collect()] == list(cases.values())


def test_numbers_end_where_the_text_ends(spark):
    df = spark.createDataFrame([("123\n", "1.5\n"), ("12", "1e999"), ("7", "-2.5e3")], "a string, b string")
    assert [tuple(r) for r in df.select(to_long(F.col("a")), to_double(F.col("b"))).collect()] == [(None, None), (12, None), (7, -2500.0)]


def test_rate_documents_are_judged_as_json_objects(spark):
    good = '{"result": "success", "time_last_update_unix": 1757203201, "conversion_rates": {"USD": 1, "EUR": "n/a"}}'
    bodies = [good, good + " trailing", good + good, "[1]", "<html>", None, "{}", good[:-5]]
    rows = [(i, "api_currency/2025-09-07/rates.json", datetime(2025, 9, 7), 200, b) for i, b in enumerate(bodies)]
    fetches = spark.createDataFrame(rows, "fetch_id long, landed_path string, fetched_at timestamp, http_status int, body string")
    got = {r["fetch_id"]: r for r in with_acceptance(parse_fetches(fetches)).collect()}
    assert [got[i]["reason"] for i in range(8)] == [None, *["unparsable"] * 5, "result", "unparsable"]
    assert got[0]["conversion_rates"] == {"USD": 1.0, "EUR": None} and got[0]["snapshot_day"] == date(2025, 9, 7)


def test_a_failed_load_keeps_the_published_day(spark, out_dir):
    day, rows = date(2025, 9, 30), spark.range(3)
    assert sinks.publish_day(rows, out_dir, day) == 3
    with pytest.raises(Exception, match="made up"):
        sinks.publish_day(rows.withColumn("id", F.raise_error(F.lit("made up")).cast("long")), out_dir, day)
    assert sinks.read_day(spark, out_dir, day).count() == 3
    assert sinks.publish_day(rows.limit(0), out_dir, day) == 0



def test_log_times_are_utc_in_any_zone(spark, monkeypatch):
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        row = spark.range(1).select(F.unix_seconds(F.lit(utc_now()).cast("timestamp"))).first()
        assert abs(row[0] - time.time()) < 60
        created = spark.createDataFrame([(utc_now(),)], "at timestamp").select(F.unix_seconds("at")).first()
        assert abs(created[0] - time.time()) < 60
    finally:
        os.environ["TZ"] = "UTC"
        time.tzset()


def test_landed_loads_keep_other_columns_and_datasets(spark, tmp_path):
    # Made-up files: an extra and a repeated column, and a dataset without a schema.
    files = {
        "landing/transactions/2025-09-01/a.csv": ["transaction_id,Amount,amount,Channel", "1,2.5,9,web", "2,3,,"],
        "landing/refunds/2025-09-01/b.csv": ["id,reason", "7,late", "8,a,b"],
    }
    lines = [(path, i + 1, line) for path, text in files.items() for i, line in enumerate(text)]
    spark.createDataFrame(lines, "file_path string, line_no long, line string").write.parquet(f"{tmp_path}/landed_lines.parquet")
    counts = {r["dataset"]: r["loaded"] for r in landed.landed_csv_ingest(spark, str(tmp_path), f"{tmp_path}/out").collect()}
    assert counts == {"transactions": 2, "refunds": 1}
    rows = spark.read.parquet(f"{tmp_path}/out/loaded/transactions").orderBy("transaction_id").collect()
    assert [(r["amount"], [tuple(f) for f in r["other_fields"]]) for r in rows] == [
        (2.5, [("amount", "9"), ("channel", "web")]), (3.0, [])
    ]
    others = spark.read.parquet(f"{tmp_path}/out/loaded/others").collect()
    assert [(r["dataset"], [tuple(f) for f in r["fields"]]) for r in others] == [("refunds", [("id", "7"), ("reason", "late")])]


@pytest.mark.parametrize("hours,expected", [(1, 1), (2, 2), (24, 4)])
def test_clicks_in_short_ranges_before_a_purchase(spark, tmp_path, hours, expected):
    # Made-up clicks of one shopper before a purchase at 12:30.
    times = ["11:45", "11:15", "10:15", "09:00", "12:45"]
    clicks = [(1, t, "/p", f"2025-09-02 {t}:00") for t in times]
    spark.createDataFrame(clicks, "user_id long, session_id string, page_url string, click_time string").write.parquet(
        f"{tmp_path}/clickstream_feed.parquet"
    )
    purchase = [(1, 1, 5.0, "USD", "2025-09-02 12:30:00")]
    spark.createDataFrame(
        purchase, "transaction_id long, user_id long, amount double, currency string, txn_time string"
    ).write.parquet(f"{tmp_path}/txn_feed.parquet")
    row = clickstream.clicks_before_purchase(spark, str(tmp_path), hours).first()
    assert (row["clicks"], row["sessions"]) == (expected, expected)
