"""Writers and daily jobs: day replacement, append-only logs, CSV round trips, upserts
and the validation gate."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from daybatch.plans import daily
from daybatch.plans.transactions import merge_into, merged_transactions
from daybatch.sinks import tables as sinks
from daybatch.sources import tables

CLICK_DDL = "user_id bigint, session_id string, page_url string, click_time timestamp"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_publish_day_replaces_only_its_day(spark, tmp_path):
    root = str(tmp_path / "published")
    day1, day2 = dt.date(2025, 9, 1), dt.date(2025, 9, 2)
    a = spark.createDataFrame([(1, "s1", "/a", dt.datetime(2025, 9, 1))], CLICK_DDL)
    b = spark.createDataFrame([(2, "s2", "/b", dt.datetime(2025, 9, 2))], CLICK_DDL)
    c = spark.createDataFrame([(3, "s3", "/c", dt.datetime(2025, 9, 2))], CLICK_DDL)
    assert sinks.publish_day(a, root, day1) == 1
    sinks.publish_day(b, root, day2)
    sinks.publish_day(c, root, day2)
    assert [r["user_id"] for r in sinks.read_day(spark, root, day2).collect()] == [3]
    assert [r["user_id"] for r in sinks.read_day(spark, root, day1).collect()] == [1]
    assert sinks.publish_day(c.limit(0), root, day2) == 0
    assert sinks.read_day(spark, root, day2).count() == 0
    assert sinks.read_day(spark, root, day1).count() == 1


def test_csv_round_trip_keeps_text(spark, tmp_path):
    # Made-up texts with blanks, quotes, commas, line breaks and non-ASCII characters.
    rows = [
        (1, " lead", "/a,b", dt.datetime(2025, 9, 1, 10, 0, 0, 123456)),
        (2, "trail ", 'say "hi"', None),
        (None, "", "line\nbreak", dt.datetime(2025, 9, 1)),
        (4, None, "/café/ü", dt.datetime(2025, 9, 1, 23, 59, 59, 1)),
    ]
    df = spark.createDataFrame(rows, CLICK_DDL)
    path = str(tmp_path / "csv")
    sinks.write_csv(df, path)
    back = sinks.read_csv(spark, path, df.schema)
    assert _rows(back) == _rows(df)


def test_run_log_is_append_only(spark, tmp_path):
    path = str(tmp_path / "run_log")
    at = dt.datetime(2025, 9, 30, 1, 2, 3)
    sinks.append_run_log(spark, path, "clickstream", dt.date(2025, 9, 30), 10, 9, "PASS", at)
    sinks.append_run_log(spark, path, "transactions", dt.date(2025, 9, 30), 0, 0, "FAIL", at)
    log = sinks.read_log(spark, path, sinks.RUN_LOG_SCHEMA)
    assert sorted((r["dataset"], r["rows_in"], r["validation_status"]) for r in log.collect()) == [
        ("clickstream", 10, "PASS"), ("transactions", 0, "FAIL")
    ]


def test_merge_into_newest_wins_and_is_idempotent(spark, tmp_path):
    ddl = "transaction_id bigint, user_id bigint, amount double, currency string, txn_time timestamp"
    t0, t1 = dt.datetime(2025, 8, 1), dt.datetime(2025, 9, 1)
    seed = spark.createDataFrame([(1, 1, 5.0, "USD", t0), (2, 1, 5.0, "USD", t1)], ddl)
    batch = spark.createDataFrame(
        [(1, 1, 7.0, "USD", t1), (2, 1, 9.0, "USD", None), (3, 2, 1.0, None, None)], ddl
    )
    root = str(tmp_path / "keyed")
    merge_into(root, seed)
    stored = _rows(merged_transactions(spark, root))
    stopped = batch.withColumn("currency", F.raise_error(F.lit("stopped")).cast("string"))
    with pytest.raises(Exception, match="stopped"):
        merge_into(root, stopped)
    assert _rows(merged_transactions(spark, root)) == stored
    for _ in range(2):
        merge_into(root, batch)
        assert _rows(merged_transactions(spark, root)) == [
            (1, 1, 7.0, "USD", t1), (2, 1, 5.0, "USD", t1), (3, 2, 1.0, None, None)
        ]


def test_latest_batch_wins_and_replays_change_nothing(spark, tmp_path):
    root = str(tmp_path / "counts")
    schema = "hour int, user_id bigint, views bigint"
    sinks.write_batch(spark.createDataFrame([(1, None, 2), (1, 5, 1)], schema), root, 0)
    for _ in range(2):
        sinks.write_batch(spark.createDataFrame([(1, None, 4), (2, 5, 3)], schema), root, 1)
        got = {(r["hour"], r["user_id"], r["views"]) for r in sinks.newest_rows(spark, root, ["hour", "user_id"]).collect()}
        assert got == {(1, None, 4), (1, 5, 1), (2, 5, 3)}


@pytest.fixture()
def sf_dir():
    return str(data_root() / "sf0.01")


def test_validation_gate_publishes_nothing_on_fail(spark, tmp_path, sf_dir):
    day = dt.date(2025, 9, 30)
    paths = daily.RunPaths(str(tmp_path / "run"))
    rates = daily._run_day_rates(spark, sf_dir, day, paths)
    feed = tables.table_path(sf_dir, tables.TXN_FEED)
    with pytest.raises(daily.ValidationFailedError):
        daily.load_validated_transactions(spark, feed, rates, paths, day, on_fail="raise")
    assert not sinks.path_exists(spark, paths.published("transactions"))
    log = sinks.read_log(spark, paths.run_log, sinks.RUN_LOG_SCHEMA).collect()
    assert [(r["dataset"], r["validation_status"]) for r in log] == [("transactions", "FAIL")]
    assert log[0]["rows_in"] == spark.read.parquet(feed).count()
    alerts = sinks.read_log(spark, paths.alert_log, sinks.ALERT_LOG_SCHEMA).collect()
    assert {a["rule"] for a in alerts} == {"null_values", "non_positive_amount", "invalid_currency"}
    assert all("validated_transactions_load" in a["message"] for a in alerts)

    warned = daily.load_validated_transactions(spark, feed, rates, paths, day, on_fail="warn")
    assert warned.first()["validation_status"] == "FAIL"
    assert sinks.read_day(spark, paths.published("transactions"), day).count() == log[0]["rows_out"]


def test_clean_input_passes_the_gate(spark, tmp_path, sf_dir):
    day = dt.date(2025, 9, 30)
    paths = daily.RunPaths(str(tmp_path / "run"))
    rates = daily._run_day_rates(spark, sf_dir, day, paths)
    clean = str(tmp_path / "clean_feed")
    usable = {r["currency"] for r in rates.filter("rate != 0").collect()}
    codes = ", ".join(f"'{c}'" for c in sorted(usable & {"USD", "EUR", "GBP", "INR", "JPY"}))
    (
        spark.read.parquet(tables.table_path(sf_dir, tables.TXN_FEED))
        .filter(f"amount > 0 AND NOT isnan(amount) AND upper(currency) IN ({codes})")
        .filter("user_id IS NOT NULL AND try_to_timestamp(txn_time, 'yyyy-MM-dd HH:mm:ss') IS NOT NULL")
        .write.parquet(clean)
    )
    row = daily.load_validated_transactions(spark, clean, rates, paths, day).first()
    assert row["validation_status"] == "PASS"
    published = sinks.read_day(spark, paths.published("transactions"), day)
    assert published.count() == row["rows_out"] and "validation_status" not in published.columns


def test_missing_input_logs_zero_rows(spark, tmp_path, sf_dir):
    day = dt.date(2025, 9, 30)
    paths = daily.RunPaths(str(tmp_path / "run"))
    row = daily.load_clickstream(spark, str(tmp_path / "no_such_feed"), paths, day).first()
    assert (row["rows_in"], row["rows_out"], row["validation_status"]) == (0, 0, "FAIL")
    assert not sinks.path_exists(spark, paths.published("clickstream"))


def test_daily_run_logs_both_datasets(spark, tmp_path, sf_dir):
    out = daily.daily_run(spark, sf_dir, str(tmp_path / "run"))
    rows = {r["dataset"]: r for r in out.collect()}
    assert set(rows) == {"clickstream", "transactions"}
    assert rows["clickstream"]["validation_status"] == "PASS"
    assert rows["transactions"]["validation_status"] == "FAIL"
    assert rows["clickstream"]["rows_in"] == tables.clickstream_feed(spark, sf_dir).count()


def test_reconcile_counts_logs_its_result(spark, tmp_path, sf_dir):
    from daybatch.plans import transactions

    out = str(tmp_path / "run")
    row = transactions.reconcile_counts(spark, sf_dir, out).first()
    assert row["status"] == "PASS" and row["rows_before"] == row["rows_after"]
    log = sinks.read_log(spark, f"{out}/logs/run_log", sinks.RUN_LOG_SCHEMA).collect()
    assert [(r["validation_status"], r["rows_in"]) for r in log] == [("PASS", row["rows_before"])]


@pytest.mark.parametrize("change", ["drop", "alter"])
def test_reconciliation_fails_when_validation_changes_rows(spark, tmp_path, change):
    from daybatch.plans import transactions

    def faulty(df):
        first = F.col("transaction_id") == df.agg(F.min("transaction_id")).first()[0]
        return df.where(~first) if change == "drop" else df.withColumn("currency", F.when(~first, F.col("currency")))

    with pytest.raises(transactions.ReconcileFailedError):
        transactions.reconcile_counts(spark, str(data_root() / "sf0.001"), str(tmp_path), validate=faulty)
    assert sinks.read_log(spark, f"{tmp_path}/logs/run_log", sinks.RUN_LOG_SCHEMA).first()["validation_status"] == "FAIL"


def test_rate_fetch_alerts_are_appended(spark, tmp_path, sf_dir):
    from daybatch.plans import rates

    out = str(tmp_path / "run")
    rows = rates.rate_fetch_alerts(spark, sf_dir, out).collect()
    alerts = sinks.read_log(spark, f"{out}/logs/alert_log", sinks.ALERT_LOG_SCHEMA).collect()
    assert len(alerts) == len(rows) > 0
    assert {a["rule"] for a in alerts} <= {"rejected", "no_snapshot"}


def test_optional_columns_warns_per_skipped_file(spark, sf_dir, caplog):
    from daybatch.plans import landed

    with caplog.at_level("WARNING", logger="daybatch"):
        report = landed.optional_columns(spark, sf_dir).collect()
    skipped = [r["file_path"] for r in report if not r["enriched"]]
    warned = [m for m in caplog.messages if "enrichment skipped" in m]
    assert len(warned) == len(skipped)


def test_empty_feed_passes_the_gate(spark, tmp_path, sf_dir):
    day = dt.date(2025, 9, 30)
    paths = daily.RunPaths(str(tmp_path / "run"))
    rates = daily._run_day_rates(spark, sf_dir, day, paths)
    empty = str(tmp_path / "empty_feed")
    spark.read.parquet(tables.table_path(sf_dir, tables.TXN_FEED)).limit(0).write.parquet(empty)
    row = daily.load_validated_transactions(spark, empty, rates, paths, day).first()
    assert (row["rows_in"], row["rows_out"], row["validation_status"]) == (0, 0, "PASS")
    assert sinks.read_day(spark, paths.published("transactions"), day).count() == 0


def test_rates_job_fails_without_an_accepted_document(spark, tmp_path):
    from daybatch.plans import rates

    # Made-up fetch table: every response is an error, so no snapshot can be chosen.
    tables_dir = tmp_path / "tables"
    rows = [
        (1, "api_currency/2025-09-29/rates.json", dt.datetime(2025, 9, 29, 1), 200, '{"result": "error", "error-type": "quota-reached"}'),
        (2, "api_currency/2025-09-30/rates.json", dt.datetime(2025, 9, 30, 1), 503, "<html>unavailable</html>"),
    ]
    spark.createDataFrame(
        rows, "fetch_id bigint, landed_path string, fetched_at timestamp, http_status int, body string"
    ).write.parquet(str(tables_dir / "rate_fetches.parquet"))
    with pytest.raises(rates.NoRateSnapshotError):
        rates.rates_daily_ingest(spark, str(tables_dir), str(tmp_path / "run"))
    alerts = rates.rate_fetch_alerts(spark, str(tables_dir), str(tmp_path / "alerts")).collect()
    assert {r["kind"] for r in alerts} == {"rejected", "no_snapshot"}
    assert sum(r["kind"] == "no_snapshot" for r in alerts) == 122


def test_transactions_load_warns_sorted_missing_codes(spark, tmp_path, sf_dir, caplog):
    day = dt.date(2025, 9, 30)
    paths = daily.RunPaths(str(tmp_path / "run"))
    rates = daily._run_day_rates(spark, sf_dir, day, paths)
    with caplog.at_level("WARNING", logger="daybatch"):
        row = daily.load_transactions(spark, tables.table_path(sf_dir, tables.TXN_FEED), rates, paths, day).first()
    assert row["validation_status"] == "PASS"
    warned = [m for m in caplog.messages if m.startswith("no rates for currencies")]
    assert len(warned) == 1
    known = {r["currency"] for r in rates.collect()}
    codes = {(c or "").upper() if c is not None else None for (c,) in
             spark.read.parquet(tables.table_path(sf_dir, tables.TXN_FEED)).select("currency").distinct().collect()}
    missing = sorted((c for c in codes if c is not None and c not in known))
    import ast

    listed = ast.literal_eval(warned[0].split(":", 1)[1].strip())
    assert [c for c in listed if c is not None] == missing
    assert None not in listed[:-1]
