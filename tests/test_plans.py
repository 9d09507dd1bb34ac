"""Physical plans: broadcasts where a side is small, no Python evaluation, pruned scans."""

from __future__ import annotations

import datetime as dt
from random import Random

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from daybatch.plans import cleaning, clickstream, rates, transactions
from daybatch.plans.inputs import enriched_transactions
from daybatch.sinks import tables as sinks

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def sf_dir():
    return str(data_root() / "sf0.01")


def test_enrichment_broadcasts_the_snapshot_and_shuffles_once(spark, sf_dir):
    p = plan(enriched_transactions(spark, sf_dir, dt.date(2025, 9, 30)))
    assert "BroadcastHashJoin" in p
    assert "SortMergeJoin" not in p
    assert p.count("Exchange hashpartitioning(") == 1


@pytest.mark.parametrize(
    "query",
    [
        cleaning.dedup_stats, cleaning.raw_profile_report, transactions.validate_transactions,
        transactions.enrich_usd_as_of, clickstream.clicks_before_purchase, clickstream.bot_user_detection,
        clickstream.top_pages_per_day, rates.rate_day_over_day,
    ],
)
def test_no_python_evaluation(spark, sf_dir, query):
    p = plan(query(spark, sf_dir))
    assert not any(node in p for node in PYTHON_NODES)


def test_scan_reads_only_needed_columns(spark, sf_dir):
    p = plan(cleaning.hot_user_share(spark, sf_dir))
    assert "ReadSchema: struct<user_id:bigint>" in p


def test_published_day_read_prunes_partitions(spark, tmp_path):
    root = str(tmp_path / "published")
    df = spark.createDataFrame([(1, "a")], "k bigint, v string")
    for day in (dt.date(2025, 9, 1), dt.date(2025, 9, 2)):
        sinks.publish_day(df, root, day)
    p = plan(sinks.read_day(spark, root, dt.date(2025, 9, 2)))
    assert "PartitionFilters: [isnotnull(ingest_date" in p


def test_clicks_before_purchases_are_counted_without_meeting_in_a_join(spark, tmp_path):
    # Made-up feeds of few shoppers: each has many clicks and purchases in the same hours.
    random = Random(5)
    start = dt.datetime(2025, 9, 1)

    def time() -> dt.datetime:
        return start + dt.timedelta(minutes=random.randrange(6 * 1440))

    clicks = {(random.randrange(3), random.choice([None, *"abcdefgh"]), time()) for _ in range(400)}
    purchases = [(i, random.randrange(4), time()) for i in range(300)]
    spark.createDataFrame(
        [(u, s, "/p", str(t)) for u, s, t in clicks], "user_id long, session_id string, page_url string, click_time string"
    ).write.parquet(f"{tmp_path}/clickstream_feed.parquet")
    spark.createDataFrame(
        [(i, u, 1.0, "USD", str(t)) for i, u, t in purchases],
        "transaction_id long, user_id long, amount double, currency string, txn_time string",
    ).write.parquet(f"{tmp_path}/txn_feed.parquet")
    result = clickstream.clicks_before_purchase(spark, str(tmp_path))
    expected = {}
    for i, user, at in purchases:
        near = [s for u, s, t in clicks if u == user and at - dt.timedelta(hours=24) <= t <= at]
        expected[i] = len(near), len({*near} - {None})
    assert {r["transaction_id"]: (r["clicks"], r["sessions"]) for r in result.collect()} == expected
    assert "Join" not in result._jdf.queryExecution().optimizedPlan().toString()


def test_click_times_are_cast_not_parsed_by_pattern(spark, sf_dir):
    p = plan(cleaning.dedup_clickstream(spark, sf_dir))
    assert "cast(" in p and "gettimestamp" not in p.lower() and "regexp_replace" not in p


def test_page_paths_take_one_regular_expression(spark, tmp_path):
    urls = spark.createDataFrame([(" https://a.b?x=/p/q?r#s\n",), ("/p\nq#r",), ("http://a.b",), (None,)], "url string")
    paths = urls.select(clickstream.page_path(F.col("url")).alias("path"))
    assert [r["path"] for r in paths.collect()] == ["/p/q", "/p\nq", "", None]
    assert plan(paths).count("regexp_") == 1
