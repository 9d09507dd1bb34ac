"""Crediting purchases to the marketing source that brought the buyer."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybatch.config import DEFAULT_SETTINGS
from daybatch.functions.timeparse import parse_utc
from daybatch.plans.inputs import enriched_transactions
from daybatch.session import ensure_utc
from daybatch.sources import tables

_SOURCE = r"[?&]utm_source=([^&#]*)"


def last_touch(touches: DataFrame, purchases: DataFrame) -> DataFrame:
    """``purchases(user_id, at, ...)`` with the ``source`` of the buyer's latest touch at or before
    ``at``, or null.

    ``touches`` has ``user_id, at, source``; of touches at the same instant, the smallest source
    counts.  Both tables are dealt by user and hour, so a user with very many clicks is spread
    over many tasks.  Within an hour a window finds the latest touch; for purchases before the
    first touch of an hour, a second window hands on the last touch of earlier hours, with one
    row per user and hour.  Purchases without user or time have no touch."""
    hour = F.date_trunc("hour", "at").alias("hour")
    first = touches.groupBy("user_id", "at").agg(F.min("source").alias("source"))
    rest = [c for c in purchases.columns if c not in ("user_id", "at")]
    events = first.select("user_id", "at", hour, "source", F.lit(None).alias("bought")).unionByName(
        purchases.select("user_id", "at", hour, F.lit(None).alias("source"), F.struct(*rest).alias("bought"))
    )
    known = events.where("user_id is not null and at is not null")
    so_far = Window.partitionBy("user_id", "hour").orderBy("at", F.col("source").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    within = known.withColumn("source", F.last("source", ignorenulls=True).over(so_far))

    earlier = Window.partitionBy("user_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = known.groupBy("user_id", "hour").agg(F.max_by("source", F.when(F.col("source").isNotNull(), F.col("at"))).alias("last"))
    carried = hours.withColumn("carried", F.last("last", ignorenulls=True).over(earlier)).where("carried is not null")
    found = within.where("bought is not null").join(carried.drop("last"), ["user_id", "hour"], "left")
    found = found.select("user_id", "at", "bought.*", F.coalesce("source", "carried").alias("source"))
    unknown = purchases.where("user_id is null or at is null").withColumn("source", F.lit(None).cast("string"))
    return found.unionByName(unknown)


def last_touch_revenue(spark: SparkSession, tables_dir: str, run_day: date | None = None) -> DataFrame:
    """Purchases and USD revenue per marketing source, refunds included; those without a tagged
    click before them have the source null."""
    ensure_utc(spark)
    source = F.nullif(F.regexp_extract("page_url", _SOURCE, 1), F.lit(""))
    # Repeated clicks give the same touch, so the feed needs no deduplication.
    touches = tables.clickstream_feed(spark, tables_dir).where(F.contains("page_url", F.lit("utm_source="))).select(
        "user_id", parse_utc(F.col("click_time")).alias("at"), source.alias("source")
    )
    bought = enriched_transactions(spark, tables_dir, run_day or DEFAULT_SETTINGS.run_day)
    credited = last_touch(
        touches.where("user_id is not null and at is not null and source is not null"),
        bought.select("user_id", F.col("txn_time").alias("at"), "amount_in_usd"),
    )
    return credited.groupBy("source").agg(F.count(F.lit(1)).alias("purchases"), F.sum("amount_in_usd").alias("usd_total"))
