"""Rate jobs and reports over the raw API responses (``rate_fetches``).

The fetch table holds one row per API call (a few per day), so every derived table here
is bounded by the number of days times the number of currency codes.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybatch.config import DEFAULT_SETTINGS, LoadWindow
from daybatch.operators.enrich import size_checked_broadcast
from daybatch.session import ensure_utc, shared_work_dir, utc_now
from daybatch.sinks.tables import append_alerts, write_archive
from daybatch.sources import rates as docs
from daybatch.sources import tables

# Codes looked up by default: known, unknown, lower-case and blank-padded spellings.
LOOKUP_PROBE_CODES: tuple[str, ...] = ("EUR", "JPY", "VES", "XXX", "eur", " USD")


class NoRateSnapshotError(RuntimeError):
    """No accepted rate document exists on or before the run day."""


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return docs.with_acceptance(docs.parse_fetches(tables.rate_fetches(spark, tables_dir)))


def rates_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _parsed(spark, tables_dir)
    return p.select(
        "fetch_id",
        "folder_day",
        "fetched_at",
        "http_status",
        "parsed",
        "result",
        "error_type",
        "base_code",
        "time_last_update_unix",
        "time_next_update_unix",
        F.when(F.col("conversion_rates").isNotNull(), F.size("conversion_rates")).alias("n_rates"),
    )


def rates_accept(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _parsed(spark, tables_dir).select("fetch_id", "accepted", "reason")


def accepted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _parsed(spark, tables_dir).filter("accepted")


def rates_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code-to-rate table of the latest accepted snapshot overall."""
    snap = docs.latest_snapshot(accepted(spark, tables_dir))
    return docs.snapshot_rates(snap).select("currency", "rate", "time_last_update_unix")


def rate_lookup(
    spark: SparkSession, tables_dir: str, codes: Sequence[str] = LOOKUP_PROBE_CODES
) -> DataFrame:
    """``(code, rate)`` per requested code; exact key match, null when absent."""
    snap = docs.latest_snapshot(accepted(spark, tables_dir)).select("conversion_rates")
    wanted = spark.createDataFrame([(c,) for c in codes], "code string")
    entries = snap.select(F.explode("conversion_rates").alias("code", "rate"))
    return wanted.join(size_checked_broadcast(entries), "code", "left").select("code", "rate")


def archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One accepted document per folder day (latest fetch wins), lazily."""
    return docs.archive_documents(accepted(spark, tables_dir))


def rates_archive(spark: SparkSession, tables_dir: str, archive_dir: str | None = None) -> DataFrame:
    """Write the archive (one raw body per ``snapshot_date`` folder) and read it back."""
    archive_dir = archive_dir or shared_work_dir(spark, "rates_archive")
    write_archive(archive(spark, tables_dir), archive_dir)
    return spark.read.parquet(archive_dir).select("snapshot_date", "fetch_id", "body")


def rate_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return docs.rate_history(archive(spark, tables_dir))


def rate_code_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per code: archived days with a usable rate, with rate 0, and without the code."""
    arc = archive(spark, tables_dir)
    days = arc.agg(F.count(F.lit(1))).scalar()
    hist = docs.rate_history(arc)
    per_code = hist.groupBy("currency").agg(
        F.count_if(F.col("rate") != 0).alias("present"),
        F.count_if(F.col("rate") == 0).alias("zero"),
        F.min("snapshot_date").alias("first_date"),
        F.max("snapshot_date").alias("last_date"),
    )
    return per_code.select(
        "currency",
        "present",
        "zero",
        (days - F.col("present") - F.col("zero")).alias("absent"),
        "first_date",
        "last_date",
    )


def rate_day_over_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change of each code's rate against its previous archived day."""
    hist = rate_history(spark, tables_dir)
    w = Window.partitionBy("currency").orderBy("snapshot_date")
    return (
        hist.withColumn("prev_date", F.lag("snapshot_date").over(w))
        .withColumn("prev_rate", F.lag("rate").over(w))
        .filter(F.col("prev_date").isNotNull())
        .select(
            "snapshot_date",
            "currency",
            "rate",
            "prev_date",
            "prev_rate",
            F.when(F.col("prev_rate") != 0, F.col("rate") / F.col("prev_rate") - 1).alias("change"),
        )
    )


def _calendar(spark: SparkSession, window: LoadWindow) -> DataFrame:
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(window.first_day), F.lit(window.last_day))).alias("day")
    )


def rate_day_gaps(spark: SparkSession, tables_dir: str, window: LoadWindow | None = None) -> DataFrame:
    """Span days without a covering accepted document, with the fallback snapshot day.

    A document covers the UTC date of its ``time_last_update_unix``.  All tables here
    are per day, so the as-of lookup is a window over at most a few hundred rows.
    """
    window = window or DEFAULT_SETTINGS.window
    p = _parsed(spark, tables_dir)
    covered = p.filter("accepted").select(F.col("snapshot_day").alias("day")).distinct()
    fetches = p.groupBy(F.col("folder_day").alias("day")).agg(F.count(F.lit(1)).alias("fetches"))
    cal = _calendar(spark, window)
    days = cal.select("day", F.lit(False).alias("covered")).unionByName(
        covered.select("day", F.lit(True).alias("covered"))
    )
    w = Window.orderBy("day", "covered").rowsBetween(Window.unboundedPreceding, -1)
    with_fallback = days.withColumn(
        "fallback_day", F.max(F.when(F.col("covered"), F.col("day"))).over(w)
    ).filter(~F.col("covered"))
    gaps = with_fallback.join(covered, "day", "left_anti")
    return gaps.join(fetches, "day", "left").select(
        "day", F.coalesce("fetches", F.lit(0)).alias("fetches"), "fallback_day"
    )


def rate_snapshot_age(spark: SparkSession, tables_dir: str, window: LoadWindow | None = None) -> DataFrame:
    """Per day of the span: the snapshot day a load of that day would use and its age.

    A load of day D uses the accepted document with the greatest
    ``time_last_update_unix`` whose UTC date is on or before D.  Output: ``day``,
    ``snapshot_day`` (null before the first document), ``age_days`` = days between them.
    The as-of step is a running maximum over the union of calendar days and snapshot
    days, both bounded by the number of days."""
    window = window or DEFAULT_SETTINGS.window
    p = _parsed(spark, tables_dir).filter(F.col("accepted") & F.col("time_last_update_unix").isNotNull())
    snaps = p.groupBy(F.col("snapshot_day").alias("day")).agg(
        F.max("time_last_update_unix").alias("tlu")
    )
    days = _calendar(spark, window).select("day", F.lit(None).cast("bigint").alias("tlu"), F.lit(1).alias("_kind"))
    both = snaps.select("day", "tlu", F.lit(0).alias("_kind")).unionByName(days)
    upto = Window.orderBy("day", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    chosen = both.withColumn("_tlu", F.max("tlu").over(upto)).filter(F.col("_kind") == 1)
    snapshot_day = F.to_date(F.timestamp_seconds("_tlu"))
    return chosen.select(
        "day",
        snapshot_day.alias("snapshot_day"),
        F.datediff("day", snapshot_day).cast("bigint").alias("age_days"),
    )


def rate_fetch_alerts(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, window: LoadWindow | None = None
) -> DataFrame:
    """Alert rows: each rejected response, and each span day left without a snapshot.

    The rows are appended to the alert log at ``<out_dir>/logs/alert_log`` and returned
    as read back from this run's append."""
    out_dir = out_dir or shared_work_dir(spark, "rate_fetch_alerts")
    alerts = fetch_alert_rows(spark, tables_dir, window)
    staged = f"{out_dir}/staging/rate_fetch_alerts"
    alerts.write.mode("overwrite").parquet(staged)
    rows = spark.read.parquet(staged)
    alerted_at = utc_now()
    append_alerts(
        rows.select(
            F.lit("rates_daily_ingest").alias("job"),
            F.col("kind").alias("rule"),
            F.lit(alerted_at).cast("timestamp").alias("alerted_at"),
            F.when(
                F.col("kind") == "rejected",
                F.format_string("rates_daily_ingest: fetch %s for %s rejected (%s)", "fetch_id", "day", "reason"),
            ).otherwise(F.format_string("rates_daily_ingest: no accepted rate document covers %s", "day")).alias(
                "message"
            ),
        ),
        f"{out_dir}/logs/alert_log",
    )
    return rows


def fetch_alert_rows(spark: SparkSession, tables_dir: str, window: LoadWindow | None = None) -> DataFrame:
    """``(kind, fetch_id, day, reason)`` for rejected responses and uncovered days (lazy)."""
    rejected = _parsed(spark, tables_dir).filter(~F.col("accepted")).select(
        F.lit("rejected").alias("kind"),
        "fetch_id",
        F.col("folder_day").alias("day"),
        "reason",
    )
    gaps = rate_day_gaps(spark, tables_dir, window).select(
        F.lit("no_snapshot").alias("kind"),
        F.lit(None).cast("bigint").alias("fetch_id"),
        "day",
        F.lit(None).cast("string").alias("reason"),
    )
    return rejected.unionByName(gaps)


def snapshot_for_day(spark: SparkSession, tables_dir: str, run_day: date) -> DataFrame:
    """``(currency, rate, snapshot_day)`` of the run day's snapshot (lazy, may be empty)."""
    snap = docs.latest_snapshot(accepted(spark, tables_dir), run_day)
    return docs.snapshot_rates(snap).select("currency", "rate", "snapshot_day")


def rates_daily_ingest(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    run_day: date | None = None,
) -> DataFrame:
    """Daily rates job: archive accepted documents per folder day, then expose the run
    day's code-to-rate table.  Fails when no document is accepted on or before the day."""
    run_day = run_day or DEFAULT_SETTINGS.run_day
    out_dir = out_dir or shared_work_dir(spark, "rates_daily_ingest")
    write_archive(archive(spark, tables_dir), f"{out_dir}/archive/rates")
    rates = snapshot_for_day(spark, tables_dir, run_day)
    if rates.isEmpty():
        raise NoRateSnapshotError(f"no accepted rate document on or before {run_day}")
    return rates
