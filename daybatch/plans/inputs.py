"""Cleaned inputs shared by the jobs: parsed and deduplicated feeds, rate snapshots."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daybatch.operators.clean import clean_clickstream, clean_transactions, dedup_rows
from daybatch.operators.enrich import enrich_usd
from daybatch.session import ensure_utc
from daybatch.sources import rates as rate_docs
from daybatch.sources import tables


def deduped_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clickstream with ``click_time`` parsed to UTC, rows equal in all four columns once."""
    ensure_utc(spark)
    return dedup_rows(clean_clickstream(tables.clickstream_feed(spark, tables_dir)))


def deduped_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions with ``txn_time`` parsed, NaN amounts null, equal rows once."""
    ensure_utc(spark)
    return dedup_rows(clean_transactions(tables.txn_feed(spark, tables_dir)))


def accepted_rate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rate_docs.accepted_documents(tables.rate_fetches(spark, tables_dir))


def snapshot_rates(spark: SparkSession, tables_dir: str, on_or_before: date | None = None) -> DataFrame:
    """``(currency, rate, time_last_update_unix, snapshot_day)`` of the latest accepted
    document, optionally the latest whose snapshot day is on or before a run day."""
    docs = accepted_rate_documents(spark, tables_dir)
    return rate_docs.snapshot_rates(rate_docs.latest_snapshot(docs, on_or_before))


def enriched_transactions(spark: SparkSession, tables_dir: str, run_day: date) -> DataFrame:
    """Deduplicated transactions with ``amount_in_usd`` from the run day's snapshot.

    Dedup runs before the join: the USD amount is a function of amount and currency, so
    the result equals enriching first, and the join sees fewer rows.
    """
    return enrich_usd(deduped_transactions(spark, tables_dir), snapshot_rates(spark, tables_dir, run_day))
