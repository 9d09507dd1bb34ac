"""Every query that plain SQL can state is compared with its reference SQL in DuckDB,
on the sf0.01 tables and on the small copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

import frames
from conftest import data_root
from daybatch.plans import attribution, cleaning, clickstream, daily, deliveries, exports, rates, transactions
from daybatch.plans.reference_sql import reference_sql
from daybatch.streaming import jobs as streaming

QUERIES = {
    "parse_click_time": cleaning.parse_click_time,
    "parse_txn_time": cleaning.parse_txn_time,
    "dedup_clickstream": cleaning.dedup_clickstream,
    "dedup_transactions": cleaning.dedup_transactions,
    "dedup_stats": cleaning.dedup_stats,
    "with_ingest_date": cleaning.with_ingest_date,
    "schema_profile": cleaning.schema_profile,
    "null_counts": cleaning.null_counts,
    "duplicate_count": cleaning.duplicate_count,
    "raw_profile_report": cleaning.raw_profile_report,
    "time_format_mix": cleaning.time_format_mix,
    "late_rows_report": cleaning.late_rows_report,
    "hot_user_share": cleaning.hot_user_share,
    "orphan_transaction_users": cleaning.orphan_transaction_users,
    "conflicting_transaction_versions": cleaning.conflicting_transaction_versions,
    "check_positive": cleaning.check_positive,
    "check_allowed": cleaning.check_allowed,
    "check_format": cleaning.check_format,
    "check_required": cleaning.check_required,
    "check_nulls": transactions.check_nulls,
    "validate_transactions": transactions.validate_transactions,
    "reconcile_counts": transactions.reconcile_counts,
    "quarantine_transactions": transactions.quarantine_transactions,
    "rates_scan": rates.rates_scan,
    "rates_accept": rates.rates_accept,
    "rates_table": rates.rates_table,
    "rate_lookup": rates.rate_lookup,
    "rates_archive": rates.rates_archive,
    "rate_history": rates.rate_history,
    "rate_code_coverage": rates.rate_code_coverage,
    "rate_day_over_day": rates.rate_day_over_day,
    "rate_day_gaps": rates.rate_day_gaps,
    "rate_fetch_alerts": rates.rate_fetch_alerts,
    "rate_snapshot_age": rates.rate_snapshot_age,
    "rates_daily_ingest": rates.rates_daily_ingest,
    "enrich_usd": transactions.enrich_usd,
    "missing_rates": transactions.missing_rates,
    "currency_spelling_report": transactions.currency_spelling_report,
    "usd_daily_totals": transactions.usd_daily_totals,
    "enrich_usd_as_of": transactions.enrich_usd_as_of,
    "session_summary": clickstream.session_summary,
    "daily_active_users": clickstream.daily_active_users,
    "weekly_retention": clickstream.weekly_retention,
    "top_pages_per_day": clickstream.top_pages_per_day,
    "user_activity_summary": clickstream.user_activity_summary,
    "clicks_before_purchase": clickstream.clicks_before_purchase,
    "last_touch_revenue": attribution.last_touch_revenue,
    "late_deliveries": deliveries.late_deliveries,
    "clicks_by_event_day": deliveries.clicks_by_event_day,
    "csv_sink": exports.csv_sink,
    "clickstream_daily_load": daily.clickstream_daily_load,
    "transactions_daily_load": daily.transactions_daily_load,
    "stream_clickstream_ingest": streaming.stream_clickstream_ingest,
    "stream_transactions_enrich": streaming.stream_transactions_enrich,
    "stream_quarantine_transactions": streaming.stream_quarantine_transactions,
    "stream_hourly_click_counts": streaming.stream_hourly_click_counts,
    "stream_rate_documents": streaming.stream_rate_documents,
}

SQL = reference_sql()
CASES = [(name, folder) for name in sorted(set(QUERIES) & set(SQL)) for folder in ("sf0.01", "odd")]


@pytest.mark.parametrize("name,folder", CASES)
def test_query_matches_reference_sql(spark, name, folder):
    tables_dir = str(data_root() / folder)
    result = frames.spark_rows(QUERIES[name](spark, tables_dir))
    expected = frames.duckdb_rows(tables_dir, SQL[name])
    report = frames.diff(result, expected)
    assert report is None, report
