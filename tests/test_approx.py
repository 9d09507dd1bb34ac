"""Approximate queries against exact answers from DuckDB, within their stated error."""

from __future__ import annotations

import math

import pytest

import frames
from conftest import data_root
from daybatch.plans import cleaning, clickstream, transactions
from daybatch.plans.reference_sql import CLICKS, TXNS, page_path_sql, with_

FOLDERS = ("sf0.01", "odd")


def _within(est: int, exact: int) -> bool:
    return abs(est - exact) <= (2 if exact < 40 else 0.05 * exact)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_daily_users(spark, folder):
    tables_dir = str(data_root() / folder)
    got = {r["day"]: r["users_est"] for r in clickstream.approx_daily_users(spark, tables_dir).collect()}
    _, rows = frames.duckdb_rows(tables_dir, with_(CLICKS) + """
        SELECT CAST(click_time AS DATE), count(DISTINCT user_id) FROM dedup_clicks
        WHERE click_time IS NOT NULL AND user_id IS NOT NULL GROUP BY 1""")
    exact = dict(rows)
    assert set(got) == set(exact)
    assert all(_within(got[d], exact[d]) for d in exact)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_column_distincts(spark, folder):
    tables_dir = str(data_root() / folder)
    got = {(r["table_name"], r["column_name"]): (r["distinct_est"], r["nulls"])
           for r in cleaning.approx_column_distincts(spark, tables_dir).collect()}
    for table, cols in (("clickstream_feed", ["user_id", "session_id", "page_url", "click_time"]),
                        ("txn_feed", ["transaction_id", "user_id", "amount", "currency", "txn_time"])):
        for c in cols:
            _, rows = frames.duckdb_rows(
                tables_dir, f"SELECT count(DISTINCT {c}), count(*) - count({c}) FROM {table}"
            )
            exact, nulls = rows[0]
            est, got_nulls = got[(table, c)]
            assert got_nulls == nulls
            assert _within(est, exact), (table, c, est, exact)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_amount_quantiles(spark, folder):
    tables_dir = str(data_root() / folder)
    got = {r["currency"]: r for r in transactions.approx_amount_quantiles(spark, tables_dir).collect()}
    _, rows = frames.duckdb_rows(tables_dir, with_(TXNS) + """
        SELECT upper(trim(currency)), list(amount ORDER BY amount) FROM dedup_txns
        WHERE amount > 0 AND currency IS NOT NULL GROUP BY 1""")
    assert set(got) == {r[0] for r in rows}
    for cur, amounts in rows:
        n = len(amounts)
        assert got[cur]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            slack = max(1, 0.01 * n)
            ranks = [i + 1 for i, a in enumerate(amounts) if a == got[cur][col]]
            assert any(abs(r - target) <= slack for r in ranks), (cur, col)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_top_pages(spark, folder):
    tables_dir = str(data_root() / folder)
    got = {r["page"]: r["views_est"] for r in clickstream.approx_top_pages(spark, tables_dir).collect()}
    _, rows = frames.duckdb_rows(tables_dir, with_(CLICKS) + f"""
        SELECT page, count(*) FROM (SELECT {page_path_sql('page_url')} AS page FROM dedup_clicks
        WHERE click_time IS NOT NULL AND page_url IS NOT NULL) WHERE page <> '' GROUP BY 1""")
    exact = dict(rows)
    n = sum(exact.values())
    ranked = sorted(exact.values(), reverse=True)
    twentieth = ranked[19] if len(ranked) >= 20 else 0
    assert len(got) == min(20, len(exact))
    assert all(abs(got[p] - exact[p]) <= 0.001 * n for p in got)
    assert all(p in got for p, c in exact.items() if c > twentieth + 0.002 * n)
