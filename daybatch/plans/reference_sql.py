"""Reference SQL for DuckDB: what each query returns, stated in plain SQL.

The statements run over views named like the source tables (``clickstream_feed``,
``txn_feed``, ``rate_fetches``, ``run_history``).  Tests run them in DuckDB and compare
the rows with the Spark queries.  Shared steps - parsing event times, cleaning and
deduplicating the feeds, choosing a rate snapshot - are written once as CTE fragments
and reused, so each statement reads as the definition of its query.
"""

from __future__ import annotations

# ---- shared fragments ------------------------------------------------------------------------

# The accepted ISO-8601 shape (RE2 syntax): date, optional time with fraction, optional zone.
ISO_8601 = r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?(Z|[+-]\d{2}:\d{2})?)?$"
ALLOWED = "('USD', 'EUR', 'GBP', 'INR', 'JPY')"
RUN_DAY = "DATE '2025-09-30'"


def iso_utc(col: str) -> str:
    """DuckDB expression: ISO-8601 text to a UTC timestamp, null when it does not parse."""
    t = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"

    def g(i: int) -> str:
        return f"regexp_extract({t}, '{ISO_8601}', {i})"

    zone = g(5)
    offset_minutes = (
        f"CASE WHEN {zone} IN ('', 'Z') THEN 0 ELSE "
        f"(CASE WHEN substr({zone}, 1, 1) = '-' THEN -1 ELSE 1 END) * "
        f"(CAST(substr({zone}, 2, 2) AS INTEGER) * 60 + CAST(substr({zone}, 5, 2) AS INTEGER)) END"
    )
    return (
        f"(CASE WHEN regexp_full_match({t}, '{ISO_8601}') THEN "
        f"try_strptime({g(1)} || ' ' || coalesce(nullif({g(2)}, ''), '00:00') || ':' || "
        f"coalesce(nullif({g(3)}, ''), '00'), '%Y-%m-%d %H:%M:%S') "
        f"+ to_microseconds(CAST(rpad(substr({g(4)}, 1, 6), 6, '0') AS BIGINT)) "
        f"- to_minutes({offset_minutes}) END)"
    )


def us_minute_utc(col: str) -> str:
    """DuckDB expression: ``MM/dd/yyyy HH:mm`` wall time in UTC, whole value only."""
    t = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    return (
        f"(CASE WHEN regexp_full_match({t}, '\\d{{2}}/\\d{{2}}/\\d{{4}} \\d{{2}}:\\d{{2}}') "
        f"THEN try_strptime({t}, '%m/%d/%Y %H:%M') END)"
    )


def nan_null(col: str) -> str:
    return f"(CASE WHEN isnan({col}) THEN NULL ELSE {col} END)"


CLICKS = f"""clicks AS (
  SELECT user_id, session_id, page_url, {iso_utc('click_time')} AS click_time
  FROM clickstream_feed
),
dedup_clicks AS (SELECT DISTINCT * FROM clicks)"""

TXNS = f"""txns AS (
  SELECT transaction_id, user_id, {nan_null('amount')} AS amount, currency,
         {iso_utc('txn_time')} AS txn_time
  FROM txn_feed
),
dedup_txns AS (SELECT DISTINCT * FROM txns)"""

DOCS = """docs AS (
  SELECT fetch_id, landed_path, fetched_at, http_status, body,
         try_cast(regexp_extract(landed_path, '(?:^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS DATE) AS folder_day,
         CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS parsed
  FROM rate_fetches
),
parsed_docs AS (
  SELECT *,
         CASE WHEN parsed THEN json_extract_string(body, '$.result') END AS result,
         CASE WHEN parsed THEN json_extract_string(body, '$."error-type"') END AS error_type,
         CASE WHEN parsed THEN json_extract_string(body, '$.base_code') END AS base_code,
         CASE WHEN parsed THEN try_cast(json_extract(body, '$.time_last_update_unix') AS BIGINT) END
           AS time_last_update_unix,
         CASE WHEN parsed THEN try_cast(json_extract(body, '$.time_next_update_unix') AS BIGINT) END
           AS time_next_update_unix,
         CASE WHEN parsed THEN try_cast(json_extract(body, '$.conversion_rates') AS MAP(VARCHAR, DOUBLE)) END
           AS conversion_rates
  FROM docs
),
classified AS (
  SELECT *,
         CASE WHEN http_status IS NULL OR http_status <> 200 THEN 'status'
              WHEN NOT parsed THEN 'unparsable'
              WHEN result IS NULL OR result <> 'success' THEN 'result' END AS reason,
         DATE '1970-01-01' + CAST(floor(time_last_update_unix / 86400) AS INTEGER) AS snapshot_day
  FROM parsed_docs
),
accepted AS (SELECT * FROM classified WHERE reason IS NULL),
archive AS (
  SELECT folder_day AS snapshot_date, fetch_id, body, conversion_rates
  FROM (SELECT *, row_number() OVER (PARTITION BY folder_day ORDER BY fetched_at DESC, fetch_id DESC) AS rn
        FROM accepted WHERE folder_day IS NOT NULL)
  WHERE rn = 1
),
history AS (
  SELECT snapshot_date, unnest(map_keys(conversion_rates)) AS currency,
         unnest(map_values(conversion_rates)) AS rate
  FROM archive
)"""

LATEST = """latest AS (
  SELECT * FROM accepted WHERE time_last_update_unix IS NOT NULL
  ORDER BY time_last_update_unix DESC, fetched_at DESC, fetch_id DESC LIMIT 1
),
snapshot AS (
  SELECT unnest(map_keys(conversion_rates)) AS currency, unnest(map_values(conversion_rates)) AS rate,
         time_last_update_unix, snapshot_day
  FROM latest
)"""

RUN_DAY_SNAPSHOT = f"""day_latest AS (
  SELECT * FROM accepted WHERE time_last_update_unix IS NOT NULL AND snapshot_day <= {RUN_DAY}
  ORDER BY time_last_update_unix DESC, fetched_at DESC, fetch_id DESC LIMIT 1
),
day_rates AS (
  SELECT unnest(map_keys(conversion_rates)) AS currency, unnest(map_values(conversion_rates)) AS rate,
         snapshot_day
  FROM day_latest
),
enriched AS (
  SELECT t.transaction_id, t.user_id, t.amount, t.currency, t.txn_time,
         t.amount / nullif(r.rate, 0) AS amount_in_usd
  FROM dedup_txns t LEFT JOIN day_rates r ON upper(t.currency) = r.currency
)"""


def with_(*fragments: str) -> str:
    return "WITH " + ",\n".join(fragments) + "\n"


def _reasons(null_cols: list[str]) -> str:
    any_null = " OR ".join(f"{c} IS NULL" for c in null_cols)
    return (
        f"list_filter([CASE WHEN {any_null} THEN 'null_value' END, "
        "CASE WHEN amount <= 0 THEN 'non_positive_amount' END, "
        f"CASE WHEN upper(currency) IN {ALLOWED} THEN NULL ELSE 'invalid_currency' END], lambda x: x IS NOT NULL)"
    )


_ENRICHED_COLS = ["transaction_id", "user_id", "amount", "currency", "txn_time", "amount_in_usd"]


def page_path_sql(col: str) -> str:
    stripped = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    no_host = f"regexp_replace({stripped}, '^[A-Za-z][A-Za-z0-9+.\\-]*://[^/]*', '')"
    return f"regexp_replace({no_host}, '[?#](.|\\n)*', '')"


# ---- cleaning and profiling --------------------------------------------------------------------

PARSE_CLICK_TIME_SQL = f"""
SELECT user_id, session_id, page_url, click_time AS raw, {iso_utc('click_time')} AS click_time_utc
FROM clickstream_feed
"""

PARSE_TXN_TIME_SQL = f"""
SELECT transaction_id, txn_time AS raw,
       coalesce({iso_utc('txn_time')}, {us_minute_utc('txn_time')}) AS txn_time_utc
FROM txn_feed
"""

DEDUP_CLICKSTREAM_SQL = with_(CLICKS) + "SELECT * FROM dedup_clicks"

DEDUP_TRANSACTIONS_SQL = with_(TXNS) + "SELECT * FROM dedup_txns"

DEDUP_STATS_SQL = with_(CLICKS, TXNS) + """
SELECT 'clickstream' AS dataset, (SELECT count(*) FROM clickstream_feed) AS rows_in,
       (SELECT count(*) FROM dedup_clicks) AS rows_out,
       (SELECT count(*) FROM clickstream_feed) - (SELECT count(*) FROM dedup_clicks) AS removed
UNION ALL
SELECT 'transactions', (SELECT count(*) FROM txn_feed), (SELECT count(*) FROM dedup_txns),
       (SELECT count(*) FROM txn_feed) - (SELECT count(*) FROM dedup_txns)
"""

WITH_INGEST_DATE_SQL = f"SELECT *, {RUN_DAY} AS ingest_date FROM txn_feed"

SCHEMA_PROFILE_SQL = """
SELECT 1 AS position, 'user_id' AS column_name, 'bigint' AS data_type, count(user_id) AS non_null,
       count(*) AS rows FROM clickstream_feed
UNION ALL SELECT 2, 'session_id', 'string', count(session_id), count(*) FROM clickstream_feed
UNION ALL SELECT 3, 'page_url', 'string', count(page_url), count(*) FROM clickstream_feed
UNION ALL SELECT 4, 'click_time', 'string', count(click_time), count(*) FROM clickstream_feed
"""

NULL_COUNTS_SQL = """
SELECT 'transaction_id' AS column_name, count(*) FILTER (WHERE transaction_id IS NULL) AS nulls FROM txn_feed
UNION ALL SELECT 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM txn_feed
UNION ALL SELECT 'amount', count(*) FILTER (WHERE amount IS NULL OR isnan(amount)) FROM txn_feed
UNION ALL SELECT 'currency', count(*) FILTER (WHERE currency IS NULL) FROM txn_feed
UNION ALL SELECT 'txn_time', count(*) FILTER (WHERE txn_time IS NULL) FROM txn_feed
"""

DUPLICATE_COUNT_SQL = f"""
SELECT 'clickstream_feed' AS table_name, count(*) AS rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM clickstream_feed)) AS duplicates
FROM clickstream_feed
UNION ALL
SELECT 'txn_feed', count(*),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT transaction_id, user_id, {nan_null('amount')},
                                         currency, txn_time FROM txn_feed))
FROM txn_feed
"""

RAW_PROFILE_REPORT_SQL = f"""
WITH t AS (SELECT transaction_id, user_id, {nan_null('amount')} AS amount, currency, txn_time FROM txn_feed),
totals AS (SELECT count(*) AS rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM t)) AS dup FROM t)
SELECT p.*, totals.rows, totals.dup AS duplicate_rows FROM (
  SELECT 1 AS position, 'transaction_id' AS column_name, 'bigint' AS data_type,
         count(transaction_id) AS non_null, count(*) - count(transaction_id) AS nulls FROM t
  UNION ALL SELECT 2, 'user_id', 'bigint', count(user_id), count(*) - count(user_id) FROM t
  UNION ALL SELECT 3, 'amount', 'double', count(amount), count(*) - count(amount) FROM t
  UNION ALL SELECT 4, 'currency', 'string', count(currency), count(*) - count(currency) FROM t
  UNION ALL SELECT 5, 'txn_time', 'string', count(txn_time), count(*) - count(txn_time) FROM t
) p, totals
"""

TIME_FORMAT_MIX_SQL = f"""
SELECT 'clickstream' AS dataset, regexp_replace(click_time, '[0-9]', '9', 'g') AS shape, count(*) AS rows,
       count({iso_utc('click_time')}) AS parsed
FROM clickstream_feed GROUP BY 2
UNION ALL
SELECT 'txn', regexp_replace(txn_time, '[0-9]', '9', 'g'), count(*), count({iso_utc('txn_time')})
FROM txn_feed GROUP BY 2
"""

LATE_ROWS_REPORT_SQL = f"""
WITH c AS (SELECT {iso_utc('click_time')} AS t FROM clickstream_feed),
     x AS (SELECT {iso_utc('txn_time')} AS t FROM txn_feed)
SELECT 'clickstream' AS dataset, count(*) AS rows, count(*) FILTER (WHERE t IS NULL) AS unparsed,
       count(*) FILTER (WHERE t < TIMESTAMP '2025-06-01') AS early,
       count(*) FILTER (WHERE t >= TIMESTAMP '2025-10-01') AS future, min(t) AS earliest, max(t) AS latest
FROM c
UNION ALL
SELECT 'txn', count(*), count(*) FILTER (WHERE t IS NULL), count(*) FILTER (WHERE t < TIMESTAMP '2025-06-01'),
       count(*) FILTER (WHERE t >= TIMESTAMP '2025-10-01'), min(t), max(t)
FROM x
"""

HOT_USER_SHARE_SQL = """
SELECT user_id, count(*) AS rows, count(*) / (SELECT count(*) FROM clickstream_feed) AS share
FROM clickstream_feed GROUP BY user_id
HAVING count(*) / (SELECT count(*) FROM clickstream_feed) >= 0.01
"""

ORPHAN_TRANSACTION_USERS_SQL = """
SELECT user_id, count(*) AS transactions, count(DISTINCT transaction_id) AS distinct_ids
FROM txn_feed
WHERE user_id IS NOT NULL
  AND user_id NOT IN (SELECT user_id FROM clickstream_feed WHERE user_id IS NOT NULL)
GROUP BY user_id
"""

CONFLICTING_TRANSACTION_VERSIONS_SQL = with_(TXNS) + """
SELECT transaction_id, count(*) AS versions,
       count(DISTINCT amount) + max(CASE WHEN amount IS NULL THEN 1 ELSE 0 END) AS amounts,
       min(amount) AS min_amount, max(amount) AS max_amount
FROM dedup_txns GROUP BY transaction_id HAVING count(*) >= 2
"""

# ---- quality rules -------------------------------------------------------------------------------

CHECK_POSITIVE_SQL = with_(TXNS) + "SELECT * FROM dedup_txns WHERE amount <= 0"

CHECK_ALLOWED_SQL = with_(TXNS) + f"""
SELECT currency, count(*) AS rows FROM dedup_txns
WHERE upper(currency) NOT IN {ALLOWED} OR currency IS NULL
GROUP BY currency ORDER BY currency NULLS LAST
"""

CHECK_FORMAT_SQL = with_(TXNS) + """
SELECT currency, count(*) AS rows FROM dedup_txns
WHERE currency IS NULL OR NOT regexp_full_match(upper(currency), '[A-Z]{3}')
GROUP BY currency
"""

CHECK_REQUIRED_SQL = with_(TXNS) + """
SELECT 'transaction_id' AS column_name, count(*) - count(transaction_id) AS nulls,
       count(*) = count(transaction_id) AS passed FROM dedup_txns
UNION ALL SELECT 'amount', count(*) - count(amount), count(*) = count(amount) FROM dedup_txns
UNION ALL SELECT 'currency', count(*) - count(currency), count(*) = count(currency) FROM dedup_txns
"""

CHECK_NULLS_SQL = with_(TXNS, DOCS, RUN_DAY_SNAPSHOT) + """
SELECT * FROM (
  SELECT 'transaction_id' AS column_name, 1 AS position, count(*) - count(transaction_id) AS nulls FROM enriched
  UNION ALL SELECT 'user_id', 2, count(*) - count(user_id) FROM enriched
  UNION ALL SELECT 'amount', 3, count(*) - count(amount) FROM enriched
  UNION ALL SELECT 'currency', 4, count(*) - count(currency) FROM enriched
  UNION ALL SELECT 'txn_time', 5, count(*) - count(txn_time) FROM enriched
  UNION ALL SELECT 'amount_in_usd', 6, count(*) - count(amount_in_usd) FROM enriched
) WHERE nulls > 0
"""

_ANY_NULL = " OR ".join(f"{c} IS NULL" for c in _ENRICHED_COLS)
_NULL_COLUMNS_TEXT = (
    "array_to_string(list_filter(["
    + ", ".join(f"CASE WHEN count(*) > count({c}) THEN '{c}' END" for c in _ENRICHED_COLS)
    + "], lambda x: x IS NOT NULL), ', ')"
)

VALIDATE_TRANSACTIONS_SQL = with_(TXNS, DOCS, RUN_DAY_SNAPSHOT) + f""",
flagged AS (
  SELECT *, upper(currency) NOT IN {ALLOWED} OR currency IS NULL AS bad_currency FROM enriched
),
counts AS (
  SELECT count(*) FILTER (WHERE {_ANY_NULL}) AS null_rows,
         count(*) FILTER (WHERE amount <= 0) AS non_positive_rows,
         count(*) FILTER (WHERE bad_currency) AS invalid_rows,
         {_NULL_COLUMNS_TEXT} AS null_columns,
         array_to_string(list_transform(list_sort(list_distinct(list(currency) FILTER (WHERE bad_currency
           AND currency IS NOT NULL))), lambda x: '''' || x || ''''), ', ')
           || CASE WHEN count(*) FILTER (WHERE currency IS NULL) > 0
                   THEN CASE WHEN count(*) FILTER (WHERE bad_currency AND currency IS NOT NULL) > 0
                             THEN ', null' ELSE 'null' END
                   ELSE '' END AS bad_values
  FROM flagged
),
rules AS (
  SELECT 1 AS k, 'null_values' AS rule, null_rows AS violating_rows,
         'null values in columns: ' || null_columns AS detail FROM counts
  UNION ALL SELECT 2, 'non_positive_amount', non_positive_rows,
         CAST(non_positive_rows AS VARCHAR) || ' rows with amount <= 0' FROM counts
  UNION ALL SELECT 3, 'invalid_currency', invalid_rows, 'currencies not allowed: ' || bad_values FROM counts
)
SELECT rule, violating_rows = 0 AS passed, violating_rows,
       CASE WHEN violating_rows = 0 THEN NULL ELSE detail END AS detail,
       CASE WHEN max(violating_rows) OVER () > 0 THEN 'failed' ELSE 'passed' END AS table_status
FROM rules
"""

RECONCILE_COUNTS_SQL = with_(TXNS, DOCS, RUN_DAY_SNAPSHOT) + """
SELECT 'transactions' AS dataset, count(*) AS rows_before, count(*) AS rows_after, 'PASS' AS status FROM enriched
"""

QUARANTINE_TRANSACTIONS_SQL = with_(TXNS, DOCS, RUN_DAY_SNAPSHOT) + f"""
SELECT *, len(reasons) > 0 AS rejected FROM (
  SELECT *, {_reasons(_ENRICHED_COLS)} AS reasons FROM enriched
)
"""

# ---- rates ------------------------------------------------------------------------------------------

RATES_SCAN_SQL = with_(DOCS) + """
SELECT fetch_id, folder_day, fetched_at, http_status, parsed, result, error_type, base_code,
       time_last_update_unix, time_next_update_unix, CAST(len(map_keys(conversion_rates)) AS INTEGER) AS n_rates
FROM classified
"""

RATES_ACCEPT_SQL = with_(DOCS) + "SELECT fetch_id, reason IS NULL AS accepted, reason FROM classified"

RATES_TABLE_SQL = with_(DOCS, LATEST) + "SELECT currency, rate, time_last_update_unix FROM snapshot"

RATE_LOOKUP_SQL = with_(DOCS, LATEST) + """
SELECT c.code, s.rate
FROM (VALUES ('EUR'), ('JPY'), ('VES'), ('XXX'), ('eur'), (' USD')) AS c(code)
LEFT JOIN snapshot s ON s.currency = c.code
"""

RATES_ARCHIVE_SQL = with_(DOCS) + "SELECT snapshot_date, fetch_id, body FROM archive"

RATE_HISTORY_SQL = with_(DOCS) + "SELECT snapshot_date, currency, rate FROM history"

RATE_CODE_COVERAGE_SQL = with_(DOCS) + """
SELECT currency, count(*) FILTER (WHERE rate <> 0) AS present, count(*) FILTER (WHERE rate = 0) AS zero,
       (SELECT count(*) FROM archive) - count(*) FILTER (WHERE rate <> 0) - count(*) FILTER (WHERE rate = 0)
         AS absent,
       min(snapshot_date) AS first_date, max(snapshot_date) AS last_date
FROM history GROUP BY currency
"""

RATE_DAY_OVER_DAY_SQL = with_(DOCS) + """
SELECT snapshot_date, currency, rate, prev_date, prev_rate,
       CASE WHEN prev_rate <> 0 THEN rate / prev_rate - 1 END AS change
FROM (SELECT *, lag(snapshot_date) OVER w AS prev_date, lag(rate) OVER w AS prev_rate
      FROM history WINDOW w AS (PARTITION BY currency ORDER BY snapshot_date))
WHERE prev_date IS NOT NULL
"""

RATE_DAY_GAPS_SQL = with_(DOCS) + """,
covered AS (SELECT DISTINCT snapshot_day AS day FROM accepted WHERE snapshot_day IS NOT NULL),
span AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2025-06-01', DATE '2025-10-01', INTERVAL 1 DAY) t(d))
SELECT s.day,
       (SELECT count(*) FROM docs WHERE docs.folder_day = s.day) AS fetches,
       (SELECT max(c.day) FROM covered c WHERE c.day < s.day) AS fallback_day
FROM span s WHERE s.day NOT IN (SELECT day FROM covered)
"""

RATE_FETCH_ALERTS_SQL = with_(DOCS) + """,
covered AS (SELECT DISTINCT snapshot_day AS day FROM accepted WHERE snapshot_day IS NOT NULL),
span AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2025-06-01', DATE '2025-10-01', INTERVAL 1 DAY) t(d))
SELECT 'rejected' AS kind, fetch_id, folder_day AS day, reason FROM classified WHERE reason IS NOT NULL
UNION ALL
SELECT 'no_snapshot', NULL, day, NULL FROM span WHERE day NOT IN (SELECT day FROM covered)
"""

RATE_SNAPSHOT_AGE_SQL = with_(DOCS) + """,
span AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2025-06-01', DATE '2025-10-01', INTERVAL 1 DAY) t(d)),
chosen AS (
  SELECT s.day, (SELECT max(a.time_last_update_unix) FROM accepted a
                 WHERE a.time_last_update_unix IS NOT NULL AND a.snapshot_day <= s.day) AS tlu
  FROM span s
)
SELECT day, DATE '1970-01-01' + CAST(floor(tlu / 86400) AS INTEGER) AS snapshot_day,
       CAST(day - (DATE '1970-01-01' + CAST(floor(tlu / 86400) AS INTEGER)) AS BIGINT) AS age_days
FROM chosen
"""

RATES_DAILY_INGEST_SQL = with_(TXNS, DOCS, RUN_DAY_SNAPSHOT) + "SELECT currency, rate, snapshot_day FROM day_rates"

# ---- transactions -----------------------------------------------------------------------------------

ENRICH_USD_SQL = with_(DOCS, LATEST) + f"""
SELECT t.transaction_id, t.user_id, {nan_null('t.amount')} AS amount, t.currency, t.txn_time,
       {nan_null('t.amount')} / nullif(s.rate, 0) AS amount_in_usd
FROM txn_feed t LEFT JOIN snapshot s ON upper(t.currency) = s.currency
"""

MISSING_RATES_SQL = with_(DOCS, LATEST) + """
SELECT upper(currency) AS code, count(*) AS rows FROM txn_feed
WHERE upper(currency) IS NULL OR upper(currency) NOT IN (SELECT currency FROM snapshot)
GROUP BY 1 ORDER BY 1 NULLS LAST
"""

CURRENCY_SPELLING_REPORT_SQL = with_(DOCS, LATEST) + f"""
SELECT currency, count(*) AS rows,
       coalesce(upper(currency) IN (SELECT currency FROM snapshot WHERE rate <> 0), false) AS has_rate,
       coalesce(upper(currency) IN {ALLOWED}, false) AS allowed
FROM txn_feed GROUP BY currency
"""

USD_DAILY_TOTALS_SQL = with_(TXNS, DOCS, RUN_DAY_SNAPSHOT) + """
SELECT CAST(txn_time AS DATE) AS day, upper(trim(currency)) AS currency, count(*) AS transactions,
       count(amount_in_usd) AS converted, sum(amount_in_usd) AS usd_total,
       count(*) FILTER (WHERE amount < 0) AS refunds
FROM enriched GROUP BY 1, 2
"""

ENRICH_USD_AS_OF_SQL = with_(TXNS, DOCS) + """,
per_day AS (
  SELECT snapshot_day, conversion_rates FROM (
    SELECT *, row_number() OVER (PARTITION BY snapshot_day ORDER BY fetched_at DESC, fetch_id DESC) AS rn
    FROM accepted WHERE snapshot_day IS NOT NULL) WHERE rn = 1
),
per_day_rates AS (
  SELECT snapshot_day, unnest(map_keys(conversion_rates)) AS code, unnest(map_values(conversion_rates)) AS rate
  FROM per_day
),
dated AS (
  SELECT t.*, (SELECT max(p.snapshot_day) FROM per_day p WHERE p.snapshot_day <= CAST(t.txn_time AS DATE))
    AS rate_day
  FROM dedup_txns t
)
SELECT d.transaction_id, d.amount, d.currency, d.txn_time, d.rate_day, d.amount / nullif(r.rate, 0) AS amount_in_usd
FROM dated d LEFT JOIN per_day_rates r ON r.snapshot_day = d.rate_day AND r.code = upper(d.currency)
"""

# ---- clickstream analytics ----------------------------------------------------------------------------

SESSION_SUMMARY_SQL = with_(CLICKS) + """
SELECT session_id, min(user_id) AS user_id, count(DISTINCT user_id) AS users, count(*) AS views,
       count(DISTINCT page_url) AS pages, min(click_time) AS first_click, max(click_time) AS last_click,
       (epoch_us(max(click_time)) - epoch_us(min(click_time))) // 1000000 AS duration_s
FROM dedup_clicks WHERE session_id IS NOT NULL GROUP BY session_id
"""

WEEKLY_RETENTION_SQL = with_(CLICKS) + """,
weeks AS (SELECT DISTINCT user_id, CAST(date_trunc('week', click_time) AS DATE) AS week
          FROM dedup_clicks WHERE click_time IS NOT NULL AND user_id IS NOT NULL),
cohorts AS (SELECT user_id, min(week) AS cohort_week FROM weeks GROUP BY 1),
sizes AS (SELECT cohort_week, count(*) AS cohort_users FROM cohorts GROUP BY 1)
SELECT cohort_week, week, cohort_users, count(*) AS active_users, count(*) / cohort_users AS share
FROM weeks JOIN cohorts USING (user_id) JOIN sizes USING (cohort_week) GROUP BY 1, 2, 3
"""

DAILY_ACTIVE_USERS_SQL = with_(CLICKS) + """
SELECT CAST(click_time AS DATE) AS day, count(DISTINCT user_id) AS users, count(*) AS views,
       count(DISTINCT user_id) FILTER (WHERE user_id <> 100) AS human_users,
       count(*) FILTER (WHERE user_id <> 100) AS human_views
FROM dedup_clicks WHERE click_time IS NOT NULL AND user_id IS NOT NULL GROUP BY 1
"""

_PAGE_VIEWS = f""",
page_views AS (
  SELECT CAST(click_time AS DATE) AS day, {page_path_sql('page_url')} AS page
  FROM dedup_clicks WHERE click_time IS NOT NULL AND page_url IS NOT NULL
)"""

TOP_PAGES_PER_DAY_SQL = with_(CLICKS) + _PAGE_VIEWS + """
SELECT day, CAST(rank AS INTEGER) AS rank, page, views FROM (
  SELECT day, page, views, row_number() OVER (PARTITION BY day ORDER BY views DESC, page ASC) AS rank
  FROM (SELECT day, page, count(*) AS views FROM page_views WHERE page <> '' GROUP BY 1, 2))
WHERE rank <= 10
"""

USER_ACTIVITY_SUMMARY_SQL = with_(CLICKS, TXNS, DOCS, RUN_DAY_SNAPSHOT) + """,
c AS (SELECT user_id, count(*) AS views, count(DISTINCT session_id) AS sessions, min(click_time) AS first_click
      FROM dedup_clicks WHERE user_id IS NOT NULL GROUP BY 1),
t AS (SELECT user_id, count(*) AS transactions, sum(amount_in_usd) AS usd_total, min(txn_time) AS first_txn
      FROM enriched WHERE user_id IS NOT NULL GROUP BY 1)
SELECT coalesce(c.user_id, t.user_id) AS user_id, coalesce(c.views, 0) AS views,
       coalesce(c.sessions, 0) AS sessions, coalesce(t.transactions, 0) AS transactions, t.usd_total,
       CASE WHEN c.first_click IS NULL THEN t.first_txn WHEN t.first_txn IS NULL THEN c.first_click
            ELSE least(c.first_click, t.first_txn) END AS first_seen
FROM c FULL OUTER JOIN t ON c.user_id = t.user_id
"""

CLICKS_BEFORE_PURCHASE_SQL = with_(CLICKS, TXNS) + """
SELECT t.transaction_id, t.user_id, t.txn_time, count(c.user_id) AS clicks,
       count(DISTINCT c.session_id) AS sessions
FROM (SELECT * FROM dedup_txns WHERE user_id IS NOT NULL AND txn_time IS NOT NULL) t
LEFT JOIN (SELECT * FROM dedup_clicks WHERE user_id IS NOT NULL AND click_time IS NOT NULL) c
  ON c.user_id = t.user_id AND c.click_time >= t.txn_time - INTERVAL 24 HOUR AND c.click_time <= t.txn_time
GROUP BY t.transaction_id, t.user_id, t.amount, t.currency, t.txn_time
"""

# ---- sinks and daily jobs ----------------------------------------------------------------------------------

CSV_SINK_SQL = DEDUP_CLICKSTREAM_SQL

CLICKSTREAM_DAILY_LOAD_SQL = with_(CLICKS) + f"SELECT *, {RUN_DAY} AS ingest_date FROM dedup_clicks"

TRANSACTIONS_DAILY_LOAD_SQL = with_(TXNS, DOCS, RUN_DAY_SNAPSHOT) + f"SELECT *, {RUN_DAY} AS ingest_date FROM enriched"

# ---- run log --------------------------------------------------------------------------------------------------

_SUCCEEDED = "upper(trim(validation_status)) IN ('PASS', 'SUCCESS')"
_LOG_DAY = "coalesce(ingest_date, CAST(logged_at AT TIME ZONE 'UTC' AS DATE))"

RUN_LOG_SUMMARY_SQL = f"""
SELECT dataset, count(*) AS runs, count(*) FILTER (WHERE {_SUCCEEDED}) AS succeeded,
       count(*) FILTER (WHERE upper(trim(validation_status)) = 'FAIL') AS failed,
       count(*) FILTER (WHERE rows_in = 0) AS zero_input,
       max({_LOG_DAY}) FILTER (WHERE {_SUCCEEDED}) AS last_success_day,
       arg_max(validation_status, logged_at) AS last_status
FROM run_history GROUP BY dataset
"""

RESUME_AFTER_STOP_SQL = f"""
WITH per_day AS (
  SELECT dataset, {_LOG_DAY} AS day, count(*) AS attempts,
         arg_max(validation_status, logged_at) AS last_status,
         arg_max({_SUCCEEDED}, logged_at) AS ok
  FROM run_history GROUP BY 1, 2
),
span AS (
  SELECT d.dataset, CAST(r.day AS DATE) AS day
  FROM (VALUES ('clickstream'), ('transactions')) d(dataset),
       range(DATE '2025-06-01', DATE '2025-10-01', INTERVAL 1 DAY) r(day)
)
SELECT s.dataset, s.day, coalesce(p.attempts, 0) AS attempts, p.last_status
FROM span s LEFT JOIN per_day p ON p.dataset = s.dataset AND p.day = s.day
WHERE NOT coalesce(p.ok, false)
"""

# ---- streaming jobs: their final results equal batch definitions -------------------------------------------

STREAM_CLICKSTREAM_INGEST_SQL = DEDUP_CLICKSTREAM_SQL

STREAM_TRANSACTIONS_ENRICH_SQL = with_(TXNS, DOCS, LATEST) + """
SELECT t.*, t.amount / nullif(s.rate, 0) AS amount_in_usd
FROM dedup_txns t LEFT JOIN snapshot s ON upper(t.currency) = s.currency
"""

STREAM_QUARANTINE_TRANSACTIONS_SQL = with_(TXNS, DOCS, LATEST) + f""",
streamed AS (
  SELECT t.*, t.amount / nullif(s.rate, 0) AS amount_in_usd
  FROM dedup_txns t LEFT JOIN snapshot s ON upper(t.currency) = s.currency
)
SELECT *, len(reasons) > 0 AS rejected FROM (SELECT *, {_reasons(_ENRICHED_COLS)} AS reasons FROM streamed)
"""

STREAM_HOURLY_CLICK_COUNTS_SQL = with_(CLICKS) + """
SELECT date_trunc('hour', click_time) AS window_start, count(*) AS views, count(DISTINCT user_id) AS users
FROM clicks WHERE click_time IS NOT NULL GROUP BY 1
"""

STREAM_RATE_DOCUMENTS_SQL = RATES_ARCHIVE_SQL


LAST_TOUCH_REVENUE_SQL = with_(CLICKS, TXNS, DOCS, RUN_DAY_SNAPSHOT) + """,
touches AS (
  SELECT user_id, click_time, min(source) AS source
  FROM (SELECT *, regexp_extract(page_url, '[?&]utm_source=([^&#]*)', 1) AS source FROM dedup_clicks)
  WHERE user_id IS NOT NULL AND click_time IS NOT NULL AND source <> ''
  GROUP BY user_id, click_time
)
SELECT source, count(*) AS purchases, sum(amount_in_usd) AS usd_total
FROM enriched e ASOF LEFT JOIN touches t ON e.user_id = t.user_id AND e.txn_time >= t.click_time
GROUP BY source
"""

LATE_DELIVERIES_SQL = f"""
WITH files AS (
  SELECT DISTINCT file_path, split_part(file_path, '/', 2) AS dataset,
         try_cast(split_part(file_path, '/', 3) AS DATE) AS day
  FROM landed_lines
),
arrived AS (SELECT file_path, min(arrived_at) AS arrived_at FROM file_arrivals GROUP BY file_path)
SELECT file_path, dataset, day, arrived_at,
       CAST(floor((epoch_us(arrived_at) - epoch_us((day + 1)::TIMESTAMP)) / 1e6) AS BIGINT) AS delay_s,
       (SELECT min_by({_LOG_DAY}, (logged_at, {_LOG_DAY})) FROM run_history r
        WHERE {_SUCCEEDED} AND r.dataset = f.dataset AND r.logged_at >= a.arrived_at) AS first_run
FROM files f LEFT JOIN arrived a USING (file_path)
"""

CLICKS_BY_EVENT_DAY_SQL = f"""
WITH first_seen AS (
  SELECT user_id, session_id, page_url, click_time, min(batch_day) AS batch_day
  FROM (SELECT user_id, session_id, page_url, {iso_utc('click_time')} AS click_time,
               CAST(arrived_at AT TIME ZONE 'UTC' AS DATE) AS batch_day
        FROM click_arrivals)
  GROUP BY ALL
),
added AS (
  SELECT CAST(click_time AS DATE) AS event_day, batch_day, count(*) AS added FROM first_seen GROUP BY ALL
)
SELECT *, CAST(sum(added) OVER (PARTITION BY event_day ORDER BY batch_day) AS BIGINT) AS total FROM added
"""


def reference_sql() -> dict[str, str]:
    """``{query name: SQL}`` for every ``<NAME>_SQL`` constant of this module."""
    return {
        name[: -len("_SQL")].lower(): value.strip()
        for name, value in globals().items()
        if name.endswith("_SQL") and isinstance(value, str)
    }
