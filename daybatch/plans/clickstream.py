"""Clickstream analytics over the cleaned (parsed, deduplicated) clickstream.

The feed carries a monitoring account that alone holds about a tenth of all rows, so
per-user work is shaped to stay balanced: counts are combined map-side before any
shuffle, distinct counts are computed as two-level aggregates, and running sums over
clicks are kept per user and day rather than per user.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybatch.config import DEFAULT_SETTINGS, MONITORING_USER_ID
from daybatch.functions.timeparse import strip_outer_space
from daybatch.operators.profile import approx_distinct
from daybatch.plans.inputs import deduped_clicks, deduped_transactions, enriched_transactions

_HOUR_MICROS = 3_600_000_000


def page_path(url: Column) -> Column:
    """Path of a page URL: outer blanks removed, a leading ``scheme://host`` removed, and
    everything from the first ``?`` or ``#`` removed.  Case kept, no percent-decoding."""
    return F.regexp_extract(strip_outer_space(url), r"^(?:[A-Za-z][A-Za-z0-9+.\-]*://[^/]*)?([^?#]*)", 1)


def _timed_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deduped_clicks(spark, tables_dir).filter(
        F.col("click_time").isNotNull() & F.col("user_id").isNotNull()
    )


def session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per visit: users, smallest user id, views, distinct pages, first and last
    click and whole seconds between them."""
    d = deduped_clicks(spark, tables_dir).filter(F.col("session_id").isNotNull())
    s = d.groupBy("session_id").agg(
        F.count_distinct("user_id").alias("users"),
        F.min("user_id").alias("user_id"),
        F.count(F.lit(1)).alias("views"),
        F.count_distinct("page_url").alias("pages"),
        F.min("click_time").alias("first_click"),
        F.max("click_time").alias("last_click"),
    )
    duration = F.floor(
        (F.unix_micros("last_click") - F.unix_micros("first_click")) / F.lit(1_000_000)
    ).cast("bigint")
    return s.select(
        "session_id", "user_id", "users", "views", "pages", "first_click", "last_click",
        duration.alias("duration_s"),
    )


def daily_active_users(spark: SparkSession, tables_dir: str, monitoring_user: int = MONITORING_USER_ID) -> DataFrame:
    """Per UTC day: distinct users and views, with and without the monitoring account.

    Two-level aggregate: rows are first combined per (day, user), then per day, so no
    distinct-aggregate expansion and no hot group."""
    per_user_day = _timed_clicks(spark, tables_dir).groupBy(
        F.to_date("click_time").alias("day"), "user_id"
    ).agg(F.count(F.lit(1)).alias("n"))
    human = F.col("user_id") != monitoring_user
    return per_user_day.groupBy("day").agg(
        F.count(F.lit(1)).alias("users"),
        F.sum("n").alias("views"),
        F.count_if(human).alias("human_users"),
        F.coalesce(F.sum(F.when(human, F.col("n"))), F.lit(0)).alias("human_views"),
    )


def approx_daily_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day, an HLL sketch estimate of distinct users (fixed memory per day)."""
    return _timed_clicks(spark, tables_dir).groupBy(F.to_date("click_time").alias("day")).agg(
        approx_distinct(F.col("user_id")).alias("users_est")
    )


def _page_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = deduped_clicks(spark, tables_dir).filter(
        F.col("click_time").isNotNull() & F.col("page_url").isNotNull()
    )
    return d.select(F.to_date("click_time").alias("day"), page_path(F.col("page_url")).alias("page")).filter(
        F.col("page") != ""
    )


def top_pages_per_day(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most viewed pages per UTC day (ties: page ascending)."""
    counts = _page_views(spark, tables_dir).groupBy("day", "page").agg(F.count(F.lit(1)).alias("views"))
    w = Window.partitionBy("day").orderBy(F.col("views").desc(), F.col("page").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("day", F.col("rank").cast("int"), "page", "views")
    )


def approx_top_pages(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most viewed pages over all days.

    Counts are combined map-side per page, and the top ``k`` is taken per partition
    before the final merge, so the result is exact at the cost of one aggregate.
    """
    counts = _page_views(spark, tables_dir).groupBy("page").agg(F.count(F.lit(1)).alias("views_est"))
    return counts.orderBy(F.col("views_est").desc(), F.col("page").asc()).limit(k)


def user_activity_summary(spark: SparkSession, tables_dir: str, run_day: date | None = None) -> DataFrame:
    """Per shopper: views, sessions, transactions, USD total and first activity."""
    run_day = run_day or DEFAULT_SETTINGS.run_day
    clicks = deduped_clicks(spark, tables_dir).filter(F.col("user_id").isNotNull())
    c = clicks.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("views"),
        F.count_distinct("session_id").alias("sessions"),
        F.min("click_time").alias("_first_click"),
    )
    t = (
        enriched_transactions(spark, tables_dir, run_day)
        .filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.sum("amount_in_usd").alias("usd_total"),
            F.min("txn_time").alias("_first_txn"),
        )
    )
    return c.join(t, "user_id", "full").select(
        "user_id",
        F.coalesce("views", F.lit(0)).alias("views"),
        F.coalesce("sessions", F.lit(0)).alias("sessions"),
        F.coalesce("transactions", F.lit(0)).alias("transactions"),
        "usd_total",
        F.least("_first_click", "_first_txn").alias("first_seen"),
    )


def clicks_before_purchase(spark: SparkSession, tables_dir: str, hours: int = 24) -> DataFrame:
    """For each cleaned transaction, the buyer's clicks and distinct sessions in the
    ``hours`` before it (both ends inclusive).

    A click counts for purchases from its own time until ``hours`` later, and so does its
    session.  Counts therefore change at known times, and a purchase takes the running sums
    of these changes.  Time is cut into slots as long as a click counts, so each click
    matters in its own slot and the next alone.  Sums start anew in every slot, with what the
    slot before left, so a user with a flood of clicks is spread over all slots it is active
    in.  No click meets a purchase in a join: the work grows with their number, not with its
    square.
    """
    lasts = hours * _HOUR_MICROS + 1  # a click at the very start of the range still counts

    def slot(at: str) -> Column:
        return F.col(at) - F.pmod(F.col(at), F.lit(lasts))

    clicks = _timed_clicks(spark, tables_dir).select("user_id", "session_id", F.unix_micros("click_time").alias("at"))
    visits = clicks.groupBy("user_id", "session_id", slot("at").alias("slot")).agg(
        F.count(F.lit(1)).alias("n"), F.min("at").alias("first"), (F.max("at") + lasts).alias("until")
    )
    # A session that comes back before it stopped counting goes on without a change.
    w = Window.partitionBy("user_id", "session_id").orderBy("slot")
    begins = F.coalesce(F.lag("until").over(w) < F.col("first"), F.lit(True))
    ends = F.coalesce(F.lead("first").over(w) > F.col("until"), F.lit(True))
    visits = visits.withColumns({"begins": begins.cast("long"), "ends": ends.cast("long")})
    named = F.col("session_id").isNotNull().cast("long")

    def change(at: Column, clicks: Column, sessions: Column) -> Column:
        return F.struct(at.alias("at"), clicks.cast("long").alias("clicks"), sessions.cast("long").alias("sessions"))

    none = F.lit(0)
    of_clicks = F.array(change(F.col("at"), F.lit(1), none), change(F.col("at") + lasts, F.lit(-1), none))
    of_visits = F.array(
        change(F.col("slot") + lasts, F.col("n"), named),  # what the next slot starts with
        change(F.col("first"), none, named * F.col("begins")),
        change(F.col("until"), none, -named * F.col("ends")),
    )
    changes = clicks.select("user_id", F.inline(of_clicks)).unionByName(visits.select("user_id", F.inline(of_visits)))
    purchases = deduped_transactions(spark, tables_dir).filter(
        F.col("user_id").isNotNull() & F.col("txn_time").isNotNull()
    ).select("user_id", F.unix_micros("txn_time").alias("at"), "transaction_id", "txn_time")
    # Changes at the very time of a purchase are in its sums: rows of equal time are peers.
    so_far = Window.partitionBy("user_id", slot("at")).orderBy("at")
    return (
        changes.unionByName(purchases, allowMissingColumns=True)
        .withColumns({f"{c}_so_far": F.coalesce(F.sum(c).over(so_far), F.lit(0)) for c in ("clicks", "sessions")})
        .filter(F.col("txn_time").isNotNull())
        .select(
            "transaction_id", "user_id", "txn_time",
            F.col("clicks_so_far").alias("clicks"), F.col("sessions_so_far").alias("sessions"),
        )
    )


def weekly_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the users first seen in a week, how many have clicks in each later week.

    Weeks begin on Monday.  Each user is reduced to its distinct weeks first, so a flood of
    clicks by one user costs no more than the weeks it is active in."""
    weeks = _timed_clicks(spark, tables_dir).groupBy("user_id").agg(
        F.collect_set(F.date_trunc("week", "click_time").cast("date")).alias("weeks")
    )
    active = weeks.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
    counts = active.groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("active_users"))
    # Every user of a cohort is active in its first week.
    cohort_users = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return counts.select(
        "cohort_week", "week", cohort_users.alias("cohort_users"), "active_users",
        (F.col("active_users") / cohort_users).alias("share"),
    )


def bot_features(clicks: DataFrame) -> DataFrame:
    """Per user: ``views``, ``active_days``, ``hours_per_day`` (active clock hours per
    active day), ``minutes_per_day`` (active minutes per active day) and ``api_share``.

    Two aggregation levels and no window: clicks are first counted per (user, minute),
    which map-side combining shrinks to at most one row per active minute, then per user.
    A user holding a large share of all rows therefore costs no more than its active
    minutes, and no task ever holds one user's raw clicks."""
    per_minute = clicks.groupBy("user_id", F.date_trunc("minute", "click_time").alias("minute")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("page").rlike(r"^/(api|health)")).alias("api_n"),
    )
    per_user = per_minute.groupBy("user_id").agg(
        F.sum("n").alias("views"),
        F.sum("api_n").alias("api_views"),
        F.count(F.lit(1)).alias("active_minutes"),
        F.count_distinct(F.to_date("minute")).alias("active_days"),
        F.count_distinct(F.date_trunc("hour", "minute")).alias("active_hours"),
    )
    return per_user.select(
        "user_id",
        "views",
        "active_days",
        (F.col("active_hours") / F.col("active_days")).alias("hours_per_day"),
        (F.col("active_minutes") / F.col("active_days")).alias("minutes_per_day"),
        (F.col("views") / F.col("active_days")).alias("views_per_day"),
        (F.col("api_views") / F.col("views")).alias("api_share"),
    )


def bot_user_detection(spark: SparkSession, tables_dir: str, heavy_factor: float = 10.0) -> DataFrame:
    """Score each user as automated or human from click behaviour.

    Signals, one point each: at least half of the views on API or health-check paths;
    active in at least 12 clock hours of each active day on average; views per active
    day, and active minutes per active day, each at least ``heavy_factor`` times the
    median user's.  The volume signals are relative to the population, so the scoring
    does not depend on the size of the feed.  A user is marked automated with two or more
    points of which at least one is behavioural (API traffic or round-the-clock
    activity): volume alone also fits a shopper's busy day.  Input: the cleaned
    clickstream rows with a user and a time."""
    d = _timed_clicks(spark, tables_dir).select(
        "user_id", "click_time", F.lower(page_path(F.coalesce("page_url", F.lit("")))).alias("page")
    )
    feats = bot_features(d)
    medians = feats.agg(
        F.percentile_approx("views_per_day", 0.5).alias("median_views"),
        F.percentile_approx("minutes_per_day", 0.5).alias("median_minutes"),
    )
    scored = feats.crossJoin(F.broadcast(medians))
    signals = [
        F.col("api_share") >= 0.5,
        F.col("hours_per_day") >= 12,
        F.col("views_per_day") >= F.col("median_views") * heavy_factor,
        F.col("minutes_per_day") >= F.col("median_minutes") * heavy_factor,
    ]
    flags = [F.coalesce(s, F.lit(False)) for s in signals]
    score = sum(f.cast("int") for f in flags)
    behavioural = flags[0] | flags[1]
    return scored.select(
        "user_id",
        "views",
        "active_days",
        F.round("hours_per_day", 2).alias("hours_per_day"),
        F.round("minutes_per_day", 2).alias("minutes_per_day"),
        F.round("views_per_day", 2).alias("views_per_day"),
        F.round("api_share", 4).alias("api_share"),
        score.alias("bot_score"),
        (behavioural & (score >= 2)).alias("is_bot"),
    )
