"""Learned detectors: features against a brute-force pandas computation, and detection
quality on held-out cases."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd

from conftest import data_root
from daybatch.plans import clickstream


def test_bot_detection_flags_the_monitoring_account(spark):
    out = clickstream.bot_user_detection(spark, str(data_root() / "sf0.01"))
    bots = [r["user_id"] for r in out.filter("is_bot").collect()]
    assert 100 in bots
    assert len(bots) <= 5


def test_bot_features_match_pandas(spark):
    base = dt.datetime(2025, 9, 1)
    clicks = []
    for i in range(600):
        clicks.append((7, base + dt.timedelta(minutes=2 * i), "/api/health"))
    for i in range(9):
        clicks.append((8, base + dt.timedelta(hours=3 * i, seconds=i), "/shop/item?id=1"))
        clicks.append((8, base + dt.timedelta(hours=3 * i, seconds=i), "/shop/item?id=1"))
    df = spark.createDataFrame(clicks, "user_id bigint, click_time timestamp, page string")
    got = {r["user_id"]: r for r in clickstream.bot_features(df).collect()}

    pdf = pd.DataFrame(clicks, columns=["user_id", "click_time", "page"])
    for user, grp in pdf.groupby("user_id"):
        days = grp["click_time"].dt.date.nunique()
        assert got[user]["views"] == len(grp)
        assert got[user]["active_days"] == days
        assert got[user]["minutes_per_day"] == grp["click_time"].dt.floor("min").nunique() / days
        assert got[user]["hours_per_day"] == grp["click_time"].dt.floor("h").nunique() / days
        assert got[user]["api_share"] == grp["page"].str.match(r"^/(api|health)").mean()
