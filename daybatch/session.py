"""Session settings and the shared work folder.

Jobs write staging tables, published tables and logs.  On a cluster these must live on
storage every executor can reach, so the work root is the folder the cluster names in
``spark.checkpoint.dir``.  Only when that is unset (a local session, a test) does the
library fall back to a folder under the SQL warehouse directory and register it as the
checkpoint directory.
"""

from __future__ import annotations

import logging
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

log = logging.getLogger("daybatch")

_WORK_SUBDIR = "daybatch-work"


def ensure_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC: event days and hours are UTC days and hours."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def utc_now() -> datetime:
    """The present as an instant: Spark reads a time without a zone as local time."""
    return datetime.now(timezone.utc)


def _checkpoint_dir(spark: SparkSession) -> str | None:
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    try:
        opt = spark.sparkContext._jsc.sc().getCheckpointDir()
        if opt.isDefined():
            return opt.get()
    except Exception:  # no JVM context (Spark Connect): rely on the setting only
        return None
    return None


def shared_work_root(spark: SparkSession) -> str:
    """Root folder for job outputs on shared storage.

    Uses ``spark.checkpoint.dir`` when the cluster sets it.  Otherwise a folder under
    ``spark.sql.warehouse.dir`` is used and registered as the checkpoint directory.
    """
    root = _checkpoint_dir(spark)
    if root:
        return root.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    root = f"{warehouse}/{_WORK_SUBDIR}"
    try:
        spark.sparkContext.setCheckpointDir(root)
    except Exception:
        log.warning("could not register %s as checkpoint directory", root)
    return root


def shared_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared work root for one job run."""
    return f"{shared_work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
