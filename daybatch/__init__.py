"""daybatch: daily batch ingestion and data quality for web-shop clickstream and transactions.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's own SQL
functions, so plans stay inside whole-stage codegen and Catalyst can push filters and
prune columns.  Jobs in :mod:`daybatch.plans` compose the operators over a folder of
source tables; :mod:`daybatch.streaming` holds the continuous variants.
"""

from daybatch.session import ensure_utc, shared_work_dir

__all__ = ["ensure_utc", "shared_work_dir"]
