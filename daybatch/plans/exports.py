"""Exports of the cleaned tables to interchange formats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from daybatch.plans.inputs import deduped_clicks
from daybatch.session import shared_work_dir
from daybatch.sinks.tables import read_csv, write_csv

CLEAN_CLICKSTREAM_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("page_url", T.StringType()),
        T.StructField("click_time", T.TimestampType()),
    ]
)


def csv_sink(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the cleaned clickstream as headered CSV and read it back with declared types.

    Text survives exactly (blanks, commas, quotes, line breaks, non-ASCII), an empty
    string stays distinct from null, and timestamps keep microseconds and UTC."""
    out_dir = out_dir or shared_work_dir(spark, "csv_sink")
    write_csv(deduped_clicks(spark, tables_dir), out_dir)
    return read_csv(spark, out_dir, CLEAN_CLICKSTREAM_SCHEMA)
