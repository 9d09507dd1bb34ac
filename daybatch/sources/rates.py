"""Exchange-rate API responses: parsing, acceptance, archiving and snapshot choice.

Every response of the daily "latest rates, base USD" call is kept raw in a fetch table
(``fetch_id, landed_path, fetched_at, http_status, body``).  The body is parsed once
with ``from_json`` against a declared schema of texts, and numbers are converted one by one:
a value that is no number is null and leaves the rest of its document intact.  An HTML page,
a truncated document or an object followed by other text is unparsable and fails no job.

The fetch table holds one row per API call, so it stays small however large the feeds
grow; the snapshot chosen from it holds one rate per currency code.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

RATE_DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField("result", T.StringType()),
        T.StructField("error-type", T.StringType()),
        T.StructField("documentation", T.StringType()),
        T.StructField("terms_of_use", T.StringType()),
        T.StructField("time_last_update_unix", T.StringType()),
        T.StructField("time_last_update_utc", T.StringType()),
        T.StructField("time_next_update_unix", T.StringType()),
        T.StructField("time_next_update_utc", T.StringType()),
        T.StructField("base_code", T.StringType()),
        T.StructField("conversion_rates", T.MapType(T.StringType(), T.StringType())),
    ]
)

_FOLDER_DAY = r"(?:^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})/"


def folder_day(path: Column) -> Column:
    """The ``yyyy-MM-dd`` folder segment of a landed path, as a date."""
    return F.try_to_date(F.regexp_extract(path, _FOLDER_DAY, 1), "yyyy-MM-dd")


def is_json_object(body: Column) -> Column:
    """Whether the whole text is one JSON object.  As the only element of an array, an object
    with text after it is no valid JSON, or not the only element."""
    inside = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    first = F.schema_of_variant(F.try_variant_get(inside, "$[0]", "variant"))
    return F.coalesce(first.startswith("OBJECT"), F.lit(False)) & F.try_variant_get(inside, "$[1]", "variant").isNull()


def parse_fetches(fetches: DataFrame) -> DataFrame:
    """One row per response with its parsed header fields, rates map and checks.

    Adds ``folder_day``, ``parsed`` (body is a JSON object), ``result``, ``error_type``,
    ``base_code``, ``time_last_update_unix``, ``time_next_update_unix``,
    ``conversion_rates`` and ``snapshot_day`` (UTC date of ``time_last_update_unix``).
    """
    parsed = fetches.withColumn("_doc", F.from_json("body", RATE_DOCUMENT_SCHEMA)).withColumn(
        "_ok", is_json_object(F.col("body"))
    )
    ok = F.col("_ok")

    def field(name: str) -> Column:
        return F.when(ok, F.col("_doc").getField(name))

    return parsed.select(
        "fetch_id",
        "landed_path",
        folder_day(F.col("landed_path")).alias("folder_day"),
        "fetched_at",
        "http_status",
        "body",
        ok.alias("parsed"),
        field("result").alias("result"),
        field("error-type").alias("error_type"),
        field("base_code").alias("base_code"),
        field("time_last_update_unix").try_cast("bigint").alias("time_last_update_unix"),
        field("time_next_update_unix").try_cast("bigint").alias("time_next_update_unix"),
        F.transform_values(field("conversion_rates"), lambda _, rate: rate.try_cast("double")).alias("conversion_rates"),
        F.to_date(F.timestamp_seconds(field("time_last_update_unix").try_cast("bigint"))).alias("snapshot_day"),
    )


def with_acceptance(parsed: DataFrame) -> DataFrame:
    """Adds ``accepted`` and ``reason``: 'status', 'unparsable' or 'result', checked in order.

    A response is accepted when its HTTP status is 200 and its body is a JSON object
    whose ``result`` is exactly ``success``.
    """
    reason = (
        F.when(F.col("http_status").isNull() | (F.col("http_status") != 200), F.lit("status"))
        .when(~F.col("parsed"), F.lit("unparsable"))
        .when(F.col("result").isNull() | (F.col("result") != "success"), F.lit("result"))
    )
    return parsed.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())


def accepted_documents(fetches: DataFrame) -> DataFrame:
    """Parsed, accepted responses only."""
    return with_acceptance(parse_fetches(fetches)).filter("accepted")


def archive_documents(accepted: DataFrame) -> DataFrame:
    """One document per folder day: the accepted fetch with the latest ``fetched_at``
    (ties: greatest ``fetch_id``)."""
    latest = F.max_by(
        F.struct(*[c for c in accepted.columns if c != "folder_day"]),
        F.struct("fetched_at", "fetch_id"),
    )
    return (
        accepted.filter(F.col("folder_day").isNotNull())
        .groupBy("folder_day")
        .agg(latest.alias("d"))
        .select(F.col("folder_day").alias("snapshot_date"), "d.*")
    )


def latest_snapshot(accepted: DataFrame, on_or_before: date | None = None) -> DataFrame:
    """The single accepted document with the greatest ``time_last_update_unix``
    (ties: latest ``fetched_at``, then greatest ``fetch_id``), optionally limited to
    documents whose snapshot day is on or before a run day.  Zero or one row."""
    docs = accepted.filter(F.col("time_last_update_unix").isNotNull())
    if on_or_before is not None:
        docs = docs.filter(F.col("snapshot_day") <= F.lit(on_or_before))
    pick = F.max_by(
        F.struct(*docs.columns),
        F.struct("time_last_update_unix", "fetched_at", "fetch_id"),
    )
    return docs.agg(pick.alias("d")).filter(F.col("d").isNotNull()).select("d.*")


def snapshot_rates(snapshot: DataFrame) -> DataFrame:
    """``(currency, rate, time_last_update_unix, snapshot_day)``: one row per map entry."""
    return snapshot.select(
        F.explode("conversion_rates").alias("currency", "rate"),
        "time_last_update_unix",
        "snapshot_day",
    )


def rate_history(archive: DataFrame) -> DataFrame:
    """``(snapshot_date, currency, rate)`` for every entry of every archived document."""
    return archive.select(
        "snapshot_date", F.explode("conversion_rates").alias("currency", "rate")
    )
