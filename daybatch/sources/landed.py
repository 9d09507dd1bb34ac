"""Landed CSV files held as a table of physical lines.

Input: ``(file_path, line_no, line)``, one row per physical line of a landed file, the
line without its ``\\n``.  A final ``\\r`` belongs to the line break and is dropped; a
byte-order mark before line 1 is dropped.

**Records.** RFC-4180 lets a quoted field hold a line break, so a record may span lines.
Whether a line break lies inside quotes is the parity of the double quotes seen so far
in the file.  That running parity is computed as a distributed prefix sum: lines are cut
into fixed chunks of ``chunk_lines`` consecutive line numbers, a small per-chunk parity
table is scanned per file, and the exact parity of each line comes from a window over
its own chunk only.  No task ever has to hold or sort a whole file, however large one
landed file is.  Lines outside quoted line breaks (nearly all) become records as they
are; only the lines of multi-line records are grouped and joined.

**Files.** The first non-blank record of a file is its header; its names are
standardized.  Data records are the later non-blank records.  A record with more fields
than its header is malformed; a shorter one is padded with nulls.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybatch.config import EXPECTED_COLUMNS
from daybatch.functions.csvtext import quote_parity, split_record
from daybatch.functions.names import standardize_name_col
from daybatch.functions.values import null_tokens, to_double, to_long

CHUNK_LINES = 1 << 16


def dataset_of(path: Column) -> Column:
    """Second path segment: ``landing/<dataset>/<day>/<file>.csv``."""
    return F.split(path, "/").getItem(1)


def day_of(path: Column) -> Column:
    """Third path segment as a date."""
    return F.try_to_date(F.split(path, "/").getItem(2), "yyyy-MM-dd")


def _clean_lines(lines: DataFrame) -> DataFrame:
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    text = F.when(F.col("line_no") == 1, F.regexp_replace(text, "^\ufeff", "")).otherwise(text)
    return lines.select(
        "file_path",
        "line_no",
        text.alias("text"),
    ).withColumn("q", quote_parity(F.col("text")))


def landed_records(lines: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """``(file_path, line_no, record)``: one row per RFC-4180 record, keyed by its first line."""
    base = _clean_lines(lines).withColumn(
        "chunk", F.floor((F.col("line_no") - 1) / F.lit(chunk_lines))
    )
    by_file_chunks = Window.partitionBy("file_path").orderBy("chunk")
    before_chunk = by_file_chunks.rowsBetween(Window.unboundedPreceding, -1)

    # Quote parity open at the start of each chunk: prefix sum over the small chunk table.
    chunk_open = (
        base.groupBy("file_path", "chunk")
        .agg((F.sum("q") % 2).alias("cq"))
        .withColumn("open0", F.coalesce(F.sum("cq").over(before_chunk), F.lit(0)) % 2)
        .drop("cq")
    )

    in_chunk = Window.partitionBy("file_path", "chunk").orderBy("line_no")
    lines_ = (
        base.join(chunk_open, ["file_path", "chunk"])
        .withColumn(
            "open_before",
            (
                F.col("open0")
                + F.coalesce(
                    F.sum("q").over(in_chunk.rowsBetween(Window.unboundedPreceding, -1)),
                    F.lit(0),
                )
            )
            % 2,
        )
        .withColumn("open_after", (F.col("open_before") + F.col("q")) % 2)
        .withColumn("is_start", F.col("open_before") == 0)
        .withColumn(
            "start_in_chunk",
            F.max(F.when(F.col("is_start"), F.col("line_no"))).over(
                in_chunk.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
    )

    single = lines_.filter(F.col("is_start") & (F.col("open_after") == 0)).select(
        "file_path", "line_no", F.col("text").alias("record")
    )

    multi_lines = lines_.filter(~(F.col("is_start") & (F.col("open_after") == 0)))
    # Continuation lines at the head of a chunk belong to a record begun in an earlier
    # chunk: take the last record start of the preceding chunks of the same file.
    chunk_last_start = (
        lines_.groupBy("file_path", "chunk")
        .agg(F.max(F.when(F.col("is_start"), F.col("line_no"))).alias("last_start"))
        .withColumn("carry_start", F.max("last_start").over(before_chunk))
        .select("file_path", "chunk", "carry_start")
    )
    resolved = multi_lines.filter(F.col("start_in_chunk").isNotNull()).select(
        "file_path", F.col("start_in_chunk").alias("start"), "line_no", "text"
    )
    carried = (
        multi_lines.filter(F.col("start_in_chunk").isNull())
        .join(chunk_last_start, ["file_path", "chunk"])
        .select("file_path", F.col("carry_start").alias("start"), "line_no", "text")
    )
    multi = (
        resolved.unionByName(carried)
        .filter(F.col("start").isNotNull())
        .groupBy("file_path", "start")
        .agg(F.sort_array(F.collect_list(F.struct("line_no", "text"))).alias("parts"))
        .select(
            "file_path",
            F.col("start").alias("line_no"),
            F.concat_ws("\n", F.col("parts.text")).alias("record"),
        )
    )
    return single.unionByName(multi)


def landed_files(lines: DataFrame) -> DataFrame:
    """``(file_path, dataset, day)``: every landed file, header-only and blank ones included."""
    return (
        lines.select("file_path")
        .distinct()
        .select("file_path", dataset_of(F.col("file_path")).alias("dataset"),
                day_of(F.col("file_path")).alias("day"))
    )


def file_headers(records: DataFrame) -> DataFrame:
    """``(file_path, header_line, raw_names, header_names)``: first non-blank record per file."""
    first = (
        records.filter(F.col("record") != "")
        .groupBy("file_path")
        .agg(F.min_by(F.struct("line_no", "record"), F.col("line_no")).alias("h"))
    )
    raw = split_record(F.col("h.record"))
    return first.select(
        "file_path",
        F.col("h.line_no").alias("header_line"),
        raw.alias("raw_names"),
        F.transform(raw, standardize_name_col).alias("header_names"),
    )


def parsed_records(lines: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """Data records with their file's header.

    Columns: ``file_path, dataset, line_no, record, fields, header_names, n_fields,
    malformed``.  Blank records and the header are left out.
    """
    records = landed_records(lines, chunk_lines)
    headers = file_headers(records)
    fields = split_record(F.col("record"))
    return (
        records.filter(F.col("record") != "")
        .join(headers, "file_path")
        .filter(F.col("line_no") > F.col("header_line"))
        .select(
            "file_path",
            dataset_of(F.col("file_path")).alias("dataset"),
            "line_no",
            "record",
            fields.alias("fields"),
            "header_names",
        )
        .withColumn("n_fields", F.size("fields"))
        .withColumn("malformed", F.col("n_fields") > F.size("header_names"))
    )


def field_by_name(name: str) -> Column:
    """The text of the field under a standardized header name; null when the header lacks
    the name, the record is short, or the text is a missing-value token."""
    pos = F.array_position(F.col("header_names"), F.lit(name))
    return null_tokens(F.when(pos > 0, F.get(F.col("fields"), (pos - 1).cast("int"))))


def has_column(name: str) -> Column:
    return F.array_contains(F.col("header_names"), F.lit(name))


def other_fields(expected: Sequence[str] = (), repeated: bool = True) -> Column:
    """``name, value`` of all non-null fields beyond the first one of each ``expected`` name;
    without ``repeated``, only the first field of any name counts."""
    names = F.col("header_names")
    fields = F.transform(names, lambda name, i: F.struct(
        name.alias("name"), null_tokens(F.get(F.col("fields"), i)).alias("value"), i.alias("i")
    ))
    first = lambda f: F.array_position(names, f["name"]) == f["i"] + 1
    other = lambda f: ~(f["name"].isin(list(expected)) & first(f)) if repeated else ~f["name"].isin(list(expected)) & first(f)
    return F.transform(
        F.filter(fields, lambda f: f["value"].isNotNull() & other(f)),
        lambda f: F.struct(f["name"].alias("name"), f["value"].alias("value")),
    )


def other_datasets(parsed: DataFrame) -> DataFrame:
    """Well-formed records of every dataset without a schema of its own, fields as text."""
    known = F.coalesce(F.col("dataset").isin(list(EXPECTED_COLUMNS)), F.lit(False))
    return parsed.filter(~known & ~F.col("malformed")).select("dataset", "file_path", other_fields().alias("fields"))


def typed_transactions(parsed: DataFrame, *more: Column) -> DataFrame:
    """Well-formed transaction records as typed rows: ids whole numbers, amount a plain
    decimal or exponent number, currency and time as text; then the columns ``more``."""
    return parsed.filter((F.col("dataset") == "transactions") & ~F.col("malformed")).select(
        "file_path",
        to_long(field_by_name("transaction_id")).alias("transaction_id"),
        to_long(field_by_name("user_id")).alias("user_id"),
        to_double(field_by_name("amount")).alias("amount"),
        field_by_name("currency").alias("currency"),
        field_by_name("txn_time").alias("txn_time"),
        *more,
    )


def typed_clickstream(parsed: DataFrame, *more: Column) -> DataFrame:
    """Well-formed clickstream records, columns matched by standardized name; then the
    columns ``more``."""
    return parsed.filter((F.col("dataset") == "clickstream") & ~F.col("malformed")).select(
        "file_path",
        to_long(field_by_name("user_id")).alias("user_id"),
        field_by_name("session_id").alias("session_id"),
        field_by_name("page_url").alias("page_url"),
        field_by_name("click_time").alias("click_time"),
        *more,
    )


def header_fields(lines: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """One row per file and header field: ``file_path, position, raw_name, std_name,
    collision``."""
    headers = file_headers(landed_records(lines, chunk_lines))
    exploded = headers.select(
        "file_path",
        F.posexplode(F.arrays_zip(F.col("raw_names").alias("raw"),
                                  F.col("header_names").alias("std"))).alias("pos", "f"),
    )
    per_file_name = Window.partitionBy("file_path", "std_name")
    return exploded.select(
        "file_path",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("f.raw").alias("raw_name"),
        F.col("f.std").alias("std_name"),
    ).withColumn("collision", F.count(F.lit(1)).over(per_file_name) > 1)


def expected_columns_table(spark) -> DataFrame:
    """``(dataset, expected)``: the standardized columns each dataset should carry."""
    return spark.createDataFrame(
        [(k, list(v)) for k, v in EXPECTED_COLUMNS.items()],
        "dataset string, expected array<string>",
    )
