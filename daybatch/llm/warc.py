"""WARC archives of web pages, compressed record by record with a shared dictionary.

Each archive begins with a skippable Zstandard frame that holds a dictionary built from the
archive's own records; every record follows as a frame of its own.  Small records thus
compress like one long text, and any record can still be read alone.  Pages whose payload
is archived already are written as revisit records, which refer to the full one.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from daybatch.llm.tables import staged, text_table
from daybatch.session import shared_work_dir

SKIPPABLE_DICTIONARY = 0x184D2A5D
DICTIONARY_BYTES = 64 * 1024
# Records of an archive that its dictionary is built from, in bytes; they are held in memory.
# Pages reach an archive in no particular order, so its first records are like the others.
SAMPLE_BYTES = 2 * 1024 * 1024
ARCHIVE_BYTES = 1024 * 1024 * 1024
# Shorter payloads are always archived in full.
LEAST_REVISIT_BYTES = 1000

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_URN = "urn:page:"


def _urn(page_id: int | None) -> str:
    return f"<{PAGE_URN}{'' if page_id is None else page_id}>"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit of page ``refers_to``."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _urn(page_id),
        "WARC-Date": date,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if url is not None:
        fields["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c.group()):02X}", url)
    if refers_to is not None:
        fields |= {"WARC-Refers-To": _urn(refers_to), "WARC-Profile": REVISIT_PROFILE}
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def build_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A trained dictionary, or the records' own end where they are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records, level=3)
    except zstandard.ZstdError:
        raw = b"".join(records)[-DICTIONARY_BYTES:]
        return zstandard.ZstdCompressionDict(raw, dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def write_archive(out, records: Iterator[bytes]) -> int:
    """Write records to one archive until it is full or they end; returns their number."""
    sample, size = [], 0
    for item in records:
        sample.append(item)
        size += len(item)
        if size >= SAMPLE_BYTES:
            break
    dictionary = build_dictionary(sample)
    packed = dictionary.as_bytes()
    out.write(struct.pack("<II", SKIPPABLE_DICTIONARY, len(packed)) + packed)
    compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary)
    for item in sample:
        out.write(compressor.compress(item))
    count = len(sample)
    while out.tell() < ARCHIVE_BYTES and (item := next(records, None)) is not None:
        out.write(compressor.compress(item))
        count += 1
    return count


def read_archive(source) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields and the block of each record of an archive, one at a time."""
    _, size = struct.unpack("<II", source.read(8))
    packed = source.read(size)
    kind = zstandard.DICT_TYPE_FULLDICT if packed[:4] == b"\x37\xa4\x30\xec" else zstandard.DICT_TYPE_RAWCONTENT
    decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(packed, dict_type=kind))
    with decompressor.stream_reader(source, read_across_frames=True) as stream:
        rest = b""
        while True:
            while b"\r\n\r\n" not in rest:
                more = stream.read(1 << 16)
                if not more:
                    return
                rest += more
            head, _, rest = rest.partition(b"\r\n\r\n")
            fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
            parts, missing = [rest], int(fields["Content-Length"]) + 4 - len(rest)
            while missing > 0:
                parts.append(stream.read(min(max(missing, 1 << 16), 1 << 24)))
                if not parts[-1]:
                    raise EOFError("the archive ends within a record")
                missing -= len(parts[-1])
            rest = b"".join(parts)
            length = int(fields["Content-Length"])
            yield fields, rest[:length]
            rest = rest[length + 4 :]


def _writer(folder: str, date: str):
    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
        for batch in batches:
            columns = [batch.column(c) for c in ("page_id", "url", "payload", "digest", "refers_to")]
            for row in zip(*columns):
                yield record(*[value.as_py() for value in row], date)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, pending, part = TaskContext.get(), records(batches), 0
        system, root = fs.FileSystem.from_uri(folder)
        while (first := next(pending, None)) is not None:
            # The attempt is part of the name: a task that runs twice leaves no mixed file.
            name = f"pages-{task.partitionId():05d}-{task.taskAttemptId()}-{part:04d}.warc.zst"
            with system.open_output_stream(f"{root}/{name}", compression=None) as out:
                count = write_archive(out, _chain(first, pending))
            part += 1
            yield pa.record_batch([[name], pa.array([count], pa.int64())], ["archive", "records"])

    return run


def _chain(first: bytes, rest: Iterator[bytes]) -> Iterator[bytes]:
    yield first
    yield from rest


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Archive ``pages(page_id, url, html)`` in ``folder``, which all executors must reach;
    returns ``archive, records`` for each file written.

    A null ``html`` is an empty payload.  Of pages with equal payloads of 1000 bytes or more,
    the one with the largest id is archived in full and the others revisit it.  Pages without
    an id are archived, but never referred to.  Other columns are ignored."""
    payload = F.coalesce(F.col("html").cast("string").cast("binary"), F.lit(b""))
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    repeated = staged(
        pages.select("page_id", F.sha1(payload).alias("copied"), F.octet_length(payload).alias("size"))
        .where(F.col("size") >= LEAST_REVISIT_BYTES)
        .groupBy("copied").agg(F.max("page_id").alias("full_id"), F.count("*").alias("n")).where("n > 1").drop("n"),
        "repeated-payloads",
    )
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("full_id")), F.col("full_id"))
    rows = rows.join(repeated, rows.digest == repeated.copied, "left").select(
        F.col("page_id").cast("long").alias("page_id"), "url", "payload", "digest", refers_to.cast("long").alias("refers_to")
    )
    fs_, root = fs.FileSystem.from_uri(folder)
    fs_.create_dir(root, recursive=True)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    return staged(rows.mapInArrow(_writer(folder, date), "archive string, records long"), "archive-list")


def _page(urn: str | None) -> int | None:
    number = (urn or "").strip("<>").removeprefix(PAGE_URN)
    return int(number) if number else None


def _reader(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                found = []
                with system.open_input_stream(f"{root}/{name}", compression=None) as source:
                    for fields, block in read_archive(source):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        if fields["WARC-Type"] == "response":
                            size, digest = len(payload), hashlib.sha1(payload).hexdigest()
                        else:
                            size = int(re.search(rb"Content-Length: (\d+)", http)[1])
                            digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
                        found.append((
                            _page(fields["WARC-Record-ID"]), size, digest, fields["WARC-Type"],
                            _page(fields.get("WARC-Refers-To")), fields.get("WARC-Target-URI"),
                        ))
                kinds = pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()
                names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"]
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*found), kinds)], names)

    return run


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """One row per record of the listed archives, with size and SHA-1 of the full payload."""
    return archives.select("archive").repartition(
        archives.sparkSession.sparkContext.defaultParallelism * 4
    ).mapInArrow(_reader(folder), (
        "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string"
    ))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every crawled page and list what the archives hold."""
    folder = shared_work_dir(spark, "warc")
    return read_archives(write_archives(text_table(spark, tables_dir, "pages"), folder), folder)
