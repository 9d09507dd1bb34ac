import hashlib
import io

from daybatch.llm import warc

SCHEMA = "page_id long, url string, html string, digest string, payload string"


def test_pages_survive_the_round_trip(spark, tmp_path):
    long_page, copy = "<p>é" + "x" * 3_000_000, "<p>" + "copied " * 200
    rows = [(1, "http://a/ b\r\nX: y", copy), (2, None, copy), (9, "http://b/", copy), (3, "u", "short"), (4, "u", "short"),
            (5, "u", None), (6, "u", ""), (7, "u", "\r\n\r\nWARC/1.1\r\n\r\n"), (8, "u", long_page), (None, "u", copy)]
    pages = spark.createDataFrame([(*r, "d", "p") for r in rows], SCHEMA)
    folder = f"file://{tmp_path}/archives"
    archives = warc.write_archives(pages, folder)
    assert sum(r["records"] for r in archives.collect()) == len(rows)
    got = {r["page_id"]: tuple(r)[1:5] for r in warc.read_archives(archives, folder).collect()}
    for page_id, _, html in rows:
        payload = (html or "").encode()
        full = 9 if html == copy and page_id != 9 else None
        assert got[page_id] == (len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if full else "response", full)
    assert warc.write_archives(pages.limit(0), folder).collect() == []


def test_trained_dictionary_compresses_small_records():
    records = [f"<html><head><title>{i}</title></head><body class='page'>{i * 7}</body></html>".encode() for i in range(5000)]
    archived = [warc.record(i, "http://a/", r, hashlib.sha1(r).hexdigest(), None, "2025-01-01T00:00:00Z") for i, r in enumerate(records)]
    out = io.BytesIO()
    assert warc.write_archive(out, iter(archived)) == len(records)
    assert out.tell() < sum(map(len, archived)) / 3
    out.seek(0)
    assert [block.partition(b"\r\n\r\n")[2] for _, block in warc.read_archive(out)] == records
