"""Benchmark decontamination: find test questions and answers inside documents.

Benchmark items are cut into windows of ten consecutive words.  One Aho-Corasick automaton
holds every window, and each document is scanned once, whatever the number of items.  Benchmark
words are numbered, and the automaton reads their numbers, so its size does not depend on how
long they are.
Text is normalised byte by byte, so that every hit maps back to its place in the original.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from daybatch.llm.tables import staged, text_table

WINDOW = 10
# Benchmark words held by one automaton, which takes about 1.6 KB for each.  A larger benchmark
# is scanned for in several passes, each with an automaton of this size.
AUTOMATON_WORDS = 200_000

# Word characters are digits, ASCII letters and every character outside ASCII.  A-Z become
# lower case and any other byte becomes a space; lengths do not change.
NORMALISED = bytes(
    b if b >= 0x80 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32
    for b in range(256)
)

WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"

SPANS = "array<struct<first:long,last:long>>"


def words_of(text: bytes | None) -> list[bytes]:
    return text.translate(NORMALISED).split() if text else []


def _code(number: int) -> str:
    """A word number as three characters.  Only the first is above 128, so windows match where words
    begin alone; few values for each keep the steps of the automaton short."""
    return chr(129 + (number >> 14)) + chr(1 + (number >> 7 & 127)) + chr(1 + (number & 127))


OTHER_WORD = "\0\0\0"


def window_automaton(
    items: list[tuple[str | None, bytes | None]],
) -> tuple[dict[bytes, str], ahocorasick.Automaton] | None:
    """The code of each word and the automaton over the windows of ``(item id, text)`` rows;
    None without any word."""
    codes: dict[bytes, str] = {}
    owners = defaultdict(set)
    for item, text in items:
        words = [codes.setdefault(word, _code(len(codes))) for word in words_of(text)]
        for i in range(max(1, len(words) - WINDOW + 1)) if words else ():
            owners["".join(words[i : i + WINDOW])].add(item)
    if not owners:
        return None
    automaton = ahocorasick.Automaton()
    for window, found in owners.items():
        automaton.add_word(window, (len(window) // 3, tuple(sorted(found - {None}))))
    automaton.make_automaton()
    return codes, automaton


def scan(text: bytes | None, windows: tuple[dict[bytes, str], ahocorasick.Automaton] | None) -> tuple[int, list[list[int]], set[str]]:
    """The number of words of ``text``, the word ranges ``[first, last]`` that windows hit,
    merged and in order, and the ids of the items they belong to."""
    words, spans, items = words_of(text), [], set()
    if not words or windows is None:
        return len(words), spans, items
    codes, automaton = windows
    for end, (length, owners) in automaton.iter("".join([codes.get(word, OTHER_WORD) for word in words])):
        last = end // 3
        items.update(owners)
        first = last - length + 1
        while spans and first <= spans[-1][1] + 1:
            first = min(first, spans.pop()[0])
        spans.append([first, last])
    return len(words), spans, items


def merged(spans: list[list[int]]) -> list[list[int]]:
    out: list[list[int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1][1] + 1:
            out[-1][1] = max(out[-1][1], last)
        else:
            out.append([first, last])
    return out


def character_spans(text: bytes, spans: list[list[int]]) -> list[list[int]]:
    """Word ranges as character ranges of the original text: first character and the one
    after the last."""
    if not spans:
        return []
    plain, out = text.translate(NORMALISED), []
    starts, at = [], 0
    for word in plain.split():
        at = plain.index(word, at)
        starts.append((at, at + len(word)))
        at += len(word)
    chars = byte = 0
    for first, last in spans:
        place = []
        for edge in (starts[first][0], starts[last][1]):
            chars += len(text[byte:edge].decode("utf-8", "replace"))
            byte = edge
            place.append(chars)
        out.append(place)
    return out


def _scanner(automaton, columns: list[str]):
    """Scan each row's text, add what is found to what earlier passes found, and return the
    named columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))
        for batch in batches:
            table = {name: batch.column(name) for name in batch.schema.names}
            counts, all_spans, all_items, chars = [], [], [], []
            before = zip(table["word_spans"].to_pylist(), table["items"].to_pylist())
            for text, (old_spans, old_items) in zip(table["text"].cast(pa.binary()), before):
                text = text.as_py()
                count, spans, items = scan(text, automaton.value)
                spans = merged(spans + [[s["first"], s["last"]] for s in old_spans])
                counts.append(count)
                all_spans.append([{"first": a, "last": b} for a, b in spans])
                all_items.append(sorted(items.union(old_items)))
                chars.append([{"first": a, "last": b} for a, b in character_spans(text or b"", spans)])
            table |= {
                "n_words": pa.array(counts, pa.int64()),
                "word_spans": pa.array(all_spans, pairs),
                "char_spans": pa.array(chars, pairs),
                "items": pa.array(all_items, pa.list_(pa.string())),
            }
            yield pa.record_batch([table[c] for c in columns], columns)

    return run


def benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, keep_row: bool = False, automaton_words: int = AUTOMATON_WORDS
) -> DataFrame:
    """One row per row of ``docs(doc_id, text)``: ``doc_id, n_words, word_spans, char_spans,
    items``, where spans are the merged places that benchmark windows hit.

    An item of fewer than ten words is one window; an item without words never hits.  Null
    texts have no words.  Windows of items without ``item_id`` hit but name no item.  Items
    that repeat an id or a text count once.  Other columns are ignored, unless ``keep_row``
    asks for the whole input row: ``text``, and a struct ``row`` of the other columns."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("string").alias("text"))
    words = items.agg(F.sum(F.regexp_count("text", F.lit(WORD))).alias("n")).first()["n"] or 0
    passes = 1 + words // automaton_words
    empty = F.array().cast(SPANS)
    row = [F.struct(*[c for c in docs.columns if c != "text"]).alias("row")] if keep_row else []
    found = docs.select(
        F.col("doc_id"), F.col("text").cast("string").alias("text"), *row, F.lit(0).cast("long").alias("n_words"),
        empty.alias("word_spans"), empty.alias("char_spans"), F.array().cast("array<string>").alias("items"),
    )
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == k).toArrow()
        rows = list(zip(part["item"].to_pylist(), part["text"].cast(pa.binary()).to_pylist()))
        automaton = docs.sparkSession.sparkContext.broadcast(window_automaton(rows))
        last = k + 1 == passes
        kept = found.select([c for c in found.columns if c != "text" or keep_row or not last]).schema
        found = found.mapInArrow(_scanner(automaton, kept.names), kept)
        if not last:
            found = staged(found, "benchmark-pass")
    return found


def benchmark_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document the words that benchmark windows hit and the items they come from."""
    n_hit = F.aggregate("word_spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)
    return benchmark_hits(docs, benchmark).select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("word_spans") > 0).alias("contaminated"),
        "items",
        "char_spans",
    )


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents of the corpus repeat benchmark passages, where, and of which items."""
    return benchmark_report(text_table(spark, tables_dir, "documents"), text_table(spark, tables_dir, "benchmark"))
