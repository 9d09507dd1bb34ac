"""Secrets in text: pattern candidates, cleared of false positives by a random forest.

Patterns find every token that could be a credential.  Most such tokens are not: digests,
order and card numbers, paths, long words.  A random forest tells them apart by length,
changes of character class, the share covered by dictionary words, whether the token is part
of a path, and the words beside it.  It learns from reviewed findings, where a table of them
is given, and from findings that carry a label of their own: the format of a known issuer, an
assignment to a credential name or the place of a password in a URL says secret; a valid check
digit, a path or a token made of dictionary words says harmless.
"""

from __future__ import annotations

import json
import math
import os
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from daybatch.llm.tables import staged, text_table
from daybatch.operators.enrich import size_checked_broadcast

# Labelled findings that the forest is trained on, at most; taken by hash, so from all parts
# of the corpus.
TRAINING_FINDINGS = 20_000
TREES = 40
THRESHOLD = 0.5
# Characters of context read on each side of a finding.
CONTEXT = 40

# A private key with its frame, its line breaks written out or not; the password of a URL; a value
# after = or :, quoted or not, but no URL; a web token with its dotted parts; any other token with digits or
# the beginning of an issued key.  The group that matched is the candidate.
TOKEN = re.compile(
    rb"""(-----BEGIN\ (?:[A-Z0-9]+\ )*PRIVATE\ KEY(?:\ BLOCK)?-----(?:(?:\s|\\[nr])*+[A-Za-z0-9+/=]{16,}+)*+"""
    rb"""(?:(?:\s|\\[nr])*+[A-Za-z0-9+/=]*+(?:\s|\\[nr])*+-----END\ [A-Z0-9\ ]+-----)?)"""
    rb"""|(?:[=:][ \t]*["']?[A-Za-z][\w+.-]{0,20})?://[^\s/:@"'<>]{0,64}:([^\s/@"'<>]{3,200})@"""
    rb"""|(?:(?i:pass(?:word|wd|phrase)?|pwd|secret)s?["']?[ \t]*[:=][ \t]*(?:"([^"\r\n]{8,200})"|'([^'\r\n]{8,200})'))"""
    rb"""|[=:][ \t]*(?!["']?(?:[A-Za-z][\w+.-]{0,20}:)?//)(?:"([^"\s]{8,})"|'([^'\s]{8,})'|["']?([^\s"'<>,;]{8,}))"""
    rb"""|(?<![A-Za-z0-9+/_=~-])(?:(eyJ[\w-]{8,}(?:\.{1,2}[\w-]+){1,4})"""
    rb"""|((?=[A-Za-z_+/~-]*[0-9]|AKIA|ASIA|gh[pousr]_|xox[abp]-|eyJ|AIza|[sr]k_live_)[A-Za-z0-9+/_~-]{12,}))"""
)
ISSUED = re.compile(rb"(?:AKIA|ASIA)[A-Z0-9]{16}|gh[pousr]_\w{30,}|xox[abp]-[\w-]{10,}|eyJ[\w-]{10,}\.|[sr]k_live_\w{16,}|AIza[\w-]{35}")
CREDENTIAL = re.compile(rb"(?i)(?:pass(?:word|wd|phrase)?|pwd|secret|token|api[_-]?key|access[_-]?key|credential)s?[\"']?\s*[:=]\s*[\"']?$")
# The secret half of a cloud access key: 40 characters of every kind.
CLOUD_KEY = re.compile(rb"(?=[^a-z]*[a-z])(?=[^A-Z]*[A-Z])(?=[^0-9]*[0-9])[A-Za-z0-9/+]{40}")
# A capitalised word, a run of capitals or of digits, or any other single character but a separator.
NAME_PIECE = re.compile(rb"[A-Z]?[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9._~-]")
URL_LOGIN = re.compile(rb"://[^\s/:@]*:$")
HARMLESS_NAME = re.compile(rb"(?i)(?:commit|sha\d*|md5|digest|checksum|etag|uuid|isbn|order|version|phone|tel)\W*$")
PLACEHOLDER = re.compile(rb"(?i)^(?:x+|\*+|your[_-].*|example.*|changeme|<.*|\$\{.*|(.)\1+)$")
ALPHABETIC = re.compile(rb"[a-z]{3,}")

FEATURES = (
    "length", "digits", "upper", "lower", "other", "transitions", "entropy", "dictionary", "path", "hexadecimal",
    "assigned", "quoted", "named_credential", "named_harmless", "word_before", "word_after",
)
FINDING = "first long, last long, value string, label int, features array<float>"


def dictionary_words(path: str | None = None) -> frozenset[bytes]:
    """Words of three letters or more from a public tokenizer vocabulary, by default
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    words = (w.removesuffix("</w>") for w in vocabulary if w.endswith("</w>"))
    return frozenset(w.encode() for w in words if len(w) > 2 and w.isascii() and w.isalpha())


def _covered(token: bytes, words: frozenset[bytes]) -> float:
    """The share of characters inside dictionary words, longest words first."""
    covered = 0
    for run in ALPHABETIC.findall(token.lower()):
        at = 0
        while at < len(run) - 2:
            size = next((n for n in range(min(len(run) - at, 16), 2, -1) if run[at : at + n] in words), 0)
            covered += size
            at += size or 1
    return covered / len(token)


def _kind(byte: int) -> int:
    return 0 if 48 <= byte < 58 else 1 if 65 <= byte < 91 else 2 if 97 <= byte < 123 else 3


def _check_digit(token: bytes) -> bool:
    """Whether the token is a number of 12 to 19 digits with a valid Luhn check digit."""
    if not (token.isdigit() and 12 <= len(token) <= 19):
        return False
    digits = [b - 48 for b in reversed(token)]
    return sum(digits[::2] + [d * 2 - 9 * (d > 4) for d in digits[1::2]]) % 10 == 0


def _name(part: bytes) -> bool:
    """Whether a part of a path reads like a name: words and numbers, not letters at random."""
    pieces = NAME_PIECE.findall(part)
    return len(pieces) <= max(3, 1 + len(part) // 4)


def _path(token: bytes, before: bytes, after: bytes) -> bool:
    """Whether the token is part of a path or an address: keys may hold slashes too, but few of
    their parts read like names."""
    if before.endswith((b"/", b".", b"@")) or after.startswith((b"/", b"@")) or after[:1] == b"." and after[1:2].isalnum():
        return True
    return b"/" in token and all(map(_name, token.split(b"/")))


def describe(token: bytes, before: bytes, after: bytes, words: frozenset[bytes]) -> tuple[int | None, list[float]]:
    """The label that a finding carries by itself, if any, and its features."""
    size, kinds, counts = len(token), [_kind(b) for b in token], Counter(token)
    share = [kinds.count(k) / size for k in range(4)]
    dictionary = _covered(token, words)
    login = after.startswith(b"@") and bool(URL_LOGIN.search(before))
    path = not login and _path(token, before, after)
    credential, harmless = bool(CREDENTIAL.search(before)), bool(HARMLESS_NAME.search(before))
    near = lambda text: float(bool(re.search(rb"(?i)key|secret|passw|token|auth|login", text)))
    features = [
        float(min(size, 200)), *share, sum(a != b for a, b in zip(kinds, kinds[1:])) / size,
        -sum(n / size * math.log2(n / size) for n in counts.values()), dictionary, float(path),
        float(all(b in b"0123456789abcdefABCDEF" for b in token)), float(before.rstrip(b" \"'").endswith((b"=", b":"))),
        float(before.endswith((b'"', b"'"))), float(credential), float(harmless), near(before), near(after),
    ]
    if PLACEHOLDER.match(token):
        return 0, features
    if login or token.startswith(b"-----BEGIN "):
        return 1, features
    # A quoted value of a credential name is one even if it is made of words.
    if credential and before.endswith((b'"', b"'")):
        return 1, features
    if _check_digit(token) or harmless or dictionary > 0.8:
        return 0, features
    if ISSUED.match(token) or credential or not path and CLOUD_KEY.fullmatch(token):
        return 1, features
    return (0 if path or not share[0] else None), features


def findings(text: bytes | None, words: frozenset[bytes]) -> list[dict]:
    """Every candidate in ``text`` with its character range, label and features."""
    out, chars, byte = [], 0, 0
    for match in TOKEN.finditer(text or b""):
        first, last = match.span(match.lastindex)
        token = text[first:last]
        label, features = describe(token, text[max(0, first - CONTEXT) : first], text[last : last + CONTEXT], words)
        chars += len(text[byte:first].decode("utf-8", "replace"))
        value = token.decode("utf-8", "replace")
        out.append({"first": chars, "last": chars + len(value), "value": value, "label": label, "features": features})
        chars, byte = chars + len(value), last
    return out


def _finder(words):
    kind = pa.struct([
        ("first", pa.int64()), ("last", pa.int64()), ("value", pa.string()), ("label", pa.int32()),
        ("features", pa.list_(pa.float32())),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, found = [], []
            for i, text in enumerate(batch.column(2).cast(pa.binary())):
                own = findings(text.as_py(), words.value)
                at += [i] * len(own)
                found += own
            keys = batch.select(["doc_id", "text_key"]).take(pa.array(at, pa.int64()))
            yield pa.record_batch([*keys.columns, *pa.array(found, kind).flatten()], ["doc_id", "text_key", *[f.name for f in kind]])

    return run


def _reviewed(found: DataFrame, reviewed: DataFrame) -> DataFrame:
    """``found`` with the labels of reviewed values in place of their own."""
    given = reviewed.where("value is not null and secret is not null").groupBy("value").agg(
        F.max(F.col("secret").cast("int")).alias("given")
    )
    joined = found.join(size_checked_broadcast(given), "value", "left")
    return joined.withColumn("label", F.coalesce("given", "label")).select(*found.columns)


def scanned_secrets(docs: DataFrame, vocabulary: str | None = None, reviewed: DataFrame | None = None) -> DataFrame:
    """``doc_id, text_key, first, last, value, probability, secret``: one row per candidate.

    ``first`` and ``last`` delimit the candidate in ``docs.text``, in characters; ``text_key``
    is ``xxhash64(text)``.  ``reviewed(value, secret)`` holds findings that people have judged;
    their verdicts replace the labels that findings carry by themselves, and a value judged
    both ways is a secret.  Findings labelled as secrets are secrets; on the others, ``secret``
    is the verdict of the forest, which is trained on the labelled findings of ``docs``.
    Where these lack either kind, every candidate that no label clears is a secret.  Null and empty texts have no candidates;
    repeated rows repeat theirs.  Other columns are ignored."""
    words = docs.sparkSession.sparkContext.broadcast(dictionary_words(vocabulary))
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.col("text").cast("string").alias("text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    found = keyed.mapInArrow(_finder(words), f"doc_id {id_type}, text_key long, {FINDING}")
    found = staged(found if reviewed is None else _reviewed(found, reviewed), "findings")
    # Copies of a document repeat its findings; each distinct one is learnt from once.
    labelled = found.where("label is not null").groupBy("value", "label").agg(F.min_by("features", "first").alias("features"))
    counts = {row["label"]: row["count"] for row in labelled.groupBy("label").count().collect()}
    columns = "doc_id", "text_key", "first", "last", "value"
    if not (counts.get(0) and counts.get(1)):
        open_ = F.coalesce("label", F.lit(1))
        return found.select(*columns, open_.cast("double").alias("probability"), (open_ == 1).alias("secret"))
    # An equal number of both kinds, picked by hash.
    share = {k: min(1.0, TRAINING_FINDINGS / 2 / n) for k, n in counts.items()}
    picked = F.pmod(F.xxhash64("value"), F.lit(1_000_000)) < F.when(F.col("label") == 1, share[1]).otherwise(share[0]) * 1_000_000
    training = staged(
        labelled.where(picked).select(F.col("label").cast("double").alias("label"), "features"), "labelled-findings"
    ).select("label", array_to_vector("features").alias("features"))
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=8, seed=7, featureSubsetStrategy="sqrt").fit(training)
    rated = forest.transform(found.select(*columns, "label", array_to_vector("features").alias("features")))
    probability = F.get(vector_to_array("probability"), F.lit(1))
    return rated.select(*columns, probability.alias("probability"), (F.col("label").eqNullSafe(1) | (probability >= THRESHOLD)).alias("secret"))


def redact_secrets(
    docs: DataFrame, vocabulary: str | None = None, mark: str = "[secret]", reviewed: DataFrame | None = None
) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; all rows stay, null texts as
    they are, and other columns may have any name."""
    secrets = scanned_secrets(docs, vocabulary, reviewed).where("secret").groupBy("doc_id", "text_key").agg(
        F.sort_array(F.collect_set(F.struct("first", "last"))).alias("places")
    )
    secrets = staged(secrets, "secrets").alias("s")
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("key")).alias("d")
    joined = rows.join(
        secrets, F.col("d.row.doc_id").eqNullSafe(F.col("s.doc_id")) & (F.col("d.key") == F.col("s.text_key")), "left"
    ).select("row", "places")
    text, places = F.col("row")["text"], F.col("places")

    def end_before(i: Column) -> Column:
        return F.coalesce(F.get(places, i - 1)["last"], F.lit(0))

    parts = F.transform(places, lambda s, i: F.concat(F.substring(text, end_before(i) + 1, s["first"] - end_before(i)), F.lit(mark)))
    rest = F.substring(text, end_before(F.size(places)) + 1, F.length(text))
    redacted = F.when(places.isNull(), text).otherwise(F.concat(F.array_join(parts, ""), rest))
    return joined.select(*[(redacted if c == "text" else F.col("row")[c]).alias(c) for c in docs.columns])


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every credential candidate of the corpus with the verdict on it.  Values are given as
    SHA-256 digests, so that the report spreads no secret."""
    found = scanned_secrets(text_table(spark, tables_dir, "documents").select("doc_id", "text"))
    digest = F.sha2(F.col("value").cast("binary"), 256)
    return found.select("doc_id", "first", "last", digest.alias("value_sha256"), "probability", "secret")
