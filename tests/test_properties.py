"""Property tests: the Spark expressions agree with plain-Python statements of the same
rules on generated values, and the cleaning steps are idempotent."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from daybatch.functions.names import standardize_name, standardize_name_col
from daybatch.functions.timeparse import parse_iso_utc
from daybatch.operators.clean import clean_transactions, dedup_rows

ISO = re.compile(r"(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?(Z|[+-]\d{2}:\d{2})?)?", re.ASCII)
SPACE = " \t\n\x0b\f\r"


def python_iso_utc(text):
    """The parsing rule in plain Python: whole value, valid calendar date and clock time,
    fraction truncated to microseconds, offsets up to 18 hours."""
    if text is None:
        return None
    m = ISO.fullmatch(text.strip(SPACE))
    if not m:
        return None
    day, hm, sec, frac, zone = m.groups()
    try:
        y, mo, d = (int(x) for x in day.split("-"))
        base = dt.datetime(
            y, mo, d, int(hm[:2]) if hm else 0, int(hm[3:]) if hm else 0, int(sec) if sec else 0,
            int((frac or "")[:6].ljust(6, "0")),
        )
    except ValueError:
        return None
    if zone and zone != "Z":
        hh, mm = int(zone[1:3]), int(zone[4:6])
        if mm > 59 or hh > 18 or (hh == 18 and mm > 0):
            return None
        shift = dt.timedelta(hours=hh, minutes=mm)
        base = base - shift if zone[0] == "+" else base + shift
    return base


def two(lo, hi):
    return st.integers(lo, hi).map(lambda n: f"{n:02d}")


near_iso = st.builds(
    lambda y, mo, d, sep, h, mi, s, frac, zone, pad: pad[0] + f"{y:04d}-{mo}-{d}"
    + (f"{sep}{h}:{mi}{s}{frac}{zone}" if sep else "") + pad[1],
    st.integers(1, 9999),
    two(0, 13),
    two(0, 32),
    st.sampled_from(["", "T", " ", "t", "  "]),
    two(0, 25),
    two(0, 61),
    st.one_of(st.just(""), two(0, 61).map(lambda s: ":" + s)),
    st.one_of(st.just(""), st.text("0123456789", min_size=0, max_size=10).map(lambda f: "." + f)),
    st.one_of(st.just(""), st.just("Z"), st.just("z"),
              st.builds(lambda sg, a, b: f"{sg}{a}:{b}", st.sampled_from("+-"), two(0, 20), two(0, 61))),
    st.tuples(st.sampled_from(["", " ", "\t", "\n"]), st.sampled_from(["", " ", "\r\n", "x"])),
)
time_texts = st.lists(st.one_of(near_iso, st.text(max_size=25), st.none()), min_size=150, max_size=300)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=time_texts)
def test_time_parsing_matches_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r["i"]: r["ts"] for r in df.select("i", parse_iso_utc(F.col("t")).alias("ts")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == python_iso_utc(t), repr(t)


# Blocks complete long before the Unicode versions of current JVMs and Pythons: recently
# assigned letters can be classified differently by the two runtimes' tables.
STABLE_BLOCKS = [(0x09, 0x0E), (0x1C, 0x7F), (0x85, 0x86), (0xA0, 0x250), (0x370, 0x3D0), (0x400, 0x500),
                 (0x2000, 0x2065), (0x3000, 0x3040), (0x4E00, 0x4F00)]
STABLE_CHARS = [chr(c) for lo, hi in STABLE_BLOCKS for c in range(lo, hi)]
header_names = st.lists(st.text(alphabet=st.sampled_from(STABLE_CHARS), max_size=20), min_size=50, max_size=100)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(names=header_names)
def test_name_rule_in_spark_matches_python(spark, names):
    df = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "i int, n string")
    got = {r["i"]: r["s"] for r in df.select("i", standardize_name_col(F.col("n")).alias("s")).collect()}
    for i, n in enumerate(names):
        expected = standardize_name(n)
        assert got[i] == expected, repr(n)
        # Lower-casing last can add a combining mark (U+0130 becomes "i" and U+0307); apart
        # from that the rule is idempotent.
        if all(ch.isalnum() or ch == "_" for ch in expected):
            assert standardize_name(expected) == expected


txn_rows = st.lists(
    st.tuples(
        st.integers(1, 5),
        st.one_of(st.none(), st.integers(1, 3)),
        st.one_of(st.none(), st.sampled_from([0.0, -0.0, 1.5, -2.0, float("nan")])),
        st.one_of(st.none(), st.sampled_from(["USD", "usd", " USD", "", "EUR"])),
        st.one_of(st.none(), st.sampled_from(["2025-09-01", "2025-09-01T00:00:00Z", "junk", "2025-02-30"])),
    ),
    min_size=0,
    max_size=60,
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=txn_rows, parts=st.integers(1, 5))
@example(rows=[(1, None, -0.0, None, None)], parts=1)
def test_dedup_is_idempotent_and_partition_free(spark, rows, parts):
    ddl = "transaction_id bigint, user_id bigint, amount double, currency string, txn_time string"
    df = spark.createDataFrame(rows, ddl)
    once = dedup_rows(clean_transactions(df))
    spread = dedup_rows(clean_transactions(df.repartition(parts)))
    twice = dedup_rows(once)
    key = sorted(map(repr, once.collect()))
    assert key == sorted(map(repr, spread.collect())) == sorted(map(repr, twice.collect()))
    expected = {(t, u, None if a is None or a != a else a + 0.0, c, python_iso_utc(tt)) for t, u, a, c, tt in rows}
    assert len(key) == len(expected)


csv_fields = st.lists(
    st.lists(st.text(alphabet=st.sampled_from(list('ab ,"\n\r;é')), max_size=8), min_size=1, max_size=6),
    min_size=30,
    max_size=60,
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(records=csv_fields)
def test_record_splitting_round_trips_python_csv(spark, records):
    import csv
    import io

    from daybatch.functions.csvtext import quote_parity, split_record

    texts = []
    for fields in records:
        buf = io.StringIO()
        csv.writer(buf, lineterminator="").writerow(fields)
        texts.append(buf.getvalue())
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r["i"]: (r["f"], r["q"]) for r in df.select("i", split_record(F.col("t")).alias("f"),
                                                       quote_parity(F.col("t")).alias("q")).collect()}
    for i, fields in enumerate(records):
        assert got[i][0] == fields, repr(texts[i])
        assert got[i][1] == 0
