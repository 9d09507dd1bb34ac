import re
from collections import Counter

import pytest
from daybatch.llm import quality
from pyspark.sql import functions as F
from rows import empty_documents, odd_documents, words


def statistics(text):
    text = text or ""
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(found, found[1:], found[2:]))
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    repeated = {j for i in range(len(found) - 2) if windows[tuple(found[i : i + 3])] > 1 for j in (i, i + 1, i + 2)}
    return len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_statistics(spark):
    texts = ["a a a a", "a b c x a b c\na b c", "l1\nl1\n \n\nl1\r\nl2 <&> #", " ".join(words(300, 2, 6)), "x" * 5000]
    docs = odd_documents(spark, texts)
    names = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    for row in quality.text_statistics(docs).collect():
        assert tuple(row[n] for n in names) == statistics(row["text"]), row["doc_id"]


@pytest.mark.parametrize(("rejected", "good", "rate"), [(0, 500, 0.01), (3, 1000, 0.01), (9, 1000, 0.01), (12, 1000, 0.01)])
def test_binomial_tail_is_exact(spark, rejected, good, rate):
    from math import comb

    exact = sum(comb(good, i) * rate**i * (1 - rate) ** (good - i) for i in range(rejected + 1))
    row = spark.range(1).select(F.lit(rejected).cast("long").alias("k"), F.lit(good).cast("long").alias("n"))
    got = row.select(quality._binomial_tail(F.col("k"), F.col("n"), rate)).first()[0]
    assert got == pytest.approx(exact if rejected < good * rate else 1.0)


def test_cutoffs_spare_good_documents_and_need_evidence(spark):
    """Good texts hold up to 4 % symbols, bad ones 30 %; a second language has few labels."""
    good, bad = " ".join(words(60, 1)), " ".join(f"{w}***" for w in words(60, 2))
    rows = [(i, bad if i % 4 == 0 else f"{good} {i}" + " *" * (i % 3), "en" if i < 4000 else "fr") for i in range(4040)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = docs.select("doc_id", (F.col("doc_id") % 4 != 0).cast("int").alias("quality"))
    got = quality.quality_verdicts(quality.text_statistics(docs), labels).select("lang", "doc_id", "kept").collect()
    kept = {lang: {r["doc_id"] % 4 != 0: 0 for r in got} for lang in ("en", "fr")}
    for r in got:
        kept[r["lang"]][r["doc_id"] % 4 != 0] += r["kept"]
    assert kept == {"en": {True: 3000, False: 0}, "fr": {True: 30, False: 10}}


def test_columns_with_the_names_of_the_work_stay(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    docs = spark.createDataFrame([(1, "few words", "en", "x", 7)], "doc_id long, text string, lang string, stratum string, n_words int")
    got = quality.quality_verdicts(quality.text_statistics(docs, keep_row=True), labels).first()
    assert got["n_words"] == 2 and got["row"].asDict() == {"doc_id": 1, "lang": "en", "stratum": "x", "n_words": 7}
    assert quality.quality_verdicts(quality.text_statistics(docs), labels).first()["stratum"] == "x"


def test_odd_rows_and_empty_tables(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    docs = odd_documents(spark)
    got = quality.quality_verdicts(quality.text_statistics(docs), labels)
    assert got.count() == docs.count() and got.where("kept").count() == 1
    assert quality.quality_verdicts(quality.text_statistics(empty_documents(spark)), labels).collect() == []
