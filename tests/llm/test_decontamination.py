import re

import pytest
from daybatch.llm.decontamination import benchmark_hits, benchmark_report
from rows import empty_documents, odd_documents, words


def benchmark(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string, items string")


def test_spans_items_and_short_items(spark):
    item = words(14, 1)
    texts = [
        "Before, " + " -- ".join(item).upper() + "! after",
        " ".join(item[:9]),
        "x " + " ".join(item[2:12]) + " y short answer",
        "a short-answer here: shorter answer",
    ]
    items = benchmark(spark, [(7, " ".join(item), ""), (70, "Short answer?", ""), (8, None, ""), (9, "...", ""), (None, "no id", "")])
    docs = odd_documents(spark, texts)
    for limit in (2_000_000, 5):
        hits = benchmark_hits(docs, items, automaton_words=limit)
        got = {r["doc_id"]: r for r in hits.collect()}
        assert [tuple(s) for s in got[0]["word_spans"]] == [(1, 14)]
        first, last = got[0]["char_spans"][0]
        assert texts[0][first:last] == " -- ".join(item).upper()
        assert got[1]["word_spans"] == []
        assert [tuple(s) for s in got[2]["word_spans"]] == [(1, 10), (12, 13)]
        assert got[2]["items"] == ["7", "70"]
        assert [tuple(s) for s in got[3]["word_spans"]] == [(1, 2)]
        assert hits.count() == docs.count()
        assert [tuple(s) for s in got[None]["word_spans"]] == [(0, 1)] and got[None]["items"] == []


def test_whole_rows_pass_through(spark):
    docs = odd_documents(spark, ["text"])
    hits = benchmark_hits(docs, benchmark(spark, [(1, "nothing of this", "")]), keep_row=True)
    back = hits.select("text", "row.*").select(*docs.columns)
    assert sorted(map(str, back.collect())) == sorted(map(str, docs.collect()))


def test_empty_tables(spark):
    none = benchmark(spark, [])
    assert benchmark_report(empty_documents(spark), none).collect() == []
    assert not any(r["contaminated"] for r in benchmark_report(odd_documents(spark), none).collect())


@pytest.mark.parametrize("limit", [200_000, 900])
def test_equals_a_search_for_every_window(spark, limit):
    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    items = {str(i): " ".join(words(3 + i * 2, i, 3 if i % 2 else 300)) + "?É"[i % 2] for i in range(40)}
    texts = [" ".join(words(200, 100 + i, 3)) for i in range(10)]
    texts += [" ".join(words(20, i)) + f", {items[str(i)].upper()} -- {items[str(39 - i)][9:]}" for i in range(40)]
    docs = odd_documents(spark, texts)
    report = benchmark_hits(docs, benchmark(spark, [(int(i), text, "") for i, text in items.items()]), automaton_words=limit)
    got = {r["doc_id"]: r for r in report.collect()}
    for i, text in enumerate(texts):
        own, hit, found = split(text), set(), set()
        for item, passage in items.items():
            passage = split(passage)
            for k in range(max(1, len(passage) - 9)):
                window = passage[k : k + 10]
                for at in range(len(own) - len(window) + 1):
                    if own[at : at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        found.add(item)
        spans = [n for s in got[i]["word_spans"] for n in range(s["first"], s["last"] + 1)]
        assert (got[i]["n_words"], spans, got[i]["items"]) == (len(own), sorted(hit), sorted(found))
