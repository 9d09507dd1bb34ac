import random
from itertools import combinations

import numpy as np

from daybatch.llm.components import connected_components
from daybatch.llm.ngram_join import _close_pairs, parity_sketch, similarity_classes
from rows import empty_documents, odd_documents, words


def shingles(text):
    found = (text or "").encode().lower().split()
    return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def classes(rows):
    """Every pair compared."""
    sets = {r["doc_id"]: shingles(r["text"]) for r in rows if r["doc_id"] is not None}
    label = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 80 * len(sets[a] | sets[b]):
            old, new = max(label[a], label[b]), min(label[a], label[b])
            label = {i: new if x == old else x for i, x in label.items()}
    return {i: (len(sets[i]), label[i]) for i in sets}


def test_same_classes_as_comparing_every_pair(spark):
    rng = random.Random(3)
    texts = []
    for size in (4, 6, 8, 9, 10, 12, 13, 16, 20, 40, 150):
        base = words(size + 4, size)
        for changes in (0, 0, 1, 1, 1, 2, 3, 5, 9):
            copy = list(base)
            for _ in range(changes):
                at = rng.randrange(len(copy))
                copy[at : at + 1] = rng.choice([[], ["new"], [copy[at], f"x{rng.random()}"]])
            texts.append(" ".join(copy))
        texts += [" ".join(base[1:]), " ".join([*base, "end"]), " ".join(base).upper()]
    docs = odd_documents(spark, texts)
    got = similarity_classes(docs).collect()
    assert len(got) == docs.count()
    assert {r[0]: (r[1], r[2]) for r in got if r[0] is not None} == classes(docs.collect())
    assert [r["component_id"] for r in got if r["doc_id"] is None] == [None]


def test_empty_table(spark):
    assert similarity_classes(empty_documents(spark)).collect() == []


def test_components_of_a_long_chain_a_star_and_a_self_link(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(7, 7), (500, 500), (1, 0)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 130)}


def test_sketches_never_differ_more_than_their_sets():
    rng = np.random.default_rng(5)
    for size in (1, 9, 200, 5000):
        a = np.unique(rng.integers(0, 2**63, size, dtype=np.uint64))
        b = np.concatenate((a[size // 4 :], rng.integers(0, 2**63, size // 5, dtype=np.uint64)))
        band = size.bit_length() - 1
        bits = sum(int(x).bit_count() for x in (parity_sketch(a, band) ^ parity_sketch(b, band)).view(np.uint64))
        assert 0 <= bits <= len(np.setxor1d(a, b))


def test_sets_with_many_common_entries_are_paired_once(spark):
    """Sets 1 and 2 share 300 entries, each with another third set; 1 and 3 share only a small one."""
    members = [(e, s) for e in range(300) for s in (1, 2, 1000 + e)] + [(500, 1), (500, 3)]
    members += [(600 + e, s) for e in range(50) for s in (3, *range(2000, 2004))]
    open_ = spark.createDataFrame([(e, 9, s, s) for e, s in members], "entry long, band int, set_key long, component long")
    sketches = open_.select("set_key", "band").distinct().selectExpr("*", "600L as size", "array(if(set_key < 1000, 0L, set_key)) as sketch")
    pairs = [tuple(r) for r in _close_pairs(open_, sketches).where("b < 1000").collect()]
    assert sorted(pairs) == [(1, 2), (1, 3)]
