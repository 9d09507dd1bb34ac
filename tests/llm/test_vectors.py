"""Vector search, hard negatives and clusters against plain versions that compare everything."""

from __future__ import annotations

import random
from math import floor, isfinite

from pyspark.sql import functions as F

from daybatch.llm.hard_negatives import hard_negatives
from daybatch.llm.sharded_lloyd import centroid_clusters, hashed_seeds
from daybatch.llm.top_matches import top_matches
from daybatch.llm.vectors import whole_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, score int, components string, slot string"


def vectors(n: int = 400, size: int = 6, seed: int = 1) -> list[tuple]:
    """Coarse components, so that many scores tie; then unusable, short, repeated and extreme rows."""
    rng = random.Random(seed)
    rows = [(i, [rng.randint(-4, 4) / 4 for _ in range(size)], rng.randrange(3)) for i in range(n)]
    odd = [None, [], [None] * size, [float("nan")] * size, [float("inf")] * size, [0.5], [0.25] * (size + 2), [1e4] * size]
    rows += [(n + i, v, 1) for i, v in enumerate(odd)] + [(None, [1.0] * size, 1), (n + 20, [0.5] * size, None)]
    return [(*row, 1, "x", None) for row in rows + rows[:5]]


def usable(rows: list[tuple], scale: int) -> dict[int, tuple[list[int], int]]:
    kept = {}
    for i, v, label, *_ in rows:
        if i is not None and v is not None and all(x is not None and isfinite(x) for x in v):
            kept[i] = [floor(scale * x) for x in v], label
    return kept


def product(a: list[int], b: list[int]) -> int:
    return sum(x * y for x, y in zip(a, b))


def ranked(anchor: int, among: dict, of: dict) -> list[tuple[int, int]]:
    return sorted((-product(of[anchor][0], v), i) for i, (v, _) in among.items() if i != anchor)


def test_top_matches(spark):
    rows = vectors()
    known = usable(rows, 8)
    whole = whole_vectors(spark.createDataFrame(rows, SCHEMA), 8).cache()
    queries = whole.where("vec_id % 10 = 0 or vec_id > 400")
    found = {tuple(r) for r in top_matches(queries, whole, 7).collect()}
    assert found == {
        (q, place + 1, i, -score)
        for q in known if q % 10 == 0 or q > 400
        for place, (score, i) in enumerate(ranked(q, known, known)[:7])
    }


def test_fewer_rows_than_wanted(spark):
    whole = whole_vectors(spark.createDataFrame([(1, [1.0]), (2, [0.5])], "vec_id long, embedding array<double>"), 2)
    assert [tuple(r) for r in top_matches(whole, whole, 5).orderBy("query_id").collect()] == [(1, 1, 2, 2), (2, 1, 1, 2)]


def test_hard_negatives(spark):
    rows = vectors()
    known = {i: v for i, v in usable(rows, 8).items() if v[1] is not None}
    df = spark.createDataFrame(rows, SCHEMA)
    found = {tuple(r) for r in hard_negatives(df, df.where("vec_id % 9 = 0"), 4, 3, (20, 80), scale=8).collect()}
    expected = set()
    for anchor, (_, label) in known.items():
        if anchor % 9:
            continue
        positives = ranked(anchor, {i: v for i, v in known.items() if v[1] == label}, known)[:4]
        others = ranked(anchor, {i: v for i, v in known.items() if v[1] != label}, known)
        for p, positive in positives:
            near = [(s, i) for s, i in others if 20 * -p <= 100 * -s <= 80 * -p][:3]
            expected |= {(anchor, positive, place + 1, i, -p, -s) for place, (s, i) in enumerate(near)}
    assert found == expected and len(expected) > 100


def test_clusters(spark):
    rows = [row for row in vectors(size=5) if row[1] is not None and len(row[1]) == 5]
    known = {i: v for i, (v, _) in usable(rows, 8).items()}
    whole = whole_vectors(spark.createDataFrame(rows, SCHEMA), 8).cache()
    seeds = hashed_seeds(whole, 6).cache()
    centres = [r.components for r in seeds.orderBy("cluster").collect()]
    clusters, final = centroid_clusters(whole, seeds, rounds=4, width=2)

    def nearest(v):
        return min((sum((x - y) ** 2 for x, y in zip(v, c)), k) for k, c in enumerate(centres))

    for _ in range(4):
        members = {}
        for v in known.values():
            members.setdefault(nearest(v)[1], []).append(v)
        for k, own in members.items():
            centres[k] = [sum(x) // len(own) for x in zip(*own)]
    assert {tuple(r) for r in clusters.collect()} == {(i, nearest(v)[1], nearest(v)[0]) for i, v in known.items()}
    assert [r.centroid for r in final.orderBy("cluster").collect()] == centres


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    whole = whole_vectors(none, 8)
    assert top_matches(whole, whole, 3).count() == 0
    assert hard_negatives(none, none).count() == 0
    clusters, centroids = centroid_clusters(whole, hashed_seeds(whole))
    assert clusters.count() == centroids.count() == 0


def test_a_row_repeated_very_often_counts_once(spark):
    rows = spark.range(20_000).select(
        F.when(F.col("id") < 19_900, 7).otherwise(F.col("id")).alias("vec_id"), F.array(F.lit(0.5)).alias("embedding")
    )
    assert whole_vectors(rows, 2).count() == 101
