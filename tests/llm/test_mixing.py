from collections import defaultdict

import pytest
from daybatch.llm.mixing import block_schedule, mix_sources
from rows import empty_documents, odd_documents


@pytest.mark.parametrize("weights, length", [
    ({"a": 0.36, "b": 0.21, "c": 0.21, "d": 0.129, "e": 0.05, "f": 0.04, "g": 0.001}, 20_000),
    ({"large": 0.01} | {f"s{i}": 0.99 / 1500 for i in range(1500)}, 2_500),
])
def test_every_prefix_is_within_one_block_of_the_weights(spark, weights, length):
    rows = block_schedule(spark.createDataFrame(list(weights.items()), "source string, weight double"), length).collect()
    assert sorted(s for r in rows for s in r["slots"]) == list(range(length))
    assert {r["source"] for r in rows} == set(weights)
    for row in rows:
        share, slots = weights[row["source"]], row["slots"]
        # The count is furthest from the weight just before and just after a block.
        assert all(share * slot - i < 1 + 1e-6 and i + 1 - share * (slot + 1) < 1 + 1e-6 for i, slot in enumerate(slots))
        assert abs(len(slots) - share * length) < 1 + 1e-6


def test_all_rows_stay_and_blocks_follow_the_schedule(spark):
    rows = [(i, "x" * 99, "hot" if i % 3 else f"s{i % 4}") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    weights = spark.createDataFrame([("hot", 2.0), *[(f"s{i}", 1.0) for i in range(4)]], "source string, weight double")
    got = mix_sources(docs, weights, block_chars=1000).collect()
    assert sorted(r["doc_id"] for r in got) == list(range(3000))
    assert [r["mix_slot"] for r in got] == sorted(r["mix_slot"] for r in got)
    owner, full = {}, max(r["mix_slot"] for r in got if r["at_target"])
    chars = defaultdict(int)
    for r in got:
        assert owner.setdefault(r["mix_slot"], r["source"]) == r["source"]
        if r["at_target"]:
            chars[r["source"]] += 1
    assert chars["hot"] / sum(chars.values()) == pytest.approx(1 / 3, abs=0.02) and full > 100


def test_odd_rows_missing_weight_and_empty_table(spark):
    docs = odd_documents(spark)
    got = mix_sources(docs)
    assert got.columns == [*docs.columns, "mix_slot", "at_target"]
    assert sorted(map(str, got.select(docs.columns).collect())) == sorted(map(str, docs.collect()))
    with pytest.raises(ValueError, match="no weight"):
        mix_sources(docs, spark.createDataFrame([("a", 1.0)], "source string, weight double"))
    assert mix_sources(empty_documents(spark)).collect() == []


def test_blocks_are_even_for_copies_of_one_row_and_clashing_names(spark, out_dir):
    """A third of all rows are the same row, and other columns have names used in the work."""
    rows = [(7 if i % 3 == 0 else i, "x" * 99, "ab"[i % 2], 0.5, 3, "c") for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, share double, slot int, chunk string")
    docs.repartition(5).write.parquet(out_dir)
    got = mix_sources(spark.read.parquet(out_dir), block_chars=2000)
    assert got.columns == [*docs.columns, "mix_slot", "at_target"]
    assert sorted(map(tuple, got.select(docs.columns).collect())) == sorted(rows)
    sizes = [r["count"] for r in got.groupBy("mix_slot").count().collect()]
    assert max(sizes) <= 20 and len(sizes) == 300
