"""Near duplicates by word shingles: an exact Jaccard similarity join.

Two sets with a similarity of at least 0.8 differ in few elements: a set of ``n`` shingles
differs from any partner in at most ``n / 4``.  The universe of shingles is partitioned by
hash into segments, more of them the larger the sets.  By the pigeonhole principle, two
partners must agree on whole segments, and each set indexes only as many segments as the
bound demands:

* Sets of up to 8 shingles form one segment.  They are indexed with their one-deletion
  neighbourhood, which finds every partner and nothing else.
* Larger sets index their ``n / 4 + 1`` cheapest segments.  A segment costs what its rarest
  shingle costs, by a table of counts over all documents, so passages that many documents
  share are indexed last.  All sets order segments alike, so partners share an indexed one.

Index entries with the same members propose the same pairs, so one of them stands for all.
Two sets that share many entries are paired in one of them.  Candidates whose parity sketches
prove them too different are skipped; all others are verified on the whole shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from daybatch.llm.components import connected_components
from daybatch.llm.shingles import mix, set_key, shingle_set
from daybatch.llm.tables import short_lived_tables, staged, text_table

# Shingle counts are kept in a table of this many cells, whatever the size of the corpus.
COST_CELLS = 1 << 17
SMALL_SET = 8
LEAST_SEGMENTS = 32
# A parity sketch has this many bits for every shingle of the smallest sets of its size band,
# and at least this many 64-bit numbers.
SKETCH_BITS = 2
LEAST_SKETCH = 8
BAND_BITS = np.uint64(6)
# Two sets are compared in an entry that is among so many largest ones of both, if there is any.
MEETING_ENTRIES = 32
# Members of an entry are summed up in numbers below this one; the sums cannot overflow.
MEMBER_HASH = 1 << 36
# Distinct sets remembered by one task, to index exact copies once.
REMEMBERED_SETS = 1_000_000


def similar(inter: int, size_a: int, size_b: int) -> bool:
    return 100 * inter >= 80 * (size_a + size_b - inter)


def _profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per document with the size and key of its set, then the task's shingle counts."""
    cells, seen = np.zeros(COST_CELLS, np.int64), set()
    for batch in batches:
        sizes, keys = [], []
        for text in batch.column(1).cast(pa.binary()):
            found = shingle_set(text.as_py())
            key = set_key(found)
            sizes.append(len(found))
            keys.append(key)
            if key not in seen and len(seen) < REMEMBERED_SETS:
                seen.add(key)
                np.add.at(cells, (found % np.uint64(COST_CELLS)).astype(np.int64), 1)
        none = pa.nulls(len(sizes), pa.int32())
        yield pa.record_batch(
            [batch.column(0).cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), none],
            ["doc_id", "n_shingles", "set_key", "cell"],
        )
    used = np.flatnonzero(cells)
    yield pa.record_batch(
        [pa.nulls(len(used), pa.int64()), pa.array(cells[used]), pa.nulls(len(used), pa.int64()), pa.array(used, pa.int32())],
        ["doc_id", "n_shingles", "set_key", "cell"],
    )


def _salted(name: int) -> np.uint64:
    return mix(np.array([name], np.uint64))[0]


def _segments(shingles: np.ndarray, band: int, costs: np.ndarray) -> np.ndarray:
    """The indexed segments of a set within the size band ``[2**band, 2**(band + 1))``."""
    count = max(LEAST_SEGMENTS, 1 << band)
    place = (shingles >> np.uint64(20)) % np.uint64(count)
    order = np.argsort(place, kind="stable")
    place, ordered = place[order], shingles[order]
    first = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
    names = np.add.reduceat(mix(ordered ^ _salted(band)), first) + mix(place[first])
    cost = np.minimum.reduceat(costs[(ordered % np.uint64(COST_CELLS)).astype(np.int64)], first)
    needed = len(shingles) // 4 + 1
    if needed > len(first):  # empty segments are agreed on too, at the highest cost
        empty = np.setdiff1d(np.arange(count, dtype=np.uint64), place[first])
        names = np.concatenate((names, mix(empty ^ _salted(1000 + band))))
        cost = np.concatenate((cost, np.full(len(empty), np.iinfo(np.int64).max)))
    return names[np.lexsort((names, cost))[:needed]]


def index_entries(shingles: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Names of the index entries under which a set meets all of its partners.  The last bits of
    a name hold the size band of the entry."""
    size, found = len(shingles), {}
    if 4 <= size <= SMALL_SET:
        whole = mix(shingles ^ _salted(0)).sum(dtype=np.uint64)
        found[0] = np.append(whole - mix(shingles ^ _salted(0)), whole)
    if size >= SMALL_SET:
        band = size.bit_length() - 1
        found[band] = _segments(shingles, band, costs)
        # The largest partners of sets in the band below reach 5/4 of its upper end.
        if size > SMALL_SET and size <= (1 << band) * 5 // 4 and band > 3:
            found[band - 1] = _segments(shingles, band - 1, costs)
    named = [(names << BAND_BITS) | np.uint64(band) for band, names in found.items()]
    return np.unique(np.concatenate(named)) if named else np.empty(0, np.uint64)


def _indexer(costs):
    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, seen = costs.value, set()
        for batch in batches:
            names, keys = [], []
            for text in batch.column(1).cast(pa.binary()):
                found = shingle_set(text.as_py())
                key = set_key(found)
                if key in seen:
                    continue
                if len(seen) < REMEMBERED_SETS:
                    seen.add(key)
                own = index_entries(found, table)
                names.append(own)
                keys.append(np.full(len(own), key, np.int64))
            if names:
                yield pa.record_batch([np.concatenate(names).view(np.int64), np.concatenate(keys)], ["entry", "set_key"])

    return entries


def parity_sketch(shingles: np.ndarray, band: int) -> np.ndarray:
    """One bit per cell of the universe: whether the set has an odd number of shingles there.
    Each shingle that only one of two sets has flips one bit, so two sketches differ in at
    most as many bits as their sets differ in shingles.  Larger sets have longer sketches."""
    bits = max(64 * LEAST_SKETCH, SKETCH_BITS << band)
    cells = (shingles >> np.uint64(40)) % np.uint64(bits)
    odd = np.bincount(cells.astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per set and size band of its entries."""
    for batch in batches:
        keys, bands, sizes, rows = [], [], [], []
        for key, text, own in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()), batch.column(2).to_pylist()):
            found = shingle_set(text.as_py())
            for band in own:
                keys.append(key)
                bands.append(band)
                sizes.append(len(found))
                rows.append(parity_sketch(found, band))
        yield pa.record_batch(
            [pa.array(keys, pa.int64()), pa.array(bands, pa.int32()), pa.array(sizes, pa.int64()), pa.array(rows, pa.list_(pa.int64()))],
            ["set_key", "band", "size", "sketch"],
        )


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs whose whole sets are similar enough to be linked."""
    last, left = None, None
    for batch in batches:
        linked = []
        for a, x, y in zip(batch.column(0).to_pylist(), *(batch.column(i).cast(pa.binary()) for i in (2, 3))):
            if a != last:
                last, left = a, shingle_set(x.as_py())
            right = shingle_set(y.as_py())
            inter = len(left) + len(right) - len(np.union1d(left, right))
            linked.append(similar(inter, len(left), len(right)))
        yield batch.select([0, 1]).filter(pa.array(linked, pa.bool_()))


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    left = texts.select(F.col("set_key").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("set_key").alias("b"), F.col("text").alias("text_b"))
    both = pairs.join(right, "b").join(left, "a").select("a", "b", "text_a", "text_b")
    return staged(both.mapInArrow(_linked, "a long, b long"), "verified")


def _cell_counts(profile: DataFrame):
    """The table of shingle counts: at most ``COST_CELLS`` rows reach the driver."""
    rows = profile.where("cell is not null").groupBy("cell").agg(F.sum("n_shingles").alias("n")).toArrow()
    costs = np.zeros(COST_CELLS, np.int64)
    costs[rows["cell"].to_numpy()] = rows["n"].to_numpy()
    return profile.sparkSession.sparkContext.broadcast(costs)


def _distinct_entries(shared: DataFrame) -> DataFrame:
    """``shared`` with one entry for all that have the same members, and their number as
    ``weight``: two long texts with many passages in common meet in one entry, not in hundreds."""
    same = ["band", "members", "sum_1", "sum_2"]
    shared = shared.withColumn("band", F.col("entry").bitwiseAND((1 << int(BAND_BITS)) - 1).cast("int"))
    kept = shared.groupBy(same).agg(F.min("entry").alias("entry"), (F.count("*") / F.col("members")).alias("weight"))
    return shared.drop(*same[1:]).join(kept.select("entry", "weight"), "entry")


def _with_meetings(shared: DataFrame) -> DataFrame:
    """``shared`` with the largest entries of each set in each size band as ``meetings``."""
    sizes = shared.groupBy("entry").agg(F.count("*").alias("members"))
    ranked = F.sort_array(F.collect_list(F.struct("members", "entry")), asc=False)
    largest = F.slice(ranked, 1, MEETING_ENTRIES)["entry"].alias("meetings")
    own = ["set_key", "band"]
    return shared.join(shared.join(sizes, "entry").groupBy(own).agg(largest), own)


def _close_pairs(open_: DataFrame, sketches: DataFrame) -> DataFrame:
    """``a, b`` of different components that share an entry and may be similar by size and sketch.

    Long near copies share hundreds of entries.  They are paired in one of these, or in all if
    none is among the largest of both."""
    open_ = _with_meetings(open_).join(sketches, ["set_key", "band"]).drop("band")
    other = open_.select("entry", *[F.col(c).alias(f"{c}_b") for c in open_.columns if c != "entry"])
    meeting = F.coalesce(F.array_min(F.array_intersect("meetings", "meetings_b")), "entry")
    bits = F.zip_with("sketch", "sketch_b", lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    differing = F.aggregate(bits, F.lit(0), lambda total, more: total + more)
    return (
        open_.join(other, "entry")
        .where("set_key < set_key_b and component <> component_b")
        .where("5 * least(size, size_b) >= 4 * greatest(size, size_b)")
        .where(F.col("entry") == meeting)
        .where(9 * differing <= F.col("size") + F.col("size_b"))
        .select(F.col("set_key").alias("a"), F.col("set_key_b").alias("b"))
    )


def _component_ids(docs: DataFrame, profile: DataFrame, sets: DataFrame) -> DataFrame:
    """``set_key, component_id`` of every distinct set."""
    entries = docs.where("doc_id is not null").mapInArrow(
        _indexer(_cell_counts(profile)), "entry long, set_key long"
    )
    everyone = Window.partitionBy("entry")
    sums = [F.sum(F.pmod(F.xxhash64("set_key", F.lit(i)), F.lit(MEMBER_HASH))).over(everyone).alias(f"sum_{i}") for i in (1, 2)]
    ends = F.min("set_key").over(everyone).alias("low"), F.max("set_key").over(everyone).alias("high")
    shared = entries.select("*", *ends, F.count("*").over(everyone).alias("members"), *sums).where("low < high")
    with short_lived_tables(docs.sparkSession):
        shared = staged(shared.drop("low", "high"), "shared-entries")
        shared = staged(_distinct_entries(shared), "distinct-entries", keep=True)

    keys = shared.select("set_key").distinct().join(sets, "set_key")
    texts = docs.join(keys, "doc_id").select("set_key", "text")
    texts = staged(texts.dropDuplicates(["set_key"]), "candidate-texts")

    # Each entry proposes the member that shares the most entries: of a group of near copies,
    # that is the one with the fewest changes, which the others resemble most.  Of the sets
    # proposed to a member, the one proposed most often comes first.
    known = shared.groupBy("set_key").agg(F.sum("weight").alias("known"))
    leader = F.max(F.struct("known", "set_key")).over(Window.partitionBy("entry"))["set_key"]
    proposed = shared.join(known, "set_key").select("set_key", "weight", leader.alias("b")).where("set_key <> b")
    counts = proposed.groupBy("set_key", "b").agg(F.sum("weight").alias("n"))
    best = counts.groupBy("set_key").agg(F.max_by("b", F.struct("n", "b")).alias("b"))
    links = _verified(best.select(F.col("set_key").alias("a"), "b"), texts)
    groups = staged(connected_components(links), "groups")

    member = shared.join(groups, shared.set_key == groups.node, "left").select(
        "entry", "band", "set_key", F.coalesce("component", "set_key").alias("component")
    )
    mixed = member.groupBy("entry").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y")
    open_ = staged(member.join(mixed.select("entry"), "entry"), "open-entries")
    # Pairs whose sketches differ in too many bits cannot be similar and are never built.
    bands = open_.groupBy("set_key").agg(F.collect_set("band").alias("bands"))
    sketched = texts.join(bands, "set_key").select("set_key", "text", "bands")
    sketches = staged(sketched.mapInArrow(_sketches, "set_key long, band int, size long, sketch array<long>"), "set-sketches")
    rest = _close_pairs(open_, sketches).distinct()
    links = links.union(_verified(rest, texts))
    groups = staged(connected_components(links), "groups")

    named = groups.join(sets, groups.node == sets.set_key).select("set_key", "component", "doc_id")
    lowest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    joined = named.join(lowest, "component").select("set_key", "component_id")
    named = sets.join(joined, "set_key", "left").select("set_key", F.coalesce("component_id", "doc_id").alias("component_id"))
    return staged(named, "component-ids", keep=True)


def similarity_classes(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``docs(doc_id, text)``.

    Documents whose sets of 5-word shingles reach a Jaccard similarity of 0.8 are linked;
    ``component_id`` is the smallest ``doc_id`` reachable by links.  A text of one to four
    words is one shingle.  Null texts and texts without words have no shingles and no links,
    and rows without ``doc_id`` get no component.  Repeated rows are returned as often as
    they come.  Other columns are ignored.

    Exact copies are joined by the key of their set.  Between different sets, each index
    entry first proposes its members to one of them; only members that stay in different
    components are then compared with each other, so a large group of near copies costs
    comparisons in proportion to its size."""
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    schema = "doc_id long, n_shingles long, set_key long, cell int"
    profile = staged(docs.mapInArrow(_profile, schema), "shingle-profile")
    members = profile.where("cell is null").drop("cell")
    sets = staged(
        members.where("n_shingles > 0 and doc_id is not null").groupBy("set_key").agg(F.min("doc_id").alias("doc_id")),
        "shingle-sets",
    )
    with short_lived_tables(docs.sparkSession):
        ids = _component_ids(docs, profile, sets)
    return members.join(ids, "set_key", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))).alias("component_id"),
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document of the corpus."""
    return similarity_classes(text_table(spark, tables_dir, "documents"))
