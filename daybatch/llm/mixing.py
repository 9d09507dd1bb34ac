"""Interleaving sources so that every stretch of the output holds their target weights.

The documents of each source are cut into blocks of equal length.  Block ``j`` of a source
with weight ``w`` is released at slot ``floor(j / w)`` and due by slot ``ceil((j + 1) / w)``.
Filling each slot with the released block that is due first keeps every source within one
block of its weight at any point (Pfair scheduling), however long the mix lasts.

Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from daybatch.llm.tables import staged, text_table
from daybatch.operators.enrich import size_checked_broadcast

BLOCK_CHARS = 100_000
# Slots that are filled before their order is put away.
STRETCH = 1_000
# Sources are mixed by weight, so there must be few; a larger number is an error.
MAX_SOURCES = 10_000
# Blocks of a source whose documents one task puts in order.
CHUNK_BLOCKS = 16


def source_weights(docs: DataFrame) -> DataFrame:
    """``source, weight``: the square root of each source's share of the text, so that small
    sources are seen more and a source that dominates the corpus less."""
    size = F.sum(F.coalesce(F.length("text"), F.lit(0)) + F.lit(1))
    return docs.groupBy(F.coalesce("source", F.lit("")).alias("source")).agg(F.sqrt(size).alias("weight"))


def block_schedule(weights: DataFrame, length: int) -> DataFrame:
    """``source, share, number, slots``: which of the first ``length`` slots hold the blocks of
    each source, its share of the weights and its number among the sources."""
    total = weights.agg(F.sum("weight").alias("total"))
    shares = weights.where("weight > 0").crossJoin(F.broadcast(total)).select(
        "source", (F.col("weight") / F.col("total")).alias("share")
    )
    whole = shares.agg(F.sort_array(F.collect_list(F.struct("source", "share"))).alias("sources"))

    def place(done: Column, slot: Column) -> Column:
        def window(source: Column, i: Column) -> Column:
            block = F.get(done["next"], i)
            early = F.floor(block / source["share"]) > slot
            return F.struct(early.alias("early"), F.ceil((block + 1) / source["share"]).alias("due"), i.alias("i"))

        first = F.array_min(F.transform("sources", window))["i"]
        # The chosen source is read off the end of ``order``, so it is worked out once.
        return F.transform(F.array(first), lambda chosen: F.struct(
            F.transform(done["next"], lambda n, i: n + (i == chosen).cast("long")).alias("next"),
            F.concat(done["order"], F.array(chosen)).alias("order"),
        ))[0]

    def stretch(done: Column, begin: Column) -> Column:
        """The next slots, begun with what each source had before."""
        slots = F.sequence(begin, F.least(begin + STRETCH, F.lit(length).cast("long")) - 1)
        start = F.struct(done["next"].alias("next"), F.array().cast("array<int>").alias("order"))
        return F.transform(F.array(F.aggregate(slots, start, place)), lambda filled: F.struct(
            filled["next"].alias("next"), F.concat(done["orders"], F.array(filled["order"])).alias("orders")
        ))[0]

    start = F.struct(
        F.transform("sources", lambda s: F.lit(0).cast("long")).alias("next"),
        F.array().cast("array<array<int>>").alias("orders"),
    )
    begins = F.sequence(F.lit(0).cast("long"), F.lit(max(length, 1) - 1).cast("long"), F.lit(STRETCH).cast("long"))
    orders = F.aggregate(begins, start, stretch, lambda done: F.flatten(done["orders"]))
    placed = whole.where(F.size("sources") > 0).select("sources", F.posexplode(orders).alias("slot", "i"))
    slots = placed.groupBy("i").agg(F.sort_array(F.collect_list("slot")).alias("slots"))
    return whole.select(F.posexplode("sources").alias("number", "s")).join(slots, F.col("number") == F.col("i"), "left").select(
        "s.source", "s.share", "number", F.coalesce("slots", F.array().cast("array<int>")).alias("slots")
    )


def _sized(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` with its source, its size and its place in the order of the source.

    The place is drawn from the number of the row too, so that copies of one row spread out."""
    place = F.shiftrightunsigned(F.xxhash64("doc_id", F.monotonically_increasing_id()), 1)
    return docs.select(
        F.struct("*").alias("row"),
        F.coalesce("source", F.lit("")).alias("source"),
        (F.coalesce(F.length("text"), F.lit(0)).cast("long") + 1).alias("size"),
        place.alias("place"),
    )


def _chunk(total: Column, block_chars: int) -> Column:
    """The chunk of a place, counted from the first place of the source."""
    chunks = F.ceil(total / (CHUNK_BLOCKS * block_chars))
    return F.shiftright(F.shiftright("place", 32) * chunks, 31)


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``docs`` in mixed order, with ``mix_slot`` and ``at_target``.

    ``docs`` has ``doc_id``, ``text`` and ``source``; ``weights(source, weight)`` defaults to
    :func:`source_weights`.  Every row is kept: once a source runs out, the others go on in
    proportion to their weights, and ``at_target`` is false from there.  A null source is
    a source of its own, sources without a weight are an error, and null texts count as
    empty.  Within a source the order is by hash; a document longer than a block takes the
    slot of the block it begins in.  Repeated rows are all kept, and other columns may have
    any name.

    ``docs`` is read twice: blocks are laid out on sizes alone, then each text is moved once,
    to its slot.  Pass a stored table: if the second read gives the rows in another order,
    none is lost, but blocks differ in size by chance."""
    rows = staged(_sized(docs).drop("row"), "document-sizes")
    weights = source_weights(docs) if weights is None else weights
    weights = staged(weights.select("source", F.col("weight").cast("double").alias("weight")), "source-weights")
    totals = staged(rows.groupBy("source").agg(F.sum("size").alias("total")), "source-sizes")
    if totals.count() > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources: group them before mixing")
    missing = totals.join(weights.where("weight > 0"), "source", "left_anti").limit(1).collect()
    if missing:
        raise ValueError(f"no weight for source {missing[0]['source']!r}")

    # Until the first source runs out, slots are filled one after another.
    share = F.col("weight") / F.lit(weights.agg(F.sum("weight")).first()[0])
    ends = totals.join(weights, "source").agg(F.min(F.ceil((F.ceil(F.col("total") / block_chars) + 1) / share)))
    length = int(ends.first()[0] or 1)
    schedule = staged(block_schedule(weights, length), "block-schedule")
    n_sources = schedule.count()
    slots = schedule.select("source", F.posexplode("slots").alias("block", "slot"))
    # Blocks after the scheduled ones follow at the pace of their source.
    later = length + F.floor((F.col("block") + 0.5) / F.col("share")) * n_sources + F.col("number")
    sources = F.broadcast(totals.join(schedule.drop("slots"), "source"))
    slot = F.coalesce(F.col("slot").cast("long"), later.cast("long"))
    past_end = sources.withColumn("block", F.ceil(F.col("total") / block_chars))
    full = past_end.join(slots, ["source", "block"], "left").agg(F.min(slot)).first()[0]

    chunked = rows.join(sources, "source").withColumn("chunk", _chunk(F.col("total"), block_chars))
    before = Window.partitionBy("source").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = chunked.groupBy("source", "chunk").agg(F.sum("size").alias("sum")).select(
        "source", "chunk", F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("offset")
    )
    within = Window.partitionBy("source", "chunk").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    begin = F.col("offset") + F.col("end") - F.col("size")
    blocks = (
        chunked.withColumn("end", F.sum("size").over(within)).join(offsets, ["source", "chunk"])
        .groupBy("source", "chunk", "share", "number", F.floor(begin / block_chars).alias("block"))
        .agg(F.min("place").alias("first"))
    )
    # Where the blocks of each chunk begin: a few entries for every 1.6 million characters.
    layout = staged(
        blocks.join(slots, ["source", "block"], "left").groupBy("source", "chunk")
        .agg(F.sort_array(F.collect_list(F.struct("first", slot.alias("slot")))).alias("blocks")), "block-layout"
    )
    begun = F.array_max(F.transform("blocks", lambda b: F.when(b["first"] <= F.col("place"), b["slot"])))
    return (
        _sized(docs).join(sources.select("source", "total"), "source")
        .withColumn("chunk", _chunk(F.col("total"), block_chars))
        .join(size_checked_broadcast(layout), ["source", "chunk"], "left")
        .select("row", "place", F.coalesce(begun, F.get("blocks", F.lit(0))["slot"], F.lit(0)).alias("slot"))
        .orderBy("slot", "place")
        .select("row.*", F.col("slot").alias("mix_slot"), (F.col("slot") < F.lit(full)).alias("at_target"))
    )


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training order of the whole corpus, as document ids with their slots."""
    docs = text_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return mix_sources(docs).select("doc_id", "source", F.length("text").alias("n_chars"), "mix_slot", "at_target")
