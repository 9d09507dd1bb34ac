"""Chat logs as training texts, without the snapshots that longer logs contain.

A chat service logs a conversation again after every turn, so most logs are the beginning of
a longer one.  A rolling hash over the turns names every prefix of every conversation.  A
conversation whose whole hash is a proper prefix of another one is a snapshot and is dropped,
and of equal conversations one remains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from daybatch.llm.tables import staged, text_table

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """``turns`` with ``place``, the turn's position in its conversation, and ``prefix_a`` and
    ``prefix_b``, a 128-bit hash of all turns up to it."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    said = "place", F.coalesce("role", F.lit("")), F.col("text").isNull(), F.coalesce("text", F.lit(""))
    return turns.withColumn("place", F.row_number().over(order)).withColumns({
        "prefix_a": F.bit_xor(F.xxhash64(F.lit("a"), *said)).over(so_far),
        "prefix_b": F.bit_xor(F.xxhash64(F.lit("b"), *said)).over(so_far),
    })


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """The turns of the conversations that no other one continues, in ``place`` order.

    ``turns`` has ``conv_id, turn, role, text``.  Repeated rows count once, and turns of equal
    number are ordered by role and text.  Turns without ``conv_id`` form one conversation; null
    texts differ from empty ones.  Of equal conversations, the smallest id remains."""
    columns = "conv_id", "turn", "role", "text"
    hashed = prefix_hashes(turns.select(*columns).distinct())
    prefixes = staged(hashed.select("conv_id", "place", "prefix_a", "prefix_b"), "turn-prefixes")
    last = Window.partitionBy("conv_id").orderBy(F.desc("place"))
    whole = prefixes.withColumn("back", F.row_number().over(last))
    # Each distinct prefix once, however many conversations begin with it: whether one goes on
    # after it, and the smallest conversation that ends with it.
    ends = whole.groupBy("prefix_a", "prefix_b").agg(
        F.bool_or(F.col("back") > 1).alias("continued"),
        F.min(F.when(F.col("back") == 1, F.struct("conv_id"))).alias("first"),
    )
    kept = staged(ends.where("not continued and first is not null").select("first.conv_id"), "maximal-conversations")
    return hashed.join(
        kept.withColumnRenamed("conv_id", "kept_id"), F.col("conv_id").eqNullSafe(F.col("kept_id")), "left_semi"
    )


def render_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, n_turns, text``: each maximal conversation as one text with turn marks."""
    text = F.concat(
        F.lit(TURN_START), F.coalesce("role", F.lit("unknown")), F.lit("\n"), F.coalesce("text", F.lit("")),
        F.lit(TURN_END), F.lit("\n"),
    )
    rendered = maximal_conversations(turns).select("conv_id", "place", text.alias("text"))
    return rendered.groupBy("conv_id").agg(
        F.count("*").alias("n_turns"),
        F.sort_array(F.collect_list(F.struct("place", "text"))).alias("turns"),
    ).select("conv_id", "n_turns", F.array_join("turns.text", "").alias("text"))


def chat_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged conversation that no longer log contains, ready for training."""
    return render_conversations(text_table(spark, tables_dir, "conversations"))
