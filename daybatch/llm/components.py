"""Connected components of a link table, by repeated re-linking to smallest neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from daybatch.llm.tables import staged


def _lowest(edges: DataFrame) -> DataFrame:
    """Each node's smallest neighbour or itself, whichever is smaller."""
    return edges.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; the component is named by
    its smallest node.  Nulls and self-links are ignored, repeated links count once.

    Every round links each node's larger neighbours to its smallest one, then does the same
    among the smaller neighbours, until each component is a star around its smallest node.
    The number of rounds grows with the logarithm of the component size.  Each round is
    written to shared storage, so plans stay short and a lost executor costs one round."""
    edges = staged(links.where("a <> b").select("a", "b").distinct(), "links")
    state = None
    while True:
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = both.where("b > a").join(_lowest(both), "a")
        large = larger.select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        small = large.join(_lowest(large), "a").select(F.explode(F.array(
            F.struct(F.col("b").alias("a"), F.col("low").alias("b")),
            F.struct(F.col("a"), F.col("low").alias("b")),
        )).alias("e")).select("e.*").where("a <> b").distinct()
        edges = staged(small, "stars")
        found = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if found == state:
            break
        state = found
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(edges.select(F.col("b"), F.col("b")).distinct())
