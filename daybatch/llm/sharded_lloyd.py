"""K-means for wide vectors: Lloyd's rounds on tables sharded by dimension.

Vectors are stored as slices of a few components each.  A column-block task computes the exact
partial squared distances between its slices and the matching slices of the centroids.  The
partial distances of a vector are added over its slices, and the smallest sum names its
cluster.  Every shard then adds up its own slices by cluster and updates its own part of the
centroids.  All arithmetic is on whole numbers, so results don't depend on the order of
addition, and neither vectors nor assignments pass through the driver: it only hands on the
centroids, whose size is the number of clusters times the number of components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from daybatch.llm.tables import staged, text_table
from daybatch.llm.vectors import matrix, whole_vectors

SCALE = 64
COMPONENTS = 64
CLUSTERS = 16
ROUNDS = 3
# Components per slice.
SLICE = 32


def _slices(vectors: DataFrame, width: int) -> DataFrame:
    starts = F.sequence(F.lit(1), F.size("components"), F.lit(width))
    parts = F.transform(starts, lambda at: F.slice("components", at, width))
    return vectors.where(F.size("components") > 0).select("vec_id", F.posexplode(parts).alias("shard", "part"))


def _by_shard(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    shards = batch["shard"].to_numpy()
    for shard in np.unique(shards):
        rows = np.flatnonzero(shards == shard)
        yield int(shard), rows, matrix(batch["part"].take(pa.array(rows)))


def _partial_distances(centroids, width: int):
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = np.zeros((batch.num_rows, len(centroids.value)), np.int64)
            for shard, rows, parts in _by_shard(batch):
                own = centroids.value[:, shard * width : (shard + 1) * width]
                for cluster, centre in enumerate(own):
                    out[rows, cluster] = ((parts - centre) ** 2).sum(axis=1)
            lists = pa.ListArray.from_arrays(np.arange(len(out) + 1, dtype=np.int32) * out.shape[1], out.ravel())
            yield pa.record_batch([batch["vec_id"], lists], ["vec_id", "distances"])

    return measure


def _shard_sums(width: int):
    """Each task's sums and row counts per cluster and component of its slices."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            clusters = batch["cluster"].to_numpy()
            for shard, rows, parts in _by_shard(batch):
                for cluster in np.unique(clusters[rows]):
                    own = parts[clusters[rows] == cluster]
                    total, n = sums.get((shard, cluster), (0, 0))
                    sums[shard, cluster] = total + own.sum(axis=0), n + len(own)
        for (shard, cluster), (total, n) in sums.items():
            place = shard * width + np.arange(len(total))
            yield pa.record_batch(
                [np.full(len(total), cluster, np.int32), place.astype(np.int32), total, np.full(len(total), n)],
                ["cluster", "place", "total", "n"],
            )

    return add


def _assigned(slices: DataFrame, centroids: np.ndarray, width: int) -> DataFrame:
    """``vec_id, cluster, distance`` of the nearest centroid; ties go to the smaller number."""
    sent = slices.sparkSession.sparkContext.broadcast(centroids)
    partial = slices.mapInArrow(_partial_distances(sent, width), "vec_id long, distances array<long>")
    added = F.reduce(
        F.collect_list("distances"),
        F.array_repeat(F.lit(0).cast("long"), len(centroids)),
        lambda total, more: F.zip_with(total, more, lambda x, y: x + y),
    )
    nearest = F.array_min("distances")
    return partial.groupBy("vec_id").agg(added.alias("distances")).select(
        "vec_id", (F.array_position("distances", nearest) - 1).cast("int").alias("cluster"), nearest.alias("distance")
    )


def _updated(slices: DataFrame, assigned: DataFrame, centroids: np.ndarray, width: int) -> np.ndarray:
    """The mean of each cluster, rounded down; a cluster without vectors keeps its centroid."""
    own = slices.join(assigned.select("vec_id", "cluster"), "vec_id").select("cluster", "shard", "part")
    sums = own.mapInArrow(_shard_sums(width), "cluster int, place int, total long, n long")
    means = sums.groupBy("cluster", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).toArrow()
    out = centroids.copy()
    out[means["cluster"].to_numpy(), means["place"].to_numpy()] = means["total"].to_numpy() // means["n"].to_numpy()
    return out


def centroid_clusters(
    vectors: DataFrame, seeds: DataFrame, rounds: int = ROUNDS, width: int = SLICE
) -> tuple[DataFrame, DataFrame]:
    """``(vec_id, cluster, distance)`` of every vector, and ``(cluster, centroid)``.

    ``vectors`` has a unique ``vec_id`` and whole-number ``components``, as many in every row.
    ``seeds(cluster, components)`` holds the first centroids, numbered from 0 on.  Distances are
    squared Euclidean ones; ties go to the smaller number.  An empty table has no seeds and no
    clusters.  Squared distances must fit 64 bits."""
    spark = vectors.sparkSession
    first = seeds.orderBy("cluster").toArrow()
    centroids = matrix(first["components"].combine_chunks())
    if not len(centroids):
        nothing = spark.createDataFrame([], "vec_id long, cluster int, distance long")
        return nothing, spark.createDataFrame([], "cluster int, centroid array<long>")
    slices = staged(_slices(vectors, width), "vector-slices")
    for _ in range(rounds):
        centroids = _updated(slices, _assigned(slices, centroids, width), centroids, width)
    final = spark.createDataFrame(list(enumerate(centroids.tolist())), "cluster int, centroid array<long>")
    return staged(_assigned(slices, centroids, width), "clusters"), final


def hashed_seeds(vectors: DataFrame, k: int = CLUSTERS, salt: str = "1") -> DataFrame:
    """``cluster, components`` of the ``k`` vectors (all, if fewer) whose salted ids hash lowest."""
    place = F.sha2(F.concat(F.lit(f"{salt}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.withColumn("place", place).orderBy("place").limit(k)
    ordered = first.agg(F.sort_array(F.collect_list(F.struct("place", "components"))).alias("seeds"))
    return ordered.select(F.posexplode("seeds").alias("cluster", "s")).select("cluster", "s.components")


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256`` of every vector of
    full length, with the total distance of its cluster and of all vectors."""
    rows = text_table(spark, tables_dir, "embeddings").where(F.size("embedding") == COMPONENTS)
    vectors = staged(whole_vectors(rows, SCALE), "whole-vectors")
    clusters, centroids = centroid_clusters(vectors, hashed_seeds(vectors))
    inertia = clusters.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = clusters.agg(F.sum("distance").alias("inertia"))
    text = F.array_join(F.transform("centroid", lambda x: x.cast("string")), ",")
    known = centroids.select("cluster", F.sha2(text, 256).alias("centroid_sha256"))
    # One row per cluster, whatever the number of vectors.
    per_cluster = F.broadcast(inertia.join(known, "cluster").withColumn("inertia", total.scalar()))
    return clusters.join(per_cluster, "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
