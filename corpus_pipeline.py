"""The corpus pipeline: from raw documents to a clean, mixed training set.

``STAGES`` lists the stages in order.  Each takes ``(spark, docs, tables_dir)``, where
``docs`` is what the stage before kept, and returns the columns of the documents table; the
last one adds the place of each document in the mix.  ``run`` applies them all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from daybatch.llm.decontamination import benchmark_hits
from daybatch.llm.mixing import mix_sources
from daybatch.llm.ngram_join import similarity_classes
from daybatch.llm.quality import WORD, quality_verdicts, text_statistics
from daybatch.llm.secret_scan import redact_secrets
from daybatch.llm.tables import staged, text_table


def reject_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules.  Null and short texts do not."""
    # Statistics are computed twice, for the cutoffs and for the verdicts: texts are neither stored nor moved.
    rated = quality_verdicts(text_statistics(docs, keep_row=True), text_table(spark, tables_dir, "labels"))
    # As a whole the verdict stays behind the statistics; parts of it would compute them anew.
    kept = rated.where(F.least("kept", F.lit(True)))
    return kept.select("text", "row.*").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of each near-duplicate class: the one with the smallest id, or any if none has one.
    Null and empty texts are like no other and stay.

    ``docs`` is read several times, so pass a stored table."""
    has_words = F.coalesce(F.col("text").rlike(WORD), F.lit(False))
    # Ids may be missing or repeated, so rows are told apart by id and text.
    keyed = docs.where(has_words).select(F.xxhash64("doc_id", "text").alias("key"), F.struct("*").alias("row"))
    classes = similarity_classes(keyed.select(F.col("key").alias("doc_id"), "row.text"))
    members = classes.select(F.col("doc_id").alias("key"), "component_id").join(
        keyed.select("key", "row.doc_id").distinct(), "key"
    )
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key"))
    kept = members.groupBy("component_id").agg(first.alias("first")).select("first.key")
    # The join has brought rows with the same key together, so leaving out their copies moves no text.
    unlike = keyed.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("row.*")
    return unlike.union(docs.where(~has_words))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark; null texts have none."""
    hits = benchmark_hits(docs, text_table(spark, tables_dir, "benchmark"), keep_row=True)
    return hits.where(F.size("word_spans") == 0).select("text", "row.*").select(*docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with credentials in their texts replaced; null texts stay null."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents in training order, sources interleaved by their target weights.  Null texts
    count as empty, a null source as one of its own."""
    return mix_sources(docs)


STAGES = [
    ("quality rules", reject_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secret scan", hide_secrets),
    ("source mixing", mix_to_weights),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stage over the whole documents table, each written before the next begins."""
    docs = text_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
