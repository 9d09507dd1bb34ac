import re

import corpus_pipeline

from daybatch.llm import ngram_join, quality
from daybatch.llm.decontamination import benchmark_hits
from daybatch.llm.ngram_join import similarity_classes
from daybatch.llm.tables import staged
from rows import odd_documents, words


def test_every_stage_takes_effect(spark, tables_root):
    tables = str(tables_root / "sf0.001")
    before = spark.read.parquet(f"{tables}/documents.parquet")
    kept = corpus_pipeline.run(spark, tables)
    assert kept.columns == [*before.columns, "mix_slot", "at_target"]
    rows = kept.collect()
    ids = [r["doc_id"] for r in rows]
    assert 0 < len(ids) == len(set(ids)) < before.count()
    assert all(len(r["text"].split()) >= 50 and r["n_chars"] == len(r["text"]) for r in rows)
    assert all(r["component_id"] == r["doc_id"] for r in similarity_classes(kept).collect())
    benchmark = spark.read.parquet(f"{tables}/benchmark.parquet")
    assert benchmark_hits(kept, benchmark).where("size(word_spans) > 0").count() == 0


def test_one_row_stays_of_repeated_and_unnamed_documents(spark):
    one, two, three = (" ".join(words(80, seed)) for seed in (1, 2, 3))
    rows = [(7, one), (7, one), (None, one), (None, two), (None, two), (9, three), (4, three + " end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert {tuple(r) for r in kept.collect()} == {(7, one), (None, two), (4, three + " end")} and kept.count() == 3


def test_quality_rules_store_no_copy_of_the_texts(spark, tables_root, monkeypatch):
    stored = []

    def record(df, name, keep=False):
        stored.append(df.columns)
        return staged(df, name, keep)

    for module in (corpus_pipeline, quality):
        monkeypatch.setattr(module, "staged", record)
    tables = str(tables_root / "sf0.001")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    kept = corpus_pipeline.reject_low_quality(spark, docs, tables)
    assert stored and not any("text" in columns for columns in stored)
    rated = quality.document_quality(spark, tables).where("kept")
    assert {r["doc_id"] for r in kept.collect()} == {r["doc_id"] for r in rated.collect()}


def test_quality_rules_move_no_texts(spark, tables_root, monkeypatch, capsys):
    def explained(df, name, keep=False):
        df.explain("formatted")
        return staged(df, name, keep)

    monkeypatch.setattr(quality, "staged", explained)
    tables, threshold = str(tables_root / "sf0.001"), "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(threshold, -1)  # as with tables too large to broadcast
    try:
        corpus_pipeline.reject_low_quality(spark, spark.read.parquet(f"{tables}/documents.parquet"), tables).explain("formatted")
    finally:
        spark.conf.unset(threshold)
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out)
    assert moved and not any("text#" in columns for columns in moved)


def test_near_duplicates_store_no_texts_without_near_copies(spark, out_dir, monkeypatch):
    stored = []

    def record(df, name, keep=False):
        table = staged(df, name, keep)
        if "text:string" in df.schema.simpleString():
            stored.append(table.count())
        return table

    for module in (corpus_pipeline, ngram_join):
        monkeypatch.setattr(module, "staged", record)
    rows = [(i, " ".join(words(80, max(i, 1)))) for i in range(20)]  # the first two are equal
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(out_dir)
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.read.parquet(out_dir), "")
    assert {r["doc_id"] for r in kept.collect()} == {0, *range(2, 20)}
    assert sum(stored) == 0


def test_odd_rows_clashing_names_and_an_empty_table(spark, tables_root, out_dir):
    """Every stage takes odd rows and columns named like its own, and leaves such columns alone."""
    tables = str(tables_root / "sf0.001")
    extra = ["'s' as stratum", "7 as n_words", "cast(0.5 as double) as share", "'k' as text_key", "1 as number", "'p' as places"]
    odd = odd_documents(spark, [" ".join(words(80, 1, 9000))] * 2).selectExpr("*", *extra)
    for name, docs in (("odd", odd), ("empty", odd.limit(0))):
        docs.write.parquet(f"{out_dir}/{name}")
        docs = spark.read.parquet(f"{out_dir}/{name}")
        for stage, step in corpus_pipeline.STAGES:
            got = step(spark, docs, tables)
            assert got.columns[: len(docs.columns)] == docs.columns, stage
            rows = got.select("n_words", "share", "text_key", "number", "places").distinct().collect()
            assert [tuple(r) for r in rows] == ([(7, 0.5, "k", 1, "p")] if name == "odd" else []), stage
            if stage in ("secret scan", "source mixing"):
                assert got.count() == docs.count()
