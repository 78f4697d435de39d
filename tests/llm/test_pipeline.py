"""The stages of the corpus pipeline on made-up documents."""

from __future__ import annotations

import os

import corpus_pipeline


def test_stages_take_effect(spark, docs, texts, scratch):
    folder = os.path.join(scratch, "tables")
    docs.withColumn("taken", docs["n_chars"]).write.parquet(f"{folder}/documents.parquet")
    passage = " ".join((texts[5] or "").split()[:20])
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(0, 1), (37, 1), (74, 1)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    kept = spark.read.parquet(f"{folder}/documents.parquet")
    before = kept.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, kept, folder).write.parquet(path := f"{scratch}/{len(os.listdir(scratch))}")
        new = spark.read.parquet(path)
        assert new.dtypes == kept.dtypes, name
        assert name == "quality classifier" or new.count() < kept.count(), name
        kept = new
    assert not [r for r in kept.collect() if passage in (r["text"] or "")]
    result = corpus_pipeline.run(spark, folder)
    assert 0 < result.count() <= kept.count() < before
    assert result.where("taken <= 0 or position < 0 or position > 1").count() == 0


def test_documents_that_share_an_id_or_have_none(spark, texts, scratch):
    """Clean texts stay whatever their ids are; each stage judges a row by its own text."""
    passage = " ".join(f"item{i}" for i in range(12))
    clean = [f"{word} " + " ".join(f"{word}{i}" for i in range(40)) for word in ("red", "green", "blue", "grey", "pink")]
    rows = [(1, clean[0], "a"), (1, clean[1], "b"), (None, clean[2], "a"), (None, clean[3], None), (2, clean[4], "b"), (2, clean[4], "b"), (1, f"{clean[0][::-1]} {passage}", "a")]
    spark.createDataFrame(rows, "doc_id long, text string, hash string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    kept = spark.read.parquet(f"{scratch}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, kept, scratch).write.parquet(path := f"{scratch}/{name}")
        kept = spark.read.parquet(path)
    assert sorted(r["text"] for r in kept.collect()) == sorted(clean)
    mixed = corpus_pipeline.mix_sources(spark, kept.withColumnRenamed("hash", "source"), scratch).collect()
    assert sorted(r["text"] for r in mixed) == sorted(clean)


def test_no_documents(spark, no_docs, scratch):
    no_docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
