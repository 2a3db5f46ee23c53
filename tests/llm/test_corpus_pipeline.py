"""The corpus pipeline on the documents table and on odd rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_the_columns_and_clean_documents(spark, small_root):
    docs = spark.read.parquet(f"{small_root}/documents.parquet")
    odd = docs.limit(1).select(F.lit(None).cast("long").alias("doc_id"), F.lit(None).cast("string").alias("text"), "lang", "source", "n_chars")
    docs = docs.union(odd).union(docs.where("doc_id < 3")).withColumn("score", F.lit("x")).withColumn("id", F.lit(1))
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, docs, small_root)
        if name == corpus_pipeline.STAGES[-1][0]:
            assert kept.columns[:2] == ["doc_id", "ids"]
        else:
            assert kept.columns == docs.columns
            assert kept.schema["n_chars"].dataType == docs.schema["n_chars"].dataType
        kept.write.parquet(path := os.path.join(corpus_pipeline.work_folder(spark, "test"), "out"))
        docs = spark.read.parquet(path)
        after = docs.count()
        assert 0 < after <= before
        before = after
    ids = [r.doc_id for r in docs.select("doc_id").collect() if r.doc_id is not None]
    assert len(ids) == len(set(ids))
    assert before > 100


def test_run(spark, small_root):
    assert corpus_pipeline.run(spark, small_root).where(F.size("ids") > 0).count() > 100
