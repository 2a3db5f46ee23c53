"""The quality classifier on held-out labels and odd rows."""

from __future__ import annotations

from conftest import data_root
from pyspark.sql import functions as F

from tarmac.llm.quality import run_quality_scores, train


def test_held_out_accuracy(spark):
    root = data_root("sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    scored = run_quality_scores(spark, root).join(labels, "doc_id").where("held_out")
    right = scored.groupBy("quality").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")).alias("right"))
    shares = {r.quality: r.right for r in right.collect()}
    assert shares[1] > 0.99 and shares[0] > 0.95


def test_words_tell_apart_texts_of_one_shape(spark):
    words = ["rain boat tree lamp road bird milk door".split(), "cash loan sale deal pill slot bets gold".split()]
    rows = [(i, " ".join(words[i % 2][(i * k + k * k) % 8] for k in range(12)), i % 2) for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    score = train(docs.drop("quality"), docs.where("doc_id < 60").drop("text"))
    assert all((r.score > 0.5) == r.quality for r in docs.where("doc_id >= 60").select("quality", score(F.col("text")).alias("score")).collect())


def test_odd_rows(spark):
    good, bad = "A plain sentence of words that goes on.", "BUY!! NOW!! BUY!! NOW!!"
    docs = spark.createDataFrame(
        [(i, good if i % 2 else bad, "x", None) for i in range(40)] + [(None, good, None, None), (90, None, None, 1), (91, "", None, 1), (1, good, "x", 1)],
        "doc_id long, text string, quality string, label int",
    )
    labels = spark.createDataFrame([(i, i % 2) for i in range(30)] + [(1, 1), (2, None), (None, 0), (500, 1)], "doc_id long, quality int")
    rows = docs.select("doc_id", "text", train(docs, labels)(F.col("text")).alias("score")).collect()
    for row in rows:
        assert 0 <= row.score <= 1
        assert (row.score > 0.5) == (row.text == good)
    score = train(docs, labels.where(F.lit(False)))
    assert {r[0] for r in docs.select(score(F.col("text"))).collect()} == {0.5}
    assert docs.where(F.lit(False)).select(train(docs, labels)(F.col("text"))).count() == 0
