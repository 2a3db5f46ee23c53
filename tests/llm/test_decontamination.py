"""Benchmark questions, as they are and rewritten, in documents made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from tarmac.llm.decontamination import contaminated

QUESTION = (
    "Anna walks 12 km to the market and buys 3 apples, then Anna walks back 12 km and gives Ben "
    "two of the apples before she rests for 45 minutes near the river."
)
DOCS = "doc_id long, text string, item_id string, hash int"
ITEMS = "item_id long, text string, doc_id int"


def found(spark, docs, items):
    table = spark.createDataFrame([(i, t, "x", None) for i, t in docs], DOCS)
    asked = spark.createDataFrame([(i, t, None) for i, t in items], ITEMS)
    return sorted((r.doc_id, r.item_id, r.rewritten) for r in contaminated(table, asked).collect())


def test_copies_and_rewritten_questions(spark):
    other = QUESTION.replace("Anna", "Clara").replace("Ben", "Tom").replace("12 km", "7 miles").replace("45", "30")
    mixed = QUESTION.replace("Anna walks 12", "Clara walks 12", 1)
    docs = [
        (1, f"Some words before. {QUESTION} And after."),
        (2, f"Some words before. {other} And after."),
        (3, mixed),
        (12, " ".join(f"{a} sees {b} and" for a, b in zip("ABCDEFGH", "BCDAFGHE", strict=True))),
        (4, "Nothing of the kind is written here, only some plain words that go on for quite a while without end."),
        (5, None),
        (6, ""),
        (7, "What is the capital of France today"),
        (8, "12 " * 40),
        (9, QUESTION.replace(",", " -").replace(" ", "\n")),
    ]
    items = [(10, QUESTION), (11, "What is the capital of Spain today?"), (12, None), (13, ""), (14, "1 2 3 4 5"), (15, "A sees A and B sees B and C sees C and D sees D and")]
    assert found(spark, docs, items) == [
        (1, 10, False), (2, 10, True), (3, 10, False), (7, 11, True), (9, 10, False),
    ]


def test_other_letter_case(spark):
    docs = [(1, f"BEFORE. {QUESTION.upper()} AFTER"), (2, QUESTION.lower()), (3, QUESTION.title().replace("12", "15"))]
    assert found(spark, docs, [(10, QUESTION)]) == [(1, 10, False), (2, 10, False), (3, 10, True)]
    assert found(spark, docs[1:2], [(10, QUESTION.upper())]) == [(2, 10, False)]


def test_longer_names_and_values_that_became_equal(spark):
    short = "Yesterday morning our neighbour Tom bought 3 apples and 5 pears at the market."
    docs = [
        (1, "It says: " + short.replace("Tom", "Mary Ann")),
        (2, short.replace("3", "4").replace("5", "4")),
        (3, "Then " + QUESTION.replace("Anna", "Mary Ann").replace("12", "9")),
    ]
    assert found(spark, docs, [(10, QUESTION), (11, short)]) == [(1, 11, True), (2, 11, True), (3, 10, True)]


def test_repeated_rows_and_empty_tables(spark):
    assert found(spark, [(1, QUESTION), (1, QUESTION)], [(10, QUESTION), (10, QUESTION)]) == [(1, 10, False)]
    assert found(spark, [(1, QUESTION)], []) == []
    assert found(spark, [], [(10, QUESTION)]) == []


def test_documents_that_hold_a_whole_question(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    items = spark.read.parquet(f"{root}/benchmark.parquet")
    want = docs.join(items.withColumnRenamed("text", "asked"), F.expr("contains(text, asked)")).select("doc_id").distinct()
    got = {r.doc_id for r in contaminated(docs, items).collect()}
    assert got == {r.doc_id for r in want.collect()}
