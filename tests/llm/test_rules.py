"""Counts of the quality rules against plain Python, and verdicts on labelled documents."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from tarmac.llm.rules import apply_rules

SCHEMA = "doc_id long, text string, lang string, source string, n_words string, kept int"


def counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = sum(c in "#*$%&|<>" for c in text)
    failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered), failed


def test_counts_of_odd_texts_and_documents(spark, root):
    odd = [
        None, "", " \n\t ", "one", "a b c d e f g h", "a " * 9, "a b c d e f g h i " * 3, "x\n\nx\n x\nx\n", "é😀 \xa0 #*$%&|<>",
        "\x1c w\x0bw\x0cw\rw", " ".join(map(str, range(40))) + " " + " ".join(map(str, range(5, 30))), "\n".join(["same line here"] * 9),
    ]
    docs = spark.createDataFrame([(i, t, None if i % 2 else "en", "s", "x", 1) for i, t in enumerate(odd)], SCHEMA)
    got = {r.id: tuple(r)[1:7] for r in apply_rules(docs).collect()}
    assert got == {i: counts(t) for i, t in enumerate(odd)}
    stored = spark.read.parquet(f"{root}/documents.parquet")
    rows = {r.doc_id: counts(r.text) for r in stored.collect()}
    assert {r.id: tuple(r)[1:7] for r in apply_rules(stored).collect()} == rows


def test_verdicts_follow_labels(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    found = apply_rules(docs).join(labels, F.col("id") == F.col("doc_id")).where("not base_failed")
    kept = {r.quality: r.kept for r in found.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert kept[1] > 0.98 and kept[0] < 0.05


def test_every_rule_rejects(spark):
    def text(start: int, n: int) -> list[str]:
        return [f"w{start * 100 + i:06}" for i in range(n)]

    usual = [" ".join(text(i, 80)) for i in range(250)]
    unique = [" ".join(text(900 + i, 5)) for i in range(12)]
    passage = text(990, 10)
    odd = {
        "marks_per_word": " ".join(text(901, 80)) + " " + "#" * 40,
        "word_length": " ".join(word * 2 for word in text(902, 80)),
        "variety": " ".join(word for word in text(905, 16) for _ in range(5)),
        "repeated_lines": "\nread more\n".join(unique),
        "repeated_words": " ".join([*passage, *text(903, 30), *passage, *text(904, 30)]),
    }
    rows = [(i, t, "en", "s", None, None) for i, t in enumerate([*usual, *odd.values()])]
    got = {r.id: r for r in apply_rules(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all(got[i].kept for i in range(len(usual)))
    for i, name in enumerate(odd, len(usual)):
        assert not got[i].base_failed and not got[i].kept, name


def test_limits_follow_the_habits_of_a_group(spark):
    """Made-up texts: in one source every list repeats its heading, in the other hardly any text does."""

    def text(i: int, repeats: int) -> str:
        lines = [" ".join(f"w{i * 1000 + line * 10 + k:06}" for k in range(6)) for line in range(12)]
        return "\n".join([*lines, *["see also"] * (repeats + 1)]) if repeats else "\n".join(lines)

    rows = [(i, text(i, 4 + i % 5), "en", "lists", None, None) for i in range(100)]
    rows += [(i, text(i, i % 2), "en", "prose", None, None) for i in range(100, 300)]
    rows += [(300, text(300, 7), "en", "lists", None, None), (301, text(301, 7), "en", "prose", None, None)]
    got = {r.id: r.kept for r in apply_rules(spark.createDataFrame(rows, SCHEMA), min_texts=50).collect()}
    assert [i for i, kept in got.items() if not kept] == [301]


def test_null_and_repeated_ids(spark):
    text = " ".join(f"word{i}" for i in range(30))
    docs = spark.createDataFrame([(1, text, None, None, None, None), (1, text, None, None, None, None), (None, text, "en", None, None, 0)], SCHEMA)
    assert sorted((r.id or 0, r.kept) for r in apply_rules(docs).collect()) == [(0, True), (1, True), (1, True)]
    assert apply_rules(docs.where(F.lit(False))).count() == 0
