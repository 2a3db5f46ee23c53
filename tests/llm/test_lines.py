"""Line deduplication against a comparison of every line with every earlier one."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tarmac.llm import lines
from tarmac.llm.lines import drop_repeated_lines, line_blocks

SCHEMA = "doc_id long, text string, lines string, found string, set_id int"


def shingles(line: str, width: int) -> frozenset:
    words = line.encode().split()
    return frozenset(tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))) if words else frozenset()


def brute(docs: list[tuple[int, str | None]], width: int, threshold: float) -> list[str | None]:
    lines = [(i, n, shingles(line, width)) for i, t in docs for n, line in enumerate((t or "").split("\n"))]
    out = []
    for i, text in docs:
        if text is None:
            out.append(None)
            continue
        kept = []
        for n, line in enumerate(text.split("\n")):
            own = shingles(line, width)
            if not own or not any((j, m) < (i, n) and len(own & s) >= threshold * len(own | s) for j, m, s in lines):
                kept.append(line)
        out.append("\n".join(kept))
    return out


def made_docs(seed: int) -> list[tuple[int, str | None]]:
    """Documents made up for the test from a few lines with small edits."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(60)]
    base = [" ".join(rng.choices(words, k=rng.choice([1, 3, 5, 6, 12, 40, 80]))) for _ in range(25)]
    docs: list[tuple[int, str | None]] = [(0, None), (1, ""), (2, "\n\n"), (3, " x\ty \nx y"), (4, "é\x0bz\né z")]
    for i in range(5, 60):
        lines = []
        for line in rng.choices(base, k=4):
            parts = line.split()
            for _ in range(rng.choice([0, 0, 1, 2])):
                parts[rng.choice([0, -1, rng.randrange(len(parts))])] = rng.choice(words)
            lines.append(" ".join(parts))
        docs.append((i, "\n".join(lines)))
    return docs


@pytest.mark.parametrize(("width", "threshold"), [(5, 0.8), (1, 0.8), (2, 0.6)])
def test_equals_all_pairs(spark, width, threshold):
    docs = made_docs(width)
    table = spark.createDataFrame([(i, t, "a", "b", 1) for i, t in docs], SCHEMA)
    got = drop_repeated_lines(table, threshold=threshold, shingle_words=width)
    assert got.columns == table.columns
    assert [r.text for r in sorted(got.collect())] == brute(docs, width, threshold)


def test_crowds_of_similar_lines(spark, monkeypatch):
    monkeypatch.setattr("tarmac.llm.lines.CROWD", 3)
    docs = made_docs(11)
    table = spark.createDataFrame([(i, t, "a", "b", 1) for i, t in docs], SCHEMA)
    assert [r.text for r in sorted(drop_repeated_lines(table, shingle_words=1).collect())] == brute(docs, 1, 0.8)


def test_long_lines_of_common_words_are_ruled_out_early(spark, monkeypatch):
    compared, similar_pairs = [], lines.similar_pairs
    monkeypatch.setattr(lines, "similar_pairs", lambda pairs, *rest: compared.append(pairs.count()) or similar_pairs(pairs, *rest))
    rng, words = random.Random(5), [f"w{i}" for i in range(260)]
    docs = [(i, " ".join(rng.sample(words, 130))) for i in range(60)]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    assert sorted(tuple(r) for r in drop_repeated_lines(table).collect()) == docs
    assert sum(compared) < 20


def test_lines_that_share_single_common_words_are_not_paired(spark, monkeypatch):
    joined, candidate_pairs = [], lines.candidate_pairs

    def counted(members, *rest):
        groups = members.groupBy("run").count()
        joined.append(groups.agg(F.sum(F.col("count") * F.col("count"))).first()[0] or 0)
        return candidate_pairs(members, *rest)

    monkeypatch.setattr(lines, "candidate_pairs", counted)
    rng, words = random.Random(7), [f"w{i}" for i in range(300)]
    docs = [(i, " ".join(rng.sample(words, 10))) for i in range(3000)]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    assert sorted(tuple(r) for r in drop_repeated_lines(table).collect()) == docs
    assert sum(joined) < 100_000


def test_null_and_repeated_ids(spark):
    line = "one two three four five six"
    rows = [(7, line), (7, line), (None, line), (9, f"{line}\nother"), (9, None)]
    table = spark.createDataFrame([(*r, None, None, None) for r in rows], SCHEMA)
    got = sorted(((r.doc_id, r.text) for r in drop_repeated_lines(table).collect()), key=str)
    assert got == sorted([(7, line), (7, line), (None, ""), (9, "other"), (9, None)], key=str)
    assert drop_repeated_lines(table.where(F.lit(False))).count() == 0


def test_documents(spark, small_root):
    docs = spark.read.parquet(f"{small_root}/documents.parquet")
    rows = docs.orderBy("doc_id").collect()
    got = {r.doc_id: r.text for r in drop_repeated_lines(docs).collect()}
    want = brute([(r.doc_id, r.text) for r in rows], 1, 0.8)
    assert [got[r.doc_id] for r in rows] == want
    assert want != [r.text for r in rows]


def test_long_texts_are_read_in_blocks(monkeypatch):
    monkeypatch.setattr("tarmac.llm.lines.BLOCK_BYTES", 16)
    texts = [b"", b"a b\n\n c  d e\n" * 9, b"\n" * 40 + b"x" * 50 + b" y", b" ", b"x" * 50 + b"\x0by"]
    found = [
        (int(of), int(at), words.tolist()[end - count : end])
        for words, counts, texts_of, lines_at in line_blocks(texts)
        for of, at, count, end in zip(texts_of, lines_at, counts.tolist(), counts.cumsum().tolist(), strict=True)
    ]
    want = [(i, n, line.split()) for i, t in enumerate(texts) for n, line in enumerate(t.split(b"\n")) if line.split()]
    assert [(i, n, len(words)) for i, n, words in found] == [(i, n, len(words)) for i, n, words in want]
    hashes = {word: h for (*_, own), (*_, words) in zip(found, want, strict=True) for h, word in zip(own, words, strict=True)}
    assert len(set(hashes.values())) == len(hashes) == 7
    assert all([hashes[w] for w in words] == own for (*_, own), (*_, words) in zip(found, want, strict=True))
