"""Repeat removal against a search of every string by brute force."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from tarmac.llm.repeats import remove_repeats

SCHEMA = "doc_id long, text string, bucket string, kept int"


def brute(texts: list[str | None], length: int) -> list[tuple]:
    raw = [(t or "").encode() for t in texts]
    counts = Counter(t[i : i + length] for t in raw for i in range(len(t) - length + 1))
    out = []
    for t in raw:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if counts[t[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        kept = bytes(c for c, g in zip(t, gone, strict=True) if not g)
        spans = sum(g and not before for g, before in zip(gone, bytearray(1) + gone, strict=False))
        out.append((len(t), sum(gone), spans, hashlib.sha256(kept).hexdigest(), kept))
    return out


def made_texts(seed: int) -> list[str | None]:
    """Texts made up for the test: shared passages, edits, runs of one letter, copies, odd rows."""
    rng = random.Random(seed)
    letters = "abcdeé "
    passages = ["".join(rng.choices(letters, k=rng.randint(20, 150))) for _ in range(6)]
    texts: list[str | None] = [None, "", "short", "a" * 200, "a" * 90, "ab" * 60, passages[0], passages[0]]
    for _ in range(40):
        parts = [rng.choice(passages) if rng.random() < 0.6 else "".join(rng.choices(letters, k=30)) for _ in range(5)]
        text = "".join(parts)
        for _ in range(rng.randint(0, 3)):
            at = rng.randrange(len(text))
            text = text[:at] + "#" + text[at + 1 :]
        texts.append(text)
    return texts


@pytest.mark.parametrize("length", [16, 40, 61])
def test_equals_brute_force(spark, length):
    texts = made_texts(length)
    docs = spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts)], SCHEMA)
    got = {r[0]: (*r[1:5], bytes(r[5])) for r in remove_repeats(docs, length=length).collect()}
    assert [got[i] for i in range(len(texts))] == brute(texts, length)


def test_repeated_ids_null_ids_and_empty_table(spark):
    text = "".join(random.Random(1).choices("abcdef", k=60))
    rows = [(1, text, None, None), (1, text, None, None), (None, text[:30], None, None), (None, None, None, None)]
    got = sorted((r.id or 0, r.n_bytes, r.n_removed) for r in remove_repeats(spark.createDataFrame(rows, SCHEMA), length=20).collect())
    assert got == [(0, 0, 0), (0, 30, 30), (1, 60, 60), (1, 60, 60)]
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0


def test_documents(spark, small_root):
    docs = spark.read.parquet(f"{small_root}/documents.parquet")
    rows = docs.orderBy("doc_id").collect()
    want = dict(zip((r.doc_id for r in rows), brute([r.text for r in rows], 400), strict=True))
    got = remove_repeats(docs, with_text=False).collect()
    assert {r.id: tuple(r[1:]) for r in got} == {k: v[:4] for k, v in want.items()}
    assert any(v[1] for v in want.values())
