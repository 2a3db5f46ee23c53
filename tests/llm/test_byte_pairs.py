"""Byte-level BPE against the tiktoken library."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import regex
import tiktoken
from pyspark.sql import functions as F

from tarmac.llm.byte_pairs import (
    code_point_classes, decoder, encode_texts, merge_pairs, piece_starts, read_ranks, scan,
)

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SCHEMA = "doc_id long, text string, ids string, offsets int"
ODD = [
    "", " ", "  ", "\n", " \n ", "a  b", "a \n b", "don't 'tis '' ''s's \n's 's", "'really 'rx 'r", "x'", "'", " 's'll'd've",
    "1'm 12½ ٣x", "é́  x  y", "😀😀 !!'s", "日本語 text", "\x1c\x1d a", "tab\t\tx", "a" * 500, "!?" * 300,
    "<|endoftext|>", "l'll'l\t'd", "end  ",
]


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def random_texts(count: int) -> list[str]:
    rng = random.Random(5)
    return ["".join(rng.choices("ab'srelvtmd  \n\t1é!. ", k=rng.randint(1, 60))) for _ in range(count)]


def test_pieces_equal_the_pattern():
    classes = code_point_classes()
    for text in filter(None, ODD + random_texts(3000)):
        want = [m.start() for m in regex.finditer(PATTERN, text)]
        assert piece_starts(text, classes).tolist() == want, repr(text)


def test_scan_equals_a_loop():
    rng = np.random.default_rng(1)
    for _ in range(50):
        functions = rng.choice(3, size=rng.integers(1, 90), p=[0.05, 0.9, 0.05]).astype(np.uint8)
        state, want = False, []
        for f in functions:
            state = (False, state, True)[f]
            want.append(state)
        assert scan(functions).tolist() == want


def test_short_and_long_merges_agree(rank_file):
    ranks = read_ranks(rank_file)
    own = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(2)
    for size in [*range(1, 60), 300, 2000]:
        word = "".join(rng.choices("etaoinshrdlu", k=size))
        assert list(merge_pairs(word.encode(), ranks)) == own.encode_ordinary(word)


def test_ids_and_decoding_equal_tiktoken(spark, root, rank_file):
    own = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=read_ranks(rank_file), special_tokens={})
    rows = [(i, t, "x", 1) for i, t in enumerate(ODD)] + [(None, None, None, None), (0, "again", None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    stored = spark.read.parquet(f"{root}/documents.parquet")
    docs = docs.union(stored.select(F.col("doc_id") + 1000, "text", F.lit("x"), F.lit(1)))
    want = sorted((r.doc_id or 0, own.encode_ordinary(r.text or ""), (r.text or "").encode()) for r in docs.collect())
    got = encode_texts(docs, rank_file).withColumn("back", decoder(rank_file)(F.col("ids"))).collect()
    assert sorted((r.id or 0, r.ids, bytes(r.back)) for r in got) == want
    for row in got[:50]:
        assert [len(own.decode_bytes(row.ids[:i])) for i in range(len(row.ids))] == row.offsets
    assert encode_texts(docs.where(F.lit(False)), rank_file).count() == 0
