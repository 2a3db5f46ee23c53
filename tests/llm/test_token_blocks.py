"""Token blocks: exact round trips, and agreement with the tokenizers library."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tarmac.llm.token_blocks import LANES, Coder, frequencies, read_token_blocks, run_token_blocks, write_token_blocks

SCHEMA = "doc_id long, text string, start string, tokens int"


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_coder_round_trip():
    rng = np.random.default_rng(3)
    for size in (1, 2, LANES - 1, LANES, LANES + 1, 5 * LANES + 7, 60_000):
        for ids in (rng.integers(0, 5000, size), np.minimum(rng.zipf(1.3, size), 40_000), np.full(size, 7)):
            table = frequencies(np.bincount(ids, minlength=50_000))
            assert table.sum() == 1 << 20
            coder = Coder(table)
            states, words = coder.encode(ids)
            assert coder.decode(states, words, size).tolist() == ids.tolist()


def expected(tokenizer_file, rows):
    encoder, out, start = Tokenizer.from_file(tokenizer_file), [], 0
    encoder.encode_special_tokens = True
    for doc, text in rows:
        ids = np.array([*encoder.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        out.append((doc, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    return out


def test_documents(spark, root, tokenizer_file):
    rows = spark.read.parquet(f"{root}/documents.parquet").orderBy("doc_id").select("doc_id", "text").collect()
    assert sorted(tuple(r) for r in run_token_blocks(spark, root).collect()) == expected(tokenizer_file, rows)


def test_odd_rows(spark, tokenizer_file, tmp_path):
    rows = [(None, "x"), (-3, None), (1, ""), (2, " \t\xa0 A\x85b\x1cC é "), (5, "<|endoftext|> it's"), (9, "a" * 3000)]
    docs = spark.createDataFrame([(*r, "q", 1) for r in reversed(rows)], SCHEMA)
    write_token_blocks(docs, f"{tmp_path}/odd", tokenizer_file)
    got = read_token_blocks(spark, f"{tmp_path}/odd").orderBy("start").collect()
    assert [(r.id, r.start, len(r.tokens) // 4, zlib.crc32(r.tokens)) for r in got] == expected(tokenizer_file, rows)
    # An end id over two bytes makes all ids wider.
    write_token_blocks(docs, f"{tmp_path}/wide", tokenizer_file, end_id=70_000)
    wide = read_token_blocks(spark, f"{tmp_path}/wide").orderBy("start").collect()
    assert [r.tokens for r in wide] == [r.tokens[:-4] + (70_000).to_bytes(4, "little") for r in got]
    write_token_blocks(docs.where(F.lit(False)), f"{tmp_path}/none", tokenizer_file)
    assert read_token_blocks(spark, f"{tmp_path}/none").count() == 0


def test_damaged_block_is_noticed(spark, tokenizer_file, tmp_path):
    docs = spark.createDataFrame([(1, "some words to encode here", None, None)], SCHEMA)
    write_token_blocks(docs, f"{tmp_path}/whole", tokenizer_file)
    damaged = spark.read.parquet(f"{tmp_path}/whole/blocks").withColumn("checksum", F.col("checksum") + 1)
    damaged.write.parquet(f"{tmp_path}/damaged/blocks")
    spark.read.parquet(f"{tmp_path}/whole/frequencies").write.parquet(f"{tmp_path}/damaged/frequencies")
    with pytest.raises(PythonException, match="checksum"):
        read_token_blocks(spark, f"{tmp_path}/damaged").collect()
