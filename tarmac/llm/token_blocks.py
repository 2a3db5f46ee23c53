"""Token ids of a corpus in compressed blocks.

Blocks are encoded by a range asymmetric numeral system with one frequency table for the corpus.
A block holds whole documents and can be decoded alone: it records where its ids stand among all,
the final coder states and a checksum. Inside a block the ids are dealt over interleaved lanes that
share one stream of words, so that each step handles all lanes at once.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tarmac.llm.tables import drop_stored, named, read_table, stored, work_folder

#: Frequencies add up to two to this power.
SCALE = 20
#: A coder state lies between this and two to the power of 63; below it, a word is read.
LOWEST = np.uint64(1 << 31)
LANES = 1024
#: A block is closed once it has this many ids.
BLOCK_IDS = 1 << 18
#: Words remembered by a task before it starts afresh.
REMEMBERED = 400_000
#: Characters of text whose new words go to the tokenizer together; a longer text goes alone.
TOGETHER = 1 << 20
BLOCKS = (
    "part int, start long, ids array<{kind}>, lengths array<long>, n_ids long, states binary, words binary, checksum long"
)


def frequencies(counts: np.ndarray) -> np.ndarray:
    """Counts scaled to a sum of ``2 ** SCALE``, with at least 1 for every id that occurs."""
    total, present = int(counts.sum()), counts > 0
    if not total:
        return counts.astype(np.int64)
    room = (1 << SCALE) - int(present.sum())
    scaled = np.where(present, 1 + (counts / total * room).astype(np.int64), 0)
    scaled[int(counts.argmax())] += (1 << SCALE) - int(scaled.sum())
    return scaled


class Coder:
    """Encodes and decodes blocks of ids with a shared frequency table."""

    def __init__(self, table: np.ndarray):
        self.frequency = table.astype(np.uint64)
        self.begin = np.cumsum(self.frequency) - self.frequency
        self.symbol = np.repeat(np.arange(len(table), dtype=np.uint32), table)

    def encode(self, ids: np.ndarray) -> tuple[bytes, bytes]:
        """Final states and words of a block."""
        states = np.full(min(LANES, len(ids)), LOWEST)
        words = []
        for at in range((len(ids) - 1) // LANES * LANES, -1, -LANES):
            step = ids[at : at + LANES]
            state, frequency = states[: len(step)], self.frequency[step]
            full = state >= frequency << np.uint64(63 - SCALE)
            words.append(state[full].astype(np.uint32))
            state[full] >>= np.uint64(32)
            times, rest = np.divmod(state, frequency)
            states[: len(step)] = (times << np.uint64(SCALE)) + rest + self.begin[step]
        return states.astype("<u8").tobytes(), b"".join(w.astype("<u4").tobytes() for w in reversed(words))

    def decode(self, states: bytes, words: bytes, count: int) -> np.ndarray:
        """The ids of a block."""
        states, stream = np.frombuffer(states, dtype="<u8").copy(), np.frombuffer(words, dtype="<u4")
        ids, read = np.empty(count, dtype="<u4"), 0
        for at in range(0, count, LANES):
            state = states[: min(LANES, count - at)]
            slot = state & np.uint64((1 << SCALE) - 1)
            step = ids[at : at + LANES] = self.symbol[slot]
            state[:] = self.frequency[step] * (state >> np.uint64(SCALE)) + slot - self.begin[step]
            low = np.flatnonzero(state < LOWEST)
            state[low] = state[low] << np.uint64(32) | stream[read : read + len(low)]
            read += len(low)
        return ids


def _few_texts(texts: pa.Array) -> Iterator[list[list[str]]]:
    """The words of all texts, about ``TOGETHER`` characters of text at a time."""
    held, size = [], 0
    for text in texts:
        # No token of this kind of vocabulary reaches over white space, so words are encoded once.
        value = text.as_py() or ""
        held.append(value.replace("\n", " ").split(" "))
        size += len(value)
        if size >= TOGETHER:
            yield held
            held, size = [], 0
    if held:
        yield held


def _token_rows(tokenizer: str, end_id: int, kind: str):
    """A task function that replaces texts by their ids, as unsigned numbers of ``kind``, with the end id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark already runs one task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = Tokenizer.from_str(tokenizer)
        encoder.encode_special_tokens = True
        known: dict[str, bytes] = {}
        end = np.array([end_id], dtype=kind).tobytes()
        for batch in batches:
            rows = []
            for texts in _few_texts(batch.column("text")):
                if len(known) > REMEMBERED:
                    known.clear()
                new = [word for word in set(chain.from_iterable(texts)) if word not in known]
                found = encoder.encode_batch_fast(new, add_special_tokens=False)
                known.update((word, np.array(e.ids, dtype=kind).tobytes()) for word, e in zip(new, found, strict=True))
                rows += (b"".join(map(known.__getitem__, words)) + end for words in texts)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(rows, pa.binary())], names=["id", "tokens"])

    return run


def _count_rows(kind: str):
    """A task function that counts how often every id occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, dtype=np.int64)
        for batch in batches:
            for row in batch.column("tokens"):
                found = np.bincount(np.frombuffer(row.as_buffer(), dtype=kind), minlength=len(counts))
                found[: len(counts)] += counts
                counts = found
        ids = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(counts[ids])], names=["token", "n"])

    return run


def _block_rows(coder: Coder, kept_as: str):
    """A task function that packs sorted documents, their ids being numbers of ``kept_as``, into blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        ids, rows, count = [], [], 0

        def block(kind: pa.DataType) -> pa.RecordBatch:
            tokens = np.concatenate(rows).astype("<u4")
            states, words = coder.encode(tokens)
            columns = [part, start, ids, [len(row) for row in rows], len(tokens), states, words, zlib.crc32(tokens.tobytes())]
            kinds = [pa.int32(), pa.int64(), pa.list_(kind), pa.list_(pa.int64()), pa.int64(), pa.binary(), pa.binary(), pa.int64()]
            names = ["part", "start", "ids", "lengths", "n_ids", "states", "words", "checksum"]
            return pa.RecordBatch.from_arrays([pa.array([c], k) for c, k in zip(columns, kinds, strict=True)], names=names)

        kind = None
        for batch in batches:
            kind = batch.schema.field("id").type
            for doc, tokens in zip(batch.column("id").to_pylist(), batch.column("tokens"), strict=True):
                ids.append(doc)
                rows.append(np.frombuffer(tokens.as_buffer(), dtype=kept_as))
                count += len(rows[-1])
                if count >= BLOCK_IDS:
                    yield block(kind)
                    start += count
                    ids, rows, count = [], [], 0
        if rows:
            yield block(kind)

    return run


def _read_rows(coder: Coder):
    """A task function that decodes blocks, and fails on one whose checksum is wrong."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                states, words, count, checksum = (batch.column(c)[i].as_py() for c in ("states", "words", "n_ids", "checksum"))
                tokens = coder.decode(states, words, count)
                if zlib.crc32(tokens.tobytes()) != checksum:
                    raise ValueError("a block of token ids is damaged: its checksum differs")
                ends = np.cumsum(batch.column("lengths")[i].values.to_numpy())
                starts = np.concatenate([[0], ends[:-1]])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("ids")[i].values,
                        pa.array(starts + batch.column("start")[i].as_py()),
                        pa.array([tokens[a:b].tobytes() for a, b in zip(starts, ends, strict=True)], pa.binary()),
                    ],
                    names=["id", "start", "tokens"],
                )

    return run


def write_token_blocks(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Tokenise every text and write the ids to ``path`` in ascending order of the document ids.

    ``end_id`` follows each document; special tokens are not recognised in texts and not added. The
    folder gets a table of blocks and one of id frequencies. Null and empty texts have the end id
    only, null ids come first, rows with equal ids are ordered by their tokens, other columns are
    not read. The tokenizer must treat white space as a border that no token crosses.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = file.read()
    # Two bytes hold an id of most vocabularies.
    largest = max(end_id, *Tokenizer.from_str(tokenizer).get_vocab(with_added_tokens=True).values())
    kept_as = "<u2" if largest < 1 << 16 else "<u4"
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(named(id_col).alias("id"), named(text_col).cast("string").alias("text"))
    tokens = stored(texts.mapInArrow(_token_rows(tokenizer, end_id, kept_as), f"id {kind}, tokens binary"), "tokens")
    counts = tokens.select("tokens").mapInArrow(_count_rows(kept_as), "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    counts = stored(counts, "token_counts")
    # One row for each id of the vocabulary.
    seen = counts.toPandas()
    table = np.zeros(int(seen["token"].max()) + 1 if len(seen) else 1, dtype=np.int64)
    table[seen["token"]] = seen["n"]
    table = frequencies(table)
    spark = docs.sparkSession
    spark.createDataFrame([(table.astype("<i8").tobytes(),)], "frequencies binary").write.parquet(f"{path}/frequencies")
    ordered = tokens.repartitionByRange("id").sortWithinPartitions("id", F.xxhash64("tokens"))
    ordered.mapInArrow(_block_rows(Coder(table), kept_as), BLOCKS.format(kind=kind)).write.parquet(f"{path}/blocks")
    drop_stored(tokens, counts)


def read_token_blocks(spark: SparkSession, path: str) -> DataFrame:
    """(id, start, tokens) of every document: ids before it in the corpus, and its ids, 4 bytes each, lowest first."""
    table = np.frombuffer(spark.read.parquet(f"{path}/frequencies").first().frequencies, dtype="<i8")
    blocks = spark.read.parquet(f"{path}/blocks")
    # One row for each task that wrote blocks.
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    placed = blocks.join(before, "part").withColumn("start", F.col("start") + F.col("before")).drop("part", "before")
    kind = blocks.schema["ids"].dataType.elementType.simpleString()
    return placed.mapInArrow(_read_rows(Coder(table)), f"id {kind}, start long, tokens binary")


def run_token_blocks(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place, length and checksum of every document's ids, read back from the written blocks."""
    tokenizer_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = work_folder(spark, "token_blocks")
    write_token_blocks(read_table(spark, root, "documents"), path, tokenizer_file)
    return read_token_blocks(spark, path).select(
        F.col("id").alias("doc_id"),
        "start",
        (F.length("tokens") / 4).cast("long").alias("n_tokens"),
        F.crc32("tokens").alias("ids_crc32"),
    )
