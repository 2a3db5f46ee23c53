"""Removal of long byte strings that occur more than once in a corpus.

The suffixes of all texts are put into buckets by the bytes at an anchor, and only buckets with two
or more suffixes are refined: first by the bucket of everything that the strings around the anchor
cover, then, where covers differ, by the bucket of each single string. Bucket identifiers of long
strings come from those at later offsets (:mod:`tarmac.llm.grams`), so no text is compared with
another, and a unique suffix leaves after the first round.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.grams import Buckets
from tarmac.llm.tables import drop_stored, named, read_table, stored, text_key

KEY = ["text_hash", "text_crc"]
#: Bytes of text handled at once; the arrays made from them then stay in the processor's cache.
JOINED_BYTES = 32_000
ANCHORS = "text_hash long, text_crc long, first int, last int, bucket long, cover long"
STRINGS = "text_hash long, text_crc long, start int, bucket long, string long, copies long"
REMOVED = "n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _groups(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple[list[int], list[bytes], pa.RecordBatch]]:
    """Rows whose text has ``length`` bytes or more, some texts at a time."""
    for batch in batches:
        rows, texts, size = [], [], 0
        for i, text in enumerate(batch.column("text")):
            text = text.as_py()
            if text is None or len(text) < length:
                continue
            rows.append(i)
            texts.append(text)
            size += len(text)
            if size >= JOINED_BYTES:
                yield rows, texts, batch
                rows, texts, size = [], [], 0
        if rows:
            yield rows, texts, batch


def anchor_rows(length: int):
    """A task function that lists the anchors of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts, batch in _groups(batches, length):
            found = Buckets(texts, length)
            begins = np.cumsum([0, *map(len, texts)])
            text = np.searchsorted(begins, found.first, side="right") - 1
            at = pa.array(np.asarray(rows)[text])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("text_hash").take(at),
                    batch.column("text_crc").take(at),
                    pa.array((found.first - begins[text]).astype(np.int32)),
                    pa.array((found.last - begins[text]).astype(np.int32)),
                    _signed(found.bucket),
                    _signed(found.cover),
                ],
                names=["text_hash", "text_crc", "first", "last", "bucket", "cover"],
            )

    return run


def string_rows(length: int):
    """A task function that lists every single string of the anchors named with a text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts, batch in _groups(batches, length):
            strings = Buckets(texts, length).strings
            begin = 0
            for row, text in zip(rows, texts, strict=True):
                anchors = batch.column("anchors")[row].values
                first = anchors.field("first").to_numpy(zero_copy_only=False)
                count = anchors.field("last").to_numpy(zero_copy_only=False) - first + 1
                of = np.repeat(np.arange(len(first)), count)
                start = np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count) + first[of]
                at = pa.array(np.full(len(of), row))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("text_hash").take(at),
                        batch.column("text_crc").take(at),
                        pa.array(start.astype(np.int32)),
                        anchors.field("bucket").take(pa.array(of)),
                        _signed(strings[begin + start]),
                        anchors.field("copies").take(pa.array(of)),
                    ],
                    names=["text_hash", "text_crc", "start", "bucket", "string", "copies"],
                )
                begin += len(text)

    return run


def cut(text: bytes, starts: list[tuple[int, int]], length: int) -> tuple[bytes, int]:
    """The text without the strings that start in the given ranges, and the number of runs cut out."""
    kept, end, spans = [], 0, 0
    for first, last in sorted(starts):
        if spans == 0 or first > end:
            kept.append(text[end:first])
            spans += 1
        end = max(end, last + length)
    kept.append(text[end:])
    return b"".join(kept), spans


def removal_rows(length: int, with_text: bool):
    """A task function that cuts the repeated strings out of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[list] = [[], [], [], [], []]
            for text, ranges in zip(batch.column("text"), batch.column("ranges"), strict=True):
                text = text.as_py() or b""
                starts = [(r["first"], r["last"]) for r in ranges.as_py() or ()]
                kept, spans = cut(text, starts, length)
                row = len(text), len(text) - len(kept), spans, hashlib.sha256(kept).hexdigest(), kept if with_text else None
                for column, value in zip(out, row, strict=True):
                    column.append(value)
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(pa.array(values, kind) for values, kind in zip(out, kinds, strict=True))],
                names=["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"],
            )

    return run


def repeated_starts(texts: DataFrame, length: int) -> DataFrame:
    """Where strings of ``length`` bytes that occur twice or more begin: ranges per distinct text.

    ``texts`` has text_hash, text_crc and text (binary). The result has text_hash, text_crc and
    ranges, an array of (first, last) start positions.
    """
    anchors = stored(texts.mapInArrow(anchor_rows(length), ANCHORS), "anchors")
    buckets = anchors.groupBy("bucket").agg(
        F.count("*").alias("members"), F.min("cover").alias("low"), F.max("cover").alias("high")
    )
    # Counts are stored before they are joined back, here and below: Spark can then split the rows
    # of a bucket that very many texts share.
    shared = stored(
        buckets.where("members > 1").select("bucket", (F.col("low") != F.col("high")).alias("mixed")), "bucket_counts"
    )
    alive = stored(anchors.join(shared, "bucket"), "shared_buckets")
    drop_stored(anchors, shared)

    mixed = alive.where("mixed")
    covers = stored(
        mixed.groupBy("bucket", "cover").agg(
            F.count("*").alias("copies"), F.min(F.struct(*KEY, "first", "last")).alias("at")
        ),
        "covers",
    )
    to_refine = covers.groupBy(*(F.col(f"at.{k}").alias(k) for k in KEY)).agg(
        F.collect_list(F.struct("at.first", "at.last", "bucket", "copies")).alias("anchors")
    )
    to_refine = stored(to_refine, "texts_to_refine")
    strings = stored(texts.join(to_refine, KEY).mapInArrow(string_rows(length), STRINGS), "strings")
    drop_stored(to_refine)
    repeated = strings.groupBy("bucket", "string").agg(F.sum("copies").alias("n")).where("n > 1").drop("n")
    repeated = stored(repeated, "repeated_strings")
    single = strings.where("copies = 1").join(repeated, ["bucket", "string"], "left_semi")

    whole = alive.where("not mixed").select(*KEY, "first", "last")
    copied = mixed.join(covers.where("copies > 1").select("bucket", "cover"), ["bucket", "cover"], "left_semi")
    starts = whole.union(copied.select(*KEY, "first", "last")).union(
        single.select(*KEY, "start", F.col("start").alias("last"))
    )
    ranges = stored(starts.groupBy(*KEY).agg(F.collect_set(F.struct("first", "last")).alias("ranges")), "repeats")
    drop_stored(alive, covers, strings, repeated)
    return ranges


def remove_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400, with_text: bool = True
) -> DataFrame:
    """Cut every byte that lies in a string of ``length`` bytes occurring anywhere else in the corpus.

    Texts are UTF-8 bytes; strings never run from one row into the next, may overlap, and are judged
    on the input. Returns one row per input row: id, n_bytes, n_removed, n_spans (maximal removed
    runs), kept_sha256, and the remaining bytes as ``kept`` when ``with_text`` is set. A null text
    counts as empty; texts shorter than ``length`` lose nothing; rows with equal texts, repeated
    rows included, are copies of each other, so such texts of ``length`` bytes or more lose
    everything. Ids may be null or repeated; other columns are not read. An empty table gives none.
    """
    if length < 16:
        raise ValueError("length must be 16 or more")
    text = named(text_col)
    texts = docs.select(named(id_col).alias("id"), *text_key(text), text.cast("binary").alias("text"))
    ranges = repeated_starts(texts.drop("id"), length)
    schema = f"id {docs.schema[id_col].dataType.simpleString()}, {REMOVED}"
    out = texts.join(ranges, KEY, "left").select("id", "text", "ranges").mapInArrow(removal_rows(length, with_text), schema)
    return out if with_text else out.drop("kept")


def run_repeat_removal(spark: SparkSession, root: str) -> DataFrame:
    """What every document loses when strings of 400 bytes that occur twice are cut out."""
    out = remove_repeats(read_table(spark, root, "documents"), with_text=False)
    return out.withColumnRenamed("id", "doc_id")
