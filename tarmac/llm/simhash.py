"""Near-duplicate documents by the Hamming distance of their SimHash fingerprints.

Links are searched with a table of distances to fixed reference fingerprints (pivots). Distances
are taken block by block, a block being some neighbouring bits. Fingerprints that differ in ``k``
bits agree on all but ``k`` blocks at most, hence also on the distances to every pivot there: those
distances are the join key. Of the pairs found, those whose whole distance to some pivot differs by
more than ``k`` cannot be links (triangle inequality) and go; the rest are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.components import connected_components
from tarmac.llm.tables import named, read_table, stored

HASH_SEED = 42
#: Hashes whose bits are counted at once.
COUNTED = 65_536
PIVOTS = 12


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of a text as a signed number: the bits set in over half of its shingles' hashes."""
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(width)), strict=False))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    total, ones = len(words) - width + 1, np.zeros(64, dtype=np.int64)
    for begin in range(0, total, COUNTED):
        block = np.fromiter(islice(hashes, COUNTED), dtype="<u8", count=min(COUNTED, total - begin))
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprint_rows(shingle_words: int):
    """A task function that replaces texts by their fingerprints."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text.as_py() or b"", shingle_words) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(prints, pa.int64())], names=["id", "fingerprint"]
            )

    return run


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """(id, fingerprint) of every row. A-Z count as lower case; words end at blanks, tabs and line ends."""
    schema = f"id {docs.schema[id_col].dataType.simpleString()}, fingerprint long"
    texts = docs.select(named(id_col).alias("id"), named(text_col).cast("binary").alias("text"))
    return texts.mapInArrow(fingerprint_rows(shingle_words), schema)


def _blocks(count: int) -> list[int]:
    """Masks that split 64 bits into ``count`` runs of nearly equal length, as signed numbers."""
    ends = [64 * i // count for i in range(count + 1)]
    masks = [(1 << high) - (1 << low) for low, high in zip(ends, ends[1:], strict=False)]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def _pivots() -> list[int]:
    """Reference fingerprints: the same well-spread bit patterns in every run."""
    return [xxhash.xxh64_intdigest(str(i), HASH_SEED) - (1 << 63) for i in range(PIVOTS)]


def _distance(a: Column | str, b: Column, mask: int = -1) -> Column:
    """Bits in which two fingerprints differ under a mask."""
    return F.bit_count(F.col(a).bitwiseXOR(b).bitwiseAND(F.lit(mask)) if isinstance(a, str) else a.bitwiseXOR(b))


def distance_table(prints: DataFrame, max_bits: int) -> DataFrame:
    """Every fingerprint with its distance to each pivot, once for each key that its links may share."""
    masks = _blocks(max_bits + 3)
    per_block = F.array(
        *(F.array(*(_distance("fingerprint", F.lit(p), m).cast("tinyint") for p in _pivots())) for m in masks)
    )
    table = prints.select("fingerprint", per_block.alias("by_block"))
    total = F.array(*(sum((F.col("by_block")[b][p] for b in range(1, len(masks))), F.col("by_block")[0][p]).cast("tinyint")
                      for p in range(PIVOTS)))
    agreeing = [
        F.xxhash64(F.lit(i), *(F.col("by_block")[b] for b in blocks))
        for i, blocks in enumerate(combinations(range(len(masks)), 3))
    ]
    return table.select("fingerprint", total.alias("distances"), F.explode(F.array(*agreeing)).alias("agreed"))


def linked_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """All pairs (a, b), a < b, of distinct fingerprints that differ in ``max_bits`` bits or fewer."""
    table = distance_table(prints, max_bits)
    left = table.select("agreed", F.col("fingerprint").alias("a"), F.col("distances").alias("to_a"))
    right = table.select("agreed", F.col("fingerprint").alias("b"), F.col("distances").alias("to_b"))
    apart = F.greatest(*(F.abs(F.col("to_a")[i] - F.col("to_b")[i]) for i in range(PIVOTS)))
    pairs = left.join(right, "agreed").where((F.col("a") < F.col("b")) & (apart <= max_bits))
    return pairs.where(_distance(F.col("a"), F.col("b")) <= max_bits).select("a", "b").distinct()


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """(id, fingerprint, component_id) of every row; the component is the least id reachable by links.

    Rows link when their fingerprints differ in ``max_bits`` bits or fewer. Equal fingerprints are
    handled as one, so thousands of copies cost no more than one text. Null texts and texts without
    a word have fingerprint zero and link like any other. Rows with a null id take part, but never
    name a component unless all its ids are null. Repeated rows give repeated results; other columns
    are not read; an empty table gives none.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    classes = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "classes")
    parts = connected_components(linked_fingerprints(classes.select("fingerprint"), max_bits))
    known = classes.join(parts, F.col("node") == F.col("fingerprint"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    least = known.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named_classes = known.join(least, "component").select("fingerprint", "component_id")
    return prints.join(named_classes, "fingerprint").select("id", "fingerprint", "component_id")


def run_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and component of every document, for three-word shingles and up to two differing bits."""
    found = near_duplicates(read_table(spark, root, "documents"), shingle_words=3, max_bits=2)
    return found.select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
