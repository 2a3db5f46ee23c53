"""Byte-level BPE encoding and decoding.

Texts are split without a regular expression. Every code point gets a class; where a piece begins
follows from the classes of neighbours, but for one case: an apostrophe before ``s``, ``t``, ``re``
and so on begins a contraction unless it belongs to a run of marks. That depends on all before it,
and is found by a scan over transition functions, which compose associatively and so can be joined
for a whole text at once. Pieces then go through pair merging, whose results are remembered.
"""

from __future__ import annotations

import base64
import heapq
import os
import sys
import unicodedata
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.tables import named, read_table

#: What a contraction has after its apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
LETTER, NUMBER, OTHER, SPACE, BREAK = range(5)
#: Code points with the Unicode property White_Space.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
#: Functions on two states (0: a piece may begin, 1: inside a run of marks): always 0, keep, always 1.
CLOSE, KEEP, OPEN = range(3)
#: Pieces up to this length are merged by looking at all pairs again after each merge.
SHORT_PIECE = 40
#: Pieces remembered by a task before it starts afresh.
REMEMBERED = 400_000
ENCODED = "id {kind}, ids array<int>, offsets array<int>"


def code_point_classes() -> np.ndarray:
    """Class of every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    out = np.fromiter(
        (kinds.get(unicodedata.category(chr(i))[0], OTHER) for i in range(sys.maxunicode + 1)), dtype=np.uint8
    )
    out[WHITE_SPACE] = BREAK
    out[ord(" ")] = SPACE
    return out


def scan(functions: np.ndarray) -> np.ndarray:
    """State after every place, from state 0: each function composed with all before it.

    Spans double until every composed function ignores the state before its span.
    """
    composed, span = functions.copy(), 1
    while span < len(composed) and (composed == KEEP).any():
        before = composed[:-span].copy()
        composed[span:] = np.where(composed[span:] == KEEP, before, composed[span:])
        span *= 2
    return composed == OPEN


def piece_starts(text: str, classes: np.ndarray) -> np.ndarray:
    """Where the pieces of a non-empty text begin, counted in code points."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    kind = classes[points]
    blank = kind >= SPACE
    starts = np.empty(len(kind), dtype=bool)
    starts[0] = True
    changed = kind[1:] != kind[:-1]
    # A blank joins the word, number or marks after it; other white space doesn't.
    np.logical_and(changed, blank[1:] | (kind[:-1] != SPACE), out=starts[1:])
    # A run of white space is one piece, but its last place stands alone if something follows.
    inner = blank[1:] & blank[:-1]
    starts[1:][inner] = False
    last = inner[:-1] & ~blank[2:]
    starts[1:-1][last] = True

    marks = np.flatnonzero(points == ord("'"))
    if len(marks):
        lengths = np.zeros(len(marks), dtype=np.int64)
        padded = np.concatenate([points, np.zeros(2, dtype=np.uint32)])
        for ending in CONTRACTIONS:
            same = np.all([padded[marks + 1 + i] == ord(c) for i, c in enumerate(ending)], axis=0)
            lengths[same] = len(ending)
        marks, lengths = marks[lengths > 0], lengths[lengths > 0]
        functions = np.array([CLOSE, CLOSE, OPEN, OPEN, CLOSE], dtype=np.uint8)[kind]
        functions[marks] = KEEP
        begins = ~np.concatenate([[False], scan(functions)])[marks]
        marks, ends = marks[begins], (marks + lengths + 1)[begins]
        starts[marks + 1] = False
        ends = ends[ends < len(starts)]
        starts[ends] |= ~blank[ends] | starts[ends]
    return np.flatnonzero(starts)


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> tuple[int, ...]:
    """Ids of a piece: the adjacent pair with the lowest rank is merged, leftmost first, until none is left."""
    if (whole := ranks.get(piece)) is not None:
        return (whole,)
    if len(piece) > SHORT_PIECE:
        return _merge_long(piece, ranks)
    parts = [piece[i : i + 1] for i in range(len(piece))]
    none = len(ranks)
    pairs = [ranks.get(a + b, none) for a, b in zip(parts, parts[1:], strict=False)]
    while pairs and (low := min(pairs)) < none:
        i = pairs.index(low)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
        del pairs[i]
        if i:
            pairs[i - 1] = ranks.get(parts[i - 1] + parts[i], none)
        if i < len(pairs):
            pairs[i] = ranks.get(parts[i] + parts[i + 1], none)
    return tuple(ranks[part] for part in parts)


def _merge_long(piece: bytes, ranks: dict[bytes, int]) -> tuple[int, ...]:
    """The same merges with a queue of pairs, for pieces of any length."""
    size = len(piece)
    end = list(range(1, size + 1))  # end of the part that begins at each place; 0 once merged away
    before = list(range(-1, size))
    queue = [(ranks[piece[i : i + 2]], i, i + 1, i + 2) for i in range(size - 1) if piece[i : i + 2] in ranks]
    heapq.heapify(queue)

    def offer(left: int) -> None:
        middle = end[left]
        if middle < size and (rank := ranks.get(piece[left : end[middle]])) is not None:
            heapq.heappush(queue, (rank, left, middle, end[middle]))

    while queue:
        _, left, middle, right = heapq.heappop(queue)
        if end[left] != middle or end[middle] != right:
            continue
        end[left], end[middle] = right, 0
        if right < size:
            before[right] = left
        offer(left)
        if left:
            offer(before[left])
    ids, at = [], 0
    while at < size:
        ids.append(ranks[piece[at : end[at]]])
        at = end[at]
    return tuple(ids)


class Merged(dict):
    """Ids of every piece met so far."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks

    def __missing__(self, piece: str) -> tuple[int, ...]:
        found = self[piece] = merge_pairs(piece.encode("utf-8", "surrogatepass"), self.ranks)
        return found


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: a line holds a token in base64 and its id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _encode_rows(ranks: dict[bytes, int], classes: np.ndarray):
    lengths = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
    for token, rank in ranks.items():
        lengths[rank] = len(token)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged = Merged(ranks)
        for batch in batches:
            ids, offsets, ends = [np.zeros(0, np.int32)], [np.zeros(0, np.int32)], [0]
            for text in batch.column("text"):
                if text := text.as_py():
                    if len(merged) > REMEMBERED:
                        merged.clear()
                    starts = piece_starts(text, classes).tolist()
                    pieces = map(text.__getitem__, map(slice, starts, [*starts[1:], len(text)]))
                    ids.append(np.fromiter(chain.from_iterable(map(merged.__getitem__, pieces)), dtype=np.int32))
                    size = lengths[ids[-1]]
                    offsets.append((np.cumsum(size) - size).astype(np.int32))
                    ends.append(ends[-1] + len(size))
                else:
                    ends.append(ends[-1])
            places = pa.array(ends, pa.int32())
            columns = [pa.ListArray.from_arrays(places, pa.array(np.concatenate(x))) for x in (ids, offsets)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], names=["id", "ids", "offsets"])

    return run


def encode_texts(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ids, offsets) of every row: token ids and the byte at which each token begins.

    ``rank_file`` is on the driver's machine and sent along with the tasks. Special tokens are not
    recognised: their strings are ordinary text. Null and empty texts have no tokens, ids may be
    null or repeated, other columns are not read, and an empty table gives none.
    """
    schema = ENCODED.format(kind=docs.schema[id_col].dataType.simpleString())
    texts = docs.select(named(id_col).alias("id"), named(text_col).cast("string").alias("text"))
    return texts.mapInArrow(_encode_rows(read_ranks(rank_file), code_point_classes()), schema)


def decoder(rank_file: str):
    """A function from a column of token ids to a column of the bytes they stand for."""
    tokens = {rank: token for token, rank in read_ranks(rank_file).items()}

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return pa.array([None if row is None else b"".join(map(tokens.__getitem__, row)) for row in map(_numbers, ids)], pa.binary())

    return decode


def _numbers(row: pa.ListScalar) -> list[int] | None:
    return None if row.values is None else row.values.to_numpy(zero_copy_only=False).tolist()


def _joined(ids: Column) -> Column:
    return F.array_join(ids.cast("array<string>"), ",")


def run_byte_pair_round_trip(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and checksums of every document's ids and of the text decoded from them."""
    rank_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoded = encode_texts(read_table(spark, root, "documents"), rank_file)
    return encoded.select(
        F.col("id").alias("doc_id"),
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(_joined(F.col("ids")), 256).alias("ids_sha256"),
        F.sha2(decoder(rank_file)(F.col("ids")), 256).alias("decoded_sha256"),
    )
