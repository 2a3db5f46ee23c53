"""A quality score for every text, voted by its nearest labelled texts.

Texts are described by their words, by how often each pattern of four character classes occurs
(letter, capital, digit, blank, mark and so on) and by how often words repeat. The latter hold for any
language; words tell apart texts of the same shape.
Latent-semantic vectors come from them by a truncated singular value decomposition that is learned
on a bounded sample of labelled texts; every text is then compared with every vector of the sample.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable
from itertools import islice
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.tables import named, read_table

#: Terms that count character patterns, two that count repeated words, and terms that count words by hash.
PATTERNS = 1024
WORDS = 1024
TERMS = PATTERNS + 2 + WORDS
#: How much words count beside shapes; with more, rare words hide a poor shape.
WORD_WEIGHT = 0.2
#: Distinct words remembered by a process before it starts afresh.
REMEMBERED = 300_000
#: Texts compared with the labelled vectors at once.
BLOCK = 256


def _character_classes() -> np.ndarray:
    """Class of every byte: letters of any script are alike, marks are told apart."""
    classes = np.zeros(256, dtype=np.uint16)
    marks = [" ", "\n", ".,", "!?", "|", "*#$%&<>", ";:'\"-()"]
    for byte in range(128):
        char = chr(byte)
        by_mark = next((i for i, group in enumerate(marks) if char in group), len(marks))
        classes[byte] = 0 if char.islower() else 1 if char.isupper() else 2 if char.isdigit() else 3 + by_mark
    return classes


CLASSES = _character_classes()
#: The term of each pattern of four classes.
PATTERN_TERMS = (np.arange(1 << 16) * 2654435761 % (1 << 32) * PATTERNS >> 32).astype(np.uint16)


class WordTerms(dict):
    """The term of each word, without regard to ASCII letter case and punctuation."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = term = zlib.crc32(word.lower().strip(b".,;:!?\"'()")) % WORDS
        return term


WORD_TERMS = WordTerms()


def terms(text: bytes) -> np.ndarray:
    """How often each term occurs in a text, on a logarithmic scale; words count less."""
    out = np.zeros(TERMS, dtype=np.float32)
    kinds = CLASSES[np.frombuffer(text, dtype=np.uint8)]
    if len(kinds) >= 4:
        pattern = kinds[:-3] << 12 | kinds[1:-2] << 8 | kinds[2:-1] << 4 | kinds[3:]
        out[:PATTERNS] = np.bincount(PATTERN_TERMS[pattern], minlength=PATTERNS)
    words = text.split()
    out[PATTERNS] = len(words) - len(set(words))
    out[PATTERNS + 1] = sum(map(eq, words, islice(words, 1, None)))
    if words:
        hashed = np.fromiter(map(WORD_TERMS.__getitem__, words), dtype=np.int64, count=len(words))
        out[PATTERNS + 2 :] = np.bincount(hashed, minlength=WORDS)
    out = np.log1p(out)
    out[PATTERNS + 2 :] *= WORD_WEIGHT
    return out


def unit_rows(matrix: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; zero rows stay zero."""
    lengths = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(lengths > 0, lengths, 1)


def main_directions(matrix: np.ndarray, dimensions: int, passes: int = 8) -> np.ndarray:
    """The right singular vectors of the largest singular values, found by subspace iteration.

    Nothing is held beside the matrix but a few columns.
    """
    spare = min(dimensions + 16, *matrix.shape)
    basis = np.random.default_rng(0).normal(size=(matrix.shape[1], spare)).astype(np.float32)
    for _ in range(passes):
        basis, _ = np.linalg.qr(matrix.T @ (matrix @ basis))
    _, _, turned = np.linalg.svd(matrix @ basis, full_matrices=False)
    return np.ascontiguousarray((basis @ turned.T)[:, :dimensions]).astype(np.float32)


class Neighbours:
    """Latent-semantic vectors of labelled texts, and votes by similarity.

    ``counts`` is weighted in place, for it is the largest thing that the driver holds.
    """

    def __init__(self, counts: np.ndarray, labels: np.ndarray, dimensions: int, voters: int, sharpness: int):
        present = np.count_nonzero(counts, axis=0)
        self.weights = np.log((1 + len(counts)) / (1 + present)).astype(np.float32) + np.float32(0.01)
        counts *= self.weights
        lengths = np.linalg.norm(counts, axis=1, keepdims=True)
        counts /= np.where(lengths > 0, lengths, 1)
        self.projection = main_directions(counts, dimensions)
        self.vectors = unit_rows(counts @ self.projection).T.copy()
        self.labels = labels.astype(np.float32)
        self.voters = min(voters, len(labels))
        self.sharpness = sharpness

    def scores(self, counts: np.ndarray) -> np.ndarray:
        """Share of label 1 among the nearest vectors, weighted by cosine similarity; 0 where nothing is alike."""
        similar = unit_rows((counts * self.weights) @ self.projection) @ self.vectors
        nearest = np.argpartition(-similar, self.voters - 1, axis=1)[:, : self.voters]
        votes = np.maximum(np.take_along_axis(similar, nearest, axis=1), 0) ** self.sharpness
        total = votes.sum(axis=1)
        return np.clip((votes * self.labels[nearest]).sum(axis=1) / np.where(total > 0, total, 1), 0, 1)


def _term_rows(batches):
    for batch in batches:
        counts = [terms(text.as_py() or b"").tobytes() for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([pa.array(counts, pa.binary()), batch.column("label")], names=["counts", "label"])


def train(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_labelled: int = 3000,
    dimensions: int = 64,
    voters: int = 15,
    sharpness: int = 4,
) -> Callable[[Column], Column]:
    """Learn from labelled texts; the result turns a text column into a score column.

    ``labels`` has ``id_col`` and ``label_col`` (0 or 1). At most ``max_labelled`` labelled rows are
    used, chosen by a hash of their id, which bounds what the driver and the executors hold (about
    8 KB a row while training). Null ids and labels are left out; of repeated ids one is used. A
    score lies between 0 and 1, higher for label 1. Null and empty texts score 0. Without any usable
    label every text scores 0.5.
    """
    known = labels.select(named(id_col).alias("id"), named(label_col).cast("int").alias("label")).dropna()
    known = known.groupBy("id").agg(F.max("label").alias("label"))
    chosen = known.orderBy(F.xxhash64(F.col("id").cast("string")), "id").limit(max_labelled)
    texts = docs.select(named(id_col).alias("id"), named(text_col).cast("binary").alias("text"))
    # The limit above bounds the broadcast table.
    sample = texts.join(F.broadcast(chosen), "id").select("text", "label")
    # A repeated document may repeat its label, hence the second limit.
    rows = sample.mapInArrow(_term_rows, "counts binary, label int").limit(max_labelled).toArrow()
    if not rows.num_rows:
        return lambda text: F.lit(0.5)
    known_labels = rows.column("label").to_numpy()
    counts = np.empty((rows.num_rows, TERMS), dtype=np.float32)
    for i, item in enumerate(rows.column("counts")):
        counts[i] = np.frombuffer(item.as_buffer(), dtype=np.float32)
    del rows, item
    model = Neighbours(counts, known_labels, dimensions, voters, sharpness)
    del counts

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        out = []
        for begin in range(0, len(texts), BLOCK):
            block = np.stack([terms(text.as_py() or b"") for text in texts[begin : begin + BLOCK]])
            out.append(model.scores(block).astype(np.float64))
        return pa.array(np.concatenate(out) if out else [], pa.float64())

    return lambda text: score(text.cast("binary"))


def held_out(id_column: Column) -> Column:
    """Whether a row is kept for measuring: one in three, by a checksum of its id."""
    return F.coalesce(F.crc32(id_column.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def score_documents(spark: SparkSession, docs: DataFrame, root: str) -> Callable[[Column], Column]:
    """A scorer for the corpus under ``root``, trained on its labels without the held-out rows."""
    labels = read_table(spark, root, "labels").where(~held_out(F.col("doc_id")))
    return train(docs, labels)


def run_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, and whether its label was held out."""
    docs = read_table(spark, root, "documents")
    score = score_documents(spark, docs, root)
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
