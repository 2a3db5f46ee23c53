"""Removal of lines that are nearly equal to an earlier line of the corpus.

An exact set-similarity join. A line is the set of its tokens, ordered from rare to common; a token
is a word or a shingle of several words. The few tokens in which two similar sets differ cut this order
into a few pieces, so two neighbouring tokens near its start are the same in both (see :func:`run_length`).
Such runs are far rarer than single words, and the pairs to look at stay few as a corpus grows. The two
runs must lie at places that leave room for the rest of the overlap (positional filter), and the sets
must have nearly equal sizes (length filter). Summaries of each set, one of 64 bits and then one of 256,
rule out most other pairs. Pairs that pass are verified on their whole sets. Lines with the same set are
one set from the start, so a line copied a million times takes part once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.grams import MIX_A, combine
from tarmac.llm.tables import drop_stored, named, read_table, stored, text_key

#: Cells of the table that tells rare shingles from common ones; fixed, so it fits any executor.
#: With more shingles than cells the order gets coarser, which costs time and never a match.
RARITY_BITS = 18
#: A shingle is handled as one number: line within the block, rarity, hash.
LINE_BITS, LEVEL_BITS = 11, 5
HASH_BITS = 64 - LINE_BITS - LEVEL_BITS
BLOCK_LINES = (1 << LINE_BITS) - 1
#: Bytes of text read at once; a longer line is read whole.
BLOCK_BYTES = 1 << 16
#: Whether a byte belongs to a word, and the number that stands for it in hashes.
IN_WORD = ~np.isin(np.arange(256), list(b" \t\n\x0b\f\r"))
BYTE_VALUES = combine(np.arange(256, dtype=np.uint64), np.ones(1, dtype=np.uint64)) * IN_WORD
#: Sets that share a run are first compared with the earliest of them from this number on.
CROWD = 32
#: Large tables are shuffled in so many parts, one after the other, which bounds the disk that shuffles take.
SHUFFLE_PARTS = 3
#: Numbers of 64 bits in the longer summary of a set, a power of two.
SUMMARY_PARTS = 4
LINES = "id {kind}, text_hash long, line int, set_id long, size int, summary array<long>, runs array<long>"
SETS = "set_id long, shingles array<long>"


@lru_cache(maxsize=1)
def place_powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number for every place of a block, and their inverses; products are taken modulo 2 to the 64."""
    numbers = int(MIX_A), pow(int(MIX_A), -1, 1 << 64)
    return tuple(np.cumprod(np.array([1] + [number] * count, dtype=np.uint64)) for number in numbers)


def word_hashes(data: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Hash of every word of a block: a polynomial of its bytes; the white space behind it counts as zero."""
    powers, inverses = place_powers(max(1 << len(data).bit_length(), 2 * BLOCK_BYTES))
    values = BYTE_VALUES.take(data)
    values *= powers[: len(data)]
    return np.add.reduceat(values, begins) * inverses[begins]


def _segments(texts: list[bytes]) -> Iterator[tuple[int, int, bytes]]:
    """Texts, long ones cut at line ends: text, number of the first line, bytes."""
    for i, text in enumerate(texts):
        begin = line = 0
        while len(text) - begin > BLOCK_BYTES and (end := text.find(b"\n", begin + BLOCK_BYTES)) >= 0:
            yield i, line, text[begin:end]
            line += text.count(b"\n", begin, end) + 1
            begin = end + 1
        yield i, line, text[begin:]


def _read_lines(segments: list[tuple[int, int, bytes]]) -> Iterator[tuple[np.ndarray, ...]]:
    of, at, parts = zip(*segments, strict=True)
    data = np.frombuffer(b"\n".join(parts), dtype=np.uint8)
    in_word = IN_WORD.take(data)
    begins = np.flatnonzero(in_word & ~np.concatenate([[False], in_word[:-1]]))
    if not len(begins):
        return
    hashes = word_hashes(data, begins)
    line = np.searchsorted(np.flatnonzero(data == ord("\n")), begins)
    first_words = np.flatnonzero(np.diff(line, prepend=-1))
    line, counts = line[first_words], np.diff(first_words, append=len(begins))
    first_lines = np.cumsum([0, *(part.count(b"\n") + 1 for part in parts[:-1])])
    segment = np.searchsorted(first_lines, line, side="right") - 1
    of, at = np.array(of)[segment], np.array(at)[segment] + line - first_lines[segment]
    for begin in range(0, len(line), BLOCK_LINES):
        some = slice(begin, begin + BLOCK_LINES)
        low = first_words[begin]
        yield hashes[low : low + counts[some].sum()], counts[some], of[some], at[some]


def line_blocks(texts: list[bytes]) -> Iterator[tuple[np.ndarray, ...]]:
    """Lines with a word, some at a time: hashes of all words, words per line, text, line in the text."""
    held, size = [], 0
    for segment in _segments(texts):
        held.append(segment)
        size += len(segment[2])
        if size >= BLOCK_BYTES:
            yield from _read_lines(held)
            held, size = [], 0
    if held:
        yield from _read_lines(held)


def shingle_hashes(words: np.ndarray, counts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash, line) of every shingle of ``width`` words; a shorter line is one shingle of all its words."""
    ends = np.cumsum(counts)
    starts = ends - counts
    line = np.repeat(np.arange(len(counts)), counts)
    left = ends[line] - np.arange(len(words))
    hashes, lines, rolled = [], [], np.zeros(len(words), dtype=np.uint64)
    for size in range(1, width + 1):
        rolled = combine(rolled[: len(words) - size + 1], words[size - 1 :])
        if size == width:
            begin = np.flatnonzero(left >= width)
        else:
            begin = starts[counts == size]
        hashes.append(rolled[begin])
        lines.append(line[begin])
        if size == len(words):
            break
    return np.concatenate(hashes), np.concatenate(lines)


def _texts(batch: pa.RecordBatch) -> list[bytes]:
    return [text.as_py() or b"" for text in batch.column("text")]


def rarity_rows(width: int):
    """A task function that counts shingles by the leading bits of their hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << RARITY_BITS, dtype=np.int64)
        held, size = [], 0
        for batch in batches:
            for words, per_line, _, _ in line_blocks(_texts(batch)):
                hashes, _ = shingle_hashes(words, per_line, width)
                held.append((hashes >> np.uint64(64 - RARITY_BITS)).astype(np.int32))
                size += len(hashes)
                if size > 4 * len(counts):
                    counts += np.bincount(np.concatenate(held), minlength=len(counts))
                    held, size = [], 0
        if held:
            counts += np.bincount(np.concatenate(held), minlength=len(counts))
        cells = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(counts[cells])], names=["cell", "count"])

    return run


def ordered_sets(
    words: np.ndarray, counts: np.ndarray, width: int, levels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of all lines, rare ones first within a line, and the number in each line."""
    hashes, line = shingle_hashes(words, counts, width)
    level = levels[hashes >> np.uint64(64 - RARITY_BITS)]
    key = line.astype(np.uint64) << np.uint64(LEVEL_BITS) | level
    key = np.sort(key << np.uint64(HASH_BITS) | hashes & np.uint64((1 << HASH_BITS) - 1))
    key = key[np.r_[True, key[1:] != key[:-1]]]
    sizes = np.bincount((key >> np.uint64(64 - LINE_BITS)).astype(np.int64), minlength=len(counts))
    return key & np.uint64((1 << (64 - LINE_BITS)) - 1), sizes


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))


def run_length(threshold: float) -> int:
    """How many neighbouring tokens two similar sets are sure to share.

    With ``h`` tokens in one set only, the others form ``h + 1`` pieces at most, and one piece has two tokens
    if ``h + 2`` are shared. From a similarity of 0.75 on, that holds for all sets that differ at all.
    """
    return 2 if threshold >= 0.75 else 1


def first_runs(shingles: np.ndarray, sizes: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Runs near the start of every ordered set, and their number in each; two similar sets have one in common.

    A set of ``n`` tokens has at most ``(1 - threshold) * n`` that a similar one lacks, and as many differ in
    all if the other set is the smaller one. Among the first tokens looked at, enough for a run are then shared.
    """
    length = run_length(threshold)
    looked_at = np.floor(length * (1 - threshold) * sizes + 1e-6).astype(np.int64) + length
    counts = np.maximum(np.minimum(looked_at, sizes) - length + 1, 0)
    place = np.arange(len(shingles)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    begins = np.flatnonzero(place < np.repeat(counts, sizes))
    return (shingles[begins] if length == 1 else combine(shingles[begins], shingles[begins + 1])), counts


def line_rows(width: int, levels: np.ndarray, threshold: float):
    """A task function that lists every line with the identity, size and first runs of its set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, counts, of, at in line_blocks(_texts(batch)):
                shingles, sizes = ordered_sets(words, counts, width, levels)
                begins = np.cumsum(sizes) - sizes
                mixed = combine(shingles, np.zeros(1, dtype=np.uint64))
                identity = combine(np.add.reduceat(mixed, begins), np.bitwise_xor.reduceat(shingles, begins))
                bit, part = np.uint64(1) << (shingles & np.uint64(63)), shingles >> np.uint64(6) & np.uint64(SUMMARY_PARTS - 1)
                parts = [np.bitwise_or.reduceat(bit * (part == i), begins) for i in range(SUMMARY_PARTS)]
                summary = np.stack(parts, axis=1).ravel()
                rows = pa.array(of)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").take(rows),
                        batch.column("text_hash").take(rows),
                        pa.array(at.astype(np.int32)),
                        pa.array(identity.view(np.int64)),
                        pa.array(sizes.astype(np.int32)),
                        _lists(summary, np.full(len(sizes), SUMMARY_PARTS)),
                        _lists(*first_runs(shingles, sizes, threshold)),
                    ],
                    names=["id", "text_hash", "line", "set_id", "size", "summary", "runs"],
                )

    return run


def set_rows(width: int, levels: np.ndarray):
    """A task function that lists the whole sets of the lines named with a text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            asked = [{x["line"]: x["set_id"] for x in wanted} for wanted in batch.column("wanted").to_pylist()]
            for words, counts, of, at in line_blocks(_texts(batch)):
                found = [asked[text].get(line) for text, line in zip(of.tolist(), at.tolist(), strict=True)]
                ids = [set_id for set_id in found if set_id is not None]
                if not ids:
                    continue
                chosen = np.array([set_id is not None for set_id in found])
                shingles, sizes = ordered_sets(words[np.repeat(chosen, counts)], counts[chosen], width, levels)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), _lists(shingles, sizes)],
                    names=["set_id", "shingles"],
                )

    return run


def _rarity(texts: DataFrame, width: int) -> np.ndarray:
    """Rarity level of every cell: the number of binary digits of its count over all lines."""
    levels = np.zeros(1 << RARITY_BITS, dtype=np.uint64)
    counts = texts.select("text").mapInArrow(rarity_rows(width), "cell long, count long")
    for cell, level in counts.groupBy("cell").agg(F.sum("count")).toLocalIterator():
        levels[cell] = min(level.bit_length(), (1 << LEVEL_BITS) - 1)
    return levels


def in_parts(table: DataFrame, key: str) -> list[DataFrame]:
    """The rows of a table in ``SHUFFLE_PARTS`` parts; those with the same number as key are together."""
    return [table.where(F.pmod(key, F.lit(SHUFFLE_PARTS)) == part) for part in range(SHUFFLE_PARTS)]


def line_classes(lines: DataFrame, place: Column) -> DataFrame:
    """One row for each distinct set, with its number of lines and the first place it occurs ``at``."""
    first = [F.first(c).alias(c) for c in ("summary", "runs")]
    columns = [F.count("*").alias("copies"), F.min(place).alias("at"), *first]
    parts = [stored(some.groupBy("set_id", "size").agg(*columns), "line_classes") for some in in_parts(lines, "set_id")]
    return reduce(DataFrame.union, parts)


def shared_runs(sets: DataFrame) -> DataFrame:
    """(run, set_id, size, bits, i, crowd) for every first run that two or more sets have; ``i`` is its place.

    Most runs occur once and go here. A crowd is ``CROWD`` or more sets with a common run, such as
    the variants of one line in thousands of near copies.
    """
    bits = reduce(Column.bitwiseOR, (F.col("summary")[i] for i in range(SUMMARY_PARTS)))
    members = sets.select("set_id", "size", bits.alias("bits"), "runs")
    members = members.select("set_id", "size", "bits", F.posexplode("runs").alias("i", "run"))
    crowd = (F.col("count") >= CROWD).alias("crowd")
    parts = []
    for some in in_parts(members, "run"):
        groups = stored(some.groupBy("run").count().where("count > 1"), "shared_runs")
        parts.append(stored(some.join(groups, "run").select("run", "set_id", "size", "bits", "i", crowd), "shared_by_lines"))
        drop_stored(groups)
    return reduce(DataFrame.union, parts)


def needed_overlap(sizes: Column, threshold: float) -> Column:
    """Shingles that two similar sets with so many shingles together must share."""
    return F.ceil(threshold / (1 + threshold) * sizes - F.lit(1e-9))


def bits_alone(a: Column, b: Column) -> Column:
    """How many bits ``a`` has that ``b`` lacks."""
    return F.bit_count(a.bitwiseAND(F.bitwise_not(b)))


def room_for_overlap(threshold: float) -> Column:
    """Length and positional filter for sets of ``n`` and ``m`` shingles that share the run at ``i`` and ``j``.

    Every shingle sets one of 64 bits. Bits that only one set has (``p``, ``q``) are shingles that the other lacks.
    """
    n, m, p, q = map(F.col, "nmpq")
    alone = [bits_alone(a, b) for a, b in ((p, q), (q, p))]
    lengths = F.least(n, m) >= threshold * F.greatest(n, m) - F.lit(1e-9)
    i, j = F.col("i"), F.col("j")
    most = F.least(F.least(i, j) + F.least(n - i, m - j), n - alone[0], m - alone[1])
    return lengths & (most >= needed_overlap(n + m, threshold))


def candidate_pairs(members: DataFrame, threshold: float, settled: Column | None = None) -> DataFrame:
    """Pairs (small, large) of sets that share a run and pass the positional and length filters.

    ``small`` has the smaller identity. Pairs of two ``settled`` sets are left out.
    """
    done = F.lit(False) if settled is None else settled
    sides = members.select("run", "set_id", "size", "bits", "i", done.alias("done"))
    small, large = sides.toDF("run", "small", "n", "p", "i", "a"), sides.toDF("run", "large", "m", "q", "j", "b")
    passed = (F.col("small") < F.col("large")) & ~(F.col("a") & F.col("b")) & room_for_overlap(threshold)
    return small.join(large, "run").where(passed).select("small", "large").distinct()


def pairs_with_earliest(crowded: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Pairs (small, large) of each set with the earliest set of every crowd it is in, if lengths and places allow.

    In a crowd of variants most resemble the earliest, and are settled without a comparison among themselves.
    """
    dated = crowded.drop("crowd").join(sets.select("set_id", "at"), "set_id")
    earliest = dated.groupBy("run").agg(F.min(F.struct("at", "set_id", "size", "bits", "i")).alias("first"))
    names = ["run", "set_id", "size", "bits", "i"]
    earliest = earliest.select("run", *(f"first.{name}" for name in names[1:])).toDF("run", "small", "n", "p", "i")
    earliest = stored(earliest, "earliest_lines")
    others = crowded.select(names).toDF("run", "large", "m", "q", "j")
    pairs = others.join(earliest, "run")
    pairs = pairs.where((F.col("small") != F.col("large")) & room_for_overlap(threshold))
    return pairs.select(F.least("small", "large").alias("small"), F.greatest("small", "large").alias("large")).distinct()


def whole_sets(pairs: DataFrame, texts: DataFrame, sets: DataFrame, width: int, levels: np.ndarray) -> DataFrame:
    """(set_id, shingles) of every set in the pairs, read from the text where it occurs first."""
    ids = pairs.select(F.col("small").alias("set_id")).union(pairs.select("large")).distinct()
    wanted = (
        sets.join(ids, "set_id")
        .select("at.id", "at.text_hash", F.struct("at.line", "set_id").alias("asked"))
        .groupBy("id", "text_hash")
        .agg(F.collect_set("asked").alias("wanted"))
    )
    same = texts["id"].eqNullSafe(wanted["id"]) & (texts["text_hash"] == wanted["text_hash"])
    whole = texts.join(wanted, same).select(texts["text"], "wanted").mapInArrow(set_rows(width, levels), SETS)
    return stored(whole.dropDuplicates(["set_id"]), "line_sets")


def similar_pairs(pairs: DataFrame, whole: DataFrame, threshold: float) -> DataFrame:
    """Those of the pairs that have a Jaccard similarity of ``threshold`` or more."""
    joined = pairs.join(whole.toDF("small", "a"), "small").join(whole.toDF("large", "b"), "large")
    shared = F.size(F.array_intersect("a", "b"))
    similar = shared >= threshold * (F.size("a") + F.size("b") - shared) - F.lit(1e-9)
    return joined.where(similar).drop("a", "b")


def when(place: str) -> Column:
    """What decides which of two lines comes first."""
    return F.struct(f"{place}.no_id", f"{place}.id", f"{place}.line")


def with_later(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Pairs whose long summaries leave room for the overlap, with ``later``, the set that first occurs after the other.

    Pairs that begin at one place are left out, for neither comes later.
    """
    places = sets.select("set_id", when("at").alias("place"), "size", "summary")
    dated = pairs.join(places.toDF("small", "a", "n", "p"), "small").join(places.toDF("large", "b", "m", "q"), "large")
    only_p, only_q = (
        sum(bits_alone(F.col(x)[i], F.col(y)[i]) for i in range(SUMMARY_PARTS)) for x, y in (("p", "q"), ("q", "p"))
    )
    n, m = F.col("n"), F.col("m")
    room = F.least(n - only_p, m - only_q) >= needed_overlap(n + m, threshold)
    later = F.when(F.col("a") > F.col("b"), F.col("small")).otherwise(F.col("large"))
    return dated.where(room & (F.col("a") != F.col("b"))).select("small", "large", later.alias("later"))


def later_sets(
    pairs: DataFrame, texts: DataFrame, sets: DataFrame, width: int, levels: np.ndarray, threshold: float
) -> DataFrame:
    """set_id of every set that is similar to an earlier one it is paired with."""
    whole = whole_sets(pairs, texts, sets, width, levels)
    found = stored(similar_pairs(pairs, whole, threshold).select(F.col("later").alias("set_id")).distinct(), "similar_lines")
    drop_stored(whole)
    return found


def slimmer(table: DataFrame, columns: list[str], purpose: str) -> DataFrame:
    """Some columns of a stored table, which they replace on disk."""
    kept = stored(table.select(columns), purpose)
    drop_stored(table)
    return kept


def repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8, shingle_words: int = 1
) -> DataFrame:
    """Lines to remove: id, text_hash (of the whole text) and lines, an array of line numbers from 0."""
    text = named(text_col)
    texts = docs.select(named(id_col).alias("id"), text_key(text)[0], text.cast("binary").alias("text"))
    levels = _rarity(texts, shingle_words)
    schema = LINES.format(kind=docs.schema[id_col].dataType.simpleString())
    lines = stored(texts.mapInArrow(line_rows(shingle_words, levels, threshold), schema), "lines")
    # A null id comes after all others.
    place = F.struct(F.col("id").isNull().alias("no_id"), "id", "line", "text_hash")
    sets = line_classes(lines, place)
    lines = slimmer(lines, ["id", "text_hash", "line", "set_id"], "line_places")
    members = shared_runs(sets)
    sets = slimmer(sets, ["set_id", "copies", "at", "size", "summary"], "set_places")
    crowded = members.where("crowd")
    pairs = candidate_pairs(members.where("not crowd"), threshold).union(pairs_with_earliest(crowded, sets, threshold))
    pairs = stored(with_later(pairs.distinct(), sets, threshold), "line_pairs")
    settled = later_sets(pairs, texts, sets, shingle_words, levels, threshold)
    # One earlier match settles a set, so only the others are compared with their whole crowd.
    done = settled.select("set_id", F.lit(True).alias("settled"))
    rest = candidate_pairs(crowded.join(done, "set_id", "left"), threshold, F.coalesce("settled", F.lit(False)))
    rest = with_later(rest.join(pairs, ["small", "large"], "left_anti"), sets, threshold)
    rest = stored(rest.join(settled, rest["later"] == settled["set_id"], "left_anti"), "pairs_in_crowds")
    drop_stored(members, pairs)
    settled = settled.union(later_sets(rest, texts, sets, shingle_words, levels, threshold)).withColumn("settled", F.lit(True))
    first = sets.join(settled, "set_id", "left").where("copies > 1 or settled")
    first = first.select("set_id", "settled", F.col("at").alias("first_at"))
    # Only the id and the line number decide which of two lines comes later.
    later = lines.select("id", "text_hash", "line", "set_id", place.alias("at")).join(first, "set_id")
    gone = F.col("settled").isNotNull() | (when("at") > when("first_at"))
    out = stored(later.where(gone).groupBy("id", "text_hash").agg(F.collect_set("line").alias("lines")), "repeated_lines")
    drop_stored(lines, sets, rest)
    return out


def drop_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8, shingle_words: int = 1
) -> DataFrame:
    """The rows of ``docs`` with repeated lines taken out of their text.

    A line goes when its words, or its shingles of ``shingle_words`` words, have a Jaccard similarity
    of ``threshold`` or more with those of a line that comes earlier by id, then by line number. A
    line of fewer words than a shingle has is one shingle. Lines end at ``\\n``, words at any ASCII white space; lines
    without a word stay. All columns and rows are kept: a document whose every line occurred before
    ends with an empty text, a null text stays null. Rows with a null id come last. Rows that share
    an id and a line number, such as repeated rows, don't remove that line from each other.
    """
    found = repeated_lines(docs, id_col, text_col, threshold, shingle_words)
    # Aliased tables keep columns of the same name apart.
    left, right = docs.alias("docs"), found.alias("found")
    same = F.col(f"docs.`{id_col}`").eqNullSafe(F.col("found.id")) & (
        F.xxhash64(F.col(f"docs.`{text_col}`")) == F.col("found.text_hash")
    )
    joined = left.join(right, same, "left").select(
        F.struct("docs.*").alias("doc"),
        F.col("found.lines").alias("gone"),
        F.when(F.col("found.lines").isNotNull(), F.split(F.col(f"docs.`{text_col}`"), "\n", -1)).alias("lines"),
    )
    staying = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone")
    cut = F.array_join(F.transform(staying, lambda i: F.get("lines", i)), "\n")
    new = F.when(F.col("gone").isNull(), F.col("doc")[text_col]).otherwise(cut)
    return joined.select(*(new.alias(c) if c == text_col else F.col("doc")[c].alias(c) for c in docs.columns))


def run_line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that nearly equal an earlier line of the corpus."""
    docs = read_table(spark, root, "documents")
    lines = F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1
    return drop_repeated_lines(docs.select("doc_id", "text")).withColumn("n_lines", lines)
