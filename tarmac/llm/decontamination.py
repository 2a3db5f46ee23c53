"""Finding benchmark questions in a corpus, also with other numbers, names or units filled in.

Texts become templates in two ways. Both put typed placeholders (slots) for numbers and units. One
compares all words without regard to letter case; the other puts one more slot for every run of
capitalised words, so that a name may have any number of words. Windows of template tokens are hashed
and joined. A shared window counts only if its slots are filled consistently: each value of the
question always stands for the same value of the document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.grams import combine
from tarmac.llm.tables import named, read_table, stored

TOKEN = re.compile(r"\d+(?:[.,:]\d+)*|[^\W\d_]+")
#: Units of measurement by dimension; units that are also common words are left out.
UNITS = {
    "length": "mm cm dm km metre metres meter meters kilometre kilometres kilometer kilometers mile miles feet inch inches yard yards",
    "mass": "mg kg gram grams kilogram kilograms ounce ounces pound pounds tonne tonnes",
    "time": "ms sec second seconds minute minutes hour hours day days week weeks month months year years",
    "volume": "ml cl litre litres liter liters gallon gallons pint pints",
    "money": "usd eur gbp dollar dollars euro euros cent cents",
    "share": "percent",
    "speed": "kmh mph",
    "energy": "joule joules kwh watt watts volt volts",
}
#: Template codes below this are placeholders; this one is a name's.
SLOTS = 16
NAME = 2
#: Bit of a word's code that says that it begins with a capital.
CAPITAL = 32
UNIT_CODES = {word: 3 + i for i, words in enumerate(UNITS.values()) for word in words.split()}
#: Bits of the table that says which window hashes can occur in the benchmark (4 MB on each executor).
SIEVE_BITS = 25
#: Distinct words remembered by a task before it starts afresh.
REMEMBERED = 300_000
WINDOWS = "id {kind}, hash long, names boolean, place int, size int, n_windows int, slots array<struct<value: string, edge: boolean>>"


class Codes(dict):
    """Template code of every word: a small number for a number or unit, else a hash that ignores letter case."""

    def __missing__(self, word: str) -> int:
        folded = word.casefold()
        if word[0].isdigit():
            code = 1
        elif folded in UNIT_CODES:
            code = UNIT_CODES[folded]
        else:
            code = xxhash.xxh64_intdigest(folded) & ~CAPITAL | SLOTS | CAPITAL * word[0].isupper()
        self[word] = code
        return code


def window_hashes(codes: np.ndarray, sizes: list[int], seed: int) -> Iterator[tuple[int, np.ndarray]]:
    """(size, one hash for every ``size`` neighbouring codes) for each of the ``sizes`` that fits."""
    out = np.full(len(codes), seed, dtype=np.uint64)
    for i in range(min(max(sizes, default=0), len(codes))):
        out = combine(out[: len(codes) - i], codes[i:])
        if i + 1 in sizes:
            yield i + 1, out


def template_windows(words: list[str], coded: np.ndarray, names: bool, sizes: list[int]):
    """(size, places, hashes) of the windows of a text, and where its template tokens begin and which are slots.

    Windows with more slots than words say little. With ``names`` they are left out; without, they are
    hashed with the values of their slots.
    """
    folded = coded & ~np.uint64(CAPITAL)
    starts = np.arange(len(words) + 1)
    if names:
        capital = coded != folded
        starts = np.flatnonzero(np.concatenate([[True], ~(capital[1:] & capital[:-1]), [True]]))
        folded = np.where(capital, np.uint64(NAME), folded)[starts[:-1]]
    before = np.concatenate([[0], np.cumsum(folded < SLOTS)])
    found = []
    for size, hashes in window_hashes(folded, sizes, int(names)):
        places = np.arange(len(hashes))
        vague = 2 * (before[size:] - before[:-size]) > size
        if vague.any():
            if names:
                places, hashes = places[~vague], hashes[~vague]
            else:
                exact = np.fromiter((xxhash.xxh64_intdigest(w.casefold()) for w in words), dtype=np.uint64, count=len(words))
                hashes = np.where(vague, next(window_hashes(exact, [size], 2))[1], hashes)
        found.append((size, places, hashes))
    return found, starts, folded


def window_rows(sizes: dict[bool, list[int]], own_size: int | None, sieve: np.ndarray | None):
    """A task function that lists the template windows of every text.

    ``sizes`` are window lengths, with names as slots and without; with ``own_size`` set, windows have
    that many tokens, and texts of fewer are one window. ``sieve`` drops windows that the benchmark
    cannot have.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = Codes()
        for batch in batches:
            ids, hashes, named_slots, places, lengths, counts, slots = [], [], [], [], [], [], []
            for row, text in enumerate(batch.column("text")):
                words = TOKEN.findall(text.as_py() or "")
                if not words:
                    continue
                if len(codes) > REMEMBERED:
                    codes.clear()
                coded = np.fromiter(map(codes.__getitem__, words), dtype=np.uint64, count=len(words))
                for names in (False, True):
                    wanted = sizes[names]
                    if own_size:
                        capital = coded & np.uint64(CAPITAL) > 0
                        merged = int((capital[1:] & capital[:-1]).sum()) if names else 0
                        wanted = [min(own_size, len(words) - merged)]
                    windows, starts, template = template_windows(words, coded, names, wanted)
                    for size, at, found in windows:
                        if sieve is not None:
                            byte = sieve[found >> np.uint64(67 - SIEVE_BITS)]
                            known = byte >> (found >> np.uint64(64 - SIEVE_BITS) & np.uint64(7)).astype(np.uint8) & 1 > 0
                            at, found = at[known], found[known]
                        for place in at.tolist():
                            ids.append(row)
                            places.append(place)
                            filled = np.flatnonzero(template[place : place + size] < SLOTS).tolist()
                            slots.append([
                                {
                                    "value": " ".join(words[starts[place + i] : starts[place + i + 1]]).casefold(),
                                    "edge": bool(template[place + i] == NAME and place + i in (0, len(template) - 1)),
                                }
                                for i in filled
                            ])
                        named_slots += [names] * len(at)
                        lengths += [size] * len(at)
                        counts += [len(at)] * len(at)
                        hashes.append(found)
            kinds = pa.list_(pa.struct([("value", pa.string()), ("edge", pa.bool_())]))
            joined = np.concatenate(hashes) if hashes else np.zeros(0, dtype=np.uint64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").take(pa.array(ids, pa.int32())),
                    pa.array(joined.view(np.int64)),
                    pa.array(named_slots, pa.bool_()),
                    pa.array(places, pa.int32()),
                    pa.array(lengths, pa.int32()),
                    pa.array(counts, pa.int32()),
                    pa.array(slots, kinds),
                ],
                names=["id", "hash", "names", "place", "size", "n_windows", "slots"],
            )

    return run


def _windows(table: DataFrame, id_col: str, text_col: str, rows) -> DataFrame:
    schema = WINDOWS.format(kind=table.schema[id_col].dataType.simpleString())
    return table.select(named(id_col).alias("id"), named(text_col).cast("string").alias("text")).mapInArrow(rows, schema)


def _sieve(windows: DataFrame) -> np.ndarray:
    """One bit for every value of the leading hash bits that occurs; its size does not depend on the data."""
    top = F.shiftrightunsigned("hash", 64 - SIEVE_BITS)
    marked = windows.groupBy(F.shiftright(top, 3).alias("byte")).agg(
        F.bit_or(F.expr(f"shiftleft(1, cast(shiftrightunsigned(hash, {64 - SIEVE_BITS}) & 7 as int))")).alias("bits")
    )
    sieve = np.zeros(1 << (SIEVE_BITS - 3), dtype=np.uint8)
    for byte, bits in marked.toLocalIterator():
        sieve[byte] = bits
    return sieve


def contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 13,
) -> DataFrame:
    """Documents that contain a benchmark question: doc_id, item_id, windows (long), rewritten (boolean).

    A document counts when it shares a consistent window of ``window`` template tokens with a
    question, or all of a shorter question. ``windows`` is the number of windows of the best copy,
    ``rewritten`` says that this copy has other numbers, names or units than the question. Tokens
    are words and numbers; punctuation is ignored. Letter case is too where the names are the
    question's own. Windows with more placeholders than words count only with the question's own values.
    Null or empty texts on either side match nothing, rows with null ids are reported under a null
    id, repeated rows count once, other columns are not read, and an empty table gives no rows.
    """
    items = stored(_windows(benchmark, item_col, item_text_col, window_rows({False: [], True: []}, window, None)), "question_windows")
    sizes: dict[bool, list[int]] = {False: [], True: []}
    for row in items.select("names", "size").distinct().collect():
        sizes[row.names].append(row["size"])
    found = _windows(docs, id_col, text_col, window_rows(sizes, None, _sieve(items)))
    asked = items.select(
        "hash", "names", "n_windows", F.col("id").alias("item_id"), F.col("place").alias("item_place"), F.col("slots").alias("item_slots")
    )
    shared = found.drop("n_windows").join(asked, ["hash", "names"]).select(
        F.col("id").alias("doc_id"),
        "item_id",
        "names",
        (F.col("place") - F.col("item_place")).alias("copy"),
        "place",
        "n_windows",
        F.arrays_zip(F.col("item_slots.value").alias("item"), F.col("slots.value").alias("doc"), F.col("item_slots.edge").alias("edge")).alias("pairs"),
    )
    windows = shared.withColumn("same", F.forall("pairs", lambda pair: _holds(pair, pair["item"]))).where(F.col("same") | _consistent())
    copies = windows.groupBy("doc_id", "item_id", "names", "copy").agg(
        F.size(F.collect_set("place")).cast("long").alias("windows"), F.min("same").alias("same"), F.max("n_windows").alias("of")
    )
    best = F.max(F.struct((F.col("windows") / F.col("of")).alias("share"), "same", "windows")).alias("best")
    return (
        copies.groupBy("doc_id", "item_id")
        .agg(best)
        .select("doc_id", "item_id", "best.windows", (~F.col("best.same")).alias("rewritten"))
    )


def _holds(pair: Column, value: Column) -> Column:
    """Whether a slot of the document has this value; a name at the edge of the question may go on outside it."""
    inside = F.contains(F.concat(F.lit(" "), pair["doc"], F.lit(" ")), F.concat(F.lit(" "), value, F.lit(" ")))
    return (pair["doc"] == value) | (pair["edge"] & inside)


def _consistent() -> Column:
    """Whether equal values of the question are equal in the document."""

    def agree(a: Column, b: Column) -> Column:
        shared = F.arrays_overlap(F.split(a["doc"], " "), F.split(b["doc"], " "))
        return (a["item"] != b["item"]) | _holds(a, b["doc"]) | _holds(b, a["doc"]) | (a["edge"] & b["edge"] & shared)

    return F.forall("pairs", lambda a: F.forall("pairs", lambda b: agree(a, b)))


def run_contaminated(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark question, with the question."""
    return contaminated(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
