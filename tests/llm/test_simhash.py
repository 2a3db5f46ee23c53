"""SimHash links and components against a comparison of all pairs."""

from __future__ import annotations

import re
from collections import Counter

import xxhash
from pyspark.sql import functions as F

from tarmac.llm.components import connected_components
from tarmac.llm.simhash import fingerprint, linked_fingerprints, near_duplicates

SCHEMA = "doc_id long, text string, fingerprint string, component int"


def slow_fingerprint(text: str | None, width: int) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    ones = Counter(b for s in shingles for b in range(64) if xxhash.xxh64_intdigest(s.encode(), 42) >> b & 1)
    return sum(1 << b for b in range(64) if 2 * ones[b] > len(shingles))


def slow_components(prints: dict[int, int], max_bits: int) -> dict[int, int]:
    parent = {i: i for i in prints}

    def find(i: int) -> int:
        while parent[i] != i:
            i = parent[i]
        return i

    for i in prints:
        for j in prints:
            if i < j and (prints[i] ^ prints[j]).bit_count() <= max_bits:
                low, high = sorted((find(i), find(j)))
                parent[high] = low
    return {i: find(i) for i in prints}


def test_fingerprint_of_odd_texts():
    for text in (None, "", " \t\n", "One", "ONE two", "İ x É y\x0bz", "a b c d " * 3, "w v u t s"):
        assert fingerprint((text or "").encode(), 3) % 2**64 == slow_fingerprint(text, 3)


def test_documents_equal_all_pairs(spark, small_root):
    docs = spark.read.parquet(f"{small_root}/documents.parquet")
    want = {r.doc_id: slow_fingerprint(r.text, 3) for r in docs.collect()}
    parts = slow_components(want, 2)
    got = near_duplicates(docs).collect()
    assert {r.id: (r.fingerprint % 2**64, r.component_id) for r in got} == {i: (f, parts[i]) for i, f in want.items()}
    assert len(set(parts.values())) < len(parts)


def test_every_link_is_found(spark):
    base = 0x0123456789ABCDEF
    near = {base} | {base ^ (1 << i) ^ (1 << j) for i in range(0, 64, 5) for j in range(0, 63, 7)}
    far = {xxhash.xxh64_intdigest(str(i)) >> 1 for i in range(300)}
    values = sorted(near | far)
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    for bits in (1, 2, 3):
        want = {(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= bits}
        assert {tuple(r) for r in linked_fingerprints(prints, bits).collect()} == want


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(300, 300), (201, 200), (200, 201)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "x long, y long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)} | {200: 200, 201: 200}


def test_odd_rows(spark):
    rows = [(3, "a b c", None, None), (3, "a b c", None, None), (None, "A b c", None, None), (5, None, "x", 1), (4, " ", "x", 1)]
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA)).select("id", "component_id").collect()
    assert sorted(got, key=str) == sorted([(3, 3), (3, 3), (None, 3), (5, 4), (4, 4)], key=str)
    assert near_duplicates(spark.createDataFrame(rows, SCHEMA).where(F.lit(False))).count() == 0
