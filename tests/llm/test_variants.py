"""Spelling variants against a comparison of all pairs."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from tarmac.llm.variants import count_words, near_words, spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def expected(counts: dict[str, int], times: int = 10) -> dict[str, tuple]:
    near = {w: [v for v in counts if abs(len(v) - len(w)) < 2 and one_edit(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= times * counts[word] else None
    out = {}
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        out[word] = (form[word], root, counts[word], len(near[word]), counts.get(form[word]))
    return out


def words_of(texts: list) -> dict[str, int]:
    runs = (run for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), run) for run in runs)
    return {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}


def as_dict(df) -> dict[str, tuple]:
    rows = df.collect()
    assert len({r.word for r in rows}) == len(rows)
    return {r.word: tuple(r)[1:] for r in rows}


def test_repeated_letters_chains_and_ties(spark):
    counts = {
        "aaaaaaa": 1000, "aaaaaaaa": 100, "aaaaaaaaa": 10, "aaaaaaab": 1, "baaaaaaa": 1, "aaabaaaa": 2, "abababab": 50,
        "babababa": 5, "bababab": 5, "abababa": 5, "étudiant": 300, "etudiant": 3, "Étudiant": 3, "tudiant": 30,
        "letters": 40, "lettres": 4, "litters": 40, "lutters": 4, "abcdefgh": 7, "qrstuvwxyz": 9, "four": 20, "fou": 2,
    }
    counts = {w: n for w, n in counts.items() if len(w) > 3}
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert as_dict(spelling_variants(words)) == expected(counts)


def test_every_single_edit_is_found_once(spark):
    base = "mississippi"
    edits = {base[:i] + base[i + 1 :] for i in range(len(base))} | {base}
    edits |= {base[:i] + c + base[i:] for i in range(len(base) + 1) for c in "isx"}
    edits |= {base[:i] + c + base[i + 1 :] for i in range(len(base)) for c in "isx"}
    words = spark.createDataFrame([(w, 1) for w in edits], "word string, n long")
    found = Counter((r.word, r.other) for r in near_words(words).collect())
    assert found == Counter((a, b) for a in edits for b in edits if one_edit(a, b))


def test_words_of_documents(spark, small_root):
    docs = spark.read.parquet(f"{small_root}/documents.parquet")
    counts = words_of([r.text for r in docs.collect()])
    found = as_dict(spelling_variants(count_words(docs)))
    assert {w: v[2] for w, v in found.items()} == counts
    some = sorted(counts)[::40]
    near = {w: sum(abs(len(v) - len(w)) < 2 and one_edit(w, v) for v in counts) for w in some}
    assert {w: found[w][3] for w in some} == near


def test_odd_texts_and_columns(spark):
    rows = [
        (1, None, "a", 1), (2, "", "b", 2), (None, "Straßenbahn STRAßENBAHN ÉCOUTER écouter", None, None),
        (3, "children " * 30_000 + "childrn childrn İstanbul×÷abcd \U0001d400children", "c", 3), (3, "x", "c", 3),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, word string, n int")
    counts = {r.word: r.n for r in count_words(docs).collect()}
    assert counts == words_of([r[1] for r in rows])
    assert as_dict(spelling_variants(count_words(docs)))["childrn"][:2] == ("children", "children")
    assert spelling_variants(count_words(docs.limit(0))).count() == 0
    with pytest.raises(ValueError):
        spelling_variants(count_words(docs), times=1)
