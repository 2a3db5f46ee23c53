"""Spelling variants: which rare word is a frequent one with a letter added, dropped or changed.

Words that differ in one letter are found without comparing all pairs. The longer word is cut into
two chunks, and each chunk into two halves. One edit spoils one half of one chunk, so what is left
stands in the other word too, at most one place away. The longer word gives its four remainders,
the other word its grams at all places where such a remainder can lie; equal ones are verified.
"""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.tables import drop_stored, named, stored

#: Distinct words that a task counts before it passes the counts on.
COUNTED = 200_000
LETTERS = "a-zÀ-ÿ"


def _count_words(min_letters: int):
    runs = re.compile(f"[{LETTERS}]{{{min_letters},}}")

    def counts(total: Counter) -> pa.RecordBatch:
        columns = [pa.array(list(total), pa.string()), pa.array(list(total.values()), pa.int64())]
        return pa.RecordBatch.from_arrays(columns, names=["word", "n"])

    def count(batches):
        total: Counter = Counter()
        for batch in batches:
            for text in batch.column("text"):
                # Only ASCII letters change case in bytes.
                total.update(runs.findall((text.as_py() or b"").lower().decode("utf-8", "replace")))
                if len(total) >= COUNTED:
                    yield counts(total)
                    total = Counter()
        yield counts(total)

    return count


def count_words(docs: DataFrame, text_col: str = "text", min_letters: int = 7, min_count: int = 2) -> DataFrame:
    """word and n: how often each run of letters (A-Z in lower case, and U+00C0 to U+00FF) occurs.

    Words of fewer than ``min_letters`` letters or ``min_count`` occurrences are left out. Null and
    empty texts have no words.
    """
    texts = docs.select(named(text_col).cast("binary").alias("text"))
    counted = texts.mapInArrow(_count_words(min_letters), "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _remainders(word: Column, length: Column, dropped: int) -> list[Column]:
    """Hashes of a word without each quarter, as seen from a word of ``length`` letters.

    ``dropped`` is how many letters this word has fewer; they are missing from the spoilt quarter.
    Each item also has the place where that quarter ends.
    """
    half = F.floor(length / 2).cast("int")
    edges = [F.lit(0), F.floor(half / 2).cast("int"), half, (half + F.floor((length - half) / 2)).cast("int"), length]
    return [
        F.struct(
            F.xxhash64(
                length, F.lit(i), F.substring(word, F.lit(1), edges[i]),
                F.substring(word, edges[i + 1] + 1 - dropped, length),
            ).alias("part"),
            edges[i + 1].alias("cut"),
        )
        for i in range(4)
    ]


def near_words(words: DataFrame) -> DataFrame:
    """Every two words that differ by one inserted, deleted or replaced letter, in both orders.

    ``words`` has distinct ``word`` of four letters or more and ``n``. Gives word, n, other, other_n.
    """
    length = F.length("word")
    whole = words.select("word", "n", F.inline(F.array(*_remainders(F.col("word"), length, 0))))
    longer = whole.select("part", "cut", F.col("word").alias("long_word"), F.col("n").alias("long_n"))
    as_shorter = F.array(*_remainders(F.col("word"), length, 0), *_remainders(F.col("word"), length + 1, 1))
    shorter = words.select("word", "n", F.inline(as_shorter)).drop("cut")
    # The first difference must lie in the spoilt quarter, so each pair is found under one part only.
    found = longer.join(shorter, "part").where(
        ((F.length("long_word") > length) | (F.col("long_word") > F.col("word")))
        & (F.expr("left(long_word, cut)") != F.expr("left(word, cut)"))
        & (F.levenshtein("long_word", "word", 1) == 1)
    )
    ways = [
        F.struct(F.col(a).alias("word"), F.col(b).alias("n"), F.col(c).alias("other"), F.col(d).alias("other_n"))
        for a, b, c, d in (("word", "n", "long_word", "long_n"), ("long_word", "long_n", "word", "n"))
    ]
    return found.select(F.inline(F.array(*ways)))


def _roots(forms: DataFrame) -> DataFrame:
    """The last word reached from each word by following ``form``; steps double with every pass."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "variant_roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(onward, "root", "left_semi").isEmpty():
            return roots
        further = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
        before, roots = roots, stored(further, "variant_roots")
        drop_stored(before)


def spelling_variants(words: DataFrame, times: int = 10) -> DataFrame:
    """The usual form of every word: word, form, root, n, n_near and form_n.

    ``words`` has distinct words of four letters or more and their number ``n``, as :func:`count_words`
    gives them. ``form`` is the most frequent word one letter away (of equals the first in code-point order)
    if it occurs at least ``times`` as often, else null; ``form_n`` is its number. ``root`` is
    reached by following forms to the last, and is the word itself where there is none. ``n_near``
    counts the words one letter away. ``times`` must be over 1, so that forms never lead in a circle.
    An empty table gives none.
    """
    if times <= 1:
        raise ValueError("times must be over 1")
    words = stored(words.select("word", "n"), "words")
    best = F.min(F.struct((-F.col("other_n")).alias("less"), F.col("other").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = F.coalesce(-F.col("best.less") >= times * F.col("n"), F.lit(False))
    judged = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("best.form")).alias("form"), F.when(usual, -F.col("best.less")).alias("form_n"),
    )
    judged = stored(judged, "word_forms")
    drop_stored(words)
    roots = _roots(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )

