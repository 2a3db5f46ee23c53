"""Quality rules whose limits follow the corpus.

Every text gets a few counts. For each language and source, mergeable quantile sketches of them
give the usual range, and texts far outside it are rejected. Small groups take the range of their
language, then that of the whole corpus, from the merged sketches.

Most texts repeat no line and no passage. The limits for repetition therefore come from the texts
that repeat something, and say how much repetition is normal where there is any.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.tables import named, read_table, stored

#: Blank, tab, line ends: what separates words.
WHITE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: Characters that are neither part of words nor white space.
MARKS = r"[^\p{L}\p{M}\p{N}\s]+"
#: Measures that every text has, and how far beyond the usual range a text may always go.
TOLERANCES = {"marks_per_word": 0.1, "word_length": 1.0, "variety": 0.15}
#: Measures that are zero for most texts, and their limits where too few texts have them to tell what is usual.
SELDOM = {"repeated_lines": 0.3, "repeated_words": 0.2}
MEASURES = (*TOLERANCES, *SELDOM)
TOO_LOW = ("word_length", "variety")
TOO_HIGH = ("marks_per_word", "word_length", *SELDOM)


def _text_counts(text: Column) -> dict[str, Column]:
    """What is counted in a text before its words are compared."""
    return {
        "words": F.array_remove(F.split(text, f"[{WHITE}]+"), ""),
        "word_chars": F.length(F.translate(text, WHITE, "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
        "n_marks": (F.length(text) - F.length(F.regexp_replace(text, MARKS, ""))).cast("long"),
        "lines": F.filter(F.split(text, "\n", -1), lambda line: F.length(F.translate(line, WHITE, "")) > 0),
    }


def window_hashes(words: Column, window: int) -> Column:
    """Hashes of all windows of ``window`` words, in order."""
    last = F.size(words) - window
    return F.when(last >= 1, F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(F.slice(words, i + 1, window))))


def measured(docs: DataFrame, id_col: str, text_col: str, group_cols: list[str], window: int = 8) -> DataFrame:
    """Counts of every text.

    These are n_words, n_distinct_words, word_chars, n_symbols, n_marks, n_lines, n_dup_lines and n_repeat_words.

    A word repeats when it lies in a window of ``window`` words that occurs twice or more in its
    text. Only texts with such a window go through the search for its places.
    """
    text = F.coalesce(named(text_col), F.lit(""))
    groups = [named(c).cast("string").alias(f"group_{i}") for i, c in enumerate(group_cols)]
    counts = _text_counts(F.col("text"))
    base = docs.select(named(id_col).alias("id"), *groups, text.alias("text"))
    keep = ["id", *(f"group_{i}" for i in range(len(groups)))]
    split = base.select(*keep, *(column.alias(name) for name, column in counts.items()))
    sizes = {
        "n_words": F.size("words"),
        "n_distinct_words": F.size(F.array_distinct("words")),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
    }
    numbers = ["word_chars", "n_symbols", "n_marks", *(size.cast("long").alias(name) for name, size in sizes.items())]
    hashed = split.select(*keep, *numbers, window_hashes(F.col("words"), window).alias("windows"))
    kept = [*keep, "word_chars", "n_symbols", "n_marks", *sizes]
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    ordered = hashed.select(*kept, F.when(repeats, placed).alias("ordered"))

    def again(window: Column, i: Column) -> Column:
        """Whether a neighbour in hash order has the same hash."""
        near = [F.get(F.col("ordered"), i + step)["hash"] == window["hash"] for step in (-1, 1)]
        return F.coalesce(near[0], F.lit(False)) | F.coalesce(near[1], F.lit(False))

    places = F.array_sort(F.filter("ordered", again)["at"])
    found = ordered.select(*kept, places.alias("places"))
    covered = F.aggregate(
        "places",
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("total")),
        lambda so_far, at: F.struct(
            (at + window).alias("end"), (so_far["total"] + at + window - F.greatest(so_far["end"], at)).alias("total")
        ),
    )["total"]
    return found.select(*kept, F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def _measures() -> dict[str, Column]:
    words = F.greatest(F.col("n_words"), F.lit(1)).cast("double")
    return {
        "marks_per_word": F.col("n_marks") / words,
        "word_length": F.col("word_chars") / words,
        # Long texts repeat more of their words; on a scale of logarithms length hardly matters.
        "variety": F.when(F.col("n_words") > 1, F.ln("n_distinct_words") / F.ln("n_words")).otherwise(1.0),
        "repeated_lines": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
        "repeated_words": F.col("n_repeat_words") / words,
    }


def usual_ranges(texts: DataFrame, groups: list[str], spread: float, min_texts: int) -> DataFrame:
    """Lowest and highest accepted value of every measure for each combination of ``groups``.

    The range lies between the quartiles, widened by ``spread`` times their distance and by the
    tolerance, so that up to a quarter of poor texts doesn't shift it. For measures that are mostly zero, the limit is the highest
    tenth of the other values, widened by the distance of their quartiles. Where a group has fewer
    than ``min_texts`` values of a measure, a wider group's sketch is taken.
    """
    values = {name: F.when(F.col(name) > 0, F.col(name)) if name in SELDOM else F.col(name) for name in MEASURES}
    sketches = texts.groupBy(*groups).agg(
        *(F.kll_sketch_agg_double(value).alias(name) for name, value in values.items()),
        *(F.count(value).alias(f"n_{name}") for name, value in values.items()),
    )
    sketches = stored(sketches, "sketches")
    out = sketches.select(*groups)
    for depth in range(len(groups), -1, -1):
        merged = sketches.groupBy(*groups[:depth]).agg(
            *(F.kll_merge_agg_double(name).alias(name) for name in MEASURES),
            *(F.sum(f"n_{name}").alias(f"n_{name}") for name in MEASURES),
        )
        columns = [name for measure in MEASURES for name in (measure, f"n_{measure}")]
        level = merged.select(*groups[:depth], F.struct(*columns).alias(f"level_{depth}"))
        on = [out[c].eqNullSafe(level[c]) for c in groups[:depth]]
        # The last level is one row.
        condition = reduce(Column.__and__, on, F.lit(True))
        out = out.join(level, condition, "left").select(*(out[c] for c in out.columns), level[f"level_{depth}"])

    def enough(name: str, least: list[int]) -> Column:
        """The sketch of the narrowest group with as many values as asked for at its depth."""
        levels = [(F.col(f"level_{depth}"), n) for depth, n in zip(range(len(groups), -1, -1), least, strict=True)]
        return F.coalesce(*(F.when(level[f"n_{name}"] >= n, level[name]) for level, n in levels))

    asked = [min_texts] * len(groups)
    chosen = {name: enough(name, [*asked, min_texts if name in SELDOM else 1]) for name in MEASURES}
    out = stored(out.select(*groups, *(sketch.alias(name) for name, sketch in chosen.items())), "chosen_sketches")
    limits = []
    for name in MEASURES:
        first, third, high = (F.kll_sketch_get_quantile_double(name, F.lit(rank)) for rank in (0.25, 0.75, 0.9))
        if name in SELDOM:
            limits.append(F.coalesce(high + third - first, F.lit(SELDOM[name])).alias(f"{name}_high"))
        else:
            room = spread * (third - first) + TOLERANCES[name]
            limits += [(first - room).alias(f"{name}_low"), (third + room).alias(f"{name}_high")]
    return out.select(*groups, *limits)


def apply_rules(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    group_cols: tuple[str, ...] = ("lang", "source"),
    spread: float = 3.0,
    min_texts: int = 200,
) -> DataFrame:
    """Counts and verdict of every row: id, the counts of :func:`measured`, base_failed and kept.

    ``base_failed`` marks texts with fewer than 20 words or with over 30 % of their words in repeated
    windows. Such texts don't shape the usual ranges. Of the others, those inside the range of their
    group on every measure are kept. A null text has no words; null languages and sources form
    groups of their own; ids may be null or repeated; other columns are not read; an empty table
    gives none.
    """
    groups = [f"group_{i}" for i in range(len(group_cols))]
    counts = measured(docs, id_col, text_col, list(group_cols))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    texts = stored(counts.withColumn("base_failed", failed).withColumns(_measures()), "text_measures")
    # Once stored, the few limits are known to be small and broadcast, so no group is gathered in one task.
    ranges = stored(usual_ranges(texts.where("not base_failed"), groups, spread, min_texts), "limits").alias("ranges")
    same = reduce(Column.__and__, (F.col(f"texts.{g}").eqNullSafe(F.col(f"ranges.{g}")) for g in groups))
    inside = [F.col(name) <= F.col(f"{name}_high") for name in TOO_HIGH]
    inside += [F.col(name) >= F.col(f"{name}_low") for name in TOO_LOW]
    kept = ~F.col("base_failed") & reduce(Column.__and__, inside)
    return texts.alias("texts").join(ranges, same, "left").select(
        "id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        F.coalesce(kept, F.lit(False)).alias("kept"), *MEASURES,
    )


def run_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of every document."""
    return apply_rules(read_table(spark, root, "documents")).withColumnRenamed("id", "doc_id")
