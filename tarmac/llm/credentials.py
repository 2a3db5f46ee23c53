"""Finding passwords, access keys and tokens in texts.

Three patterns name the usual forms. Other secrets look like chance: inside strings that could be a
key, the Shannon entropy of a sliding window is compared with a limit for the string's characters.
A window's entropy follows from the one before, for only the counts of the character that leaves and
the one that enters change. Strings that are known to be harmless are passed over.

Everything is made of Spark's own functions, and no text leaves its row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.tables import named, read_table

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Fewest characters of an assigned value.
VALUE = 12
PATTERNS = {"assign": ASSIGN, "access": "AKIA[A-Z0-9]{14,}", "hex": "[0-9a-f]{16,}"}

#: Strings that could be a key, and the characters of the window that slides over them.
CANDIDATE = "[A-Za-z0-9+/_-]{20,}={0,2}"
WINDOW = 20
#: Lowest suspicious entropy in bits a character, by the characters that a string is made of.
#: Chance gives windows about 3.4 bits with 16 characters, 3.9 with 36, and 4.1 with 62 or more.
LIMITS = {"[0-9a-f]+|[0-9A-F]+": 3.0, "[0-9a-z]+|[0-9A-Z]+": 3.6, ".*": 3.8}
#: Harmless strings: identifiers of fixed form, samples, counting or repeated characters, and names or
#: paths made of whole words and numbers.
ALLOWED = [
    "(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}",
    "(?i).*(example|sample|placeholder|changeme|your[_-]?(api|key|token|secret)|dummy|redacted).*",
    "(?i).*(01234567|12345678|abcdefgh|qwertyui).*",
    r".*(?<same>.)\k<same>{5}.*",
    "(sha1|sha256|sha384|sha512|md5)-.*",
    "[+/_-]*([A-Z]?[a-z]+|[A-Z]+|[0-9]+)([+/_=-]+([A-Z]?[a-z]+|[A-Z]+|[0-9]+))*[+/_=-]*",
]


def _placed(text: Column, pattern: str, kind: int, keep=None, group: int = 0) -> Column:
    """Matches of a pattern, in order, as structs of start, kind, end and value (a group of the match).

    ``keep`` tells by its value whether a match stays; places count code points, the end is exclusive.
    """
    # What lies between the matches gives their places.
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("whole"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
    )
    form = "array<struct<start:int,kind:int,end:int,value:string>>"

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.length(part["whole"])
        item = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), part["value"].alias("value"))
        stays = part["whole"].isNotNull() & (keep(part["value"]) if keep else F.lit(True))
        found = F.when(stays, F.array_append(state["found"], item)).otherwise(state["found"])
        return F.struct(F.coalesce(end, start).alias("at"), found.cast(form).alias("found"))

    none = F.array().cast(form)
    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("found")), add)["found"]
    return F.when(text.rlike(pattern), found).otherwise(none)


def highest_entropy(value: Column, window: int = WINDOW) -> Column:
    """Highest Shannon entropy, in bits a character, of all windows of a string; 0 if it is shorter."""
    weights = F.array(*(F.lit(n * math.log2(n) if n else 0.0) for n in range(window + 1)))

    def weight(n: Column) -> Column:
        return F.get(weights, n)

    def count(text: Column, char: Column) -> Column:
        return F.length(text) - F.length(F.replace(text, char, F.lit("")))

    def leave(state: Column) -> Column:
        """Take the first character from a full window."""
        n = count(state["window"], F.left(state["window"], F.lit(1)))
        less = F.struct(
            F.substring(state["window"], 2, window).alias("window"),
            (state["sum"] + weight(n - 1) - weight(n)).alias("sum"), state["lowest"].alias("lowest"),
        )
        return F.when(F.length(state["window"]) == window, less).otherwise(state)

    def enter(state: Column, char: Column) -> Column:
        n = count(state["window"], char)
        total = state["sum"] + weight(n + 1) - weight(n)
        full = F.length(state["window"]) == window - 1
        return F.struct(
            F.concat(state["window"], char).alias("window"), total.alias("sum"),
            F.when(full, F.least(state["lowest"], total)).otherwise(state["lowest"]).alias("lowest"),
        )

    def step(state: Column, char: Column) -> Column:
        # A list of one item holds the smaller window, so that it is worked out once.
        return F.get(F.transform(F.array(leave(state)), lambda smaller: enter(smaller, char)), F.lit(0))

    most = window * math.log2(window)
    start = F.struct(F.lit("").alias("window"), F.lit(0.0).alias("sum"), F.lit(most).alias("lowest"))
    end = F.aggregate(F.regexp_extract_all(value, F.lit("(?s)."), F.lit(0)), start, step)
    return F.lit(math.log2(window)) - end["lowest"] / window


def looks_random(value: Column) -> Column:
    """Whether a string has letters and digits, isn't known to be harmless, and has a window like chance."""
    limit = F.coalesce(*(F.when(value.rlike(f"^({chars})$"), bits) for chars, bits in LIMITS.items()))
    harmless = value.rlike("^(" + "|".join(f"({p})" for p in ALLOWED) + ")$")
    return F.when(value.rlike("[0-9]") & value.rlike("[A-Za-z]") & ~harmless, highest_entropy(value) >= limit).otherwise(False)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id, ``known`` and ``random``: the secrets of every row as arrays of (start, kind, end, value).

    ``known`` follows the patterns: an assigned password or token of 12 characters or more, an access
    key, a run of 16 or more hexadecimal digits; kinds are numbered in that order and may overlap.
    ``random`` has kind 3: strings of high entropy that touch none of those. Both are sorted by start,
    then kind, and count code points. Null and empty texts have none; ids may be null or
    repeated; an empty table gives none.
    """
    rows = docs.select(named(id_col).alias("id"), F.coalesce(named(text_col), F.lit("")).alias("text"))
    long_enough = lambda value: F.length(value) >= VALUE
    known = [
        _placed(F.col("text"), PATTERNS["assign"], 0, long_enough, 2), _placed(F.col("text"), PATTERNS["access"], 1),
        _placed(F.col("text"), PATTERNS["hex"], 2),
    ]
    found = rows.select("id", "text", F.array_sort(F.concat(*known)).alias("known"))
    others = found.select("id", "known", _placed(F.col("text"), CANDIDATE, 3, looks_random).alias("random"))
    apart = lambda item: ~F.exists("known", lambda k: (k["start"] < item["end"]) & (item["start"] < k["end"]))
    return others.select("id", "known", F.filter("random", apart).alias("random"))


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, [*PATTERNS, "random"]))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def run_secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: how many of each known kind, and where all lie."""
    found = find_secrets(read_table(spark, root, "documents"))
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        F.col("id").alias("doc_id"), *(count(i).alias(f"n_{name}") for i, name in enumerate(PATTERNS)),
        F.sha2(_listed(F.col("known")).cast("binary"), 256).alias("base_sha256"),
        _listed(F.array_sort(F.concat("known", "random"))).alias("spans"),
    )
