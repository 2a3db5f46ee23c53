"""Main text of web pages, without the site's template.

Element subtrees are hashed, inside the article only small blocks. Subtrees that recur on many pages of
a host are its template and are deleted; so are elements whose tag or name says that they hold no main text.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tarmac.llm.tables import named, read_table, stored

#: A comment, an element whose content is no markup, a declaration, or a tag.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|title|iframe|svg)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<[!?][^>]*>"
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^"'>]|"[^"]*"|'[^']*')*+|[^>]*)>""",
    re.DOTALL | re.IGNORECASE,
)
#: Names that say what is beside an element, not what it is.
BESIDE = re.compile(r"(?<!\S)(?:has|with|no|without)-\S+", re.IGNORECASE)
#: What a class, id or role says.
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = set(
    "address article aside blockquote body dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that end an open paragraph, and those that end an open one of their own kind.
ENDS_PARAGRAPH = BLOCKS - {"body", "html", "td", "th", "tr", "tbody", "thead", "tfoot"}
ENDS_OWN = set("li dt dd tr td th option".split())
#: Elements without main text, by tag and by the words in their class, id or role.
NO_TEXT_TAGS = set("head nav footer aside form button select menu dialog".split())
NO_TEXT_NAMES = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer "
    "footer masthead menu modal nav navbar navigation newsletter notice notification pagination popup promo related search "
    "share sharing sidebar social sponsored subscribe toolbar widget complementary contentinfo".split()
)

#: Elements inside an article that can be a notice of the site. Headings, items and cells recur in main text.
NOTICE_TAGS = set("address aside blockquote details div dl fieldset figure ol p section table ul".split())
#: A block of so many words that recurs is the site's; fewer words also recur by chance.
LONG = 5
#: Bits of a subtree's hash that say where it stands.
PLACE_BITS = 12
#: Share of all articles with a notice that are of one host and have it at one place.
OWN_PLACE = 0.8


class Element:
    """An element of a page: where it begins and ends, and what surrounds it."""

    __slots__ = ("tag", "words", "parent", "begin", "end", "main", "holds_main")

    def __init__(self, tag: str, attributes: str, parent: int, begin: int, main: bool):
        names = " ".join(filter(None, (x for found in NAMES.findall(attributes) for x in found)))
        self.tag, self.parent, self.begin, self.end = tag, parent, begin, -1
        self.words = set(re.split(r"[^a-z]+", BESIDE.sub("", names).lower()))
        self.holds_main = tag == "main" or tag == "article" and not self.words & NO_TEXT_NAMES
        self.main = main or self.holds_main


def read_page(page: str) -> tuple[list[Element], list[tuple[int, int, int]]]:
    """Elements of a page in order, and its pieces: (begin, end, element) of text, or (-1, 0 or 1, element) of a break.

    A break separates blocks (1) or words (0). Unclosed elements end with the element around them.
    """
    root = Element("", "", -1, 0, False)
    elements, pieces, open_elements, at = [root], [], [0], 0

    def close(depth: int, end: int) -> None:
        while len(open_elements) > depth:
            elements[open_elements.pop()].end = end

    def innermost(tags: set[str], stop: set[str]) -> int:
        for depth in range(len(open_elements) - 1, 0, -1):
            tag = elements[open_elements[depth]].tag
            if tag in tags:
                return depth
            if tag in stop:
                break
        return 0

    for found in MARKUP.finditer(page):
        if found.start() > at:
            pieces.append((at, found.start(), open_elements[-1]))
        at = found.end()
        if not (tag := found["tag"]):
            continue
        tag = tag.lower()
        if found["end"]:
            if depth := innermost({tag}, set()):
                close(depth, at)
        else:
            if tag in ENDS_PARAGRAPH and (depth := innermost({"p"}, BLOCKS - {"p"})):
                close(depth, found.start())
            if tag in ENDS_OWN and (depth := innermost({tag}, {"ul", "ol", "dl", "table", "select"})):
                close(depth, found.start())
            if tag not in EMPTY:
                parent = open_elements[-1]
                open_elements.append(len(elements))
                elements.append(Element(tag, found["attributes"], parent, found.start(), elements[parent].main))
                if elements[-1].holds_main:
                    while parent >= 0 and not elements[parent].holds_main:
                        elements[parent].holds_main = True
                        parent = elements[parent].parent
        if tag in BLOCKS or tag == "br":
            pieces.append((-1, int(tag in BLOCKS), open_elements[-1]))
    if at < len(page):
        pieces.append((at, len(page), open_elements[-1]))
    close(0, len(page))
    return elements, pieces


def without_main_text(elements: list[Element]) -> list[bool]:
    """Whether an element, or one around it, says by its tag or names that it holds no main text."""
    gone = [False] * len(elements)
    for i, e in enumerate(elements[1:], 1):
        by_tag = e.tag in NO_TEXT_TAGS and not (e.tag == "form" and e.holds_main) or e.tag == "header" and not e.main
        by_name = e.tag not in ("html", "body") and not e.holds_main and bool(e.words & NO_TEXT_NAMES)
        gone[i] = gone[e.parent] or by_tag or by_name
    return gone


def subtree_hashes(page: str, elements: list[Element], pieces: list[tuple[int, int, int]]) -> list[int]:
    """Hash of the markup of every element whose removal can change the text; 0 for all others.

    Inside an article these are blocks of ``LONG`` words up to half of the text. Hashes are signed. The
    lowest :data:`PLACE_BITS` bits are 0 for short elements outside articles and 1 for longer ones; inside
    they are even and tell the block's place, counted from the nearer end of the article.
    """
    gone = without_main_text(elements)
    only_main = any(e.main and not dropped for e, dropped in zip(elements, gone, strict=True))
    words = [0] * len(elements)
    for begin, end, element in pieces:
        if begin >= 0 and not gone[element]:
            words[element] += len(page[begin:end].split())
    total = sum(n for n, e in zip(words, elements, strict=True) if e.main)
    for i in range(len(elements) - 1, 0, -1):
        words[elements[i].parent] += words[i]
    blocks = [i for i, e in enumerate(elements) if e.main and e.tag in NOTICE_TAGS and words[i]]
    place = {i: min(n, n - len(blocks), key=abs) for n, i in enumerate(blocks)}
    hashes = [0] * len(elements)
    for i, e in enumerate(elements[1:], 1):
        if gone[i] or not words[i] or e.holds_main or e.tag in ("html", "body") or only_main and not e.main:
            continue
        if not e.main:
            mark = int(words[i] >= LONG)
        elif i in place and LONG <= words[i] <= total / 2:
            mark = 2 + 2 * (place[i] % ((1 << PLACE_BITS - 1) - 1))
        else:
            continue
        hashes[i] = (xxhash.xxh64_intdigest(page[e.begin : e.end]) >> PLACE_BITS << PLACE_BITS | mark) - (1 << 63)
    return hashes


def main_text(page: str, template: set[int]) -> str:
    """Text of the article, or of what is left of the page where there is none; blocks are two line ends apart."""
    elements, pieces = read_page(page)
    return kept_text(page, elements, pieces, subtree_hashes(page, elements, pieces) if template else [0] * len(elements), template)


def kept_text(page: str, elements: list[Element], pieces: list[tuple[int, int, int]], hashes: list[int], template: set[int]) -> str:
    """The same for a page already read."""
    gone = without_main_text(elements)
    for i, e in enumerate(elements[1:], 1):
        gone[i] = gone[i] or gone[e.parent] or hashes[i] in template
    only_main = any(e.main and not gone[i] for i, e in enumerate(elements))
    blocks: list[list[str]] = [[]]
    for begin, end, element in pieces:
        if begin < 0:
            if end:
                blocks.append([])
            else:
                blocks[-1].append(" ")
        elif not gone[element] and (elements[element].main or not only_main):
            blocks[-1].append(page[begin:end])
    texts = (" ".join(html.unescape("".join(block)).split()) for block in blocks)
    return "\n\n".join(filter(None, texts))


def _hash_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, hashes, contents = [], [], []
        for i, page in enumerate(batch.column("html")):
            if page := page.as_py():
                elements, pieces = read_page(page)
                every = subtree_hashes(page, elements, pieces)
                # The 0 stands for the page itself, so that every page of a host is counted.
                found = set(every) | {0}
                text = kept_text(page, elements, pieces, every, set())
                whole, longest = (xxhash.xxh64_intdigest(x) - (1 << 63) for x in (text, max(text.split("\n\n"), key=len)))
                rows += [i] * len(found)
                hashes += found
                contents += [longest if x % (1 << PLACE_BITS) > 1 else whole for x in found]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c).take(pa.array(rows, pa.int64())) for c in ("host", "page")), pa.array(hashes, pa.int64()), pa.array(contents, pa.int64())],
            names=["host", "page", "subtree", "content"],
        )


@F.arrow_udf(StringType())
def _main_texts(pages: pa.Array, templates: pa.Array) -> pa.Array:
    rows = zip(pages, templates, strict=True)
    return pa.array([main_text(page.as_py() or "", set(template.as_py() or ())) for page, template in rows], pa.string())


def page_templates(pages: DataFrame, min_pages: int, min_share: float) -> DataFrame:
    """(host, page, template): for each page, hashes of its subtrees that are found on many pages of the host.

    A list is never longer than its page has elements, however many templates the host has. Pages with
    the same text count once; for blocks inside articles so do those with the same longest block, for
    they are versions of one article.
    """
    found = stored(pages.mapInArrow(_hash_rows, "host string, page long, subtree long, content long"), "subtrees")
    sizes = found.where("subtree = 0").groupBy("host").agg(F.count_distinct("content").alias("pages"))
    counts = found.where("subtree <> 0").groupBy("host", "subtree").agg(F.count_distinct("content").alias("count"))
    mark, block = F.col("subtree").bitwiseAND((1 << PLACE_BITS) - 1), F.shiftright("subtree", PLACE_BITS).alias("block")
    counts = counts.select("*", block, mark.alias("mark"))
    often = counts.where(F.col("count") >= min_pages)
    # A notice stands at one place of its site's articles; a sentence that authors repeat does not.
    anywhere = counts.where("mark > 1").groupBy("block").agg(F.sum("count").alias("anywhere"))
    notices = often.where("mark > 1").join(anywhere, "block").where(F.col("count") >= OWN_PLACE * F.col("anywhere"))
    shares = often.where("mark <= 1").join(sizes, "host").where((F.col("mark") == 1) | (F.col("count") >= min_share * F.col("pages")))
    common = shares.select("host", "subtree").union(notices.select("host", "subtree"))
    return found.join(common, ["host", "subtree"]).groupBy("host", "page").agg(F.collect_set("subtree").alias("template"))


def extract_text(
    pages: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    min_pages: int = 10,
    min_share: float = 0.3,
) -> DataFrame:
    """(id, url, text) of every row, text being the main text of the page.

    A subtree belongs to a host's template when it is on ``min_pages`` pages with different texts. One of
    few words must also be on ``min_share`` of them. A block inside an article must stand at one place,
    and nearly all articles that have it must be of this host. White space inside a block becomes one blank, blocks are joined by two line ends,
    character references are decoded. Null and empty pages give an empty text; pages
    without a readable host share one template; ids may be null or repeated; other columns are not
    read; an empty table gives none.
    """
    host = F.coalesce(F.lower(F.regexp_extract(named(url_col), r"^[a-zA-Z][\w+.-]*://([^/?#]+)", 1)), F.lit(""))
    read = pages.select(named(id_col).alias("id"), named(url_col).alias("url"), named(html_col).alias("html"), host.alias("host"))
    read = read.withColumn("page", F.xxhash64("html"))
    # Once stored, the size of the templates is known, and few of them are broadcast instead of shuffling pages.
    templates = stored(page_templates(read.select("host", "page", "html"), min_pages, min_share), "page_templates")
    return read.join(templates, ["host", "page"], "left").select("id", "url", _main_texts("html", "template").alias("text"))


def run_main_text(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    texts = extract_text(read_table(spark, root, "pages")).withColumnRenamed("id", "page_id")
    return texts.withColumn("n_chars", F.length("text").cast("long"))
