"""Main text of pages made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from tarmac.llm.pages import extract_text, main_text

SCHEMA = "page_id long, url string, html string, text string, host int"


def test_article_without_the_rest():
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
    <nav><ul><li><a href="/x">Menu</a></li></ul></nav><!-- <p>no</p> --><div class="ad">Buy</div><header>Site</header>
    <article><header><h1>Title &amp; more</h1></header><p><b>First
      part<br>here.<br><p>A &lt;b&gt; <i>it</i>alic&nbsp; word</p><form><input>Mail</form><ul><li>one<li>two</ul>
      <div class="user-comments"><p>I liked it</p></div><p>1 < 2</p></article>
    <aside>Side</aside><section>Other</section><footer>&copy; me</footer></body></html>"""
    assert main_text(page, set()) == "Title & more\n\nFirst part here.\n\nA <b> italic word\n\none\n\ntwo\n\n1 < 2"


def test_broken_and_odd_pages():
    assert main_text("plain text", set()) == "plain text"
    assert main_text("<p>open <b>and <a href='x>y'>cut &am", set()) == "open and cut &am"
    assert main_text("<script>never closed", set()) == ""
    assert main_text("</div></p>text<p>more</div></p>", set()) == "text\n\nmore"
    assert main_text("<div>" * 3000 + "deep", set()) == "deep"
    assert main_text("<a \"" * 2000, set()).startswith("<a")


def test_site_template_is_found_per_host(spark):
    box = "<div><p>Welcome to our site</p><p>Call us</p></div>"
    rows = [(i, f"http://A.example/{i}", f"<body>{box}<div><p>Story {i}</p></div></body>") for i in range(12)]
    rows += [(50, "http://b.example/", f"<body>{box}</body>"), (51, None, None), (52, "no url", ""), (None, "http://b.example", "<p>x")]
    pages = spark.createDataFrame([(*r, "t", 1) for r in rows], SCHEMA)
    got = {r.id: r.text for r in extract_text(pages).collect()}
    want = {i: f"Story {i}" for i in range(12)} | {50: "Welcome to our site\n\nCall us", 51: "", 52: "", None: "x"}
    assert got == want
    assert extract_text(pages.where(F.lit(False))).count() == 0


def test_wrappers_with_listed_names_keep_the_article():
    for wrapper in ("div class='content-sidebar-wrap'", "div class='layout has-sidebar'", "form id='search'"):
        for tag in ("main", "article", "article class='has-sidebar'"):
            page = f"<body><{wrapper}><{tag}><p>Story</p></{tag.split()[0]}><div class='sidebar'>Side</div></{wrapper.split()[0]}></body>"
            assert main_text(page, set()) == "Story"


def test_copies_of_a_page_are_no_template(spark):
    rows = [(i, f"http://a.example/?{i}", "<body><div><article><p>Story</p></article></div></body>") for i in range(12)]
    rows += [(20 + i, f"http://b.example/?{i}", "<body><div><p>Other story</p></div></body>") for i in range(12)]
    pages = spark.createDataFrame([(*r, "t", 1) for r in rows], SCHEMA)
    assert {r.text for r in extract_text(pages).collect()} == {"Story", "Other story"}


def test_notices_inside_articles_and_on_few_pages_of_a_large_host(spark):
    notice = "<div class='x1'><p>Read our new book about the sea</p></div>"
    story = "<h2>Summary</h2><p>Story {0} is about a ship that sailed {0} days and came home</p>"
    rows = [(i, f"http://a.example/{i}", f"<article>{story.format(i)}{notice if i < 12 else ''}</article>") for i in range(60)]
    rows += [(100 + i, f"http://b.example/{i}", f"<div>{story.format(i)}</div>{notice if i < 12 else ''}") for i in range(60)]
    pages = spark.createDataFrame([(*r, "t", 1) for r in rows], SCHEMA)
    got = {r.id: r.text for r in extract_text(pages).collect()}
    assert all("book" not in text and f"Story {i % 100} " in text for i, text in got.items())
    assert all(got[i].startswith("Summary") for i in range(60))


def test_sentences_that_authors_repeat_stay(spark):
    often = "<p>The weather was fine on that day</p>"
    rows = []
    for i in range(60):
        blocks = [f"<p>Story {i} goes on for the {n} time without an end</p>" for n in range(8)]
        blocks.insert(i % 9, often)
        rows.append((i, f"http://a.example/{i}", f"<article>{''.join(blocks)}</article>", "t", 1))
    got = extract_text(spark.createDataFrame(rows, SCHEMA)).collect()
    assert all("weather was fine" in r.text and r.text.count("\n\n") == 8 for r in got)


def test_pages_table(spark, small_root):
    pages = spark.read.parquet(f"{small_root}/pages.parquet")
    for row in extract_text(pages).join(pages.withColumnRenamed("page_id", "id"), "id").collect():
        assert "<p>" not in row.text and "©" not in row.text
        assert row.text.split("\n\n")[0] and "<article>" in row.html
