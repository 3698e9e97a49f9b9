"""Main texts of held-out pages and of hand-made ones."""

from __future__ import annotations

import html
import re

from pyspark.sql import functions as F

from riparo.llm.articles import extract


def _article(page):
    """Text of the article element, for pages whose articles hold headings and paragraphs only."""
    inner = re.search(r"(?s)<article>(.*)</article>", page)[1]
    blocks = re.split(r"</?(?:p|h1)>", inner)
    texts = (" ".join(html.unescape(re.sub(r"<[^>]*>", " ", re.sub(r"</?b>", "", b))).split()) for b in blocks)
    return "\n\n".join(t for t in texts if t)


def test_held_out_pages(spark, root):
    pages = spark.read.parquet(f"{root}/pages.parquet")
    held = pages.where("page_id % 3 = 0")
    want = {r.page_id: _article(r.html) for r in held.collect()}
    got = {r.page_id: r.text for r in extract(held, pages.where("page_id % 3 != 0")).collect()}
    assert got == want


def test_side_parts_and_odd_pages(spark, root):
    body = "<p>First &amp; longest sentence of\n the article, with some <i>weight</i>.</p><p>And a second one, as long as that.</p>"
    comments = "<div class='comments'><p>A reader's remark, which is also a whole sentence.</p></div>"
    page = f"<html><body><nav><a href=/>Home</a></nav><article>{body}{comments}</article><footer>&copy; x</footer></body></html>"
    rows = [(1, page, 0), (2, None, 0), (3, "", 0), (4, "<p", 0), (5, "<script>var a = '<p>no</p>'</script>", 0)]
    pages = spark.createDataFrame(rows, "page_id long, html string, text int").selectExpr("*", "'u' AS url")
    got = {r.page_id: (r.text, r.n_chars) for r in extract(pages, spark.read.parquet(f"{root}/pages.parquet")).collect()}
    text = "First & longest sentence of the article, with some weight.\n\nAnd a second one, as long as that."
    assert got[1] == (text, len(text))
    assert got[2] == got[3] == got[5] == ("", 0)
    assert extract(pages.limit(0), pages.limit(0)).count() == 0


def test_few_marked_pages_among_copies_and_unmarked_ones(spark, root):
    pages = spark.read.parquet(f"{root}/pages.parquet")
    held = pages.where("page_id % 3 = 0").limit(50)
    plain = spark.range(100_000).select(F.concat(F.lit("<p>Page "), "id", F.lit("</p>")).alias("html"))
    copies = spark.range(100_000).select(F.lit("<p>Moved</p>").alias("html"))
    labelled = pages.where("page_id % 3 != 0").select("html").union(plain).union(copies)
    want = {r.page_id: _article(r.html) for r in held.collect()}
    assert {r.page_id: r.text for r in extract(held, labelled).collect()} == want
