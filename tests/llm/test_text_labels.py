"""Main text of pages, minimum cuts, and language identification."""

import time
from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from forecourt.llm.html_extract import Blocks, block_score, extract_main_text, main_text, minimum_cut
from forecourt.llm.jobs import predict_languages
from forecourt.llm.language_id import identify_languages, learn_profiles

LONG = "This paragraph has a good number of words, so that it looks like the text of an article. It ends here."
# Made-up pages.
PAGES = [
    (f"<html><head><title>T</title></head><body><nav><a href=x>Home</a></nav><article><h1>Head &amp; line</h1><p><b>{LONG}"
     "<br><p>Short.</p><aside>Related things</aside><div class='share-buttons'>Share this</div><ul><li>One<li>Two</ul>"
     "<section id=comments><p>A reader says: what a fine and long comment this is, I have many words.</p></section>"
     "</article><footer>&copy; me</footer></body></html>", f"Head & line {LONG} Short. One Two"),
    (f"<div id=menu><a>Home</a> <a>News</a></div><div><p>{LONG}</p>\n<p>a  b&nbsp;c</p><p>{LONG}</p></div>"
     f"<div class='cookie-notice'>{LONG}</div><form>{LONG}</form>", f"{LONG} a b c {LONG}"),
    (f"<main><header><h2>Title</h2></header><p>{LONG}<script>if (a</p>) b()</script><style>p{{}}</style><!-- no --></main>",
     f"Title {LONG}"),
    (f"<html><head><title>T</title><meta charset=utf-8><body><p>{LONG}</p></body></html>", LONG),
    (f"<head><title>T</title><div><p>{LONG}</p></div>", LONG),
    (f"<div class='content has-sidebar'><p>{LONG}</p><div class=sidebar>{LONG}</div></div>", LONG),
    (f"<div class='page sidebar-left'><article><p>{LONG}</p></article><div class=related><article>{LONG}</article></div></div>",
     LONG),
    (f"<article><div class='entry-header'><h1>Headline</h1></div><p>{LONG}</p></article>", f"Headline {LONG}"),
    (f"<article><h2 id='market-share'>Market share</h2><p>{LONG}</p><h3 id=related-work class=header>Related work</h3><section class='search-engines'>"
     f"<p>{LONG}</p></section><figure class=banner><figcaption>A view.</figcaption></figure><div class=related-posts>More</div></article>",
     f"Market share {LONG} Related work {LONG} A view."),
    ("", ""), (None, ""), ("<", "<"), ("<nav>x", ""), ("<p></p>", ""), ("</div></p><td>", ""),
]


def test_main_text():
    for page, text in PAGES:
        if page != "<":
            assert main_text(page) == text


def test_neighbours_outweigh_the_score_of_a_single_block():
    # Without an article element, only the text and its neighbours tell.
    page = Blocks()
    page.feed(f"<p>{LONG}</p><p>So be it</p><p>{LONG}</p><div><div><div>So be it</div></div></div>")
    assert [block_score(b, "".join(b.parts)) > 0 for b in page.blocks] == [True, False, True, False]
    assert main_text(f"<p>{LONG}</p><p>So be it</p><p>{LONG}</p><div><div><div>So be it</div></div></div>") == f"{LONG} So be it {LONG}"


def test_time_grows_with_the_page_not_with_its_nesting():
    begin = time.process_time()
    assert main_text("<article>" + "<div><li>One more line.</b>" * 20_000).count("One") == 20_000
    assert time.process_time() - begin < 10


def test_main_text_of_any_markup():
    parts = ["<p>", "</p>", "<div>", "</div>", "<li>", "<a>", "</a>", "<b>", "<td>", "word. ", "&amp;", "<br/>", "<script>"]
    for combination in product(parts, repeat=3):
        assert isinstance(main_text("".join(combination)), str)
    assert main_text(f"<article>{'<p>One more sentence of the text.</p>' * 3000}</article>").count("One") == 3000


def test_extraction_keeps_rows(spark):
    pages = spark.createDataFrame([(p, i) for i, (p, _) in enumerate(PAGES) if p != "<"], "html string, text int")
    rows = pages.select("text", extract_main_text(F.col("html")).alias("main")).collect()
    assert {r["text"]: r["main"] for r in rows} == {i: t for i, (p, t) in enumerate(PAGES) if p != "<"}


@settings(max_examples=150, deadline=None)
@given(st.lists(st.integers(-5, 5), min_size=1, max_size=6), st.data())
def test_minimum_cut_is_the_cheapest_labelling(scores, data):
    n = len(scores)
    edges = data.draw(st.lists(st.tuples(st.integers(0, n - 1), st.integers(0, n - 1), st.integers(1, 4)), max_size=8))

    def cost(labels):
        alone = sum(max(s, 0) if not keep else max(-s, 0) for s, keep in zip(scores, labels))
        return alone + sum(w for a, b, w in edges if labels[a] != labels[b])

    assert cost(minimum_cut(scores, edges)) == min(map(cost, product([True, False], repeat=n)))


def test_languages_of_odd_texts(spark):
    en, de = "the cat and the dog are in the house with the other ", "der hund und die katze sind nicht im haus "
    rows = [(1, en * 3, "en"), (2, de * 3, "de"), (3, None, "en"), (4, "", "en"), (5, "123 !?", "de"), (6, en * 9999, None),
            (7, "The House", None), (8, "DAS HAUS und die", None), (9, "the house", None), (9, "the house", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    out = {r["doc_id"]: r for r in identify_languages(docs, learn_profiles(docs)).collect()}
    assert {i: r["lang_pred"] for i, r in out.items()} == {
        1: "en", 2: "de", 3: "und", 4: "und", 5: "und", 6: "en", 7: "en", 8: "de", 9: "en"}
    assert all(0 <= r["lang_score"] <= 1 for r in out.values())
    nothing = identify_languages(docs, learn_profiles(docs.limit(0)))
    assert {r["lang_pred"] for r in nothing.collect()} == {"und"}


def test_held_out_accuracy(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    truth = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang").dropna()
    found = predict_languages(spark, root).where("held_out").join(truth, "doc_id")
    right, n = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 200 and right > 0.97
