"""Main text of pages; the pages are made up for the tests."""

import html
import re

from edgeline.llm.page_text import extract_text, page_articles, page_blocks


def test_blocks():
    page = "<body><p>One <b>bold</b>&amp;&nbsp;x<br>y<p>Two<div id=main class='a b'>in<a href=x>link</a><script>var t='<p>'</script></div><!-- <p> -->tail"
    assert page_blocks(page) == [("body/p", "One bold& x y", 0), ("body/p", "Two", 0), ("body/p/div.main a b", "inlink", 4), ("body/p", "tail", 0)]
    assert page_blocks("") == [] and page_blocks("a < b") == [("", "a < b", 0)] and page_blocks("<" * 50_000)


def test_repeated_branches_go_without_any_article_element(spark):
    pages = [(i, f"http://h.org/{i}", f"<body><div class=top>Our site</div><header>Hello</header><div class=x><h1>Title {i}</h1><p>Text of {i}.</p></div><div class='cookie-notice'>We {i} use</div>") for i in range(6)]
    pages += [(7, None, None), (8, "not a url", ""), (None, "http://a.b", "<p>x</p>"), (0, *pages[0][1:])]
    pages += [(9, "http://c.d/", "<article><header><h1>A</h1></header><p>B</p><section class=comments><p>C</p></section></article><p>D</p>")]
    df = spark.createDataFrame([(*p, "clash") for p in pages], "page_id long, url string, html string, noise string")
    got = extract_text(df).collect()
    assert sorted((str(r.page_id), r.text) for r in got) == sorted([*((str(i), f"Title {i}\n\nText of {i}.") for i in (0, 0, 1, 2, 3, 4, 5)), ("7", ""), ("8", ""), ("None", "x"), ("9", "A\n\nB")])
    assert extract_text(df.limit(0)).count() == 0


def test_copies_of_a_page_keep_their_text(spark):
    pages = [(i, f"http://one.org/?{i}", "<body><p>Only text.</p></body>") for i in range(2)]
    pages += [(i, f"http://five.org/?{i}", "<body>" + "".join(f"<p>Part {k}.</p>" for k in range(5))) for i in range(2, 1002)]
    got = extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).groupBy("text").count().collect()
    assert sorted(map(tuple, got)) == [("Only text.", 2), ("Part 0.\n\nPart 1.\n\nPart 2.\n\nPart 3.\n\nPart 4.", 1000)]


def test_branches_repeated_inside_articles_go(spark):
    note = "<div class=k7><h3>Our offer</h3><p>Buy two.</p></div>"
    parts = lambda i: f"<section class=q><h2>Question</h2><p>About {i}.</p></section>"
    pages = [(i, f"http://h.org/{i}", f"<article><h1>Title {i}</h1><p>Text {i}.</p>{note}{parts(i)}</article><div>{i}</div>") for i in range(12)]
    pages += [(20 + i, f"http://few.org/{i}", f"<article><p>Text {i}.</p>{note}</article>") for i in range(3)]
    pages += [(30 + i, f"http://same.org/{i}", f"<article><p>One text.</p></article><div>{i}</div>") for i in range(12)]
    got = {r.page_id: r.text.split("\n\n") for r in extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert all(got[i] == [f"Title {i}", f"Text {i}.", "Question", f"About {i}."] for i in range(12))
    assert all(got[20 + i] == [f"Text {i}.", "Our offer", "Buy two."] for i in range(3))
    assert all(got[30 + i] == ["One text."] for i in range(12))


def test_articles_of_the_pages(spark, sf001):
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{sf001}/pages.parquet").collect()}
    for r in page_articles(spark, sf001).collect():
        article = re.search("<article>(.*?)</article>", pages[r.page_id], re.S)[1]
        blocks = [" ".join(html.unescape(re.sub("<[^>]*>", " " if "<br" in b else "", b)).split()) for b in re.split("</?(?:p|h1)>", article)]
        assert r.text == "\n\n".join(b for b in blocks if b) and r.n_chars == len(r.text)
