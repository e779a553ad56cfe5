"""Main text of web pages; all pages here are made up for the tests."""

import re
from html import unescape

import pytest

from auditline.llm.page_text import article_container, extract_main_text, text_along
from auditline.llm.page_tree import path_of, read_page

LONG = "A long enough line of the article to count as its text. "
BLOG = """<html><head><title>t</title><style>p{}</style></head><body class="post">
<div id="top" class="site-header"><a href="/">Home</a> Site name</div>
<div class="cookie-notice">We use cookies, many of them, and tell you so at some length here.</div>
<div class="wrap widget-area"><main><div class="entry"><header><h1>Title %d</h1><p>by someone</p></header>
<div class="body"><p>First&nbsp;line &amp; <b>bold</b>
text<br>after a break<p>Second, left open <i>too<ul><li>one<li>two</ul>
<aside>Pulled aside</aside><script>if (a < b) "</p>"</script><table><tr><td>x<td>y</table></div></div>
<section id="comments"><article class="comment"><p>A reader says a lot, more than the article: %s</p></article></section>
</main></div><form><label>Search</label><input name=q></form><div role="contentinfo">About us</div></body>"""


def extract(html):
    return text_along(read_page(html), None)


def test_article_without_furniture():
    assert extract(BLOG % (1, LONG * 9)).split("\n\n") == [
        "Title 1", "First line & bold text after a break", "Second, left open too", "one", "two", "x", "y",
    ]


@pytest.mark.parametrize("html,text", [
    (None, ""), ("", ""), ("<p>", ""), ("plain text &lt;b&gt; 1 < 2", "plain text <b> 1 < 2"), ("<!-- open <p>x", ""),
    ("<p>cut off <b cla", "cut off"), ("</div></p>a</b>c<p>d", "ac\n\nd"), ("<script>x", ""), ("<h1>Only a heading</h1>", "Only a heading"),
    ("<P CLASS=a>A</P>\n<DIV>B</DIV>", "A\n\nB"), ("<p>a<span class='ad'>buy</span> b", "a b"), ("<div " * 3000, ""), ("<div>" * 3000 + "x", "x"),
])
def test_odd_pages(html, text):
    assert extract(html) == text


def test_digits_in_classes_do_not_part_templates():
    pages = [read_page(f'<body><div class="post-{i} text"><p>{LONG}</p></div></body>') for i in (7, 81)]
    assert {path_of(p.elements, article_container(p)) for p in pages} == {"body/div.post-.text"}


def test_hosts_agree_on_their_article(spark):
    page = lambda article, other: f'<body><div class="x1"><p>{article}</p></div><div class="x-z"><p>{other}</p></div></body>'
    rows = [(i, f"http://One.example/{i}", page(f"{LONG} {i}", "short"), "old") for i in range(9)]
    rows += [(9, "http://one.example/9", page("An odd page", LONG * 3), "old"), (10, "http://two.example/", page("Left", LONG), "old")]
    rows += [(11, None, page(LONG, ""), "old"), (12, "http://one.example/", None, "old"), (13, "http://one.example/", "<p>Other template</p>", None)]
    pages = spark.createDataFrame([*rows, rows[0]], "page_id INT, url STRING, html STRING, text STRING")
    got = extract_main_text(pages)
    assert got.columns == pages.columns
    texts = [(r.page_id, r.text) for r in got.collect()]
    assert len(texts) == 15 and texts.count((0, " ".join(f"{LONG} 0".split()))) == 2
    texts = dict(texts)
    assert texts[9] == "An odd page" and texts[10] == LONG.strip() == texts[11]
    assert texts[12] == "" and texts[13] == "Other template"
    assert extract_main_text(pages.limit(0)).count() == 0


def test_whole_table_against_its_template(spark, sf001):
    """The pages of the test tables keep their article between two tags, which a pattern finds too."""
    pages = spark.read.parquet(f"{sf001}/pages.parquet")
    for row in extract_main_text(pages).collect():
        article = re.search(r"<article>(.*)</article>", row.html, re.S)[1]
        blocks = re.split(r"</?(?:p|h1|article)>", article)
        plain = (" ".join(unescape(re.sub(r"<[^>]*>", " " if "br" in b else "", b)).split()) for b in blocks)
        assert row.text == "\n\n".join(filter(None, plain))
