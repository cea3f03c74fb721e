"""Article extraction on small pages, with and without a main element."""

import random
import time
from html.parser import HTMLParser

import pytest

from fleetpulse.llm.main_text import common_lines, extract_main_text, read_page

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/x">Menu</a></li></ul></nav><!-- ad --><div class="ad">Buy</div>
<article><h1>Fish &amp;  chips</h1><p><b>First<br>part<p>Second &lt;b&gt; caf&eacute;</p>
<div class="reader comments"><p>Nice!</p></div><ul><li>one<li>two</ul></article><footer>&copy; us</footer>"""


def test_article_element():
    page = [line for line in read_page(PAGE) if not line.marked]
    assert [line.text for line in page if line.main] == ["Fish & chips", "First part", "Second <b> café", "one", "two"]
    assert [line.text for line in page] == ["Fish & chips", "First part", "Second <b> café", "one", "two"]


def test_neighbours_show_shared_lines(spark):
    page = lambda *lines: "<html><body>" + "".join(f"<div>{line}</div>" for line in lines) + "</body></html>"
    rows = [
        (1, "http://a.org/x/1", page("Welcome", "Story one", "Contact us")),
        (2, "https://A.org/x/2?q=1", page("Welcome", "Story two", "More of it", "Contact us")),
        (3, "http://b.org/x/1", page("Welcome", "Alone")),
        (4, "http://c.org/", PAGE),
        (5, None, None),
        (6, None, ""),
        (7, "not a url", "<p"),
        (None, "http://a.org/x/3", page("Welcome", "Story three", "Contact us")),
    ]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, text string").repartition(3)
    got = {r.page_id: (r.url, r.text) for r in extract_main_text(pages).collect()}
    assert {k: text for k, (_, text) in got.items()} == {
        1: "Story one", 2: "Story two\n\nMore of it", 3: "Welcome\n\nAlone", None: "Story three",
        4: "Fish & chips\n\nFirst part\n\nSecond <b> café\n\none\n\ntwo", 5: "", 6: "", 7: "<p",
    }
    assert got[2][0] == rows[1][1]
    assert extract_main_text(pages.limit(0)).collect() == []


def test_alignment_is_longest_for_distinct_lines():
    rng = random.Random(4)
    for _ in range(200):
        own, other = (rng.sample("abcdefgh", rng.randrange(9)) for _ in range(2))
        best = [[0] * (len(other) + 1) for _ in range(len(own) + 1)]
        for i, a in enumerate(own):
            for j, b in enumerate(other):
                best[i + 1][j + 1] = best[i][j] + 1 if a == b else max(best[i][j + 1], best[i + 1][j])
        found = [own[k] for k in sorted(common_lines(own, other))]
        assert len(found) == best[-1][-1]
        assert found == [line for line in other if line in found]


def extracted(spark, *pages):
    rows = spark.createDataFrame([(k, f"http://a.org/{k}", source) for k, source in enumerate(pages)], "page_id long, url string, html string")
    return [r.text for r in extract_main_text(rows).orderBy("page_id").collect()]


@pytest.mark.parametrize("source", [
    '<body class="single has-sidebar"><article><p>Real text</article>',
    '<div class="content with-sidebar"><article><p>Real text</article></div>',
    '<article><p class="notice">Note<p>Real text</article>',
    '<article><p class="share-prices">Real text</p></article>',
    '<article><p id="social-policy">Real text</p></article>',
    '<div class="sidebar"><article>Real text</article></div>',
    '<article><ul><li class="ad">Buy<li>Real text</ul><div class="comments-list">Nice!</div></article>',
    '<main><p>Real text</p><nav>Menu</nav></main><aside><article>Teaser</article></aside>',
])
def test_no_article_is_lost(spark, source):
    assert extracted(spark, source) == ["Real text"]


def test_shared_boxes_inside_the_article_go(spark):
    page = lambda own: f"<main><div>Sign up now</div><h1>News</h1><p>{own}</p><p>A line that both quote</p><ul><li>Home<li>{own} too</ul></main>"
    assert extracted(spark, page("One"), page("Two")) == [f"News\n\n{own}\n\nA line that both quote\n\n{own} too" for own in ("One", "Two")]


@pytest.mark.parametrize("unit", ["<a ", "<", "</", "<!", "<a \"", "<a '\"", "<div>", "</p>", "<!--", "<p><b>", "&", "<div></p>", "<li>", "<td class='x'"])
def test_broken_pages_take_no_longer(unit):
    began = time.monotonic()
    read_page(unit * (1_000_000 // len(unit)))
    assert time.monotonic() - began < 5


class Plain(HTMLParser):
    """The headings and paragraphs of a page's article, as the standard library reads them."""

    def __init__(self):
        super().__init__()
        self.blocks, self.inside = [], False

    def handle_starttag(self, tag, attrs):
        self.inside |= tag == "article"
        if tag in ("p", "h1", "article"):
            self.blocks.append("")
        if tag == "br":
            self.handle_data(" ")

    def handle_endtag(self, tag):
        self.inside &= tag != "article"
        if tag in ("p", "h1"):
            self.blocks.append("")

    def handle_data(self, data):
        if self.inside and self.blocks:
            self.blocks[-1] += data


@pytest.mark.parametrize("stored", ["sf001", "odd"])
def test_stored_pages(spark, request, stored):
    pages = spark.read.parquet(f"{request.getfixturevalue(stored)}/pages.parquet")
    want = []
    for r in pages.collect():
        plain = Plain()
        plain.feed(r.html or "")
        plain.close()
        want.append((r.page_id, "\n\n".join(text for block in plain.blocks if (text := " ".join(block.split())))))
    assert sorted((r.page_id, r.text) for r in extract_main_text(pages).collect()) == sorted(want)
