"""Pages give their article's text; without one, what neighbours share goes."""

from __future__ import annotations

from functools import lru_cache

from hypothesis import given
from hypothesis import strategies as st

from aurum.llm import html_text

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head>
<body><nav><ul><li><a href="/">Home</a></li></ul></nav><!-- ad --><div class="ad">Buy</div>
<article class="post"><header><h1>Caf&eacute; &amp; more</h1></header><p><b>One
 two<br>three &lt;b&gt;<p>Four <i>fi</i>ve.</p><div class="share-links">Share</div>
<section id="comments"><p>First!</p></section></article><footer>&copy; me</footer>{}"""


def extract(spark, rows):
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    return {r["page_id"]: r for r in html_text.extract_text(df).collect()}


def test_article_text(spark):
    want = "Café & more\nOne two three <b>\nFour five."
    rows = [(i, f"http://a.b/{i}", PAGE.format(end)) for i, end in enumerate(["</body></html>", "</bo", "", "<"])]
    out = extract(spark, rows + [(7, None, None), (8, "x", ""), (9, "x", "plain & text &am"), (9, "x", "a < b")])
    assert [out[i]["text"] for i in range(4)] == [want] * 4
    assert out[0]["n_chars"] == len(want) and out[0]["url"] == "http://a.b/0"
    assert out[7]["text"] == out[8]["text"] == ""
    assert out[9]["text"] in ("plain & text &am", "a < b")


def test_lines_of_neighbouring_pages_go_where_no_article_is_marked(spark):
    page = "<body><div>Our site</div><p>Story {0}</p><p>More {0}</p><div>Imprint</div></body>"
    lines = [html_text.page_lines(page.format(i)) for i in range(3)]
    assert html_text.main_text(lines[1], [lines[0], lines[2]]) == ("Story 1\nMore 1", 2)
    assert html_text.main_text(lines[1], []) == ("Our site\nStory 1\nMore 1\nImprint", 0)


def test_copies_next_to_each_other_keep_their_text(spark):
    page = "<body><div>Our site</div><p>Story {0}</p><div>Imprint</div></body>"
    rows = [(i, f"http://a.b/x?from={i}", page.format("x")) for i in range(3)] + [(3, "http://a.b/y", page.format("y"))]
    out = extract(spark, rows)
    assert all("Story" in out[i]["text"] for i in range(4))
    lines = [html_text.page_lines(page.format(i)) for i in "xy"]
    assert html_text.main_text(lines[0], [lines[0], lines[1]]) == ("Story x", 2)


def test_article_inside_a_wrapper_with_a_furniture_class():
    page = '<div class="page has-sidebar"><p>Hot</p><{0}><p>Story</p><div class="share">Share</div></{0}></div>'
    for tag in ("article", "main"):
        assert html_text.main_text(html_text.page_lines(page.format(tag)), [])[0] == "Story"
    assert html_text.main_text(html_text.page_lines('<div id="comments"><article>Me too</article></div>'), [])[0] == ""


lines = st.lists(st.sampled_from("abcd"), max_size=9)


@given(lines, lines)
def test_common_lines_are_a_longest_common_subsequence(a, b):
    @lru_cache(None)
    def longest(i, j):
        if i == len(a) or j == len(b):
            return 0
        return max(longest(i + 1, j), longest(i, j + 1), (a[i] == b[j]) + longest(i + 1, j + 1) if a[i] == b[j] else 0)

    found = sorted(html_text.common_lines(a, b))
    assert len(found) == longest(0, 0)
    rest = iter(b)
    assert all(a[i] in rest for i in found)


def test_empty_table(spark):
    assert extract(spark, []) == {}
