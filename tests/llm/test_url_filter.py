"""Site rules apply as written; the character models separate what rules leave open."""

from __future__ import annotations

from aurum.llm import url_filter

URLS = [
    ("https://Example.NET/en/1?x=/de/", "example.net", "/en/1", "example.net/en/", "allow"),
    ("http://a.b.net/en/", "a.b.net", "/en/", "net/", "block"),
    ("http://a.net", "a.net", "", None, None),
    ("http://myexample.com/de/", "myexample.com", "/de/", None, None),
    ("http://x.example.com/de/2#a", "x.example.com", "/de/2", "example.com/de/", "block"),
    ("x://y.org/fr/?q", "y.org", "/fr/", "org/fr/", "allow"),
    ("x://é.ORG/FR/", "é.org", "/FR/", None, None),
    ("no scheme", "", "", None, None),
    ("", "", "", None, None),
    (None, "", "", None, None),
    ("http://a?u=http://b.net/", "a", "", None, None),
]


def test_rules(spark):
    df = spark.createDataFrame([(i, u[0], "h") for i, u in enumerate(URLS)], "page_id long, url string, host string")
    rows = {r["page_id"]: r for r in url_filter.judge_urls(df).collect()}
    for i, (_, host, path, rule, verdict) in enumerate(URLS):
        assert (rows[i]["host"], rows[i]["path"], rows[i]["rule"]) == (host, path, rule)
        assert rows[i]["verdict"] == verdict or verdict is None and rows[i]["verdict"] in ("allow", "block")


def test_models_tell_unseen_urls_apart(spark):
    good = [(i, f"http://news.example.net/en/story-{i}") for i in range(400)]
    bad = [(1000 + i, f"http://win{i}.casino.net/bonus/{i}?spin") for i in range(400)]
    new = [(5000, "http://news.example.edu/en/story-7777"), (5001, "http://win77.casino.biz/bonus/9?spin")]
    df = spark.createDataFrame(good + bad + new, "page_id long, url string")
    rows = {r["page_id"]: r["verdict"] for r in url_filter.judge_urls(df).where("page_id >= 5000").collect()}
    assert rows == {5000: "allow", 5001: "block"}


def test_empty_table(spark):
    assert url_filter.judge_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0
