"""Boilerplate lines go, by each site's own share; all other text stays."""

from __future__ import annotations

from collections import Counter

from aurum.llm.lines import drop_boilerplate


def test_equals_a_plain_count(spark):
    rows = []
    for i in range(60):
        site = None if i % 6 == 0 else "big" if i % 3 else f"small{i % 2}"
        text = f"line {i}\n Share this \n\nCookies?\n" if i % 2 else f"line {i}\nShare this\nline {i}"
        rows.append((i, site, text, 5))
    rows += [(60, "big", None, None), (61, "big", "", 1), (62, "lone", "Share this", 1)]
    df = spark.createDataFrame(rows, "doc_id long, site string, text string, n_lines_dropped int")
    out = {r["doc_id"]: r for r in drop_boilerplate(df, "site", max_share=0.6, min_pages=5).collect()}
    pages = Counter(r[1] for r in rows)
    seen = Counter((r[1], x) for r in rows for x in {y.strip(" ") for y in (r[2] or "").split("\n")} if x)
    for i, site, text, _ in rows:
        keep = [
            x for x in (text or "").split("\n")
            if not (seen[site, x.strip(" ")] >= 5 and seen[site, x.strip(" ")] > 0.6 * pages[site])
        ]
        assert out[i]["text"] == (None if text is None else "\n".join(keep))
        assert out[i]["n_lines_dropped"] == len((text or "").split("\n")) - len(keep)
    assert sum(r["n_lines_dropped"] for r in out.values()) > 40


def test_copies_keep_their_own_lines(spark):
    rows = [(i, "s", "one\ntwo\nthree") for i in range(30)] + [(30 + i, "s", f"a{i}\nb{i}\none") for i in range(30)]
    df = spark.createDataFrame(rows, "doc_id long, site string, text string")
    out = {r["doc_id"]: r["text"] for r in drop_boilerplate(df, "site", max_share=0.3).collect()}
    assert out == {i: "two\nthree" if i < 30 else t[:-4] for i, _, t in rows}


def test_short_pages_lose_a_long_menu(spark):
    menu = "Home\nNews\nShop\nImprint"
    rows = [(i, "s", f"{menu}\nstory {i}") for i in range(30)]
    df = spark.createDataFrame(rows, "doc_id long, site string, text string")
    out = {r["doc_id"]: (r["text"], r["n_lines_dropped"]) for r in drop_boilerplate(df, "site").collect()}
    assert out == {i: (f"story {i}", 4) for i in range(30)}


def test_empty_table(spark):
    assert drop_boilerplate(spark.createDataFrame([], "text string, site string"), "site").count() == 0
