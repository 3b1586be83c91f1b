"""Every source's words meet its target, and nothing is taken more than twice."""

from __future__ import annotations

import pytest

from aurum.llm import mixing


def test_targets_share_by_weight_up_to_the_cap():
    got = mixing.source_targets({"b": 100, "a": 1000, None: 10, "c": 50}, (5, 2, 1))
    assert got[None] == 20 and got["b"] == 200 and got["c"] == 100
    assert got["a"] == pytest.approx(1740 - 320)
    assert mixing.source_targets({}) == {}
    assert mixing.source_targets({"a": 0}) == {"a": 0}


def test_taken_words_meet_the_targets(spark):
    rows = [(i, ["x", "y", None, "z", "é"][i % 5] if i % 3 else "x", "w\t" * (i % 37)) for i in range(900)]
    rows += [(900, "x", None), (901, "only-empty", ""), (None, "y", "a b c"), (5, "x", "a b"), (5, "x", "a b")]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(7)
    got = mixing.plan_mix(df).collect()
    assert len(got) == len(rows)
    by = {}
    for r in got:
        assert 0 <= r["taken"] <= 2 * r["size"]
        x = by.setdefault(r["source"], [0, 0, r["source_size"], r["target"]])
        x[0] += r["size"]
        x[1] += r["taken"]
    for size, taken, source_size, target in by.values():
        assert size == source_size and abs(taken - target) <= 2
    again = mixing.plan_mix(df.repartition(3)).collect()
    key = lambda r: (str(r["doc_id"]), r["size"], r["taken"])
    assert sorted(map(key, got)) == sorted(map(key, again))


def test_empty_table(spark):
    assert mixing.plan_mix(spark.createDataFrame([], "doc_id long, source string, text string")).count() == 0
    docs = spark.createDataFrame([], "doc_id long, source string, text string, size int")
    assert mixing.mix_documents(docs).count() == 0


def test_documents_are_repeated_and_cut(spark):
    rows = [(i, "ab"[i % 2], " ".join(f"w{j}" for j in range(i % 23)), i) for i in range(200)]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string, size int")
    want = {r["doc_id"]: r["taken"] for r in mixing.plan_mix(df).collect()}
    got = {i: 0 for i in want}
    for r in mixing.mix_documents(df).collect():
        text = rows[r["doc_id"]][2]
        assert text.startswith(r["text"]) and r["size"] == r["doc_id"]
        got[r["doc_id"]] += len(r["text"].split())
    assert got == want
