"""Repeated passages equal those of a search for every window of 50 words."""

from __future__ import annotations

import random
from collections import Counter

from aurum.llm import passages


def plain(texts: dict[int, str | None]) -> dict[int, set[int]]:
    words = {i: (t or "").lower().split() for i, t in texts.items()}
    windows = {i: [tuple(w[j : j + 50]) for j in range(len(w) - 49)] for i, w in words.items()}
    seen = Counter(x for ws in windows.values() for x in ws)
    hit = {i: {j + k for j, x in enumerate(ws) if seen[x] > 1 for k in range(50)} for i, ws in windows.items()}
    return {i: h for i, h in hit.items() if h}


def test_equals_search_for_every_window(spark):
    rng = random.Random(4)
    fresh = lambda n: [f"w{rng.randrange(10**9)}" for _ in range(n)]
    shared = [fresh(n) for n in (50, 51, 75, 200, 49)]
    texts: dict[int, str | None] = {0: None, 1: "", 2: " ".join(fresh(300)), 3: " ".join(["la"] * 400)}
    for i in range(60):
        words = fresh(rng.randint(0, 60))
        for s in rng.sample(shared, 2):
            words += s + fresh(rng.randint(1, 60))
        texts[10 + i] = (" " if i % 2 else "\n").join(words).upper() if i % 3 else " ".join(words)
    texts[100] = texts[101] = " ".join(fresh(180))
    rows = [(i, t, "x") for i, t in texts.items()]
    df = spark.createDataFrame(rows + rows[2:3], "doc_id long, text string, passages string").repartition(5)
    got = {
        r["doc_id"]: {x for a, b in zip(r["passages"][::2], r["passages"][1::2]) for x in range(a, b)}
        for r in passages.repeated_passages(df).collect()
    }
    assert got == plain(texts)


def test_shorter_repeats_do_not_part_copies(spark):
    rng = random.Random(9)
    fresh = lambda n: [f"w{rng.randrange(10**9)}" for _ in range(n)]
    texts: dict[int, str | None] = {}
    for k in range(20):
        passage = fresh(52)
        for _ in range(2):
            texts[len(texts)] = " ".join(fresh(60) + passage + fresh(60))
        for _ in range(20):
            texts[len(texts)] = " ".join(fresh(60) + passage[15 + k :] + fresh(60))
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    got = {r["doc_id"]: set(range(*r["passages"])) for r in passages.repeated_passages(df).collect()}
    assert got == plain(texts)


def test_empty_table(spark):
    assert passages.repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
