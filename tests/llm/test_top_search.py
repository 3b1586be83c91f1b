"""The best matches equal those of a search through all vectors."""

from __future__ import annotations

import math
import random

import pytest

from aurum.llm import top_search
from aurum.llm.top_search import top_matches

SCHEMA = "vec_id long, embedding array<float>, score string"


def plain_matches(vectors, queries, k):
    def whole(vector):
        if vector is None or any(x is None or not math.isfinite(x) for x in vector):
            return None
        return [math.floor(256 * x) for x in vector]

    known = [(i, whole(v)) for i, v in vectors if i is not None]
    out = []
    for q, vector in queries:
        if whole(vector) is None:
            continue
        best = {}
        for i, v in known:
            if v is not None and i != q:
                score = sum(a * b for a, b in zip(whole(vector), v))
                best[i] = max(best.get(i, score), score)
        ranked = sorted(best.items(), key=lambda x: (-x[1], x[0]))[:k]
        out += [(q, rank, i, score) for rank, (i, score) in enumerate(ranked, 1)]
    return sorted(out)


def matches(spark, vectors, queries, k):
    frames = [spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(3) for rows in (vectors, queries)]
    return sorted(map(tuple, top_matches(*frames, k=k).collect()))


def some_vectors(n, width=16):
    rng = random.Random(n)
    centres = [[rng.gauss(0, 1) for _ in range(width)] for _ in range(5)]
    near = lambda c: [round((x + rng.gauss(0, 0.3)) * 256) / 256 for x in c]
    rows = [(i, near(rng.choice(centres))) for i in range(n)]
    same = rows[-1][1]
    rows += [(n + i, same) for i in range(40)]
    return rows + [
        (9001, None), (9002, [None, *same[1:]]), (9003, [math.nan, *same[1:]]), (9004, [math.inf, *same[1:]]),
        (9005, []), (9006, same[:4]), (9007, [0.0] * width),
    ]


@pytest.mark.parametrize("block, k", [(4096, 5), (64, 5), (64, 1), (16, 100)])
def test_matches_equal_a_search_through_all(spark, monkeypatch, block, k):
    monkeypatch.setattr(top_search, "BLOCK", block)
    monkeypatch.setattr(top_search, "QUERY_BLOCK", 7)
    vectors = some_vectors(400)
    queries = [v for v in vectors if v[0] % 10 == 0 or v[0] > 435]
    assert matches(spark, vectors, queries, k) == plain_matches(vectors, queries, k)


def test_few_vectors_repeated_rows_and_no_rows(spark):
    vectors = some_vectors(3, 4)[:5] + some_vectors(3, 4)[:2] + [(1, [5.0, 5.0, 5.0, 5.0]), (None, [1.0] * 4)]
    queries = [(0, vectors[0][1]), (77, vectors[1][1])]
    assert matches(spark, vectors, queries, 5) == plain_matches(vectors, queries, 5)
    assert matches(spark, [], queries, 5) == matches(spark, vectors, [], 5) == []
