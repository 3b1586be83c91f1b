"""Context counts equal a plain count, and the trie equals a recursive definition."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from aurum.llm.contexts import ContextTrie, context_counts, exclude, frequent_contexts, interpolate

WORDS = {b"the": 9, b"then": 4, b"he": 3, "été".encode(): 2, b"": 5, b"aaaaaaa": 1}
ORDER = 3


def plain_counts() -> dict[bytes, Counter]:
    counts: dict[bytes, Counter] = defaultdict(Counter)
    for word, n in WORDS.items():
        line = b" " + (word + b" " if word else b"\n")
        for i in range(1, len(line)):
            for k in range(min(ORDER, i) + 1):
                counts[line[i - k : i]][line[i]] += n
    return counts


def plain_chance(counts, context: bytes, smooth: str) -> list[float]:
    shorter = plain_chance(counts, context[1:], smooth) if context else [1 / 256] * 256
    after = counts.get(context)
    if not after:
        return shorter
    n, d = sum(after.values()), len(after)
    if smooth == "interpolate":
        return [(after[b] + d * shorter[b]) / (n + d) for b in range(256)]
    rest = sum(shorter[b] for b in range(256) if b not in after)
    return [(after[b] - 0.5) / n if b in after else d / (2 * n) * shorter[b] / rest for b in range(256)]


def test_counts_and_codes(spark):
    strings = spark.createDataFrame([("m", bytearray(w), n) for w, n in WORDS.items()], "model string, string binary, n long")
    counted = context_counts(strings, ORDER)
    plain = plain_counts()
    got = {(bytes(r["context"]), r["next"]): r["n"] for r in counted.collect()}
    assert got == {(c, b): n for c, after in plain.items() for b, n in after.items()}
    model = frequent_contexts(counted, 1000)["m"]
    for smooth in (exclude, interpolate):
        trie = ContextTrie(*model, smooth)
        words = [*WORDS, b"hen", b"xyz", b"thethethe", b"\xff"]
        for word, score in zip(words, trie.score(words)):
            line = b" " + (word + b" " if word else b"\n")
            want = sum(
                math.log10(plain_chance(plain, line[max(0, i - ORDER) : i], smooth.__name__)[line[i]]) for i in range(1, len(line))
            )
            assert score == pytest.approx(want, abs=1e-4), word


def test_fewer_contexts_still_give_a_distribution(spark):
    strings = spark.createDataFrame([("m", bytearray(w), n) for w, n in WORDS.items()], "model string, string binary, n long")
    trie = ContextTrie(*frequent_contexts(context_counts(strings, ORDER), 6)["m"], exclude)
    each = 10.0 ** trie.code[:, trie.column]
    assert np.allclose(each.sum(axis=1), 1, atol=1e-4)
