"""Leaked passages equal those of a search for every window of every item."""

from __future__ import annotations

import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from aurum.llm import decontaminate as dc


def plain_words(text: str | None) -> list[str]:
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


def plain(words: list, items: list[tuple], window: int) -> tuple[set[int], set]:
    hit, found = set(), set()
    for item, seq in items:
        size = min(window, len(seq))
        for i in range(len(seq) - size + 1 if size else 0):
            for j in range(len(words) - size + 1):
                if words[j : j + size] == seq[i : i + size]:
                    hit |= set(range(j, j + size))
                    found.add(item)
    return hit, found


short = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=9)


@settings(max_examples=400, deadline=None)
@given(st.lists(short, max_size=5), st.lists(st.sampled_from([b"a", b"b", b"c", b"d"]), max_size=30))
def test_automaton_equals_search(items, words):
    numbered = list(enumerate(items))
    spans, found = dc.ItemAutomaton(numbered, 4).scan(words)
    hit, want = plain(words, numbered, 4)
    assert {i for a, b in spans for i in range(a, b)} == hit
    assert found == want
    assert all(a[1] < b[0] for a, b in zip(spans, spans[1:])) or spans == dc.merged(spans)


def tables(spark):
    rng = random.Random(3)
    word = lambda: rng.choice(["the", "of", "Èté", "x1", "blue", "green", "cat"])
    items = [(i % 4, " ".join(word() for _ in range(n))) for i, n in enumerate([14, 30, 3, 12, 0])] + [(9, None), (None, "zz yy xx")]
    texts = [None, "", "zz, YY xx!", items[0][1].upper(), "the cat"]
    for _ in range(30):
        source = rng.choice(items[:4])[1].split()
        texts.append(" ".join(word() for _ in range(20)) + "-" + ", ".join(source[: rng.randint(5, 30)]) + "\n" + word())
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    return docs, spark.createDataFrame(items, "item_id long, text string"), texts, items


def test_leaks_equal_search_in_one_and_many_blocks(spark):
    docs, items, texts, rows = tables(spark)
    split = [(i, plain_words(t)) for i, t in rows]
    for size in (dc.BLOCK_WORDS, 20):
        found = {r["doc_id"]: r for r in dc.find_leaks(docs, items, keep=["doc_id"], block_words=size).collect()}
        for i, text in enumerate(texts):
            hit, which = plain(plain_words(text), split, 10)
            leaks = found[i]["leaks"]
            assert {x for a, b in zip(leaks[::2], leaks[1::2]) for x in range(a, b)} == hit, (size, text)
            assert found[i]["leaked_items"] == sorted(which - {None})
            assert found[i]["n_words"] == len(plain_words(text))


def test_passages_are_cut_and_clean_rows_stay(spark):
    item = " ".join(f"w{i}" for i in range(12))
    before = " ".join(f"b{i}" for i in range(20))
    docs = spark.createDataFrame(
        [(1, f"{before}, {item}! Tail."), (2, item), (3, before), (4, None)], "doc_id long, text string"
    )
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    out = {r["doc_id"]: r["text"] for r in dc.decontaminate(docs, items).collect()}
    assert out == {1: f"{before}, ! Tail.", 3: before, 4: None}
    assert dc.decontaminate(docs, items.limit(0)).count() == 4
    assert dc.decontaminate(docs.limit(0), items).count() == 0
