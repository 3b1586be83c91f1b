"""Phrases, counts and scores equal those of a plain count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from aurum.llm import collocations as c


def plain_phrases(rows, min_count, top):
    counts, words = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lowered = "".join(chr(ord(x) + 32) if "A" <= x <= "Z" else x for x in text or "")
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", lowered):
            line = [w for w in re.split(r"[ \t]+", piece) if w]
            words[lang] += len(line)
            for size in range(1, 6):
                for i in range(len(line) - size + 1):
                    counts[lang][tuple(line[i : i + size])] += 1
    out = []
    for lang, seen in counts.items():
        likely = {p: a for p, a in seen.items() if a >= min_count and len(p) > 1}
        hidden = {
            p[i:j] for p, a in likely.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
            if j - i < len(p) and a >= likely[p[i:j]]
        }
        scored = []
        for p, a in likely.items():
            if p not in hidden:
                cuts = [(1000 * a * words[lang] // (seen[p[:k]] * seen[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(p).encode(), seen[p[:k]], seen[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, words[lang], -score))
    return sorted(out)


def corpus():
    rng = random.Random(4)
    vocabulary = ["new", "york", "city", "the", "of", "a", "É", "ß", "\x1c", "to", "NEW", "😀"]
    sentence = lambda: " ".join(rng.choice([rng.choice(vocabulary), "New York", "the city of a"]) for _ in range(rng.randint(1, 12)))
    rows = [(rng.choice(["", ",", "\n", ". "]).join(sentence() for _ in range(5)), rng.choice(["en", "de", None])) for _ in range(150)]
    return rows + [(None, "en"), ("", "fr"), (" \t\n", None), ("a a a a a a a a a a a a", "en"), ("one", "fr")] + rows[:3]


@pytest.mark.parametrize("min_count, top", [(3, 2000), (10, 25)])
def test_phrases_equal_a_plain_count(spark, min_count, top):
    rows = corpus()
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], "text string, lang string, n long, phrase string").repartition(4)
    got = c.collocations(df, min_count=min_count, top=top).collect()
    assert sorted(map(tuple, got)) == plain_phrases(rows, min_count, top)


def test_groups_split_at_very_frequent_words(spark, monkeypatch):
    monkeypatch.setattr(c, "GROUP_SIZE", 200)
    monkeypatch.setattr(c, "CHUNK", 50)
    monkeypatch.setattr(c, "MAX_IDS", 100)
    rows = corpus()
    df = spark.createDataFrame(rows, "text string, lang string")
    assert sorted(map(tuple, c.collocations(df, min_count=3).collect())) == plain_phrases(rows, 3, 2000)


def test_no_words_no_phrases(spark):
    assert c.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
    assert c.collocations(spark.createDataFrame([(None, None), (" . ", "en")], "text string, lang string")).count() == 0
