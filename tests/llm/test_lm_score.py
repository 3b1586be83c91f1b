"""The word baseline equals a plain sum; the byte model is a distribution and learns."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict

import pytest

from aurum.llm import lm_score
from aurum.llm.texts import LANGUAGES


def corpus():
    rng = random.Random(2)
    parts = ["th", "er", "in", "ou", "é", "st"]
    word = lambda: "".join(rng.choice(parts) for _ in range(rng.randint(1, 6)))
    rows = [(i, " ".join(word() + rng.choice(["", "", ".", "in"]) for _ in range(60))) for i in range(120)]
    return rows + [(120, None), (121, ""), (122, " THE\x1cthe \n"), (3, rows[3][1])]


@pytest.mark.parametrize("max_common", [5, 1000])
def test_baseline_equals_a_plain_sum(spark, max_common):
    rows = corpus()
    df = spark.createDataFrame([(i, t, "en" if i % 2 else None, 1.0) for i, t in rows], "doc_id long, text string, lang string, score double")
    got = lm_score.score_texts(df, max_common=max_common).collect()
    tokens = [(i, (t or "").encode().lower().split() + [b""]) for i, t in rows]
    out = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i, _ in rows}
    counts = Counter(w for i, ws in tokens for w in ws if not out[i])
    total = sum(counts.values())
    want = sorted(
        (i, out[i], len(ws), sum(counts[w] > 0 for w in ws), total,
         round(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in ws), 6))
        for i, ws in tokens
    )
    assert sorted((*r[:5], round(r["base_score"], 6)) for r in got) == want


def test_unseen_texts_are_likelier_than_the_same_words_backwards(spark):
    rows = corpus()[:120]
    held = [i for i in range(1000, 2000) if zlib.crc32(str(i).encode()) % 7 == 2]
    new = [(held[i], " ".join(w[::-1] if i % 2 else w for w in rows[i // 2][1].split()[::-1])) for i in range(100)]
    df = spark.createDataFrame(rows + new, "doc_id long, text string").selectExpr("*", "'en' lang")
    score = {r["doc_id"]: r["score"] for r in lm_score.score_texts(df).collect()}
    assert all(score[held[i]] > score[held[i + 1]] for i in range(0, 100, 2))


def plain_chance(counts, context: bytes) -> list[float]:
    shorter = plain_chance(counts, context[1:]) if context else [1 / 256] * 256
    after = counts.get(context)
    if not after:
        return shorter
    n, rest = sum(after.values()), sum(p for b, p in enumerate(shorter) if b not in after)
    return [(after[b] - 0.5) / n if b in after else len(after) / (2 * n) * shorter[b] / rest for b in range(256)]


@pytest.mark.parametrize("max_windows", [0, 100, 10**6])
def test_score_equals_a_plain_model_with_every_context(spark, max_windows):
    rows = corpus()[:40] + [(500, None)]
    lang = lambda i: "en" if i % 3 else "fr"
    df = spark.createDataFrame([(i, t, lang(i)) for i, t in rows], "doc_id long, text string, lang string")
    got = {r["doc_id"]: r["score"] for r in lm_score.score_texts(df, max_windows=max_windows).collect()}
    line = {i: b"\n" * 6 + b" ".join((t or "").encode().lower().split()) + b"\n" for i, t in rows}
    train = [i for i, _ in rows if zlib.crc32(str(i).encode()) % 7 != 2]
    models = {x: defaultdict(Counter) for x in LANGUAGES}
    for i in train:
        for at in range(6, len(line[i])):
            for k in range(7):
                models[lang(i)][line[i][at - k : at]][line[i][at]] += 1
    for i in [0, 1, 500, *[i for i, _ in rows if i not in train][:2]]:
        each = []
        for x, counts in models.items():
            share = (sum(lang(j) == x for j in train) + 1) / (len(train) + len(LANGUAGES))
            codes = [math.log10(plain_chance(counts, line[i][at - 6 : at])[line[i][at]]) for at in range(6, len(line[i]))]
            each.append(sum(codes) + math.log10(share))
        want = max(each) + math.log10(sum(10 ** (e - max(each)) for e in each))
        assert got[i] == pytest.approx(want, abs=1e-3)


def test_shuffled_words_are_less_likely_than_prose(spark):
    rng = random.Random(5)
    chain = [f"{a}{b}" for a in "bdfgk" for b in "aeiou"]
    prose = lambda: " ".join(chain[(s + i) % 25] for s in [rng.randrange(25)] for i in range(60))
    held = [i for i in range(1000, 2000) if zlib.crc32(str(i).encode()) % 7 == 2][:20]
    rows = [(i, prose(), "en") for i in range(100)]
    for i in range(0, 20, 2):
        text = prose()
        rows += [(held[i], text, "en"), (held[i + 1], " ".join(rng.sample(text.split(), 60)), "en")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    score = {r["doc_id"]: r["score"] for r in lm_score.score_texts(df).collect()}
    assert all(score[held[i]] > score[held[i + 1]] + 10 for i in range(0, 20, 2))


def test_empty_table(spark):
    assert lm_score.score_texts(spark.createDataFrame([], "doc_id long, text string, lang string")).count() == 0
