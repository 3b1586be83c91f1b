"""Quality measures equal a plain count; cutoffs keep their promise on labelled texts."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from aurum.llm import quality

TEXTS = [
    None, "", "  \n\t", "one two", "a b c a b c d", "x\nx\n x\n\nx", "É#é $1 <b> über\x0bzwei\x1cdrei",
    "la la la la la", "THE END\r\nTHE END\r\n", "w " * 5000,
]


def plain(text: str) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    n = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if n[w] > 1 for j in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)), len(repeated),
    )


def test_measures_equal_a_plain_count(spark):
    df = spark.createDataFrame([(i, t, "n") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_words string")
    rows = {r["doc_id"]: r for r in quality.measure(df, keep=["doc_id"]).collect()}
    for i, text in enumerate(TEXTS):
        got = tuple(rows[i][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"))
        assert got == plain(text or ""), text


def test_binomial_tail():
    assert quality.at_most(0, 100, 0.05) == pytest.approx(0.95**100)
    assert quality.at_most(2, 10, 0.5) == pytest.approx((1 + 10 + 45) / 1024)
    assert quality.at_most(60, 100, 0.5) == 1.0


def corpus(spark, n):
    prose = " ".join(f"word{i}" for i in range(60))
    rows = [(i, prose if i % 4 else "*** " * 2 + "#1# " * 60 + prose, "en") for i in range(n)]
    rows += [(n, prose, None), (n + 1, None, "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1 if i % 4 else 0) for i in range(n)] + [(n, None), (None, 1)], "doc_id long, quality int")
    return quality.measure(docs), labels


def test_cutoffs_reject_junk_and_keep_good_texts(spark):
    measured, labels = corpus(spark, 2000)
    cutoffs = quality.fit_cutoffs(measured, labels)
    assert "symbols" in cutoffs["en"]
    verdicts = {r["doc_id"]: r["kept"] for r in quality.judge(measured, cutoffs).select("doc_id", "kept").collect()}
    assert all(verdicts[i] == bool(i % 4) for i in range(2000))
    assert verdicts[2000] and not verdicts[2001]


def test_a_small_language_gets_cutoffs(spark):
    measured, labels = corpus(spark, 240)
    cutoffs = quality.fit_cutoffs(measured, labels)
    verdicts = {r["doc_id"]: r["kept"] for r in quality.judge(measured, cutoffs).select("doc_id", "kept").collect()}
    assert set(cutoffs["en"]) == set(quality.rules())
    assert all(verdicts[i] == bool(i % 4) for i in range(240))


def test_too_few_labels_set_no_cutoff(spark):
    measured, labels = corpus(spark, 100)
    assert quality.fit_cutoffs(measured, labels) == {"en": {}}
    assert quality.fit_cutoffs(measured, labels.limit(0)) == {}
    assert quality.judge(measured, {}).where("kept").count() == 101 - n_repeating(measured)


def n_repeating(measured):
    """Texts that fail for repetition alone."""
    return measured.where("n_words >= 50 and n_repeat_words > 0.5 * n_words").count()
