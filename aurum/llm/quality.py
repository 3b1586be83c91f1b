"""Quality rules whose cutoffs come from labelled documents with a guaranteed error rate.

Each rule compares one measure of a text with a cutoff.  For every language,
the cutoffs of all rules are tightened together, step by step; a step is
accepted while an exact binomial test on the labelled good documents shows
that the rules together reject at most the allowed rate.  The tests are
corrected for the number of strata (Bonferroni), and trying steps in a fixed
order until the first failure needs no further correction.  So, with
probability ``1 - error``, no stratum loses more than ``max_false_rejection``
of its good documents to these rules.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aurum.llm.texts import LANGUAGES, annotate, language

#: Share of good documents that the rules may reject in a stratum, and the chance of being wrong.
MAX_FALSE_REJECTION = 0.03
ERROR = 0.05
#: Texts below this many words, or with more than half of them in repeated windows, always fail.
MIN_WORDS = 50
MAX_REPEATED = 0.5

_SPACE = b" \t\n\r\x0b\x0c"
_CONTINUATION = bytes(range(0x80, 0xC0))
_SYMBOLS = b"#*$%&|<>"
_UPPER = bytes(range(65, 91))
_LOWER = bytes(range(97, 123))

MEASURES = [
    (name, "bigint")
    for name in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "n_lines", "n_upper", "n_letters",
    )
]


def repeated_words(words: Sequence[bytes]) -> int:
    """Words inside three-word windows that occur at least twice in the text."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    seen = Counter(windows)
    hit = bytearray(len(words))
    for i, w in enumerate(windows):
        if seen[w] > 1:
            hit[i] = hit[i + 1] = hit[i + 2] = 1
    return sum(hit)


def measure_text(text: bytes) -> tuple[int, ...]:
    """The values of ``MEASURES`` for one text; words are separated by ASCII white space."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip(_SPACE)]

    def count(chars: bytes) -> int:
        return len(text) - len(text.translate(None, chars))

    upper = count(_UPPER)
    return (
        len(words),
        len(text.translate(None, _SPACE + _CONTINUATION)),
        count(_SYMBOLS),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        upper,
        upper + count(_LOWER),
    )


def measure(texts: DataFrame, text_col: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """Each row with the columns of ``MEASURES``; a NULL text measures zero throughout."""
    return annotate(texts, text_col, measure_text, MEASURES, keep)


def _ratio(part: str, whole: str) -> Column:
    return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))


def rules() -> dict[str, tuple[Column, tuple[float, ...]]]:
    """Measure of each rule and its cutoff at each step; a text fails a rule above its cutoff."""
    return {
        "symbols": (_ratio("n_symbols", "n_words"), (1.0, 0.7, 0.5, 0.3, 0.2)),
        "repeats": (_ratio("n_repeat_words", "n_words"), (0.5, 0.45, 0.4, 0.35, 0.3)),
        "dup_lines": (_ratio("n_dup_lines", "n_lines"), (0.8, 0.7, 0.6, 0.5, 0.4)),
        "capitals": (_ratio("n_upper", "n_letters"), (0.9, 0.8, 0.7, 0.6, 0.5)),
    }


def base_failed() -> Column:
    """Whether a measured text fails in every language, whatever the cutoffs."""
    return (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > F.col("n_words") * F.lit(MAX_REPEATED))


def at_most(k: int, n: int, p: float) -> float:
    """P(X <= k) for X binomial(n, p): the p-value of "the rate is above p" after k of n."""
    if k >= n * p:
        return 1.0
    log = math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
    term = math.exp(log + k * math.log(p) + (n - k) * math.log1p(-p))
    total = 0.0
    while term > total * 1e-12 and k >= 0:
        total += term
        term *= k * (1 - p) / ((n - k + 1) * p)
        k -= 1
    return total


def fit_cutoffs(
    measured: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    lang_col: str = "lang",
    max_false_rejection: float = MAX_FALSE_REJECTION,
    error: float = ERROR,
) -> dict[str, dict[str, float]]:
    """Cutoffs by stratum and rule; a stratum without enough evidence has none.

    Good documents that fail anyway (``base_failed``) are not lost to the rules.
    ``labels`` holds ``id_col`` and ``quality`` (1 is good); other values and
    NULL are ignored.  Only counts, one row per stratum, reach the driver.
    """
    checks = rules()
    steps = list(zip(*[cuts for _, cuts in checks.values()]))
    values = [value for value, _ in checks.values()]
    good = labels.where(F.col("quality") == 1).select(F.col(id_col).alias("_good")).distinct()
    counts = (
        measured.join(good, F.col(id_col) == F.col("_good"), "left_semi")
        .groupBy(language(lang_col).alias("stratum"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            *[
                F.count_if(~base_failed() & reduce(or_, [value > cut for value, cut in zip(values, step)])).alias(f"lost{i}")
                for i, step in enumerate(steps)
            ],
        )
        .collect()
    )
    found: dict[str, dict[str, float]] = {}
    for row in counts:
        found[row["stratum"]] = {}
        for i, step in enumerate(steps):
            if at_most(row[f"lost{i}"], row["n"], max_false_rejection) > error / len(LANGUAGES):
                break
            found[row["stratum"]] = dict(zip(checks, step))
    return found


def judge(measured: DataFrame, cutoffs: dict[str, dict[str, float]], lang_col: str = "lang") -> DataFrame:
    """Add ``base_failed``, ``failed_rules`` (names, NULL-free) and ``kept`` to measured texts."""
    verdicts = [
        F.when((language(lang_col) == s) & (rules()[rule][0] > cut), F.lit(rule))
        for s, chosen in sorted(cutoffs.items())
        for rule, cut in chosen.items()
    ]
    failed = F.array_compact(F.array(*verdicts)) if verdicts else F.array().cast("array<string>")
    return measured.withColumns({"base_failed": base_failed(), "failed_rules": failed}).withColumn(
        "kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)
    )


def keep_good(
    docs: DataFrame, cutoffs: dict[str, dict[str, float]], text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with their own columns."""
    plain = docs.toDF(*[f"c{i}" for i in range(len(docs.columns))])
    text, lang = (f"c{docs.columns.index(c)}" for c in (text_col, lang_col))
    kept = judge(measure(plain, text), cutoffs, lang).where("kept")
    return kept.select(*plain.columns).toDF(*docs.columns)
