"""Scoring texts with a language model: prediction by partial matching over bytes.

The model holds all byte contexts with their followers, counted over all
training texts.  A byte is predicted from the longest known context; if it
never followed there, the model pays an escape (estimated from the number of
distinct followers), excludes the bytes already ruled out, and goes on with
the next shorter context.

There is one model per language, and a text's probability is the mixture of
theirs: the language that fits it best decides, as its context would.

Contexts reach across words.  A byte's code length depends on it and its
context only: it is computed once per distinct window of these bytes, and
texts add up their windows' lengths.  The most frequent words and windows
are looked up in memory, in tables of bounded size; all others are joined.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aurum.llm.contexts import MAX_COUNTED
from aurum.llm.texts import LANGUAGES, annotate, language, most_frequent, small_batches, stored
from aurum.llm.windows import code_windows, windows

#: Words and windows looked up in memory.
MAX_COMMON_WORDS = 100_000
MAX_COMMON_WINDOWS = 1_000_000


def held_out(id_col: str = "doc_id", folds: int = 7, fold: int = 2) -> Column:
    """Texts kept from training, by a checksum of their id; rows with a NULL id train."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == fold, F.lit(False))


def word_counts(texts: DataFrame) -> DataFrame:
    """``word, n, trained`` and, per language, the occurrences in its training texts.

    ``texts`` has ``body, held_out, lang``.  A-Z count as lower case; the
    empty word stands for a text's end.
    """

    def run(batches):
        seen: dict[tuple[bool, str], Counter] = defaultdict(Counter)
        for batch in batches:
            for body, out, lang in zip(batch.column(0).cast(pa.binary()), *[c.to_pylist() for c in batch.columns[1:]]):
                words = (body.as_py() or b"").lower().split()
                words.append(b"")
                seen[out, lang].update(words)
            if sum(map(len, seen.values())) > MAX_COUNTED:
                yield from counted(seen)
                seen.clear()
        yield from counted(seen)

    def counted(seen: dict[tuple[bool, str], Counter]):
        for (out, lang), counts in seen.items():
            n = pa.array(list(counts.values()), pa.int64())
            columns = [pa.array(list(counts), pa.binary()), n, pa.array([out] * len(n)), pa.array([lang] * len(n))]
            yield pa.RecordBatch.from_arrays(columns, ["word", "n", "held_out", "lang"])

    trained = F.when(~F.col("held_out"), F.col("n")).otherwise(0)
    return (
        texts.select("body", "held_out", "lang")
        .mapInArrow(run, "word binary, n bigint, held_out boolean, lang string")
        .groupBy("word")
        .agg(
            F.sum("n").alias("n"),
            F.sum(trained).alias("trained"),
            *[F.sum(F.when(F.col("lang") == x, trained).otherwise(0)).alias(x) for x in LANGUAGES],
        )
    )


class WindowTable:
    """Codes of frequent windows by a hash of the window; of windows with equal hashes it holds the most frequent."""

    def __init__(self, coded: DataFrame, limit: int) -> None:
        size = F.floor(F.log2("n") * 8)
        left, low = limit, math.inf
        for row in sorted(coded.groupBy(size.alias("size")).count().collect(), reverse=True):
            left -= row["count"]
            if left < 0:
                break
            low = row["size"]
        table = coded.where(size >= F.lit(low)).toArrow().sort_by("n")
        self.bits = table.num_rows.bit_length() + 1
        self.keys = np.append(table["window"].to_numpy(), -1)
        self.codes = np.stack([np.append(table[x].to_numpy(), np.float32(0)) for x in LANGUAGES], axis=1)
        self.place = np.full(1 << self.bits, -1, np.int32)
        self.place[self.slot(self.keys[:-1])] = np.arange(table.num_rows)

    def slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def add_up(self, keys: np.ndarray) -> tuple[list[float], np.ndarray]:
        """The sums of the known windows' codes, and the other windows."""
        place = self.place[self.slot(keys)]
        held = self.keys[place] == keys
        return self.codes[place[held]].sum(axis=0, dtype=np.float64).tolist(), keys[~held]


def mixture(codes: Column, shares: Sequence[float]) -> Column:
    """log10 of the languages' probabilities, weighted by their shares of the training texts."""
    each = F.zip_with(codes, F.array(*[F.lit(math.log10(s)) for s in shares]), lambda c, s: c + s)
    best = F.array_max(each)
    return best + F.log10(F.aggregate(each, F.lit(0.0), lambda a, x: a + F.pow(F.lit(10.0), x - best)))


def score_texts(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    max_common: int = MAX_COMMON_WORDS,
    max_windows: int = MAX_COMMON_WINDOWS,
) -> DataFrame:
    """One row per text with its log10 probability under the model and under word counts.

    Returns ``id_col, held_out, n_tokens, n_known, train_tokens, base_score,
    score``.  The model learns from the texts that are not ``held_out``.
    ``base_score`` adds up log10((c + 1) / (N + V + 1)) for training counts
    c, their sum N and the number V of distinct training tokens.  A text's
    own language is used in training only.  A NULL text is empty: it has one
    token, its end.  Repeated rows are scored each.
    """
    spark = docs.sparkSession
    small_batches(spark)
    texts = docs.select(
        F.col(id_col).alias("id"),
        F.col(text_col).alias("body"),
        held_out(id_col).alias("held_out"),
        language(lang_col).alias("lang"),
    )
    counted = stored(word_counts(texts), "word-counts")
    sums = counted.where("trained > 0").agg(F.sum("trained"), F.count(F.lit(1))).first()
    n_train, n_distinct = sums[0] or 0, sums[1]
    ends = counted.where(F.octet_length("word") == 0).first()
    shares = [((ends[x] if ends else 0) + 1) / ((ends["trained"] if ends else 0) + len(LANGUAGES)) for x in LANGUAGES]

    coded = code_windows(texts)
    common = most_frequent(counted, "n", max_common, "word").collect()
    table = spark.sparkContext.broadcast(
        (
            {bytes(r["word"]): i for i, r in enumerate(common)},
            np.array([[r["trained"] > 0, math.log10(r["trained"] + 1)] for r in common] + [[0.0] * 2]),
            WindowTable(coded, max_windows),
        )
    )

    def add_up(text: bytes) -> tuple:
        place, values, known = table.value
        words = text.lower().split()
        codes, others = known.add_up(windows(words))
        words.append(b"")
        at = [place.get(w, -1) for w in words]
        return len(words), values[at].sum(axis=0).tolist() + codes, [w for w, i in zip(words, at) if i < 0], others

    fields = [("n_tokens", "bigint"), ("sums", "array<double>"), ("rare", "array<string>"), ("windows", "array<bigint>")]
    parts = stored(
        annotate(texts, "body", add_up, fields, ["id", "held_out"]).withColumn("row", F.monotonically_increasing_id()),
        "text-parts",
    )
    rare_words = (
        parts.select("row", F.explode("rare").alias("word"))
        .withColumn("word", F.col("word").cast("binary"))
        .join(counted, "word")
        .groupBy("row")
        .agg(F.count_if(F.col("trained") > 0).cast("double").alias("known"), F.sum(F.log10(F.col("trained") + 1)).alias("logs"))
    )
    rare_windows = (
        parts.select("row", F.explode("windows").alias("window"))
        .join(coded.drop("n"), "window")
        .groupBy("row")
        .agg(*[F.sum(x).alias(x) for x in LANGUAGES])
    )
    more = F.array(*[F.coalesce(F.col(c), F.lit(0.0)) for c in ("known", "logs", *LANGUAGES)])
    sums = F.zip_with("sums", more, lambda a, b: a + b)
    scored = parts.drop("rare", "windows").join(rare_words, "row", "left").join(rare_windows, "row", "left").withColumn("sums", sums)
    return scored.select(
        F.col("id").alias(id_col),
        "held_out",
        "n_tokens",
        F.col("sums")[0].cast("bigint").alias("n_known"),
        F.lit(n_train).cast("bigint").alias("train_tokens"),
        (F.col("sums")[1] - F.col("n_tokens") * F.lit(math.log10(n_train + n_distinct + 1))).alias("base_score"),
        mixture(F.slice("sums", 3, len(LANGUAGES)), shares).alias("score"),
    )
