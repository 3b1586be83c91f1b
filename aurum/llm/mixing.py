"""Mixing sources to target weights, cut at each source's exact word budget.

Documents get hash-random keys.  Per source, word counts are summed over
ranges of the key, prefix sums over the ranges find the one that holds the
budget's end, and only that range is sorted to find the exact document.
A source whose budget exceeds its size is repeated in whole epochs first.
The result of the search is one cut per source, so texts are never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aurum.llm.texts import stored

#: Weights given to the sources in order of their names, over and over.
WEIGHTS = (5.0, 2.0, 1.0)
#: Size of the mix against all words, and most times that a source is repeated.
MIX_SHARE = 1.5
MAX_REPEATS = 2.0
#: Seed of the random keys.
SEED = 7
#: Key ranges per source whose word counts are summed.
RANGES = 1 << 12
#: A mix is set up per source, so their number is limited; more than this is an error.
MAX_SOURCES = 100_000


def n_words(text_col: str) -> Column:
    """Words of a text, separated by ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text_col, F.lit("[^ \\t-\\r]+")), F.lit(0)).cast("bigint")


def source_targets(
    sizes: dict[str | None, int],
    weights: Sequence[float] = WEIGHTS,
    mix_share: float = MIX_SHARE,
    max_repeats: float = MAX_REPEATS,
) -> dict[str | None, float]:
    """Words to take per source: shares by weight, with what a source can't fill dealt out again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left = mix_share * sum(sizes.values())
    target: dict[str | None, float] = {}
    free = names
    while free:
        rate = left / sum(weight[s] for s in free)
        full = [s for s in free if weight[s] * rate > max_repeats * sizes[s]]
        if not full:
            return target | {s: weight[s] * rate for s in free}
        for s in full:
            target[s] = max_repeats * sizes[s]
            left -= target[s]
        free = [s for s in free if s not in target]
    return target


def _keys(id_col: str, source_col: str, text_col: str) -> list[Column]:
    """``id, source, size, key``: what the cuts depend on."""
    return [
        F.col(id_col).alias("id"),
        F.col(source_col).alias("source"),
        n_words(text_col).alias("size"),
        F.xxhash64(F.lit(SEED), F.col(id_col)).alias("key"),
    ]


def _source_cuts(
    sized: DataFrame, weights: Sequence[float], mix_share: float, max_repeats: float
) -> DataFrame:
    """One row per source: its target, whole epochs, and the key at which the last epoch ends."""
    rows = sized.groupBy("source").agg(F.sum("size").alias("n")).take(MAX_SOURCES + 1)
    if len(rows) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources")
    sizes = {r["source"]: r["n"] for r in rows}
    targets = source_targets(sizes, weights, mix_share, max_repeats)
    budgets = sized.sparkSession.createDataFrame(
        [
            (s, n, targets[s], int(targets[s] // n) if n else 0, int(targets[s] % n) if n else 0)
            for s, n in sizes.items()
        ],
        "b_source string, source_size bigint, target double, epochs bigint, rest bigint",
    )
    same = F.col("source").eqNullSafe(F.col("b_source"))
    part = F.floor(F.col("key") / F.lit(2.0**64 / RANGES)).alias("part")
    sums = sized.groupBy("source", part).agg(F.sum("size").alias("n"))
    before = F.sum("n").over(Window.partitionBy("source").orderBy("part")) - F.col("n")
    last = (
        sums.withColumn("before", before)
        .join(F.broadcast(budgets), same)
        .where("before <= rest and rest < before + n")
        .select("b_source", F.col("part").alias("b_part"), "before", "rest")
    )
    ties = (
        sized.join(F.broadcast(last), same & (part == F.col("b_part")))
        .groupBy("b_source", "before", "rest", "key")
        .agg(F.sum("size").alias("n"))
    )
    upto = F.sum("n").over(Window.partitionBy("b_source").orderBy("key")) - F.col("n") + F.col("before")
    cuts = (
        ties.withColumn("upto", upto)
        .where("upto <= rest and rest < upto + n")
        .select(F.col("b_source").alias("c_source"), F.col("key").alias("cut"), (F.col("rest") - F.col("upto")).alias("missing"), F.col("n").alias("tied"))
    )
    plan = budgets.join(cuts, F.col("b_source").eqNullSafe(F.col("c_source")), "left").drop("c_source")
    return stored(plan, "mix-cuts")


def _extra() -> Column:
    """Words taken from a document beyond the whole epochs."""
    return (
        F.when(F.col("key") < F.col("cut"), F.col("size"))
        .when(F.col("key") == F.col("cut"), F.expr("size * missing div tied"))
        .otherwise(F.lit(0).cast("bigint"))
    )


def plan_mix(
    docs: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    weights: Sequence[float] = WEIGHTS,
    mix_share: float = MIX_SHARE,
    max_repeats: float = MAX_REPEATS,
) -> DataFrame:
    """One row per document: ``id_col, source, size, source_size, target, taken``.

    ``taken`` is the number of the document's words in the mix: its size
    times the whole epochs, plus its size again if its key comes before the
    source's cut; the document at the cut gives the words still missing.
    Rows with equal ids share a key and, at the cut, the missing words in
    proportion.  A NULL source is a source, and comes last; NULL texts have
    size 0.
    """
    sized = stored(docs.select(*_keys(id_col, source_col, text_col)), "mix-sizes")
    plan = _source_cuts(sized, weights, mix_share, max_repeats)
    return sized.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("b_source"))).select(
        F.col("id").alias(id_col),
        "source",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("epochs") + _extra()).alias("taken"),
    )


def mix_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    weights: Sequence[float] = WEIGHTS,
    mix_share: float = MIX_SHARE,
    max_repeats: float = MAX_REPEATS,
) -> DataFrame:
    """The mix itself, with the columns of ``docs``: a row per time that a document is taken.

    The document at a source's cut appears with its first words only.
    Documents without words, or beyond the cut, are absent.
    """
    plan = _source_cuts(
        stored(docs.select(*_keys(id_col, source_col, text_col)), "mix-sizes"), weights, mix_share, max_repeats
    )
    rows = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("body"), *_keys(id_col, source_col, text_col))
    parts = rows.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("b_source"))).select(
        "row", "body", "size",
        F.explode(F.concat(F.array_repeat("size", F.col("epochs").cast("int")), F.array(_extra()))).alias("words"),
    )
    first = F.regexp_substr(
        "body", F.concat(F.lit("^(?:[ \\t-\\r]*+[^ \\t-\\r]++){"), F.col("words").cast("string"), F.lit("}+"))
    )
    text = F.when(F.col("words") == F.col("size"), F.col("body")).otherwise(first)
    return parts.where("words > 0").select(
        *[text.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns]
    )
