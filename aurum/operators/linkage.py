"""Blocking, candidate pairs and pair scoring.

Records are paired only inside a block (equal ``block_key``).  The pair
score is ``round(w_name * name_sim + w_isin * isin_match, 9)``, where
``name_sim`` is Jaro-Winkler of the two ``name_norm`` values and
``isin_match`` is 1.0 for equal non-NULL ISINs.

Pairing inside a block is quadratic, and one issuer can fill a block
with a tenth of all rows.  The score bound keeps this in check without
changing the answer: when a pair cannot reach the threshold without an
ISIN match, equal ISINs join the key; when it can reach it only with
identical names, equal names join the key instead (as a second
equi-join).  Only thresholds that a partial name match can clear need
the plain block join.
"""

from __future__ import annotations

import dataclasses
import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aurum.functions.similarity import jaro_winkler_col
from aurum.operators.keyed_pairs import pairs_on_key


@dataclasses.dataclass(frozen=True)
class MatchConfig:
    """Weights, threshold and compared columns of the pair score."""

    name_weight: float = 0.7
    isin_weight: float = 0.3
    threshold: float = 0.85
    name_col: str = "name_norm"
    id_col: str = "isin"
    name_prefix: int = 6
    id_prefix: int = 2


DEFAULT_MATCH = MatchConfig()

#: Columns carried on each side of a pair.
PAIR_SIDE_COLUMNS = ["record_id", "record_source", "ingest_time", "name_norm", "isin"]


def block_key(cfg: MatchConfig = DEFAULT_MATCH) -> Column:
    """First characters of the name key and of the ISIN joined by ``_``.

    NULL parts are skipped; a key that comes out empty is NULL and
    joins nothing.
    """
    key = F.concat_ws(
        "_",
        F.substring(F.col(cfg.name_col), 1, cfg.name_prefix),
        F.substring(F.col(cfg.id_col), 1, cfg.id_prefix),
    )
    return F.when(key != F.lit(""), key)


def with_block_key(df: DataFrame, cfg: MatchConfig = DEFAULT_MATCH) -> DataFrame:
    return df.withColumn("block_key", block_key(cfg))


def _side(df: DataFrame, prefix: str, cols: list[str]) -> DataFrame:
    return df.select(*[F.col(c).alias(f"{prefix}{c}") for c in cols])


def _ordered(l_ts, l_id, r_ts, r_id) -> Column:
    """Left strictly before right in ``(ingest_time, record_id)``."""
    return (l_ts < r_ts) | ((l_ts == r_ts) & (l_id < r_id))


def _pairs_on(keyed: DataFrame, cols: list[str], extra_key: str | None) -> DataFrame:
    left = _side(keyed, "left_", cols)
    right = _side(keyed, "right_", cols)
    cond = F.col("left_block_key") == F.col("right_block_key")
    if extra_key is not None:
        cond = cond & (F.col(f"left_{extra_key}") == F.col(f"right_{extra_key}"))
    cond = cond & _ordered(
        F.col("left_ingest_time"), F.col("left_record_id"),
        F.col("right_ingest_time"), F.col("right_record_id"),
    )
    return left.join(right, cond, "inner")


def min_name_sim_without_id(threshold: float, cfg: MatchConfig = DEFAULT_MATCH) -> float:
    """Name similarity a pair needs to reach ``threshold`` with no identifier match."""
    if cfg.name_weight <= 0:
        return float("inf")
    return round(threshold / cfg.name_weight, 9)


def candidate_pairs(
    records: DataFrame,
    cfg: MatchConfig = DEFAULT_MATCH,
    min_score: float | None = None,
    carry: list[str] | None = None,
) -> DataFrame:
    """Pairs of records in one block, left before right, that can reach ``min_score``.

    ``records`` carries ``block_key``.  Pairs that cannot reach
    ``min_score`` even with a perfect name are never formed (see the
    module docstring), so the work grows with the pairs that matter.
    ``min_score=None`` forms every pair of the block.  Columns are
    prefixed ``left_`` and ``right_``.
    """
    cols = list(dict.fromkeys(PAIR_SIDE_COLUMNS + ["block_key"] + (carry or [])))
    keyed = records.where(F.col("block_key").isNotNull()).select(*cols)
    if min_score is None:
        return _pairs_on(keyed, cols, None)
    need = min_name_sim_without_id(min_score, cfg)
    if need > 1.0:
        return _pairs_on(keyed.where(F.col(cfg.id_col).isNotNull()), cols, cfg.id_col)
    if need == 1.0:
        by_id = _pairs_on(keyed.where(F.col(cfg.id_col).isNotNull()), cols, cfg.id_col)
        by_name = _pairs_on(keyed, cols, cfg.name_col)
        return by_id.unionByName(by_name).dropDuplicates(["left_record_id", "right_record_id"])
    return _pairs_on(keyed, cols, None)


def score_pairs(pairs: DataFrame, cfg: MatchConfig = DEFAULT_MATCH) -> DataFrame:
    """Add ``name_sim``, ``isin_match`` and ``overall_score`` to a pair table."""
    l_id, r_id = F.col(f"left_{cfg.id_col}"), F.col(f"right_{cfg.id_col}")
    id_match = F.when(l_id.isNotNull() & r_id.isNotNull() & (l_id == r_id), F.lit(1.0)).otherwise(
        F.lit(0.0)
    )
    scored = pairs.withColumn(
        "name_sim", jaro_winkler_col(f"left_{cfg.name_col}", f"right_{cfg.name_col}")
    ).withColumn("isin_match", id_match)
    overall = F.round(
        F.lit(cfg.name_weight) * F.col("name_sim") + F.lit(cfg.isin_weight) * F.col("isin_match"),
        9,
    )
    return scored.withColumn("overall_score", overall)


def match_records(
    current: DataFrame, now: _dt.datetime, cfg: MatchConfig = DEFAULT_MATCH
) -> DataFrame:
    """Accepted pairs among current records: score at least the threshold."""
    pairs = candidate_pairs(with_block_key(current, cfg), cfg, min_score=cfg.threshold)
    scored = score_pairs(pairs, cfg)
    return scored.where(F.col("overall_score") >= F.lit(cfg.threshold)).select(
        "left_record_id",
        "right_record_id",
        "name_sim",
        "isin_match",
        "overall_score",
        F.lit(now).cast("timestamp").alias("match_ts"),
    )


def near_misses(
    current: DataFrame,
    reviewed: DataFrame,
    low: float = 0.7,
    high: float = 0.85,
    cfg: MatchConfig = DEFAULT_MATCH,
) -> DataFrame:
    """Candidate pairs scored in ``[low, high)`` that no steward has reviewed.

    ``reviewed`` holds ``left_record_id``/``right_record_id`` in any
    orientation; it is folded to (smaller, larger) and removed with an
    anti-join on both orientations at once.
    """
    pairs = candidate_pairs(with_block_key(current, cfg), cfg, min_score=low, carry=[])
    scored = score_pairs(pairs, cfg).where(
        (F.col("overall_score") >= F.lit(low)) & (F.col("overall_score") < F.lit(high))
    )
    seen = reviewed.select(
        F.least("left_record_id", "right_record_id").alias("_lo"),
        F.greatest("left_record_id", "right_record_id").alias("_hi"),
    ).distinct()
    keyed = scored.withColumn("_lo", F.least("left_record_id", "right_record_id")).withColumn(
        "_hi", F.greatest("left_record_id", "right_record_id")
    )
    return keyed.join(seen, ["_lo", "_hi"], "left_anti").select(
        "left_record_id",
        "right_record_id",
        F.col("left_block_key").alias("block_key"),
        "left_name_norm",
        "right_name_norm",
        "left_isin",
        "right_isin",
        "overall_score",
    )


def block_profile(current: DataFrame, cfg: MatchConfig = DEFAULT_MATCH) -> DataFrame:
    """Records, feeds and pair counts per block key (NULL key: records without one)."""
    n = F.count(F.lit(1))
    return (
        with_block_key(current, cfg)
        .groupBy("block_key")
        .agg(n.alias("n_records"), F.countDistinct("record_source").alias("n_sources"))
        .withColumn(
            "n_pairs",
            F.when(
                F.col("block_key").isNull(), F.lit(0).cast("bigint")
            ).otherwise((F.col("n_records") * (F.col("n_records") - 1) / 2).cast("bigint")),
        )
    )


def _names_and_isins(silver: DataFrame) -> DataFrame:
    return silver.dropDuplicates(["record_id"]).select("record_id", "name_norm", "isin")


def _attach_sides(pairs: DataFrame, silver: DataFrame) -> DataFrame:
    rec = _names_and_isins(silver)
    left = rec.select(*[F.col(c).alias(f"left_{c}") for c in rec.columns])
    right = rec.select(*[F.col(c).alias(f"right_{c}") for c in rec.columns])
    return pairs.join(left, "left_record_id", "left").join(right, "right_record_id", "left")


def score_reviewed_names(reviews: DataFrame, silver: DataFrame) -> DataFrame:
    """Jaro-Winkler of the ``name_norm`` of every distinct reviewed pair, as oriented."""
    pairs = reviews.select("left_record_id", "right_record_id").distinct()
    sided = _attach_sides(pairs, silver)
    return sided.select(
        "left_record_id",
        "right_record_id",
        "left_name_norm",
        "right_name_norm",
        jaro_winkler_col("left_name_norm", "right_name_norm").alias("name_sim"),
    )


def latest_verdicts(reviews: DataFrame) -> DataFrame:
    """One verdict per unordered pair (smaller id left): the latest review wins.

    When several reviews share the latest time the pair counts as not a match.
    """
    folded = reviews.select(
        F.least("left_record_id", "right_record_id").alias("left_record_id"),
        F.greatest("left_record_id", "right_record_id").alias("right_record_id"),
        "reviewed_at",
        "is_match",
    )
    latest = folded.groupBy("left_record_id", "right_record_id").agg(
        F.max("reviewed_at").alias("_at")
    )
    at_latest = folded.join(latest, ["left_record_id", "right_record_id"]).where(
        F.col("reviewed_at") == F.col("_at")
    )
    return at_latest.groupBy("left_record_id", "right_record_id").agg(
        ((F.count(F.lit(1)) == 1) & F.bool_and("is_match")).alias("is_match")
    )


def score_verdict_pairs(reviews: DataFrame, silver: DataFrame, cfg: MatchConfig = DEFAULT_MATCH) -> DataFrame:
    """Latest verdicts with the pair score of the two records, blocked or not."""
    return score_pairs(_attach_sides(latest_verdicts(reviews), silver), cfg)


def precision_recall(
    reviews: DataFrame,
    silver: DataFrame,
    thresholds: list[float],
    cfg: MatchConfig = DEFAULT_MATCH,
) -> DataFrame:
    """Precision and recall of ``overall_score >= t`` against the verdicts, per threshold."""
    scored = score_verdict_pairs(reviews, silver, cfg).select("overall_score", "is_match")
    per = scored.select(
        "is_match",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(t).alias("threshold"),
                        (F.col("overall_score") >= F.lit(t)).alias("predicted"),
                    )
                    for t in thresholds
                ]
            )
        ).alias("p"),
    )
    counts = per.groupBy(F.col("p.threshold").alias("threshold")).agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.count_if(F.col("p.predicted") & F.col("is_match")).cast("bigint").alias("tp"),
        F.count_if(F.col("p.predicted") & ~F.col("is_match")).cast("bigint").alias("fp"),
        F.count_if(~F.col("p.predicted") & F.col("is_match")).cast("bigint").alias("fn"),
    )
    return counts.select(
        F.col("threshold").cast("double").alias("threshold"),
        "n_pairs",
        "tp",
        "fp",
        "fn",
        F.try_divide(F.col("tp"), F.col("tp") + F.col("fp")).cast("double").alias("precision"),
        F.try_divide(F.col("tp"), F.col("tp") + F.col("fn")).cast("double").alias("recall"),
    )


def block_index(records: DataFrame, cfg: MatchConfig = DEFAULT_MATCH) -> DataFrame:
    """The stored blocking index: ``(block_key, record_id, ingest_time)`` of keyed records."""
    return (
        with_block_key(records, cfg)
        .where(F.col("block_key").isNotNull())
        .select("block_key", "record_id", "ingest_time")
    )


def incremental_pairs(new: DataFrame, index: DataFrame, cfg: MatchConfig = DEFAULT_MATCH) -> DataFrame:
    """Block pairs with at least one new record; old-with-old pairs are never formed.

    ``index`` holds the already indexed records; ``new`` the records
    loaded since.  A new record pairs with indexed records of its block
    and with the other new records of its block; the earlier record in
    ``(ingest_time, record_id)`` is the left one.  Both inputs hold each
    record once, so every pair is formed once.
    """
    fresh = block_index(new, cfg)
    old = index.join(fresh.select("record_id"), "record_id", "left_anti").select("block_key", "record_id", "ingest_time")
    everything = fresh.withColumn("is_new", F.lit(True)).unionByName(old.withColumn("is_new", F.lit(False)))
    a, b = _side(fresh, "a_", fresh.columns), _side(everything, "b_", everything.columns)
    a_first = _ordered(F.col("a_ingest_time"), F.col("a_record_id"), F.col("b_ingest_time"), F.col("b_record_id"))
    # Two new records meet twice; the meeting with the earlier one on the left counts.
    counts = ~F.col("b_is_new") | (F.col("a_record_id") != F.col("b_record_id")) & a_first
    return pairs_on_key(a, b, "a_block_key", "b_block_key", "a_record_id", "b_record_id", counts).select(
        F.when(a_first, F.col("a_record_id")).otherwise(F.col("b_record_id")).alias("left_record_id"),
        F.when(a_first, F.col("b_record_id")).otherwise(F.col("a_record_id")).alias("right_record_id"),
        F.col("a_block_key").alias("block_key"),
    )


def pairs_with_index(
    new: DataFrame,
    index: DataFrame,
    cfg: MatchConfig = DEFAULT_MATCH,
    min_score: float | None = None,
) -> DataFrame:
    """Block pairs of each new record with each indexed (older) record, oriented by time.

    Both inputs carry ``PAIR_SIDE_COLUMNS`` and ``block_key``.  The
    earlier record in ``(ingest_time, record_id)`` becomes the left one.
    The same score bound as :func:`candidate_pairs` narrows the join key.
    """
    cols = PAIR_SIDE_COLUMNS + ["block_key"]
    n = new.where(F.col("block_key").isNotNull()).select(*cols)
    o = index.where(F.col("block_key").isNotNull()).select(*cols)
    keys = ["block_key"]
    if min_score is not None and min_name_sim_without_id(min_score, cfg) > 1.0:
        keys.append(cfg.id_col)
        n = n.where(F.col(cfg.id_col).isNotNull())
        o = o.where(F.col(cfg.id_col).isNotNull())
    a, b = _side(n, "a_", cols), _side(o, "b_", cols)
    cond = None
    for k in keys:
        c = F.col(f"a_{k}") == F.col(f"b_{k}")
        cond = c if cond is None else cond & c
    joined = a.join(b, cond & (F.col("a_record_id") != F.col("b_record_id")))
    a_first = _ordered(F.col("a_ingest_time"), F.col("a_record_id"), F.col("b_ingest_time"), F.col("b_record_id"))
    out = []
    for c in cols:
        out.append(F.when(a_first, F.col(f"a_{c}")).otherwise(F.col(f"b_{c}")).alias(f"left_{c}"))
        out.append(F.when(a_first, F.col(f"b_{c}")).otherwise(F.col(f"a_{c}")).alias(f"right_{c}"))
    return joined.select(*out)
