"""Merging many loaded files into gold at once, as if each had been merged in turn.

One :func:`~aurum.operators.merge.merge` per file would rewrite gold for
every file.  An update never changes what a gold row is linked by (its id,
ISIN, and ticker with issuer), so the outcome of the whole sequence
follows from sets:

1. Which candidates become gold rows.  One that shares a key with gold
   is linked.  Of the others, one whose keys occur in no earlier load is
   inserted, and later candidates sharing a key with it are linked to it;
   this repeats until none is undecided.
2. What later loads did to each gold row.  Every load with a candidate
   linking the row is one update; the last one gives the row its values.

All gold rows sharing a ticker and issuer entered gold with the same load
(or were there before), so the loads touching such a key are summed up once
per key, never as gold-by-load pairs of an issuer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aurum.operators.merge import (
    UPDATED_COLUMNS,
    _cand_keys,
    _strength,
    check_candidate_columns,
    conform_gold,
    inserted_rows,
    linked_candidate_ids,
)
from aurum.session import checkpoint_dir

#: What identifies a load, in the order in which loads are applied.
LOAD_COLUMNS = ("ingest_time", "source_file", "record_source")


def _link_keys(candidates: DataFrame) -> DataFrame:
    """``asset_id, load, key``: one row per key that a candidate can be linked by."""
    no_text = F.lit(None).cast("string")
    keys = F.array(
        F.struct(F.lit(1).alias("branch"), F.col("asset_id").alias("a"), no_text.alias("b")),
        F.when(F.col("isin").isNotNull(), F.struct(F.lit(2).alias("branch"), F.col("isin").alias("a"), no_text.alias("b"))),
        F.when(
            F.col("ticker").isNotNull() & F.col("issuer").isNotNull(),
            F.struct(F.lit(3).alias("branch"), F.col("ticker").alias("a"), F.col("issuer").alias("b")),
        ),
    )
    return candidates.select("asset_id", "load", F.explode(F.array_compact(keys)).alias("key")).withColumn(
        "key", F.to_json("key")
    )


def inserted_candidates(gold: DataFrame, candidates: DataFrame) -> DataFrame:
    """``asset_id`` of the candidates that become gold rows when loads are merged in order.

    Each round settles at least the earliest open load.
    """
    linked = linked_candidate_ids(gold, candidates)
    unlinked = candidates.join(linked, F.col("asset_id") == F.col("c_id"), "left_anti")
    undecided = _link_keys(unlinked).checkpoint()
    settled = undecided.select("asset_id").limit(0)
    while not undecided.isEmpty():
        first = undecided.groupBy("key").agg(F.min("load").alias("first_load"))
        ready = (
            undecided.join(first, "key")
            .groupBy("asset_id")
            .agg(F.bool_and(F.col("load") == F.col("first_load")).alias("is_first"))
            .where("is_first")
            .select("asset_id")
            .checkpoint()
        )
        settled = settled.unionByName(ready)
        taken = undecided.join(ready, "asset_id", "left_semi").groupBy("key").agg(F.min("load").alias("taken_by"))
        now_linked = undecided.join(taken, "key").where("load > taken_by").select("asset_id")
        decided = ready.unionByName(now_linked).distinct()
        undecided = undecided.join(decided, "asset_id", "left_anti").checkpoint()
    return settled


def _summary(value: str) -> list[Column]:
    """Aggregates over the loads of one feed: how many, the last one's values, and the first one."""
    return [
        F.count_if("counted").alias("n"),
        F.max(F.struct("load", value)).alias("last"),
        F.min("load").alias("first_load"),
    ]


def _over_feeds(by_feed: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    """Per-feed summaries to one row per key; the list of first loads has one entry per feed."""
    return by_feed.groupBy(*keys).agg(
        F.sum("n").alias(f"{prefix}_n"),
        F.max("last").alias(f"{prefix}_last"),
        F.collect_list("first_load").alias(f"{prefix}_firsts"),
    )


def merge_loads(gold: DataFrame, candidates: DataFrame) -> DataFrame:
    """Gold after merging the candidates of every load, one load after another.

    ``candidates`` have the gold columns and ``load``, a struct of
    :data:`LOAD_COLUMNS`; each load's ``ingest_time`` is the time of its merge.
    The result equals one merge per load in ``load`` order.
    """
    check_candidate_columns(candidates)
    checkpoint_dir(gold.sparkSession)
    candidates = candidates.checkpoint()
    new = candidates.join(inserted_candidates(gold, candidates), "asset_id", "left_semi")
    rows = (
        conform_gold(gold)
        .withColumn("entered", F.lit(None).cast(candidates.schema["load"].dataType))
        .unionByName(inserted_rows(new.withColumn("entered", F.col("load")), F.col("load.ingest_time"), "entered"))
        .checkpoint()
    )
    later = F.col("entered").isNull() | (F.col("load") > F.col("entered"))

    values = candidates.select(
        F.col("asset_id").alias("v_id"), "load", F.struct(*UPDATED_COLUMNS).alias("values")
    )
    claims = _cand_keys(candidates).join(values, F.col("c_id") == F.col("v_id")).drop("v_id")

    # Loads touching a ticker and issuer, each with its strongest candidate.
    entered = rows.where("ticker is not null and issuer is not null").groupBy("ticker", "issuer").agg(
        F.max("entered").alias("entered")
    )
    by_issue = (
        claims.where("c_ticker is not null and c_issuer is not null")
        .groupBy(F.col("c_ticker").alias("ticker"), F.col("c_issuer").alias("issuer"), "load")
        .agg(F.min_by("values", _strength(F.lit(3))).alias("values"))
        .join(entered, ["ticker", "issuer"])
        .where(later)
        .drop("entered")
    )
    issue_summary = _over_feeds(
        by_issue.withColumn("counted", F.lit(True))
        .groupBy("ticker", "issuer", "load.record_source").agg(*_summary("values")),
        ["ticker", "issuer"], "issue",
    )

    # Loads touching a gold row by id or ISIN; those that its ticker and issuer count already are not counted twice.
    sides = rows.select(F.col("asset_id").alias("g_id"), "isin", "ticker", "issuer", "entered")
    by_id = claims.join(sides, F.col("c_id") == F.col("g_id")).withColumn("branch", F.lit(1))
    by_isin = claims.join(sides, F.col("c_isin") == F.col("isin")).withColumn("branch", F.lit(2))
    by_row = (
        by_id.unionByName(by_isin)
        .where(later)
        .groupBy("g_id", "ticker", "issuer", "load")
        .agg(F.min_by("values", _strength(F.col("branch"))).alias("values"))
    )
    seen = by_issue.select("ticker", "issuer", "load", F.lit(True).alias("seen"))
    row_summary = _over_feeds(
        by_row.join(seen, ["ticker", "issuer", "load"], "left")
        .withColumn("counted", F.col("seen").isNull())
        .groupBy("g_id", "load.record_source").agg(*_summary("values")),
        ["g_id"], "row",
    )

    merged = rows.join(row_summary, F.col("asset_id") == F.col("g_id"), "left").join(
        issue_summary, ["ticker", "issuer"], "left"
    )
    # On a tie the row's own link is the stronger one.
    last = F.when(
        F.col("row_last").isNull() | (F.col("issue_last.load") > F.col("row_last.load")), F.col("issue_last")
    ).otherwise(F.col("row_last"))
    no_loads = F.array().cast(merged.schema["row_firsts"].dataType)
    firsts = F.array_sort(F.concat(F.coalesce("row_firsts", no_loads), F.coalesce("issue_firsts", no_loads)))
    old_sources = F.coalesce("provenance.last_sources", F.array().cast("array<string>"))
    sources = F.concat(old_sources, F.array_except(F.transform(firsts, lambda f: f["record_source"]), old_sources))
    merged = merged.withColumn("last", last)
    touched = F.col("last").isNotNull()
    at = F.col("last.load.ingest_time")
    return conform_gold(
        merged.withColumns(
            {c: F.when(touched, F.col(f"last.values.{c}")).otherwise(F.col(c)) for c in UPDATED_COLUMNS}
            | {
                "record_update_ts": F.when(touched, at).otherwise(F.col("record_update_ts")),
                "record_version": F.col("record_version")
                + F.coalesce("row_n", F.lit(0))
                + F.coalesce("issue_n", F.lit(0)),
                "provenance": F.when(
                    touched, F.struct(sources.alias("last_sources"), at.alias("last_match_ts"))
                ).otherwise(F.col("provenance")),
            }
        )
    )
