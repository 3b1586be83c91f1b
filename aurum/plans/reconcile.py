"""Full reconcile: rebuild candidates from all history and compare them with gold.

Every existing gold row and every rebuilt candidate is labelled:
``new`` (a candidate that wins no gold row, whether it links none or
loses them all to others), ``orphaned`` (a gold row no candidate links
to), ``same`` or ``changed`` (a linked pair, by a NULL-safe comparison of
the business columns).  Links follow the merge's branches and conflict
rules.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aurum.operators.merge import winning_links
from aurum.plans.golden import group_candidates, match_and_group
from aurum.schemas import BUSINESS_COLUMNS


def compare_to_gold(gold: DataFrame, candidates: DataFrame, cols: list[str] = BUSINESS_COLUMNS) -> DataFrame:
    """``gold_asset_id, candidate_asset_id, status, changed_columns`` for every row of either side."""
    wins = winning_links(gold, candidates)
    g = gold.select(F.col("asset_id").alias("g_id"), *[F.col(c).alias(f"g_{c}") for c in cols])
    c = candidates.select(F.col("asset_id").alias("c_id"), *[F.col(x).alias(f"c_{x}") for x in cols])
    diffs = F.array_compact(
        F.array(*[F.when(~F.col(f"g_{x}").eqNullSafe(F.col(f"c_{x}")), F.lit(x)) for x in cols])
    )
    linked = (
        wins.join(g, "g_id")
        .join(c, "c_id")
        .select(
            F.col("g_id").alias("gold_asset_id"),
            F.col("c_id").alias("candidate_asset_id"),
            diffs.alias("changed_columns"),
        )
        .withColumn(
            "status",
            F.when(F.size("changed_columns") == 0, F.lit("same")).otherwise(F.lit("changed")),
        )
    )
    empty = F.array().cast("array<string>")
    new = candidates.join(wins, F.col("asset_id") == F.col("c_id"), "left_anti").select(
        F.lit(None).cast("string").alias("gold_asset_id"),
        F.col("asset_id").alias("candidate_asset_id"),
        F.lit("new").alias("status"),
        empty.alias("changed_columns"),
    )
    orphaned = gold.join(wins, F.col("asset_id") == F.col("g_id"), "left_anti").select(
        F.col("asset_id").alias("gold_asset_id"),
        F.lit(None).cast("string").alias("candidate_asset_id"),
        F.lit("orphaned").alias("status"),
        empty.alias("changed_columns"),
    )
    cols_out = ["gold_asset_id", "candidate_asset_id", "status", "changed_columns"]
    return linked.select(*cols_out).unionByName(new).unionByName(orphaned)


def reconcile(
    feed: DataFrame,
    gold: DataFrame,
    type_map: DataFrame,
    priorities: DataFrame,
    rules: DataFrame,
    now: _dt.datetime,
) -> DataFrame:
    """Rebuild candidates from all feed history as the nightly job would, then compare."""
    matched = match_and_group(feed, now)
    candidates = group_candidates(matched, type_map, priorities, rules)
    return compare_to_gold(gold, candidates)
