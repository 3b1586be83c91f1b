"""Fusing gold rows that carry the same security identifier."""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aurum.operators.clusters import component_labels
from aurum.schemas import GOLD_COLUMNS

#: Identifiers that name one asset; bonds of one issuer share ticker and issuer, so those don't.
IDENTIFIERS = ("isin", "cusip", "sedol")
#: Columns whose newest value survives.
NEWEST = (
    "name", "legal_name", "asset_type", "isin", "cusip", "sedol", "ticker", "issuer",
    "country_of_issue", "currency", "maturity_date", "record_source",
)


def duplicate_groups(gold: DataFrame) -> DataFrame:
    """``asset_id, group_id`` for rows sharing an identifier, directly or through further rows.

    Each identifier value links its rows to the smallest of them, so a value
    on many rows costs one link per row.  NULL and empty text link nothing.
    """
    rows = gold.select(F.xxhash64("asset_id").alias("node"), "asset_id", *IDENTIFIERS)

    def links(kind: str) -> DataFrame:
        held = rows.where(F.col(kind) != "").select("node", F.col(kind).alias("value"))
        low = held.groupBy("value").agg(F.min("node").alias("dst"), F.count(F.lit(1)).alias("n")).where("n > 1")
        return held.join(low, "value").select(F.col("node").alias("src"), "dst")

    labels = component_labels(reduce(DataFrame.unionByName, map(links, IDENTIFIERS)))
    return rows.join(labels, "node").select("asset_id", F.col("root").alias("group_id"))


def fuse_duplicates(gold: DataFrame, groups: DataFrame, now: _dt.datetime) -> DataFrame:
    """``gold`` with each group as one row; other rows are unchanged.

    The oldest row gives the id and creation time; every other text column
    and the maturity date take the newest non-NULL value (ties: smallest
    ``asset_id``).  Attributes and sources are united, a newer row's
    attribute winning; the confidence is the lowest.
    """
    grouped = gold.join(groups, "asset_id")
    oldest = F.struct("record_create_ts", "asset_id")
    newest = F.struct((-F.unix_micros("record_update_ts")).alias("age"), "asset_id")

    def survivor(column: str):
        return F.min_by(F.when(F.col(column).isNotNull(), F.col(column)), F.when(F.col(column).isNotNull(), newest))

    by_age = F.array_sort(F.collect_list(F.struct(newest.alias("rank"), F.map_entries("attributes").alias("entries"), "provenance.last_sources")))
    fused = (
        grouped.groupBy("group_id")
        .agg(
            F.min(oldest).alias("first"),
            *[survivor(c).alias(c) for c in NEWEST],
            by_age.alias("rows"),
            F.max("record_version").alias("version"),
            F.min("match_confidence").alias("match_confidence"),
            F.max("provenance.last_match_ts").alias("matched"),
        )
    )
    entries = F.flatten(F.transform("rows", lambda r: F.coalesce(r["entries"], F.array())))
    keys = F.array_distinct(F.transform(entries, lambda e: e["key"]))
    newest_entry = F.transform(keys, lambda k: F.get(F.filter("entries", lambda e: e["key"] == k), F.lit(0)))
    sources = F.array_distinct(F.flatten(F.filter(F.transform("rows", lambda r: r["last_sources"]), lambda s: s.isNotNull())))
    one = (
        fused.withColumn("entries", entries)
        .withColumn("attributes", F.map_from_entries(newest_entry))
        .withColumns(
            {
                "asset_id": F.col("first.asset_id"),
                "record_create_ts": F.col("first.record_create_ts"),
                "record_update_ts": F.lit(now).cast("timestamp"),
                "record_version": F.col("version") + 1,
                "provenance": F.struct(sources.alias("last_sources"), F.col("matched").alias("last_match_ts")),
            }
        )
    )
    alone = gold.join(groups, "asset_id", "left_anti")
    return alone.select(*GOLD_COLUMNS).unionByName(one.select(*GOLD_COLUMNS))


def retired_ids(gold: DataFrame, groups: DataFrame) -> DataFrame:
    """``retired_id, asset_id``: each id that fusing removes, and the one that replaces it."""
    grouped = gold.select("asset_id", "record_create_ts").join(groups, "asset_id")
    kept = grouped.groupBy("group_id").agg(F.min(F.struct("record_create_ts", "asset_id")).alias("first"))
    return (
        grouped.select("group_id", F.col("asset_id").alias("retired_id"))
        .join(kept.select("group_id", "first.asset_id"), "group_id")
        .where("retired_id != asset_id")
        .select("retired_id", "asset_id")
    )
