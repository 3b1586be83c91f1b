"""Profiles and reports over feeds, match groups and gold.

Each report is a grouped aggregation, so Spark combines partial counts
before any shuffle.  Per-attribute reports unpivot with ``stack`` after
a first aggregation, which keeps the shuffled rows to one per group and
attribute.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aurum.functions.datetimes import utc_date
from aurum.functions.text import is_blank
from aurum.schemas import RAW_BUSINESS_COLUMNS, SURVIVED_ATTRIBUTES

IDENTIFIER_COLUMNS = ["isin", "cusip", "sedol", "ticker"]


def _unpivot(df: DataFrame, keys: list[str], cols: list[str], name: str, value: str) -> DataFrame:
    """Long form of ``cols`` as ``(name, value)`` rows, one per key and column."""
    rows = F.array(*[F.struct(F.lit(c).alias(name), F.col(c).alias(value)) for c in cols])
    return df.select(*keys, F.inline(rows))


def cross_source_coverage(members: DataFrame) -> DataFrame:
    """Groups and records per exact set of feeds found in a group."""
    per_group = members.groupBy("group_id").agg(
        F.array_sort(F.collect_set("record_source")).alias("sources"),
        F.count(F.lit(1)).alias("_n"),
    )
    return per_group.groupBy("sources").agg(
        F.count(F.lit(1)).alias("n_groups"), F.sum("_n").cast("bigint").alias("n_records")
    )


def identifier_disagreements(members: DataFrame, ids: list[str] = IDENTIFIER_COLUMNS) -> DataFrame:
    """Groups whose members carry two or more distinct values of one identifier."""
    size = members.groupBy("group_id").agg(F.count(F.lit(1)).alias("n_members"))
    values = (
        _unpivot(members, ["group_id"], ids, "identifier", "v")
        .where(F.col("v").isNotNull())
        .distinct()
        .groupBy("group_id", "identifier")
        .agg(F.array_sort(F.collect_list("v")).alias("identifier_values"))
        .withColumn("n_values", F.size("identifier_values").cast("bigint"))
        .where(F.col("n_values") >= 2)
    )
    return values.join(size, "group_id").select(
        "group_id", "identifier", "identifier_values", "n_values", "n_members"
    )


def attribute_conflict_rates(members: DataFrame, attrs: list[str] = SURVIVED_ATTRIBUTES) -> DataFrame:
    """Per attribute: multi-member groups, and those with two or more distinct values.

    Members of multi-member groups are unpivoted (NULL values kept, so
    every such group counts for every attribute) and reduced to one row
    per group and attribute before the per-attribute totals.
    """
    size = members.groupBy("group_id").agg(F.count(F.lit(1)).alias("_size"))
    multi = members.join(size.where(F.col("_size") >= 2).select("group_id"), "group_id")
    texts = multi.select("group_id", *[F.col(a).cast("string").alias(a) for a in attrs])
    per_group = (
        _unpivot(texts, ["group_id"], attrs, "attribute", "v")
        .groupBy("group_id", "attribute")
        .agg(F.countDistinct("v").alias("_nv"))
        .select(
            "attribute",
            F.lit(1).alias("_g"),
            (F.col("_nv") >= 2).cast("int").alias("_c"),
        )
    )
    zeros = members.sparkSession.createDataFrame(
        [(a, 0, 0) for a in attrs], "attribute string, _g int, _c int"
    )
    return (
        per_group.unionByName(zeros)
        .groupBy("attribute")
        .agg(
            F.sum("_g").cast("bigint").alias("n_groups"),
            F.sum("_c").cast("bigint").alias("n_conflicting"),
        )
        .withColumn(
            "conflict_rate",
            F.when(F.col("n_groups") > 0, F.col("n_conflicting") / F.col("n_groups")),
        )
    )


def maturity_ladder(gold: DataFrame) -> DataFrame:
    """Gold assets maturing per currency and year."""
    return (
        gold.where(F.col("maturity_date").isNotNull())
        .groupBy("currency", F.year("maturity_date").alias("maturity_year"))
        .agg(
            F.count(F.lit(1)).alias("n_assets"),
            F.count("isin").alias("n_with_isin"),
            F.min("maturity_date").alias("first_maturity"),
            F.max("maturity_date").alias("last_maturity"),
        )
    )


def gold_summary(gold: DataFrame) -> DataFrame:
    """Gold by asset type and country: counts, ISIN coverage, confidence, freshness."""
    return gold.groupBy("asset_type", "country_of_issue").agg(
        F.count(F.lit(1)).alias("n_assets"),
        F.count("isin").alias("n_with_isin"),
        F.avg("match_confidence").alias("avg_match_confidence"),
        F.max("record_update_ts").alias("last_update"),
        F.max("record_version").alias("max_version"),
    )


def identifier_index(gold: DataFrame, ids: list[str] = IDENTIFIER_COLUMNS) -> DataFrame:
    """Golden ids per identifier type and value.

    Values shared by very many rows (one issuer's ticker) still end as one
    sorted list: each row is one identifier value, and the list holds the
    gold ids that carry it, which the output must name.
    """
    return (
        _unpivot(gold, ["asset_id"], ids, "identifier", "value")
        .where(F.col("value").isNotNull())
        .groupBy("identifier", "value")
        .agg(F.array_sort(F.collect_set("asset_id")).alias("asset_ids"))
        .withColumn("n_assets", F.size("asset_ids").cast("bigint"))
    )


def source_freshness(feed: DataFrame, marks: DataFrame, now: _dt.datetime) -> DataFrame:
    """Per feed: last delivery, files, loads, rows past the high-water mark, days idle."""
    m = F.broadcast(marks.select("record_source", "high_water"))
    rows = feed.join(m, "record_source", "left")
    after = F.col("high_water").isNull() | (F.col("ingest_time") > F.col("high_water"))
    per = rows.groupBy("record_source").agg(
        F.max("ingest_time").alias("last_ingest_time"),
        F.countDistinct("source_file").alias("n_files"),
        F.countDistinct("source_file", "ingest_time").alias("n_loads"),
        F.first("high_water", ignorenulls=True).alias("high_water"),
        F.count_if(after).cast("bigint").alias("n_rows_after_mark"),
    )
    days = F.floor(
        (F.unix_micros(F.lit(now).cast("timestamp")) - F.unix_micros("last_ingest_time"))
        / F.lit(86_400_000_000)
    ).cast("bigint")
    return per.withColumn("days_since_last", days)


def source_key_collisions(feed: DataFrame) -> DataFrame:
    """Raw ``asset_id`` texts used by two or more feeds."""
    per = (
        feed.dropDuplicates(["record_id"])
        .where(F.col("asset_id").isNotNull())
        .groupBy("asset_id")
        .agg(
            F.array_sort(F.collect_set("record_source")).alias("sources"),
            F.count(F.lit(1)).alias("n_records"),
        )
    )
    return per.where(F.size("sources") >= 2)


def completeness_by_source(feed: DataFrame, cols: list[str] = RAW_BUSINESS_COLUMNS) -> DataFrame:
    """How often each feed fills each business attribute."""
    types = dict(feed.dtypes)

    def filled(c: str) -> Column:
        if types[c] == "string":
            return (~is_blank(c)).cast("int")
        return F.col(c).isNotNull().cast("int")

    per = feed.dropDuplicates(["record_id"]).groupBy("record_source").agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.sum(filled(c)).alias(c) for c in cols],
    )
    return (
        _unpivot(per, ["record_source", "n_rows"], cols, "attribute", "n_filled")
        .select(
            "record_source", "attribute", "n_rows",
            F.col("n_filled").cast("bigint").alias("n_filled"),
            (F.col("n_filled") / F.col("n_rows")).alias("fill_rate"),
        )
    )


def late_arrivals(timed: DataFrame, max_lag_hours: float) -> DataFrame:
    """Per feed and UTC load day: rows, late rows, unreadable extract times, largest lag."""
    limit = F.lit(max_lag_hours * 3600)
    return timed.groupBy(
        "record_source", utc_date("ingest_time").alias("load_date")
    ).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("ingest_lag_seconds") > limit).cast("bigint").alias("n_late"),
        F.count_if(F.col("extracted_ts").isNull()).cast("bigint").alias("n_unparsed"),
        F.max("ingest_lag_seconds").alias("max_lag_seconds"),
    )


def record_change_history(feed: DataFrame, cols: list[str] = RAW_BUSINESS_COLUMNS) -> DataFrame:
    """Per redelivery of a source key: the previous delivery and the columns that changed.

    ``lag`` over the key's deliveries in load order; each key's
    deliveries are few, so the per-key sort stays small.
    """
    rows = feed.dropDuplicates(["record_id"]).where(F.col("asset_id").isNotNull())
    w = Window.partitionBy("record_source", "asset_id").orderBy("ingest_time", "record_id")
    prev = rows.select(
        "record_id", "record_source", "asset_id",
        *[F.col(c) for c in cols],
        F.lag(F.struct("record_id", *cols)).over(w).alias("_prev"),
    ).where(F.col("_prev").isNotNull())
    changed = F.array_compact(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_prev.{c}")), F.lit(c)) for c in cols])
    )
    return prev.select(
        "record_id", "record_source", "asset_id",
        F.col("_prev.record_id").alias("prev_record_id"),
        changed.alias("changed_columns"),
    )


def match_quality(current: DataFrame, pairs: DataFrame, max_rate: float) -> DataFrame:
    """Per feed: current records, matched ones, cross-feed matched ones, over-limit flag."""
    src = current.select("record_id", "record_source")
    ends = pairs.select(
        F.col("left_record_id").alias("a"), F.col("right_record_id").alias("b")
    )
    both = ends.unionByName(ends.select(F.col("b").alias("a"), F.col("a").alias("b")))
    tagged = (
        both.join(src.withColumnRenamed("record_id", "a").withColumnRenamed("record_source", "sa"), "a")
        .join(src.withColumnRenamed("record_id", "b").withColumnRenamed("record_source", "sb"), "b")
        .groupBy("a")
        .agg(F.max((F.col("sa") != F.col("sb")).cast("int")).alias("_cross"))
    )
    per = (
        src.join(tagged.withColumnRenamed("a", "record_id"), "record_id", "left")
        .groupBy("record_source")
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.count("_cross").alias("n_matched"),
            F.count_if(F.col("_cross") == 1).cast("bigint").alias("n_cross_source"),
        )
    )
    rate = F.lit(1.0) - F.col("n_matched") / F.col("n_records")
    return per.withColumn("unmatched_rate", rate).withColumn(
        "over_limit", F.col("unmatched_rate") > F.lit(max_rate)
    )
