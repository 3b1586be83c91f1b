"""Joins against policy and reference tables.

Asset-type labels, source priorities, FX rates and legal-entity aliases
are small lookup tables.  Each is broadcast only after its size has been
checked (see :func:`aurum.operators.util.broadcast_if_small`), so the
large feed side never shuffles for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aurum.functions.json_object import json_object
from aurum.functions.datetimes import parse_extract_time, seconds_between, utc_date
from aurum.functions.text import clean_identifier
from aurum.operators.util import broadcast_if_small

OTHER_ASSET_TYPE = "OTHER"
DEFAULT_DOMAIN = "*"


def normalize_asset_type(df: DataFrame, type_map: DataFrame, out: str = "asset_type_norm") -> DataFrame:
    """Map the feed's label (upper-cased, outer spaces removed) to the golden enumeration.

    Unmapped labels and NULL become ``OTHER``.
    """
    lookup = broadcast_if_small(
        type_map.select(
            F.col("feed_label").alias("_label"), F.col("asset_type").alias("_mapped")
        ).dropDuplicates(["_label"])
    )
    labelled = df.withColumn("_label", F.upper(F.trim(F.col("asset_type"))))
    return (
        labelled.join(lookup, "_label", "left")
        .withColumn(out, F.coalesce(F.col("_mapped"), F.lit(OTHER_ASSET_TYPE)))
        .drop("_label", "_mapped")
    )


def attach_source_priority(df: DataFrame, priorities: DataFrame, domain_col: str = "domain") -> DataFrame:
    """Add ``priority`` and ``trust`` of the record's feed for its domain.

    A row for the record's own domain beats the feed's default row
    (domain ``*``); a feed without rules gets NULL.
    """
    rules = broadcast_if_small(
        priorities.select("record_source", "domain", "priority", "trust").dropDuplicates(
            ["record_source", "domain"]
        )
    )
    own = rules.select(
        "record_source",
        F.col("domain").alias(domain_col),
        F.col("priority").alias("_p_own"),
        F.col("trust").alias("_t_own"),
    )
    default = rules.where(F.col("domain") == DEFAULT_DOMAIN).select(
        "record_source", F.col("priority").alias("_p_def"), F.col("trust").alias("_t_def")
    )
    return (
        df.join(own, ["record_source", domain_col], "left")
        .join(default, ["record_source"], "left")
        .withColumn("priority", F.coalesce("_p_own", "_p_def").cast("int"))
        .withColumn("trust", F.coalesce("_t_own", "_t_def").cast("double"))
        .drop("_p_own", "_p_def", "_t_own", "_t_def")
    )


def with_domain_priority(df: DataFrame, type_map: DataFrame, priorities: DataFrame) -> DataFrame:
    """Records with ``domain`` (normalized asset type), ``priority`` and ``trust``."""
    typed = normalize_asset_type(df, type_map, out="domain")
    return attach_source_priority(typed, priorities, domain_col="domain")


def rate_validity(rates: DataFrame) -> DataFrame:
    """FX rows as validity ranges ``[valid_from, valid_to)`` per currency."""
    w = Window.partitionBy("currency").orderBy("valid_from")
    return (
        rates.dropDuplicates(["currency", "valid_from"])
        .withColumn("valid_to", F.lead("valid_from").over(w))
    )


def convert_currency(
    df: DataFrame,
    rates: DataFrame,
    amount: str = "face_value",
    ts: str = "ingest_time",
    ccy: str = "ccy",
) -> DataFrame:
    """As-of join: the rate with the latest ``valid_from`` at or before ``ts``.

    Closed validity ranges are expanded to the UTC days they touch, so
    each record joins on ``(currency, day)`` to at most a few ranges and
    a residual range test picks the one that holds; the open last range
    of each currency joins on currency alone.  Both are equi-joins over a
    table bounded by currencies x days, never a range scan of the feed.
    Adds ``usd_rate`` and ``<amount>_usd`` (exact decimal product).
    """
    ranges = rate_validity(rates)
    closed = (
        ranges.where(F.col("valid_to").isNotNull())
        .withColumn(
            "_day",
            F.explode(F.sequence(utc_date("valid_from"), utc_date("valid_to"))),
        )
        .select(
            F.col("currency").alias("_ccy"), "_day",
            F.col("valid_from").alias("_from"), F.col("valid_to").alias("_to"),
            F.col("usd_rate").alias("_rate_c"),
        )
    )
    open_last = ranges.where(F.col("valid_to").isNull()).select(
        F.col("currency").alias("_ccy"), F.col("valid_from").alias("_from_o"),
        F.col("usd_rate").alias("_rate_o"),
    )
    keyed = df.withColumn("_rid", F.monotonically_increasing_id()).withColumn("_day", utc_date(ts))
    c = broadcast_if_small(closed)
    hit_closed = keyed.join(
        c,
        (keyed[ccy] == c["_ccy"]) & (keyed["_day"] == c["_day"])
        & (c["_from"] <= keyed[ts]) & (keyed[ts] < c["_to"]),
        "left",
    ).drop(c["_ccy"]).drop(c["_day"]).drop("_from", "_to")
    o = broadcast_if_small(open_last)
    hit = hit_closed.join(
        o, (hit_closed[ccy] == o["_ccy"]) & (o["_from_o"] <= hit_closed[ts]), "left"
    ).drop(o["_ccy"])
    rate = F.coalesce(F.col("_rate_c"), F.col("_rate_o")).cast("decimal(12,6)")
    return (
        hit.withColumn("usd_rate", rate)
        .withColumn(f"{amount}_usd", (F.col(amount) * F.col("usd_rate")).cast("decimal(31,8)"))
        .drop("_rid", "_day", "_rate_c", "_rate_o", "_from_o")
    )


def resolve_entity_ids(
    df: DataFrame, crosswalk: DataFrame, col: str = "issuer_lei"
) -> DataFrame:
    """``lei_clean`` = cleaned id; ``entity_id`` = its alias target (one step), else itself."""
    xw = broadcast_if_small(
        crosswalk.select(F.col("alias").alias("_alias"), F.col("entity_id").alias("_entity"))
    )
    cleaned = df.withColumn("lei_clean", clean_identifier(col))
    return (
        cleaned.join(xw, cleaned["lei_clean"] == xw["_alias"], "left")
        .withColumn("entity_id", F.coalesce(F.col("_entity"), F.col("lei_clean")))
        .drop("_alias", "_entity")
    )


def normalize_datetimes(df: DataFrame, col: str = "extracted_at", ts: str = "ingest_time") -> DataFrame:
    """Add ``extracted_ts`` (UTC) and ``ingest_lag_seconds`` from the feed's own text."""
    return df.withColumn("extracted_ts", parse_extract_time(col)).withColumn(
        "ingest_lag_seconds", seconds_between(ts, "extracted_ts")
    )


def pack_attributes(df: DataFrame, json_col: str = "attributes_json", out: str = "attributes") -> DataFrame:
    """Vendor JSON object text to a string map; adds ``parsed``.

    Strings are unquoted, other values keep their JSON text, keys with a
    JSON null are dropped and a repeated key keeps its last value.
    NULL, malformed or non-object text gives a NULL map and
    ``parsed = false``.
    """
    return df.withColumn(out, json_object(F.col(json_col))).withColumn("parsed", F.col(out).isNotNull())
