"""Survivorship, merge, audit and fusion on small made-up tables with the expected rows written out."""

from __future__ import annotations

import datetime as dt

import pytest

from aurum.operators.fusion import duplicate_groups, fuse_duplicates, retired_ids
from aurum.plans.golden import golden_refresh
from aurum.schemas import GOLD_COLUMNS, GOLD_SCHEMA

NOW = dt.datetime(2026, 12, 4)


def day(n: int) -> dt.datetime:
    return dt.datetime(2026, 1, n)


def gold_rows(spark, rows: list[dict]):
    """Gold rows with the given values; every other column is NULL."""
    base = {"record_create_ts": day(1), "record_update_ts": day(1), "record_version": 1}
    full = [tuple((base | r).get(c) for c in GOLD_COLUMNS) for r in rows]
    schema = type(GOLD_SCHEMA)([type(GOLD_SCHEMA.fields[0])(f.name, f.dataType, True) for f in GOLD_SCHEMA.fields])
    return spark.createDataFrame(full, schema)


def by_id(df) -> dict:
    return {r["asset_id"]: r for r in df.collect()}


def test_fusing_shared_identifiers(spark):
    gold = gold_rows(
        spark,
        [
            {"asset_id": "b", "name": "newest", "isin": "I", "record_update_ts": day(9), "attributes": {"k": "new"}, "provenance": (["oms"], day(3))},
            {"asset_id": "a", "name": "older", "isin": "I", "cusip": "C", "record_create_ts": day(2), "record_version": 7, "attributes": {"k": "old", "x": "1"}},
            {"asset_id": "c", "name": None, "cusip": "C", "sedol": "S", "record_create_ts": day(3), "provenance": (["custody", "oms"], None)},
            {"asset_id": "d", "name": "alone", "isin": "", "ticker": "T"},
            {"asset_id": "e", "name": "alone too", "isin": "", "ticker": "T"},
        ],
    )
    groups = duplicate_groups(gold)
    fused = fuse_duplicates(gold, groups, NOW)
    rows = by_id(fused)
    assert set(rows) == {"b", "d", "e"}
    one = rows["b"]
    assert (one["name"], one["isin"], one["cusip"], one["sedol"], one["record_version"]) == ("newest", "I", "C", "S", 8)
    assert one["attributes"] == {"k": "new", "x": "1"} and set(one["provenance"]["last_sources"]) == {"oms", "custody"}
    assert {tuple(r) for r in retired_ids(gold, groups).collect()} == {("a", "b"), ("c", "b")}
    assert duplicate_groups(fused).count() == 0


def members(spark):
    rows = [
        (1, 1, "custody", "A", None, day(1), 2, 0.9),
        (1, 2, "oms", "B", "LB", day(3), 1, 0.5),
        (1, 3, "pricing", None, "LC", day(5), None, None),
        (2, 4, "oms", "only", None, day(1), 1, 0.5),
    ]
    df = spark.createDataFrame(
        rows,
        "group_id long, record_id long, record_source string, name string, legal_name string, "
        "ingest_time timestamp, priority int, trust double",
    )
    return df


def test_all_business_columns_survive_by_policy(spark):
    # Made-up records of one asset; the newest delivery is neither preferred nor complete.
    columns = (
        "record_id long, record_source string, asset_id string, name string, legal_name string, asset_type string, isin string, cusip string, "
        "sedol string, ticker string, issuer string, country_of_issue string, currency string, maturity_date string, ingest_time timestamp"
    )
    row = lambda i, feed, kind, country, at: (i, feed, "a", "Acme Steel", None, kind, "US1", None, None, None, None, country, None, None, day(at))
    feed = spark.createDataFrame([row(1, "custody", "etf", "DE", 1), row(2, "oms", "equity", "US", 2), row(3, "pricing", None, None, 3)], columns)
    type_map = spark.createDataFrame([("ETF", "FUND"), ("EQUITY", "SECURITY")], "feed_label string, asset_type string")
    priorities = spark.createDataFrame(
        [("custody", "*", 1, 0.9), ("oms", "*", 2, 0.5)], "record_source string, domain string, priority int, trust double"
    )
    for rule, kept in {"priority": ("FUND", "DE"), "recency": ("SECURITY", "US")}.items():
        rules = spark.createDataFrame([("*", [rule])], "attribute string, rules array<string>")
        gold = golden_refresh(feed, None, type_map, priorities, rules, NOW).gold.collect()
        assert [(r["asset_type"], r["country_of_issue"], r["record_source"]) for r in gold] == [(*kept, "pricing")]
