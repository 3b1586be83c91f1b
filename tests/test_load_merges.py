"""Merging many loads at once gives what one merge after another gives."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from aurum.operators.load_merges import LOAD_COLUMNS, inserted_candidates, merge_loads
from aurum.schemas import GOLD_COLUMNS
from aurum.streaming.jobs import latest_batch, stream_merge
from test_merge_values import day, gold_rows


def with_load(df):
    """Each row's load: its update time, with one file per feed and time."""
    names = dict(zip(LOAD_COLUMNS, ("record_update_ts", "record_source", "record_source")))
    return df.withColumn("load", F.struct(*[F.col(c).alias(n) for n, c in names.items()]))


def values(df) -> list:
    return sorted(map(repr, df.select(*GOLD_COLUMNS).collect()))


def test_no_candidates_leave_gold(spark):
    gold = gold_rows(spark, [{"asset_id": "g1", "isin": "I1"}])
    assert values(merge_loads(gold, with_load(gold.limit(0)))) == values(gold)
    assert values(merge_loads(gold.limit(0), with_load(gold.limit(0)))) == []


def test_inserts_settle_in_rounds(spark):
    # c1 takes I1 from c2, which frees T2 for c3: two rounds.
    candidates = with_load(gold_rows(spark, [
        {"asset_id": "c1", "isin": "I1", "record_update_ts": day(2), "record_source": "oms"},
        {"asset_id": "c2", "isin": "I1", "ticker": "T2", "issuer": "X", "record_update_ts": day(3), "record_source": "oms"},
        {"asset_id": "c3", "ticker": "T2", "issuer": "X", "record_update_ts": day(4), "record_source": "oms"},
    ]))
    gold = candidates.limit(0)
    assert {r.asset_id for r in inserted_candidates(gold, candidates).collect()} == {"c1", "c3"}


def test_loads_that_arrive_again_change_nothing(spark, small, tmp_path):
    feed = spark.read.parquet(f"{small}/feed_records.parquet")
    first_days = feed.where("ingest_time < '2026-09-10'")
    gold = spark.read.parquet(f"{small}/golden_assets.parquet")
    paths = [str(tmp_path / p) for p in ("gold", "loads", "checkpoint")]
    versions = []
    for arrival in ("first", "again"):
        first_days.write.parquet(str(tmp_path / "source" / arrival))
        stream_merge(spark, str(tmp_path / "source" / "*"), feed.schema, gold, *paths)
        versions.append(values(latest_batch(spark, paths[0])))
    assert versions[0] == versions[1] != values(gold)


def test_loads_that_arrive_in_parts_equal_whole_ones(spark, small, tmp_path):
    feed = spark.read.parquet(f"{small}/feed_records.parquet")
    days = feed.where("ingest_time < '2026-09-06'")
    gold = spark.read.parquet(f"{small}/golden_assets.parquet")
    # Each load is split over three micro-batches; the last one brings the earliest load's rest.
    parts = {"whole": ["true"], "parts": ["record_id % 3 = 0", "record_id % 3 = 1", "record_id % 3 = 2"]}
    versions = {}
    for name, arrivals in parts.items():
        for i, arrival in enumerate(arrivals):
            days.where(arrival).write.parquet(f"{tmp_path}/{name}/source/{i}")
            stream_merge(spark, f"{tmp_path}/{name}/source/*", feed.schema, gold, *[f"{tmp_path}/{name}/{p}" for p in ("gold", "loads", "log")])
        versions[name] = values(latest_batch(spark, f"{tmp_path}/{name}/gold"))
    assert versions["parts"] == versions["whole"] != values(gold)
