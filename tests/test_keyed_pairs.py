"""Pairs of one busy key are complete and come from several tasks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from aurum.operators.linkage import incremental_pairs


@pytest.fixture
def no_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def tasks(df) -> int:
    return df.select(F.spark_partition_id().alias("task")).distinct().count()


def test_many_new_records_of_one_block(spark, no_broadcast):
    day = lambda n: F.lit(f"2026-01-0{n}").cast("timestamp").alias("ingest_time")
    acme = F.when(F.col("id") > 0, F.lit("ACME"))
    new = spark.range(1, 20_001).select(
        F.col("id").alias("record_id"), day(2), acme.alias("name_norm"), F.lit(None).cast("string").alias("isin")
    ).where("record_id % 4 = 0")
    old = spark.range(30_000, 30_003).select(acme.alias("block_key"), F.col("id").alias("record_id"), day(1))
    pairs = incremental_pairs(new, old)
    assert pairs.count() == 5_000 * 4_999 // 2 + 5_000 * 3 and tasks(pairs) > 1
