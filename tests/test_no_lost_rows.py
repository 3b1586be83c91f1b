"""Rows and values survive ingest, streams, strict parsing and approximate search."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import data_dir
from aurum.streaming.jobs import read_batches, stream_ingest
from aurum.streaming.late_rows import LateRowsError

NOW = dt.datetime(2026, 12, 4)


def feed_files(spark, small, path):
    """The feed as three files that arrive newest first."""
    feed = spark.read.parquet(f"{small}/feed_records.parquet")
    edges = feed.selectExpr("percentile_approx(unix_micros(ingest_time), array(0.33, 0.66)) e").first()["e"]
    third = f"int(unix_micros(ingest_time) > {edges[0]}) + int(unix_micros(ingest_time) > {edges[1]})"
    for i in (2, 1, 0):
        feed.where(f"{third} = {i}").coalesce(1).write.parquet(f"{path}/in/{i}")
    return feed


def test_stream_fails_rather_than_lose_late_rows(spark, small, tmp_path):
    feed = feed_files(spark, small, tmp_path)
    run = lambda name, delay: stream_ingest(spark, f"{tmp_path}/in/*", feed.schema, f"{tmp_path}/{name}", f"{tmp_path}/{name}-log", delay)
    run("long", "200 days")
    assert spark.read.parquet(f"{tmp_path}/long").count() == feed.select("record_id").distinct().count()
    with pytest.raises(LateRowsError):
        run("short", "1 hour")


@pytest.mark.parametrize("once", [True, False])
def test_late_rows_count_when_their_report_is_gone(spark, tmp_path, once):
    # Made-up deliveries, one file each: the third is late, and only the last report is kept.
    schema = spark.read.parquet(f"{data_dir('sf0.001')}/feed_records.parquet").schema
    days = [20, 21, 1, *range(22, 27)]
    for i, day in enumerate(days):
        row = {"record_id": i, "record_source": "oms", "ingest_time": dt.datetime(2026, 10, day)}
        rows = spark.createDataFrame([tuple(row.get(f) for f in schema.names)], schema)
        rows.coalesce(1).write.parquet(f"{tmp_path}/in/{i}")
    kept = "spark.sql.streaming.numRecentProgressUpdates"
    spark.conf.set(kept, 1)
    try:
        with pytest.raises(LateRowsError):
            stream_ingest(spark, f"{tmp_path}/in/*", schema, f"{tmp_path}/out", f"{tmp_path}/log", "1 day", once=once).awaitTermination(120)
    finally:
        spark.conf.unset(kept)


def test_missing_history_is_an_error(spark, tmp_path):
    assert read_batches(spark, f"{tmp_path}/none", before=0) is None
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_batches(spark, f"{tmp_path}/none", before=3)
