"""The current record of each source key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: list) -> DataFrame:
    """Keep the whole first row per key under ``order`` (top 1 per key).

    Spark plans ``row_number() == 1`` as a group limit that also runs
    before the shuffle, so each task sends at most one row per key.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def current_records(silver: DataFrame) -> DataFrame:
    """Newest delivery per source key ``(record_source, asset_id)``.

    Newest is the latest ``ingest_time``, ties to the smallest
    ``record_id``.  Rows with a NULL ``asset_id`` each stand alone, and
    repeated ``record_id`` rows (retried appends) count once.
    """
    lone = F.when(F.col("asset_id").isNull(), F.col("record_id"))
    keyed = silver.withColumn("_lone", lone)
    return latest_per_key(
        keyed,
        ["record_source", "asset_id", "_lone"],
        [F.col("ingest_time").desc(), F.col("record_id").asc()],
    ).drop("_lone")


def newest_first():
    """Ordering used for every "newest member" choice."""
    return [F.col("ingest_time").desc(), F.col("record_id").asc()]
