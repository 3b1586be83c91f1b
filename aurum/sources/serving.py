"""Serving gold to SQL readers: the gold table, a view, and a materialized copy.

A refresh writes the copy to a new folder (partitioned by
``asset_type``) and only then points the view at it, so readers see
either the previous copy or the new one, never a half-written mix.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from aurum.schemas import GOLD_COLUMNS, GOLD_SCHEMA


def create_golden_table(spark: SparkSession, name: str, path: str) -> None:
    """Create the empty 19-column gold table at ``path`` if it does not exist."""
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in GOLD_SCHEMA.fields)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet "
        f"PARTITIONED BY (asset_type) LOCATION '{path}'"
    )


def serving_view(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Expose every gold row and column stored at ``path`` as the view ``name``."""
    df = spark.read.parquet(path).select(*GOLD_COLUMNS)
    df.createOrReplaceTempView(name)
    return df


def refresh_serving(spark: SparkSession, gold: DataFrame, copy_root: str, view: str) -> str:
    """Materialize ``gold`` as a new partitioned copy, then repoint the view; returns its path."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    path = f"{copy_root.rstrip('/')}/copy={stamp}"
    gold.select(*GOLD_COLUMNS).write.mode("errorifexists").partitionBy("asset_type").parquet(path)
    spark.catalog.refreshByPath(path)
    serving_view(spark, path, view)
    return path
