"""Reading the stored tables of one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table ``<root>/<name>.parquet``; Spark prunes columns and pushes filters."""
    return spark.read.parquet(table_path(root, name))


def read_layer(spark: SparkSession, path: str) -> DataFrame:
    """Read a whole stored layer whose files may carry added columns."""
    return spark.read.option("mergeSchema", "true").parquet(path)
