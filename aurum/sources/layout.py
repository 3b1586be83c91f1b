"""Storage layouts: date-partitioned silver and a multi-column clustered gold copy.

Date partitions let a reader bounded by load date list only the folders
it needs.  The clustered copy orders rows by an interleaving (Z-order)
of several columns' range buckets, so each file covers a narrow range of
every clustering column and per-file min/max statistics let a filter on
any one of them skip most files.

Range buckets come from a bounded sample of each column, the same way
Spark's own range partitioner finds its bounds: only the bucket
boundaries (a few hundred values per column) reach the driver, never
the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of each column's range bucket in the interleaved key (256 buckets).
BUCKET_BITS = 8
#: Rows sampled per column to find its bucket boundaries.
SAMPLE_ROWS = 20_000


def with_load_date_parts(df: DataFrame, ts: str = "ingest_time") -> DataFrame:
    """Add ``year``, ``month`` and ``day`` (integers) of ``ts`` in the session zone (UTC)."""
    return df.withColumns(
        {
            "year": F.year(ts).cast("int"),
            "month": F.month(ts).cast("int"),
            "day": F.dayofmonth(ts).cast("int"),
        }
    )


def write_date_partitioned(df: DataFrame, path: str, ts: str = "ingest_time", mode: str = "append") -> None:
    """Store rows under ``year=/month=/day=`` folders of their load time.

    Rows are gathered by their partition values first, so each task writes
    few folders; adaptive execution splits a day too large for one task.
    """
    parts = ["year", "month", "day"]
    (
        with_load_date_parts(df, ts)
        .hint("rebalance", *parts)
        .write.mode(mode)
        .partitionBy(*parts)
        .parquet(path)
    )


def _boundaries(df: DataFrame, col: str, buckets: int) -> list:
    """Up to ``buckets - 1`` ascending boundary values from a bounded sample of ``col``."""
    vals = df.select(F.col(col).alias("v")).where(F.col("v").isNotNull())
    total = vals.count()
    if total == 0:
        return []
    fraction = min(1.0, SAMPLE_ROWS / total)
    sample = vals.sample(fraction=fraction, seed=17) if fraction < 1.0 else vals
    ordered = sorted(r.v for r in sample.distinct().limit(SAMPLE_ROWS).collect())
    if len(ordered) < buckets:
        return ordered[1:]
    step = len(ordered) / buckets
    picks = [ordered[int(i * step)] for i in range(1, buckets)]
    return sorted(set(picks))


def _bucket(col: str, bounds: list) -> Column:
    """Range bucket of a value: the number of boundaries at or below it; NULL is bucket 0."""
    if not bounds:
        return F.lit(0).cast("long")
    arr = F.array(*[F.lit(b) for b in bounds])
    below = F.size(F.filter(arr, lambda b: b <= F.col(col)))
    return F.when(F.col(col).isNull(), F.lit(0)).otherwise(below + 1).cast("long")


def _interleave(buckets: list[Column], bits: int) -> Column:
    """Morton code: bit ``i`` of column ``c`` lands at position ``i * n + c``."""
    n = len(buckets)
    z = F.lit(0).cast("long")
    for i in range(bits + 1):
        for c, b in enumerate(buckets):
            bit = F.shiftright(b, i).bitwiseAND(F.lit(1))
            z = z.bitwiseOR(F.shiftleft(bit, i * n + c))
    return z


def zorder(df: DataFrame, cols: list[str], bits: int = BUCKET_BITS) -> DataFrame:
    """``df`` with a ``_zkey`` column interleaving the range buckets of ``cols``."""
    buckets = 1 << bits
    exprs = [_bucket(c, _boundaries(df, c, buckets)) for c in cols]
    return df.withColumn("_zkey", _interleave(exprs, bits))


def write_zordered(df: DataFrame, path: str, cols: list[str], n_files: int, mode: str = "overwrite") -> None:
    """Write ``df`` to ``path`` as ``n_files`` files ranged and sorted on the interleaved key."""
    keyed = zorder(df, cols)
    (
        keyed.repartitionByRange(n_files, "_zkey")
        .sortWithinPartitions("_zkey")
        .drop("_zkey")
        .write.mode(mode)
        .parquet(path)
    )
