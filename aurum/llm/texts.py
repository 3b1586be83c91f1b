"""Running a Python function over whole texts in Arrow batches, and storing small results.

Texts reach the functions as UTF-8 bytes: splitting, lower-casing and
translating bytes is faster than on ``str`` and keeps ASCII rules exact.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aurum.session import scratch_path

#: Languages with cutoffs and models of their own; all others, and NULL, share one.
LANGUAGES = ("de", "en", "es", "fr", "other")

_ARROW = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "array<double>": pa.list_(pa.float64()),
    "array<bigint>": pa.list_(pa.int64()),
    "array<string>": pa.list_(pa.string()),
}


#: Rows per Arrow batch: texts are long, and Python workers keep the memory of their largest batch.
BATCH_ROWS = 1_000


def small_batches(spark: SparkSession) -> None:
    """Send at most ``BATCH_ROWS`` rows at a time to this session's Python workers."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= BATCH_ROWS:
        spark.conf.set(setting, BATCH_ROWS)


def annotate(
    df: DataFrame,
    text_col: str,
    compute: Callable[[bytes], tuple],
    fields: Sequence[tuple[str, str]],
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """The ``keep`` columns (all by default) and, per row, the values ``compute(text)`` returns.

    ``fields`` are the names and SQL types of the new columns.  A NULL text
    is computed as empty.  Columns travel under positional names, so input
    columns named like a new field do no harm: the new field replaces them.
    """
    small_batches(df.sparkSession)
    new = {name for name, _ in fields}
    kept = [c for c in (df.columns if keep is None else keep) if c not in new]
    types = [_ARROW[t] for _, t in fields]
    source = df.select(
        *[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(kept)],
        *([] if text_col in kept else [F.col(f"`{text_col}`").alias("text")]),
    )
    at = kept.index(text_col) if text_col in kept else len(kept)
    names = [f"c{i}" for i in range(len(kept))] + [f"v{i}" for i in range(len(fields))]

    def run(batches):
        for batch in batches:
            texts = batch.column(at).cast(pa.binary())
            rows = [compute(t.as_py() or b"") for t in texts]
            columns = list(zip(*rows)) if rows else [[] for _ in types]
            made = [pa.array(c, t) for c, t in zip(columns, types)]
            yield pa.RecordBatch.from_arrays(batch.columns[: len(kept)] + made, names)

    schema = ", ".join(
        [f"c{i} {source.schema[i].dataType.simpleString()}" for i in range(len(kept))]
        + [f"v{i} {t}" for i, (_, t) in enumerate(fields)]
    )
    out = source.mapInArrow(run, schema)
    return out.toDF(*kept, *[name for name, _ in fields])


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    That computes it once, survives lost executors, and tells the planner
    its true size, so joins with it are broadcast only where it is small.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def language(lang_col: str = "lang") -> Column:
    """A row's entry of ``LANGUAGES``."""
    return F.when(F.col(lang_col).isin(*LANGUAGES), F.col(lang_col)).otherwise(F.lit(LANGUAGES[-1]))


def most_frequent(df: DataFrame, count_col: str, limit: int, *ties: str | Column) -> DataFrame:
    """The ``limit`` rows with the highest counts; ``ties`` order equal ones.

    A histogram of the counts' magnitudes finds how high the count must be,
    so only little more than ``limit`` rows take part in the final sort,
    however many partitions there are.  ``df`` is read twice: store it first.
    """
    size = F.floor(F.log2(count_col) * 8)
    left, low = limit, None
    for row in sorted(df.groupBy(size.alias("size")).count().collect(), reverse=True):
        left, low = left - row["count"], row["size"]
        if left <= 0:
            break
    return df.where(size >= (low or 0)).orderBy(F.desc(count_col), *ties).limit(limit)
