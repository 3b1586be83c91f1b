"""Structured Streaming jobs: ingest, change capture, incremental matching and gold merges.

Each job reads a folder of files as a stream with an explicit schema and
keeps its progress in a checkpoint folder, so a stopped job restarts at
the next unprocessed file.  Jobs that keep a table current use
``foreachBatch`` and write micro-batch ``n`` into its own folder
(``batch=n``), computed only from folders of earlier batches: a batch
retried after a failure overwrites its own output and cannot apply
anything twice.

Matching needs all history, which does not belong in stream state, so
the blocking index is a table partitioned by batch; a batch reads the
earlier partitions and adds its own.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aurum.operators.cdc import STATE_COLUMNS, apply_changes, newest_states
from aurum.operators.linkage import (
    DEFAULT_MATCH,
    PAIR_SIDE_COLUMNS,
    MatchConfig,
    candidate_pairs,
    pairs_with_index,
    score_pairs,
    with_block_key,
)
from aurum.operators.load_merges import LOAD_COLUMNS, merge_loads
from aurum.operators.standardize import standardize
from aurum.plans.golden import candidates_per_asset_id
from aurum.schemas import GOLD_SCHEMA
from aurum.streaming.late_rows import start_watched

#: Micro-batches after which the change-capture state is folded into one folder.
COMPACT_EVERY = 50

_EPOCH = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)


def _reader(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None) -> DataFrame:
    """The files below ``path`` as a stream; None takes all that have arrived in one micro-batch."""
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _start(writer, checkpoint: str, once: bool):
    """Start a stream; with ``once`` process everything available, then stop."""
    writer = writer.option("checkpointLocation", checkpoint)
    if once:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


def batch_dir(root: str, batch_id: int) -> str:
    """Folder holding the output of micro-batch ``batch_id``."""
    return f"{root.rstrip('/')}/batch={batch_id}"


def read_batches(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    """Rows of every batch folder under ``root``, or of those before ``before``.

    Only the first batch has no history (None); a later one that can't read
    it fails instead of starting anew.
    """
    if before == 0:
        return None
    df = spark.read.parquet(root)
    if before is not None:
        df = df.where(F.col("batch") < before)
    return df.drop("batch")


def latest_batch(spark: SparkSession, root: str) -> DataFrame:
    """The folder of the newest batch under ``root`` (for tables rewritten whole per batch)."""
    df = spark.read.parquet(root)
    newest = df.agg(F.max("batch")).first()[0]
    return df.where(F.col("batch") == F.lit(newest)).drop("batch")


def current_state(spark: SparkSession, root: str, compact_every: int = COMPACT_EVERY) -> DataFrame:
    """The state that :func:`stream_apply_cdc` keeps below ``root``, one row per key."""
    stored = spark.read.parquet(root)
    newest = stored.agg(F.max("batch")).first()[0]
    return newest_states(stored.where(F.col("batch") >= newest - newest % compact_every))


def stream_ingest(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    silver: str,
    checkpoint: str,
    delay: str = "1 day",
    files_per_batch: int | None = 1,
    once: bool = True,
):
    """Feed rows to silver, micro-batch by micro-batch, repeats dropped within the watermark.

    ``delay`` is how far behind the newest ``ingest_time`` a row may
    arrive and still be checked against earlier copies; Spark keeps only
    the record ids inside that window in its state store.
    Choose it at least as long as one micro-batch's files span: rows behind
    it are dropped by Spark, and the job then fails: the stream stops, and
    waiting for its end raises :class:`LateRowsError`.
    ``standardized_ts`` is the time of the row's micro-batch.
    """
    rows = (
        _reader(spark, source, schema, files_per_batch)
        .withWatermark("ingest_time", delay)
        .dropDuplicatesWithinWatermark(["record_id"])
    )
    out = standardize(rows, _EPOCH).withColumn("standardized_ts", F.current_timestamp())
    writer = out.writeStream.format("parquet").option("path", silver).outputMode("append")
    writer = writer.option("checkpointLocation", checkpoint)
    query = start_watched(spark, writer.trigger(availableNow=True) if once else writer, delay)
    if once:
        query.awaitTermination()
    return query


def stream_apply_cdc(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    state_root: str,
    checkpoint: str,
    files_per_batch: int = 1,
    once: bool = True,
    compact_every: int = COMPACT_EVERY,
):
    """Keep the per-key source state current from a stream of change events.

    Each micro-batch reduces its events to one winner per key (highest
    ``seq``, deletes as tombstones) and writes only those; every
    ``compact_every``-th one also folds in the folders since the last such
    batch, so that :func:`current_state` never reads more folders than that.
    """

    def upsert(batch: DataFrame, batch_id: int) -> None:
        state = apply_changes(batch).select(*STATE_COLUMNS)
        if batch_id and batch_id % compact_every == 0:
            stored = batch.sparkSession.read.parquet(state_root)
            since = F.col("batch").between(batch_id - compact_every, batch_id - 1)
            state = newest_states(stored.where(since).select(*STATE_COLUMNS).unionByName(state))
        state.select(*STATE_COLUMNS).write.mode("overwrite").parquet(batch_dir(state_root, batch_id))

    writer = _reader(spark, source, schema, files_per_batch).writeStream.foreachBatch(upsert)
    return _start(writer, checkpoint, once)


def stream_match(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    index_root: str,
    pairs_root: str,
    checkpoint: str,
    cfg: MatchConfig = DEFAULT_MATCH,
    files_per_batch: int | None = 1,
    once: bool = True,
):
    """Match arriving records against everything seen before and against each other.

    Per micro-batch: standardize, drop repeated record ids (also those
    already indexed, so a replayed file adds nothing), add the batch's
    keyed records to the index as its own folder, pair them with the
    earlier index folders and among themselves, and write the accepted
    pairs as the batch's pairs folder.
    """

    def step(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        silver = with_block_key(standardize(batch, _EPOCH).dropDuplicates(["record_id"]), cfg)
        old = read_batches(s, index_root, before=batch_id)
        keyed = silver.where(F.col("block_key").isNotNull()).select(*PAIR_SIDE_COLUMNS, "block_key")
        if old is not None:
            # Compressed files look small enough to broadcast; their rows are not.
            old = old.hint("merge")
            keyed = keyed.join(old.select("record_id"), "record_id", "left_anti")
        keyed.write.mode("overwrite").parquet(batch_dir(index_root, batch_id))
        new = s.read.parquet(batch_dir(index_root, batch_id)).hint("merge")
        pairs = candidate_pairs(new, cfg, min_score=cfg.threshold)
        if old is not None:
            pairs = pairs.unionByName(pairs_with_index(new, old, cfg, min_score=cfg.threshold))
        accepted = score_pairs(pairs, cfg).where(F.col("overall_score") >= F.lit(cfg.threshold))
        accepted.select(
            "left_record_id", "right_record_id", "name_sim", "isin_match", "overall_score"
        ).write.mode("overwrite").parquet(batch_dir(pairs_root, batch_id))

    writer = _reader(spark, source, schema, files_per_batch).writeStream.foreachBatch(step)
    return _start(writer, checkpoint, once)


def stream_merge(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    gold: DataFrame,
    gold_root: str,
    loads_root: str,
    checkpoint: str,
    once: bool = True,
):
    """Keep gold current from arriving feed rows, as one merge per loaded file.

    ``gold`` is the starting table.  A micro-batch takes every row that has
    arrived, merges its loads in load order and writes the next gold version
    as its own folder.  The arrived rows are kept below ``loads_root``, so a
    load may come in parts or after later ones: gold then goes back to the
    last version without any load from there on, and those are merged again.
    Rows that arrive again change nothing.
    """
    rows_root, list_root = f"{loads_root}/rows", f"{loads_root}/list"
    load = F.struct(F.unix_micros("ingest_time").alias("t"), "source_file", "record_source")

    def step(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        first_changed = batch_id
        if batch_id:
            listed = s.read.parquet(list_root).where(F.col("batch") < batch_id)
            arrived = batch.select(*LOAD_COLUMNS).distinct()
            in_parts = [r["batch"] for r in listed.join(arrived, list(LOAD_COLUMNS)).select("batch").distinct().collect()]
            known = s.read.parquet(rows_root).where(F.col("batch").isin(in_parts))
            batch = batch.join(known, [*LOAD_COLUMNS, "record_id"], "left_anti")
        batch.write.mode("overwrite").parquet(batch_dir(rows_root, batch_id))
        rows = s.read.schema(schema).parquet(batch_dir(rows_root, batch_id))
        earliest = rows.agg(F.min(load)).first()[0]
        if batch_id and earliest:
            since = load >= F.struct(*[F.lit(v).alias(k) for k, v in earliest.asDict().items()])
            later = listed.where(since).agg(F.min("batch")).first()[0]
            first_changed = batch_id if later is None else later
        changed = s.read.parquet(rows_root).where(F.col("batch").between(first_changed, batch_id)).select(*schema.names)
        before = gold if first_changed == 0 else s.read.schema(GOLD_SCHEMA).parquet(batch_dir(gold_root, first_changed - 1))
        candidates = candidates_per_asset_id(changed.withColumn("load", F.struct(*LOAD_COLUMNS)), _EPOCH, within=("load",))
        merge_loads(before, candidates).write.mode("overwrite").parquet(batch_dir(gold_root, batch_id))
        rows.select(*LOAD_COLUMNS).distinct().write.mode("overwrite").parquet(batch_dir(list_root, batch_id))

    writer = _reader(spark, source, schema, None).writeStream.foreachBatch(step)
    return _start(writer, checkpoint, once)
