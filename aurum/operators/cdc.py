"""Change data capture of source records.

A change event carries a source key, a sequence number assigned by the
source (higher wins), a commit time and an operation (``I``, ``U``,
``D``).  The current state keeps the highest-sequence event per key;
deletes stay as tombstones so that late events with a lower sequence
lose.  Highest-per-key is a ``max_by`` aggregation, combined map-side,
so a hot key never lands whole in one task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aurum.schemas import CDC_VALUE_COLUMNS

STATE_COLUMNS = ["asset_id", "record_source", "seq", "change_ts", "is_deleted"] + CDC_VALUE_COLUMNS


def distinct_events(changes: DataFrame) -> DataFrame:
    """Rows that share ``seq`` are copies of one event."""
    return changes.dropDuplicates(["seq"])


def _state_of(events: DataFrame) -> DataFrame:
    """The highest-sequence event per key; repeated events are equal, so any copy will do."""
    payload = F.struct(
        "record_source", "seq", "change_ts", "op", *CDC_VALUE_COLUMNS
    )
    win = events.groupBy("asset_id").agg(F.max_by(payload, "seq").alias("w"))
    deleted = F.col("w.op") == F.lit("D")
    return win.select(
        "asset_id",
        F.col("w.record_source").alias("record_source"),
        F.col("w.seq").alias("seq"),
        F.col("w.change_ts").alias("change_ts"),
        deleted.alias("is_deleted"),
        *[F.when(~deleted, F.col(f"w.{c}")).alias(c) for c in CDC_VALUE_COLUMNS],
    )


def apply_changes(changes: DataFrame) -> DataFrame:
    """Current state per key: the highest-sequence event wins; deletes are tombstones."""
    return _state_of(changes)


def state_as_of(changes: DataFrame, ts: _dt.datetime) -> DataFrame:
    """The state the change feed had produced by commit time ``ts``."""
    return _state_of(changes.where(F.col("change_ts") <= F.lit(ts).cast("timestamp")))


def newest_states(states: DataFrame) -> DataFrame:
    """One state per key of several stored ones: the highest ``seq`` wins."""
    win = states.groupBy("asset_id").agg(
        F.max_by(F.struct(*[c for c in STATE_COLUMNS if c != "asset_id"]), "seq").alias("w")
    )
    return win.select("asset_id", *[F.col(f"w.{c}").alias(c) for c in STATE_COLUMNS[1:]])


def anomaly_report(changes: DataFrame) -> DataFrame:
    """Keys whose change feed repeats events, inverts commit order, changes after a delete
    or was never inserted.

    ``n_ts_inversions`` counts events that have an earlier-sequence event
    with a later commit time: a running maximum of ``change_ts`` over the
    key's events in sequence order, one sort per key partition.
    """
    rows = changes.groupBy("asset_id").agg(F.count(F.lit(1)).alias("_rows"))
    ev = distinct_events(changes)
    w = Window.partitionBy("asset_id").orderBy("seq").rowsBetween(
        Window.unboundedPreceding, -1
    )
    flagged = ev.withColumn("_prev_max_ts", F.max("change_ts").over(w)).withColumn(
        "_first_delete", F.min(F.when(F.col("op") == "D", F.col("seq"))).over(
            Window.partitionBy("asset_id")
        )
    )
    per = flagged.groupBy("asset_id").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(F.col("_prev_max_ts") > F.col("change_ts")).cast("bigint").alias(
            "n_ts_inversions"
        ),
        F.count_if(
            F.col("op").isin("I", "U") & (F.col("seq") > F.col("_first_delete"))
        ).cast("bigint").alias("n_after_delete"),
        (F.count_if(F.col("op") == "I") == 0).alias("never_inserted"),
        (F.max_by("op", "seq") == F.lit("D")).alias("ends_deleted"),
    )
    out = per.join(rows, "asset_id").select(
        "asset_id",
        "n_events",
        (F.col("_rows") - F.col("n_events")).alias("n_repeats"),
        "n_ts_inversions",
        "n_after_delete",
        "never_inserted",
        "ends_deleted",
    )
    return out.where(
        (F.col("n_repeats") > 0) | (F.col("n_ts_inversions") > 0)
        | (F.col("n_after_delete") > 0) | F.col("never_inserted")
    )
