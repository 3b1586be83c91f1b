"""Steward verdicts on record pairs, carried over to the pairs that hold match groups together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def current_verdicts(reviews: DataFrame, records: DataFrame, current: DataFrame) -> DataFrame:
    """``left_record_id, right_record_id, confirmed``: the standing verdict per pair of current records.

    A verdict on a record holds for the current record of its source key.
    The latest review of a pair counts; if several share that time and
    disagree, the pair is rejected.  Reviews of unknown records, or of two
    deliveries of one source key, are ignored.  ``left_record_id`` is the
    smaller id.
    """
    keys = current.select("record_source", "asset_id", F.col("record_id").alias("current_id"))
    stands_for = (
        records.select("record_id", "record_source", "asset_id")
        .distinct()
        .join(keys, ["record_source", "asset_id"], "left")
        .select("record_id", F.coalesce("current_id", "record_id").alias("current_id"))
    )
    left = stands_for.select(F.col("record_id").alias("left_record_id"), F.col("current_id").alias("l"))
    right = stands_for.select(F.col("record_id").alias("right_record_id"), F.col("current_id").alias("r"))
    latest_then_rejected = F.struct(-F.unix_micros("reviewed_at"), "is_match")
    return (
        reviews.join(left, "left_record_id")
        .join(right, "right_record_id")
        .where("l != r")
        .groupBy(F.least("l", "r").alias("left_record_id"), F.greatest("l", "r").alias("right_record_id"))
        .agg(F.min_by("is_match", latest_then_rejected).alias("confirmed"))
    )


def judged_pairs(pairs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Accepted pairs without the rejected ones, and the confirmed pairs, which score 1."""
    folded = pairs.withColumns(
        {
            "left_record_id": F.least("left_record_id", "right_record_id"),
            "right_record_id": F.greatest("left_record_id", "right_record_id"),
        }
    )
    undecided = folded.join(verdicts, ["left_record_id", "right_record_id"], "left_anti")
    confirmed = verdicts.where("confirmed").select("left_record_id", "right_record_id", F.lit(1.0).alias("overall_score"))
    return undecided.unionByName(confirmed, allowMissingColumns=True)


def with_rejected_pairs(groups: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Add ``has_rejected_pair``: others still join two records that a steward told apart."""
    member = groups.select("record_id", "group_id")
    held = (
        verdicts.where("not confirmed")
        .join(member.toDF("left_record_id", "group_id"), "left_record_id")
        .join(member.toDF("right_record_id", "group_id"), ["right_record_id", "group_id"])
        .select("group_id", F.lit(True).alias("held"))
        .distinct()
    )
    return groups.join(held, "group_id", "left").select(
        "record_id", "group_id", "group_size", F.coalesce("held", F.lit(False)).alias("has_rejected_pair")
    )
