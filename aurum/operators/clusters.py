"""Match groups: connected components of the accepted-pair graph.

Groups are computed with the alternating large-star / small-star steps
of Kiveris et al., "Connected Components in MapReduce and Beyond"
(SoCC 2014).  Each step is one aggregation (the smallest neighbour of
every node, combined map-side) and one join back onto the edges, so no
node's neighbour list is ever gathered into one task, however large a
group grows.  The number of rounds grows with the logarithm of the
longest chain, not with its length.

Each round is checkpointed to the session's checkpoint folder to cut
the lineage; the loop fails at the round limit rather than return
partial groups.  Where few edges are left, one task finishes them faster
than further rounds would.
"""

from __future__ import annotations

import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aurum.functions.ids import uuid_from_key
from aurum.session import checkpoint_dir

#: Rounds allowed before the job gives up; each round at least halves
#: the depth of the label trees, so this covers any realistic chain.
MAX_ROUNDS = 64

#: Match graphs with at most this many edges (a few MB) left are finished by one task.
FEW_EDGES = 200_000

# Python workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class ComponentsDidNotConverge(RuntimeError):
    """Raised when the round limit is reached before every group is a star."""


def _undirected(edges: DataFrame) -> DataFrame:
    """Edges as ``(u, v)`` with ``u > v``; self-loops and repeats dropped."""
    return (
        edges.select(
            F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")
        )
        .where(F.col("u") != F.col("v"))
        .distinct()
    )


def _large_star(e: DataFrame) -> DataFrame:
    """Link every neighbour larger than a node to the node's smallest neighbour."""
    both = e.select(F.col("u").alias("a"), F.col("v").alias("b")).unionByName(
        e.select(F.col("v").alias("a"), F.col("u").alias("b"))
    )
    low = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    return (
        both.where(F.col("b") > F.col("a"))
        .join(low, "a")
        .select(F.col("b").alias("u"), F.col("m").alias("v"))
        .distinct()
    )


def _small_star(e: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    low = e.groupBy("u").agg(F.min("v").alias("m"))
    linked = e.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    own = low.select("u", F.col("m").alias("v"))
    return linked.unionByName(own).where(F.col("u") != F.col("v")).distinct()


def _is_star_forest(e: DataFrame) -> bool:
    """True when every node has at most one parent and parents are roots."""
    parents = e.groupBy("u").agg(F.count(F.lit(1)).alias("n"))
    multi = parents.where(F.col("n") > 1).limit(1).count()
    if multi:
        return False
    inner = e.select(F.col("v").alias("u")).distinct().join(parents.select("u"), "u")
    return inner.limit(1).count() == 0


def _labels_in_one_task(batches):
    """``node, root`` of all edges, merged one by one."""
    parent: dict[int, int] = {}

    def root(node: int) -> int:
        top = parent.setdefault(node, node)
        while parent[top] != top:
            top = parent[top]
        while node != top:
            parent[node], node = top, parent[node]
        return top

    for batch in batches:
        for u, v in zip(*[c.to_pylist() for c in batch.columns]):
            a, b = root(u), root(v)
            parent[max(a, b)] = min(a, b)
    nodes = pa.array(list(parent), pa.int64())
    yield pa.RecordBatch.from_arrays([nodes, pa.array([root(n) for n in parent], pa.int64())], ["node", "root"])


def component_labels(edges: DataFrame, max_rounds: int = MAX_ROUNDS, few_edges: int = 0) -> DataFrame:
    """``(node, root)`` for every node that has an edge; root is the smallest node.

    ``edges`` has columns ``src`` and ``dst`` (both ``bigint``), in any
    orientation, with repeats and self-loops allowed.  One task finishes the
    work as soon as no more than ``few_edges`` are left.
    """
    checkpoint_dir(edges.sparkSession)
    e = _undirected(edges).checkpoint()
    for _ in range(max_rounds):
        if few_edges and e.limit(few_edges + 1).count() <= few_edges:
            return e.coalesce(1).mapInArrow(_labels_in_one_task, "node bigint, root bigint").checkpoint()
        e = _small_star(_large_star(e)).checkpoint()
        if _is_star_forest(e):
            roots = e.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
            leaves = e.select(F.col("u").alias("node"), F.col("v").alias("root"))
            return leaves.unionByName(roots)
    raise ComponentsDidNotConverge(
        f"connected components did not converge within {max_rounds} rounds"
    )


def match_groups(
    records: DataFrame, pairs: DataFrame, max_rounds: int = MAX_ROUNDS, few_edges: int = FEW_EDGES
) -> DataFrame:
    """``record_id, group_id, group_size`` for every record.

    ``pairs`` holds accepted pairs as ``left_record_id, right_record_id``.
    A record without an accepted pair is a group of its own.
    """
    edges = pairs.select(
        F.col("left_record_id").cast("bigint").alias("src"),
        F.col("right_record_id").cast("bigint").alias("dst"),
    )
    labels = component_labels(edges, max_rounds, few_edges)
    ids = records.select(F.col("record_id").cast("bigint")).distinct()
    grouped = ids.join(labels.withColumnRenamed("node", "record_id"), "record_id", "left").select(
        "record_id", F.coalesce("root", "record_id").alias("group_id")
    )
    sizes = grouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return grouped.join(sizes, "group_id").select("record_id", "group_id", "group_size")


def group_confidence(groups: DataFrame, pairs: DataFrame) -> DataFrame:
    """Weakest accepted pair per group, ``0.0`` and no edges for singletons."""
    g = groups.select("record_id", "group_id")
    edge_group = pairs.select("left_record_id", "right_record_id", "overall_score").join(
        g.withColumnRenamed("record_id", "left_record_id"), "left_record_id"
    )
    per_group = edge_group.groupBy("group_id").agg(
        F.min("overall_score").alias("_min"), F.count(F.lit(1)).alias("_n")
    )
    return (
        g.select("group_id")
        .distinct()
        .join(per_group, "group_id", "left")
        .select(
            "group_id",
            F.coalesce("_min", F.lit(0.0)).alias("match_confidence"),
            F.coalesce("_n", F.lit(0)).cast("bigint").alias("n_edges"),
        )
    )


def golden_ids(groups: DataFrame) -> DataFrame:
    """Stable UUID-shaped id per group, derived from ``group_id``."""
    return groups.select("group_id").distinct().withColumn("golden_id", uuid_from_key("group_id"))


def source_crosswalk(members: DataFrame) -> DataFrame:
    """Per group: smallest source ``asset_id`` per feed, member and feed counts.

    The map is built from one pre-aggregated row per (group, feed), so
    no group's members are ever collected together.
    """
    per_source = (
        members.where(F.col("asset_id").isNotNull())
        .groupBy("group_id", "record_source")
        .agg(F.min("asset_id").alias("_aid"))
        .groupBy("group_id")
        .agg(
            F.map_from_entries(
                F.array_sort(F.collect_list(F.struct("record_source", "_aid")))
            ).alias("source_ids")
        )
    )
    counts = members.groupBy("group_id").agg(
        F.count(F.lit(1)).alias("n_members"),
        F.countDistinct("record_source").alias("n_sources"),
    )
    empty = F.create_map().cast("map<string,string>")
    return (
        counts.join(per_source, "group_id", "left")
        .select(
            uuid_from_key("group_id").alias("golden_id"),
            "group_id",
            F.coalesce("source_ids", empty).alias("source_ids"),
            "n_members",
            "n_sources",
        )
    )
