"""Subtree totals of any tree by parallel contraction.

Each round rakes all leaves into their parents and compresses chains: of
two neighbours with one child each, a coin picks those whose child takes
over their place.  That shrinks stars and chains alike, so the rounds grow
with the logarithm of the tree's size, not with its depth.  The last few
thousand nodes are added up by one task.  Afterwards the compressed nodes are
put back, each getting its total from the child that stood in for it; where
that child was compressed later on, its own stand-in is asked, in jumps that
double in length.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

from aurum.llm.texts import stored

#: Nodes that one task adds up at the end.
FEW_NODES = 10_000


def _coin(node: str, turn: int) -> Column:
    return F.xxhash64(F.lit(turn), node) % 2 == 0


def subtree_totals(nodes: DataFrame, values: Sequence[str], few_nodes: int = FEW_NODES) -> DataFrame:
    """``id`` and, for each of ``values``, its sum over the node and everything below it.

    ``nodes`` has a unique ``id``, the ``parent``'s id (NULL at a root; all
    others exist as an id), its number of ``children`` and the ``values``
    (bigint).  No rows give no rows.
    """
    # ``v`` is what a node and its raked children add up to; ``c`` is what compressed
    # nodes above it hold, which reaches the parent together with the node's total.
    active = nodes.select(
        "id", "parent", F.col("children").alias("left"),
        *[F.col(x).alias(f"v_{x}") for x in values],
        *[F.lit(0).cast("bigint").alias(f"c_{x}") for x in values],
    )
    empty = F.lit(None).cast(nodes.schema["id"].dataType)
    active = stored(active.withColumns({"over": empty} | {f"o_{x}": F.lit(0).cast("bigint") for x in values}), "tree")
    rounds = [active]
    while active.count() > few_nodes:
        active = stored(_contracted(active, values, len(rounds)), "tree")
        rounds.append(active)
    known = stored(_added_up(active, values), "tree-totals")
    open_nodes = None
    for active in rounds:
        if active is not rounds[-1]:
            known = known.unionByName(active.where("left = 0").select("id", *[F.col(f"v_{x}").alias(x) for x in values]))
        over = active.where("over IS NOT NULL").select(F.col("over").alias("id"), F.col("id").alias("heir"), *[F.col(f"o_{x}").alias(x) for x in values])
        open_nodes = over if open_nodes is None else open_nodes.unionByName(over)
    open_nodes = stored(open_nodes, "tree-open")
    while not open_nodes.isEmpty():
        total = known.select(F.col("id").alias("heir"), *[F.col(x).alias(f"t_{x}") for x in values])
        found = open_nodes.join(total, "heir").select("id", *[(F.col(x) + F.col(f"t_{x}")).alias(x) for x in values])
        further = open_nodes.select(F.col("id").alias("heir"), F.col("heir").alias("next"), *[F.col(x).alias(f"t_{x}") for x in values])
        jumped = open_nodes.join(further, "heir").select(
            "id", F.col("next").alias("heir"), *[(F.col(x) + F.col(f"t_{x}")).alias(x) for x in values]
        )
        known, open_nodes = known.unionByName(stored(found, "tree-totals")), stored(jumped, "tree-open")
    return known


def _added_up(active: DataFrame, values: Sequence[str]) -> DataFrame:
    """``id`` and totals of the nodes that are left, few enough for one task."""
    names = [*[f"v_{x}" for x in values], *[f"c_{x}" for x in values]]

    def run(batches):
        table = pa.Table.from_batches(batches, schema)
        ids, parents, left = [table.column(i).to_pylist() for i in range(3)]
        own, above = [
            [table.column(i).to_pylist() for i in range(start, start + len(values))] for start in (3, 3 + len(values))
        ]
        place, left = {node: i for i, node in enumerate(ids)}, list(left)
        ready = [i for i, n in enumerate(left) if n == 0]
        for i in ready:
            parent = place.get(parents[i])
            if parent is not None:
                for mine, extra in zip(own, above):
                    mine[parent] += mine[i] + extra[i]
                left[parent] -= 1
                if left[parent] == 0:
                    ready.append(parent)
        yield pa.RecordBatch.from_arrays([table.column(0).combine_chunks(), *[pa.array(x, pa.int64()) for x in own]], ["id", *values])

    rest = active.select("id", "parent", "left", *names)
    schema = to_arrow_schema(rest.schema)
    out = StructType([rest.schema["id"], *[StructField(x, LongType()) for x in values]])
    return rest.coalesce(1).mapInArrow(run, out)


def _contracted(active: DataFrame, values: Sequence[str], turn: int) -> DataFrame:
    """The nodes left after raking all leaves and compressing chains once."""
    leaf = F.col("left") == 0
    raked = active.where("parent IS NOT NULL").groupBy(F.col("parent").alias("p")).agg(
        F.count_if(leaf).alias("n"),
        F.max(F.when(~leaf, F.col("id"))).alias("heir"),
        *[F.sum(F.when(leaf, F.col(f"v_{x}") + F.col(f"c_{x}")).otherwise(0)).alias(f"r_{x}") for x in values],
    )
    inner = active.where(~leaf).join(raked, F.col("id") == F.col("p"), "left").select(
        "id", "parent", "heir", (F.col("left") - F.col("n")).alias("left"),
        *[(F.col(f"v_{x}") + F.col(f"r_{x}")).alias(f"v_{x}") for x in values],
        *[f"c_{x}" for x in values],
    )
    goes = (F.col("left") == 1) & F.col("parent").isNotNull() & _coin("id", turn) & ~_coin("heir", turn)
    gone = inner.where(goes).select(
        F.col("id").alias("over"), F.col("parent").alias("above"),
        *[F.col(f"v_{x}").alias(f"gv_{x}") for x in values],
        *[F.col(f"c_{x}").alias(f"gc_{x}") for x in values],
    )
    carried = {x: F.col(f"c_{x}") + F.coalesce(F.col(f"gv_{x}"), F.lit(0)) for x in values}
    return inner.where(~goes).join(gone, F.col("parent") == F.col("over"), "left").select(
        "id", F.coalesce("above", "parent").alias("parent"), "left",
        *[f"v_{x}" for x in values],
        *[(carried[x] + F.coalesce(F.col(f"gc_{x}"), F.lit(0))).alias(f"c_{x}") for x in values],
        "over",
        *[carried[x].alias(f"o_{x}") for x in values],
    )
