"""The tree of shared conversation beginnings, with what sharing each subtree saves.

Conversations that start with the same turns need those turns only once,
in storage as in a prefix cache.  Every distinct beginning is a node, found
by a 128-bit prefix hash; subtree totals come from tree contraction
(``tree_totals``).

Turns count as equal if role and text are; NULL counts as empty.  Turns are
ordered by ``turn`` (NULL first), then role, then text.  Rows without a
``conv_id`` belong to no conversation.  Repeated rows are turns of their own.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aurum.llm.mixing import n_words
from aurum.llm.ordered import FACTORS, in_sequence, powers
from aurum.llm.texts import stored
from aurum.llm.tree_totals import subtree_totals

#: Characters of a text that decide the order of turns with equal numbers and roles; a hash decides the rest.
HEAD = 64
#: Ids that are joined into one string before hashing.
PACKED = 50_000


def turn_keys(turns: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """What the tree needs of each turn: ``conv_id, turn, role, head, key_0, key_1, words``, without its text."""
    role, text = [F.coalesce(F.col(c), F.lit("")) for c in ("role", "text")]
    return turns.where(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).cast("bigint").alias("conv_id"),
        F.col("turn").cast("bigint").alias("turn"),
        role.alias("role"),
        F.left(text, F.lit(HEAD)).alias("head"),
        F.xxhash64(F.lit(0), role, text).alias("key_0"),
        F.xxhash64(F.lit(1), role, text).alias("key_1"),
        n_words("text").alias("words"),
    )


def numbered(keys: DataFrame) -> DataFrame:
    """``keys`` with each turn's ``position`` in its conversation, from 1."""
    order = [F.asc_nulls_first("turn"), F.asc("role"), F.asc("head"), F.asc("key_0")]
    return in_sequence(keys, "conv_id", order)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (``conv_id, turn, role, text``).

    See ``trie_of_keys`` for the columns.
    """
    return trie_of_keys(turn_keys(turns), conversations)


def trie_of_keys(keys: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The tree over turns given by ``turn_keys``.

    ``conversations`` (distinct ``conv_id``) adds conversations without turns;
    they end at the root.  Columns: ``conv_id`` (smallest member), ``depth``,
    ``parent_conv_id`` (the parent's smallest member, NULL at the root),
    ``n_convs`` (conversations that start so), ``n_children``, ``n_leaves``
    (beginnings below that nothing continues), ``saved_tokens`` (words that
    need not be repeated, over the whole subtree) and ``ends_sha256`` (hash
    of the ids of conversations that end here).  No conversations, no rows.
    """
    if conversations is None:
        conversations = keys.select("conv_id").distinct()
    # A conversation starts with an empty row of its own, which becomes the root.
    start = conversations.select(
        "conv_id", F.lit(0).alias("started"), *[F.lit(None).alias(c) for c in ("turn", "role", "head")],
        *[F.lit(0).cast("bigint").alias(c) for c in ("key_0", "key_1", "words")],
    )
    rows = start.unionByName(keys.select(start.columns[0], F.lit(1).alias("started"), *start.columns[2:]))
    order = [F.asc("started"), F.asc_nulls_first("turn"), F.asc_nulls_first("role"), F.asc_nulls_first("head"), F.asc("key_0")]
    placed = stored(_placed(in_sequence(rows, "conv_id", order, ["key_0", "key_1"])), "conversation-nodes")
    nodes = placed.groupBy("id").agg(
        F.min("parent").alias("parent"), F.min("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        F.count(F.lit(1)).alias("n_convs"), F.max("words").alias("words"),
    )
    children = placed.where("parent IS NOT NULL").groupBy(F.col("parent").alias("p")).agg(
        F.countDistinct("id").alias("n")
    )
    nodes = stored(
        nodes.join(children, F.col("id") == F.col("p"), "left").select(
            "id", "parent", "depth", "conv_id", "n_convs",
            F.coalesce("n", F.lit(0)).cast("bigint").alias("children"),
            F.when(F.col("n").isNull(), 1).otherwise(0).cast("bigint").alias("n_leaves"),
            ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"),
        ),
        "conversation-tree",
    )
    totals = subtree_totals(nodes, ["n_leaves", "saved_tokens"])
    ends = placed.groupBy("conv_id").agg(F.max_by("id", "depth").alias("id"))
    above = nodes.select(F.col("id").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.drop("n_leaves", "saved_tokens")
        .join(totals, "id")
        .join(ids_digest(ends), "id", "left")
        .join(above, "parent", "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", F.col("children").alias("n_children"),
            "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )


def _placed(rows: DataFrame) -> DataFrame:
    """``conv_id, depth, words`` and the 16-byte ids of each row's node and its parent."""
    def run(batches):
        for batch in batches:
            n = batch.num_rows
            position = batch.column("position").to_numpy()
            here, above = np.empty((n, 2), np.uint64), np.empty((n, 2), np.uint64)
            for i, factor in enumerate(FACTORS):
                here[:, i] = batch.column(f"prefix_{i}").to_numpy().view(np.uint64)
                above[:, i] = here[:, i] - batch.column(f"key_{i}").to_numpy().view(np.uint64) * powers(factor, position)
            ids, parents = [
                pa.Array.from_buffers(pa.binary(16), n, [None, pa.py_buffer(x.tobytes())]).cast(pa.binary())
                for x in (here, above)
            ]
            parents = pc.if_else(pa.array(position > 1), parents, pa.scalar(None, pa.binary()))
            columns = [batch.column("conv_id"), pa.array(position - 1), batch.column("words"), ids, parents]
            yield pa.RecordBatch.from_arrays(columns, ["conv_id", "depth", "words", "id", "parent"])

    return rows.mapInArrow(run, "conv_id bigint, depth bigint, words bigint, id binary, parent binary")


def ids_digest(ends: DataFrame) -> DataFrame:
    """``id, ends_sha256``: SHA-256 of each id's ``conv_id`` values, ascending and joined by commas.

    A popular end is sorted and written out by many tasks; only the digest,
    which is sequential, passes over the packed text in one stream.
    """

    def pack(batches):
        for batch in batches:
            ids = batch.column("id").to_pylist()
            convs = batch.column("conv_id").to_pylist()
            borders = [0, *[i for i in range(1, len(ids)) if ids[i] != ids[i - 1]], len(ids)]
            runs = [
                (i, min(i + PACKED, b)) for a, b in zip(borders, borders[1:]) for i in range(a, b, PACKED)
            ]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([ids[a] for a, _ in runs], pa.binary()),
                    pa.array([convs[a] for a, _ in runs], pa.int64()),
                    pa.array([",".join(map(str, convs[a:b])) for a, b in runs], pa.string()),
                ],
                ["id", "first", "packed"],
            )

    def digest(batches):
        last, state = None, None
        for batch in batches:
            done = []
            for node, packed in zip(batch.column("id").to_pylist(), batch.column("packed").to_pylist()):
                if node == last:
                    state.update(b",")
                else:
                    if state:
                        done.append((last, state.hexdigest()))
                    last, state = node, hashlib.sha256()
                state.update(packed.encode())
            yield _digests(done)
        yield _digests([(last, state.hexdigest())] if state else [])

    def _digests(done):
        return pa.RecordBatch.from_arrays(
            [pa.array([i for i, _ in done], pa.binary()), pa.array([h for _, h in done], pa.string())],
            ["id", "ends_sha256"],
        )

    packed = (
        ends.select("id", "conv_id").repartitionByRange("id", "conv_id").sortWithinPartitions("id", "conv_id")
        .mapInArrow(pack, "id binary, first bigint, packed string")
    )
    return packed.repartition("id").sortWithinPartitions("id", "first").mapInArrow(digest, "id binary, ends_sha256 string")
