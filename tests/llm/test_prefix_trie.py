"""The tree of shared beginnings equals one built in memory."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from aurum.llm.prefix_trie import prefix_trie
from aurum.llm.tree_totals import subtree_totals

SCHEMA = "conv_id long, turn int, role string, text string, position string, key_0 double"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_trie(rows, more=()):
    convs = {c: [] for c in more}
    for conv, turn, role, text in rows:
        if conv is not None:
            convs.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple((r, t) for _, _, r, t in sorted(turns)) for c, turns in convs.items()}
    members = {}
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members.setdefault(path[:d], []).append(c)
    out = []
    for node, ids in members.items():
        below = [m for m in members if m[: len(node)] == node]
        children = [m for m in below if len(m) == len(node) + 1]
        leaves = [m for m in below if not any(len(x) == len(m) + 1 and x[: len(m)] == m for x in below)]
        saved = sum((len(members[m]) - 1) * len(m[-1][1].encode().split()) for m in below if m)
        ends = ",".join(str(c) for c in sorted(ids) if len(paths[c]) == len(node))
        out.append((
            min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children), len(leaves), saved,
            hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(out, key=repr)


def trie(spark, rows, more=None):
    df = spark.createDataFrame([(*r, "x", 0.5) for r in rows], SCHEMA).repartition(5)
    extra = None if more is None else spark.createDataFrame([(c,) for c in more], "conv_id long")
    return sorted(map(tuple, prefix_trie(df, extra).select(*COLUMNS).collect()), key=repr)


def test_tree_equals_one_built_in_memory(spark):
    # Made-up chat turns.
    rng = random.Random(3)
    texts = ["hello there", "hello  there", "", None, "a b c\td", "Tell me\nmore", "no", "é 😀"]
    rows = []
    for conv in range(-3, 60):
        for turn in range(rng.choice([1, 2, 3, 5])):
            rows.append((conv, turn, rng.choice(["user", "bot"] if turn % 3 == 2 else ["user"]), texts[min(rng.randrange(12), 7) if turn else conv % 2]))
    rows += [(7, None, None, None), (7, None, "user", "first"), (8, 0, *rows[-1][2:]), (None, 1, "user", "nobody's")]
    rows += rows[:4]
    assert trie(spark, rows) == plain_trie(rows)
    conversations = sorted({r[0] for r in rows if r[0] is not None} | {900, 901})
    assert trie(spark, rows, conversations) == plain_trie(rows, conversations)


def test_one_long_conversation_and_many_copies(spark):
    rows = [(1, t, "user", f"w{t}") for t in range(400)] + [(c, t, "user", f"w{t}") for c in range(2, 150) for t in range(2)]
    got = {(r[0], r[1]): r for r in trie(spark, rows)}
    assert len(got) == 401
    ends = ",".join(map(str, range(2, 150)))
    assert got[1, 2][3:] == (149, 1, 1, 148, hashlib.sha256(ends.encode()).hexdigest())
    assert got[1, 0][3:7] == (149, 1, 1, 296)


def test_empty_table(spark):
    assert trie(spark, []) == []


@pytest.mark.parametrize("shape, few_nodes", [("chain", 20), ("star", 0), ("random", 0), ("random", 1_000)])
def test_totals_of_any_tree(spark, shape, few_nodes):
    rng = random.Random(1)
    above = {"chain": lambda i: i - 1, "star": lambda i: 0, "random": lambda i: rng.randrange(i)}[shape]
    parent = {i: above(i) if i else None for i in range(300)}
    total = {i: i * i for i in parent}
    for i in sorted(parent, reverse=True):
        if parent[i] is not None:
            total[parent[i]] += total[i]
    children = [list(parent.values()).count(i) for i in parent]
    nodes = spark.createDataFrame([(i, parent[i], children[i]) for i in parent], "id long, parent long, children long")
    got = subtree_totals(nodes.withColumn("x", F.col("id") * F.col("id")), ["x"], few_nodes).collect()
    assert len(got) == 300 and {r["id"]: r["x"] for r in got} == total
