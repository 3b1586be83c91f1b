"""Counting which byte follows which context, for character models over many short strings.

A string starts after a space and ends with one, so a model knows where
strings begin and end; the empty string is a single line feed.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aurum.llm.texts import most_frequent, stored

#: Distinct keys that a task counts in memory before it passes them on.
MAX_COUNTED = 300_000


def symbols(string: bytes) -> bytes:
    return string + b" " if string else b"\n"


def context_counts(strings: DataFrame, order: int) -> DataFrame:
    """``model, context, next, n`` for contexts of up to ``order`` bytes.

    ``strings`` has the columns ``model`` (string), ``string`` (binary) and
    ``n`` (bigint, its number of occurrences).  Tasks count only each
    position's longest context; the shorter ones are sums over those.
    """

    def run(batches):
        seen: Counter = Counter()
        for batch in batches:
            for model, string, n in zip(*[c.to_pylist() for c in batch.columns]):
                line = b" " + symbols(string)
                for end in range(2, len(line) + 1):
                    seen[model, line[max(0, end - order - 1) : end]] += n
            if len(seen) > MAX_COUNTED:
                yield counted(seen)
                seen = Counter()
        yield counted(seen)

    def counted(seen: Counter) -> pa.RecordBatch:
        columns = [
            pa.array([m for m, _ in seen], pa.string()),
            pa.array([k for _, k in seen], pa.binary()),
            pa.array(list(seen.values()), pa.int64()),
        ]
        return pa.RecordBatch.from_arrays(columns, ["model", "key", "n"])

    longest = (
        strings.select("model", "string", "n")
        .mapInArrow(run, "model string, key binary, n bigint")
        .groupBy("model", "key")
        .agg(F.sum("n").alias("n"))
    )
    size = F.octet_length("key")
    return (
        longest.withColumn("skip", F.explode(F.sequence(F.lit(1), size)))
        .select(
            "model",
            F.substring(F.col("key"), F.col("skip"), size - F.col("skip")).alias("context"),
            F.conv(F.hex(F.substring(F.col("key"), size, F.lit(1))), 16, 10).cast("int").alias("next"),
            "n",
        )
        .groupBy("model", "context", "next")
        .agg(F.sum("n").alias("n"))
    )


def exclude(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Prediction by partial matching, for one context per row.

    Each distinct follower gives half a count to the escape.  What the escape
    gets is shared by the bytes that never followed, as the next shorter
    context predicts them with all followers excluded.
    """
    total = counts.sum(axis=1, keepdims=True)
    seen = counts > 0
    left = np.where(seen, 0.0, shorter)
    mass = left.sum(axis=1, keepdims=True)
    escape = np.where(mass > 0, seen.sum(axis=1, keepdims=True) / (2 * total), 0.0)
    known = np.where(mass > 0, (counts - 0.5) / total, counts / total)
    return np.where(seen, known, escape * left / np.where(mass > 0, mass, 1.0))


def interpolate(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Witten-Bell smoothing: the next shorter context weighs as much as there are distinct followers."""
    distinct = (counts > 0).sum(axis=1, keepdims=True)
    return (counts + distinct * shorter) / (counts.sum(axis=1, keepdims=True) + distinct)


Smoothing = Callable[[np.ndarray, np.ndarray], np.ndarray]


class ContextTrie:
    """Byte contexts as states: the state is always the longest known context of what was read.

    ``step[state, byte]`` is the next state and ``code[state, byte]`` the
    log10 probability of the byte; bytes never seen share one column.  Rows
    are filled from short to long contexts, each from its longest proper
    suffix, which is at least as frequent and therefore known.
    """

    def __init__(self, contexts: Sequence[bytes], row: np.ndarray, byte: np.ndarray, n: np.ndarray, smooth: Smoothing) -> None:
        rank = sorted(range(len(contexts)), key=lambda i: (len(contexts[i]), contexts[i]))
        names = [contexts[i] for i in rank]
        state = {c: i for i, c in enumerate(names)}
        used = np.unique(np.concatenate([byte, [10, 32]]))
        self.column = np.full(256, len(used), np.int64)
        self.column[used] = np.arange(len(used))
        width, unseen = len(used) + 1, 256 - len(used)
        place = np.empty(len(rank), np.int64)
        place[rank] = np.arange(len(rank))
        row, column = place[row], self.column[byte]
        by_row = np.argsort(row, kind="stable")
        row, column, n = row[by_row], column[by_row], n[by_row]

        self.step = np.zeros((max(1, len(names)), width), np.int32)
        chance = np.full((max(1, len(names)), width), 1 / 256, np.float32)
        chance[:, -1] = unseen / 256
        suffix = np.array([state.get(c[1:], 0) for c in names], np.int64)
        parent = np.array([state.get(c[:-1], -1) if c else -1 for c in names], np.int64)
        last = np.array([self.column[c[-1]] if c else 0 for c in names], np.int64)
        depth = np.array([len(c) for c in names], np.int64)
        children = np.argsort(parent, kind="stable")
        for length in range(int(depth.max(initial=-1)) + 1):
            begin, end = np.searchsorted(depth, [length, length + 1])
            for lo in range(begin, end, 4096):
                hi = min(end, lo + 4096)
                a, b = np.searchsorted(row, [lo, hi])
                counts = np.zeros((hi - lo, width))
                counts[row[a:b] - lo, column[a:b]] = n[a:b]
                chance[lo:hi] = smooth(counts, chance[suffix[lo:hi]])
                if length:
                    self.step[lo:hi] = self.step[suffix[lo:hi]]
                a, b = np.searchsorted(parent, [lo, hi], sorter=children)
                own = children[a:b]
                self.step[parent[own], last[own]] = own
        with np.errstate(divide="ignore"):
            self.code = np.log10(chance)
            self.code[:, -1] -= np.log10(max(unseen, 1))
        self.start = int(self.step[0, self.column[32]])

    def score(self, strings: Sequence[bytes]) -> np.ndarray:
        """log10 probability of each string with its end, given its start."""
        lines = [symbols(s) for s in strings]
        size = np.fromiter(map(len, lines), np.int64, len(lines))
        text = self.column[np.frombuffer(b"".join(lines), np.uint8)]
        longest = np.argsort(-size, kind="stable")
        at = (np.cumsum(size) - size)[longest]
        ends = -size[longest]
        state = np.full(len(lines), self.start, np.int64)
        total = np.zeros(len(lines))
        for i in range(-int(ends.min(initial=0))):
            active = int(np.searchsorted(ends, -i))
            byte = text[at[:active] + i]
            total[:active] += self.code[state[:active], byte]
            state[:active] = self.step[state[:active], byte]
        out = np.empty(len(lines))
        out[longest] = total
        return out


#: What a task needs to build one trie: contexts, and for each follower its row, byte and count.
Model = tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]


def frequent_contexts(counts: DataFrame, max_contexts: int) -> dict[str, Model]:
    """The models on the driver, with their most frequent contexts.

    Memory is bounded by ``max_contexts`` over all models, each with at most
    256 following bytes; ties go to shorter contexts, then by their order.
    """
    grouped = (
        counts.groupBy("model", "context")
        .agg(F.sum("n").alias("total"), F.collect_list(F.struct("next", "n")).alias("after"))
        .select("model", "context", "total", "after.next", "after.n")
    )
    ties = F.octet_length("context"), "model", "context"
    table = most_frequent(stored(grouped, "contexts"), "total", max_contexts, *ties).toArrow().combine_chunks()
    models: dict[str, Model] = {}
    for name in table["model"].unique().to_pylist():
        own = table.filter(pc.equal(table["model"], name)).combine_chunks()
        size = pc.list_value_length(own["next"]).to_numpy()
        follower = (pc.list_flatten(own[c]).to_numpy() for c in ("next", "n"))
        models[name] = (own["context"].to_pylist(), np.repeat(np.arange(len(size)), size), *follower)
    return models


def code_strings(
    df: DataFrame, string_col: str, models: Sequence[Model | None], smooth: Smoothing, codes_col: str, keep: Sequence[str]
) -> DataFrame:
    """The ``keep`` columns and the log10 probabilities of ``string_col``, one per model.

    A missing model gives every byte the same chance; a NULL string counts as empty.
    """
    shared = df.sparkSession.sparkContext.broadcast(list(models))
    source = df.select(*[F.col(c).alias(f"c{i}") for i, c in enumerate(keep)], F.col(string_col).cast("binary").alias("string"))

    def run(batches):
        none = np.empty(0, np.int64)
        tries = [ContextTrie(*(m or ([], none, none, none)), smooth) for m in shared.value]
        for batch in batches:
            strings = [s or b"" for s in batch.column(len(keep)).to_pylist()]
            codes = np.stack([t.score(strings) for t in tries], axis=1)
            offsets = np.arange(len(strings) + 1, dtype=np.int32) * len(tries)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(codes.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], lists], [*batch.schema.names[:-1], "codes"])

    schema = ", ".join([*(f"c{i} {source.schema[i].dataType.simpleString()}" for i in range(len(keep))), "codes array<double>"])
    return source.mapInArrow(run, schema).toDF(*keep, codes_col)
