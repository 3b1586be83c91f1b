"""Passages that repeat within or across texts, found with a sparse suffix array.

Only suffixes that start at content-selected positions are kept: the word
sequences with the smallest hash in each window (minimisers).  Equal
passages select equal positions, so any repeated passage of ``MIN_WORDS``
has a kept suffix in each copy.  Suffixes whose first words occur once are
dropped early; the rest is range-sorted over the cluster, neighbours are
compared, and matches are extended to the right and to the left.  A shorter
repeat can part two copies in suffix order, so a second order, by the words
before the selected ones, brings copies with the longest common past together.

Suffixes are compared by 32-bit hashes of their words; A-Z count as lower
case and the kind of white space does not matter.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aurum.llm.texts import annotate, stored

#: Shortest reported passage, and the words hashed to select suffixes.
MIN_WORDS = 50
SEED_WORDS = 12
#: Words compared to the left of a suffix: a passage's first suffix starts within them.
LEFT_WORDS = MIN_WORDS - SEED_WORDS
#: Suffixes per Arrow batch.
_BATCH = 20_000

_hash = partial(xxhash.xxh3_64_intdigest, seed=11)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(text: bytes) -> np.ndarray:
    return np.fromiter(map(_hash, text.lower().split()), np.uint64)


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours, by doubling."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def seeds(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Selected positions and the hashes of the ``SEED_WORDS`` words from there."""
    n = len(words) - SEED_WORDS + 1
    width = LEFT_WORDS + 1
    if n < width:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    mixed = np.zeros(n, np.uint64)
    for i in range(SEED_WORDS):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * _FACTOR + words[i : i + n]
    mixed ^= mixed >> np.uint64(32)
    lowest = _lowest(mixed, width)
    ends = np.zeros(width - 1, np.uint64)
    highest = ~_lowest(~np.concatenate([ends, lowest, ends]), width)
    at = np.flatnonzero(highest == mixed)
    key = mixed[at]
    # In runs of one repeated sequence every position is lowest: keep a few per window.
    run = np.concatenate([[True], (key[1:] != key[:-1]) | (np.diff(at) >= width)])
    first = at[np.flatnonzero(run)[np.cumsum(run) - 1]]
    cell = (at - first) // (width // 2)
    keep = run | np.concatenate([[True], np.diff(cell) != 0])
    return at[keep], key[keep]


def _select(text: bytes) -> tuple[list[int], list[int]]:
    at, key = seeds(word_hashes(text))
    return at.tolist(), key.view(np.int64).tolist()


def _contexts(batches):
    """Kept suffixes with the hashes of the words from there on and, backwards, before it."""
    for batch in batches:
        rows, at, right, left = [], [], [], []
        for row, text, places in zip(*[batch.column(i) for i in range(3)]):
            words = (word_hashes(text.as_py()) | np.uint64(1)).astype(">u4")
            padded = np.concatenate([np.zeros(LEFT_WORDS, ">u4"), words, np.zeros(MIN_WORDS, ">u4")])
            for p in places.as_py():
                rows.append(row.as_py())
                at.append(p)
                middle = p + LEFT_WORDS
                right.append(padded[middle : middle + MIN_WORDS].tobytes())
                left.append(padded[p:middle][::-1].tobytes())
            if len(rows) >= _BATCH:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (rows, at, right, left)], ["row", "at", "right", "left"])
                rows, at, right, left = [], [], [], []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (rows, at, right, left)], ["row", "at", "right", "left"])


_SUFFIX = "row bigint, at bigint, right binary, left binary"


def _common(a: np.ndarray) -> np.ndarray:
    """Length of the common beginning of each row of ``a`` and the next; zeros match nothing."""
    same = (a[1:] == a[:-1]) & (a[1:] != 0)
    return np.where(same.all(axis=1), a.shape[1], same.argmin(axis=1))


def _matches(batches):
    """Compare sorted neighbours; the first and last suffix are passed on for the next partitions' sake."""
    names = ["row", "first", "end", "at", "right", "left"]
    before = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch] if before is None else [before, batch]).combine_chunks()
        if before is None:
            yield _border(table.slice(0, 1), names)
        before = batch.slice(batch.num_rows - 1)
        if table.num_rows < 2:
            continue
        right, left = (
            np.frombuffer(b"".join(table[c].to_pylist()), ">u4").reshape(table.num_rows, -1) for c in ("right", "left")
        )
        after, ahead = _common(right), _common(left)
        hit = np.flatnonzero(after + ahead >= MIN_WORDS)
        row, at = table["row"].to_numpy(), table["at"].to_numpy()
        both = np.concatenate([hit, hit + 1])
        first = at[both] - np.tile(ahead[hit], 2)
        end = at[both] + np.tile(after[hit], 2)
        none = pa.nulls(len(both), pa.binary())
        yield pa.RecordBatch.from_arrays(
            [pa.array(row[both]), pa.array(first), pa.array(end), pa.nulls(len(both), pa.int64()), none, none], names
        )
    if before is not None:
        yield _border(pa.Table.from_batches([before]), names)


def _border(one: pa.Table, names: list[str]) -> pa.RecordBatch:
    blank = pa.nulls(1, pa.int64())
    columns = [one[c].combine_chunks() for c in ("row", "at", "right", "left")]
    return pa.RecordBatch.from_arrays([columns[0], blank, blank, *columns[1:]], names)


_MATCH = "row bigint, first bigint, end bigint, at bigint, right binary, left binary"


def _compared(suffixes: DataFrame, order: list) -> DataFrame:
    """``row, first, end`` of the passages that neighbours in this order share."""
    found = stored(
        suffixes.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_matches, _MATCH), "passage-matches"
    )
    # Two suffixes per partition: neighbours that the partitions' borders parted.
    borders = found.where("right is not null").select("row", "at", "right", "left")
    parted = borders.coalesce(1).sortWithinPartitions(*order).mapInArrow(_matches, _MATCH)
    return found.unionByName(parted).where("first is not null").select("row", "first", "end")


def join_spans(spans: list[tuple[int, int]]) -> list[int]:
    """Overlapping or touching passages joined, as first, end, first, end..."""
    out: list[int] = []
    for first, end in sorted(spans):
        if out and first <= out[-1]:
            out[-1] = max(out[-1], end)
        else:
            out += [first, end]
    return out


@F.udf(T.ArrayType(T.LongType()), useArrow=True)
def _joined(firsts: list[int], ends: list[int]) -> list[int]:
    return join_spans(list(zip(firsts, ends)))


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per text with a repeated passage: ``id_col, passages, n_repeated``.

    ``passages`` holds disjoint word ranges (first, end, first, end...; ends
    exclusive) whose words occur in another place too, in passages of
    ``MIN_WORDS`` or more; ``n_repeated`` counts those words.  Every copy is
    reported.  A word or phrase said over and over in one place counts where
    its copies are long enough to be told apart, not where a short run only
    repeats itself one step further.  Rows equal in id and text count as one text; NULL and short
    texts repeat nothing.
    """
    texts = docs.where(F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(text_col).alias("body"), F.xxhash64(id_col, text_col).alias("row")
    )
    picked = annotate(texts, "body", _select, [("at", "array<bigint>"), ("key", "array<bigint>")], ["row"])
    places = stored(
        picked.select("row", F.explode(F.arrays_zip("at", "key")).alias("s")).select("row", "s.at", "s.key"), "suffixes"
    )
    place = F.struct("row", "at")
    repeated = places.groupBy("key").agg(F.min(place).alias("a"), F.max(place).alias("b")).where("a != b").select("key")
    wanted = places.join(repeated, "key").groupBy("row").agg(F.collect_set("at").alias("places"))
    suffixes = stored(
        texts.dropDuplicates(["row"])
        .join(wanted, "row")
        .select("row", F.col("body").cast("binary"), "places")
        .mapInArrow(_contexts, _SUFFIX),
        "suffix-contexts",
    )
    seed = F.substring("right", 1, 4 * SEED_WORDS)
    spans = _compared(suffixes, ["right", "left", "row", "at"]).unionByName(
        _compared(suffixes, [seed, "left", "right", "row", "at"])
    )
    by_row = (
        spans.groupBy("row", "first").agg(F.max("end").alias("end"))
        .groupBy("row").agg(F.collect_list("first").alias("firsts"), F.collect_list("end").alias("ends"))
    )
    joined = by_row.select("row", _joined("firsts", "ends").alias("passages"))
    return (
        texts.select("id", "row").distinct()
        .join(joined, "row")
        .select(
            F.col("id").alias(id_col),
            "passages",
            F.aggregate("passages", F.lit(0).cast("bigint"), lambda a, x: x - a).alias("n_repeated"),
        )
    )
