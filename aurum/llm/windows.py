"""Byte windows of texts, and their code lengths by prediction by partial matching.

A window is a byte with the ``ORDER`` bytes before it, packed into an integer:
the byte itself is lowest, above it stands its context from the farthest byte
to the nearest.  So sorted windows have contexts with a common end together,
and all that is known about a context lies in one run.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aurum.llm.texts import LANGUAGES, stored

#: Bytes of context.
ORDER = 6
#: Contexts up to this length are few (at most 65,536) and known to every task; longer ones are dealt by their end.
SHARED = 2
#: Windows and distinct windows that a task holds before it passes them on.
MAX_WINDOWS = 8_000_000
#: Rows that a task codes at a time, in whole runs.
CODED_ROWS = 500_000

#: Bits for the language of a training text; one more value stands for held-out texts.
_TAG = 3
_RUN = 8 * (ORDER - SHARED) + _TAG


def windows(words: Sequence[bytes]) -> np.ndarray:
    """The window of every byte of a text, with single spaces between its words and a line feed at its end."""
    text = np.frombuffer(b"\n" * ORDER + b" ".join(words) + b"\n", np.uint8).astype(np.int64)
    size = len(text) - ORDER
    packed = text[ORDER:].copy()
    for back in range(1, ORDER + 1):
        packed |= text[ORDER - back : ORDER - back + size] << (8 * (ORDER + 1 - back))
    return packed


def total_by_key(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sums of ``n``."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], np.add.reduceat(n[order], first) if len(first) else n[:0]


def window_counts(texts: DataFrame) -> DataFrame:
    """``key, n``: windows with their text's language or held-out mark, and their occurrences.

    ``texts`` has ``body, held_out, lang``.
    """
    tags = {lang: i for i, lang in enumerate(LANGUAGES)}

    def run(batches):
        keys, n = np.empty(0, np.int64), np.empty(0, np.int64)
        waiting, size = [], 0
        for batch in batches:
            for body, out, lang in zip(batch.column(0).cast(pa.binary()), *[c.to_pylist() for c in batch.columns[1:]]):
                found = windows((body.as_py() or b"").lower().split())
                waiting.append(found << _TAG | (len(LANGUAGES) if out else tags[lang]))
                size += len(found)
                if size > MAX_WINDOWS:
                    keys, n = add(keys, n, waiting)
                    waiting, size = [], 0
                    if len(keys) > MAX_WINDOWS:
                        yield from parts(keys, n)
                        keys, n = keys[:0], n[:0]
        if waiting:
            keys, n = add(keys, n, waiting)
        yield from parts(keys, n)

    def add(keys, n, waiting):
        new, counts = np.unique(np.concatenate(waiting), return_counts=True)
        return total_by_key(np.concatenate([keys, new]), np.concatenate([n, counts]))

    def parts(keys, n):
        for i in range(0, len(keys), 100_000):
            yield pa.RecordBatch.from_arrays([pa.array(keys[i : i + 100_000]), pa.array(n[i : i + 100_000])], ["key", "n"])

    each = texts.select("body", "held_out", "lang").mapInArrow(run, "key bigint, n bigint")
    return each.groupBy("key").agg(F.sum("n").alias("n"))


def shorten(keys: np.ndarray) -> np.ndarray:
    """Windows without the farthest byte of their contexts."""
    return keys >> 16 << 8 | keys & 255


def chances(keys: np.ndarray, n: np.ndarray, order: int, known: tuple[np.ndarray, np.ndarray] | None = None) -> np.ndarray:
    """Probability of each window's byte after its ``order`` bytes of context, per model (column of ``n``).

    ``keys`` are distinct and sorted, and hold all windows of their contexts.
    Each distinct follower of a context gives half a count to the escape.
    What the escape gets is shared by the bytes that never followed, as the
    next shorter context predicts them with all followers excluded.  Windows
    with ``SHARED`` bytes of context are looked up in ``known``, if given.
    """
    if known and order == SHARED:
        return known[1][np.searchsorted(known[0], keys)]
    if order:
        short, at = np.unique(shorten(keys), return_inverse=True)
        sums = np.stack([np.bincount(at, column, len(short)) for column in n.T], axis=1)
        shorter = chances(short, sums, order - 1, known)[at]
    else:
        shorter = np.full(n.shape, 1 / 256)
    first = np.flatnonzero(np.diff(keys >> 8, prepend=-1))
    row = np.repeat(np.arange(len(first)), np.diff(first, append=len(keys)))
    seen = n > 0
    total = np.maximum(np.add.reduceat(n, first), 1)
    followers = np.add.reduceat(seen.astype(float), first)
    left = 1 - np.add.reduceat(np.where(seen, shorter, 0.0), first)
    escape = np.where(followers > 0, followers / (2 * total) / left, 1.0)
    return np.where(seen, (n - 0.5) / total[row], escape[row] * shorter)


def by_model(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct windows of tagged keys, their counts per language's training texts, and over all texts."""
    found, at = np.unique(keys >> _TAG, return_inverse=True)
    tags = len(LANGUAGES) + 1
    counts = np.bincount(at * tags + (keys & (1 << _TAG) - 1), n, len(found) * tags).reshape(-1, tags)
    return found, counts[:, :-1], counts.sum(axis=1).astype(np.int64)


def code_windows(texts: DataFrame) -> DataFrame:
    """``window, n`` and, per language, the log10 probability of every distinct window of the texts."""
    counted = stored(window_counts(texts), "window-counts")
    tag = F.col("key").bitwiseAND((1 << _TAG) - 1)
    context = F.shiftright("key", _RUN + 8)
    byte = F.shiftright("key", _TAG).bitwiseAND(255)
    short = F.shiftleft(F.shiftleft(context, 8).bitwiseOR(byte), _TAG).bitwiseOR(tag)
    table = counted.groupBy(short.alias("key")).agg(F.sum("n").alias("n")).toArrow()
    known = None
    if table.num_rows:
        keys, n, _ = by_model(table["key"].to_numpy(), table["n"].to_numpy())
        known = keys, chances(keys, n, SHARED)
    shared = texts.sparkSession.sparkContext.broadcast(known)
    names = ["window", "n", *LANGUAGES]

    def run(batches):
        waiting, size, enough = [], 0, CODED_ROWS
        for batch in batches:
            waiting.append(batch)
            size += batch.num_rows
            if size >= enough:
                keys, n = joined(waiting)
                whole = int(np.searchsorted(keys, keys[-1] >> _RUN << _RUN))
                if whole:
                    yield from coded(keys[:whole], n[:whole])
                rest = pa.RecordBatch.from_arrays([pa.array(keys[whole:]), pa.array(n[whole:])], ["key", "n"])
                waiting, size = [rest], len(rest)
                enough = max(CODED_ROWS, 2 * size)
        if waiting:
            yield from coded(*joined(waiting))

    def joined(waiting):
        return tuple(np.concatenate([b.column(i).to_numpy() for b in waiting]) for i in range(2))

    def coded(keys, n):
        found, counts, total = by_model(keys, n)
        codes = np.log10(chances(found, counts, ORDER, shared.value)).astype(np.float32) if len(found) else counts
        for i in range(0, len(found), 100_000):
            part = slice(i, i + 100_000)
            yield pa.RecordBatch.from_arrays([pa.array(found[part]), pa.array(total[part]), *map(pa.array, codes[part].T.copy())], names)

    dealt = counted.repartition(F.shiftright("key", _RUN)).sortWithinPartitions("key")
    schema = ", ".join(["window bigint", "n bigint", *[f"{x} float" for x in LANGUAGES]])
    return stored(dealt.mapInArrow(run, schema), "window-codes")
