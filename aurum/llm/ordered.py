"""Positions and prefix hashes of rows that form sequences, however long a sequence is.

Rows are range-sorted over all partitions, each partition works on its own
stretch, and one row per partition tells how far a sequence that goes on in
the next one has come.  So a sequence is never held by one task.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from aurum.llm.texts import stored

#: Odd factors of the polynomial hashes, one for each hashed column.
FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def powers(factor: int, exponents: np.ndarray) -> np.ndarray:
    """``factor ** exponents`` modulo 2^64."""
    out = np.ones(len(exponents), np.uint64)
    left, square = exponents.astype(np.uint64), factor
    while left.any():
        out *= np.where(left & np.uint64(1), np.uint64(square), np.uint64(1))
        left >>= np.uint64(1)
        square = square * square % 2**64
    return out


def in_sequence(
    rows: DataFrame, group: str, order: Sequence[Column], hashed: Sequence[str] = ()
) -> DataFrame:
    """``rows`` with ``position`` (from 1) in their group, and a prefix hash for each ``hashed`` column.

    ``group`` is an integer column without NULL.  The i-th hashed column ``x``
    (bigint) gives ``prefix_i``: the sum of ``x * FACTORS[i] ** position`` over
    the group's rows up to this one, modulo 2^64.  Rows that ``order`` does
    not tell apart are numbered in any order.
    """
    names = ["position", *[f"prefix_{i}" for i in range(len(hashed))]]
    at = [rows.columns.index(c) for c in (group, *hashed)]
    columns_in = rows.columns
    width = len(columns_in)
    schema = StructType(rows.schema.fields + [StructField(n, LongType()) for n in ["part", *names]])

    def run(batches):
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        last, carry = None, [0] * len(names)
        for batch in batches:
            if not batch.num_rows:
                continue
            ids = batch.column(at[0]).to_numpy()
            starts = np.flatnonzero(np.concatenate([[last is None or ids[0] != last], ids[1:] != ids[:-1]]))
            goes_on = not len(starts) or starts[0] != 0
            heads = np.concatenate([[0], starts]) if goes_on else starts
            head = np.repeat(heads, np.diff(np.append(heads, len(ids))))
            position = np.arange(len(ids)) - head + 1
            first = len(ids) if not len(starts) else starts[0]
            if goes_on:
                position[:first] += carry[0]
            sums = [position.astype(np.int64)]
            for i, column in enumerate(at[1:]):
                terms = batch.column(column).to_numpy().view(np.uint64) * powers(FACTORS[i], position)
                total = np.cumsum(terms, dtype=np.uint64)
                prefix = total - (total - terms)[head]
                if goes_on:
                    prefix[:first] += np.uint64(carry[i + 1])
                sums.append(prefix.view(np.int64))
            last, carry = ids[-1], [s[-1] if k == 0 else s.view(np.uint64)[-1] for k, s in enumerate(sums)]
            made = [pa.array(np.full(len(ids), part, np.int64)), *[pa.array(s) for s in sums]]
            yield pa.RecordBatch.from_arrays(batch.columns + made, columns_in + ["part", *names])

    ordered = rows.repartitionByRange(F.col(group), *order).sortWithinPartitions(group, *order)
    local = stored(ordered.mapInArrow(run, schema), "sequences")
    before = _carried(local, group, names)

    def settle(batches):
        for batch in batches:
            columns = batch.columns
            ids, parts = columns[at[0]].to_numpy(), columns[width].to_numpy()
            sums = [c.to_numpy().copy() for c in columns[width + 1 :]]
            for part in np.unique(parts):
                if part in before:
                    same, count, prefixes = before[part]
                    rows_ = np.flatnonzero((parts == part) & (ids == same))
                    sums[0][rows_] += count
                    for i, prefix in enumerate(prefixes):
                        values = sums[i + 1].view(np.uint64)
                        shift = np.uint64(pow(FACTORS[i], count, 2**64))
                        values[rows_] = values[rows_] * shift + np.uint64(prefix)
            yield pa.RecordBatch.from_arrays(columns[:width] + [pa.array(s) for s in sums], columns_in + names)

    return local.mapInArrow(settle, StructType([f for f in schema.fields if f.name != "part"]))


def _carried(local: DataFrame, group: str, names: list[str]) -> dict[int, tuple[int, int, list[int]]]:
    """Per partition that goes on with a sequence: the group, and its count and hashes so far."""
    ends = local.groupBy("part").agg(F.max(F.struct(group, *names)).alias("end")).orderBy("part").collect()
    before: dict[int, tuple[int, int, list[int]]] = {}
    for row, following in zip(ends, ends[1:]):
        same, count, *prefixes = row["end"]
        prefixes = [p % 2**64 for p in prefixes]
        if row["part"] in before and before[row["part"]][0] == same:
            _, earlier, sums = before[row["part"]]
            prefixes = [(p * pow(f, earlier, 2**64) + s) % 2**64 for p, f, s in zip(prefixes, FACTORS, sums)]
            count += earlier
        before[following["part"]] = (same, count, prefixes)
    return before
