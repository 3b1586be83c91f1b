"""Exact search for the vectors with the highest inner products, over an impact-ordered index.

Components are whole numbers after scaling.  The index holds blocks of
vectors; a block's postings (vector, component, value) are ordered by
falling impact, the power of two below the value's size.  A search adds up
scores segment by segment, for a block of queries at a time, and bounds what
the segments left can still change.  It stops when that proves that only few
vectors of the block can be among a query's best, and scores those exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aurum.llm.texts import stored

#: Components are multiplied by this and rounded down.
SCALE = 256
#: Vectors and queries that are searched together.
BLOCK, QUERY_BLOCK = 4_096, 512
#: A search stops adding up when at most this share of a block's vectors is still possible.
POSSIBLE = 0.02
#: Relative rounding error allowed for sums of products.
ROUNDING = 1e-12
#: Pairs that are scored exactly at a time.
RESCORED = 100_000


def _blocks(vectors: DataFrame, id_col: str, vector_col: str, scale: int, size: int, copies: int | None):
    """``ids, width, at, value``: vectors in blocks, with their non-zero values in order of impact.

    ``at`` is the value's place in the block's matrix, row by row.  With
    ``copies``, only as many of a block's equal vectors are kept, those with
    the smallest ids.  Vectors that are NULL, or hold a component that is NULL
    or not finite, are left out, as are rows without an id.
    """

    def run(batches):
        ids, rows, held = [], [], 0
        for batch in batches:
            lists = batch.column(1)
            values = np.floor(lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale).astype(np.int64)
            lengths = np.diff(lists.offsets.to_numpy())
            width = int(lengths.max(initial=0))
            matrix = np.zeros((len(lengths), width), np.int64)
            matrix[np.arange(width) < lengths[:, None]] = values
            ids.append(batch.column(0).to_numpy())
            rows.append(matrix)
            held += len(lengths)
            while held >= size:
                ids, rows, held = yield from cut(ids, rows, size)
        while held:
            ids, rows, held = yield from cut(ids, rows, size)

    def cut(ids: list, rows: list, size: int):
        """Pass on one block and return what is left."""
        width = max(r.shape[1] for r in rows)
        ids, rows = np.concatenate(ids), np.vstack([np.pad(r, ((0, 0), (0, width - r.shape[1]))) for r in rows])
        yield packed(ids[:size], rows[:size])
        return [ids[size:]], [rows[size:]], len(ids[size:])

    def packed(ids: np.ndarray, rows: np.ndarray) -> pa.RecordBatch:
        if copies is not None and rows.shape[1]:
            _, same = np.unique(rows, axis=0, return_inverse=True)
            same = same.reshape(-1)
            order = np.lexsort((ids, same))
            starts = np.flatnonzero(np.concatenate([[True], np.diff(same[order]) != 0]))
            place = np.arange(len(order)) - np.repeat(starts, np.diff(np.append(starts, len(order))))
            chosen = np.sort(order[place < copies])
            ids, rows = ids[chosen], rows[chosen]
        at = np.flatnonzero(rows)
        values = rows.reshape(-1)[at]
        order = np.argsort(-np.frexp(np.abs(values).astype(np.float64))[1], kind="stable")
        return pa.RecordBatch.from_arrays(
            [
                pa.array([ids.astype(np.int64)], pa.list_(pa.int64())),
                pa.array([rows.shape[1]], pa.int32()),
                pa.array([at[order].astype(np.int32)], pa.list_(pa.int32())),
                pa.array([values[order]], pa.list_(pa.int64())),
            ],
            ["ids", "width", "at", "value"],
        )

    finite = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col(id_col).isNotNull() & finite)
    return usable.select(F.col(id_col).cast("bigint"), F.col(vector_col).cast("array<double>")).mapInArrow(
        run, "ids array<bigint>, width int, at array<int>, value array<bigint>"
    )


class _Block:
    """One block of the index, ready to be searched."""

    def __init__(self, ids: np.ndarray, width: int, at: np.ndarray, value: np.ndarray):
        self.ids, self.at, self.value = ids, at, value
        self.rows = np.zeros((len(ids), width), np.int64)
        self.rows.reshape(-1)[at] = value
        level = np.frexp(np.abs(value).astype(np.float64))[1]
        self.borders = [*np.flatnonzero(np.diff(level, prepend=level[:1] + 1)), len(value)]
        self.distinct = len(np.unique(ids)) == len(ids)

    def search(self, ids: np.ndarray, queries: np.ndarray, least: np.ndarray, k: int):
        """``query, row`` of all pairs that can be among a query's ``k`` best; ``least`` is the score to reach."""
        weights, norms = queries.astype(np.float64), np.sqrt((queries.astype(np.float64) ** 2).sum(axis=1))
        scores = np.zeros((len(ids), len(self.ids)))
        scores[ids[:, None] == self.ids] = -np.inf
        squares = (self.rows.astype(np.float64) ** 2).sum(axis=1)
        left, whole = squares.copy(), squares.sum()
        segment = np.zeros(self.rows.shape)
        for start, end in zip(self.borders, self.borders[1:]):
            segment[:] = 0
            segment.reshape(-1)[self.at[start:end]] = self.value[start:end]
            scores += weights @ segment.T
            left -= (segment**2).sum(axis=1)
            if left.sum() * 8 > whole and end < len(self.value):
                continue
            possible = self._possible(scores, norms, left, squares, least, k)
            if possible.mean() <= POSSIBLE:
                return np.nonzero(possible)
        return np.nonzero(self._possible(scores, norms, left, squares, least, k))

    def _possible(self, scores, norms, left, squares, least, k):
        """Which scores can still reach ``least`` and the block's own ``k`` surely best."""
        change = norms[:, None] * (np.sqrt(np.maximum(left, 0)) + ROUNDING * np.sqrt(squares))
        if self.distinct and len(self.ids) >= k:
            least = np.maximum(least, np.partition(scores - change, -k, axis=1)[:, -k])
        return (scores + change >= least[:, None]) & (scores > -np.inf)


class _Best:
    """The best matches found so far for a block of queries."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int):
        self.ids, self.queries, self.k = ids, queries, k
        self.query, self.match, self.score = (np.empty(0, np.int64) for _ in range(3))

    def least(self) -> np.ndarray:
        """The score that a new match must reach, per query."""
        full = np.bincount(self.query, minlength=len(self.ids)) >= self.k
        lowest = np.full(len(self.ids), np.inf)
        np.minimum.at(lowest, self.query, self.score)
        return np.where(full, lowest, -np.inf)

    def search(self, block: _Block) -> None:
        width = min(self.queries.shape[1], block.rows.shape[1])
        queries = np.pad(self.queries[:, :width], ((0, 0), (0, block.rows.shape[1] - width)))
        query, row = block.search(self.ids, queries, self.least(), self.k)
        score = [
            np.einsum("ij,ij->i", queries[query[i : i + RESCORED]], block.rows[row[i : i + RESCORED]])
            for i in range(0, len(query), RESCORED)
        ]
        query = np.concatenate([self.query, query])
        match = np.concatenate([self.match, block.ids[row]])
        score = np.concatenate([self.score, *score])
        # An id counts once, with its best score.
        order = np.lexsort((-score, match, query))
        new = (np.diff(query[order], prepend=-1) != 0) | np.concatenate([[True], np.diff(match[order]) != 0])[: len(order)]
        order = order[new]
        order = order[np.lexsort((match[order], -score[order], query[order]))]
        starts = np.searchsorted(query[order], np.arange(len(self.ids)))
        order = order[np.arange(len(order)) - starts[query[order]] < self.k]
        self.query, self.match, self.score = query[order], match[order], score[order]


def top_matches(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    scale: int = SCALE,
) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` vectors with the highest inner products.

    ``queries`` has the columns of ``vectors``.  A query never matches its own
    id.  Ties go to the smaller id; a query with fewer candidates gets all.
    Vectors that are NULL, or hold a component that is NULL or not finite,
    take no part.  Shorter vectors count as filled up with zeros.  If an id
    occurs in several rows, its best score counts.  Scores must fit a long.
    """
    # Of equal vectors only the first k, and one more for a query among them, can be a result.
    index = stored(_blocks(vectors, id_col, vector_col, scale, BLOCK, k + 1), "vector-index")
    asked = stored(_blocks(queries, id_col, vector_col, scale, QUERY_BLOCK, None), "vector-queries")

    def run(batches):
        best: dict[bytes, _Best] = {}
        last, block = None, None
        for batch in batches:
            columns = [batch.column(i) for i in range(8)]
            for i in range(batch.num_rows):
                ids, at, value, q_ids, q_at, q_value = [
                    columns[c][i].values.to_numpy() for c in (0, 2, 3, 4, 6, 7)
                ]
                if last != ids.tobytes():
                    last, block = ids.tobytes(), _Block(ids, columns[1][i].as_py(), at, value)
                name = q_ids.tobytes()
                if name not in best:
                    rows = np.zeros((len(q_ids), columns[5][i].as_py()), np.int64)
                    rows.reshape(-1)[q_at] = q_value
                    best[name] = _Best(q_ids, rows, k)
                best[name].search(block)
        for found in best.values():
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.ids[found.query]), pa.array(found.match), pa.array(found.score)],
                ["query_id", "vec_id", "score"],
            )

    # Every block of queries meets every block of the index; Spark broadcasts the smaller side if it is small.
    found = index.crossJoin(asked.toDF("q_ids", "q_width", "q_at", "q_value")).mapInArrow(run, "query_id bigint, vec_id bigint, score bigint")
    once = found.repartition("query_id").groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return once.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
