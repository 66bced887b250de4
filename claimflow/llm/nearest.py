"""Exact top-k search by inner product with the threshold algorithm."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_EXACT = float(1 << 53)


class SortedLists:
    """A block of vectors with, for each dimension, its rows in ascending order of the component."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, vectors = ids[order], vectors[order]
        # Whole numbers this small are exact in single precision, also when multiplied and summed.
        bound = float(np.abs(vectors).max(initial=0)) ** 2 * vectors.shape[1]
        self.vectors = vectors.astype(np.float32 if bound < 1 << 24 else np.float64 if bound < _EXACT else object)
        self.order = np.argsort(vectors, axis=0, kind="stable")
        self.lists = np.take_along_axis(self.vectors, self.order, axis=0)

    def best(self, query: np.ndarray, own_id: int, k: int, depth: int = 64) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best rows, ties to the smaller id.

        Goes down all lists together, from the end that raises the score. Rows
        met on the way are scored. No row below can score more than the
        components at this depth would together, so the search stops when that
        is less than the k-th best score.
        """
        count = len(self.ids)
        query = query.astype(self.vectors.dtype)
        up, down = np.flatnonzero(query > 0), np.flatnonzero(query <= 0)
        new, scores = np.ones(count, bool), np.full(count, -np.inf, self.vectors.dtype)
        at, reached = 0, 0
        new[self.ids == own_id] = False
        while at < count and new.any():
            reached = min(count, depth if not at else at * 4)
            met = np.zeros(count, bool)
            met[self.order[count - reached : count - at, up]] = True
            met[self.order[at:reached, down]] = True
            rows = np.flatnonzero(met & new)
            new[rows] = False
            scores[rows] = self.vectors[rows] @ query
            at = reached
            if count > k:
                bound = query[up] @ self.lists[count - at, up] + query[down] @ self.lists[at - 1, down]
                if np.partition(scores, count - k)[count - k] > bound:
                    break
        found = np.flatnonzero(scores > -np.inf)
        top = found[np.argsort(-scores[found], kind="stable")[:k]]
        return self.ids[top], scores[top]


def matrix(table: pa.Table) -> np.ndarray:
    return table["vector"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5, block: int = 8192, query_block: int = 1024) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each row of ``queries``.

    Both have ``vec_id long`` and ``vector array<long>``. Returns ``query_id,
    rank, vec_id, score``; ties go to the smaller ``vec_id``. A query's own id is
    no candidate. Rows that are null, or hold a null, take no part, and vectors of
    different length don't meet. Blocks of either side meet once, and each
    meeting gives ``k`` rows for a query.
    """
    whole = "vec_id is not null and vector is not null and size(vector) > 0 and not exists(vector, x -> x is null)"
    vectors, queries = (x.select("vec_id", "vector").where(whole) for x in (vectors, queries))
    # Ids that repeat would give a query several answers of the same rank.
    queries = queries.dropDuplicates(["vec_id"])
    blocks, query_blocks = (1 + x.count() // n for x, n in ((vectors, block), (queries, query_block)))

    def place(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    left = queries.select("vec_id", "vector", F.size("vector").alias("width"), place(query_blocks).alias("q"), every(blocks).alias("v"))
    right = vectors.select("vec_id", "vector", F.size("vector").alias("width"), place(blocks).alias("v"), every(query_blocks).alias("q"))

    def search(asked: pa.Table, there: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if len(asked) and len(there):
            lists = SortedLists(there["vec_id"].to_numpy(), matrix(there))
            for query_id, query in zip(asked["vec_id"].to_pylist(), matrix(asked), strict=True):
                ids, scores = lists.best(query, query_id, k)
                out += [(query_id, i, int(s)) for i, s in zip(ids.tolist(), scores.tolist(), strict=True)]
        columns = zip(*out, strict=True) if out else ([], [], [])
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    keys = ["width", "q", "v"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
