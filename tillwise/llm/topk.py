"""Exact top-k inner products with an impact-ordered index.

Components are quantised to whole numbers, ``floor(256 * x)``. For each
dimension of a block of vectors the index lists its vectors by impact. A query
turns every dimension so that it only adds: from the lowest component upwards
where the query is positive, from the highest downwards where it is negative.
Posting segments are then processed in order of impact over all dimensions,
highest first, and add to one score per vector. What a vector can still gain is
bounded by the largest impact left in each dimension. Processing stops when this
proves that few vectors can be among the best k; these are scored anew exactly.

Queries and vectors meet in blocks, and each block returns its best k per query,
so that work is spread evenly and no task holds all rows of either side.

Vectors that are null or hold a null or a value that is not finite take no part.
Shorter vectors count as padded with zeros. Equal scores go to the smaller id.
Rows with the query's id are not its candidates. A query given several times is
searched once; of different vectors with one id, the first in order of components is
the query. Scores are 64-bit numbers, so components must stay below about a million.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SCALE = 256
#: Vectors, and queries, that meet in one task.
BLOCK, QUERY_BLOCK = 1 << 15, 1 << 12
#: Segments that the impacts of a query are cut into.
LEVELS = 12
#: Share of a block's vectors that may be left for exact scoring.
POSSIBLE = 0.02


def matrix(vectors: pa.ChunkedArray | pa.Array, width: int | None = None) -> np.ndarray:
    """Quantised vectors as rows, padded with zeros."""
    lists = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    lengths = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), max(width or 0, lengths.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = np.floor(SCALE * lists.flatten().to_numpy().astype(np.float64))
    return out


class ImpactIndex:
    """Postings of one block of quantised vectors, per dimension by ascending impact."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.order = np.argsort(self.vectors, axis=0, kind="stable").T.copy()
        self.impacts = np.take_along_axis(self.vectors.T, self.order, axis=1)

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids and scores of the ``k`` best vectors, best first."""
        own = slice(*np.searchsorted(self.ids, [query_id, query_id + 1]))
        k = min(k, len(self.ids) - (own.stop - own.start))
        possible = self._possible(query, own, k) if k > 0 else np.empty(0, np.int64)
        scores = self.vectors[possible] @ query
        best = np.lexsort((self.ids[possible], -scores))[:k]
        return self.ids[possible[best]], scores[best]

    def _possible(self, query: np.ndarray, own: slice, k: int) -> np.ndarray:
        """Places of vectors that can be among the best ``k``; all best are there."""
        used = np.flatnonzero(query)
        low, high = self.impacts[:, 0], self.impacts[:, -1]
        reach = np.abs(query) * (high - low)
        scores = np.zeros(len(self.ids), np.int64)
        scores[own] = -(reach.sum() + 1)
        ends = np.where(query > 0, len(self.ids), 0)
        for level in range(1, LEVELS + 1):
            floor = reach.max(initial=0) * (LEVELS - level) // LEVELS
            left = 0
            for d in used.tolist():
                weight, impacts = int(query[d]), self.impacts[d]
                if weight > 0:
                    start = int(np.searchsorted(impacts, low[d] + -(-floor // weight)))
                    segment = slice(start, ends[d])
                    gained = (impacts[segment] - low[d]) * weight
                    ends[d] = start
                    left += (int(impacts[start - 1]) - int(low[d])) * weight if start else 0
                else:
                    end = int(np.searchsorted(impacts, high[d] - -(-floor // -weight), side="right"))
                    segment = slice(ends[d], end)
                    gained = (impacts[segment] - high[d]) * weight
                    ends[d] = end
                    left += (int(impacts[end]) - int(high[d])) * weight if end < len(impacts) else 0
                scores[self.order[d][segment]] += gained
            least = np.partition(scores, -k)[-k]
            possible = scores + left >= least
            possible[own] = False
            if left == 0 or np.count_nonzero(possible) <= max(k, POSSIBLE * len(scores)):
                break
        return np.flatnonzero(possible)


def _searcher(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    schema = pa.schema([(c, pa.int64()) for c in ("query_id", "vec_id", "score")])

    def search(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        if not vectors.num_rows or not queries.num_rows:
            return schema.empty_table()
        wanted = matrix(queries["vector"])
        data = matrix(vectors["vector"], wanted.shape[1])
        wanted = np.pad(wanted, ((0, 0), (0, data.shape[1] - wanted.shape[1])))
        index = ImpactIndex(vectors["id"].to_numpy(), data)
        query_ids = queries["id"].to_numpy()
        found = [index.search(int(i), q, k) for i, q in zip(query_ids, wanted, strict=True)]
        ids, scores = (np.concatenate(x) for x in zip(*found, strict=True))
        return pa.table([np.repeat(query_ids, [len(x) for x, _ in found]), ids, scores], schema=schema)

    return search


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Columns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` of each
    query's ``k`` best vectors. Both tables have columns ``id`` and ``vector``."""
    finite = "vector is not null and id is not null and forall(vector, x -> x is not null and abs(x) < double('Infinity'))"
    vectors = vectors.filter(finite)
    queries = queries.filter(finite).groupBy("id").agg(F.min("vector").alias("vector"))
    blocks, query_blocks = (max(1, -(-t.count() // size)) for t, size in ((vectors, BLOCK), (queries, QUERY_BLOCK)))

    def dealt(table: DataFrame, own: int, others: int, names: tuple[str, str]) -> DataFrame:
        """Each row in a block of its own side, once for each block of the other."""
        mine = F.pmod(F.xxhash64("id", "vector"), F.lit(own)).alias(names[0])
        return table.select("id", "vector", mine, F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(names[1]))

    left = dealt(vectors, blocks, query_blocks, ("block", "query_block"))
    right = dealt(queries, query_blocks, blocks, ("query_block", "block"))
    keys = (F.col("block").cast("bigint"), F.col("query_block").cast("bigint"))
    best = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
        _searcher(k), "query_id bigint, vec_id bigint, score bigint"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
