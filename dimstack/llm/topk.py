"""Exact top-k search by inner product, with a table of pivot distances.

Vectors are rounded to integers.  The distances from every vector to a set of
pivots are computed once.  By the triangle inequality each pivot bounds the
distance between a query and a candidate from below; the largest of these
bounds limits the inner product from above.  Candidates are evaluated in the
order of that limit until no other can enter the query's best ``k``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_OUT = "query_id long, vec_id long, score long"


class PivotTable:
    """One block of candidates with its pivot distances."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors, self.pivots = ids[order], vectors[order], pivots
        self.norms = np.einsum("ij,ij->i", self.vectors, self.vectors)
        self.distances = self.to_pivots(self.vectors, self.norms)

    def to_pivots(self, x: np.ndarray, norms: np.ndarray) -> np.ndarray:
        squares = norms[:, None] + np.einsum("ij,ij->i", self.pivots, self.pivots) - 2 * x @ self.pivots.T
        return np.sqrt(np.maximum(squares, 0))

    def search(self, query_id: int, query: np.ndarray, k: int, step: int = 256) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the best ``k`` candidates other than the query."""
        norm = query @ query
        bound = np.abs(self.distances - self.to_pivots(query[None], np.array([norm]))[0]).max(axis=1)
        # |q - v| >= bound, so q.v <= (|q|^2 + |v|^2 - bound^2) / 2; the slack covers rounding of the roots.
        limit = (norm + self.norms - bound * bound) / 2
        limit += 1e-6 * (norm + self.norms) + 1
        order = np.argsort(-limit, kind="stable")
        ids, scores = np.empty(0, np.int64), np.empty(0)
        for at in range(0, len(order), step):
            if len(scores) >= k and limit[order[at]] < scores[k - 1]:
                break
            rows = order[at : at + step]
            rows = rows[self.ids[rows] != query_id]
            ids = np.concatenate([ids, self.ids[rows]])
            scores = np.concatenate([scores, self.vectors[rows] @ query])
            best = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[best], scores[best]
        return ids, scores


def exact_top_k(
    vectors: DataFrame,
    is_query: Column,
    k: int = 5,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    scale: int = 256,
    pivots: int = 64,
    block_rows: int = 8192,
) -> DataFrame:
    """For each query row its ``k`` best other rows by the inner product of
    ``floor(scale * component)``: query_id, rank from 1, vec_id, score.

    Ties go to the smaller id.  Rows with a null id, or a vector that is null
    or holds a null or non-finite component, take no part; vectors are only
    compared with those of the same length.  Scores are exact while they stay
    below 2**53.  Candidates are split into blocks; every query visits every
    block as a stream, so a task holds one block and one batch of queries.
    """
    x = F.col(vector_col).cast("array<double>")
    usable = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    whole = vectors.where(F.col(id_col).isNotNull() & x.isNotNull() & usable).select(
        F.col(id_col).cast("long").alias("_id"),
        F.transform(x, lambda v: F.floor(v * scale).cast("double")).alias("_v"),
        F.coalesce(is_query, F.lit(False)).alias("_query"),
    )
    blocks = max(1, -(-whole.count() // block_rows))
    spread = F.xxhash64("_id", "_v")
    # A bounded number of rows, chosen by hash, serves as pivots.
    chosen = [r["_v"] for r in whole.orderBy(spread, "_id").limit(pivots).select("_v").collect()]
    candidates = whole.select(F.pmod(spread, F.lit(blocks)).cast("int").alias("_block"), F.lit(0).alias("_kind"), "_id", "_v")
    queries = whole.where("_query").select(
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("_block"), F.lit(1).alias("_kind"), "_id", "_v"
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, tables = None, [], None
        for batch in batches:
            cols = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)]
            edges = np.flatnonzero(np.diff(cols[0]) | np.diff(cols[1])) + 1
            for a, b in zip([0, *edges], [*edges, batch.num_rows], strict=True):
                if a == b:
                    continue
                ids, rows = cols[2][a:b], batch.column(3).slice(a, b - a)
                if cols[0][a] != block:
                    block, held, tables = cols[0][a], [], None
                if cols[1][a] == 0:
                    held.append((ids, rows))
                    continue
                if tables is None:
                    tables, held = _tables(held, chosen), []
                found = [
                    (np.full(len(best), q), best, scores)
                    for q, v in zip(ids, rows.to_numpy(zero_copy_only=False), strict=True)
                    if len(v) in tables
                    for best, scores in [tables[len(v)].search(q, v, k)]
                ]
                if found:
                    out = [np.concatenate(x).astype(np.int64) for x in zip(*found, strict=True)]
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in out], names=["query_id", "vec_id", "score"])

    found = (
        candidates.unionByName(queries)
        .repartition(blocks, "_block")
        .sortWithinPartitions("_block", "_kind")
        .mapInArrow(search, _OUT)
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _tables(held: list, pivots: list) -> dict[int, PivotTable]:
    """The candidates of a block by vector length."""
    if not held:
        return {}
    ids = np.concatenate([i for i, _ in held])
    vectors = [v for _, rows in held for v in rows.to_numpy(zero_copy_only=False)]
    lengths = np.array([len(v) for v in vectors])
    out = {}
    for n in np.unique(lengths):
        rows = np.flatnonzero(lengths == n)
        near = np.array([p for p in pivots if len(p) == n] or [np.zeros(n)], float).reshape(-1, n)
        out[int(n)] = PivotTable(ids[rows], np.array([vectors[i] for i in rows], float).reshape(-1, n), near)
    return out
