"""Exact best inner products by reading sorted lists without random access.

Each component of the candidate vectors is a sorted list. All lists are read
from the end that raises a query's score, a step at a time. What has been read
bounds every candidate's score from below and above; once a candidate's upper
bound is under the k-th lower bound it is out, whatever the lists still hold.
Reading stops when few are left, whose scores are then resolved.

Candidates and queries are dealt into blocks, and each pair of blocks is one
group; the best of all blocks are merged at the end.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.vectors import matrix

CANDIDATES = 8192
QUERIES = 2048


def read_lists(candidates: np.ndarray, queries: np.ndarray, k: int, few: int = 64) -> list[np.ndarray]:
    """For each query the candidates that can still be among its ``k`` best."""
    n = len(candidates)
    order = np.argsort(candidates, axis=0, kind="stable")
    values = np.take_along_axis(candidates, order, axis=0)
    rank = np.empty_like(order)
    np.put_along_axis(rank, order, np.arange(n)[:, None], axis=0)
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    open_, left = np.arange(len(queries)), [np.arange(n)] * len(queries)
    depth = n // 8
    while 0 < depth < n and len(open_) and n > max(k, few):
        high, low = rank >= n - depth, rank < depth
        best_high = np.where(high, candidates, values[n - depth - 1])
        best_low = np.where(low, candidates, values[depth])
        upper = up[open_] @ best_high.T + down[open_] @ best_low.T
        lower = up[open_] @ np.where(high, candidates, values[0]).T + down[open_] @ np.where(low, candidates, values[-1]).T
        bar = np.partition(lower, n - k, axis=1)[:, n - k]
        for row, q in enumerate(open_):
            left[q] = np.flatnonzero(upper[row] >= bar[row])
        open_ = np.array([q for q in open_ if len(left[q]) > few], dtype=np.int64)
        depth += n // 4
    return left


def _best(k: int):
    def run(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        out: list[np.ndarray] = []
        if len(candidates) and len(queries):
            ids, x = candidates.column("id").to_numpy(), matrix(candidates.column("vector"))
            own, q = queries.column("id").to_numpy(), matrix(queries.column("vector"))
            for a in range(0, len(q), 256):
                for k_th, left in enumerate(read_lists(x, q[a:a + 256], k + 1), a):  # one more, as the query may be there
                    left = left[ids[left] != own[k_th]]
                    score = x[left] @ q[k_th]
                    top = np.lexsort((ids[left], -score))[:k]
                    out.append(np.stack([np.full(len(top), own[k_th]), ids[left][top], score[top].astype(np.int64)]))
        query, found, score = np.concatenate([np.zeros((3, 0), np.int64), *out], axis=1)
        return pa.table({"query_id": query, "vec_id": found, "score": score})
    return run


def best_scores(candidates: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest integer inner products: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables have ``id`` (long) and ``vector`` (whole numbers as doubles,
    exact while a score stays under 2^53). A query is not its own candidate;
    ties go to the smaller id; vectors of another length are not compared.
    Repeated rows count once.
    """
    candidates, queries = (rows.select("id", "vector").distinct() for rows in (candidates, queries))
    blocks = max(1, -(-candidates.count() // CANDIDATES))
    parts = max(1, -(-queries.count() // QUERIES))
    size = F.size("vector").alias("size")
    left = candidates.select("id", "vector", size, F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"),
                             F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    right = queries.select("id", "vector", size, F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias("part"),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"))
    keys = ["size", "block", "part"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(_best(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().select("query_id", F.row_number().over(order).alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
