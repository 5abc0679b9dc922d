"""Approximate nearest neighbours by NN-descent and greedy graph search.

The graph joins every vector with its nearest known neighbours. It starts from
neighbours within random buckets, and improves by joins: whoever meets at a
common neighbour may be closer than what both know. This goes on until hardly
an edge changes. Queries then walk the graph towards larger inner products,
from their own node and from the longest vectors, until the neighbours of all
their best are known.

Vectors get one more component that makes them all equally long, so that the
nearest by angle in the graph have the largest inner products. Equal vectors
are one node.
"""

from __future__ import annotations

from itertools import count as count_up

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.graph import stage
from fleetlens.llm.vectors import matrix

BUCKET = 512
LONGEST = 48
SETTLED = 0.001  # share of edges that still change when a graph is done
EDGES = "src long, dst long, score double"


def _edges(src: list[np.ndarray], dst: list[np.ndarray], score: list[np.ndarray]) -> pa.Table:
    empty = np.zeros(0)
    return pa.table({"src": np.concatenate([empty.astype(np.int64), *src]), "dst": np.concatenate([empty.astype(np.int64), *dst]),
                     "score": np.concatenate([empty, *score])})


def _within_bucket(k: int):
    """The ``k`` nearest of each vector within one bucket."""
    def run(table: pa.Table) -> pa.Table:
        ids, x = table.column("id").to_numpy(), matrix(table.column("long"))
        out: tuple[list, list, list] = ([], [], [])
        for a in range(0, len(x), 1024):
            near = x[a:a + 1024] @ x.T
            near[np.arange(len(near)), np.arange(a, a + len(near))] = -np.inf
            top = np.argpartition(-near, min(k, len(x) - 1), axis=1)[:, :min(k, len(x) - 1)]
            out[0].append(np.repeat(ids[a:a + 1024], top.shape[1]))
            out[1].append(ids[top].ravel())
            out[2].append(np.take_along_axis(near, top, axis=1).ravel())
        return _edges(*out)
    return run


def _meet(k: int):
    """Pairs that meet at a hub and are nearer than the farthest neighbour either keeps.

    Pairs of which neither is new to the hub have met before. A task reports at most the ``k`` nearest of each vector.
    """
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("hub")
        hubs, ids = table.column("hub").to_numpy(), table.column("id").to_numpy()
        bar, x = table.column("bar").to_numpy(), matrix(table.column("long"))
        new = table.column("new").to_numpy()
        cuts = np.append(np.flatnonzero(np.append(True, hubs[1:] != hubs[:-1])), len(hubs))
        found = [np.zeros((3, 0))]
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            near = x[a:b] @ x[a:b].T
            one, other = np.nonzero((near > bar[a:b, None]) & (new[a:b, None] | new[a:b]) & (ids[a:b, None] != ids[a:b]))
            found.append(np.stack([one + a, other + a, near[one, other]]))
        one, other, score = np.concatenate(found, axis=1)
        src, dst = ids[one.astype(np.int64)], ids[other.astype(np.int64)]
        order = np.lexsort((dst, -score, src))
        src, dst, score = src[order], dst[order], score[order]
        first = np.ones(len(src), dtype=bool)
        first[1:] = (src[1:] != src[:-1]) | (dst[1:] != dst[:-1])
        src, dst, score = src[first], dst[first], score[first]
        nth = np.arange(len(src)) - np.searchsorted(src, src)
        return _edges([src[nth < k]], [dst[nth < k]], [score[nth < k]])
    return run


def _nearest(edges: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("src").orderBy(F.desc("score"), "dst")
    best = edges.groupBy("src", "dst").agg(F.max("score").alias("score"), F.min("new").alias("new"))
    return best.withColumn("n", F.row_number().over(order)).where(F.col("n") <= k).drop("n")


def build_graph(nodes: DataFrame, k: int, dimension: int, rounds: int | None, trees: int, seed: int = 7) -> DataFrame:
    """``src``, ``dst``, ``score``: about the ``k`` nearest nodes of every node.

    ``nodes`` has ``id`` and ``long`` (equally long vectors). Without a number
    of ``rounds`` the graph improves until it has settled.
    """
    count = nodes.count()
    random = np.random.default_rng(seed)
    bits = max(0, int(np.ceil(np.log2(max(1, count) / (BUCKET / 2)))))
    starts = []
    for tree in range(trees):
        sides = [F.when(F.aggregate(F.zip_with("long", F.array(*[F.lit(float(w)) for w in plane]), lambda x, w: x * w),
                                    F.lit(0.0), lambda total, x: total + x) > 0, 1).otherwise(0)
                 for plane in random.normal(size=(bits, dimension))]
        code = F.xxhash64(F.lit(tree), *sides)
        starts.append(nodes.select("id", "long", code.alias("bucket")))
    dealt = starts[0]
    for other in starts[1:]:
        dealt = dealt.union(other)
    dealt, _ = stage(dealt, "vector-buckets")
    sizes = dealt.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / (4 * BUCKET)).alias("parts"))  # large buckets are cut
    dealt = dealt.join(sizes, "bucket").withColumn("part", F.pmod(F.xxhash64("id", "bucket"), F.col("parts")))
    within = dealt.groupBy("bucket", "part").applyInArrow(_within_bucket(k), EDGES).withColumn("new", F.lit(1))
    graph, _ = stage(_nearest(within, k), "neighbours")
    met = None
    for _ in count_up() if rounds is None else range(rounds):
        bars = graph.groupBy("src").agg(F.min("score").alias("bar"), F.count(F.lit(1)).alias("n"))
        known = nodes.join(bars, F.col("id") == F.col("src"), "left").select(
            "id", "long", F.when(F.col("n") >= k, F.col("bar")).otherwise(float("-inf")).alias("bar"))
        # A hub hears its k nearest, and as many of those that it is near to.
        near = Window.partitionBy("dst").orderBy(F.desc("score"), "src")
        back = graph.withColumn("n", F.row_number().over(near)).where(F.col("n") <= k).select(F.col("dst").alias("hub"), F.col("src").alias("id"))
        visits = graph.select(F.col("src").alias("hub"), F.col("dst").alias("id")).union(back).distinct()
        visits = visits.withColumn("new", F.lit(True)) if met is None else visits.join(
            met.select("hub", "id", F.lit(False).alias("new")), ["hub", "id"], "left").withColumn("new", F.coalesce("new", F.lit(True)))
        met, _ = stage(visits, "visits")
        visits = met.join(met.where("new").select("hub").distinct(), "hub", "left_semi")
        shards = max(1, count * 2 * k // 50_000)
        closer = (visits.join(known, "id").groupBy(F.pmod(F.xxhash64("hub"), F.lit(shards)).alias("shard"))
                  .applyInArrow(_meet(k), EDGES))
        edges = graph.withColumn("new", F.lit(0)).union(closer.withColumn("new", F.lit(1)))
        graph, _ = stage(_nearest(edges, k), "neighbours")
        edges, changed = graph.agg(F.count("new"), F.coalesce(F.sum("new"), F.lit(0))).first()
        if changed <= SETTLED * edges:
            break
    return graph.drop("new")


def _scores(nodes: pa.Table, asked: pa.Table) -> pa.Table:
    """Inner product of each asked vector with the nodes that it lists."""
    dst = pc.list_flatten(asked.column("listed")).to_numpy()
    row = np.repeat(np.arange(len(asked)), pc.list_value_length(asked.column("listed")).to_numpy())
    score = np.zeros(len(dst))
    if len(dst):
        ids, x, q = nodes.column("id").to_numpy(), matrix(nodes.column("vector")), matrix(asked.column("asked"))
        order = np.argsort(ids)
        at = order[np.searchsorted(ids, dst, sorter=order)]
        for a in range(0, len(dst), 1 << 16):
            score[a:a + (1 << 16)] = np.einsum("ij,ij->i", x[at[a:a + (1 << 16)]], q[row[a:a + (1 << 16)]])
    return pa.table({"query_id": asked.column("query_id").to_numpy()[row], "dst": dst, "score": score})


def search(vectors: DataFrame, queries: DataFrame, k: int = 20, degree: int = 30, rounds: int | None = None, trees: int = 4,
           beam: int = 160) -> DataFrame:
    """The ``k`` nearest found by inner product: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables have ``id`` (long) and ``vector`` (finite doubles, not all 0),
    and every query is a row of ``vectors``. A query is not its own answer;
    ties go to the smaller id. Vectors with different numbers of components have no
    inner product, so each number has a graph and a search of its own; empty ones
    take no part.
    """
    answers = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    for size in [r["size"] for r in vectors.select(F.size("vector").alias("size")).where("size > 0").distinct().orderBy("size").collect()]:
        of_size = F.size("vector") == size
        answers = answers.union(_search_size(vectors.where(of_size), queries.where(of_size), size, k, degree, rounds, trees, beam))
    return answers


def _search_size(rows: DataFrame, queries: DataFrame, size: int, k: int, degree: int, rounds: int | None, trees: int, beam: int) -> DataFrame:
    """``search`` among vectors that all have ``size`` components."""
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    longest = rows.agg(F.max(squares)).first()[0]
    copies = Window.partitionBy("vector").orderBy("id")
    members, _ = stage(rows.distinct().withColumn("nth", F.row_number().over(copies)).where(F.col("nth") <= k + 1)
                       .groupBy("vector").agg(F.min("id").alias("id"), F.collect_list("id").alias("ids")), "vectors")
    nodes = members.select("id", F.concat("vector", F.array(F.sqrt(F.greatest(F.lit(longest) - squares, F.lit(0.0))))).alias("long"))
    graph = build_graph(nodes, degree, size + 1, rounds, trees)
    asked = queries.select(F.col("id").alias("query_id"), F.col("vector").alias("asked")).distinct()
    # Nodes are dealt into shards, so that a query's vector goes to a shard once for all nodes it asks for there.
    shards = max(1, asked.count() * beam * degree // 500_000, members.count() // 20_000)
    dealt = members.select(F.pmod(F.xxhash64("id"), F.lit(shards)).alias("shard"), "id", "vector").groupBy("shard")
    own = asked.join(members, F.col("asked") == F.col("vector")).select("query_id", F.col("id").alias("dst"))
    long = [r["id"] for r in members.select("id", squares.alias("square")).orderBy(F.desc("square"), "id").limit(LONGEST).collect()]
    at = own.union(asked.select("query_id", F.explode(F.array(*[F.lit(k).cast("long") for k in long]))))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "dst")
    found = None
    while found is None or not at.isEmpty():  # the best whose neighbours are not known yet send out to them
        if found is not None:
            ahead = at.join(graph.select("src", F.col("dst").alias("next")), F.col("dst") == F.col("src")).select("query_id", F.col("next").alias("dst"))
            at = ahead.join(found.select("query_id", "dst"), ["query_id", "dst"], "left_anti")
        listed = at.distinct().groupBy("query_id", F.pmod(F.xxhash64("dst"), F.lit(shards)).alias("shard")).agg(F.collect_list("dst").alias("listed"))
        scored = (dealt.cogroup(listed.join(asked, "query_id").groupBy("shard"))
                  .applyInArrow(_scores, "query_id long, dst long, score double").withColumn("walked", F.lit(False)))
        if found is not None:
            scored = scored.union(found.select("query_id", "dst", "score", F.expr(f"walked or n <= {beam}")))
        found, _ = stage(scored.withColumn("n", F.row_number().over(best)).where(F.col("n") <= beam + k), "found")
        at = found.where(f"n <= {beam} and not walked").select("query_id", "dst")
    answers = (found.join(members, F.col("dst") == F.col("id")).select("query_id", "score", F.explode("ids").alias("vec_id"))
               .where("vec_id != query_id"))
    last = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return answers.select("query_id", F.row_number().over(last).alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
