"""Vector searches against brute force on small vectors made here."""

from __future__ import annotations

import numpy as np

from fleetlens.llm import neighbours, topk
from fleetlens.llm.vectors import usable


def made_up_vectors(spark, whole):
    random = np.random.default_rng(5)
    x = random.normal(size=(900, 8))
    x[300:340] = x[0]  # copies
    x = np.floor(20 * x) if whole else x
    rows = [(k, [float(v) for v in row]) for k, row in enumerate(x)]
    odd = [(2000, None), (2001, [1.0, None]), (2002, [float("nan")] * 8), (2003, []), (None, rows[1][1])]
    return x, usable(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"))


def best(x, q, k):
    score = x @ x[q]
    order = np.lexsort((np.arange(len(x)), -score))
    return order[order != q][:k].tolist()


def test_exact_scores(spark):
    x, rows = made_up_vectors(spark, whole=True)
    got = topk.best_scores(rows, rows.where("id % 50 = 0"), k=5).toPandas().sort_values("rank").groupby("query_id").vec_id.apply(list)
    assert got.to_dict() == {q: best(x, q, 5) for q in range(0, 900, 50)}


def test_repeated_rows_take_one_place(spark):
    x, rows = made_up_vectors(spark, whole=True)
    twice = rows.union(rows)
    got = topk.best_scores(twice, twice.where("id % 50 = 0"), k=5).toPandas().sort_values("rank").groupby("query_id").vec_id.apply(list)
    assert got.to_dict() == {q: best(x, q, 5) for q in range(0, 900, 50)}


def test_bounds_never_lose_an_answer():
    x = np.floor(np.random.default_rng(6).normal(size=(3000, 4)) * 9)
    for q, left in enumerate(topk.read_lists(x, x[:40], 6)):
        assert set(best(x, q, 5)) <= set(left.tolist())


def test_graph_search_recall(spark):
    x, rows = made_up_vectors(spark, whole=False)
    found = neighbours.search(rows, rows.where("id % 100 = 0"), k=10, rounds=2).toPandas().groupby("query_id").vec_id.apply(set)
    hits = sum(len(found[q] & set(best(x, q, 10))) for q in range(0, 900, 100))
    assert hits >= 0.9 * 90


def test_graph_search_walks_as_far_as_needed(spark):
    """On a ring whose nodes know two neighbours each, the sixth nearest is six steps away."""
    angle = np.arange(1500) * 2 * np.pi / 1500
    rows = spark.createDataFrame([(k, [float(np.cos(a)), float(np.sin(a))]) for k, a in enumerate(angle)], "id long, vector array<double>")
    found = neighbours.search(rows, rows.where("id % 100 = 50"), k=12, degree=2).toPandas().groupby("query_id").vec_id.apply(set)
    assert found.to_dict() == {q: {(q + step) % 1500 for step in range(-6, 7) if step} for q in range(50, 1500, 100)}


def test_vectors_of_every_length_are_searched(spark):
    random = np.random.default_rng(9)
    tables = {8: random.normal(size=(60, 8)), 3: random.normal(size=(30, 3)), 2: random.normal(size=(1, 2))}
    rows = spark.createDataFrame([(1000 * d + k, row.tolist()) for d, x in tables.items() for k, row in enumerate(x)], "id long, vector array<double>")
    found = neighbours.search(rows, rows.where("id % 10 = 0"), k=4).toPandas().sort_values("rank").groupby("query_id").vec_id.apply(list)
    assert found.to_dict() == {1000 * d + q: [1000 * d + k for k in best(x, q, 4)] for d, x in tables.items() for q in range(0, len(x), 10) if len(x) > 1}
