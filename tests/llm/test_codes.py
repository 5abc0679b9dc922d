"""Vector codes against plain Lloyd rounds in Python, on small vectors made here."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from fleetlens.llm import covertree, jobs


def plain_codes(vectors, parts=16, entries=64, rounds=2):
    """Codes, errors and codebooks of whole-number vectors in order of their ids."""
    cut = np.array(vectors).reshape(len(vectors), parts, -1)
    books = [cut[:entries, p].copy() for p in range(parts)]

    def nearest(p):
        return ((cut[:, p, None] - books[p][None]) ** 2).sum(2).argmin(1)
    for _ in range(rounds):
        for p in range(parts):
            labels = nearest(p)
            for e in set(labels.tolist()):
                books[p][e] = [int(x) // int((labels == e).sum()) for x in cut[labels == e, p].sum(0)]
    labels = np.stack([nearest(p) for p in range(parts)], 1)
    error = sum(((cut[:, p] - books[p][labels[:, p]]) ** 2).sum(1) for p in range(parts))
    return labels, error, books


@pytest.mark.parametrize("points", [
    np.random.default_rng(1).integers(-90, 90, (700, 4)), np.zeros((50, 2), np.int64), np.arange(60).reshape(-1, 1) % 7, np.zeros((0, 3), np.int64)])
def test_subtrees_are_assigned_as_single_points_are(points):
    tree = covertree.build(points)
    entries = np.random.default_rng(2).integers(-80, 80, (9, points.shape[1]))
    found = covertree.assign(tree, points, entries)
    want = ((points[:, None] - entries[None]) ** 2).sum(2).argmin(1)
    assert found.of_rows(tree).tolist() == want.tolist()
    sums = found.sums(tree, points, 9)
    assert sums[:, 0].tolist() == np.bincount(want, minlength=9).tolist()
    assert all((sums[e, 1:] == points[want == e].sum(0)).all() for e in range(9))


def test_clear_subtrees_are_not_opened():
    rng = np.random.default_rng(3)
    points = np.concatenate([rng.integers(0, 9, (500, 2)), rng.integers(1000, 1009, (500, 2))])
    found = covertree.assign(covertree.build(points), points, np.array([[4, 4], [1004, 1004]]))
    assert len(found.nodes) == 2 and not len(found.rows)


@pytest.mark.parametrize("count", [0, 5, 900])
def test_embedding_codes(spark, tmp_path, count):
    x = np.random.default_rng(4).normal(size=(count, 32)) / 4
    x[count // 2:count // 2 + 30] = x[:1]  # copies
    rows = [(3 * k, v.tolist(), k % 3 or None) for k, v in enumerate(x)]
    odd = [(1, None, 1), (2, [None] * 32, 1), (4, [float("nan")] * 32, 2), (5, [float("inf")] * 32, None)]
    spark.createDataFrame(rows[::-1] + odd, "vec_id long, embedding array<double>, label int").repartition(3).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = {r.vec_id: r for r in jobs.embedding_codes(spark, str(tmp_path)).collect()}
    assert sorted(got) == [r[0] for r in rows]
    if not count:
        return
    labels, error, books = plain_codes(np.floor(256 * x).astype(np.int64))
    checksum = hashlib.sha256(",".join(str(v) for book in books for e in book for v in e.tolist()).encode()).hexdigest()
    for k, (key, _, label) in enumerate(rows):
        same = sum(int(error[j]) for j, r in enumerate(rows) if r[2] == label)
        assert tuple(got[key]) == (key, bytes(labels[k].tolist()).hex(), error[k], same, checksum)
