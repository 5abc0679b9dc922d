"""Ranked search against a plain score of every document, on small texts made here."""

from __future__ import annotations

import collections
import math
import random
import re

import numpy as np
import pytest

from fleetlens.llm import jobs, lexical, signatures

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_terms(text):
    return TERM.findall((text or "").translate(LOWER))


def plain_ranks(docs, items, k):
    """Score of every document for every item, by the formula."""
    held = [(key, collections.Counter(plain_terms(text)), len(plain_terms(text))) for key, text in docs]
    held = [d for d in held if d[2]]
    total = sum(n for *_, n in held)
    df = collections.Counter(t for _, c, _ in held for t in c)
    out = []
    for item, text in items:
        scores = []
        for key, counts, n in held:
            m = 100 - 25 + (25 * n * len(held)) // total
            score = sum(math.floor(1000 * math.log((2 * len(held) + 2) / (2 * df[t] + 1))) * ((10 ** 9 * counts[t]) // (1000 * counts[t] + 12 * m))
                        for t in plain_terms(text) if counts[t])
            if score > 0:
                scores.append((-score, key))
        out += [(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def made_up_texts():
    rng = random.Random(8)
    words = ["".join(rng.choice("abcDEé9") for _ in range(rng.randint(1, 4))) for _ in range(300)]

    def text(n):
        return "".join(rng.choice(words) + rng.choice([" ", "-", ", ", "\n", "_"]) for _ in range(n))
    docs = [(k, text(rng.choice([3, 40, 200]))) for k in range(1500)]
    docs += [(k, docs[7][1]) for k in range(1500, 1560)]  # copies, which tie
    docs += [(2000, None), (2001, ""), (2002, "--- !"), (2003, text(9000)), (2004, "É é"), (2005, "a" * 5000)]
    items = [(k, text(12)) for k in range(20)] + [(20, docs[7][1]), (21, None), (22, "unheard0f"), (23, "a a a"), (24, "É")]
    return docs, items


@pytest.mark.parametrize("k", [1, 20])
def test_search_equals_a_plain_scan(spark, k):
    docs, items = made_up_texts()
    got = lexical.search(spark.createDataFrame(docs, "doc_id long, text string").repartition(3), spark.createDataFrame(items, "item_id long, text string"), k)
    assert sorted(map(tuple, got.collect())) == plain_ranks(docs, items, k)


def test_other_columns_and_empty_tables(spark, tmp_path):
    docs = spark.createDataFrame([(1, "a b", "x"), (1, "a b", "x"), (None, "a", None)], "doc_id long, text string, key string")
    items = spark.createDataFrame([(5, "A"), (5, "b")], "item_id long, text string")
    got = lexical.search(docs, items).collect()
    assert sorted((r.item_id, r["rank"], r.doc_id or 0) for r in got) == [(5, 1, 0), (5, 1, 1), (5, 2, 1), (5, 2, 1), (5, 3, 1)]
    assert lexical.search(docs.where("false"), items).count() == 0
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    items.where("false").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert jobs.ranked_documents(spark, str(tmp_path)).columns == ["item_id", "rank", "doc_id", "score"]


def test_signatures_never_underestimate():
    rng = np.random.default_rng(9)
    counts = [rng.integers(1, 64, 40) for _ in range(30)]
    hashes = rng.integers(0, 2 ** 63, 90).astype(np.uint64)
    held = [rng.choice(90, 40, replace=False) for _ in counts]
    lengths = np.array([c.sum() for c in counts])
    table = signatures.slices([(hashes[h], c) for h, c in zip(held, counts)], 4000)
    bound = signatures.highest_counts(table, hashes, lengths)
    for d, (h, c) in enumerate(zip(held, counts)):
        assert (bound[h, d] >= c).all()
        assert (bound[h, d] <= 2 * c).mean() > 0.5
    assert (bound == 0).mean() > 0.5
