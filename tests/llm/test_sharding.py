"""Shards against the laws they promise, on small rows made here."""

from __future__ import annotations

import collections
import zlib

import pytest

from fleetlens.llm import jobs, sharding


def made_up_rows():
    """One source with a third of all rows, small ones, repeated rows, and nulls in every column."""
    rows = [(k, "hot" if k % 3 == 0 else f"s{k % 7}", f"text {k}", k) for k in range(1000)]
    return rows + [(5, "s5", "text 5", 5)] * 3 + [(None, "s1", None, None), (2000, None, "", 1), (2001, None, "é", 1), (None, None, None, None)]


@pytest.mark.parametrize("shards", [1, 7, 16])
def test_shards_hold_the_mixture(spark, shards):
    docs = spark.createDataFrame(made_up_rows(), "doc_id long, source string, text string, shard long")
    got = sharding.interleave(docs, shards, seed=3).collect()
    want = collections.Counter((k, source, text) for k, source, text, _ in made_up_rows())
    assert collections.Counter((r.doc_id, r.source, r.text) for r in got) == want
    slots = collections.defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(shards))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    per_source = collections.Counter((r.source, r.shard) for r in got)
    for source, count in collections.Counter(source for _, source, *_ in made_up_rows()).items():
        assert all(abs(per_source[source, s] - count / shards) < 2 for s in range(shards))


def test_seed_decides_the_order(spark):
    docs = spark.createDataFrame([(k, "a", "t") for k in range(200)], "doc_id long, source string, text string")

    def order(seed):
        return [r.doc_id for r in sharding.interleave(docs, 2, seed=seed).orderBy("shard", "slot").collect()]
    assert order(1) == order(1) != order(2)


def test_fewer_rows_than_shards_and_none(spark):
    docs = spark.createDataFrame([(k, "a") for k in range(3)], "doc_id long, source string")
    assert sorted(r.slot for r in sharding.interleave(docs, 16).collect()) == [0, 0, 0]
    assert sharding.interleave(docs.where("false"), 16).count() == 0


def test_document_digests(spark, tmp_path):
    spark.createDataFrame(made_up_rows(), "doc_id long, source string, text string, size long").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in jobs.balanced_shards(spark, str(tmp_path)).collect()}
    assert (rows[2001].size, rows[2000].size, rows[None].size) == (3, 1, 1)
    assert rows[7].text_crc32 == zlib.crc32(b"text 7")
