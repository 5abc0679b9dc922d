"""Documents ranked by how well their words match a query.

The score is a whole-number form of BM25: rare terms weigh more, repeats of a
term count less and less, and long documents are discounted. Bloom signatures
of the documents bound every score from above. The best bounds are scored
first; they give each query a score that a document has to reach, and only
documents whose bound reaches it are read again and scored exactly.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm import signatures
from fleetlens.llm.graph import stage
from fleetlens.llm.wordhash import slabs, text_slices
from fleetlens.session import new_run_dir

TERM = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
QUERIES_AT_ONCE = 1000


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order, A-Z in lower case."""
    return [t.lower() for t in TERM.findall((text or "").encode())]


def parts(count, length, documents: int, total: int):
    """What ``count`` occurrences of a term add to a score, before its weight."""
    m = 100 - 25 + (25 * length * documents) // total
    return (1_000_000_000 * count) // (1000 * count + 12 * m)


@dataclass
class Queries:
    """Some queries: their distinct terms, and the terms of each as indexes with repeats."""

    ids: list
    words: list[bytes]
    asked: list[list[int]]
    hashes: np.ndarray

    @classmethod
    def of(cls, rows) -> Queries:
        index: dict[bytes, int] = {}
        asked = [[index.setdefault(t, len(index)) for t in terms(text)] for _, text in rows]
        joined = b" ".join(index)
        _, hashes = signatures.term_hashes(np.frombuffer(joined, np.uint8), np.array([0, len(joined)]))
        return cls([key for key, _ in rows], list(index), asked, hashes)


def document_counts(docs: DataFrame, hashes: np.ndarray) -> np.ndarray:
    """Number of documents (rows with a ``text``) that hold each term."""
    order = np.argsort(hashes)
    known = hashes[order]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(len(known), np.int64)
        for batch in batches:
            data, offsets = text_slices(batch.column("text"))
            for a, b in slabs(offsets):
                row, found = signatures.term_hashes(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                at = np.minimum(np.searchsorted(known, found), len(known) - 1)
                hit = known[at] == found
                held += np.bincount(np.unique(row[hit] * len(known) + at[hit]) % len(known), minlength=len(known))
        yield pa.RecordBatch.from_pydict({"term": order[held > 0], "held": held[held > 0]})
    out = np.zeros(len(hashes), np.int64)
    for row in docs.mapInArrow(run, "term long, held long").groupBy("term").agg(F.sum("held").alias("held")).collect():
        out[row.term] = row.held
    return out


def _bounds(block: dict, queries: Queries, weights: np.ndarray, documents: int, total: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each query's index with an upper bound of its score in every document of a block."""
    lengths = np.array(block["lengths"], np.int64)
    table = np.frombuffer(block["slices"], np.uint8).reshape(block["width"], -1)
    highest = signatures.highest_counts(table, queries.hashes, lengths)
    worth = weights[:, None] * parts(highest, lengths, documents, total)
    for q, asked in enumerate(queries.asked):
        if asked:
            yield q, worth[asked].sum(0)


def _score(docs: DataFrame, wanted: DataFrame, queries: Queries, weights: np.ndarray, documents: int, total: int) -> DataFrame:
    """Exact scores above 0 of documents (``key``, ``text``) for the queries that ``wanted`` names by key."""
    per_key = wanted.groupBy(F.col("key").alias("its_key")).agg(F.collect_set("query").alias("queries"))
    rows = docs.join(per_key, F.col("key").eqNullSafe(F.col("its_key"))).select("key", "text", "queries")
    index = {word: k for k, word in enumerate(queries.words)}
    weight = weights.tolist()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row, (text, asked) in enumerate(zip(batch.column("text"), batch.column("queries").to_pylist(), strict=True)):
                words = terms(text.as_py())
                held = Counter(index[w] for w in words if w in index)
                worth = {t: weight[t] * parts(n, len(words), documents, total) for t, n in held.items()}
                scores = ((row, q, sum(worth.get(t, 0) for t in queries.asked[q])) for q in asked)
                found += [s for s in scores if s[2] > 0]
            row, query, score = np.array(found, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([batch.column("key").take(pa.array(row)), pa.array(query), pa.array(score)], names=["key", "query", "score"])
    return rows.mapInArrow(run, f"key {rows.schema['key'].dataType.simpleString()}, query long, score long")


def _best(scores: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest scores of each query with their rank; equal scores by key."""
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "key"))
    return scores.withColumn("rank", place).where(F.col("rank") <= k)


def _search(docs: DataFrame, blocks: DataFrame, queries: Queries, k: int) -> DataFrame:
    """``query`` (index), ``rank``, ``key`` and ``score`` of the best documents of some queries."""
    size = blocks.agg(F.sum(F.size("keys")), F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x))).first()
    documents, total = size[0] or 0, size[1] or 1
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * held + 1)))
                        for held in document_counts(docs.select("text"), queries.hashes).tolist()], np.int64)
    key_type = docs.schema["key"].dataType.simpleString()

    def likeliest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The task's ``k`` highest bounds of each query."""
        top: dict[int, tuple[np.ndarray, list]] = {}
        for batch in batches:
            for block in batch.to_pylist():
                for q, bound in _bounds(block, queries, weights, documents, total):
                    old, keys = top.get(q, (np.zeros(0, np.int64), []))
                    some = np.argsort(-bound, kind="stable")[:k]
                    bound, keys = np.concatenate([old, bound[some]]), keys + [block["keys"][i] for i in some]
                    best = np.argsort(-bound, kind="stable")[:k]
                    top[q] = bound[best], [keys[i] for i in best]
        for q, (bound, keys) in top.items():
            yield pa.RecordBatch.from_arrays([pa.array(keys, kinds(batch)), pa.array([q] * len(keys), pa.int64()), pa.array(bound)], names=["key", "query", "score"])

    def kinds(batch: pa.RecordBatch) -> pa.DataType:
        return batch.schema.field("keys").type.value_type

    first = _best(blocks.mapInArrow(likeliest, f"key {key_type}, query long, score long"), k)
    reached = _best(_score(docs, first, queries, weights, documents, total), k).where(F.col("rank") == k)
    least = np.ones(len(queries.ids), np.int64)
    for row in reached.select("query", "score").collect():
        least[row["query"]] = row["score"]

    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every document whose bound reaches what its query asks for."""
        for batch in batches:
            for block in batch.to_pylist():
                hits = [(q, i) for q, bound in _bounds(block, queries, weights, documents, total) for i in np.flatnonzero(bound >= least[q]).tolist()]
                if hits:
                    yield pa.RecordBatch.from_arrays([pa.array([block["keys"][i] for _, i in hits], kinds(batch)), pa.array([q for q, _ in hits], pa.int64())], names=["key", "query"])

    left, _ = stage(blocks.mapInArrow(possible, f"key {key_type}, query long"), "possible-documents")
    return _best(_score(docs, left, queries, weights, documents, total), k)


def search(docs: DataFrame, items: DataFrame, k: int = 20, text: str = "text", key: str = "doc_id",
           item_text: str = "text", item: str = "item_id") -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each item.

    Terms are runs of letters, digits and characters outside ASCII; A-Z are
    taken in lower case. Equal scores are ranked by key. Null texts have no
    term: such an item has no row and such a document is never found. Repeated
    rows are documents, or items, of their own. Without documents or items
    the result is empty. Items are searched a thousand at a time.

    Columns: the item, ``rank`` (from 1), the key and ``score``.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    items = items.select(F.col(item).alias("item"), F.col(item_text).cast("string").alias("text"))
    names = (f"item {items.schema['item'].dataType.simpleString()}, rank int, "
             f"key {docs.schema['key'].dataType.simpleString()}, score long")
    path = new_run_dir(spark, "ranked")
    spark.createDataFrame([], names).write.parquet(path)
    blocks, _ = stage(signatures.sign(docs, "text", "key"), "signatures")
    rest = items.toLocalIterator()
    while some := list(islice(rest, QUERIES_AT_ONCE)):
        queries = Queries.of(some)
        if queries.words:
            ids = spark.createDataFrame([(k, v) for k, v in enumerate(queries.ids)], f"its_query long, item {items.schema['item'].dataType.simpleString()}")
            found = _search(docs, blocks, queries, k)
            found.join(ids, F.col("query") == F.col("its_query")).select("item", "rank", "key", "score").write.mode("append").parquet(path)
    return spark.read.schema(names).parquet(path).withColumnsRenamed({"item": item, "key": key})
