"""Short codes for vectors: the nearest codebook entry of each part of a vector.

Codebooks are learned by Lloyd rounds over all rows. Every task builds cover
trees of its rows' parts once; a round then assigns whole subtrees where the
triangle inequality allows it, and adds their stored sums. Only the counts and
sums of the entries leave a task, so a round's shuffle does not grow with the
rows.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.llm import covertree
from fleetlens.llm.graph import stage
from fleetlens.llm.vectors import matrix


def _cut(vectors: np.ndarray, parts: int) -> np.ndarray:
    """Vectors as parts x rows x width."""
    return np.ascontiguousarray(vectors.reshape(len(vectors), parts, -1).swapaxes(0, 1))


def plant_trees(rows: DataFrame, parts: int) -> DataFrame:
    """One row per batch of rows: their other columns, and points and cover tree of each part."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                points = _cut(matrix(pa.chunked_array([batch.column("vector")])).astype(np.int64), parts)
                rest = pa.Table.from_batches([batch]).drop_columns(["vector"]).combine_chunks()
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, rest.schema) as writer:
                    writer.write_table(rest)
                trees = pickle.dumps([(p, covertree.build(p)) for p in points])
                yield pa.RecordBatch.from_pydict({"rest": [sink.getvalue().to_pybytes()], "trees": [trees]})
    return rows.mapInArrow(run, "rest binary, trees binary")


def _better(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Codebooks after one round: each entry becomes the mean of its parts, rounded down."""
    parts, entries, width = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts, entries, 1 + width), np.int64)
        for batch in batches:
            for trees in batch.column("trees").to_pylist():
                for k, (points, tree) in enumerate(pickle.loads(trees)):
                    total[k] += covertree.assign(tree, points, codebooks[k]).sums(tree, points, entries)
        cell = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"cell": cell, "total": total.reshape(-1)[cell]})
    sums = np.zeros(parts * entries * (1 + width), np.int64)
    for row in blocks.mapInArrow(run, "cell long, total long").groupBy("cell").agg(F.sum("total").alias("total")).collect():
        sums[row.cell] = row.total
    sums = sums.reshape(parts, entries, 1 + width)
    count = sums[:, :, :1]
    return np.where(count > 0, sums[:, :, 1:] // np.maximum(count, 1), codebooks)


def compress(rows: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> tuple[DataFrame, np.ndarray]:
    """Codes of all rows, and the codebooks (parts x entries x width).

    ``rows`` has an ``id`` and a ``vector`` of whole numbers below 2^28; other
    columns are kept. A codebook starts as the parts of the ``entries`` smallest
    ids, or of all rows if there are fewer. Vectors whose length is not ``parts``
    times the width of the longest one's parts are filled up with zeros. Repeated
    rows count as often as they occur. An empty table gives no codes.

    The result replaces ``vector`` by ``code`` (one byte per part) and ``error``
    (squared distance to the coded vector).
    """
    if not 0 < entries <= 256:
        raise ValueError("a code byte tells at most 256 entries apart")
    longest = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    length = -(-longest // parts) * parts
    filled = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(length) - F.size("vector")))
    rows = rows.withColumn("vector", F.col("vector").cast("array<long>")).withColumn("vector", filled)
    first = rows.select("id", "vector").orderBy("id", "vector").limit(entries).collect()
    codebooks = _cut(np.array([r.vector for r in first], np.int64).reshape(len(first), length), parts) if first else np.zeros((parts, 0, 0), np.int64)
    result = T.StructType([f for f in rows.schema if f.name not in ("vector", "code", "error")]
                          + [T.StructField("code", T.BinaryType()), T.StructField("error", T.LongType())])
    if not first:
        return rows.sparkSession.createDataFrame([], result), codebooks
    blocks, _ = stage(plant_trees(rows.drop("code", "error"), parts), "cover-trees")
    for _ in range(rounds):
        codebooks = _better(blocks, codebooks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rest, trees in zip(batch.column("rest").to_pylist(), batch.column("trees").to_pylist(), strict=True):
                table = pa.ipc.open_stream(rest).read_all()
                code = np.empty((len(table), parts), np.uint8)
                error = np.zeros(len(table), np.int64)
                for k, (points, tree) in enumerate(pickle.loads(trees)):
                    code[:, k] = entry = covertree.assign(tree, points, codebooks[k]).of_rows(tree)
                    error += ((points - codebooks[k][entry]) ** 2).sum(1)
                table = table.append_column("code", pa.array([c.tobytes() for c in code], pa.binary()))
                yield from table.append_column("error", pa.array(error)).to_batches()
    return blocks.mapInArrow(run, result), codebooks
