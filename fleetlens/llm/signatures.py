"""Bit-sliced Bloom signatures of documents: which terms a document may hold, and how often.

A document's signature is a Bloom filter of its terms. A term that occurs more
than once is also put in under further names, one for each of ``STEPS`` that its
count reaches, so a signature bounds the count from above too. Signatures of
many documents are stored by bit: slice ``b`` holds bit ``b`` of every document
of the block, and one AND of a few slices answers a term for all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.wordhash import find_words, mix, slabs, text_slices

# A count from one step up to the next is taken as the highest count in between.
STEPS = (1, 2, 3, 5, 9, 17, 33, 65)
BITS_PER_NAME = 12
PROBES = 4
BLOCK = 512

# Terms are runs of ASCII letters, digits and all characters outside ASCII.
BETWEEN = np.array([not (chr(b).isalnum() or b >= 128) for b in range(256)])


def term_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every term of some texts, A-Z in lower case."""
    words = find_words(data, offsets, lower=True, between=BETWEEN)
    return words.row, words.hashes()


def counted(rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, hash and count of the distinct terms of each row, by row."""
    order = np.lexsort((hashes, rows))
    rows, hashes = rows[order], hashes[order]
    new = np.ones(len(rows), dtype=bool)
    new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
    at = np.flatnonzero(new)
    return rows[at], hashes[at], np.diff(np.append(at, len(rows)))


def _bits(hashes: np.ndarray, step: int, width: int) -> np.ndarray:
    """The bits of each term under the name of a step, a row per term."""
    name = mix(hashes + np.uint64(step))
    low, high = name & np.uint64(0xFFFFFFFF), (name >> np.uint64(32)) | np.uint64(1)
    return ((low[:, None] + high[:, None] * np.arange(PROBES, dtype=np.uint64)) % np.uint64(width)).astype(np.int64)


def slices(terms: list[tuple[np.ndarray, np.ndarray]], width: int) -> np.ndarray:
    """Slices (bits x documents / 8) of documents given by the hashes and counts of their terms."""
    table = np.zeros((width, -(-len(terms) // 8)), dtype=np.uint8)
    doc = np.repeat(np.arange(len(terms)), [len(h) for h, _ in terms])
    hashes, counts = (np.concatenate(x) for x in zip(*terms))
    for step in STEPS:
        named = counts >= step
        at = doc[named]
        np.bitwise_or.at(table, (_bits(hashes[named], step, width), (at >> 3)[:, None]), (128 >> (at & 7)).astype(np.uint8)[:, None])
    return table


def highest_counts(table: np.ndarray, hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """An upper bound of each term's count in each document (terms x documents)."""
    bound = np.zeros((len(hashes), len(lengths)), dtype=np.int64)
    maybe = np.ones((len(hashes), table.shape[1]), dtype=np.uint8) * 255
    for step, following in zip(STEPS, [*STEPS[1:], None]):
        maybe &= np.bitwise_and.reduce(table[_bits(hashes, step, len(table))], axis=1)
        if not maybe.any():
            break
        term, doc = np.nonzero(np.unpackbits(maybe, axis=1, count=len(lengths)))
        bound[term, doc] = np.minimum(lengths[doc], following - 1) if following else lengths[doc]
    return bound


def sign(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Signatures of all documents with a term, many documents to a row.

    Documents of one size class share a block, so every signature is as wide as
    its terms need. Null and empty texts, and those without a term, have none.
    Repeated rows and null keys are signed like others.

    Columns: ``keys`` and ``lengths`` (terms, with repeats) of the documents,
    ``width`` (number of slices) and ``slices``.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    key_type = rows.schema["key"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list] = {}

        def block(size: int) -> pa.RecordBatch:
            keys, lengths, terms = zip(*waiting.pop(size))
            width = BITS_PER_NAME << size
            return pa.RecordBatch.from_arrays(
                [pa.array([list(keys)], pa.list_(kind)), pa.array([list(lengths)], pa.list_(pa.int64())),
                 pa.array([width], pa.int32()), pa.array([slices(list(terms), width).tobytes()], pa.binary())],
                names=["keys", "lengths", "width", "slices"])

        for batch in batches:
            kind = batch.schema.field("key").type
            keys = batch.column("key").to_pylist()
            data, offsets = text_slices(batch.column("text"))
            for a, b in slabs(offsets):
                found, hashes = term_hashes(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                lengths = np.bincount(found, minlength=b - a)
                row, hashes, counts = counted(found, hashes)
                names = sum(np.bincount(row[counts >= step], minlength=b - a) for step in STEPS)
                edges = np.searchsorted(row, np.arange(b - a + 1))
                for k in np.flatnonzero(lengths).tolist():
                    size = int(names[k] - 1).bit_length()
                    own = slice(edges[k], edges[k + 1])
                    waiting.setdefault(size, []).append((keys[a + k], int(lengths[k]), (hashes[own].copy(), counts[own].copy())))
                    if len(waiting[size]) == BLOCK:
                        yield block(size)
        for size in list(waiting):
            yield block(size)
    return rows.mapInArrow(run, f"keys array<{key_type}>, lengths array<long>, width int, slices binary")
