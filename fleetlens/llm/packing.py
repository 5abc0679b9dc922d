"""Packing of tokenized examples into fixed-length training sequences.

A vector bin packing: every sequence has limits on its tokens, its number of
segments and its loss-bearing tokens. The dot-product heuristic fills a
sequence with the example whose demands match what is left of all three limits
best; when no whole example fits, one is cut to close the gap. Sequences may
also end at a power of two, as length buckets that need no padding, so the end
of a task's input leaves no half-empty sequence.

Each task packs the examples it reads, a bounded pool at a time. Nothing is
shuffled, and the number of examples that one task holds does not grow with
the table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.tokens import PieceEncoder
from fleetlens.llm.wordhash import slabs, text_slices

# Bytes of text encoded at once; a few arrays several times as large are made from them.
SLAB = 512 << 10


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold. ``tokens`` must be a power of two."""

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048

    def __post_init__(self):
        if self.tokens < 1 or self.tokens & (self.tokens - 1) or min(self.segments, self.loss_tokens) < 1:
            raise ValueError("tokens must be a power of two, segments and loss_tokens positive")


@dataclass
class Pool:
    """Examples waiting for a place: doc index, next id and end, first loss-bearing id."""

    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray
    loss_from: np.ndarray

    def take(self, rows) -> Pool:
        return Pool(self.doc[rows], self.start[rows], self.end[rows], self.loss_from[rows])


def _loss(start, end, loss_from):
    return np.maximum(end - np.maximum(start, loss_from), 0)


def _longest(start: int, end: int, loss_from: int, tokens: int, loss: int) -> int:
    """End of the longest piece from ``start`` within both limits."""
    return min(end, start + tokens, max(start, loss_from) + loss)


def pack_pool(pool: Pool, limits: Limits, last: bool, keep: int) -> tuple[list[list[tuple[int, int, int]]], Pool]:
    """Fill sequences from a pool until fewer than ``keep`` tokens wait.

    With ``last`` everything is placed. Returns sequences as lists of
    (doc index, start, end) and the examples that still wait.
    """
    doc, start, end, loss_from = (x.copy() for x in (pool.doc, pool.start, pool.end, pool.loss_from))
    tokens, loss = end - start, _loss(start, end, loss_from)
    waiting, done = int(tokens.sum()), []
    scale = np.array([1 / limits.tokens, 1 / limits.segments, 1 / limits.loss_tokens])
    while waiting and (last or waiting >= keep):
        room, segments, loss_room = limits.tokens, limits.segments, limits.loss_tokens
        sequence: list[tuple[int, int, int]] = []
        while room and segments and waiting:
            fits = (tokens > 0) & (tokens <= room) & (loss <= loss_room)
            left = np.array([room, segments, loss_room]) * scale
            value = tokens * (left[0] * scale[0]) + left[1] * scale[1] + loss * (left[2] * scale[2])
            k = int(np.argmax(np.where(fits, value, -1.0)))
            stop = int(end[k])
            if not fits[k]:  # no whole example fits: cut the one that a cut hurts least
                k = int(np.argmax(np.where((tokens > 0) & ((loss_room > 0) | (start < loss_from)), tokens, -1)))
                stop = _longest(int(start[k]), int(end[k]), int(loss_from[k]), room, loss_room)
                if not tokens[k] or stop <= start[k]:
                    break
            sequence.append((int(doc[k]), int(start[k]), stop))
            size = stop - int(start[k])
            room, segments, waiting = room - size, segments - 1, waiting - size
            loss_room -= int(_loss(start[k], stop, loss_from[k]))
            start[k] = stop
            tokens[k], loss[k] = end[k] - stop, _loss(stop, end[k], loss_from[k])
        size = limits.tokens - room
        if size < limits.tokens:  # end at a power of two; what lies beyond waits again
            excess = size - (1 << (size.bit_length() - 1))
            while excess:
                d, a, b = sequence.pop()
                back = min(excess, b - a)
                k = int(np.flatnonzero((doc == d) & (start == b))[0])
                start[k], excess, waiting = b - back, excess - back, waiting + back
                tokens[k], loss[k] = end[k] - start[k], _loss(start[k], end[k], loss_from[k])
                if b - back > a:
                    sequence.append((d, a, b - back))
        done.append(sequence)
    return done, Pool(doc, start, end, loss_from).take(tokens > 0)


def pack(docs: DataFrame, tokenizer: str, text: str = "text", key: str = "doc_id", prompt: str | None = None,
         limits: Limits = Limits(), end_id: int = 1, pool_tokens: int = 1 << 19) -> DataFrame:
    """Pack all examples; one row per piece.

    ``tokenizer`` is a byte-level BPE tokenizer file that every executor can
    read. An example's ids are those of its text, or of ``prompt`` and then
    its text, followed by ``end_id``; prompt ids bear no loss. A null text or
    prompt is empty, so such an example is the end id alone. Repeated rows
    are packed as often as they occur; other columns are not read.

    Columns: the key, ``start`` (ids of the example before the piece),
    ``length``, ``loss_tokens``, ``ids`` (little-endian 32-bit), ``doc_tokens``
    (ids of the example), ``sequence_id``, ``offset`` in the sequence.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"),
                       (F.col(prompt) if prompt else F.lit(None)).cast("string").alias("prompt"))
    key_type = rows.schema["key"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(tokenizer)
        context = TaskContext.get()
        sequence_id = (context.partitionId() if context else 0) << 33
        ids: dict[int, np.ndarray] = {}
        keys: dict[int, object] = {}
        empty = np.zeros(0, dtype=np.int64)
        pool, seen = Pool(empty, empty, empty, empty), 0

        def place(last: bool) -> pa.RecordBatch:
            nonlocal pool, sequence_id
            loss_from = dict(zip(pool.doc.tolist(), pool.loss_from.tolist(), strict=True))
            sequences, pool = pack_pool(pool, limits, last, pool_tokens // 4)
            cells = [(keys[d], a, b - a, int(_loss(a, b, loss_from[d])), ids[d][a:b].tobytes(), len(ids[d]), n, offset)
                     for n, sequence in enumerate(sequences, sequence_id)
                     for (d, a, b), offset in zip(sequence, np.cumsum([0] + [b - a for _, a, b in sequence]).tolist())]
            sequence_id += len(sequences)
            for d in set(ids).difference(pool.doc.tolist()):
                del ids[d], keys[d]
            return pa.RecordBatch.from_arrays(
                [pa.array(list(column), kind) for column, kind in zip(zip(*cells), kinds)] if cells
                else [pa.array([], kind) for kind in kinds], names=names)

        names = ["key", "start", "length", "loss_tokens", "ids", "doc_tokens", "sequence_id", "offset"]
        for batch in batches:
            kinds = [batch.schema.field("key").type, pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            data, offsets = text_slices(batch.column("text"))
            before, prompt_offsets = text_slices(batch.column("prompt"))
            for a, b in slabs(offsets, SLAB):
                flat, at = encoder.encode(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                pre, pre_at = encoder.encode(before[prompt_offsets[a]:prompt_offsets[b]], prompt_offsets[a:b + 1] - prompt_offsets[a])
                fresh = np.arange(seen, seen + b - a)
                for k, (d, value) in enumerate(zip(fresh.tolist(), batch.column("key").slice(a, b - a).to_pylist(), strict=True)):
                    ids[d] = np.concatenate([pre[pre_at[k]:pre_at[k + 1]], flat[at[k]:at[k + 1]], np.array([end_id], "<u4")])
                    keys[d] = value
                sizes, prompts = np.diff(at) + np.diff(pre_at) + 1, np.diff(pre_at)
                pool = Pool(*(np.concatenate([x, y]) for x, y in zip(
                    (pool.doc, pool.start, pool.end, pool.loss_from), (fresh, np.zeros(b - a, np.int64), sizes, prompts))))
                seen += b - a
                if int((pool.end - pool.start).sum()) >= pool_tokens:
                    yield place(False)
        if len(pool.doc):
            yield place(True)

    return rows.mapInArrow(run, f"key {key_type}, start long, length long, loss_tokens long, ids binary, "
                                "doc_tokens long, sequence_id long, offset long").withColumnRenamed("key", key)
