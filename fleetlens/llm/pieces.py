"""Sampled segmentations over a SentencePiece vocabulary, and their decoding.

A text's pieces form a lattice: every vocabulary piece is an arc with a weight.
Forward filtering sums the weights of all ways to reach each position, and
backward sampling draws a way from the end, so whole segmentations come out
with their exact probability. The random numbers follow from the row's key and
the position alone, so a row is segmented alike in any run and partition.

Words (a space and what follows it) are independent parts of the lattice; the
sums of each distinct word are made once per batch, all words in step.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.wordhash import mix, powers, slabs, text_slices

SPACE_MARK = "▁"
LONGEST = 16
PART = 64
_BASE = 0x9E3779B97F4A7C15 | 1


class Lattice:
    """Vocabulary of a SentencePiece model as arcs over UTF-8 bytes.

    A piece of rank r weighs ``(r + 1) ** -sharpness``. Each byte has its own
    piece too, with the least weight, so every text has a way through.
    """

    def __init__(self, path: str, sharpness: float = 1.0):
        from sentencepiece import SentencePieceProcessor
        model = SentencePieceProcessor(model_file=path)
        self.bytes_of: list[bytes] = []
        first_byte = None
        for k in range(model.get_piece_size()):
            if model.is_byte(k):
                first_byte = k if first_byte is None else first_byte
                self.bytes_of.append(bytes([k - first_byte]))
            elif model.is_control(k) or model.is_unknown(k) or model.is_unused(k):
                self.bytes_of.append(b"")
            else:
                self.bytes_of.append(model.id_to_piece(k).replace(SPACE_MARK, " ").encode())
        if first_byte is None:
            raise ValueError("the model has no byte pieces")
        self.first_byte = first_byte
        arcs = [k for k, piece in enumerate(self.bytes_of) if 0 < len(piece) <= LONGEST and not model.is_byte(k)]
        keys = np.array([self._key(self.bytes_of[k]) for k in arcs], dtype=np.uint64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ids = keys[order], np.array(arcs, dtype=np.int32)[order]
        rank = np.maximum(self.ids - first_byte - 256, 0)
        self.weights = (rank + 1.0) ** -sharpness
        self.byte_weight = float((model.get_piece_size() + 1.0) ** -sharpness / 16)
        self.slots = np.zeros(1 << 20, dtype=np.int32)  # low key bits -> position + 1, later ones follow
        self.slots[(self.keys & np.uint64(0xFFFFF))[::-1]] = np.arange(len(self.keys), 0, -1)
        low, times = np.unique(self.keys & np.uint64(0xFFFFF), return_counts=True)
        self.shared = np.zeros(1 << 20, dtype=bool)
        self.shared[low[times > 1]] = True

    @staticmethod
    def _key(piece: bytes) -> int:
        raw = np.frombuffer(piece, np.uint8).astype(np.uint64) + np.uint64(1)
        return int(mix((raw * powers(_BASE, len(raw))).sum(dtype=np.uint64, keepdims=True))[0])

    def arcs(self, keys: np.ndarray) -> np.ndarray:
        """Position of each key among the pieces, or -1."""
        low = keys & np.uint64(0xFFFFF)
        at = self.slots[low] - 1
        found = np.where((at >= 0) & (self.keys[at] == keys), at, -1)
        again = np.flatnonzero(self.shared[low] & (found < 0))
        if len(again):
            near = np.minimum(np.searchsorted(self.keys, keys[again]), len(self.keys) - 1)
            found[again] = np.where(self.keys[near] == keys[again], near, -1)
        return found

    def forward(self, data: np.ndarray, prefix: np.ndarray, start: np.ndarray, end: np.ndarray):
        """Arc and share of the total for each (part, end position, length)."""
        span = int((end - start).max(initial=0))
        inverse = powers(pow(_BASE, -1, 1 << 64), len(data) + 1)
        total = np.zeros((len(start), span + 1))
        total[:, 0] = 1
        arc = np.full((len(start), span + 1, LONGEST + 1), -2, dtype=np.int32)
        share = np.zeros((len(start), span + 1, LONGEST + 1), dtype=np.float32)
        for to in range(1, span + 1):
            live = np.flatnonzero(end - start >= to)
            stop = start[live] + to
            flow = np.zeros((len(live), LONGEST + 1))
            for size in range(1, min(LONGEST, to) + 1):
                begin = stop - size
                found = self.arcs(mix((prefix[stop] - prefix[begin]) * inverse[begin]))
                weight = np.where(found >= 0, self.weights[found], self.byte_weight if size == 1 else 0.0)
                arc[live, to, size] = found
                flow[:, size] = weight * total[live, to - size]
            whole = flow.sum(axis=1)
            total[live, to] = whole
            share[live, to] = np.cumsum(flow, axis=1) / whole[:, None]
            if to % 8 == 0:  # keep the sums in range; only ratios matter
                total[live, max(0, to - LONGEST):to + 1] /= whole[:, None]
        return arc, share

    def sample(self, data: np.ndarray, offsets: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sampled piece ids of all rows in a row, and the offsets of each row's ids."""
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        cut = data == 0x20
        cut[1:] &= data[:-1] != 0x20
        cut[offsets[:-1][np.diff(offsets) > 0]] = True
        start = np.flatnonzero(cut)
        size = np.diff(np.append(start, len(data)))
        pieces = -(-size // PART)  # long runs are cut into parts
        nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        start, stop = np.repeat(start, pieces) + nth * PART, np.repeat(start + size, pieces)
        end = np.minimum(start + PART, stop)
        row = np.searchsorted(offsets, start, side="right") - 1
        prefix = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(_BASE, len(data)), out=prefix[1:])
        keys = mix((prefix[end] - prefix[start]) * powers(pow(_BASE, -1, 1 << 64), len(data) + 1)[start])
        _, example, which = np.unique(keys, return_index=True, return_inverse=True)
        chosen = np.full(len(data), -1, dtype=np.int32)
        order = np.argsort((end - start)[example], kind="stable")
        place = np.empty(len(order), dtype=np.int64)
        place[order] = np.arange(len(order))
        which = place[which]
        by_word = np.argsort(which, kind="stable")
        sizes = (end - start)[example][order]
        done = 0
        while done < len(order):  # distinct words of like length go together
            upto = min(len(order), done + max(64, 60_000 // int(sizes[min(len(order) - 1, done + 2000)])))
            some = example[order[done:upto]]
            arc, share = self.forward(data, prefix, start[some], end[some])
            mine = by_word[np.searchsorted(which[by_word], done):np.searchsorted(which[by_word], upto)]
            word, at = which[mine] - done, (end - start)[mine]
            while len(mine):
                here = start[mine] + at
                draw = mix(seeds[row[mine]] + mix((here - offsets[row[mine]]).astype(np.uint64)))
                u = (draw >> np.uint64(40)).astype(np.float32) / np.float32(1 << 24)
                length = np.maximum((share[word, at] <= u[:, None]).sum(axis=1), 1)
                taken = arc[word, at, np.minimum(length, LONGEST)]
                chosen[here - length] = np.where(taken >= 0, self.ids[taken], self.first_byte + data[here - length])
                at = at - length
                rest = at > 0
                mine, word, at = mine[rest], word[rest], at[rest]
            done = upto
        kept = np.flatnonzero(chosen >= 0)
        return chosen[kept], np.searchsorted(kept, offsets)

    def decode(self, ids) -> str:
        """The exact text of a segmentation."""
        return b"".join(self.bytes_of[k] for k in ids).decode()


def encode(docs: DataFrame, model: str, text: str = "text", key: str = "doc_id", sharpness: float = 1.0, seed: int = 0) -> DataFrame:
    """A sampled segmentation of every whole text: key and ``ids``.

    ``model`` is a SentencePiece file with byte pieces that every executor can
    read. A null or empty text has no ids. Rows that repeat a key and text get
    the same ids; other columns are not read.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.xxhash64(F.lit(seed), F.col(key)).alias("seed"))
    key_type = rows.schema["key"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(model, sharpness)
        for batch in batches:
            data, offsets = text_slices(batch.column("text"))
            seeds = batch.column("seed").to_numpy().view(np.uint64)
            for a, b in slabs(offsets):
                ids, cuts = lattice.sample(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], seeds[a:b])
                yield pa.RecordBatch.from_arrays([batch.column("key").slice(a, b - a), pa.ListArray.from_arrays(
                    pa.array(cuts.astype(np.int32)), pa.array(ids))], names=["key", "ids"])

    return rows.mapInArrow(run, f"key {key_type}, ids array<int>").withColumnRenamed("key", key)


def decode(encoded: DataFrame, model: str, key: str = "doc_id") -> DataFrame:
    """The exact texts of segmentations: key and ``text``. Null ids give a null text."""
    key_type = encoded.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(model)
        for batch in batches:
            texts = [None if ids is None else lattice.decode(ids) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(texts, pa.string())], names=["key", "text"])

    return encoded.select(F.col(key).alias("key"), "ids").mapInArrow(run, f"key {key_type}, text string").withColumnRenamed("key", key)
