"""Token ids of whole texts by a tokenizer file, each distinct piece encoded once."""

from __future__ import annotations

import os

import numpy as np

from fleetlens.llm.wordhash import mix, powers

_BASE = 0x9E3779B97F4A7C15 | 1
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
JOINED = 256


def cut_pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the pieces of each row, and the number of pieces per row.

    A piece starts where ASCII white space follows a letter-like character.
    After other characters outside ASCII, some of which are white space
    themselves, there is no cut.
    """
    space = _SPACE[data]
    cut = space.copy()
    cut[1:] &= ~space[:-1]
    after = np.flatnonzero(cut[1:] & (data[:-1] >= 0x80)) + 1
    lead = data[np.maximum(after - 2, 0)]
    cut[after[(lead < 0xC3) | (lead > 0xDF)]] = False
    full = offsets[:-1][np.diff(offsets) > 0]
    cut[full] = True
    starts = np.flatnonzero(cut)
    return starts, np.diff(np.searchsorted(starts, offsets))


class PieceEncoder:
    """Encodes texts with a byte-level BPE tokenizer through a piece cache.

    Such a tokenizer never joins a character to white space that follows it,
    so a text's ids are those of its pieces (white space and the word after
    it) in a row. New pieces are encoded many at a time as one text and taken
    apart by the tokens' byte lengths. The cache is a few arrays, sorted by piece
    hash; it starts anew once they hold ``max_cached`` bytes.
    """

    def __init__(self, path: str, max_cached: int = 32 << 20):
        # One Spark task is one thread; more of them would only take memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.sizes = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        self.sizes[list(vocabulary.values())] = [len(token) for token in vocabulary]
        self.max_cached = max_cached
        self._forget()

    def _forget(self) -> None:
        self.keys, self.begin, self.ids = np.zeros(0, np.uint64), np.zeros(1, np.int64), np.zeros(0, "<u4")
        self.place = np.zeros(0, np.int64)

    def _learn(self, keys: np.ndarray, coded: list[bytes]) -> None:
        """Keep the ids of new pieces, whose hashes are sorted."""
        sizes = np.fromiter(map(len, coded), np.int64, len(coded)) // 4
        into = np.searchsorted(self.keys, keys)
        self.keys = np.insert(self.keys, into, keys)
        self.place = np.insert(self.place, into, np.arange(len(keys)) + len(self.begin) - 1)
        self.begin = np.concatenate([self.begin, self.begin[-1] + np.cumsum(sizes)])
        self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(coded), dtype="<u4")])

    def _encode_new(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of each piece, as little-endian 32-bit integers."""
        plain = [k for k, p in enumerate(pieces) if _SPACE[p[0]] and not _SPACE[p[-1]] and p[-1] < 0x80]
        odd = sorted(set(range(len(pieces))).difference(plain))
        out: list[bytes] = [b""] * len(pieces)
        encode = self.tokenizer.encode_batch_fast
        for k, coded in zip(odd, encode([pieces[k].decode() for k in odd], add_special_tokens=False), strict=True):
            out[k] = np.array(coded.ids, dtype="<u4").tobytes()
        texts = [b"".join(pieces[k] for k in plain[a:a + JOINED]).decode() for a in range(0, len(plain), JOINED)]
        if texts:
            ids = np.concatenate([np.array(x.ids, dtype="<u4") for x in encode(texts, add_special_tokens=False)])
            ends = np.searchsorted(np.cumsum(self.sizes[ids]), np.cumsum([len(pieces[k]) for k in plain])) + 1
            body, start = ids.tobytes(), 0
            for k, end in zip(plain, ends.tolist(), strict=True):
                out[k] = body[4 * start:4 * end]
                start = end
        return out

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows in a row, and the offsets of each row's ids."""
        if not len(data):
            return np.zeros(0, "<u4"), np.zeros(len(offsets), np.int64)
        starts, per_row = cut_pieces(data, offsets)
        ends = np.append(starts[1:], len(data))
        prefix = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(_BASE, len(data)), out=prefix[1:])
        inverse = powers(pow(_BASE, -1, 1 << 64), len(data))
        keys = mix((prefix[ends] - prefix[starts]) * inverse[starts])
        distinct, example, which = np.unique(keys, return_index=True, return_inverse=True)
        if self.keys.nbytes + self.place.nbytes + self.begin.nbytes + self.ids.nbytes > self.max_cached:
            self._forget()
        new = np.ones(len(distinct), dtype=bool)
        if len(self.keys):
            new = self.keys[np.minimum(np.searchsorted(self.keys, distinct), len(self.keys) - 1)] != distinct
        if new.any():
            body = data.tobytes()
            pieces = [body[a:b] for a, b in zip(starts[example[new]].tolist(), ends[example[new]].tolist(), strict=True)]
            self._learn(distinct[new], self._encode_new(pieces))
        place = self.place[np.searchsorted(self.keys, distinct)][which]
        begin, sizes = self.begin[place], self.begin[place + 1] - self.begin[place]
        total = np.concatenate([[0], np.cumsum(sizes)])
        at = np.repeat(begin - total[:-1], sizes) + np.arange(total[-1])
        return self.ids[at], total[np.concatenate([[0], np.cumsum(per_row)])]
