"""Text quality from overlapping heuristics.

Heuristic labellers each vote that a text is of low quality. A label model
estimates their accuracies by expectation-maximisation, without any given
label, and its posterior labels train a linear scorer over hashed word shapes,
which scores every text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm import weaklabels as weak
from fleetlens.llm.wordhash import Words, find_words, mix, slabs, text_slices

# Byte -> shape: letters a or A, digits 0, bytes outside ASCII a, others themselves.
_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[97:123], _SHAPE[65:91], _SHAPE[48:58], _SHAPE[128:] = 97, 65, 48, 97
_AGAIN = np.uint64(0xA6A1)
HEURISTICS = ("many symbols", "mostly capitals", "long words", "repeated words", "few short words",
              "words end in symbols", "few words", "many digits", "lone symbols", "word after itself")


def repeated_words(words: Words) -> np.ndarray:
    """Which words equal the word before them in their row."""
    hashes, same = words.hashes(), np.zeros(len(words.row), dtype=bool)
    same[1:] = (hashes[1:] == hashes[:-1]) & (words.row[1:] == words.row[:-1])
    return same


def heuristic_votes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """0/1 votes for low quality: (rows, heuristics)."""
    n, shape = len(offsets) - 1, _SHAPE[data]
    words = find_words(data, offsets, lower=True)

    def per_row(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])
    lower, upper, digits = per_row(shape == 97), per_row(shape == 65), per_row(shape == 48)
    spaces = per_row((data == 32) | ((data >= 9) & (data <= 13)))
    letters = lower + upper
    visible = np.maximum(np.diff(offsets) - spaces, 1)
    count = np.diff(words.first)
    many = np.maximum(count, 1)
    size = words.end - words.start

    def over_words(flags: np.ndarray) -> np.ndarray:
        return np.bincount(words.row, weights=flags, minlength=n) / many
    rows, _, _ = weak.count_features(words.row, words.hashes())
    distinct = np.bincount(rows, minlength=n)
    tail = shape[np.maximum(words.end - 1, 0)] if len(shape) else words.end
    odd = (tail != 97) & (tail != 65) & (tail != 48) & ~np.isin(tail, np.frombuffer(b".,;:?\"')", np.uint8))
    return np.stack([
        (visible - letters - digits) / visible > 0.12, upper > 0.4 * np.maximum(letters, 1),
        over_words(size) > 11, (distinct < 0.35 * count) & (count > 40), over_words(size <= 3) < 0.12,
        over_words(odd) > 0.25, count < 5, digits > 0.25 * visible,
        over_words(odd & (size == 1)) > 0.15, over_words(repeated_words(words)) > 0.1], axis=1)


def words_again(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Rows of the words that equal the two words before them."""
    words = find_words(data, offsets, lower=True)
    same = repeated_words(words)
    return words.row[1:][same[1:] & same[:-1]]


def shape_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, feature) of the shape of each word's beginning and end, and of repeats."""
    again = words_again(data, offsets)
    words: Words = find_words(_SHAPE[data], offsets)
    begin = mix(words.hashes(2) ^ np.uint64(0x1234567))
    whole_end = words.end
    words.start = np.maximum(words.start, whole_end - 3)
    ends = words.hashes()
    return np.concatenate([words.row, words.row, again]), np.concatenate([begin, ends, np.full(len(again), _AGAIN)])


class ShapeScorer(weak.LinearScorer):
    """A linear scorer that reads word shapes instead of words."""

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        rows, at, times = self.known(*shape_features(data, offsets))
        value = self.weights[at, 0] + np.where(times > 1, self.weights[at, 1], 0)
        odds = np.bincount(rows, weights=value, minlength=len(offsets) - 1) + self.bias
        return 1 / (1 + np.exp(-np.clip(odds, -50, 50)))


def _observed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_slices(batch.column("text"))
        for a, b in slabs(offsets, weak.SLAB):
            part, at = data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
            votes = heuristic_votes(part, at).astype(np.uint8)
            rows, features, times = weak.count_features(*shape_features(part, at))
            cut = np.searchsorted(rows, np.arange(b - a + 1))
            yield pa.RecordBatch.from_arrays(
                [pa.array([v.tobytes() for v in votes], pa.binary()),
                 pa.array([features[x:y].tobytes() for x, y in zip(cut[:-1], cut[1:])], pa.binary()),
                 pa.array([np.minimum(times[x:y], 2).astype(np.uint8).tobytes() for x, y in zip(cut[:-1], cut[1:])], pa.binary())],
                names=["votes", "features", "times"])


def _patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often the heuristics voted in each combination, read as a binary number."""
    times = np.zeros(1 << len(HEURISTICS), np.int64)
    for batch in batches:
        data, offsets = text_slices(batch.column("text"))
        for a, b in slabs(offsets, weak.SLAB):
            votes = heuristic_votes(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
            times += np.bincount(votes @ (1 << np.arange(len(HEURISTICS))), minlength=len(times))
    yield pa.RecordBatch.from_pydict({"pattern": np.flatnonzero(times), "times": times[times > 0]})


def label_model(docs: DataFrame, text: str = "text") -> weak.LabelModel:
    """Reliability of the heuristics, estimated from the votes on all documents."""
    counts = (docs.select(F.coalesce(F.col(text), F.lit("")).alias("text")).mapInArrow(_patterns, "pattern long, times long")
              .groupBy("pattern").agg(F.sum("times").alias("times")).orderBy("pattern").collect())
    pattern = np.array([r.pattern for r in counts], np.int64)
    votes = pattern[:, None] >> np.arange(len(HEURISTICS)) & 1
    return weak.fit_label_model(votes, np.where(pattern > 0, 0.9, 0.05), times=np.array([r.times for r in counts], np.int64))


def train(docs: DataFrame, text: str = "text", key: str = "doc_id", sample: int = 20_000) -> ShapeScorer:
    """Fit the label model on all rows, and the scorer on its labels for about ``sample`` rows.

    The sample is chosen by a hash of the key. Null texts count as empty ones,
    repeated rows as often as they occur. From an empty table comes a scorer that
    gives every text one half.
    """
    share = F.pmod(F.xxhash64(F.col(key).cast("string"), F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    got = (docs.where(share < float(sample) / max(docs.count(), 1)).select(F.coalesce(F.col(text), F.lit("")).alias("text"))
           .mapInArrow(_observed, "votes binary, features binary, times binary").toArrow())
    features = [np.frombuffer(x.as_py(), np.uint64) for x in got.column("features")]
    if not features:
        plain = weak.empty_scorer(np.zeros(0, np.uint64))
        return ShapeScorer(plain.keys, plain.weights, plain.bias, plain.sieve)
    votes = np.stack([np.frombuffer(x.as_py(), np.uint8) for x in got.column("votes")])
    times = np.concatenate([np.frombuffer(x.as_py(), np.uint8) for x in got.column("times")])
    bad = label_model(docs, text).posterior(votes)
    row = np.repeat(np.arange(len(votes)), [len(x) for x in features])
    fitted = weak.fit_scorer(row, np.concatenate(features), times, 1 - bad, size=512)
    return ShapeScorer(fitted.keys, fitted.weights, fitted.bias, fitted.sieve)
