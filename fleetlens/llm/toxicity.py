"""Toxicity scores by weak supervision.

Many lexicon voters (a word occurs) and pattern voters (words with a certain
beginning occur, or occur twice) are mined from labelled texts. A generative
label model, in which the given label is a voter of known accuracy, estimates how
reliable the others are and how much they repeat each other. Its posterior labels train a linear classifier
over hashed words, which scores every text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm import weaklabels as weak
from fleetlens.llm.wordhash import slabs, text_slices

# How often a text that is not toxic, and one that is, is labelled toxic.
LABEL_RATES = (0.002, 0.98)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The counted features of each text, as one row per text."""
    for batch in batches:
        data, offsets = text_slices(batch.column("text"))
        for a, b in slabs(offsets, weak.SLAB):
            rows, features, times = weak.count_features(*weak.row_features(
                data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]))
            at = np.searchsorted(rows, np.arange(b - a + 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("label").slice(a, b - a),
                 pa.array([features[x:y].tobytes() for x, y in zip(at[:-1], at[1:])], pa.binary()),
                 pa.array([np.minimum(times[x:y], 2).astype(np.uint8).tobytes() for x, y in zip(at[:-1], at[1:])], pa.binary())],
                names=["label", "features", "times"])


def train(labelled: DataFrame, text: str = "text", label: str = "toxic", key: str = "doc_id",
          sample: int = 8000, voters: int = 96) -> weak.LinearScorer:
    """Fit on about ``sample`` labelled rows, chosen by a hash of their key.

    Rows whose label is null are left out. Without labelled rows no text is
    taken for toxic.
    """
    rows = labelled.where(F.col(label).isNotNull()).select(
        F.col(key).alias("key"), F.col(label).cast("int").alias("label"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    total = labelled.where(F.col(label).isNotNull()).count()
    share = F.pmod(F.xxhash64(F.col("key").cast("string"), F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    got = (rows.where(share < float(sample) / max(total, 1)).select("label", "text")
           .mapInArrow(_counted, "label int, features binary, times binary").toArrow())
    gold = got.column("label").to_numpy().astype(np.float64)
    if not len(gold):
        return weak.empty_scorer(np.zeros(0, np.uint64), bias=-50.0)
    # Features in fewer than four rows teach nothing; most of them go before the fit.
    seen = np.zeros(1 << 22, np.int32)
    for _, feature, _ in _entries(got):
        seen += np.bincount(feature & np.uint64(len(seen) - 1), minlength=len(seen)).astype(np.int32)
    kept = [[x[seen[feature & np.uint64(len(seen) - 1)] >= 4] for x in (row, feature, times)] for row, feature, times in _entries(got)]
    del got
    return fit(*(np.concatenate(part) for part in zip(*kept)), gold, voters)


def _entries(got: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Row, feature and count of all entries, some rows at a time."""
    first = 0
    for batch in got.to_batches(max_chunksize=1000):
        texts = [x.as_buffer() for x in batch.column("times")]
        rows = np.repeat(np.arange(first, first + len(batch), dtype=np.int32), [len(x) for x in texts])
        features = b"".join(x.as_buffer() for x in batch.column("features"))
        yield rows, np.frombuffer(features, np.uint64), np.frombuffer(b"".join(texts), np.uint8)
        first += len(batch)


def fit(row: np.ndarray, feature: np.ndarray, times: np.ndarray, gold: np.ndarray, voters: int) -> weak.LinearScorer:
    """Mine voters, fit the label model and train the classifier on its posterior labels."""
    votes = [gold > 0]
    for least in (1, 2):  # a feature that occurs, or occurs twice
        seen = times >= least
        keys, link = weak.association(row[seen], feature[seen], gold, support=max(4, len(gold) // 1000))
        for key in keys[np.argsort(-link, kind="stable")[:voters // 2]][: int((link > 3).sum())]:
            fires = np.zeros(len(gold), dtype=bool)
            fires[row[seen & (feature == key)]] = True
            votes.append(fires)
    table = np.stack(votes, axis=1)
    belief = weak.fit_label_model(table, gold, known=LABEL_RATES).posterior(table)
    return weak.fit_scorer(row, feature, times, belief)
