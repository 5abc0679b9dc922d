"""Label model for overlapping weak voters, and a hashed linear scorer.

The label model is generative: each document has a hidden class, and each
voter fires with its own rate in either class. Expectation-maximisation
estimates the rates. Voters that fire together beyond what the class explains
share their evidence, by the correlations measured inside the classes.

The scorer is a logistic regression over hashed word features, trained on the
posterior labels, so it also knows words that no voter knows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.wordhash import find_words, mix, slabs, text_slices

PREFIXES = (4, 6, 8)
# Bytes of text worked on at once; a few dozen times as much memory is needed.
SLAB = 256 << 10


@dataclass
class LabelModel:
    """Rates at which voters fire in class 0 and 1, class share, evidence weights."""

    rates: np.ndarray  # (2, voters)
    prior: float
    weights: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of 0/1 votes."""
        fired = np.log(self.rates[1] / self.rates[0]) * self.weights
        silent = np.log((1 - self.rates[1]) / (1 - self.rates[0])) * self.weights
        odds = np.log(self.prior / (1 - self.prior)) + votes @ (fired - silent) + silent.sum()
        return 1 / (1 + np.exp(-np.clip(odds, -50, 50)))


def fit_label_model(votes: np.ndarray, start: np.ndarray, rounds: int = 100, times: np.ndarray | None = None,
                    known: tuple[float, float] | None = None) -> LabelModel:
    """Expectation-maximisation from a first guess of the class probabilities.

    ``times`` says how many documents voted as each row does; one if not given.
    ``known`` are the rates at which the first voter fires in class 0 and 1, if
    they need no estimate; its evidence then counts in full.
    """
    times = np.ones(len(votes)) if times is None else times.astype(np.float64)
    votes, belief = votes.astype(np.float64), np.clip(start.astype(np.float64), 0.02, 0.98)
    even = np.ones(votes.shape[1])
    for _ in range(rounds):
        ones, zeros = belief * times, (1 - belief) * times
        mass = np.array([zeros.sum(), ones.sum()]) + 2
        rates = np.clip(np.stack([zeros @ votes + 0.5, ones @ votes + 0.5]) / mass[:, None], 1e-3, 1 - 1e-3)
        if known:
            rates[:, 0] = known
        model = LabelModel(rates, float(np.clip(ones.sum() / max(times.sum(), 1), 0.01, 0.99)), even)
        now = model.posterior(votes)
        moved, belief = np.abs(now - belief).max(initial=0), now
        if moved < 1e-4:
            break
    # What is left of the votes after the class is taken out shows which voters repeat each other.
    rest = (votes - np.outer(1 - belief, model.rates[0]) - np.outer(belief, model.rates[1])) * np.sqrt(times)[:, None]
    rest /= np.sqrt((rest ** 2).sum(axis=0) + 1e-9)
    model.weights = 1 / (rest.T @ rest).clip(0, 1).sum(axis=1).clip(1)
    if known:
        model.weights[0] = 1
    return model


def row_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, feature) of each word and word beginning, one entry per occurrence.

    Words lose punctuation at their end; letters A-Z count as a-z.
    """
    words = find_words(data, offsets, lower=True)
    end = words.end.copy()
    for _ in range(3):
        last = words.data[np.maximum(end - 1, 0)] if len(words.data) else end
        end -= (end - words.start > 1) & (last < 0x30)
    words.end = end
    parts = [mix(words.hashes() ^ np.uint64(0x5BD1E995))] + [words.hashes(k) for k in PREFIXES]
    rows = np.tile(words.row, len(parts))
    features = np.concatenate(parts)
    kept = features != 0
    return rows[kept], features[kept]


def count_features(rows: np.ndarray, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (row, feature) pairs with the times each occurs."""
    order = np.lexsort((features, rows))
    rows, features = rows[order], features[order]
    new = np.ones(len(rows), dtype=bool)
    new[1:] = (rows[1:] != rows[:-1]) | (features[1:] != features[:-1])
    at = np.flatnonzero(new)
    return rows[at], features[at], np.diff(np.append(at, len(rows)))


@dataclass
class LinearScorer:
    """Logistic regression: weights for a feature seen once or more, and twice or more."""

    keys: np.ndarray
    weights: np.ndarray  # (keys, 2)
    bias: float
    sieve: np.ndarray  # which low 20 bits any key has

    def known(self, rows: np.ndarray, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows, key positions and counts of the features this scorer knows."""
        kept = self.sieve[features & np.uint64(0xFFFFF)]
        rows, features, times = count_features(rows[kept], features[kept])
        at = np.minimum(np.searchsorted(self.keys, features), max(0, len(self.keys) - 1))
        there = self.keys[at] == features if len(self.keys) else np.zeros(len(at), bool)
        return rows[there], at[there], times[there]

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of text."""
        rows, at, times = self.known(*row_features(data, offsets))
        value = self.weights[at, 0] + np.where(times > 1, self.weights[at, 1], 0)
        odds = np.bincount(rows, weights=value, minlength=len(offsets) - 1) + self.bias
        return 1 / (1 + np.exp(-np.clip(odds, -50, 50)))


def empty_scorer(keys: np.ndarray, bias: float = 0.0) -> LinearScorer:
    sieve = np.zeros(1 << 20, dtype=bool)
    sieve[keys & np.uint64(0xFFFFF)] = True
    return LinearScorer(keys, np.zeros((len(keys), 2)), bias, sieve)


def association(rows: np.ndarray, features: np.ndarray, belief: np.ndarray, support: int) -> tuple[np.ndarray, np.ndarray]:
    """Features in at least ``support`` rows and their signed link with class 1.

    The link is the root of the log-likelihood ratio of a rate per class
    against one common rate.
    """
    keys, at = np.unique(features, return_inverse=True)
    n = np.bincount(at, minlength=len(keys)).astype(np.float64)
    hit = np.bincount(at, weights=belief[rows], minlength=len(keys))
    often = n >= support
    keys, n, hit = keys[often], n[often], hit[often]
    ones, total = max(belief.sum(), 1e-9), max(len(belief), 1)
    zeros = max(total - ones, 1e-9)

    def entropy(k, m, rate):
        rate = np.clip(rate, 1e-9, 1 - 1e-9)
        return k * np.log(rate) + (m - k) * np.log(1 - rate)
    gain = entropy(hit, ones, hit / ones) + entropy(n - hit, zeros, (n - hit) / zeros) - entropy(n, total, n / total)
    return keys, np.sign(hit / ones - (n - hit) / zeros) * np.sqrt(np.maximum(2 * gain, 0))


def fit_scorer(rows: np.ndarray, features: np.ndarray, times: np.ndarray, belief: np.ndarray,
               size: int = 1024, support: int = 4, steps: int = 800, ridge: float = 0.02) -> LinearScorer:
    """Train on counted features of rows whose class-1 probability is ``belief``.

    Keeps the ``size`` features linked most with either class.
    """
    keys, link = association(rows, features, belief, support)
    keep = np.sort(np.argsort(-np.abs(link), kind="stable")[:size])
    share = float(np.clip(belief.mean() if len(belief) else 0.5, 0.01, 0.99))
    scorer = empty_scorer(keys[keep], np.log(share / (1 - share)))
    if not len(keep):
        return scorer
    at = np.minimum(np.searchsorted(scorer.keys, features), len(scorer.keys) - 1)
    there = scorer.keys[at] == features
    rows, column, times = rows[there], at[there], times[there]
    twice = times > 1
    rows, column = np.concatenate([rows, rows[twice]]), np.concatenate([column, column[twice] + len(keep)])
    n, width = len(belief), 2 * len(keep)
    weight, speed = np.zeros(width + 1), np.zeros(width + 1)
    weight[-1] = scorer.bias
    square = np.full(width + 1, 1e-8)
    for step in range(1, steps + 1):  # Adam on the full sample
        odds = np.bincount(rows, weights=weight[column], minlength=n) + weight[-1]
        error = (1 / (1 + np.exp(-np.clip(odds, -50, 50))) - belief) / n
        slope = np.append(np.bincount(column, weights=error[rows], minlength=width), error.sum())
        slope[:-1] += ridge / n * weight[:-1]
        speed = 0.9 * speed + 0.1 * slope
        square = 0.999 * square + 0.001 * slope ** 2
        weight -= 0.05 * (speed / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    scorer.weights = np.stack([weight[:len(keep)], weight[len(keep):width]], axis=1)
    scorer.bias = float(weight[-1])
    return scorer


def text_score(docs: DataFrame, scorer: LinearScorer, text: str = "text") -> Column:
    """``score`` (0 to 1) of a whole text column of ``docs``.

    A null or empty text gets the score of a text without any known word.
    """
    shared = docs.sparkSession.sparkContext.broadcast(scorer)

    @F.pandas_udf("double")
    def probability(texts: pd.Series) -> pd.Series:
        data, offsets = text_slices(pa.Array.from_pandas(texts, type=pa.large_string()))
        return pd.Series(np.concatenate([np.zeros(0)] + [
            shared.value.score(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]) for a, b in slabs(offsets, SLAB)]))

    return probability(F.coalesce(docs[text], F.lit(""))).alias("score")
