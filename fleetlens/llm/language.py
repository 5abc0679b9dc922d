"""Language identification by prediction by partial matching.

For each language a tree of byte contexts of varying length holds symbol
counts. A text's code length under a language is the exact sum of
``-log2 p(byte | longest known context)``, where an unseen byte costs the
context's escape probability (distinct symbols over distinct symbols plus
total) and is then coded in the next shorter context, down to a uniform code
over the 256 bytes. The language with the shortest code wins.

All counts are frozen after training, so the trees of all languages are laid
out as one automaton: a state is the longest known context and each (state,
byte) has its next state and one code length per language. Texts are cut into
windows that start with the bytes before them, so many windows advance at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.wordhash import slabs, text_slices

UNKNOWN = "und"
DEPTH = 4
WINDOW = 256


@dataclass
class LanguageModel:
    """Automaton of all languages' context trees."""

    languages: list[str]
    symbols: np.ndarray  # byte -> symbol, 0 for bytes never seen in training
    following: np.ndarray  # (states, symbols) -> state
    bits: np.ndarray  # (states * symbols, languages)
    depth: int


def sample_labelled(labelled: DataFrame, text: str, lang: str, key: str, per_language: int,
                    max_languages: int = 1000) -> DataFrame:
    """About ``per_language`` rows of each language, chosen by a hash of the key.

    Of more than ``max_languages`` the most frequent are learned. Counting them
    reads no text. Rows without language are left out.
    """
    rows = labelled.select(*{text, lang, key}).where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    counts = rows.groupBy(F.col(lang).alias("_lang")).agg(F.count(F.lit(1)).alias("_n"))
    share = F.pmod(F.xxhash64(F.col(key).cast("string"), F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    return (rows.join(F.broadcast(counts.orderBy(F.desc("_n"), "_lang").limit(max_languages)), F.col(lang) == F.col("_lang"))
            .where(share < F.lit(float(per_language)) / F.col("_n"))
            .select(F.col(lang).alias("lang"), F.col(text).alias("text")))


def _grams(depth: int):
    """Counts of all byte strings of 1 to depth+1 bytes, by language."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), dtype=object)
            data, offsets = text_slices(batch.column("text"))
            for lang in np.unique(langs.astype(str)) if len(langs) else []:
                rows = np.flatnonzero(langs == lang)
                joined = np.concatenate([np.append(data[offsets[r]:offsets[r + 1]], np.uint8(0xFF)) for r in rows])
                code = np.zeros(len(joined), dtype=np.int64)
                clean = np.ones(len(joined), dtype=bool)
                for length in range(1, depth + 2):
                    if len(joined) < length:
                        break
                    last = joined[length - 1:]
                    code = (code[:len(last)] << 8) | last
                    clean = clean[:len(last)] & (last != 0xFF)
                    grams, n = np.unique(code[clean], return_counts=True)
                    yield pa.RecordBatch.from_pydict({
                        "lang": pa.array([str(lang)] * len(grams), pa.string()),
                        "length": pa.array(np.full(len(grams), length, np.int32)),
                        "gram": pa.array(grams), "n": pa.array(n.astype(np.int64))})
    return count


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
          per_language: int = 600, depth: int = DEPTH, max_cells: int = 8_000_000,
          max_languages: int = 1000, max_counts: int = 1_500_000) -> LanguageModel:
    """Fit the context trees on a bounded sample of labelled rows.

    ``per_language`` (in expectation) and ``max_languages`` bound the sample,
    ``max_counts`` the byte strings whose counts reach the driver, the most frequent
    first, and ``max_cells`` the code lengths kept, by raising the count a context needs.
    With no labelled rows the model has no language and predicts ``und``.
    """
    sample = sample_labelled(labelled, text, lang, key, per_language, max_languages)
    counted = (sample.mapInArrow(_grams(depth), "lang string, length int, gram long, n long")
               .groupBy("lang", "length", "gram").agg(F.sum("n").alias("n"))
               .where((F.col("n") > 1) | (F.col("length") <= 2))
               .orderBy(F.desc("n"), "length", "lang", "gram").limit(max_counts))
    table = counted.toArrow()
    lengths = table.column("length").to_numpy()
    grams, n = table.column("gram").to_numpy(), table.column("n").to_numpy()
    names = np.array(table.column("lang").to_pylist(), dtype=object)
    languages = sorted(set(names))
    which = np.searchsorted(languages, names.astype(str)) if languages else np.zeros(0, int)
    return build(languages, which, lengths, grams, n, depth, max_cells)


def build(languages: list[str], which: np.ndarray, lengths: np.ndarray, grams: np.ndarray,
          n: np.ndarray, depth: int, max_cells: int) -> LanguageModel:
    """Lay the counted byte strings out as an automaton with code lengths."""
    known = np.unique(grams[lengths == 1])
    symbols = np.zeros(256, dtype=np.int64)
    symbols[known] = np.arange(1, len(known) + 1)
    width, langs = len(known) + 1, max(1, len(languages))
    need = 2
    while True:  # contexts of one count are closed under taking parts
        contexts = [np.zeros(1, np.int64)] + [np.unique(grams[(lengths == k) & (n >= need)]) for k in range(1, depth + 1)]
        if sum(map(len, contexts)) * width * langs <= max_cells or sum(map(len, contexts)) == 1:
            break
        need *= 2
    begin = np.cumsum([0, *map(len, contexts)])
    following = np.zeros((begin[-1], width), dtype=np.int32)
    bits = np.full((begin[-1], width, langs), 8.0, dtype=np.float32)
    shorter = np.zeros(begin[-1], dtype=np.int64)
    for k, own in enumerate(contexts):
        rows = slice(begin[k], begin[k + 1])
        if k:
            suffix = own & ((1 << (8 * (k - 1))) - 1)
            shorter[rows] = begin[k - 1] + np.searchsorted(contexts[k - 1], suffix)
            following[rows], bits[rows] = following[shorter[rows]], bits[shorter[rows]]
        if k < depth and len(contexts[k + 1]):  # one byte more is a context too
            longer = contexts[k + 1]
            at = begin[k] + np.searchsorted(own, longer >> 8)
            following[at, symbols[longer & 255]] = begin[k + 1] + np.arange(len(longer))
        counts = np.zeros((len(own), width, langs), dtype=np.float32)
        took = lengths == k + 1
        parent = np.searchsorted(own, grams[took] >> 8)
        parent = np.minimum(parent, len(own) - 1)
        there = own[parent] == grams[took] >> 8
        counts[parent[there], symbols[grams[took][there] & 255], which[took][there]] = n[took][there]
        total, distinct = counts.sum(axis=1), (counts > 0).sum(axis=1)
        escape = np.where(total > 0, -np.log2(np.maximum(distinct, 1) / np.maximum(total + distinct, 1)), 0)
        coded = -np.log2(np.maximum(counts, 1) / np.maximum(total + distinct, 1)[:, None, :])
        bits[rows] = np.where(counts > 0, coded, bits[rows] + escape[:, None, :])
    return LanguageModel(languages, symbols, following, bits.reshape(-1, langs), depth)


def code_lengths(model: LanguageModel, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Bits each row costs under each language: (rows, languages)."""
    sizes = np.diff(offsets)
    pieces = -(-sizes // WINDOW)
    row = np.repeat(np.arange(len(sizes)), pieces)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    begin = offsets[:-1][row] + nth * WINDOW
    end = np.minimum(begin + WINDOW, offsets[1:][row])
    state = np.zeros(len(row), dtype=np.int64)
    width = model.following.shape[1]
    flat = model.following.ravel()
    cost = np.zeros((len(row), model.bits.shape[1]), dtype=np.float64)
    order = np.argsort(begin - end, kind="stable")  # long windows first, so ended ones fall off the end
    begin, end, row = begin[order], end[order], row[order]
    floor = offsets[:-1][row]
    symbol = model.symbols[data]
    for step in range(-model.depth, WINDOW):
        live = len(begin) if step < 0 else int(np.searchsorted(begin - end, -step, side="left"))
        if not live:
            break
        at = begin[:live] + step
        if step < 0:
            cell = state * width + symbol[np.maximum(at, 0)]
            state = np.where(at >= floor, flat[cell], 0).astype(np.int64)
        else:
            cell = state[:live] * width + symbol[at]
            cost[:live] += model.bits[cell]
            state = flat[cell].astype(np.int64)
    return np.stack([np.bincount(row, weights=cost[:, k], minlength=len(sizes)) for k in range(cost.shape[1])], axis=1)


def predict(docs: DataFrame, model: LanguageModel, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The language of every whole text: key, ``lang_pred``, ``score``, ``bits_per_byte``.

    A null text and one without any letter get ``und`` with score 0. The score
    is the posterior probability of the chosen language if each language's
    code length is averaged to 64 bytes. Ties go to the first language by
    name; repeated rows each get their row; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"),
                       F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("lettered"))
    key_type = rows.schema["key"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frozen = shared.value
        for batch in batches:
            data, offsets = text_slices(batch.column("text"))
            lettered = batch.column("lettered").to_numpy(zero_copy_only=False)
            for a, b in slabs(offsets):
                at = offsets[a:b + 1] - offsets[a]
                bits = code_lengths(frozen, data[offsets[a]:offsets[b]], at)
                each = bits / np.maximum(np.diff(at), 1)[:, None]
                best = bits.argmin(axis=1)
                low = each[np.arange(b - a), best]
                sure = 1 / np.exp2(-64 * (each - low[:, None])).sum(axis=1)
                known = lettered[a:b].astype(bool) & bool(frozen.languages)
                names = [frozen.languages[k] if ok else UNKNOWN for k, ok in zip(best, known, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key").slice(a, b - a), pa.array(names, pa.string()),
                     pa.array(np.where(known, sure, 0.0)), pa.array(np.where(known, low, 0.0))],
                    names=["key", "lang_pred", "score", "bits_per_byte"])

    return rows.mapInArrow(score, f"key {key_type}, lang_pred string, score double, bits_per_byte double") \
        .withColumnRenamed("key", key)
