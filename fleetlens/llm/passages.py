"""Removal of passages that an earlier document already has.

A window is a run of words. Each word covered by a window that also starts in
a document with a smaller key is removed. The work goes by recurring phrases:

1. every window marks its phrase of least hash, so equal windows mark equal
   phrases; phrases that two documents mark are confirmed as recurring;
2. documents with recurring phrases are dealt into shards, the phrases of a
   shard are compiled into an Aho-Corasick automaton, and its documents are
   streamed through it to locate every occurrence;
3. the windows that mark those occurrences are compared by their own hashes, and
   the smallest key that has a window keeps it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.graph import stage
from fleetlens.llm.wordhash import Words, find_words, runs, slabs, text_slices
from fleetlens.sources.fsutil import remove_own_folder

PHRASE = 8
SLAB = 256 << 10  # bytes of text at a time: the arrays for it take about 60 times as much
BROADCAST_ROWS = 200_000
WORD = r"[^\x20\x09-\x0D]+"
_POSITION = np.uint64((1 << 28) - 1)


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Least of every ``width`` consecutive values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def marked_phrases(words: Words, hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word of every window, first word of the phrase it marks, and all phrase hashes."""
    if len(hashes) < window:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    phrases = runs(hashes, PHRASE)
    ranked = (phrases & ~_POSITION) | np.arange(len(phrases), dtype=np.uint64)
    least = _sliding_min(ranked, window - PHRASE + 1)
    whole = np.flatnonzero(words.row[:len(least)] == words.row[window - 1:])
    return whole, (least[whole] & _POSITION).astype(np.int64), phrases


def _mark(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_slices(batch.column("text"))
            for a, b in slabs(offsets, SLAB):
                words = find_words(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                _, marks, phrases = marked_phrases(words, words.hashes(), window)
                at = np.unique(marks)
                rows = pa.array(words.row[at])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row").slice(a, b - a).take(rows), batch.column("key").slice(a, b - a).take(rows),
                     pa.array(phrases[at].view(np.int64))], names=["row", "key", "phrase"])
    return run


def _one_spaced(words: Words) -> tuple[str, np.ndarray]:
    """All words with one space around each, a character per byte, and where each starts."""
    sizes = words.end - words.start
    start = np.cumsum(sizes + 1) - sizes
    line = np.full(int(sizes.sum()) + len(sizes) + 1, 0x20, dtype=np.uint8)
    inside = np.zeros(len(words.data) + 1, dtype=np.int8)
    inside[words.start] += 1
    inside[words.end] -= 1
    target = np.ones(len(line), dtype=bool)
    target[start - 1], target[-1] = False, False
    line[target] = words.data[np.cumsum(inside[:-1]).astype(bool)]
    return line.tobytes().decode("latin-1"), start


def locate_phrases(words: Words, known: np.ndarray) -> np.ndarray:
    """First word of every occurrence of the phrases that start at the ``known`` words."""
    import ahocorasick
    line, start = _one_spaced(words)
    end = np.append(start, len(line))[known + PHRASE].tolist()
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for phrase in {line[a - 1:b] for a, b in zip(start[known].tolist(), end, strict=True)}:
        automaton.add_word(phrase)
    if not len(automaton):
        return np.zeros(0, np.int64)
    automaton.make_automaton()
    found = np.array([last - size + 2 for last, size in automaton.iter(line)], dtype=np.int64)
    return np.searchsorted(start, found)


def _windows(window: int):
    """Hashes of the windows that mark a recurring phrase, by shard of documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_slices(batch.column("text"))
            cuts = batch.column("phrases").offsets.to_numpy()
            recurring = batch.column("phrases").values.to_numpy().view(np.uint64)
            for a, b in slabs(offsets, SLAB):
                words = find_words(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                hashes = words.hashes()
                starts, marks, phrases = marked_phrases(words, hashes, window)
                at = np.unique(marks)
                located = np.zeros(len(hashes) + 1, dtype=bool)
                located[locate_phrases(words, at[np.isin(phrases[at], recurring[cuts[a]:cuts[b]])])] = True
                held = starts[located[marks]]
                every = runs(hashes, window)
                rows = words.row[held]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(every[held].view(np.int64)), batch.column("row").slice(a, b - a).take(pa.array(rows)),
                     batch.column("key").slice(a, b - a).take(pa.array(rows)), pa.array((held - words.first[rows]).astype(np.int32))],
                    names=["window", "row", "key", "at"])
    return run


def _without(window: int):
    """Cut the covered words out of a text; white space before a kept word stays."""
    def cut(text: str, blocks: np.ndarray, bits: np.ndarray) -> tuple[str, int]:
        raw = np.frombuffer(text.encode(), np.uint8)
        words = find_words(raw, np.array([0, len(raw)]))
        flags = np.unpackbits(np.ascontiguousarray(bits, dtype="<i8").view(np.uint8), bitorder="little").reshape(-1, 64)
        block, bit = np.nonzero(flags)
        begin = np.asarray(blocks, dtype=np.int64)[block] * 64 + bit
        depth = np.zeros(len(words.start) + 1, dtype=np.int64)
        depth[begin] += 1
        np.subtract.at(depth, begin + window, 1)
        gone = np.cumsum(depth)[:-1] > 0
        change = np.zeros(len(raw) + 1, dtype=np.int64)
        following = np.append(words.start[1:], len(raw))
        change[words.start[gone]] += 1
        np.subtract.at(change, following[gone], 1)
        return raw[np.cumsum(change)[:-1] == 0].tobytes().decode(), int(gone.sum())

    @F.pandas_udf("text string, n_removed long")
    def run(texts: pd.Series, blocks: pd.Series, bits: pd.Series) -> pd.DataFrame:
        rows = [(None, 0) if t is None else cut(t, b, m) for t, b, m in zip(texts, blocks, bits, strict=True)]
        return pd.DataFrame(rows, columns=["text", "n_removed"])
    return run


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def repeated_windows(docs: DataFrame, text: str, key: str, window: int) -> DataFrame:
    """Per row (by hash of key and text) the windows an earlier document has, as bits."""
    rows = docs.select(F.xxhash64(key, text).alias("row"), F.col(key).alias("key"), F.col(text).alias("text"))
    key_type = rows.schema["key"].dataType.simpleString()
    marked, marked_path = stage(rows.mapInArrow(_mark(window), f"row long, key {key_type}, phrase long"), "phrases")
    recurring = (marked.groupBy("phrase").agg(F.min("key").alias("least"), F.max("key").alias("most"))
                 .where("least < most").select("phrase"))
    shards, _ = stage(marked.join(recurring, "phrase").groupBy("row").agg(F.collect_set("phrase").alias("phrases")), "shards")
    remove_own_folder(docs.sparkSession, marked_path)
    if shards.count() <= BROADCAST_ROWS:  # else the join below leaves the other texts out by itself
        rows = rows.join(F.broadcast(shards.select("row")), "row", "left_semi")
    windows, _ = stage(rows.join(shards, "row").select("row", "key", "text", "phrases")
                       .mapInArrow(_windows(window), f"window long, row long, key {key_type}, at int"), "windows")
    kept_by = windows.groupBy("window").agg(F.min("key").alias("least"), F.max("key").alias("most")).where("least < most")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("at") % 64)
    return (windows.join(kept_by, "window").where("least < key")
            .groupBy("row", F.floor(F.col("at") / 64).cast("int").alias("block")).agg(F.bit_or(bit).alias("bits"))
            .groupBy("row").agg(F.collect_list(F.struct("block", "bits")).alias("marks")))


def remove_repeats(docs: DataFrame, text: str = "text", key: str = "doc_id", window: int = 50) -> DataFrame:
    """All rows and columns with repeated passages cut from the text, and ``n_removed`` words.

    Windows are judged on the given texts, not on what is left of them. A text
    without repeats, an empty one and a null one stay as they are; so does
    every text of a row whose key is null. Rows with the same key never take
    words from each other. A column named ``n_removed`` is replaced.
    """
    if window < 2 * PHRASE:
        raise ValueError(f"a window has at least {2 * PHRASE} words")
    marks, _ = stage(repeated_windows(docs, text, key, window), "repeats")
    few = marks.agg(F.count(F.lit(1)) + F.coalesce(F.sum(F.size("marks")), F.lit(0)) / 8).first()[0] <= BROADCAST_ROWS
    whole = docs.select(F.struct("*").alias("doc"), F.xxhash64(key, text).alias("row"))
    joined = whole.join(F.broadcast(marks) if few else marks, "row", "left")
    body = F.col("doc")[text]
    changed = _without(window)(F.when(F.col("marks").isNotNull(), body), F.transform("marks", lambda m: m["block"]),
                               F.transform("marks", lambda m: m["bits"]))
    return joined.select("doc", changed.alias("cut")).select(
        *[(F.coalesce("cut.text", body) if c == text else F.col("doc")[c]).alias(c) for c in docs.columns if c != "n_removed"],
        F.col("cut.n_removed").alias("n_removed"))
