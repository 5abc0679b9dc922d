"""Exact Jaccard self-join of word-shingle sets, as connected groups.

Two texts link when their shingle sets reach a Jaccard similarity. Only the
first hashes of a set, as many as the threshold lets two linked sets miss plus
one, are indexed: linked sets share one of them, whatever order all sets are
put in. Shingles that many texts have come last, then smaller hashes first.
Relations between sets keep the work small:

* equal sets are one class and are compared once;
* in an index list, positions are skipped by set size and by a parity sketch,
  whose differing bits never outnumber the differing shingles;
* a list first proposes only pairs of a few central sets with those close to
  them. Once these are verified, a set takes over the answers of the group it
  joined, and only pairs across groups are left to verify. Of those, each set
  first proposes the one most like it, so groups that belong together merge
  before their members are compared one by one.

No list longer than ``BLOCK`` meets in one task: it is dealt out as pairs of
blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.graph import connected_components, stage
from fleetlens.llm.wordhash import find_words, mix, runs, slabs, text_slices

BLOCK = 4096
SLAB = 256 << 10
LISTED_ROWS = 25_000
BROADCAST_KEYS = 500_000
SKETCH_BITS = (512, 4096)
SAMPLED_ROWS = 50_000
COMMON_FROM = 8


def shingle_sets(data: np.ndarray, offsets: np.ndarray, length: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each row; fewer words make one shingle."""
    words = find_words(data, offsets, lower=True)
    hashes = words.hashes()
    every = runs(hashes, length)
    sets = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        if b - a >= length:
            sets.append(np.unique(every[a:b - length + 1]))
        elif b > a:
            sets.append(mix(runs(hashes[a:b], b - a) + np.uint64(b - a)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def prefix_size(size: int, percent: int) -> int:
    """How many first hashes of a set it takes for any linked set to have one of them."""
    return size - -(-size * percent // 100) + 1 if size else 0


def indexed_hashes(shingles: np.ndarray, percent: int, common: np.ndarray) -> np.ndarray:
    """The hashes under which a set is indexed: ``common`` ones (sorted) only where others don't suffice."""
    wanted = prefix_size(len(shingles), percent)
    if not len(common):
        return shingles[:wanted]
    taken = wanted
    while True:
        first = shingles[:taken]
        often = common[np.minimum(np.searchsorted(common, first), len(common) - 1)] == first
        if taken >= len(shingles) or taken - often.sum() >= wanted:
            return np.concatenate([first[~often], first[often]])[:wanted]
        taken *= 2


def _identity(shingles: np.ndarray) -> int:
    """One hash for a set; equal sets share it."""
    folded = np.array([len(shingles), np.bitwise_xor.reduce(mix(shingles), initial=0), shingles.sum(dtype=np.uint64)], np.uint64)
    return int(mix(runs(folded, 3)).view(np.int64)[0])


def parity_sketch(shingles: np.ndarray) -> bytes:
    """For each value of the low hash bits whether an odd number of shingles has it.

    There are about as many bits as shingles, within ``SKETCH_BITS``; a wider
    sketch folds into a narrower one.
    """
    bits = min(max(SKETCH_BITS[0], 1 << max(0, len(shingles) - 1).bit_length()), SKETCH_BITS[1])
    odd = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd).tobytes()


def _describe(length: int, percent: int, common: np.ndarray):
    """Per row: key, set size, class, indexed hashes, parity sketch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_slices(batch.column("text"))
            for a, b in slabs(offsets, SLAB):
                sets = shingle_sets(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], length)
                heads = [indexed_hashes(s, percent, common) for s in sets]
                flat = np.concatenate([np.zeros(0, np.uint64), *heads]).view(np.int64)
                cuts = np.cumsum([0, *map(len, heads)]).astype(np.int32)
                sketches = [parity_sketch(s) for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key").slice(a, b - a), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([_identity(s) if len(s) else None for s in sets], pa.int64()),
                     pa.ListArray.from_arrays(pa.array(cuts), pa.array(flat)), pa.array(sketches, pa.binary())],
                    names=["key", "size", "class", "head", "sketch"])
    return run


def common_shingles(rows: DataFrame, length: int, percent: int) -> np.ndarray:
    """Sorted hashes of shingles that many texts have, as far as a sample of ``SAMPLED_ROWS`` rows shows.

    They only set the order in which a set's shingles are indexed, so a shingle
    that the sample misses makes a longer index list but loses no link.
    """
    share = min(1.0, SAMPLED_ROWS / max(1, rows.count()))
    wider = max(0, 100 - 3 * (100 - percent))  # also sees what takes the place of the common ones
    heads = rows.sample(share, seed=1).select(F.lit(0).alias("key"), "text").mapInArrow(
        _describe(length, wider, np.zeros(0, np.uint64)), "key int, size long, class long, head array<long>, sketch binary")
    often = (heads.select(F.explode("head").alias("hash")).groupBy("hash").count()
             .where(F.col("count") >= COMMON_FROM).select("hash").toArrow())
    return np.sort(often.column("hash").to_numpy().view(np.uint64))


class _Lists:
    """Index lists of one task: members with sizes and sketches, cut by list."""

    def __init__(self, table: pa.Table, percent: int):
        table = table.sort_by([("list", "ascending"), ("size", "ascending"), ("class", "ascending")])
        self.percent = percent
        self.ids = table.column("class").to_numpy()
        self.sizes = table.column("size").to_numpy()
        self.roots = table.column("root").to_numpy() if "root" in table.column_names else None
        sketches = table.column("sketch").to_pylist()
        self.words = np.array([len(s) // 8 for s in sketches], dtype=np.int64)
        self.folded = {}
        for width in np.unique(self.words).tolist():  # wider sketches can meet narrower ones
            rows = np.flatnonzero(self.words >= width)
            place = np.zeros(len(sketches), dtype=np.int64)
            place[rows] = np.arange(len(rows))
            self.folded[width] = place, np.array(
                [np.bitwise_xor.reduce(np.frombuffer(sketches[k], np.uint64).reshape(-1, width), axis=0) for k in rows.tolist()])
        lists = table.column("list").to_numpy()
        self.cuts = np.append(np.flatnonzero(np.append(True, lists[1:] != lists[:-1])), len(lists)) if len(lists) else np.zeros(1, int)

    def distance(self, one, others) -> np.ndarray:
        """Least number of differing shingles, or a large number where no link is possible."""
        one = np.broadcast_to(one, others.shape)
        narrow, bits = np.minimum(self.words[one], self.words[others]), np.zeros(len(others), dtype=np.int64)
        for width in np.unique(narrow).tolist():
            rows = narrow == width
            place, sketches = self.folded[width]
            bits[rows] = np.bitwise_count(sketches[place[one[rows]]] ^ sketches[place[others[rows]]]).sum(axis=1, dtype=np.int64)
        a, b = self.sizes[one], self.sizes[others]
        possible = (100 * np.minimum(a, b) >= self.percent * np.maximum(a, b)) & (bits * (100 + self.percent) <= (a + b) * (100 - self.percent))
        return np.where(possible, bits, 1 << 40)

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Possible pairs of all lists with two members."""
        first = self.cuts[:-1][np.diff(self.cuts) == 2]
        close = self.distance(first, first + 1) < 1 << 40
        return first[close], first[close] + 1

    def reach(self, one: int, a: int, b: int) -> slice:
        """Positions of one list, cut by set size, outside which nothing links with ``one``."""
        size = int(self.sizes[one])
        return slice(a + int(np.searchsorted(self.sizes[a:b], -(-size * self.percent // 100))),
                     a + int(np.searchsorted(self.sizes[a:b], size * 100 // self.percent, side="right")))

    def stars(self, a: int, b: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Possible pairs of one list: a few centres with those near them.

        The least class not yet in a star is the next centre, so lists with
        about the same members propose about the same pairs. A centre also
        meets the most similar member of earlier stars.
        """
        free = np.ones(len(self.ids), dtype=bool)
        for one in (a + np.argsort(self.ids[a:b])).tolist():
            if free[one]:
                near = self.reach(one, a, b)
                others = np.arange(near.start, near.stop)
                others = others[others != one]
                apart = self.distance(one, others)
                new = free[others]
                known = np.where(new, 1 << 40, apart)
                close = others[new & (apart < 1 << 40)]
                if len(known) and known.min() < 1 << 40:
                    close = np.append(close, others[known.argmin()])
                free[one], free[close] = False, False
                if len(close):
                    yield np.full(len(close), one), close


def _edges(ids: np.ndarray, found: list[tuple[np.ndarray, np.ndarray]]) -> pa.Table:
    u = np.concatenate([np.zeros(0, np.int64), *(ids[a] for a, _ in found)])
    v = np.concatenate([np.zeros(0, np.int64), *(ids[b] for _, b in found)])
    both = np.unique(np.stack([np.minimum(u, v), np.maximum(u, v)], axis=1), axis=0)
    both = both[both[:, 0] != both[:, 1]]
    return pa.table({"u": both[:, 0], "v": both[:, 1]})


def _propose(percent: int):
    """Stars of possible pairs of every list."""
    def run(table: pa.Table) -> pa.Table:
        lists = _Lists(table, percent)
        found = [lists.pairs()]
        for a, b in zip(lists.cuts[:-1].tolist(), lists.cuts[1:].tolist()):
            if b - a > 2:
                found.extend(lists.stars(a, b))
        return _edges(lists.ids, found)
    return run


def _across(percent: int, nearest: bool):
    """Possible pairs of every list whose members are in different groups.

    With ``nearest`` a member only proposes the one most like it; ``more`` then
    tells whether its list has further pairs.
    """
    def run(table: pa.Table) -> pa.Table:
        lists = _Lists(table, percent)
        root, more = lists.roots, False
        first, second = lists.pairs()
        apart = root[first] != root[second]
        found = [(first[apart], second[apart])]
        starts = lists.cuts[:-1]
        mixed = (np.diff(lists.cuts) > 2) & (np.minimum.reduceat(root, starts) != np.maximum.reduceat(root, starts))
        for a, b in zip(starts[mixed].tolist(), lists.cuts[1:][mixed].tolist()):
            _, at, size = np.unique(root[a:b], return_inverse=True, return_counts=True)
            met = np.zeros(b - a, dtype=bool)
            for one in (np.flatnonzero(at != size.argmax()) + a).tolist():  # the largest group's members are met from outside
                met[one - a] = True
                near = lists.reach(one, a, b)
                others = near.start + np.flatnonzero((root[near] != root[one]) & ~met[near.start - a:near.stop - a])
                apart = lists.distance(one, others)
                close = others[apart < 1 << 40]
                if nearest and len(close) > 1:
                    close, more = others[[apart.argmin()]], True
                if len(close):
                    found.append((np.full(len(close), one), close))
        edges = _edges(lists.ids, found)
        return edges.append_column("more", pa.array(np.full(len(edges), more)))
    return run


def _index_lists(classes: DataFrame) -> DataFrame:
    """Lists with two or more members: ``list``, ``class``, ``size``, ``sketch``.

    Hashes with the same members give one list.
    """
    postings = classes.select("class", F.explode("head").alias("hash"))
    often = (postings.groupBy("hash").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("class")).alias("members"))
             .where("n > 1"))
    listed = postings.join(often, "hash").select("members", "n", "class").distinct()
    parts = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("class"), parts.cast("long")).cast("int")
    blocks = F.when(F.col("n") <= BLOCK, F.array(F.lit(0))).otherwise(F.transform(
        F.sequence(F.lit(0), parts - 1), lambda j: F.least(own, j) * parts + F.greatest(own, j)))
    return (listed.select("class", "members", "n", F.explode(blocks).alias("block"))
            .select("class", F.xxhash64("members", "n", "block").alias("list"))
            .join(classes.select("class", "size", "sketch"), "class"))


def _verify(pairs: DataFrame, rows: DataFrame, classes: DataFrame, length: int, percent: int) -> DataFrame:
    """Those pairs of classes whose whole sets reach the similarity.

    The sets are made again from the texts of the classes in question. Their
    keys are broadcast up to ``BROADCAST_KEYS`` of them, and joined by a
    shuffle beyond.
    """
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_slices(batch.column("text"))
            for a, b in slabs(offsets, SLAB):
                found = shingle_sets(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], length)
                own = batch.column("class").slice(a, b - a)
                same = [len(s) > 0 and _identity(s) == c for s, c in zip(found, own.to_pylist(), strict=True)]  # keys may repeat
                yield pa.RecordBatch.from_arrays([own, pa.array([s.tobytes() for s in found], pa.binary())],
                                                 names=["class", "shingles"]).filter(pa.array(same, pa.bool_()))

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for x, y in zip(batch.column("x"), batch.column("y"), strict=True):
                a, b = (np.frombuffer(s.as_buffer(), np.uint64) for s in (x, y))
                at = np.searchsorted(b, a)
                shared = int((b[np.minimum(at, len(b) - 1)] == a).sum())
                kept.append(100 * shared >= percent * (len(a) + len(b) - shared))
            yield batch.select(["u", "v"]).filter(pa.array(kept, pa.bool_()))

    wanted = pairs.select(F.explode(F.array("u", "v")).alias("class")).distinct().join(classes.select("key", "class"), "class")
    wanted, _ = stage(wanted, "shingle-wanted")
    few = wanted.count() <= BROADCAST_KEYS
    whole = rows.join(F.broadcast(wanted) if few else wanted, "key").select("class", "text")
    whole, _ = stage(whole.mapInArrow(sets, "class long, shingles binary"), "shingle-sets")
    first = whole.select(F.col("class").alias("u"), F.col("shingles").alias("x"))
    second = whole.select(F.col("class").alias("v"), F.col("shingles").alias("y"))
    return pairs.join(first, "u").join(second, "v").select("u", "v", "x", "y").mapInArrow(similar, "u long, v long")


def join_groups(docs: DataFrame, text: str = "text", key: str = "doc_id", length: int = 5, percent: int = 80) -> DataFrame:
    """Groups of texts connected by links: key, ``n_shingles``, ``component_id``.

    Texts are split at white space after lower-casing A-Z; a set holds the
    hashes of all runs of ``length`` words. Two rows link at a Jaccard
    similarity of ``percent`` hundredths or more. ``component_id`` is the
    smallest key reachable by links. Rows without words have size 0 and link
    with nothing, so they keep their own key. Repeated rows each get their row.
    """
    key_type = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    described, _ = stage(rows.mapInArrow(_describe(length, percent, common_shingles(rows, length, percent)),
                                         f"key {key_type}, size long, class long, head array<long>, sketch binary"), "shingle-heads")
    members, _ = stage(described.where(F.col("class").isNotNull()).groupBy("class").agg(F.min("key").alias("first")), "shingle-classes")
    classes = described.join(_sized(members), [described["class"] == members["class"], F.col("key") == F.col("first")], "left_semi")
    lists, _ = stage(_index_lists(classes), "shingle-lists")
    shards = max(1, -(-lists.count() // LISTED_ROWS))
    shard = F.pmod("list", F.lit(shards))
    stars, _ = stage(lists.groupBy(shard.alias("shard")).applyInArrow(_propose(percent), "u long, v long").distinct(), "shingle-pairs")
    links, _ = stage(_verify(stars, rows, classes, length, percent), "shingle-links")
    roots, nearest = connected_components(links), True
    while True:
        grouped = lists.join(roots, lists["class"] == roots["node"], "left").select(lists["*"], F.coalesce("root", "class").alias("root"))
        left, _ = stage(grouped.groupBy(shard.alias("shard")).applyInArrow(_across(percent, nearest), "u long, v long, more boolean")
                        .groupBy("u", "v").agg(F.max("more").alias("more")), "shingle-pairs")
        new, _ = stage(_verify(left.select("u", "v"), rows, classes, length, percent), "shingle-links")
        found = new.count()
        if found:
            links = links.union(new)
            roots = connected_components(links)
        if not nearest or left.where("more").isEmpty():
            break
        nearest = 2 * found > left.count()  # once most of the nearest pairs are no links, all others are compared
    named = (members.join(roots, members["class"] == roots["node"], "left")
             .select("class", "first", F.coalesce("root", "class").alias("root")))
    smallest = named.groupBy("root").agg(F.min("first").alias("component_id"))
    answer = named.join(smallest, "root").select("class", "component_id")
    return (described.select("key", "size", "class").join(answer, "class", "left")
            .select(F.col("key").alias(key), F.col("size").alias("n_shingles"), F.coalesce("component_id", "key").alias("component_id")))


def keep_one(docs: DataFrame, text: str = "text", key: str = "doc_id", length: int = 5, percent: int = 80) -> DataFrame:
    """All columns of one row per group: the one with the smallest key.

    Rows without words stay, and a null key is the smallest. Rows are told apart
    by key and text, so a text that shares its key with a near copy of another
    one is judged by itself. Of rows that repeat both, one stays. An empty table
    gives an empty result.
    """
    own = F.struct(F.col(key).alias("key"), F.xxhash64(F.col(text)).alias("text"))
    whole = docs.select(F.struct("*").alias("doc"), own.alias("own"), F.col(text).alias("text"))
    groups, _ = stage(join_groups(whole, "text", "own", length, percent).select(F.col("own").alias("row"), "component_id"), "groups")
    dropped = groups.where("row != component_id").select("row").distinct()
    again = groups.groupBy("row").count().where("count > 1").select("row")
    same = F.col("own") == F.col("row")
    kept = whole.join(_sized(dropped), same, "left_anti")
    if not again.isEmpty():
        repeated = kept.join(_sized(again), same, "left_semi").dropDuplicates(["own"])
        kept = kept.join(_sized(again), same, "left_anti").unionByName(repeated)
    return kept.select("doc.*")


def _sized(keys: DataFrame) -> DataFrame:
    """Keys to broadcast if they are few, else to join by a shuffle."""
    return F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys
