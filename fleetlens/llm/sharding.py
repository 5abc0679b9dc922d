"""Shards that all hold the mixture of the whole table.

Proportional stratified interleaving: the rows of each source are shuffled by a
seeded hash and ranked, all rows are sorted by their fractional rank (the share
of its source that lies before a row), and the sorted table is cut into equal
runs. A run then holds the same share of every source, give or take one row.

Ranks are counted in blocks. A small table of block sizes says how many rows lie
before each block, and rows are numbered inside their block, so a source that
holds a third of the table is spread over as many tasks as any other rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.graph import stage


def numbered(rows: DataFrame, group: str | None, block: Column, order: list[Column]) -> DataFrame:
    """``rows`` with each row's ``place`` in its group (from 0) and the group's ``total``.

    Rows are in the order of ``block``, a whole number, and then of ``order``.
    Without ``group`` all rows are one group; a null group is a group.
    """
    rows = rows.withColumn("block", block).withColumn("team", F.col(group) if group else F.lit(0))
    sizes = rows.groupBy(F.col("team").alias("its_team"), F.col("block").alias("its_block")).agg(F.count(F.lit(1)).alias("size"))
    team = Window.partitionBy("its_team")
    earlier = F.sum("size").over(team.orderBy("its_block").rowsBetween(Window.unboundedPreceding, -1))
    sizes = sizes.select("its_team", "its_block", F.coalesce(earlier, F.lit(0)).alias("before"), F.sum("size").over(team).alias("total"))
    inside = F.row_number().over(Window.partitionBy("team", "block").orderBy(*order))
    return (rows.withColumn("inside", inside)
            .join(sizes, F.col("team").eqNullSafe(F.col("its_team")) & (F.col("block") == F.col("its_block")))
            .withColumn("place", F.col("before") + F.col("inside") - 1)
            .drop("block", "team", "inside", "before", "its_team", "its_block"))


def interleave(docs: DataFrame, shards: int, source: str = "source", key: str = "doc_id", seed: int = 0) -> DataFrame:
    """All rows and columns of ``docs``, with the ``shard`` of each row and its ``slot`` there.

    Shards are numbered from 0, slots from 0 without a gap; row counts differ by
    at most one. Columns named ``shard`` or ``slot`` are replaced. Null sources
    are a source, null keys are keys, and repeated rows are rows of their own. An
    empty table gives an empty result. The same rows and seed give the same
    shards, except that rows with one key and source may change places.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    kept = [c for c in docs.columns if c not in ("shard", "slot")]
    count = docs.count()
    blocks = math.isqrt(count) + 1
    rows = docs.select(F.struct(*kept).alias("row"), F.col(source).alias("source"), F.col(key).alias("key"),
                       F.xxhash64(F.lit(seed), F.col(key)).alias("draw"))
    ranked = numbered(rows, "source", F.pmod("draw", F.lit(blocks)), [F.col("draw"), F.col("key")])
    share = (2 * F.col("place") + 1) / (2 * F.col("total"))
    shares, _ = stage(ranked.select("row", "source", share.alias("share")), "shares")
    placed = numbered(shares, None, F.floor(F.col("share") * blocks), [F.col("share"), F.col("source")])
    shard = F.expr(f"cast(place as bigint) * {shards} div {max(count, 1)}")
    first = F.expr(f"(shard * {count} + {shards - 1}) div {shards}")
    return placed.withColumn("shard", shard).select("row.*", F.col("shard").cast("int"), (F.col("place") - first).alias("slot"))
