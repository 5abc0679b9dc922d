"""Rows of a key in time order: the row before each one, runs of equal values, and
the latest known value.

Keys are cut into blocks (days), so a key that holds a large share of all rows
never meets in one task. A block hands its last row on to the next one; only
those few rows are put in order across blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions import utc_date


def previous_row(rows: DataFrame, keys: Sequence[str], order: Sequence[str], block: Column,
                 newest_first: bool = False) -> DataFrame:
    """``rows`` with ``previous``: the row of the same keys just before, or NULL.

    ``order`` columns hold no NULLs and start with one that never decreases from
    block to block; their ties are broken by the columns after them. With
    ``newest_first`` the order is turned round, so ``previous`` is the next row.
    NULL keys are keys.
    """
    columns = rows.columns
    row = F.struct(*columns)
    in_order = [F.desc(c) if newest_first else F.asc(c) for c in order]
    rank = F.struct(*order)
    dealt = rows.select("*", block.alias("_block"), F.lit(False).alias("_handed"))
    edge = F.min_by(row, rank) if newest_first else F.max_by(row, rank)
    # The last row of each block, sent to the block that follows among those of its keys.
    following = F.lead("_block").over(Window.partitionBy(*keys).orderBy(F.desc("_block") if newest_first else F.asc("_block")))
    handed = (dealt.groupBy(*keys, "_block").agg(edge.alias("_last")).withColumn("_block", following)
              .where(F.col("_block").isNotNull()).select("_last.*", "_block", F.lit(True).alias("_handed")))
    inside = Window.partitionBy(*keys, "_block").orderBy(F.desc("_handed"), *in_order)
    return (dealt.unionByName(handed).withColumn("previous", F.lag(row).over(inside))
            .where(~F.col("_handed")).select(*columns, "previous"))


def runs(states: DataFrame, keys: Sequence[str], value: str, time: str = "time") -> DataFrame:
    """Longest runs of equal values of each key, in time order.

    ``states`` has one row per keys and time. Result: its columns as of the run's
    first row, with ``last_time`` (the run's last row) and ``next_time`` (the first
    row of the key's next run, NULL for the newest run). NULL is a value.
    """
    day = utc_date(time)
    before = F.col("previous")
    starts = (previous_row(states, keys, [time], day)
              .where(before.isNull() | ~before[value].eqNullSafe(F.col(value)))
              .withColumn("_end_before", before[time]).drop("previous"))
    newest = states.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(F.max(time).alias("_newest"))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    following = previous_row(starts, keys, [time], day, newest_first=True)
    condition = same[0]
    for one in same[1:]:
        condition = condition & one
    return (following.join(newest, condition)
            .withColumn("last_time", F.coalesce(F.col("previous._end_before"), F.col("_newest")))
            .withColumn("next_time", F.col(f"previous.{time}"))
            .select(*states.columns, "last_time", "next_time"))


def numbered_runs(rows: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, block: Column) -> DataFrame:
    """``rows`` with ``run``: the number of the longest run of equal values each is in.

    ``order`` and ``block`` are as for ``previous_row``; keys and values hold no
    NULLs. Runs go on across blocks; their numbers rise within the keys.
    """
    before = F.col("previous")
    marked = (previous_row(rows, keys, order, block).withColumn("_block", block)
              .withColumn("_starts", (before.isNull() | (before[value] != F.col(value))).cast("long")).drop("previous"))
    earlier = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (marked.groupBy(*keys, "_block").agg(F.sum("_starts").alias("_begun"))
              .select(*keys, "_block", F.coalesce(F.sum("_begun").over(earlier), F.lit(0)).alias("_before")))
    so_far = Window.partitionBy(*keys, "_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (marked.withColumn("_here", F.sum("_starts").over(so_far)).join(blocks, [*keys, "_block"])
            .select(*rows.columns, (F.col("_before") + F.col("_here")).alias("run")))


def latest_known(rows: DataFrame, known: DataFrame, key: str, time: str, value: str) -> DataFrame:
    """``rows`` with ``latest``: the value known for their key at their time, or NULL.

    ``known`` has ``key``, ``time`` and ``value``; the latest at or before a row's
    time counts, of several at that time the smallest. NULL keys know nothing and
    learn nothing; times hold no NULLs. Each day hands the value it ends with on to
    the days after it.
    """
    asked = rows.select(F.col(key).alias("_key"), F.col(time).alias("_time"), F.struct(*rows.columns).alias("_row"))
    told = (known.where(F.col(key).isNotNull() & F.col(value).isNotNull())
            .select(F.col(key).alias("_key"), F.col(time).alias("_time"), F.col(value).alias("_value")))
    every = asked.where("_key is not null").unionByName(told, allowMissingColumns=True).withColumn("_day", utc_date("_time"))
    newest = F.min(F.when(F.col("_value").isNotNull(), F.struct(-F.unix_micros("_time"), "_value")))
    earlier = Window.partitionBy("_key").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    # Without a time, what earlier days hand on comes first in its day.
    handed = (every.groupBy("_key", "_day").agg(newest["_value"].alias("_end"))
              .select("_key", "_day", F.last("_end", ignorenulls=True).over(earlier).alias("_value")).where("_value is not null"))
    # A fixed number of partitions: these short rows compress so well that partitions
    # merged by their compressed size would take many times that in memory.
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = every.unionByName(handed, allowMissingColumns=True).repartition(parts, "_key", "_day")
    until_now = (Window.partitionBy("_key", "_day").orderBy(F.asc_nulls_first("_time"), F.desc_nulls_last("_value"))
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = dealt.withColumn("latest", F.last("_value", ignorenulls=True).over(until_now)).where(F.col("_row").isNotNull()).select("_row.*", "latest")
    return found.unionByName(asked.where("_key is null").select("_row.*"), allowMissingColumns=True)
