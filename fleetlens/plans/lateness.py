"""Frames that arrive after their hour window closed, line by line.

The lateness policy is a watermark that trails the largest event time seen
so far by two hours: a frame is late when its one-hour window ended at or
before the watermark of all lines before it. That needs, for every frame,
the running maximum of ``time`` over all earlier lines — a prefix scan in
``line_id`` order, done here without sending the log through one task:

1. lines are cut into blocks of consecutive ``line_id``;
2. one maximum per block (a small aggregate), then a running maximum over
   the block maxima (one row per block, so this window is small);
3. inside each block, a running maximum over its own earlier lines (a
   window per block, bounded by the block size);
4. the watermark of a frame is the larger of the two, minus the lateness.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions import HOUR_US, bucket_hour
from fleetlens.functions.time import parse_interval_us

# Consecutive line ids per block: bounds the rows one task sorts in step 3.
BLOCK_IDS = 1 << 20


def watermark_before(frames: DataFrame, lateness="2 hours", block_ids: int = BLOCK_IDS,
                     seen_us: int | None = None) -> DataFrame:
    """Adds ``watermark``: max ``time`` of all earlier frames minus ``lateness``.

    ``seen_us`` is the largest time, in microseconds, of frames before these.
    """
    t = frames.withColumn("_block", F.floor(F.col("line_id") / F.lit(block_ids)))
    block_max = t.groupBy("_block").agg(F.max("time").alias("_bmax"))
    ordered = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    prefix = block_max.select("_block", F.max("_bmax").over(ordered).alias("_before_block"))
    within = Window.partitionBy("_block").orderBy("line_id").rowsBetween(Window.unboundedPreceding, -1)
    t = t.withColumn("_in_block", F.max("time").over(within)).join(prefix, "_block", "left")
    seen = F.greatest("_before_block", "_in_block", F.timestamp_micros(F.lit(seen_us).cast("long")))
    lag_us = parse_interval_us(lateness)
    return (t.withColumn("watermark", F.timestamp_micros(F.unix_micros(seen) - F.lit(lag_us)))
            .drop("_block", "_in_block", "_before_block"))


def late_by_us() -> Column:
    """Microseconds from the end of a frame's hour window to its ``watermark``."""
    return F.unix_micros("watermark") - (F.unix_micros(bucket_hour("time")) + F.lit(HOUR_US))


def on_time_frames(frames: DataFrame, lateness="2 hours", seen_us: int | None = None) -> DataFrame:
    """The frames whose hour window was still open when their line came."""
    w = watermark_before(frames, lateness, seen_us=seen_us)
    return w.where(F.coalesce(late_by_us() < 0, F.lit(True))).select(frames.columns)


def late_windows(frames: DataFrame, lateness="2 hours") -> DataFrame:
    """Windows that lost frames to lateness: hour, device, place and ``late_frames``."""
    w = watermark_before(frames.select("line_id", "device_name", "dev_place", "time"), lateness)
    return (w.where(late_by_us() >= 0).groupBy(bucket_hour("time").alias("hour"), "device_name", "dev_place")
            .agg(F.count(F.lit(1)).alias("late_frames")))


def late_frames(frames: DataFrame, lateness="2 hours", block_ids: int = BLOCK_IDS) -> DataFrame:
    """Accepted frames whose hour window ended at or before the watermark."""
    w = watermark_before(frames.select("line_id", "device_name", "time"), lateness, block_ids)
    late_us = late_by_us()
    return (w.where(late_us >= 0)
            .select("line_id", "device_name", "time", "watermark",
                    F.floor(late_us / F.lit(1_000_000)).cast("long").alias("lateness_seconds"))
            .orderBy("line_id"))
