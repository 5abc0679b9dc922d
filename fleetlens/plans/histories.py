"""What happened to each device over time: lost frames, meter consumption, water
leaks, moves, and a gap-free hourly series.

All jobs leave out readings without a device name and those whose time is
unknown (stored as 1970-01-01 00:00 UTC). Repeated readings change nothing but
the row counts of the hourly series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions import HOUR_US, bucket_hour, utc_date
from fleetlens.operators.history import previous_row, runs


def timed(readings: DataFrame) -> DataFrame:
    """Readings of named devices whose time is known."""
    return readings.where(F.col("device_name").isNotNull() & (F.unix_micros("time") != 0))


def device_frame_loss(readings: DataFrame) -> DataFrame:
    """Frames received and lost, and counter restarts, per UTC day and device.

    A counter that is higher than in the device's frame before by more than one
    tells how many frames were lost; a lower one is a restart. Both count for the
    day of the later frame.
    """
    frames = timed(readings).where(F.col("frame_counter").isNotNull()).select("device_name", "time", "frame_counter").distinct()
    step = F.col("frame_counter").cast("long") - F.col("previous.frame_counter")
    return (previous_row(frames, ["device_name"], ["time", "frame_counter"], utc_date("time"))
            .groupBy(utc_date("time").alias("day"), "device_name")
            .agg(F.count(F.lit(1)).alias("received"),
                 F.coalesce(F.sum(F.when(step > 0, step - 1)), F.lit(0)).alias("lost"),
                 F.count_if(step < 0).alias("restarts"))
            .withColumn("loss_percentage", 100.0 * F.col("lost") / (F.col("received") + F.col("lost"))))


def meter_consumption(readings: DataFrame) -> DataFrame:
    """Pulses counted per UTC day and meter, across restarts of the counter.

    A reading adds the difference to the one before. If the counter fell, it
    started again from 0 and the reading adds all it shows. Pulses count for the
    day on which they were read, even after days without a reading.
    """
    counts = timed(readings).where(F.col("pulse_abs").isNotNull()).select("device_name", "time", "pulse_abs").distinct()
    now, before = F.col("pulse_abs").cast("long"), F.col("previous.pulse_abs")
    added = F.when(before.isNull(), 0).when(now < before, now).otherwise(now - before)
    return (previous_row(counts, ["device_name"], ["time", "pulse_abs"], utc_date("time"))
            .groupBy(utc_date("time").alias("day"), "device_name")
            .agg(F.sum(added).alias("pulses"), F.count_if(now < before).alias("restarts")))


def leak_incidents(readings: DataFrame) -> DataFrame:
    """Each water leak: its first and last wet time, and when the device was next dry.

    A device is wet at a time if any of its readings then says so. Gaps without
    readings don't end a leak; ``ended`` is NULL while it is open.
    """
    states = (timed(readings).where(F.col("waterleak").isNotNull()).groupBy("device_name", "time")
              .agg((F.max("waterleak") > 0).alias("wet"), F.min("dev_place").alias("dev_place")))
    return (runs(states, ["device_name"], "wet").where("wet")
            .select("device_name", F.col("time").alias("started"), F.col("last_time").alias("last_wet"),
                    F.col("next_time").alias("ended"), "dev_place"))


def device_assignments(readings: DataFrame) -> DataFrame:
    """Periods in which a device had one EUI, and one place.

    Values are compared in lower case without outer spaces; missing ones end
    nothing. Of several values at one time the smallest counts. ``valid_to`` is
    the start of the next period, NULL for the current one.
    """
    attributes = F.explode(F.array(*[F.struct(F.lit(name).alias("attribute"), F.lower(F.btrim(name)).alias("value"))
                                     for name in ("dev_eui", "dev_place")]))
    states = (timed(readings).select("device_name", "time", attributes.alias("a")).select("device_name", "time", "a.*")
              .where(F.col("value") != "").groupBy("device_name", "attribute", "time").agg(F.min("value").alias("value")))
    return (runs(states, ["device_name", "attribute"], "value")
            .select("device_name", "attribute", "value", F.col("time").alias("valid_from"),
                    F.col("last_time").alias("last_seen"), F.col("next_time").alias("valid_to")))


def regular_hourly_series(readings: DataFrame) -> DataFrame:
    """Temperature and humidity of every device and hour, without gaps.

    From the hour of a device's first reading to that of its last there is one
    row per hour. An hour without a value takes that of the latest hour that has
    one; the age says how many hours ago that was. The window runs over one row
    per device and hour, never over readings.
    """
    hours = (timed(readings).groupBy("device_name", bucket_hour("time").alias("hour"))
             .agg(F.count(F.lit(1)).alias("reading_count"), F.avg("temperature").alias("temperature"), F.avg("humidity").alias("humidity")))
    per_device = Window.partitionBy("device_name").orderBy("hour")
    until = F.coalesce(F.unix_micros(F.lead("hour").over(per_device)) - HOUR_US, F.unix_micros("hour"))
    latest = [F.last(F.when(F.col(c).isNotNull(), F.struct(F.col(c).alias("value"), F.unix_micros("hour").alias("at"))), ignorenulls=True)
              .over(per_device).alias(f"_{c}") for c in ("temperature", "humidity")]
    filled = hours.select("device_name", F.unix_micros("hour").alias("_from"), "reading_count", until.alias("_until"), *latest)
    every = filled.select("*", F.explode(F.sequence("_from", "_until", F.lit(HOUR_US))).alias("_at"))
    measured = [c for name in ("temperature", "humidity") for c in (
        F.col(f"_{name}.value").alias(name), ((F.col("_at") - F.col(f"_{name}.at")) / HOUR_US).cast("long").alias(f"{name}_age"))]
    return every.select(F.timestamp_micros("_at").alias("hour"), "device_name",
                        F.when(F.col("_at") == F.col("_from"), F.col("reading_count")).otherwise(F.lit(0)).cast("long").alias("reading_count"), *measured)
