"""Temperature across a fleet: sensors that drift from their neighbours, and a forecast."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions import DAY_US, HOUR_US, as_timestamp, bucket_hour, bucket_week, round_half_up
from fleetlens.functions.time import shift
from fleetlens.plans.histories import timed

FORECAST_FROM = dt.datetime(2025, 8, 25, tzinfo=dt.timezone.utc)
LEARNED_DAYS = 30
# A day's weight in the forecast falls to 1/e in this time.
MEMORY_DAYS = 7.0
# An hour of the day is drawn to the device's level as if that had been measured with this weight.
LEVEL_WEIGHT = 0.5
# Hours further outside the middle half than this many times its width are taken for faults.
FAULT_WIDTHS = 3.0


def sensor_drift(readings: DataFrame) -> DataFrame:
    """How far each sensor is off the others in its place, week by week.

    A device's level is the median of its temperatures in a week. It is compared
    with the median level of the other devices; ``drift`` is how much that has
    changed since the device's first week in the place. The levels of a place are
    put in order once: the median without one device is then one of three values in
    the middle, whichever device is left out. That window holds a row per device.
    """
    group = ["week", "place"]
    values = (timed(readings).where(F.col("dev_place").isNotNull() & F.col("temperature").isNotNull())
              .select(bucket_week("time").alias("week"), F.lower(F.btrim("dev_place")).alias("place"), "device_name", "time", "temperature")
              .distinct())
    levels = values.groupBy(*group, "device_name").agg(F.median("temperature").alias("level"))
    everyone = Window.partitionBy(*group)
    ranked = levels.select("*", F.count(F.lit(1)).over(everyone).alias("n"),
                           F.row_number().over(everyone.orderBy("level", "device_name")).alias("rank"))
    half = F.floor(F.col("n") / 2)
    middle = [F.max(F.when(F.col("rank") == half + k, F.col("level"))).over(everyone).alias(f"m{k}") for k in range(3)]
    after = F.col("rank") > half
    lower = F.when(after, F.col("m0")).otherwise(F.col("m1"))
    upper = F.when(F.col("n") % 2 == 0, lower).when(F.col("rank") > half + 1, F.col("m1")).otherwise(F.col("m2"))
    first = Window.partitionBy("place", "device_name").orderBy("week")
    return (ranked.where("n > 1").select("*", *middle)
            .select(*group, "device_name", (F.col("n") - 1).alias("peers"), (F.col("level") - (lower + upper) / 2).alias("offset"))
            .withColumn("drift", round_half_up(F.col("offset") - F.first("offset").over(first), 6))
            .select(*group, "device_name", "peers", round_half_up("offset", 6).alias("offset"), "drift"))


def temperature_forecast(readings: DataFrame, as_of=FORECAST_FROM, days: int = 7) -> DataFrame:
    """Expected temperature of each device for every hour of the coming days.

    The forecast is the device's daily course: the mean of each hour of the day over
    the last 30 days, recent days weighing more. Hours of the day with few values are
    drawn to the device's level, and those without any get it. Faulty values far
    outside the device's usual range are pulled to its edge first. Readings from
    ``as_of`` on are not read. Beyond the hourly means, a device is 720 rows at most.
    """
    start = as_timestamp(as_of)
    hours = (readings.where(F.col("device_name").isNotNull() & F.col("temperature").isNotNull()
                            & (F.col("time") >= shift(start, f"-{LEARNED_DAYS} days")) & (F.col("time") < start))
             .groupBy("device_name", bucket_hour("time").alias("at")).agg(F.avg("temperature").alias("value")))
    usual = hours.groupBy("device_name").agg(F.percentile("value", F.array(F.lit(0.25), F.lit(0.75))).alias("q"))
    width = FAULT_WIDTHS * (F.col("q")[1] - F.col("q")[0])
    kept = F.greatest(F.least("value", F.col("q")[1] + width), F.col("q")[0] - width)
    age = (F.unix_micros(start) - F.unix_micros("at")) / DAY_US
    hour_of_day = F.floor(F.pmod(F.unix_micros("at"), F.lit(DAY_US)) / HOUR_US).cast("int")
    courses = (hours.join(usual, "device_name").select("device_name", hour_of_day.alias("hod"), kept.alias("value"), F.exp(-age / MEMORY_DAYS).alias("w"))
               .groupBy("device_name", "hod").agg(F.sum(F.col("w") * F.col("value")).alias("sum"), F.sum("w").alias("w"))
               .groupBy("device_name").agg((F.sum("sum") / F.sum("w")).alias("level"),
                                           F.map_from_entries(F.collect_list(F.struct("hod", F.struct("sum", "w")))).alias("course")))
    ahead = F.explode(F.sequence(F.lit(0), F.lit(24 * days - 1))) if days > 0 else F.explode(F.array().cast("array<int>"))
    coming = courses.select("device_name", "level", "course", bucket_hour(start).alias("_from"), ahead.alias("_n"))
    coming = coming.withColumn("at", F.timestamp_micros(F.unix_micros("_from") + F.col("_n") * F.lit(HOUR_US)))
    known = F.try_element_at("course", hour_of_day)
    expected = ((F.coalesce(known["sum"], F.lit(0.0)) + LEVEL_WEIGHT * F.col("level")) / (F.coalesce(known["w"], F.lit(0.0)) + LEVEL_WEIGHT))
    return coming.select(F.col("at").alias("hour"), "device_name", expected.alias("temperature"))
