"""Time-series, fleet-health and data-quality reports over the readings.

Each report is a function from the readings DataFrame (and parameters) to a
result DataFrame. Grouped reports aggregate partially on every task before
their shuffle; ``top-n`` reports end in an ordered limit that Spark plans
as a per-task top-k followed by a final merge. Next to most reports is a
constant holding DuckDB SQL that states the same result over a view named
``readings``; the tests compare the two.

Sort order: NULL keys sort last ascending, and every report adds its
remaining key columns as tie-breakers so results are deterministic.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions import (
    asc_last, bucket_15min, bucket_day, bucket_hour, bucket_week, round_half_up,
    round_to_int, safe_ratio, utc_date,
)
from fleetlens.functions.time import as_timestamp, shift
from fleetlens.operators.timeseries import (
    calendar_with_counts, daily_counts, deviation_outliers, latest_per_key,
    moving_average, null_profile as _null_profile, rows_at_extremes,
)
from fleetlens.plans import sqlparts as q

# Default clock for reports that look back from "now": the end of the data span.
DEFAULT_AS_OF = dt.datetime(2025, 9, 1, tzinfo=dt.timezone.utc)



def _count():
    """COUNT(*): every row, NULLs and repeats included."""
    return F.count(F.lit(1))


def _recent(r: DataFrame, as_of, lookback) -> DataFrame:
    """Rows with time strictly after as_of - lookback (no upper bound)."""
    return r.where(F.col("time") > shift(as_of_col(as_of), f"-{lookback}" if isinstance(lookback, str) else -lookback))


def as_of_col(as_of):
    return as_timestamp(DEFAULT_AS_OF if as_of is None else as_of)


# --------------------------------------------------------------------------
# Table-wide counts
# --------------------------------------------------------------------------

def total_records(r: DataFrame) -> DataFrame:
    """Number of stored readings, repeats and rows with nulls included."""
    return r.agg(_count().alias("total_records"))


TOTAL_RECORDS_SQL = "SELECT count(*) AS total_records FROM readings"


def date_range(r: DataFrame) -> DataFrame:
    """First and last UTC date and the days between them (no +1)."""
    b = r.agg(F.min("time").alias("lo"), F.max("time").alias("hi"))
    return b.select(utc_date("lo").alias("earliest_date"), utc_date("hi").alias("latest_date"),
                    F.datediff(utc_date("hi"), utc_date("lo")).cast("int").alias("days_of_data"))


DATE_RANGE_SQL = f"""
SELECT {q.date('min(time)')} AS earliest_date, {q.date('max(time)')} AS latest_date,
       CAST({q.date('max(time)')} - {q.date('min(time)')} AS INTEGER) AS days_of_data
FROM readings"""


def device_inventory(r: DataFrame) -> DataFrame:
    """Rows and first/last date per (device, EUI, place); busiest first."""
    keys = ["device_name", "dev_eui", "dev_place"]
    g = r.groupBy(*keys).agg(_count().alias("record_count"), F.min("time").alias("lo"),
                             F.max("time").alias("hi"))
    return (g.select(*keys, "record_count", utc_date("lo").alias("first_reading"),
                     utc_date("hi").alias("last_reading"))
            .orderBy(F.desc("record_count"), *[asc_last(k) for k in keys]))


DEVICE_INVENTORY_SQL = f"""
SELECT device_name, dev_eui, dev_place, count(*) AS record_count,
       {q.date('min(time)')} AS first_reading, {q.date('max(time)')} AS last_reading
FROM readings GROUP BY ALL
ORDER BY record_count DESC, device_name NULLS LAST, dev_eui NULLS LAST, dev_place NULLS LAST"""


def device_summary(r: DataFrame) -> DataFrame:
    """Rows and first/last date per (device, place); busiest first."""
    keys = ["device_name", "dev_place"]
    g = r.groupBy(*keys).agg(_count().alias("records"), F.min("time").alias("lo"),
                             F.max("time").alias("hi"))
    return (g.select(*keys, "records", utc_date("lo").alias("first_reading"),
                     utc_date("hi").alias("last_reading"))
            .orderBy(F.desc("records"), *[asc_last(k) for k in keys]))


DEVICE_SUMMARY_SQL = f"""
SELECT device_name, dev_place, count(*) AS records,
       {q.date('min(time)')} AS first_reading, {q.date('max(time)')} AS last_reading
FROM readings GROUP BY ALL
ORDER BY records DESC, device_name NULLS LAST, dev_place NULLS LAST"""


def records_per_device(r: DataFrame) -> DataFrame:
    """Rows per (device, place), as printed after an import."""
    keys = ["device_name", "dev_place"]
    return (r.groupBy(*keys).agg(_count().alias("records"))
            .orderBy(F.desc("records"), *[asc_last(k) for k in keys]))


RECORDS_PER_DEVICE_SQL = """
SELECT device_name, dev_place, count(*) AS records FROM readings GROUP BY ALL
ORDER BY records DESC, device_name NULLS LAST, dev_place NULLS LAST"""


def distinct_counts(r: DataFrame) -> DataFrame:
    """Exact distinct non-null device names and places."""
    return r.agg(F.count_distinct("device_name").alias("unique_devices"),
                 F.count_distinct("dev_place").alias("unique_locations"))


DISTINCT_COUNTS_SQL = """
SELECT count(DISTINCT device_name) AS unique_devices, count(DISTINCT dev_place) AS unique_locations
FROM readings"""


# log2 of the HLL sketch's bucket count: 2^14 buckets give a relative
# standard error of about 0.8%, so a 5% bound is more than six deviations.
HLL_LG_K = 14


def approx_distinct(col: str, lg_k: int = HLL_LG_K):
    """Distinct non-null values estimated with a mergeable HLL sketch."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))


def approx_distinct_counts(r: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Sketch estimates of distinct devices, EUIs, places and gateways.

    Each task builds one small sketch per column and only sketches are
    shuffled, so the cost does not grow with the number of distinct values;
    small counts come out exact.
    """
    return r.agg(*[approx_distinct(c, lg_k).alias(a) for c, a in [
        ("device_name", "approx_devices"), ("dev_eui", "approx_euis"),
        ("dev_place", "approx_places"), ("gateway_id", "approx_gateways")]])


def dataset_stats(r: DataFrame, size_bytes: int | None = None) -> DataFrame:
    """Five text rows: records, date range, days, devices and table size."""
    from fleetlens.functions import human_size
    b = r.agg(_count().alias("n"), F.min("time").alias("lo"), F.max("time").alias("hi"),
              F.count_distinct("device_name").alias("d"))
    lo, hi = utc_date("lo"), utc_date("hi")
    size = human_size(F.lit(size_bytes).cast("long")) if size_bytes is not None \
        else F.lit(None).cast("string")
    rows = b.select(
        F.col("n").cast("string").alias("v0"),
        F.concat(F.date_format(lo, "yyyy-MM-dd"), F.lit(" to "), F.date_format(hi, "yyyy-MM-dd")).alias("v1"),
        F.datediff(hi, lo).cast("string").alias("v2"),
        F.col("d").cast("string").alias("v3"),
        size.alias("v4"))
    return rows.selectExpr(
        "stack(5, 'Total Records', v0, 'Date Range', v1, 'Days of Data', v2, "
        "'Unique Devices', v3, 'Database Size', v4) as (metric, value)")


def dataset_summary_line(r: DataFrame) -> DataFrame:
    """'Records: N, Date range: A to B, Devices: D'; NULL for an empty table."""
    b = r.agg(_count().alias("n"), F.min("time").alias("lo"), F.max("time").alias("hi"),
              F.count_distinct("device_name").alias("d"))
    return b.select(F.concat(F.lit("Records: "), F.col("n").cast("string"),
                             F.lit(", Date range: "), F.col("lo").cast("string"),
                             F.lit(" to "), F.col("hi").cast("string"),
                             F.lit(", Devices: "), F.col("d").cast("string")).alias("summary"))


def import_statistics(r: DataFrame) -> DataFrame:
    """Per (device, place) counts, each row carrying the whole-table figures.

    The figures are computed once from the small grouped result, as one
    scalar subquery holding a struct.
    """
    keys = ["device_name", "dev_place"]
    g = r.groupBy(*keys).agg(_count().alias("records"), F.min("time").alias("_lo"),
                             F.max("time").alias("_hi"))
    tot = g.agg(F.struct(F.sum("records").cast("long").alias("n"), F.min("_lo").alias("lo"),
                         F.max("_hi").alias("hi"),
                         F.count_distinct("device_name").alias("d"),
                         F.count_distinct("dev_place").alias("p")).alias("t")).scalar()
    return (g.select(*keys, "records", tot["n"].alias("total_records"),
                     tot["lo"].alias("earliest"), tot["hi"].alias("latest"),
                     tot["d"].alias("unique_devices"), tot["p"].alias("unique_locations"))
            .orderBy(F.desc("records"), *[asc_last(k) for k in keys]))


IMPORT_STATISTICS_SQL = """
SELECT device_name, dev_place, count(*) AS records,
       (SELECT count(*) FROM readings) AS total_records,
       (SELECT min(time) FROM readings) AS earliest,
       (SELECT max(time) FROM readings) AS latest,
       (SELECT count(DISTINCT device_name) FROM readings) AS unique_devices,
       (SELECT count(DISTINCT dev_place) FROM readings) AS unique_locations
FROM readings GROUP BY device_name, dev_place
ORDER BY records DESC, device_name NULLS LAST, dev_place NULLS LAST"""


# --------------------------------------------------------------------------
# Latest and recent rows
# --------------------------------------------------------------------------

LATEST_COLUMNS = ["device_name", "dev_place", "time", "temperature", "humidity", "dewpoint",
                  "vdd", "rssi", "lora_snr"]


def latest_per_device(r: DataFrame) -> DataFrame:
    """The newest row of each device, its values as they are (NULLs kept)."""
    latest = latest_per_key(r, "device_name", "time", LATEST_COLUMNS[1:])
    return latest.select(*LATEST_COLUMNS).orderBy(asc_last("device_name"))


def recent_readings(r: DataFrame, n: int = 10) -> DataFrame:
    """The n newest readings overall."""
    cols = ["time", "device_name", "dev_place", "temperature", "humidity", "battery_mv"]
    return (r.select("time", "device_name", "dev_place", "temperature", "humidity",
                     F.col("vdd").alias("battery_mv"))
            .orderBy(F.desc("time"), *[asc_last(c) for c in cols[1:]]).limit(n))


RECENT_READINGS_SQL = """
SELECT time, device_name, dev_place, temperature, humidity, vdd AS battery_mv FROM readings
ORDER BY time DESC, device_name NULLS LAST, dev_place NULLS LAST, temperature NULLS LAST,
         humidity NULLS LAST, battery_mv NULLS LAST
LIMIT 10"""


# --------------------------------------------------------------------------
# Temperature and humidity
# --------------------------------------------------------------------------

def temperature_by_place(r: DataFrame) -> DataFrame:
    """Count, mean, min, max and sample deviation of temperature per place."""
    t = F.col("temperature")
    g = (r.where(t.isNotNull()).groupBy("dev_place")
         .agg(_count().alias("readings"), F.avg(t).alias("a"), F.min(t).alias("mn"),
              F.max(t).alias("mx"), F.stddev_samp(t).alias("sd")))
    return (g.select("dev_place", "readings", round_half_up("a", 2).alias("avg_temp"),
                     round_half_up("mn", 2).alias("min_temp"), round_half_up("mx", 2).alias("max_temp"),
                     round_half_up("sd", 2).alias("std_dev"))
            .orderBy(F.desc("avg_temp"), asc_last("dev_place")))


TEMPERATURE_BY_PLACE_SQL = f"""
SELECT dev_place, count(*) AS readings, {q.rnd('avg(temperature)', 2)} AS avg_temp,
       {q.rnd('min(temperature)', 2)} AS min_temp, {q.rnd('max(temperature)', 2)} AS max_temp,
       {q.rnd('stddev_samp(temperature)', 2)} AS std_dev
FROM readings WHERE temperature IS NOT NULL GROUP BY dev_place
ORDER BY avg_temp DESC, dev_place NULLS LAST"""


def daily_temperature(r: DataFrame, n: int = 30) -> DataFrame:
    """Daily mean, min and max temperature per place, newest days first."""
    t = F.col("temperature")
    g = (r.where(t.isNotNull()).groupBy(bucket_day("time").alias("day"), "dev_place")
         .agg(F.avg(t).alias("a"), F.min(t).alias("mn"), F.max(t).alias("mx")))
    return (g.select("day", "dev_place", round_half_up("a", 2).alias("avg_temp"),
                     round_half_up("mn", 2).alias("min_temp"), round_half_up("mx", 2).alias("max_temp"))
            .orderBy(F.desc("day"), asc_last("dev_place")).limit(n))


DAILY_TEMPERATURE_SQL = f"""
SELECT {q.day()} AS day, dev_place, {q.rnd('avg(temperature)', 2)} AS avg_temp,
       {q.rnd('min(temperature)', 2)} AS min_temp, {q.rnd('max(temperature)', 2)} AS max_temp
FROM readings WHERE temperature IS NOT NULL GROUP BY 1, 2
ORDER BY day DESC, dev_place NULLS LAST LIMIT 30"""


def hourly_temperature(r: DataFrame, as_of=None, lookback="24 hours") -> DataFrame:
    """Hourly mean temperature per device over the look-back window."""
    t = F.col("temperature")
    g = (_recent(r.where(t.isNotNull()), as_of, lookback)
         .groupBy(bucket_hour("time").alias("hour"), "device_name").agg(F.avg(t).alias("a")))
    return (g.select("hour", "device_name", round_half_up("a", 2).alias("avg_temp"))
            .orderBy(F.desc("hour"), asc_last("device_name")))


HOURLY_TEMPERATURE_SQL = f"""
SELECT {q.hour()} AS hour, device_name, {q.rnd('avg(temperature)', 2)} AS avg_temp
FROM readings
WHERE temperature IS NOT NULL AND time > TIMESTAMPTZ '2025-08-31 00:00:00+00'
GROUP BY 1, 2 ORDER BY hour DESC, device_name NULLS LAST"""


def temperature_extremes(r: DataFrame) -> DataFrame:
    """Every reading at the highest or lowest temperature ever recorded."""
    return (rows_at_extremes(r, "temperature")
            .select("time", "device_name", "dev_place", "temperature")
            .orderBy(F.desc("temperature"), F.desc("time"), asc_last("device_name"),
                     asc_last("dev_place")))



def humidity_by_place(r: DataFrame) -> DataFrame:
    """Mean, min and max humidity per place."""
    h = F.col("humidity")
    g = (r.where(h.isNotNull()).groupBy("dev_place")
         .agg(F.avg(h).alias("a"), F.min(h).alias("mn"), F.max(h).alias("mx")))
    return (g.select("dev_place", round_half_up("a", 1).alias("avg_humidity"),
                     round_half_up("mn", 1).alias("min_humidity"),
                     round_half_up("mx", 1).alias("max_humidity"))
            .orderBy(F.desc("avg_humidity"), asc_last("dev_place")))


HUMIDITY_BY_PLACE_SQL = f"""
SELECT dev_place, {q.rnd('avg(humidity)', 1)} AS avg_humidity,
       {q.rnd('min(humidity)', 1)} AS min_humidity, {q.rnd('max(humidity)', 1)} AS max_humidity
FROM readings WHERE humidity IS NOT NULL GROUP BY dev_place
ORDER BY avg_humidity DESC, dev_place NULLS LAST"""


def daily_humidity(r: DataFrame, n: int = 30) -> DataFrame:
    """Daily mean humidity per place, newest days first."""
    h = F.col("humidity")
    g = (r.where(h.isNotNull()).groupBy(bucket_day("time").alias("day"), "dev_place")
         .agg(F.avg(h).alias("a")))
    return (g.select("day", "dev_place", round_half_up("a", 1).alias("avg_humidity"))
            .orderBy(F.desc("day"), asc_last("dev_place")).limit(n))


DAILY_HUMIDITY_SQL = f"""
SELECT {q.day()} AS day, dev_place, {q.rnd('avg(humidity)', 1)} AS avg_humidity
FROM readings WHERE humidity IS NOT NULL GROUP BY 1, 2
ORDER BY day DESC, dev_place NULLS LAST LIMIT 30"""


def daily_climate(r: DataFrame, n: int = 20) -> DataFrame:
    """Daily mean temperature and humidity per place (no NULL filter)."""
    g = (r.groupBy(bucket_day("time").alias("day"), "dev_place")
         .agg(F.avg("temperature").alias("t"), F.avg("humidity").alias("h")))
    return (g.select("day", "dev_place", round_half_up("t", 1).alias("avg_temp"),
                     round_half_up("h", 1).alias("avg_humidity"))
            .orderBy(F.desc("day"), asc_last("dev_place")).limit(n))


DAILY_CLIMATE_SQL = f"""
SELECT {q.day()} AS day, dev_place, {q.rnd('avg(temperature)', 1)} AS avg_temp,
       {q.rnd('avg(humidity)', 1)} AS avg_humidity
FROM readings GROUP BY 1, 2 ORDER BY day DESC, dev_place NULLS LAST LIMIT 20"""


def daily_summary(r: DataFrame) -> DataFrame:
    """Per day, device and place: rows, temperature stats, humidity and battery means."""
    t = F.col("temperature")
    g = (r.groupBy(bucket_day("time").alias("day"), "device_name", "dev_place")
         .agg(_count().alias("reading_count"), F.avg(t).alias("a"), F.min(t).alias("mn"),
              F.max(t).alias("mx"), F.avg("humidity").alias("h"), F.avg("vdd").alias("v")))
    return (g.select("day", "device_name", "dev_place", "reading_count",
                     round_half_up("a", 2).alias("avg_temp"), round_half_up("mn", 2).alias("min_temp"),
                     round_half_up("mx", 2).alias("max_temp"), round_half_up("h", 1).alias("avg_humidity"),
                     round_to_int("v").alias("avg_battery_mv"))
            .orderBy(F.desc("day"), asc_last("device_name"), asc_last("dev_place")))


DAILY_SUMMARY_SQL = f"""
SELECT {q.day()} AS day, device_name, dev_place, count(*) AS reading_count,
       {q.rnd('avg(temperature)', 2)} AS avg_temp, {q.rnd('min(temperature)', 2)} AS min_temp,
       {q.rnd('max(temperature)', 2)} AS max_temp, {q.rnd('avg(humidity)', 1)} AS avg_humidity,
       {q.rint('avg(vdd)')} AS avg_battery_mv
FROM readings GROUP BY 1, 2, 3
ORDER BY day DESC, device_name NULLS LAST, dev_place NULLS LAST"""


def quarter_hour_stats(r: DataFrame, as_of=None, lookback="24 hours") -> DataFrame:
    """Mean temperature and humidity per 15-minute bucket and device."""
    g = (_recent(r, as_of, lookback)
         .groupBy(bucket_15min("time").alias("interval"), "device_name")
         .agg(F.avg("temperature").alias("t"), F.avg("humidity").alias("h"),
              _count().alias("reading_count")))
    return (g.select("interval", "device_name", round_half_up("t", 2).alias("avg_temp"),
                     round_half_up("h", 1).alias("avg_humidity"), "reading_count")
            .orderBy(F.desc("interval"), asc_last("device_name")))


QUARTER_HOUR_STATS_SQL = f"""
SELECT {q.quarter()} AS "interval", device_name, {q.rnd('avg(temperature)', 2)} AS avg_temp,
       {q.rnd('avg(humidity)', 1)} AS avg_humidity, count(*) AS reading_count
FROM readings WHERE time > TIMESTAMPTZ '2025-08-31 00:00:00+00'
GROUP BY 1, 2 ORDER BY "interval" DESC, device_name NULLS LAST"""


def weekly_stats(r: DataFrame) -> DataFrame:
    """Mean temperature and humidity per Monday-start UTC week and place."""
    g = (r.groupBy(bucket_week("time").alias("week"), "dev_place")
         .agg(F.avg("temperature").alias("t"), F.avg("humidity").alias("h"),
              _count().alias("readings")))
    return (g.select("week", "dev_place", round_half_up("t", 2).alias("avg_temp"),
                     round_half_up("h", 1).alias("avg_humidity"), "readings")
            .orderBy(F.desc("week"), asc_last("dev_place")))


WEEKLY_STATS_SQL = f"""
SELECT {q.week()} AS week, dev_place, {q.rnd('avg(temperature)', 2)} AS avg_temp,
       {q.rnd('avg(humidity)', 1)} AS avg_humidity, count(*) AS readings
FROM readings GROUP BY 1, 2 ORDER BY week DESC, dev_place NULLS LAST"""


def temperature_moving_avg(r: DataFrame, rows: int = 7, n: int = 100) -> DataFrame:
    """Daily mean temperature per device and the mean of its last 7 daily means.

    The window runs over one row per device and day, so even the busiest
    device's group is a few hundred rows.
    """
    t = F.col("temperature")
    daily = (r.where(t.isNotNull()).groupBy(bucket_day("time").alias("day"), "device_name")
             .agg(F.avg(t).alias("d")))
    ma = moving_average(daily, "device_name", "day", "d", rows, "m")
    return (ma.select("day", "device_name", round_half_up("d", 2).alias("daily_avg_temp"),
                      round_half_up("m", 2).alias("moving_avg_7day"))
            .orderBy(F.desc("day"), asc_last("device_name")).limit(n))


TEMPERATURE_MOVING_AVG_SQL = f"""
WITH daily AS (
  SELECT {q.day()} AS day, device_name, avg(temperature) AS d
  FROM readings WHERE temperature IS NOT NULL GROUP BY 1, 2)
SELECT day, device_name, {q.rnd('d', 2)} AS daily_avg_temp,
       {q.rnd('avg(d) OVER (PARTITION BY device_name ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)', 2)} AS moving_avg_7day
FROM daily ORDER BY day DESC, device_name NULLS LAST LIMIT 100"""


def temperature_anomalies(r: DataFrame, k: float = 2, n: int = 50) -> DataFrame:
    """Newest readings more than k sample deviations from their device's mean."""
    out = deviation_outliers(r, "device_name", "temperature", k)
    return (out.select("time", "device_name", "dev_place", "temperature",
                       F.col("mean_value").alias("mean_temp"),
                       F.col("deviations").alias("std_deviations"))
            .orderBy(F.desc("time"), asc_last("device_name"), asc_last("dev_place"),
                     asc_last("temperature")).limit(n))



def temp_humidity_corr(r: DataFrame) -> DataFrame:
    """Pearson correlation of temperature and humidity per place.

    Written as covariance over the product of deviations so a constant
    series gives NULL instead of a division error.
    """
    t, h = F.col("temperature"), F.col("humidity")
    g = (r.where(t.isNotNull() & h.isNotNull()).groupBy("dev_place")
         .agg(F.covar_samp(t, h).alias("c"), F.stddev_samp(t).alias("st"),
              F.stddev_samp(h).alias("sh"), _count().alias("sample_size")))
    return g.select("dev_place",
                    round_half_up(safe_ratio(F.col("c"), F.col("st") * F.col("sh")), 3)
                    .alias("temp_humidity_correlation"), "sample_size")


TEMP_HUMIDITY_CORR_SQL = f"""
SELECT dev_place,
       {q.rnd('CASE WHEN stddev_samp(temperature) * stddev_samp(humidity) = 0 THEN NULL ELSE covar_samp(temperature, humidity) / (stddev_samp(temperature) * stddev_samp(humidity)) END', 3)} AS temp_humidity_correlation,
       count(*) AS sample_size
FROM readings WHERE temperature IS NOT NULL AND humidity IS NOT NULL GROUP BY dev_place"""


# --------------------------------------------------------------------------
# Battery, motion and signal
# --------------------------------------------------------------------------

def battery_status(r: DataFrame, good: int = 3500, fair: int = 3200) -> DataFrame:
    """Good / Fair / Low from each device's highest battery voltage."""
    keys = ["device_name", "dev_place"]
    g = (r.where(F.col("vdd").isNotNull()).groupBy(*keys)
         .agg(F.max("time").alias("last_reading"), F.max("vdd").alias("current_battery_mv")))
    mv = F.col("current_battery_mv")
    status = F.when(mv > good, "Good").when(mv > fair, "Fair").otherwise("Low")
    return (g.select(*keys, "last_reading", "current_battery_mv", status.alias("battery_status"))
            .orderBy(F.asc("current_battery_mv"), *[asc_last(k) for k in keys]))


BATTERY_STATUS_SQL = """
SELECT device_name, dev_place, max(time) AS last_reading, max(vdd) AS current_battery_mv,
       CASE WHEN max(vdd) > 3500 THEN 'Good' WHEN max(vdd) > 3200 THEN 'Fair' ELSE 'Low' END AS battery_status
FROM readings WHERE vdd IS NOT NULL GROUP BY 1, 2
ORDER BY current_battery_mv, device_name NULLS LAST, dev_place NULLS LAST"""


def battery_summary(r: DataFrame) -> DataFrame:
    """Last reading time, highest and mean battery voltage per device and place."""
    keys = ["device_name", "dev_place"]
    g = (r.where(F.col("vdd").isNotNull()).groupBy(*keys)
         .agg(F.max("time").alias("last_reading"), F.max("vdd").alias("last_battery_mv"),
              F.avg("vdd").alias("a")))
    return (g.select(*keys, "last_reading", "last_battery_mv", round_to_int("a").alias("avg_battery_mv"))
            .orderBy(F.asc("last_battery_mv"), *[asc_last(k) for k in keys]))


BATTERY_SUMMARY_SQL = f"""
SELECT device_name, dev_place, max(time) AS last_reading, max(vdd) AS last_battery_mv,
       {q.rint('avg(vdd)')} AS avg_battery_mv
FROM readings WHERE vdd IS NOT NULL GROUP BY 1, 2
ORDER BY last_battery_mv, device_name NULLS LAST, dev_place NULLS LAST"""


def daily_battery(r: DataFrame, n: int = 50) -> DataFrame:
    """Daily mean battery voltage per device, newest days first."""
    g = (r.where(F.col("vdd").isNotNull())
         .groupBy(bucket_day("time").alias("day"), "device_name").agg(F.avg("vdd").alias("a")))
    return (g.select("day", "device_name", round_to_int("a").alias("avg_battery_mv"))
            .orderBy(F.desc("day"), asc_last("device_name")).limit(n))


DAILY_BATTERY_SQL = f"""
SELECT {q.day()} AS day, device_name, {q.rint('avg(vdd)')} AS avg_battery_mv
FROM readings WHERE vdd IS NOT NULL GROUP BY 1, 2
ORDER BY day DESC, device_name NULLS LAST LIMIT 50"""


def motion_summary(r: DataFrame) -> DataFrame:
    """Rows with motion, all rows and the motion share per device and place."""
    keys = ["device_name", "dev_place"]
    g = r.groupBy(*keys).agg(F.count_if(F.col("acc_motion") > 0).alias("motion_events"),
                             _count().alias("total_readings"))
    pct = round_half_up(safe_ratio(F.col("motion_events") * F.lit(100.0), F.col("total_readings")), 2)
    return (g.select(*keys, "motion_events", "total_readings", pct.alias("motion_percentage"))
            .orderBy(F.desc("motion_events"), *[asc_last(k) for k in keys]))


MOTION_SUMMARY_SQL = f"""
SELECT device_name, dev_place, count(*) FILTER (WHERE acc_motion > 0) AS motion_events,
       count(*) AS total_readings,
       {q.rnd('100.0 * count(*) FILTER (WHERE acc_motion > 0) / count(*)', 2)} AS motion_percentage
FROM readings GROUP BY 1, 2
ORDER BY motion_events DESC, device_name NULLS LAST, dev_place NULLS LAST"""


def recent_motion(r: DataFrame, threshold: int = 50, n: int = 20) -> DataFrame:
    """The newest readings with acc_motion above the threshold."""
    cols = ["time", "device_name", "dev_place", "acc_motion", "x", "y", "z"]
    return (r.where(F.col("acc_motion") > threshold).select(*cols)
            .orderBy(F.desc("time"), *[asc_last(c) for c in cols[1:]]).limit(n))


RECENT_MOTION_SQL = """
SELECT time, device_name, dev_place, acc_motion, x, y, z FROM readings WHERE acc_motion > 50
ORDER BY time DESC, device_name NULLS LAST, dev_place NULLS LAST, acc_motion NULLS LAST,
         x NULLS LAST, y NULLS LAST, z NULLS LAST
LIMIT 20"""


def signal_by_device(r: DataFrame) -> DataFrame:
    """Mean RSSI and SNR per device and place, over rows that have an RSSI."""
    keys = ["device_name", "dev_place"]
    g = (r.where(F.col("rssi").isNotNull()).groupBy(*keys)
         .agg(F.avg("rssi").alias("a"), F.avg("lora_snr").alias("s"), _count().alias("readings")))
    return (g.select(*keys, round_half_up("a", 1).alias("avg_rssi"),
                     round_half_up("s", 1).alias("avg_snr"), "readings")
            .orderBy(F.desc("avg_rssi"), *[asc_last(k) for k in keys]))


SIGNAL_BY_DEVICE_SQL = f"""
SELECT device_name, dev_place, {q.rnd('avg(rssi)', 1)} AS avg_rssi,
       {q.rnd('avg(lora_snr)', 1)} AS avg_snr, count(*) AS readings
FROM readings WHERE rssi IS NOT NULL GROUP BY 1, 2
ORDER BY avg_rssi DESC, device_name NULLS LAST, dev_place NULLS LAST"""


def poor_signal(r: DataFrame, rssi: int = -100, snr: float = 0, n: int = 50) -> DataFrame:
    """The newest readings with RSSI or SNR strictly below its limit."""
    cols = ["time", "device_name", "dev_place", "rssi", "lora_snr"]
    cond = poor_signal_condition(rssi, snr)
    return (r.where(cond).select(*cols)
            .orderBy(F.desc("time"), *[asc_last(c) for c in cols[1:]]).limit(n))


def poor_signal_condition(rssi: int = -100, snr: float = 0):
    """rssi < limit OR lora_snr < limit, a NULL side counting as not true."""
    return F.coalesce(F.col("rssi") < rssi, F.lit(False)) | F.coalesce(F.col("lora_snr") < snr, F.lit(False))


POOR_SIGNAL_SQL = """
SELECT time, device_name, dev_place, rssi, lora_snr FROM readings
WHERE rssi < -100 OR lora_snr < 0
ORDER BY time DESC, device_name NULLS LAST, dev_place NULLS LAST, rssi NULLS LAST, lora_snr NULLS LAST
LIMIT 50"""


# --------------------------------------------------------------------------
# Data quality
# --------------------------------------------------------------------------

def null_profile(r: DataFrame, cols: Sequence[str] = ("temperature", "humidity", "vdd")) -> DataFrame:
    """Null count, total and null share per column, from one pass."""
    p = _null_profile(r, list(cols))
    pct = round_half_up(safe_ratio(F.col("null_count") * F.lit(100.0), F.col("total_count")), 2)
    return p.select("field", F.col("null_count").cast("long"), F.col("total_count").cast("long"),
                    pct.alias("null_percentage"))



def daily_activity(r: DataFrame, n: int = 30) -> DataFrame:
    """Rows and distinct active devices per UTC date, newest first."""
    g = (r.groupBy(utc_date("time").alias("day"))
         .agg(_count().alias("readings"), F.count_distinct("device_name").alias("active_devices")))
    return g.orderBy(F.desc("day")).limit(n)


DAILY_ACTIVITY_SQL = f"""
SELECT {q.date()} AS day, count(*) AS readings, count(DISTINCT device_name) AS active_devices
FROM readings GROUP BY 1 ORDER BY day DESC LIMIT 30"""


def approx_daily_activity(r: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Rows and estimated distinct active devices per UTC date, all dates."""
    return (r.groupBy(utc_date("time").alias("day"))
            .agg(_count().alias("readings"),
                 approx_distinct("device_name", lg_k).alias("approx_active_devices"))
            .orderBy(F.desc("day")))


def coverage_gaps(r: DataFrame, min_readings: int = 100, n: int = 30) -> DataFrame:
    """Dates between the first and last reading with fewer than min_readings rows."""
    full = calendar_with_counts(daily_counts(r))
    return full.where(F.col("readings") < min_readings).orderBy(F.desc("day")).limit(n)


COVERAGE_GAPS_SQL = f"""
WITH c AS (SELECT {q.date()} AS day, count(*) AS readings FROM readings GROUP BY 1),
     cal AS (SELECT CAST(d AS DATE) AS day
             FROM (SELECT min(day) AS lo, max(day) AS hi FROM c),
                  LATERAL generate_series(lo, hi, INTERVAL 1 DAY) AS g(d))
SELECT cal.day, coalesce(c.readings, 0) AS readings FROM cal LEFT JOIN c USING (day)
WHERE coalesce(c.readings, 0) < 100 ORDER BY day DESC LIMIT 30"""


def duplicate_readings(r: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Groups of rows equal in every column that occur at least twice.

    One scan and one shuffle, after equal rows are counted within each task.
    NULLs match NULLs.
    """
    groups = r.groupBy(*(columns or r.columns)).agg(_count().alias("copies")).where(F.col("copies") > 1)
    return (groups.select("time", "device_name", "frame_counter", "copies")
            .orderBy(F.desc("copies"), F.asc("time"), asc_last("device_name"), asc_last("frame_counter")))


def _dup_sql() -> str:
    from fleetlens.schema import READING_COLUMNS
    keys = ", ".join(READING_COLUMNS)
    return (f"SELECT time, device_name, frame_counter, count(*) AS copies FROM readings "
            f"GROUP BY {keys} HAVING count(*) > 1")


DUPLICATE_READINGS_SQL = _dup_sql()


# --------------------------------------------------------------------------
# Fleet health
# --------------------------------------------------------------------------

def device_silence(r: DataFrame, as_of=None, limit="6 hours") -> DataFrame:
    """Named devices not heard for longer than ``limit`` before ``as_of``.

    One partial-aggregated max per device, then a filter: the busiest
    device costs one row per task.
    """
    cut = shift(as_of_col(as_of), f"-{limit}")
    last = (r.where(F.col("device_name").isNotNull() & (F.col("time") <= as_of_col(as_of)))
            .groupBy("device_name").agg(F.max("time").alias("last_seen")))
    gap = F.floor((F.unix_micros(as_of_col(as_of)) - F.unix_micros("last_seen")) / F.lit(1_000_000))
    return (last.where(F.col("last_seen") < cut)
            .select("device_name", "last_seen", gap.cast("long").alias("silent_seconds"))
            .orderBy(F.desc("silent_seconds"), asc_last("device_name")))


DEVICE_SILENCE_SQL = """
SELECT device_name, max(time) AS last_seen,
       CAST(floor((epoch_us(TIMESTAMPTZ '2025-09-01 00:00:00+00') - epoch_us(max(time))) / 1000000) AS BIGINT)
         AS silent_seconds
FROM readings WHERE device_name IS NOT NULL AND time <= TIMESTAMPTZ '2025-09-01 00:00:00+00'
GROUP BY device_name HAVING max(time) < TIMESTAMPTZ '2025-08-31 18:00:00+00'
ORDER BY silent_seconds DESC, device_name"""


def gateway_daily_traffic(r: DataFrame) -> DataFrame:
    """Frames, distinct devices and mean RSSI per UTC day and first gateway."""
    g = (r.groupBy(utc_date("time").alias("day"), "gateway_id")
         .agg(_count().alias("frames"), F.count_distinct("device_name").alias("devices"),
              F.avg("rssi").alias("a")))
    return (g.select("day", "gateway_id", "frames", "devices", round_half_up("a", 1).alias("avg_rssi"))
            .orderBy(F.desc("day"), asc_last("gateway_id")))


GATEWAY_DAILY_TRAFFIC_SQL = f"""
SELECT {q.date()} AS day, gateway_id, count(*) AS frames, count(DISTINCT device_name) AS devices,
       {q.rnd('avg(rssi)', 1)} AS avg_rssi
FROM readings GROUP BY 1, 2 ORDER BY day DESC, gateway_id NULLS LAST"""


def battery_drain_rate(r: DataFrame, as_of=None, days: int = 30) -> DataFrame:
    """Per named device: the least-squares slope of its daily mean battery
    voltage (mV per day) over the ``days`` UTC days before ``as_of``, with
    the number of days that had a reading; fastest drain first.

    Daily means are one row per device and day, so the slope aggregates a
    few dozen rows per device whatever the frame volume.
    """
    end = as_of_col(as_of)
    start = shift(end, f"-{days} days")
    daily = (r.where(F.col("device_name").isNotNull() & F.col("vdd").isNotNull()
                     & (F.col("time") >= start) & (F.col("time") < end))
             .groupBy("device_name", utc_date("time").alias("day"))
             .agg(F.avg("vdd").alias("mv")))
    x = F.unix_date("day").cast("double")
    g = daily.groupBy("device_name").agg(F.regr_slope("mv", x).alias("s"),
                                         F.count(F.lit(1)).alias("days_with_data"))
    return (g.select("device_name", round_half_up("s", 3).alias("mv_per_day"), "days_with_data")
            .orderBy(asc_last("mv_per_day"), asc_last("device_name")))


_DRAIN_SLOPE = "regr_slope(mv, CAST(day - DATE '1970-01-01' AS DOUBLE))"
BATTERY_DRAIN_RATE_SQL = f"""
WITH daily AS (
  SELECT device_name, {q.date()} AS day, avg(vdd) AS mv FROM readings
  WHERE device_name IS NOT NULL AND vdd IS NOT NULL
    AND time >= TIMESTAMPTZ '2025-08-02 00:00:00+00' AND time < TIMESTAMPTZ '2025-09-01 00:00:00+00'
  GROUP BY 1, 2)
SELECT device_name, {q.rnd(_DRAIN_SLOPE, 3)} AS mv_per_day,
       count(*) AS days_with_data
FROM daily GROUP BY device_name ORDER BY mv_per_day NULLS LAST, device_name"""
