"""The hourly rollup: build it, refresh a window of it, backfill it, read it
and check it against the readings.

The stored rollup is a Parquet table partitioned by ``event_date``, the UTC
date of ``hour``. A refresh touches only the days its hour window covers:

1. the readings of the window are aggregated (partial aggregation on every
   task, so a device holding a large share of the rows costs one partial
   row per task and hour);
2. the stored rows of the touched days that lie outside the window are
   kept as they are;
3. both are written to a staging folder, and each touched day's folder is
   swapped for its staged version, or removed when the refresh emptied it.

A second refresh with the same ``as_of`` rewrites the same days with the
same rows. Every writer takes the table's lock, so only one runs at a time.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.functions import asc_last, bucket_hour, round_half_up, utc_date
from fleetlens.functions.time import HOUR_US, parse_interval_us, to_datetime
from fleetlens.plans import sqlparts as q
from fleetlens.plans.lateness import late_windows
from fleetlens.schema import PARTITION_COLUMN, ROLLUP_COLUMNS, ROLLUP_SCHEMA
from fleetlens.sources import fsutil
from fleetlens.sources.store import create_table
from fleetlens.sources.writes import move_in, stage_days, table_lock

DEFAULT_AS_OF = dt.datetime(2025, 9, 1, tzinfo=dt.timezone.utc)
KEYS = ["hour", "device_name", "dev_place"]
MEASURES = ["avg_temperature", "min_temperature", "max_temperature", "avg_humidity",
            "min_humidity", "max_humidity", "avg_battery", "reading_count"]
STORED_ROLLUP_SCHEMA = T.StructType(
    ROLLUP_SCHEMA.fields + [T.StructField(PARTITION_COLUMN, T.DateType())])


def rollup_measures() -> list[Column]:
    t, h = F.col("temperature"), F.col("humidity")
    return [F.avg(t).alias("avg_temperature"), F.min(t).alias("min_temperature"),
            F.max(t).alias("max_temperature"), F.avg(h).alias("avg_humidity"),
            F.min(h).alias("min_humidity"), F.max(h).alias("max_humidity"),
            F.avg("vdd").cast("double").alias("avg_battery"),
            F.count(F.lit(1)).alias("reading_count")]


def hourly_rollup(r: DataFrame) -> DataFrame:
    """Per UTC hour, device and place: temperature and humidity mean, min and
    max, mean battery and the row count (NULL readings and repeats included)."""
    return (r.groupBy(bucket_hour("time").alias("hour"), "device_name", "dev_place")
            .agg(*rollup_measures()).select(*ROLLUP_COLUMNS))


HOURLY_ROLLUP_SQL = f"""
SELECT {q.hour()} AS hour, device_name, dev_place,
       avg(temperature) AS avg_temperature, min(temperature) AS min_temperature,
       max(temperature) AS max_temperature, avg(humidity) AS avg_humidity,
       min(humidity) AS min_humidity, max(humidity) AS max_humidity,
       avg(vdd) AS avg_battery, count(*) AS reading_count
FROM readings GROUP BY 1, 2, 3"""


# --------------------------------------------------------------------------
# The stored table
# --------------------------------------------------------------------------

def by_day(rollup: DataFrame) -> DataFrame:
    """Rollup rows with their partition date, dealt out by day for writing."""
    return rollup.withColumn(PARTITION_COLUMN, utc_date("hour")).hint("rebalance", PARTITION_COLUMN)


def write_rollup_table(rollup: DataFrame, path: str) -> None:
    """Add rollup rows to a table with one folder per UTC date of ``hour``, all or none."""
    spark = rollup.sparkSession
    create_table(spark, path)
    with table_lock(spark, path):
        move_in(spark, path, stage_days(by_day(rollup.select(*ROLLUP_COLUMNS)), path))


def read_rollup_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STORED_ROLLUP_SCHEMA).parquet(path).select(*ROLLUP_COLUMNS)


_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _floor_hour(t: dt.datetime) -> dt.datetime:
    us = (t - _EPOCH) // dt.timedelta(microseconds=1)
    return _EPOCH + dt.timedelta(microseconds=us - us % HOUR_US)


def refresh_window(as_of=None, start_offset="3 hours", end_offset="1 hour"):
    """(lo, hi): the hours h with as_of - start <= h and h + 1 h <= as_of - end,
    as the time range lo <= time < hi. ``lo`` is None without a start bound."""
    t = to_datetime(DEFAULT_AS_OF if as_of is None else as_of)
    hi = _floor_hour(t - dt.timedelta(microseconds=parse_interval_us(end_offset)))
    lo = None
    if start_offset is not None:
        start = t - dt.timedelta(microseconds=parse_interval_us(start_offset))
        lo = _floor_hour(start)
        if lo < start:
            lo += dt.timedelta(hours=1)
    return lo, hi


def _days(lo: dt.datetime, hi: dt.datetime) -> list[dt.date]:
    first, last = lo.date(), (hi - dt.timedelta(microseconds=1)).date()
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def refresh_hourly_rollup(spark: SparkSession, readings: DataFrame, table: str, as_of=None,
                          start_offset="3 hours", end_offset="1 hour") -> list[dt.date]:
    """Recompute the stored rollup for the complete hours of the refresh window.

    Hours outside the window keep their stored rows; window hours get
    exactly the rollup of the readings, and stored window rows without
    readings disappear. ``start_offset=None`` backfills every hour up to the
    window's end. Returns the days that were rewritten.
    """
    lo, hi = refresh_window(as_of, start_offset, end_offset)
    if lo is not None and lo >= hi:
        return []
    create_table(spark, table)
    with table_lock(spark, table):
        in_window = F.col("time") < F.lit(hi)
        hour_in_window = F.col("hour") < F.lit(hi)
        if lo is not None:
            in_window = in_window & (F.col("time") >= F.lit(lo))
            hour_in_window = hour_in_window & (F.col("hour") >= F.lit(lo))
        if PARTITION_COLUMN in readings.columns:
            day_cond = F.col(PARTITION_COLUMN) <= F.lit((hi - dt.timedelta(microseconds=1)).date())
            if lo is not None:
                day_cond = day_cond & (F.col(PARTITION_COLUMN) >= F.lit(lo.date()))
            readings = readings.where(day_cond)
        fresh = hourly_rollup(readings.where(in_window))
        stored = spark.read.schema(STORED_ROLLUP_SCHEMA).parquet(table)
        last_day = (hi - dt.timedelta(microseconds=1)).date()
        if lo is None:
            touched = stored.where(F.col(PARTITION_COLUMN) <= F.lit(last_day))
        else:
            touched = stored.where(F.col(PARTITION_COLUMN).isin(_days(lo, hi)))
        kept = touched.where(~hour_in_window).select(*ROLLUP_COLUMNS)
        staging = stage_days(by_day(kept.unionByName(fresh)), table)
        staged = set(fsutil.partition_dates(spark, staging))
        if lo is None:
            existing = [d for d in fsutil.partition_dates(spark, table) if d <= last_day]
            days = sorted(set(existing) | staged)
        else:
            days = _days(lo, hi)
        move_in(spark, table, staging, days)
        return days


def backfill_hourly_rollup(spark: SparkSession, readings: DataFrame, table: str, as_of=None,
                           end_offset="1 hour") -> list[dt.date]:
    """Rebuild every stored hour up to the refresh window's end."""
    return refresh_hourly_rollup(spark, readings, table, as_of, None, end_offset)


def refresh_sql(as_of=None, start_offset="3 hours", end_offset="1 hour") -> str:
    """DuckDB SQL of the table a refresh leaves, over views readings and hourly_rollup."""
    lo, hi = refresh_window(as_of, start_offset, end_offset)
    hi_s = f"TIMESTAMPTZ '{hi.strftime('%Y-%m-%d %H:%M:%S')}+00'"
    win_t = f"time < {hi_s}"
    win_h = f"hour < {hi_s}"
    if lo is not None:
        lo_s = f"TIMESTAMPTZ '{lo.strftime('%Y-%m-%d %H:%M:%S')}+00'"
        win_t += f" AND time >= {lo_s}"
        win_h += f" AND hour >= {lo_s}"
    fresh = HOURLY_ROLLUP_SQL.replace("FROM readings GROUP BY", f"FROM readings WHERE {win_t} GROUP BY")
    cols = ", ".join(ROLLUP_COLUMNS)
    return f"""
SELECT {cols} FROM hourly_rollup WHERE NOT ({win_h})
UNION ALL
SELECT {cols} FROM ({fresh})"""


REFRESH_HOURLY_ROLLUP_SQL = refresh_sql()
BACKFILL_HOURLY_ROLLUP_SQL = refresh_sql(start_offset=None)


# --------------------------------------------------------------------------
# Repair of a streamed rollup
# --------------------------------------------------------------------------

REPAIRED_SCHEMA = T.StructType(ROLLUP_SCHEMA.fields + [T.StructField("late_frames", T.LongType()),
                                                       T.StructField(PARTITION_COLUMN, T.DateType())])


LATE_SCHEMA = T.StructType([ROLLUP_SCHEMA[k] for k in KEYS] + [REPAIRED_SCHEMA["late_frames"]])


def _without(rows: DataFrame, others: DataFrame) -> DataFrame:
    """Rows whose window is not among ``others``; NULL names and places match."""
    other = others.select(*[F.col(k).alias(f"_{k}") for k in KEYS])
    return rows.join(other, _same_window(), "left_anti")


def _same_window() -> Column:
    return ((F.col("hour") == F.col("_hour")) & F.col("device_name").eqNullSafe(F.col("_device_name"))
            & F.col("dev_place").eqNullSafe(F.col("_dev_place")))


def repair_stream_rollup(spark: SparkSession, streamed: DataFrame, frames: DataFrame, table: str,
                         lateness="2 hours") -> list[dt.date]:
    """Bring a table of streamed windows up to date with the frames the stream dropped.

    Windows that the stream closed since the last repair are added. Windows that
    lost frames (more than at the last repair) are computed anew from all
    accepted frames, whether or not the stream had a row for them. Only days
    with such windows are rewritten, and their other windows stay as they are.
    Returns those days; a second repair finds none.
    """
    create_table(spark, table)
    with table_lock(spark, table):
        stored = spark.read.schema(REPAIRED_SCHEMA).parquet(table).drop(PARTITION_COLUMN)
        late = f"{table.rstrip('/')}/_late-{uuid.uuid4().hex}"
        late_windows(frames, lateness).write.parquet(late)  # read several times below
        lost = spark.read.schema(LATE_SCHEMA).parquet(late)
        known = stored.where("late_frames > 0").select(*[F.col(k).alias(f"_{k}") for k in KEYS], F.col("late_frames").alias("_late"))
        due = lost.join(known, _same_window() & (F.col("late_frames") == F.col("_late")), "left_anti")
        windows = due.select(*[F.col(k).alias(f"_{k}") for k in KEYS], "late_frames")
        again = (hourly_rollup(frames.withColumn("hour", bucket_hour("time")).join(windows, _same_window(), "left_semi"))
                 .join(windows, _same_window()).select(*ROLLUP_COLUMNS, "late_frames"))
        new = _without(_without(streamed.select(*ROLLUP_COLUMNS), lost), stored).withColumn("late_frames", F.lit(0).cast("long"))
        changed = f"{table.rstrip('/')}/_changed-{uuid.uuid4().hex}"
        again.unionByName(new).withColumn(PARTITION_COLUMN, utc_date("hour")).write.parquet(changed)
        changes = spark.read.schema(REPAIRED_SCHEMA).parquet(changed)
        days = sorted(r[0] for r in changes.select(PARTITION_COLUMN).distinct().collect())
        if days:
            old = spark.read.schema(REPAIRED_SCHEMA).parquet(table).where(F.col(PARTITION_COLUMN).isin(days))
            staging = stage_days(_without(old, changes).unionByName(changes).hint("rebalance", PARTITION_COLUMN), table)
            move_in(spark, table, staging, days)
        fsutil.remove_own_folder(spark, changed)
        fsutil.remove_own_folder(spark, late)
        return days


def read_repaired_rollup(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(REPAIRED_SCHEMA).parquet(table).drop(PARTITION_COLUMN)


# --------------------------------------------------------------------------
# Reading the stored rollup
# --------------------------------------------------------------------------

def _since(h: DataFrame, as_of, lookback) -> DataFrame:
    t = to_datetime(DEFAULT_AS_OF if as_of is None else as_of)
    cut = t - dt.timedelta(microseconds=parse_interval_us(lookback))
    cond = F.col("hour") > F.lit(cut)
    if PARTITION_COLUMN in h.columns:
        cond = cond & (F.col(PARTITION_COLUMN) >= F.lit(cut.date()))
    return h.where(cond)


def hourly_rollup_recent(h: DataFrame, as_of=None, lookback="7 days", n: int = 100) -> DataFrame:
    """Stored rows whose hour starts after as_of - lookback; newest hour first."""
    return (_since(h, as_of, lookback).select(*ROLLUP_COLUMNS)
            .orderBy(F.desc("hour"), asc_last("device_name"), asc_last("dev_place")).limit(n))


HOURLY_ROLLUP_RECENT_SQL = f"""
SELECT {", ".join(ROLLUP_COLUMNS)} FROM hourly_rollup
WHERE hour > TIMESTAMPTZ '2025-08-25 00:00:00+00'
ORDER BY hour DESC, device_name NULLS LAST, dev_place NULLS LAST LIMIT 100"""


def hourly_report(h: DataFrame, as_of=None, lookback="24 hours", n: int = 50) -> DataFrame:
    """Recent stored rows rounded for reading: temperatures to 2, humidity to 1."""
    return (_since(h, as_of, lookback)
            .select("hour", "device_name", "dev_place",
                    round_half_up("avg_temperature", 2).alias("avg_temp"),
                    round_half_up("min_temperature", 2).alias("min_temp"),
                    round_half_up("max_temperature", 2).alias("max_temp"),
                    round_half_up("avg_humidity", 1).alias("avg_humidity"), "reading_count")
            .orderBy(F.desc("hour"), asc_last("device_name"), asc_last("dev_place")).limit(n))


HOURLY_REPORT_SQL = f"""
SELECT hour, device_name, dev_place, {q.rnd('avg_temperature', 2)} AS avg_temp,
       {q.rnd('min_temperature', 2)} AS min_temp, {q.rnd('max_temperature', 2)} AS max_temp,
       {q.rnd('avg_humidity', 1)} AS avg_humidity, reading_count
FROM hourly_rollup WHERE hour > TIMESTAMPTZ '2025-08-31 00:00:00+00'
ORDER BY hour DESC, device_name NULLS LAST, dev_place NULLS LAST LIMIT 50"""


# --------------------------------------------------------------------------
# Drift between the stored rollup and the readings
# --------------------------------------------------------------------------

DRIFT_REL_TOL = 1e-9


def _differs(a: Column, b: Column, exact: bool = False) -> Column:
    one_null = a.isNull() != b.isNull()
    if exact:
        return one_null | (a != b)
    gap = F.abs(a - b) > F.lit(DRIFT_REL_TOL) * F.greatest(F.abs(a), F.abs(b))
    return one_null | F.coalesce(gap, F.lit(False))


def rollup_drift_check(stored: DataFrame, r: DataFrame) -> DataFrame:
    """Groups where the stored rollup and a fresh rollup of the readings differ.

    Fresh groups are computed over the hours from the stored minimum to the
    stored maximum hour. The comparison is one full outer join on the
    group key, NULLs matching NULLs; both sides are keyed aggregates, so
    the join shuffles one row per group, not per reading.
    """
    bounds = stored.agg(F.min("hour").alias("lo"), F.max("hour").alias("hi"))
    lo = bounds.select("lo").scalar()
    hi = bounds.select(F.timestamp_micros(F.unix_micros("hi") + F.lit(HOUR_US))).scalar()
    fresh = hourly_rollup(r.where((F.col("time") >= lo) & (F.col("time") < hi)))
    s = stored.select(*[F.col(c).alias(f"s_{c}") for c in ROLLUP_COLUMNS])
    f = fresh.select(*[F.col(c).alias(f"f_{c}") for c in ROLLUP_COLUMNS])
    cond = None
    for k in KEYS:
        c = F.col(f"s_{k}").eqNullSafe(F.col(f"f_{k}"))
        cond = c if cond is None else cond & c
    j = s.join(f, cond, "full_outer")
    only_fresh = F.col("s_reading_count").isNull()
    only_stored = F.col("f_reading_count").isNull()
    changed = None
    for m in MEASURES:
        d = _differs(F.col(f"s_{m}"), F.col(f"f_{m}"), exact=(m == "reading_count"))
        changed = d if changed is None else changed | d
    status = (F.when(only_fresh, "missing").when(only_stored, "extra")
              .when(changed, "changed"))
    out = j.select(*[F.coalesce(F.col(f"s_{k}"), F.col(f"f_{k}")).alias(k) for k in KEYS],
                   status.alias("status"),
                   F.col("s_reading_count").alias("stored_count"),
                   F.col("f_reading_count").alias("fresh_count"))
    return out.where(F.col("status").isNotNull())


def _drift_sql() -> str:
    def differs(m):
        if m == "reading_count":
            return f"s.{m} IS DISTINCT FROM f.{m}"
        return (f"((s.{m} IS NULL) <> (f.{m} IS NULL) OR "
                f"abs(s.{m} - f.{m}) > {DRIFT_REL_TOL} * greatest(abs(s.{m}), abs(f.{m})))")
    fresh = HOURLY_ROLLUP_SQL.replace(
        "FROM readings GROUP BY",
        "FROM readings WHERE time >= (SELECT min(hour) FROM hourly_rollup) "
        "AND time < (SELECT max(hour) FROM hourly_rollup) + INTERVAL 1 HOUR GROUP BY")
    changed = " OR ".join(differs(m) for m in MEASURES)
    on = " AND ".join(f"s.{k} IS NOT DISTINCT FROM f.{k}" for k in KEYS)
    return f"""
WITH f AS ({fresh})
SELECT coalesce(s.hour, f.hour) AS hour, coalesce(s.device_name, f.device_name) AS device_name,
       coalesce(s.dev_place, f.dev_place) AS dev_place,
       CASE WHEN s.reading_count IS NULL THEN 'missing' WHEN f.reading_count IS NULL THEN 'extra'
            ELSE 'changed' END AS status,
       s.reading_count AS stored_count, f.reading_count AS fresh_count
FROM hourly_rollup s FULL OUTER JOIN f ON {on}
WHERE s.reading_count IS NULL OR f.reading_count IS NULL OR {changed}"""


ROLLUP_DRIFT_CHECK_SQL = _drift_sql()
