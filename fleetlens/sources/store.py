"""The day-partitioned readings store: create, append, scan by time range,
keyed history and payload lookups.

A store is a Parquet folder partitioned by ``event_date``, the UTC date of
``time`` (one ``event_date=YYYY-MM-DD`` folder per day). Scans add a bound
on ``event_date`` next to every bound on ``time`` so that Spark prunes
whole days before opening any file; the ``time`` bound itself is pushed
into the Parquet reader and skips row groups.

Writes rebalance rows by day with adaptive execution, which splits a heavy
day over several tasks (and files) instead of sending it to one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.functions import utc_date
from fleetlens.functions.text import parse_json_line
from fleetlens.functions.time import to_datetime
from fleetlens.schema import PARTITION_COLUMN, STORED_READINGS_SCHEMA
from fleetlens.sources.fsutil import partition_dates
from fleetlens.sources.writes import move_in, stage_days, table_lock, was_done

# Marker file a store carries; maintenance jobs only remove day folders
# inside folders that hold it, that is, tables this library created.
TABLE_MARKER = "_fleetlens_table"
SERIES_KEYS = ("device_name", "dev_eui", "dev_place", "gateway_id")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def create_table(spark: SparkSession, path: str) -> bool:
    """Create an empty store folder; harmless when it exists. True if created."""
    fs, jpath = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(jpath, TABLE_MARKER)
    if fs.exists(marker):
        return False
    fs.mkdirs(jpath)
    fs.createNewFile(marker)
    return True


def is_fleetlens_table(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(jpath, TABLE_MARKER)))


def with_event_date(df: DataFrame) -> DataFrame:
    """Add (or recompute) ``event_date`` from ``time``."""
    return df.withColumn(PARTITION_COLUMN, utc_date("time"))


def write_day_partitions(df: DataFrame, path: str, mode: str = "append", once: str | None = None) -> None:
    """Write rows into one folder per UTC day of ``time``.

    ``append`` adds rows and never rewrites a day; ``overwrite`` replaces the
    days present in ``df`` and no others. Nothing is de-duplicated. The rows
    appear together: a write that breaks off leaves the table as it was, or is
    completed by the next job that writes to it. A write named ``once`` is
    skipped if it took place before, so it can be retried. It fails while
    another job writes to the table.
    """
    if mode not in ("append", "overwrite"):
        raise ValueError(f"mode must be append or overwrite, not {mode!r}")
    spark = df.sparkSession
    create_table(spark, path)
    out = (df if PARTITION_COLUMN in df.columns else with_event_date(df)).hint("rebalance", PARTITION_COLUMN)
    with table_lock(spark, path):
        if not was_done(spark, path, once):
            staging = stage_days(out, path)
            move_in(spark, path, staging, partition_dates(spark, staging) if mode == "overwrite" else None, once)


def read_store(spark: SparkSession, path: str,
               schema: T.StructType = STORED_READINGS_SCHEMA) -> DataFrame:
    """The store with an explicit schema (an empty store reads as no rows)."""
    return spark.read.schema(schema).parquet(path)


def _date_of(value) -> dt.date:
    return to_datetime(value).astimezone(dt.timezone.utc).date()


def time_range_filter(start=None, end=None) -> Column | None:
    """``start <= time < end`` plus the matching ``event_date`` bounds.

    The date bounds are literals, so they become partition filters.
    """
    cond = None

    def _and(a, b):
        return b if a is None else a & b

    if start is not None:
        s = to_datetime(start)
        cond = _and(cond, F.col(PARTITION_COLUMN) >= F.lit(_date_of(s)))
        cond = _and(cond, F.col("time") >= F.lit(s))
    if end is not None:
        e = to_datetime(end)
        last_day = _date_of(e - dt.timedelta(microseconds=1))
        cond = _and(cond, F.col(PARTITION_COLUMN) <= F.lit(last_day))
        cond = _and(cond, F.col("time") < F.lit(e))
    return cond


def scan_time_range(spark: SparkSession, path: str, start=None, end=None,
                    schema: T.StructType = STORED_READINGS_SCHEMA) -> DataFrame:
    """Stored rows with ``start <= time < end``; days outside are not read."""
    df = read_store(spark, path, schema)
    cond = time_range_filter(start, end)
    return df if cond is None else df.where(cond)


def series_history(spark: SparkSession, path: str, key: str, value: str,
                   start=None, end=None,
                   schema: T.StructType = STORED_READINGS_SCHEMA) -> DataFrame:
    """Rows of one device, EUI, place or gateway in a time range, newest first.

    The key is compared exactly; NULL matches nothing. The equality is
    pushed into the Parquet reader, where row-group statistics of
    compacted (device-sorted) days skip most of the data.
    """
    if key not in SERIES_KEYS:
        raise ValueError(f"key must be one of {SERIES_KEYS}, not {key!r}")
    df = scan_time_range(spark, path, start, end, schema).where(F.col(key) == F.lit(value))
    return df.drop(PARTITION_COLUMN).orderBy(F.desc("time"))


def payload_condition(payload: Column, path: str, value=None) -> Column:
    """True when a payload (a VARIANT) has top-level key ``path`` (JSON null counts),
    and, when ``value`` is given, the value there equals it as JSON.

    Numbers compare by value (140 equals 140.0), text and booleans exactly.
    NULL, for text that could not be parsed, never matches.
    """
    key = path.replace("\\", "\\\\").replace("'", "\\'")
    leaf = F.try_variant_get(payload, f"$['{key}']", "variant")
    cond = leaf.isNotNull()
    if value is None:
        return cond
    kind = F.schema_of_variant(leaf)
    if isinstance(value, bool):
        return cond & (kind == F.lit("BOOLEAN")) & \
            (F.try_variant_get(leaf, "$", "boolean") == F.lit(value))
    if isinstance(value, (int, float)):
        numeric = kind.isin("BIGINT", "DOUBLE", "FLOAT", "INT", "SMALLINT", "TINYINT") | \
            kind.startswith("DECIMAL")
        return cond & numeric & (F.try_variant_get(leaf, "$", "double") == F.lit(float(value)))
    return cond & (kind == F.lit("STRING")) & \
        (F.try_variant_get(leaf, "$", "string") == F.lit(str(value)))


def payload_filter(r: DataFrame, path: str, value=None) -> DataFrame:
    """Rows whose decoded payload has a key, or that key with a value."""
    parsed = parse_json_line(r, "raw_object", "_payload")
    return parsed.where(payload_condition(F.col("_payload"), path, value)).drop("_payload")


# DuckDB statements of what the store jobs return, over a view ``readings``.
_STORED_SELECT = ("SELECT *, (DATE '1970-01-01' + CAST(epoch_us(time) // 86400000000 AS INTEGER)) "
                  "AS event_date FROM readings")
WRITE_DAY_PARTITIONS_SQL = _STORED_SELECT
SCAN_TIME_RANGE_SQL = _STORED_SELECT
SERIES_HISTORY_SQL = "SELECT * FROM readings WHERE device_name = 'clim-hq-lobby' ORDER BY time DESC"
PAYLOAD_FILTER_SQL = """
SELECT * FROM readings
WHERE json_valid(raw_object) AND json_type(raw_object) = 'OBJECT'
  AND json_extract(raw_object, '$."light"') IS NOT NULL"""
