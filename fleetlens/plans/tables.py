"""Lifecycle jobs on the day-partitioned tables: compaction, retention,
size reports, snapshots and restores.

Data moves only through Spark reads and writes; the driver touches file
metadata (day folders, byte counts, renames) and a handful of report rows.
Jobs that replace files write to a staging folder first and swap day
folders only after the write has succeeded, and they take the table's
writer lock for their duration.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.functions import human_size, round_half_up, safe_ratio
from fleetlens.functions.time import parse_interval_us, to_datetime
from fleetlens.plans.rollup import STORED_ROLLUP_SCHEMA, by_day, write_rollup_table
from fleetlens.schema import PARTITION_COLUMN, READING_COLUMNS, ROLLUP_COLUMNS, STORED_READINGS_SCHEMA
from fleetlens.sources import fsutil
from fleetlens.sources.store import create_table, is_fleetlens_table, write_day_partitions
from fleetlens.sources.writes import move_in, stage_days, table_lock

DEFAULT_AS_OF = dt.datetime(2025, 9, 1, tzinfo=dt.timezone.utc)
COMPACTION_LOG = "_compaction_log"
# Target size of one compacted file.
COMPACT_FILE_BYTES = 256 * 1024 * 1024

COMPACTION_LOG_SCHEMA = T.StructType([
    T.StructField("chunk_name", T.StringType()),
    T.StructField(PARTITION_COLUMN, T.DateType()),
    T.StructField("bytes_before", T.LongType()),
    T.StructField("bytes_after", T.LongType()),
    T.StructField("compacted_at", T.TimestampType()),
])

MANIFEST_SCHEMA = T.StructType([
    T.StructField("snapshot_time", T.TimestampType()),
    T.StructField("record_count", T.LongType()),
    T.StructField("rollup_count", T.LongType()),
    T.StructField("table_count", T.IntegerType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("engine_version", T.StringType()),
])


def _as_of(as_of) -> dt.datetime:
    return to_datetime(DEFAULT_AS_OF if as_of is None else as_of)


def chunk_name(day: dt.date) -> str:
    """Name of a day partition in reports."""
    return f"{PARTITION_COLUMN}={day.isoformat()}"


# --------------------------------------------------------------------------
# Compaction
# --------------------------------------------------------------------------

def read_compaction_log(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(COMPACTION_LOG_SCHEMA).parquet(f"{table.rstrip('/')}/{COMPACTION_LOG}")


def _latest_log(spark: SparkSession, table: str) -> dict[dt.date, int]:
    """Bytes after the latest compaction of each day (a few rows per day)."""
    if not fsutil.exists(spark, f"{table.rstrip('/')}/{COMPACTION_LOG}"):
        return {}
    log = read_compaction_log(spark, table)
    latest = log.groupBy(PARTITION_COLUMN).agg(
        F.max_by("bytes_after", "compacted_at").alias("bytes_after"))
    return {r[PARTITION_COLUMN]: r["bytes_after"] for r in latest.collect()}


def compact_partitions(spark: SparkSession, table: str, as_of=None, older_than="7 days") -> list[dt.date]:
    """Rewrite whole days before ``as_of - older_than`` into fewer zstd files
    sorted by device, then time descending. Rows and columns are unchanged.

    Days already compacted, and unchanged since, are skipped, so a second
    run changes nothing. A day that fits one file becomes one; larger days
    are range-partitioned on (day, device, time), so a busy device's day is
    split over several files and tasks. Returns the days rewritten.
    """
    cutoff = _as_of(as_of) - dt.timedelta(microseconds=parse_interval_us(older_than))
    with table_lock(spark, table):
        done = _latest_log(spark, table)
        sizes = {d: fsutil.bytes_under(spark, fsutil.day_folder(table, d))
                 for d in fsutil.partition_dates(spark, table) if d < cutoff.date()}
        days = sorted(d for d, b in sizes.items() if done.get(d) != b)
        if not days:
            return []
        rows = spark.read.option("mergeSchema", "true").option("basePath", table).parquet(
            *[fsutil.day_folder(table, d) for d in days])
        order = [F.col(PARTITION_COLUMN).asc(), F.col("device_name").asc_nulls_first(),
                 F.col("time").desc()]
        small = [d for d in days if sizes[d] <= COMPACT_FILE_BYTES]
        large = [d for d in days if sizes[d] > COMPACT_FILE_BYTES]
        staging = None
        n_files = math.ceil(sum(sizes[d] for d in large) / COMPACT_FILE_BYTES)
        for some, deal in ((small, lambda part: part.repartition(len(small), PARTITION_COLUMN)),
                           (large, lambda part: part.repartitionByRange(n_files, *order))):
            if some:
                staging = stage_days(deal(rows.where(F.col(PARTITION_COLUMN).isin(some))).sortWithinPartitions(*order), table, staging)
        move_in(spark, table, staging, days)
        now = dt.datetime.now(dt.timezone.utc)
        log_rows = [(chunk_name(d), d, sizes[d], fsutil.bytes_under(spark, fsutil.day_folder(table, d)),
                     now) for d in days]
        (spark.createDataFrame(log_rows, COMPACTION_LOG_SCHEMA).coalesce(1)
         .write.mode("append").parquet(f"{table.rstrip('/')}/{COMPACTION_LOG}"))
        return days


# --------------------------------------------------------------------------
# Repeated rows
# --------------------------------------------------------------------------

_REMOVED_SCHEMA = T.StructType([T.StructField(PARTITION_COLUMN, T.DateType()), T.StructField("rows_removed", T.LongType())])


def deduplicate_readings(spark: SparkSession, table: str, schema: T.StructType = STORED_READINGS_SCHEMA) -> DataFrame:
    """Keep one of all stored readings that agree in every reading column.

    Days that may hold copies are found by row hashes, so only narrow rows are
    shuffled for the whole table. Those days are read again, reduced to distinct
    rows, and swapped in if they became smaller; all others stay untouched. Other
    columns of the table, such as the line a row came from, are kept from one of
    the copies. Returns the rows removed per changed day.
    """
    with table_lock(spark, table):
        rows = spark.read.schema(schema).parquet(table)
        twice = (rows.groupBy(PARTITION_COLUMN, F.xxhash64(*READING_COLUMNS), F.hash(*READING_COLUMNS)).count().where("count > 1"))
        days = sorted(r[0] for r in twice.select(PARTITION_COLUMN).distinct().collect())
        removed = {}
        if days:
            some = rows.where(F.col(PARTITION_COLUMN).isin(days))
            staging = stage_days(some.dropDuplicates(READING_COLUMNS).hint("rebalance", PARTITION_COLUMN), table)
            before, after = ({r[0]: r[1] for r in df.groupBy(PARTITION_COLUMN).count().collect()}
                             for df in (some, spark.read.schema(schema).parquet(staging)))
            removed = {day: before[day] - after[day] for day in days if before[day] > after[day]}
            for day in set(days) - removed.keys():
                fsutil.remove_own_folder(spark, fsutil.day_folder(staging, day))
            move_in(spark, table, staging, sorted(removed))
        return spark.createDataFrame(sorted(removed.items()), _REMOVED_SCHEMA)


# --------------------------------------------------------------------------
# Retention
# --------------------------------------------------------------------------

def apply_retention(spark: SparkSession, table: str, as_of=None, keep="365 days") -> list[dt.date]:
    """Remove day folders wholly before ``as_of - keep``; the straddling day stays.

    Returns the days removed. Only tables created by this library are
    touched.
    """
    if not is_fleetlens_table(spark, table):
        raise PermissionError(f"{table} was not created by this library")
    cut = (_as_of(as_of) - dt.timedelta(microseconds=parse_interval_us(keep))).date()
    with table_lock(spark, table):
        gone = [d for d in fsutil.partition_dates(spark, table) if d < cut]
        for d in gone:
            fsutil.remove_day(spark, table, d)
        return gone


# --------------------------------------------------------------------------
# Size reports
# --------------------------------------------------------------------------

_INVENTORY_SCHEMA = T.StructType([
    T.StructField(PARTITION_COLUMN, T.DateType()),
    T.StructField("size_bytes", T.LongType()),
])


def partition_inventory(spark: SparkSession, table: str) -> DataFrame:
    """One row per day folder with its bytes on disk (from file metadata)."""
    rows = [(d, fsutil.bytes_under(spark, fsutil.day_folder(table, d)))
            for d in fsutil.partition_dates(spark, table)]
    return spark.createDataFrame(rows, _INVENTORY_SCHEMA)


def partition_report(spark: SparkSession, table: str, n: int = 20) -> DataFrame:
    """The newest day partitions: date range, size now and after compaction."""
    inv = partition_inventory(spark, table)
    log_path = f"{table.rstrip('/')}/{COMPACTION_LOG}"
    if fsutil.exists(spark, log_path):
        latest = (read_compaction_log(spark, table).groupBy(PARTITION_COLUMN)
                  .agg(F.max_by("bytes_after", "compacted_at").alias("compressed")))
        inv = inv.join(F.broadcast(latest), PARTITION_COLUMN, "left")
    else:
        inv = inv.withColumn("compressed", F.lit(None).cast("long"))
    start = F.to_timestamp(F.col(PARTITION_COLUMN))
    return (inv.select(F.concat(F.lit(f"{PARTITION_COLUMN}="), F.col(PARTITION_COLUMN).cast("string"))
                       .alias("chunk_name"),
                       start.alias("start_date"),
                       F.to_timestamp(F.date_add(F.col(PARTITION_COLUMN), 1)).alias("end_date"),
                       "size_bytes", human_size("size_bytes").alias("size"),
                       F.col("compressed").cast("long"))
            .orderBy(F.desc("start_date")).limit(n))


def compression_report(spark: SparkSession, table: str, n: int = 10) -> DataFrame:
    """Space saved by the latest compaction of each compacted day; no rows without one."""
    if fsutil.exists(spark, f"{table.rstrip('/')}/{COMPACTION_LOG}"):
        log = read_compaction_log(spark, table)
    else:
        log = spark.createDataFrame([], COMPACTION_LOG_SCHEMA)
    latest = log.groupBy("chunk_name").agg(
        F.max_by(F.struct("bytes_before", "bytes_after"), "compacted_at").alias("x"))
    before, after = F.col("x.bytes_before"), F.col("x.bytes_after")
    ratio = round_half_up(F.lit(100.0) - safe_ratio(after * F.lit(100.0), before), 2)
    return (latest.select("chunk_name", before.alias("uncompressed"), after.alias("compressed"),
                          F.when(before != 0, ratio).alias("compression_ratio_percent"))
            .orderBy(F.desc("chunk_name")).limit(n))


def _table_bytes(spark: SparkSession, table: str) -> int:
    days = fsutil.partition_dates(spark, table)
    if days:
        return sum(fsutil.bytes_under(spark, fsutil.day_folder(table, d)) for d in days)
    return fsutil.bytes_under(spark, table)


def table_report(spark: SparkSession, readings_table: str, rollup_table: str) -> DataFrame:
    """Rows, day partitions and bytes of the readings table and the rollup,
    with the newest materialised hour."""
    r = spark.read.schema(STORED_READINGS_SCHEMA).parquet(readings_table)
    h = spark.read.schema(STORED_ROLLUP_SCHEMA).parquet(rollup_table)
    r_stats = r.agg(F.count(F.lit(1)).alias("row_count"))
    h_stats = h.agg(F.count(F.lit(1)).alias("row_count"),
                    F.count_distinct(F.to_date("hour")).alias("partitions"),
                    F.max("hour").alias("newest_hour"))
    r_row = r_stats.select(F.lit("readings").alias("table_name"), "row_count",
                           F.lit(len(fsutil.partition_dates(spark, readings_table))).cast("long")
                           .alias("partitions"),
                           F.lit(_table_bytes(spark, readings_table)).cast("long").alias("size_bytes"),
                           F.lit(None).cast("timestamp").alias("newest_hour"))
    h_row = h_stats.select(F.lit("hourly_rollup").alias("table_name"), "row_count",
                           F.col("partitions").cast("long"),
                           F.lit(_table_bytes(spark, rollup_table)).cast("long").alias("size_bytes"),
                           "newest_hour")
    return r_row.unionByName(h_row)


# --------------------------------------------------------------------------
# Snapshots
# --------------------------------------------------------------------------

def snapshot_folder(dest: str, as_of) -> str:
    return f"{dest.rstrip('/')}/snapshot-{_as_of(as_of).strftime('%Y%m%dT%H%M%SZ')}"


def snapshot_tables(spark: SparkSession, readings: DataFrame, rollup: DataFrame, dest: str,
                    as_of=None) -> DataFrame:
    """A compressed copy of readings and the rollup, both by day, then its manifest.

    The manifest is written last, so a folder without one is an incomplete
    snapshot. Counts are read from the written copies' Parquet footers.
    """
    folder = snapshot_folder(dest, as_of)
    if fsutil.exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"snapshot {folder} already exists")
    write_day_partitions(readings, f"{folder}/readings", mode="overwrite")
    write_rollup_table(rollup, f"{folder}/hourly_rollup")
    rec = spark.read.parquet(f"{folder}/readings").count()
    rol = spark.read.parquet(f"{folder}/hourly_rollup").count()
    size = _table_bytes(spark, f"{folder}/readings") + _table_bytes(spark, f"{folder}/hourly_rollup")
    manifest = spark.createDataFrame(
        [(_as_of(as_of), rec, rol, 2, size, f"Apache Spark {spark.version}")], MANIFEST_SCHEMA)
    manifest.coalesce(1).write.mode("overwrite").parquet(f"{folder}/manifest")
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def restore_snapshot(spark: SparkSession, snapshot: str, dest: str,
                     overwrite: bool = False) -> DataFrame:
    """Copy a snapshot into ``dest`` (tables ``readings`` and ``hourly_rollup``),
    checked against its manifest in staging before anything is replaced.

    Without ``overwrite`` an existing table at the destination is an error, and
    a folder that this library did not create is one in any case. A restore that
    breaks off is completed, table by table, by the next job that writes there.
    Returns one row describing the restored readings.
    """
    from fleetlens.plans.reports import dataset_summary_line
    snap = snapshot.rstrip("/")
    dest = dest.rstrip("/")
    man = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{snap}/manifest").first()
    if man is None:
        raise FileNotFoundError(f"{snap} has no manifest")
    live_r, live_h = f"{dest}/readings", f"{dest}/hourly_rollup"
    there = [t for t in (live_r, live_h) if fsutil.exists(spark, t)]
    if there and not overwrite:
        raise FileExistsError(f"{dest} already holds tables; pass overwrite=True to replace them")
    for t in there:
        fsutil.require_own_table(spark, t)
    rows = {live_r: spark.read.schema(STORED_READINGS_SCHEMA).parquet(f"{snap}/readings").hint("rebalance", PARTITION_COLUMN),
            live_h: by_day(spark.read.schema(STORED_ROLLUP_SCHEMA).parquet(f"{snap}/hourly_rollup").select(*ROLLUP_COLUMNS))}
    want = {live_r: man["record_count"], live_h: man["rollup_count"]}
    try:
        with contextlib.ExitStack() as locks:
            staged = {}
            for t in rows:
                create_table(spark, t)
                locks.enter_context(table_lock(spark, t))
                staged[t] = stage_days(rows[t], t)
            got = {t: spark.read.schema(rows[t].schema).parquet(staged[t]).count() for t in rows}
            if got != want:
                for path in staged.values():
                    fsutil.remove_own_folder(spark, path)
                raise ValueError(f"snapshot {snap} does not match its manifest: rows {got}, expected {want}")
            for t in rows:
                move_in(spark, t, staged[t], fsutil.partition_dates(spark, t) or [], forget=True)
    except ValueError:
        for t in rows.keys() - there:
            fsutil.remove_own_folder(spark, t)
        raise
    restored = spark.read.schema(STORED_READINGS_SCHEMA).parquet(live_r)
    stats = restored.agg(F.count(F.lit(1)).alias("record_count"), F.min("time").alias("earliest"),
                         F.max("time").alias("latest"),
                         F.count_distinct("device_name").alias("devices"))
    return stats.select("record_count", "earliest", "latest", "devices",
                        dataset_summary_line(restored).select("summary").scalar().alias("summary"))


# DuckDB statements of the tables compaction and retention leave, over a view
# ``readings`` (rows are unchanged by compaction; retention keeps days on or
# after the cut-off date of the defaults).
_STORED = ("SELECT *, (DATE '1970-01-01' + CAST(epoch_us(time) // 86400000000 AS INTEGER)) "
           "AS event_date FROM readings")
COMPACT_PARTITIONS_SQL = _STORED
APPLY_RETENTION_SQL = f"SELECT * FROM ({_STORED}) WHERE event_date >= DATE '2024-09-01'"
