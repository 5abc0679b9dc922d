"""File-system steps of the table jobs, through the Hadoop FileSystem API so
they work on any store Spark reads (local disk, HDFS, object stores).

Only metadata operations run here (listing day folders, sizes, renames); no
data row passes through the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from fleetlens.schema import PARTITION_COLUMN


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def fs_path(spark: SparkSession, path: str):
    jpath = _jvm(spark).org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = fs_path(spark, path)
    return bool(fs.exists(p))


def bytes_under(spark: SparkSession, path: str) -> int:
    """Total bytes of the files under a path; 0 when it does not exist."""
    fs, p = fs_path(spark, path)
    return int(fs.getContentSummary(p).getLength()) if fs.exists(p) else 0


def day_folder(table: str, day: dt.date) -> str:
    return f"{table.rstrip('/')}/{PARTITION_COLUMN}={day.isoformat()}"


def partition_dates(spark: SparkSession, table: str) -> list[dt.date]:
    """The ``event_date`` values that have a folder in a table."""
    fs, p = fs_path(spark, table)
    if not fs.exists(p):
        return []
    out = []
    prefix = f"{PARTITION_COLUMN}="
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(prefix):
            out.append(dt.date.fromisoformat(name[len(prefix):]))
    return sorted(out)


def require_own_table(spark: SparkSession, table: str) -> None:
    from fleetlens.sources.store import is_fleetlens_table
    if not is_fleetlens_table(spark, table):
        raise PermissionError(f"{table} was not created by this library; refusing to remove files")


def remove_day(spark: SparkSession, table: str, day: dt.date) -> bool:
    """Remove one day folder of a table created by this library."""
    require_own_table(spark, table)
    fs, p = fs_path(spark, day_folder(table, day))
    return bool(fs.exists(p) and fs.delete(p, True))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a scratch folder a job created earlier in the same run."""
    fs, p = fs_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)
