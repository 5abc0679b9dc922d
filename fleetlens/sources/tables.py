"""Reading the data folder's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.schema import ROLLUP_COLUMNS


def table_path(data_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` in a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored frame table of a data folder."""
    return read_table(spark, data_dir, "readings")


def read_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The materialised hourly rollup of a data folder, in table column order."""
    return read_table(spark, data_dir, "hourly_rollup").select(*ROLLUP_COLUMNS)


def read_log(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A raw log held as a table of (line_id, source_file, line)."""
    return read_table(spark, data_dir, name).select("line_id", "source_file", "line")


def spread(df: DataFrame) -> DataFrame:
    """Spread a DataFrame read from too few file splits over all task slots.

    A log held in one small file reads as a single task; parsing is the
    expensive step, so a round-robin exchange of the raw lines first lets
    every core parse. Inputs with enough splits are returned unchanged.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(slots) if df.rdd.getNumPartitions() < slots else df
