"""CSV exports of readings and of daily averages per place.

Files are written in parallel as a folder of parts with a header line.
Quotes inside values are escaped by doubling, white space is kept, times
are written in UTC with microseconds, and NULL is an empty field (an empty
string is written as ``""``). Reading back uses the same options and an
explicit schema, so a written folder reads as exactly the rows written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.functions import asc_last, bucket_day
from fleetlens.functions.time import to_datetime

DEFAULT_SINCE = dt.datetime(2021, 6, 1, tzinfo=dt.timezone.utc)

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "nullValue": "",
    "emptyValue": '""',
}

READINGS_CSV_SCHEMA = T.StructType([
    T.StructField("time", T.TimestampType()),
    T.StructField("device_name", T.StringType()),
    T.StructField("dev_place", T.StringType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("humidity", T.DoubleType()),
])

DAILY_CSV_SCHEMA = T.StructType([
    T.StructField("day", T.TimestampType()),
    T.StructField("dev_place", T.StringType()),
    T.StructField("avg_temp", T.DoubleType()),
    T.StructField("avg_humidity", T.DoubleType()),
])


def write_csv(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A written CSV folder as rows: an empty field reads as NULL and a
    quoted empty field (``""``) as the empty string."""
    # No value reads as this sentinel, so only truly empty fields become NULL.
    opts = dict(CSV_OPTIONS, nullValue="\u0000", emptyValue="", multiLine="true", mode="FAILFAST")
    return spark.read.schema(schema).options(**opts).csv(path)


def export_readings_csv(r: DataFrame, path: str, since=None) -> None:
    """time, device, place, temperature and humidity of rows after ``since``."""
    cut = to_datetime(DEFAULT_SINCE if since is None else since)
    write_csv(r.where(F.col("time") > F.lit(cut))
              .select("time", "device_name", "dev_place", "temperature", "humidity"), path)


def daily_averages(r: DataFrame) -> DataFrame:
    """Unrounded daily means of temperature and humidity per place."""
    return (r.groupBy(bucket_day("time").alias("day"), "dev_place")
            .agg(F.avg("temperature").alias("avg_temp"), F.avg("humidity").alias("avg_humidity")))


def export_daily_averages_csv(r: DataFrame, path: str) -> None:
    """Daily means per place, oldest day first (part files follow day order)."""
    write_csv(daily_averages(r).orderBy(F.asc("day"), asc_last("dev_place")), path)


EXPORT_READINGS_CSV_SQL = """
SELECT time, device_name, dev_place, temperature, humidity FROM readings
WHERE time > TIMESTAMPTZ '2021-06-01 00:00:00+00'"""

EXPORT_DAILY_AVERAGES_CSV_SQL = """
SELECT to_timestamp(epoch_us(time) // 86400000000 * 86400) AS day, dev_place,
       avg(temperature) AS avg_temp, avg(humidity) AS avg_humidity
FROM readings GROUP BY 1, 2 ORDER BY day, dev_place NULLS LAST"""
