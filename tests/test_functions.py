"""Column helpers: time buckets, UTC dates, intervals and rounding."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetlens.functions import (bucket_15min, bucket_day, bucket_hour, bucket_week, round_half_up,
                                 round_to_int, utc_date)
from fleetlens.functions.time import parse_interval_us, to_datetime


def _one(spark, col, value, type_="timestamp"):
    df = spark.createDataFrame([(value,)], f"v {type_}")
    return df.select(col(F.col("v")).alias("x")).first()["x"]


@pytest.mark.parametrize("value,start", [
    (dt.datetime(2025, 8, 31, 23, 59, 59), dt.datetime(2025, 8, 25)),   # Sunday -> Monday before
    (dt.datetime(2025, 9, 1, 0, 0), dt.datetime(2025, 9, 1)),           # Monday midnight
    (dt.datetime(1970, 1, 1, 0, 0), dt.datetime(1969, 12, 29)),         # epoch was a Thursday
])
def test_week_starts_monday(spark, value, start):
    assert _one(spark, bucket_week, value) == start


def test_buckets(spark):
    t = dt.datetime(2025, 8, 31, 13, 44, 59, 999999)
    assert _one(spark, bucket_15min, t) == dt.datetime(2025, 8, 31, 13, 30)
    assert _one(spark, bucket_hour, t) == dt.datetime(2025, 8, 31, 13)
    assert _one(spark, bucket_day, t) == dt.datetime(2025, 8, 31)
    assert _one(spark, utc_date, t) == dt.date(2025, 8, 31)
    before_epoch = dt.datetime(1969, 12, 31, 23, 30)
    assert _one(spark, bucket_hour, before_epoch) == dt.datetime(1969, 12, 31, 23)
    assert _one(spark, utc_date, before_epoch) == dt.date(1969, 12, 31)


def test_intervals_and_instants():
    assert parse_interval_us("24 hours") == 24 * 3600 * 1_000_000
    assert parse_interval_us("7 days") == 7 * 86400 * 1_000_000
    assert parse_interval_us("15 minutes") == 900 * 1_000_000
    assert parse_interval_us(dt.timedelta(hours=2)) == 7200 * 1_000_000
    with pytest.raises(ValueError):
        parse_interval_us("3 fortnights")
    assert to_datetime("2024-01-08T12:00:00+02:00") == dt.datetime(2024, 1, 8, 10, tzinfo=dt.timezone.utc)
    assert to_datetime("2024-01-08T10:15:30Z").tzinfo is not None


def test_rounding(spark):
    df = spark.createDataFrame([(1.005,), (-2.5,), (22.224999999999998,), (3500.5,), (None,)], "x double")
    got = df.select(round_half_up("x", 2).alias("r2"), round_half_up("x", 0).alias("r0"),
                    round_to_int("x").alias("i")).collect()
    assert [r["r2"] for r in got] == [1.01, -2.5, 22.23, 3500.5, None]
    assert [r["r0"] for r in got] == [1.0, -3.0, 22.0, 3501.0, None]
    assert [r["i"] for r in got] == [1, -3, 22, 3501, None]
