"""Plan checks: reports stay inside the JVM, profiles scan once, time
ranges prune days, and sizes print the way the reports promise."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fleetlens.functions import human_size
from fleetlens.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_null_profile_scans_once(spark, sf001):
    assert _plan(jobs.null_profile(spark, sf001)).count("FileScan parquet") == 1


@pytest.mark.parametrize("job", [jobs.latest_per_device, jobs.duplicate_readings])
def test_one_scan_and_no_join(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert plan.count("FileScan parquet") == 1 and "Join" not in plan


def test_hourly_temperature_pushes_time_filter(spark, sf001):
    plan = _plan(jobs.hourly_temperature(spark, sf001))
    pushed = plan.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    assert "GreaterThan(time," in pushed


def test_human_size(spark):
    values = [0, 10239, 10240, 10 * 1024 * 1024 - 1, 10 * 1024 * 1024 * 1024, None]
    df = spark.createDataFrame([(v,) for v in values], "b long")
    got = [r[0] for r in df.select(human_size("b")).collect()]
    assert got == ["0 bytes", "10239 bytes", "10 kB", "10 MB", "10 GB", None]
