"""Table writes that break off, and locks of writers that are gone, on small tables made here."""

from __future__ import annotations

import datetime as dt
import os
import subprocess

import pytest
from pyspark.sql import functions as F

from fleetlens.plans import ingest as ing
from fleetlens.plans import rollup as ru
from fleetlens.plans import tables as tb
from fleetlens.schema import READINGS_SCHEMA
from fleetlens.sources import store as st

UTC = dt.timezone.utc


def readings(spark, days=(1, 2, 3), mark="a"):
    """Made-up readings, two a day, of which only three columns are set."""
    rows = spark.createDataFrame([(dt.datetime(2025, 8, d, h, tzinfo=UTC), f"{mark}{d}", 20.0 + h) for d in days for h in (1, 5)],
                                 "time timestamp, device_name string, temperature double")
    return rows.select(*[F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in READINGS_SCHEMA])


def devices(spark, path):
    return sorted(r.device_name for r in st.read_store(spark, path).collect())


def test_overwrite_replaces_only_its_days(spark, scratch):
    path = f"{scratch}/t"
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
    try:
        st.write_day_partitions(readings(spark), path)
        st.write_day_partitions(readings(spark, [2], "new"), path, mode="overwrite")
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", before)
    assert devices(spark, path) == ["a1", "a1", "a3", "a3", "new2", "new2"]
    assert st.is_fleetlens_table(spark, path)


class Crash(Exception):
    pass


def test_a_named_write_takes_place_once(spark, scratch):
    for _ in range(2):
        st.write_day_partitions(readings(spark, [1]), f"{scratch}/t", once="monday")
    assert devices(spark, f"{scratch}/t") == ["a1", "a1"]


def test_refresh_after_restore_keeps_the_rollup(spark, scratch):
    r = readings(spark, range(1, 32))
    as_of = dt.datetime(2025, 9, 1, tzinfo=UTC)
    rollup = ru.hourly_rollup(r)
    tb.snapshot_tables(spark, r, rollup, f"{scratch}/snaps", as_of)
    for overwrite in (False, True):
        tb.restore_snapshot(spark, tb.snapshot_folder(f"{scratch}/snaps", as_of), f"{scratch}/live", overwrite)
        ru.refresh_hourly_rollup(spark, r, f"{scratch}/live/hourly_rollup", as_of)
        assert ru.read_rollup_table(spark, f"{scratch}/live/hourly_rollup").count() == 62
        assert len(devices(spark, f"{scratch}/live/readings")) == 62
    assert not [n for n in os.listdir(f"{scratch}/live/readings") if n.startswith(("_replaced", "_staging", "_alive"))]


def test_a_named_ingest_can_be_retried(spark, scratch, monkeypatch):
    # Made-up log: a good frame, one whose battery value is text, and a cut-off line.
    lines = spark.createDataFrame([(0, "f", '{"deviceName":"a"}'), (1, "f", '{"object":{"vdd":"high"}}'), (2, "f", '{"a":')],
                                  "line_id long, source_file string, line string")
    paths = [f"{scratch}/{name}" for name in ("store", "rejects", "quarantine")]

    def fail(*args):
        raise Crash
    with monkeypatch.context() as m, pytest.raises(Crash):
        m.setattr(ing, "append_once", fail)
        ing.ingest_uplink_log(spark, lines, *paths, name="log of monday")
    for _ in range(2):
        ing.ingest_uplink_log(spark, lines, *paths, name="log of monday")
    assert [spark.read.parquet(p).count() for p in paths] == [1, 1, 1]
