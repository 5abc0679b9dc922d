"""Jobs that keep stored tables right: promotion of landed frames, removal of
repeated rows, and repair of a streamed rollup."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fleetlens.plans import ingest as ing
from fleetlens.plans import rollup as ru
from fleetlens.plans import tables as tb
from fleetlens.plans.reports import duplicate_readings
from fleetlens.sources import store as st
from fleetlens.sources import uplinks as up
from fleetlens.sources.tables import read_readings


def frames(spark, rows):
    """Accepted frames of made-up log lines: (line id, day and hour in August 2025, device)."""
    lines = spark.createDataFrame(
        [(k, "f", f'{{"_date":"2025-08-{day:02d}T{hour:02d}:30:00Z","deviceName":"{name}","object":{{"temperature":{k}}}}}')
         for k, day, hour, name in rows], "line_id long, source_file string, line string")
    return up.accepted(up.classified(lines))


def line_ids(spark, path):
    return sorted(r.line_id for r in ing.read_ingested(spark, path).collect())


def test_repeated_rows_are_removed_from_their_days_only(spark, sf0001, scratch):
    r = read_readings(spark, sf0001)
    twice = r.where(F.to_date("time").isin("2025-05-01", "2025-05-02"))
    path = f"{scratch}/store"
    st.write_day_partitions(r.union(twice).union(twice.limit(1).withColumn("topic", F.lit("only this differs"))), path)
    before = duplicate_readings(st.read_store(spark, path).drop("event_date")).agg(F.sum(F.col("copies") - 1)).first()[0]
    files = {day: os.listdir(f"{path}/{day}") for day in os.listdir(path) if day.startswith("event_date")}
    report = {r[0]: r[1] for r in tb.deduplicate_readings(spark, path).collect()}
    after = st.read_store(spark, path)
    assert sum(report.values()) == before > 0
    assert after.exceptAll(st.with_event_date(r).distinct()).count() == 1
    assert {day for day, names in files.items() if os.listdir(f"{path}/{day}") != names} == {f"event_date={day}" for day in report}
    assert tb.deduplicate_readings(spark, path).count() == 0


def test_repair_recomputes_the_windows_that_lost_frames(spark, scratch):
    # The frames of lines 5, 6 and 9 come hours after their windows closed; "b" had no window there before.
    seen = [(0, 1, 0, "a"), (1, 1, 0, "a"), (2, 1, 5, "b"), (3, 1, 9, "a"), (5, 1, 0, "a"), (6, 1, 0, "b"), (7, 2, 12, "a")]
    every = frames(spark, seen)
    streamed = ru.hourly_rollup(every.where("line_id not in (5, 6, 7)"))
    table = f"{scratch}/rollup"
    assert ru.repair_stream_rollup(spark, streamed, every, table) == [dt.date(2025, 8, 1)]

    def windows():
        return sorted((r.hour.hour, r.device_name, r.reading_count, r.avg_temperature, r.late_frames) for r in ru.read_repaired_rollup(spark, table).collect())
    assert windows() == [(0, "a", 3, 2.0, 1), (0, "b", 1, 6.0, 1), (5, "b", 1, 2.0, 0), (9, "a", 1, 3.0, 0)]
    assert ru.repair_stream_rollup(spark, streamed, every, table) == []
    more = every.union(frames(spark, [(9, 1, 0, "b")]))
    assert ru.repair_stream_rollup(spark, streamed, more, table) == [dt.date(2025, 8, 1)]
    assert windows()[1] == (0, "b", 2, 7.5, 2) and len(windows()) == 4
