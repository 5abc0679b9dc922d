"""The store and its lifecycle jobs: partitioning, pruning, lookups,
compaction, retention, reports, snapshots and CSV round trips."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from fleetlens.plans import exports as ex
from fleetlens.plans import rollup as ru
from fleetlens.plans import tables as tb
from fleetlens.schema import READING_COLUMNS
from fleetlens.sources import fsutil
from fleetlens.sources import store as st
from fleetlens.sources.tables import read_readings, read_rollup

UTC = dt.timezone.utc


@pytest.fixture()
def store(spark, sf001, scratch):
    path = f"{scratch}/readings"
    st.write_day_partitions(read_readings(spark, sf001), path)
    return path


def _multiset_equal(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_write_day_partitions(spark, sf001, store):
    r = read_readings(spark, sf001)
    back = st.read_store(spark, store)
    assert _multiset_equal(back, st.with_event_date(r))
    assert back.where(F.col("event_date") != F.to_date("time")).count() == 0
    assert dt.date(1970, 1, 1) in fsutil.partition_dates(spark, store)
    assert not st.create_table(spark, store)
    st.write_day_partitions(r.limit(10), store)
    assert st.read_store(spark, store).count() == r.count() + 10


def test_scan_prunes_days(spark, store):
    start = dt.datetime(2025, 8, 10, 6, tzinfo=UTC)
    end = dt.datetime(2025, 8, 12, tzinfo=UTC)
    got = st.scan_time_range(spark, store, start, end)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan
    want = st.read_store(spark, store).where((F.col("time") >= F.lit(start)) & (F.col("time") < F.lit(end)))
    assert _multiset_equal(got, want)
    assert got.select("event_date").distinct().count() <= 2
    assert st.scan_time_range(spark, store).count() == st.read_store(spark, store).count()


def test_series_history(spark, store):
    got = st.series_history(spark, store, "device_name", "clim-hq-lobby").collect()
    times = [r["time"] for r in got]
    assert times == sorted(times, reverse=True)
    want = st.read_store(spark, store).where(F.col("device_name") == "clim-hq-lobby").count()
    assert len(got) == want > 0
    with pytest.raises(ValueError):
        st.series_history(spark, store, "topic", "x")


def test_payload_filter_against_python(spark, sf001):
    r = read_readings(spark, sf001)
    rows = r.select("raw_object").collect()

    def has(text, key, value=None):
        try:
            obj = json.loads(text)
        except (TypeError, ValueError):
            return False
        if not isinstance(obj, dict) or key not in obj:
            return False
        if value is None:
            return True
        v = obj[key]
        if isinstance(value, (int, float)) and not isinstance(value, bool):
            return isinstance(v, (int, float)) and not isinstance(v, bool) and float(v) == float(value)
        return v == value

    for key, value in [("light", None), ("light", 140), ("debug", None)]:
        want = sum(has(x["raw_object"], key, value) for x in rows)
        assert st.payload_filter(r, key, value).count() == want, (key, value)


def test_compaction_keeps_rows_and_sorts(spark, store):
    before = st.read_store(spark, store)
    before_rows = sorted((tuple(x) for x in before.collect()), key=repr)
    days = tb.compact_partitions(spark, store)
    assert days and all(d < dt.date(2025, 8, 25) for d in days)
    after = st.read_store(spark, store)
    assert sorted((tuple(x) for x in after.collect()), key=repr) == before_rows
    # Within each rewritten file: device ascending, then time descending.
    day = days[-1]
    for f in os.listdir(fsutil.day_folder(store, day)):
        if f.endswith(".parquet"):
            part = spark.read.parquet(os.path.join(fsutil.day_folder(store, day), f)).collect()
            keys = [((r["device_name"] is not None, r["device_name"] or ""), -r["time"].timestamp())
                    for r in part]
            assert keys == sorted(keys)
    log = tb.read_compaction_log(spark, store).collect()
    assert len(log) == len(days)
    assert tb.compact_partitions(spark, store) == []
    rep = tb.compression_report(spark, store, n=1000).collect()
    assert len(rep) == len(days)
    for x in rep:
        want = round(100 - 100 * x["compressed"] / x["uncompressed"], 2)
        assert abs(x["compression_ratio_percent"] - want) <= 0.005 + 1e-9
    pr = tb.partition_report(spark, store, n=1000).collect()
    assert {x["chunk_name"] for x in pr if x["compressed"] is not None} == {tb.chunk_name(d) for d in days}


def test_retention(spark, store):
    gone = tb.apply_retention(spark, store)
    assert gone == [dt.date(1970, 1, 1)]
    back = st.read_store(spark, store)
    assert back.where(F.col("event_date") < F.lit(dt.date(2024, 9, 1))).count() == 0
    assert tb.apply_retention(spark, store) == []


def test_table_report(spark, sf001, store, scratch):
    rollup = f"{scratch}/rollup"
    ru.write_rollup_table(read_rollup(spark, sf001), rollup)
    rows = {r["table_name"]: r for r in tb.table_report(spark, store, rollup).collect()}
    assert rows["readings"]["row_count"] == read_readings(spark, sf001).count()
    assert rows["readings"]["partitions"] == len(fsutil.partition_dates(spark, store))
    assert rows["readings"]["newest_hour"] is None
    assert rows["hourly_rollup"]["newest_hour"] == read_rollup(spark, sf001).agg(F.max("hour")).first()[0]
    assert rows["hourly_rollup"]["size_bytes"] > 0


def test_snapshot_round_trip(spark, sf001, scratch):
    r, h = read_readings(spark, sf001), read_rollup(spark, sf001)
    as_of = dt.datetime(2025, 9, 1, tzinfo=UTC)
    man = tb.snapshot_tables(spark, r, h, f"{scratch}/snaps", as_of).first()
    assert man["record_count"] == r.count() and man["rollup_count"] == h.count()
    assert man["table_count"] == 2 and man["size_bytes"] > 0
    folder = tb.snapshot_folder(f"{scratch}/snaps", as_of)
    out = tb.restore_snapshot(spark, folder, f"{scratch}/live").first()
    assert out["record_count"] == r.count()
    restored = st.read_store(spark, f"{scratch}/live/readings").select(*READING_COLUMNS)
    assert _multiset_equal(restored, r.select(*READING_COLUMNS))
    assert _multiset_equal(ru.read_rollup_table(spark, f"{scratch}/live/hourly_rollup"), h)
    assert out["summary"].startswith(f"Records: {r.count()}, Date range: ")
    with pytest.raises(FileExistsError):
        tb.restore_snapshot(spark, folder, f"{scratch}/live")
    tb.restore_snapshot(spark, folder, f"{scratch}/live", overwrite=True)


def test_csv_round_trip(spark, scratch):
    # Made-up rows with quotes, commas, padding, empty text, NULLs and a newline.
    rows = [(dt.datetime(2025, 3, 1, 0, 0, 0, 123456), 'a "quoted", name', "  padded  ", 1.5, None),
            (dt.datetime(2025, 3, 2, 12, 0), "", None, None, 55.25),
            (dt.datetime(2025, 3, 3, 1, 2, 3), "line\nbreak", "Serre Nº 1", -40.0, 0.1)]
    df = spark.createDataFrame(rows, ex.READINGS_CSV_SCHEMA)
    ex.export_readings_csv(df, f"{scratch}/csv")
    back = ex.read_csv(spark, f"{scratch}/csv", ex.READINGS_CSV_SCHEMA)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)
    header = [f for f in os.listdir(f"{scratch}/csv") if f.endswith(".csv")][0]
    with open(os.path.join(f"{scratch}/csv", header)) as fh:
        assert fh.readline().strip() == "time,device_name,dev_place,temperature,humidity"


def test_strict_ingest_stops_before_writing(spark, scratch):
    from fleetlens.plans import ingest as ing
    # Made-up log: one good frame and one whose battery value is text.
    df = spark.createDataFrame([(0, "f", '{"deviceName":"a"}'), (1, "f", '{"object":{"vdd":"high"}}')],
                               "line_id long, source_file string, line string")
    with pytest.raises(ing.RefusedValues):
        ing.ingest_uplink_log(spark, df, f"{scratch}/s", f"{scratch}/r", f"{scratch}/q", stop_on_error=True)
    assert not os.path.exists(f"{scratch}/s/event_date=1970-01-01")
    res = ing.ingest_uplink_log(spark, df, f"{scratch}/s", f"{scratch}/r", f"{scratch}/q")
    assert res.report.first()["errors"] == 1


def test_views(spark, sf001):
    from fleetlens.plans.views import register_views
    names = register_views(read_readings(spark, sf001), read_rollup(spark, sf001))
    assert set(names) == {"sensor_data", "sensor_data_hourly", "latest_sensor_readings", "daily_summary"}
    n = spark.sql("SELECT count(*) FROM latest_sensor_readings").first()[0]
    assert n == read_readings(spark, sf001).select("device_name").distinct().count()


def test_read_uplink_log_from_text_files(spark, scratch):
    from fleetlens.sources import uplinks as up
    # Made-up log files: frames, a blank line and a white-space line.
    os.makedirs(f"{scratch}/logs")
    with open(f"{scratch}/logs/a.log", "w") as fh:
        fh.write('{"deviceName":"a"}\n\n{"deviceName":"b"}\n')
    with open(f"{scratch}/logs/b.log", "w") as fh:
        fh.write('   \n{"deviceName":"c"}\n')
    lines = up.read_uplink_log(spark, f"{scratch}/logs/*.log")
    counts = {r["source_file"].rsplit("/", 1)[1]: (r["total_lines"], r["blank_lines"], r["parse_lines"])
              for r in up.line_counts(lines).collect()}
    assert counts == {"a.log": (3, 1, 2), "b.log": (2, 1, 1)}
    assert lines.select("line_id").distinct().count() == 5
    with pytest.raises(Exception):
        up.read_uplink_log(spark, f"{scratch}/logs/missing.log").count()


def test_restore_refuses_a_damaged_snapshot(spark, sf001, scratch):
    r, h = read_readings(spark, sf001), read_rollup(spark, sf001)
    as_of = dt.datetime(2025, 9, 1, tzinfo=UTC)
    tb.snapshot_tables(spark, r, h, f"{scratch}/snaps", as_of)
    folder = tb.snapshot_folder(f"{scratch}/snaps", as_of)
    # Lose one day of the snapshot's readings after the manifest was written.
    day = sorted(d for d in os.listdir(f"{folder}/readings") if d.startswith("event_date="))[-1]
    for f in os.listdir(f"{folder}/readings/{day}"):
        os.remove(f"{folder}/readings/{day}/{f}")
    with pytest.raises(ValueError):
        tb.restore_snapshot(spark, folder, f"{scratch}/live")
    assert not os.path.exists(f"{scratch}/live/readings")
