"""Stream jobs over a landing folder built from the sf0.01 uplink log,
one Parquet file per log file, taken one file per micro-batch."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetlens.plans import ingest as ing
from fleetlens.plans import lateness as lt
from fleetlens.plans import rollup as ru
from fleetlens.sources import uplinks as up
from fleetlens.sources.tables import read_log
from fleetlens.streaming import uplinks as S


def _land(lines, folder, files):
    for i, name in enumerate(files):
        (lines.where(F.col("source_file") == name).orderBy("line_id").coalesce(1)
         .write.parquet(f"{folder}/{i:04d}"))


@pytest.fixture(scope="module")
def log(spark, sf001):
    lines = read_log(spark, sf001, "uplink_log")
    files = [r[0] for r in lines.groupBy("source_file").agg(F.min("line_id").alias("m"))
             .orderBy("m").collect()]
    return lines, files


def _multiset_equal(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_ingest_resumes_exactly_once(spark, log, tmp_path):
    lines, files = log
    src, sink, ck = f"{tmp_path}/src", f"{tmp_path}/landing", f"{tmp_path}/ck"
    _land(lines, src, files[:2])
    first = S.stream_ingest(spark, S.read_log_stream(spark, f"{src}/*", max_files_per_trigger=1), sink, ck)
    assert len(first.batches) == 2
    for i, name in enumerate(files[2:], start=2):
        (lines.where(F.col("source_file") == name).orderBy("line_id").coalesce(1)
         .write.parquet(f"{src}/{i:04d}"))
    second = S.stream_ingest(spark, S.read_log_stream(spark, f"{src}/*", max_files_per_trigger=1), sink, ck)
    third = S.stream_ingest(spark, S.read_log_stream(spark, f"{src}/*", max_files_per_trigger=1), sink, ck)
    assert sum(b["input_rows"] for b in third.batches) == 0
    landed = S.read_landing(spark, sink)
    classified = up.classified(lines)
    assert _multiset_equal(landed, up.accepted(classified))
    assert _multiset_equal(S.read_landing_rejects(spark, sink), up.rejects(classified))
    assert _multiset_equal(S.read_landing_quarantine(spark, sink), up.quarantine(classified))
    report = up.ingest_counts(up.classify_uplinks(lines)).first()
    batches = [b for b in first.batches + second.batches if b["input_rows"] > 0]
    assert sum(b["lines"] for b in batches) == report["total_lines"]
    assert sum(b["imported"] for b in batches) == report["imported"]
    assert sum(b["errors"] for b in batches) == report["errors"]


def test_stream_alerts_and_latest(spark, log, tmp_path):
    lines, files = log
    src = f"{tmp_path}/src"
    _land(lines, src, files)
    frames = up.flatten_uplink_frames(lines)
    run = S.stream_poor_signal_alerts(spark, S.read_log_stream(spark, f"{src}/*", max_files_per_trigger=1),
                                      f"{tmp_path}/alerts", f"{tmp_path}/ck1")
    got = spark.read.parquet(run.sink)
    want = frames.where((F.col("rssi") < -100) | (F.col("lora_snr") < 0)).select(*S.ALERT_COLUMNS)
    assert _multiset_equal(got, want)
    S.stream_latest_per_device(spark, S.read_log_stream(spark, f"{src}/*", max_files_per_trigger=1),
                               f"{tmp_path}/latest", f"{tmp_path}/ck2")
    latest = spark.read.parquet(f"{tmp_path}/latest")
    newest = frames.groupBy("device_name").agg(F.max("time").alias("time"))
    assert latest.count() == newest.count()
    joined = latest.join(newest, latest.device_name.eqNullSafe(newest.device_name))
    assert joined.where(latest.time != newest.time).count() == 0
    # Each row's values come from one of that device's frames at that time.
    cols = S.LATEST_COLUMNS
    assert latest.select(*cols).exceptAll(frames.select(*cols)).count() == 0


def _closed_on_time_windows(lines):
    """The batch rollup of the frames that are on time line by line, closed windows only."""
    frames = up.accepted(up.classified(lines))
    late = lt.late_frames(frames)
    newest = frames.agg(F.max("time")).first()[0]
    on_time = ru.hourly_rollup(frames.join(late.select("line_id"), "line_id", "left_anti"))
    return on_time.where(F.col("hour") + F.expr("INTERVAL 3 HOURS") <= F.lit(newest))


def _same_rollup(got, want) -> bool:
    exact = [c for c in want.columns if not c.startswith("avg")]
    return _multiset_equal(got.select(*exact), want.select(*exact))


@pytest.mark.parametrize("files_per_batch", [1, None])
def test_stream_rollup_leaves_out_exactly_the_late_frames(spark, log, tmp_path, files_per_batch):
    lines, files = log
    _land(lines, f"{tmp_path}/src", files)
    S.stream_hourly_rollup(spark, S.read_log_stream(spark, f"{tmp_path}/src/*", files_per_batch),
                           f"{tmp_path}/rollup", f"{tmp_path}/ck")
    assert _same_rollup(S.read_stream_rollup(spark, f"{tmp_path}/rollup"), _closed_on_time_windows(lines))


def test_late_frames_against_python(spark, sf001):
    lines = read_log(spark, sf001, "uplink_log")
    frames = up.flatten_uplink_frames(lines)
    rows = sorted(frames.select("line_id", "time").collect())
    want, seen = {}, None
    for line_id, t in rows:
        if seen is not None:
            wmk = seen - dt.timedelta(hours=2)
            end = t.replace(minute=0, second=0, microsecond=0) + dt.timedelta(hours=1)
            if end <= wmk:
                want[line_id] = (wmk, int((wmk - end).total_seconds() // 1))
        seen = t if seen is None else max(seen, t)
    got = {r["line_id"]: (r["watermark"], r["lateness_seconds"])
           for r in lt.late_frames(frames, block_ids=256).collect()}
    assert got == want and len(want) > 0


def test_stateful_streams_resume_from_checkpoint(spark, log, tmp_path):
    lines, files = log
    one, two = f"{tmp_path}/one", f"{tmp_path}/two"
    _land(lines, one, files)
    _land(lines, two, files[:2])
    # Reference runs over all files at once.
    S.stream_latest_per_device(spark, S.read_log_stream(spark, f"{one}/*", max_files_per_trigger=1),
                               f"{tmp_path}/latest1", f"{tmp_path}/ckl1")
    S.stream_hourly_rollup(spark, S.read_log_stream(spark, f"{one}/*", max_files_per_trigger=1),
                           f"{tmp_path}/roll1", f"{tmp_path}/ckr1")
    # Stopped after two files, then restarted from the checkpoint with the rest.
    for _ in range(2):
        S.stream_latest_per_device(spark, S.read_log_stream(spark, f"{two}/*", max_files_per_trigger=1),
                                   f"{tmp_path}/latest2", f"{tmp_path}/ckl2")
        S.stream_hourly_rollup(spark, S.read_log_stream(spark, f"{two}/*", max_files_per_trigger=1),
                               f"{tmp_path}/roll2", f"{tmp_path}/ckr2")
        for i, name in enumerate(files[2:], start=2):
            if not (tmp_path / "two" / f"{i:04d}").exists():
                (lines.where(F.col("source_file") == name).orderBy("line_id").coalesce(1)
                 .write.parquet(f"{two}/{i:04d}"))
    a = spark.read.parquet(f"{tmp_path}/latest1").select("device_name", "time")
    b = spark.read.parquet(f"{tmp_path}/latest2").select("device_name", "time")
    assert _multiset_equal(a, b)
    want = _closed_on_time_windows(lines)
    for path in (f"{tmp_path}/roll1", f"{tmp_path}/roll2"):
        assert _same_rollup(S.read_stream_rollup(spark, path), want)
