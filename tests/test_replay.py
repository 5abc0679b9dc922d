"""A replayed log reaches the stream jobs whole, in order, and gives the batch results."""

from __future__ import annotations

from pyspark.sql import functions as F

from fleetlens.sources import uplinks as up
from fleetlens.sources.tables import read_log
from fleetlens.streaming import replay


def test_deliveries_keep_every_line_in_order(spark, sf001):
    lines = read_log(spark, sf001, "uplink_log")
    parts = [p.agg(F.count("line_id"), F.min("line_id"), F.max("line_id")).first() for p in replay.deliveries(lines, 4)]
    assert sum(p[0] for p in parts) == lines.count()
    assert all(a[2] < b[1] for a, b in zip(parts, parts[1:]))


def test_promoted_frames_are_those_of_a_batch_ingest(spark, sf0001):
    got = replay.promote_landed_frames(spark, sf0001)
    want = up.accepted(up.classified(read_log(spark, sf0001, "uplink_log")))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_alerts_are_the_weak_frames(spark, sf0001):
    got = replay.stream_poor_signal_alerts(spark, sf0001)
    frames = up.flatten_uplink_frames(read_log(spark, sf0001, "uplink_log"))
    assert got.count() == frames.where((F.col("rssi") < -100) | (F.col("lora_snr") < 0)).count() > 0


def test_rollup_stream_writes_one_file_per_day_and_delivery(spark, sf0001):
    files = [f for f in replay.stream_hourly_rollup(spark, sf0001).inputFiles() if f.endswith(".parquet")]
    days = {f.split("/")[-2] for f in files}
    assert 0 < len(files) <= len(days) * replay.DELIVERIES


def test_rollup_repair_parses_each_line_once(spark, sf0001, monkeypatch):
    parsed = []
    classify = up.classify_uplinks

    def counted(lines, *args, **kwargs):
        if not lines.isStreaming:
            parsed.append(lines.count())
        return classify(lines, *args, **kwargs)

    monkeypatch.setattr(up, "classify_uplinks", counted)
    assert replay.stream_rollup_repair(spark, sf0001).count() > 0
    assert sum(parsed) == read_log(spark, sf0001, "uplink_log").count()
