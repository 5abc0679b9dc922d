"""Values that must be refused, rounded or counted in one way, on lines made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from fleetlens.functions.numeric import round_half_even
from fleetlens.plans import ingest as ing
from fleetlens.sources import radio as rl
from fleetlens.sources import store as st
from fleetlens.sources import uplinks as up


def lines(spark, texts):
    return spark.createDataFrame([(k, "f", t) for k, t in enumerate(texts)], "line_id long, source_file string, line string")


def test_coordinates_round_as_their_exact_value_does(spark):
    rng = random.Random(1)
    values = [45.0000025, -45.0000025, 0.0000005, 2.5, -0.0, 0.0, 7.8125e-3, 180.0, -1e-9, 1e-300]
    values += [rng.randrange(-180_000_000, 180_000_000) / 1e6 + rng.choice([5e-7, -5e-7, 1e-9, 0]) for _ in range(2000)]
    values += [rng.randrange(0, 1 << 20) / (1 << 13) for _ in range(200)]  # exact ties of fewer digits
    for digits in (6, 3, 0):
        got = spark.createDataFrame([(v,) for v in values], "v double").select("v", round_half_even("v", digits).alias("r")).collect()
        assert [r.r for r in got] == [float(round(r.v, digits)) for r in got]


def test_every_radio_line_goes_to_one_output(spark, scratch):
    texts = ['{"addr":"a","rssi":-90,"snr":"NaN","timestamp":"12:30"}', '{"rssi":true,"snr":1.5,"timestamp":"2025-05-01T12:30:00+02:00"}',
             '{"rssi":-90.5,"fcount":null} ', '{"addr":"b"', "", "[1]", '{"addr":"c"} x', "7", '{"snr":NaN}']
    rl.ingest_radio_log(lines(spark, texts), f"{scratch}/records", f"{scratch}/rejects")
    good = {r.line_id: r for r in spark.read.parquet(f"{scratch}/records").collect()}
    bad = {r.line_id: r for r in spark.read.parquet(f"{scratch}/rejects").collect()}
    assert sorted(good) == [0, 1, 2] and sorted(bad) == [3, 4, 5, 6, 7, 8]
    assert (good[0].timestamp, good[0].snr, good[1].rssi, good[1].snr, good[2].rssi) == (None, None, None, 1.5, -91)
    assert good[1].timestamp.isoformat().startswith("2025-05-01T10:30")
    assert all(r.reason and r.line == texts[k] for k, r in bad.items())


def test_payloads_with_more_text_never_match(spark):
    rows = spark.createDataFrame([('{"light":1}garbage',), ('{"light":1}',), ('{"light":null}',), ('[{"light":1}]',), (None,)], "raw_object string")
    assert st.payload_filter(rows, "light").count() == 2
    assert st.payload_filter(rows, "light", 1.0).count() == 1


def test_frames_without_a_time_can_be_refused(spark, scratch):
    texts = ['{"deviceName":"a"}', '{"_date":null}', '{"_date":""}', '{"_timestamp":0}', '{"_date":"2025-05-01T00:00:00Z"}',
             '{"_timestamp":null}', '{"object":{"vdd":"high"}}', ""]
    paths = [f"{scratch}/{name}" for name in ("store", "rejects", "quarantine")]
    ing.ingest_uplink_log(spark, lines(spark, texts), *paths, require_time=True)
    assert sorted(r.line_id for r in ing.read_ingested(spark, paths[0]).collect()) == [3, 4]
    untimed = ing.read_rejects(spark, paths[1]).where(F.col("reason") == up.NO_TIME).collect()
    assert {r.line_id: r.line for r in untimed} == {k: texts[k] for k in (0, 1, 2)}
