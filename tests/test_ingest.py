"""Uplink ingest: edge cases with literal outcomes, and the whole log
checked line by line against the plain-Python model."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

import pytest
from pyspark.sql import functions as F

from fleetlens.plans import ingest as ing
from fleetlens.schema import READING_COLUMNS
from fleetlens.sources import uplinks as up
from fleetlens.sources.tables import read_log
from tests import uplink_model as model

# Made-up frames covering each acceptance rule.
EDGE_LINES = [
    ("", "blank"),
    ("  \t ", "blank"),
    ("{}", "accept"),
    ('{"_date":"","_timestamp":1704708930250}', "accept"),
    ('{"_date":"2024-01-08T12:00:00+02:00","_timestamp":null}', "accept"),
    ('{"rxInfo":[{}]}', "accept"),
    ('{"object":{"temperature":null}}', "accept"),
    ('{"deviceName":', "reject"),
    ("[1]", "reject"),
    ('{"_timestamp":null}', "reject"),
    ('{"rxInfo":[]}', "reject"),
    ('{"rxInfo":null}', "reject"),
    ('{"rxInfo":[{"location":null}]}', "reject"),
    ('{"_devLocation":null}', "reject"),
    ('{"txInfo":null}', "reject"),
    ('{"object":null}', "reject"),
    ('{"object":{"t":NaN}}', "reject"),
    ('{"deviceName":"a","deviceName":"b"}', "reject"),
    ('{"_date":"soon"}', "quarantine"),
    ('{"object":{"vdd":"high"}}', "quarantine"),
    ('{"adr":3}', "quarantine"),
    ('{"object":{"vdd":3500.5,"light":140}}', "accept"),
    ('{"_date":"2024-01-08T10:15:30.250Z","deviceName":"dev-01",'
     '"rxInfo":[{"gatewayID":"gw-a","rssi":-104,"loRaSNR":-2.5},{"gatewayID":"gw-b","rssi":-71}],'
     '"txInfo":{"frequency":2425000000,"dr":2},"object":{"temperature":7.5,"light":140}}', "accept"),
    ('{"deviceName":"a"}garbage', "reject"),
    ('{"deviceName":"a"}{"deviceName":"b"}', "reject"),
    ('{"deviceName":"a"},{"deviceName":"b"}', "reject"),
    ('{"deviceName":"a"},', "reject"),
    ('{"deviceName":"a"}]', "reject"),
    ('{"object":{"temperature":"NaN"}}', "quarantine"),
    ('{"object":{"temperature":"Infinity"}}', "quarantine"),
    ('{"object":{"temperature":"7d"}}', "quarantine"),
    ('{"_date":"12:30"}', "quarantine"),
    ('{"_date":"2025"}', "quarantine"),
    ('{"_date":"0"}', "quarantine"),
    ('{"_date":false}', "quarantine"),
]


def _outcome(row) -> str:
    if row["_blank"]:
        return "blank"
    if row["reject_reason"] is not None:
        return "reject"
    if row["refused_column"] is not None:
        return "quarantine"
    return "accept"


@pytest.fixture(scope="module")
def edge(spark):
    df = spark.createDataFrame([(i, "edge.log", line) for i, (line, _) in enumerate(EDGE_LINES)],
                               "line_id long, source_file string, line string")
    return {r["line_id"]: r for r in up.classify_uplinks(df).collect()}


def test_edge_outcomes(edge):
    for i, (line, want) in enumerate(EDGE_LINES):
        assert _outcome(edge[i]) == want, line
        assert model.classify(line)[0] == want, line


def test_edge_values(edge):
    assert edge[2]["time"] == dt.datetime(1970, 1, 1) and edge[2]["raw_object"] == "{}"
    assert edge[3]["time"] == dt.datetime(2024, 1, 8, 10, 15, 30, 250000)
    assert edge[4]["time"] == dt.datetime(2024, 1, 8, 10, 0)
    assert edge[18]["refused_column"] == "time"
    assert edge[19]["refused_column"] == "vdd"
    assert edge[20]["refused_column"] == "adr"
    # Fractions round half away from zero; unknown keys stay in raw_object.
    assert edge[21]["vdd"] == 3501
    assert json.loads(edge[21]["raw_object"]) == {"vdd": 3500.5, "light": 140}
    full = edge[22]
    assert full["gateway_id"] == "gw-a" and full["rssi"] == -104 and full["lora_snr"] == -2.5
    assert full["frequency"] == 2425000000 and full["temperature"] == 7.5


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12)
    return a == b


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_whole_log_matches_model(spark, which):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], which)
    lines = read_log(spark, data_dir, "uplink_log")
    got = {r["line_id"]: r for r in up.classify_uplinks(lines).collect()}
    raw = {r["line_id"]: r["line"] for r in lines.collect()}
    assert set(got) == set(raw)
    outcomes = {"blank": 0, "reject": 0, "quarantine": 0, "accept": 0}
    for line_id, line in raw.items():
        kind, detail = model.classify(line)
        outcomes[kind] += 1
        row = got[line_id]
        assert _outcome(row) == kind, (line_id, line[:200], row["reject_reason"], row["refused_column"], detail)
        if kind != "accept":
            continue
        for c in READING_COLUMNS:
            if c == "raw_object":
                assert json.loads(row[c]) == detail[c], (line_id, c)
            else:
                assert _same(row[c], detail[c]), (line_id, c, row[c], detail[c])
    assert outcomes["reject"] > 0 and outcomes["accept"] > 0
    report = up.ingest_counts(up.classify_uplinks(lines)).first()
    assert report["total_lines"] == len(raw)
    assert report["imported"] == outcomes["accept"]
    assert report["errors"] == outcomes["reject"] + outcomes["quarantine"]
    assert report["total_lines"] == report["imported"] + report["errors"] + outcomes["blank"]


def test_ingest_job_writes_each_line_once(spark, sf001, scratch):
    lines = read_log(spark, sf001, "uplink_log")
    res = ing.ingest_uplink_log(spark, lines, f"{scratch}/store", f"{scratch}/rej", f"{scratch}/q")
    stored = ing.read_ingested(spark, res.store_path)
    rejected = ing.read_rejects(spark, res.rejects_path)
    quarantined = ing.read_quarantine(spark, res.quarantine_path)
    blank = lines.where(up.is_blank("line")).count()
    assert stored.count() + rejected.count() + quarantined.count() + blank == lines.count()
    ids = stored.select("line_id").union(rejected.select("line_id")).union(quarantined.select("line_id"))
    assert ids.distinct().count() == ids.count()
    # Every day folder holds only rows of its date.
    bad = stored.where(F.col("event_date") != F.to_date("time")).count()
    assert bad == 0
    flat = up.flatten_uplink_frames(lines)
    assert stored.drop("event_date").exceptAll(flat).count() == 0
    assert flat.exceptAll(stored.drop("event_date")).count() == 0
    rep = res.report.first()
    assert rep["imported"] == stored.count()
    assert rep["errors"] == rejected.count() + quarantined.count()
