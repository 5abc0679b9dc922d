"""Link strength, radio loss, drift, forecast, clean copies and repeated frames, on data made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import math
import random
import statistics

import numpy as np

from fleetlens.plans import climate, conform, radio
from fleetlens.schema import READING_COLUMNS
from fleetlens.sources import uplinks as up
from tests.test_histories import UTC, at, readings, rows
from tests.test_strict_values import lines


def frame(device, position, receivers, **more):
    return json.dumps({"deviceName": device, "_devLocation": position, **more, "rxInfo": [
        {"gatewayID": g, "rssi": s, "location": {"latitude": a, "longitude": b}} for g, s, a, b in receivers]})


def test_radio_rounds_equal_a_plain_loop(spark):
    rng = random.Random(4)
    made, t, count = [], 0, 1
    for _ in range(400):
        t += rng.choice([0.001, 0.3, 0.3, 9])
        count = 1 if rng.random() < 0.05 else count + rng.choice([0, 1, 1, 2])
        made += [("f", "a", at(t + k / 1000), count, k, 868 + k, 7) for k in (1, 2, 3) if rng.random() < 0.7]
    extra = [("f", None, at(1), 1, 1, 1, 1), ("f", "a", at(1), 1, 4, 1, 1), ("f", "b", at(5), 1, 2, None, 9), ("f", "a", None, 1, 1, 1, 1)]
    records = spark.createDataFrame(made + made[:20] + extra, "source_file string, addr string, timestamp timestamp, fcount long, test int, freq long, sf int").repartition(3)
    rounds = []
    for _, _, time, n, test, *_ in sorted(made, key=lambda r: (r[2], r[3])):
        if not rounds or rounds[-1][1] != n:
            rounds.append((time.hour, n, set()))
        rounds[-1][2].add(test)
    rounds.append((5, 1, {2}))
    want = {(test, h): (sum(r[0] == h for r in rounds), sum(r[0] == h and test in r[2] for r in rounds)) for test in (1, 2, 3) for h, *_ in rounds}
    got = radio.radio_loss_by_hour(records).collect()
    assert {(r.test, r.hour): (r.rounds, r.received) for r in got} == want and len(got) == len(want)
    assert all((r.freq, r.sf) == (868 + r.test, 7) and math.isclose(r.lost_percentage, 100 * (r.rounds - r.received) / r.rounds) for r in got)


def test_drift_against_the_median_of_the_others(spark):
    rng = random.Random(8)
    made = [(f"d{rng.randrange(week + 2)}", at(168 * week + rng.randrange(60)), rng.choice(["Lab", " lab"]), rng.randrange(100) / 4)
            for week in range(5) for _ in range(60)]
    made.append(("alone", at(1), "attic", 3.0))
    got = {(r.week.astimezone(UTC), r.device_name): r for r in climate.sensor_drift(readings(spark, "device_name time dev_place temperature", made + made[:40])).collect()}
    levels = {}
    for device, time, place, value in made:
        week = (time - dt.timedelta(days=time.weekday())).replace(hour=0)
        levels.setdefault((week, place.strip().lower()), {}).setdefault(device, set()).add((time, value))
    first, seen = {}, 0
    for (week, _), own in sorted(levels.items()):
        level = {d: statistics.median(v for _, v in values) for d, values in own.items()}
        for d in level if len(level) > 1 else ():
            offset = level[d] - statistics.median(v for o, v in level.items() if o != d)
            r, seen = got[week, d], seen + 1
            assert (r.place, r.peers) == ("lab", len(level) - 1)
            assert math.isclose(r.offset, offset, abs_tol=1e-6) and math.isclose(r.drift, offset - first.setdefault(d, offset), abs_tol=1e-6)
    assert seen == len(got)


def test_forecast_learns_the_daily_course(spark):
    start = at(24 * 30)
    made = [("s", at(h), 20 + 5 * math.sin(h % 24 / 24 * 2 * math.pi)) for h in range(24 * 37) if h % 24 != 3]
    made += [("s", at(400.5), 5000.0), ("once", at(700), 7.0), ("old", at(-1), 1.0), ("late", at(24 * 30), 1.0), (None, at(9), 1.0)]
    got = climate.temperature_forecast(readings(spark, "device_name time temperature", made), start, 2).collect()
    by_device = {d: {r.hour.astimezone(UTC): r.temperature for r in got if r.device_name == d} for d in {r.device_name for r in got}}
    hours = {start + dt.timedelta(hours=k) for k in range(48)}
    assert by_device.keys() == {"s", "once"} and all(set(v) == hours for v in by_device.values())
    assert all(math.isclose(v, 7.0) for v in by_device["once"].values())
    assert all(abs(v - 20 - 5 * math.sin(h.hour / 24 * 2 * math.pi)) < 1 for h, v in by_device["s"].items() if h.hour != 3)


def test_clean_copy_names_devices_and_places(spark):
    unknown = dt.datetime(1970, 1, 1, tzinfo=UTC)
    r = readings(spark, "time device_name dev_eui dev_place", [
        (at(1), "a", " AB", "Lab "), (at(1), "b", "ab", "lab"), (at(2), None, "Ab ", "LAB"), (at(50), "c", "ab", "Lab"), (at(49), None, "ab", " "),
        (at(50), None, "ab", None), (at(200), None, "ab", "x"), (at(0), None, "ab", "x"), (at(60), "a", "", "x"), (at(60), "z", None, "X"),
        (at(3), None, None, "X"), (unknown, None, "ab", "x"), (unknown, "q", "ee", "x"), (at(5), "q", None, "x"), (at(60), "a", None, "x")])
    got = rows(conform.conform_readings(r).select("time", "device_name", "dev_eui", "dev_place"))
    assert got == sorted([
        (at(1), "a", "ab", "Lab"), (at(1), "b", "ab", "Lab"), (at(2), "a", "ab", "Lab"), (at(50), "c", "ab", "Lab"), (at(49), "a", "ab", None),
        (at(50), "c", "ab", None), (at(200), "c", "ab", "x"), (at(0), None, "ab", "x"), (at(60), "a", "ab", "x"), (at(60), "z", None, "x"),
        (at(3), None, None, "x"), (unknown, None, "ab", "x"), (unknown, "q", "ee", "x"), (at(5), "q", None, "x"), (at(60), "a", "ab", "x")], key=repr)


def test_repeated_frames_are_traced_to_the_first(spark):
    base = '{"deviceName":"d","_timestamp":5,"object":%s,"rxInfo":[{"gatewayID":"g","rssi":-9}]}'
    payloads = ['{"a":1,"b":"1.0 \\" 2"}', '{"b":"1.0 \\" 2","a":1.0}', '{"a":1e0, "b":"1.0 \\" 2"}', '{"a":1,"b":"1 \\" 2"}', '{"a":12345678901234567}',
                '{"a":12345678901234568}', '{"a":[1,{"c":-0.50}]}', '{"a":[1.0,{"c":-5e-1}]}', '{"a":[1,{"c":0.5}]}', '{"a":null}', "{}"]
    frames = up.with_outcome(up.classify_uplinks(lines(spark, [base % p for p in payloads] + ["", "{"])), up.STORED, ["line_id", "source_file", *READING_COLUMNS])
    got = {(r.line_id, r.first_line_id, r.first_source_file, r.copies) for r in conform.trace_repeated_frames(conform.frame_digests(frames)).collect()}
    assert got == {(0, 0, "f", 3), (1, 0, "f", 3), (2, 0, "f", 3), (6, 6, "f", 2), (7, 6, "f", 2)}
