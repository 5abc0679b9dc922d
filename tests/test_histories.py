"""Device histories on readings made here, against results worked out by hand and by plain loops."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F

from fleetlens.operators.history import latest_known
from fleetlens.plans import histories as hi
from fleetlens.schema import READINGS_SCHEMA

UTC = dt.timezone.utc
START = dt.datetime(2025, 8, 1, tzinfo=UTC)


def at(hours):
    return START + dt.timedelta(hours=hours)


def readings(spark, columns, rows):
    """Readings with only the named columns set."""
    names = columns.split()
    made = [tuple(dict(zip(names, row)).get(f.name) for f in READINGS_SCHEMA) for row in rows]
    return spark.createDataFrame(made, READINGS_SCHEMA).repartition(3)


def rows(df):
    return sorted((tuple(v.astimezone(UTC) if isinstance(v, dt.datetime) else v for v in r) for r in df.collect()), key=repr)


def test_frame_loss_across_midnight_and_restarts(spark):
    r = readings(spark, "device_name time frame_counter", [
        ("a", at(22), 5), ("a", at(23), 6), ("a", at(23), 6), ("a", at(25), 10), ("a", at(26), 2), ("a", at(80), 4), ("a", at(80), 4),
        ("b", at(1), 7), (None, at(2), 9), ("b", at(3), None), ("b", dt.datetime(1970, 1, 1, tzinfo=UTC), 1)])
    day = START.date()
    assert rows(hi.device_frame_loss(r)) == sorted([
        (day, "a", 2, 0, 0, 0.0), (day + dt.timedelta(1), "a", 2, 3, 1, 60.0), (day + dt.timedelta(3), "a", 1, 1, 0, 50.0),
        (day, "b", 1, 0, 0, 0.0)], key=repr)


def test_meter_restart_on_a_day_boundary(spark):
    r = readings(spark, "device_name time pulse_abs", [
        ("m", at(20), 100), ("m", at(23), 130), ("m", at(24), 7), ("m", at(24), 7), ("m", at(100), 9), ("m", at(100), 12)])
    day = START.date()
    assert rows(hi.meter_consumption(r)) == sorted([
        (day, "m", 30, 0), (day + dt.timedelta(1), "m", 7, 1), (day + dt.timedelta(4), "m", 5, 0)], key=repr)


def test_leaks_open_and_closed(spark):
    r = readings(spark, "device_name time waterleak dev_place", [
        ("w", at(1), 0, "x"), ("w", at(2), 1, "b"), ("w", at(2), 0, "a"), ("w", at(30), 1, None), ("w", at(50), 0, "x"),
        ("w", at(51), None, "x"), ("w", at(60), 2, None), ("w", at(90), 1, "z"), ("v", at(5), 1, None)])
    assert rows(hi.leak_incidents(r)) == sorted([
        ("w", at(2), at(30), at(50), "a"), ("w", at(60), at(90), None, None), ("v", at(5), at(5), None, None)], key=repr)


def test_a_return_to_an_old_place_is_a_new_period(spark):
    r = readings(spark, "device_name time dev_place dev_eui", [
        ("d", at(1), "Hall ", "AB"), ("d", at(2), "hall", "ab"), ("d", at(30), "Lab", None), ("d", at(31), " ", "ab"),
        ("d", at(60), "HALL", "ab"), ("d", at(60), "zoo", "ab")])
    assert rows(hi.device_assignments(r)) == sorted([
        ("d", "dev_place", "hall", at(1), at(2), at(30)), ("d", "dev_place", "lab", at(30), at(30), at(60)),
        ("d", "dev_place", "hall", at(60), at(60), None), ("d", "dev_eui", "ab", at(1), at(60), None)], key=repr)


def test_hourly_series_carries_values_forward(spark):
    r = readings(spark, "device_name time temperature humidity", [
        ("s", at(0.2), None, 50.0), ("s", at(1), 20.0, None), ("s", at(1.5), 22.0, None), ("s", at(4), None, None), ("s", at(5), 1.0, 60.0)])
    assert rows(hi.regular_hourly_series(r)) == sorted([
        (at(0), "s", 1, None, None, 50.0, 0), (at(1), "s", 2, 21.0, 0, 50.0, 1), (at(2), "s", 0, 21.0, 1, 50.0, 2),
        (at(3), "s", 0, 21.0, 2, 50.0, 3), (at(4), "s", 1, 21.0, 3, 50.0, 4), (at(5), "s", 1, 1.0, 0, 60.0, 0)], key=repr)


@pytest.fixture(scope="module")
def many(spark):
    """A busy device and some others, with repeated rows and times on both sides of midnight."""
    rng = random.Random(11)
    made = [(rng.choice("aaab"), at(rng.randrange(0, 2000) / 4), rng.randrange(0, 30), rng.choice([0, 0, 1, None]), rng.choice(["P", "q ", "p", None, ""]))
            for _ in range(900)]
    return made, readings(spark, "device_name time frame_counter waterleak dev_place", made + made[:50])


def test_frame_loss_equals_a_plain_loop(many):
    made, df = many
    want = {}
    for name in "ab":
        before = None
        for t, c in sorted({(t, c) for d, t, c, *_ in made if d == name}):
            cell = want.setdefault((t.date(), name), [0, 0, 0])
            cell[0] += 1
            cell[1] += max(c - before - 1, 0) if before is not None else 0
            cell[2] += before is not None and c < before
            before = c
    assert {(r.day, r.device_name): [r.received, r.lost, r.restarts] for r in hi.device_frame_loss(df).collect()} == want


def test_runs_equal_a_plain_loop(many):
    made, df = many
    want = []
    for name in "ab":
        wet = {}
        for d, t, _, leak, place in made:
            if d == name and leak is not None:
                wet.setdefault(t, []).append((leak, place))
        found = [(k, list(g)) for k, g in itertools.groupby(sorted(wet), key=lambda t: max(leak for leak, _ in wet[t]) > 0)]
        for i, (is_wet, times) in enumerate(found):
            if is_wet:
                want.append((name, times[0], times[-1], found[i + 1][1][0] if i + 1 < len(found) else None,
                             min((p for _, p in wet[times[0]] if p is not None), default=None)))
    assert rows(hi.leak_incidents(df)) == sorted(want, key=repr)


def test_latest_known_deals_a_busy_key_over_tasks(spark):
    rng = random.Random(5)
    times = [at(rng.randrange(24 * 40)) for _ in range(900)]
    told = [(rng.choice("aaaab"), t, rng.choice("xyzé")) for t in times[:700]] + [(None, at(1), "n"), ("a", at(2000), None)]
    asked = [(i, rng.choice("aaaabc"), t) for i, t in enumerate(times[600:])] + [(-1, None, at(5)), (-2, "a", at(-9)), (-3, "a", at(2001))]
    found = latest_known(spark.createDataFrame(asked, "id int, k string, t timestamp"), spark.createDataFrame(told, "k string, t timestamp, v string"), "k", "t", "v")
    got = found.withColumn("task", F.spark_partition_id()).collect()

    def expected(key, time):
        earlier = [(t, v) for k, t, v in told if k == key and v and k and t <= time]
        return min((v for t, v in earlier if t == max(earlier)[0]), default=None)
    assert sorted((r.id, r.latest) for r in got) == sorted((i, expected(k, t)) for i, k, t in asked)
    assert len({r.task for r in got if r.k == "a"}) > 2
