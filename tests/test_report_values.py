"""Reports on a few readings made here, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from fleetlens.plans import reports as rp
from tests.test_histories import UTC, at, readings, rows


@pytest.fixture(scope="module")
def climate(spark):
    """Two devices; the second one's values never vary. One reading has no device, one no temperature."""
    made = [("a", at(h), 20.0, 50.0, 3000) for h in range(9)] + [("a", at(9), 40.0, None, None), ("a", at(9), None, 51.0, None)]
    made += [("b", at(h), -5.0, None, 2900) for h in range(3)] + [(None, at(30), 40.0, None, None)]
    return readings(spark, "device_name time temperature humidity vdd", made)


def test_extremes_list_every_reading_at_a_bound(climate):
    got = [(r.time.astimezone(UTC), r.device_name, r.temperature) for r in rp.temperature_extremes(climate).collect()]
    assert got == [(at(30), None, 40.0), (at(9), "a", 40.0), (at(2), "b", -5.0), (at(1), "b", -5.0), (at(0), "b", -5.0)]


def test_only_readings_far_from_their_devices_mean_are_anomalies(climate):
    one = rp.temperature_anomalies(climate).collect()
    assert [(r.device_name, r.temperature, r.mean_temp) for r in one] == [("a", 40.0, 22.0)]
    assert abs(one[0].std_deviations - 18 / 40 ** 0.5) < 1e-9  # squared distances 9 * 2 ** 2 + 18 ** 2 = 360, over 9
    assert rp.temperature_anomalies(climate, k=3).count() == 0


def test_null_shares(spark, climate):
    assert rows(rp.null_profile(climate)) == sorted(
        [("temperature", 1, 15, 6.67), ("humidity", 5, 15, 33.33), ("vdd", 3, 15, 20.0)], key=repr)
    assert {r.null_percentage for r in rp.null_profile(climate.where("false")).collect()} == {None}


def test_latest_reading_keeps_its_nulls(climate):
    got = {r.device_name: r for r in rp.latest_per_device(climate).collect()}
    assert sorted(got, key=str) == [None, "a", "b"]
    assert (got["a"].time.astimezone(UTC), got["b"].temperature, got[None].humidity) == (at(9), -5.0, None)
    assert {got["a"].temperature, got["a"].humidity} in ({40.0, None}, {None, 51.0})


def test_descriptions_of_the_data_set(climate):
    assert [tuple(r) for r in rp.dataset_stats(climate, 20 * 1024).collect()] == [
        ("Total Records", "15"), ("Date Range", "2025-08-01 to 2025-08-02"), ("Days of Data", "1"), ("Unique Devices", "2"), ("Database Size", "20 kB")]
    assert rp.dataset_summary_line(climate).first()[0] == "Records: 15, Date range: 2025-08-01 00:00:00 to 2025-08-02 06:00:00, Devices: 2"
    assert rp.dataset_summary_line(climate.where("false")).first()[0] is None


def test_estimates_are_close(spark):
    many = readings(spark, "device_name time dev_place", [(f"d{k % 3000}", at(k % 48), f"p{k % 7}") for k in range(6000)])
    one = rp.approx_distinct_counts(many).first()
    assert abs(one.approx_devices - 3000) < 150 and one.approx_places == 7 and one.approx_gateways == 0
    per_day = rp.approx_daily_activity(many).collect()
    assert [(r.day, r.readings) for r in per_day] == [(dt.date(2025, 8, 2), 3000), (dt.date(2025, 8, 1), 3000)]
    assert all(abs(r.approx_active_devices - 3000) < 150 for r in per_day)
