"""Radio log ingest and reports against DuckDB statements, plus the
delivery ratio against a direct count."""

from __future__ import annotations

import pytest

from fleetlens.plans import jobs
from fleetlens.plans import radio as rd
from tests.compare import assert_same, duck

CASES = [
    (jobs.ingest_radio_log, rd.INGEST_RADIO_LOG_SQL, False),
    (jobs.radio_signal_by_setting, rd.RADIO_SIGNAL_BY_SETTING_SQL, True),
    (jobs.radio_reception_summary, rd.RADIO_RECEPTION_SUMMARY_SQL, True),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_radio_matches_sql(spark, request, which, job, sql, ordered):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck(data_dir), sql, ordered=ordered)


@pytest.mark.parametrize("step_minutes", [1, 300])
def test_delivery_ratio_sessions(spark, step_minutes):
    # Made-up campaign: counters 1..4 then a restart at 1..2; three tests each.
    # A 300-minute step spreads it over several days, so sessions cross days.
    import datetime as dt
    start = dt.datetime(2025, 3, 5)
    rows = []
    t = 0
    for fc, tests in [(1, [1, 2, 3]), (2, [1, 3]), (4, [2]), (1, [1, 2, 3]), (2, [1, 2, 3]),
                      (2, [1])]:
        for test in tests:
            t += 1
            stamp = start + dt.timedelta(minutes=t * step_minutes)
            rows.append((t, "camp.log", "dev1", -90, 1.0, fc, 4000, test,
                         stamp.strftime("%Y-%m-%d %H:%M:%S"), 2403000000, 18, 16, "4/5", 12, 1625))
    df = spark.createDataFrame(rows, "line_id long, source_file string, addr string, rssi int, "
                               "snr double, fcount long, volt int, test int, timestamp string, "
                               "freq long, length int, preamble int, cr string, sf int, bw int")
    df = df.withColumn("timestamp", df["timestamp"].cast("timestamp"))
    out = rd.radio_delivery_ratio(df).first()
    assert out["sessions"] == 2
    # Session 1: counters 1..4 x 3 tests = 12 sent, 6 received;
    # session 2: counters 1..2 x 3 = 6 sent, 6 received (the repeat counts once).
    assert out["transmitted"] == 18 and out["received"] == 12
    assert abs(out["delivery_ratio"] - 12 / 18) < 1e-12
