"""The hourly rollup jobs against DuckDB statements of their results."""

from __future__ import annotations

import pytest

from fleetlens.plans import jobs
from fleetlens.plans import rollup as ru
from fleetlens.sources.tables import read_readings, read_rollup
from tests.compare import assert_same, duck

CASES = [
    (jobs.hourly_rollup, ru.HOURLY_ROLLUP_SQL, False),
    (jobs.hourly_rollup_recent, ru.HOURLY_ROLLUP_RECENT_SQL, True),
    (jobs.hourly_report, ru.HOURLY_REPORT_SQL, True),
    (jobs.rollup_drift_check, ru.ROLLUP_DRIFT_CHECK_SQL, False),
    (jobs.refresh_hourly_rollup, ru.REFRESH_HOURLY_ROLLUP_SQL, False),
    (jobs.backfill_hourly_rollup, ru.BACKFILL_HOURLY_ROLLUP_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_rollup_matches_sql(spark, request, which, job, sql, ordered):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck(data_dir), sql, ordered=ordered)


def test_refresh_is_idempotent_and_local(spark, sf001, scratch):
    table = f"{scratch}/rollup"
    ru.write_rollup_table(read_rollup(spark, sf001), table)
    r = read_readings(spark, sf001)
    days = ru.refresh_hourly_rollup(spark, r, table)
    once = ru.read_rollup_table(spark, table)
    # Days outside the window are the stored rows, untouched.
    stored = read_rollup(spark, sf001)
    inside = [d.isoformat() for d in days]
    day = stored.hour.cast("date").cast("string")
    assert stored.where(~day.isin(inside)).exceptAll(
        once.where(~once.hour.cast("date").cast("string").isin(inside))).count() == 0
    first = sorted((tuple(x) for x in once.collect()), key=repr)
    ru.refresh_hourly_rollup(spark, r, table)
    again = sorted((tuple(x) for x in ru.read_rollup_table(spark, table).collect()), key=repr)
    assert first == again


def test_refresh_window_bounds():
    import datetime as dt
    utc = dt.timezone.utc
    lo, hi = ru.refresh_window(dt.datetime(2025, 9, 1, 0, 30, tzinfo=utc))
    assert lo == dt.datetime(2025, 8, 31, 22, 0, tzinfo=utc)
    assert hi == dt.datetime(2025, 8, 31, 23, 0, tzinfo=utc)
    lo, hi = ru.refresh_window(dt.datetime(2025, 9, 1, tzinfo=utc))
    assert (lo.hour, hi.hour) == (21, 23)
