"""Store, lifecycle and export jobs against DuckDB statements of their results."""

from __future__ import annotations

import pytest

from fleetlens.plans import exports as ex
from fleetlens.plans import jobs
from fleetlens.plans import tables as tb
from fleetlens.sources import store as st
from tests.compare import assert_same, duck

CASES = [
    (jobs.write_day_partitions, st.WRITE_DAY_PARTITIONS_SQL, False),
    (jobs.scan_time_range, st.SCAN_TIME_RANGE_SQL, False),
    (jobs.series_history, st.SERIES_HISTORY_SQL, False),
    (jobs.payload_filter, st.PAYLOAD_FILTER_SQL, False),
    (jobs.compact_partitions, tb.COMPACT_PARTITIONS_SQL, False),
    (jobs.apply_retention, tb.APPLY_RETENTION_SQL, False),
    (jobs.export_readings_csv, ex.EXPORT_READINGS_CSV_SQL, False),
    (jobs.export_daily_averages_csv, ex.EXPORT_DAILY_AVERAGES_CSV_SQL, True),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_table_job_matches_sql(spark, request, which, job, sql, ordered):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck(data_dir), sql, ordered=ordered)
