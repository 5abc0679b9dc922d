"""Column helpers shared by every report and job.

All helpers return plain Spark Column expressions, so they stay inside
whole-stage code generation.
"""

from fleetlens.functions.time import (
    DAY_US, HOUR_US, MINUTE_US, WEEK_US, MONDAY_ORIGIN_US,
    as_timestamp, bucket_15min, bucket_day, bucket_hour, bucket_week,
    time_bucket, utc_date, parse_interval_us, interval_col,
)
from fleetlens.functions.numeric import round_half_up, round_to_int, safe_ratio
from fleetlens.functions.text import human_size, is_blank
from fleetlens.functions.order import asc_last, desc_first, desc_last, sort_keys

__all__ = [
    "DAY_US", "HOUR_US", "MINUTE_US", "WEEK_US", "MONDAY_ORIGIN_US",
    "as_timestamp", "bucket_15min", "bucket_day", "bucket_hour", "bucket_week",
    "time_bucket", "utc_date", "parse_interval_us", "interval_col",
    "round_half_up", "round_to_int", "safe_ratio", "human_size", "is_blank",
    "asc_last", "desc_first", "desc_last", "sort_keys",
]
