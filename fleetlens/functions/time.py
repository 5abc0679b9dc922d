"""UTC time buckets built from integer microsecond arithmetic.

Buckets are computed on the epoch-microsecond value, so they do not depend
on the session time zone and compile to a few long operations.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_US = 60 * 1_000_000
HOUR_US = 60 * MINUTE_US
DAY_US = 24 * HOUR_US
WEEK_US = 7 * DAY_US
# 1970-01-05 00:00 UTC was a Monday; weeks are aligned to it.
MONDAY_ORIGIN_US = 4 * DAY_US


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def time_bucket(width_us: int, ts, origin_us: int = 0) -> Column:
    """Start of the fixed-width bucket holding ``ts`` (a timestamp)."""
    u = F.unix_micros(_col(ts))
    return F.timestamp_micros(u - F.pmod(u - F.lit(origin_us), F.lit(width_us)))


def bucket_15min(ts) -> Column:
    return time_bucket(15 * MINUTE_US, ts)


def bucket_hour(ts) -> Column:
    return time_bucket(HOUR_US, ts)


def bucket_day(ts) -> Column:
    """UTC midnight starting the date of ``ts``, as a timestamp."""
    return time_bucket(DAY_US, ts)


def bucket_week(ts) -> Column:
    """Monday 00:00 UTC of the week holding ``ts``."""
    return time_bucket(WEEK_US, ts, MONDAY_ORIGIN_US)


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp, as a DATE."""
    u = F.unix_micros(_col(ts))
    days = ((u - F.pmod(u, F.lit(DAY_US))) / F.lit(DAY_US)).cast("int")
    return F.date_from_unix_date(days)


def as_timestamp(value) -> Column:
    """A literal instant given as ``datetime``, ISO text or a Column."""
    if isinstance(value, Column):
        return value
    if isinstance(value, _dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=_dt.timezone.utc)
        micros = int(value.timestamp()) * 1_000_000 + value.microsecond
        return F.timestamp_micros(F.lit(micros))
    if isinstance(value, _dt.date):
        return as_timestamp(_dt.datetime(value.year, value.month, value.day,
                                         tzinfo=_dt.timezone.utc))
    return as_timestamp(to_datetime(value))


def to_datetime(value) -> _dt.datetime:
    """Parse ISO-8601 text (``Z`` or offset; naive means UTC) to an aware datetime."""
    if isinstance(value, _dt.datetime):
        return value if value.tzinfo else value.replace(tzinfo=_dt.timezone.utc)
    if isinstance(value, _dt.date):
        return _dt.datetime(value.year, value.month, value.day, tzinfo=_dt.timezone.utc)
    text = str(value).strip().replace("Z", "+00:00")
    parsed = _dt.datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=_dt.timezone.utc)


_UNITS_US = {
    "microsecond": 1, "millisecond": 1000, "second": 1_000_000,
    "minute": MINUTE_US, "hour": HOUR_US, "day": DAY_US, "week": WEEK_US,
}


def parse_interval_us(value) -> int:
    """Microseconds of an interval given as ``timedelta`` or text like '24 hours'."""
    if isinstance(value, _dt.timedelta):
        return (value.days * 86_400 + value.seconds) * 1_000_000 + value.microseconds
    if isinstance(value, (int, float)):
        return int(value)
    total = 0
    for amount, unit in re.findall(r"(-?\d+(?:\.\d+)?)\s*([a-z]+)", str(value).lower()):
        unit = unit.rstrip("s")
        if unit not in _UNITS_US:
            raise ValueError(f"unknown interval unit in {value!r}")
        total += int(float(amount) * _UNITS_US[unit])
    return total


def interval_col(value) -> Column:
    """Day-time interval Column for an interval given as text or timedelta."""
    return F.make_dt_interval(secs=F.lit(parse_interval_us(value) / 1_000_000).cast("decimal(18,6)"))


def shift(ts, interval) -> Column:
    """``ts`` moved by an interval (negative moves back), in exact microseconds."""
    return F.timestamp_micros(F.unix_micros(_col(ts)) + F.lit(parse_interval_us(interval)))
