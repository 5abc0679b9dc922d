"""DuckDB expressions used by the reference SQL of the reports.

The reference SQL states each report's result over views named after the
tables. Buckets and dates are written with epoch arithmetic so they are UTC
whatever the DuckDB session time zone.
"""

# UTC midnight starting the date of `time`, as TIMESTAMPTZ.
DAY_SQL = "to_timestamp(epoch_us({c}) // 86400000000 * 86400)"
# UTC hour start.
HOUR_SQL = "to_timestamp(epoch_us({c}) // 3600000000 * 3600)"
# UTC quarter-hour start.
QUARTER_SQL = "to_timestamp(epoch_us({c}) // 900000000 * 900)"
# Monday 00:00 UTC of the ISO week.
WEEK_SQL = "(date_trunc('week', {c} AT TIME ZONE 'UTC') AT TIME ZONE 'UTC')"
# UTC calendar date.
DATE_SQL = "(DATE '1970-01-01' + CAST(epoch_us({c}) // 86400000000 AS INTEGER))"


def day(c: str = "time") -> str:
    return DAY_SQL.format(c=c)


def hour(c: str = "time") -> str:
    return HOUR_SQL.format(c=c)


def quarter(c: str = "time") -> str:
    return QUARTER_SQL.format(c=c)


def week(c: str = "time") -> str:
    return WEEK_SQL.format(c=c)


def date(c: str = "time") -> str:
    return DATE_SQL.format(c=c)


def rnd(expr: str, digits: int) -> str:
    """Half-away-from-zero rounding of a double, through a decimal."""
    return f"CAST(round(CAST({expr} AS DECIMAL(38,10)), {digits}) AS DOUBLE)"


def rint(expr: str) -> str:
    return f"CAST(round({expr}) AS INTEGER)"
