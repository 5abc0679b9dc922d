"""Rounding and ratios with the semantics the reports promise."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Doubles are rounded through this decimal type: ten fractional digits absorb
# the binary noise of a mean (22.224999999999998 is read as 22.225) before
# the half-away-from-zero rounding.
ROUNDING_DECIMAL = "decimal(38,10)"
# Magnitudes beyond this do not fit the decimal type and are rounded as doubles.
ROUNDING_DECIMAL_LIMIT = 1e27


def round_half_up(c, digits: int) -> Column:
    """Round a number half away from zero to ``digits`` decimals, as a double.

    1.005 gives 1.01, -2.5 gives -3, and a mean whose exact value is 22.225
    gives 22.23 even when its double is a hair below.
    """
    x = _col(c)
    via_decimal = F.round(x.cast(ROUNDING_DECIMAL), digits).cast("double")
    return F.when(F.abs(x) < F.lit(ROUNDING_DECIMAL_LIMIT), via_decimal) \
        .otherwise(F.round(x, digits).cast("double"))


def round_to_int(c) -> Column:
    """Round half away from zero to an integer (3500.5 gives 3501)."""
    return round_half_up(c, 0).cast("int")


def safe_ratio(numerator, denominator) -> Column:
    """numerator / denominator, NULL when the denominator is zero or NULL."""
    return F.try_divide(_col(numerator), _col(denominator))


def round_half_even(c, digits: int) -> Column:
    """Round a double to ``digits`` (at most 6) decimals by its exact binary value, ties to even.

    45.0000025 is stored as a little more than it says, so six digits give
    45.000003. The fraction is taken in units of 2^-52 and rounded in whole
    numbers. Values of 2^40 and more, and those that are not finite, stay.
    """
    x = _col(c)
    size = F.abs(x)
    whole = F.floor(size)
    units = (size - whole) * F.lit(2.0 ** 52)
    kept = F.floor(units)
    total = kept.cast("decimal(18,0)") * F.lit(10 ** digits).cast("decimal(7,0)")
    unit = F.lit(1 << 52).cast("decimal(17,0)")
    rest = total % unit
    steps = ((total - rest) / unit).cast("long")
    # What lies below a unit only matters next to a tie, which has no such bits.
    over = rest.cast("double") + (units - kept) * F.lit(float(10 ** digits)) - F.lit(2.0 ** 51)
    steps = steps + F.when((over > 0) | ((over == 0) & (steps % 2 == 1)), 1).otherwise(0)
    rounded = (whole * F.lit(10 ** digits) + steps).cast("double") / F.lit(float(10 ** digits))
    return F.when(size < F.lit(2.0 ** 40), F.when(x < 0, -rounded).otherwise(rounded)).otherwise(x)
