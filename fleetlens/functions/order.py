"""Sort-key helpers that state the null placement explicitly."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def asc_last(c) -> Column:
    return _col(c).asc_nulls_last()


def desc_first(c) -> Column:
    return _col(c).desc_nulls_first()


def desc_last(c) -> Column:
    return _col(c).desc_nulls_last()


def sort_keys(*spec) -> list[Column]:
    """Build sort keys from ``("col", "desc")`` / ``"col"`` items.

    A bare name sorts ascending with NULLs last; ``desc`` puts NULLs last too,
    which is what the reports want for their tie-breakers.
    """
    keys = []
    for item in spec:
        if isinstance(item, tuple):
            name, direction = item
            keys.append(desc_last(name) if direction == "desc" else asc_last(name))
        else:
            keys.append(asc_last(item))
    return keys
