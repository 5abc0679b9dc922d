"""Text helpers: blank-line test, strict JSON lines and human-readable byte sizes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Units of a human-readable size, each 1024 times the one before.
SIZE_UNITS = ["bytes", "kB", "MB", "GB", "TB", "PB"]
# A size moves to the next unit once its value would reach this number.
SIZE_STEP_LIMIT = 10 * 1024
_LINE_END = "~end of line"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c) -> Column:
    """True for an empty line or one holding only white space (Unicode too)."""
    return _col(c).rlike(r"^[\s\p{Z}\x{FEFF}]*$")


def parse_json_line(rows: DataFrame, line: str, name: str, where: Column | None = None) -> DataFrame:
    """``rows`` with the one JSON value of each line as a VARIANT; NULL for anything else.

    Spark's parser stops after the first value. Read as a list that a marker
    closes, a line with more text, a second value or a trailing comma does
    not have the marker in second place. The list has a projection of its own,
    so each line is parsed once. Lines for which ``where`` is false are not parsed.
    """
    text = F.concat(F.lit("["), F.col(line), F.lit(f',"{_LINE_END}"]'))
    items = rows.withColumn("_items", F.try_parse_json(text if where is None else F.when(where, text)))
    whole = ((F.try_variant_get("_items", "$[1]", "string") == _LINE_END)
             & F.try_variant_get("_items", "$[2]", "variant").isNull())
    return items.withColumn(name, F.when(whole, F.try_variant_get("_items", "$[0]", "variant"))).drop("_items")


def human_size(c) -> Column:
    """Byte count as text in bytes, kB, MB, GB, TB or PB (base 1024).

    The unit steps up once the rounded value reaches 10,240 of the current
    unit; values are rounded half up to whole units.
    """
    b = _col(c).cast("long")
    expr = None
    for power, unit in enumerate(SIZE_UNITS):
        value = b if power == 0 else F.round(b / F.lit(float(1024 ** power)), 0).cast("long")
        text = F.concat(value.cast("string"), F.lit(" " + unit))
        fits = F.abs(value) < F.lit(SIZE_STEP_LIMIT)
        if power == len(SIZE_UNITS) - 1:
            expr = expr.otherwise(text)
        elif expr is None:
            expr = F.when(fits, text)
        else:
            expr = expr.when(fits, text)
    return F.when(b.isNull(), F.lit(None).cast("string")).otherwise(expr)
