"""The flat radio test log: one JSON record per received transmission.

Lines are parsed once into a VARIANT and each key is read with its column
type; lines that are not a JSON object (cut off, junk, arrays) go to a
rejects output. Integers are read through a decimal and rounded half away
from zero, so a fractional value is not cut off.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.text import is_blank, parse_json_line
from fleetlens.schema import RADIO_FIELDS
from fleetlens.sources.uplinks import FULL_TIME, NUMBER
from fleetlens.sources.writes import append_once

_INTEGER_TYPES = {"IntegerType": "int", "LongType": "bigint"}
RADIO_OUTPUT = ["line_id", "source_file"] + [n for n, _ in RADIO_FIELDS]


def read_radio_log(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Radio log files as (line_id, source_file, line)."""
    paths = [path] if isinstance(path, str) else list(path)
    return (spark.read.text(paths)
            .select(F.monotonically_increasing_id().alias("line_id"),
                    F.col("_metadata.file_path").alias("source_file"),
                    F.col("value").alias("line")))


def _read(key: str, dtype) -> Column:
    """A key's value as its column type; NULL if absent, null or not of that kind.

    A time needs a date and a time of day, a number has to be finite, and a
    boolean is not a number.
    """
    leaf = F.col(f"_l_{key}")
    text = F.try_variant_get(leaf, "$", "string")
    name = type(dtype).__name__
    if name == "TimestampType":
        return F.when(text.rlike(FULL_TIME), F.try_to_timestamp(text))
    if name == "StringType":
        return text
    if name == "DoubleType":
        value = F.try_variant_get(leaf, "$", "double")
        value = F.when(F.abs(value) < float("inf"), value)
    else:
        value = F.round(F.try_variant_get(leaf, "$", "decimal(38,9)"), 0).try_cast(_INTEGER_TYPES[name])
    return F.when(text.rlike(NUMBER), value)


def classify_radio(lines: DataFrame) -> DataFrame:
    """Every line with ``reason`` (NULL for a JSON object) and the 13 typed columns."""
    parsed = parse_json_line(lines.select("line_id", "source_file", "line"), "line", "_v")
    reason = (F.when(is_blank("line"), "blank line").when(F.col("_v").isNull(), "invalid json")
              .when(~F.col("line").rlike(r"^\s*\{"), "root is not an object"))
    leaves = parsed.select("line_id", "source_file", "line", reason.alias("reason"),
                           *[F.try_variant_get("_v", f"$.{n}", "variant").alias(f"_l_{n}") for n, _ in RADIO_FIELDS])
    return leaves.select("line_id", "source_file", "line", "reason", *[_read(n, t).alias(n) for n, t in RADIO_FIELDS])


def radio_records(lines: DataFrame) -> DataFrame:
    """Lines that parse as JSON objects, as line, file and the 13 columns."""
    return classify_radio(lines).where(F.col("reason").isNull()).select(*RADIO_OUTPUT)


def radio_rejects(lines: DataFrame) -> DataFrame:
    """Lines that are not exactly one JSON object, unchanged, with the reason."""
    return classify_radio(lines).where(F.col("reason").isNotNull()).select("line_id", "source_file", "line", "reason")


def ingest_radio_log(lines: DataFrame, records_path: str, rejects_path: str, name: str | None = None) -> None:
    """Add a radio log to a table of receptions and its refused lines to another.

    Every line goes to exactly one of them. An ingest that is given a name can be
    retried after a failure: what it wrote before is skipped.
    """
    append_once(radio_records(lines), records_path, name)
    append_once(radio_rejects(lines), rejects_path, name)


def unique_records(records: DataFrame) -> DataFrame:
    """Records with lines written twice counted once (all columns but line_id)."""
    return records.drop("line_id").distinct()
