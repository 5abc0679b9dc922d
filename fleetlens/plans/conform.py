"""One spelling for devices and places, and frames traced to where they were logged twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.history import latest_known
from fleetlens.schema import READING_COLUMNS

# The parts of a JSON text: a string, a number, or what stands between them.
JSON_PARTS = r'("[^"\\]*+(?:\\.[^"\\]*+)*+"|-?\d[\d.eE+-]*|[^"\d-]+)'


def _filled(text: Column) -> Column:
    """Text without outer spaces; NULL if nothing is left."""
    return F.nullif(F.btrim(text), F.lit(""))


def conform_readings(readings: DataFrame) -> DataFrame:
    """The readings with devices named and EUIs and places spelled one way.

    EUIs are in lower case. Places that differ in case or outer spaces get the
    spelling that most rows have. A missing device name or EUI is taken from the
    latest reading, up to the row's own time, that has both and agrees in the other
    one. Readings whose time is unknown (1970) neither give nor get names. Only rows
    with something missing are put in time order; the others pass as they are.
    """
    spelled = (readings.select(_filled(F.col("dev_place")).alias("spelling")).where("spelling is not null").groupBy("spelling").count()
               .groupBy(F.lower("spelling").alias("_place"))
               .agg(F.min_by("spelling", F.struct(-F.col("count"), "spelling")).alias("_spelling")))
    clean = (readings.withColumns({"dev_eui": F.lower(_filled(F.col("dev_eui"))), "_place": F.lower(_filled(F.col("dev_place")))})
             .join(spelled, "_place", "left").withColumn("dev_place", F.col("_spelling")).select(*readings.columns))
    names = readings.select("time", "device_name", F.lower(_filled(F.col("dev_eui"))).alias("dev_eui")).where(F.unix_micros("time") != 0)
    both = names.where(F.col("device_name").isNotNull() & F.col("dev_eui").isNotNull())
    timed = F.unix_micros("time") != 0
    unnamed = timed & F.col("device_name").isNull() & F.col("dev_eui").isNotNull()
    without_eui = timed & F.col("dev_eui").isNull() & F.col("device_name").isNotNull()
    found = (latest_known(clean.where(unnamed), both, "dev_eui", "time", "device_name").withColumn("device_name", F.col("latest"))
             .unionByName(latest_known(clean.where(without_eui), both, "device_name", "time", "dev_eui").withColumn("dev_eui", F.col("latest"))))
    return clean.where(~(unnamed | without_eui)).unionByName(found.drop("latest"))


def json_value(text: Column) -> Column:
    """A JSON text in which equal numbers are written alike: 1, 1.0 and 1e0 are one.

    Numbers are compared as doubles, whole ones by up to 38 digits.
    """
    def one_way(part):
        number = part.cast("double") + F.lit(0.0)
        return F.when(part.rlike(r"^-?\d"), F.concat_ws("_", number.cast("string"), part.try_cast("decimal(38,0)").cast("string"))).otherwise(part)
    return F.concat_ws("", F.transform(F.regexp_extract_all(text, F.lit(JSON_PARTS), F.lit(1)), one_way))


def frame_digests(frames: DataFrame) -> DataFrame:
    """``line_id``, ``source_file`` and a digest of the reading that a line gives.

    Equal readings have equal digests: NULL matches NULL, text is compared exactly,
    and the payload as a JSON value. ``frames`` holds its keys in one order, as
    ``classify_uplinks`` writes them.
    """
    def plain(name, kind):
        if name == "time":
            return F.unix_micros("time").alias(name)
        if name == "raw_object":
            return json_value(F.col(name)).alias(name)
        return F.when(F.col(name) == 0, F.lit(0.0)).otherwise(F.col(name)).alias(name) if kind == "double" else F.col(name)
    kinds = dict(frames.dtypes)
    return frames.select("line_id", "source_file", F.sha2(F.to_json(F.struct(*[plain(c, kinds[c]) for c in READING_COLUMNS])), 256).alias("digest"))


def trace_repeated_frames(digests: DataFrame) -> DataFrame:
    """Lines whose reading was logged more than once, each with the first such line.

    ``digests`` comes from ``frame_digests``; it is read twice, so it should be a
    stored table. Groups are counted before they meet their lines again.
    """
    groups = (digests.groupBy("digest").agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("line_id", "source_file")).alias("first"))
              .where("copies > 1"))
    return digests.join(groups, "digest").select(
        "line_id", "source_file", F.col("first.line_id").alias("first_line_id"), F.col("first.source_file").alias("first_source_file"), "copies")
