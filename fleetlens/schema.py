"""Schemas of the stored tables and of the raw logs."""

from __future__ import annotations

from pyspark.sql import types as T

# The 34 columns of a stored reading, in table order.
READING_FIELDS: list[tuple[str, T.DataType]] = [
    ("time", T.TimestampType()),
    ("application_name", T.StringType()),
    ("device_name", T.StringType()),
    ("dev_eui", T.StringType()),
    ("dev_latitude", T.DoubleType()),
    ("dev_longitude", T.DoubleType()),
    ("dev_altitude", T.DoubleType()),
    ("dev_place", T.StringType()),
    ("gateway_id", T.StringType()),
    ("gateway_latitude", T.DoubleType()),
    ("gateway_longitude", T.DoubleType()),
    ("gateway_altitude", T.DoubleType()),
    ("rssi", T.IntegerType()),
    ("lora_snr", T.DoubleType()),
    ("frequency", T.LongType()),
    ("data_rate", T.IntegerType()),
    ("adr", T.BooleanType()),
    ("frame_counter", T.IntegerType()),
    ("f_port", T.IntegerType()),
    ("temperature", T.DoubleType()),
    ("humidity", T.DoubleType()),
    ("dewpoint", T.DoubleType()),
    ("vdd", T.IntegerType()),
    ("acc_motion", T.IntegerType()),
    ("digital", T.IntegerType()),
    ("waterleak", T.IntegerType()),
    ("pulse_abs", T.IntegerType()),
    ("x", T.IntegerType()),
    ("y", T.IntegerType()),
    ("z", T.IntegerType()),
    ("redundancy", T.IntegerType()),
    ("topic", T.StringType()),
    ("raw_data", T.StringType()),
    ("raw_object", T.StringType()),
]

READING_COLUMNS = [name for name, _ in READING_FIELDS]
READINGS_SCHEMA = T.StructType([T.StructField(n, t) for n, t in READING_FIELDS])

# Stored tables carry the UTC date of `time` as their partition column.
PARTITION_COLUMN = "event_date"
STORED_READINGS_SCHEMA = T.StructType(
    READINGS_SCHEMA.fields + [T.StructField(PARTITION_COLUMN, T.DateType())])

ROLLUP_FIELDS: list[tuple[str, T.DataType]] = [
    ("hour", T.TimestampType()),
    ("device_name", T.StringType()),
    ("dev_place", T.StringType()),
    ("avg_temperature", T.DoubleType()),
    ("min_temperature", T.DoubleType()),
    ("max_temperature", T.DoubleType()),
    ("avg_humidity", T.DoubleType()),
    ("min_humidity", T.DoubleType()),
    ("max_humidity", T.DoubleType()),
    ("avg_battery", T.DoubleType()),
    ("reading_count", T.LongType()),
]
ROLLUP_COLUMNS = [name for name, _ in ROLLUP_FIELDS]
ROLLUP_SCHEMA = T.StructType([T.StructField(n, t) for n, t in ROLLUP_FIELDS])

# A raw log as a table: one row per line, with the file it came from.
LOG_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("line", T.StringType()),
])

# Keys of one flat radio test record and their column types.
RADIO_FIELDS: list[tuple[str, T.DataType]] = [
    ("addr", T.StringType()),
    ("rssi", T.IntegerType()),
    ("snr", T.DoubleType()),
    ("fcount", T.LongType()),
    ("volt", T.IntegerType()),
    ("test", T.IntegerType()),
    ("timestamp", T.TimestampType()),
    ("freq", T.LongType()),
    ("length", T.IntegerType()),
    ("preamble", T.IntegerType()),
    ("cr", T.StringType()),
    ("sf", T.IntegerType()),
    ("bw", T.IntegerType()),
]
RADIO_COLUMNS = [name for name, _ in RADIO_FIELDS]

# The store an ingest writes: each row keeps the id of the log line it came from.
INGESTED_READINGS_SCHEMA = T.StructType(
    [T.StructField("line_id", T.LongType())] + STORED_READINGS_SCHEMA.fields)

REJECTS_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("line", T.StringType()),
    T.StructField("reason", T.StringType()),
])

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("column", T.StringType()),
])
