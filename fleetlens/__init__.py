"""fleetlens: LoRaWAN sensor telemetry analytics on Apache Spark.

The package loads nested uplink JSON logs into a day-partitioned Parquet
store, keeps an hourly rollup current in batch or with Structured
Streaming, and answers time-series, fleet-health, gateway and data-quality
questions with built-in DataFrame operations.

Layout:

* ``functions``  column helpers (time buckets, rounding, sizes, ordering)
* ``sources``    readers and parsers for uplink logs, radio logs and the store
* ``operators``  general time-series operators reused by the reports
* ``plans``      the named reports and table-maintenance jobs
* ``streaming``  Structured Streaming jobs over the uplink log
"""

__version__ = "0.1.0"
