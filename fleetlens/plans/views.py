"""Named views for ad-hoc SQL over the readings and the rollup.

``register_views`` registers, as session temporary views:

* ``sensor_data``: the readings;
* ``sensor_data_hourly``: the stored hourly rollup;
* ``latest_sensor_readings``: the newest row of each device;
* ``daily_summary``: the per-day, device and place summary.

The views are lazy plans; every ``spark.sql`` query over them is optimized
together with the view's own plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from fleetlens.plans.reports import daily_summary, latest_per_device


def register_views(readings: DataFrame, rollup: DataFrame | None = None) -> list[str]:
    readings.createOrReplaceTempView("sensor_data")
    names = ["sensor_data"]
    if rollup is not None:
        rollup.createOrReplaceTempView("sensor_data_hourly")
        names.append("sensor_data_hourly")
    latest_per_device(readings).createOrReplaceTempView("latest_sensor_readings")
    daily_summary(readings).createOrReplaceTempView("daily_summary")
    return names + ["latest_sensor_readings", "daily_summary"]
