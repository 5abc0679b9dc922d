"""Runnable jobs: each takes a session and a data folder and returns a DataFrame.

A data folder holds the tables ``readings``, ``hourly_rollup``,
``uplink_log`` and ``radio_log`` as Parquet. Jobs that write (the store,
its maintenance, exports, snapshots and streams) write under a fresh folder
below the session's ``spark.checkpoint.dir`` and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions import asc_last
from fleetlens.plans import climate as cl
from fleetlens.plans import conform as cf
from fleetlens.plans import exports as ex
from fleetlens.plans import gateways as gw
from fleetlens.plans import histories as hi
from fleetlens.plans import ingest as ing
from fleetlens.plans import lateness as lt
from fleetlens.plans import radio as rd
from fleetlens.plans import reports as rp
from fleetlens.plans import rollup as ru
from fleetlens.plans import tables as tb
from fleetlens.schema import READING_COLUMNS
from fleetlens.session import ensure_utc, new_run_dir
from fleetlens.sources import radio as rl
from fleetlens.sources import store as st
from fleetlens.sources import uplinks as up
from fleetlens.sources.fsutil import bytes_under
from fleetlens.sources.tables import read_log, read_readings, read_rollup, spread, table_path


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_readings(spark, data_dir)


def total_records(spark, data_dir): return rp.total_records(_readings(spark, data_dir))
def date_range(spark, data_dir): return rp.date_range(_readings(spark, data_dir))
def device_inventory(spark, data_dir): return rp.device_inventory(_readings(spark, data_dir))
def device_summary(spark, data_dir): return rp.device_summary(_readings(spark, data_dir))
def records_per_device(spark, data_dir): return rp.records_per_device(_readings(spark, data_dir))
def distinct_counts(spark, data_dir): return rp.distinct_counts(_readings(spark, data_dir))
def approx_distinct_counts(spark, data_dir): return rp.approx_distinct_counts(_readings(spark, data_dir))
def dataset_summary_line(spark, data_dir): return rp.dataset_summary_line(_readings(spark, data_dir))
def import_statistics(spark, data_dir): return rp.import_statistics(_readings(spark, data_dir))
def latest_per_device(spark, data_dir): return rp.latest_per_device(_readings(spark, data_dir))
def recent_readings(spark, data_dir): return rp.recent_readings(_readings(spark, data_dir))
def temperature_by_place(spark, data_dir): return rp.temperature_by_place(_readings(spark, data_dir))
def daily_temperature(spark, data_dir): return rp.daily_temperature(_readings(spark, data_dir))
def hourly_temperature(spark, data_dir): return rp.hourly_temperature(_readings(spark, data_dir))
def temperature_extremes(spark, data_dir): return rp.temperature_extremes(_readings(spark, data_dir))
def humidity_by_place(spark, data_dir): return rp.humidity_by_place(_readings(spark, data_dir))
def daily_humidity(spark, data_dir): return rp.daily_humidity(_readings(spark, data_dir))
def daily_climate(spark, data_dir): return rp.daily_climate(_readings(spark, data_dir))
def daily_summary(spark, data_dir): return rp.daily_summary(_readings(spark, data_dir))
def quarter_hour_stats(spark, data_dir): return rp.quarter_hour_stats(_readings(spark, data_dir))
def weekly_stats(spark, data_dir): return rp.weekly_stats(_readings(spark, data_dir))
def temperature_moving_avg(spark, data_dir): return rp.temperature_moving_avg(_readings(spark, data_dir))
def temperature_anomalies(spark, data_dir): return rp.temperature_anomalies(_readings(spark, data_dir))
def temp_humidity_corr(spark, data_dir): return rp.temp_humidity_corr(_readings(spark, data_dir))
def battery_status(spark, data_dir): return rp.battery_status(_readings(spark, data_dir))
def battery_summary(spark, data_dir): return rp.battery_summary(_readings(spark, data_dir))
def daily_battery(spark, data_dir): return rp.daily_battery(_readings(spark, data_dir))
def motion_summary(spark, data_dir): return rp.motion_summary(_readings(spark, data_dir))
def recent_motion(spark, data_dir): return rp.recent_motion(_readings(spark, data_dir))
def signal_by_device(spark, data_dir): return rp.signal_by_device(_readings(spark, data_dir))
def poor_signal(spark, data_dir): return rp.poor_signal(_readings(spark, data_dir))
def null_profile(spark, data_dir): return rp.null_profile(_readings(spark, data_dir))
def daily_activity(spark, data_dir): return rp.daily_activity(_readings(spark, data_dir))
def approx_daily_activity(spark, data_dir): return rp.approx_daily_activity(_readings(spark, data_dir))
def coverage_gaps(spark, data_dir): return rp.coverage_gaps(_readings(spark, data_dir))
def duplicate_readings(spark, data_dir): return rp.duplicate_readings(_readings(spark, data_dir))


def dataset_stats(spark, data_dir):
    """The five-row description, with the stored table's size on disk."""
    return rp.dataset_stats(_readings(spark, data_dir),
                            size_bytes=bytes_under(spark, table_path(data_dir, "readings")))


def gateway_positions(spark, data_dir): return gw.gateway_positions(_readings(spark, data_dir))
def gateway_centroid(spark, data_dir): return gw.gateway_centroid(gw.gateway_triples(_readings(spark, data_dir)))
def gateway_sites(spark, data_dir): return gw.gateway_sites(gw.gateway_triples(_readings(spark, data_dir)))
def gateway_counts(spark, data_dir): return gw.gateway_counts(gw.gateway_triples(_readings(spark, data_dir)))
def gateway_locations(spark, data_dir): return gw.gateway_locations(gw.gateway_triples(_readings(spark, data_dir)))
def gateway_map_sites(spark, data_dir): return gw.gateway_map_sites(gw.gateway_triples(_readings(spark, data_dir)))


# --------------------------------------------------------------------------
# Uplink log ingest
# --------------------------------------------------------------------------

def _uplink_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return spread(read_log(spark, data_dir, "uplink_log"))


def read_uplink_lines(spark, data_dir): return up.line_counts(_uplink_lines(spark, data_dir))
def flatten_uplink_frames(spark, data_dir): return up.flatten_uplink_frames(_uplink_lines(spark, data_dir))


def resolve_event_time(spark, data_dir):
    return flatten_uplink_frames(spark, data_dir).select("line_id", "time")


def first_gateway(spark, data_dir):
    return flatten_uplink_frames(spark, data_dir).select(
        "line_id", "gateway_id", "gateway_latitude", "gateway_longitude", "gateway_altitude",
        "rssi", "lora_snr")


def keep_payload(spark, data_dir):
    return flatten_uplink_frames(spark, data_dir).select("line_id", "raw_data", "raw_object")


def uplink_rejects(spark, data_dir): return up.rejects(up.classify_uplinks(_uplink_lines(spark, data_dir)))
def quarantine_bad_values(spark, data_dir): return up.quarantine(up.classify_uplinks(_uplink_lines(spark, data_dir)))
def uplink_ingest_report(spark, data_dir): return up.ingest_counts(up.classify_uplinks(_uplink_lines(spark, data_dir)))


def ingest_uplink_log(spark, data_dir):
    """Load the data folder's uplink log into a fresh store; return the stored rows."""
    run = new_run_dir(spark, "ingest")
    res = ing.ingest_uplink_log(spark, _uplink_lines(spark, data_dir), f"{run}/readings",
                                f"{run}/rejects", f"{run}/quarantine")
    return ing.read_ingested(spark, res.store_path)


def untimed_uplinks(spark, data_dir):
    """Load the log with a time required; return the frames refused for carrying none."""
    run = new_run_dir(spark, "ingest")
    ing.ingest_uplink_log(spark, _uplink_lines(spark, data_dir), f"{run}/readings", f"{run}/rejects",
                          f"{run}/quarantine", require_time=True)
    refused = ing.read_rejects(spark, f"{run}/rejects")
    return refused.where(F.col("reason") == up.NO_TIME).select("line_id", "source_file", "line")


def gateway_coverage(spark, data_dir):
    return gw.gateway_coverage(_heard_frames(spark, data_dir))


def link_strength(spark, data_dir): return gw.link_strength(_heard_frames(spark, data_dir))


def _heard_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted frames with all their receivers."""
    lines = up.classify_uplinks(_uplink_lines(spark, data_dir), receivers=True)
    return up.with_outcome(lines, up.STORED, ["device_name", "device_position", "receivers"])


def trace_repeated_frames(spark, data_dir):
    """Lines logged more than once; their digests are stored first, as they are read twice."""
    path = f"{new_run_dir(spark, 'digests')}/frames"
    frames = up.with_outcome(up.classify_uplinks(_uplink_lines(spark, data_dir)), up.STORED, ["line_id", "source_file", *READING_COLUMNS])
    cf.frame_digests(frames).write.parquet(path)
    return cf.trace_repeated_frames(spark.read.parquet(path))


# --------------------------------------------------------------------------
# Hourly rollup
# --------------------------------------------------------------------------

def _stored_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_rollup(spark, data_dir)


def _rollup_table_copy(spark: SparkSession, data_dir: str) -> str:
    """The data folder's stored rollup as a day-partitioned table of this run."""
    path = f"{new_run_dir(spark, 'rollup')}/hourly_rollup"
    ru.write_rollup_table(_stored_rollup(spark, data_dir), path)
    return path


def hourly_rollup(spark, data_dir): return ru.hourly_rollup(_readings(spark, data_dir))


def refresh_hourly_rollup(spark, data_dir):
    """Refresh a copy of the stored rollup for the default window; read it back."""
    table = _rollup_table_copy(spark, data_dir)
    ru.refresh_hourly_rollup(spark, _readings(spark, data_dir), table)
    return ru.read_rollup_table(spark, table)


def backfill_hourly_rollup(spark, data_dir):
    """Backfill a copy of the stored rollup up to the default window's end; read it back."""
    table = _rollup_table_copy(spark, data_dir)
    ru.backfill_hourly_rollup(spark, _readings(spark, data_dir), table)
    return ru.read_rollup_table(spark, table)


def hourly_rollup_recent(spark, data_dir): return ru.hourly_rollup_recent(_stored_rollup(spark, data_dir))
def hourly_report(spark, data_dir): return ru.hourly_report(_stored_rollup(spark, data_dir))


def rollup_drift_check(spark, data_dir):
    return ru.rollup_drift_check(_stored_rollup(spark, data_dir), _readings(spark, data_dir))


# --------------------------------------------------------------------------
# Radio test log
# --------------------------------------------------------------------------

def _radio_records(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return rl.radio_records(spread(read_log(spark, data_dir, "radio_log")))


def ingest_radio_log(spark, data_dir):
    """Load the radio log into fresh tables of receptions and refused lines; return the receptions."""
    return spark.read.parquet(_ingested_radio_log(spark, data_dir) + "/records")


def radio_rejects(spark, data_dir):
    """The radio log lines that an ingest refuses, with the reason."""
    return spark.read.parquet(_ingested_radio_log(spark, data_dir) + "/rejects")


def _ingested_radio_log(spark: SparkSession, data_dir: str) -> str:
    ensure_utc(spark)
    run = new_run_dir(spark, "radio")
    rl.ingest_radio_log(spread(read_log(spark, data_dir, "radio_log")), f"{run}/records", f"{run}/rejects")
    return run


def radio_signal_by_setting(spark, data_dir): return rd.radio_signal_by_setting(_radio_records(spark, data_dir))
def radio_reception_summary(spark, data_dir): return rd.radio_reception_summary(_radio_records(spark, data_dir))
def radio_delivery_ratio(spark, data_dir): return rd.radio_delivery_ratio(_radio_records(spark, data_dir))
def radio_loss_by_hour(spark, data_dir): return rd.radio_loss_by_hour(_radio_records(spark, data_dir))


# --------------------------------------------------------------------------
# The stored tables and their lifecycle
# --------------------------------------------------------------------------

def _store_copy(spark: SparkSession, data_dir: str) -> str:
    """The data folder's readings written as a day-partitioned store of this run."""
    path = f"{new_run_dir(spark, 'store')}/readings"
    st.write_day_partitions(_readings(spark, data_dir), path)
    return path


def _range_copy(spark: SparkSession, data_dir: str, start, end, wanted: Column | None = None) -> str:
    """The readings of a time range that are ``wanted``, as a store of this run."""
    path = f"{new_run_dir(spark, 'store')}/readings"
    rows = st.with_event_date(_readings(spark, data_dir))
    for condition in (wanted, st.time_range_filter(start, end)):
        rows = rows if condition is None else rows.where(condition)
    st.write_day_partitions(rows, path)
    return path


def write_day_partitions(spark, data_dir):
    """Create the store, append the readings, create it again (a no-op); read back."""
    path = f"{new_run_dir(spark, 'store')}/readings"
    st.create_table(spark, path)
    st.write_day_partitions(_readings(spark, data_dir), path)
    st.create_table(spark, path)
    return st.read_store(spark, path)


def scan_time_range(spark, data_dir, start=None, end=None, store=None):
    """Readings of a time range, from an existing ``store`` or a copy of that range."""
    return st.scan_time_range(spark, store or _range_copy(spark, data_dir, start, end), start, end)


def series_history(spark, data_dir, key="device_name", value="clim-hq-lobby", start=None, end=None, store=None):
    """History of one device, EUI, place or gateway, from an existing ``store`` or a copy of its rows."""
    wanted = F.col(key) == F.lit(value)
    return st.series_history(spark, store or _range_copy(spark, data_dir, start, end, wanted), key, value, start, end)


def payload_filter(spark, data_dir, path="light", value=None):
    return st.payload_filter(_readings(spark, data_dir), path, value)


def compact_partitions(spark, data_dir):
    """Compact a store copy with the default cut-off; read the table back."""
    path = _store_copy(spark, data_dir)
    tb.compact_partitions(spark, path)
    return st.read_store(spark, path)


def deduplicate_readings(spark, data_dir):
    """Remove repeated rows from a store copy; read the table back."""
    path = _store_copy(spark, data_dir)
    tb.deduplicate_readings(spark, path)
    return st.read_store(spark, path)


def conform_readings(spark, data_dir):
    """Write a clean copy of the readings by day, beside the stored ones; read it back."""
    path = f"{new_run_dir(spark, 'store')}/conformed"
    st.write_day_partitions(cf.conform_readings(_readings(spark, data_dir)), path)
    return st.read_store(spark, path)


def apply_retention(spark, data_dir):
    path = _store_copy(spark, data_dir)
    tb.apply_retention(spark, path)
    return st.read_store(spark, path)


def _compacted_store(spark: SparkSession, data_dir: str) -> str:
    path = _store_copy(spark, data_dir)
    tb.compact_partitions(spark, path)
    return path


def partition_report(spark, data_dir): return tb.partition_report(spark, _compacted_store(spark, data_dir))
def compression_report(spark, data_dir): return tb.compression_report(spark, _compacted_store(spark, data_dir))


def table_report(spark, data_dir):
    return tb.table_report(spark, _store_copy(spark, data_dir), _rollup_table_copy(spark, data_dir))


def snapshot_tables(spark, data_dir, as_of=None):
    return tb.snapshot_tables(spark, _readings(spark, data_dir), _stored_rollup(spark, data_dir),
                              new_run_dir(spark, "snapshots"), as_of)


def restore_snapshot(spark, data_dir, as_of=None):
    """Snapshot the data folder's tables, then restore the snapshot into a fresh folder."""
    dest = new_run_dir(spark, "snapshots")
    tb.snapshot_tables(spark, _readings(spark, data_dir), _stored_rollup(spark, data_dir), dest, as_of)
    return tb.restore_snapshot(spark, tb.snapshot_folder(dest, as_of), new_run_dir(spark, "restored"))


def export_readings_csv(spark, data_dir, since=None):
    path = f"{new_run_dir(spark, 'export')}/readings_csv"
    ex.export_readings_csv(_readings(spark, data_dir), path, since)
    return ex.read_csv(spark, path, ex.READINGS_CSV_SCHEMA)


def export_daily_averages_csv(spark, data_dir):
    path = f"{new_run_dir(spark, 'export')}/daily_averages_csv"
    ex.export_daily_averages_csv(_readings(spark, data_dir), path)
    return ex.read_csv(spark, path, ex.DAILY_CSV_SCHEMA).orderBy(F.asc("day"), asc_last("dev_place"))


# --------------------------------------------------------------------------
# Lateness under the streaming rollup's watermark policy
# --------------------------------------------------------------------------

def late_uplinks(spark, data_dir):
    """Frames late under the rollup stream's policy; the log is classified
    once into a staging table because the scan reads the frames twice."""
    frames = up.accepted(up.classified(_uplink_lines(spark, data_dir))).drop("event_date")
    return lt.late_frames(frames)


# --------------------------------------------------------------------------
# Device histories
# --------------------------------------------------------------------------

def device_frame_loss(spark, data_dir): return hi.device_frame_loss(_readings(spark, data_dir))
def meter_consumption(spark, data_dir): return hi.meter_consumption(_readings(spark, data_dir))
def leak_incidents(spark, data_dir): return hi.leak_incidents(_readings(spark, data_dir))
def device_assignments(spark, data_dir): return hi.device_assignments(_readings(spark, data_dir))
def regular_hourly_series(spark, data_dir): return hi.regular_hourly_series(_readings(spark, data_dir))
def sensor_drift(spark, data_dir): return cl.sensor_drift(_readings(spark, data_dir))
def temperature_forecast(spark, data_dir): return cl.temperature_forecast(_readings(spark, data_dir))
def device_silence(spark, data_dir): return rp.device_silence(_readings(spark, data_dir))
def gateway_daily_traffic(spark, data_dir): return rp.gateway_daily_traffic(_readings(spark, data_dir))
def battery_drain_rate(spark, data_dir): return rp.battery_drain_rate(_readings(spark, data_dir))
