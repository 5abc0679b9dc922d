"""Structured Streaming jobs over the uplink log.

Sources are folders of log files that grow by whole files, each a Parquet
table of (line_id, source_file, line) as the log shipper lands them. Files
are taken oldest first, ``max_files_per_trigger`` at a time, and every job
keeps its progress in a checkpoint folder, so a stopped job resumes where
it left off.

* ``stream_ingest`` parses and validates frames exactly as the batch ingest
  does and writes every classified line to one partitioned file sink
  (``outcome`` then ``event_date``). The file sink commits each batch in
  its own log, so a restart neither loses nor repeats a batch; stored rows,
  rejects and quarantine are the sink's three ``outcome`` partitions.
* ``stream_hourly_rollup`` aggregates accepted frames into one-hour
  tumbling windows under a two-hour event-time watermark and appends each
  window once it closes. Lateness is judged line by line, so the result does
  not depend on how the log is cut into batches. State holds one aggregate
  per open window, device and place.
* ``stream_latest_per_device`` keeps the newest frame of each device in
  state and rewrites the (one row per device) result after every batch.
* ``stream_poor_signal_alerts`` appends one alert per weak frame.
"""

from __future__ import annotations

import math
import time
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions import utc_date
from fleetlens.plans import lateness as lt
from fleetlens.plans.reports import poor_signal_condition
from fleetlens.plans.rollup import rollup_measures
from fleetlens.schema import (INGESTED_READINGS_SCHEMA, LOG_LINES_SCHEMA, PARTITION_COLUMN,
                              READING_COLUMNS, ROLLUP_COLUMNS)
from fleetlens.sources import uplinks as U
from fleetlens.sources.writes import PARQUET_CODEC

@dataclass
class StreamRun:
    """What a finished stream run left: sink folder and per-batch counters."""
    sink: str
    checkpoint: str
    batches: list[dict] = field(default_factory=list)


def read_log_stream(spark: SparkSession, source: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of (line_id, source_file, line) from a folder (or glob) of
    Parquet log files, oldest file first."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.schema(LOG_LINES_SCHEMA).parquet(source).select("line_id", "source_file", "line")


def accepted_frames(lines: DataFrame) -> DataFrame:
    """Accepted frames of a (batch or streaming) line DataFrame."""
    return U.accepted(U.classify_uplinks(lines))


def _run(query, timeout_s: float | None) -> tuple[list[dict], bool]:
    """Wait for a query; the counters of each of its batches, and whether it was stopped.

    Spark remembers only the latest progress reports, so they are gathered
    while the query runs.
    """
    end = time.monotonic() + timeout_s if timeout_s else math.inf
    reports = {}
    running, stopped = True, False
    while running:
        running = not query.awaitTermination(1)
        if running and time.monotonic() > end:
            query.stop()
            running, stopped = False, True
        for p in query.recentProgress:
            metrics = p.observedMetrics.get("ingest") if p.observedMetrics else None
            if p.batchId not in reports or p.numInputRows:
                reports[p.batchId] = {"batch_id": p.batchId, "input_rows": p.numInputRows,
                                      **(metrics.asDict() if metrics is not None else {})}
    if query.exception() is not None:
        raise query.exception()
    return [reports[k] for k in sorted(reports)], stopped


def stream_ingest(spark: SparkSession, lines: DataFrame, sink: str, checkpoint: str,
                  timeout_s: float | None = None) -> StreamRun:
    """Ingest a line stream into a partitioned landing table, exactly once.

    Each batch reports ``lines``, ``imported`` and ``errors`` counters.
    Blank lines are counted but not written.
    """
    classified = U.classify_uplinks(lines).withColumn("outcome", U.outcome())
    observed = classified.observe(
        "ingest", F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("outcome") == U.STORED).alias("imported"),
        F.count_if(F.col("outcome").isin(U.REJECTED, U.QUARANTINED)).alias("errors"))
    stored_line = F.when(F.col("outcome") != U.STORED, F.col("line"))
    out = U.keep_rows(observed, F.col("outcome") != U.BLANK,
                      ["line_id", *READING_COLUMNS, "source_file", stored_line.alias("line"),
                       "reject_reason", "refused_column", "outcome", PARTITION_COLUMN])
    query = (out.writeStream.format("parquet").option("compression", PARQUET_CODEC)
             .option("checkpointLocation", checkpoint)
             .partitionBy("outcome", PARTITION_COLUMN)
             .trigger(availableNow=True).start(sink))
    return StreamRun(sink, checkpoint, _run(query, timeout_s)[0])


def _landing(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(sink)


def read_landing(spark: SparkSession, sink: str) -> DataFrame:
    """Stored rows of a landing table: line_id, the 34 columns and event_date."""
    cols = [f.name for f in INGESTED_READINGS_SCHEMA.fields]
    df = _landing(spark, sink).where(F.col("outcome") == U.STORED)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                       for f in INGESTED_READINGS_SCHEMA.fields]).select(*cols)


def read_landing_rejects(spark: SparkSession, sink: str) -> DataFrame:
    return (_landing(spark, sink).where(F.col("outcome") == U.REJECTED)
            .select("line_id", "source_file", "line", F.col("reject_reason").alias("reason")))


def read_landing_quarantine(spark: SparkSession, sink: str) -> DataFrame:
    return (_landing(spark, sink).where(F.col("outcome") == U.QUARANTINED)
            .select("line_id", "line", F.col("refused_column").alias("column")))


ROLLUP_INPUTS = ["time", "device_name", "dev_place", "temperature", "humidity", "vdd"]


def stream_hourly_rollup(spark: SparkSession, lines: DataFrame, sink: str, checkpoint: str,
                         lateness: str = "2 hours", timeout_s: float | None = None) -> StreamRun:
    """Append each closed (hour, device, place) window of the accepted frames.

    Frames whose window ended at or before the watermark (the largest event
    time of all earlier lines minus ``lateness``) are left out here and reach
    only the base table; a batch refresh of the rollup repairs them.

    Spark moves its own watermark once per batch, so what it drops depends on
    how the log is cut into batches. A first stream therefore judges every
    line by the lines before it and keeps the frames that are on time; a
    second one groups those. Spark's watermark is never ahead of the one by
    lines, so it drops none of them. Both keep their state below ``checkpoint``,
    where ``read_stream_frames`` finds all accepted frames, late ones included.
    A first stream that is stopped by ``timeout_s`` may leave a batch that it will
    write again, so the second one then waits for the next run.
    """
    state = checkpoint.rstrip("/")
    kept, newest = f"{state}/on_time", f"{state}/newest"

    def keep_on_time(batch: DataFrame, batch_id: int) -> None:
        parsed = accepted_frames(batch).select("line_id", *ROLLUP_INPUTS)
        path = f"{_frames_folder(state)}/{batch_id}"
        parsed.write.mode("overwrite").parquet(path)  # each line is parsed once, whatever reads the frames
        frames = spark.read.schema(parsed.schema).parquet(path)
        seen = spark.read.parquet(f"{newest}/{batch_id - 1}").first()["seen_us"] if batch_id else None
        lt.on_time_frames(frames, lateness, seen).write.mode("overwrite").parquet(f"{kept}/{batch_id}")
        (frames.agg(F.greatest(F.max(F.unix_micros("time")), F.lit(seen).cast("long")).alias("seen_us"))
         .write.mode("overwrite").parquet(f"{newest}/{batch_id}"))

    marking = (lines.writeStream.foreachBatch(keep_on_time).option("checkpointLocation", f"{state}/lines")
               .trigger(availableNow=True).start())
    batches, stopped = _run(marking, timeout_s)
    if stopped:
        return StreamRun(sink, checkpoint, batches)
    frames = spark.readStream.schema(accepted_frames(lines).select("line_id", *ROLLUP_INPUTS).schema).parquet(f"{kept}/*")
    agg = (frames.withWatermark("time", lateness)
           .groupBy(F.window("time", "1 hour").alias("w"), "device_name", "dev_place")
           .agg(*rollup_measures()))
    out = (agg.withColumn("hour", F.col("w.start")).select(*ROLLUP_COLUMNS)
           .withColumn(PARTITION_COLUMN, utc_date("hour"))
           .repartition(PARTITION_COLUMN))  # one file per day and batch, not one per day and state partition
    query = (out.writeStream.format("parquet").outputMode("append")
             .option("compression", PARQUET_CODEC).option("checkpointLocation", f"{state}/windows")
             .partitionBy(PARTITION_COLUMN).trigger(availableNow=True).start(sink))
    _run(query, timeout_s)
    return StreamRun(sink, checkpoint, batches)


def _frames_folder(checkpoint: str) -> str:
    return f"{checkpoint.rstrip('/')}/frames"


def read_stream_frames(spark: SparkSession, checkpoint: str) -> DataFrame:
    """All accepted frames that an hourly rollup stream has read so far: ``line_id`` and what the rollup needs."""
    return spark.read.parquet(f"{_frames_folder(checkpoint)}/*")


def read_stream_rollup(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(sink).select(*ROLLUP_COLUMNS)


LATEST_COLUMNS = ["device_name", "dev_place", "time", "temperature", "humidity", "vdd",
                  "rssi", "lora_snr"]


def stream_latest_per_device(spark: SparkSession, lines: DataFrame, sink: str, checkpoint: str,
                             timeout_s: float | None = None) -> StreamRun:
    """Keep the newest frame of each device, whatever order frames arrive in.

    State is one row per device. After every batch the whole (small,
    one-row-per-device) result replaces the sink folder's contents.
    """
    frames = accepted_frames(lines)
    others = [c for c in LATEST_COLUMNS if c != "device_name"]
    newest = frames.groupBy("device_name").agg(
        F.max(F.struct("time", *[c for c in others if c != "time"])).alias("_row"))
    result = newest.select("device_name", *[F.col(f"_row.{c}").alias(c) for c in others])

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select(*LATEST_COLUMNS).write.mode("overwrite").parquet(sink)

    query = (result.writeStream.outputMode("complete").foreachBatch(write)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return StreamRun(sink, checkpoint, _run(query, timeout_s)[0])


ALERT_COLUMNS = ["line_id", "time", "device_name", "gateway_id", "rssi", "lora_snr"]


def stream_poor_signal_alerts(spark: SparkSession, lines: DataFrame, sink: str, checkpoint: str,
                              rssi: int = -100, snr: float = 0,
                              timeout_s: float | None = None) -> StreamRun:
    """Append one alert per accepted frame with RSSI or SNR below its limit."""
    alerts = accepted_frames(lines).where(poor_signal_condition(rssi, snr)).select(*ALERT_COLUMNS)
    query = (alerts.writeStream.format("parquet").option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start(sink))
    return StreamRun(sink, checkpoint, _run(query, timeout_s)[0])
