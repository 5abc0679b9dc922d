"""Feeding a stored log to a stream job, as a log shipper would deliver it.

The log arrives in a few deliveries, each a consecutive share of the lines that
Spark writes as many files at once. The job runs after every delivery and
resumes from its checkpoint, so its result does not depend on the share size.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.plans import ingest as ing
from fleetlens.plans import rollup as ru
from fleetlens.session import ensure_utc, new_run_dir
from fleetlens.sources.tables import read_log
from fleetlens.streaming import uplinks as S

DELIVERIES = 2


def deliveries(lines: DataFrame, count: int = DELIVERIES) -> list[DataFrame]:
    """The log cut into consecutive ranges of ``line_id`` that together hold every line."""
    ends = lines.approxQuantile("line_id", [k / count for k in range(1, count)], 0.01)
    edges = [None, *(int(e) for e in ends), None]
    parts = []
    for low, high in zip(edges, edges[1:]):
        part = lines if low is None else lines.where(F.col("line_id") > low)
        parts.append(part if high is None else part.where(F.col("line_id") <= high))
    return parts


def replay(lines: DataFrame, folder: str, job: Callable[[DataFrame], object], count: int = DELIVERIES) -> None:
    """Deliver a log to ``folder`` in ``count`` parts and run a stream job after each."""
    for number, part in enumerate(deliveries(lines, count)):
        part.repartitionByRange("line_id").write.parquet(f"{folder}/{number:05d}")
        job(S.read_log_stream(lines.sparkSession, f"{folder}/*"))


def _run_over_log(spark: SparkSession, data_dir: str, job: Callable[[DataFrame, str, str], object]) -> tuple[str, str]:
    """Run a stream job over a data folder's uplink log; the folders of its sink and its checkpoint."""
    ensure_utc(spark)
    run = new_run_dir(spark, "stream")
    sink, checkpoint = f"{run}/sink", f"{run}/checkpoint"
    replay(read_log(spark, data_dir, "uplink_log"), f"{run}/source", lambda stream: job(stream, sink, checkpoint))
    return sink, checkpoint


def _replayed(spark: SparkSession, data_dir: str, job: Callable[[DataFrame, str, str], object]) -> str:
    return _run_over_log(spark, data_dir, job)[0]


def landing(spark: SparkSession, data_dir: str) -> str:
    return _replayed(spark, data_dir, lambda stream, sink, state: S.stream_ingest(spark, stream, sink, state))


def stream_ingest_uplinks(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.read_landing(spark, landing(spark, data_dir))


def _rolled_up(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    return _run_over_log(spark, data_dir, lambda stream, sink, state: S.stream_hourly_rollup(spark, stream, sink, state))


def stream_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.read_stream_rollup(spark, _rolled_up(spark, data_dir)[0])


def stream_latest_per_device(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(_replayed(
        spark, data_dir, lambda stream, sink, state: S.stream_latest_per_device(spark, stream, sink, state))).select(*S.LATEST_COLUMNS)


def stream_poor_signal_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(_replayed(
        spark, data_dir, lambda stream, sink, state: S.stream_poor_signal_alerts(spark, stream, sink, state))).select(*S.ALERT_COLUMNS)


def promote_landed_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log into a landing table, then move its frames to a fresh readings store."""
    landed, store = S.read_landing(spark, landing(spark, data_dir)), f"{new_run_dir(spark, 'store')}/readings"
    ing.promote_landed_frames(spark, landed, store)
    return ing.read_ingested(spark, store)


def stream_rollup_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the rollup as a stream, then repair the windows from which it dropped late frames.

    The repair reads the frames that the stream accepted, so no line is parsed again.
    """
    sink, checkpoint = _rolled_up(spark, data_dir)
    table = f"{new_run_dir(spark, 'rollup')}/repaired"
    ru.repair_stream_rollup(spark, S.read_stream_rollup(spark, sink), S.read_stream_frames(spark, checkpoint), table)
    return ru.read_repaired_rollup(spark, table)
