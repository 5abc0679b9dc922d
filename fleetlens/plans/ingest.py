"""Batch ingest of an uplink log into the readings store.

One pass parses and classifies every line and writes the result once as a
staging table in the session's shared checkpoint folder. That cuts the
lineage (a lost executor rereads the table, it does not parse again) and
lets the three outputs and the report be written from columnar data with
their outcome filters pushed into the scan:

* accepted frames are appended to the day-partitioned store,
* structurally invalid lines go to the rejects table with a reason,
* frames holding a value their column refuses go to quarantine, alone.

Nothing is de-duplicated: a line written twice gives two rows. An ingest that
is given a name can be retried after a failure: what it wrote before is skipped.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.schema import INGESTED_READINGS_SCHEMA, PARTITION_COLUMN, QUARANTINE_SCHEMA, REJECTS_SCHEMA
from fleetlens.sources import uplinks as U
from fleetlens.sources.store import create_table, read_store, write_day_partitions
from fleetlens.sources.writes import append_once, move_in, stage_days, table_lock


@dataclass
class IngestResult:
    store_path: str
    rejects_path: str
    quarantine_path: str
    report: DataFrame


class RefusedValues(ValueError):
    """Raised by a strict ingest when some frame holds a refused value."""


def ingest_uplink_log(spark: SparkSession, lines: DataFrame, store_path: str,
                      rejects_path: str, quarantine_path: str,
                      stop_on_error: bool = False, require_time: bool = False,
                      name: str | None = None) -> IngestResult:
    """Parse, validate and load log lines; returns the paths and a one-row report.

    ``lines`` has columns (line_id, source_file, line), as
    ``read_uplink_log`` gives them. With ``stop_on_error`` a frame holding a
    refused value stops the ingest before anything is written; lines that
    fail validation never stop it and go to the rejects table. With
    ``require_time`` so do frames that carry no time, which are otherwise stored
    as 1970. ``name`` identifies this ingest: run again under the same name, it
    adds only what the earlier run did not get to write.
    """
    from fleetlens.session import new_run_dir
    from fleetlens.sources import fsutil
    staging = new_run_dir(spark, "ingest-classified")
    classified = U.classified(lines, staging, require_time)
    if stop_on_error:
        first = U.quarantine(classified).select("line_id", "column").limit(1).collect()
        if first:
            raise RefusedValues(f"line {first[0]['line_id']} holds a value column "
                                f"{first[0]['column']!r} refuses")
    write_day_partitions(U.accepted(classified), store_path, once=name)
    append_once(U.rejects(classified), rejects_path, name)
    append_once(U.quarantine(classified), quarantine_path, name)
    report = spark.createDataFrame([U.ingest_counts(classified).first()])
    fsutil.remove_own_folder(spark, staging)
    return IngestResult(store_path, rejects_path, quarantine_path, report)


def promote_landed_frames(spark: SparkSession, landed: DataFrame, store_path: str) -> list[dt.date]:
    """Add frames that a stream landed to the readings store, each once.

    ``landed`` has the columns of the store, ``line_id`` included. Frames whose
    line is in the store already are skipped; they are looked up only in the days
    that the landed frames belong to. The frames are added together, so a run that
    breaks off is completed by the next one. Returns the days that gained frames.
    """
    create_table(spark, store_path)
    with table_lock(spark, store_path):
        days = [r[0] for r in landed.select(PARTITION_COLUMN).distinct().collect()]
        stored = read_ingested(spark, store_path).where(F.col(PARTITION_COLUMN).isin(days)).select("line_id", PARTITION_COLUMN)
        new = landed.join(stored, ["line_id", PARTITION_COLUMN], "left_anti").select(*INGESTED_READINGS_SCHEMA.names)
        return move_in(spark, store_path, stage_days(new.hint("rebalance", PARTITION_COLUMN), store_path))


def read_ingested(spark: SparkSession, store_path: str) -> DataFrame:
    return read_store(spark, store_path, INGESTED_READINGS_SCHEMA)


def read_rejects(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(REJECTS_SCHEMA).parquet(path)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(path)
