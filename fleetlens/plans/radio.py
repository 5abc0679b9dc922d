"""Radio test campaign reports: signal per setting, reception per device
and test, and the delivery ratio of transmitted test frames.

All three start from the distinct records (a line written twice counts
once), a partial-aggregated distinct whose shuffle carries one row per
unique record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions import DAY_US, HOUR_US, asc_last, utc_date
from fleetlens.operators.history import numbered_runs
from fleetlens.sources.radio import unique_records

# Each frame counter is sent once per test; a campaign runs these tests.
TESTS_PER_FRAME = 3


def radio_signal_by_setting(records: DataFrame) -> DataFrame:
    """Receptions and mean / min / max RSSI and mean SNR per file, channel and SF."""
    u = unique_records(records)
    return (u.groupBy("source_file", "freq", "sf")
            .agg(F.count(F.lit(1)).alias("receptions"), F.avg("rssi").alias("avg_rssi"),
                 F.avg("snr").alias("avg_snr"), F.min("rssi").alias("min_rssi"),
                 F.max("rssi").alias("max_rssi"))
            .orderBy(asc_last("source_file"), asc_last("freq"), asc_last("sf")))


def radio_reception_summary(records: DataFrame) -> DataFrame:
    """Receptions, first / last time, battery range and distinct frame counters
    per file, device and test."""
    u = unique_records(records)
    volt = F.when(F.col("volt") > 0, F.col("volt"))
    return (u.groupBy("source_file", "addr", "test")
            .agg(F.count(F.lit(1)).alias("receptions"), F.min("timestamp").alias("first_time"),
                 F.max("timestamp").alias("last_time"), F.min(volt).alias("min_volt"),
                 F.max(volt).alias("max_volt"),
                 F.count_distinct("fcount").alias("distinct_fcounts"))
            .orderBy(asc_last("source_file"), asc_last("addr"), asc_last("test")))


def radio_delivery_ratio(records: DataFrame, tests_per_frame: int = TESTS_PER_FRAME) -> DataFrame:
    """Share of transmitted test frames that were received, per file and device.

    Frame counters restart at 1 within a campaign, so a device's records are
    cut into sessions where the counter drops (in time order). A session
    transmitted every counter from its first to its last received one,
    once per test; a reception is a distinct (counter, test) of the session.

    The counter drops are found per (file, device, day) block, so no task
    holds more than one device-day; a small window over the block summaries
    (one row per device-day) carries the session count and the last counter
    across block boundaries. Records without a time, counter or test are
    left out.
    """
    keys = ["source_file", "addr"]
    u = (records
         .where(F.col("fcount").isNotNull() & F.col("test").isNotNull() & F.col("timestamp").isNotNull())
         .select(*keys, "timestamp", "fcount", "test").distinct()
         .withColumn("_day", F.to_date("timestamp")))
    order = F.struct("timestamp", "fcount", "test")
    in_block = Window.partitionBy(*keys, "_day").orderBy("timestamp", "fcount", "test")
    u = u.withColumn("_drop", F.coalesce((F.col("fcount") < F.lag("fcount").over(in_block)).cast("int"),
                                         F.lit(0)))
    u = u.withColumn("_drops_so_far", F.sum("_drop").over(
        in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    blocks = (u.groupBy(*keys, "_day")
              .agg(F.min_by("fcount", order).alias("_first"), F.max_by("fcount", order).alias("_last"),
                   F.sum("_drop").alias("_drops")))
    by_day = Window.partitionBy(*keys).orderBy("_day")
    blocks = blocks.withColumn(
        "_edge", F.coalesce((F.col("_first") < F.lag("_last").over(by_day)).cast("int"), F.lit(0)))
    blocks = blocks.withColumn(
        "_base", F.sum(F.col("_drops") + F.col("_edge")).over(
            by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_drops"))
    sess = (u.join(blocks.select(*keys, "_day", "_base"), [*keys, "_day"])
            .withColumn("session", F.col("_base") + F.col("_drops_so_far")))
    per_session = (sess.groupBy(*keys, "session")
                   .agg(F.min("fcount").alias("lo"), F.max("fcount").alias("hi"),
                        F.count_distinct("fcount", "test").alias("received")))
    per_session = per_session.withColumn(
        "transmitted", (F.col("hi") - F.col("lo") + 1) * F.lit(tests_per_frame))
    out = (per_session.groupBy(*keys)
           .agg(F.count(F.lit(1)).alias("sessions"), F.sum("transmitted").alias("transmitted"),
                F.sum("received").alias("received")))
    return (out.withColumn("delivery_ratio", F.try_divide(F.col("received"), F.col("transmitted")))
            .select(*keys, "sessions", F.col("transmitted").cast("long"),
                    F.col("received").cast("long"), "delivery_ratio")
            .orderBy(asc_last("source_file"), asc_last("addr")))


def radio_loss_by_hour(records: DataFrame, tests_per_frame: int = TESTS_PER_FRAME) -> DataFrame:
    """Share of frames lost per file, test and UTC hour of the day.

    A device sends each frame counter once per test. What arrived of one counter,
    in time order, is a round; a counter that comes back later is a new one. A
    round counts for the hour in which it began. ``freq`` and ``sf`` are the
    smallest ones that the file used with the test. Records without a device,
    counter, time or known test are left out.
    """
    tests = range(1, tests_per_frame + 1)
    keys = ["source_file", "addr"]
    used = records.where(F.col("fcount").isNotNull() & F.col("addr").isNotNull() & F.col("timestamp").isNotNull() & F.col("test").isin(*tests))

    def of_test(t):
        mine = F.col("test") == t
        return F.struct(F.max(mine).alias("arrived"), F.min(F.when(mine, F.col("freq"))).alias("freq"), F.min(F.when(mine, F.col("sf"))).alias("sf"))

    def merged(t, arrived):
        return F.struct(arrived(f"t{t}.arrived").alias("arrived"), F.min(f"t{t}.freq").alias("freq"), F.min(f"t{t}.sf").alias("sf"))

    moments = used.groupBy(*keys, "timestamp", "fcount").agg(*[of_test(t).alias(f"t{t}") for t in tests])
    rounds = (numbered_runs(moments, keys, ["timestamp", "fcount"], "fcount", utc_date("timestamp"))
              .groupBy(*keys, "run").agg(F.min("timestamp").alias("began"), *[merged(t, F.max).alias(f"t{t}") for t in tests]))
    hour = F.floor(F.pmod(F.unix_micros("began"), F.lit(DAY_US)) / HOUR_US).cast("int")
    hours = (rounds.groupBy("source_file", hour.alias("hour"))
             .agg(F.count(F.lit(1)).alias("rounds"), *[merged(t, F.count_if).alias(f"t{t}") for t in tests]))
    each = F.explode(F.array(*[F.struct(F.lit(t).alias("test"), f"t{t}.*") for t in tests]))
    in_file = Window.partitionBy("source_file", "test")
    return (hours.select("source_file", "hour", "rounds", each.alias("t"))
            .select("source_file", F.col("t.test").alias("test"), "hour", F.col("t.freq").alias("freq"), F.col("t.sf").alias("sf"),
                    "rounds", F.col("t.arrived").alias("received"))
            .withColumns({"freq": F.min("freq").over(in_file), "sf": F.min("sf").over(in_file),
                          "lost_percentage": 100.0 * (F.col("rounds") - F.col("received")) / F.col("rounds")})
            .orderBy("source_file", "test", "hour"))


_RADIO_VIEW = """
WITH parsed AS (
  SELECT line_id, source_file, line, TRY_CAST(line AS JSON) AS j FROM radio_log),
records AS (
  SELECT line_id, source_file,
         j->>'addr' AS addr,
         CAST(round(TRY_CAST(j->>'rssi' AS DOUBLE)) AS INTEGER) AS rssi,
         TRY_CAST(j->>'snr' AS DOUBLE) AS snr,
         CAST(round(TRY_CAST(j->>'fcount' AS DOUBLE)) AS BIGINT) AS fcount,
         CAST(round(TRY_CAST(j->>'volt' AS DOUBLE)) AS INTEGER) AS volt,
         CAST(round(TRY_CAST(j->>'test' AS DOUBLE)) AS INTEGER) AS test,
         TRY_CAST(j->>'timestamp' AS TIMESTAMPTZ) AS "timestamp",
         CAST(round(TRY_CAST(j->>'freq' AS DOUBLE)) AS BIGINT) AS freq,
         CAST(round(TRY_CAST(j->>'length' AS DOUBLE)) AS INTEGER) AS length,
         CAST(round(TRY_CAST(j->>'preamble' AS DOUBLE)) AS INTEGER) AS preamble,
         j->>'cr' AS cr,
         CAST(round(TRY_CAST(j->>'sf' AS DOUBLE)) AS INTEGER) AS sf,
         CAST(round(TRY_CAST(j->>'bw' AS DOUBLE)) AS INTEGER) AS bw
  FROM parsed WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'),
u AS (SELECT DISTINCT * EXCLUDE (line_id) FROM records)"""

INGEST_RADIO_LOG_SQL = _RADIO_VIEW + "\nSELECT * FROM records"

RADIO_SIGNAL_BY_SETTING_SQL = _RADIO_VIEW + """
SELECT source_file, freq, sf, count(*) AS receptions, avg(rssi) AS avg_rssi, avg(snr) AS avg_snr,
       min(rssi) AS min_rssi, max(rssi) AS max_rssi
FROM u GROUP BY 1, 2, 3 ORDER BY source_file NULLS LAST, freq NULLS LAST, sf NULLS LAST"""

RADIO_RECEPTION_SUMMARY_SQL = _RADIO_VIEW + """
SELECT source_file, addr, test, count(*) AS receptions, min("timestamp") AS first_time,
       max("timestamp") AS last_time, min(CASE WHEN volt > 0 THEN volt END) AS min_volt,
       max(CASE WHEN volt > 0 THEN volt END) AS max_volt, count(DISTINCT fcount) AS distinct_fcounts
FROM u GROUP BY 1, 2, 3 ORDER BY source_file NULLS LAST, addr NULLS LAST, test NULLS LAST"""
