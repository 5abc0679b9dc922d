"""Time-series operators: bucketed aggregates, latest row per key, moving
averages, deviation outliers, global extremes and calendar gaps.

Every operator is a composition of built-in DataFrame operations. Keyed
aggregates pre-aggregate before their shuffle, so a key holding a large
share of the rows costs one partial row per task, not one task's worth of
rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions import asc_last, utc_date


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bucketed_aggregate(df: DataFrame, bucket: Column, bucket_name: str,
                       keys: Sequence[str], measures: Sequence[Column]) -> DataFrame:
    """Group rows by a time bucket plus keys and compute the measures.

    NULL keys form their own groups, as GROUP BY does.
    """
    return df.groupBy(bucket.alias(bucket_name), *keys).agg(*measures)


def latest_per_key(df: DataFrame, key: str, time_col: str, columns: Sequence[str]) -> DataFrame:
    """The whole newest row of every key (a NULL key is one group).

    One scan: each task sends its newest row of every key, and ties on the
    time go to the larger values of the other columns, in their order. Rows
    without a time are left out.
    """
    others = [c for c in dict.fromkeys([time_col, *columns]) if c != key]
    picked = df.where(F.col(time_col).isNotNull()).groupBy(key).agg(F.max(F.struct(*others)).alias("_row"))
    return picked.select(key, *[F.col(f"_row.{c}").alias(c) for c in others])


def moving_average(daily: DataFrame, key: str, order_col: str, value_col: str,
                   rows: int, out_col: str) -> DataFrame:
    """Mean of the current and up to ``rows - 1`` preceding rows of each key.

    Applied to per-day aggregates, each key's group holds one row per day,
    so the window partitions stay small whatever the raw volume.
    """
    w = (Window.partitionBy(key).orderBy(F.col(order_col).asc())
         .rowsBetween(-(rows - 1), Window.currentRow))
    return daily.withColumn(out_col, F.avg(value_col).over(w))


def deviation_outliers(df: DataFrame, key: str, value_col: str, k: float) -> DataFrame:
    """Rows more than ``k`` sample standard deviations from their key's mean.

    Per-key statistics are one row per key; they join back to the rows on the
    key. Keys with NULL name, one row, or zero spread give no rows.
    Adds ``mean_value`` and ``deviations``.
    """
    valid = df.where(F.col(key).isNotNull() & F.col(value_col).isNotNull())
    stats = (valid.groupBy(key)
             .agg(F.avg(value_col).alias("mean_value"),
                  F.stddev_samp(value_col).alias("_sd"))
             .where(F.col("_sd") > 0))
    dist = F.abs(F.col(value_col) - F.col("mean_value"))
    return (valid.join(stats, key, "inner")
            .where(dist > F.lit(float(k)) * F.col("_sd"))
            .withColumn("deviations", dist / F.col("_sd"))
            .drop("_sd"))


def rows_at_extremes(df: DataFrame, value_col: str) -> DataFrame:
    """Rows whose value equals the global maximum or minimum.

    The two bounds are one scalar subquery (a one-row aggregate); the rows
    are then a plain filter, so each row is listed once even when the
    bounds are equal.
    """
    bounds = df.agg(F.struct(F.max(value_col).alias("hi"), F.min(value_col).alias("lo"))).scalar()
    return df.where((F.col(value_col) == bounds["hi"]) | (F.col(value_col) == bounds["lo"]))


def daily_counts(df: DataFrame, time_col: str = "time") -> DataFrame:
    """Row count per UTC date."""
    return df.groupBy(utc_date(time_col).alias("day")).agg(F.count(F.lit(1)).alias("readings"))


def calendar_with_counts(counts: DataFrame) -> DataFrame:
    """Every date from the first to the last counted date, absent dates 0.

    The calendar is generated from one bounds row, and its length is the
    number of days spanned, so it stays small however many rows are counted.
    """
    bounds = counts.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    calendar = bounds.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    return (calendar.join(counts, "day", "left")
            .select("day", F.coalesce("readings", F.lit(0)).cast("long").alias("readings")))


def null_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Null count and share per column, from one pass over the table."""
    aggs = [F.count(F.lit(1)).alias("_total")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)]
    one = df.agg(*aggs)
    stack = ", ".join(f"'{c}', _n{i}" for i, c in enumerate(columns))
    return one.selectExpr(f"stack({len(columns)}, {stack}) as (field, null_count)", "_total as total_count")


def asc_keys(keys: Sequence[str]) -> list[Column]:
    return [asc_last(k) for k in keys]
