"""Staged tables and connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.session import new_run_dir
from fleetlens.sources.fsutil import remove_own_folder


def stage(df: DataFrame, label: str) -> tuple[DataFrame, str]:
    """Write a table to the shared checkpoint folder; the table read back and its path.

    The result has no lineage, and survives the loss of executors.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), path


def connected_components(edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """The smallest reachable node of every node: ``node``, ``root``.

    ``edges`` has two long columns ``u`` and ``v``. Every round hangs each
    node's larger neighbours, and then its smaller ones, under the smallest,
    so long chains halve and no neighbourhood is ever gathered in one place.
    """
    spark = edges.sparkSession
    directed = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u != v").distinct()
    now, path = stage(directed, "components")
    before = None
    for _ in range(max_rounds):
        both = now.union(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where("u != v")
        smallest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(smallest.select("u", F.col("m").alias("v"))).where("u != v").distinct())
        following, new_path = stage(small, "components")
        remove_own_folder(spark, path)
        now, path = following, new_path
        after = now.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if after == before:
            break
        before = after
    else:
        raise RuntimeError("connected components did not settle")
    return now.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
        now.select("v", "v").distinct())
