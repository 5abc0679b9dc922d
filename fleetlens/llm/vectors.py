"""Vector columns: which rows take part, and blocks of them as matrices."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(rows: DataFrame, vector: str = "embedding", key: str = "vec_id", others: Sequence[str] = ()) -> DataFrame:
    """``id``, ``vector`` (doubles) and ``others`` of rows whose key and components are all set and finite."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (rows.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("vector"), *others)
            .where(F.col("id").isNotNull() & (F.size("vector") > 0) & F.coalesce(finite, F.lit(False))))


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as a matrix of doubles."""
    flat = column.combine_chunks()
    flat = flat.chunk(0) if isinstance(flat, pa.ChunkedArray) else flat
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
