"""Embedding vectors as Spark rows and NumPy blocks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``(id, vector array<double>)`` of the vectors that take part in comparisons.

    Left out are rows with a null id, and vectors that are null, zero or hold null or
    non-finite components.
    """
    rows = rows.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector")) \
        .where("id is not null and vector is not null")
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))  # NaN is above infinity
    return rows.where(finite & F.exists("vector", lambda x: x != 0))


def lengths(vectors: DataFrame, least: int = 1) -> list[int]:
    """The lengths that at least ``least`` vectors have; only equally long vectors can be compared."""
    return sorted(r["size"] for r in vectors.groupBy(F.size("vector").alias("size")).count().where(F.col("count") >= least).collect())


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks)
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.zeros((0, 0))
