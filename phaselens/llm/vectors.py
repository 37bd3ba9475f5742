"""Vectors as scaled integers: which rows take part, and views of Arrow columns as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def scaled_integers(table: DataFrame, scale: int, vector: str, **columns: Column) -> DataFrame:
    """``columns`` and ``vector``, each component x as the integer floor(scale * x).

    Rows whose vector is null, empty, holds a null or non-finite component, or has another length
    than most take no part; of equally common lengths the smallest counts.
    """
    values = F.col(vector).cast("array<double>")
    usable = (F.size(vector) > 0) & F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.where(F.coalesce(usable, F.lit(False))).select(
        *[c.alias(name) for name, c in columns.items()], F.transform(values, lambda x: F.floor(x * scale)).alias("vector"))
    common = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    return rows.where(F.size("vector") == (common["width"] if common else 0))


def as_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long integer lists, one row each. Components must be small enough for
    exact 64-bit inner products and squared distances; larger ones raise an OverflowError."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    x = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.empty((0, 0), np.int64)
    if x.size and max(int(x.max()), -int(x.min())) ** 2 * x.shape[1] >= 1 << 61:
        raise OverflowError("vector components are too large for exact integer scores")
    return x
