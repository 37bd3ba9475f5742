"""Small helpers shared by the analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_single_rows(*frames: DataFrame) -> DataFrame:
    """Combine one-row DataFrames with disjoint columns into one row, without a join."""
    cols: list[str] = []
    for df in frames:
        cols.extend(df.columns)
    merged = frames[0]
    for df in frames[1:]:
        merged = merged.unionByName(df, allowMissingColumns=True)
    return merged.agg(*[F.first(c, ignorenulls=True).alias(c) for c in cols])
