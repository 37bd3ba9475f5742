"""Joins that split hot keys from the rest.

When one key holds a large share of the rows on the big side, a shuffle join sends all of
them to one task. Keys holding at least ``share`` of the rows are found with a partial
aggregation; there are at most ``1 / share`` of them, so their rows of the small side have a
proven size bound and are broadcast. Only the remaining keys, none of which holds more than
``share`` of the rows, go through a shuffle join.

Work on ordered groups is split in the same way: a group of bounded size is cheapest when its rows are
shuffled once and ordered in one task, and only the few larger ones need steps that spread a group.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phaselens.sources.workspace import materialize

#: Groups of up to so many rows are ordered in one task.
ORDERED_ROWS = 1_000_000


def hot_keys(df: DataFrame, key: str, share: float) -> DataFrame:
    """Keys holding at least ``share`` of the rows of ``df`` (at most 1 / share of them)."""
    if not 0.0 < share <= 1.0:
        raise ValueError("share must be in (0, 1]")
    counts = df.groupBy(key).agg(F.count("*").alias("_rows"))
    total = df.agg(F.count("*").cast("double")).scalar()
    return counts.where(F.col("_rows") >= total * F.lit(float(share))).select(key)


def split_hot_join(big: DataFrame, small: DataFrame, key: str, share: float = 0.01) -> DataFrame:
    """Inner join of ``big`` with ``small`` (at most one row per key) on ``key``."""
    hot = F.broadcast(hot_keys(big, key, share))
    small_hot = small.join(hot, key, "left_semi")
    hot_part = big.join(hot, key, "left_semi").join(F.broadcast(small_hot), key)
    cold_part = big.join(hot, key, "left_anti").join(small.join(hot, key, "left_anti"), key)
    return hot_part.unionByName(cold_part)


def split_large_groups(rows: DataFrame, by: Sequence[str]) -> tuple[DataFrame, DataFrame | None]:
    """``rows`` of the groups with at most ``ORDERED_ROWS`` rows, and those of the larger groups or None if
    there are none. Null keys form a group. The keys of large groups are few, so they are broadcast. The
    rows of the others are dealt by group to so many tasks that none gets much more than ``ORDERED_ROWS``."""
    sizes = materialize(rows.groupBy(*by).agg(F.count("*").alias("_rows")), "group-sizes")
    fits = F.col("_rows") <= ORDERED_ROWS
    large = sizes.where(~fits).select(*[F.col(k).alias(f"_large{i}") for i, k in enumerate(by)])
    tasks = -(-(sizes.where(fits).agg(F.sum("_rows")).first()[0] or 0) // ORDERED_ROWS)
    dealt = lambda small: small.repartition(tasks, *by) if tasks > rows.sparkSession.sparkContext.defaultParallelism else small
    if large.isEmpty():
        return dealt(rows), None
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_large{i}")) for i, k in enumerate(by)])
    return dealt(rows.join(F.broadcast(large), same, "left_anti")), rows.join(F.broadcast(large), same, "left_semi")
