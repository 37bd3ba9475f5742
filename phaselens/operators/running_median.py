"""The median of all earlier rows, for every row of a long ordered series.

A group's rows are numbered in time order and in value order, and cut into spans by both. While a
span's rows pass in time order, the median moves by at most half a span up or down in the order of
the values before it. So a task that holds one span needs only the earlier values near the median at
the span's start. A table of counts by time span and value span says where these lie. A group with a
large share of all rows is thereby spread over as many tasks as it has spans.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from phaselens.sources.workspace import materialize

SPAN_ROWS = 100_000


def numbered(rows: DataFrame, by: Sequence[str], order: Sequence[str], position: str) -> DataFrame:
    """``rows`` with each one's 0-based ``position`` in its group. The rows are sorted once over the
    whole cluster and written, so that no task sorts a whole group."""
    by = list(by)
    placed = materialize(rows.orderBy(*by, *order).withColumn("_at", F.monotonically_increasing_id()), "numbered")
    placed = placed.withColumn("_task", F.shiftright("_at", 33))  # the upper bits number the sorted partitions
    pieces = placed.groupBy(*by, "_task").agg(F.min("_at").alias("_from"), F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.partitionBy(*by).orderBy("_task")) - F.col("_n")
    pieces = pieces.select(*by, "_task", (before - F.col("_from")).alias("_shift"))
    return placed.join(pieces, [*by, "_task"]).withColumn(position, F.col("_at") + F.col("_shift")).drop("_at", "_task", "_shift")


def _near_medians(rows: DataFrame, by: list[str], span: int) -> DataFrame:
    """``by..., _span, _band, _below``: for each span but the first, the value bands whose earlier
    rows can hold a median within the span, and how many earlier rows lie in lower bands."""
    long = rows.where(F.col("_pos") >= span).groupBy(*by).agg(F.max("_span").alias("_last"))
    counts = rows.join(long.select(*by), by, "left_semi").groupBy(*by, "_band", "_span").agg(F.count("*").alias("_n"))
    numbers = F.sequence(F.lit(0).cast("long"), "_last")
    grid = long.select(*by, F.explode(numbers).alias("_span"), "_last").select(*by, "_span", F.explode(numbers).alias("_band"))
    earlier = F.sum("_n").over(Window.partitionBy(*by, "_band").orderBy("_span").rowsBetween(Window.unboundedPreceding, -1))
    grid = grid.join(counts, [*by, "_band", "_span"], "left").withColumn("_n", F.coalesce(earlier, F.lit(0)))
    grid = grid.withColumn("_upto", F.sum("_n").over(Window.partitionBy(*by, "_span").orderBy("_band")))
    start = F.col("_span") * span
    near = (F.col("_upto") >= F.floor((start - span) / 2) - 1) & (F.col("_upto") - F.col("_n") <= F.floor((start + span) / 2) + 2)
    near = grid.where((F.col("_span") > 0) & (F.col("_n") > 0) & near)
    return near.withColumn("_below", F.min(F.col("_upto") - F.col("_n")).over(Window.partitionBy(*by, "_span")))


def _medians_before(slots: list[int], values: list[int], start: int, below: int) -> list[float | None]:
    """For each of a span's rows, the median of all rows before it. ``values`` are those of the span
    and of the earlier rows near the median, in order; ``slots`` says where the span's rows stand there.
    ``start`` rows came before the span, ``below`` of them smaller than any in ``values``.

    The span's rows are taken out again from the last to the first, and a pointer follows the median.
    """
    end, count = len(values), start + len(slots)
    after, before, medians = list(range(1, end + 1)), list(range(-1, end - 1)), []
    rank = (count + 1) // 2
    at = rank - below - 1
    for slot in reversed(slots):
        low, high = before[slot], after[slot]
        if high < end:
            before[high] = low
        if low >= 0:
            after[low] = high
        if slot < at or (slot == at and high == end):
            rank -= 1
        if slot == at:
            at = high if high < end else low
        count -= 1
        while rank > (count + 1) // 2:
            at, rank = before[at], rank - 1
        while rank < (count + 1) // 2:
            at, rank = after[at], rank + 1
        medians.append((values[at] + values[at if count % 2 else after[at]]) / 2 if count else None)
    return medians[::-1]


def median_of_earlier(rows: DataFrame, by: Sequence[str], order: Sequence[str], value: str, span: int = SPAN_ROWS) -> DataFrame:
    """``rows`` with ``earlier``, how many rows of its group come before each one in ``order``, and
    ``median``, the middle one of their integer values or the mean of the two middle ones, NULL if
    there are none. ``order`` must leave no ties. Groups and values must not be NULL."""
    by = list(by)
    placed = materialize(numbered(numbered(rows, by, order, "_pos"), by, [value, "_pos"], "_rank").withColumn(
        "_span", F.floor(F.col("_pos") / span)).withColumn("_band", F.floor(F.col("_rank") / span)), "ranked")
    near = _near_medians(placed, by, span)
    lent = placed.select(*by, "_band", F.col("_span").alias("_from"), "_rank", value).join(near, [*by, "_band"]).where("_from < _span").select(
        *by, "_span", "_rank", value, "_below")
    out = T.StructType([*rows.schema.fields, T.StructField("earlier", T.LongType()), T.StructField("median", T.DoubleType())])
    names = out.fieldNames()

    def follow(table: pa.Table) -> pa.Table:
        table = table.sort_by("_rank")
        position = table.column("_pos").to_numpy()
        own = np.flatnonzero(~np.isnan(position.astype(float)))
        own = own[np.argsort(position[own])]
        below = table.column("_below").drop_null()
        start = int(position[own[0]])
        medians = _medians_before(own.tolist(), table.column(value).to_pylist(), start, below[0].as_py() if len(below) else 0)
        return table.take(own).append_column("earlier", pa.array(range(start, start + len(own)), pa.int64())).append_column(
            "median", pa.array(medians, pa.float64())).select(names)

    return placed.drop("_band").unionByName(lent, allowMissingColumns=True).groupBy(*by, "_span").applyInArrow(follow, out)
