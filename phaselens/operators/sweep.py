"""Sweep over interval boundaries: how long each number of simultaneously open intervals lasts.

Every interval adds +1 at its start and -1 at its end; the open count after an instant is the
prefix sum of these changes in time order, and it lasts until the next instant. A global
window would sort every instant in one task, so both the prefix sum and the next instant are
computed per time chunk, with each chunk's offset and following instant taken from a small
per-chunk table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_totals(changes: DataFrame, columns: list[str], chunk: int) -> DataFrame:
    """``changes`` (one row per instant ``t``) with ``<column>_total`` for each of ``columns``, its sum up to and
    including ``t``, and ``length``, the time to the next instant. The last instant, which nothing follows, is left out."""
    ev = changes.withColumn("_chunk", F.floor(F.col("t") / F.lit(chunk)).cast("long"))
    chunks = ev.groupBy("_chunk").agg(F.min("t").alias("_ct"), *[F.sum(c).alias(f"_sum_{c}") for c in columns])
    order = Window.partitionBy().orderBy("_chunk")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select("_chunk", F.lead("_ct").over(order).alias("_next_chunk_t"),
                           *[F.coalesce(F.sum(f"_sum_{c}").over(earlier), F.lit(0)).alias(f"_before_{c}") for c in columns])
    inside = Window.partitionBy("_chunk").orderBy("t")
    so_far = inside.rowsBetween(Window.unboundedPreceding, 0)
    nxt = F.coalesce(F.lead("t").over(inside), F.col("_next_chunk_t"))
    return ev.join(chunks, "_chunk").select(*changes.columns, *[(F.col(f"_before_{c}") + F.sum(c).over(so_far)).alias(f"{c}_total") for c in columns],
                                            (nxt - F.col("t")).alias("length")).where("length is not null")


def boundaries(intervals: DataFrame, start: str, end: str, *carry: str) -> DataFrame:
    """``t, d`` and the ``carry`` columns: +1 where an interval starts and -1 where it ends."""
    return intervals.select(*carry, F.inline(F.array(
        F.struct(F.col(start).alias("t"), F.lit(1).alias("d")),
        F.struct(F.col(end).alias("t"), F.lit(-1).alias("d")))))


def open_count_segments(intervals: DataFrame, start: str, end: str, chunk: int) -> DataFrame:
    """``t, level, length``: one row per instant where the open count changes, from the first
    start to the last end, with the count after it and how long that count lasts. Intervals
    ``[start, end)`` with ``end <= start`` or NULL bounds are ignored."""
    changes = boundaries(intervals.where(F.col(end) > F.col(start)), start, end).groupBy("t").agg(F.sum("d").alias("d"))
    return running_totals(changes, ["d"], chunk).select("t", F.col("d_total").cast("int").alias("level"), "length")


def open_count_durations(intervals: DataFrame, start: str, end: str, chunk: int) -> DataFrame:
    """``level, time``: total time during which exactly ``level`` intervals are open, from the
    first start to the last end (level 0 covers the gaps)."""
    seg = open_count_segments(intervals, start, end, chunk)
    return seg.groupBy("level").agg(F.sum("length").cast("long").alias("time"))


def _cut_at_chunks(segments: DataFrame, chunk: int) -> DataFrame:
    """Segments of ``open_count_segments`` cut where a time chunk ends: ``_chunk, t, level, length``."""
    last = F.floor((F.col("t") + F.col("length") - 1) / F.lit(chunk))
    pieces = segments.select("*", F.explode(F.sequence(F.floor(F.col("t") / F.lit(chunk)), last)).alias("_chunk"))
    start = F.greatest("t", F.col("_chunk") * chunk)
    return pieces.select("_chunk", start.alias("t"), "level", (F.least(F.col("t") + F.col("length"), (F.col("_chunk") + 1) * chunk) - start).alias("length"))


def time_open_until(points: DataFrame, at: str, intervals: DataFrame, start: str, end: str, chunk: int) -> DataFrame:
    """``points`` with ``covered``, the time before the instant ``at`` that at least one interval
    covers, and ``open_time``, the time before it that each interval covers, summed over all.

    Points look up the running totals in their own time chunk, so they never meet the intervals of
    other chunks, and no pair of a point and an interval is formed."""
    valid = intervals.where(F.col(end) > F.col(start))
    first, last = (valid.agg(f(c)).scalar() for f, c in ((F.min, start), (F.max, end)))
    stop = valid.agg(F.max(end).alias("t")).where("t is not null").select(F.floor(F.col("t") / F.lit(chunk)).alias("_chunk"), "t", F.lit(0).alias("level"), F.lit(0).cast("long").alias("length"))
    pieces = _cut_at_chunks(open_count_segments(valid, start, end, chunk), chunk).unionByName(stop).withColumn(
        "_covered", F.when(F.col("level") > 0, F.col("length")).otherwise(0)).withColumn("_open", F.col("level") * F.col("length"))
    before = Window.partitionBy().orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = pieces.groupBy("_chunk").agg(F.sum("_covered").alias("_c"), F.sum("_open").cast("decimal(38,0)").alias("_o")).select(
        "_chunk", F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_covered_before"), F.coalesce(F.sum("_o").over(before), F.lit(0)).alias("_open_before"))
    asked = points.withColumn("t", F.least(F.greatest(F.col(at), first), last))
    asked = asked.withColumn("_chunk", F.floor(F.col("t") / F.lit(chunk))).withColumn("_asks", F.lit(1))
    rows = asked.unionByName(pieces.withColumn("_asks", F.lit(0)), allowMissingColumns=True)
    so_far = Window.partitionBy("_chunk").orderBy("t", "_asks").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    level = F.last("level", ignorenulls=True).over(so_far)
    rest = F.last(F.when(F.col("_asks") == 0, F.col("t") + F.col("length")), ignorenulls=True).over(so_far) - F.col("t")
    rows = rows.withColumn("_c", F.sum("_covered").over(so_far) - F.when(level > 0, rest).otherwise(0)).withColumn("_o", F.sum("_open").over(so_far) - level * rest)
    found = rows.where("_asks = 1").join(chunks, "_chunk", "left")
    return found.select(*points.columns, F.coalesce(F.col("_c") + F.col("_covered_before"), F.lit(0)).cast("long").alias("covered"),
                        F.coalesce(F.col("_o") + F.col("_open_before"), F.lit(0)).alias("open_time"))
