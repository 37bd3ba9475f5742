"""Gap sessions: split each key's rows, in start order, into runs where every row starts at
most ``gap`` after the largest end of the earlier rows of its run.

The running maximum of ``end`` and the running count of session starts are prefix scans. A
window over all rows of a key would sort a hot key (one job in a tenth of all rows) in one
task, so both scans run in two levels: within time chunks of each key (one task per chunk),
then over the small per-chunk table, whose prefixes are joined back. Where only totals per session
are wanted, sessions within a chunk are summed up at once, and only those at its edges are joined; keys
with few enough rows to be ordered in one task need no chunks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phaselens.operators.attribution import exact_sum
from phaselens.operators.skew import split_large_groups
from phaselens.sources.workspace import materialize


def _totals(start: str, end: str, sums: tuple[str, ...], count: Column) -> list[Column]:
    return [F.min(start).alias(start), F.max(end).alias(end), count.alias("rows"), *[exact_sum(c).alias(c) for c in sums]]


def session_totals(rows: DataFrame, key: str, start: str, end: str, gap: int, chunk: int, *sums: str) -> DataFrame:
    """One row per key and session: ``key, start, end, rows`` and the exact sum of each of ``sums``.
    The rows of a key are ordered in one task, unless they are too many: ``chunk`` sets the time chunks
    of such keys."""
    small, large = split_large_groups(rows.where(F.col(key).isNotNull() & F.col(start).isNotNull() & F.col(end).isNotNull()), [key])
    along = Window.partitionBy(key).orderBy(start, end)
    latest = F.max(end).over(along.rowsBetween(Window.unboundedPreceding, -1))
    r = small.withColumn("_new", F.when(F.col(start) <= latest + F.lit(gap), 0).otherwise(1))
    r = r.withColumn("_run", F.sum("_new").over(along.rowsBetween(Window.unboundedPreceding, 0)))
    found = r.groupBy(key, "_run").agg(*_totals(start, end, sums, F.count("*"))).drop("_run")
    return found if large is None else found.unionByName(_chunked_totals(large, key, start, end, gap, chunk, *sums))


def _chunked_totals(rows: DataFrame, key: str, start: str, end: str, gap: int, chunk: int, *sums: str) -> DataFrame:
    """``session_totals`` of keys with any number of rows.

    A small table of each chunk's latest end tells every chunk how far the rows before it reach, so one
    window over a chunk finds where sessions start. Only a chunk's last session and the rows that continue
    an earlier one can be part of a longer session: at most two results a chunk are joined across
    chunks, and all others stay as they are."""
    r = rows.withColumn("_chunk", F.floor(F.col(start) / F.lit(chunk)).cast("long"))
    before = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    reached = r.groupBy(key, "_chunk").agg(F.max(end).alias("_end")).select(key, "_chunk", F.max("_end").over(before).alias("_reached"))
    r = r.join(reached, [key, "_chunk"])
    inside = Window.partitionBy(key, "_chunk").orderBy(start, end)
    latest = F.greatest(F.max(end).over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.col("_reached"))
    r = r.withColumn("_new", F.when(F.col(start) <= latest + F.lit(gap), 0).otherwise(1))
    r = r.withColumn("_run", F.sum("_new").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
    runs = r.groupBy(key, "_chunk", "_run").agg(*_totals(start, end, sums, F.count("*")))
    last = F.max("_run").over(Window.partitionBy(key, "_chunk"))
    runs = runs.withColumn("_alone", F.when((F.col("_run") > 0) & (F.col("_run") < last), F.col("_chunk")))
    # a run of number 0 continues the last session that an earlier chunk began
    so_far = Window.partitionBy(key, "_alone").orderBy("_chunk", "_run").rowsBetween(Window.unboundedPreceding, 0)
    runs = runs.withColumn("_session", F.sum(F.when(F.col("_run") > 0, 1).otherwise(0)).over(so_far))
    return runs.groupBy(key, "_alone", "_session").agg(*_totals(start, end, sums, exact_sum("rows"))).drop("_alone", "_session")


def gap_sessions(rows: DataFrame, key: str, start: str, end: str, gap: int, chunk: int) -> DataFrame:
    """Adds ``session`` (1-based per key, in start order) to each row with non-null start and end."""
    r = rows.where(F.col(start).isNotNull() & F.col(end).isNotNull()).withColumn(
        "_chunk", F.floor(F.col(start) / F.lit(chunk)).cast("long"))
    chunks = r.groupBy(key, "_chunk").agg(F.max(end).alias("_cmax"))
    before = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select(F.col(key).alias("_k"), F.col("_chunk").alias("_ch"),
                           F.max("_cmax").over(before).alias("_pmax"))
    r = r.join(chunks, (F.col(key) == F.col("_k")) & (F.col("_chunk") == F.col("_ch"))).drop("_k", "_ch")
    inside = Window.partitionBy(key, "_chunk").orderBy(start, end)
    prev_local = F.max(end).over(inside.rowsBetween(Window.unboundedPreceding, -1))
    prev = F.greatest(prev_local, F.col("_pmax"))
    r = r.withColumn("_new", F.when(prev.isNull() | (F.col(start) > prev + F.lit(gap)), 1).otherwise(0))
    r = r.withColumn("_local", F.sum("_new").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
    # read twice below (per-chunk start counts, then the final join): written once instead of
    # shuffling and sorting the rows a second time
    r = materialize(r, "sessions")
    starts = r.groupBy(key, "_chunk").agg(F.sum("_new").alias("_n"))
    starts = starts.select(F.col(key).alias("_k"), F.col("_chunk").alias("_ch"),
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    r = r.join(starts, (F.col(key) == F.col("_k")) & (F.col("_chunk") == F.col("_ch")))
    return r.withColumn("session", (F.col("_offset") + F.col("_local")).cast("long")).drop(
        "_k", "_ch", "_chunk", "_pmax", "_new", "_local", "_offset")
