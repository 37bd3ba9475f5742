"""How jobs, applications and queues behave over time: runs against earlier runs, the load around a
run, regular I/O, and lasting shifts in load.

Everything is summed up per job, minute or hour before series are looked at as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phaselens.functions import predicates as P
from phaselens.functions.columns import MICROS_PER_HOUR, pct
from phaselens.operators.attribution import exact_sum
from phaselens.operators.running_median import SPAN_ROWS, median_of_earlier
from phaselens.operators.series import level_segments, repeating_interval
from phaselens.operators.sweep import time_open_until
from phaselens.plans import sqltext as _S
from phaselens.plans.jobs import _RECORDS, active_job_rows, job_records
from phaselens.plans.questions import _JOB_TOTALS, job_access_time_totals
from phaselens.sources.workspace import materialize

MICROS_PER_MINUTE = 60_000_000


def application_run_changes(phases: DataFrame, jobs: DataFrame, span_rows: int = SPAN_ROWS) -> DataFrame:
    """Every run of an executable with its access time, against the median of all its earlier runs:
    a ratio well above 1 marks a run whose I/O got slower or heavier."""
    runs = job_records(jobs).where("start_time is not null and executable is not null").select(F.col("job_id").alias("job"), "executable", "start_time")
    totals = job_access_time_totals(phases).select("job", F.col("total_duration").alias("_total"))
    runs = runs.join(totals, "job", "left").select("job", "executable", "start_time", F.coalesce("_total", F.lit(0)).alias("access_time"))
    compared = median_of_earlier(runs, ["executable"], ["start_time", "job"], "access_time", span_rows)
    return compared.select("job", "executable", "start_time", "access_time", F.col("earlier").alias("earlier_runs"), F.col("median").alias("typical_time"),
                           F.try_divide(F.col("access_time").cast("double"), "median").alias("ratio"))


def load_during_runs(phases: DataFrame, jobs: DataFrame, chunk_us: int = MICROS_PER_MINUTE) -> DataFrame:
    """Per finished job: for how much of its run the file system was busy, and how many phases were
    open on average. Running totals of both are looked up at the start and the end of each run."""
    runs = job_records(jobs).where("end_time > start_time").select(
        F.col("job_id").alias("job"), F.unix_micros("start_time").alias("_from"), F.unix_micros("end_time").alias("_to"))
    ends = runs.select("job", (F.col("_to") - F.col("_from")).alias("_length"), F.inline(F.array(
        F.struct(F.lit(-1).alias("_sign"), F.col("_from").alias("_at")), F.struct(F.lit(1).alias("_sign"), F.col("_to").alias("_at")))))
    totals = time_open_until(ends, "_at", phases.where(P.is_active()), "start_us", "end_us", chunk_us)
    within = totals.groupBy("job", "_length").agg(exact_sum(F.col("_sign") * F.col("covered")).alias("busy_us"),
                                                  F.sum(F.col("_sign") * F.col("open_time")).cast("double").alias("_open"))
    return within.select("job", "busy_us", pct(F.col("busy_us"), F.col("_length")).alias("busy_pct"), (F.col("_open") / F.col("_length")).alias("mean_phases"))


def queue_load_shifts(phases: DataFrame, jobs: DataFrame) -> DataFrame:
    """Per batch queue, the stretches of hours in which its access time stayed at one level, and that
    level as log10(1 + microseconds an hour). A new row is a lasting shift in load."""
    hour = F.floor(F.col("start_us") / F.lit(MICROS_PER_HOUR))
    rows = active_job_rows(phases.where("duration > 0").withColumn("hour", hour), "hour", "duration")
    by_job = rows.groupBy("job", "hour").agg(F.sum("duration").alias("time"))
    queues = job_records(jobs).select(F.col("job_id").alias("job"), "queue")
    loads = materialize(by_job.join(queues, "job").groupBy("queue", "hour").agg(F.sum("time").alias("time")), "queue-hours")
    first, last = loads.agg(F.min("hour"), F.max("hour")).first()

    def segments(table: pa.Table) -> pa.Table:
        y = np.zeros(last - first + 1)
        y[table.column("hour").to_numpy() - first] = np.log10(1 + table.column("time").to_numpy().astype(float))
        found = level_segments(y)
        queue = table.column("queue")[0].as_py()
        return pa.table({"queue": pa.array([queue] * len(found), pa.string()), "first": pa.array([first + a for a, _ in found], pa.int64()),
                         "last": pa.array([first + b - 1 for _, b in found], pa.int64()), "level": pa.array([float(y[a:b].mean()) for a, b in found])})

    found = loads.groupBy("queue").applyInArrow(segments, "queue string, first long, last long, level double")
    return found.select("queue", *[F.timestamp_micros(F.col(c) * MICROS_PER_HOUR).alias(f"{c}_hour") for c in ("first", "last")], "level")


def job_io_periods(phases: DataFrame, min_strength: float = 0.5) -> DataFrame:
    """Per job, the interval in minutes at which its phases start again and again, such as that between
    checkpoints, and how strongly they repeat; NULL for jobs without a regular interval."""
    minute = F.floor(F.col("start_us") / F.lit(MICROS_PER_MINUTE))
    starts = active_job_rows(phases.withColumn("minute", minute), "minute").groupBy("job", "minute").agg(F.count("*").alias("n"))

    by_job = starts.groupBy("job").agg(F.collect_list(F.struct("minute", "n")).alias("starts"))

    def intervals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("starts")
            minutes, counts = (lists.values.field(c).to_numpy() for c in ("minute", "n"))
            found = []
            for a, b in pairwise(lists.offsets.to_pylist()):
                at = minutes[a:b] - minutes[a:b].min()
                x = np.zeros(at.max() + 1, np.int64)
                x[at] = counts[a:b]
                found.append(repeating_interval(x, min_strength))
            yield pa.record_batch({"job": batch.column("job"), "period_minutes": pa.array([p for p, _ in found], pa.int64()),
                                   "strength": pa.array([s for _, s in found], pa.float64())})

    return by_job.mapInArrow(intervals, "job long, period_minutes long, strength double")


APPLICATION_RUN_CHANGES_SQL = f"""
WITH r AS (SELECT job_id AS job, executable, start_time, CAST(coalesce(t.total_duration, 0) AS BIGINT) AS access_time
           FROM ({_RECORDS}) j LEFT JOIN ({_JOB_TOTALS}) t ON t.job = j.job_id WHERE start_time IS NOT NULL AND executable IS NOT NULL),
m AS (SELECT *, count(*) OVER w AS earlier_runs, median(access_time) OVER w AS typical_time FROM r
      WINDOW w AS (PARTITION BY executable ORDER BY start_time, job ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT job, executable, start_time, access_time, earlier_runs, typical_time,
  CASE WHEN typical_time <> 0 THEN access_time / typical_time END AS ratio FROM m"""

LOAD_DURING_RUNS_SQL = f"""
WITH a AS (SELECT start_us AS s, end_us AS e, count(*) AS n FROM io_phases WHERE {_S.ACTIVE} AND end_us > start_us GROUP BY 1, 2),
o AS (SELECT *, max(e) OVER (ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM a),
i AS (SELECT *, sum(CASE WHEN s <= before THEN 0 ELSE 1 END) OVER (ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS island FROM o),
u AS (SELECT min(s) AS s, max(e) AS e FROM i GROUP BY island),
r AS (SELECT job_id AS job, epoch_us(start_time) AS f, epoch_us(end_time) AS t FROM ({_RECORDS}) WHERE end_time > start_time),
b AS (SELECT job, sum(least(t, e) - greatest(f, s)) AS busy FROM r JOIN u ON s < t AND e > f GROUP BY job),
c AS (SELECT job, sum(n * (least(t, e) - greatest(f, s))) AS opened FROM r JOIN a ON s < t AND e > f GROUP BY job)
SELECT r.job, CAST(coalesce(busy, 0) AS BIGINT) AS busy_us, coalesce(busy, 0) / (t - f) * 100 AS busy_pct,
  CAST(coalesce(opened, 0) AS DOUBLE) / (t - f) AS mean_phases
FROM r LEFT JOIN b ON b.job = r.job LEFT JOIN c ON c.job = r.job"""
