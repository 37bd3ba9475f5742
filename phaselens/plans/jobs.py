"""Job analyses: activity windows, shares of active time, per-job duration profiles, and the
joins of per-job totals with the accounting records (projects, users, queues, run times).

Phase-side figures are aggregated per job before any join, so the join inputs hold one row
per job; where raw rows must meet records (run-time consistency), jobs listed in a large share
of rows are split off and joined by broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phaselens.functions import predicates as P
from phaselens.functions.columns import pct, trimmed
from phaselens.operators.attribution import exact_sum, member_rows
from phaselens.operators.cores import core_numbers
from phaselens.operators.distribution import profile
from phaselens.operators.ranking import rank_all
from phaselens.operators.skew import split_hot_join
from phaselens.plans import sqltext as _S
from phaselens.plans.questions import _JOB_TOTALS, job_access_time_totals
from phaselens.sources.workspace import materialize


def job_records(jobs: DataFrame) -> DataFrame:
    """One accounting record per job id (repeated records are exact copies)."""
    return jobs.dropDuplicates(["job_id"])


def active_job_rows(phases: DataFrame, *carry: str) -> DataFrame:
    """One row per active phase and distinct job it lists, with ``carry`` columns."""
    return member_rows(phases.where(P.is_active()), "jobs", "job", *carry, distinct=True)


def job_activity_window(phases: DataFrame) -> DataFrame:
    rows = active_job_rows(phases, "start_us", "end_us")
    return rows.groupBy("job").agg(F.min("start_us").alias("first_start_us"), F.max("end_us").alias("last_end_us"),
                                   F.count("*").alias("phases"))


def job_time_shares(phases: DataFrame) -> DataFrame:
    """Every job's total as a share of active time, ranked, with the cumulative share."""
    totals = job_access_time_totals(phases)
    active_time = phases.where(P.is_active()).agg(exact_sum("duration")).scalar()
    ranked = rank_all(totals, "total_duration", "job", rank="rank", running="_running")
    return ranked.select("job", "total_duration", F.col("rank").cast("long").alias("rank"),
                         pct(F.col("total_duration"), active_time).alias("pct"),
                         pct(F.col("_running"), active_time).alias("cum_pct"))


def job_phase_profile(phases: DataFrame) -> DataFrame:
    """Per job, the profile of the durations of the active rows listing it, once per occurrence."""
    rows = member_rows(phases.where(P.is_active()), "jobs", "job", "duration")
    return profile(rows, "duration", by=["job"])


def _totals_with_records(phases: DataFrame, jobs: DataFrame, *cols) -> DataFrame:
    rec = job_records(jobs).select(F.col("job_id").alias("job"), *cols)
    return job_access_time_totals(phases).join(rec, "job", "left")


def project_access_time(phases: DataFrame, jobs: DataFrame) -> DataFrame:
    t = _totals_with_records(phases, jobs, F.lower(trimmed(F.col("project"))).alias("project"))
    return t.groupBy("project").agg(F.count("job").alias("jobs"), exact_sum("total_duration").alias("access_time"))


def user_access_time(phases: DataFrame, jobs: DataFrame) -> DataFrame:
    t = _totals_with_records(phases, jobs, F.lower(F.col("user_name")).alias("user_name"))
    return t.groupBy("user_name").agg(F.count("job").alias("jobs"),
                                      exact_sum("total_duration").alias("access_time"))


def queue_access_time(phases: DataFrame, jobs: DataFrame) -> DataFrame:
    """Access time per batch queue, plainly and weighted by allocated nodes. ``node_time`` is a bigint, or a
    decimal(38,0) if that of any queue exceeds the bigint range, as it can for long logs."""
    t = _totals_with_records(phases, jobs, "queue", "nodes")
    node_time = F.col("total_duration").cast("decimal(19,0)") * F.col("nodes").cast("decimal(10,0)")
    queues = materialize(t.groupBy("queue").agg(
        F.count("job").alias("jobs"), exact_sum("total_duration").alias("access_time"),
        F.coalesce(F.sum(node_time), F.lit(0)).cast("decimal(38,0)").alias("node_time")), "queues")
    fits = queues.where(F.expr("try_cast(node_time as bigint)").isNull()).isEmpty()
    return queues.withColumn("node_time", F.col("node_time").cast("long")) if fits else queues


def job_io_intensity(phases: DataFrame, jobs: DataFrame) -> DataFrame:
    rec = job_records(jobs).where(F.col("start_time").isNotNull() & F.col("end_time").isNotNull()).select(
        F.col("job_id").alias("job"), (F.unix_micros("end_time") - F.unix_micros("start_time")).alias("wall_us"))
    rec = rec.where(F.col("wall_us") > 0)
    t = job_access_time_totals(phases).join(rec, "job", "inner")
    return t.select("job", F.col("total_duration").alias("access_time"), "wall_us",
                    F.try_divide(F.col("total_duration").cast("double"), F.col("wall_us").cast("double"))
                    .alias("io_ratio"))


def job_time_consistency(phases: DataFrame, jobs: DataFrame) -> DataFrame:
    rec = job_records(jobs).where(F.col("start_time").isNotNull() & F.col("end_time").isNotNull()).select(
        F.col("job_id").alias("job"), F.unix_micros("start_time").alias("_s"), F.unix_micros("end_time").alias("_e"))
    # one job may be listed in a large share of rows: its record is broadcast, the rest shuffled
    rows = split_hot_join(active_job_rows(phases, "start_us", "end_us"), rec, "job")
    out = rows.groupBy("job").agg(
        F.count("*").alias("phases"),
        F.count_if(F.coalesce((F.col("start_us") < F.col("_s")) | (F.col("end_us") > F.col("_e")), F.lit(False)))
        .alias("outside"))
    return out.where(F.col("outside") >= 1)


def orphan_job_ids(phases: DataFrame, jobs: DataFrame) -> DataFrame:
    per_job = active_job_rows(phases, "duration").groupBy("job").agg(
        F.count("*").alias("phases"), exact_sum("duration").alias("time"))
    known = jobs.select(F.col("job_id").alias("job")).distinct().withColumn("_known", F.lit(True))
    # an anti join would be moved below the sums, where it sorts a row for each phase and job
    return per_job.join(known, "job", "left").where(F.col("_known").isNull()).drop("_known")


def jobs_without_phases(phases: DataFrame, jobs: DataFrame) -> DataFrame:
    seen = active_job_rows(phases).select(F.col("job").alias("job_id")).distinct()
    rec = job_records(jobs).select("job_id", "queue", "nodes", "start_time", "end_time")
    return rec.join(seen, "job_id", "left_anti")


_ACTIVE_JOBS = f"""
SELECT DISTINCT start_us, end_us, duration, patterns, npatterns, jobs, njobs, days, ndays, rid, job FROM (
  SELECT *, unnest(list_distinct(jobs)) AS job FROM (
    SELECT *, row_number() OVER () AS rid FROM io_phases WHERE {_S.ACTIVE}))
WHERE job IS NOT NULL"""

JOB_ACTIVITY_WINDOW_SQL = f"""
SELECT job, min(start_us) AS first_start_us, max(end_us) AS last_end_us, count(*) AS phases
FROM ({_ACTIVE_JOBS}) GROUP BY job"""

JOB_TIME_SHARES_SQL = f"""
WITH t AS ({_JOB_TOTALS}),
a AS (SELECT CAST(coalesce(sum(duration), 0) AS BIGINT) AS tot FROM io_phases WHERE {_S.ACTIVE}),
r AS (SELECT job, total_duration, row_number() OVER (ORDER BY total_duration DESC, job) AS rank,
             sum(total_duration) OVER (ORDER BY total_duration DESC, job ROWS UNBOUNDED PRECEDING) AS run FROM t)
SELECT job, total_duration, CAST(rank AS BIGINT) AS rank,
  CASE WHEN tot <> 0 THEN CAST(total_duration AS DOUBLE) / CAST(tot AS DOUBLE) * 100 END AS pct,
  CASE WHEN tot <> 0 THEN CAST(run AS DOUBLE) / CAST(tot AS DOUBLE) * 100 END AS cum_pct
FROM r, a"""

JOB_PHASE_PROFILE_SQL = _S.profile_sql(
    f"SELECT unnest(jobs) AS g, duration AS x FROM io_phases WHERE {_S.ACTIVE}", group="job", group_type="BIGINT")

_RECORDS = "SELECT DISTINCT * FROM hpc_jobs"

PROJECT_ACCESS_TIME_SQL = f"""
WITH t AS ({_JOB_TOTALS}), r AS ({_RECORDS})
SELECT lower(trim(r.project)) AS project, count(t.job) AS jobs, CAST(coalesce(sum(t.total_duration), 0) AS BIGINT)
  AS access_time
FROM t LEFT JOIN r ON r.job_id = t.job GROUP BY 1"""

USER_ACCESS_TIME_SQL = f"""
WITH t AS ({_JOB_TOTALS}), r AS ({_RECORDS})
SELECT lower(r.user_name) AS user_name, count(t.job) AS jobs,
  CAST(coalesce(sum(t.total_duration), 0) AS BIGINT) AS access_time
FROM t LEFT JOIN r ON r.job_id = t.job GROUP BY 1"""

QUEUE_ACCESS_TIME_SQL = f"""
WITH t AS ({_JOB_TOTALS}), r AS ({_RECORDS})
SELECT r.queue, count(t.job) AS jobs, CAST(coalesce(sum(t.total_duration), 0) AS BIGINT) AS access_time,
  CAST(coalesce(sum(t.total_duration * r.nodes), 0) AS BIGINT) AS node_time
FROM t LEFT JOIN r ON r.job_id = t.job GROUP BY 1"""

JOB_IO_INTENSITY_SQL = f"""
WITH t AS ({_JOB_TOTALS}),
r AS (SELECT job_id, epoch_us(end_time) - epoch_us(start_time) AS wall_us FROM ({_RECORDS})
      WHERE start_time IS NOT NULL AND end_time IS NOT NULL AND end_time > start_time)
SELECT t.job, t.total_duration AS access_time, r.wall_us,
  CAST(t.total_duration AS DOUBLE) / CAST(r.wall_us AS DOUBLE) AS io_ratio
FROM t JOIN r ON r.job_id = t.job"""

JOB_TIME_CONSISTENCY_SQL = f"""
WITH r AS (SELECT job_id, epoch_us(start_time) AS s, epoch_us(end_time) AS e FROM ({_RECORDS})
           WHERE start_time IS NOT NULL AND end_time IS NOT NULL),
x AS (SELECT a.job, count(*) AS phases, count(*) FILTER (WHERE a.start_us < r.s OR a.end_us > r.e) AS outside
      FROM ({_ACTIVE_JOBS}) a JOIN r ON r.job_id = a.job GROUP BY a.job)
SELECT * FROM x WHERE outside >= 1"""

ORPHAN_JOB_IDS_SQL = f"""
SELECT job, count(*) AS phases, CAST(coalesce(sum(duration), 0) AS BIGINT) AS time FROM ({_ACTIVE_JOBS})
WHERE job NOT IN (SELECT job_id FROM hpc_jobs) GROUP BY job"""

JOBS_WITHOUT_PHASES_SQL = f"""
SELECT DISTINCT job_id, queue, nodes, start_time, end_time FROM hpc_jobs
WHERE job_id NOT IN (SELECT job FROM ({_ACTIVE_JOBS}))"""


def job_interference_cores(phases: DataFrame) -> DataFrame:
    """How tightly each job belongs to a group of jobs that keep meeting on the file system: in such a
    group, every job has at least ``core`` active phases with another job of the group."""
    cores = core_numbers(phases.where(P.is_active()), "jobs")
    return cores.select(F.col("member").alias("job"), "meetings", "core")


def job_io_bursts(phases: DataFrame, gap_us: int = 60_000_000, chunk_us: int = 3_600_000_000) -> DataFrame:
    """Per job, I/O bursts: runs of its active rows (start order) with quiet gaps of at most
    ``gap_us`` after the latest end so far. ``chunk_us`` sets the time chunks of the scan."""
    from phaselens.operators.sessions import session_totals

    rows = active_job_rows(phases, "start_us", "end_us", "duration")
    s = session_totals(rows, "job", "start_us", "end_us", gap_us, chunk_us, "duration")
    return s.select("job", F.col("start_us").alias("burst_start_us"), F.col("end_us").alias("burst_end_us"),
                    F.col("rows").alias("phases"), F.col("duration").alias("busy_time"))


def job_interference_components(phases: DataFrame, max_jobs: int = 8) -> DataFrame:
    """Jobs linked through small active phases (2..max_jobs distinct jobs) grouped into
    connected components labelled by their smallest job id. Each linking phase contributes a
    star from its smallest job to the others, not every pair of its jobs."""
    from phaselens.operators.components import connected_components

    active = phases.where(P.is_active()).select(
        F.array_distinct(F.filter("jobs", lambda j: j.isNotNull())).alias("_jobs"))
    nodes = active.select(F.explode("_jobs").alias("job"))
    linking = active.where((F.size("_jobs") >= 2) & (F.size("_jobs") <= max_jobs))
    edges = linking.select(F.array_min("_jobs").alias("src"), F.explode("_jobs").alias("dst"))
    return connected_components(nodes, edges, node="job")


def io_intensity_profile_by_queue(phases: DataFrame, jobs: DataFrame) -> DataFrame:
    """Per batch queue, the exact distribution of its jobs' I/O intensity (access time per
    microsecond of run time, in parts per million so the profile stays integral)."""
    ratios = job_io_intensity(phases, jobs).select(
        "job", F.floor(F.col("io_ratio") * F.lit(1_000_000.0)).cast("long").alias("io_ppm"))
    queues = job_records(jobs).select(F.col("job_id").alias("job"), "queue")
    return profile(ratios.join(queues, "job"), "io_ppm", by=["queue"])


IO_INTENSITY_PROFILE_BY_QUEUE_SQL = _S.profile_sql(f"""
SELECT r.queue AS g, CAST(floor(i.io_ratio * 1000000.0) AS BIGINT) AS x
FROM ({JOB_IO_INTENSITY_SQL}) i JOIN ({_RECORDS}) r ON r.job_id = i.job""", group="queue", group_type="VARCHAR")


def job_concurrency_profile(phases: DataFrame, chunk_us: int = 60_000_000) -> DataFrame:
    """How long the file system had exactly ``jobs`` distinct jobs active at once, from the
    first active phase to the last, with each level's share of that span. A job's active
    phases are first merged into disjoint intervals, so overlapping phases of one job count
    once."""
    from phaselens.operators.sessions import session_totals
    from phaselens.operators.sweep import open_count_durations

    rows = active_job_rows(phases, "start_us", "end_us")
    merged = session_totals(rows, "job", "start_us", "end_us", 0, 3_600_000_000)
    levels = open_count_durations(merged, "start_us", "end_us", chunk_us)
    span = levels.agg(F.sum("time")).scalar()
    return levels.select(F.col("level").alias("jobs"), F.col("time").alias("time_us"),
                         pct(F.col("time"), span).alias("pct"))
