"""Analyses by day and hour. A phase belongs wholly to the UTC calendar day on which it starts; only
the utilisation timeline divides phases among the hours that they cover."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phaselens.functions import predicates as P
from phaselens.functions.columns import MICROS_PER_HOUR, pct, utc_day
from phaselens.operators.attribution import exact_sum
from phaselens.operators.distribution import profile
from phaselens.operators.sweep import open_count_segments
from phaselens.plans import sqltext as _S


def day_job_sums(phases: DataFrame) -> DataFrame:
    """Per (day, job): phase figures on the rows with ``job`` NULL, one row per distinct job of
    the day's active rows. Each phase emits one entry for itself and one per distinct job it
    lists when active; only operations that a streaming query supports are used."""
    active = P.is_active()
    job_entries = F.when(active, F.array_distinct(F.filter(F.col("jobs"), lambda j: j.isNotNull())))
    entries = F.concat(F.array(F.lit(None).cast("long")), F.coalesce(job_entries, F.array().cast("array<bigint>")))
    rows = phases.select(utc_day("start_us").alias("day"), active.alias("_active"), P.is_idle().alias("_idle"),
                         "duration", F.posexplode(entries).alias("_pos", "job"))
    first = F.col("_pos") == 0
    return rows.groupBy("day", "job").agg(
        F.count_if(first).alias("phases"),
        F.count_if(first & F.col("_active")).alias("active_phases"),
        F.count_if(first & F.col("_idle")).alias("idle_phases"),
        exact_sum(F.when(first & F.col("_active"), F.col("duration"))).alias("active_time"),
        exact_sum(F.when(first & F.col("_idle"), F.col("duration"))).alias("idle_time"),
    )


def daily_from_sums(sums: DataFrame) -> DataFrame:
    return sums.groupBy("day").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("phases", "active_phases", "idle_phases", "active_time",
                                                   "idle_time")],
        F.count("job").alias("distinct_jobs"),
    )


def daily_activity(phases: DataFrame) -> DataFrame:
    """Per day: rows, active and idle rows and time, and distinct jobs of the active rows.
    Distinct jobs come from the (day, job) aggregation, so no task holds a day's job set."""
    return daily_from_sums(day_job_sums(phases))


def duration_profile_by_day(phases: DataFrame) -> DataFrame:
    rows = phases.where(P.is_active()).select(utc_day("start_us").alias("day"), "duration")
    return profile(rows, "duration", by=["day"])


_DAY = "CAST(make_timestamp(start_us) AS DATE)"

DAILY_ACTIVITY_SQL = f"""
WITH d AS (SELECT {_DAY} AS day, count(*) AS phases,
  count(*) FILTER (WHERE {_S.ACTIVE}) AS active_phases, count(*) FILTER (WHERE {_S.IDLE}) AS idle_phases,
  CAST(coalesce(sum(duration) FILTER (WHERE {_S.ACTIVE}), 0) AS BIGINT) AS active_time,
  CAST(coalesce(sum(duration) FILTER (WHERE {_S.IDLE}), 0) AS BIGINT) AS idle_time
  FROM io_phases GROUP BY 1),
j AS (SELECT day, count(DISTINCT job) AS distinct_jobs FROM (
  SELECT {_DAY} AS day, unnest(jobs) AS job FROM io_phases WHERE {_S.ACTIVE}) GROUP BY day)
SELECT d.*, coalesce(j.distinct_jobs, 0) AS distinct_jobs FROM d LEFT JOIN j ON j.day = d.day"""

DURATION_PROFILE_BY_DAY_SQL = _S.profile_sql(
    f"SELECT {_DAY} AS g, duration AS x FROM io_phases WHERE {_S.ACTIVE}", group="day", group_type="DATE")


def hourly_activity(phases: DataFrame) -> DataFrame:
    """Per UTC hour of day of the phase start (0..23): rows, active rows, and active and idle
    time, to show the daily cycle of file-system load. Hours without rows are absent."""
    from phaselens.functions.columns import utc_hour

    return phases.groupBy(utc_hour("start_us").alias("hour")).agg(
        F.count("*").alias("phases"), F.count_if(F.coalesce(P.is_active(), F.lit(False))).alias("active_phases"),
        exact_sum(F.when(P.is_active(), F.col("duration"))).alias("active_time"),
        exact_sum(F.when(P.is_idle(), F.col("duration"))).alias("idle_time"))


HOURLY_ACTIVITY_SQL = f"""
SELECT CAST(((start_us % 86400000000 + 86400000000) % 86400000000) // 3600000000 AS INTEGER) AS hour,
  count(*) AS phases, count(*) FILTER (WHERE {_S.ACTIVE}) AS active_phases,
  CAST(coalesce(sum(duration) FILTER (WHERE {_S.ACTIVE}), 0) AS BIGINT) AS active_time,
  CAST(coalesce(sum(duration) FILTER (WHERE {_S.IDLE}), 0) AS BIGINT) AS idle_time
FROM io_phases GROUP BY 1"""


def _hours(start: Column, end: Column) -> Column:
    """The starts, in epoch microseconds, of the UTC hours that ``[start, end)`` covers in part."""
    first, last = (t - F.pmod(t, F.lit(MICROS_PER_HOUR)) for t in (start, end - 1))
    return F.explode(F.sequence(first, last, F.lit(MICROS_PER_HOUR))).alias("_hour")


def utilisation_timeline(phases: DataFrame, chunk_us: int = 60_000_000) -> DataFrame:
    """Per UTC hour, from the first covered to the last: the time that at least one active phase
    covers, and the distinct jobs of the phases that cover part of it.

    Covered time comes from a sweep over starts and ends in time chunks, so that no task orders a
    whole hour, and jobs from one row per hour and job."""
    active = phases.where(P.is_active() & (F.col("end_us") > F.col("start_us")))
    covered = open_count_segments(active, "start_us", "end_us", chunk_us).where("level > 0")
    end = F.col("t") + F.col("length")
    busy = covered.select(_hours(F.col("t"), end), "t", end.alias("_end")).groupBy("_hour").agg(
        exact_sum(F.least("_end", F.col("_hour") + MICROS_PER_HOUR) - F.greatest("t", "_hour")).alias("busy_us"))
    listed = active.select(_hours(F.col("start_us"), F.col("end_us")), F.array_distinct("jobs").alias("_jobs"))
    present = listed.select("_hour", F.explode("_jobs").alias("job")).where("job is not null").distinct().groupBy("_hour").agg(F.count("*").alias("jobs"))
    every = active.agg(F.min("start_us").alias("_from"), F.max("end_us").alias("_to")).where("_from is not null").select(_hours(F.col("_from"), F.col("_to")))
    rows = every.join(busy, "_hour", "left").join(present, "_hour", "left").fillna(0, ["busy_us", "jobs"])
    return rows.select(F.timestamp_micros("_hour").alias("hour"), "busy_us", pct(F.col("busy_us"), F.lit(MICROS_PER_HOUR)).alias("busy_pct"), "jobs")


UTILISATION_TIMELINE_SQL = f"""
WITH a AS (SELECT start_us, end_us, jobs FROM io_phases WHERE {_S.ACTIVE} AND end_us > start_us),
o AS (SELECT *, max(end_us) OVER (ORDER BY start_us, end_us ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
      FROM (SELECT DISTINCT start_us, end_us FROM a)),
i AS (SELECT *, sum(CASE WHEN start_us <= before THEN 0 ELSE 1 END) OVER (ORDER BY start_us, end_us ROWS UNBOUNDED PRECEDING) AS island FROM o),
u AS (SELECT min(start_us) AS s, max(end_us) AS e FROM i GROUP BY island),
h AS (SELECT unnest(range(min(start_us) // 3600000000, (max(end_us) - 1) // 3600000000 + 1)) * 3600000000 AS h FROM a),
b AS (SELECT h.h, sum(least(u.e, h.h + 3600000000) - greatest(u.s, h.h)) AS busy
      FROM h JOIN u ON u.s < h.h + 3600000000 AND u.e > h.h GROUP BY h.h),
j AS (SELECT h, count(DISTINCT job) AS jobs FROM (
        SELECT unnest(range(start_us // 3600000000, (end_us - 1) // 3600000000 + 1)) * 3600000000 AS h, jobs FROM a) x,
        unnest(x.jobs) AS l(job) GROUP BY h)
SELECT make_timestamp(h.h) AS hour, CAST(coalesce(busy, 0) AS BIGINT) AS busy_us,
  CAST(coalesce(busy, 0) AS DOUBLE) / 3600000000 * 100 AS busy_pct, coalesce(jobs, 0) AS jobs
FROM h LEFT JOIN b ON b.h = h.h LEFT JOIN j ON j.h = h.h"""
