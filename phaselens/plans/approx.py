"""Approximate answers for very large logs: quantiles within a rank error (Spark's
Greenwald-Khanna based ``percentile_approx``), distinct counts (HyperLogLog++), and the jobs
present in at least a given share of active phases."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phaselens.functions import predicates as P
from phaselens.functions.columns import utc_day
from phaselens.plans.phase_stats import DEFAULT_PROBABILITIES
from phaselens.plans.questions import job_access_time_totals

# percentile_approx keeps a summary whose rank error is at most n / ACCURACY.
ACCURACY = 10_000
# Relative standard deviation of the HyperLogLog++ sketches.
DISTINCT_RSD = 0.005


def _quantile_rows(df: DataFrame, value: str, probabilities: Sequence[float], out: str) -> DataFrame:
    probs = [float(p) for p in probabilities]
    for p in probs:
        if not 0.0 < p <= 1.0:
            raise ValueError(f"probability {p} is outside (0, 1]")
    est = df.agg(F.percentile_approx(F.col(value), probs, ACCURACY).alias("_q"))
    entries = F.array(*[F.struct(F.lit(p).alias("p"), F.get(F.col("_q"), i).cast("long").alias(out))
                        for i, p in enumerate(probs)])
    return est.select(F.inline(entries))


def approx_duration_quantiles(phases: DataFrame, probabilities: Sequence[float] = DEFAULT_PROBABILITIES) -> DataFrame:
    return _quantile_rows(phases.where(P.is_active()), "duration", probabilities, "duration")


def approx_job_time_quantiles(phases: DataFrame, probabilities: Sequence[float] = DEFAULT_PROBABILITIES) -> DataFrame:
    return _quantile_rows(job_access_time_totals(phases), "total_duration", probabilities, "total_duration")


def _active_jobs(phases: DataFrame, *carry: Column) -> DataFrame:
    return phases.where(P.is_active()).select(*carry, F.explode_outer("jobs").alias("job"))


def approx_distinct_jobs(phases: DataFrame) -> DataFrame:
    return _active_jobs(phases).agg(F.approx_count_distinct("job", DISTINCT_RSD).alias("distinct_jobs"))


def approx_distinct_jobs_by_day(phases: DataFrame) -> DataFrame:
    rows = _active_jobs(phases, utc_day("start_us").alias("day"))
    return rows.groupBy("day").agg(F.approx_count_distinct("job", DISTINCT_RSD).alias("distinct_jobs"))


def frequent_jobs(phases: DataFrame, share: float = 0.01) -> DataFrame:
    """Jobs listed in at least ``share`` of the active rows, with their row counts.

    Counts are exact: a partial-then-final hash aggregation holds one counter per job and task
    and spills when needed, so memory per task stays bounded while the answer meets any error
    bound. The threshold is applied through a scalar subquery over the active-row count.
    """
    active = phases.where(P.is_active())
    rows = active.select(F.explode(F.array_distinct("jobs")).alias("job")).where(F.col("job").isNotNull())
    counts = rows.groupBy("job").agg(F.count("*").alias("phases"))
    threshold = active.agg(F.count("*") * F.lit(float(share))).scalar()
    return counts.where(F.col("phases") >= threshold)


# A KLL sketch of this size misses a rank by more than 0.5% of the values once in far more than a million times.
DAY_SKETCH_SIZE = 2048


def daily_duration_summaries(phases: DataFrame) -> DataFrame:
    """One small row per UTC day on which phases start: ``day, phases, sketch``. ``phases`` counts its
    active phases with a duration, and ``sketch`` holds some tens of kilobytes about these durations,
    however many there are. Summaries of different days or deliveries can be stored side by side."""
    value = F.when(P.is_active(), F.col("duration"))
    return phases.groupBy(utc_day("start_us").alias("day")).agg(F.count(value).alias("phases"), F.kll_sketch_agg_bigint(value, DAY_SKETCH_SIZE).alias("sketch"))


def summarised_months(summaries: DataFrame) -> DataFrame:
    """``first_day, last_day`` of every calendar month that has a summary."""
    return summaries.where("day is not null").select(F.trunc("day", "month").alias("first_day"), F.last_day("day").alias("last_day")).distinct()


def duration_quantiles_by_period(summaries: DataFrame, periods: DataFrame | None = None,
                                 probabilities: Sequence[float] = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)) -> DataFrame:
    """Quantiles of active-phase durations for each of ``periods`` (``first_day, last_day``, both included;
    by default all months), from stored daily summaries alone. The rank error is below 1%."""
    if not all(0.0 < p <= 1.0 for p in probabilities):
        raise ValueError("probabilities must be in (0, 1]")
    asked = (summarised_months(summaries) if periods is None else periods).select("first_day", "last_day").distinct()
    within = asked.join(summaries, F.col("day").between(F.col("first_day"), F.col("last_day")), "left")
    merged = within.groupBy("first_day", "last_day").agg(F.coalesce(F.sum("phases"), F.lit(0)).alias("phases"),
                                                         F.kll_merge_agg_bigint(F.when(F.col("phases") > 0, F.col("sketch"))).alias("_sketch"))
    asked_p = F.lit(sorted({float(p) for p in probabilities}))
    found = F.when(F.col("phases") > 0, F.kll_sketch_get_quantile_bigint("_sketch", asked_p))
    rows = merged.select("first_day", "last_day", "phases", found.alias("_found"), F.posexplode(asked_p).alias("_at", "p"))
    return rows.select("first_day", "last_day", "p", "phases", F.get("_found", F.col("_at")).alias("duration"))
