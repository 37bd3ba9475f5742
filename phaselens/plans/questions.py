"""The eleven phase-log reports: duration, pattern-count and job-count distributions, time per
job, idle time, pattern time shares, and the search for phases holding a set of patterns.

Each report is one lazy plan over the phase table. Distributions use the exact two-pass rank
selection of ``operators.distribution``; per-pattern figures for all 22 patterns come from a
single explode-and-aggregate instead of one scan per pattern.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from phaselens.functions import predicates as P
from phaselens.functions.columns import (DURATION_EDGES, JOB_COUNT_EDGES, PATTERN_COUNT_EDGES, PATTERN_IDS,
                                         pct)
from phaselens.operators.attribution import exact_sum, member_totals
from phaselens.operators.distribution import histogram, profile
from phaselens.operators.ranking import top_k, top_k_with_ties
from phaselens.plans import sqltext as _S


def _duration_report(phases: DataFrame, predicate) -> DataFrame:
    return profile(phases, "duration", matching=predicate)


def active_duration_profile(phases: DataFrame) -> DataFrame:
    """Question 1a: active phases out of all, and the distribution of their durations."""
    return _duration_report(phases, P.is_active())


def active_duration_histogram(phases: DataFrame) -> DataFrame:
    return histogram(phases.where(P.is_active()), "duration", DURATION_EDGES)


def idle_duration_profile(phases: DataFrame) -> DataFrame:
    """Question 1b: idle phases out of all, and the distribution of their durations."""
    return _duration_report(phases, P.is_idle())


def idle_duration_histogram(phases: DataFrame) -> DataFrame:
    return histogram(phases.where(P.is_idle()), "duration", DURATION_EDGES)


def solo_phases(phases: DataFrame) -> DataFrame:
    """Phases with stored count 1 and a one-element list, keyed by that element; an idle [-1]
    row with count 1 gives pattern -1."""
    return phases.where(P.single_pattern() & (F.size("patterns") == 1)).select(
        F.get(F.col("patterns"), 0).alias("pattern"), "duration"
    )


def solo_pattern_duration_profile(phases: DataFrame) -> DataFrame:
    """Question 1c: per pattern, the durations of the phases where it is the only pattern."""
    return profile(solo_phases(phases), "duration", by=["pattern"])


def solo_pattern_duration_histogram(phases: DataFrame) -> DataFrame:
    return histogram(solo_phases(phases), "duration", DURATION_EDGES, by=["pattern"])


def patterns_per_phase_profile(phases: DataFrame) -> DataFrame:
    """Question 2: the stored pattern count of active phases."""
    return profile(phases.where(P.is_active()), "npatterns")


def patterns_per_phase_histogram(phases: DataFrame) -> DataFrame:
    return histogram(phases.where(P.is_active()), "npatterns", PATTERN_COUNT_EDGES)


def jobs_per_phase_profile(phases: DataFrame) -> DataFrame:
    """Question 3: the stored job count of active phases."""
    return profile(phases.where(P.is_active()), "njobs")


def jobs_per_phase_histogram(phases: DataFrame) -> DataFrame:
    return histogram(phases.where(P.is_active()), "njobs", JOB_COUNT_EDGES)


def job_access_time_totals(phases: DataFrame) -> DataFrame:
    """Per job, the full duration of every active phase listing it, once per occurrence."""
    return member_totals(phases.where(P.is_active()), "jobs", "duration", "job", "total_duration")


def job_access_time_profile(phases: DataFrame) -> DataFrame:
    """Question 4a: distribution of total access time per job."""
    return profile(job_access_time_totals(phases), "total_duration")


def job_access_time_histogram(phases: DataFrame) -> DataFrame:
    return histogram(job_access_time_totals(phases), "total_duration", DURATION_EDGES)


def top_jobs_by_access_time(phases: DataFrame, k: int = 10) -> DataFrame:
    """Question 4b: the k jobs with the most access time, equal totals by lower job id."""
    best = top_k(job_access_time_totals(phases), "total_duration", "job", k)
    return best.select("rank", "job", "total_duration")


def total_idle_time(phases: DataFrame) -> DataFrame:
    """Question 5: exact sum of idle durations."""
    return phases.where(P.is_idle()).agg(exact_sum("duration").alias("total_duration"))


def pattern_time_sums(phases: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per group of ``by``: alone and concurrent time of each pattern id, plus one row with
    ``total`` true holding the group's active time. One generator emits, for each active row,
    one entry per distinct pattern and one entry for the row itself, so a single aggregation
    yields every figure. Uses only operations that a streaming query supports."""
    by = list(by)
    entry = T.StructType([T.StructField("total", T.BooleanType()), T.StructField("pattern", T.IntegerType())])
    per_pattern = F.transform(
        F.array_distinct(F.col("patterns")),
        lambda p: F.struct(F.lit(False).alias("total"), p.alias("pattern")),
    )
    entries = F.concat(per_pattern, F.array(F.struct(F.lit(True).alias("total"),
                                                      F.lit(None).cast("int").alias("pattern"))))
    active = phases.where(P.is_active())
    rows = active.select(*by, F.size("patterns").alias("_len"), "duration",
                         F.inline(entries.cast(T.ArrayType(entry))))
    return rows.groupBy(*by, "total", "pattern").agg(
        exact_sum(F.when(F.col("_len") == 1, F.col("duration"))).alias("alone_time"),
        exact_sum(F.when(F.col("_len") > 1, F.col("duration"))).alias("concurrent_time"),
        exact_sum("duration").alias("_time"),
    )


def pattern_time_from_sums(sums: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Completes ``pattern_time_sums`` into 22 rows per group with the group's active time. Without
    ``by`` there are always 22 rows. A group holds at most 22 sums, so they fit one map."""
    by = list(by)
    known = F.when(~F.col("total") & F.col("pattern").isin(PATTERN_IDS), F.struct("pattern", F.struct("alone_time", "concurrent_time")))
    groups = sums.groupBy(*by).agg(F.coalesce(F.max(F.when(F.col("total"), F.col("_time"))), F.lit(0)).alias("active_time"),
                                   F.map_from_entries(F.collect_list(known)).alias("_sums"))
    grid = groups.select(*by, "active_time", "_sums", F.explode(F.lit(list(PATTERN_IDS))).alias("pattern"))
    own = F.col("_sums")[F.col("pattern")]
    return grid.select(*by, "pattern", F.coalesce(own["alone_time"], F.lit(0)).cast("long").alias("alone_time"),
                       F.coalesce(own["concurrent_time"], F.lit(0)).cast("long").alias("concurrent_time"), F.col("active_time").cast("long"))


def pattern_time_by_group(phases: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Alone and concurrent time of each pattern 0..21 and the active time, per group of ``by``;
    the 22 patterns are completed per group with zeros."""
    return pattern_time_from_sums(pattern_time_sums(phases, by), by)


def pattern_time_shares(phases: DataFrame) -> DataFrame:
    """Question 6a: 22 rows, each pattern's alone and concurrent share of active time."""
    return pattern_shares_from_sums(pattern_time_sums(phases))


def pattern_shares_from_sums(sums: DataFrame) -> DataFrame:
    """The 22 rows of question 6a from the sums of ``pattern_time_sums``."""
    t = pattern_time_from_sums(sums)
    return t.select(
        F.col("pattern").cast("int").alias("pattern"), "alone_time", "concurrent_time", "active_time",
        pct(F.col("alone_time"), F.col("active_time")).alias("alone_pct"),
        pct(F.col("concurrent_time"), F.col("active_time")).alias("concurrent_pct"),
    )


def top_pattern_shares(phases: DataFrame, k: int = 10) -> DataFrame:
    """Question 6b: the k best combined shares, patterns of equal score merged into one row."""
    t = pattern_time_shares(phases).withColumn("score", F.col("alone_time") + F.col("concurrent_time"))
    # active_time is the same on every row; grouping by it carries it through the merge
    ranked = top_k_with_ties(t.select("pattern", "score", "active_time"), "score", "pattern", k,
                             group=["active_time"], members="_ids")
    return ranked.select(
        "rank", F.array_join(F.col("_ids"), ",").alias("patterns"),
        pct(F.col("score"), F.col("active_time")).alias("total_pct"), "is_tie",
    )


def phases_with_all_patterns(phases: DataFrame, targets: Sequence[int] = (1, 2, 3, 4)) -> DataFrame:
    """Question 7: every phase whose pattern list holds all targets; no idle filter."""
    return phases.where(P.has_all_patterns(targets))


def export_folder_name(targets: Sequence[int]) -> str:
    return "phases_with_patterns_" + "_".join(str(int(t)) for t in targets)


def write_matching_phases(spark: SparkSession, phases: DataFrame, folder: str,
                          targets: Sequence[int] = (1, 2, 3, 4)) -> str:
    """Export the phases of question 7 in the raw line format into ``folder``/<named after targets>."""
    from phaselens.sources.sinks import write_phase_text

    path = f"{folder.rstrip('/')}/{export_folder_name(targets)}"
    write_phase_text(phases_with_all_patterns(phases, targets), path)
    return path


# ---- Expected-result SQL (DuckDB) stating what each report returns ----

_JOB_TOTALS = f"""
SELECT job, CAST(coalesce(sum(duration), 0) AS BIGINT) AS total_duration
FROM (SELECT unnest(jobs) AS job, duration FROM io_phases WHERE {_S.ACTIVE}) WHERE job IS NOT NULL GROUP BY job"""

ACTIVE_DURATION_PROFILE_SQL = _S.counts_and(
    _S.profile_sql(f"SELECT duration AS x FROM io_phases WHERE {_S.ACTIVE}"), _S.ACTIVE)
ACTIVE_DURATION_HISTOGRAM_SQL = _S.histogram_sql(
    f"SELECT duration AS x FROM io_phases WHERE {_S.ACTIVE}", DURATION_EDGES)
IDLE_DURATION_PROFILE_SQL = _S.counts_and(
    _S.profile_sql(f"SELECT duration AS x FROM io_phases WHERE {_S.IDLE}"), _S.IDLE)
IDLE_DURATION_HISTOGRAM_SQL = _S.histogram_sql(
    f"SELECT duration AS x FROM io_phases WHERE {_S.IDLE}", DURATION_EDGES)
_SOLO = "SELECT patterns[1] AS g, duration AS x FROM io_phases WHERE npatterns = 1 AND len(patterns) = 1"
SOLO_PATTERN_DURATION_PROFILE_SQL = _S.profile_sql(_SOLO, group="pattern")
SOLO_PATTERN_DURATION_HISTOGRAM_SQL = _S.histogram_sql(_SOLO, DURATION_EDGES, group="pattern")
PATTERNS_PER_PHASE_PROFILE_SQL = _S.profile_sql(f"SELECT npatterns AS x FROM io_phases WHERE {_S.ACTIVE}")
PATTERNS_PER_PHASE_HISTOGRAM_SQL = _S.histogram_sql(
    f"SELECT npatterns AS x FROM io_phases WHERE {_S.ACTIVE}", PATTERN_COUNT_EDGES)
JOBS_PER_PHASE_PROFILE_SQL = _S.profile_sql(f"SELECT njobs AS x FROM io_phases WHERE {_S.ACTIVE}")
JOBS_PER_PHASE_HISTOGRAM_SQL = _S.histogram_sql(
    f"SELECT njobs AS x FROM io_phases WHERE {_S.ACTIVE}", JOB_COUNT_EDGES)
JOB_ACCESS_TIME_TOTALS_SQL = _JOB_TOTALS
JOB_ACCESS_TIME_PROFILE_SQL = _S.profile_sql(f"SELECT total_duration AS x FROM ({_JOB_TOTALS})")
JOB_ACCESS_TIME_HISTOGRAM_SQL = _S.histogram_sql(f"SELECT total_duration AS x FROM ({_JOB_TOTALS})",
                                                 DURATION_EDGES)
TOP_JOBS_BY_ACCESS_TIME_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_duration DESC, job) AS INTEGER) AS rank, job, total_duration
FROM ({_JOB_TOTALS}) ORDER BY total_duration DESC, job LIMIT 10"""
TOTAL_IDLE_TIME_SQL = f"""
SELECT CAST(coalesce(sum(duration), 0) AS BIGINT) AS total_duration FROM io_phases WHERE {_S.IDLE}"""
_SHARES = f"""
WITH a AS (SELECT duration, patterns FROM io_phases WHERE {_S.ACTIVE}),
t AS (SELECT CAST(coalesce(sum(duration), 0) AS BIGINT) AS active_time FROM a),
p AS (SELECT range AS pattern FROM range(22))
SELECT CAST(p.pattern AS INTEGER) AS pattern,
       CAST(coalesce((SELECT sum(duration) FROM a WHERE len(patterns) = 1 AND patterns[1] = p.pattern), 0) AS BIGINT)
         AS alone_time,
       CAST(coalesce((SELECT sum(duration) FROM a WHERE len(patterns) > 1 AND list_contains(patterns, p.pattern)), 0)
         AS BIGINT) AS concurrent_time,
       t.active_time
FROM p, t"""
PATTERN_TIME_SHARES_SQL = f"""
SELECT pattern, alone_time, concurrent_time, active_time,
       CASE WHEN active_time <> 0 THEN CAST(alone_time AS DOUBLE) / CAST(active_time AS DOUBLE) * 100 END AS alone_pct,
       CASE WHEN active_time <> 0 THEN CAST(concurrent_time AS DOUBLE) / CAST(active_time AS DOUBLE) * 100 END
         AS concurrent_pct
FROM ({_SHARES})"""
TOP_PATTERN_SHARES_SQL = f"""
WITH s AS (SELECT alone_time + concurrent_time AS score, active_time, pattern FROM ({_SHARES})),
g AS (SELECT score, max(active_time) AS active_time, list_sort(list(pattern)) AS ids FROM s GROUP BY score),
r AS (SELECT *, dense_rank() OVER (ORDER BY score DESC) AS rk FROM g)
SELECT CAST(rk AS INTEGER) AS rank, array_to_string(ids, ',') AS patterns,
       CASE WHEN active_time <> 0 THEN CAST(score AS DOUBLE) / CAST(active_time AS DOUBLE) * 100 END AS total_pct,
       len(ids) > 1 AS is_tie
FROM r WHERE rk <= 10"""
PHASES_WITH_ALL_PATTERNS_SQL = """
SELECT * FROM io_phases WHERE list_has_all(patterns, [1, 2, 3, 4])"""
