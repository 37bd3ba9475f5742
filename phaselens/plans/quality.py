"""Data-quality checks of a phase log: rule violations, key conflicts, and repeated rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phaselens.functions import predicates as P
from phaselens.sources.tables import PHASE_COLUMNS


def phase_validity_report(phases: DataFrame) -> DataFrame:
    """One row per consistency rule: rows breaking it out of all rows, in a single scan."""
    pats, jobs = F.col("patterns"), F.col("jobs")
    dur = F.col("duration")
    checks = {
        "null_duration": dur.isNull(),
        "negative_duration": dur < 0,
        "duration_mismatch": dur.isNotNull() & (dur != F.col("end_us") - F.col("start_us")),
        "end_before_start": F.col("end_us") < F.col("start_us"),
        "over_last_edge": dur > F.lit(20_000_000_000),
        "npatterns_mismatch": F.col("npatterns") != F.size(pats),
        "njobs_mismatch": ~P.is_idle() & (F.col("njobs") != F.when(jobs.isNull(), 0).otherwise(F.size(jobs))),
        "ndays_mismatch": F.col("days").isNotNull() & F.col("ndays").isNotNull()
        & (F.col("ndays") != F.size(F.split(F.col("days"), ","))),
        "idle_with_patterns": P.is_idle() & F.exists(pats, lambda x: x != -1),
        "unknown_pattern": F.exists(pats, lambda x: (x < -1) | (x > 21)),
        "repeated_pattern": F.size(F.array_distinct(pats)) < F.size(pats),
        "repeated_job": F.size(F.array_distinct(jobs)) < F.size(jobs),
    }
    wide = phases.agg(F.count("*").alias("total"),
                      *[F.count_if(F.coalesce(c, F.lit(False))).alias(k) for k, c in checks.items()])
    entries = F.array(*[F.struct(F.lit(k).alias("check_name"), F.col(k).alias("failing"),
                                 F.col("total").alias("total")) for k in checks])
    return wide.select(F.inline(entries))


def phase_log_dedup(phases: DataFrame) -> DataFrame:
    """One row per distinct phase row (all nine columns, NULLs equal, lists in order), with copies. Most rows have no
    copy, so they are dealt out before they are counted: no task holds all rows of the file part that it reads."""
    return phases.repartition(*PHASE_COLUMNS).groupBy(*PHASE_COLUMNS).agg(F.count("*").alias("copies"))


def phase_key_conflicts(phases: DataFrame) -> DataFrame:
    """(start, end) keys logged with at least two different rows: rows and distinct versions."""
    versions = phase_log_dedup(phases)
    per_key = versions.groupBy("start_us", "end_us").agg(F.sum("copies").cast("long").alias("row_count"),
                                                         F.count("*").alias("versions"))
    return per_key.where(F.col("versions") >= 2)


PHASE_VALIDITY_REPORT_SQL = """
WITH t AS (SELECT count(*) AS total,
  count(*) FILTER (WHERE duration IS NULL) AS null_duration,
  count(*) FILTER (WHERE duration < 0) AS negative_duration,
  count(*) FILTER (WHERE duration IS NOT NULL AND duration <> end_us - start_us) AS duration_mismatch,
  count(*) FILTER (WHERE end_us < start_us) AS end_before_start,
  count(*) FILTER (WHERE duration > 20000000000) AS over_last_edge,
  count(*) FILTER (WHERE npatterns <> len(patterns)) AS npatterns_mismatch,
  count(*) FILTER (WHERE NOT list_contains(patterns, -1) AND njobs <> coalesce(len(jobs), 0)) AS njobs_mismatch,
  count(*) FILTER (WHERE days IS NOT NULL AND ndays IS NOT NULL AND ndays <> len(string_split(days, ',')))
    AS ndays_mismatch,
  count(*) FILTER (WHERE list_contains(patterns, -1) AND len(list_filter(patterns, lambda x: x <> -1)) > 0)
    AS idle_with_patterns,
  count(*) FILTER (WHERE len(list_filter(patterns, lambda x: x < -1 OR x > 21)) > 0) AS unknown_pattern,
  count(*) FILTER (WHERE len(list_distinct(patterns)) < len(patterns)) AS repeated_pattern,
  count(*) FILTER (WHERE len(list_distinct(jobs)) < len(jobs)) AS repeated_job
FROM io_phases)
SELECT 'null_duration' AS check_name, null_duration AS failing, total FROM t UNION ALL
SELECT 'negative_duration', negative_duration, total FROM t UNION ALL
SELECT 'duration_mismatch', duration_mismatch, total FROM t UNION ALL
SELECT 'end_before_start', end_before_start, total FROM t UNION ALL
SELECT 'over_last_edge', over_last_edge, total FROM t UNION ALL
SELECT 'npatterns_mismatch', npatterns_mismatch, total FROM t UNION ALL
SELECT 'njobs_mismatch', njobs_mismatch, total FROM t UNION ALL
SELECT 'ndays_mismatch', ndays_mismatch, total FROM t UNION ALL
SELECT 'idle_with_patterns', idle_with_patterns, total FROM t UNION ALL
SELECT 'unknown_pattern', unknown_pattern, total FROM t UNION ALL
SELECT 'repeated_pattern', repeated_pattern, total FROM t UNION ALL
SELECT 'repeated_job', repeated_job, total FROM t"""

PHASE_LOG_DEDUP_SQL = """
SELECT start_us, end_us, duration, patterns, npatterns, jobs, njobs, days, ndays, count(*) AS copies
FROM io_phases GROUP BY ALL"""

PHASE_KEY_CONFLICTS_SQL = f"""
WITH v AS ({PHASE_LOG_DEDUP_SQL})
SELECT start_us, end_us, CAST(sum(copies) AS BIGINT) AS row_count, count(*) AS versions FROM v
GROUP BY start_us, end_us HAVING count(*) >= 2"""


def coverage_gap_profile(phases: DataFrame, chunk_us: int = 60_000_000) -> DataFrame:
    """Whether the log tiles its period: the gaps in which no phase (active or idle) is open,
    between the first start and the last end. One row: the profile of the gap lengths
    (``n`` gaps, min, max, mean, median, quartiles), the total gap time and the covered time."""
    from phaselens.operators.attribution import exact_sum
    from phaselens.operators.distribution import profile
    from phaselens.operators.sweep import open_count_segments
    from phaselens.plans.common import merge_single_rows

    seg = open_count_segments(phases, "start_us", "end_us", chunk_us)
    gaps = seg.where(F.col("level") == 0)
    totals = seg.agg(exact_sum(F.when(F.col("level") == 0, F.col("length"))).alias("gap_time"),
                     exact_sum(F.when(F.col("level") > 0, F.col("length"))).alias("covered_time"))
    return merge_single_rows(profile(gaps, "length"), totals)
