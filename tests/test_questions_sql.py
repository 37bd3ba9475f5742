"""The eleven reports against their DuckDB expected-result SQL on the sample tables."""

import pytest

from phaselens import runs
from phaselens.plans import questions as Q
from tests.conftest import assert_same_rows, duck, rows_of_spark, rows_of_sql, sf_dir

CASES = [
    ("active_duration_profile", Q.ACTIVE_DURATION_PROFILE_SQL),
    ("active_duration_histogram", Q.ACTIVE_DURATION_HISTOGRAM_SQL),
    ("idle_duration_profile", Q.IDLE_DURATION_PROFILE_SQL),
    ("idle_duration_histogram", Q.IDLE_DURATION_HISTOGRAM_SQL),
    ("solo_pattern_duration_profile", Q.SOLO_PATTERN_DURATION_PROFILE_SQL),
    ("solo_pattern_duration_histogram", Q.SOLO_PATTERN_DURATION_HISTOGRAM_SQL),
    ("patterns_per_phase_profile", Q.PATTERNS_PER_PHASE_PROFILE_SQL),
    ("patterns_per_phase_histogram", Q.PATTERNS_PER_PHASE_HISTOGRAM_SQL),
    ("jobs_per_phase_profile", Q.JOBS_PER_PHASE_PROFILE_SQL),
    ("jobs_per_phase_histogram", Q.JOBS_PER_PHASE_HISTOGRAM_SQL),
    ("job_access_time_totals", Q.JOB_ACCESS_TIME_TOTALS_SQL),
    ("job_access_time_profile", Q.JOB_ACCESS_TIME_PROFILE_SQL),
    ("job_access_time_histogram", Q.JOB_ACCESS_TIME_HISTOGRAM_SQL),
    ("top_jobs_by_access_time", Q.TOP_JOBS_BY_ACCESS_TIME_SQL),
    ("total_idle_time", Q.TOTAL_IDLE_TIME_SQL),
    ("pattern_time_shares", Q.PATTERN_TIME_SHARES_SQL),
    ("top_pattern_shares", Q.TOP_PATTERN_SHARES_SQL),
    ("phases_with_all_patterns", Q.PHASES_WITH_ALL_PATTERNS_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, name, sql, sf):
    d = sf_dir(sf)
    got = rows_of_spark(getattr(runs, name)(spark, d))
    want = rows_of_sql(duck(d), sql)
    assert_same_rows(got, want)
