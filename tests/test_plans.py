"""Plan properties: native expressions only, no cartesian products, pruned scans, and top-k
limited before the shuffle."""

import pytest

from phaselens.plans import daily as D
from phaselens.plans import jobs as J
from phaselens.plans import patterns as PT
from phaselens.plans import questions as Q
from phaselens.sources.tables import read_jobs, read_phases
from tests.conftest import sf_dir

PLANS = {
    "active_duration_profile": lambda ph, jb: Q.active_duration_profile(ph),
    "job_access_time_profile": lambda ph, jb: Q.job_access_time_profile(ph),
    "pattern_time_shares": lambda ph, jb: Q.pattern_time_shares(ph),
    "top_pattern_shares": lambda ph, jb: Q.top_pattern_shares(ph),
    "top_jobs_by_access_time": lambda ph, jb: Q.top_jobs_by_access_time(ph),
    "top_jobs_per_pattern": lambda ph, jb: PT.top_jobs_per_pattern(ph),
    "pattern_pair_time": lambda ph, jb: PT.pattern_pair_time(ph),
    "job_time_shares": lambda ph, jb: J.job_time_shares(ph),
    "job_time_consistency": lambda ph, jb: J.job_time_consistency(ph, jb),
    "daily_activity": lambda ph, jb: D.daily_activity(ph),
    "job_io_bursts": lambda ph, jb: J.job_io_bursts(ph),
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(PLANS))
def test_plan_is_native_and_join_safe(spark, name):
    d = sf_dir("sf0.001")
    plan = _plan(PLANS[name](read_phases(spark, d), read_jobs(spark, d)))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plans {bad}"


def test_scans_read_only_needed_columns(spark):
    plan = _plan(Q.total_idle_time(read_phases(spark, sf_dir("sf0.001"))))
    assert "ReadSchema: struct<duration:bigint,patterns:array<int>>" in plan


def test_pattern_shares_read_the_table_once(spark):
    assert _plan(Q.pattern_time_shares(read_phases(spark, sf_dir("sf0.001")))).count("FileScan") == 1


def test_top_k_is_limited_before_the_shuffle(spark):
    ph = read_phases(spark, sf_dir("sf0.001"))
    assert "TakeOrderedAndProject" in _plan(Q.top_jobs_by_access_time(ph))
    assert "WindowGroupLimit" in _plan(PT.top_jobs_per_pattern(ph))
