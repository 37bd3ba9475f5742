"""Groups too large to be ordered in one task give the same results as small ones, and small ones cost one shuffle. Tasks hold few rows of long logs."""

import pytest

from phaselens.operators import skew
from phaselens.operators.distribution import profile
from phaselens.plans import jobs as J
from phaselens.plans import patterns as PT
from phaselens.plans.quality import phase_log_dedup
from phaselens.sources.tables import PHASE_SCHEMA, read_phases
from tests.conftest import assert_same_rows, duck, rows_of_spark, rows_of_sql, sf_dir

QUERIES = {
    "job_phase_profile": (J.job_phase_profile, J.JOB_PHASE_PROFILE_SQL),
    "job_io_bursts": (J.job_io_bursts, None),
    "job_phase_sequences": (PT.job_phase_sequences, PT.JOB_PHASE_SEQUENCES_SQL),
    "job_phase_sequences in short chunks": (lambda phases: PT.job_phase_sequences(phases, chunk_us=1_000_000), PT.JOB_PHASE_SEQUENCES_SQL),
}


@pytest.mark.parametrize("most", [1, 50])
@pytest.mark.parametrize("name", QUERIES)
def test_results_do_not_depend_on_the_size_of_groups(spark, monkeypatch, name, most):
    run, sql = QUERIES[name]
    phases = read_phases(spark, sf_dir("sf0.001"))
    want = rows_of_sql(duck(sf_dir("sf0.001")), sql) if sql else rows_of_spark(run(phases))
    monkeypatch.setattr(skew, "ORDERED_ROWS", most)
    assert_same_rows(rows_of_spark(run(phases)), want)


def test_groups_with_null_keys_and_values(spark, monkeypatch):
    rows = spark.createDataFrame([(None, 3), (None, 1), (None, None), (1, None), (2, 5)] + [(3, v) for v in range(9)], "g long, v long")
    want = rows_of_spark(profile(rows, "v", ["g"]))
    assert len(want) == 4 and (None, 2, 1, 3, 2.0, 2.0, 3, None) in want
    monkeypatch.setattr(skew, "ORDERED_ROWS", 2)
    assert_same_rows(rows_of_spark(profile(rows, "v", ["g"])), want)


@pytest.mark.parametrize("name", ["job_phase_profile", "job_io_bursts", "job_phase_sequences"])
def test_small_groups_are_shuffled_once(spark, name):
    plan = QUERIES[name][0](read_phases(spark, sf_dir("sf0.001")))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def _phases(spark, rows):
    return spark.createDataFrame([(i, i + 5, 5, [1], 1, jobs, len(jobs), "2020-01-01", 1) for i, jobs in rows], PHASE_SCHEMA)


def test_orphan_jobs_are_summed_before_they_meet_the_records(spark):
    records = spark.range(1, 4, 2).withColumnRenamed("id", "job_id")
    found = J.orphan_job_ids(_phases(spark, [(0, [1, 2]), (10, [2, 2, 3]), (20, [4])]), records)
    assert sorted(map(tuple, found.collect())) == [(2, 2, 10), (4, 1, 5)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("sum(duration")


def test_phases_are_dealt_out_before_copies_are_counted(spark):
    found = phase_log_dedup(_phases(spark, [(0, [1, 2]), (0, [1, 2]), (0, [2, 1])]))
    assert sorted((r.jobs, r.copies) for r in found.collect()) == [([1, 2], 2), ([2, 1], 1)]
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert plan.rindex("HashAggregate") < plan.index("REPARTITION_BY_COL")
