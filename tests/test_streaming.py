"""Streaming results equal the batch answers, also after a restart on the same checkpoint."""

import pytest
from pyspark.sql import functions as F

from phaselens import runs
from phaselens.plans import questions as Q
from phaselens.plans.jobs import job_io_bursts
from phaselens.sources.tables import PHASE_SCHEMA, read_phases
from phaselens.streaming import jobs as ST
from tests.conftest import assert_same_rows, rows_of_spark, sf_dir

CASES = [
    ("streaming_idle_time", "total_idle_time"),
    ("streaming_job_access_totals", "job_access_time_totals"),
    ("streaming_top_jobs", "top_jobs_by_access_time"),
    ("streaming_pattern_time_shares", "pattern_time_shares"),
    ("streaming_daily_activity", "daily_activity"),
    ("streaming_phase_ingest", "phase_log_ingest"),
    ("streaming_io_bursts", "job_io_bursts"),
]


@pytest.mark.parametrize("stream_name,batch_name", CASES, ids=[c[0] for c in CASES])
def test_stream_equals_batch(spark, stream_name, batch_name):
    d = sf_dir("odd")
    assert_same_rows(rows_of_spark(getattr(runs, stream_name)(spark, d)),
                     rows_of_spark(getattr(runs, batch_name)(spark, d)))


def test_restart_keeps_state(spark, tmp_path):
    d = sf_dir("sf0.001")
    folder = str(tmp_path / "jobs")
    stream = ST.read_stream(spark, d, PHASE_SCHEMA, "io_phases.parquet")
    first = rows_of_spark(ST.streaming_job_access_totals(spark, stream, folder))
    stream = ST.read_stream(spark, d, PHASE_SCHEMA, "io_phases.parquet")
    again = rows_of_spark(ST.streaming_job_access_totals(spark, stream, folder))
    assert sorted(first) == sorted(again)
    assert_same_rows(again, rows_of_spark(Q.job_access_time_totals(read_phases(spark, d))))


def test_ingest_restart_writes_nothing_twice(spark, tmp_path):
    from phaselens.sources.tables import table_path

    d = sf_dir("odd")
    folder = str(tmp_path / "ingest")
    schema = spark.read.parquet(table_path(d, "phase_log_lines")).schema
    first = rows_of_spark(ST.streaming_phase_ingest(
        spark, ST.read_stream(spark, d, schema, "phase_log_lines.parquet"), folder))
    again = rows_of_spark(ST.streaming_phase_ingest(
        spark, ST.read_stream(spark, d, schema, "phase_log_lines.parquet"), folder))
    assert sorted(map(repr, first)) == sorted(map(repr, again))
    assert_same_rows(again, rows_of_spark(runs.phase_log_ingest(spark, d)))


def _grow(parts, target, first, last):
    """Add parts ``first`` to ``last`` to a table that is a folder."""
    for i in range(first, last):
        parts[i].coalesce(1).write.mode("append").parquet(target)


def test_tables_stored_as_folders_that_grow_between_runs(spark, tmp_path):
    phases = read_phases(spark, sf_dir("odd")).repartition(4)
    parts = [phases.where(F.pmod("start_us", F.lit(4)) == i) for i in range(4)]
    target = str(tmp_path / "io_phases.parquet")
    for done in (2, 4):
        _grow(parts, target, done - 2, done)
        for name, batch, keys in [("streaming_idle_time", Q.total_idle_time, 0), ("streaming_job_access_totals", Q.job_access_time_totals, 1)]:
            stream = ST.read_table_stream(spark, target, PHASE_SCHEMA, max_files_per_trigger=1)
            got = getattr(ST, name)(spark, stream, str(tmp_path / name))
            assert_same_rows(rows_of_spark(got), rows_of_spark(batch(spark.read.parquet(target))))


def test_deliveries_split_over_batches_and_out_of_order(spark, tmp_path):
    lines = runs.read_log_lines(spark, sf_dir("odd"))
    late_first = [lines.where(c) for c in ("arrived_at > timestamp'2019-03-01' and line_no % 2 = 0", "arrived_at > timestamp'2019-03-01' and line_no % 2 = 1",
                                           "arrived_at <= timestamp'2019-03-01'")]
    target, folder = str(tmp_path / "phase_log_lines.parquet"), str(tmp_path / "ingest")
    for i in range(3):
        _grow(late_first, target, i, i + 1)
        got = ST.streaming_phase_ingest(spark, ST.read_table_stream(spark, target, lines.schema, 1), folder)
    assert_same_rows(rows_of_spark(got), rows_of_spark(runs.phase_log_ingest(spark, sf_dir("odd"))))


def test_alerts_are_raised_once_and_late_rows_count(spark, tmp_path):
    def phase(start, duration, jobs):  # made up for the test
        return (start, start + duration, duration, [3], 1, jobs, len(jobs), None, None)

    target, folder, hour = str(tmp_path / "io_phases.parquet"), str(tmp_path / "alerts"), 3_600_000_000
    deliveries = [[phase(0, 60, [1, 2]), phase(hour, 200, [1])], [phase(5, 50, [1])], [phase(7, 9, [1]), phase(9, 41, [2]), phase(8, -5, [2])]]
    raised = []
    for number, rows in enumerate(deliveries):
        spark.createDataFrame(rows, PHASE_SCHEMA).coalesce(1).write.mode("append").parquet(target)
        got = ST.streaming_io_alerts(spark, ST.read_table_stream(spark, target, PHASE_SCHEMA), folder, limit_us=100)
        log = spark.read.parquet(f"{folder}/alerts")
        raised.append({(r.hour.minute + 60 * r.hour.hour, r.job) for r in log.where("raised").collect()})
        assert log.where("raised").count() == len(raised[-1])
    assert [len(r) for r in raised] == [1, 2, 3]
    assert sorted((r.job, r.access_time) for r in got.collect()) == [(1, 119), (1, 200), (2, 101)]
