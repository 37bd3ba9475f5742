"""Runnable analyses: each function takes a session and the folder holding the Parquet tables
(``io_phases``, ``phase_log_lines``, ``hpc_jobs``, ``access_patterns``) and returns the result
as a DataFrame. Report-style analyses also write their report into a new folder under the
shared work folder (``spark.checkpoint.dir``) and return what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from phaselens.plans import accounting as AC
from phaselens.plans import approx as AP
from phaselens.plans import behaviour as B
from phaselens.plans import daily as D
from phaselens.plans import ingest as IN
from phaselens.plans import jobs as J
from phaselens.plans import mining as M
from phaselens.plans import models as ML
from phaselens.plans import pattern_durations as PD
from phaselens.plans import patterns as PT
from phaselens.plans import phase_stats as S
from phaselens.plans import quality as QA
from phaselens.plans import questions as Q
from phaselens.plans import reports as R
from phaselens.plans import timeline as TL
from phaselens.sources.sinks import read_report, write_report
from phaselens.sources.tables import (PHASE_SCHEMA, read_jobs, read_log_lines, read_patterns, read_phases,
                                      table_path)
from phaselens.sources.workspace import materialize, new_folder
from phaselens.streaming import bursts as SB
from phaselens.streaming import jobs as ST


def _reported(spark: SparkSession, name: str, df: DataFrame, order_by=()) -> DataFrame:
    """Write ``df`` as a report into a new folder (failing if it exists) and read it back."""
    path = new_folder(spark, f"reports/{name}")
    write_report(df, path, order_by)
    return read_report(spark, path, df.schema)


# ---- Questions 1a to 7 ----

def active_duration_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reported(spark, "active_duration_profile", Q.active_duration_profile(read_phases(spark, data_dir)))


def active_duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reported(spark, "active_duration_histogram", Q.active_duration_histogram(read_phases(spark, data_dir)),
                     ["bucket"])


def idle_duration_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reported(spark, "idle_duration_profile", Q.idle_duration_profile(read_phases(spark, data_dir)))


def idle_duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reported(spark, "idle_duration_histogram", Q.idle_duration_histogram(read_phases(spark, data_dir)),
                     ["bucket"])


def solo_pattern_duration_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reported(spark, "solo_pattern_duration_profile",
                     Q.solo_pattern_duration_profile(read_phases(spark, data_dir)), ["pattern"])


def solo_pattern_duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reported(spark, "solo_pattern_duration_histogram",
                     Q.solo_pattern_duration_histogram(read_phases(spark, data_dir)), ["pattern", "bucket"])


def patterns_per_phase_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reported(spark, "patterns_per_phase_profile", Q.patterns_per_phase_profile(read_phases(spark, data_dir)))


def patterns_per_phase_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reported(spark, "patterns_per_phase_histogram",
                     Q.patterns_per_phase_histogram(read_phases(spark, data_dir)), ["bucket"])


def jobs_per_phase_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reported(spark, "jobs_per_phase_profile", Q.jobs_per_phase_profile(read_phases(spark, data_dir)))


def jobs_per_phase_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reported(spark, "jobs_per_phase_histogram", Q.jobs_per_phase_histogram(read_phases(spark, data_dir)),
                     ["bucket"])


def job_access_time_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.job_access_time_totals(read_phases(spark, data_dir))


def job_access_time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reported(spark, "job_access_time_profile", Q.job_access_time_profile(read_phases(spark, data_dir)))


def job_access_time_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reported(spark, "job_access_time_histogram", Q.job_access_time_histogram(read_phases(spark, data_dir)),
                     ["bucket"])


def top_jobs_by_access_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reported(spark, "top_jobs_by_access_time", Q.top_jobs_by_access_time(read_phases(spark, data_dir)),
                     ["rank"])


def total_idle_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reported(spark, "total_idle_time", Q.total_idle_time(read_phases(spark, data_dir)))


def pattern_time_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reported(spark, "pattern_time_shares", Q.pattern_time_shares(read_phases(spark, data_dir)), ["pattern"])


def top_pattern_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reported(spark, "top_pattern_shares", Q.top_pattern_shares(read_phases(spark, data_dir)), ["rank"])


def phases_with_all_patterns(spark: SparkSession, data_dir: str, targets=(1, 2, 3, 4)) -> DataFrame:
    """Question 7: exports the matching phases as raw log lines into a folder named after the
    targets, and returns the matching rows."""
    phases = read_phases(spark, data_dir)
    Q.write_matching_phases(spark, phases, new_folder(spark, "exports"), targets)
    return Q.phases_with_all_patterns(phases, targets)


# ---- Whole-log statistics and searches ----

def phase_predicate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.phase_predicate_counts(read_phases(spark, data_dir))


def phase_duration_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.phase_duration_ranks(read_phases(spark, data_dir))


def duration_value_at_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.duration_value_at_ranks(read_phases(spark, data_dir))


def exact_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.exact_duration_percentiles(read_phases(spark, data_dir))


def idle_time_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.idle_time_share(read_phases(spark, data_dir))


def phases_with_any_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.phases_with_any_pattern(read_phases(spark, data_dir))


def phases_with_exact_pattern_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.phases_with_exact_pattern_set(read_phases(spark, data_dir))


def phases_of_job(spark: SparkSession, data_dir: str, job: int | None = None) -> DataFrame:
    """Phases of ``job``; by default of the job with the most access time, found by a scalar
    subquery so the id never passes through the driver."""
    phases = read_phases(spark, data_dir)
    if job is None:
        best = Q.top_jobs_by_access_time(phases, 1).select("job")
        return S.phases_of_job(phases, best.scalar())
    return S.phases_of_job(phases, job)


# ---- Patterns ----

def pattern_phase_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return PT.pattern_phase_counts(read_phases(spark, data_dir))


def pattern_pair_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return PT.pattern_pair_time(read_phases(spark, data_dir))


def pattern_set_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return PT.pattern_set_frequency(read_phases(spark, data_dir))


def top_pattern_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return PT.top_pattern_sets(read_phases(spark, data_dir))


def pattern_kind_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return PT.pattern_kind_time(read_phases(spark, data_dir), read_patterns(spark, data_dir))


def unknown_pattern_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return PT.unknown_pattern_ids(read_phases(spark, data_dir), read_patterns(spark, data_dir))


def duration_profile_by_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    return PT.duration_profile_by_pattern(read_phases(spark, data_dir))


def pattern_time_shares_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return PT.pattern_time_shares_by_day(read_phases(spark, data_dir))


def top_patterns_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return PT.top_patterns_by_day(read_phases(spark, data_dir))


def job_pattern_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return PT.job_pattern_time(read_phases(spark, data_dir))


def top_jobs_per_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    return PT.top_jobs_per_pattern(read_phases(spark, data_dir))


# ---- Jobs ----

def job_activity_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return J.job_activity_window(read_phases(spark, data_dir))


def job_time_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return J.job_time_shares(read_phases(spark, data_dir))


def job_phase_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return J.job_phase_profile(read_phases(spark, data_dir))


def project_access_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return J.project_access_time(read_phases(spark, data_dir), read_jobs(spark, data_dir))


def user_access_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return J.user_access_time(read_phases(spark, data_dir), read_jobs(spark, data_dir))


def queue_access_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return J.queue_access_time(read_phases(spark, data_dir), read_jobs(spark, data_dir))


def job_io_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    return J.job_io_intensity(read_phases(spark, data_dir), read_jobs(spark, data_dir))


def job_time_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    return J.job_time_consistency(read_phases(spark, data_dir), read_jobs(spark, data_dir))


def orphan_job_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return J.orphan_job_ids(read_phases(spark, data_dir), read_jobs(spark, data_dir))


def jobs_without_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    return J.jobs_without_phases(read_phases(spark, data_dir), read_jobs(spark, data_dir))


# ---- Days ----

def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.daily_activity(read_phases(spark, data_dir))


def duration_profile_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.duration_profile_by_day(read_phases(spark, data_dir))


# ---- Data quality ----

def phase_validity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return QA.phase_validity_report(read_phases(spark, data_dir))


def phase_log_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return QA.phase_log_dedup(read_phases(spark, data_dir))


def phase_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return QA.phase_key_conflicts(read_phases(spark, data_dir))


# ---- Ingestion, exports and the whole program ----

def phase_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the delivered lines once into a new table (valid phases and quarantined lines)."""
    phases, _ = IN.ingest_lines(read_log_lines(spark, data_dir), new_folder(spark, "ingest"))
    return phases


def phase_log_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    _, quarantine = IN.ingest_lines(read_log_lines(spark, data_dir), new_folder(spark, "ingest"))
    return quarantine


def slice_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return IN.slice_arrival_lag(read_log_lines(spark, data_dir))


def phase_log_export_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    return IN.export_roundtrip(read_phases(spark, data_dir), new_folder(spark, "export"))


def report_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 4b written as one delimited file with a header into a new folder, read back."""
    return _reported(spark, "report_roundtrip", Q.top_jobs_by_access_time(read_phases(spark, data_dir)), ["rank"])


def phase_reports_batch(spark: SparkSession, data_dir: str, questions=R.QUESTIONS, targets=(1, 2, 3, 4)) -> DataFrame:
    return R.write_question_reports(spark, read_log_lines(spark, data_dir), new_folder(spark, "batch"),
                                    questions, targets)


def job_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the cleaned accounting records into a new registry table."""
    return IN.upsert_job_registry(spark, read_jobs(spark, data_dir), new_folder(spark, "registry"))


# ---- Approximate answers ----

def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return AP.approx_duration_quantiles(read_phases(spark, data_dir))


def approx_job_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return AP.approx_job_time_quantiles(read_phases(spark, data_dir))


def approx_distinct_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return AP.approx_distinct_jobs(read_phases(spark, data_dir))


def approx_distinct_jobs_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return AP.approx_distinct_jobs_by_day(read_phases(spark, data_dir))


def frequent_jobs_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return AP.frequent_jobs(read_phases(spark, data_dir))


# ---- Co-occurrence mining, job graphs and bursts ----

def frequent_pattern_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.frequent_pattern_sets(read_phases(spark, data_dir))


def pattern_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.pattern_association_rules(read_phases(spark, data_dir))


def job_interference_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return J.job_interference_components(read_phases(spark, data_dir))


def job_io_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    return J.job_io_bursts(read_phases(spark, data_dir))


# ---- Streaming ----

def _phase_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.read_table_stream(spark, table_path(data_dir, "io_phases"), PHASE_SCHEMA)


def streaming_idle_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.streaming_idle_time(spark, _phase_stream(spark, data_dir), new_folder(spark, "stream-idle"))


def streaming_job_access_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.streaming_job_access_totals(spark, _phase_stream(spark, data_dir), new_folder(spark, "stream-jobs"))


def streaming_top_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.streaming_top_jobs(spark, _phase_stream(spark, data_dir), new_folder(spark, "stream-top"))


def streaming_pattern_time_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.streaming_pattern_time_shares(spark, _phase_stream(spark, data_dir), new_folder(spark, "stream-shares"))


def streaming_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.streaming_daily_activity(spark, _phase_stream(spark, data_dir), new_folder(spark, "stream-daily"))


def streaming_io_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jobs that load the file system for more than an hour's worth of phases within one hour."""
    return ST.streaming_io_alerts(spark, _phase_stream(spark, data_dir), new_folder(spark, "stream-alerts"))


def streaming_io_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    return SB.streaming_io_bursts(spark, _phase_stream(spark, data_dir), new_folder(spark, "stream-bursts"))


def streaming_phase_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    path = table_path(data_dir, "phase_log_lines")
    lines = ST.read_table_stream(spark, path, spark.read.parquet(path).schema)
    return ST.streaming_phase_ingest(spark, lines, new_folder(spark, "stream-ingest"))


# ---- Learned views ----

def phase_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fits and saves the duration model, then scores the held-out rows."""
    return ML.phase_duration_model(read_phases(spark, data_dir), new_folder(spark, "duration-model"))


def pattern_mix_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return ML.pattern_mix_clusters(read_phases(spark, data_dir))


def phase_duration_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return ML.phase_duration_anomalies(read_phases(spark, data_dir))


# ---- Further views of the same data ----

def hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.hourly_activity(read_phases(spark, data_dir))


def dominant_pattern_per_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return PT.dominant_pattern_per_job(read_phases(spark, data_dir))


def io_intensity_profile_by_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    return J.io_intensity_profile_by_queue(read_phases(spark, data_dir), read_jobs(spark, data_dir))


def job_concurrency_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return J.job_concurrency_profile(read_phases(spark, data_dir))


def pattern_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return PT.pattern_transition_counts(read_phases(spark, data_dir))


def coverage_gap_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return QA.coverage_gap_profile(read_phases(spark, data_dir))


def utilisation_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.utilisation_timeline(read_phases(spark, data_dir))


def job_phase_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    return PT.job_phase_sequences(read_phases(spark, data_dir))


def io_usage_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each month's statement into its own folder, and return all of them."""
    statement = AC.io_usage_statement(read_phases(spark, data_dir), read_jobs(spark, data_dir))
    return AC.write_monthly_statements(statement, new_folder(spark, "usage-statements"))


def io_timing_within_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return AC.io_timing_within_run(read_phases(spark, data_dir), read_jobs(spark, data_dir), read_patterns(spark, data_dir))


def interference_by_application(spark: SparkSession, data_dir: str) -> DataFrame:
    return AC.interference_by_application(read_phases(spark, data_dir), read_jobs(spark, data_dir))


# ---- Behaviour over time ----

def application_run_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.application_run_changes(read_phases(spark, data_dir), read_jobs(spark, data_dir))


def load_during_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.load_during_runs(read_phases(spark, data_dir), read_jobs(spark, data_dir))


def queue_load_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.queue_load_shifts(read_phases(spark, data_dir), read_jobs(spark, data_dir))


def job_io_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.job_io_periods(read_phases(spark, data_dir))


def job_interference_cores(spark: SparkSession, data_dir: str) -> DataFrame:
    return J.job_interference_cores(read_phases(spark, data_dir))


def duration_quantiles_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores one summary per day, then answers every month from these alone."""
    return AP.duration_quantiles_by_period(materialize(AP.daily_duration_summaries(read_phases(spark, data_dir)), "daily-durations"))


def pattern_time_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    return PD.pattern_time_costs(read_phases(spark, data_dir))


def duration_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return PD.duration_drift(read_phases(spark, data_dir))


# ---- The log as a timeline ----

def phase_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the timeline as a table and returns it."""
    return materialize(TL.phase_timeline(read_phases(spark, data_dir)), "phase-timeline")


def congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return TL.congestion_episodes(read_phases(spark, data_dir), read_jobs(spark, data_dir))
