"""The whole program: parse delivered raw lines once, then write the chosen question reports,
each into its own folder. A finished report folder is never rewritten, so a rerun after a stop
writes only the missing reports."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from phaselens.plans import questions as Q
from phaselens.sources import fs
from phaselens.sources.rawlog import classify_lines, first_deliveries, valid_phases
from phaselens.sources.sinks import write_phase_text, write_report

QUESTIONS = ("1a", "1b", "1c", "2", "3", "4", "5", "6", "7")

# Report ids written by each question.
REPORTS = {
    "1a": ("1a",), "1b": ("1b",), "1c": ("1c",), "2": ("2",), "3": ("3",), "4": ("4a", "4b"),
    "5": ("5",), "6": ("6a", "6b"), "7": ("7",),
}


def _report_parts(report: str, phases: DataFrame, targets: Sequence[int]):
    """(sub-folder, DataFrame, sort keys) for each part of one report; None marks the raw export.
    Only the requested report is planned (profiles compute their small band tables eagerly)."""
    parts = {
        "1a": lambda: [("profile", Q.active_duration_profile(phases), []),
                       ("histogram", Q.active_duration_histogram(phases), ["bucket"])],
        "1b": lambda: [("profile", Q.idle_duration_profile(phases), []),
                       ("histogram", Q.idle_duration_histogram(phases), ["bucket"])],
        "1c": lambda: [("profile", Q.solo_pattern_duration_profile(phases), ["pattern"]),
                       ("histogram", Q.solo_pattern_duration_histogram(phases), ["pattern", "bucket"])],
        "2": lambda: [("profile", Q.patterns_per_phase_profile(phases), []),
                      ("histogram", Q.patterns_per_phase_histogram(phases), ["bucket"])],
        "3": lambda: [("profile", Q.jobs_per_phase_profile(phases), []),
                      ("histogram", Q.jobs_per_phase_histogram(phases), ["bucket"])],
        "4a": lambda: [("profile", Q.job_access_time_profile(phases), []),
                       ("histogram", Q.job_access_time_histogram(phases), ["bucket"])],
        "4b": lambda: [("top", Q.top_jobs_by_access_time(phases), ["rank"])],
        "5": lambda: [("total", Q.total_idle_time(phases), [])],
        "6a": lambda: [("shares", Q.pattern_time_shares(phases), ["pattern"])],
        "6b": lambda: [("top", Q.top_pattern_shares(phases), ["rank"])],
        "7": lambda: [(Q.export_folder_name(targets), Q.phases_with_all_patterns(phases, targets), None)],
    }
    return parts[report]()


def write_question_reports(spark: SparkSession, lines: DataFrame, out_dir: str,
                           questions: Sequence[str] = QUESTIONS, targets: Sequence[int] = (1, 2, 3, 4),
                           max_parallel: int = 4) -> DataFrame:
    """Run the chosen questions over the phases parsed from ``lines`` and write each report into
    ``out_dir``/<report id>. Unknown question ids fail before anything is written. The parsed
    phases are written once to ``out_dir``/phases and shared by all questions. Each report is
    written into a staging folder and renamed into place, so a report folder is either whole
    or absent; existing report folders are kept as they are, and a question given twice is run once. Up to ``max_parallel`` reports are
    written at once. Returns (report, question) rows."""
    questions = list(dict.fromkeys(str(q) for q in questions))
    unknown = [q for q in questions if q not in QUESTIONS]
    if unknown:
        raise ValueError(f"unknown question ids: {unknown}; expected some of {list(QUESTIONS)}")
    out = out_dir.rstrip("/")
    phases_path = f"{out}/phases"
    if not fs.exists(spark, f"{phases_path}/_SUCCESS"):
        staging = f"{phases_path}.staging-{_token()}"
        valid_phases(classify_lines(first_deliveries(lines))).write.parquet(staging)
        _publish(spark, staging, phases_path)
    phases = spark.read.parquet(phases_path)

    def write_one(report: str) -> None:
        # exports for other targets stand side by side in the folder of report 7
        final = f"{out}/7/{Q.export_folder_name(targets)}" if report == "7" else f"{out}/{report}"
        if fs.exists(spark, final):
            return
        staging = f"{out}/{report}.staging-{_token()}"
        for name, df, order in _report_parts(report, phases, targets):
            if order is None:
                write_phase_text(df, staging)
            else:
                write_report(df, f"{staging}/{name}", order)
        _publish(spark, staging, final)

    done = [(report, q) for q in questions for report in REPORTS[q]]
    # the reports are independent Spark jobs; submitting them together keeps the cluster busy
    with ThreadPoolExecutor(max_workers=min(max_parallel, len(done)) or 1) as pool:
        list(pool.map(write_one, [report for report, _ in done]))
    return spark.createDataFrame(done, "report string, question string")


def _publish(spark: SparkSession, staging: str, final: str) -> None:
    """Rename a whole folder into place; a finished one that another run put there meanwhile stays."""
    if not fs.rename(spark, staging, final) and not fs.exists(spark, final):
        raise OSError(f"could not rename {staging} to {final}")


def _token() -> str:
    return uuid.uuid4().hex


def read_report_part(spark: SparkSession, out_dir: str, report: str, part: str, schema) -> DataFrame:
    return spark.read.option("header", True).schema(schema).csv(f"{out_dir.rstrip('/')}/{report}/{part}")

