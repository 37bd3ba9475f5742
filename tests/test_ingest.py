"""Raw-line ingestion against a plain-Python reading of the same rules, plus round trips."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from phaselens import runs
from phaselens.plans import ingest as IN
from phaselens.plans import questions as Q
from phaselens.sources.rawlog import classify_lines
from phaselens.sources.tables import read_log_lines, read_phases
from tests.conftest import assert_same_rows, rows_of_spark, sf_dir

INT = re.compile(r"^[+-]?[0-9]+$")


def _int(s, bits):
    return bool(INT.match(s)) and -(2 ** (bits - 1)) <= int(s) < 2 ** (bits - 1)


def _opt(s, bits):
    return s == "" or _int(s, bits)


def _num(s):
    return None if s == "" else int(s)


def _tokens(s):
    return [t.strip(" ") for t in s.split(",") if t.strip(" ") != ""]


def parse(line):
    """Returns (status, reason, phase tuple)."""
    t = line[:-1] if line.endswith("\r") else line
    if t.strip(" ") == "":
        return "blank", None, None
    f = [x.strip(" ") for x in t.split(";")]
    if (len(f) > 3 and f[3] == "phases") or (len(f) > 4 and f[4] == "nphases"):
        return "header", None, None
    if len(f) < 9:
        return "invalid", "field_count", None
    if not (_int(f[0], 64) and _int(f[1], 64) and _opt(f[2], 64) and _int(f[4], 32) and _int(f[6], 32)
            and _opt(f[8], 32)):
        return "invalid", "bad_number", None
    pt = _tokens(f[3])
    if not pt or not all(_int(x, 32) for x in pt):
        return "invalid", "bad_list", None
    pats = tuple(int(x) for x in pt)
    jt = _tokens(f[5])
    jobs_ok = all(_int(x, 64) for x in jt)
    if -1 not in pats and not jobs_ok:
        return "invalid", "bad_list", None
    jobs = None if f[5] == "" or not jobs_ok else tuple(int(x) for x in jt)
    return "valid", None, (int(f[0]), int(f[1]), _num(f[2]), pats, int(f[4]), jobs, int(f[6]),
                           f[7] if f[7] != "" else None, _num(f[8]))


def _first_delivery_lines(spark, d):
    rows = read_log_lines(spark, d).collect()
    first = {}
    for r in rows:
        first[r.file_name] = min(first.get(r.file_name, r.arrived_at), r.arrived_at)
    return [r for r in rows if r.arrived_at == first[r.file_name]]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_ingest_matches_plain_parser(spark, sf):
    d = sf_dir(sf)
    lines = _first_delivery_lines(spark, d)
    want_valid, want_bad = [], []
    for r in lines:
        status, reason, phase = parse(r.line)
        if status == "valid":
            want_valid.append(phase)
        elif status == "invalid":
            want_bad.append((r.file_name, r.line_no, r.line, reason))
    assert_same_rows(rows_of_spark(runs.phase_log_ingest(spark, d)), want_valid)
    assert_same_rows(rows_of_spark(runs.phase_log_quarantine(spark, d)), want_bad)


def test_quarantine_law(spark):
    d = sf_dir("odd")
    considered = [r for r in _first_delivery_lines(spark, d) if parse(r.line)[0] in ("valid", "invalid")]
    got = runs.phase_log_ingest(spark, d).count() + runs.phase_log_quarantine(spark, d).count()
    assert got == len(considered)


def test_slice_arrival_lag(spark):
    d = sf_dir("odd")
    rows = read_log_lines(spark, d).collect()
    acc = {}
    for r in rows:
        k = (r.file_name, r.arrived_at)
        lines, valid, mx = acc.get(k, (0, 0, None))
        status, _, phase = parse(r.line)
        if status == "valid":
            valid += 1
            mx = phase[1] if mx is None else max(mx, phase[1])
        acc[k] = (lines + 1, valid, mx)
    got = {(r.file_name, r.arrived_at): (r.lines, r.valid_lines, r.max_end_us)
           for r in runs.slice_arrival_lag(spark, d).collect()}
    assert got == acc


def test_export_roundtrip(spark):
    d = sf_dir("odd")
    got = rows_of_spark(runs.phase_log_export_roundtrip(spark, d))
    want = []
    for r in read_phases(spark, d).collect():
        if not r.patterns:
            continue
        jobs = None if r.jobs is not None and len(r.jobs) == 0 else r.jobs
        want.append((r.start_us, r.end_us, r.duration, tuple(r.patterns), r.npatterns,
                     None if jobs is None else tuple(jobs), r.njobs, r.days, r.ndays))
    assert_same_rows(got, want)


def test_edge_lines(spark):
    # made-up raw lines for the test
    lines = ["start;end;duration;phases;nphases;jobs;njobs;days;ndays", "", "   ", "1;2;1;3,;1;7,7;2;0;1\r",
             "1;2;abc;3;1;7;1;0;1", "1;2;1;3;1;7;1;0", "1;2;1;3;1;7;1;0;1;extra", "1;2;1.5E3;3;1;7;1;0;1",
             "1;2;;03, 4;2;;0;;", "1;2;5;-1,3;0;x;0;0;1", "1;2;5;;0;1;1;0;1", "1;2;5;1;99999999999;1;1;0;1"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [(r.status, r.reason) for r in classify_lines(df).collect()]
    want = [parse(x)[:2] for x in lines]
    assert got == want


def test_report_roundtrip_equals_report(spark):
    d = sf_dir("sf0.01")
    got = rows_of_spark(runs.report_roundtrip(spark, d))
    want = rows_of_spark(Q.top_jobs_by_access_time(read_phases(spark, d)))
    assert got and sorted(got) == sorted(want)


def test_job_registry_upsert(spark, tmp_path):
    d = sf_dir("odd")
    reg = runs.job_registry(spark, d)
    jobs = spark.read.parquet(f"{d}/hpc_jobs.parquet")
    assert reg.count() == jobs.select("job_id").distinct().count()
    assert reg.where(F.col("project") != F.lower(F.trim("project"))).count() == 0
    # a second upsert of changed records replaces only those jobs
    path = str(tmp_path / "registry")
    IN.upsert_job_registry(spark, jobs, path)
    changed = jobs.where(F.col("job_id") % 2 == 0).withColumn("queue", F.lit("moved"))
    after = IN.upsert_job_registry(spark, changed, path)
    assert after.count() == reg.count()
    moved = after.where(F.col("queue") == "moved").select("job_id").distinct().count()
    assert moved == changed.select("job_id").distinct().count()


def test_reports_batch_rerun(spark, tmp_path):
    from phaselens.plans.reports import write_question_reports

    d = sf_dir("sf0.001")
    lines = read_log_lines(spark, d)
    out = str(tmp_path / "batch")
    first = write_question_reports(spark, lines, out, ["5", "4"])
    assert sorted(r.report for r in first.collect()) == ["4a", "4b", "5"]
    before = Counter(p.name for p in (tmp_path / "batch" / "5").rglob("*.csv"))
    again = write_question_reports(spark, lines, out)
    assert len(again.collect()) == 11
    assert Counter(p.name for p in (tmp_path / "batch" / "5").rglob("*.csv")) == before
    with pytest.raises(ValueError):
        write_question_reports(spark, lines, str(tmp_path / "other"), ["8"])
    assert not (tmp_path / "other").exists()


def test_report_batch_adds_other_targets_and_runs_repeated_questions_once(spark, tmp_path):
    from phaselens.plans.questions import phases_with_all_patterns
    from phaselens.plans.reports import write_question_reports
    from phaselens.sources.rawlog import read_phase_text

    lines, out = read_log_lines(spark, sf_dir("sf0.001")), tmp_path / "batch"
    assert [tuple(r) for r in write_question_reports(spark, lines, str(out), ["7", "7"]).collect()] == [("7", "7")]
    write_question_reports(spark, lines, str(out), ["7"], targets=(1,))
    assert sorted(p.name for p in (out / "7").iterdir() if p.is_dir()) == ["phases_with_patterns_1", "phases_with_patterns_1_2_3_4"]
    phases = spark.read.parquet(str(out / "phases"))
    assert read_phase_text(spark, str(out / "7" / "phases_with_patterns_1")).count() == phases_with_all_patterns(phases, (1,)).count()
    assert not list(out.glob("*staging*"))


def test_read_phase_text_options(spark, tmp_path):
    from phaselens.sources.rawlog import read_phase_text

    # made-up log file for the test: a header, a repeated header, one bad duration
    path = tmp_path / "log.csv"
    path.write_text("start;end;duration;phases;nphases;jobs;njobs;days;ndays\n1;2;1;3;1;7;1;0;1\n"
                    "start;end;duration;phases;nphases;jobs;njobs;days;ndays\n1;2;1.5E3;3;1;7;1;0;1\n")
    assert read_phase_text(spark, str(path)).count() == 1
    with pytest.raises(ValueError):
        read_phase_text(spark, str(path), on_error="fail")
    rows = read_phase_text(spark, str(path), duration_type="double").orderBy("duration").collect()
    assert [r.duration for r in rows] == [1.0, 1500.0]


def test_white_space_and_single_parse(spark, tmp_path):
    """Tabs and doubled carriage returns count as white space; the lines are made up for the test."""
    lines = spark.createDataFrame([("a", 1, "\t"), ("a", 2, "1;2;\t1 ;3;1;4;1;;\r\r"), ("a", 3, "1\n2;2;1;3;1;4;1;;")], "file_name string, line_no long, line string")
    parsed = classify_lines(lines).where("status in ('valid', 'invalid')")
    assert [(r.line_no, r.status, r.duration) for r in parsed.orderBy("line_no").collect()] == [(2, "valid", 1), (3, "invalid", None)]
    assert parsed._jdf.queryExecution().optimizedPlan().toString().count(", ;, -1)") == 1
    blank = lines.where("line_no = 1").withColumn("arrived_at", F.current_timestamp())
    phases, quarantine = IN.ingest_lines(blank, str(tmp_path / "empty"))
    assert phases.count() == quarantine.count() == 0
