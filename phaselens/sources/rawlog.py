"""Parser for raw phase-log text: nine ';'-separated fields, ',' inside lists, no quoting.

Rules, applied per line with native expressions (no Python per row):

* one trailing carriage return is dropped; a line that is empty after trimming is blank;
* a header line has ``phases`` as its fourth field or ``nphases`` as its fifth, wherever it
  occurs (files were concatenated, so headers appear mid-file too);
* fields are trimmed and fields past the ninth are ignored;
* start, end, npatterns and njobs must be integers that fit their type; duration and ndays
  are integers or empty (NULL). An integer is an optional sign and decimal digits, leading
  zeros allowed; ``1.5E3`` or ``NaN`` is not an integer;
* the pattern list, split on ',', trimmed, empty tokens dropped, must hold at least one
  integer; on rows without -1 the job tokens must be integers too, while on idle rows a job
  field that is not such a list becomes NULL. Empty job and day fields are NULL.

Invalid lines keep a reason: ``field_count`` (under nine fields), then ``bad_number``, then
``bad_list``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phaselens.functions.columns import trimmed
from phaselens.sources.tables import PHASE_COLUMNS

_INTEGER = r"^[+-]?[0-9]+\z"

def _is_int(c: Column, type_name: str) -> Column:
    return F.coalesce(c.rlike(_INTEGER) & c.try_cast(type_name).isNotNull(), F.lit(False))

def _tokens(c: Column) -> Column:
    return F.filter(F.transform(F.split(c, ","), trimmed), lambda t: t != "")

def classify_lines(lines: DataFrame, duration_type: str = "bigint") -> DataFrame:
    """Add ``status`` ('blank', 'header', 'valid', 'invalid'), ``reason`` (for invalid lines) and
    the nine typed phase columns (for valid lines) to a DataFrame with a string ``line``.

    With ``duration_type="double"`` the duration may also be a decimal or scientific number
    (``1.5E3`` gives 1500.0) and the column is a double."""
    if duration_type not in ("bigint", "double"):
        raise ValueError("duration_type must be 'bigint' or 'double'")
    text = F.when(F.col("line").endswith("\r"), F.expr("substring(line, 1, length(line) - 1)")).otherwise(
        F.col("line"))
    staged = lines.withColumn("_fields", F.transform(F.split(text, ";", -1), trimmed))
    f = [F.get(F.col("_fields"), i) for i in range(9)]
    nf = F.size(F.col("_fields"))
    blank = (nf == 1) & (f[0] == "")
    header = F.coalesce(f[3] == "phases", F.lit(False)) | F.coalesce(f[4] == "nphases", F.lit(False))

    def optional_int(c: Column, t: str) -> Column:
        return (c == "") | _is_int(c, t)

    if duration_type == "double":
        duration_ok = (f[2] == "") | F.coalesce(
            f[2].rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z") & f[2].try_cast("double").isNotNull(),
            F.lit(False))
    else:
        duration_ok = optional_int(f[2], "bigint")
    numbers_ok = (
        _is_int(f[0], "bigint") & _is_int(f[1], "bigint") & duration_ok
        & _is_int(f[4], "int") & _is_int(f[6], "int") & optional_int(f[8], "int")
    )
    pat_tokens = _tokens(f[3])
    patterns_ok = (F.size(pat_tokens) >= 1) & F.forall(pat_tokens, lambda t: _is_int(t, "int"))
    patterns = F.transform(pat_tokens, lambda t: t.cast("int"))
    idle = F.exists(patterns, lambda x: x == -1)
    job_tokens = _tokens(f[5])
    jobs_ok = F.forall(job_tokens, lambda t: _is_int(t, "bigint"))
    jobs_value = F.transform(job_tokens, lambda t: t.cast("bigint"))

    status = (
        F.when(blank, "blank").when(header, "header").when(nf < 9, "invalid")
        .when(~numbers_ok, "invalid").when(~patterns_ok, "invalid")
        .when(~idle & ~jobs_ok, "invalid").otherwise("valid")
    )
    reason = (
        F.when(blank | header, F.lit(None)).when(nf < 9, "field_count").when(~numbers_ok, "bad_number")
        .when(~patterns_ok, "bad_list").when(~idle & ~jobs_ok, "bad_list")
    )
    ok = F.col("_parsed.status") == "valid"

    def typed(c: Column, t: str) -> Column:
        return F.when(ok & (c != ""), c.cast(t))

    # A generator keeps later filters on the status above the parsing, so each line is split once.
    judged = staged.select("*", F.explode(F.array(F.struct(status.alias("status"), reason.alias("reason")))).alias("_parsed"))
    return judged.select(
        *[c for c in lines.columns],
        "_parsed.status",
        "_parsed.reason",
        typed(f[0], "bigint").alias("start_us"),
        typed(f[1], "bigint").alias("end_us"),
        typed(f[2], duration_type).alias("duration"),
        F.when(ok, patterns).alias("patterns"),
        typed(f[4], "int").alias("npatterns"),
        F.when(ok & (f[5] != "") & jobs_ok, jobs_value).alias("jobs"),
        typed(f[6], "int").alias("njobs"),
        F.when(ok & (f[7] != ""), f[7]).alias("days"),
        typed(f[8], "int").alias("ndays"),
    )

def valid_phases(classified: DataFrame) -> DataFrame:
    """The typed phase rows of the valid lines."""
    return classified.where(F.col("status") == "valid").select(*PHASE_COLUMNS)

def first_deliveries(lines: DataFrame) -> DataFrame:
    """Lines of the earliest delivery (``arrived_at``) of each ``file_name``; repeated deliveries
    of a file are ignored. The per-file minimum is a small table joined back by key."""
    first = lines.groupBy(F.col("file_name").alias("_file")).agg(F.min("arrived_at").alias("_first"))
    return lines.join(
        first, (F.col("file_name") == F.col("_file")) & (F.col("arrived_at") == F.col("_first")), "left_semi"
    )


def read_phase_text(spark, path: str, on_error: str = "drop", duration_type: str = "bigint") -> DataFrame:
    """Read raw phase-log text files (a file, folder or glob) into typed phases.

    Headers and blank lines are dropped wherever they occur. Invalid lines are dropped with
    ``on_error="drop"``; with ``on_error="fail"`` any invalid line raises an error naming how
    many there were and the first reason (this runs one counting job over the input)."""
    if on_error not in ("drop", "fail"):
        raise ValueError("on_error must be 'drop' or 'fail'")
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    classified = classify_lines(lines, duration_type)
    if on_error == "fail":
        bad = classified.where(F.col("status") == "invalid").agg(F.count("*").alias("n"),
                                                                  F.min("reason").alias("reason")).first()
        if bad["n"]:
            raise ValueError(f"{bad['n']} invalid phase-log lines in {path} (e.g. {bad['reason']})")
    out = classified.where(F.col("status") == "valid").select(*PHASE_COLUMNS)
    return out
