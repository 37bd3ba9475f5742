"""Ingestion of delivered raw slices: parse once, keep invalid lines aside, report delivery
lag, export and re-read phases in the raw format, merge new slices into a phase table, and
keep a cleaned job registry up to date."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phaselens.functions.columns import trimmed
from phaselens.sources import fs
from phaselens.sources.rawlog import classify_lines, first_deliveries, valid_phases
from phaselens.sources.sinks import write_phase_text
from phaselens.sources.tables import JOB_COLUMNS, PHASE_COLUMNS, PHASE_SCHEMA
from phaselens.sources.workspace import materialize

QUARANTINE_COLUMNS = ["file_name", "line_no", "line", "reason"]


def parse_deliveries(lines: DataFrame) -> DataFrame:
    """Classified lines of the earliest delivery of each file, blank and header lines dropped."""
    classified = classify_lines(first_deliveries(lines))
    return classified.where(F.col("status").isin("valid", "invalid"))


def ingest_lines(lines: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Parse the delivered lines once and write them as one table partitioned by status into
    ``out_dir`` (fails if it exists). Returns the typed phases and the quarantined lines, both
    read back from that table."""
    spark = lines.sparkSession
    parsed = parse_deliveries(lines).select(
        "file_name", "line_no", F.when(F.col("status") == "invalid", F.col("line")).alias("line"), "reason", *PHASE_COLUMNS, "status")
    parsed.write.mode("errorifexists").partitionBy("status").parquet(out_dir)
    table = spark.read.schema(parsed.schema).parquet(out_dir)
    phases = table.where(F.col("status") == "valid").select(
        *[F.col(f.name).cast(f.dataType) for f in PHASE_SCHEMA.fields])
    quarantine = table.where(F.col("status") == "invalid").select(*QUARANTINE_COLUMNS)
    return phases, quarantine


def slice_arrival_lag(lines: DataFrame) -> DataFrame:
    """Per delivery (file and arrival): physical lines, valid lines, last phase end and lag."""
    c = classify_lines(lines)
    valid = F.col("status") == "valid"
    per = c.groupBy("file_name", "arrived_at").agg(
        F.count("*").alias("lines"), F.count_if(valid).alias("valid_lines"),
        F.max(F.when(valid, F.col("end_us"))).alias("max_end_us"))
    return per.withColumn("lag_us", F.unix_micros("arrived_at") - F.col("max_end_us"))


def export_roundtrip(phases: DataFrame, folder: str) -> DataFrame:
    """Write phases as raw log lines into ``folder`` (new) and read them back with the ingest rules."""
    write_phase_text(phases, folder)
    text = phases.sparkSession.read.text(folder).withColumnRenamed("value", "line")
    return valid_phases(classify_lines(text))


def _same_row(left: str, right: str):
    cond = (F.col(f"{left}.start_us") == F.col(f"{right}.start_us")) & (
        F.col(f"{left}.end_us") == F.col(f"{right}.end_us"))
    for c in PHASE_COLUMNS[2:]:
        cond = cond & F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return cond


def merge_new_phases(spark: SparkSession, target_path: str, new_phases: DataFrame) -> int:
    """Append to the Parquet phase table at ``target_path`` one copy of each distinct new row it
    does not already hold. Rows are the same when all nine columns are equal (NULLs equal, lists
    in order). Existing rows are never rewritten, so a rerun or a restart adds nothing twice.

    Only target rows within the start range of the new rows are compared; with rows stored in
    start order, Parquet statistics skip the rest of the table. The rows to add are written to the
    shared work folder first, so the append never reads the folder it writes. Returns the rows added.
    """
    target = spark.read.parquet(target_path).select(*PHASE_COLUMNS)
    new = new_phases.select(*PHASE_COLUMNS).where(
        F.col("start_us").isNotNull() & F.col("end_us").isNotNull()).distinct()
    bounds = new.agg(F.min("start_us").alias("lo"), F.max("start_us").alias("hi"))
    lo, hi = bounds.select("lo").scalar(), bounds.select("hi").scalar()
    nearby = target.where(F.col("start_us").between(lo, hi))
    to_add = materialize(new.alias("n").join(nearby.alias("t"), _same_row("n", "t"), "left_anti"), "merge")
    added = to_add.count()
    if added:
        to_add.write.mode("append").parquet(target_path)
    return added


def clean_job_records(records: DataFrame) -> DataFrame:
    """One record per job id: project trimmed and lower-cased, user name lower-cased."""
    return records.select(
        "job_id", F.lower(F.col("user_name")).alias("user_name"), F.lower(trimmed(F.col("project"))).alias("project"),
        *[c for c in JOB_COLUMNS if c not in ("job_id", "user_name", "project")]
    ).dropDuplicates(["job_id"])


def read_job_registry(spark: SparkSession, registry_path: str) -> DataFrame | None:
    """The current registry: the rows of its highest ``version`` partition, or None if empty."""
    if not any(name.startswith("version=") for name in fs.children(spark, registry_path)):
        return None
    table = spark.read.parquet(registry_path)
    latest = table.agg(F.max("version")).scalar()
    return table.where(F.col("version") == latest).select(*JOB_COLUMNS)


def upsert_job_registry(spark: SparkSession, records: DataFrame, registry_path: str) -> DataFrame:
    """Upsert cleaned records into the registry table at ``registry_path`` by job id: rows of the
    incoming jobs replace earlier rows, other rows stay.

    Each upsert writes the whole new registry as the next ``version=N`` partition: into a staging
    folder first, then renamed into place, so a stop at any point leaves the previous version
    whole and readers (``read_job_registry``) never see a partial one. Older versions stay as
    history."""
    incoming = clean_job_records(records)
    old = read_job_registry(spark, registry_path)
    if old is not None:
        merged = old.join(incoming.select("job_id"), "job_id", "left_anti").unionByName(incoming)
        version = spark.read.parquet(registry_path).agg(F.max("version")).first()[0] + 1
    else:
        merged = incoming
        version = 1
    staging = f"{registry_path.rstrip('/')}/_staging-{uuid.uuid4().hex}"
    merged.select(*JOB_COLUMNS).write.parquet(staging)
    if not fs.rename(spark, staging, f"{registry_path.rstrip('/')}/version={version}"):
        raise RuntimeError(f"registry version {version} was written by a concurrent upsert")
    return read_job_registry(spark, registry_path)


JOB_REGISTRY_SQL = """
SELECT DISTINCT job_id, lower(user_name) AS user_name, lower(trim(project)) AS project, queue, nodes, submit_time,
       start_time, end_time, exit_status, executable
FROM hpc_jobs"""
