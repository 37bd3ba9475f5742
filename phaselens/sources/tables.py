"""Readers for the phase-log tables stored as Parquet, one folder or file per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PHASE_COLUMNS = ["start_us", "end_us", "duration", "patterns", "npatterns", "jobs", "njobs", "days", "ndays"]

PHASE_SCHEMA = T.StructType([
    T.StructField("start_us", T.LongType()),
    T.StructField("end_us", T.LongType()),
    T.StructField("duration", T.LongType()),
    T.StructField("patterns", T.ArrayType(T.IntegerType())),
    T.StructField("npatterns", T.IntegerType()),
    T.StructField("jobs", T.ArrayType(T.LongType())),
    T.StructField("njobs", T.IntegerType()),
    T.StructField("days", T.StringType()),
    T.StructField("ndays", T.IntegerType()),
])

JOB_COLUMNS = ["job_id", "user_name", "project", "queue", "nodes", "submit_time", "start_time", "end_time",
               "exit_status", "executable"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed phase log ``io_phases``."""
    return read_table(spark, data_dir, "io_phases").select(*PHASE_COLUMNS)


def read_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job accounting records ``hpc_jobs`` (repeated records are exact copies)."""
    return read_table(spark, data_dir, "hpc_jobs")


def read_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The access-pattern dictionary ``access_patterns`` (a fixed, small table)."""
    return read_table(spark, data_dir, "access_patterns")


def read_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw delivered slice lines ``phase_log_lines``."""
    return read_table(spark, data_dir, "phase_log_lines")
