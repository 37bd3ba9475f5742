"""Report and export sinks.

Reports are small result tables written as one delimited file with a header into a new
folder; writing fails if the folder exists. Phase exports use the raw log line format, so the
ingest rules read them back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_report(df: DataFrame, path: str, order_by: Sequence[str] = ()) -> None:
    """One CSV file with a header; fails if ``path`` exists. Reports are small, so a single
    partition is written; the rows are sorted by ``order_by`` for readers."""
    out = df.repartition(1)
    if order_by:
        out = out.sortWithinPartitions(*order_by)
    out.write.mode("errorifexists").option("header", True).csv(path)


def read_report(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.option("header", True).schema(schema).csv(path)


def phase_line(df: DataFrame) -> Column:
    """The raw log line of a phase: nine ';'-separated fields, lists joined by ',', NULL as an
    empty field."""

    def field(c: Column) -> Column:
        return F.coalesce(c.cast("string"), F.lit(""))

    return F.concat_ws(
        ";",
        field(F.col("start_us")), field(F.col("end_us")), field(F.col("duration")),
        field(F.array_join(F.col("patterns"), ",")), field(F.col("npatterns")),
        field(F.array_join(F.col("jobs"), ",")), field(F.col("njobs")),
        field(F.col("days")), field(F.col("ndays")),
    )


def write_phase_text(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Export phases as raw log lines (no header) into a new folder; fails if it exists.
    Written in parallel by default; ``single_file`` writes one file sorted by start and end,
    for small exports that people read."""
    out = df
    if single_file:
        out = df.repartition(1).sortWithinPartitions("start_us", "end_us")
    out.select(phase_line(out).alias("value")).write.mode("errorifexists").text(path)
