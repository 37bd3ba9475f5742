"""Streaming queries over the phase log and the delivered raw lines.

Keyed running aggregates run in update mode: Spark keeps the totals in its state store under
the query's checkpoint folder, so they survive restarts, and every micro-batch writes the keys
it changed into its own ``batch_id=N`` partition of a result log. A replayed batch overwrites
the same partition, so nothing counts twice; the current value of a key is its row from the
latest batch. The final reports are small batch queries over that log.

No watermark is set: a phase arriving days late still updates its day, so state is kept for
every key, which is what exact per-day and per-job answers need.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phaselens.functions import predicates as P
from phaselens.functions.columns import MICROS_PER_HOUR
from phaselens.operators.attribution import exact_sum, member_rows
from phaselens.operators.ranking import top_k
from phaselens.plans import sqltext as _S
from phaselens.plans.daily import daily_from_sums, day_job_sums
from phaselens.plans.questions import pattern_shares_from_sums, pattern_time_sums
from phaselens.sources import fs
from phaselens.sources.rawlog import classify_lines
from phaselens.sources.tables import PHASE_COLUMNS, PHASE_SCHEMA
from phaselens.sources.workspace import materialize
from phaselens.streaming.update_log import current_rows, write_changes


def read_stream(spark: SparkSession, folder: str, schema, file_glob: str = "*.parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def read_table_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a Parquet table that is one file, or a folder to which files are added."""
    if fs.is_folder(spark, path):
        return read_stream(spark, path, schema, max_files_per_trigger=max_files_per_trigger)
    folder, _, name = path.rpartition("/")
    return read_stream(spark, folder, schema, name, max_files_per_trigger)


def run_update_log(agg: DataFrame, keys: Sequence[str], log_path: str, checkpoint: str,
                   trigger_once: bool = True):
    """Run a keyed streaming aggregation in update mode, appending each batch's changed rows to
    ``log_path``/batch_id=N. With ``trigger_once`` it processes what is available and stops."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_changes(batch, log_path, keys, batch_id)

    writer = agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="10 seconds")
    q = writer.start()
    if trigger_once:
        q.awaitTermination()
    return q


# ---- Running totals over the phase stream ----

def idle_time_sums(phases: DataFrame) -> DataFrame:
    return phases.where(P.is_idle()).groupBy(F.lit(0).alias("_k")).agg(exact_sum("duration").alias("total_duration"))


def job_total_sums(phases: DataFrame) -> DataFrame:
    rows = member_rows(phases.where(P.is_active()), "jobs", "job", "duration")
    return rows.groupBy("job").agg(exact_sum("duration").alias("total_duration"))


def _run(spark: SparkSession, stream: DataFrame, build: Callable[[DataFrame], DataFrame], keys: Sequence[str],
         folder: str) -> DataFrame:
    agg = build(stream)
    run_update_log(agg, keys, f"{folder}/log", f"{folder}/checkpoint")
    return current_rows(spark, f"{folder}/log", keys, agg.schema)


def streaming_idle_time(spark: SparkSession, stream: DataFrame, folder: str) -> DataFrame:
    cur = _run(spark, stream, idle_time_sums, ["_k"], folder)
    zero = spark.range(1).select(F.lit(0).alias("_k"), F.lit(0).cast("long").alias("total_duration"))
    return cur.unionByName(zero).agg(F.sum("total_duration").cast("long").alias("total_duration"))


def streaming_job_access_totals(spark: SparkSession, stream: DataFrame, folder: str) -> DataFrame:
    return _run(spark, stream, job_total_sums, ["job"], folder)


def streaming_top_jobs(spark: SparkSession, stream: DataFrame, folder: str, k: int = 10) -> DataFrame:
    totals = _run(spark, stream, job_total_sums, ["job"], folder)
    return top_k(totals, "total_duration", "job", k).select("rank", "job", "total_duration")


def streaming_pattern_time_shares(spark: SparkSession, stream: DataFrame, folder: str) -> DataFrame:
    sums = _run(spark, stream, pattern_time_sums, ["total", "pattern"], folder)
    return pattern_shares_from_sums(sums)


def streaming_daily_activity(spark: SparkSession, stream: DataFrame, folder: str) -> DataFrame:
    sums = _run(spark, stream, day_job_sums, ["day", "job"], folder)
    return daily_from_sums(sums)


# ---- Alerts ----

ALERT_SCHEMA = "hour timestamp, job long, access_time long, raised boolean, batch_id long"


def hourly_job_sums(phases: DataFrame) -> DataFrame:
    """Access time per UTC hour of the phase start and job, of positive durations only, so that a
    total never falls."""
    hour = F.timestamp_micros(F.col("start_us") - F.pmod(F.col("start_us"), F.lit(MICROS_PER_HOUR)))
    rows = member_rows(phases.where(P.is_active() & (F.col("duration") > 0)).withColumn("hour", hour), "jobs", "job", "hour", "duration")
    return rows.groupBy("hour", "job").agg(exact_sum("duration").alias("access_time"))


def raise_alerts(spark: SparkSession, totals: DataFrame, batch_id: int, limit_us: int, log_path: str) -> None:
    """Write the changed totals beyond the limit to this batch's partition. ``raised`` marks those that
    no earlier batch holds: the alerts to act on, each raised once. A replayed batch finds the same."""
    over = totals.where(F.col("access_time") > limit_us)
    earlier = spark.read.schema(ALERT_SCHEMA).parquet(log_path).where(F.col("batch_id") < batch_id) if fs.exists(spark, log_path) \
        else spark.createDataFrame([], ALERT_SCHEMA)
    known = earlier.where("raised").select("hour", "job", F.lit(True).alias("_known"))
    over.join(known, ["hour", "job"], "left").select("hour", "job", "access_time", F.col("_known").isNull().alias("raised")).write.mode(
        "overwrite").parquet(f"{log_path}/batch_id={batch_id}")


def streaming_io_alerts(spark: SparkSession, stream: DataFrame, folder: str, limit_us: int = MICROS_PER_HOUR) -> DataFrame:
    """Take in what has arrived, then return every hour and job beyond ``limit_us`` with its total so
    far. Late rows count for their hour, however old, so the state holds every hour and job."""
    log_path = f"{folder}/alerts"
    q = (hourly_job_sums(stream).writeStream.outputMode("update").option("checkpointLocation", f"{folder}/checkpoint")
         .foreachBatch(lambda totals, batch_id: raise_alerts(spark, totals, batch_id, limit_us, log_path))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    log = spark.read.schema(ALERT_SCHEMA).parquet(log_path) if fs.exists(spark, log_path) else spark.createDataFrame([], ALERT_SCHEMA)
    return log.groupBy("hour", "job").agg(F.max("access_time").alias("access_time"))


STREAMING_IO_ALERTS_SQL = f"""
SELECT date_trunc('hour', make_timestamp(start_us)) AS hour, job, CAST(sum(duration) AS BIGINT) AS access_time
FROM (SELECT start_us, duration, unnest(jobs) AS job FROM io_phases WHERE {_S.ACTIVE} AND duration > 0)
WHERE job IS NOT NULL GROUP BY 1, 2 HAVING sum(duration) > 3600000000"""


# ---- Raw-slice ingestion ----

def ingest_batch(spark: SparkSession, lines: DataFrame, batch_id: int, folder: str) -> None:
    """Parse one micro-batch of delivered lines into this batch's partitions, which a replay
    overwrites. Every row keeps its delivery (file name and arrival), as the lines of one delivery
    may come in several batches and an earlier delivery after a later one."""
    parsed = materialize(classify_lines(lines).where(F.col("status").isin("valid", "invalid")), "parsed")
    parsed.where(F.col("status") == "valid").select("file_name", "arrived_at", *PHASE_COLUMNS).write.mode("overwrite").parquet(
        f"{folder}/phases/batch_id={batch_id}")
    parsed.where(F.col("status") == "invalid").select("file_name", "arrived_at", "line_no", "line", "reason").write.mode(
        "overwrite").parquet(f"{folder}/quarantine/batch_id={batch_id}")
    lines.groupBy("file_name").agg(F.min("arrived_at").alias("arrived_at")).write.mode("overwrite").parquet(
        f"{folder}/deliveries/batch_id={batch_id}")


def _of_first_deliveries(spark: SparkSession, folder: str, rows: str) -> DataFrame:
    first = spark.read.parquet(f"{folder}/deliveries").groupBy("file_name").agg(F.min("arrived_at").alias("arrived_at"))
    return spark.read.parquet(f"{folder}/{rows}").join(first, ["file_name", "arrived_at"], "left_semi")


def streaming_phase_ingest(spark: SparkSession, lines: DataFrame, folder: str) -> DataFrame:
    """Take in what has arrived, then return the phases of each file's earliest delivery so far."""
    q = (lines.writeStream.option("checkpointLocation", f"{folder}/checkpoint")
         .foreachBatch(lambda df, bid: ingest_batch(spark, df, bid, folder))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    if not fs.exists(spark, f"{folder}/phases"):
        return spark.createDataFrame([], PHASE_SCHEMA)
    out = _of_first_deliveries(spark, folder, "phases")
    return out.select(*[F.col(f.name).cast(f.dataType) for f in PHASE_SCHEMA.fields])
