"""I/O bursts of jobs, reported as they end while the phase log streams in.

The bursts of a micro-batch are formed first. They are then joined with the known bursts of the same
jobs around that time, which a late phase may extend or connect. Bursts that change or vanish are
written as corrections, so the table of bursts is at any time what the phases so far give.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from phaselens.functions import predicates as P
from phaselens.operators.sessions import session_totals
from phaselens.plans.jobs import job_io_bursts
from phaselens.sources.workspace import materialize
from phaselens.streaming.update_log import current_rows, write_changes

BURST_COLUMNS = ["job", "burst_start_us", "burst_end_us", "phases", "busy_time"]
KEYS = ["job", "burst_start_us"]
#: ``ended``: later phases show that the burst is over. ``replaced``: a correction put another in its place.
LOG_SCHEMA = T.StructType([T.StructField(c, T.LongType()) for c in BURST_COLUMNS] + [T.StructField(c, T.BooleanType()) for c in ("ended", "replaced")])
_CHUNK_US = 3_600_000_000


def merge_bursts(phases: DataFrame, batch_id: int, log_path: str, gap_us: int) -> None:
    """Write what the phases of one micro-batch change. A replayed batch starts from the same bursts
    and writes the same changes."""
    spark = phases.sparkSession
    new = materialize(job_io_bursts(phases.where(F.col("start_us").isNotNull() & F.col("end_us").isNotNull()), gap_us), "new-bursts")
    known = materialize(current_rows(spark, log_path, KEYS, LOG_SCHEMA, batch_id).where("not replaced"), "known-bursts")
    latest = new.agg(F.max("burst_start_us")).first()[0]
    if latest is None:
        return
    over = F.col("burst_end_us") + F.lit(gap_us) < F.lit(latest)
    if known.isEmpty():  # nothing to extend or correct
        write_changes(new.withColumn("ended", over).withColumn("replaced", F.lit(False)), log_path, KEYS, batch_id)
        return
    reach = F.greatest("burst_start_us", "burst_end_us") + F.lit(gap_us)
    spans = new.groupBy("job").agg(F.min("burst_start_us").alias("_from"), F.max(reach).alias("_to"))
    near = known.join(spans, "job").where((reach >= F.col("_from")) & (F.col("burst_start_us") <= F.col("_to"))).select(*BURST_COLUMNS, "ended")
    parts = near.select(*BURST_COLUMNS).unionByName(new)
    merged = session_totals(parts, "job", "burst_start_us", "burst_end_us", gap_us, _CHUNK_US, "phases", "busy_time").select(*BURST_COLUMNS)
    merged = materialize(merged.withColumn("ended", over).withColumn("replaced", F.lit(False)), "merged-bursts")
    gone = near.join(merged, KEYS, "left_anti").withColumn("replaced", F.lit(True))
    same = merged.join(known.select(*BURST_COLUMNS, F.col("ended").alias("_ended")), BURST_COLUMNS, "left")
    changed = same.withColumn("ended", F.col("ended") | F.coalesce("_ended", F.lit(False))).where("_ended is null or _ended != ended").drop("_ended")
    closed = known.where(~F.col("ended") & over).join(near, KEYS, "left_anti").withColumn("ended", F.lit(True))
    names = LOG_SCHEMA.fieldNames()
    write_changes(changed.select(names).unionByName(gone.select(names)).unionByName(closed.select(names)), log_path, KEYS, batch_id)


def streaming_io_bursts(spark: SparkSession, stream: DataFrame, folder: str, gap_us: int = 60_000_000) -> DataFrame:
    """Take in what has arrived, then return all bursts so far, open ones included. ``folder``/bursts
    holds, batch by batch, the bursts reported as ended and the corrections of earlier reports."""
    log_path = f"{folder}/bursts"
    query = (stream.where(P.is_active()).writeStream.option("checkpointLocation", f"{folder}/checkpoint")
             .foreachBatch(lambda phases, batch_id: merge_bursts(phases, batch_id, log_path, gap_us)).trigger(availableNow=True).start())
    query.awaitTermination()
    return current_rows(spark, log_path, KEYS, LOG_SCHEMA).where("not replaced").select(*BURST_COLUMNS)
