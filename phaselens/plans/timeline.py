"""The phase log as a timeline: which patterns were active at every moment, and when the file system
was most crowded.

Overlapping phases are first merged per pattern or job, so that each is on or off at any moment.
Everything else follows from running sums over the moments at which one of them changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phaselens.functions import predicates as P
from phaselens.functions.columns import trimmed
from phaselens.operators.attribution import exact_sum, member_rows
from phaselens.operators.sessions import session_totals
from phaselens.operators.sweep import boundaries, running_totals
from phaselens.plans import sqltext as _S
from phaselens.plans.jobs import active_job_rows, job_records
from phaselens.sources.workspace import materialize

MICROS_PER_MINUTE = 60_000_000
_MASK_BITS = 62


def phase_timeline(phases: DataFrame, chunk_us: int = MICROS_PER_MINUTE) -> DataFrame:
    """Stretches of time, one after the other without gaps or overlaps, in which the set of active patterns
    stays the same; ``[-1]`` where no phase lists any.

    Each pattern has a bit. Its merged intervals add the bit where they start and subtract it where they
    end, so that the running sum is the set itself. More than 62 patterns take further sums."""
    valid = phases.where(F.col("end_us") > F.col("start_us"))
    rows = member_rows(valid.where(P.is_active()), "patterns", "pattern", "start_us", "end_us", distinct=True)
    ids = sorted(r.pattern for r in rows.select("pattern").distinct().collect())  # the pattern dictionary's, and unknown ones
    masks = [ids[i:i + _MASK_BITS] for i in range(0, len(ids), _MASK_BITS)] or [[]]
    span = valid.agg(F.min("start_us").alias("_from"), F.max("end_us").alias("_to")).where("_from is not null")
    span = span.select(F.explode(F.array("_from", "_to")).alias("t"), F.lit(0).alias("d"), F.lit(None).cast("int").alias("pattern"))
    changes = boundaries(session_totals(rows, "pattern", "start_us", "end_us", 0, chunk_us), "start_us", "end_us", "pattern").unionByName(span)

    def listed(own: list[int]) -> Column:
        return F.array(*map(F.lit, own)).cast("array<int>")

    def members(mask: Column, own: list[int]) -> Column:
        return F.filter(listed(own), lambda _, i: F.getbit(mask, i) == 1)

    def bit(own: list[int]) -> Column:
        position = F.array_position(listed(own), F.col("pattern")).cast("int")
        return F.when(position > 0, F.col("d") * F.call_function("shiftleft", F.lit(1).cast("long"), position - 1)).otherwise(0)

    names = [f"mask{i}" for i in range(len(masks))]
    changes = changes.groupBy("t").agg(*[F.sum(bit(own)).alias(n) for n, own in zip(names, masks)])
    stretches = running_totals(changes, names, chunk_us).select(
        "t", "length", F.concat(*[members(F.col(f"{n}_total"), own) for n, own in zip(names, masks)]).alias("_set"))
    return stretches.select(F.col("t").alias("start_us"), (F.col("t") + F.col("length")).alias("end_us"), F.col("length").alias("duration"),
                            F.when(F.size("_set") > 0, F.col("_set")).otherwise(F.array(F.lit(P.IDLE_ID))).alias("patterns"),
                            F.size("_set").alias("npatterns"))


PHASE_TIMELINE_SQL = f"""
WITH v AS (SELECT DISTINCT start_us, end_us, patterns FROM io_phases WHERE end_us > start_us),
p AS (SELECT DISTINCT start_us, end_us, unnest(patterns) AS p FROM v WHERE {_S.ACTIVE}),
t AS (SELECT t, lead(t) OVER (ORDER BY t) AS e FROM (SELECT start_us AS t FROM v UNION SELECT end_us FROM v)),
s AS (SELECT t.t, t.e, coalesce(list_sort(list(DISTINCT p.p) FILTER (WHERE p.p IS NOT NULL)), [-1]) AS set
      FROM t LEFT JOIN p ON p.start_us <= t.t AND p.end_us > t.t WHERE t.e IS NOT NULL GROUP BY t.t, t.e),
c AS (SELECT *, CASE WHEN set = lag(set) OVER (ORDER BY t) THEN 0 ELSE 1 END AS new FROM s),
g AS (SELECT *, sum(new) OVER (ORDER BY t) AS g FROM c)
SELECT min(t) AS start_us, max(e) AS end_us, max(e) - min(t) AS duration, any_value(set) AS patterns,
  CASE WHEN any_value(set) = [-1] THEN 0 ELSE len(any_value(set)) END AS npatterns
FROM g GROUP BY g"""


def _crowding_limit(segments: DataFrame, span_us: int, share: float) -> int:
    """The smallest whole number that the load exceeds during at most ``share`` percent of the span."""
    times = segments.groupBy("level").agg(F.sum("length").alias("time"))  # one row per load
    higher = Window.partitionBy().orderBy(F.desc("level")).rowsBetween(Window.unboundedPreceding, -1)
    above = times.select("level", F.coalesce(F.sum("time").over(higher), F.lit(0)).alias("above"), F.sum("time").over(Window.partitionBy()).alias("all"),
                         F.min("level").over(Window.partitionBy()).alias("lowest"))
    within = lambda time: F.col(time) * 100 <= F.lit(share) * F.lit(span_us)
    # below the lowest load there is, the load is exceeded all the time
    return above.agg(F.min(F.when(within("all") & (F.col("lowest") > 0), 0).when(within("above"), F.col("level")))).first()[0]


def congestion_episodes(phases: DataFrame, jobs: DataFrame, share: float = 1, chunk_us: int = MICROS_PER_MINUTE) -> DataFrame:
    """The stretches of time with the most distinct jobs on the file system, which take up at most ``share``
    percent of the log's time, each with the project whose jobs spent the most time in it.

    Episodes are numbered in time. A start or end of a job's presence changes its project's count from
    the episode it falls in, or the next one, onwards; so a project's time in an episode follows from its
    running count and no pairs of jobs and episodes are formed."""
    active = phases.where(P.is_active() & (F.col("end_us") > F.col("start_us")))
    first, last = active.agg(F.min("start_us"), F.max("end_us")).first()
    present = session_totals(active_job_rows(active, "start_us", "end_us"), "job", "start_us", "end_us", 0, 60 * chunk_us)
    projects = job_records(jobs).select(F.col("job_id").alias("job"), F.lower(trimmed(F.col("project"))).alias("project"))
    changes = boundaries(present.join(projects, "job", "left"), "start_us", "end_us", "project").groupBy("project", "t").agg(F.sum("d").alias("d"))
    changes = materialize(changes, "project-changes")

    load = running_totals(changes.groupBy("t").agg(F.sum("d").alias("d")), ["d"], chunk_us).select("t", "d", F.col("d_total").alias("level"), "length")
    load = materialize(load, "job-load")
    limit = _crowding_limit(load, (last or 0) - (first or 0), share) or 0
    crowded = F.col("level") > limit
    begins = F.when(crowded & (F.col("level") - F.col("d") <= limit), 1).otherwise(0)
    # the instant after the last one only closes it: it is added so that the last stretch keeps its length
    end = load.agg(F.max(F.col("t") + F.col("length")).alias("t")).where("t is not null").select("t", F.lit(0).alias("level"), F.lit(0).alias("begin"))
    numbered = running_totals(load.select("t", "level", begins.alias("begin")).unionByName(end), ["begin"], chunk_us).select(
        "t", "level", "length", crowded.alias("crowded"), F.col("begin_total").alias("episode"))
    numbered = materialize(numbered, "numbered-load")
    episodes = numbered.where("crowded").groupBy("episode").agg(
        F.min("t").alias("start_us"), F.max(F.col("t") + F.col("length")).alias("end_us"), F.max("level").cast("long").alias("peak_jobs"),
        exact_sum(F.col("level") * F.col("length")).alias("job_time"))

    # changes within an episode count from their own time, those before it from its start
    moved = changes.join(numbered.select("t", "crowded", "episode"), "t").select(
        "project", F.when(F.col("crowded"), F.col("episode")).otherwise(F.col("episode") + 1).alias("episode"), "d", F.when(F.col("crowded"), F.col("t")).alias("t"))
    moved = moved.join(episodes.select("episode", "start_us", "end_us"), "episode")
    moved = moved.groupBy("project", "episode").agg(
        F.sum("d").alias("d"), F.sum(F.col("d") * (F.col("end_us") - F.coalesce("t", "start_us"))).alias("time"))
    in_time = Window.partitionBy("project").orderBy("episode")
    count = F.sum("d").over(in_time.rowsBetween(Window.unboundedPreceding, 0))
    spans = moved.select("project", "episode", "time", (count - F.col("d")).alias("_before"), count.alias("_after"),
                         F.coalesce(F.lead("episode").over(in_time) - 1, F.lit(episodes.agg(F.max("episode")).scalar())).alias("_until"))
    until = F.when(F.col("_after") > 0, F.col("_until")).otherwise(F.col("episode"))
    spans = spans.select("project", F.col("episode").alias("_first"), "time", "_before", "_after", F.explode(F.sequence("episode", until)).alias("episode"))
    own = F.col("episode") == F.col("_first")
    length = F.col("end_us") - F.col("start_us")
    shares = spans.join(episodes, "episode").select(*episodes.columns, "project", F.when(own, F.col("time") + F.col("_before") * length).otherwise(F.col("_after") * length).alias("project_time"))
    largest = F.min(F.struct((-F.col("project_time")).alias("time"), F.col("project").isNull().alias("unknown"), "project"))
    found = shares.groupBy(*episodes.columns).agg(largest.alias("_most"))
    return found.select("start_us", "end_us", "peak_jobs", "job_time", "_most.project", (-F.col("_most.time")).cast("long").alias("project_time"))


CONGESTION_EPISODES_SQL = f"""
WITH a AS (SELECT DISTINCT start_us, end_us, jobs FROM io_phases WHERE {_S.ACTIVE} AND end_us > start_us),
j AS (SELECT DISTINCT job, start_us, end_us FROM a, unnest(a.jobs) AS l(job) WHERE job IS NOT NULL),
o AS (SELECT *, max(end_us) OVER (PARTITION BY job ORDER BY start_us, end_us ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM j),
i AS (SELECT *, sum(CASE WHEN start_us <= before THEN 0 ELSE 1 END) OVER (PARTITION BY job ORDER BY start_us, end_us ROWS UNBOUNDED PRECEDING) AS k FROM o),
m AS (SELECT job, min(start_us) AS s, max(end_us) AS e FROM i GROUP BY job, k),
x AS (SELECT t, sum(d) AS d FROM (SELECT s AS t, 1 AS d FROM m UNION ALL SELECT e, -1 FROM m) GROUP BY t),
l AS (SELECT t, lead(t) OVER (ORDER BY t) AS e, sum(d) OVER (ORDER BY t) AS load FROM x),
n AS (SELECT min(n) AS n FROM (SELECT 0 AS n UNION SELECT load FROM l) c
      WHERE (SELECT coalesce(sum(e - t), 0) FROM l WHERE load > c.n) * 100 <= (SELECT max(end_us) - min(start_us) FROM a)),
h AS (SELECT l.*, CASE WHEN t = lag(e) OVER (ORDER BY t) THEN 0 ELSE 1 END AS new FROM l, n WHERE load > n.n AND e IS NOT NULL),
g AS (SELECT *, sum(new) OVER (ORDER BY t) AS g FROM h),
ep AS (SELECT min(t) AS s, max(e) AS e, max(load) AS peak, sum(load * (e - t)) AS job_time FROM g GROUP BY g),
r AS (SELECT DISTINCT job_id, lower(trim(project)) AS project FROM hpc_jobs),
p AS (SELECT ep.s, r.project, sum(least(m.e, ep.e) - greatest(m.s, ep.s)) AS time
      FROM ep JOIN m ON m.s < ep.e AND m.e > ep.s LEFT JOIN r ON r.job_id = m.job GROUP BY 1, 2),
b AS (SELECT *, row_number() OVER (PARTITION BY s ORDER BY time DESC, project ASC NULLS LAST) AS place FROM p)
SELECT ep.s AS start_us, ep.e AS end_us, CAST(peak AS BIGINT) AS peak_jobs, CAST(job_time AS BIGINT) AS job_time, b.project, CAST(b.time AS BIGINT) AS project_time
FROM ep JOIN b ON b.s = ep.s AND b.place = 1"""
