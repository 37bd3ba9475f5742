"""Pattern analyses: counts per pattern, pattern pairs and exact pattern sets, pattern kinds,
ids missing from the dictionary, per-pattern duration profiles, and per-day shares.

Per-row generators are bounded by the dictionary: a phase yields at most one entry per
distinct pattern id (and one per pair of them), never one per pair of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phaselens.functions import predicates as P
from phaselens.functions.columns import PATTERN_IDS, pattern_set, pct, utc_day
from phaselens.operators.attribution import exact_sum, member_rows
from phaselens.operators.distribution import profile
from phaselens.operators.ranking import top_k, top_k_per_group, top_k_with_ties
from phaselens.plans import sqltext as _S
from phaselens.plans.questions import pattern_time_by_group


def pattern_phase_counts(phases: DataFrame) -> DataFrame:
    """For each pattern 0..21: active rows containing it, alone, and with others."""
    rows = member_rows(phases.where(P.is_active()), "patterns", "pattern",
                       F.size("patterns").alias("_len"), distinct=True)
    counts = rows.where(F.col("pattern").isin(PATTERN_IDS)).groupBy("pattern").agg(
        F.count("*").alias("present"), F.count_if(F.col("_len") == 1).alias("alone"),
        F.count_if(F.col("_len") > 1).alias("concurrent"))
    skeleton = phases.sparkSession.range(len(PATTERN_IDS)).select(
        F.col("id").cast("int").alias("pattern"), *[F.lit(0).cast("long").alias(c)
                                                    for c in ("present", "alone", "concurrent")])
    return counts.unionByName(skeleton).groupBy("pattern").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("present", "alone", "concurrent")])


def pattern_pair_time(phases: DataFrame) -> DataFrame:
    """Each unordered pair of distinct ids active together: rows holding both and their time."""
    ids = F.array_sort(F.filter(F.array_distinct(F.col("patterns")), lambda x: x.isNotNull()))
    pairs = F.flatten(F.transform(
        ids, lambda a, i: F.transform(F.slice(ids, i + 2, F.size(ids)),
                                      lambda b: F.struct(a.alias("pattern_a"), b.alias("pattern_b")))))
    rows = phases.where(P.is_active()).select("duration", F.inline(pairs))
    return rows.groupBy("pattern_a", "pattern_b").agg(F.count("*").alias("phases"),
                                                       exact_sum("duration").alias("time"))


def pattern_set_frequency(phases: DataFrame) -> DataFrame:
    """Each exact set of distinct pattern ids among active rows, with its rows, time and share."""
    active = phases.where(P.is_active())
    sets = active.groupBy(pattern_set().alias("pattern_set")).agg(
        F.count("*").alias("phases"), exact_sum("duration").alias("total_time"))
    active_time = active.agg(exact_sum("duration")).scalar()
    return sets.select("pattern_set", "phases", "total_time",
                       pct(F.col("total_time"), active_time).alias("time_pct"))


def top_pattern_sets(phases: DataFrame, k: int = 10) -> DataFrame:
    sets = pattern_set_frequency(phases)
    return top_k(sets, "total_time", "pattern_set", k).select("rank", "pattern_set", "phases", "total_time")


def with_kinds(phases: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``phases`` with the distinct kinds of their patterns as ``kinds``. The dictionary is a fixed,
    small table; its id-to-kind map is evaluated once as a scalar subquery and applied to each row's
    list without a join."""
    kind_map = dictionary.agg(F.map_from_entries(F.collect_list(
        F.struct(F.col("pattern_id").cast("int"), F.col("kind"))))).scalar()
    kinds = F.array_distinct(F.filter(
        F.transform(F.col("patterns"), lambda p: F.when(p.isNotNull(), F.try_element_at(F.col("kinds"), p))),
        lambda k: k.isNotNull()))
    return phases.withColumn("kinds", kind_map).withColumn("kinds", kinds)


def pattern_kind_time(phases: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Per pattern kind: active rows holding at least one pattern of that kind, their time and
    share."""
    active = with_kinds(phases.where(P.is_active()), dictionary)
    per_kind = active.select(F.explode("kinds").alias("kind"), "duration").groupBy("kind").agg(
        F.count("*").alias("phases"), exact_sum("duration").alias("time"))
    all_kinds = dictionary.select("kind").distinct().select(
        "kind", F.lit(0).cast("long").alias("phases"), F.lit(0).cast("long").alias("time"))
    merged = per_kind.unionByName(all_kinds).groupBy("kind").agg(
        F.sum("phases").cast("long").alias("phases"), F.sum("time").cast("long").alias("time"))
    active_time = phases.where(P.is_active()).agg(exact_sum("duration")).scalar()
    return merged.select("kind", "phases", "time", pct(F.col("time"), active_time).alias("pct"))


def unknown_pattern_ids(phases: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Ids other than -1 used in any row but absent from the dictionary, with rows and time."""
    rows = member_rows(phases, "patterns", "pattern", "duration", distinct=True).where(F.col("pattern") != -1)
    per_id = rows.groupBy("pattern").agg(F.count("*").alias("phases"), exact_sum("duration").alias("time"))
    known = dictionary.select(F.col("pattern_id").cast("int").alias("pattern"))
    return per_id.join(F.broadcast(known), "pattern", "left_anti")


def duration_profile_by_pattern(phases: DataFrame) -> DataFrame:
    """Duration profile of the active rows containing each pattern id (once per row)."""
    rows = member_rows(phases.where(P.is_active()), "patterns", "pattern", "duration", distinct=True)
    return profile(rows, "duration", by=["pattern"])


def pattern_time_shares_by_day(phases: DataFrame) -> DataFrame:
    """Question 6a per UTC start day: 22 rows for each day with active rows."""
    t = pattern_time_by_group(phases.withColumn("day", utc_day("start_us")), by=["day"])
    return t.select("day", F.col("pattern").cast("int").alias("pattern"), "alone_time", "concurrent_time",
                    "active_time", pct(F.col("alone_time"), F.col("active_time")).alias("alone_pct"),
                    pct(F.col("concurrent_time"), F.col("active_time")).alias("concurrent_pct"))


def top_patterns_by_day(phases: DataFrame, k: int = 3) -> DataFrame:
    """Question 6b per day: the k best combined shares, equal scores merged (zeros included)."""
    t = pattern_time_by_group(phases.withColumn("day", utc_day("start_us")), by=["day"]).withColumn(
        "score", F.col("alone_time") + F.col("concurrent_time"))
    ranked = top_k_with_ties(t, "score", "pattern", k, group=["day", "active_time"], members="_ids")
    return ranked.select("day", "rank", F.array_join("_ids", ",").alias("patterns"),
                         pct(F.col("score"), F.col("active_time")).alias("total_pct"), "is_tie")


def job_pattern_time(phases: DataFrame) -> DataFrame:
    """Per (job, pattern): one contribution per job occurrence and distinct pattern of a row."""
    active = phases.where(P.is_active())
    rows = active.select(F.explode("jobs").alias("job"), "patterns", "duration").where(F.col("job").isNotNull())
    rows = rows.select("job", F.explode(F.array_distinct("patterns")).alias("pattern"), "duration").where(
        F.col("pattern").isNotNull())
    return rows.groupBy("job", "pattern").agg(F.count("*").alias("phases"), exact_sum("duration").alias("time"))


def top_jobs_per_pattern(phases: DataFrame, k: int = 10) -> DataFrame:
    """For each pattern 0..21, the k jobs with the most time in active rows containing it."""
    active = phases.where(P.is_active())
    rows = active.select(F.explode(F.array_distinct("patterns")).alias("pattern"), "jobs", "duration").where(
        F.col("pattern").isin(PATTERN_IDS))
    rows = rows.select("pattern", F.explode("jobs").alias("job"), "duration").where(F.col("job").isNotNull())
    per_pair = rows.groupBy("pattern", "job").agg(exact_sum("duration").alias("time"))
    return top_k_per_group(per_pair, ["pattern"], "time", "job", k).select("pattern", "rank", "job", "time")


PATTERN_PHASE_COUNTS_SQL = f"""
WITH a AS (SELECT patterns FROM io_phases WHERE {_S.ACTIVE}), p AS (SELECT range AS pattern FROM range(22))
SELECT CAST(p.pattern AS INTEGER) AS pattern,
  (SELECT count(*) FROM a WHERE list_contains(patterns, p.pattern)) AS present,
  (SELECT count(*) FROM a WHERE len(patterns) = 1 AND patterns[1] = p.pattern) AS alone,
  (SELECT count(*) FROM a WHERE len(patterns) > 1 AND list_contains(patterns, p.pattern)) AS concurrent
FROM p"""

PATTERN_PAIR_TIME_SQL = f"""
WITH a AS (SELECT list_distinct(patterns) AS ps, duration FROM io_phases WHERE {_S.ACTIVE}),
e AS (SELECT ps, duration, unnest(ps) AS x FROM a),
pr AS (SELECT x AS pattern_a, unnest(ps) AS pattern_b, duration FROM e)
SELECT CAST(pattern_a AS INTEGER) AS pattern_a, CAST(pattern_b AS INTEGER) AS pattern_b, count(*) AS phases,
       CAST(coalesce(sum(duration), 0) AS BIGINT) AS time
FROM pr WHERE pattern_a < pattern_b GROUP BY 1, 2"""

_SETS = f"""
SELECT array_to_string(list_sort(list_distinct(patterns)), ',') AS pattern_set, count(*) AS phases,
       CAST(coalesce(sum(duration), 0) AS BIGINT) AS total_time
FROM io_phases WHERE {_S.ACTIVE} GROUP BY 1"""

PATTERN_SET_FREQUENCY_SQL = f"""
WITH s AS ({_SETS}),
t AS (SELECT CAST(coalesce(sum(duration), 0) AS BIGINT) AS tot FROM io_phases WHERE {_S.ACTIVE})
SELECT pattern_set, phases, total_time,
       CASE WHEN tot <> 0 THEN CAST(total_time AS DOUBLE) / CAST(tot AS DOUBLE) * 100 END AS time_pct FROM s, t"""

TOP_PATTERN_SETS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_time DESC, pattern_set COLLATE C) AS INTEGER) AS rank,
       pattern_set, phases, total_time
FROM ({_SETS}) ORDER BY total_time DESC, pattern_set COLLATE C LIMIT 10"""

PATTERN_KIND_TIME_SQL = f"""
WITH a AS (SELECT patterns, duration FROM io_phases WHERE {_S.ACTIVE}),
t AS (SELECT CAST(coalesce(sum(duration), 0) AS BIGINT) AS tot FROM a),
k AS (SELECT kind, list(pattern_id) AS ids FROM access_patterns GROUP BY kind),
r AS (SELECT k.kind, count(a.patterns) AS phases, CAST(coalesce(sum(a.duration), 0) AS BIGINT) AS time
      FROM k LEFT JOIN a ON list_has_any(a.patterns, k.ids) GROUP BY k.kind)
SELECT r.kind, r.phases, r.time,
       CASE WHEN t.tot <> 0 THEN CAST(r.time AS DOUBLE) / CAST(t.tot AS DOUBLE) * 100 END AS pct FROM r, t"""

UNKNOWN_PATTERN_IDS_SQL = """
WITH e AS (SELECT unnest(list_distinct(patterns)) AS pattern, duration FROM io_phases)
SELECT CAST(pattern AS INTEGER) AS pattern, count(*) AS phases, CAST(coalesce(sum(duration), 0) AS BIGINT) AS time
FROM e WHERE pattern IS NOT NULL AND pattern <> -1
  AND pattern NOT IN (SELECT pattern_id FROM access_patterns) GROUP BY 1"""

DURATION_PROFILE_BY_PATTERN_SQL = _S.profile_sql(
    f"SELECT unnest(list_distinct(patterns)) AS g, duration AS x FROM io_phases WHERE {_S.ACTIVE}", group="pattern")

_DAY = "CAST(make_timestamp(start_us) AS DATE)"

PATTERN_TIME_SHARES_BY_DAY_SQL = f"""
WITH a AS (SELECT {_DAY} AS day, duration, patterns FROM io_phases WHERE {_S.ACTIVE}),
d AS (SELECT day, CAST(coalesce(sum(duration), 0) AS BIGINT) AS active_time FROM a GROUP BY day),
p AS (SELECT range AS pattern FROM range(22)),
s AS (SELECT d.day, CAST(p.pattern AS INTEGER) AS pattern,
  CAST(coalesce((SELECT sum(duration) FROM a WHERE a.day = d.day AND len(patterns) = 1 AND patterns[1] = p.pattern),
                0) AS BIGINT) AS alone_time,
  CAST(coalesce((SELECT sum(duration) FROM a WHERE a.day = d.day AND len(patterns) > 1
                 AND list_contains(patterns, p.pattern)), 0) AS BIGINT) AS concurrent_time,
  d.active_time FROM d, p)
SELECT day, pattern, alone_time, concurrent_time, active_time,
  CASE WHEN active_time <> 0 THEN CAST(alone_time AS DOUBLE) / CAST(active_time AS DOUBLE) * 100 END AS alone_pct,
  CASE WHEN active_time <> 0 THEN CAST(concurrent_time AS DOUBLE) / CAST(active_time AS DOUBLE) * 100 END
    AS concurrent_pct
FROM s"""

TOP_PATTERNS_BY_DAY_SQL = f"""
WITH s AS (SELECT day, pattern, alone_time + concurrent_time AS score, active_time
           FROM ({PATTERN_TIME_SHARES_BY_DAY_SQL})),
g AS (SELECT day, score, max(active_time) AS active_time, list_sort(list(pattern)) AS ids FROM s GROUP BY day, score),
r AS (SELECT *, dense_rank() OVER (PARTITION BY day ORDER BY score DESC) AS rk FROM g)
SELECT day, CAST(rk AS INTEGER) AS rank, array_to_string(ids, ',') AS patterns,
  CASE WHEN active_time <> 0 THEN CAST(score AS DOUBLE) / CAST(active_time AS DOUBLE) * 100 END AS total_pct,
  len(ids) > 1 AS is_tie
FROM r WHERE rk <= 3"""

JOB_PATTERN_TIME_SQL = f"""
WITH j AS (SELECT unnest(jobs) AS job, patterns, duration FROM io_phases WHERE {_S.ACTIVE}),
p AS (SELECT job, unnest(list_distinct(patterns)) AS pattern, duration FROM j WHERE job IS NOT NULL)
SELECT job, CAST(pattern AS INTEGER) AS pattern, count(*) AS phases, CAST(coalesce(sum(duration), 0) AS BIGINT) AS time
FROM p WHERE pattern IS NOT NULL GROUP BY 1, 2"""

TOP_JOBS_PER_PATTERN_SQL = f"""
WITH p AS (SELECT unnest(list_distinct(patterns)) AS pattern, jobs, duration FROM io_phases WHERE {_S.ACTIVE}),
j AS (SELECT pattern, unnest(jobs) AS job, duration FROM p WHERE pattern BETWEEN 0 AND 21),
t AS (SELECT pattern, job, CAST(coalesce(sum(duration), 0) AS BIGINT) AS time FROM j WHERE job IS NOT NULL
      GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY pattern ORDER BY time DESC, job) AS rk FROM t)
SELECT CAST(pattern AS INTEGER) AS pattern, CAST(rk AS INTEGER) AS rank, job, time FROM r WHERE rk <= 10"""


def dominant_pattern_per_job(phases: DataFrame) -> DataFrame:
    """For each job, the pattern with the most time alongside it (equal times: lower id), its
    time, and that time's share of the job's total access time."""
    from phaselens.plans.questions import job_access_time_totals

    per_pair = job_pattern_time(phases)
    best = top_k_per_group(per_pair, ["job"], "time", "pattern", 1).select(
        "job", "pattern", F.col("time").alias("pattern_time"))
    totals = job_access_time_totals(phases)
    return best.join(totals, "job").select("job", "pattern", "pattern_time", "total_duration",
                                           pct(F.col("pattern_time"), F.col("total_duration")).alias("pct"))


DOMINANT_PATTERN_PER_JOB_SQL = f"""
WITH p AS ({JOB_PATTERN_TIME_SQL}),
b AS (SELECT job, pattern, time, row_number() OVER (PARTITION BY job ORDER BY time DESC, pattern) AS rk FROM p),
t AS (SELECT job, CAST(coalesce(sum(duration), 0) AS BIGINT) AS total_duration
      FROM (SELECT unnest(jobs) AS job, duration FROM io_phases WHERE {_S.ACTIVE}) WHERE job IS NOT NULL GROUP BY job)
SELECT b.job, b.pattern, b.time AS pattern_time, t.total_duration,
  CASE WHEN t.total_duration <> 0 THEN CAST(b.time AS DOUBLE) / CAST(t.total_duration AS DOUBLE) * 100 END AS pct
FROM b JOIN t ON t.job = b.job WHERE b.rk = 1"""


def pattern_transition_counts(phases: DataFrame, chunk_us: int = 3_600_000_000) -> DataFrame:
    """How often one pattern set follows another among the active phases of the same job, in
    start order (equal starts by end, then set): ``from_set, to_set, transitions``.

    The previous phase of a job is found per time chunk of that job, and the first phase of a
    chunk takes the last phase of the job's previous non-empty chunk from a small per-chunk
    table, so a job in a large share of rows is never ordered in one task."""
    from phaselens.plans.jobs import active_job_rows

    rows = active_job_rows(phases.withColumn("_set", pattern_set()), "start_us", "end_us", "_set").where(
        F.col("start_us").isNotNull() & F.col("end_us").isNotNull()).withColumn(
        "_chunk", F.floor(F.col("start_us") / F.lit(chunk_us)).cast("long"))
    key = F.struct("start_us", "end_us", "_set")
    last = rows.groupBy("job", "_chunk").agg(F.max_by("_set", key).alias("_last"))
    by_job = Window.partitionBy("job").orderBy("_chunk")
    last = last.select(F.col("job").alias("_j"), F.col("_chunk").alias("_c"),
                       F.lag("_last").over(by_job).alias("_carry"))
    inside = Window.partitionBy("job", "_chunk").orderBy("start_us", "end_us", "_set")
    r = rows.join(last, (F.col("job") == F.col("_j")) & (F.col("_chunk") == F.col("_c")))
    prev = F.coalesce(F.lag("_set").over(inside), F.col("_carry"))
    steps = r.select(prev.alias("from_set"), F.col("_set").alias("to_set")).where(F.col("from_set").isNotNull())
    return steps.groupBy("from_set", "to_set").agg(F.count("*").alias("transitions"))


_RUN = ["first_set", "second_set", "third_set"]


def job_phase_sequences(phases: DataFrame, k: int = 10, chunk_us: int = 3_600_000_000) -> DataFrame:
    """For each job, its ``k`` most frequent runs of three consecutive pattern sets (equal counts by
    the sets), in the order of its active phases; repeated phases count once.

    The phases of a job are ordered in one task, unless they are too many: ``chunk_us`` sets the time
    chunks of such jobs."""
    from phaselens.operators.skew import split_large_groups
    from phaselens.plans.jobs import active_job_rows

    small, large = split_large_groups(active_job_rows(phases.withColumn("_set", pattern_set()), "start_us", "end_us", "_set"), ["job"])
    along = Window.partitionBy("job").orderBy("start_us", "end_us", "_set")
    phase = F.struct("start_us", "end_us", "_set")
    rows = small.withColumn("_again", F.lag(phase).over(along).eqNullSafe(phase)).where("not _again")
    rows = rows.select("job", F.lag("_set", 2).over(along).alias("first_set"), F.lag("_set").over(along).alias("second_set"), F.col("_set").alias("third_set"))
    counts = rows.where("first_set is not null").groupBy("job", *_RUN).agg(F.count("*").alias("occurrences"))
    rank = F.row_number().over(Window.partitionBy("job").orderBy(F.desc("occurrences"), *_RUN))
    best = lambda runs: runs.withColumn("rank", rank).where(F.col("rank") <= k).select("job", "rank", *_RUN, "occurrences")
    return best(counts) if large is None else best(counts).unionByName(best(_chunked_run_counts(large, chunk_us)))


def _chunked_run_counts(rows: DataFrame, chunk_us: int) -> DataFrame:
    """How often each run of three pattern sets occurs in jobs with any number of phases.

    Runs are counted inside time chunks of each job first. Only the two first and two last phases of
    a chunk leave it, to form the runs that cross chunks, so no job is ordered in one task."""
    from phaselens.sources.workspace import materialize

    chunk = F.floor(F.col("start_us") / F.lit(chunk_us)).cast("long")
    inside = Window.partitionBy("job", "_chunk").orderBy("start_us", "end_us", "_set")
    rows = rows.withColumn("_chunk", chunk)
    phase = F.struct("start_us", "end_us", "_set")
    rows = rows.withColumn("_again", F.lag(phase).over(inside).eqNullSafe(phase)).where("not _again")
    rows = rows.select("job", "_chunk", F.lag("_set", 2).over(inside).alias("first_set"), F.lag("_set").over(inside).alias("second_set"),
                       F.col("_set").alias("third_set"), F.row_number().over(inside).alias("_at"), F.lead("_set", 2).over(inside).isNull().alias("_last"))
    none = F.lit(None)
    whole = F.when(F.col("_at") > 2, F.struct(none.cast("long").alias("_chunk"), none.cast("int").alias("_at"), "first_set", "second_set", "third_set"))
    edge = F.when((F.col("_at") <= 2) | F.col("_last"), F.struct("_chunk", "_at", none.cast("string").alias("first_set"),
                                                               none.cast("string").alias("second_set"), "third_set"))
    parts = rows.select("job", F.inline(F.filter(F.array(whole, edge), lambda x: x.isNotNull())))
    parts = materialize(parts.groupBy(*parts.columns).agg(F.count("*").alias("occurrences")), "phase-runs")
    along = Window.partitionBy("job").orderBy("_chunk", "_at")
    crossing = parts.where("_chunk is not null").select(
        "job", "_at", F.lag("third_set", 2).over(along).alias("first_set"), F.lag("third_set").over(along).alias("second_set"), "third_set",
        "occurrences").where("_at <= 2 and first_set is not null").drop("_at")
    return parts.where("_chunk is null").select(*crossing.columns).unionByName(crossing).groupBy("job", *_RUN).agg(
        F.sum("occurrences").alias("occurrences"))


JOB_PHASE_SEQUENCES_SQL = f"""
WITH p AS (SELECT DISTINCT unnest(jobs) AS job, start_us, end_us,
                  array_to_string(list_sort(list_distinct(patterns)), ',') AS s FROM io_phases WHERE {_S.ACTIVE}),
w AS (SELECT job, lag(s, 2) OVER o AS first_set, lag(s) OVER o AS second_set, s AS third_set
      FROM p WHERE job IS NOT NULL WINDOW o AS (PARTITION BY job ORDER BY start_us, end_us, s)),
c AS (SELECT job, first_set, second_set, third_set, count(*) AS occurrences FROM w WHERE first_set IS NOT NULL GROUP BY ALL)
SELECT job, CAST(row_number() OVER (PARTITION BY job ORDER BY occurrences DESC, first_set, second_set, third_set) AS INTEGER) AS rank,
       first_set, second_set, third_set, occurrences FROM c QUALIFY rank <= 10"""
