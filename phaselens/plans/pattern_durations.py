"""What access patterns have to do with how long phases last: the time each one adds, and whether
phases with it came to last longer or shorter."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phaselens.functions import predicates as P
from phaselens.functions.columns import PATTERN_IDS
from phaselens.operators.distribution import PROFILE_RANKS, band_of
from phaselens.operators.least_squares import non_negative_least_squares
from phaselens.plans import sqltext as _S
from phaselens.sources.workspace import materialize


def _known_patterns() -> Column:
    return F.array_intersect(F.array_distinct("patterns"), F.lit(PATTERN_IDS))


def pattern_time_costs(phases: DataFrame) -> DataFrame:
    """The microseconds that each pattern adds to a phase, estimated from phases with several patterns.

    One scan counts the phases and sums the durations of each set of patterns. From these sums follows
    how often each two patterns meet, which is all that the estimate needs."""
    active = phases.where(P.is_active() & (F.col("duration") > 0))
    sets = active.groupBy(F.array_sort(_known_patterns()).alias("_ids")).agg(F.count("*").alias("n"), F.sum(F.col("duration").cast("decimal(38,0)")).alias("time"))
    pairs = sets.select("_ids", "n", "time", F.explode("_ids").alias("a")).select("a", F.explode("_ids").alias("b"), "n", "time")
    together, time = np.zeros((len(PATTERN_IDS),) * 2), np.zeros(len(PATTERN_IDS))
    for a, b, n, total in pairs.groupBy("a", "b").agg(F.sum("n"), F.sum("time").cast("double")).collect():  # at most 22 x 22 rows
        together[a, b] = n
        if a == b:
            time[a] = total
    costs = non_negative_least_squares(together, time)
    rows = [(p, int(together[p, p]), float(round(costs[p]))) for p in PATTERN_IDS]
    return phases.sparkSession.createDataFrame(rows, "pattern int, phases long, cost_us double")


def duration_drift(phases: DataFrame, split: int | None = None) -> DataFrame:
    """Per pattern, how phase durations differ before and from ``split`` on (epoch microseconds, by
    default the middle of the log): both medians, and the largest gap between the two distributions.

    Equal durations are counted first. Running counts are then taken within narrow bands of durations,
    whose offsets come from a small table, so that no task orders all phases of a common pattern."""
    if split is None:
        split = phases.agg(F.floor((F.min("start_us").cast("decimal(38,0)") + F.max("start_us")) / 2).cast("long")).first()[0]
    late = F.col("start_us") >= F.lit(split)
    rows = phases.where(P.is_active() & F.col("duration").isNotNull()).select(F.explode(_known_patterns()).alias("pattern"), "duration", late.alias("_late"))
    counts = materialize(rows.groupBy("pattern", "duration").agg(F.count_if(~F.col("_late")).alias("earlier"), F.count_if("_late").alias("later")).withColumn(
        "_band", band_of(F.col("duration"))), "pattern-durations")
    halves, of_pattern = ("earlier", "later"), Window.partitionBy("pattern")
    bands = counts.groupBy("pattern", "_band").agg(*[F.sum(h).alias(f"_{h}") for h in halves])
    bands = bands.select("pattern", "_band", *[(F.sum(f"_{h}").over(of_pattern.orderBy("_band")) - F.col(f"_{h}")).alias(f"_{h}_before") for h in halves],
                         *[F.sum(f"_{h}").over(of_pattern).alias(f"_{h}_all") for h in halves])
    upto = Window.partitionBy("pattern", "_band").orderBy("duration")
    ranked = counts.join(bands, ["pattern", "_band"])
    for h in halves:
        ranked = ranked.withColumn(f"_{h}_upto", F.col(f"_{h}_before") + F.sum(h).over(upto))

    def median(h: str) -> Column:
        last = F.col(f"_{h}_upto")
        at = [F.max(F.when((last - F.col(h) < rank) & (rank <= last), F.col("duration"))).cast("double")
              for rank in (PROFILE_RANKS[name](F.col(f"_{h}_all")) for name in ("_med_lo", "_med_hi"))]
        return ((at[0] + at[1]) / 2).alias(f"{h}_median")

    shares = [F.try_divide(F.col(f"_{h}_upto").cast("double"), F.col(f"_{h}_all")) for h in halves]
    found = ranked.groupBy("pattern").agg(*[F.sum(h).alias(h) for h in halves], *map(median, halves), F.max(F.abs(shares[0] - shares[1])).alias("distance"))
    every = phases.sparkSession.range(len(PATTERN_IDS)).select(F.col("id").cast("int").alias("pattern"))
    return every.join(found, "pattern", "left").fillna(0, list(halves))


DURATION_DRIFT_SQL = f"""
WITH s AS (SELECT (min(start_us) + max(start_us)) // 2 AS at FROM io_phases),
r AS (SELECT unnest(list_distinct(patterns)) AS pattern, duration, start_us >= s.at AS late FROM io_phases, s WHERE {_S.ACTIVE} AND duration IS NOT NULL),
n AS (SELECT pattern, count(*) FILTER (NOT late) AS earlier, count(*) FILTER (late) AS later, median(duration) FILTER (NOT late) AS earlier_median,
        median(duration) FILTER (late) AS later_median FROM r GROUP BY pattern),
c AS (SELECT pattern, duration, count(*) FILTER (NOT late) AS e, count(*) FILTER (late) AS l FROM r GROUP BY 1, 2),
u AS (SELECT pattern, sum(e) OVER w AS e, sum(l) OVER w AS l FROM c WINDOW w AS (PARTITION BY pattern ORDER BY duration)),
d AS (SELECT u.pattern, max(abs(u.e / n.earlier - u.l / n.later)) AS distance FROM u JOIN n ON n.pattern = u.pattern AND n.earlier > 0 AND n.later > 0 GROUP BY 1)
SELECT CAST(p.range AS INTEGER) AS pattern, coalesce(earlier, 0) AS earlier, coalesce(later, 0) AS later, earlier_median, later_median, distance
FROM range(22) p LEFT JOIN n ON n.pattern = p.range LEFT JOIN d ON d.pattern = p.range"""
