"""Exact distribution profiles, rank lookups and fixed-edge histograms.

Exact order statistics are selected without a global sort. A sort-based ``row_number`` over
the whole series would put every value in one task; instead values are placed in
order-preserving bands, and only the bands that hold a wanted rank are resolved exactly:

1. Pass 1 aggregates counts per ``(group, band)``. The band is
   ``floor(signum(v) * log1p(|v|) * BANDS_PER_E)``, which is monotone in ``v`` (the JVM
   guarantees ``log1p`` is semi-monotonic), and a band spans about 0.025% of the value's
   magnitude, so the band table holds at most a few hundred thousand rows per group whatever
   the data size. A window over this small table gives each band's rank range.
2. A band holding a wanted rank and a single distinct value answers it directly. Otherwise
   pass 2 re-reads only the rows of those bands, counts them per distinct value, and a
   window partitioned by ``(group, band)`` gives exact ranks.

Both passes are partial-then-final hash aggregations, so a hot group (one job in a tenth of
all rows) only adds rows to its own bands, which are spread over many shuffle partitions.

Without groups, every branch reads the same band aggregation, whose shuffle Spark reuses, so the
plan stays lazy, and the few target bands are broadcast to the value scan. With groups, only those too
large to be ordered in one task take this way: their counts per distinct value are written once to the
shared work folder, and both passes read them instead of the input. The rows of all other groups are
shuffled once, by group, and ranked there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phaselens.operators.skew import split_large_groups
from phaselens.sources.workspace import materialize

BANDS_PER_E = 4096.0

RankFn = Callable[[Column], Column]


def band_of(v: Column) -> Column:
    """Order-preserving band id of a bigint value."""
    return F.floor(F.signum(v) * F.log1p(F.abs(v.cast("double"))) * F.lit(BANDS_PER_E)).cast("long")


def _picks(values: DataFrame, by: Sequence[str], ranks: dict[str, RankFn]) -> DataFrame:
    """Rows to be folded per group.

    Band rows carry the per-band count, min, max, sum and tallies (``_c, _lo, _hi, _s, _m, _t``);
    pick rows carry a distinct value with its first and last 1-based rank (``_v, _first, _last``),
    for the values that may answer one of ``ranks``. ``_n`` is the size of the group in all of them.
    """
    by = list(by)
    vals = values.withColumn("_b", band_of(F.col("_v"))).withColumn("_w", F.lit(1).cast("long"))
    if by:
        # Equal values of a group are counted before anything else, so that no later step sees a raw row.
        vals = materialize(vals.groupBy(*by, "_b", "_v", "_m").agg(F.sum("_w").alias("_w")), "values")
    bands = vals.groupBy(*by, "_b").agg(
        F.coalesce(F.sum(F.when(F.col("_v").isNotNull(), F.col("_w"))), F.lit(0)).alias("_c"),
        F.min("_v").alias("_lo"), F.max("_v").alias("_hi"), F.sum(F.col("_v") * F.col("_w")).alias("_s"),
        F.coalesce(F.sum(F.when(F.col("_m"), F.col("_w"))), F.lit(0)).alias("_m"), F.sum("_w").alias("_t"))
    part = Window.partitionBy(*by) if by else Window.partitionBy()
    running = part.orderBy(F.col("_b").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bands = bands.withColumn("_cum", F.sum("_c").over(running)).withColumn("_n", F.sum("_c").over(part))
    first = F.col("_cum") - F.col("_c") + 1
    covers = F.lit(False)
    for fn in ranks.values():
        r = fn(F.col("_n"))
        covers = covers | ((first <= r) & (r <= F.col("_cum")))
    # A band with values always has a sum, so this test is false; it keeps every band column in
    # use in every branch below, so the band aggregation is planned once and its shuffle reused.
    covers = covers | (F.col("_s").isNull() & (F.col("_c") > 0) & (F.col("_lo") > F.col("_hi")) & (F.col("_m") > F.col("_t")))
    bands = bands.withColumn("_covers", F.coalesce(covers, F.lit(False)))
    if by:
        bands = materialize(bands, "bands")

    single = bands.where(F.col("_covers") & (F.col("_lo") == F.col("_hi"))).select(
        *by, "_n", F.col("_lo").alias("_v"), first.alias("_first"), F.col("_cum").alias("_last"))
    keys = [f"_g{i}" for i in range(len(by))]
    wide = bands.where(F.col("_covers") & (F.col("_lo") != F.col("_hi"))).select(
        *[F.col(k).alias(g) for k, g in zip(by, keys)], F.col("_b").alias("_wb"),
        (F.col("_cum") - F.col("_c")).alias("_before"), "_n")
    cond = F.col("_b") == F.col("_wb")
    for k, g in zip(by, keys):
        cond = cond & F.col(k).eqNullSafe(F.col(g))
    # Without groups there is at most one target band per rank.
    per_value = vals.join(wide if by else F.broadcast(wide), cond).groupBy(*by, "_b", "_v").agg(
        F.sum("_w").alias("_k"), F.first("_before").alias("_before"), F.first("_n").alias("_n"))
    inside = Window.partitionBy(*by, "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per_value = per_value.withColumn("_last", F.col("_before") + F.sum("_k").over(inside))
    resolved = per_value.select(*by, "_n", "_v", (F.col("_last") - F.col("_k") + 1).alias("_first"), "_last")
    return bands.select(*by, "_c", "_lo", "_hi", "_s", "_m", "_t", "_n").unionByName(
        single.unionByName(resolved), allowMissingColumns=True)


def _ranked(values: DataFrame, by: Sequence[str]) -> DataFrame:
    """The same rows as ``_picks``, one for each value, for groups that can be ordered in one task."""
    group, v = Window.partitionBy(*by), F.col("_v")
    place = F.row_number().over(group.orderBy(v.asc_nulls_last())).cast("long")
    return values.select(*by, v.isNotNull().cast("long").alias("_c"), v.alias("_lo"), v.alias("_hi"), v.alias("_s"), F.col("_m").cast("long").alias("_m"),
                         F.lit(1).cast("long").alias("_t"), F.count(v).over(group).alias("_n"), "_v", place.alias("_first"), place.alias("_last"))


def _folded(values: DataFrame, by: Sequence[str], ranks: dict[str, RankFn], *totals: Column) -> DataFrame:
    """One row per group: ``totals`` and the value at each of ``ranks``."""
    fold = lambda picks: picks.groupBy(*by).agg(*totals, *[_rank_value(k, fn) for k, fn in ranks.items()])
    if not by:
        return fold(_picks(values, by, ranks))
    small, large = split_large_groups(values, by)
    found = fold(_ranked(small, by))
    return found if large is None else found.unionByName(fold(_picks(large, by, ranks)))


def _rank_value(name: str, fn: RankFn) -> Column:
    r = fn(F.col("_n"))
    return F.max(F.when((F.col("_first") <= r) & (r <= F.col("_last")), F.col("_v"))).alias(name)


def _prepare(df: DataFrame, value: str, by: Sequence[str], matching: Column | None = None) -> DataFrame:
    """``by..., _v, _m``: the value, null where ``matching`` fails, and whether it holds."""
    holds = F.lit(True) if matching is None else F.coalesce(matching, F.lit(False))
    return df.select(*by, F.when(holds, F.col(value).cast("long")).alias("_v"), holds.alias("_m"))


def values_at_ranks(df: DataFrame, value: str, ranks: dict[str, RankFn], by: Sequence[str] = ()) -> DataFrame:
    """One row per group (exactly one row when ``by`` is empty): ``by..., n`` and, per name in
    ``ranks``, the value at that 1-based ascending rank of the non-null values, NULL where the
    rank falls outside 1..n. Each rank is a function of the group size ``n``."""
    by = list(by)
    return _folded(_prepare(df, value, by), by, ranks, F.coalesce(F.sum("_c"), F.lit(0)).alias("n"))


def _ceil_div(a: Column, b: int) -> Column:
    return F.floor((a + F.lit(b - 1)) / F.lit(b)).cast("long")


# Ranks of the profile: the median is the mean of the values at ranks (n+1) div 2 and
# n div 2 + 1; the quartiles sit at ranks ceil(n/4)+1 and ceil(3n/4)+1.
PROFILE_RANKS: dict[str, RankFn] = {
    "_med_lo": lambda n: F.floor((n + 1) / 2).cast("long"),
    "_med_hi": lambda n: F.floor(n / 2).cast("long") + 1,
    "q1": lambda n: _ceil_div(n, 4) + 1,
    "q3": lambda n: _ceil_div(n * 3, 4) + 1,
}

QUARTILE_RANKS: dict[str, dict[str, RankFn]] = {
    "next_rank": {"q1": PROFILE_RANKS["q1"], "q3": PROFILE_RANKS["q3"]},
    "nearest_rank": {"q1": lambda n: _ceil_div(n, 4), "q3": lambda n: _ceil_div(n * 3, 4)},
}

PROFILE_COLUMNS = ["n", "min_value", "max_value", "mean", "median", "q1", "q3"]


def profile(df: DataFrame, value: str, by: Sequence[str] = (), quartiles: str = "next_rank",
            matching: Column | None = None) -> DataFrame:
    """Distribution profile of the non-null values of ``value``, per group of ``by``.

    Columns: ``by..., n, min_value, max_value, mean, median, q1, q3``. ``mean`` is the exact sum
    over n; ``median`` is the middle value or the mean of the two middle values. With
    ``quartiles="next_rank"`` (the report convention) ``q1``/``q3`` are the values at 1-based
    ranks ceil(n/4)+1 and ceil(3n/4)+1; with ``"nearest_rank"`` at ranks ceil(n/4) and
    ceil(3n/4). A quartile is NULL when its rank exceeds n. Every group that has rows gets a row,
    with NULL statistics when all its values are NULL. With an empty ``by`` there is always
    exactly one row. With ``matching``, only the rows where it holds are profiled, and their number
    ``matched`` and that of all rows ``total`` come before ``n``.
    """
    if quartiles not in QUARTILE_RANKS:
        raise ValueError(f"quartiles must be one of {sorted(QUARTILE_RANKS)}")
    ranks = {**PROFILE_RANKS, **QUARTILE_RANKS[quartiles]}
    by = list(by)
    folded = _folded(
        _prepare(df, value, by, matching), by, ranks,
        F.coalesce(F.sum("_c"), F.lit(0)).alias("n"),
        F.min("_lo").alias("min_value"),
        F.max("_hi").alias("max_value"),
        F.sum("_s").alias("_sum"),
        F.coalesce(F.sum("_m"), F.lit(0)).alias("matched"),
        F.coalesce(F.sum("_t"), F.lit(0)).alias("total"),
    )
    return folded.select(
        *by,
        *(() if matching is None else ("matched", "total")),
        "n",
        "min_value",
        "max_value",
        F.try_divide(F.col("_sum").cast("double"), F.col("n").cast("double")).alias("mean"),
        ((F.col("_med_lo").cast("double") + F.col("_med_hi").cast("double")) / F.lit(2.0)).alias("median"),
        F.col("q1").cast("long").alias("q1"),
        F.col("q3").cast("long").alias("q3"),
    )


def rank_ranges(df: DataFrame, value: str) -> DataFrame:
    """For each distinct non-null value: how often it occurs and the first and last 1-based rank it
    occupies in ascending order. Ranks come from per-band offsets, so no task sorts more than
    one band."""
    vals = _prepare(df, value, []).where(F.col("_v").isNotNull()).withColumn("_b", band_of(F.col("_v")))
    per_value = vals.groupBy("_b", "_v").agg(F.count("*").alias("row_count"))
    bands = per_value.groupBy("_b").agg(F.sum("row_count").alias("_c"))
    running = Window.partitionBy().orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bands = bands.select("_b", (F.sum("_c").over(running) - F.col("_c")).alias("_before"))
    inside = Window.partitionBy("_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # At most two bands per 1/BANDS_PER_E of log-magnitude exist over the bigint range (about
    # 360,000 rows), whatever the data size, so the band table is broadcast.
    ranked = per_value.join(F.broadcast(bands), "_b").withColumn(
        "last_rank", F.col("_before") + F.sum("row_count").over(inside)
    )
    return ranked.select(
        F.col("_v").alias(value),
        "row_count",
        (F.col("last_rank") - F.col("row_count") + 1).alias("first_rank"),
        "last_rank",
    )


def bucket_of(v: Column, edges: Sequence[float]) -> Column:
    """Bucket index b with edge b <= v < edge b+1; the last bucket also holds its upper edge.
    NULL below the first edge, above the last, or for NULL input."""
    edges = [float(e) for e in edges]
    if len(edges) < 2 or any(b <= a for a, b in zip(edges, edges[1:])):
        raise ValueError("edges must be strictly increasing, at least two")
    x = v.cast("double")
    expr = F.when(x < F.lit(edges[0]), F.lit(None))
    for b, hi in enumerate(edges[1:-1]):
        expr = expr.when(x < F.lit(hi), F.lit(b))
    return expr.when(x <= F.lit(edges[-1]), F.lit(len(edges) - 2)).otherwise(F.lit(None)).cast("int")


def histogram(df: DataFrame, value: str, edges: Sequence[float], by: Sequence[str] = ()) -> DataFrame:
    """Counts of ``value`` per fixed bucket: ``by..., bucket, lo, hi, n``, every bucket present for
    every group that has rows (and always when ``by`` is empty). One partial aggregation with a
    conditional count per bucket, then the buckets are unpacked per group."""
    by = list(by)
    edges = [float(e) for e in edges]
    k = len(edges) - 1
    b = bucket_of(F.col(value), edges)
    counts = df.select(*by, b.alias("_bucket")).groupBy(*by).agg(
        *[F.count_if(F.col("_bucket") == i).alias(f"_n{i}") for i in range(k)]
    )
    entries = F.array(*[
        F.struct(F.lit(i).alias("bucket"), F.lit(edges[i]).alias("lo"), F.lit(edges[i + 1]).alias("hi"),
                 F.col(f"_n{i}").alias("n"))
        for i in range(k)
    ])
    return counts.select(*by, F.inline(entries)).select(*by, "bucket", "lo", "hi", "n")


def percentile_ranks(probabilities: Iterable[float]) -> dict[str, RankFn]:
    """Nearest-rank positions ceil(p * n), with p taken as an exact decimal."""
    out: dict[str, RankFn] = {}
    for i, p in enumerate(probabilities):
        p = float(p)
        if not 0.0 < p <= 1.0:
            raise ValueError(f"probability {p} is outside (0, 1]")
        lit = F.lit(repr(p)).cast("decimal(20,18)")
        out[f"_p{i}"] = lambda n, lit=lit: F.ceil(lit * n.cast("decimal(20,0)")).cast("long")
    return out


def exact_percentiles(df: DataFrame, value: str, probabilities: Sequence[float], out: str) -> DataFrame:
    """Rows ``p, <out>``: the value at 1-based ascending rank ceil(p * n), NULL when n = 0."""
    ranks = percentile_ranks(probabilities)
    wide = values_at_ranks(df, value, ranks)
    entries = F.array(*[
        F.struct(F.lit(float(p)).alias("p"), F.col(f"_p{i}").alias(out)) for i, p in enumerate(probabilities)
    ])
    return wide.select(F.inline(entries))


def values_at_positions(df: DataFrame, value: str, positions: Sequence[int]) -> DataFrame:
    """Rows ``position, <value>``: the value at each 1-based ascending position, NULL when the
    position is below 1 or past the number of non-null values."""
    positions = [int(x) for x in positions]
    ranks = {f"_r{i}": (lambda n, x=x: F.lit(x).cast("long")) for i, x in enumerate(positions)}
    wide = values_at_ranks(df, value, ranks)
    entries = F.array(*[
        F.struct(F.lit(x).cast("long").alias("position"), F.col(f"_r{i}").alias(value))
        for i, x in enumerate(positions)
    ])
    return wide.select(F.inline(entries))
