"""Connected components of a large undirected graph with DataFrame joins and aggregations.

Alternating large-star and small-star rounds (Kiveris et al., "Connected Components in
MapReduce and Beyond", SoCC 2014) turn every component into a star around its smallest node
in O(log^2 n) rounds. Each round is two min-aggregations and two key joins. A node of very high
degree is aggregated partially per task, and adaptive execution splits its rows in the joins.
Each round's edges are written to the shared work folder, which cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phaselens.sources.workspace import materialize


def _canonical(df: DataFrame, x: str, y: str) -> DataFrame:
    return df.where(F.col(x) != F.col(y)).select(F.least(x, y).alias("a"), F.greatest(x, y).alias("b")).distinct()


def _large_star(e: DataFrame) -> DataFrame:
    both = e.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        e.select(F.col("b").alias("u"), F.col("a").alias("v")))
    mins = both.groupBy("u").agg(F.min("v").alias("_mv")).select("u", F.least("u", "_mv").alias("m"))
    return _canonical(both.where(F.col("v") > F.col("u")).join(mins, "u").select("v", "m"), "v", "m")


def _small_star(e: DataFrame) -> DataFrame:
    small = e.select(F.col("b").alias("u"), F.col("a").alias("v"))
    mins = small.groupBy("u").agg(F.min("v").alias("m"))
    out = small.join(mins, "u").select("v", "m").unionByName(mins.select(F.col("u").alias("v"), "m"))
    return _canonical(out, "v", "m")


def connected_components(nodes: DataFrame | None, edges: DataFrame, node: str = "node") -> DataFrame:
    """``nodes`` has column ``node``; ``edges`` has ``src`` and ``dst``. Returns ``node,
    component`` where component is the smallest node reachable from it (itself if isolated).
    Without ``nodes``, only nodes that have a link to another one are returned."""
    def state(e: DataFrame) -> tuple:
        return tuple(e.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    e, before, now = materialize(_canonical(edges, "src", "dst"), "components"), None, (0, None)
    while before != now:
        before, e = now, materialize(_small_star(_large_star(e)), "components")
        now = state(e)
    labels = e.groupBy(F.col("b").alias("_n")).agg(F.min("a").alias("_c"))
    if nodes is None:
        centres = e.select(F.col("a").alias(node), F.col("a").alias("component")).distinct()
        return labels.select(F.col("_n").alias(node), F.col("_c").alias("component")).unionByName(centres)
    return nodes.select(node).distinct().join(labels, F.col(node) == F.col("_n"), "left").select(
        node, F.coalesce("_c", F.col(node)).alias("component"))
