"""Nearest neighbours by inner product, with an adaptive scan of the dimensions.

Vectors get one more component that makes the order by inner product the order by Euclidean
distance. They are dealt to lists around centroids, and lists to blocks of bounded size, so that
any number of equal vectors is spread out. A query visits the blocks of its nearest lists. The vectors
of these lists are randomly rotated and compared column block by column block: a partial distance
estimates the whole one, and a candidate is abandoned when a hypothesis test says that it lies
beyond the query's bound. The bound is the distance to a neighbour in a sample that comes somewhat
after the k-th, so that a few misses leave enough. The neighbours in the sample answer only where the scan finds fewer than k, so that every query gets
k answers if there are as many.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SAMPLE_ROWS = 20_000
CALIBRATION_QUERIES = 256
AIMED_RECALL = 0.97
BLOCK_VECTORS = 4096
QUERY_BLOCK = 4096
COLUMN_BLOCK = 16
TOGETHER = 64  # queries compared at once
TEST_WIDTH = 2.1  # deviations allowed before a candidate is abandoned


@dataclass(frozen=True)
class ListIndex:
    longest: float  # norm
    sample_ids: np.ndarray
    sample: np.ndarray  # extended vectors
    centroids: np.ndarray
    rotation: np.ndarray
    probes: int

    def visited(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The lists nearest to each query, as many as ``probes``, and how far away the last of them is."""
        distance = _distances(self.extend(queries, query=True), self.centroids)
        nearest = np.argsort(distance, 1)[:, :self.probes]
        return nearest, np.take_along_axis(distance, nearest[:, -1:], 1)[:, 0]

    def extend(self, x: np.ndarray, query: bool = False) -> np.ndarray:
        rest = np.zeros(len(x)) if query else np.sqrt(np.maximum(self.longest ** 2 - (x * x).sum(1), 0))
        return np.column_stack([x, rest])


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0)


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def fit_lists(vectors: DataFrame, k: int) -> ListIndex | None:
    """Centroids, rotation and the number of lists to visit, from at most SAMPLE_ROWS vectors drawn
    by a hash of their ids. The lists to visit are as many as reach AIMED_RECALL for sampled queries."""
    size, longest = vectors.agg(F.count("*"), F.max("norm")).first()
    if not size:
        return None
    table = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("vec_id", "vector").toArrow()
    random, x = np.random.default_rng(0), _matrix(table.column("vector"))
    index = ListIndex(longest, table.column("vec_id").to_numpy(), x, x, x, 0)
    sample = index.extend(x)
    lists = int(max(1, min(4096, round(size ** 0.5), len(sample))))
    centroids = sample[np.sort(random.permutation(len(sample))[:lists])]
    for _ in range(8):
        nearest = _distances(sample, centroids).argmin(1)
        members = np.bincount(nearest, minlength=lists)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, sample)
        centroids = np.where(members[:, None] > 0, sums / np.maximum(members, 1)[:, None], centroids)
    nearest = _distances(sample, centroids).argmin(1)
    asked = random.permutation(len(sample))[:CALIBRATION_QUERIES]
    queries = index.extend(x[asked], query=True)
    distance = _distances(queries, sample)
    distance[np.arange(len(asked)), asked] = np.inf
    found = nearest[np.argsort(distance, 1)[:, :min(k, len(sample) - 1)]]
    visit = np.argsort(np.argsort(_distances(queries, centroids), 1), 1)  # when a query visits each list
    needed = np.sort(np.take_along_axis(visit, found, 1).ravel())
    probes = int(needed[int(AIMED_RECALL * (len(needed) - 1))]) + 1 if len(needed) else 1
    rotation = np.linalg.qr(random.normal(size=(sample.shape[1],) * 2))[0]
    return ListIndex(longest, index.sample_ids, sample, centroids, rotation, probes)


def _survivors(queries: np.ndarray, bounds: np.ndarray, candidates: np.ndarray, alive: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``candidates``, and for each query which of them no test on a partial distance abandons,
    beginning with ``alive`` (queries by candidates). Rows that every query has abandoned are left out."""
    rows, partial, width = np.arange(len(candidates)), np.zeros(alive.shape), candidates.shape[1]
    rounding = 1e-12 * (1 + (candidates * candidates).sum(1).max(initial=0))
    for start in range(0, width, COLUMN_BLOCK):
        stop, wanted = min(start + COLUMN_BLOCK, width), alive.any(0)
        if not wanted.all():
            rows, alive, partial = rows[wanted], alive[:, wanted], partial[:, wanted]
        partial += _distances(queries[:, start:stop], candidates[rows, start:stop])
        slack = 1 + 1e-9 if stop == width else (1 + TEST_WIDTH / stop ** 0.5) ** 2 * stop / width
        alive = alive & (partial <= (bounds * slack + rounding)[:, None])
    return rows, alive


def nearest_by_inner_product(table: DataFrame, k: int, is_query, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score`` of ``scanned_neighbours``."""
    return scanned_neighbours(table, k, is_query, vec_id, vector).drop("scanned")


def scanned_neighbours(table: DataFrame, k: int, is_query, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score, scanned``: for each row where the column ``is_query`` is true, its
    ``k`` best other rows, best first and equal scores by smaller id. ``scanned`` is false for
    rows that only the sample gave.

    Null, empty and zero vectors, and those with a null or non-finite component or another length
    than most, take no part. Equal vectors under different ids are all candidates. Ids must be
    unique. A table without valid vectors gives no rows.
    """
    spark = table.sparkSession
    values = F.col(vector).cast("array<double>")
    usable = F.size(vector) > 0
    usable &= F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = table.where(F.coalesce(usable, F.lit(False))).select(
        F.col(vec_id).cast("long").alias("vec_id"), values.alias("vector"), is_query.alias("asks"),
        F.sqrt(F.aggregate(values, F.lit(0.0), lambda s, x: s + x * x)).alias("norm")).where("norm > 0 and vec_id is not null")
    common = valid.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    result = "query_id long, vec_id long, score double, scanned boolean"
    if common is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double, scanned boolean")
    valid = valid.where(F.size("vector") == common["width"])
    shipped = spark.sparkContext.broadcast(fit_lists(valid, k))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shipped.value
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                part = batch.slice(start, 1024)
                nearest = _distances(index.extend(_matrix(part.column("vector"))), index.centroids).argmin(1)
                yield pa.record_batch([part.column("vec_id"), part.column("vector"), pa.array(nearest, pa.int64())], ["vec_id", "vector", "list"])

    dealt = valid.select("vec_id", "vector").mapInArrow(deal, "vec_id long, vector array<double>, list long")
    sizes = np.zeros(len(shipped.value.centroids), np.int64)
    for number, n in dealt.groupBy("list").count().collect():  # at most 4096 lists
        sizes[number] = n
    # Small lists share a block, large ones have several of their own.
    blocks = np.maximum(1, -(-sizes // BLOCK_VECTORS))
    first = np.where(blocks > 1, 0, np.cumsum(np.where(blocks > 1, 0, sizes)) // BLOCK_VECTORS)
    first[blocks > 1] = first.max() + 1 + np.cumsum(blocks[blocks > 1]) - blocks[blocks > 1]
    asking = valid.where("asks").select("vec_id", "vector")

    def count_visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shipped.value
        seen = np.zeros(first.max() + 1, np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                for own in index.visited(_matrix(batch.column("vector").slice(start, 1024)))[0]:
                    seen[np.unique(first[own])] += 1
        yield pa.record_batch([pa.array(np.flatnonzero(seen)), pa.array(seen[seen > 0])], ["block", "n"])

    # A block's visitors are split into parts of about QUERY_BLOCK, and each part gets a copy of the block.
    visits = np.zeros(first.max() + 1, np.int64)
    for number, n in asking.mapInArrow(count_visits, "block long, n long").groupBy("block").agg(F.sum("n")).collect():  # at most one row a list
        visits[number] = n
    parts = visits[first] // QUERY_BLOCK + 1

    reach = k + k // 2 + 1

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shipped.value
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                ids, queries = part.column("vec_id").to_numpy(), _matrix(part.column("vector"))
                known = _distances(index.extend(queries, query=True), index.sample)
                known[ids[:, None] == index.sample_ids] = np.inf
                best = np.argpartition(known, reach - 1, 1)[:, :reach] if known.shape[1] > reach else np.tile(np.arange(known.shape[1]), (len(ids), 1))
                bound = np.take_along_axis(known, best, 1).max(1) if best.shape[1] == reach else np.full(len(ids), np.inf)
                goals, shares = [], []
                lists, radius = index.visited(queries)
                for own in lists:
                    goal, at = np.unique(np.concatenate([np.arange(first[i], first[i] + blocks[i]) for i in own]), return_index=True)
                    goals.append(goal)
                    shares.append(np.repeat(parts[own], blocks[own])[at])
                row = np.repeat(np.arange(len(ids)), [len(g) for g in goals])
                leads = np.append(True, row[1:] != row[:-1])  # one visit of each query brings its neighbours in the sample
                yield pa.record_batch([part.column("vec_id").take(pa.array(row)), part.column("vector").take(pa.array(row)), pa.array(bound[row]), pa.array(radius[row]),
                                       pa.array(np.concatenate(goals)), pa.array(np.concatenate(shares)),
                                       pa.array([best[r] if lead else [] for r, lead in zip(row.tolist(), leads)], pa.list_(pa.int64()))],
                                      ["vec_id", "vector", "bound", "radius", "block", "parts", "known"])

    def compare(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        index, out = shipped.value, []
        if queries.num_rows:
            q, ids = _matrix(queries.column("vector")), candidates.column("vec_id").to_numpy()
            x = _matrix(candidates.column("vector")) if len(ids) else np.empty((0, q.shape[1]))
            lists, list_of = np.unique(candidates.column("list").to_numpy(), return_inverse=True)
            rotated, far = index.extend(x) @ index.rotation, index.extend(q, query=True)
            bounds, radius = (queries.column(c).to_numpy() for c in ("bound", "radius"))
            asking_ids, known = queries.column("vec_id").to_pylist(), queries.column("known").to_pylist()
            for start in range(0, len(q), TOGETHER):
                some = slice(start, start + TOGETHER)
                probed = _distances(far[some], index.centroids[lists]) <= radius[some, None] * (1 + 1e-9)
                rows, alive = _survivors(far[some] @ index.rotation, bounds[some], rotated, probed[:, list_of])
                for query_id, own, near, sampled in zip(asking_ids[some], q[some], alive, known[some]):
                    near = rows[near]
                    for found, vectors, scanned in ((ids[near], x[near], True), (index.sample_ids[sampled], index.sample[sampled, :-1], False)):
                        if len(found):
                            score = (vectors * own).sum(1)
                            best = np.lexsort((found, -score))
                            best = best[found[best] != query_id][:k]
                            out.append((np.full(len(best), query_id), found[best], score[best], np.full(len(best), scanned)))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.empty(0, t) for t in (np.int64, np.int64, np.float64, bool)]
        return pa.table(dict(zip(("query_id", "vec_id", "score", "scanned"), map(pa.array, columns))))

    own_first, own_blocks, own_parts = (F.element_at(F.lit(a.tolist()), F.col("list").cast("int") + 1) for a in (first, blocks, parts))
    candidates = dealt.withColumn("block", own_first + F.pmod(F.xxhash64("vec_id"), own_blocks)).select(
        "vec_id", "vector", "list", "block", F.explode(F.sequence(F.lit(0).cast("long"), own_parts - 1)).alias("part"))
    queries = asking.mapInArrow(visit, "vec_id long, vector array<double>, bound double, radius double, block long, parts long, known array<long>").withColumn(
        "part", F.pmod(F.xxhash64("vec_id"), "parts"))
    found = queries.groupBy("block", "part").cogroup(candidates.groupBy("block", "part")).applyInArrow(compare, result)
    found = found.repartition("query_id").groupBy("query_id", "vec_id").agg(F.max("score").alias("score"), F.max("scanned").alias("scanned"))
    enough = F.count_if("scanned").over(Window.partitionBy("query_id")) >= k
    found = found.withColumn("_enough", enough).where("scanned or not _enough")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score", "scanned")
