"""Exact search for the rows of greatest inner product, with blocks of rows skipped by their maxima.

Each component of a vector is a term. Similar rows lie together: rows are dealt to ranges around
sampled rows, and the rows of a range are ordered into boxes of a few rows, the blocks. A block
keeps the greatest and the least value of every term. Summed up with a query's weights, they bound
the score of every row in the block. A query takes blocks by falling bound, scores their rows from
the stored vectors, and stops when the next bound is below its k-th best score. Ranges have bounds
too, so that a query is only sent where it can find something. No row that belongs to the answer is
skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phaselens.llm.vectors import as_matrix, scaled_integers
from phaselens.sources.workspace import materialize

SCALE = 256
SAMPLE_ROWS = 2048  # rows that give ranges their centres and queries their first k-th score
MOST_RANGES = 512
PART_ROWS = 8192  # rows, and queries, that meet in one group
BLOCK_ROWS = 64


def _exact_type(high: np.ndarray, low: np.ndarray) -> type:
    """Doubles, which multiply faster, if all inner products within these limits stay exact in them."""
    most = max(int(high.max()), -int(low.min()))
    return np.float64 if most ** 2 * high.shape[1] < 1 << 52 else np.int64


def _bounds(queries: np.ndarray, high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """For each query and block, a score that no row of the block exceeds."""
    return np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T


def _in_boxes(x: np.ndarray, size: int) -> np.ndarray:
    """An order of the rows in which every ``size`` consecutive ones lie in a small box: the rows are
    halved along the component in which they spread most, again and again."""
    done, todo = [], [np.arange(len(x))]
    while todo:
        rows = todo.pop()
        if len(rows) <= size:
            done.append(rows)
            continue
        middle = -(-(len(rows) // 2) // size) * size
        own = x[rows]
        rows = rows[np.argpartition(own[:, np.ptp(own, axis=0).argmax()], middle)]
        todo += [rows[middle:], rows[:middle]]
    return np.concatenate(done)


class BlockIndex:
    """Rows in blocks, with the term maxima and minima of each block."""

    def __init__(self, ids: np.ndarray, x: np.ndarray, size: int = BLOCK_ROWS):
        order = _in_boxes(x, size)
        self.ids, self.rows, self._size = ids[order], x[order], size
        starts = np.arange(0, len(ids), size)
        self.high, self.low = (f.reduceat(self.rows, starts) for f in (np.maximum, np.minimum))

    def search(self, query_id: int, query: np.ndarray, bounds: np.ndarray, least: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best rows other than the query's own that score ``least`` or
        more, equal scores by smaller id."""
        order = np.argsort(-bounds)
        ids, scores, taken, step = self.ids[:0], self.rows[:0, 0], 0, 1
        while taken < len(order) and bounds[order[taken]] >= least:
            blocks = order[taken:taken + step]
            rows = (blocks[bounds[blocks] >= least][:, None] * self._size + np.arange(self._size)).ravel()
            rows = rows[rows < len(self.ids)]
            found = self.rows[rows] @ query
            good = (found >= least) & (self.ids[rows] != query_id)
            ids, scores = np.append(ids, self.ids[rows[good]]), np.append(scores, found[good])
            if len(ids) >= k:
                best = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[best], scores[best]
                least = scores[-1]
            taken, step = taken + step, 2 * step
        return ids, scores


@dataclass(frozen=True)
class Ranges:
    """What every task knows of the whole table: a sample, the centres, and each range's bounds."""
    sample_ids: np.ndarray
    sample: np.ndarray
    centres: np.ndarray
    high: np.ndarray
    low: np.ndarray

    def nearest(self, x: np.ndarray) -> np.ndarray:
        """The range of each row: the centre at the smallest angle."""
        return (x @ self.centres.T).argmax(1)

    def known_scores(self, ids: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
        """Each query's k-th best score in the sample, which its answers reach or exceed."""
        others = np.where(ids[:, None] == self.sample_ids, -(1 << 62), (queries @ self.sample.T).astype(np.int64))
        return np.sort(others, 1)[:, -k] if others.shape[1] >= k else np.full(len(ids), -(1 << 62))


def top_by_inner_product(table: DataFrame, k: int, is_query: Column, vec_id: str = "vec_id", vector: str = "embedding",
                         part_rows: int = PART_ROWS) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each row where the column ``is_query`` is true, the
    ``k`` other rows of greatest inner product, equal ones by smaller id. Components are taken as
    floor(256 * x), so scores are exact integers.

    Rows without an id and vectors that are null, empty, hold a null or non-finite component or have
    another length than most take no part; zero vectors do. Equal vectors are all candidates, and
    those with the query's own id are not. A table without usable vectors gives no rows. Any number of
    equal vectors is spread over parts of at most about ``part_rows`` rows.
    """
    spark = table.sparkSession
    schema = "query_id long, vec_id long, score long"
    vectors = scaled_integers(table, SCALE, vector, vec_id=F.col(vec_id).cast("long"), asks=F.coalesce(is_query, F.lit(False))).where("vec_id is not null")
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id", "vector").limit(SAMPLE_ROWS).select("vec_id", "vector").toArrow()
    if not sample.num_rows:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    x = as_matrix(sample.column("vector"))
    number = min(MOST_RANGES, len(x), vectors.count() // part_rows + 1)
    centres = x[:number] / np.maximum(np.linalg.norm(x[:number].astype(float), axis=1), 1)[:, None]
    fitted = Ranges(sample.column("vec_id").to_numpy(), x, centres, x[:0], x[:0])
    dealing = spark.sparkContext.broadcast(fitted)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 4096):
                part = batch.slice(start, 4096)
                yield part.append_column("range", pa.array(dealing.value.nearest(as_matrix(part.column("vector"))), pa.int64()))

    dealt = materialize(vectors.mapInArrow(deal, "vec_id long, asks boolean, vector array<long>, range long"), "vector-ranges")

    def extremes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, x = batch.column("range").to_numpy(), as_matrix(batch.column("vector"))
            order = np.argsort(own, kind="stable")
            at = np.flatnonzero(np.diff(own[order], prepend=-1))
            if len(at):
                lists = [pa.array(f.reduceat(x[order], at).tolist(), pa.list_(pa.int64())) for f in (np.maximum, np.minimum)]
                yield pa.record_batch([pa.array(own[order][at]), *lists], ["range", "high", "low"])

    terms = dealt.select("range", "vector").mapInArrow(extremes, "range long, high array<long>, low array<long>").select(
        "range", F.posexplode(F.arrays_zip("high", "low")).alias("term", "of")).groupBy("range", "term").agg(
        F.max("of.high").alias("high"), F.min("of.low").alias("low")).toArrow()  # ranges x terms, whatever the table's size
    at = terms.column("range").to_numpy(), terms.column("term").to_numpy()
    high, low = np.zeros((number, x.shape[1]), np.int64), np.zeros((number, x.shape[1]), np.int64)
    high[at], low[at] = terms.column("high").to_numpy(), terms.column("low").to_numpy()
    exact = _exact_type(high, low)
    shipped = spark.sparkContext.broadcast(Ranges(fitted.sample_ids, x.astype(exact), centres, high.astype(exact), low.astype(exact)))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranges = shipped.value
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                part = batch.slice(start, 1024)
                queries = as_matrix(part.column("vector")).astype(exact)
                least = ranges.known_scores(part.column("vec_id").to_numpy(), queries, k)
                row, own = np.nonzero(_bounds(queries, ranges.high, ranges.low) >= least[:, None])
                yield pa.record_batch([part.column("vec_id").take(pa.array(row)), part.column("vector").take(pa.array(row)),
                                       pa.array(least[row]), pa.array(own)], ["vec_id", "vector", "least", "range"])

    visits = dealt.where("asks").select("vec_id", "vector").mapInArrow(visit, "vec_id long, vector array<long>, least long, range long")
    # A range's rows are split into parts and its visitors into shares; every part meets every share.
    parts, shares = np.ones(number, np.int64), np.ones(number, np.int64)
    for counts, rows in ((parts, dealt), (shares, visits)):
        for own, n in rows.groupBy("range").count().collect():  # at most MOST_RANGES rows
            counts[own] = n // part_rows + 1

    def one_of(counts: np.ndarray) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.element_at(F.lit(counts.tolist()), F.col("range").cast("int") + 1))

    def each_of(counts: np.ndarray) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.element_at(F.lit(counts.tolist()), F.col("range").cast("int") + 1) - 1))

    def compare(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        out = []
        if queries.num_rows and candidates.num_rows:
            rows, asked = (as_matrix(t.column("vector")).astype(exact) for t in (candidates, queries))
            index = BlockIndex(candidates.column("vec_id").to_numpy(), rows)
            limits = _bounds(asked, index.high, index.low)
            for query_id, query, bounds, least in zip(queries.column("vec_id").to_pylist(), asked, limits, queries.column("least").to_pylist()):
                ids, scores = index.search(query_id, query, bounds, least, k)
                out.append((np.full(len(ids), query_id), ids, scores.astype(np.int64)))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.empty(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(pa.array, columns))))

    asked = visits.withColumn("share", one_of(shares)).select("*", each_of(parts).alias("part"))
    candidates = dealt.select("vec_id", "vector", "range", one_of(parts).alias("part")).select("*", each_of(shares).alias("share"))
    keys = ["range", "part", "share"]
    found = asked.groupBy(*keys).cogroup(candidates.groupBy(*keys)).applyInArrow(compare, schema)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
