"""Compress vectors to a few bytes: one index into a small codebook for each part of a vector.

The nearest codebook entry of a part is found through a grid. A part falls into a coarse cell, a
box. An entry whose least distance to the box exceeds another entry's greatest distance to it is
nearest to no point of the box. The entries that remain are remembered for the cell, and only they
are compared exactly with the parts in it. Every table scan returns sums per entry, so codebooks
are the only thing that the Spark driver holds.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phaselens.llm.vectors import as_matrix, scaled_integers
from phaselens.operators.skew import split_hot_join
from phaselens.sources.workspace import materialize

SCALE = 1024
PARTS = 4
ENTRIES = 256
ROUNDS = 4
CELL_WIDTH = 32  # in scaled units
_REMEMBERED_CELLS = 200_000
_SLICE = 1024


class CellMemory:
    """The codebook entries that can be nearest within a grid cell, found once per cell. It forgets
    all cells when it holds too many; results do not depend on what it remembers."""

    def __init__(self, book: np.ndarray, width: int = CELL_WIDTH, most: int = _REMEMBERED_CELLS):
        self.book, self._width, self._most = book, width, most
        self._known: dict[bytes, int] = {}
        self._masks = np.empty((0, (len(book) + 7) // 8), np.uint8)

    def _candidates(self, cells: np.ndarray) -> np.ndarray:
        """For each cell, which entries no other one dominates across its box."""
        least, most = (np.zeros((len(cells), len(self.book)), np.int64) for _ in range(2))
        for column, entries in zip(cells.T, self.book.T):
            places, at = np.unique(column, return_inverse=True)
            low = places[:, None] * self._width
            below, above = low - entries, entries - (low + self._width - 1)
            least += (np.maximum(np.maximum(below, above), 0) ** 2)[at]
            most += (np.maximum(np.abs(below), np.abs(above)) ** 2)[at]
        return least <= most.min(1)[:, None]

    def _masks_of(self, cells: np.ndarray) -> np.ndarray:
        keys = [row.tobytes() for row in cells]
        if len(self._known) > self._most:
            self._known, self._masks = {}, self._masks[:0]
        new = {key: row for row, key in enumerate(keys) if key not in self._known}
        if new:
            self._known.update(zip(new, range(len(self._masks), len(self._masks) + len(new))))
            found = np.packbits(self._candidates(cells[list(new.values())]), axis=1)
            self._masks = np.concatenate([self._masks, found])
        return np.unpackbits(self._masks[[self._known[k] for k in keys]], axis=1, count=len(self.book))

    def nearest(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index and squared distance of each row's nearest entry, equal distances to the lower index."""
        row, entry = np.nonzero(self._masks_of(x // self._width))
        distance = ((x[row] - self.book[entry]) ** 2).sum(1)
        least = np.minimum.reduceat(distance, np.flatnonzero(np.diff(row, prepend=-1)))
        hit = np.flatnonzero(distance == least[row])
        first = hit[np.flatnonzero(np.diff(row[hit], prepend=-1))]
        return entry[first], least


def _assigned(shipped: Broadcast, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, list]]:
    """Slices of the batches with their vectors and, per part, entries and squared distances."""
    memories = [CellMemory(book) for book in shipped.value]
    for batch in batches:
        for start in range(0, batch.num_rows, _SLICE):
            part = batch.slice(start, _SLICE)
            x = as_matrix(part.column("vector"))
            yield part, x, [m.nearest(p) for m, p in zip(memories, np.split(x, len(memories), axis=1))]


def fit_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> list[np.ndarray]:
    """One codebook per part position. They start as the parts of the rows with the smallest ids;
    each round moves every entry to the componentwise mean, rounded down, of the parts nearest to
    it. Entries without parts stay. ``vectors`` has ``vec_id`` and integer ``vector``."""
    spark = vectors.sparkSession
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).select("vector").toArrow()
    books = np.split(as_matrix(first.column("vector")), parts, axis=1)
    for _ in range(rounds):
        shipped = spark.sparkContext.broadcast(books)

        def sums(batches: Iterator[pa.RecordBatch], shipped: Broadcast = shipped) -> Iterator[pa.RecordBatch]:
            total = [np.zeros((len(b), b.shape[1] + 1), np.int64) for b in shipped.value]  # how many parts, then their sums
            for _, x, found in _assigned(shipped, batches):
                for own, part, (entry, _) in zip(total, np.split(x, len(total), axis=1), found):
                    np.add.at(own, entry, np.column_stack([np.ones(len(part), np.int64), part]))
            for number, own in enumerate(total):
                used = np.flatnonzero(own[:, 0])
                yield pa.record_batch([pa.array(np.full(len(used), number)), pa.array(used), pa.array(own[used].tolist(), pa.list_(pa.int64()))],
                                      ["part", "entry", "sums"])

        rows = vectors.select("vector").mapInArrow(sums, "part long, entry long, sums array<long>")
        moved = rows.select("part", "entry", F.posexplode("sums").alias("at", "value")).groupBy("part", "entry", "at").agg(F.sum("value").alias("value"))
        total = [np.zeros((len(b), b.shape[1] + 1), np.int64) for b in books]
        for part, entry, at, value in moved.collect():  # as many values as the codebooks have, and one count per entry
            total[part][entry, at] = value
        books = [np.where(t[:, :1] > 0, t[:, 1:] // np.maximum(t[:, :1], 1), b) for t, b in zip(total, books)]
    return books


def compress_vectors(table: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label",
                     parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """``vec_id, code, error, label_error, codebooks_sha256``: two hex digits per part, the squared
    distance between a vector and its code, and the sum of these over all rows of the same label.

    Components are taken as floor(1024 * x). Vectors that are null, empty, hold a null or
    non-finite component or have another length than most are left out. Rows without a label form
    one group. Repeated rows each get a row; a table without usable vectors gives none. The common
    length must be divisible by ``parts``, and there can be at most 256 ``entries``.
    """
    spark = table.sparkSession
    schema = f"vec_id {table.schema[vec_id].dataType.simpleString()}, label {table.schema[label].dataType.simpleString()}, code string, error long"
    vectors = materialize(scaled_integers(table, SCALE, vector, vec_id=F.col(vec_id), label=F.col(label)), "scaled-vectors")
    if vectors.isEmpty():
        return spark.createDataFrame([], schema).select("vec_id", "code", "error", F.col("error").alias("label_error"), F.col("code").alias("codebooks_sha256"))
    books = fit_codebooks(vectors, parts, entries, rounds)
    shipped = spark.sparkContext.broadcast(books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _, found in _assigned(shipped, batches):
            codes = np.column_stack([entry for entry, _ in found]).astype(np.uint8)
            yield pa.record_batch([part.column("vec_id"), part.column("label"), pa.array([c.tobytes().hex() for c in codes]),
                                   pa.array(sum(distance for _, distance in found))], ["vec_id", "label", "code", "error"])

    coded = materialize(vectors.mapInArrow(encode, schema).withColumn("_group", F.struct("label")), "vector-codes")
    totals = coded.groupBy("_group").agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(str(v) for b in books for v in b.ravel().tolist()).encode()).hexdigest()
    return split_hot_join(coded, totals, "_group").select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
