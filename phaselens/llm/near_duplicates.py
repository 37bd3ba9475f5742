"""Near-duplicate documents: SimHash fingerprints linked through covering hashes.

Two fingerprints that differ in at most ``r`` bits must agree on every bit of at least one of
``2^(r+1) - 1`` structured masks: each bit position gets a non-zero vector of r + 1 bits, and the
mask of vector v holds the positions whose vector has an odd inner product with v. The vectors of
r differing positions never span the whole space, so some v is orthogonal to all of them.

Fingerprints that agree on a mask form a bucket. A crowded bucket is split by the same kind of
masks over its remaining bits, which again loses no link, so a bucket compared pair by pair never
holds more than ``BUCKET_ROWS`` fingerprints however many near copies a group has.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phaselens.llm.words import canonical_words
from phaselens.operators.components import connected_components
from phaselens.sources.workspace import materialize

BUCKET_ROWS = 256
HASH_SEED = 42


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """64-bit SimHash of the text's word shingles; zero without words."""
    buffer, starts, ends = canonical_words(text, lower=True)
    if not buffer:
        return 0
    view, extra = memoryview(buffer), min(shingle_words, len(starts)) - 1
    spans = map(slice, starts[:len(starts) - extra].tolist(), ends[extra:].tolist())
    hashes = np.array([xxhash.xxh64_intdigest(view[s], HASH_SEED) for s in spans], "<u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, doc_id: str = "doc_id", text: str = "text", row: str | None = None) -> DataFrame:
    """``doc_id, bits``: the fingerprint of each row as a signed 64-bit integer. If ``row`` names a
    string column, the result has it too, as ``row``."""
    carried = ["row"] if row else []

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column("text")], np.uint64)
            yield pa.record_batch([batch.column("doc_id"), pa.array(bits.view(np.int64)), *map(batch.column, carried)], ["doc_id", "bits", *carried])

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text"), *(F.col(row).alias(c) for c in carried)).mapInArrow(
        scan, ", ".join(["doc_id long", "bits long", *(f"{c} string" for c in carried)]))


def covering_masks(positions: list[int], radius: int) -> list[int]:
    """Bit masks over ``positions`` such that any ``radius`` of them are missing from some mask."""
    vectors = (1 << (radius + 1)) - 1
    return [sum(1 << p for k, p in enumerate(positions) if ((vectors - k % vectors) & v).bit_count() % 2) for v in range(1, vectors + 1)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _mask_levels(radius: int) -> Iterator[list[tuple[int, int]]]:
    """Per level, each mask with the larger masks that split its buckets, until so few bits are
    free that no bucket can exceed BUCKET_ROWS. Their number is fixed by the radius."""
    masks = [0]
    while 1 << max(64 - m.bit_count() for m in masks) > BUCKET_ROWS:
        finer = [(m, m | more) for m in masks for more in covering_masks([p for p in range(64) if not m >> p & 1], radius)]
        yield finer
        masks = sorted({m for _, m in finer})


def _forest(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links that connect what the true links of each bucket connect, fewer than it has rows."""
    for batch in batches:
        src, dst = [], []
        for bucket in batch.column("bucket"):
            own = bucket.values.to_numpy().view(np.uint64)
            near = np.bitwise_count(own[:, None] ^ own[None, :]) <= radius
            label = np.arange(len(own))
            while True:  # smallest index reachable
                lower = np.where(near, label[None, :], len(own)).min(1)
                lower = lower[lower]
                if (lower == label).all():
                    break
                label = lower
            linked = label != np.arange(len(own))
            src.append(own[linked])
            dst.append(own[label[linked]])
        yield pa.record_batch([pa.array(np.concatenate(x or [np.empty(0, np.uint64)]).view(np.int64)) for x in (src, dst)], ["src", "dst"])


def fingerprint_links(prints: DataFrame, radius: int) -> DataFrame:
    """``src, dst`` links among distinct ``bits`` whose connected components are those of all pairs
    that differ in at most ``radius`` bits."""
    spark = prints.sparkSession
    rows, links = prints.select(F.lit(0).cast("long").alias("mask"), "bits"), []
    for finer in _mask_levels(radius):
        table = spark.createDataFrame([(_signed(a), _signed(b)) for a, b in finer], "mask long, finer long")
        split = rows.join(F.broadcast(table), "mask").select(
            F.col("finer").alias("mask"), F.col("finer").bitwiseAND(F.col("bits")).alias("key"), "bits")
        split = split if not links else split.distinct()
        sizes = split.groupBy("mask", "key").agg(F.count("*").alias("n")).where("n > 1")
        shared = materialize(split.join(sizes, ["mask", "key"]), "buckets")
        small = shared.where(F.col("n") <= BUCKET_ROWS).groupBy("mask", "key").agg(F.collect_list("bits").alias("bucket"))
        links.append(small.select("bucket").mapInArrow(lambda batches: _forest(batches, radius), "src long, dst long"))
        rows = shared.where(F.col("n") > BUCKET_ROWS).select("mask", "bits")
        if rows.isEmpty():
            break
    return reduce(DataFrame.unionByName, links)


def _components(prints: DataFrame, radius: int, order: Column) -> tuple[DataFrame, DataFrame]:
    """``bits, component`` of each distinct fingerprint, and ``component, least``: the smallest
    value of ``order`` among a component's rows."""
    classes = materialize(prints.groupBy("bits").agg(F.min(order).alias("least")), "fingerprint-classes")
    links = fingerprint_links(classes.select("bits"), radius)
    linked = connected_components(None, links, "bits")
    named = classes.join(linked, "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    return named.select("bits", "component"), named.groupBy("component").agg(F.min("least").alias("least"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int, radius: int, doc_id: str = "doc_id",
                          text: str = "text") -> DataFrame:
    """``doc_id, fingerprint, component_id`` per row: fingerprints that differ in at most ``radius``
    bits are linked, and a component is named by its smallest doc_id.

    Texts without words (null and empty ones too) have fingerprint zero and are linked like any
    others. Repeated rows each get a row; a null id gets its component too but never names one,
    unless the component has no other. An empty table gives no rows.
    """
    prints = materialize(fingerprints(docs, shingle_words, doc_id, text), "fingerprints")
    named, least = _components(prints, radius, F.col("doc_id"))
    labels = named.join(least, "component").select("bits", F.col("least").alias("component_id"))
    return prints.join(labels, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicate_survivors(docs: DataFrame, shingle_words: int, radius: int, row: str, doc_id: str = "doc_id",
                             text: str = "text") -> DataFrame:
    """``row`` of one document of each component of ``near_duplicate_groups``: the one with the
    smallest id. Null ids are the largest, and of rows repeating that id one stays. The string column
    ``row`` must tell all rows apart."""
    prints = materialize(fingerprints(docs, shingle_words, doc_id, text, row), "fingerprints")
    _, least = _components(prints, radius, F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))
    return least.select("least.row")
