"""Exact deduplication of whole texts by hybrid Grace hashing.

A task groups equal texts in an open-addressing table that compares complete contents. When the
table is full, texts that it does not hold go to spill files by further bits of their hash, and
each file is grouped in the same way until everything fits. The tasks of the scan group their own
rows first; only one copy of each text then travels to the task that owns its hash, so a text with
any number of copies costs that task one row per scan task.
"""

from __future__ import annotations

import hashlib
import os
import pickle
import tempfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phaselens.sources.workspace import materialize

TABLE_BYTES = 48 << 20
_FILES_PER_LEVEL = 16


class ContentTable:
    """Distinct contents by open addressing with linear probing."""

    def __init__(self) -> None:
        self.hashes: list[int] = []
        self.contents: list[bytes] = []
        self.bytes = 0
        self._slots = [-1] * 1024

    def _slot(self, digest: int, content: bytes) -> int:
        mask = len(self._slots) - 1
        slot = digest & mask
        while (entry := self._slots[slot]) >= 0 and not (self.hashes[entry] == digest and self.contents[entry] == content):
            slot = (slot + 1) & mask
        return slot

    def find(self, digest: int, content: bytes, add: bool) -> int:
        """The entry of equal content, or -1 if there is none and ``add`` is false."""
        slot = self._slot(digest, content)
        if self._slots[slot] < 0 and add:
            self._slots[slot] = len(self.hashes)
            self.hashes.append(digest)
            self.contents.append(content)
            self.bytes += len(content) + 100
            if 2 * len(self.hashes) > len(self._slots):
                self._slots = [-1] * (2 * len(self._slots))
                for entry, (d, c) in enumerate(zip(self.hashes, self.contents)):
                    self._slots[self._slot(d, c)] = entry
            return len(self.hashes) - 1
        return self._slots[slot]


def equal_contents(records: Iterator[tuple[int, bytes, object]], table_bytes: int = TABLE_BYTES,
                   level: int = 0) -> Iterator[tuple[bytes, list]]:
    """Each distinct content with the tags of its records, from ``(hash, content, tag)``."""
    table, tags = ContentTable(), []
    with tempfile.TemporaryDirectory(prefix="spill-", dir=os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None) as folder:
        files: dict[int, object] = {}
        for digest, content, tag in records:
            entry = table.find(digest, content, add=table.bytes < table_bytes)
            if entry < 0:
                part = (digest >> (60 - 4 * level)) % _FILES_PER_LEVEL
                if part not in files:
                    files[part] = open(os.path.join(folder, str(part)), "wb")
                pickle.dump((digest, content, tag), files[part], pickle.HIGHEST_PROTOCOL)
            elif entry == len(tags):
                tags.append([tag])
            else:
                tags[entry].append(tag)
        yield from zip(table.contents, tags)
        del table, tags
        for part, file in files.items():
            file.close()
            yield from equal_contents(_read(file.name), table_bytes, min(level + 1, 15))


def _read(path: str) -> Iterator[tuple[int, bytes, object]]:
    with open(path, "rb") as f:
        while True:
            try:
                yield pickle.load(f)
            except EOFError:
                return


def _batches(rows: Iterator[tuple], schema: pa.Schema, max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 64 + sum(len(v) for v in row if isinstance(v, bytes))
        if size > max_bytes:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def exact_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", row: str | None = None) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``docs``.

    Texts are equal when their bytes are; null counts as empty. Of equal texts, the row with the
    largest id stays; null ids are the smallest, and of rows repeating that id one stays. An empty
    table gives no rows; other columns are not read. Ids must be whole numbers. If ``row`` names a
    string column, the result has it too, as ``row``.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"),
                       (F.col(row) if row else F.lit(None).cast("string")).alias("row"))
    member = pa.schema([("doc_id", pa.int64()), ("row", pa.string()), ("local", pa.int64()), ("digest", pa.binary()), ("first", pa.bool_()),
                        ("n", pa.int64()), ("text", pa.binary())])

    def within_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records() -> Iterator[tuple[int, bytes, object]]:
            for batch in batches:
                for i, key, content in zip(batch.column("doc_id").to_pylist(), batch.column("row").to_pylist(), batch.column("text")):
                    content = content.as_py()
                    yield int.from_bytes(hashlib.sha256(content).digest()[:8], "big"), content, (i, key)

        def members() -> Iterator[tuple]:
            local = TaskContext.get().partitionId() << 40
            for content, copies in equal_contents(records()):
                digest = hashlib.sha256(content).digest()
                best = max(range(len(copies)), key=lambda k: (copies[k][0] is not None, copies[k][0] or 0))
                for k, (i, key) in enumerate(copies):
                    yield i, key, local, digest, k == best, len(copies) if k == best else None, content if k == best else None
                local += 1

        return _batches(members(), member)

    local = materialize(rows.mapInArrow(within_task, "doc_id long, row string, local long, digest binary, first boolean, n long, text binary"), "exact-copies")
    group = pa.schema([("local", pa.int64()), ("keep_id", pa.int64()), ("group_size", pa.int64()), ("keeps", pa.bool_())])

    def across_tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records() -> Iterator[tuple[int, bytes, object]]:
            for batch in batches:
                ids, locals_, n, digests = (batch.column(c).to_pylist() for c in ("doc_id", "local", "n", "digest"))
                for i, part, size, digest, content in zip(ids, locals_, n, digests, batch.column("text")):
                    yield int.from_bytes(digest[:8], "big"), content.as_py(), (i, part, size)

        def groups() -> Iterator[tuple]:
            for _, copies in equal_contents(records()):
                keep, part, _ = max(copies, key=lambda c: (c[0] is not None, c[0] or 0, c[1]))
                size = sum(c[2] for c in copies)
                for c in copies:
                    yield c[1], keep, size, c[1] == part

        return _batches(groups(), group)

    groups = local.where("first").select("doc_id", "local", "n", "digest", "text").repartition("digest").mapInArrow(
        across_tasks, "local long, keep_id long, group_size long, keeps boolean")
    carried = ["row"] if row else []
    return local.select("doc_id", *carried, "local", "first", F.lower(F.hex("digest")).alias("text_sha256")).join(groups, "local").select(
        "doc_id", "keep_id", "group_size", (F.col("first") & F.col("keeps")).alias("kept"), "text_sha256", *carried)
