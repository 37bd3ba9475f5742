"""Pack tokenised documents into as few fixed-length training sequences as possible.

The histogram of piece lengths has at most ``capacity`` entries, however many documents there are.
From it a configuration linear program is solved: a configuration is a multiset of lengths that
fits one sequence. Multiplicative weights price the lengths still uncovered, a knapsack dynamic
program finds the best configurations at these prices, and each amount is rounded to whole
sequences; best fit places the few pieces that then fill no sequence. The plan names, for each
length, which ranks go to which sequences, so the pieces themselves are only ranked within their
length and never gathered.
"""

from __future__ import annotations

import json
import math
import zlib
from array import array
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from phaselens.llm.pieces import PieceMemory, balanced, visible_pieces
from phaselens.llm.tokenizer_files import fast_tokenizer, once_per_worker, ship
from phaselens.llm.words import small_slices
from phaselens.sources.workspace import materialize


_JOINED_WORDS = 64
_IDLE_ROUNDS = 8


def piece_encoder(data: bytes) -> Callable[[list[str]], list[bytes]]:
    """Encodes text pieces to ids, little-endian and 4 bytes each.

    Where the vocabulary marks the last token of a word, many words are encoded as one text and cut
    apart at these marks, which takes half the time."""
    tokenizer, model = fast_tokenizer(data), json.loads(data)["model"]
    mark, vocabulary = model.get("end_of_word_suffix"), model["vocab"]
    last = np.zeros(max(vocabulary.values()) + 1, bool)
    last[[i for t, i in vocabulary.items() if mark and t.endswith(mark)]] = True

    def one_by_one(pieces: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for group in balanced(pieces) for e in tokenizer.encode_batch_fast(group, add_special_tokens=False)]

    def encode(pieces: list[str]) -> list[bytes]:
        words = [p for p in pieces if mark and p.isalpha()]
        joined = [" ".join(words[k:k + _JOINED_WORDS]) for k in range(0, len(words), _JOINED_WORDS)]
        ids = np.frombuffer(b"".join(one_by_one(joined)), np.uint32)
        stops = (4 * np.flatnonzero(last[ids]) + 4).tolist()
        if len(stops) != len(words):  # every word has a last token, so now each has just one
            return one_by_one(pieces)
        raw = ids.tobytes()
        known = dict(zip(words, (raw[a:b] for a, b in zip([0, *stops], stops))))
        others = [p for p in pieces if p not in known]
        known.update(zip(others, one_by_one(others)))
        return list(map(known.__getitem__, pieces))

    return encode


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int = 0, doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Token ids of each document with ``end_id`` after them, cut every ``capacity`` ids:
    ``doc_id, piece, start, length, ids_crc32`` (the checksum of the piece's ids).

    A null or empty text is one piece holding just ``end_id``. The tokenizer must drop white space.
    """
    shipped = ship(docs.sparkSession, tokenizer_file)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory, step, end = once_per_worker(shipped, "piece ids", lambda data: PieceMemory(piece_encoder(data))), 4 * capacity, array("I", [end_id]).tobytes()
        for part in small_slices(batches, max_bytes=1 << 20):
            pieces = [visible_pieces(t) for t in part.column("text").to_pylist()]
            ids, at, out = memory.values(list(chain.from_iterable(pieces))), 0, []
            for row, own in enumerate(pieces):
                whole = b"".join(ids[at:at + len(own)]) + end
                at += len(own)
                out += [(row, k, start // 4, min(step, len(whole) - start) // 4, zlib.crc32(whole[start:start + step]))
                        for k, start in enumerate(range(0, len(whole), step))]
            row, piece, start, length, crc = zip(*out)
            yield pa.record_batch([part.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32()),
                                   pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(crc, pa.int64())],
                                  ["doc_id", "piece", "start", "length", "ids_crc32"])

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long")


def _knapsack(price: np.ndarray, capacity: int) -> list[int]:
    """For each room up to ``capacity``, a length of the most valuable multiset that fits it (unbounded
    knapsack), or 0 if the multiset leaves the last place free."""
    value, last = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        options = value[room - 1::-1][:room] + price[1:room + 1]
        best = int(options.argmax())
        value[room], last[room] = (options[best], best + 1) if options[best] > value[room - 1] else (value[room - 1], 0)
    return last.tolist()


def _configurations(counts: np.ndarray, capacity: int) -> Iterator[tuple[dict[int, int], int]]:
    """Configurations (copies of each length) and how many sequences use each.

    Every round prices the lengths and finds, for each length left, the best configuration that holds
    it; one knapsack run answers all of them. Each is used for half of what it could still cover, in
    whole sequences, and lowers the prices of its lengths by their covered share. Lengths that are
    wanted more often than they are left become cheaper, too. Only configurations that fill a sequence
    are used, and the program ends when ``_IDLE_ROUNDS`` rounds found none."""
    left, price, share, idle = counts.tolist(), np.arange(capacity + 1) / capacity, np.maximum(counts, 1), 0
    while idle < _IDLE_ROUNDS:
        last, idle, scarce = _knapsack(np.where(np.array(left) > 0, price, -1.0), capacity), idle + 1, set()
        for length in range(capacity, 0, -1):
            copies, room = {length: 1}, capacity - length
            while room and last[room]:
                copies[last[room]] = copies.get(last[room], 0) + 1
                room -= last[room]
            if room or not left[length]:
                continue
            possible = min(left[own] // n for own, n in copies.items())
            if not possible:
                scarce.update(own for own, n in copies.items() if n > left[own])
                continue
            times, idle = (possible + 1) // 2, 0
            for own, n in copies.items():
                left[own] -= times * n
                price[own] *= math.exp(-0.5 * times * n / share[own])
            yield copies, times
        price[list(scarce)] *= 0.9


def plan_sequences(counts: np.ndarray, capacity: int) -> np.ndarray:
    """Rows ``length, first rank, first sequence, offset``, ordered by length and rank: from that
    rank on, pieces of that length go to consecutive sequences at that offset. ``counts[l]`` is the
    number of pieces of length ``l``, 1 to ``capacity``."""
    placed, slots, sequences = np.zeros(capacity + 1, np.int64), [], 0

    def place(length: int, times: int, first: int, offset: int) -> None:
        slots.append((length, placed[length], first, offset))
        placed[length] += times

    for copies, times in _configurations(counts, capacity):
        offset = 0
        for length, n in copies.items():
            for _ in range(n):
                place(length, times, sequences, offset)
                offset += length
        sequences += times
    free: dict[int, list[tuple[int, int]]] = {}  # room left: runs of sequences (first, how many)
    for length in range(capacity - 1, 0, -1):
        todo = int(counts[length] - placed[length])
        while todo:
            room = min((r for r in free if r >= length), default=0)
            if room:
                first, n = free[room].pop()
                times, each = min(n, todo), 1
                if times < n:
                    free[room].append((first + times, n - times))
                if not free[room]:
                    del free[room]
            else:
                room, first, each = capacity, sequences, min(todo, capacity // length)
                times = todo // each
                sequences += times
            for k in range(each):
                place(length, times, first, capacity - room + k * length)
            if room > each * length:
                free.setdefault(room - each * length, []).append((first, times))
            todo -= times * each
    return np.array(sorted(slots), np.int64).reshape(-1, 4)


def pack_sequences(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every piece of ``token_pieces`` with its ``sequence_id`` and gapless ``offset`` there.

    Repeated rows are packed like any others, an empty table gives no rows, and other columns of
    ``docs`` are not read. Ranks within a length are counted in as many parts as there are shuffle
    partitions, so that one very common length is spread over the cluster.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = materialize(token_pieces(docs, tokenizer_file, capacity, end_id, doc_id, text).withColumn(
        "_part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts))), "pieces")
    sizes = pieces.groupBy("length", "_part").agg(F.count("*").alias("_n"))
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in sizes.groupBy("length").agg(F.sum("_n")).collect():  # at most ``capacity`` rows
        counts[length] = n
    slots = spark.sparkContext.broadcast(plan_sequences(counts, capacity))

    def assign(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        table = slots.value
        keys = table[:, 0] * (1 << 50) + table[:, 1]
        slot = table[np.searchsorted(keys, length.to_numpy() * (1 << 50) + rank.to_numpy(), "right") - 1]
        return pd.DataFrame({"sequence_id": slot[:, 2] + rank.to_numpy() - slot[:, 1], "offset": slot[:, 3]})

    before = sizes.select("length", "_part", (F.sum("_n").over(Window.partitionBy("length").orderBy("_part")) - F.col("_n")).alias("_before"))
    rank = F.row_number().over(Window.partitionBy("length", "_part").orderBy("doc_id", "piece")) - 1
    ranked = pieces.withColumn("_rank", rank).join(before, ["length", "_part"])
    place = F.pandas_udf(assign, "sequence_id long, offset long")(F.col("length"), F.col("_rank") + F.col("_before"))
    return ranked.withColumn("_at", place).select("doc_id", "piece", "start", "length", "ids_crc32", "_at.sequence_id", "_at.offset")
