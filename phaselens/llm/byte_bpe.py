"""Byte-level BPE encoding as a tree reduction, and decoding.

Encodings of neighbouring byte strings form a monoid: the encoding of a whole follows from those
of its halves. A token sequence is the encoding of its bytes exactly when every adjacent pair of
tokens is the encoding of that pair's bytes. Two halves are therefore joined by re-encoding a
window around their boundary, which grows until the pairs at both of its edges are stable;
everything outside is then proven final. Text is first cut by the split pattern, whose matches
are joined as they are.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import accumulate, chain
from operator import concat

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phaselens.llm.pieces import PieceMemory, safe_pieces
from phaselens.llm.tokenizer_files import once_per_worker, read_ranks, ship
from phaselens.llm.words import small_slices

#: Contractions, letters, digits and symbols with one space before them, and white space.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_REMEMBERED = 400_000
_REMEMBERED_BYTES = 12
_LEVEL_TOKENS = 4096


class TreeEncoder:
    """Encodes byte strings by ranks: the adjacent parts of lowest joint rank merge first."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self._split = regex.compile(pattern)
        self._pairs: dict[tuple[int, int], tuple[int, ...]] = {}
        self._short = {b"": (), **{token: (rank,) for token, rank in ranks.items() if len(token) == 1}}

    def merge(self, data: bytes) -> tuple[int, ...]:
        """Encode a window directly, with a heap of the possible merges."""
        ranks, end = self.ranks, list(range(1, len(data) + 1))
        before, alive = list(range(-1, len(data) - 1)), [True] * len(data)
        heap = [(r, i, i + 2) for i in range(len(data) - 1) if (r := ranks.get(data[i:i + 2])) is not None]
        heapify(heap)
        while heap:
            _, i, stop = heappop(heap)
            middle = end[i]
            if not alive[i] or middle >= len(data) or end[middle] != stop:
                continue
            alive[middle], end[i] = False, stop
            if stop < len(data):
                before[stop] = i
                if (r := ranks.get(data[i:end[stop]])) is not None:
                    heappush(heap, (r, i, end[stop]))
            if i and (r := ranks.get(data[before[i]:stop])) is not None:
                heappush(heap, (r, before[i], stop))
        return tuple(ranks[data[i:end[i]]] for i in range(len(data)) if alive[i])

    def _pair(self, a: int, b: int) -> tuple[int, ...]:
        """The encoding of two tokens' bytes: the tokens themselves where their boundary is stable."""
        known = self._pairs.get((a, b))
        if known is None:
            if len(self._pairs) >= _REMEMBERED:
                self._pairs.clear()
            known = self._pairs[a, b] = self.merge(self.bytes_of[a] + self.bytes_of[b])
        return known

    def _stable(self, a: int, b: int) -> bool:
        return self._pair(a, b) == (a, b)

    def join(self, left: tuple[int, ...], right: tuple[int, ...]) -> tuple[int, ...]:
        """The encoding of two neighbouring strings from their encodings."""
        if not left or not right:
            return left + right
        window, width = self._pair(left[-1], right[0]), 1
        if window == (left[-1], right[0]):
            return left + right
        while True:
            i, j = max(0, len(left) - width), min(len(right), width)
            if width > 1:
                window = self.merge(b"".join(map(self.bytes_of.__getitem__, left[i:] + right[:j])))
            if (not i or self._stable(left[i - 1], window[0])) and (j == len(right) or self._stable(window[-1], right[j])):
                return left[:i] + window + right[j:]
            width *= 2

    def tree(self, data: bytes) -> tuple[int, ...]:
        """Encode the halves, down to single bytes, and join them. Short strings are remembered."""
        known = self._short.get(data)
        if known is None:
            half = len(data) // 2
            known = self.join(self.tree(data[:half]), self.tree(data[half:]))
            if len(data) <= _REMEMBERED_BYTES:
                if len(self._short) >= _REMEMBERED:
                    self._short = {token: ids for token, ids in self._short.items() if len(token) <= 1}
                self._short[data] = known
        return known

    def encode(self, text: str) -> array:
        ids = array("I")
        for match in self._split.findall(text):
            data = match.encode("utf-8")
            whole = self.ranks.get(data)
            ids.extend(self.tree(data) if whole is None else (whole,))
        return ids

    def decode(self, ids: array) -> bytes:
        """The bytes of both halves, one after the other; short sequences join neighbours level by level."""
        if len(ids) > _LEVEL_TOKENS:
            half = len(ids) // 2
            return self.decode(ids[:half]) + self.decode(ids[half:])
        parts = list(map(self.bytes_of.__getitem__, ids))
        while len(parts) > 1:
            parts = list(map(concat, parts[::2], parts[1::2])) + parts[len(parts) & ~1:]
        return parts[0] if parts else b""


def _encoder(data: bytes) -> tuple[TreeEncoder, PieceMemory]:
    encoder = TreeEncoder(read_ranks(data))
    return encoder, PieceMemory(lambda pieces: [encoder.encode(p).tobytes() for p in pieces])


def encode_texts(docs: DataFrame, ranks_file: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, ids, decoded`` per row: ids as little-endian 4-byte integers, and the bytes they
    decode to. Null texts count as empty, which give empty results; repeated rows each get a row."""
    shipped = ship(docs.sparkSession, ranks_file)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, memory = once_per_worker(shipped, "byte ranks", _encoder)
        for part in small_slices(batches, max_bytes=1 << 20):
            cut = [safe_pieces(t) for t in part.column("text").to_pylist()]
            found = memory.values(list(chain.from_iterable(cut)))
            ids = [b"".join(found[end - len(p):end]) for p, end in zip(cut, accumulate(map(len, cut)))]
            yield pa.record_batch([part.column("doc_id"), pa.array(ids, pa.binary()),
                                   pa.array([encoder.decode(array("I", i)) for i in ids], pa.binary())], ["doc_id", "ids", "decoded"])

    return rows.mapInArrow(encode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids binary, decoded binary")


def encoding_digests(docs: DataFrame, ranks_file: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` per row of ``docs``, from ``encode_texts``."""
    return encode_texts(docs, ranks_file, doc_id, text).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
