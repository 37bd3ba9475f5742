"""Remove passages that occur more than once in a corpus, within or across documents.

Every window of a fixed number of words gets a Rabin-Karp hash. Documents are dealt into blocks;
each block sends its window hashes, sorted and packed, to the tasks that own their ranges. Those
find the hashes that occur again and answer each block that holds them. Back in its block, every
document removes the words that repeated windows cover, so overlapping windows merge into maximal
intervals. A hash is counted at most twice per block, so a passage in any number of documents
costs its task a few values per block. Different words can share a hash, so the windows found are
counted once more by a second, independent hash, and only what both find repeated is removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phaselens.llm.words import canonical_words
from phaselens.sources.workspace import ROW_KEY, with_row_key

BLOCK_BYTES = 16 << 20
_SEGMENT_WORDS = 1 << 18
_KEPT_BITS = np.uint64(0xFFFFFFFFFFFF0000)  # hashes travel as 6 bytes
_RANDOM = np.random.default_rng(20240229)
_BYTE_VALUES = _RANDOM.integers(0, 1 << 64, 256, dtype=np.uint64)
_BASE = int(_RANDOM.integers(0, 1 << 62)) * 4 + 3
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]
_PRIMES = (4294967291, 4294967279)  # the two greatest below 2^32, so that products fit 64 bits
_PRIME_BASES = [int(b) for b in _RANDOM.integers(1 << 20, 1 << 31, 2)]
_PRIME_POWERS: dict[int, list[np.ndarray]] = {}


def _powers(n: int) -> list[np.ndarray]:
    """At least ``n`` powers of the base, and of its inverse, modulo 2^64."""
    if len(_POWERS[0]) < n:
        for k, factor in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(2 * n, factor, np.uint64)
            steps[0] = 1
            _POWERS[k] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS


def window_hashes(buffer: bytes, starts: np.ndarray, ends: np.ndarray, width: int) -> np.ndarray:
    """A 48-bit hash of each ``width`` consecutive words, by the words alone. ``buffer``,
    ``starts`` and ``ends`` come from ``canonical_words``."""
    found = [np.empty(0, np.uint64)]
    for first in range(0, len(starts) - width + 1, _SEGMENT_WORDS):
        at = starts[first:first + _SEGMENT_WORDS][:len(starts) - width + 1 - first]
        stop = ends[first + width - 1:first + width - 1 + len(at)]
        values = _BYTE_VALUES[np.frombuffer(buffer, np.uint8, stop[-1] - at[0], at[0])]
        power, inverse = _powers(len(values))
        sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * power[:len(values)], out=sums[1:])
        hashes = (sums[stop - at[0]] - sums[at - at[0]]) * inverse[at - at[0]]
        hashes ^= hashes >> np.uint64(32)
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        found.append((hashes ^ hashes >> np.uint64(29)) & _KEPT_BITS)
    return np.concatenate(found)


def _prime_powers(which: int, n: int) -> list[np.ndarray]:
    """At least ``n`` powers of a base, and of its inverse, modulo one of the primes."""
    known, prime = _PRIME_POWERS.get(which), _PRIMES[which]
    if known is None or len(known[0]) < n:
        known = []
        for base in (_PRIME_BASES[which], pow(_PRIME_BASES[which], -1, prime)):
            powers = np.ones(1, np.uint64)
            while len(powers) < n:
                powers = np.concatenate([powers, powers * np.uint64(pow(base, len(powers), prime)) % np.uint64(prime)])
            known.append(powers)
        _PRIME_POWERS[which] = known
    return known


def second_hashes(buffer: bytes, starts: np.ndarray, ends: np.ndarray, width: int, windows: np.ndarray) -> np.ndarray:
    """Hashes of the given ``windows`` (ascending numbers of their first words) modulo two primes, by the
    words alone and independent of ``window_hashes``."""
    found = [np.empty(0, np.uint64)]
    for own in np.split(windows, np.flatnonzero(np.diff(windows // _SEGMENT_WORDS)) + 1) if len(windows) else ():
        at, stop = starts[own] - starts[own[0]], ends[own + width - 1] - starts[own[0]]
        values, both = np.frombuffer(buffer, np.uint8, stop[-1], starts[own[0]]).astype(np.uint64) + np.uint64(1), np.uint64(0)
        for which, prime in enumerate(map(np.uint64, _PRIMES)):
            power, inverse = _prime_powers(which, len(values))
            sums = np.append(np.uint64(0), np.cumsum(values * power[:len(values)] % prime))
            both = both << np.uint64(32) | (sums[stop] - sums[at]) % prime * inverse[at] % prime
        found.append(both & _KEPT_BITS)
    return np.concatenate(found)


def _packed(hashes: np.ndarray) -> bytes:
    return (hashes >> np.uint64(32)).astype(np.uint32).tobytes() + (hashes >> np.uint64(16)).astype(np.uint16).tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    n = len(packed) // 6
    return np.frombuffer(packed, np.uint32, n).astype(np.uint64) << np.uint64(32) | np.frombuffer(packed, np.uint16, n, 4 * n).astype(np.uint64) << np.uint64(16)


def _block_hashes(texts: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """The block's window hashes in order, each at most twice."""
    hashes = np.sort(np.concatenate([np.empty(0, np.uint64), *(window_hashes(*canonical_words(t.as_py()), width) for t in texts)]))
    third = np.zeros(len(hashes), bool)
    third[2:] = hashes[2:] == hashes[:-2]
    return hashes[~third]


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values the sorted array ``known`` holds."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _strip(text: bytes | None, repeated: np.ndarray, single: np.ndarray, width: int) -> tuple[int, int, bytes]:
    """The number of words, how many repeated windows cover, and the words kept. Windows whose second
    hash is among ``single`` only share their first one with others."""
    buffer, starts, ends = canonical_words(text)
    at = np.flatnonzero(_among(window_hashes(buffer, starts, ends, width), repeated))
    if len(single) and len(at):
        at = at[~_among(second_hashes(buffer, starts, ends, width, at), single)]
    if not len(at):
        return len(starts), 0, buffer
    change = np.zeros(len(starts) + 1, np.int64)
    change[at] += 1
    change[at + width] -= 1
    kept = np.concatenate(([False], np.cumsum(change)[:-1] == 0, [False]))
    first, last = np.flatnonzero(kept[1:] & ~kept[:-1]), np.flatnonzero(kept[:-1] & ~kept[1:]) - 1
    text = b" ".join(buffer[starts[i]:ends[j]] for i, j in zip(first.tolist(), last.tolist()))
    return len(starts), len(starts) - int(kept.sum()), text


def _dealt(rows: DataFrame, blocks: int) -> DataFrame:
    """``rows`` with their ``block`` instead of their row key, so that equal or missing ids spread."""
    return rows.withColumn("block", F.pmod(F.xxhash64(ROW_KEY), F.lit(blocks))).drop(ROW_KEY)


def remove_repeated_passages(docs: DataFrame, width: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` per row: ``kept`` (UTF-8 bytes) joins by one space the
    words that no repeated window of ``width`` words covers.

    A window is repeated if its word sequence starts anywhere else in ``docs``, in the same text
    too; all windows are judged on the input. Null and empty texts, and texts shorter than a window,
    lose nothing. Repeated rows count as documents of their own. Other columns are not read, and an
    empty table gives no rows. Windows are equal if two independent 48-bit hashes are.
    """
    rows = with_row_key(docs).select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text"), ROW_KEY)
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    rows = _dealt(rows, blocks).repartition(
        max(blocks, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))), "block")

    def owners_of(hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64)

    def packets(block: int, owner: np.ndarray, hashes: np.ndarray) -> pa.Table:
        """One row for each owner, whose hashes stand together."""
        owners, first = np.unique(owner, return_index=True)
        packed = [_packed(part) for part in np.split(hashes, first[1:])] if len(hashes) else []
        return pa.table({"owner": pa.array(owners), "block": pa.array([block] * len(packed), pa.int64()), "hashes": pa.array(packed, pa.binary())})

    def unpacked(column: pa.ChunkedArray) -> np.ndarray:
        return np.sort(np.concatenate([np.empty(0, np.uint64), *(_unpacked(h.as_py()) for h in column)]))

    def send(key: tuple, table: pa.Table) -> pa.Table:
        hashes = _block_hashes(table.column("text"), width)
        return packets(key[0].as_py(), owners_of(hashes), hashes)

    def answer(table: pa.Table, repeated: bool) -> pa.Table:
        """To each block, those of its hashes that occur again, or those that do not."""
        packed = [_unpacked(h.as_py()) for h in table.column("hashes")]
        hashes = np.sort(np.concatenate(packed))
        again = np.unique(hashes[1:][hashes[1:] == hashes[:-1]])
        found = [_packed(np.unique(p[_among(p, again) == repeated])) for p in packed]
        return pa.table({"block": table.column("block"), "found": pa.array(found, pa.binary())}).filter(pa.array([len(f) > 0 for f in found]))

    def confirm(key: tuple, docs_of: pa.Table, answers: pa.Table) -> pa.Table:
        repeated, owner, second = unpacked(answers.column("found")), [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
        for text in docs_of.column("text") if len(repeated) else ():
            words = canonical_words(text.as_py())
            hashes = window_hashes(*words, width)
            at = np.flatnonzero(_among(hashes, repeated))
            owner.append(owners_of(hashes[at]))
            second.append(second_hashes(*words, width, at))
        owner, second = np.concatenate(owner), np.concatenate(second)
        order = np.lexsort((second, owner))
        owner, second = owner[order], second[order]
        third = np.zeros(len(order), bool)
        third[2:] = (second[2:] == second[:-2]) & (owner[2:] == owner[:-2])
        return packets(key[0].as_py(), owner[~third], second[~third])

    def strip(docs_of: pa.Table, answers: pa.Table) -> pa.Table:
        repeated, single = (unpacked(answers.filter(pc.equal(answers.column("single"), which)).column("found")) for which in (False, True))
        n, removed, kept = zip(*(_strip(t.as_py(), repeated, single, width) for t in docs_of.column("text"))) if docs_of.num_rows else ((), (), ())
        return pa.table({"doc_id": docs_of.column("doc_id"), "n_words": pa.array(n, pa.int64()), "n_removed": pa.array(removed, pa.int64()),
                         "kept": pa.array(kept, pa.binary())})

    sent, found = "owner long, block long, hashes binary", "block long, found binary"
    repeated = rows.groupBy("block").applyInArrow(send, sent).groupBy("owner").applyInArrow(lambda t: answer(t, True), found)
    seconds = rows.groupBy("block").cogroup(repeated.groupBy("block")).applyInArrow(confirm, sent)
    single = seconds.groupBy("owner").applyInArrow(lambda t: answer(t, False), found)
    answers = repeated.withColumn("single", F.lit(False)).unionByName(single.withColumn("single", F.lit(True)))
    return rows.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        strip, "doc_id long, n_words long, n_removed long, kept binary")


def passage_digests(docs: DataFrame, width: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_words, n_removed, kept_sha256`` from ``remove_repeated_passages``."""
    return remove_repeated_passages(docs, width, doc_id, text).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
