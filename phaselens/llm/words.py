"""White-space words of whole texts as byte offsets, and views of Arrow batches as Python values.

A word is a longest run of bytes other than space and the controls 9 to 13. Joining a text's words
by one space gives a canonical buffer in which every word sequence is one contiguous span.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def canonical_words(text: bytes | None, lower: bool = False) -> tuple[bytes, np.ndarray, np.ndarray]:
    """The words of a UTF-8 text joined by single spaces, and each word's start and end in that
    buffer. ``lower`` lower-cases A to Z only. A null text has no words."""
    raw = text or b""
    buffer = b" ".join((raw.lower() if lower else raw).split())
    if not buffer:
        return b"", np.empty(0, np.int64), np.empty(0, np.int64)
    gaps = np.flatnonzero(np.frombuffer(buffer, np.uint8) == 32)
    return buffer, np.concatenate(([0], gaps + 1)), np.append(gaps, len(buffer))


def small_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                 max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut each batch so that the texts of a slice hold at most about ``max_bytes``; a longer text
    is alone in its slice. No row is dropped."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        before = np.cumsum(sizes, dtype=np.int64) - sizes
        start = 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(before + sizes, before[start] + max_bytes, "right")))
            yield batch.slice(start, end - start)
            start = end
