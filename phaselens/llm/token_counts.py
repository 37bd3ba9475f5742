"""Token counts of whole texts.

Arrow batches are cut into slices of balanced size, texts at boundaries that no token spans, and
the pieces not seen before are encoded in batches; only lengths leave the tokenizer. The job is a
single scan without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phaselens.llm.pieces import PieceMemory, balanced, safe_pieces
from phaselens.llm.tokenizer_files import fast_tokenizer, once_per_worker, ship
from phaselens.llm.words import small_slices


def _piece_lengths(data: bytes) -> PieceMemory:
    tokenizer = fast_tokenizer(data)

    def lengths(pieces: list[str]) -> list[int]:
        return [len(e) for group in balanced(pieces)
                for e in tokenizer.encode_batch_fast(group, add_special_tokens=False)]

    return PieceMemory(lengths)


def token_counts(docs: DataFrame, tokenizer_file: str, limit: int, doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs``.

    Null and empty texts count 0 bytes and 0 tokens. Repeated rows each get a row, a null id stays
    null, and other columns of ``docs`` are not read. ``tokenizer_file`` is a byte-level BPE
    tokenizer in the tokenizers library's format; special strings inside texts are handled as that
    library does by default.
    """
    shipped = ship(docs.sparkSession, tokenizer_file)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = once_per_worker(shipped, "token lengths", _piece_lengths)
        for part in small_slices(batches):
            pieces = [safe_pieces(t) for t in part.column("text").to_pylist()]
            sums = [0, *accumulate(memory.values(list(chain.from_iterable(pieces))))]
            ends = list(accumulate(map(len, pieces)))
            tokens = [sums[end] - sums[end - len(p)] for p, end in zip(pieces, ends)]
            yield pa.record_batch([part.column("doc_id"), part.column("n_bytes"), pa.array(tokens, pa.int64())],
                                  ["doc_id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
                       F.col(text).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(count, f"doc_id {id_type}, n_bytes long, n_tokens long").withColumn(
        "over_limit", F.col("n_tokens") > limit)
