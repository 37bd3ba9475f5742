"""Language identification with a string kernel.

Two texts are as similar as the share of character n-grams, of one to four bytes, that both hold
(presence, not counts). One-versus-rest kernel ridge regression is fitted on a bounded sample of
labelled texts, with a few of them as Nyström landmarks. The kernel is a product of presence
vectors, so landmarks and coefficients fold into one weight per n-gram and language, and a batch of
whole texts is scored by one matrix product.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phaselens.llm.words import small_slices

FEATURE_BITS = 14
LONGEST_NGRAM = 4
UNKNOWN = "und"
_NOT_LETTERS = re.compile(r"[\W\d_]+")
_BYTES_AT_ONCE = 1 << 20


def ngram_presence(text: str | None) -> np.ndarray | None:
    """Which hashed n-grams the lower-cased letters of the whole text hold; None without a letter."""
    if not text or not any(map(str.isalpha, text)):
        return None
    data = np.frombuffer(f" {_NOT_LETTERS.sub(' ', text.lower())} ".encode(), np.uint8)
    present = np.zeros(1 << FEATURE_BITS, bool)
    for start in range(0, len(data), _BYTES_AT_ONCE):
        part = data[start:start + _BYTES_AT_ONCE + LONGEST_NGRAM - 1].astype(np.uint32)
        code = part + np.uint32(1)
        for n in range(1, LONGEST_NGRAM + 1):
            present[code * np.uint32(2654435761) >> np.uint32(32 - FEATURE_BITS)] = True
            code = code[:-1] * np.uint32(65599) + part[n:] + np.uint32(1)
    return present


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # n-grams by languages

    def score(self, present: np.ndarray) -> np.ndarray:
        """Shares from 0 to 1 of each language for rows of presence vectors."""
        rows = present.astype(np.float32)
        fit = rows @ self.weights / np.sqrt(rows.sum(1, keepdims=True))
        shares = np.exp(8 * (fit - fit.max(1, keepdims=True)))
        return shares / shares.sum(1, keepdims=True)


def fit_language_model(labelled: DataFrame, per_language: int = 500, landmarks: int = 400, ridge: float = 1e-3,
                       doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learn from at most about ``per_language`` texts of each language, drawn by a hash of the id.

    Rows with a null language or without a letter teach nothing. Without any labelled text the
    model knows no language. The number of languages must be small, as it is in practice.
    """
    rows = labelled.where(F.col(lang).isNotNull()).select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    sizes = {r[0]: r[1] for r in rows.groupBy("lang").agg(F.count("*")).collect()}
    if not sizes:
        return LanguageModel([], np.zeros((1 << FEATURE_BITS, 0), np.float32))
    share = F.create_map(*[F.lit(x) for lang_, n in sizes.items() for x in (lang_, per_language / n)])
    drawn = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003 < F.element_at(share, F.col("lang")))

    def presence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_slices(batches):
            found = [(t, p) for t, p in zip(part.column("lang").to_pylist(), map(ngram_presence, part.column("text").to_pylist())) if p is not None]
            yield pa.record_batch([pa.array([t for t, _ in found], pa.string()), pa.array([np.packbits(p).tobytes() for _, p in found], pa.binary())],
                                  ["lang", "present"])

    sample = sorted(map(tuple, drawn.mapInArrow(presence, "lang string, present binary").collect()))
    languages = sorted({name for name, _ in sample})
    if not languages:
        return LanguageModel([], np.zeros((1 << FEATURE_BITS, 0), np.float32))
    present = np.unpackbits(np.frombuffer(b"".join(p for _, p in sample), np.uint8)).reshape(len(sample), -1).astype(np.float32)
    present /= np.sqrt(present.sum(1, keepdims=True))
    labels = np.array([languages.index(name) for name, _ in sample])
    chosen = np.sort(np.random.default_rng(0).permutation(len(sample))[:landmarks])
    target = np.eye(len(languages))[labels]
    weight = 1 / np.bincount(labels)[labels]  # languages count alike, however many texts they have
    between = (present @ present[chosen].T).astype(np.float64)
    within = between[chosen]
    gram = between.T @ (between * weight[:, None]) + ridge * within + 1e-9 * np.eye(len(chosen))
    coefficients = np.linalg.solve(gram, between.T @ (target * weight[:, None]))
    return LanguageModel(languages, (present[chosen].T @ coefficients).astype(np.float32))


def predict_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1) from the whole text alone.

    Null texts and texts without a letter get ``und`` and 0, as does everything if the model knows
    no language. All columns of ``docs`` are kept, so none may already have these two names.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned = shipped.value
        for part in small_slices(batches, text, 1 << 20):
            names, scores = [UNKNOWN] * part.num_rows, np.zeros(part.num_rows)
            for start in range(0, part.num_rows, 64):
                found = [(start + i, p) for i, p in enumerate(map(ngram_presence, part.column(text)[start:start + 64].to_pylist())) if p is not None]
                if found and learned.languages:
                    shares = learned.score(np.stack([p for _, p in found]))
                    for (row, _), best, s in zip(found, shares.argmax(1), shares.max(1)):
                        names[row], scores[row] = learned.languages[best], s
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             [*part.schema.names, "lang_pred", "score"])

    schema = docs.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return docs.mapInArrow(predict, schema)


def held_out_predictions(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """``doc_id, held_out, lang_pred, score``: a quarter of the ids, by checksum, is held out from
    learning, so that the accuracy on them can be measured."""
    held_out = F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))
    model = fit_language_model(docs.where(~held_out), doc_id=doc_id, text=text, lang=lang)
    return predict_languages(docs.select(F.col(doc_id).alias("doc_id"), held_out.alias("held_out"), F.col(text).alias("text")), model).drop("text")
