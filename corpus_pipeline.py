"""Turn raw documents into packed training sequences.

Each stage reads the table that the one before it wrote, works on all of it, and returns a table
with the columns of ``documents``; the last returns the packing of what is left. Every row is a
document of its own, also if it repeats a ``doc_id`` or has none: ids only decide which of several
copies stays.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phaselens.llm import runs
from phaselens.llm.exact_dedup import exact_groups
from phaselens.llm.language_id import UNKNOWN, fit_language_model, predict_languages
from phaselens.llm.near_duplicates import near_duplicate_survivors
from phaselens.llm.packing import pack_sequences
from phaselens.llm.personal_data import redact_personal_data
from phaselens.llm.tokenizer_files import tokenizer_path
from phaselens.sources.workspace import ROW_KEY, new_folder, with_row_key


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _keeping_other_columns(stage: Stage) -> Stage:
    """Other columns than those of ``documents`` go through the stage under neutral names, so that they
    cannot clash with the ones it adds."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        neutral = {c: f"other_column_{i}" for i, c in enumerate(docs.columns) if c not in DOCUMENT_COLUMNS}
        if not neutral:
            return stage(spark, docs, sf_dir)
        return stage(spark, docs.withColumnsRenamed(neutral), sf_dir).withColumnsRenamed({own: c for c, own in neutral.items()})

    return run_stage


@_keeping_other_columns
def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no recognisable language (no text or no letter); fill in a missing ``lang``
    with the predicted one."""
    model = fit_language_model(docs)
    known = predict_languages(docs, model).where((F.col("lang_pred") != UNKNOWN) | F.lit(not model.languages))
    return known.withColumn("lang", F.coalesce("lang", F.nullif("lang_pred", F.lit(UNKNOWN)))).select(*docs.columns)


def _only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose row key is in ``kept``, without the key."""
    return docs.join(kept.select(ROW_KEY), ROW_KEY, "left_semi").drop(ROW_KEY)


@_keeping_other_columns
def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of equal texts, keep the document with the largest id."""
    rows = with_row_key(docs)
    return _only(rows, exact_groups(rows, row=ROW_KEY).where("kept").withColumnRenamed("row", ROW_KEY))


@_keeping_other_columns
def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies, keep the document with the smallest id."""
    rows = with_row_key(docs)
    kept = near_duplicate_survivors(rows, runs.SHINGLE_WORDS, runs.FINGERPRINT_RADIUS, ROW_KEY)
    return _only(rows, kept.withColumnRenamed("row", ROW_KEY))


@_keeping_other_columns
def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return redact_personal_data(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    return pack_sequences(docs, tokenizer_path("word_bpe_49k.json"), runs.SEQUENCE_TOKENS)


STAGES = [
    ("language identification", identify_languages),
    ("exact deduplication", drop_exact_copies),
    ("near-duplicate removal", drop_near_copies),
    ("personal data masking", mask_personal_data),
    ("sequence packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``, each written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = new_folder(spark, f"pipeline-{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
