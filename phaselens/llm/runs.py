"""The corpus jobs with their production parameters.

Each function takes a session and the folder that holds the tables (``documents.parquet``,
``embeddings.parquet``, ``benchmark.parquet``) and returns the whole result. Tokenizer files are read from the folder that
TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phaselens.llm.byte_bpe import encoding_digests
from phaselens.llm.exact_dedup import exact_groups
from phaselens.llm.exact_search import top_by_inner_product
from phaselens.llm.language_id import held_out_predictions
from phaselens.llm.license_scan import scan_licenses
from phaselens.llm.near_duplicates import near_duplicate_groups
from phaselens.llm.packing import pack_sequences
from phaselens.llm.personal_data import personal_data_digests
from phaselens.llm.ranked_search import rank_documents
from phaselens.llm.repeated_passages import passage_digests
from phaselens.llm.token_counts import token_counts
from phaselens.llm.tokenizer_files import tokenizer_path
from phaselens.llm.vector_codes import compress_vectors
from phaselens.llm.vector_search import nearest_by_inner_product

SEQUENCE_TOKENS = 2048
TOKEN_LIMIT = 1024
NEIGHBOURS = 20
BEST_MATCHES = 5
BEST_DOCUMENTS = 20
SHINGLE_WORDS, FINGERPRINT_RADIUS = 4, 4
PASSAGE_WORDS = 35


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens placed in training sequences of 2048."""
    return pack_sequences(documents(spark, folder), tokenizer_path("word_bpe_49k.json"), SEQUENCE_TOKENS)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 1024 tokens."""
    return token_counts(documents(spark, folder), tokenizer_path("byte_bpe_50k.json"), TOKEN_LIMIT)


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of each vector whose id is divisible by 20."""
    return nearest_by_inner_product(spark.read.parquet(f"{folder}/embeddings.parquet"), NEIGHBOURS, F.col("vec_id") % 20 == 0)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and group of near copies."""
    return near_duplicate_groups(documents(spark, folder), SHINGLE_WORDS, FINGERPRINT_RADIUS)


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of equal texts and which one stays."""
    return exact_groups(documents(spark, folder))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learned from three quarters of the labelled ones."""
    return held_out_predictions(documents(spark, folder))


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each document without passages of 35 words that occur elsewhere."""
    return passage_digests(documents(spark, folder), PASSAGE_WORDS)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document names or contains."""
    return scan_licenses(documents(spark, folder))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of personal data in each document."""
    return personal_data_digests(documents(spark, folder))


def document_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's byte-level BPE ids and their decoding, as checksums."""
    return encoding_digests(documents(spark, folder), tokenizer_path("byte_bpe_50k.tiktoken"))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector as four bytes, with what this loses."""
    return compress_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))


def embedding_best_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 other vectors of greatest inner product for each vector whose id is divisible by 50."""
    return top_by_inner_product(spark.read.parquet(f"{folder}/embeddings.parquet"), BEST_MATCHES, F.col("vec_id") % 50 == 0)


def benchmark_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents closest to each benchmark item by their words."""
    return rank_documents(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"), BEST_DOCUMENTS)
