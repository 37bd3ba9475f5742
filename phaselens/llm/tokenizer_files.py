"""Tokenizer files shipped to the executors, and one loaded tokenizer per Python worker and job."""

from __future__ import annotations

import base64
import os
import uuid
from collections.abc import Callable
from typing import Any

from pyspark import Broadcast
from pyspark.sql import SparkSession

_LOADED: dict[str, tuple[str, Any]] = {}


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """``name`` in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def ship(spark: SparkSession, path: str) -> Broadcast:
    """The file's bytes (a few MB) for every executor, which need not see the driver's folders."""
    with open(path, "rb") as f:
        data = f.read()
    return spark.sparkContext.broadcast((uuid.uuid4().hex, data))


def once_per_worker(shipped: Broadcast, use: str, build: Callable[[bytes], Any]) -> Any:
    """``build(file bytes)``, kept by the Python worker until another ``ship`` serves the same use, so
    that nothing is remembered from one job to the next."""
    job, data = shipped.value
    if _LOADED.get(use, ("",))[0] != job:
        _LOADED[use] = job, build(data)
    return _LOADED[use][1]


def fast_tokenizer(data: bytes):
    """A tokenizer of the tokenizers library that uses one thread, as its Spark task does."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    return Tokenizer.from_str(data.decode("utf-8"))


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Ranks of a .tiktoken file: token bytes to id."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines()) if token}
