"""Find personal data: patterns with checks first, then identifiers learned from their contexts.

Emails, IP addresses, payment cards and phone numbers are found by form. They seed a graph of
contexts (the two words before an identifier) and instances. Spark goes over it in turns: a context
is trusted if enough of its distinct instances are personal, and all instances of a trusted context
are personal in the next turn, so contexts without any seed can be reached through others.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phaselens.llm.words import small_slices
from phaselens.sources.workspace import ROW_KEY, materialize, with_row_key

KINDS = ("email", "ip", "card", "phone")
LEARNED = "other"
TRUSTED, LEAST_SUPPORT = 0.8, 5

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")
_IDENTIFIER = re.compile(r"(?<![^\s(\"'])[A-Za-z0-9][A-Za-z0-9/-]*[0-9][A-Za-z0-9/-]*(?![^\s.,;:)\"'])")
_CONTEXT = re.compile(r"([^\W\d_]+)\W+([^\W\d_]+)[\s:#=(\"']+$")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(done, at + 1))


def _luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def base_spans(text: str | None) -> list[tuple[str, int, int]]:
    """``kind, start, end`` in code points, by kind and start. A match that fails its check is
    dropped, and the search goes on behind it."""
    if not text:
        return []
    digits = lambda m: _NOT_DIGITS.sub("", m.group())
    return [*(("email", *span) for span in _emails(text)),
            *(("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m.group().split("."))),
            *(("card", *m.span()) for m in _CARD.finditer(text) if 16 <= len(d := digits(m)) <= 19 and _luhn(d)),
            *(("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(digits(m)) <= 15)]


def _evidence(text: str | None, spans: list[tuple[str, int, int]]) -> list[tuple[int, int, str, str, bool]]:
    """``start, end, context, instance, seed`` of the found spans and of other identifiers."""
    if not text:
        return []
    taken = sorted((s, e) for _, s, e in spans)
    starts, ends = [s for s, _ in taken], [0, *accumulate((e for _, e in taken), max)]
    others = [m.span() for m in _IDENTIFIER.finditer(text) if m.end() - m.start() >= 6 and ends[bisect_left(starts, m.end())] <= m.start()]
    found = [(s, e, True) for s, e in taken] + [(s, e, False) for s, e in others]
    before = ((s, e, _CONTEXT.search(text[max(0, s - 80):s]), seed) for s, e, seed in found)
    return [(s, e, f"{c[1]} {c[2]}".lower(), text[s:e], seed) for s, e, c, seed in before if c]


def _trusted_contexts(evidence: DataFrame) -> DataFrame:
    """Contexts whose instances are nearly all personal, by turns over the graph until a turn trusts
    no new one. Trust only grows, so this ends."""
    edges = materialize(evidence.groupBy("context", "instance").agg(F.max("seed").alias("seed")), "context-graph")
    known, before = edges.withColumn("personal", F.col("seed")), 0
    while True:
        score = F.col("personal").cast("double")
        contexts = materialize(known.groupBy("context").agg(F.avg(score).alias("trust"), F.sum(score).alias("support")).where(
            (F.col("trust") >= TRUSTED) & (F.col("support") >= LEAST_SUPPORT)).select("context"), "trusted-contexts")
        count = contexts.count()
        if count == before:
            return contexts
        before = count
        found = edges.join(contexts, "context").select("instance").distinct().withColumn("found", F.lit(True))
        known = edges.join(found, "instance", "left").withColumn("personal", F.col("seed") | F.coalesce("found", F.lit(False)))


def personal_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_email, n_ip, n_card, n_phone, base, learned`` per row: ``base`` lists the spans
    found by form, ``learned`` those found by context, as ``kind:start:end`` joined by commas.

    Null and empty texts have none. Repeated rows each get a row, an empty table gives no rows, and
    other columns are not read. Positions are in code points, ends exclusive.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    found_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("context", pa.string()), ("instance", pa.string()), ("seed", pa.bool_())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for part in small_slices(batches):
            texts = part.column("text").to_pylist()
            spans = [base_spans(t) for t in texts]
            found = [[dict(zip(("start", "end", "context", "instance", "seed"), e)) for e in _evidence(t, s)] for t, s in zip(texts, spans)]
            counts = [pa.array([sum(k == kind for k, _, _ in s) for s in spans], pa.int64()) for kind in KINDS]
            yield pa.record_batch([part.column("doc_id"), pa.array(range(row, row + len(texts)), pa.int64()), *counts,
                                   pa.array([",".join(f"{k}:{a}:{b}" for k, a, b in s) for s in spans]), pa.array(found, found_type)],
                                  ["doc_id", "row", *(f"n_{k}" for k in KINDS), "base", "found"])
            row += len(texts)

    scanned = materialize(rows.mapInArrow(scan, f"doc_id {id_type}, row long, {', '.join(f'n_{k} long' for k in KINDS)}, base string, "
                                          "found array<struct<start: long, end: long, context: string, instance: string, seed: boolean>>"), "personal-data")
    evidence = scanned.select("row", F.inline("found"))
    learned = evidence.where("not seed").join(_trusted_contexts(evidence), "context").groupBy("row").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("new"))
    text_of = F.array_join(F.transform("new", lambda s: F.concat_ws(":", F.lit(LEARNED), s["start"], s["end"])), ",")
    return scanned.drop("found").join(learned, "row", "left").select(
        "doc_id", *(f"n_{k}" for k in KINDS), "base", F.coalesce(text_of, F.lit("")).alias("learned"))


def personal_data_digests(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, the counts, ``base_sha256`` and all ``spans`` of ``personal_spans``."""
    return personal_spans(docs, doc_id, text).select(
        "doc_id", *(f"n_{k}" for k in KINDS), F.sha2(F.col("base").cast("binary"), 256).alias("base_sha256"),
        F.concat_ws(",", F.nullif("base", F.lit("")), F.nullif("learned", F.lit(""))).alias("spans"))


def redact(text: str | None, learned: str | None) -> str | None:
    """The text with every found span replaced by its kind in brackets; of overlapping spans the
    first counts and takes in the others."""
    new = [(k, int(a), int(b)) for k, a, b in (s.split(":") for s in (learned or "").split(",") if s)]
    out, done = [], 0
    for kind, start, end in sorted(base_spans(text) + new, key=lambda s: (s[1], -s[2])):
        if start >= done:
            out += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join(out) + text[done:] if out else text


def redact_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with its columns, personal data in ``text`` replaced by ``[KIND]``. Each row gets its
    own spans, whatever its id."""
    rows = with_row_key(docs)
    learned = personal_spans(rows, ROW_KEY, text).where("learned != ''").select(F.col("doc_id").alias(ROW_KEY), F.col("learned").alias("_learned"))

    def clean(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([redact(t, s) for t, s in zip(texts, spans)], dtype=object)

    return rows.join(learned, ROW_KEY, "left").withColumn(text, F.pandas_udf(clean, "string")(F.col(text), F.col("_learned"))).select(*docs.columns)
