"""Rank all documents for each of a set of text items, through trees of documents.

A document's term vector is restricted to the terms of the items and ordered by frequency, the most
frequent term first. Documents whose vectors begin alike share a path of a prefix tree, and
neighbouring small subtrees share a leaf. Every subtree knows, for each term in it, the greatest
number of occurrences in one document, and the least length factor of its documents. From both
follows a score that none of its documents exceeds. For each item the tree is searched depth first,
better subtrees before others, and a subtree is left out when its bound is below the item's k-th
best score. Each task builds trees of its own documents; only its best documents per item leave it.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from phaselens.llm.words import small_slices
from phaselens.sources.workspace import materialize

ITEM_BYTES = 1 << 20  # of item texts answered by one scan of the documents
TREE_DOCUMENTS = 8192
LEAF_DOCUMENTS = 64

#: Bytes that end a term become spaces, and A to Z become lower case.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def terms_of(text: bytes | None) -> list[bytes]:
    """Terms of a UTF-8 text: longest runs of ASCII letters, digits and all non-ASCII characters."""
    return (text or b"").translate(_FOLD).split()


def _gain(times: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """What a term adds per unit of weight: more for more occurrences, less for longer documents."""
    return 1_000_000_000 * times // (1000 * times + 12 * factor)


class DocumentTree:
    """Restricted term vectors in a prefix tree. ``ends`` are where each document's entries end in
    ``terms`` (ascending within a document) and ``times``; every document has at least one."""

    def __init__(self, ids: list, factors: np.ndarray, ends: np.ndarray, terms: np.ndarray, times: np.ndarray, vocabulary: int,
                 leaf: int = LEAF_DOCUMENTS):
        keys, starts = terms.astype(">u4").tobytes(), np.append(0, ends[:-1])
        paths = [keys[4 * a:4 * b] for a, b in zip(starts.tolist(), ends.tolist())]
        order = sorted(range(len(ids)), key=paths.__getitem__)
        sizes = (ends - starts)[order]
        self.ids, factors = [ids[i] for i in order], factors[order]
        self.ends = np.append(0, np.cumsum(sizes))
        entries = np.repeat(starts[order] - self.ends[:-1], sizes) + np.arange(len(terms))
        self.terms, times = terms[entries], times[entries]
        self.gains = _gain(times, np.repeat(factors, sizes))
        self.spans, self.children = self._grow(len(ids), leaf)
        # From the last node to the first, so that subtrees come before their parents.
        greatest, held = np.zeros(vocabulary, np.int64), [None] * len(self.spans)
        for node in range(len(self.spans) - 1, -1, -1):
            below = [held[c] for c in self.children[node]] or [
                (self.terms[a:b], times[a:b]) for a, b in zip(self.ends[slice(*self.spans[node])].tolist(), self.ends[self.spans[node][0] + 1:].tolist())]
            for own, most in below:
                greatest[own] = np.maximum(greatest[own], most)
            own = np.flatnonzero(greatest)
            held[node] = own, greatest[own]
            greatest[own] = 0
        least = np.array([factors[a:b].min() for a, b in self.spans])
        nodes = np.repeat(np.arange(len(held)), [len(own) for own, _ in held])
        of_term, most = (np.concatenate(c) for c in zip(*held))
        by_term = np.argsort(of_term, kind="stable")
        self._nodes, self._limits = nodes[by_term], _gain(most, least[nodes])[by_term]
        self._first = np.searchsorted(of_term[by_term], np.arange(vocabulary + 1))

    def _grow(self, documents: int, leaf: int) -> tuple[list[tuple[int, int]], list[list[int]]]:
        """Document ranges of all nodes, parents first, and the children of each."""
        spans, children, todo = [(0, documents)], [[]], [(0, 0)]
        while todo:
            node, depth = todo.pop()
            low, high = spans[node]
            if high - low <= leaf:
                continue
            first, last = (self.terms[self.ends[d] + depth:self.ends[d + 1]] for d in (low, high - 1))
            shared = min(len(first), len(last))
            apart = np.flatnonzero(first[:shared] != last[:shared])
            depth += int(apart[0]) if len(apart) else shared
            at = self.ends[low:high] + depth
            following = np.where(at < self.ends[low + 1:high + 1], self.terms[np.minimum(at, len(self.terms) - 1)], -1)
            cuts = np.append(np.flatnonzero(np.diff(following)) + 1, high - low).tolist()
            if len(cuts) == 1:  # equal vectors
                cuts = [*range(leaf, high - low, leaf), high - low]
            start = 0
            for cut, after in zip(cuts, [*cuts[1:], math.inf]):
                if after - start > leaf:  # the next sibling does not fit into the same leaf
                    children[node].append(len(spans))
                    todo.append((len(spans), depth))
                    spans.append((low + start, low + cut))
                    children.append([])
                    start = cut
        return spans, children

    def search(self, item: dict[int, int], weights: np.ndarray, best: list[tuple], k: int) -> list[tuple]:
        """``best`` and this tree's documents merged: the ``k`` best as (-score, no id, id), in order.
        ``item`` holds the weight of each of its terms; ``weights`` is all zero, before and after."""
        bounds = np.zeros(len(self.spans), np.int64)
        for term, weight in item.items():
            own = slice(self._first[term], self._first[term + 1])
            bounds[self._nodes[own]] += weight * self._limits[own]
            weights[term] = weight
        limits, todo = bounds.tolist(), [0]
        least = -best[-1][0] if len(best) == k else 1
        while todo:
            node = todo.pop()
            if limits[node] < least:
                continue
            if self.children[node]:
                todo += sorted(self.children[node], key=limits.__getitem__)
                continue
            low, high = self.spans[node]
            a, b = self.ends[low], self.ends[high]
            scores = np.add.reduceat(weights[self.terms[a:b]] * self.gains[a:b], self.ends[low:high] - a)
            good = np.flatnonzero(scores >= least)
            if len(good):
                best = sorted(best + [(-s, self.ids[low + d] is None, self.ids[low + d] or 0) for d, s in zip(good.tolist(), scores[good].tolist())])[:k]
                least = -best[-1][0] if len(best) == k else 1
        weights[list(item)] = 0
        return best


@dataclass(frozen=True)
class Question:
    """Items and the corpus statistics that weigh their terms, all by the terms' frequency ranks."""
    ranks: np.ndarray
    items: list[tuple[Any, dict[int, int]]]
    documents: int
    length: int


def _restricted(docs: DataFrame, vocabulary: dict[bytes, int], doc_id: str, text: str) -> DataFrame:
    """``doc_id, n, terms, times``: all terms of each document counted, and those in the vocabulary."""
    shipped = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def restrict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shipped.value
        for part in small_slices(batches):
            lengths, terms, times, ends = [], [], [], [0]
            for raw in part.column("text").to_pylist():
                words = terms_of(raw)
                counts = Counter(words)
                own = counts.keys() & known.keys()
                lengths.append(len(words))
                terms += map(known.__getitem__, own)
                times += map(counts.__getitem__, own)
                ends.append(len(terms))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(c, pa.int32())) for c in (terms, times)]
            yield pa.record_batch([part.column("doc_id"), pa.array(lengths, pa.int64()), *lists], ["doc_id", "n", "terms", "times"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text"))
    return rows.mapInArrow(restrict, "doc_id long, n long, terms array<int>, times array<int>")


def _trees(question: Question, batches: Iterator[pa.RecordBatch]) -> Iterator[DocumentTree]:
    for batch in batches:
        for start in range(0, batch.num_rows, TREE_DOCUMENTS):
            part = batch.slice(start, TREE_DOCUMENTS)
            sizes = part.column("terms").value_lengths().to_numpy()
            terms = question.ranks[part.column("terms").flatten().to_numpy()]
            order = np.lexsort((terms, np.repeat(np.arange(len(sizes)), sizes)))
            factors = np.array([75 + 25 * n * question.documents // question.length for n in part.column("n").to_pylist()])
            yield DocumentTree(part.column("doc_id").to_pylist(), factors, np.cumsum(sizes), terms[order],
                               part.column("times").flatten().to_numpy().astype(np.int64)[order], len(question.ranks))


def rank_documents(docs: DataFrame, items: DataFrame, k: int, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
                   item_text: str = "text", item_bytes: int = ITEM_BYTES) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best documents for each item that score above 0,
    equal scores by smaller ``doc_id``, none last.

    Null and empty texts hold no terms: such documents are never found, and such items, like all
    items over an empty table, give no rows. Every row of ``docs`` is a document of its own. Items
    that repeat id and text are answered once; an id with several texts gets a ranking for each. Items
    are answered in blocks of about ``item_bytes`` of text, each with its own scan of the documents.
    """
    spark = docs.sparkSession
    asked = items.select(F.col(item_id).alias("item_id"), F.col(item_text).cast("binary").alias("text")).where("length(text) > 0").distinct()
    blocks = (asked.agg(F.sum(F.length("text"))).first()[0] or 0) // item_bytes + 1
    results = []
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        counted = [(row.item_id, Counter(terms_of(row.text))) for row in rows]
        vocabulary = dict(zip(dict.fromkeys(t for _, terms in counted for t in terms), range(1 << 31)))
        if vocabulary:
            results.append(_rank_block(materialize(_restricted(docs, vocabulary, doc_id, text), "item-terms"), counted, vocabulary, k, items.schema[item_id].dataType.simpleString()))
    if not results:
        return spark.createDataFrame([], f"item_id {items.schema[item_id].dataType.simpleString()}, rank int, doc_id long, score long")
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    return found


def _rank_block(vectors: DataFrame, items: list[tuple[Any, Counter]], vocabulary: dict[bytes, int], k: int, id_type: str) -> DataFrame:
    documents, length = vectors.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for term, n in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # at most the items' terms
        holding[term] = n
    ranks = np.empty(len(vocabulary), np.int64)
    ranks[np.argsort(-holding, kind="stable")] = np.arange(len(vocabulary))
    weight = [math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()]
    asked = [(item, {int(ranks[vocabulary[t]]): times * weight[vocabulary[t]] for t, times in terms.items()}) for item, terms in items]
    shipped = vectors.sparkSession.sparkContext.broadcast(Question(ranks, asked, documents, length))

    def best_of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        question = shipped.value
        best, weights = [[] for _ in question.items], np.zeros(len(question.ranks), np.int64)
        for tree in _trees(question, batches):
            best = [tree.search(item, weights, known, k) for (_, item), known in zip(question.items, best)]
        rows = [(number, None if missing else found, -score) for number, own in enumerate(best) for score, missing, found in own]
        yield pa.record_batch([pa.array([r[i] for r in rows], pa.int64()) for i in range(3)], ["item", "doc_id", "score"])

    found = vectors.where(F.size("terms") > 0).mapInArrow(best_of_task, "item long, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last()))
    names = vectors.sparkSession.createDataFrame([(n, item) for n, (item, _) in enumerate(items)], f"item long, item_id {id_type}")
    return found.withColumn("rank", rank).where(F.col("rank") <= k).join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")
