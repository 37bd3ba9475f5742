"""Ranked search against scores computed one by one."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from phaselens.llm import ranked_search
from phaselens.llm.ranked_search import DocumentTree, rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def _expected(docs, items, k):
    vectors = [(i, Counter(_terms(t))) for i, t in docs]
    documents, total = sum(bool(v) for _, v in vectors), sum(sum(v.values()) for _, v in vectors)
    holding = Counter(t for _, v in vectors for t in v)
    for item, text in items:
        ranked = []
        for doc, v in vectors:
            m = v and 75 + 25 * sum(v.values()) * documents // total
            score = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[t] + 1))) * (10**9 * v[t] // (1000 * v[t] + 12 * m)) for t in _terms(text) if v[t])
            if score:
                ranked.append((-score, doc is None, doc or 0))
        yield from ((item, n, None if missing else doc, -score) for n, (score, missing, doc) in enumerate(sorted(ranked)[:k], 1))


@pytest.fixture(scope="module")
def asked(odd_texts):
    long = odd_texts[14].split()
    return [(1, odd_texts[4]), (2, " ".join(long[100:140])), (3, f"{odd_texts[6][:300]} THE the The"), (4, None), (5, ""), (6, "?!"), (7, "unheardof"), (2, "ab AB x"), (8, "漢字 ½-don't")]


@pytest.mark.parametrize("k,item_bytes", [(3, 1 << 20), (100, 600)])
def test_ranking_equals_scores_one_by_one(spark, odd_docs, odd_texts, asked, k, item_bytes):
    items = spark.createDataFrame(asked + asked[:2], "item_id int, text string").selectExpr("*", "1 as rank", "'s' as score")
    got = rank_documents(odd_docs, items, k, item_bytes=item_bytes).collect()
    key = lambda r: (r[0], r[1], str(r[2]), r[3])
    assert sorted(map(tuple, got), key=key) == sorted(_expected(enumerate(odd_texts), asked, k), key=key)


def test_missing_and_repeated_ids_and_empty_tables(spark, no_docs):
    docs = [(None, "a b"), (3, "a b"), (3, "a b"), (1, "a c"), (None, "a b"), (9, None), (8, "z"), (7, "z y"), (6, "z")]
    items = spark.createDataFrame([(1, "b a"), (2, "nothing")], "item_id long, text string")
    got = rank_documents(spark.createDataFrame(docs, "doc_id long, text string"), items, 4).collect()
    assert sorted(map(tuple, got)) == list(_expected(docs, [(1, "b a")], 4))
    assert rank_documents(no_docs, items, 4).collect() == [] == rank_documents(no_docs, items.limit(0), 4).collect()


def test_tree_leaves_out_subtrees_but_no_answer(monkeypatch):
    draw = np.random.default_rng(5)
    vectors = [np.unique(np.minimum(draw.geometric(0.05, draw.integers(1, 30)) - 1, 99)) for _ in range(3000)] + [np.arange(5)] * 500
    terms, factors = np.concatenate(vectors), draw.integers(75, 200, len(vectors))
    times = draw.integers(1, 5, len(terms))
    times[-2500:] = 1
    ends = np.cumsum([len(v) for v in vectors])
    tree = DocumentTree(list(range(len(vectors))), factors, ends, terms, times, 100, leaf=8)
    assert sorted(d for (a, b), c in zip(tree.spans, tree.children) if not c for d in range(a, b)) == list(range(len(vectors)))
    scored = []
    monkeypatch.setattr(ranked_search.np, "flatnonzero", lambda x, count=np.flatnonzero: scored.append(len(x)) or count(x))
    for item in ({90: 7, 40: 3}, {0: 1, 1: 1, 2: 1}, {99: 5}):
        gains = [sum(w * (10**9 * int(f) // (1000 * int(f) + 12 * int(m))) for t, f in zip(v, own) if (w := item.get(int(t))))
                 for v, own, m in zip(vectors, np.split(times, ends[:-1]), factors)]
        want = sorted((-g, False, d) for d, g in enumerate(gains) if g)[:10]
        scored.clear()
        assert tree.search(item, np.zeros(100, np.int64), [], 10) == want
        assert sum(scored) < len(vectors)
