"""Vector compression and exact search against plain versions over all pairs."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from phaselens.llm.exact_search import BlockIndex, top_by_inner_product
from phaselens.llm.vector_codes import CellMemory, compress_vectors


@pytest.fixture(scope="module")
def odd_vectors():
    """Rows ``vec_id, embedding, label``: clusters, repeats, and vectors that take no part."""
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(6, 16)) / 4
    rows = [(i * 5 % 1009, (centres[i % 6] + draw.normal(size=16) / 20).tolist(), None if i % 7 == 0 else i % 3) for i in range(700)]
    rows += [(2000 + i, rows[0][1], 1) for i in range(300)]
    rows += [(3000, None, 1), (3001, [], 1), (3002, [None] + [0.5] * 15, 2), (3003, [float("nan")] * 16, 2), (3004, [float("inf")] + [0.0] * 15, None),
             (3005, [0.0] * 16, 4), (3006, [0.25] * 8, 4), (3050, [0.0] * 16, 4)]
    return rows


@pytest.fixture(scope="module")
def vector_table(spark, odd_vectors):
    schema = "vec_id long, embedding array<double>, label int"
    return spark.createDataFrame(odd_vectors, schema).selectExpr("*", "'x' as code", "1 as part", "2.0 as score", "3 as vector").repartition(5)


def _usable(rows, scale):
    kept = sorted((r for r in rows if r[1] and len(r[1]) == 16 and all(x is not None and np.isfinite(x) for x in r[1])), key=lambda r: r[0])
    return [r[0] for r in kept], np.floor(np.array([r[1] for r in kept]) * scale).astype(np.int64), [r[2] for r in kept]


def test_codes_equal_full_comparison(vector_table, odd_vectors):
    ids, x, labels = _usable(odd_vectors, 1024)
    codes, error, entries = [], 0, []
    for part in np.split(x, 4, axis=1):
        book = part[:256].copy()
        for turn in range(5):
            distance = ((part[:, None] - book) ** 2).sum(2)
            nearest = distance.argmin(1)
            if turn < 4:
                for e in set(nearest.tolist()):
                    book[e] = part[nearest == e].sum(0) // (nearest == e).sum()
        codes.append(nearest)
        error = error + distance.min(1)
        entries += book.ravel().tolist()
    by_label = {g: sum(int(e) for e, own in zip(error, labels) if own == g) for g in set(labels)}
    digest = hashlib.sha256(",".join(map(str, entries)).encode()).hexdigest()
    want = [(i, "".join(f"{c[r]:02x}" for c in codes), int(error[r]), by_label[labels[r]], digest) for r, i in enumerate(ids)]
    assert sorted(map(tuple, compress_vectors(vector_table).collect())) == want


def test_a_full_memory_changes_no_result():
    x = np.random.default_rng(1).integers(-300, 300, (3000, 4))
    book = x[:40]
    distance = ((x[:, None] - book) ** 2).sum(2)
    memory = CellMemory(book, width=64, most=50)
    for rows in np.split(np.arange(3000), 30):
        nearest, least = memory.nearest(x[rows])
        assert (nearest == distance[rows].argmin(1)).all() and (least == distance[rows].min(1)).all()


def test_tables_without_usable_vectors_give_no_codes(vector_table):
    assert compress_vectors(vector_table.where("vec_id in (3000, 3001, 3002)")).collect() == []
    assert compress_vectors(vector_table.limit(0)).columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]


@pytest.mark.parametrize("k,part_rows", [(5, 8192), (40, 60)])
def test_search_equals_scores_of_all_pairs(vector_table, odd_vectors, k, part_rows):
    ids, x, _ = _usable(odd_vectors, 256)
    want = []
    for row in (r for r, i in enumerate(ids) if i % 50 == 0):
        ranked = sorted((-int(x[row] @ other), i) for i, other in zip(ids, x) if i != ids[row])[:k]
        want += [(ids[row], rank, i, -score) for rank, (score, i) in enumerate(ranked, 1)]
    got = top_by_inner_product(vector_table, k, F.col("vec_id") % 50 == 0, part_rows=part_rows).collect()
    assert sorted(map(tuple, got)) == sorted(want)


def test_search_of_tiny_tables(spark, vector_table):
    asks = F.col("vec_id") % 50 == 0
    assert top_by_inner_product(vector_table.where("vec_id = 3000"), 5, asks).collect() == []
    two = spark.createDataFrame([(0, [1.0, -2.0]), (50, [-1.0, 0.001]), (None, [9.0, 9.0])], "vec_id long, embedding array<double>")
    assert sorted(map(tuple, top_by_inner_product(two, 5, asks).collect())) == [(0, 1, 50, -65536), (50, 1, 0, -65536)]


def test_large_components_keep_exact_scores():
    x = np.random.default_rng(2).integers(-(1 << 28), 1 << 28, (500, 3))
    index = BlockIndex(np.arange(500), x, size=16)
    for row in range(0, 500, 50):
        limits = np.maximum(x[row], 0) @ index.high.T + np.minimum(x[row], 0) @ index.low.T
        ids, scores = index.search(row, x[row], limits, -(1 << 62), 7)
        want = sorted((-int(x[row] @ other), i) for i, other in enumerate(x) if i != row)[:7]
        assert [(-int(s), i) for s, i in zip(scores, ids)] == want
