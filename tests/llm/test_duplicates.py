"""Exact copies, near copies and repeated passages against brute force on small tables."""

import hashlib
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from phaselens.llm import repeated_passages
from phaselens.llm.exact_dedup import equal_contents, exact_groups
from phaselens.llm.near_duplicates import covering_masks, fingerprint_links, near_duplicate_groups
from phaselens.llm.repeated_passages import passage_digests, second_hashes, window_hashes
from phaselens.llm.words import canonical_words
from phaselens.operators.components import connected_components
from phaselens.sources.workspace import with_row_key


def test_spilled_groups_equal_a_dictionary():
    texts = [bytes([k % 251]) * (k % 97) for k in range(3000)]
    for table_bytes in (1, 2000, 1 << 30):
        got = list(equal_contents(((hash(t) & (1 << 64) - 1, t, i) for i, t in enumerate(texts)), table_bytes))
        assert Counter(c for c, _ in got) == Counter(set(texts))
        assert all([texts[i] for i in tags] == [c] * len(tags) for c, tags in got) and sum(len(t) for _, t in got) == 3000


def test_equal_hashes_of_different_contents_stay_apart():
    got = dict(equal_contents(iter([(1, b"a", 0), (1, b"b", 1), (1, b"a", 2), (1, b"c", 3)]), 1))
    assert got == {b"a": [0, 2], b"b": [1], b"c": [3]}


def test_exact_groups(odd_docs, odd_texts, no_docs, spark):
    groups = {}
    for i, t in enumerate(odd_texts):
        groups.setdefault(t or "", []).append(i)
    want = {i: (max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    assert {r[0]: tuple(r)[1:] for r in exact_groups(odd_docs).collect()} == want
    assert exact_groups(no_docs).count() == 0
    repeated = spark.createDataFrame([(5, "t"), (5, "t"), (None, "t"), (None, "u"), (None, "u")], "doc_id long, text string").repartition(4)
    got = exact_groups(repeated).collect()
    assert len(got) == 5 and Counter((r.keep_id, r.kept) for r in got) == {(5, True): 1, (5, False): 2, (None, True): 1, (None, False): 1}


def _fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    h = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def _components(nodes, linked):
    label = {n: n for n in nodes}
    for _ in nodes:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
        if not changed:
            return label
    return label


def test_near_duplicate_groups(odd_docs, odd_texts, no_docs):
    prints = {i: _fingerprint(t) for i, t in enumerate(odd_texts)}
    linked = [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 4]
    label = _components(prints, linked)
    assert len(set(label.values())) < len(prints)
    assert {r[0]: (r[1], r[2]) for r in near_duplicate_groups(odd_docs, 4, 4).collect()} == {i: (f"{p:016x}", label[i]) for i, p in prints.items()}
    assert near_duplicate_groups(no_docs, 4, 4).count() == 0


@pytest.mark.parametrize("positions", [64, 32, 16])
def test_masks_cover_every_pair_within_the_radius(positions):
    masks, draw = covering_masks(list(range(positions)), 4), np.random.default_rng(1)
    assert len(masks) == 31 and min(m.bit_count() for m in masks) >= positions // 2 - 1
    for _ in range(3000):
        differing = sum(1 << int(p) for p in draw.choice(positions, 4, replace=False))
        assert any(not m & differing for m in masks)


def test_crowded_buckets_lose_no_link(spark):
    draw = np.random.default_rng(2)
    centre = int(draw.integers(0, 1 << 62))
    bits = sorted({centre ^ sum({1 << int(p) for p in draw.integers(0, 63, 5)}) for _ in range(900)} | {int(x) for x in draw.integers(0, 1 << 62, 300)})
    near = np.bitwise_count(np.array(bits)[:, None] ^ np.array(bits)) <= 4
    label = _components(bits, [(bits[a], bits[b]) for a, b in zip(*np.nonzero(np.triu(near, 1)))])
    links = fingerprint_links(spark.createDataFrame([(b,) for b in bits], "bits long"), 4)
    got = {r.bits: r.component for r in connected_components(None, links, "bits").collect()}
    assert {b: got.get(b, b) for b in bits} == label


def _kept(texts, width):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen = Counter(tuple(w[i:i + width]) for w in words for i in range(len(w) - width + 1))
    out = []
    for w in words:
        covered = {k for i in range(len(w) - width + 1) if seen[tuple(w[i:i + width])] > 1 for k in range(i, i + width)}
        out.append((len(w), len(covered), hashlib.sha256(" ".join(x for k, x in enumerate(w) if k not in covered).encode()).hexdigest()))
    return out


@pytest.mark.parametrize("width", [1, 35])
def test_repeated_passages(odd_docs, odd_texts, no_docs, width):
    assert {r[0]: tuple(r)[1:] for r in passage_digests(odd_docs, width).collect()} == dict(enumerate(_kept(odd_texts, width)))
    assert passage_digests(no_docs, width).count() == 0


def test_rows_without_an_id_spread_over_blocks(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "BLOCK_BYTES", 1000)
    texts = [" ".join(f"w{i % 50}x{k}" for k in range(40)) for i in range(100)]
    docs = spark.createDataFrame([(None, t) for t in texts], "doc_id long, text string")
    blocks = repeated_passages._dealt(with_row_key(docs), 20).groupBy("block").count().collect()
    assert len(blocks) > 10 and max(r["count"] for r in blocks) < 30
    assert Counter(tuple(r)[1:] for r in passage_digests(docs, 35).collect()) == Counter(_kept(texts, 35))


def test_window_hashes_do_not_depend_on_place_or_segment(monkeypatch):
    text = b"one two three four five " * 40
    whole = window_hashes(*canonical_words(text), 7)
    assert len(whole) == 194 and (whole[5:] == whole[:-5]).all() and len(set(whole.tolist())) == 5
    monkeypatch.setattr("phaselens.llm.repeated_passages._SEGMENT_WORDS", 13)
    assert (window_hashes(*canonical_words(text), 7) == whole).all()


def test_second_hashes_do_not_depend_on_place_or_segment(monkeypatch):
    words = canonical_words(b"one two three four five " * 40)
    whole = second_hashes(*words, 7, np.arange(194))
    assert (whole[5:] == whole[:-5]).all() and len(set(whole.tolist())) == 5
    monkeypatch.setattr("phaselens.llm.repeated_passages._SEGMENT_WORDS", 13)
    assert (second_hashes(*words, 7, np.arange(3, 190, 2)) == whole[3:190:2]).all()


@pytest.mark.parametrize("doublings", [9, 12])
def test_regular_words_that_share_a_hash_stay(spark, doublings):
    """Two long words in which a and b change places: their powers of two cancel out in the first hash."""
    one, other = "a", "b"
    for _ in range(doublings):
        one, other = one + other, other + one
    words = [f"w{k}" for k in range(5)]
    texts = [" ".join([*words, one]), " ".join([*words, other]), " ".join(["x", *words, one]), " ".join(["y", "z", *words[1:], other])]
    hashes = [set(window_hashes(*canonical_words(t.encode()), 6).tolist()) for t in texts[:2]]
    assert hashes[0] == hashes[1]
    docs = spark.createDataFrame(list(enumerate(texts[:2])), "doc_id long, text string")
    assert [r.n_removed for r in passage_digests(docs, 6).collect()] == [0, 0]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r[0]: tuple(r)[1:] for r in passage_digests(docs, 6).collect()} == dict(enumerate(_kept(texts, 6)))
