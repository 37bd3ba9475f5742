"""Token counts, packing and byte-level BPE against the public tokenizer libraries on whole texts."""

import hashlib
import random
import zlib
from array import array

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from phaselens.llm.byte_bpe import SPLIT_PATTERN, TreeEncoder, encode_texts, encoding_digests
from phaselens.llm.packing import _configurations, pack_sequences, piece_encoder, plan_sequences
from phaselens.llm.pieces import PieceMemory, safe_pieces, visible_pieces
from phaselens.llm.token_counts import token_counts
from phaselens.llm.tokenizer_files import read_ranks, tokenizer_path

COUNTING, WORDS, RANKS = (tokenizer_path(n) for n in ("byte_bpe_50k.json", "word_bpe_49k.json", "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def ranks():
    with open(RANKS, "rb") as f:
        return read_ranks(f.read())


@pytest.fixture(scope="module")
def reference(ranks):
    return tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.fixture(scope="module")
def strings():
    draw = random.Random(5)
    signs = [*"  \n\t\r.,;:!?'sdtabcABCéÖİσΣ12½_-", "\x1c", "\x85", "\xa0", " ", "́", "<|endoftext|>", "'ll", "漢", "﻿", "the", "aaaaaaaa", "===="]
    return ["".join(draw.choices(signs, k=draw.randint(1, 20))) for _ in range(4000)]


@pytest.mark.parametrize("path", [COUNTING, WORDS])
def test_pieces_encode_to_the_whole(path, strings):
    tokenizer = Tokenizer.from_file(path)
    encode = lambda t: tokenizer.encode(t, add_special_tokens=False).ids
    for text in strings:
        assert "".join(safe_pieces(text)) == text
        assert [i for p in safe_pieces(text) for i in encode(p)] == encode(text)
        assert path != WORDS or [i for p in visible_pieces(text) for i in encode(p)] == encode(text)


def test_memory_forgets_without_changing_values():
    memory = PieceMemory(lambda pieces: [len(p) for p in pieces], max_bytes=500)
    for size in range(50):
        assert memory.values(["a" * size, "b", "a" * size]) == [size, 1, size]


def test_token_counts(odd_docs, odd_texts, no_docs):
    tokenizer = Tokenizer.from_file(COUNTING)
    want = {i: (len((t or "").encode()), n := len(tokenizer.encode(t or "", add_special_tokens=False).ids), n > 100) for i, t in enumerate(odd_texts)}
    assert {r[0]: tuple(r)[1:] for r in token_counts(odd_docs, COUNTING, 100).collect()} == want
    assert token_counts(no_docs, COUNTING, 100).count() == 0


def test_tree_encoder_equals_direct_encoding(ranks, reference, strings):
    encoder = TreeEncoder(ranks)
    for text in [*strings, "ab" * 3000, "a" * 3001, "thing" * 900 + "=" * 77]:
        ids = encoder.encode(text)
        assert list(ids) == reference.encode_ordinary(text)
        assert encoder.decode(ids) == text.encode()


def test_tree_of_any_bytes_equals_merging_them_at_once(ranks):
    encoder, draw = TreeEncoder(ranks), random.Random(3)
    for size in range(300):
        data = bytes(draw.choices(b"aabehilnorst  ==\xc3\xa9\xff", k=size))
        assert encoder.tree(data) == encoder.merge(data)
        assert encoder.decode(array("I", encoder.tree(data))) == data
    long = array("I", encoder.tree(b"banana " * 9001))
    assert len(long) > 9000 and encoder.decode(long) == b"banana " * 9001


def test_encoding_of_a_table(odd_docs, odd_texts, reference, no_docs):
    want = {i: array("I", reference.encode_ordinary(t or "")).tobytes() for i, t in enumerate(odd_texts)}
    got = encode_texts(odd_docs, RANKS).collect()
    assert {r.doc_id: bytes(r.ids) for r in got} == want
    assert all(bytes(r.decoded) == (odd_texts[r.doc_id] or "").encode() for r in got)
    assert {r.doc_id: (r.n_tokens, r.ids_sha256) for r in encoding_digests(odd_docs, RANKS).collect()} == {
        i: (len(ids) // 4, hashlib.sha256(ids).hexdigest()) for i, ids in want.items()}
    assert encode_texts(no_docs, RANKS).count() == 0


def _filled(rows, capacity):
    """Sequences by id, each checked to be gapless from 0."""
    by_sequence = {}
    for sequence, offset, length in sorted(rows):
        assert by_sequence.get(sequence, 0) == offset
        by_sequence[sequence] = offset + length
    assert max(by_sequence.values(), default=0) <= capacity
    return by_sequence


@pytest.mark.parametrize("n", [0, 1, 40, 6000])
def test_plan_places_every_length_gapless_and_close_to_the_bound(n):
    draw, capacity = np.random.default_rng(n), 256
    lengths = np.clip(np.exp(draw.normal(4, 1, n)).astype(int), 1, capacity)
    lengths[:n // 3] = 61  # a third are equal
    counts = np.bincount(lengths, minlength=capacity + 1)
    plan, rows = plan_sequences(counts, capacity), []
    for length in np.unique(lengths):
        own = plan[plan[:, 0] == length]
        for rank in range(counts[length]):
            _, start, sequence, offset = own[np.searchsorted(own[:, 1], rank, "right") - 1]
            rows.append((sequence + rank - start, offset, length))
    assert len(_filled(rows, capacity)) <= 1.02 * lengths.sum() / capacity + 2


def test_program_places_nearly_all_pieces():
    lengths = np.clip(np.exp(np.random.default_rng(8).normal(5.5, 1.2, 10_000)).astype(int), 1, 2048)
    counts = np.bincount(lengths, minlength=2049)
    used = np.zeros(2049, np.int64)
    for copies, times in _configurations(counts, 2048):
        assert sum(length * n for length, n in copies.items()) == 2048 and times > 0
        for length, n in copies.items():
            used[length] += n * times
    assert (used <= counts).all() and used.sum() > 0.9 * len(lengths)


def test_words_encoded_together(strings):
    with open(WORDS, "rb") as f:
        data = f.read()
    tokenizer, pieces = Tokenizer.from_file(WORDS), sorted({p for t in strings for p in visible_pieces(t)} | {f"word{'s' * n}" for n in range(200)})
    assert piece_encoder(data)(pieces) == [array("I", tokenizer.encode(p, add_special_tokens=False).ids).tobytes() for p in pieces]


def test_packed_documents(odd_docs, odd_texts, no_docs):
    tokenizer, capacity = Tokenizer.from_file(WORDS), 512
    want = set()
    for i, text in enumerate(odd_texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        want |= {(i, k, s, len(p := ids[s:s + capacity]), zlib.crc32(np.array(p, "<u4").tobytes())) for k, s in enumerate(range(0, len(ids), capacity))}
    got = pack_sequences(odd_docs, WORDS, capacity).collect()
    assert len(got) == len(want) and {tuple(r)[:5] for r in got} == want
    used = _filled([(r.sequence_id, r.offset, r.length) for r in got], capacity)
    assert len(used) <= sum(used.values()) / capacity * 1.05 + 1
    assert pack_sequences(no_docs, WORDS, capacity).count() == 0
