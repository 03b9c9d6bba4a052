"""Token counts and token alignment against the tokenizers and plain loops."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tabclass.llm.token_alignment import Sparse, align, align_tokens, byte_letters, multiply, transpose
from tabclass.llm.token_counts import TokenCounter, token_count, whole_tokens

VOCABULARIES = os.environ.get("TOKENIZER_DIR")
needs_vocabularies = pytest.mark.skipif(not VOCABULARIES, reason="TOKENIZER_DIR names no folder")
# Made up for the tests: blanks of all kinds, marks, repeats and characters that one vocabulary splits and the other doesn't.
PARTS = ["<|endoftext|>", "<|", "|>", " ", "  ", "\n", "\t", "a", "the", " the", "'s", "'", "12", "é", "中文", "😀", "\U00016ea0", "--", "\x00", "\x85", "²", "<s>", "ing"]
ODD_TEXTS = [None, "", " ", "a  b", "   lead", "trail ", "▁x▁ y", "a" * 3000, "tab\tline\n\n  end ", "the the the", "the the the", "don't 3.14"]


def documents(spark, texts):
    rows = [(i, t, "extra") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string").repartition(3)


def random_texts(n):
    draw = random.Random(5)
    return ["".join(draw.choices(PARTS, k=draw.randint(0, 12))) for _ in range(n)]


@needs_vocabularies
def test_token_counts_equal_the_tokenizer(spark):
    path = os.path.join(VOCABULARIES, "byte_bpe_50k.json")
    texts = ODD_TEXTS + random_texts(3000)
    got = {r.doc_id: r.n for r in documents(spark, texts).select("doc_id", token_count(path).alias("n")).collect()}
    tokenizer = Tokenizer.from_file(path)
    assert got == {i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}


@needs_vocabularies
def test_token_counts_stay_right_when_memory_is_short():
    path = os.path.join(VOCABULARIES, "byte_bpe_50k.json")
    counter, tokenizer = TokenCounter(path, remembered=1), Tokenizer.from_file(path)
    assert "the" in whole_tokens(tokenizer) and "<|endoftext|>" not in whole_tokens(tokenizer)
    for text in random_texts(50):
        assert counter.count([text, text]) == [len(tokenizer.encode(text, add_special_tokens=False).ids)] * 2


def dense(m: Sparse, width: int) -> np.ndarray:
    full = np.zeros((len(m.starts) - 1, width), int)
    np.add.at(full, (m.rows, m.columns), m.values)
    return full


def test_row_products_equal_dense_products():
    draw = np.random.default_rng(2)
    for _ in range(20):
        lengths = [draw.integers(1, 5, 8) for _ in range(2)]
        a, b = (np.append(x, 40 - x.sum()) for x in lengths)
        aligned = align(a, b)
        full_a, full_b = (np.repeat(np.eye(9, dtype=int), x, axis=0).T for x in (a, b))
        assert (dense(aligned.links, 9) == full_a @ full_b.T).all()
        shared = dense(aligned.in_group_a, 40) @ dense(aligned.in_group_b, 40).T
        assert (dense(aligned.shared_links(), 9) == shared).all()
        assert (aligned.shared() == shared.sum(axis=1)).all()
        assert (dense(multiply(aligned.links, transpose(aligned.links, 9)), 9) == full_a @ full_b.T @ full_b @ full_a.T).all()


def plain_alignment(text, a, b, letters, pieces):
    """Tokens of both sides with their byte ranges, their links and groups, found by comparing every two tokens."""
    sides, whole = [], f" {text}".encode()
    for ids, read in ((a.encode(f" {text}", add_special_tokens=False).ids, letters), (b.encode(text), pieces)):
        spans, at = [], 0
        for i in ids:
            spans.append((i, at, at + len(read(i))))
            at += len(read(i))
        sides.append(spans)
        if not text or b"".join(map(read, ids)) != whole:
            return None
    links = [(x[0], y[0]) for x in sides[0] for y in sides[1] if x[1] < y[2] and y[1] < x[2]]
    cuts = sorted({x[2] for x in sides[0]} & {y[2] for y in sides[1]})
    groups = []
    for start, end in zip([0, *cuts], cuts, strict=False):
        groups.append([[i for i, s, e in side if start <= s and e <= end] for side in sides])
    return sides, links, groups


@needs_vocabularies
def test_alignment_equals_plain_comparison(spark):
    paths = [os.path.join(VOCABULARIES, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    a, b = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    a.encode_special_tokens = True
    table = byte_letters()

    def letters(i):
        return bytes(table[c] for c in a.id_to_token(i))

    def pieces(i):
        return bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()

    texts = ODD_TEXTS[:7] + ["a" * 200] + ODD_TEXTS[8:] + random_texts(300)
    plain = [plain_alignment(t or "", a, b, letters, pieces) for t in texts]
    held = Counter(pair for p in plain if p for pair in set(p[1]))
    highest = Counter()
    for (left, _), n in held.items():
        highest[left] = max(highest[left], n)
    rows = align_tokens(documents(spark, texts), *paths).collect()
    digests = {r.doc_id: r.groups_sha256 for r in align_tokens(documents(spark, texts), *paths, digest=True).collect()}
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for r in rows:
        if plain[r.doc_id] is None:
            assert tuple(r)[1:] == (0, 0, 0, 0, 0, 0, "", 0) and digests[r.doc_id] == ""
            continue
        sides, links, groups = plain[r.doc_id]
        written = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        assert r.groups == written and digests[r.doc_id] == hashlib.sha256(written.encode()).hexdigest()
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (*map(len, sides), len(groups), len(links))
        assert r.n_best == sum(held[x] == highest[x[0]] for x in links)
        assert r.count_sum == sum(held[x] for x in links)
        assert r.n_shared == sum(len(x) * len(y) for x, y in groups)


@needs_vocabularies
def test_tokens_of_no_documents(spark):
    paths = [os.path.join(VOCABULARIES, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    none = documents(spark, ["x"]).where("doc_id < 0")
    assert align_tokens(none, *paths).collect() == []
    assert none.select(token_count(paths[0])).collect() == []
