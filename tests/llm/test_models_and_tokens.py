"""Language model, token packing, piece encoding, code search and quotation linking."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tabclass.llm.hamming_search import hamming_neighbors, segment_width
from tabclass.llm.language_model import score_texts
from tabclass.llm.packing import WordEncoder, best_fit, pack_documents
from tabclass.llm.piece_encoding import PieceEncoder, decode_pieces, encode_pieces
from tabclass.llm.quotation import rebuild_conversations

VOCABULARIES = os.environ.get("TOKENIZER_DIR")
needs_vocabularies = pytest.mark.skipif(not VOCABULARIES, reason="TOKENIZER_DIR names no folder")

# Made up for the tests: blanks of all kinds, repeats, special tokens, and characters outside the vocabulary.
ODD_TEXTS = [None, "", " ", "a  b", "   lead", "▁x▁", "aaaaaaaaaaaaa", "tab\tline\n\nend", "<s> <|endoftext|>x", "ñ ﷺ 🜁🜁", "İX don't", "x" * 5000]


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_language_model_counts_exactly_and_beats_single_words(spark):
    draw = random.Random(3)
    texts = [" ".join(f"{w} {w}Next" for w in draw.choices("abcdefgh", k=30)) for _ in range(120)] + [None, "", "Unseen"]
    held, left = F.col("doc_id") % 7 == 2, F.col("doc_id") % 7 == 3
    rows = score_texts(documents(spark, texts), "doc_id", "text", held, left).collect()
    tokens = [[*(t or "").lower().split(), None] for t in texts]
    counts = Counter(w for i, t in enumerate(tokens) if i % 7 != 2 for w in t)
    n = sum(counts.values())
    assert len(rows) == len(texts)
    for r in rows:
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), n)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (n + len(counts) + 1)) for w in own))
    assert sum(r.score for r in rows if r.held_out) > 0.8 * sum(r.base_score for r in rows if r.held_out)


def test_no_documents_have_no_scores_and_no_pieces(spark):
    nothing = documents(spark, ["a"]).where("false")
    assert score_texts(nothing, "doc_id", "text", F.lit(False), F.lit(True)).collect() == []
    if VOCABULARIES:
        assert pack_documents(nothing, os.path.join(VOCABULARIES, "word_bpe_49k.json")).collect() == []


def test_best_fit_takes_the_tightest_room():
    sequences, offsets = best_fit([7, 6, 4, 3, 3], 10)
    assert (sequences, offsets) == ([0, 1, 1, 0, 2], [0, 0, 6, 7, 0])


@needs_vocabularies
def test_remembered_words_have_the_ids_of_the_library():
    path = os.path.join(VOCABULARIES, "word_bpe_49k.json")
    texts = ["Plain PLAIN plain. plain, plain!? (plain) Don't 's It's' a_b x2 &&& end...' word\\ ÄB. ab\u0331 A\u030a.", *filter(None, ODD_TEXTS)]
    library, encoder = Tokenizer.from_file(path), WordEncoder(path)
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert list(memoryview(ids).cast("I")) == library.encode(text, add_special_tokens=False).ids
    capitals = set(encoder._words) & {"Plain", "PLAIN", "plain."}
    assert len(capitals) == 3 and encoder._words["Plain"] is encoder._words["plain"]


@needs_vocabularies
def test_packing_places_every_id_once(spark):
    path = os.path.join(VOCABULARIES, "word_bpe_49k.json")
    texts = ODD_TEXTS + ["some words " * n for n in range(40)]
    rows = pack_documents(documents(spark, texts), path, room=64, group_pieces=30).collect()
    tokenizer = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        own = sorted((r.start, r.length) for r in rows if r.doc_id == i)
        size = len(tokenizer.encode(text or "", add_special_tokens=False).ids) + 1
        assert [s for s, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))]
        assert sum(n for _, n in own) == size
    for sequence in {r.sequence_id for r in rows}:
        end = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 64


@needs_vocabularies
def test_piece_encoding_equals_the_library(spark):
    path = os.path.join(VOCABULARIES, "piece_bpe_32k.model")
    draw = random.Random(4)
    texts = ODD_TEXTS + ["".join(draw.choices("theinga  .é1🜁▁", k=draw.randint(1, 50))) for _ in range(500)]
    ids = documents(spark, texts).select("doc_id", encode_pieces(path).alias("ids"))
    rows = ids.select("doc_id", "ids", decode_pieces(path).alias("text")).collect()
    library = SentencePieceProcessor(model_file=path)
    for r in rows:
        expected = library.encode(texts[r.doc_id] or "", add_bos=True, add_eos=True)
        assert r.ids == expected and r.text == library.decode(expected)


@needs_vocabularies
def test_runs_of_blanks_equal_the_library():
    path = os.path.join(VOCABULARIES, "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    texts = [t for n in range(301) for t in (" " * n + "word", "a" + " " * n + "b", "a" + " " * n, "\n" + " " * n + "def f():")]
    for text, ids in zip(texts, PieceEncoder(path).encode(texts), strict=True):
        assert list(memoryview(ids).cast("I")) == library.encode(text, add_bos=True, add_eos=True)


def test_codes_are_compared_within_their_length(spark):
    draw = random.Random(7)
    vectors = [[draw.gauss(0, 1) for _ in range(17 if i % 9 == 0 else 16)] for i in range(80)] + [[1.0] * 40, []]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    found = hamming_neighbors(table, F.lit(True), k=3).collect()
    for q, v in enumerate(vectors):
        others = [i for i, w in enumerate(vectors) if i != q and len(w) == len(v)]
        near = sorted((sum((a > 0) != (b > 0) for a, b in zip(v, vectors[i], strict=True)), i) for i in others)[:3]
        assert [(r.distance, r.neighbor_id) for r in sorted(found, key=lambda r: r.rank) if r.query_id == q] == near


@pytest.mark.parametrize("rows", [100, 50_000, 200_000, 1_200_000, 10**9])
def test_no_code_segment_is_left_with_few_values(rows):
    for elements in (64, 100, 768):
        width = segment_width(rows, elements)
        last = elements % width or width
        assert last >= width / 2 and width <= 24


def test_code_search_matches_brute_force(spark):
    draw = random.Random(6)
    vectors = {i: [draw.gauss(0, 1) for _ in range(20)] for i in range(150)}
    vectors |= {i: vectors[0] for i in range(150, 190)}
    rows = [*vectors.items(), (5, vectors[5]), (500, None), (501, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = hamming_neighbors(table, F.col("vec_id") % 10 == 0, k=4).collect()
    for q in range(0, 190, 10):
        signs = {i: [x > 0 for x in v] for i, v in vectors.items()}
        near = sorted((sum(a != b for a, b in zip(signs[q], s)), i) for i, s in signs.items() if i != q)[:4]
        assert [(r.distance, r.neighbor_id) for r in sorted(found, key=lambda r: r.rank) if r.query_id == q] == near
    assert hamming_neighbors(table.where("false"), F.lit(True)).count() == 0


def test_quotes_rebuild_the_order_of_replies(spark):
    # Messages made up for the test.
    texts = {
        1: "Shall we meet on Monday?\nThe room is free.",
        2: "Monday suits me.\n\nAnn wrote:\n> Shall we meet on  monday?\n> The room is free.",
        3: "Then it is settled.\n> Monday suits me.\n>> Shall we meet on Monday?",
        4: "> nobody wrote this\nHello",
        5: None,
        6: "Me too.\n> Shall we meet on Monday?",
    }
    messages = spark.createDataFrame([*texts.items(), (5, None)], "message_id long, text string")
    rows = {r.message_id: r for r in rebuild_conversations(messages).collect()}
    assert {i: (r.conversation_id, r.depth, r.parent_id) for i, r in rows.items()} == {
        1: (1, 0, None), 2: (1, 1, 1), 3: (1, 2, 2), 4: (4, 0, None), 5: (5, 0, None), 6: (1, 1, 1),
    }
    assert rows[3].text == "Then it is settled." and rows[2].text == "Monday suits me."
    assert rebuild_conversations(messages.where("false")).count() == 0
