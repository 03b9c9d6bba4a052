"""Packing: fit tokenised documents into fixed-length training sequences with little padding.

Documents longer than a sequence are first cut into full windows, which need
no packing.  What remains of each document is packed best-fit decreasing:
pieces are taken from long to short, and each goes to the open sequence with
the least room that still holds it.  A segment tree indexed by remaining room
finds that sequence in a few steps.

Pieces are packed in independent groups of bounded size, chosen by a hash of
the piece, so that no task needs more than one group and packing grows with
the cluster.  A group of thousands of pieces already fills its sequences to
within a fraction of a percent.

Null and empty texts still give their end token.  Repeated rows are packed as
separate documents.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabclass.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_ID = 1
GROUP_PIECES = 20_000
CACHED_WORDS = 1_500_000

# Letters A-Z, then marks that are neither letters, digits nor blanks.
PLAIN_WORD = re.compile(r"([A-Za-z]+)([!-/:-@\[-`{-~]*)")

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
PLACED = f"{PIECES}, sequence_id long, offset long"


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordEncoder:
    """Token ids of whole texts, with the ids of each blank-separated word remembered.

    The tokenizer treats such words independently of their neighbours, so a
    text's ids are those of its words in a row.  Texts that spell out a
    special token, which may span words, go to the tokenizer whole.

    Where the tokenizer lower-cases words and parts letters from marks, plain
    English words need neither step: their letters go straight to its model, once
    for all the ways in which they are capitalised or followed by marks.
    """

    def __init__(self, path: str, cached_words: int = CACHED_WORDS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(path)
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._model = self._tokenizer.model if self._parts_plain_words() else None
        self._limit = cached_words
        self._words: dict[str, bytes] = {}

    def _parts_plain_words(self) -> bool:
        normalizer, splitter = self._tokenizer.normalizer, self._tokenizer.pre_tokenizer
        if normalizer is None or splitter is None:
            return False
        letters, marks = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
        return [piece for piece, _ in splitter.pre_tokenize_str(normalizer.normalize_str(letters + marks))] == [letters.lower(), marks]

    def _ids(self, texts: list[str]) -> list[bytes]:
        encoded = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [_packed(e.ids) for e in encoded]

    def _learn(self, words: set[str]) -> None:
        """Remember the ids of new words."""
        known, others = self._words, []
        for word in words:
            plain = self._model and PLAIN_WORD.fullmatch(word)
            if not plain:
                others.append(word)
                continue
            letters, marks = plain[1].lower(), plain[2]
            if letters not in known:
                known[letters] = _packed([t.id for t in self._model.tokenize(letters)])
            if marks and marks not in known:
                known[marks] = self._ids([marks])[0]
            known[word] = known[letters] + known[marks] if marks else known[letters]
        known.update(zip(others, self._ids(others), strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        split = [None if any(s in t for s in self._special) else t.replace("\n", " ").split(" ") for t in texts]
        words = set().union(*filter(None, split))
        new = words.difference(self._words)
        if len(self._words) + len(new) > self._limit:
            self._words, new = {}, words
        self._learn(new)
        ids_of = self._words.__getitem__
        return [self._ids([t])[0] if s is None else b"".join(map(ids_of, s)) for t, s in zip(texts, split, strict=True)]


@lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    """One encoder for each Python worker, so that words learned in one task serve the next."""
    return WordEncoder(path)


def cut(doc_id, ids: bytes, room: int) -> Iterator[tuple]:
    """Full windows of ``room`` ids, then the rest."""
    n = len(ids) // 4
    for start in range(0, n, room):
        piece = ids[4 * start : 4 * (start + room)]
        yield doc_id, start, len(piece) // 4, zlib.crc32(piece), n


def tokenised_pieces(docs: DataFrame, tokenizer_path: str, id_col: str, text_col: str, room: int) -> DataFrame:
    """One row for each piece of at most ``room`` ids, with ``PIECES`` columns."""
    end = np.array([END_ID], dtype="<u4").tobytes()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(tokenizer_path)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at : at + 500]
                encoded = encoder.encode([t or "" for t in part["text"]])
                rows = [p for d, ids in zip(part["doc_id"], encoded, strict=True) for p in cut(d, ids + end, room)]
                yield pd.DataFrame(rows, columns=[c.split()[0] for c in PIECES.split(", ")])

    ids = F.col(id_col).cast("long").alias("doc_id")
    return docs.select(ids, F.col(text_col).alias("text")).mapInPandas(run, PIECES)


class OpenSequences:
    """A segment tree over remaining room that finds the tightest open sequence."""

    def __init__(self, room: int):
        self._leaves = 1 << room.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._open: list[list[tuple[int, int]]] = [[] for _ in range(self._leaves)]

    def _count(self, room: int, change: int) -> None:
        node = self._leaves + room
        while node:
            self._tree[node] += change
            node >>= 1

    def add(self, room: int, sequence: int, used: int) -> None:
        self._open[room].append((sequence, used))
        self._count(room, 1)

    def take(self, length: int) -> tuple[int, int, int] | None:
        """Remove and return (room, sequence, tokens used) of the least room >= length."""
        node = self._leaves + length
        if not self._tree[node]:
            # Climb to the first ancestor with an open sequence to the right, then descend leftmost.
            while node > 1 and (node & 1 or not self._tree[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self._leaves:
                node = 2 * node if self._tree[2 * node] else 2 * node + 1
        room = node - self._leaves
        sequence, used = self._open[room].pop()
        self._count(room, -1)
        return room, sequence, used


def best_fit(lengths: list[int], room: int) -> tuple[list[int], list[int]]:
    """Sequence number and offset of each piece; lengths must be descending."""
    tree, sequences, offsets, n = OpenSequences(room), [], [], 0
    for length in lengths:
        found = tree.take(length)
        if found is None:
            found, n = (room, n, 0), n + 1
        left, sequence, used = found
        sequences.append(sequence)
        offsets.append(used)
        if left > length:
            tree.add(left - length, sequence, used + length)
    return sequences, offsets


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    room: int = SEQUENCE_TOKENS,
    group_pieces: int = GROUP_PIECES,
) -> DataFrame:
    """Where each piece of each document lies: its sequence and its offset there.

    Each document gives one piece that may share a sequence, so the number of
    documents sets the number of groups.
    """
    groups = max(1, -(-docs.count() // group_pieces))
    pieces = tokenised_pieces(docs, tokenizer_path, id_col, text_col, room)
    # Full windows are sequences of their own; any group may number them.
    grouped = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups)))

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "start"], ascending=[False, True, True], ignore_index=True)
        sequences, rows["offset"] = best_fit(rows["length"].tolist(), room)
        # The group takes the high half of the id, so that groups never share a sequence.
        rows["sequence_id"] = np.array(sequences, dtype="int64") + (int(key[0]) << 32)
        return rows[[c.split()[0] for c in PLACED.split(", ")]]

    return grouped.groupBy("group").applyInPandas(pack, PLACED)


def packing_report(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every piece of every document with its place in the packed sequences."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, data_dir, "documents"), path)
