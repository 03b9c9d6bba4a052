"""Which tokens of two vocabularies stand for the same text.

A text is encoded by a byte-level tokenizer (A) and by a SentencePiece model
(B).  Both token sequences cover the same bytes, so each is a sparse matrix
with a row per token and a column per byte.  The product of one with the
transpose of the other links every two tokens that overlap, and its values are
the bytes they share.  Where tokens of both end together, the text is cut into
groups; two more matrices say which tokens belong to which group, and their
product links the tokens that share one.  Matrices are stored by rows and
multiplied row by row.

How many documents hold a pair of linked ids tells a sound link from a chance
overlap.  Documents are taken in slices of a few megabytes.  Each slice sends
its different pairs once, with the number of its documents that hold them, to
the part of the key space that belongs to their A id; the part adds them up,
finds each A id's most frequent pairs and answers in the same order.  A pair
that every document holds thus weighs no more than a rare one, and no text is
shuffled.

Both tokenizers start anew at a blank that follows a visible character.  The
stretches between such blanks are therefore aligned once per slice, however
often they occur, and documents are put together from them by another product.

Null and empty texts, and texts that either tokenizer doesn't give back byte
for byte, have no tokens: all their counts are zero.  Rows that repeat an id
count as documents of their own.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tabclass.llm import corpus_lookup
from tabclass.llm.corpus_lookup import pack, unpack
from tabclass.llm.hashing import by_size
from tabclass.llm.token_counts import load_tokenizer
from tabclass.sources.tables import read_table
from tabclass.sources.workspace import materialize

SLICE_BYTES = 4 << 20
JOINED = 200
BORDER = re.compile(r" (?<=\S )")
A_BITS = 20
HOW = ("sum", "first")
COUNTS = ("n_a", "n_b", "n_groups", "n_links", "n_shared")
_SLICE = (
    "shard long, ids array<long>, groups array<string>, counts array<array<long>>, "
    "pairs binary, holders binary, starts binary, columns binary, times binary"
)
_REPORT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string, n_shared long"


class Sparse(NamedTuple):
    """A sparse matrix by rows: row i has ``values`` at ``columns``, both from ``starts[i]`` to ``starts[i + 1]``."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        """The row of each stored value."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))


def sparse(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, height: int) -> Sparse:
    """A matrix of the given values; those for the same row and column add up."""
    if not len(rows):
        return Sparse(np.zeros(height + 1, np.int64), *[np.zeros(0, np.int64)] * 2)
    keys = rows.astype(np.int64) << 32 | columns
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    at = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    keys = keys[at]
    return Sparse(np.searchsorted(keys >> 32, np.arange(height + 1)), keys & 0xFFFFFFFF, np.add.reduceat(values[order], at))


def transpose(m: Sparse, width: int) -> Sparse:
    return sparse(m.columns, m.rows, m.values, width)


def multiply(a: Sparse, b: Sparse) -> Sparse:
    """The matrix product: each row of the result adds up the rows of ``b`` that the row of ``a`` names."""
    sizes = np.diff(b.starts)[a.columns]
    at = np.arange(sizes.sum()) + np.repeat(b.starts[a.columns] - np.cumsum(sizes) + sizes, sizes)
    return sparse(np.repeat(a.rows, sizes), b.columns[at], np.repeat(a.values, sizes) * b.values[at], len(a.starts) - 1)


def incidence(lengths: np.ndarray) -> Sparse:
    """Tokens by bytes: a one for each byte of each token, the tokens lying one after another."""
    ends = np.cumsum(lengths)
    n = int(ends[-1]) if len(ends) else 0
    return Sparse(np.concatenate([[0], ends]), np.arange(n), np.ones(n, np.int64))


class Aligned(NamedTuple):
    """Two token sequences over the same bytes."""

    links: Sparse  # A tokens by B tokens: the bytes they share
    in_group_a: Sparse  # A tokens by groups
    in_group_b: Sparse  # B tokens by groups
    group_ends: np.ndarray  # in bytes

    def shared_links(self) -> Sparse:
        """A tokens by B tokens: a one where both lie in one group."""
        return multiply(self.in_group_a, transpose(self.in_group_b, len(self.group_ends)))

    def shared(self) -> np.ndarray:
        """For each A token the number of its shared links.

        The same product, applied to a column of ones from the right, so that
        a group of many tokens is never written out pair by pair.
        """
        tokens = len(self.in_group_b.columns)
        ones = Sparse(np.arange(tokens + 1), np.zeros(tokens, np.int64), np.ones(tokens, np.int64))
        return multiply(self.in_group_a, multiply(transpose(self.in_group_b, len(self.group_ends)), ones)).values


def align(lengths_a: np.ndarray, lengths_b: np.ndarray) -> Aligned:
    """Links and groups of two sequences of token lengths with the same sum."""
    a, b = incidence(lengths_a), incidence(lengths_b)
    ends_a, ends_b = a.starts[1:], b.starts[1:]
    common = np.intersect1d(ends_a, ends_b, assume_unique=True)
    members = (
        Sparse(np.arange(len(ends) + 1), np.searchsorted(common, ends), np.ones(len(ends), np.int64)) for ends in (ends_a, ends_b)
    )
    return Aligned(multiply(a, transpose(b, len(a.columns))), *members, common)


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: visible Latin-1 characters stand for themselves."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}


class Pair:
    """Two tokenizers and the bytes behind each of their ids."""

    def __init__(self, path_a: str, path_b: str):
        self._a = load_tokenizer(path_a)
        self._a.encode_special_tokens = True
        self._b = SentencePieceProcessor(model_file=path_b)
        letters = byte_letters()
        added = self._a.get_added_tokens_decoder()
        vocabulary = {i: t.content.encode() for i, t in added.items()}
        for token, i in self._a.get_vocab(with_added_tokens=False).items():
            if i not in added:
                vocabulary[i] = bytes(map(letters.__getitem__, token))
        self.bytes_a = [vocabulary.get(i, b"") for i in range(max(vocabulary) + 1)]
        pieces = [(i, self._b.id_to_piece(i)) for i in range(self._b.get_piece_size())]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self._b.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces]
        self.lengths_a, self.lengths_b = (np.array(list(map(len, x))) for x in (self.bytes_a, self.bytes_b))
        self._blank = self._b.piece_to_id("▁")

    def encode(self, stretches: list[str]) -> tuple[list[int], np.ndarray, np.ndarray]:
        """The stretches that both tokenizers give back byte for byte, by number, and the ids of these in a row.

        Each stretch is read with a blank before it.  Many go to the
        tokenizers as one text, which costs less than one by one; where that
        text doesn't come back, its stretches are tried alone.
        """
        inner = [i for i, s in enumerate(stretches) if s and not s[-1].isspace()]
        waiting = [inner[at : at + JOINED] for at in range(0, len(inner), JOINED)]
        waiting += [[i] for i, s in enumerate(stretches) if not s or s[-1].isspace()]
        order, ids_a, ids_b = [], [], []
        while waiting:
            texts = [" ".join([stretches[i] for i in chunk]) for chunk in waiting]
            encoded = self._a.encode_batch_fast([f" {t}" for t in texts], add_special_tokens=False), self._b.encode(texts, num_threads=1)
            alone = []
            for chunk, text, a, b in zip(waiting, texts, *encoded, strict=True):
                # The SentencePiece model adds the first blank by itself, but not to an empty text.
                a, b = a.ids, b if text else [self._blank]
                if b"".join(map(self.bytes_a.__getitem__, a)) == f" {text}".encode() == b"".join(map(self.bytes_b.__getitem__, b)):
                    order += chunk
                    ids_a.append(np.array(a, np.int64))
                    ids_b.append(np.array(b, np.int64))
                elif len(chunk) > 1:
                    alone += [[i] for i in chunk]
            waiting = alone
        return order, *(np.concatenate([np.zeros(0, np.int64), *ids]) for ids in (ids_a, ids_b))


@lru_cache(maxsize=1)
def _pair(path_a: str, path_b: str) -> Pair:
    return Pair(path_a, path_b)


def _group_texts(a: np.ndarray, b: np.ndarray, aligned: Aligned) -> list[str]:
    """``a1,a2|b1`` for each group, with the decimal ids of its tokens."""
    parts = []
    for ids, members in ((a, aligned.in_group_a), (b, aligned.in_group_b)):
        written = list(map(str, ids.tolist()))
        bounds = np.searchsorted(members.columns, np.arange(len(aligned.group_ends) + 1)).tolist()
        parts.append([written[i] if j == i + 1 else ",".join(written[i:j]) for i, j in zip(bounds, bounds[1:], strict=False)])
    return [f"{x}|{y}" for x, y in zip(*parts, strict=True)]


class Stretches(NamedTuple):
    """Different stretches of text, aligned."""

    groups: list[str | None]  # null where a tokenizer doesn't give the text back
    counts: np.ndarray  # one row for each name in COUNTS
    links: Sparse  # stretches by pairs
    pairs: np.ndarray  # B id above A_BITS bits, A id below; ascending


def align_stretches(texts: list[str], tokenizers: Pair) -> Stretches:
    """The groups, counts and linked pairs of ids of each text."""
    order, a, b = tokenizers.encode(texts)
    ends = np.cumsum([len(texts[i].encode()) + 1 for i in order], dtype=np.int64)
    numbers = np.array(order, np.int64)
    aligned = align(tokenizers.lengths_a[a], tokenizers.lengths_b[b])
    text_a, text_b = (np.searchsorted(ends, np.cumsum(x)) for x in (tokenizers.lengths_a[a], tokenizers.lengths_b[b]))
    text_of_group = np.searchsorted(ends, aligned.group_ends)
    text_of_link = text_a[aligned.links.rows]
    pairs, pair = np.unique(b[aligned.links.columns] << A_BITS | a[aligned.links.rows], return_inverse=True)
    counts = np.zeros((len(COUNTS), len(texts)), np.int64)
    for row, of in enumerate((text_a, text_b, text_of_group, text_of_link)):
        counts[row, numbers] = np.bincount(of, minlength=len(order))
    np.add.at(counts[4], numbers[text_a], aligned.shared())
    groups: list[str | None] = [None] * len(texts)
    written = _group_texts(a, b, aligned)
    bounds = np.searchsorted(text_of_group, np.arange(len(order) + 1)).tolist()
    for i, start, end in zip(order, bounds, bounds[1:], strict=False):
        groups[i] = written[start] if end == start + 1 else ";".join(written[start:end])
    return Stretches(groups, counts, sparse(numbers[text_of_link], pair, np.ones(len(pair), np.int64), len(texts)), pairs)


def align_slice(texts: list[str | None], tokenizers: Pair) -> tuple[list[str], np.ndarray, Sparse, np.ndarray]:
    """For each document its groups (empty without tokens), its counts and how often it links each pair."""
    split = [BORDER.split(t) if t else [] for t in texts]
    number = {s: i for i, s in enumerate(dict.fromkeys(chain.from_iterable(split)))}
    stretches = align_stretches(list(number), tokenizers)
    groups_of = dict(zip(number, stretches.groups, strict=True))
    unreadable = {s for s, g in groups_of.items() if g is None}
    if unreadable:
        split = [[] if unreadable.intersection(parts) else parts for parts in split]
    groups = [";".join(map(groups_of.__getitem__, parts)) for parts in split]
    sizes = np.fromiter(map(len, split), np.int64, len(split))
    at = np.fromiter(map(number.__getitem__, chain.from_iterable(split)), np.int64, int(sizes.sum()))
    parts = sparse(np.repeat(np.arange(len(texts)), sizes), at, np.ones(len(at), np.int64), len(texts))
    counts = np.zeros((len(COUNTS), len(texts)), np.int64)
    for row in range(len(COUNTS)):
        np.add.at(counts[row], parts.rows, parts.values * stretches.counts[row][parts.columns])
    return groups, counts, multiply(parts, stretches.links), stretches.pairs


def _aligned_slices(docs: DataFrame, path_a: str, path_b: str, digest: bool) -> DataFrame:
    """One row for each slice of documents, with everything but the corpus counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = _pair(path_a, path_b)
        shard = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in by_size(batch, "text", SLICE_BYTES):
                groups, counts, held, pairs = align_slice(part.column("text").to_pylist(), tokenizers)
                if digest:
                    groups = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups]
                holders = np.bincount(held.columns, minlength=len(pairs))
                yield pa.RecordBatch.from_pylist(
                    [
                        {
                            "shard": shard,
                            "ids": part.column("id").to_pylist(),
                            "groups": groups,
                            "counts": counts.tolist(),
                            "pairs": pack(np.diff(pairs, prepend=0)),
                            "holders": pack(holders),
                            "starts": pack(held.starts),
                            "columns": pack(np.diff(held.columns, prepend=0)),
                            "times": pack(held.values),
                        }
                    ],
                    schema=schema,
                )
                shard += 1

    longs = pa.list_(pa.int64())
    kinds = [pa.int64(), longs, pa.list_(pa.string()), pa.list_(longs), *[pa.binary()] * 5]
    schema = pa.schema([(c.split()[0], k) for c, k in zip(_SLICE.split(", "), kinds, strict=True)])
    return docs.mapInArrow(run, _SLICE)


def _pairs_of(row: dict) -> tuple[np.ndarray, np.ndarray]:
    return np.cumsum(unpack(row["pairs"])).view(np.uint64), unpack(row["holders"])


def _pair_counts(slices: DataFrame, parts: int) -> DataFrame:
    """For each slice and part how many documents hold each pair, and whether no pair of its A id has more."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                keys, holders = _pairs_of(row)
                yield from corpus_lookup.requests(row["shard"], keys, [holders], parts).to_batches()

    def count(table: pa.Table) -> pa.Table:
        keys = [np.cumsum(unpack(k, np.uint64), dtype=np.uint64) for k in table["keys"].to_pylist()]
        own = np.concatenate([unpack(v[0]) for v in table["values"].to_pylist()])
        pairs, at = np.unique(np.concatenate(keys), return_inverse=True)
        total = np.zeros(len(pairs), np.int64)
        np.add.at(total, at, own)
        ids, id_at = np.unique(pairs & np.uint64((1 << A_BITS) - 1), return_inverse=True)
        highest = np.zeros(len(ids), np.int64)
        np.maximum.at(highest, id_at, total)
        best = (total == highest[id_at]).astype(np.int64)
        ends = np.cumsum([len(k) for k in keys])[:-1]
        answers = (np.split(x, ends) for x in (total[at] - own, best[at]))
        packed = [list(map(pack, row)) for row in zip(*answers, strict=True)]
        return pa.Table.from_arrays([table["shard"], table["part"], pa.array(packed, pa.list_(pa.binary()))], ["shard", "part", "values"])

    asked = slices.select("shard", "pairs", "holders").mapInArrow(ask, corpus_lookup.REQUEST)
    return asked.groupBy("part").applyInArrow(count, corpus_lookup.ANSWER)


def align_tokens(
    docs: DataFrame, path_a: str, path_b: str, id_col: str = "doc_id", text_col: str = "text", digest: bool = False
) -> DataFrame:
    """For every document its groups of tokens, its links and how common they are in the corpus.

    ``groups`` reads ``a1,a2|b1;a3|b2,b3``: the ids of A and B in each group.
    With ``digest`` it is the SHA-256 of that instead.  ``n_shared`` counts the
    pairs of tokens that share a group, overlapping or not.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    slices = materialize(_aligned_slices(source, path_a, path_b, digest))
    # A power of two keeps all pairs of an A id in one part, as keys end in its bits.
    parts = 1 << min(max(slices.count() // 2, 1).bit_length() - 1, A_BITS)

    def finish(table: pa.Table, answered: pa.Table) -> pa.Table:
        rows = []
        for row in table.to_pylist():
            pairs, holders = _pairs_of(row)
            total, best = corpus_lookup.read_answers(answered, pairs, [holders, holders], HOW, parts)
            held = Sparse(*(unpack(row[c]) for c in ("starts", "columns", "times")))
            at, doc = np.cumsum(held.columns), held.rows
            sums = np.zeros((2, len(row["ids"])), np.int64)
            for out, value in zip(sums, (best, total), strict=True):
                np.add.at(out, doc, held.values * value[at])
            n_a, n_b, n_groups, n_links, n_shared = row["counts"]
            rows += zip(row["ids"], n_a, n_b, n_groups, n_links, *sums.tolist(), row["groups"], n_shared, strict=True)
        kinds = [pa.string() if "string" in c else pa.int64() for c in _REPORT.split(", ")]
        columns = zip(*rows, strict=True) if rows else [()] * len(kinds)
        return pa.Table.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], [c.split()[0] for c in _REPORT.split(", ")])

    answered = _pair_counts(slices, parts)
    aligned = slices.groupBy("shard").cogroup(answered.groupBy("shard")).applyInArrow(finish, _REPORT)
    names = {"doc_id": id_col} if digest else {"doc_id": id_col, "groups_sha256": "groups"}
    return aligned.withColumnsRenamed(names)


def token_alignment_report(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """For every document how the tokens of the byte-level and the SentencePiece vocabulary line up."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    paths = (os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return align_tokens(read_table(spark, data_dir, "documents"), *paths, digest=True)
