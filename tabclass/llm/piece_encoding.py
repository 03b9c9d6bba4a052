"""SentencePiece encoding through a table of last tokens.

For a byte-pair vocabulary of the merge type, every prefix of a text ends in
exactly one token, and two neighbouring tokens belong to a valid encoding
exactly when their joint text would be split between them.  An automaton
lists the vocabulary tokens that end at each character.  The one that fits the
last token of the prefix before it is stored, and the ids are then read off
from the end of the text backwards.  The work grows with the length of the
text, however long a word is.

No vocabulary token holds a blank mark after another character, so a text is
encoded as its blank-led words one by one, and common words are remembered.
Runs of blanks merge last and from the left, which gives runs of the longest
blank token.  Characters outside the vocabulary become their UTF-8 bytes.

Null texts count as empty, which gives the begin and end ids alone.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tabclass.sources.tables import read_table

BLANK = "▁"
CACHED_WORDS = 1_000_000
WORDS = re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+")


class PieceEncoder:
    """Encodes texts with the vocabulary of a SentencePiece BPE model."""

    def __init__(self, path: str, cached_words: int = CACHED_WORDS):
        self.processor = model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        usable = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        pieces = {model.id_to_piece(i): i for i in usable}
        self._blanks = {len(p): i for p, i in pieces.items() if not p.strip(BLANK)}
        # A lower rank merges earlier.
        self._rank = {p: -model.get_score(i) for p, i in pieces.items() if len(p) == 1 or p.strip(BLANK)}
        self._id = pieces
        self._bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self._halves: dict[str, tuple[str, str] | None] = {}
        self._fits: dict[tuple[str, str], bool] = {}
        self._automaton = ahocorasick.Automaton()
        for piece in sorted(self._rank, key=len):
            if len(piece) == 1 or self._split(piece):
                self._automaton.add_word(piece, piece)
        self._automaton.make_automaton()
        self._limit = cached_words
        self._words: dict[str, bytes] = {}

    def _split(self, piece: str) -> tuple[str, str] | None:
        """The two tokens whose merge makes ``piece``; null for a token no merge reaches."""
        if piece not in self._halves:
            # Whichever halves a piece is made of, they are tokens that meet unmerged until the piece's turn.
            options = ((piece[:i], piece[i:]) for i in range(1, len(piece)))
            rank = self._rank[piece]
            self._halves[piece] = next(
                (
                    (a, b)
                    for a, b in options
                    if all(len(x) == 1 or self._rank.get(x, rank) < rank and self._split(x) for x in (a, b))
                    and self._meet(a, b, rank)
                ),
                None,
            )
        return self._halves[piece]

    def _meet(self, left: str, right: str, until: float) -> bool:
        """Whether both tokens form side by side before any merge across their border that ranks below ``until``.

        Seen from the border, each token grows by merges in order of rank.
        Undoing the later of the two last merges shows the tokens that met
        at the border before it; had they merged first, the border would be gone.
        """
        while True:
            joined = self._rank.get(left + right)
            if joined is not None and joined < until:
                return False
            a = self._rank[left] if len(left) > 1 else -1.0
            b = self._rank[right] if len(right) > 1 else -1.0
            if a < 0 and b < 0:
                return True
            # Equal merges happen from left to right, so the right one is undone first.
            if a > b:
                until, left = a, self._split(left)[1]
            else:
                # A merge across the border lies left of the right token's own and wins a tie.
                until, right = np.nextafter(b, np.inf), self._split(right)[0]

    def _compatible(self, left: str, right: str) -> bool:
        key = (left, right)
        if key not in self._fits:
            self._fits[key] = self._meet(left, right, np.inf)
        return self._fits[key]

    def _tokens(self, word: str) -> list[str]:
        """The tokens of a run of known characters."""
        last: list[str] = [""] * len(word)
        for end, token in self._automaton.iter(word):
            before = end - len(token)
            if not last[end] and (before < 0 or last[before] and self._compatible(last[before], token)):
                last[end] = token
        tokens, end = [], len(word) - 1
        while end >= 0:
            tokens.append(last[end])
            end -= len(last[end])
        return tokens[::-1]

    def _encode_word(self, word: str) -> list[int]:
        body = word.lstrip(BLANK)
        blanks = len(word) - len(body)
        tokens: list[str] = []
        run = BLANK if blanks else ""
        for c in body:
            if c in self._rank:
                run += c
            else:
                tokens += [*(self._tokens(run) if run else ()), c]
                run = ""
        tokens += self._tokens(run) if run else []
        # The last blank joins the others unless it has become part of a word token.
        alone = blanks > 0 and tokens[0] == BLANK
        tokens, blanks = tokens[alone:], blanks - (blanks > 0 and not alone)
        ids = []
        while blanks:
            # There isn't a blank token of every length; the longest that fits comes first.
            size = max(n for n in self._blanks if n <= blanks)
            ids.append(self._blanks[size])
            blanks -= size
        for t in tokens:
            ids += [self._id[t]] if t in self._rank else [self._bytes[b] for b in t.encode()]
        return ids

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids, begin and end included, as little-endian unsigned 32-bit integers."""
        split = [WORDS.findall(BLANK + t.replace(" ", BLANK)) if t else [] for t in texts]
        words = set().union(*split)
        new = words.difference(self._words)
        if len(self._words) + len(new) > self._limit:
            self._words, new = {}, words
        for w in new:
            self._words[w] = np.array(self._encode_word(w), dtype="<u4").tobytes()
        begin, end = (np.array([i], dtype="<u4").tobytes() for i in (self.processor.bos_id(), self.processor.eos_id()))
        return [b"".join([begin, *map(self._words.__getitem__, s), end]) for s in split]

    def decode(self, ids: bytes) -> str:
        return self.processor.decode(np.frombuffer(ids, dtype="<u4").tolist())


@lru_cache(maxsize=1)
def _encoder(path: str) -> PieceEncoder:
    """One encoder for each Python worker, so that words learned in one task serve the next."""
    return PieceEncoder(path)


def encoding_digest(model_path: str, text: str = "text") -> Column:
    """For each text: the number of ids, their SHA-256 and that of the text decoded from them."""

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(model_path)
        for texts in batches:
            rows = []
            for at in range(0, len(texts), 500):
                for ids in encoder.encode([t or "" for t in texts.iloc[at : at + 500]]):
                    decoded = encoder.decode(ids).encode()
                    rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digest(F.col(text))


def encode_pieces(model_path: str, text: str = "text") -> Column:
    """The ids of each text as an array, begin and end included."""

    @F.pandas_udf("array<int>")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = _encoder(model_path)
        for texts in batches:
            yield pd.Series([np.frombuffer(i, dtype="<u4").astype("i4") for i in encoder.encode([t or "" for t in texts])])

    return ids(F.col(text))


def decode_pieces(model_path: str, ids: str = "ids") -> Column:
    """The text that each array of ids stands for."""

    @F.pandas_udf("string")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = _encoder(model_path)
        for arrays in batches:
            yield pd.Series([None if a is None else encoder.decode(np.asarray(a, dtype="<u4").tobytes()) for a in arrays])

    return text(F.col(ids))


def piece_encoding_report(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's ids and of the text decoded from them."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", encoding_digest(path).alias("d")).select("doc_id", "d.*")
