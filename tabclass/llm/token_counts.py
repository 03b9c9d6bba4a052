"""Token counts of whole texts under a byte-level BPE vocabulary.

The tokenizer cuts a text into pre-tokens and merges the bytes of each one by
itself.  Most pre-tokens of ordinary text are vocabulary strings that end as
a single token.  Which ones do is proved before any text is read, by merging
every vocabulary string once.  Their occurrences then count as one token
without a merge, and only the other pre-tokens are merged, each different one
once while it is remembered.

A text that spells out an added token, such as an end-of-text mark, goes to
the tokenizer whole, which gives that mark its single id.  So does one with
characters too new for the tokenizer's character tables, where the borders of
its pre-tokens may differ.

Null and empty texts have no tokens.  A long run without any border is one
pre-token, merged in time proportional to its length up to a logarithm.
"""

from __future__ import annotations

import math
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabclass.sources.tables import read_table

TOKEN_LIMIT = 1024
REMEMBERED = 500_000
LONGEST_REMEMBERED = 40
# The byte-level tokenizer's own split of texts into pre-tokens.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def load_tokenizer(path: str) -> Tokenizer:
    """The tokenizer of a file, working in one thread and on whole texts."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def whole_tokens(tokenizer: Tokenizer) -> set[str]:
    """The vocabulary strings that the tokenizer, given them alone, returns as their own single token."""
    ids = sorted(set(tokenizer.get_vocab(with_added_tokens=False).values()))
    strings = tokenizer.decode_batch([[i] for i in ids], skip_special_tokens=False)
    merged = tokenizer.encode_batch_fast(strings, add_special_tokens=False)
    return {s for i, s, e in zip(ids, strings, merged, strict=True) if e.ids == [i]}


class TokenCounter:
    """Counts tokens, with whole tokens known from the start and other pre-tokens learned on the way."""

    def __init__(self, path: str, remembered: int = REMEMBERED):
        self._tokenizer = load_tokenizer(path)
        self._added = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._whole = dict.fromkeys(whole_tokens(self._tokenizer), 1)
        self._counts = dict(self._whole)
        self._limit = remembered

    def _merged(self, texts: list[str]) -> list[int]:
        return [len(e.ids) for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, pre_tokens: list[str]) -> None:
        """Merge new pre-tokens; one with unassigned characters has no count of its own."""
        for pre_token, n in zip(pre_tokens, self._merged(pre_tokens), strict=True):
            known = pre_token.isascii() or all(unicodedata.category(c) != "Cn" for c in pre_token)
            self._counts[pre_token] = n if known else math.inf

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text."""
        split = [None if any(a in t for a in self._added) else PRE_TOKEN.findall(t) for t in texts]
        new = list(set().union(*filter(None, split)).difference(self._counts))
        self._learn(new)
        counts = [math.inf if s is None else sum(map(self._counts.__getitem__, s)) for s in split]
        counts = [self._merged([t])[0] if n == math.inf else n for n, t in zip(counts, texts, strict=True)]
        if len(self._counts) > self._limit:
            self._counts = dict(self._whole)
        else:
            for pre_token in new:
                if len(pre_token) > LONGEST_REMEMBERED:
                    del self._counts[pre_token]
        return counts


@lru_cache(maxsize=1)
def _counter(path: str) -> TokenCounter:
    """One counter for each Python worker, so that the proof runs once and words serve later tasks."""
    return TokenCounter(path)


def token_count(tokenizer_path: str, text: str = "text") -> Column:
    """The number of tokens of each text."""

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(tokenizer_path)
        for texts in batches:
            parts = (texts.iloc[at : at + 200] for at in range(0, len(texts), 200))
            yield pd.Series([n for part in parts for n in counter.count([t or "" for t in part])], dtype="int64")

    return count(F.col(text))


def token_counts_report(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """For every document its bytes, its tokens and whether it exceeds a context window of 1,024 tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    docs = read_table(spark, data_dir, "documents").select("doc_id", n_bytes, token_count(path).alias("n_tokens"))
    return docs.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
