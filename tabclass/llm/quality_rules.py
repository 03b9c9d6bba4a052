"""Quality rules: reject texts whose compressed size shows loops or noise.

A text that repeats itself compresses far better than prose, and random
strings hardly compress at all.  Every whole text and each of its fixed-size
chunks is compressed with zstandard; the ratio of compressed to plain bytes
must lie inside a band that depends on the length, since short texts always
compress worse.  Two plain counts reject what the ratios can't judge: texts
of a few words and texts made of repeated eight-word windows.

Null and empty texts have no words and are rejected.  Repeated rows are
judged alike, one by one, and extra columns are carried along untouched.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclass.llm.columns import keep_where
from tabclass.sources.tables import read_table


class Band(NamedTuple):
    """Texts of up to ``max_bytes`` must compress to a ratio from ``low`` to ``high``."""

    max_bytes: float
    low: float
    high: float


BANDS = (
    Band(128, 0.0, 2.0),
    Band(256, 0.42, 1.2),
    Band(512, 0.42, 0.85),
    Band(2048, 0.33, 0.74),
    Band(16384, 0.28, 0.70),
    Band(float("inf"), 0.20, 0.70),
)
CHUNK_BYTES = 2048
MAX_BAD_CHUNKS = 0.3
MIN_WORDS = 20
WINDOW_WORDS = 8
MAX_REPEATED_PERCENT = 30
SYMBOLS = "#*$%&|<>"
BLANKS = "\t\n\v\f\r "

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "zstd_ratio double, bad_chunk_share double, base_failed boolean, kept boolean"
)


def _inside(n_bytes: int, ratio: float) -> bool:
    band = next(b for b in BANDS if n_bytes <= b.max_bytes)
    return band.low <= ratio <= band.high


def _repeated_words(words: list[bytes]) -> int:
    """Words covered by a window of eight words that the text holds at least twice."""
    windows = list(zip(*(islice(words, i, None) for i in range(WINDOW_WORDS)), strict=False))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    covered, end = 0, 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered += i + WINDOW_WORDS - max(i, end)
            end = i + WINDOW_WORDS
    return covered


def _repeated_lines(data: bytes) -> int:
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def measure(text: str | None, compressor: zstandard.ZstdCompressor) -> tuple:
    """The values of ``MEASURES`` for one text."""
    text = text or ""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()  # splits bytes on exactly the six ASCII blanks
    n = len(words)
    repeated = _repeated_words(words)
    failed = n < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * n
    ratio = len(compressor.compress(data)) / len(data) if data else 0.0
    # The last chunk takes the rest, so that no chunk is shorter than the others.
    starts = range(0, max(1, len(data) - CHUNK_BYTES + 1), CHUNK_BYTES)
    bad = 0.0
    if len(starts) > 1:
        ends = [*starts[1:], len(data)]
        chunks = (data[a:b] for a, b in zip(starts, ends, strict=True))
        bad = sum(not _inside(CHUNK_BYTES, len(compressor.compress(c)) / len(c)) for c in chunks) / len(starts)
    return (
        n,
        len(text) - sum(map(text.count, BLANKS)),
        sum(map(text.count, SYMBOLS)),
        _repeated_lines(data),
        repeated,
        ratio,
        bad,
        failed,
        not failed and _inside(len(data), ratio) and bad <= MAX_BAD_CHUNKS,
    )


def _measures(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    compressor = zstandard.ZstdCompressor(level=3, write_content_size=False)
    names = [part.split()[0] for part in MEASURES.split(", ")]
    for texts in batches:
        yield pd.DataFrame([measure(t, compressor) for t in texts], columns=names)


def quality_measures(text: str | Column) -> Column:
    """A struct of counts, compression ratios and the verdict ``kept`` for each text."""
    return F.pandas_udf(_measures, MEASURES)(F.col(text) if isinstance(text, str) else text)


def drop_low_quality(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that pass every rule, with their columns unchanged."""
    return keep_where(docs, quality_measures(text_col)["kept"])


def quality_rules_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, ratios and the verdict for every document."""
    docs = read_table(spark, data_dir, "documents")
    measured = docs.select("doc_id", quality_measures("text").alias("m"))
    first = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return measured.select("doc_id", *[f"m.{c}" for c in [*first, "zstd_ratio", "bad_chunk_share"]])
