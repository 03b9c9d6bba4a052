"""Remove passages that an earlier document already holds.

Every byte covered by a string of ``LENGTH`` bytes that also starts in a
document with a smaller id is removed.  Strings are compared on the input, so
the result does not depend on any order of removal.

Sorting all suffixes of a large collection is out of reach, but only equality
over the first ``LENGTH`` bytes matters.  As in a suffix array built by bucket
refinement, suffixes start in buckets of a short gram, buckets that are settled
are left alone, and the others are refined by the bucket identifiers at later
offsets, which each pass reuses:

1. A string's first bucket is the gram with the least hash inside it, which
   the neighbouring strings share.  A bucket that only one document holds is
   settled: nothing in it repeats.  For most text, the work ends here.
2. Strings next to each other in one bucket form a stretch.  A stretch that an
   earlier document holds as a whole is removed, and one that is all its
   bucket holds is settled.
3. The strings of the remaining stretches, mostly the ends of repeats, are told
   apart by the identifiers of the grams that make them up.

The first buckets have short identifiers; where two of them coincide, the
second pass tells them apart.  Buckets are compared through ``corpus_lookup``: each shard of documents sends
a bucket once, so frequent passages weigh no more than others.  Identifiers
are 64-bit hashes.

Null texts count as empty; texts shorter than ``LENGTH`` bytes are kept whole.
Rows that repeat an id are compared with smaller ids only, so they don't
remove each other.  A null id counts as larger than all others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabclass.llm import corpus_lookup
from tabclass.llm.hashing import Substrings, mix, text_bytes
from tabclass.sources.tables import read_table
from tabclass.sources.workspace import free_shuffles, materialize

LENGTH = 50
GRAM = 25
SPARE_BITS = 11
LAST_ID = 2**63 - 1
RANGE = ("min", "max")
COUNTS = "n_bytes long, n_removed long, n_spans long"


def _sliding_minimum(x: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbours."""
    reach = 1
    while 2 * reach <= width:
        x = np.minimum(x[:-reach], x[reach:])
        reach *= 2
    return np.minimum(x[: len(x) - (width - reach)], x[width - reach :])


class Strings:
    """All strings of ``LENGTH`` bytes in a table of texts, in stretches that share a bucket."""

    def __init__(self, table: pa.Table):
        self.data, self.bounds = text_bytes(corpus_lookup.read_texts(table["text"]))
        ids = table["id"].to_numpy()
        counts = np.maximum(np.diff(self.bounds) - LENGTH + 1, 0)
        text = np.repeat(np.arange(len(ids)), counts)
        first = np.concatenate([[0], np.cumsum(counts)[:-1]])
        self.starts = np.arange(len(text)) - first[text] + self.bounds[text]
        if not len(text):
            self.stretch = self.id = self.text = np.zeros(0, np.int64)
            self.bucket = self.whole = np.zeros(0, np.uint64)
            return
        self._substrings = Substrings(self.data)
        at = np.arange(len(self.data) - GRAM + 1)
        self._grams = self._substrings.hash(at, at + GRAM)
        bucket = _sliding_minimum(self._grams, LENGTH - GRAM + 1)[self.starts]
        new = np.ones(len(text), bool)
        new[1:] = (bucket[1:] != bucket[:-1]) | (text[1:] != text[:-1])
        begins = np.flatnonzero(new)
        ends = np.concatenate([begins[1:], [len(text)]]) - 1
        self.stretch = np.cumsum(new) - 1
        self.text = text[begins]
        self.id = ids[self.text]
        self.bucket = bucket[begins] | np.uint64(1)
        stretches = self._substrings.hash(self.starts[begins], self.starts[ends] + LENGTH)
        self.whole = stretches & ~np.uint64(1)

    def identifiers(self, chosen: np.ndarray) -> np.ndarray:
        """What tells the chosen strings apart: the buckets of grams at offsets that cover them."""
        at, result = self.starts[chosen], np.zeros(np.count_nonzero(chosen), np.uint64)
        for offset in [*range(0, LENGTH - GRAM, GRAM), LENGTH - GRAM]:
            result = mix(result * np.uint64(3) + self._grams[at + offset])
        return result


def _ranges(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The different keys in ascending order with the least and greatest value of each."""
    order = np.argsort(keys, kind="stable")
    keys, values = keys[order], values[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    if not len(keys):
        return keys.astype(np.uint64), [np.zeros(0, np.int64)] * 2
    return keys[starts], [np.minimum.reduceat(values, starts), np.maximum.reduceat(values, starts)]


def _answered(table: pa.Table, keys: np.ndarray, values: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """For each key its least and greatest value in the whole corpus."""
    different, own = _ranges(keys, values)
    low, high = corpus_lookup.read_answers(table, different, own, RANGE, parts)
    at = np.searchsorted(different, keys)
    return low[at], high[at]


def _stretch_keys(strings: Strings, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets with the stretches they hold, and stretches with the documents they are in."""
    keys = np.concatenate([strings.bucket[shared], strings.whole[shared]])
    return keys.astype(np.uint64), np.concatenate([strings.whole[shared].view(np.int64), strings.id[shared]])


def _refine(strings: Strings, shared: np.ndarray, answered: pa.Table, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Which shared stretches an earlier document holds, and which must be looked at string by string."""
    keys, values = _stretch_keys(strings, shared)
    low, high = _answered(answered, keys, values, parts)
    n = len(keys) // 2
    repeated = low[n:] < strings.id[shared]
    return repeated, ~repeated & (low[:n] != high[:n])


def _flags(table: pa.Table) -> np.ndarray:
    """The stretches marked as shared when the texts were first compared."""
    return np.frombuffer(b"".join(table["shared"].to_pylist()), np.uint8).astype(bool)


def _remove(strings: Strings, repeated: np.ndarray, render: Callable[[bytes], str]) -> list[tuple]:
    """For each text what is left without the repeated strings, and the counts."""
    size = len(strings.data)
    edges = np.bincount(strings.starts[repeated], minlength=size + 1)
    edges -= np.bincount(strings.starts[repeated] + LENGTH, minlength=size + 1)
    gone = np.cumsum(edges)[:size] > 0
    rows = []
    for a, b in zip(strings.bounds[:-1], strings.bounds[1:], strict=True):
        cut = gone[a:b]
        spans = int(np.count_nonzero(cut[1:] & ~cut[:-1])) + int(b > a and cut[0])
        rows.append((render(strings.data[a:b][~cut].tobytes()), int(b - a), int(np.count_nonzero(cut)), spans))
    return rows


def _columns(rows: list[tuple]) -> list[pa.Array]:
    kept, *counts = zip(*rows, strict=True) if rows else ((), (), (), ())
    return [pa.array(kept, pa.string()), *(pa.array(c, pa.int64()) for c in counts)]


def as_text(data: bytes) -> str:
    """Readable text; a character whose bytes were removed in part is left out."""
    return data.decode("utf-8", "ignore")


def remove_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", render: Callable[[bytes], str] = as_text
) -> DataFrame:
    """``row`` (a struct of the other columns), ``kept`` (what ``render`` makes of the rest) and the counts."""
    others = [F.col(f"`{c}`") for c in docs.columns if c != text_col]
    rank = F.coalesce(F.col(id_col).cast("long"), F.lit(LAST_ID))
    source = docs.select(rank.alias("id"), F.col(text_col).alias("text"), F.struct(*others).alias("row"))
    sharded, parts, size = corpus_lookup.into_shards(source, "id")
    row = T.StructField("row", source.schema["row"].dataType)
    counts = T.StructType.fromDDL(f"kept string, {COUNTS}").fields

    def ask_buckets(table: pa.Table) -> pa.Table:
        strings = Strings(table)
        buckets = corpus_lookup.shorten(strings.bucket, size, SPARE_BITS)
        return corpus_lookup.requests(table["shard"][0].as_py(), *_ranges(buckets, strings.id), parts)

    def compare_buckets(table: pa.Table, answered: pa.Table) -> pa.Table:
        strings = Strings(table)
        buckets = corpus_lookup.shorten(strings.bucket, size, SPARE_BITS)
        low, high = _answered(answered, buckets, strings.id, parts)
        shared = low != high
        flags = [f.astype(np.uint8).tobytes() for f in np.split(shared, np.searchsorted(strings.text, np.arange(1, len(table))))]
        settled = np.bincount(strings.text[shared], minlength=len(table)) == 0
        nothing = np.zeros(len(strings.starts), bool)
        rows = _remove(strings, nothing, render)
        rows = [r if done else (None, *r[1:]) for r, done in zip(rows, settled, strict=True)]
        texts = pa.array([None if done else t for t, done in zip(table["text"].to_pylist(), settled, strict=True)], pa.binary())
        flags = pa.array([None if done else f for f, done in zip(flags, settled, strict=True)], pa.binary())
        return pa.Table.from_arrays([table["id"], table["row"], texts, flags, *_columns(rows)], names=compared.names)

    state = T.StructType.fromDDL("text binary, shared binary").fields
    compared = T.StructType([T.StructField("id", T.LongType()), row, *state, *counts])
    answered = corpus_lookup.answers(sharded.groupBy("shard").applyInArrow(ask_buckets, corpus_lookup.REQUEST), RANGE)
    first = materialize(sharded.groupBy("shard").cogroup(answered.groupBy("shard")).applyInArrow(compare_buckets, compared))
    free_shuffles(docs.sparkSession)

    names = ["row", "kept", "n_bytes", "n_removed", "n_spans"]
    open_texts = first.where("text IS NOT NULL").select("id", "row", "text", "shared")
    # As many shards as before, so that each is no larger.
    open_texts = open_texts.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(2 * parts)))

    def ask_stretches(table: pa.Table) -> pa.Table:
        strings = Strings(table)
        return corpus_lookup.requests(table["shard"][0].as_py(), *_ranges(*_stretch_keys(strings, _flags(table))), parts)

    def string_keys(table: pa.Table, answered: pa.Table) -> tuple:
        strings, shared = Strings(table), _flags(table)
        repeated, unsettled = (np.zeros(len(shared), bool) for _ in range(2))
        repeated[shared], unsettled[shared] = _refine(strings, shared, answered, parts)
        chosen = unsettled[strings.stretch]
        return strings, repeated[strings.stretch], chosen, strings.identifiers(chosen), strings.id[strings.stretch[chosen]]

    def ask_strings(table: pa.Table, answered: pa.Table) -> pa.Table:
        *_, keys, ids = string_keys(table, answered)
        return corpus_lookup.requests(table["shard"][0].as_py(), *_ranges(keys, ids), parts)

    def remove(table: pa.Table, answered: pa.Table) -> pa.Table:
        # Answers about strings are numbered after those about stretches.
        later = np.asarray(answered["part"]) >= parts
        strings, repeated, chosen, keys, ids = string_keys(table, answered.filter(~later))
        low, _ = _answered(answered.filter(later), keys, ids, parts)
        repeated[chosen] = low < ids
        return pa.Table.from_arrays([table["row"], *_columns(_remove(strings, repeated, render))], names=names)

    by_shard = open_texts.groupBy("shard")
    # Answers are small; storing them lets go of the shuffled texts before the next pass.
    about_stretches = materialize(corpus_lookup.answers(by_shard.applyInArrow(ask_stretches, corpus_lookup.REQUEST), RANGE))
    free_shuffles(docs.sparkSession)
    asked = by_shard.cogroup(about_stretches.groupBy("shard")).applyInArrow(ask_strings, corpus_lookup.REQUEST)
    about_strings = materialize(corpus_lookup.answers(asked, RANGE).withColumn("part", F.col("part") + parts))
    free_shuffles(docs.sparkSession)
    both = about_stretches.unionByName(about_strings)
    removed = by_shard.cogroup(both.groupBy("shard")).applyInArrow(remove, T.StructType([row, *counts]))
    return first.where("text IS NULL").select(*names).unionByName(removed)


def drop_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with repeated passages cut from their texts; texts that repeat entirely go."""
    cleaned = remove_repeats(docs, id_col, text_col).where("n_removed = 0 OR kept <> ''")
    return cleaned.select(*[(F.col("kept") if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns])


def repeated_passages_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document how much of it repeats earlier ones, and a digest of the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    removed = remove_repeats(docs, render=lambda data: hashlib.sha256(data).hexdigest())
    return removed.select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.col("kept").alias("kept_sha256"))
