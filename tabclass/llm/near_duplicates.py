"""Near-duplicate documents by weighted MinHash over word shingles.

A text is the set of its five-word shingles, each weighted by how often it
occurs there and, mildly, by how rare it is in the corpus.  Improved consistent
weighted sampling draws one shingle from the set such that two texts draw the
same one with a chance equal to their weighted Jaccard similarity.  Draws are
banded: texts that agree on a whole band are candidates.

Each candidate is first compared with another document of its bucket, by
its exact weighted similarity, which joins most classes.  Buckets whose
documents all belong to one class are done.  In other small buckets, documents
of different classes are compared with each other.

Larger ones hold crowds of texts that share a common passage.  Their texts go
through an exact similarity join: two similar texts must share one of their
rarest shingles, early enough to leave room for the weight they need in
common.  A crowd's passage is frequent, so it seldom counts among the rarest,
and few pairs are left to compare.  No pair of similar texts is passed over.

How rare a shingle is comes from a table of fixed size that counts all
documents by shingle hash.  It tells apart what occurs in more than about one
in a thousand documents, at any corpus size.  Rarity changes a weight by a
tenth at most: with stronger weights a large family of near copies would make
its common text count for little and hide itself.

Exact copies are set aside first, so a text stored a million times is compared
once.  Null and empty texts count as copies of each other.  Texts of fewer
than five words are one shingle.  Rows that repeat an id share its class.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclass.llm.components import smallest_linked
from tabclass.llm.corpus_lookup import pack, unpack
from tabclass.llm.hashing import by_size, mix, text_bytes, word_hashes
from tabclass.sources.tables import read_table
from tabclass.sources.workspace import materialize

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 12
BAND_DRAWS = 3
SMALL_BUCKET = 10
LINKING_STEPS = 2
RARITY = 0.1
TABLE_BITS = 18
TABLE_BLOCKS = 64
ROUNDING = 1e-6
_POOL = 1 << 16


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the different shingles of each text, their counts, and where each text's begin."""
    words, counts = word_hashes(*text_bytes(texts))
    sizes = np.maximum(counts, SHINGLE_WORDS)
    begins = np.concatenate([[0], np.cumsum(sizes)])
    text = np.repeat(np.arange(len(counts)), counts)
    padded = np.zeros(begins[-1], np.uint64)
    first_word = np.concatenate([[0], np.cumsum(counts)])
    padded[np.arange(len(words)) - first_word[text] + begins[text]] = words
    rolled = np.zeros(len(padded) - SHINGLE_WORDS + 1, np.uint64)
    for i in range(SHINGLE_WORDS):
        rolled = rolled * np.uint64(0x9E3779B97F4A7C15) + padded[i : i + len(rolled)]
    own = np.repeat(np.arange(len(counts)), sizes - SHINGLE_WORDS + 1)
    place = np.arange(len(own)) + own * (SHINGLE_WORDS - 1)
    rolled = mix(rolled[place])
    order = np.lexsort((rolled, own))
    rolled, own = rolled[order], own[order]
    new = np.ones(len(own), bool)
    new[1:] = (rolled[1:] != rolled[:-1]) | (own[1:] != own[:-1])
    at = np.flatnonzero(new)
    return rolled[at], np.diff(at, append=len(own)), np.searchsorted(own[at], np.arange(len(counts)))


def _slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def document_frequencies(docs: DataFrame) -> np.ndarray:
    """How many (document, shingle) pairs fall into each slot of the hash table."""
    size = (1 << TABLE_BITS) // TABLE_BLOCKS
    kind = "block int, counts binary"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << TABLE_BITS, np.int64)
        for batch in batches:
            for part in by_size(batch, "text"):
                counts += np.bincount(_slot(shingles(part.column("text"))[0]), minlength=len(counts))
        blocks = [pack(b) for b in counts.reshape(TABLE_BLOCKS, size)]
        yield pa.RecordBatch.from_arrays([pa.array(range(TABLE_BLOCKS), pa.int32()), pa.array(blocks)], ["block", "counts"])

    def add(batches: pa.Table) -> pa.Table:
        total = sum(unpack(c) for c in batches["counts"].to_pylist())
        return pa.table({"block": batches["block"][:1], "counts": pa.array([pack(total)])})

    rows = docs.select("text").mapInArrow(count, kind).groupBy("block").applyInArrow(add, kind).collect()
    table = np.zeros((TABLE_BLOCKS, size), np.int64)
    for row in rows:
        table[row["block"]] = unpack(bytes(row["counts"]))
    return table.ravel()


def rarity_weights(frequencies: np.ndarray, documents: int) -> np.ndarray:
    """Smoothed inverse document frequency of each slot, from 1 to 1 + ``RARITY``."""
    share = np.log1p(np.minimum(frequencies, documents)) / np.log1p(max(documents, 1))
    return 1 + RARITY * (1 - share)


def band_keys(texts: pa.Array, rarity: np.ndarray) -> np.ndarray:
    """One row of ``BANDS`` keys for each text."""
    draw = np.random.default_rng(11)
    steps, chances = (draw.gamma(2.0, size=_POOL).astype(np.float32) for _ in range(2))
    chances, shifts = np.log(chances), draw.random(_POOL, np.float32)
    hashes, counts, begins = shingles(texts)
    log_weight = np.log(counts * rarity[_slot(hashes)]).astype(np.float32)
    keys = np.zeros((len(begins), BANDS), np.uint64)
    for i in range(BANDS * BAND_DRAWS):
        spread = hashes * np.uint64(2 * (0x2545F4914F6CDD1D * (i + 1) % 2**63) + 1)
        at = (spread >> np.uint64(48)).astype(np.int64)
        step, shift = steps[at], shifts[at]
        level = np.floor(log_weight / step + shift)
        rank = chances[at] - step * (level - shift + 1)
        # The order of positive floats is that of their bits; the low half names the draw.
        bits = np.maximum(rank + np.float32(128), 0).view(np.uint32).astype(np.uint64) << np.uint64(32)
        name = (spread + level.astype(np.int64).view(np.uint64) * np.uint64(0x9E3779B1)) & np.uint64(0xFFFFFFFF)
        drawn = np.minimum.reduceat(bits | name, begins) & np.uint64(0xFFFFFFFF)
        band = i // BAND_DRAWS
        keys[:, band] = mix(keys[:, band] * np.uint64(3) + drawn + np.uint64(band + 1))
    return keys


def _signatures(docs: DataFrame, rarity: np.ndarray) -> DataFrame:
    """(id, copy, bands); ``copy`` is the same for texts that are the same."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_size(batch, "text"):
                keys = band_keys(part.column("text"), rarity).view(np.int64)
                bands = pa.FixedSizeListArray.from_arrays(keys.ravel(), BANDS).cast(pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("copy"), bands], ["id", "copy", "bands"])

    texts = docs.select("id", F.md5(F.coalesce("text", F.lit(""))).alias("copy"), "text")
    return texts.mapInArrow(run, "id long, copy string, bands array<long>")


def _weighted_sets(docs: DataFrame, rarity: np.ndarray) -> DataFrame:
    """(id, shingles, weights) with packed arrays in ascending order of the hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_size(batch, "text"):
                hashes, counts, begins = shingles(part.column("text"))
                weights = (counts * rarity[_slot(hashes)]).astype(np.float32)
                sets = [pa.array([x.tobytes() for x in np.split(a, begins[1:])], pa.binary()) for a in (hashes, weights)]
                yield pa.RecordBatch.from_arrays([part.column("id"), *sets], ["id", "shingles", "weights"])

    return docs.select("id", "text").mapInArrow(run, "id long, shingles binary, weights binary")


def weighted_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Sum of the lesser weights over the sum of the greater; each set is (hashes, weights)."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    common = np.minimum(a[1][i], b[1][j]).sum(dtype=float)
    return common / (a[1].sum(dtype=float) + b[1].sum(dtype=float) - common)


def _verified(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The classes (a, b) of the pairs that are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("shingles_a", "weights_a", "shingles_b", "weights_b")]
            read = [[np.frombuffer(x, k) for x in c] for c, k in zip(columns, (np.uint64, np.float32) * 2, strict=True)]
            similar = [weighted_jaccard((ha, wa), (hb, wb)) >= similarity for ha, wa, hb, wb in zip(*read, strict=True)]
            yield batch.select(["class_a", "class_b"]).rename_columns(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    a, b = (sets.select(F.col("id").alias(s), F.col("shingles").alias(f"shingles_{s}"), F.col("weights").alias(f"weights_{s}")) for s in "ab")
    return pairs.join(a, "a").join(b, "b").mapInArrow(run, "a long, b long")


def _open_buckets(members: DataFrame) -> DataFrame:
    """The members of buckets that hold several classes, with the bucket's size."""
    buckets = members.groupBy("key").agg(F.count("*").alias("size"), F.min("class").alias("low"), F.max("class").alias("high"))
    return members.join(buckets.where("low < high").select("key", "size"), "key")


def _small_bucket_pairs(members: DataFrame) -> DataFrame:
    """Pairs of different classes that share a small bucket."""
    small = members.where(F.col("size") <= SMALL_BUCKET)
    a, b = (small.select("key", F.col("id").alias(s), F.col("class").alias(f"class_{s}")) for s in "ab")
    return a.join(b, "key").where("b < a AND class_a <> class_b").drop("key").distinct()


def _rare_shingles(sets: DataFrame, frequencies: np.ndarray, similarity: float) -> DataFrame:
    """(id, class, total, shingle, rest, short) for the rarest shingles of each text.

    ``rest`` is the weight of this shingle and all more frequent ones.  A
    similar text has its first common shingle where ``rest`` is at least
    ``similarity`` of the total, and where ``short`` holds if it is the
    lighter of the two.
    """
    least = 2 * similarity / (1 + similarity)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for hashes, weights in zip(batch["shingles"].to_pylist(), batch["weights"].to_pylist(), strict=True):
                hashes, weights = np.frombuffer(hashes, np.uint64), np.frombuffer(weights, np.float32)
                order = np.lexsort((hashes, frequencies[_slot(hashes)]))
                rest = np.cumsum(weights[order][::-1], dtype=float)[::-1]
                n = np.count_nonzero(rest >= similarity * rest[0] * (1 - ROUNDING))
                found.append((hashes[order[:n]].view(np.int64), rest[:n], np.full(n, rest[0])))
            if found:
                at = np.repeat(np.arange(len(found)), [len(h) for h, *_ in found])
                shingle, rest, total = (np.concatenate(c) for c in zip(*found, strict=True))
                ids = [batch[c].take(pa.array(at)) for c in ("id", "class")]
                short = rest >= least * total * (1 - ROUNDING)
                yield pa.RecordBatch.from_arrays([*ids, *map(pa.array, (total, shingle, rest, short))], ["id", "class", "total", "shingle", "rest", "short"])

    return sets.mapInArrow(run, "id long, class long, total double, shingle long, rest double, short boolean")


def _crowd_pairs(rare: DataFrame, similarity: float) -> DataFrame:
    """Pairs of different classes that may be similar, judged by weight and by their first common shingle.

    Each pair has a text outside the largest class of the shingle, so a large
    family of near copies is not paired with itself.
    """
    by_class = rare.groupBy("shingle", "class").agg(F.count("*").alias("n"), F.max("short").alias("short"))
    shared = by_class.groupBy("shingle").agg(F.max_by("class", F.struct("n", "class")).alias("main"), F.count("*").alias("classes"), F.max("short").alias("any"))
    rare = materialize(rare.join(shared.where("classes > 1 AND any").select("shingle", "main"), "shingle"))
    a, b = (rare.select("shingle", *[F.col(c).alias(f"{c}_{s}") for c in ("id", "class", "total", "rest", "short", "main")]) for s in "ab")
    enough = similarity / (1 + similarity) * (1 - ROUNDING)
    fits = (
        (F.col("class_a") != F.col("class_b"))
        & (F.struct("total_a", "id_a") < F.struct("total_b", "id_b"))
        & (F.col("total_a") >= similarity * (1 - ROUNDING) * F.col("total_b"))
        & (F.least("rest_a", "rest_b") >= enough * (F.col("total_a") + F.col("total_b")))
    )
    a = a.where("short_a")
    pairs = a.where("class_a <> main_a").join(b, "shingle").where(fits)
    pairs = pairs.union(a.where("class_a = main_a").join(b.where("class_b <> main_b"), "shingle").where(fits))
    return pairs.select(F.col("id_a").alias("a"), F.col("id_b").alias("b"), "class_a", "class_b").distinct()


def _relabelled(rows: DataFrame, classes: DataFrame, column: str = "class") -> DataFrame:
    """``rows`` with the class that their class has become part of."""
    joined = classes.select(F.col("id").alias(column), F.col("class").alias("joined"))
    return rows.join(joined, column, "left").withColumn(column, F.coalesce("joined", column)).drop("joined")


def _linked_classes(pairs: DataFrame, sets: DataFrame, similarity: float) -> Iterator[DataFrame]:
    """Compare pairs of texts and link their classes, in steps to be applied one after another.

    Most pairs lie within families of near copies.  Each of the first steps
    compares one pair for each class, which joins such a family at the cost of
    its size, and pairs that have come into one class need no comparison.  The
    last step compares all that are left.
    """
    for seed in range(LINKING_STEPS):
        pairs = materialize(pairs)
        order = F.struct("class_b", "a") if not seed else F.struct(F.xxhash64("a", "b", F.lit(seed)), "a")
        chosen = pairs.groupBy("class_a").agg(F.min_by(F.struct("a", "b", "class_b"), order).alias("p"))
        classes = smallest_linked(_verified(chosen.select("p.a", "p.b", "class_a", "p.class_b"), sets, similarity))
        yield classes
        for column in ("class_a", "class_b"):
            pairs = _relabelled(pairs, classes, column)
        pairs = pairs.where("class_a <> class_b")
    yield smallest_linked(_verified(pairs, sets, similarity))


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """(id, class_id) for each document; the class is the smallest id among its near duplicates."""
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    frequencies = document_frequencies(source)
    rarity = rarity_weights(frequencies, source.count())
    signed = materialize(_signatures(source, rarity))
    copies = signed.groupBy("copy").agg(F.min_by(F.struct("id", "bands"), "id").alias("s"))
    texts = materialize(copies.select("copy", "s.*"))
    members = texts.select("id", F.col("id").alias("class"), F.explode("bands").alias("key"))
    alone = members.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    members = materialize(members.join(alone, "key"))
    sets = materialize(_weighted_sets(source.join(members.select("id").distinct(), "id", "left_semi"), rarity).dropDuplicates(["id"]))

    # First each document meets one other, which joins most classes at little cost.
    firsts = members.groupBy("key").agg(F.min("id").alias("b"))
    pairs = members.join(firsts, "key").where("b < id").groupBy(F.col("id").alias("a")).agg(F.min("b").alias("b"))
    first = smallest_linked(_verified(pairs.select("a", "b", F.col("a").alias("class_a"), F.col("b").alias("class_b")), sets, similarity))
    members = materialize(_open_buckets(_relabelled(members, first)))
    second = smallest_linked(_verified(_small_bucket_pairs(members), sets, similarity))
    crowd = _relabelled(members.where(F.col("size") > SMALL_BUCKET).drop("size"), second)
    crowd = _open_buckets(crowd).select("id", "class").distinct()
    rare = materialize(_rare_shingles(sets.join(crowd, "id"), frequencies, similarity))
    crowded = _linked_classes(_crowd_pairs(rare, similarity), sets, similarity)

    of_text = texts.select("copy", F.col("id").alias("class"))
    for classes in (first, second, *crowded):
        of_text = _relabelled(of_text, classes)
    of_text = of_text.withColumnRenamed("class", "class_id")
    return signed.select("id", "copy").join(of_text, "copy").select(F.col("id").alias(id_col), "class_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The document with the smallest id of each class; of rows that repeat its id, one stays."""
    classes = near_duplicate_classes(docs, id_col, text_col)
    kept = classes.where(F.col(id_col) == F.col("class_id")).select(id_col).distinct()
    return docs.join(kept, id_col, "left_semi").dropDuplicates([id_col]).select(*[F.col(f"`{c}`") for c in docs.columns])


def near_duplicates_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))
