"""Reproducible sampling, balancing and train/test splitting.

Every decision comes from a hash of the row's key (see ``functions.hashing``),
never from row position or partition layout, so results are the same on any
cluster size.  Exact balancing never sorts a whole class in one task: rows
are counted per (class, hash bucket), running totals over that small table
decide which buckets are kept whole, and only the one boundary bucket per
class is ranked.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabclass.functions.hashing import HASH_RANGE, stable_hash



def with_split(
    df: DataFrame,
    key_cols: Sequence[str],
    salt: str = "24",
    train_percent: int = 67,
    split_col: str = "split",
) -> DataFrame:
    """Add ``split``: 'train' when h(salt, key) mod 100 < train_percent, else 'test'.

    All copies of a key share a side.  Passing an entity column (such as a
    player id) as the key keeps every row of an entity on one side.
    """
    h = stable_hash(salt, *key_cols)
    return df.withColumn(
        split_col, F.when(F.pmod(h, F.lit(100)) < train_percent, F.lit("train")).otherwise(F.lit("test"))
    )


def train_test(
    df: DataFrame, key_cols: Sequence[str], salt: str = "24", train_percent: int = 67
) -> tuple[DataFrame, DataFrame]:
    """The train and test rows of ``with_split``, without the split column."""
    h = F.pmod(stable_hash(salt, *key_cols), F.lit(100))
    return df.where(h < train_percent), df.where(h >= train_percent)


def bernoulli_sample(df: DataFrame, key_cols: Sequence[str], fraction: float, salt: str = "sample") -> DataFrame:
    """Keep rows with h(salt, key) < fraction * 2**32; a larger fraction keeps a superset.

    The hash is an integer, so comparing it with the exact real threshold
    keeps the row whose hash equals the threshold's integer part.
    """
    threshold = math.ceil(fraction * HASH_RANGE)
    return df.where(stable_hash(salt, *key_cols) < F.lit(threshold))


def class_sizes(df: DataFrame, label_col: str) -> dict:
    """Rows per class, as a small dictionary (one entry per class)."""
    return {r[0]: r[1] for r in df.groupBy(label_col).count().collect()}


def undersample_approximate(df: DataFrame, label_col: str, n: int, seed: int = 24) -> DataFrame:
    """Keep each row of a class of size s independently with probability min(1, n / s).

    Classes of at most n rows are kept whole.  The same seed on the same
    stored input and layout keeps the same rows.
    """
    sizes = class_sizes(df, label_col)
    fractions = {label: min(1.0, n / s) for label, s in sizes.items() if label is not None}
    return df.sampleBy(label_col, fractions, seed)


def undersample(
    df: DataFrame,
    label_col: str,
    key_cols: Sequence[str],
    n: int | None = None,
    salt: str = "bal",
    order_cols: Sequence[str] = (),
    bucket_bits: int = 16,
) -> DataFrame:
    """Per class, the ``min(n, class size)`` rows first by (h(salt, key), *order_cols).

    ``n`` defaults to the size of the smallest class.  Rows with a null label
    are left out.  Rows equal in every column are interchangeable, so the
    output multiset is fixed.  The result equals a ``row_number`` over each
    class, but the work is spread over hash buckets: a class, or a single
    repeated key, holding most rows never lands in one task.
    """
    cols = df.columns
    shift = 32 - bucket_bits
    rows = (
        df.where(F.col(label_col).isNotNull())
        .withColumn("_h", stable_hash(salt, *key_cols))
        .withColumn("_b", F.shiftright(F.col("_h"), shift))
    )
    counts = rows.groupBy(label_col, "_b").agg(F.count(F.lit(1)).alias("_n"))
    if n is None:
        smallest = counts.groupBy(label_col).agg(F.sum("_n").alias("s")).agg(F.min("s")).first()[0]
        n = int(smallest or 0)
    before = F.coalesce(
        F.sum("_n").over(
            Window.partitionBy(label_col).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
        ),
        F.lit(0),
    )
    plan = (
        counts.withColumn("_before", before)
        .where(F.col("_before") < n)
        .select(
            label_col,
            "_b",
            (F.col("_before") + F.col("_n") <= n).alias("_whole"),
            (F.lit(n) - F.col("_before")).alias("_need"),
        )
    )
    marked = rows.join(plan, [label_col, "_b"], "inner")
    whole = marked.where(F.col("_whole")).select(*cols)

    # Boundary buckets: collapse identical rows into counted groups, rank the
    # groups, keep whole groups below the need and repeat the straddling one.
    order = ["_h", *order_cols, *[c for c in cols if c not in order_cols]]
    groups = (
        marked.where(~F.col("_whole"))
        .groupBy(label_col, "_b", "_need", *[c for c in cols if c != label_col], "_h")
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    w = Window.partitionBy(label_col, "_b").orderBy(*order)
    taken_before = F.coalesce(F.sum("_copies").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    partial = (
        groups.withColumn("_taken", taken_before)
        .where(F.col("_taken") < F.col("_need"))
        .withColumn("_keep", F.least(F.col("_copies"), F.col("_need") - F.col("_taken")))
        .withColumn("_i", F.explode(F.sequence(F.lit(1), F.col("_keep").cast("int"))))
        .select(*cols)
    )
    return whole.unionByName(partial)
