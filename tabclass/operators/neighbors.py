"""Exact k-nearest-neighbour search and classification on Spark.

Distinct query vectors get an id that is stored once.  Identical training rows
collapse into one row with a count, so a row repeated a million times is one
row.  Both sides are hashed into blocks, and every pair of a query block and a
training block is one task of a cogrouped ``applyInPandas``.  The task sorts
its rows into boxes and skips each box that lies farther away than a query's
k-th neighbour so far (``functions.nearest``), which leaves about a third of
the pairs to compare and fewer in larger blocks.  A window over the query id,
limited per partition before its shuffle, merges the lists of the blocks.  No
pair that isn't a result ever becomes a row.

Training rows that fill several blocks are dealt into cells of space instead
(``functions.cells``).  A query first meets its own cell, and then only those
that may hold a row nearer than the k-th neighbour found there.  So neither
side is copied to every block of the other.  Queries that visit many cells take
turns, so that what a search shuffles at once grows no faster than its input.
Vectors of small whole numbers travel with several entries packed into a word.

``strategy="cross"`` joins every query with every training row instead.  It is
meant for tiny inputs and as the baseline that the search is tested against.

Neighbour order is (distance, *tie columns); a vote keeps the label held by
most neighbours, ties to the smallest label.  With fewer than k training
rows, all of them are neighbours.  Identical query vectors share a search,
so repeated query rows cost nothing extra and each still gets its own rows.

With ``apart_col``, a training row is never the neighbour of a query with the
same value in that column: a player isn't compared with itself, or a row not
with its own fold.  Null values keep nothing apart.

Where many small sets of queries meet the same training rows, as on a stream,
``stored_training`` writes those rows once as a bucketed table with one block to
a bucket.  Each search then reads the blocks where they lie and shuffles only
its queries.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from tabclass.functions.distance import squared_distance
from tabclass.functions.blocks import (
    GROUP,
    LIMIT,
    Packing,
    matrix,
    nearest_of_block,
    pairs_of_block,
    payload_names,
    query_names,
    train_names,
    vector_columns,
)
from tabclass.functions.cells import Cells, fit_cells
from tabclass.sources.tables import union_all
from tabclass.sources.workspace import free_shuffles, materialize, storage_root, work_path

# Rows that the cells are fitted on, for each cell and at most in all.
SAMPLE_PER_CELL, SAMPLE_ROWS = 500, 100_000
# Copies of queries that are sent to cells at once, for each row of either side.
COPIES_AT_ONCE = 1.5


@dataclass(frozen=True)
class BlockOptions:
    """Sizing of the search.  None of it changes the result.

    A task compares up to ``max_pairs`` pairs of at most ``max_block_rows``
    rows on either side.  Smaller inputs are spread over the cores as long as
    a task keeps ``min_pairs``, or a stored block ``min_block_rows``.  Blocks of
    long vectors have fewer rows, so that one holds at most ``max_block_values``.
    """

    min_pairs: float = 5e7
    max_pairs: float = 1e10
    tasks_per_core: int = 2
    min_block_rows: int = 10_000
    max_block_rows: int = 200_000
    max_block_values: int = 5_400_000
    max_partitions: int = 20_000

    def for_length(self, d: int) -> BlockOptions:
        """These options for vectors of ``d`` entries."""
        return replace(self, max_block_rows=max(1, min(self.max_block_rows, self.max_block_values // max(1, d))))


@dataclass(frozen=True)
class StoredTraining:
    """Training rows in stored blocks, and what a search needs to know about them."""

    rows: DataFrame
    blocks: list[int]
    largest: float | None
    feature_cols: list[str]
    payload: list[str]


def _rank_window(tie_count: int) -> Window:
    return Window.partitionBy("_qid").orderBy("_dist", *payload_names(tie_count))


def _group(apart_col: str | None) -> list[Column]:
    return [F.col(apart_col).alias(GROUP)] if apart_col else []


def _distinct_queries(queries: DataFrame, feature_cols: Sequence[str], apart_col: str | None) -> tuple[DataFrame, DataFrame]:
    """Query rows with renamed features, and their distinct vectors with a stored id."""
    names = query_names(len(feature_cols))
    renamed = queries.select(
        *[F.col(c) for c in queries.columns if c not in feature_cols],
        *[F.col(f).alias(q) for f, q in zip(feature_cols, names)],
        *_group(apart_col),
    )
    vectors = renamed.select(*names, *([GROUP] if apart_col else [])).distinct()
    return renamed, vectors.withColumn("_qid", F.monotonically_increasing_id()).checkpoint()


def _train_side(train: DataFrame, feature_cols: Sequence[str], payload: Sequence[str], apart_col: str | None) -> DataFrame:
    return train.select(
        *[F.col(f).alias(t) for f, t in zip(feature_cols, train_names(len(feature_cols)))],
        *[F.col(c).alias(p) for c, p in zip(payload, payload_names(len(payload)))],
        *_group(apart_col),
    )


def _cross_topk(vectors: DataFrame, train: DataFrame, d: int, n_payload: int, k: int, dtype: str) -> DataFrame:
    if GROUP in vectors.columns:
        other = train.withColumnRenamed(GROUP, "_other")
        pairs = vectors.crossJoin(other).where(F.coalesce(F.col(GROUP) != F.col("_other"), F.lit(True)))
    else:
        pairs = vectors.crossJoin(train)
    pairs = pairs.select("_qid", *payload_names(n_payload), squared_distance(query_names(d), train_names(d), dtype).alias("_dist"))
    return pairs.withColumn("_rank", F.row_number().over(_rank_window(n_payload))).where(F.col("_rank") <= k)


def _block_counts(n_q: int, n_t: int, parallel: int, opts: BlockOptions) -> tuple[int, int]:
    """Query and training block counts.

    Training rows are split only where a block would grow too large, since
    larger blocks let more boxes be skipped; queries are split for the rest.
    """
    pairs = float(n_q) * float(n_t)
    spread = min(opts.tasks_per_core * max(1, parallel), pairs / opts.min_pairs)
    blocks = max(1, math.ceil(spread), math.ceil(pairs / opts.max_pairs))
    t_blocks = math.ceil(n_t / opts.max_block_rows)
    q_blocks = max(math.ceil(blocks / t_blocks), math.ceil(n_q / opts.max_block_rows))
    return min(n_q, q_blocks), t_blocks


def _largest_abs(cols: Sequence[str]) -> Column:
    values = [F.abs(F.col(c)) for c in cols]
    return values[0] if len(values) == 1 else F.greatest(*values)


def _mode(dtype: str, d: int, *largest: float | None) -> str:
    """``int32`` or ``int64`` where whole numbers stay exact in a 32 or 64-bit product, else ``float``."""
    if dtype != "bigint":
        return "float"
    # |q|^2 + |t|^2 and 2 q.t are whole numbers of at most this size.
    span = 2.0 * d * float(max(x or 0 for x in largest)) ** 2
    return "int32" if span < 2**24 else "int64" if span < 2**53 else "float"


def _packing(mode: str, d: int, *largest: float | None) -> Packing | None:
    """How to pack vectors whose products are exact; others stay as they are."""
    return None if mode == "float" else Packing(d, int(max(x or 0 for x in largest)))


def _packed(df: DataFrame, names: Callable[[int], list[str]], packing: Packing | None) -> DataFrame:
    """``df`` with its vectors packed, if they are to be."""
    if packing is None:
        return df
    entries = names(packing.d)
    positive = [F.col(c).cast("bigint") + F.lit(packing.largest) for c in entries]
    words = [reduce(Column.__add__, [F.shiftleft(positive[i], place * packing.bits) for place, i in enumerate(word)]) for word in packing.words]
    return df.select(*[c for c in df.columns if c not in entries], *[w.alias(n) for w, n in zip(words, entries)])


def _block_pairs(vectors: DataFrame, unique: DataFrame, blocks: tuple[int, int], opts: BlockOptions):
    """Both sides, copied to each block pair they take part in and grouped by it.

    The block of a row depends on its content alone, so a task that runs again
    cannot move it.
    """
    q_blocks, t_blocks = blocks
    q_side = vectors.select(
        "*",
        F.pmod(F.xxhash64("_qid"), F.lit(q_blocks)).cast("int").alias("_qb"),
        F.explode(F.sequence(F.lit(0), F.lit(t_blocks - 1))).alias("_tb"),
    )
    t_side = unique.select(
        "*",
        F.pmod(F.xxhash64(*unique.columns), F.lit(t_blocks)).cast("int").alias("_tb"),
        F.explode(F.sequence(F.lit(0), F.lit(q_blocks - 1))).alias("_qb"),
    )
    # The block pairs are few bytes but much work: an explicit count, which
    # adaptive execution leaves alone, spreads them over all cores.
    parts = int(min(q_blocks * t_blocks, opts.max_partitions))
    sides = (side.repartition(parts, "_qb", "_tb").groupBy("_qb", "_tb") for side in (q_side, t_side))
    return next(sides).cogroup(next(sides))


def _fit_cells(train: DataFrame, d: int, packing: Packing | None, rows: int, opts: BlockOptions) -> Cells:
    """Cells of about half a block each, so that few of them outgrow one.

    They are fitted on a sample; which one doesn't change the result of a search.
    """
    count = math.ceil(2 * rows / opts.max_block_rows)
    wanted = min(SAMPLE_ROWS, SAMPLE_PER_CELL * count)
    sample = train.select(*vector_columns(train_names, d, packing)).sample(min(1.0, 1.2 * wanted / rows), seed=1).limit(wanted)
    points = matrix(sample.toPandas(), train_names, d, packing)
    return fit_cells(points if len(points) else np.zeros((1, d)), count)


def _cell_of(cells: Cells, names: Callable[[int], list[str]], d: int, packing: Packing | None) -> Column:
    @F.pandas_udf("int")
    def cell(points: pd.DataFrame) -> pd.Series:
        return pd.Series(cells.cell_of(matrix(points, names, d, packing)))

    return cell(F.struct(*vector_columns(names, d, packing)))


def _cells_within(cells: Cells, d: int, packing: Packing | None, limit: Column) -> Column:
    """The cells that may hold rows within ``limit`` of a query."""

    @F.pandas_udf("array<int>")
    def near(points: pd.DataFrame, limits: pd.Series) -> pd.Series:
        found = cells.within(matrix(points, query_names, d, packing), limits.to_numpy(dtype=float))
        return pd.Series([np.flatnonzero(row).astype(np.int32) for row in found])

    return near(F.struct(*vector_columns(query_names, d, packing)), limit.cast("double"))


def _cell_pairs(queries: DataFrame, train: DataFrame, opts: BlockOptions):
    """Queries and training rows with the same ``_cell``, in parts that a task can hold, grouped by pair of parts."""
    sizes = [side.groupBy("_cell").agg(F.count(F.lit(1)).alias(n)) for side, n in ((queries, "q"), (train, "t"))]
    rows = sizes[0].join(sizes[1], "_cell").collect()
    pairs = float(sum(r["q"] * r["t"] for r in rows))
    a_task = max(opts.min_pairs, pairs / (opts.tasks_per_core * max(1, queries.sparkSession.sparkContext.defaultParallelism)))
    parts = [
        (r["_cell"], min(r["q"], max(math.ceil(r["q"] / opts.max_block_rows), math.ceil(r["q"] * r["t"] / a_task))), math.ceil(r["t"] / opts.max_block_rows))
        for r in rows
    ]
    known = F.broadcast(queries.sparkSession.createDataFrame(parts, "_cell int, _qn int, _tn int"))
    every = {n: F.explode(F.sequence(F.lit(0), F.col(n) - 1)) for n in ("_qn", "_tn")}
    own = F.xxhash64(*train.columns)
    q_side = queries.join(known, "_cell").select(*queries.columns, F.pmod(F.xxhash64("_qid"), "_qn").cast("int").alias("_qb"), every["_tn"].alias("_tb"))
    t_side = train.join(known, "_cell").select(*train.columns, F.pmod(own, "_tn").cast("int").alias("_tb"), every["_qn"].alias("_qb"))
    # Twice as many partitions as pairs of parts, so that few pairs share one.
    n = min(opts.max_partitions, max(1, 2 * sum(q * t for _, q, t in parts)))
    sides = (side.repartition(n, "_cell", "_qb", "_tb").groupBy("_cell", "_qb", "_tb") for side in (q_side, t_side))
    return next(sides).cogroup(next(sides))


def _visit_cells(queries: DataFrame, train: DataFrame, rows: int, task: Callable, schema: StructType, opts: BlockOptions) -> DataFrame:
    """What ``task`` finds for queries in the training rows of all their ``_cells``.

    The queries take turns, and the shuffle files of one turn are deleted before the next.
    """
    size = queries.agg(F.count(F.lit(1)).alias("n"), F.sum(F.size("_cells")).alias("copies")).first()
    turns = max(1, math.ceil((size["copies"] or 0) / (COPIES_AT_ONCE * (size["n"] + rows))))
    found = []
    for turn in range(turns):
        if turns > 1:
            free_shuffles(queries.sparkSession)
        own = queries.where(F.pmod(F.xxhash64(F.lit("turn"), "_qid"), F.lit(turns)) == turn)
        sent = own.withColumn("_cell", F.explode("_cells")).drop("_cells")
        found.append(materialize(_cell_pairs(sent, train, opts).applyInPandas(task, schema)))
    return union_all(found)


def _celled_topk(vectors: DataFrame, train: DataFrame, rows: int, d: int, n_payload: int, k: int, dtype: str, mode: str, packing: Packing | None, opts: BlockOptions) -> DataFrame:
    cells = _fit_cells(train, d, packing, rows, opts)
    task, schema = nearest_of_block(k, n_payload, d, mode, packing), _found_schema(train, n_payload, mode)
    known = materialize(_counted(train).withColumn("_cell", _cell_of(cells, train_names, d, packing)))
    queries = materialize(vectors.withColumn("_cell", _cell_of(cells, query_names, d, packing)))
    at_home = materialize(_cell_pairs(queries, known, opts).applyInPandas(task, schema))

    # A cell may be searched in parts, so only the k nearest of all of them set the limit.
    reach = _merged(at_home, n_payload, k, dtype).where(F.col("_rank") == k).select("_qid", F.col("_dist").cast("double").alias(LIMIT))
    limited = queries.join(reach, "_qid", "left").withColumn(LIMIT, F.coalesce(LIMIT, F.lit(math.inf)))
    others = F.array_except(_cells_within(cells, d, packing, F.col(LIMIT)), F.array("_cell"))
    elsewhere = _visit_cells(materialize(limited.withColumn("_cells", others)), known, rows, task, schema, opts)
    return _merged(at_home.unionByName(elsewhere), n_payload, k, dtype)


def _blocked_topk(
    vectors: DataFrame, train: DataFrame, d: int, n_payload: int, k: int, dtype: str, opts: BlockOptions
) -> DataFrame | None:
    q_sizes = vectors.agg(F.count(F.lit(1)).alias("n"), F.max(_largest_abs(query_names(d))).alias("abs")).first()
    t_sizes = train.agg(F.count(F.lit(1)).alias("n"), F.max(_largest_abs(train_names(d))).alias("abs")).first()
    if not q_sizes["n"] or not t_sizes["n"]:
        return None
    mode = _mode(dtype, d, q_sizes["abs"], t_sizes["abs"])
    packing = _packing(mode, d, q_sizes["abs"], t_sizes["abs"])
    # A query with a missing entry has no neighbours.
    vectors, train = _packed(vectors.dropna(subset=query_names(d)), query_names, packing), _packed(train, train_names, packing)
    if t_sizes["n"] > opts.max_block_rows:
        return _celled_topk(vectors, train, t_sizes["n"], d, n_payload, k, dtype, mode, packing, opts)
    blocks = _block_counts(q_sizes["n"], t_sizes["n"], vectors.sparkSession.sparkContext.defaultParallelism, opts)
    local = _block_pairs(vectors, _counted(train), blocks, opts).applyInPandas(nearest_of_block(k, n_payload, d, mode, packing), _found_schema(train, n_payload, mode))
    return _merged(local, n_payload, k, dtype)


def _counted(train: DataFrame) -> DataFrame:
    return train.groupBy(*train.columns).agg(F.count(F.lit(1)).alias("_copies"))


def _found_schema(train: DataFrame, n_payload: int, mode: str) -> StructType:
    payload = [StructField(f.name, f.dataType, True) for f in train.schema.fields if f.name in payload_names(n_payload)]
    distance = StructField("_dist", DoubleType() if mode == "float" else LongType(), True)
    return StructType([StructField("_qid", LongType(), False), *payload, distance])


def _merged(local: DataFrame, n_payload: int, k: int, dtype: str) -> DataFrame:
    """The k nearest of what all blocks found."""
    local = local.withColumn("_dist", F.col("_dist").cast(dtype))
    return local.withColumn("_rank", F.row_number().over(_rank_window(n_payload))).where(F.col("_rank") <= k)


def _bucket_values(spark: SparkSession, buckets: int) -> list[int]:
    """A value for each bucket, so that numbering blocks by them puts one block into each."""
    bucket = F.pmod(F.hash(F.col("id").cast("int")), F.lit(buckets))
    return [r["value"] for r in spark.range(32 * buckets).groupBy(bucket).agg(F.min("id").alias("value")).collect()]


@contextmanager
def stored_training(
    train: DataFrame, feature_cols: Sequence[str], payload: Sequence[str], options: BlockOptions | None = None
) -> Iterator[StoredTraining]:
    """Store training rows in blocks that any number of searches share while the context is open.

    ``payload`` are the columns that order ties, the label included.  Pass the
    result as ``train`` to a search with the same columns.
    """
    spark, opts = train.sparkSession, (options or BlockOptions()).for_length(len(feature_cols))
    t = _train_side(train, feature_cols, payload, None)
    size = t.agg(F.count(F.lit(1)).alias("n"), F.max(_largest_abs(train_names(len(feature_cols)))).alias("abs")).first()
    spread = min(spark.sparkContext.defaultParallelism, math.ceil(size["n"] / opts.min_block_rows))
    buckets = max(1, spread, math.ceil(size["n"] / opts.max_block_rows))
    blocks = _bucket_values(spark, buckets)
    number = F.pmod(F.xxhash64(*t.columns), F.lit(len(blocks))).cast("int")
    rows = _counted(t).withColumn("_tb", F.get(F.lit(blocks), number).cast("int")).repartition(buckets, "_tb")
    table = f"training_blocks_{uuid.uuid4().hex}"
    rows.write.bucketBy(buckets, "_tb").option("path", work_path(spark, table)).saveAsTable(table)
    try:
        yield StoredTraining(spark.table(table), blocks, size["abs"], list(feature_cols), list(payload))
    finally:
        spark.sql(f"DROP TABLE {table}")


def _stored_topk(vectors: DataFrame, stored: StoredTraining, k: int, dtype: str, opts: BlockOptions) -> DataFrame:
    """Every block meets all queries, in turns of at most about ``max_block_rows`` queries."""
    d, n_payload = len(stored.feature_cols), len(stored.payload)
    size = vectors.agg(F.count(F.lit(1)).alias("n"), F.max(_largest_abs(query_names(d))).alias("abs")).first()
    mode = _mode(dtype, d, size["abs"], stored.largest)
    turns = max(1, math.ceil(size["n"] / opts.max_block_rows))
    task, schema = nearest_of_block(k, n_payload, d, mode), _found_schema(stored.rows, n_payload, mode)
    sent = vectors.select("*", F.explode(F.lit(stored.blocks).cast("array<int>")).alias("_tb"))
    found = [
        sent.where(F.pmod(F.xxhash64("_qid"), F.lit(turns)) == turn).groupBy("_tb").cogroup(stored.rows.groupBy("_tb")).applyInPandas(task, schema)
        for turn in range(turns)
    ]
    return _merged(reduce(DataFrame.union, found), n_payload, k, dtype)


def _topk(
    queries: DataFrame,
    train: DataFrame | StoredTraining,
    feature_cols: Sequence[str],
    payload: Sequence[str],
    k: int,
    dtype: str,
    strategy: str,
    opts: BlockOptions | None,
    apart_col: str | None = None,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    if k < 1:
        raise ValueError("k must be at least 1")
    if strategy not in ("blocked", "cross"):
        raise ValueError(f"unknown strategy {strategy!r}")
    storage_root(queries.sparkSession)
    d = len(feature_cols)
    opts = (opts or BlockOptions()).for_length(d)
    renamed, vectors = _distinct_queries(queries, feature_cols, apart_col)
    if isinstance(train, StoredTraining):
        if (train.feature_cols, train.payload, apart_col, strategy) != (list(feature_cols), list(payload), None, "blocked"):
            raise ValueError("a search of stored training rows must use the columns they were stored with, and keeps none apart")
        return renamed, vectors, _stored_topk(vectors, train, k, dtype, opts)
    t = _train_side(train, feature_cols, payload, apart_col)
    top = _blocked_topk(vectors, t, d, len(payload), k, dtype, opts) if strategy == "blocked" else None
    return renamed, vectors, _cross_topk(vectors, t, d, len(payload), k, dtype) if top is None else top


def _per_row(renamed: DataFrame, vectors: DataFrame, found: DataFrame, d: int) -> DataFrame:
    """Each query row with what was found for its vector."""
    if GROUP not in vectors.columns:
        return renamed.join(vectors, query_names(d)).join(found, "_qid").drop("_qid")
    same = [renamed[c] == vectors[c] for c in query_names(d)] + [renamed[GROUP].eqNullSafe(vectors[GROUP])]
    return renamed.join(vectors, same).select(*[renamed[c] for c in renamed.columns if c != GROUP], "_qid").join(found, "_qid").drop("_qid")


def _restore(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    d = len(feature_cols)
    return df.select(
        *[F.col(q).alias(f) if q in df.columns else F.col(q) for q, f in zip(query_names(d), feature_cols)],
        *[c for c in df.columns if c not in query_names(d)],
    )


def nearest_neighbors(
    queries: DataFrame,
    train: DataFrame | StoredTraining,
    feature_cols: Sequence[str],
    train_cols: Sequence[str],
    k: int = 3,
    prefix: str = "neighbor_",
    distance_col: str = "squared_distance",
    rank_col: str = "rank",
    dtype: str = "bigint",
    strategy: str = "blocked",
    options: BlockOptions | None = None,
    apart_col: str | None = None,
) -> DataFrame:
    """The k nearest training rows of every query row.

    Output: every query column, ``rank_col`` (1..k), ``train_cols`` renamed
    with ``prefix`` and the squared distance.  Neighbours are ordered by
    distance, then by ``train_cols`` in the given order.  Each query row,
    repeated or not, gets its own list.
    """
    payload = list(train_cols)
    renamed, vectors, top = _topk(queries, train, feature_cols, payload, k, dtype, strategy, options, apart_col)
    lists = top.select(
        "_qid",
        F.col("_rank").cast("int").alias(rank_col),
        *[F.col(p).alias(f"{prefix}{c}") for p, c in zip(payload_names(len(payload)), payload)],
        F.col("_dist").alias(distance_col),
    )
    d = len(feature_cols)
    out = _per_row(renamed, vectors, lists, d)
    return _restore(out, feature_cols).select(*queries.columns, *[c for c in lists.columns if c != "_qid"])


def _votes_by_vector(top: DataFrame, label_pos: int) -> DataFrame:
    label = F.col(f"_p{label_pos}")
    return top.groupBy("_qid", label.alias("_label")).agg(
        F.count(F.lit(1)).alias("_votes"), F.min("_dist").alias("_near")
    )


def neighbor_votes(
    queries: DataFrame,
    train: DataFrame | StoredTraining,
    feature_cols: Sequence[str],
    label_col: str,
    tie_cols: Sequence[str],
    k: int = 3,
    votes_col: str = "votes",
    dtype: str = "bigint",
    strategy: str = "blocked",
    options: BlockOptions | None = None,
    apart_col: str | None = None,
) -> DataFrame:
    """Per query row and label among its k nearest neighbours: the vote count.

    Neighbour ties are broken by ``tie_cols`` in order (the label column
    may be among them).
    """
    payload = list(tie_cols) if label_col in tie_cols else [*tie_cols, label_col]
    renamed, vectors, top = _topk(queries, train, feature_cols, payload, k, dtype, strategy, options, apart_col)
    votes = _votes_by_vector(top, payload.index(label_col)).select(
        "_qid", F.col("_label").alias(label_col), F.col("_votes").alias(votes_col)
    )
    d = len(feature_cols)
    out = _per_row(renamed, vectors, votes, d)
    return _restore(out, feature_cols).select(*queries.columns, label_col, votes_col)


def knn_classify(
    queries: DataFrame,
    train: DataFrame | StoredTraining,
    feature_cols: Sequence[str],
    label_col: str,
    tie_cols: Sequence[str],
    k: int = 3,
    prediction_col: str = "prediction",
    nearest_col: str | None = None,
    dtype: str = "bigint",
    strategy: str = "blocked",
    options: BlockOptions | None = None,
    apart_col: str | None = None,
) -> DataFrame:
    """Every query row with the majority label of its k nearest training rows.

    A tied vote goes to the smallest label.  With ``nearest_col`` the
    smallest distance to any training row is added.
    """
    payload = list(tie_cols) if label_col in tie_cols else [*tie_cols, label_col]
    renamed, vectors, top = _topk(queries, train, feature_cols, payload, k, dtype, strategy, options, apart_col)
    votes = _votes_by_vector(top, payload.index(label_col))
    decided = votes.groupBy("_qid").agg(
        F.min_by("_label", F.struct((-F.col("_votes")).alias("v"), F.col("_label").alias("l"))).alias(
            prediction_col
        ),
        F.min("_near").alias("_nearest"),
    )
    d = len(feature_cols)
    out = _per_row(renamed, vectors, decided, d)
    out = _restore(out, feature_cols)
    cols = [*queries.columns, prediction_col]
    if nearest_col:
        out = out.withColumnRenamed("_nearest", nearest_col)
        cols.append(nearest_col)
    return out.select(*cols)


def cross_pair_distances(
    queries: DataFrame,
    train: DataFrame,
    feature_cols: Sequence[str],
    dtype: str = "bigint",
) -> DataFrame:
    """Every (query row, training row) pair with its squared distance.

    The output has |queries| x |train| rows by definition; use it only where
    all pairs are the wanted result.  Query columns keep their names,
    training columns keep theirs, so clashing names must be renamed by the
    caller first.
    """
    d = len(feature_cols)
    q = queries.select(*[F.col(c) for c in queries.columns if c not in feature_cols],
                       *[F.col(f).alias(n) for f, n in zip(feature_cols, query_names(d))])
    t = train.select(*[F.col(c) for c in train.columns if c not in feature_cols],
                     *[F.col(f).alias(n) for f, n in zip(feature_cols, train_names(d))])
    pairs = q.crossJoin(t)
    return pairs.select(
        *[c for c in pairs.columns if c not in query_names(d) and c not in train_names(d)],
        squared_distance(query_names(d), train_names(d), dtype).alias("squared_distance"),
    )


def pairs_within(
    left: DataFrame,
    right: DataFrame,
    feature_cols: Sequence[str],
    limit: float,
    keep_cols: Sequence[str],
    apart_col: str | None = None,
    prefixes: tuple[str, str] = ("left_", "right_"),
    distance_col: str = "squared_distance",
    options: BlockOptions | None = None,
) -> DataFrame:
    """Every pair of a left and a right row whose squared distance is at most ``limit``.

    Features are whole numbers.  The result has ``keep_cols`` of both rows,
    with a prefix each, and their distance.  Rows far apart are never paired:
    the same boxes that bound the neighbour search rule them out.  Repeated
    rows are compared once and returned once; count them beforehand if their
    number matters.
    """
    d = len(feature_cols)
    opts = (options or BlockOptions()).for_length(d)
    _, vectors = _distinct_queries(left.select(*{*keep_cols, *feature_cols, *([apart_col] if apart_col else [])}), feature_cols, apart_col)
    t = _train_side(right, feature_cols, keep_cols, apart_col).distinct()
    sizes = [df.agg(F.count(F.lit(1)), F.max(_largest_abs(cols(d)))).first() for df, cols in ((vectors, query_names), (t, train_names))]
    kept = [StructField(f"{prefixes[1]}{c}", right.schema[c].dataType, True) for c in keep_cols]
    schema = StructType([StructField("_qid", LongType(), False), *kept, StructField(distance_col, LongType(), True)])
    mode = _mode("bigint", d, *(s[1] for s in sizes))
    packing = _packing(mode, d, *(s[1] for s in sizes))
    task = pairs_of_block(limit, len(keep_cols), d, mode, schema.names, packing)
    queries, t = _packed(vectors.dropna(subset=query_names(d)), query_names, packing), _packed(t, train_names, packing)

    if sizes[1][0] > opts.max_block_rows:
        cells = _fit_cells(t, d, packing, sizes[1][0], opts)
        near = queries.withColumn("_cells", _cells_within(cells, d, packing, F.lit(limit)))
        known = materialize(t.withColumn("_cell", _cell_of(cells, train_names, d, packing)))
        found = _visit_cells(materialize(near), known, sizes[1][0], task, schema, opts)
    else:
        counts = _block_counts(max(sizes[0][0], 1), max(sizes[1][0], 1), left.sparkSession.sparkContext.defaultParallelism, opts)
        found = _block_pairs(queries, t, counts, opts).applyInPandas(task, schema)
    mine = left.select(*[F.col(c).alias(f"{prefixes[0]}{c}") for c in keep_cols], *[F.col(f).alias(q) for f, q in zip(feature_cols, query_names(d))], *_group(apart_col))
    return _per_row(mine.distinct(), vectors, found, d).drop(*query_names(d))
