"""Small summaries of a table: class counts, class lists, previews, examples, positions.

Each summary is an aggregate or a bounded top-n, so the full table is never
sorted into one task; windows only run over already-aggregated rows or over
at most n rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def class_counts(df: DataFrame, label_col: str, rows_col: str = "rows") -> DataFrame:
    """Rows per class plus a total row (label null, ``is_total`` true), which is there for an empty table too."""
    counts = df.groupBy(label_col).agg(F.count(F.lit(1)).alias(rows_col))
    total = counts.agg(F.coalesce(F.sum(rows_col), F.lit(0)).alias(rows_col))
    no_label = F.lit(None).cast(df.schema[label_col].dataType).alias(label_col)
    return counts.select(label_col, F.lit(False).alias("is_total"), rows_col).unionByName(
        total.select(no_label, F.lit(True).alias("is_total"), rows_col)
    )


def distinct_classes(df: DataFrame, label_col: str, position_col: str = "position") -> DataFrame:
    """Distinct non-null classes with their 1-based rank in ascending code-point order."""
    classes = df.where(F.col(label_col).isNotNull()).groupBy(label_col).agg(F.count(F.lit(1)).alias("_n"))
    return classes.select(
        F.row_number().over(Window.orderBy(label_col)).cast("int").alias(position_col), label_col
    )


def first_rows(df: DataFrame, order_cols: Sequence[str], n: int, position_col: str = "position") -> DataFrame:
    """The first ``n`` rows in ``order_cols`` order, numbered 1..n.

    Spark keeps a per-partition top-n before merging, so only n rows per
    partition ever move.
    """
    top = df.orderBy(*order_cols).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order_cols)).cast("int").alias(position_col), *df.columns
    )


def class_examples(df: DataFrame, label_col: str, order_cols: Sequence[str]) -> DataFrame:
    """Per class, the row that comes first in ``order_cols`` order.

    A grouped minimum of a struct whose fields lead with the order columns:
    partial aggregation keeps one candidate per class per partition.
    """
    rest = [c for c in df.columns if c not in order_cols]
    best = df.groupBy(label_col).agg(F.min(F.struct(*order_cols, *rest)).alias("_row"))
    return best.select(*[F.col(f"_row.{c}").alias(c) for c in df.columns])


def with_positions(df: DataFrame, order_col: str, position_col: str = "position") -> DataFrame:
    """Every row with its 1-based position in ascending ``order_col`` order (unique values).

    Rows are range-partitioned and sorted once; each row's position is its
    partition's offset (from a table of one count per partition) plus its
    index within the partition, so no task ever holds more than its own
    range.  The index comes from ``monotonically_increasing_id``, whose
    documented layout keeps the partition id in the upper 31 bits and the
    record number in the lower 33; the numbered rows are checkpointed so the
    positions stay fixed.
    """
    parts = max(1, df.sparkSession.sparkContext.defaultParallelism)
    ranged = (
        df.repartitionByRange(parts, order_col)
        .sortWithinPartitions(order_col)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_idx", F.monotonically_increasing_id() - F.shiftleft(F.col("_part").cast("bigint"), 33))
        .checkpoint()
    )
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    return ranged.join(F.broadcast(offsets), "_part").select(
        (F.col("_offset") + F.col("_idx") + 1).cast("bigint").alias(position_col), *df.columns
    )
