"""Readers for the input tables: Parquet tables, CSV shards and raw rating rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclass import presets


class MissingColumnsError(ValueError):
    """Raised when an input lacks columns a job needs."""


def require_columns(df: DataFrame, columns: Iterable[str], what: str = "input") -> None:
    """Fail unless every named column is present (matched by exact name)."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise MissingColumnsError(f"{what} lacks columns: {', '.join(missing)}")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A Parquet table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Concatenate tables by column name, keeping duplicates; fails on differing columns."""
    if not dfs:
        raise ValueError("nothing to unite")
    return reduce(lambda a, b: a.unionByName(b), dfs)


def read_csv_shards(
    spark: SparkSession, paths: str | Sequence[str], null_value: str | None = None, free_text: bool = False
) -> DataFrame:
    """Read headed CSV shards, or a folder of them, with every column as text.

    Columns are matched by header name: ``enforceSchema=False`` makes Spark
    check each file's header against the schema of the first one, so a shard
    with reordered or renamed columns fails instead of silently swapping
    values.  Quoted fields may hold commas, as position lists do.  Spaces
    are kept.  By default an empty field reads as null; with ``null_value``
    only that marker does, and a quoted empty field stays an empty text.

    ``free_text`` is for files whose quoted fields may hold line breaks,
    backslashes and doubled quotes.  Such a file can't be split, so one task
    reads it whole as a stream.  The whole header is checked, also for
    columns that aren't used.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    if not paths:
        raise ValueError("no CSV shards given")
    header = spark.read.option("header", True).csv(paths[0]).schema
    reader = spark.read
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    if free_text:
        reader = reader.option("multiLine", True).option("escape", '"').option("columnPruning", False)
    return (
        reader.option("header", True)
        .option("enforceSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .schema(header)
        .csv(paths)
    )


def select_raw_ratings(
    df: DataFrame,
    key_cols: Sequence[str] = presets.KEY_COLS,
    list_col: str = presets.POSITION_LIST_COL,
    ratings: Sequence[str] = presets.RAW_RATINGS,
) -> DataFrame:
    """Key, position list and named ratings as text, exactly as stored.

    Fails when any named column is missing.  Ratings are cast to string only
    when a source stored them with another type.
    """
    require_columns(df, [*key_cols, list_col, *ratings], "raw rating rows")
    cols = [F.col(c) for c in key_cols] + [F.col(list_col).cast("string").alias(list_col)]
    cols += [F.col(c).cast("string").alias(c) for c in ratings]
    return df.select(*cols)


def drop_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Remove columns; values of the remaining columns and all rows are kept."""
    return df.drop(*columns)
