"""Preparation jobs over raw player rating rows, and summaries of the prepared table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclass import presets
from tabclass.functions.parsing import first_token
from tabclass.operators import profile
from tabclass.operators.prepare import FOOTBALL, cast_features, class_label, prepare, rejected_rows, stage_counts
from tabclass.operators.upsert import merge_batch
from tabclass.sources.splits import write_table
from tabclass.sources.tables import drop_columns, read_csv_shards, require_columns, select_raw_ratings
from tabclass.sources.workspace import work_path
from tabclass.plans.common import (
    FEATURES,
    KEY,
    LABEL,
    PARSED_PLAYERS_SQL,
    PREPARED_COLS,
    PREPARED_PLAYERS_SQL,
    materialize,
    prepared_players,
    raw_players,
)


def prepare_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare raw rows, store the prepared table and return it as stored."""
    path = write_table(prepared_players(spark, data_dir), work_path(spark, "prepared_players", unique=True))
    return spark.read.parquet(path)


def prepare_players_from_csv(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Prepare the raw rows of headed CSV files or a folder of them, store the prepared table and return it as stored.

    Fails when the files' headers differ or lack a needed column, or when a
    key isn't a number.
    """
    raw = read_csv_shards(spark, paths, free_text=True)
    require_columns(raw, KEY, "raw rating rows")
    keyed = raw.withColumns({c: F.col(c).cast(kind) for c, kind in zip(KEY, ("long", "int", "int"), strict=True)})
    prepared = prepare(keyed, FOOTBALL, min_partitions=spark.sparkContext.defaultParallelism)
    path = write_table(prepared, work_path(spark, "prepared_players", unique=True))
    return spark.read.parquet(path)


def read_raw_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key, position list and the 43 named ratings as stored text; fails on a missing column."""
    return select_raw_ratings(raw_players(spark, data_dir))


def drop_unused_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows without the goalkeeping and non-discriminative ratings."""
    return drop_columns(raw_players(spark, data_dir), presets.UNUSED_RATINGS)


def primary_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw row's first listed position, untrimmed and case-sensitive."""
    raw = raw_players(spark, data_dir)
    return raw.select(*KEY, first_token(presets.POSITION_LIST_COL).alias("primary_position"))


def exclude_goalkeepers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows whose first position is present and is not GK."""
    raw = raw_players(spark, data_dir)
    token = first_token(presets.POSITION_LIST_COL)
    return raw.where(token.isNotNull() & (token != F.lit(presets.GOALKEEPER_CODE))).select(
        *KEY, presets.POSITION_LIST_COL, token.alias("primary_position")
    )


def position_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw row's first position and its class (Undefined when unmapped)."""
    raw = raw_players(spark, data_dir)
    return raw.select(
        *KEY, first_token(presets.POSITION_LIST_COL).alias("primary_position"), class_label(FOOTBALL).alias(LABEL)
    )


def cast_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 27 feature ratings parsed to int, null for unusable text; no row removed."""
    parallel = spark.sparkContext.defaultParallelism
    return cast_features(raw_players(spark, data_dir), FEATURES, keep=KEY, min_partitions=parallel)


def rejected_player_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows preparation removes with the first failing reason, stored as a quarantine table."""
    parallel = spark.sparkContext.defaultParallelism
    rejected = rejected_rows(raw_players(spark, data_dir), FOOTBALL, extra_cols=["ingested_at"], min_partitions=parallel)
    path = write_table(rejected, work_path(spark, "rejected_player_rows", unique=True))
    return spark.read.parquet(path).select(*KEY, "ingested_at", "reason", "bad_columns")


def cleaning_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows surviving each cleaning stage, counted in one pass."""
    parallel = spark.sparkContext.defaultParallelism
    return stage_counts(raw_players(spark, data_dir), FOOTBALL, min_partitions=parallel)


def filter_class(spark: SparkSession, data_dir: str, label: str = "Forward") -> DataFrame:
    """Prepared rows of one class (exact, case-sensitive match)."""
    return prepared_players(spark, data_dir).where(F.col(LABEL) == F.lit(label))


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared rows per class plus a total row."""
    return profile.class_counts(prepared_players(spark, data_dir), LABEL)


def distinct_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes present in the prepared table with their sorted position."""
    return profile.distinct_classes(prepared_players(spark, data_dir), LABEL)


def preview_prepared_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten prepared rows in key order, numbered."""
    return profile.first_rows(prepared_players(spark, data_dir), PREPARED_COLS, 10)


def class_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """One prepared row per class: the first in key order."""
    return profile.class_examples(prepared_players(spark, data_dir), LABEL, PREPARED_COLS)


def feature_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each prepared row's 27 features packed into one ordered int array."""
    prepared = prepared_players(spark, data_dir)
    return prepared.select(*KEY, F.array(*FEATURES).alias("features"), LABEL)


def row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared rows stored with a unique 64-bit id, returned as stored.

    The id is assigned once while writing; every later read of the stored
    table sees the same ids.
    """
    with_ids = prepared_players(spark, data_dir).withColumn("row_id", F.monotonically_increasing_id())
    path = write_table(with_ids, work_path(spark, "prepared_with_ids", unique=True))
    return spark.read.parquet(path)


def upsert_prepared_players(spark: SparkSession, data_dir: str, batches: int = 3) -> DataFrame:
    """Merge raw rows into a prepared table keyed by player, version and update.

    Raw rows arrive in ``batches`` landing-time slices (split at quantiles of
    ingested_at); each slice is prepared and merged so the latest landing of
    a key wins, ties to the smallest features then label.  Rows that fail
    preparation never replace anything.  The table is partitioned by game
    version and update, so a slice rewrites only the updates it lands in.  Returns the
    current table after the last slice.
    """
    raw = raw_players(spark, data_dir)
    parallel = spark.sparkContext.defaultParallelism
    prepared = materialize(prepare(raw, FOOTBALL, extra_cols=["ingested_at"], min_partitions=parallel))
    micros = F.unix_micros(F.col("ingested_at"))
    probs = [i / batches for i in range(1, batches)]
    cuts = raw.select(micros.cast("double").alias("t")).approxQuantile("t", probs, 0.001) if probs else []
    path = work_path(spark, "prepared_players_keyed", unique=True)
    parts = ["fifa_version", "fifa_update"]
    lower = None
    for upper in [*cuts, None]:
        cond = F.lit(True)
        if lower is not None:
            cond = cond & (micros > F.lit(lower))
        if upper is not None:
            cond = cond & (micros <= F.lit(upper))
        merge_batch(spark, path, prepared.where(cond), KEY, "ingested_at", [*FEATURES, LABEL], parts)
        lower = upper
    stored = spark.read.schema(prepared.schema).parquet(path)
    return stored.select(*KEY, "ingested_at", *FEATURES, LABEL)


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB) stating what each job returns.

_RAW_RATINGS = ", ".join(presets.RAW_RATINGS)
_FEATS = ", ".join(FEATURES)

READ_RAW_PLAYERS_SQL = (
    f"SELECT player_id, fifa_version, fifa_update, player_positions, {_RAW_RATINGS} FROM player_ratings"
)

DROP_UNUSED_RATINGS_SQL = (
    f"SELECT * EXCLUDE ({', '.join(presets.GOALKEEPING + presets.NON_DISCRIMINATIVE)}) FROM player_ratings"
)

PRIMARY_POSITION_SQL = (
    "SELECT player_id, fifa_version, fifa_update, split_part(player_positions, ',', 1) AS primary_position "
    "FROM player_ratings"
)

EXCLUDE_GOALKEEPERS_SQL = (
    "SELECT player_id, fifa_version, fifa_update, player_positions, "
    "split_part(player_positions, ',', 1) AS primary_position FROM player_ratings "
    "WHERE player_positions IS NOT NULL AND split_part(player_positions, ',', 1) <> 'GK'"
)

POSITION_CLASS_SQL = (
    "SELECT player_id, fifa_version, fifa_update, primary_position, label_position "
    f"FROM ({PARSED_PLAYERS_SQL}) AS parsed"
)

CAST_RATINGS_SQL = f"SELECT player_id, fifa_version, fifa_update, {_FEATS} FROM ({PARSED_PLAYERS_SQL}) AS parsed"

PREPARE_PLAYERS_SQL = PREPARED_PLAYERS_SQL

_BAD_LIST = "list_filter([" + ", ".join(f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in FEATURES) + "], lambda x: x IS NOT NULL)"

REJECTED_PLAYER_ROWS_SQL = f"""
SELECT player_id, fifa_version, fifa_update, ingested_at, reason,
       CASE WHEN reason = 'bad_rating' THEN {_BAD_LIST} ELSE CAST([] AS VARCHAR[]) END AS bad_columns
FROM (
  SELECT *, CASE
      WHEN primary_position IS NULL THEN 'no_position'
      WHEN primary_position = 'GK' THEN 'goalkeeper'
      WHEN label_position = 'Undefined' THEN 'unmapped_position'
      WHEN {' OR '.join(f'{c} IS NULL' for c in FEATURES)} THEN 'bad_rating'
    END AS reason
  FROM ({PARSED_PLAYERS_SQL}) AS parsed) AS r
WHERE reason IS NOT NULL
"""

CLEANING_STAGE_COUNTS_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS raw_rows,
  CAST(count(*) FILTER (WHERE primary_position IS NOT NULL AND primary_position <> 'GK') AS BIGINT) AS positioned_rows,
  CAST(count(*) FILTER (WHERE label_position <> 'Undefined') AS BIGINT) AS mapped_rows,
  CAST(count(*) FILTER (WHERE label_position <> 'Undefined' AND {' AND '.join(f'{c} IS NOT NULL' for c in FEATURES)})
       AS BIGINT) AS prepared_rows
FROM ({PARSED_PLAYERS_SQL}) AS parsed
"""

FILTER_CLASS_SQL = f"SELECT * FROM ({PREPARED_PLAYERS_SQL}) AS p WHERE label_position = 'Forward'"

CLASS_COUNTS_SQL = f"""
SELECT label_position, false AS is_total, CAST(count(*) AS BIGINT) AS rows
FROM ({PREPARED_PLAYERS_SQL}) AS p GROUP BY label_position
UNION ALL
SELECT NULL, true, CAST(count(*) AS BIGINT) FROM ({PREPARED_PLAYERS_SQL}) AS p
"""

DISTINCT_CLASSES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY label_position) AS INTEGER) AS position, label_position
FROM (SELECT DISTINCT label_position FROM ({PREPARED_PLAYERS_SQL}) AS p) AS d
"""

_ORDER_ALL = f"player_id, fifa_version, fifa_update, {_FEATS}, label_position"

PREVIEW_PREPARED_ROWS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {_ORDER_ALL}) AS INTEGER) AS position, *
FROM (SELECT * FROM ({PREPARED_PLAYERS_SQL}) AS p ORDER BY {_ORDER_ALL} LIMIT 10) AS top
"""

CLASS_EXAMPLES_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY label_position ORDER BY {_ORDER_ALL}) AS rn
  FROM ({PREPARED_PLAYERS_SQL}) AS p) AS r
WHERE rn = 1
"""

FEATURE_ARRAYS_SQL = (
    f"SELECT player_id, fifa_version, fifa_update, [{_FEATS}] AS features, label_position "
    f"FROM ({PREPARED_PLAYERS_SQL}) AS p"
)

UPSERT_PREPARED_PLAYERS_SQL = f"""
SELECT player_id, fifa_version, fifa_update, ingested_at, {_FEATS}, label_position FROM (
  SELECT *, row_number() OVER (
    PARTITION BY player_id, fifa_version, fifa_update
    ORDER BY ingested_at DESC, {_FEATS}, label_position) AS rn
  FROM ({PARSED_PLAYERS_SQL}) AS parsed
  WHERE primary_position IS NOT NULL AND label_position <> 'Undefined'
    AND {' AND '.join(f'{c} IS NOT NULL' for c in FEATURES)}) AS r
WHERE rn = 1
"""
