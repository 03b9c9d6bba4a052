"""Sampling, balancing and splitting jobs over prepared player rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclass import presets
from tabclass.operators.models import label_index as index_labels
from tabclass.operators.sampling import bernoulli_sample as keyed_sample
from tabclass.operators.sampling import undersample_approximate as approximate_balance
from tabclass.operators.sampling import with_split
from tabclass.sources.splits import read_splits, write_splits
from tabclass.sources.splits import write_table
from tabclass.sources.workspace import work_path
from tabclass.plans.common import (
    PREPARED_PLAYERS_SQL,
    SPLIT_PLAYERS_SQL,
    SQL_ROW_KEY,
    sql_hash,
    FEATURES,
    KEY,
    LABEL,
    balanced_players,
    prepared_players,
    split_players,
    train_test_players,
)


def bernoulli_sample(spark: SparkSession, data_dir: str, fraction: float = 0.1) -> DataFrame:
    """About a tenth of the prepared rows, chosen by h('sample', key)."""
    return keyed_sample(prepared_players(spark, data_dir), KEY, fraction, salt="sample")


def undersample_players(spark: SparkSession, data_dir: str, n: int = presets.BALANCE_ROWS) -> DataFrame:
    """Every class cut to exactly min(n, class size) rows, reproducibly."""
    return balanced_players(prepared_players(spark, data_dir, stored=True), n)


def undersample_approximate(
    spark: SparkSession, data_dir: str, n: int = presets.BALANCE_ROWS, seed: int = 24
) -> DataFrame:
    """Every class cut to about n rows by independent per-row draws."""
    return approximate_balance(prepared_players(spark, data_dir, stored=True), LABEL, n, seed)


def splits_path(spark: SparkSession, data_dir: str) -> str:
    """The stored train/test folder of ``data_dir`` in the current session."""
    return work_path(spark, "player_splits", source=data_dir)


def store_splits(spark: SparkSession, data_dir: str, path: str | None = None) -> str:
    """Write prepared rows with their split to one folder partitioned by split."""
    target = path or splits_path(spark, data_dir)
    return write_splits(split_players(prepared_players(spark, data_dir)), target)


def write_train_test_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split 67/33 with seed 24, store partitioned by split, return the stored rows."""
    path = store_splits(spark, data_dir)
    stored = read_splits(spark, path)
    return stored.select(*KEY, *FEATURES, LABEL, "split")


def split_sizes(spark: SparkSession, path: str, splits=("train", "test")) -> DataFrame:
    """Rows per split and class of a stored split folder, reading one split partition at a time."""
    parts = [
        read_splits(spark, path, s).groupBy(LABEL).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(s).alias("split"), LABEL, F.col("rows").cast("bigint").alias("rows")
        )
        for s in splits
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the splits, read them back and count rows per split and class."""
    own = work_path(spark, "split_sizes", source=data_dir)
    return split_sizes(spark, store_splits(spark, data_dir, own))


def entity_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split 67/33 by player, so all versions of a player share a side."""
    prepared = prepared_players(spark, data_dir)
    return with_split(prepared, ["player_id"], presets.SPLIT_SALT, presets.TRAIN_PERCENT)


def test_features_path(spark: SparkSession, data_dir: str) -> str:
    """Where ``test_split_labels`` stores the unlabelled test rows of ``data_dir``."""
    return work_path(spark, "test_features", source=data_dir)


def test_split_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows' true labels by key; their unlabelled features are stored alongside.

    The feature rows (key and 27 features, no label) replace the folder at
    ``test_features_path``; the two tables meet only through the key.
    """
    _, test = train_test_players(prepared_players(spark, data_dir, stored=True))
    write_table(test.select(*KEY, *FEATURES), test_features_path(spark, data_dir), mode="overwrite")
    return test.select(*KEY, LABEL)


def label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training classes numbered by descending frequency, ties by label."""
    train, _ = train_test_players(prepared_players(spark, data_dir))
    return index_labels(train, LABEL)


def split_leakage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class: test rows, those whose player is also in train, those whose exact ratings are."""
    train, test = train_test_players(prepared_players(spark, data_dir, stored=True))
    players = train.select("player_id").distinct().withColumn("_same_player", F.lit(True))
    ratings = train.select(*FEATURES).distinct().withColumn("_same_ratings", F.lit(True))
    flagged = test.join(players, "player_id", "left").join(ratings, FEATURES, "left")
    return flagged.groupBy(LABEL).agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.count_if(F.col("_same_player").isNotNull()).alias("same_player"),
        F.count_if(F.col("_same_ratings").isNotNull()).alias("same_ratings"),
    )


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB) stating what each job returns.

_FEATS = ", ".join(FEATURES)

BERNOULLI_SAMPLE_SQL = (
    f"SELECT * FROM ({PREPARED_PLAYERS_SQL}) AS p "
    f"WHERE {sql_hash('sample', SQL_ROW_KEY)} < 0.1 * 4294967296"
)


def _balanced_sql(n: int) -> str:
    return f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY label_position ORDER BY {sql_hash('bal', SQL_ROW_KEY)}, {_FEATS}) AS rn
  FROM ({PREPARED_PLAYERS_SQL}) AS p) AS r
WHERE rn <= {n}
"""


UNDERSAMPLE_PLAYERS_SQL = _balanced_sql(presets.BALANCE_ROWS)

WRITE_TRAIN_TEST_SPLITS_SQL = SPLIT_PLAYERS_SQL

LOAD_SPLIT_SIZES_SQL = (
    f"SELECT split, label_position, CAST(count(*) AS BIGINT) AS rows FROM ({SPLIT_PLAYERS_SQL}) AS s "
    "GROUP BY split, label_position"
)

_PLAYER_KEY = "CAST(player_id AS VARCHAR)"

ENTITY_TRAIN_TEST_SPLIT_SQL = (
    f"SELECT *, CASE WHEN {sql_hash('24', _PLAYER_KEY)} % 100 < 67 THEN 'train' ELSE 'test' END AS split "
    f"FROM ({PREPARED_PLAYERS_SQL}) AS p"
)

TEST_SPLIT_LABELS_SQL = (
    f"SELECT player_id, fifa_version, fifa_update, label_position FROM ({SPLIT_PLAYERS_SQL}) AS s "
    "WHERE split = 'test'"
)

LABEL_INDEX_SQL = f"""
SELECT label_position, train_rows,
       CAST(row_number() OVER (ORDER BY train_rows DESC, label_position) - 1 AS DOUBLE) AS label_index
FROM (SELECT label_position, CAST(count(*) AS BIGINT) AS train_rows
      FROM ({SPLIT_PLAYERS_SQL}) AS s WHERE split = 'train' GROUP BY label_position) AS c
"""

SPLIT_LEAKAGE_CHECK_SQL = f"""
WITH s AS ({SPLIT_PLAYERS_SQL}),
train AS (SELECT * FROM s WHERE split = 'train'),
test AS (SELECT * FROM s WHERE split = 'test'),
players AS (SELECT DISTINCT player_id, true AS same_p FROM train),
ratings AS (SELECT DISTINCT {_FEATS}, true AS same_r FROM train)
SELECT label_position, CAST(count(*) AS BIGINT) AS test_rows,
  CAST(count(same_p) AS BIGINT) AS same_player,
  CAST(count(same_r) AS BIGINT) AS same_ratings
FROM test LEFT JOIN players USING (player_id) LEFT JOIN ratings USING ({_FEATS})
GROUP BY label_position
"""
