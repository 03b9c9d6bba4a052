"""Shared steps of the player jobs: reading, preparing and splitting rating rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabclass import presets
from tabclass.operators.prepare import FOOTBALL, prepare
from tabclass.operators.sampling import train_test, undersample, with_split
from tabclass.sources.tables import read_table
from tabclass.sources.workspace import materialize

KEY = list(presets.KEY_COLS)
FEATURES = list(presets.FEATURES)
LABEL = presets.LABEL_COL
PREPARED_COLS = [*KEY, *FEATURES, LABEL]

# Neighbour ties are broken by the training row's key, then its label.
NEIGHBOR_TIES = [*KEY, LABEL]


def raw_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw player_ratings table."""
    return read_table(spark, data_dir, "player_ratings")


def prepared_players(spark: SparkSession, data_dir: str, stored: bool = False) -> DataFrame:
    """Prepared rows: key, 27 integer features, position class.

    With ``stored`` the rows are computed once and kept as a reliable
    checkpoint, for jobs that read them several times.
    """
    parallel = spark.sparkContext.defaultParallelism
    prepared = prepare(raw_players(spark, data_dir), FOOTBALL, min_partitions=parallel)
    return materialize(prepared) if stored else prepared



def split_players(df: DataFrame) -> DataFrame:
    """Prepared rows with the seeded 67/33 ``split`` column keyed by the row key."""
    return with_split(df, KEY, presets.SPLIT_SALT, presets.TRAIN_PERCENT)


def train_test_players(df: DataFrame, by_player: bool = False) -> tuple[DataFrame, DataFrame]:
    """Train and test rows; with ``by_player`` all versions of a player share a side."""
    key = ["player_id"] if by_player else KEY
    return train_test(df, key, presets.SPLIT_SALT, presets.TRAIN_PERCENT)


def balanced_players(df: DataFrame, n: int = presets.BALANCE_ROWS) -> DataFrame:
    """Exactly min(n, class size) rows per class, chosen by h('bal', key) then features."""
    return undersample(df, LABEL, KEY, n=n, salt=presets.BALANCE_SALT, order_cols=FEATURES)



# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB dialect) for the shared steps, used by the tests to
# check the Spark jobs.  Tables are views under their own names.


def sql_rating(col: str) -> str:
    """A rating text parsed like ``functions.parsing.parse_int``, in DuckDB."""
    return (
        f"CASE WHEN regexp_full_match(trim({col}), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') "
        f"THEN CAST(trunc(CAST(trim({col}) AS DOUBLE)) AS INTEGER) END"
    )


def _sql_class(token: str) -> str:
    arms = " ".join(
        f"WHEN {token} IN ({', '.join(repr(c) for c in codes)}) THEN '{label}'"
        for label, codes in presets.POSITION_CLASSES.items()
    )
    return f"CASE {arms} ELSE '{presets.UNDEFINED_CLASS}' END"


def sql_hash(salt: str, key: str) -> str:
    """h(salt, key) in DuckDB: first 8 hex digits of MD5('salt:key') as an integer."""
    return f"CAST('0x' || substr(md5('{salt}:' || {key}), 1, 8) AS BIGINT)"


SQL_ROW_KEY = "CAST(player_id AS VARCHAR) || ':' || CAST(fifa_version AS VARCHAR) || ':' || CAST(fifa_update AS VARCHAR)"

# Parsed raw rows: key, first token, class, 27 parsed ratings (null if unusable).
PARSED_PLAYERS_SQL = (
    "SELECT player_id, fifa_version, fifa_update, ingested_at, "
    "split_part(player_positions, ',', 1) AS primary_position, "
    f"{_sql_class('split_part(player_positions, \',\', 1)')} AS label_position, "
    + ", ".join(f"{sql_rating(c)} AS {c}" for c in FEATURES)
    + " FROM player_ratings"
)

# The prepared table as a query: key, 27 int features, label.
PREPARED_PLAYERS_SQL = (
    f"SELECT player_id, fifa_version, fifa_update, {', '.join(FEATURES)}, label_position "
    f"FROM ({PARSED_PLAYERS_SQL}) AS parsed "
    "WHERE primary_position IS NOT NULL AND label_position <> 'Undefined' AND "
    + " AND ".join(f"{c} IS NOT NULL" for c in FEATURES)
)

# Prepared rows with their split.
SPLIT_PLAYERS_SQL = (
    f"SELECT *, CASE WHEN {sql_hash('24', SQL_ROW_KEY)} % 100 < 67 THEN 'train' ELSE 'test' END AS split "
    f"FROM ({PREPARED_PLAYERS_SQL}) AS prepared"
)


def sql_report(pairs: str) -> str:
    """Classification report over a query ``pairs`` with columns label_position, prediction."""
    return f"""
WITH pairs AS ({pairs}),
counted AS (SELECT label_position AS t, prediction AS p FROM pairs WHERE prediction IS NOT NULL),
classes AS (SELECT t AS c FROM counted UNION SELECT p FROM counted),
per AS (
  SELECT c,
    (SELECT count(*) FROM counted WHERE t = c AND p = c) AS tp,
    (SELECT count(*) FROM counted WHERE p = c) AS predicted,
    (SELECT count(*) FROM counted WHERE t = c) AS support
  FROM classes),
scores AS (
  SELECT c, support,
    CASE WHEN predicted = 0 THEN 0.0 ELSE tp / predicted END AS precision,
    CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS recall,
    CASE WHEN predicted + support = 0 THEN 0.0 ELSE 2.0 * tp / (predicted + support) END AS f1_score,
    tp
  FROM per),
n AS (SELECT count(*) AS n, sum(CASE WHEN t = p THEN 1 ELSE 0 END) AS ok FROM counted)
SELECT c AS "row", precision, recall, f1_score, CAST(support AS BIGINT) AS support FROM scores
UNION ALL SELECT 'accuracy', ok / n, ok / n, ok / n, CAST(n AS BIGINT) FROM n
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1_score), CAST((SELECT n FROM n) AS BIGINT) FROM scores
UNION ALL SELECT 'weighted avg', sum(precision * support) / (SELECT n FROM n), sum(recall * support) / (SELECT n FROM n),
  sum(f1_score * support) / (SELECT n FROM n), CAST((SELECT n FROM n) AS BIGINT) FROM scores
"""


def sql_confusion(pairs: str, group_cols=(), count_col: str = "rows") -> str:
    """Confusion counts with zero cells over a query with label_position and prediction."""
    g = list(group_cols)
    gsel = "".join(f"{c}, " for c in g)
    gjoin = " AND ".join(f"a.{c} = b.{c}" for c in g) or "TRUE"
    gcols_a = "".join(f"a.{c}, " for c in g)
    gcnt = " AND ".join(f"n.{c} = a.{c}" for c in g)
    cnt_join = (gcnt + " AND " if gcnt else "") + "n.t = a.c AND n.p = b.c"
    return f"""
WITH pairs AS ({pairs}),
counted AS (SELECT {gsel}label_position AS t, prediction AS p FROM pairs
            WHERE prediction IS NOT NULL AND label_position IS NOT NULL),
n AS (SELECT {gsel}t, p, count(*) AS n FROM counted GROUP BY ALL),
classes AS (SELECT DISTINCT {gsel}c FROM (SELECT {gsel}t AS c FROM counted UNION ALL SELECT {gsel}p FROM counted) AS u)
SELECT {gcols_a}a.c AS label_position, b.c AS prediction, CAST(coalesce(n.n, 0) AS BIGINT) AS {count_col}
FROM classes a JOIN classes b ON {gjoin}
LEFT JOIN n ON {cnt_join}
"""
