"""Jobs over stored predictions of past scoring runs: truth, matrices, reports, comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclass.operators import metrics, profile
from tabclass.sources.tables import read_table
from tabclass.plans.common import KEY, LABEL, PREPARED_PLAYERS_SQL, prepared_players, sql_confusion

CLASSES = ("Defender", "Forward", "Midfielder")


def stored_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored predictions of past scoring runs, as stored."""
    return read_table(spark, data_dir, "player_predictions")


def attach_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored prediction with the class derived from its scored row's raw ratings."""
    preds = stored_predictions(spark, data_dir).select(
        "prediction_id", "run_id", *KEY, F.col(LABEL).alias("stored_label"), "prediction"
    )
    joined = metrics.attach_truth(preds, prepared_players(spark, data_dir), KEY, LABEL)
    return joined.select("prediction_id", "run_id", "truth_label", "stored_label", "prediction")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: counts by true and predicted class, zero cells included."""
    preds = stored_predictions(spark, data_dir)
    return metrics.confusion_matrix(preds, LABEL, "prediction", ["run_id"])


def confusion_matrix_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and true class: counts per predicted class as columns, plus the total."""
    preds = stored_predictions(spark, data_dir)
    return metrics.confusion_matrix_wide(preds, LABEL, "prediction", CLASSES, ["run_id"])


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: precision, recall, F1 and support per class plus the summary rows."""
    preds = stored_predictions(spark, data_dir)
    return metrics.classification_report(preds, LABEL, "prediction", ["run_id"])


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per training dataset and model: accuracy, weighted precision and weighted recall."""
    preds = stored_predictions(spark, data_dir)
    return metrics.compare_models(preds, LABEL, "prediction", ["dataset", "model_name"])


def ranked_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored predictions with their 1-based position in prediction_id order."""
    preds = stored_predictions(spark, data_dir).select(
        "prediction_id", "run_id", *KEY, LABEL, "prediction"
    )
    return profile.with_positions(preds, "prediction_id")



# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB) stating what each job returns.

ATTACH_TRUTH_SQL = f"""
SELECT p.prediction_id, p.run_id, t.label_position AS truth_label, p.label_position AS stored_label, p.prediction
FROM player_predictions p
JOIN (SELECT DISTINCT player_id, fifa_version, fifa_update, label_position FROM ({PREPARED_PLAYERS_SQL}) AS x) AS t
  USING (player_id, fifa_version, fifa_update)
"""

CONFUSION_MATRIX_SQL = sql_confusion("SELECT * FROM player_predictions", ["run_id"])

CONFUSION_MATRIX_WIDE_SQL = f"""
WITH long AS ({sql_confusion("SELECT * FROM player_predictions", ["run_id"], "n")})
SELECT run_id, label_position,
  {", ".join(f"CAST(sum(CASE WHEN prediction = '{c}' THEN n ELSE 0 END) AS BIGINT) AS {c}" for c in CLASSES)},
  CAST(sum(n) AS BIGINT) AS total
FROM long GROUP BY run_id, label_position
"""

_PER_CLASS_SQL = """
WITH counted AS (SELECT * FROM player_predictions WHERE prediction IS NOT NULL),
classes AS (SELECT DISTINCT {g}, c FROM (SELECT {g}, label_position AS c FROM counted
                                          UNION ALL SELECT {g}, prediction FROM counted) AS u),
per AS (
  SELECT k.{g0} AS g0, {gsel} k.c,
    count(*) FILTER (WHERE x.label_position = k.c AND x.prediction = k.c) AS tp,
    count(*) FILTER (WHERE x.prediction = k.c) AS predicted,
    count(*) FILTER (WHERE x.label_position = k.c) AS support
  FROM classes k JOIN counted x ON {gjoin}
  GROUP BY ALL),
scores AS (
  SELECT *, CASE WHEN predicted = 0 THEN 0.0 ELSE tp / predicted END AS precision,
    CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS recall,
    CASE WHEN predicted + support = 0 THEN 0.0 ELSE 2.0 * tp / (predicted + support) END AS f1_score
  FROM per)
"""

CLASSIFICATION_REPORT_SQL = _PER_CLASS_SQL.format(
    g="run_id", g0="run_id", gsel="", gjoin="k.run_id = x.run_id"
) + """,
tot AS (SELECT g0, sum(support) AS n, sum(tp) AS ok, avg(precision) AS mp, avg(recall) AS mr, avg(f1_score) AS mf,
        sum(precision * support) AS wp, sum(recall * support) AS wr, sum(f1_score * support) AS wf
        FROM scores GROUP BY g0)
SELECT g0 AS run_id, c AS "row", precision, recall, f1_score, CAST(support AS BIGINT) AS support FROM scores
UNION ALL SELECT g0, 'accuracy', ok / n, ok / n, ok / n, CAST(n AS BIGINT) FROM tot
UNION ALL SELECT g0, 'macro avg', mp, mr, mf, CAST(n AS BIGINT) FROM tot
UNION ALL SELECT g0, 'weighted avg', wp / n, wr / n, wf / n, CAST(n AS BIGINT) FROM tot
"""

MODEL_COMPARISON_SQL = _PER_CLASS_SQL.format(
    g="dataset, model_name", g0="dataset", gsel="k.model_name,",
    gjoin="k.dataset = x.dataset AND k.model_name = x.model_name",
) + """
SELECT g0 AS dataset, model_name, CAST(sum(support) AS BIGINT) AS rows,
  sum(tp) / sum(support) AS accuracy,
  sum(precision * support) / sum(support) AS weighted_precision,
  sum(recall * support) / sum(support) AS weighted_recall
FROM scores GROUP BY g0, model_name
"""

RANKED_PREDICTIONS_SQL = """
SELECT row_number() OVER (ORDER BY prediction_id) AS position, prediction_id, run_id, player_id, fifa_version,
       fifa_update, label_position, prediction
FROM player_predictions
"""
