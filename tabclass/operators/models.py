"""Models on Spark ML: label indexing, training, prediction, importances, stumps.

Labels are indexed on the training rows by descending frequency (ties in
alphabetical order), predictions are decoded back to class names, and the
training rows are laid out by a hash of their key and sorted before fitting,
so a rerun on the same stored input gives the same model on any cluster.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark import StorageLevel, keyword_only
from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasLabelCol, HasPredictionCol
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabclass.operators.neighbors import knn_classify
from tabclass.sources.workspace import materialize

LABEL_INDEX = "_label_index"
FEATURE_VECTOR = "_features"

# Number of the largest label set the models accept; labels travel to the
# driver as model metadata.
MAX_CLASSES = 10_000

# Partitions of the rows a model is trained on.
LAYOUT_PARTITIONS = 32

ESTIMATORS = {"decision_tree": DecisionTreeClassifier, "random_forest": RandomForestClassifier}


@dataclass
class TrainedModel:
    """A fitted pipeline and the class names of its label indices."""

    pipeline: PipelineModel
    labels: list[str]
    feature_cols: list[str]

    @property
    def classifier(self):
        return self.pipeline.stages[-1]


def label_index(train: DataFrame, label_col: str, rows_col: str = "train_rows") -> DataFrame:
    """Classes of the training rows numbered by descending frequency, ties by label."""
    counts = train.where(F.col(label_col).isNotNull()).groupBy(label_col).agg(F.count(F.lit(1)).alias(rows_col))
    order = Window.orderBy(F.col(rows_col).desc(), F.col(label_col))
    return counts.select(
        label_col,
        F.col(rows_col).cast("bigint").alias(rows_col),
        (F.row_number().over(order) - 1).cast("double").alias("label_index"),
    )


def stable_layout(df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str], partitions: int) -> DataFrame:
    """Rows hash-partitioned by key into a fixed number of partitions and sorted.

    Random forests draw bootstrap samples per partition, so a layout that
    depends only on the data makes training repeatable.
    """
    return df.repartition(partitions, *key_cols).sortWithinPartitions(*key_cols, *order_cols)


def fit_classifiers(
    train: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    candidates: Sequence[tuple[str, Mapping[str, object]]],
    key_cols: Sequence[str] = (),
    partitions: int = LAYOUT_PARTITIONS,
) -> list[TrainedModel]:
    """Fit a model for each (kind, settings) of ``candidates`` on the same stored layout of ``train``.

    A kind is 'decision_tree' or 'random_forest'.  With ``key_cols``, a model
    depends on the rows and on ``partitions`` alone, not on session settings;
    raise it for tables beyond some 100 GB.  The label index is learned from
    the training rows only.
    """
    if unknown := {kind for kind, _ in candidates} - set(ESTIMATORS):
        raise ValueError(f"unknown model kind {unknown.pop()!r}")
    rows = train.select(*key_cols, *feature_cols, label_col).where(F.col(label_col).isNotNull())
    if key_cols:
        rows = stable_layout(rows, key_cols, [*feature_cols, label_col], partitions)
    # The label index, the split candidates and the trees each pass over the
    # rows; keep them so the input is computed once.
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        indexer = StringIndexer(
            inputCol=label_col, outputCol=LABEL_INDEX, stringOrderType="frequencyDesc", handleInvalid="error"
        ).fit(rows)
        assembler = VectorAssembler(inputCols=list(feature_cols), outputCol=FEATURE_VECTOR, handleInvalid="error")
        vectors = assembler.transform(indexer.transform(rows))
        models = [ESTIMATORS[kind](labelCol=LABEL_INDEX, featuresCol=FEATURE_VECTOR, **params).fit(vectors) for kind, params in candidates]
    finally:
        rows.unpersist()
    return [TrainedModel(PipelineModel([indexer, assembler, model]), list(indexer.labels), list(feature_cols)) for model in models]


def fit_classifier(
    train: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    kind: str,
    params: Mapping[str, object],
    key_cols: Sequence[str] = (),
    partitions: int = LAYOUT_PARTITIONS,
) -> TrainedModel:
    """Fit one model on ``train``; see ``fit_classifiers``."""
    return fit_classifiers(train, feature_cols, label_col, [(kind, params)], key_cols, partitions)[0]


def predict(
    model: TrainedModel,
    df: DataFrame,
    keep_cols: Sequence[str],
    prediction_col: str = "prediction",
    probability_col: str | None = None,
) -> DataFrame:
    """``keep_cols`` plus the decoded predicted class (and its probability)."""
    stages = model.pipeline.stages[1:]
    scored = PipelineModel(stages).transform(df.select(*keep_cols, *[c for c in model.feature_cols if c not in keep_cols]))
    names = F.array(*[F.lit(x) for x in model.labels])
    idx = F.col("prediction").cast("int")
    cols = [*[F.col(c) for c in keep_cols], F.element_at(names, idx + 1).alias(prediction_col)]
    if probability_col:
        cols.append(F.element_at(vector_to_array("probability"), idx + 1).alias(probability_col))
    return scored.select(*cols)


class _NeighborParams(HasInputCols, HasLabelCol, HasPredictionCol):
    """Settings shared by the nearest-neighbour estimator and its model."""

    tieCols = Param(Params._dummy(), "tieCols", "columns that order neighbours at the same distance", TypeConverters.toListString)
    k = Param(Params._dummy(), "k", "number of neighbours that vote", TypeConverters.toInt)


class NearestNeighborClassifier(Estimator, _NeighborParams):
    """Nearest-neighbour voting as a pipeline stage, so that it can stand where a tree model does.

    ``fit`` stores the training rows once; every later ``transform`` reads them.
    """

    @keyword_only
    def __init__(self, *, inputCols=None, labelCol="label", tieCols=None, k=3, predictionCol="prediction"):
        super().__init__()
        self._set(**{name: value for name, value in self._input_kwargs.items() if value is not None})
        self._setDefault(labelCol="label", k=3, predictionCol="prediction")

    def _fit(self, dataset: DataFrame) -> NearestNeighborModel:
        columns = [*self.getInputCols(), *self.getOrDefault("tieCols"), self.getLabelCol()]
        return self._copyValues(NearestNeighborModel(materialize(dataset.select(*dict.fromkeys(columns)))))


class NearestNeighborModel(Model, _NeighborParams):
    """The stored training rows of a fitted ``NearestNeighborClassifier``."""

    def __init__(self, train: DataFrame):
        super().__init__()
        self.train = train

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return knn_classify(
            dataset, self.train, self.getInputCols(), self.getLabelCol(), self.getOrDefault("tieCols"),
            k=self.getOrDefault("k"), prediction_col=self.getPredictionCol(),
        )


def fit_predict(
    train: DataFrame,
    test: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    kind: str,
    params: Mapping[str, object],
    key_cols: Sequence[str],
    prediction_col: str = "prediction",
    keep_cols: Sequence[str] = (),
) -> DataFrame:
    """Key, true class and ``keep_cols`` of each test row with the class that a model trained on ``train`` predicts.

    ``kind`` is 'decision_tree', 'random_forest' or 'knn'; ``params`` are that
    model's settings.  Neighbours at the same distance are ordered by key, then
    class.  Repeated test rows are predicted one by one.
    """
    keep = [*key_cols, label_col, *keep_cols]
    if kind != "knn":
        return predict(fit_classifier(train, feature_cols, label_col, kind, params, key_cols=key_cols), test, keep, prediction_col)
    stage = NearestNeighborClassifier(
        inputCols=list(feature_cols), labelCol=label_col, tieCols=[*key_cols, label_col], predictionCol=prediction_col, **params
    )
    model = Pipeline(stages=[stage]).fit(train)
    return model.transform(test.select(*keep, *feature_cols)).select(*keep, prediction_col)


def feature_importances(model: TrainedModel, rank_col: str = "rank") -> DataFrame:
    """Every feature with its impurity importance (summing to 1) and rank.

    Ranks run 1..d by importance descending, ties by feature order.
    """
    values = model.classifier.featureImportances.toArray().tolist()
    rows = [(i, name, float(values[i]) if i < len(values) else 0.0) for i, name in enumerate(model.feature_cols)]
    spark = SparkSession.getActiveSession()
    df = spark.createDataFrame(rows, "pos int, feature string, importance double")
    order = Window.orderBy(F.col("importance").desc(), F.col("pos"))
    return df.select(F.row_number().over(order).cast("int").alias(rank_col), "feature", "importance")


def entropy_stump(train: DataFrame, feature_cols: Sequence[str], label_col: str) -> DataFrame:
    """The single threshold split with the highest information gain.

    For each feature and each distinct value t but the largest, rows split
    into value <= t and value > t.  Gain is the class entropy (base 2) minus
    the size-weighted entropies of both sides.  Ties go to the earlier
    feature, then the smaller threshold.  Work is one grouped count per
    (feature, value, class) and running sums over that small table, whose
    size is the number of distinct values per feature (at most 100 for
    ratings); bin continuous features first, as the tree learners do.
    """
    labels_df = train.where(F.col(label_col).isNotNull()).select(label_col).distinct()
    labels = sorted(r[0] for r in labels_df.limit(MAX_CLASSES + 1).collect())
    if len(labels) > MAX_CLASSES:
        raise ValueError("too many classes")
    cells = F.explode(
        F.array(*[F.struct(F.lit(i).alias("f"), F.col(c).alias("v")) for i, c in enumerate(feature_cols)])
    )
    counts = (
        train.where(F.col(label_col).isNotNull())
        .select(cells.alias("_c"), label_col)
        .select("_c.f", "_c.v", label_col)
        .where(F.col("v").isNotNull())
        .groupBy("f", "v")
        .pivot(label_col, labels)
        .agg(F.count(F.lit(1)))
        .fillna(0)
    )
    names = [f"_l{i}" for i in range(len(labels))]
    counts = counts.select("f", "v", *[F.col(f"`{lab}`").alias(n) for lab, n in zip(labels, names)])
    running = Window.partitionBy("f").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("f")
    left = counts.select(
        "f",
        "v",
        *[F.sum(n).over(running).alias(f"L{n}") for n in names],
        *[F.sum(n).over(whole).alias(f"T{n}") for n in names],
        F.max("v").over(whole).alias("_vmax"),
    ).where(F.col("v") < F.col("_vmax"))

    def entropy(parts):
        total = parts[0]
        for p in parts[1:]:
            total = total + p
        h = F.lit(0.0)
        for p in parts:
            share = p / total
            h = h - F.when(p > 0, share * F.log2(share)).otherwise(F.lit(0.0))
        return h, total

    lefts = [F.col(f"L{n}").cast("double") for n in names]
    totals = [F.col(f"T{n}").cast("double") for n in names]
    rights = [t - lc for t, lc in zip(totals, lefts)]
    h_all, n_all = entropy(totals)
    h_left, n_left = entropy(lefts)
    h_right, n_right = entropy(rights)
    gain = h_all - (n_left / n_all) * h_left - (n_right / n_all) * h_right
    scored = left.select(
        "f",
        F.col("v").alias("threshold"),
        gain.alias("gain"),
        n_left.cast("bigint").alias("left_rows"),
        n_right.cast("bigint").alias("right_rows"),
    )
    names_arr = F.array(*[F.lit(c) for c in feature_cols])
    best = scored.orderBy(F.col("gain").desc(), F.col("f"), F.col("threshold")).limit(1)
    return best.select(
        F.element_at(names_arr, F.col("f") + 1).alias("feature"),
        F.col("threshold").cast("int").alias("threshold"),
        "gain",
        "left_rows",
        "right_rows",
    )
