"""Quality classifier: a regularised quadratic discriminant over text statistics.

Each text becomes a short vector of smoothed, square-rooted shares: capitals,
symbols, repeated neighbours and the like.  Each class gets a mean and a
covariance from its labelled texts, shrunk towards the common diagonal so
that it can be inverted however few or uniform they are.  A text's score is
the probability of the good class given the difference of the two log
densities, each a Mahalanobis distance found with a stored Cholesky factor.

The fit needs only sums over the labelled rows, which Spark adds up; nothing
else reaches the driver.  Null and empty texts have the statistics of a text
without words and get a score like any other.  Without labels of both
classes, every text scores the smoothed share of the good class.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclass.llm.columns import keep_where, text_crc
from tabclass.sources.tables import read_table

STATISTICS = (
    "capitals",  # A-Z per character
    "symbols",  # marks that prose hardly uses, per character
    "bars",  # column separators per character
    "shouts",  # exclamation marks per word
    "stops",  # sentence ends per word
    "digits",  # digits per character
    "repeats",  # words equal to the one before, per word
    "variety",  # different words per word
    "word_length",
)
PSEUDO_WORDS = 30
PSEUDO_CHARS = 180
#: What a short text is taken to be like until it has words of its own to show.
PRIOR_SHARES = {"capitals": 0.02, "stops": 0.12, "variety": 0.8, "word_length": 6.0}
SHRINKAGE = 0.1
THRESHOLD = 0.7
CAPITALS = bytes(range(65, 91))
DIGITS = b"0123456789"
SYMBOLS = b"#*$%&<>=_~^{}[]\\@"


def statistics(text: str | None) -> list[float]:
    """The transformed statistics of one whole text, in the order of ``STATISTICS``."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    n, chars = len(words), len(data)

    def count(marks: bytes) -> int:
        return chars - len(data.translate(None, marks))

    def share(name: str, found: float, total: float, pseudo: float) -> float:
        return ((found + pseudo * PRIOR_SHARES.get(name, 0.0)) / (total + pseudo)) ** 0.5

    # From a thousand words on, variety is measured in stretches: it falls with length in any prose.
    stretches = [words[i : i + 1000] for i in range(0, n, 1000)]
    return [
        share("capitals", count(CAPITALS), chars, PSEUDO_CHARS),
        share("symbols", count(SYMBOLS), chars, PSEUDO_CHARS),
        share("bars", count(b"|"), chars, PSEUDO_CHARS),
        share("shouts", count(b"!"), n, PSEUDO_WORDS),
        share("stops", count(b".?:;"), n, PSEUDO_WORDS),
        share("digits", count(DIGITS), chars, PSEUDO_CHARS),
        share("repeats", sum(map(eq, words, words[1:])), n, PSEUDO_WORDS),
        share("variety", sum(len(set(s)) for s in stretches), n, PSEUDO_WORDS),
        share("word_length", sum(map(len, words)), n, PSEUDO_WORDS),
    ]


def _statistics(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        yield pd.Series([statistics(t) for t in texts])


@dataclass(frozen=True)
class Gaussian:
    """One class: its mean, the inverse of its Cholesky factor, and the constant of its log density."""

    mean: np.ndarray
    whiten: np.ndarray
    constant: float

    @classmethod
    def fit(cls, n: float, total: np.ndarray, products: np.ndarray, common: np.ndarray, weight: float) -> Gaussian:
        mean = total / n
        covariance = products / n - np.outer(mean, mean)
        factor = np.linalg.cholesky((1 - SHRINKAGE) * covariance + SHRINKAGE * np.diag(common) + 1e-9 * np.eye(len(mean)))
        return cls(mean, np.linalg.inv(factor), float(np.log(weight) - np.log(np.diag(factor)).sum()))

    def log_density(self, x: np.ndarray) -> np.ndarray:
        return self.constant - 0.5 * (((x - self.mean) @ self.whiten.T) ** 2).sum(axis=1)


@dataclass(frozen=True)
class QualityModel:
    """Scores texts between 0 and 1; higher means that the good label is likelier."""

    good: Gaussian | None
    bad: Gaussian | None
    share: float

    def score(self, text: str | Column = "text") -> Column:
        model = self

        @F.pandas_udf("double")
        def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                if model.good is None or model.bad is None or texts.empty:
                    yield pd.Series(np.full(len(texts), model.share))
                    continue
                x = np.array([statistics(t) for t in texts])
                gap = np.clip(model.good.log_density(x) - model.bad.log_density(x), -500, 500)
                yield pd.Series(1 / (1 + np.exp(-gap)))

        return score(F.col(text) if isinstance(text, str) else text)


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> QualityModel:
    """Fit on every labelled row whose id is not held out (CRC-32 of the id modulo 4 is 2).

    Several labels of one id count as their majority, 1 on a tie.
    """
    marked = (
        labels.where((text_crc(id_col) % 4 != 2) & F.col(label_col).isNotNull())
        .groupBy(F.col(id_col).alias("id"))
        .agg((F.avg(label_col) >= 0.5).alias("good"))
    )
    texts = docs.where(text_crc(id_col) % 4 != 2).select(F.col(id_col).alias("id"), F.pandas_udf(_statistics, "array<double>")(text_col).alias("x"))
    size = range(len(STATISTICS))
    pairs = [(i, j) for i in size for j in size if i <= j]
    rows = (
        texts.join(marked, "id")
        .groupBy("good")
        .agg(
            F.count("*").alias("n"),
            F.array(*[F.sum(F.col("x")[i]) for i in size]).alias("total"),
            F.array(*[F.sum(F.col("x")[i] * F.col("x")[j]) for i, j in pairs]).alias("products"),
        )
        .collect()
    )
    sums = {}
    for row in rows:
        products = np.zeros((len(STATISTICS),) * 2)
        for (i, j), value in zip(pairs, row["products"], strict=True):
            products[i, j] = products[j, i] = value
        sums[row["good"]] = (row["n"], np.array(row["total"]), products)
    n = {good: s[0] for good, s in sums.items()}
    share = (n.get(True, 0) + 1) / (sum(n.values()) + 2)
    if len(sums) < 2:
        return QualityModel(None, None, share)
    whole = sum(n.values())
    mean = sum(s[1] for s in sums.values()) / whole
    common = np.diag(sum(s[2] for s in sums.values()) / whole) - mean**2
    return QualityModel(
        Gaussian.fit(*sums[True], common, n[True] / whole), Gaussian.fit(*sums[False], common, n[False] / whole), share
    )


def drop_low_scores(docs: DataFrame, model: QualityModel, text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score at least ``threshold``, with their columns unchanged.

    A model that has seen labels of one kind only, or none, can't tell texts apart: all documents stay.
    """
    if model.good is None or model.bad is None:
        return docs
    return keep_where(docs, model.score(text_col) >= threshold)


def quality_classifier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, with whether its label was held out of the fit."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality(docs, read_table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", (text_crc("doc_id") % 4 == 2).alias("held_out"), model.score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
