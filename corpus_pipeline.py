"""From raw documents to packed training sequences, one stage after another.

Each stage works on everything that the one before it kept:

1. quality rules drop texts that compress like loops or noise,
2. the quality classifier drops texts that score low,
3. of each class of near duplicates one document stays,
4. passages that an earlier document holds are cut out,
5. the rest is tokenised and packed into sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclass.llm import near_duplicates, packing, quality_classifier, quality_rules, repeated_passages
from tabclass.sources.tables import read_table
from tabclass.sources.workspace import materialize


# What Spark hands to Python at once.  An executor holds several such batches, and more
# memory than that stays reserved from stage to stage with larger ones.
BATCH_BYTES = "8m"


def _bound_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    _bound_batches(spark)
    return quality_rules.drop_low_quality(docs)


def apply_quality_classifier(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The classifier learns from the labels of the documents that are still there."""
    _bound_batches(spark)
    model = quality_classifier.fit_quality(docs, read_table(spark, data_dir, "labels"))
    return quality_classifier.drop_low_scores(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    _bound_batches(spark)
    return near_duplicates.drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    _bound_batches(spark)
    return repeated_passages.drop_repeats(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    _bound_batches(spark)
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("quality classifier", apply_quality_classifier),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; each result is stored before the next stage."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)
