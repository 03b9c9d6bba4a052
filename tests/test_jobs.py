"""Whole jobs: model quality floors, repeatability, stream restarts, merges and odd rows."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tabclass.plans import  splitting
from conftest import data_dir


def accuracy(df):
    row = df.agg(F.avg((F.col("label_position") == F.col("prediction")).cast("double"))).first()
    return row[0]


def test_split_sizes_read_one_split(spark, small_dir):
    path = splitting.store_splits(spark, small_dir, os.path.join(tempfile.mkdtemp(prefix="splits-"), "s"))
    both = {(r["split"], r["label_position"]): r["rows"] for r in splitting.split_sizes(spark, path).collect()}
    only = {(r["split"], r["label_position"]): r["rows"] for r in splitting.split_sizes(spark, path, ["test"]).collect()}
    assert only == {k: v for k, v in both.items() if k[0] == "test"}
    stored = splitting.read_splits(spark, path, "test")
    assert "PartitionFilters: [isnotnull(split" in stored._jdf.queryExecution().executedPlan().toString()


def test_test_labels_and_features_meet_by_key(spark, small_dir):
    labels = splitting.test_split_labels(spark, small_dir)
    features = spark.read.parquet(splitting.test_features_path(spark, small_dir))
    assert "label_position" not in features.columns
    key = ["player_id", "fifa_version", "fifa_update"]
    assert Counter(map(tuple, labels.select(*key).collect())) == Counter(map(tuple, features.select(*key).collect()))
