"""Physical plan shapes: no needless shuffles, no Python where none is wanted."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tabclass import presets
from tabclass.operators.prepare import FOOTBALL, prepare


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_preparation_of_a_split_scan_has_no_shuffle(spark, mid_dir):
    raw = spark.read.parquet(os.path.join(mid_dir, "player_ratings.parquet"))
    text = plan_text(prepare(raw, FOOTBALL))
    assert "Exchange" not in text
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text


def test_preparation_prunes_columns(spark, mid_dir):
    raw = spark.read.parquet(os.path.join(mid_dir, "player_ratings.parquet"))
    text = plan_text(prepare(raw, FOOTBALL))
    schema = text[text.index("ReadSchema"):]
    assert "player_traits" not in schema and "goalkeeping_speed" not in schema
    assert "player_positions" in schema and "pace" in schema


def test_preparation_pushes_null_tests_into_the_scan(spark, mid_dir):
    raw = spark.read.parquet(os.path.join(mid_dir, "player_ratings.parquet"))
    text = plan_text(prepare(raw, FOOTBALL, min_partitions=64))
    pushed = text[text.index("PushedFilters"):]
    assert "IsNotNull(player_positions)" in pushed


def test_spread_keeps_parsing_after_the_shuffle(spark, mid_dir):
    raw = spark.read.parquet(os.path.join(mid_dir, "player_ratings.parquet"))
    text = plan_text(prepare(raw, FOOTBALL, min_partitions=64).groupBy(presets.LABEL_COL).count())
    scan_side = text[text.rindex("Exchange RoundRobinPartitioning"):]
    assert "rlike" not in scan_side.lower()


def test_one_split_is_read_by_partition_pruning(spark, tmp_path):
    df = spark.range(100).select(F.col("id"), F.when(F.col("id") % 3 == 0, "test").otherwise("train").alias("split"))
    df.write.partitionBy("split").parquet(str(tmp_path / "s"))
    one = spark.read.parquet(str(tmp_path / "s")).where(F.col("split") == "test")
    assert "PartitionFilters: [isnotnull(split" in plan_text(one)
    assert one.count() == 34
