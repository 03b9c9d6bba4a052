"""Filled ratings, and strengths of players and teams."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tabclass.operators.filling import nearest_known
from tabclass.plans import preparation, strengths

from compare import assert_same, duck, spark_rows
from conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [
        (strengths.fill_missing_ratings, strengths.FILL_MISSING_RATINGS_SQL),
        (strengths.player_strengths, strengths.PLAYER_STRENGTHS_SQL),
        (strengths.team_strengths, strengths.TEAM_STRENGTHS_SQL),
    ],
    ids=["fill_missing_ratings", "player_strengths", "team_strengths"],
)
def test_jobs_match_expected_sql(spark, scale, job, sql):
    assert_same(job(spark, data_dir(scale)), duck(data_dir(scale)), sql)


def test_rows_without_gaps_are_the_prepared_rows(spark, small_dir):
    rows = strengths.fill_missing_ratings(spark, small_dir)
    complete = rows.where(F.size("filled_columns") == 0).drop("filled_columns")
    assert spark_rows(complete) == spark_rows(preparation.prepare_players(spark, small_dir))


def test_nearest_known_looks_back_before_ahead(spark):
    # (period, time, value) of one entity, and what each row should then hold.
    history = [(1, 1, None, 5), (1, 2, 5, 5), (1, 3, None, 5), (2, 1, None, 5), (2, 2, 7, 7), (3, 1, None, 7)]
    rows = [("a", *r) for r in history] + [("b", 1, 1, None, None), ("c", 1, 1, None, 9), ("c", 4, 1, 9, 9)]
    df = spark.createDataFrame(rows, "who string, period int, time int, value int, expected int")
    got = nearest_known(df.drop("expected"), "who", ["period"], "time", ["value"])
    assert spark_rows(got) == spark_rows(df.select("who", "period", "time", "expected"))


def test_single_ratings_are_not_shuffled_by_player(spark, small_dir):
    plan = strengths.player_strengths(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(player_id#" in plan
    # The ratings of a player are put together where the player already is.
    assert not re.search(r"hashpartitioning\(player_id#\d+L?, fifa_version", plan)
