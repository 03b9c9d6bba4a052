"""CSV shard reading and uniting by name."""

from __future__ import annotations

import os
import tempfile

import pytest

from tabclass import presets
from tabclass.operators.prepare import prepare
from tabclass.sources.tables import read_csv_shards, select_raw_ratings, union_all


def write_shards(spark, df, n, reorder_last=False):
    folder = tempfile.mkdtemp(prefix="shards-")
    paths = []
    for i in range(n):
        part = df.where(f"pmod(player_id, {n}) = {i}")
        if reorder_last and i == n - 1:
            part = part.select(*reversed(part.columns))
        path = os.path.join(folder, f"shard{i}")
        (part.coalesce(1).write.option("header", True)
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
        paths.append(path)
    return paths


@pytest.fixture(scope="module")
def raw(spark, small_dir):
    return select_raw_ratings(spark.read.parquet(os.path.join(small_dir, "player_ratings.parquet")))


def test_csv_shards_round_trip_as_text(spark, raw):
    back = read_csv_shards(spark, write_shards(spark, raw, 3))
    assert all(t == "string" for _, t in back.dtypes)
    assert back.count() == raw.count()
    again = prepare(back.selectExpr("cast(player_id as bigint) player_id", "cast(fifa_version as int) fifa_version",
                                    "cast(fifa_update as int) fifa_update", "player_positions",
                                    *presets.RAW_RATINGS))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, prepare(raw).collect()))


def test_reordered_header_fails_instead_of_swapping(spark, raw):
    with pytest.raises(Exception):
        read_csv_shards(spark, write_shards(spark, raw, 2, reorder_last=True)).collect()


def test_union_all_matches_by_name(spark, raw):
    a = raw.limit(5)
    b = raw.limit(5).select(*reversed(raw.columns))
    assert union_all([a, b]).count() == 10
    assert union_all([a, b]).columns == raw.columns
