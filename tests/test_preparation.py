"""Preparation rules on hand-made rows: parsing, first token, classes, removal reasons."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tabclass import presets
from tabclass.functions.parsing import parse_int
from tabclass.operators.prepare import FOOTBALL, PrepareSpec, prepare, rejected_rows, stage_counts
from tabclass.sources.tables import MissingColumnsError, select_raw_ratings

COLUMNS = ["player_id", "fifa_version", "fifa_update", "player_positions", *presets.RAW_RATINGS]


def raw_row(pid, positions, pace="50", **other):
    values = {c: "50" for c in presets.RAW_RATINGS}
    values["pace"] = pace
    values.update(other)
    return (pid, 23, 1, positions, *[values[c] for c in presets.RAW_RATINGS])


HAND_ROWS = [
    raw_row(1, "ST, LW", "80"),
    raw_row(2, "CB, GK", "65.9"),
    raw_row(3, "CM", " 7 ", mentality_composure=None),
    raw_row(4, "GK", None),
    raw_row(5, None, "70"),
    raw_row(6, "SW", "70"),
    raw_row(7, "st", "70"),
    raw_row(8, "RB", None),
    raw_row(9, "RB", "65+2"),
]


@pytest.fixture(scope="module")
def hand(spark):
    schema = "player_id bigint, fifa_version int, fifa_update int, player_positions string, " + ", ".join(
        f"{c} string" for c in presets.RAW_RATINGS
    )
    return spark.createDataFrame(HAND_ROWS, schema)


def test_parse_int_cases(spark):
    texts = ["65.9", " 7 ", "65.0", "65+2", "", ".", None, "+5", "-3.7", ".5", "5.", "99999999999", "1e5", " -0 "]
    want = [65, 7, 65, None, None, None, None, 5, -3, 0, 5, None, None, 0]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_int("t")).collect()]
    assert got == want


def test_prepare_keeps_field_players_with_usable_ratings(hand):
    rows = {r["player_id"]: (r["label_position"], r["pace"]) for r in prepare(hand).collect()}
    assert rows == {1: ("Forward", 80), 2: ("Defender", 65), 3: ("Midfielder", 7)}


def test_prepare_keep_unmapped_gives_the_literal_behaviour(hand):
    spec = PrepareSpec(keep_unmapped=True)
    rows = {r["player_id"]: r["label_position"] for r in prepare(hand, spec).collect()}
    assert rows == {1: "Forward", 2: "Defender", 3: "Midfielder", 6: "Undefined", 7: "Undefined"}


def test_rejected_rows_name_the_first_reason(hand):
    got = {r["player_id"]: (r["reason"], list(r["bad_columns"])) for r in rejected_rows(hand).collect()}
    assert got == {
        4: ("goalkeeper", []),
        5: ("no_position", []),
        6: ("unmapped_position", []),
        7: ("unmapped_position", []),
        8: ("bad_rating", ["pace"]),
        9: ("bad_rating", ["pace"]),
    }


def test_rejected_and_prepared_cover_every_row(hand):
    assert prepare(hand).count() + rejected_rows(hand).count() == hand.count()


def test_stage_counts_are_monotone(hand):
    row = stage_counts(hand).first().asDict()
    assert row == {"raw_rows": 9, "positioned_rows": 7, "mapped_rows": 5, "prepared_rows": 3}


def test_repeated_rows_stay_repeated(hand):
    doubled = hand.unionByName(hand)
    assert prepare(doubled).count() == 2 * prepare(hand).count()


def test_missing_feature_column_fails(hand):
    with pytest.raises(MissingColumnsError):
        prepare(hand.drop("pace"))
    with pytest.raises(MissingColumnsError):
        select_raw_ratings(hand.drop("goalkeeping_speed"))


def test_nulls_in_dropped_columns_never_remove_rows(hand):
    blanked = hand.withColumn("overall", F.lit(None).cast("string"))
    assert prepare(blanked).count() == prepare(hand).count()


def test_prepare_spreads_a_single_split_scan(spark, hand):
    one = hand.coalesce(1)
    spread = prepare(one, FOOTBALL, min_partitions=4)
    assert spread.rdd.getNumPartitions() == 4
    assert sorted(spread.collect()) == sorted(prepare(one).collect())
