"""Monitoring jobs against plain SQL and their laws, and preparation from CSV files."""

from __future__ import annotations

import csv

import pytest

from tabclass import presets
from tabclass.plans.preparation import prepare_players_from_csv


COLUMNS = ["player_id", "fifa_version", "fifa_update", "long_name", "short_name", "player_positions", *presets.FEATURES]


def _write(path, columns, rows):
    with open(path, "w", newline="", encoding="utf-8") as f:
        writer = csv.DictWriter(f, columns, lineterminator="\n")
        writer.writeheader()
        writer.writerows(rows)
    return str(path)


def _row(player, positions, name="plain", **ratings):
    values = dict.fromkeys(presets.FEATURES, "50") | ratings
    return {"player_id": player, "fifa_version": 15, "fifa_update": 2, "long_name": name, "short_name": name,
            "player_positions": positions} | values


def test_csv_text_comes_through_unchanged(spark, tmp_path):
    # The names are made up for the test, to hold everything that quoting must protect.
    first = [_row(1, "CB, RB", 'a "quoted", name\\'), _row(2, " CB"), _row(3, "ST", "two\nlines", pace=" 71 ")]
    second = [_row(4, "GK"), _row(5, "CM", pace=""), _row(1, "CB, RB", "\\"), _row(6, "LW", '\\"', pace="65\n")]
    paths = [_write(tmp_path / "a.csv", COLUMNS, first), _write(tmp_path / "b.csv", COLUMNS, second)]
    for order in (paths, paths[::-1]):
        rows = prepare_players_from_csv(spark, order).select("player_id", "pace", "label_position").collect()
        assert sorted(map(tuple, rows)) == [(1, 50, "Defender"), (1, 50, "Defender"), (3, 71, "Forward")]


def test_csv_with_reordered_header_fails(spark, tmp_path):
    swapped = [*COLUMNS[:3], "short_name", "long_name", *COLUMNS[5:]]
    paths = [_write(tmp_path / "a.csv", COLUMNS, [_row(1, "CB")]), _write(tmp_path / "b.csv", swapped, [_row(2, "CB")])]
    with pytest.raises(Exception, match="CSV header"):
        prepare_players_from_csv(spark, paths)
