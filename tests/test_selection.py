"""Model selection, backtests and player similarity."""

from __future__ import annotations

import os

import pytest

from tabclass.plans import preparation
from conftest import data_dir


def test_row_ids_are_unique_and_stay(spark, small_dir):
    stored = preparation.row_ids(spark, small_dir)
    first, again = ({r.row_id: tuple(r) for r in stored.collect()} for _ in range(2))
    assert first == again and len(first) == preparation.prepare_players(spark, small_dir).count()
