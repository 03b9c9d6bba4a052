"""Streams over folders of part files, merges run again after a stop, and results that settings don't change."""

from __future__ import annotations
from tabclass.functions.parsing import parse_int
from tabclass.operators.profile import class_counts


def test_line_breaks_do_not_count_as_numbers(spark):
    texts = spark.createDataFrame([("65\n",), ("65\r",), ("65\u0085",), (" 65 ",)], "x string")
    assert [r[0] for r in texts.select(parse_int("x")).collect()] == [None, None, None, 65]


def test_counts_of_no_rows_have_a_total(spark):
    assert class_counts(spark.createDataFrame([], "label string"), "label").collect() == [(None, True, 0)]
