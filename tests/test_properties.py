"""Generated inputs: the rating parser and the row hash against plain-Python definitions."""

from __future__ import annotations

import hashlib
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tabclass.functions.hashing import stable_hash
from tabclass.functions.parsing import parse_int

NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)")


def python_parse(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not NUMBER.fullmatch(t):
        return None
    whole = t.split(".", 1)[0]
    value = 0 if whole in ("", "+", "-") else int(whole)
    return value if -(2**31) <= value < 2**31 else None


texts = st.lists(
    st.one_of(st.none(), st.text(alphabet=" +-.0123456789eE x", max_size=12)), min_size=1, max_size=300
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=texts)
def test_parser_matches_the_rule(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    got = {r["i"]: r["v"] for r in df.select("i", parse_int("t").alias("v")).collect()}
    assert got == {i: python_parse(v) for i, v in enumerate(values)}


keys = st.lists(st.tuples(st.integers(-(2**62), 2**62), st.integers(0, 99), st.integers(0, 9)), min_size=1,
                max_size=200)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=keys, salt=st.sampled_from(["24", "bal", "sample", "x:y"]))
def test_hash_matches_md5_prefix(spark, rows, salt):
    df = spark.createDataFrame(rows, "a bigint, b int, c int")
    got = [r[0] for r in df.select(stable_hash(salt, "a", "b", "c")).collect()]
    want = [int(hashlib.md5(f"{salt}:{a}:{b}:{c}".encode()).hexdigest()[:8], 16) for a, b, c in rows]
    assert got == want
