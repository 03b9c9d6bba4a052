"""Balancing, splitting and evaluation laws on small rows built here."""

from __future__ import annotations

import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tabclass.functions.hashing import stable_hash
from tabclass.operators.profile import class_examples, with_positions
from tabclass.operators.sampling import bernoulli_sample, undersample, undersample_approximate, with_split


def h(salt, key):
    return int(hashlib.md5(f"{salt}:{key}".encode()).hexdigest()[:8], 16)


def test_hash_matches_the_portable_definition(spark):
    df = spark.createDataFrame([(0,), (1,), (2,)], "k bigint")
    got = [r[0] for r in df.select(stable_hash("24", "k")).collect()]
    assert got == [2105231750, 2367022260, 4069932797] == [h("24", k) for k in (0, 1, 2)]


@pytest.fixture(scope="module")
def skewed(spark):
    rows = []
    for i in range(400):
        rows.append((i, "big", i % 5))
    for i in range(60):
        rows.append((1000, "big", 1))  # one key repeated many times
    for i in range(30):
        rows.append((2000 + i, "small", i))
    return spark.createDataFrame(rows, "k bigint, label string, f int")


def expected_balance(rows, n):
    by_class = {}
    for k, label, f in rows:
        by_class.setdefault(label, []).append((h("bal", k), f, k, label))
    out = Counter()
    for label, items in by_class.items():
        for _, f, k, lab in sorted(items)[:n]:
            out[(k, lab, f)] += 1
    return out


@pytest.mark.parametrize("n,bits", [(25, 16), (100, 4), (1000, 2), (75, 1)])
def test_undersample_is_exact(skewed, n, bits):
    rows = [tuple(r) for r in skewed.collect()]
    got = undersample(skewed, "label", ["k"], n=n, order_cols=["f"], bucket_bits=bits)
    assert Counter(tuple(r) for r in got.select("k", "label", "f").collect()) == expected_balance(rows, n)


def test_undersample_ignores_layout(skewed):
    a = undersample(skewed.repartition(1), "label", ["k"], n=40, order_cols=["f"])
    b = undersample(skewed.repartition(7, "f"), "label", ["k"], n=40, order_cols=["f"])
    assert Counter(map(tuple, a.collect())) == Counter(map(tuple, b.collect()))


def test_undersample_defaults_to_smallest_class(skewed):
    got = undersample(skewed, "label", ["k"], order_cols=["f"])
    assert dict(Counter(r["label"] for r in got.collect())) == {"big": 30, "small": 30}


def test_approximate_balance_keeps_small_classes_whole(skewed):
    got = undersample_approximate(skewed, "label", n=100, seed=5)
    sizes = Counter(r["label"] for r in got.collect())
    assert sizes["small"] == 30
    assert abs(sizes["big"] - 100) <= 5 * 100**0.5 + 5


def test_split_is_disjoint_complete_and_layout_free(skewed):
    a = with_split(skewed.repartition(1), ["k"])
    b = with_split(skewed.repartition(5, "f"), ["k"])
    assert Counter(map(tuple, a.collect())) == Counter(map(tuple, b.collect()))
    assert a.count() == skewed.count()
    sides = a.groupBy("k").agg(F.countDistinct("split").alias("n")).where("n > 1").count()
    assert sides == 0
    for r in a.select("k", "split").distinct().collect():
        assert (r["split"] == "train") == (h("24", r["k"]) % 100 < 67)


def test_bernoulli_superset(skewed):
    small = {tuple(r) for r in bernoulli_sample(skewed, ["k"], 0.2).collect()}
    large = {tuple(r) for r in bernoulli_sample(skewed, ["k"], 0.5).collect()}
    assert small <= large


# Ten predictions whose confusion matrix and report are worked out by hand.
REPORT_ROWS = (
    [("Defender", "Defender")] * 3 + [("Defender", "Midfielder")]
    + [("Forward", "Forward"), ("Forward", "Midfielder")]
    + [("Midfielder", "Defender")] + [("Midfielder", "Midfielder")] * 3
)


def test_positions_follow_order_across_partitions(spark):
    df = spark.range(0, 500).select((F.col("id") * 7 % 500).alias("key"), F.lit("x").alias("v")).repartition(6)
    got = sorted((r["position"], r["key"]) for r in with_positions(df, "key").collect())
    assert got == [(i + 1, i) for i in range(500)]


def test_class_examples_take_the_first_row(skewed):
    got = {r["label"]: (r["k"], r["f"]) for r in class_examples(skewed, "label", ["k", "f"]).collect()}
    assert got == {"big": (0, 0), "small": (2000, 0)}


def test_bernoulli_threshold_is_the_real_number(spark):
    keys = [k for k in range(20000) if h("sample", k) // 100000 == int(0.1 * 2**32) // 100000]
    df = spark.createDataFrame([(k,) for k in keys], "k bigint")
    got = {r["k"] for r in bernoulli_sample(df, ["k"], 0.1).collect()}
    assert got == {k for k in keys if h("sample", k) < 0.1 * 2**32}
