"""Whitening: exact sums, eigenvectors to double precision, and defined results for odd vectors."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabclass.llm.whitening import eigenvectors, moments, products, usable, whiten, whole_numbers


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, "extra") for i, v in enumerate(rows)], "vec_id long, embedding array<float>, component string")


def symmetric(values, seed):
    q, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values),) * 2))
    return (q * np.asarray(values, float)) @ q.T, q


@pytest.mark.parametrize("values", [np.arange(1, 25.0), [5, 5 + 1e-7, 5 + 2e-7, 4, 3, 1e-3], [7, 7, 7, 2, 1], [3, 0, 0, 0], [1, 1, 1]])
def test_eigenvectors_are_right_to_double_precision(values):
    v, _ = symmetric(values, 1)
    v = (v + v.T) / 2
    found, x = eigenvectors(v.astype(np.longdouble))
    assert found == pytest.approx(sorted(values, reverse=True), rel=1e-13, abs=1e-14)
    assert np.abs(x.T @ x - np.eye(len(x))).max() < 1e-15 * len(x)
    assert np.abs(v @ x - x * found).max() < 1e-15 * len(x) * max(values)


def test_close_eigenvalues_keep_their_own_vectors():
    # Diagonal but for one small block, whose eigenvectors are known.
    v = np.diag(np.array([9, 4, 4, 1], np.longdouble))
    v[1, 2] = v[2, 1] = np.longdouble(2) ** -40
    _, x = eigenvectors(v)
    assert np.abs(np.abs(x[1:3, 1:3]) - np.sqrt(0.5)).max() < 1e-15
    assert np.sign(x[1, 1]) == np.sign(x[2, 1]) and np.sign(x[1, 2]) != np.sign(x[2, 2])


@pytest.mark.parametrize("size", [10, 2**20, 2**40])
def test_products_are_exact(size):
    y = np.random.default_rng(3).integers(-size, size, (50, 3))
    assert (products(y) == y.astype(object).T @ y.astype(object)).all()


def test_whitened_components(spark):
    draw = np.random.default_rng(4)
    rows = (draw.normal(size=(400, 12)) * np.linspace(0.1, 2, 12) + 3).astype(np.float32)
    odd = [None, [1.0] * 11 + [None], [float("nan")] * 12, [float("inf")] * 12, []]
    table = vectors(spark, rows.tolist() + odd + rows[:5].tolist()).repartition(5)
    result = whiten(table, components=3).toPandas()
    x = np.floor(np.concatenate([rows, rows[:5]]).astype(float) * 1024).astype(int) + 100_000
    ids = [*range(400), *range(405, 410)]
    n, sums = len(x), x.sum(axis=0)
    assert sorted(result["vec_id"]) == sorted(ids * 3) and set(result["n"]) == {n}
    exact = {i: sum((n * int(v) - int(s)) ** 2 for v, s in zip(row, sums, strict=True)) for i, row in zip(ids, x, strict=True)}
    assert all(exact[i] == d for i, d in zip(result["vec_id"], result["deviation"], strict=True))
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    wide = result.pivot(index="vec_id", columns="component", values="whitened").loc[ids].to_numpy()
    plain = (x - x.mean(axis=0)) @ axes[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    assert np.abs(np.abs(wide) - np.abs(plain)).max() < 1e-9
    share = result.groupby("component")["explained"].first().to_numpy()
    assert share == pytest.approx(values[::-1][:3] / values.sum())
    assert result["identity_error"].max() < 1e-10


def test_lengths_are_whitened_apart_and_flat_components_are_null(spark):
    rows = [[0.0, 1.0], [0.0, 2.0], [0.0, 3.0], [5.0, 1.0, 1.0], [1e20, 0.5, 1.0, 1.0]]
    result = {(r.vec_id, r.component): r for r in whiten(vectors(spark, rows)).collect()}
    assert len(result) == 2 * 3 + 3 + 4
    assert abs(result[0, 1].whitened) == pytest.approx(1.5**0.5) and result[0, 2].whitened is None
    assert result[0, 1].explained == 1 and result[0, 1].n == 3 and result[3, 1].n == 1
    assert result[3, 1].whitened is None and result[3, 1].explained is None and result[3, 1].deviation == 0
    assert whiten(vectors(spark, rows).where("vec_id < 0")).collect() == []


def test_moments_are_exact(spark):
    rows = np.random.default_rng(6).normal(size=(30, 4)).tolist()
    source = vectors(spark, rows).where(usable("embedding")).select(whole_numbers("embedding").alias("x")).withColumn("dims", F.size("x").cast("long"))
    m = moments(source)[4]
    x = [[int(v) for v in np.floor(np.float32(row).astype(float) * 1024) + 100_000] for row in rows]
    means = [Fraction(sum(c), len(x)) for c in zip(*x, strict=True)]
    for i in range(4):
        for j in range(4):
            exact = sum((r[i] - means[i]) * (r[j] - means[j]) for r in x) * len(x)
            assert m.scatter[i, j] == exact
