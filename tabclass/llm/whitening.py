"""Whitening of embedding vectors: uncorrelated components of equal variance.

Vectors are taken as whole numbers on a fixed grid, so that counts, sums and
products are exact whatever the order in which tasks finish.  One pass adds up
each dimension; a second one multiplies the vectors, centred at the nearest
whole mean, and the small rest of the mean is taken off the sums exactly.

The covariance matrix goes to the driver; its size is set by the number of
dimensions, not of vectors.  Its eigenvectors are first found in 32-bit
precision, which is fast but rough, and then corrected by matrix products in
more than 64-bit precision after Ogita and Aishima.  Each pass doubles the
number of right digits.  Where eigenvalues lie too close together for that
correction, the vectors of such a cluster are turned within the space they
span by the eigenvectors of the small matrix that remains there.

Null vectors and those with null, infinite or undefined entries are left out.
Vectors of different lengths can't share a covariance, so each length is
whitened by itself.  A component without variance has no whitened value.
Repeated rows count and are returned one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclass.sources.tables import read_table
from tabclass.sources.workspace import materialize

COMPONENTS = 8
STEPS, OFFSET = 1024, 100_000
PASSES = 30
EXACT = 1 << 53
WIDE = np.longdouble


def whole_numbers(vector: str) -> Column:
    """The entries on a grid of 1 / ``STEPS``, moved up by ``OFFSET``; those too large for it take its ends."""
    end = F.lit(float(1 << 62))
    return F.transform(vector, lambda c: F.floor(F.least(F.greatest(c.cast("double") * STEPS, -end), end)).cast("long") + OFFSET)


def usable(vector: str) -> Column:
    """Whether there is a vector and each of its entries is a finite number."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def _rows(batch: pa.RecordBatch, dims: int) -> np.ndarray:
    """The vectors of one length as rows of a matrix."""
    return batch.column("x").flatten().to_numpy().reshape(-1, dims)


def _by_length(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    dims = batch.column("dims").to_numpy()
    for d in np.unique(dims).tolist():
        yield d, batch.filter(pa.array(dims == d))


def products(y: np.ndarray) -> np.ndarray:
    """The exact sum over all rows of each row's outer product with itself."""
    peak = max(int(np.abs(y).max(initial=0)), 1)
    rows = EXACT // peak**2
    if not rows:
        whole = y.astype(object)
        return whole.T @ whole
    total = np.zeros((y.shape[1],) * 2, object)
    for at in range(0, len(y), rows):
        # Below 2 ** 53 sums of whole numbers are exact in 64-bit precision.
        part = y[at : at + rows].astype(float)
        total += (part.T @ part).astype(np.int64)
    return total


def _summed(vectors: DataFrame, of_batch, length_of) -> dict[int, np.ndarray]:
    """For each vector length the exact totals of what ``of_batch`` makes of its vectors.

    The totals of a task are added up over all tasks entry by entry, so no
    task or driver holds more than one such row of numbers for each length.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for dims, part in _by_length(batch):
                totals[dims] = totals.get(dims, 0) + of_batch(dims, _rows(part, dims))
        for dims, total in totals.items():
            yield pa.RecordBatch.from_pylist([{"dims": dims, "totals": list(map(str, total.tolist()))}])

    partial = vectors.select("dims", "x").mapInArrow(run, "dims long, totals array<string>")
    entries = partial.select("dims", F.posexplode("totals").alias("at", "value"))
    rows = entries.groupBy("dims", "at").agg(F.sum(F.col("value").cast("decimal(38,0)")).cast("string").alias("value")).collect()
    result = {r.dims: np.zeros(length_of(r.dims), object) for r in rows}
    for r in rows:
        result[r.dims][r.at] = int(r.value)
    return result


class Moments(NamedTuple):
    """Of all vectors of one length: their number, their sums and their exact scatter, which is n squared times the covariance."""

    n: int
    sums: np.ndarray
    scatter: np.ndarray

    @property
    def covariance(self) -> np.ndarray:
        return np.array([[_wide(Fraction(int(v), self.n**2)) for v in row] for row in self.scatter], WIDE)


def _wide(value: Fraction) -> np.longdouble:
    """A fraction rounded to the widest floating-point type: its double, and the double of what is left."""
    high = float(value)
    return WIDE(high) + WIDE(float(value - Fraction(high)))


def moments(vectors: DataFrame) -> dict[int, Moments]:
    """Exact moments for each vector length."""
    sums = _summed(vectors, lambda dims, x: np.append(x.sum(axis=0, dtype=object), len(x)), lambda dims: dims + 1)
    centres = {dims: [round(Fraction(s, total[-1])) for s in total[:-1]] for dims, total in sums.items()}

    def centred(dims: int, x: np.ndarray) -> np.ndarray:
        return products(x - np.array(centres[dims], np.int64))[np.triu_indices(dims)]

    scatter = _summed(vectors, centred, lambda dims: dims * (dims + 1) // 2)
    result = {}
    for dims, total in sums.items():
        n = total[-1]
        rest = total[:-1] - n * np.array(centres[dims], object)
        full = np.zeros((dims, dims), object)
        full[np.triu_indices(dims)] = scatter[dims]
        full = full + np.triu(full, 1).T
        result[dims] = Moments(n, total[:-1], n * full - np.outer(rest, rest))
    return result


def _corrected(v: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One pass of refinement: better eigenvectors, eigenvalues, and which pairs of them are too close to tell apart."""
    gram = np.eye(len(v), dtype=WIDE) - x.T @ x
    rotated = x.T @ v @ x
    # Rounding must not tilt one vector of a close pair without the other.
    gram, rotated = (gram + gram.T) / 2, (rotated + rotated.T) / 2
    values = np.diag(rotated) / (1 - np.diag(gram))
    size = np.abs(v).sum(axis=1).max()
    error = np.abs(rotated - np.diag(values)).sum(axis=1).max() + size * np.abs(gram).sum(axis=1).max()
    gap = values[None, :] - values[:, None]
    close = np.abs(gap) <= 2 * error + size * np.finfo(WIDE).eps
    with np.errstate(divide="ignore", invalid="ignore"):
        change = np.where(close, gram / 2, (rotated + values[None, :] * gram) / gap)
    return x + x @ change, values, close


def _clusters(values: np.ndarray, close: np.ndarray) -> list[np.ndarray]:
    """Groups of two or more eigenvalues, each too close to the next one."""
    order = np.argsort(values)
    linked = close[order[:-1], order[1:]]
    return [c for c in np.split(order, np.flatnonzero(~linked) + 1) if len(c) > 1]


def eigenvectors(v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues in falling order and their unit eigenvectors, right to double precision."""
    scale = np.abs(v).max()
    if not scale:
        return np.zeros(len(v)), np.eye(len(v))
    v = v / scale
    x = np.linalg.eigh(v.astype(np.float32))[1].astype(WIDE)
    for _ in range(PASSES):
        better, values, close = _corrected(v, x)
        moved, x = np.abs(better - x).max(), better
        for members in _clusters(values, close):
            # The matrix seen from within the cluster, less its middle, holds just the differences.
            basis = x[:, members]
            inner = basis.T @ v @ basis - np.eye(len(members), dtype=WIDE) * values[members].mean()
            spread = np.abs(inner).max()
            if spread > np.finfo(WIDE).eps:
                turn = np.linalg.eigh((inner / spread).astype(float))[1].astype(WIDE)
                moved = max(moved, np.abs(np.abs(turn).max(axis=0) - 1).max())
                x[:, members] = basis @ turn
        if moved < np.finfo(float).eps / 8:
            break
    values = np.diag(x.T @ v @ x) / np.sum(x * x, axis=0)
    order = np.argsort(-values, kind="stable")
    x = x[:, order] / np.sqrt(np.sum(x * x, axis=0))[order]
    return (values[order] * scale).astype(float), x.astype(float)


def deviations(x: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """For each row the exact squared length of n times its distance from the mean; null beyond 64 bits."""
    peak = max(int(np.abs(x).max(initial=0)) * n, max(map(abs, map(int, sums))))
    if x.shape[1] * (2 * peak) ** 2 < 1 << 63:
        far = n * x - sums.astype(np.int64)
        return np.einsum("ij,ij->i", far, far).tolist()
    far = n * x.astype(object) - sums
    return [d if d < 1 << 63 else None for d in (far * far).sum(axis=1).tolist()]


def whiten(vectors: DataFrame, components: int = COMPONENTS, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(id, component, n, deviation, whitened, explained, identity_error) for each usable vector and component.

    ``deviation`` is the squared length of n times the vector's distance from
    the mean, ``explained`` the component's share of the variance, and
    ``identity_error`` how far the covariance of the whitened values, measured
    on the result, is from the identity matrix.
    """
    source = vectors.where(usable(vector_col)).select(F.col(id_col).alias("id"), whole_numbers(vector_col).alias("x"))
    source = source.withColumn("dims", F.size("x").cast("long"))
    fits = {}
    for dims, m in moments(source).items():
        covariance = m.covariance
        values, x = eigenvectors(covariance)
        total = float(np.trace(covariance))
        k = min(components, dims)
        real = values[:k] > total * np.finfo(float).eps * dims
        share = [float(v / total) if total else None for v in values[:k]]
        fits[dims] = (m, x[:, :k] / np.sqrt(np.where(real, values[:k], np.nan)), share)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dims, part in _by_length(batch):
                m, axes, _ = fits[dims]
                x = _rows(part, dims)
                # Whole numbers are subtracted first, so that no digit of a small difference is lost.
                centre = np.array([round(Fraction(s, m.n)) for s in m.sums], np.int64)
                rest = np.array([float(Fraction(s, m.n) - int(c)) for s, c in zip(m.sums, centre, strict=True)])
                values = ((x - centre) - rest) @ axes
                whitened = [[None if np.isnan(v) else v for v in row] for row in values.tolist()]
                columns = [part.column("id"), part.column("dims"), pa.array(deviations(x, m.n, m.sums), pa.int64())]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(whitened, pa.list_(pa.float64()))], ["id", "dims", "deviation", "whitened"])

    kind = f"id {source.schema['id'].dataType.simpleString()}, dims long, deviation long, whitened array<double>"
    projected = materialize(source.mapInArrow(project, kind))
    spark = vectors.sparkSession
    errors = identity_errors(projected, components)
    rows = [(dims, i, m.n, share[i], errors.get(dims)) for dims, (m, axes, share) in fits.items() for i in range(axes.shape[1])]
    # As many rows as there are lengths and components.
    of_component = F.broadcast(spark.createDataFrame(rows, "dims long, at int, n long, explained double, identity_error double"))
    entries = projected.select("id", "dims", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    result = entries.join(of_component, ["dims", "at"]).withColumn("component", F.col("at") + 1)
    return result.select(F.col("id").alias(id_col), "component", "n", "deviation", "whitened", "explained", "identity_error")


def identity_errors(projected: DataFrame, components: int) -> dict[int, float]:
    """For each vector length the largest entry of the whitened values' covariance minus the identity."""
    value = [F.get("whitened", F.lit(i)) for i in range(components)]
    pairs = [(i, j) for i in range(components) for j in range(i, components)]
    differences = [F.abs(F.covar_pop(value[i], value[j]) - (1.0 if i == j else 0.0)) for i, j in pairs]
    largest = F.array_max(F.array(*differences)).alias("error")
    return {r.dims: r.error for r in projected.groupBy("dims").agg(largest).collect()}


def whitening_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first eight whitened components of every embedding."""
    return whiten(read_table(spark, data_dir, "embeddings"))
