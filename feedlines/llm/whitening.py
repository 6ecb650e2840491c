"""Whitening embeddings: uncorrelated components of variance 1, the strongest first.

Sums and the covariance are added up by the tasks, each over its own rows. Only one number for each
place of a vector, then one for each pair of places, come to Spark's driver. There the covariance is
brought to tridiagonal form by Householder reflections. Its leading eigenvalues are found by
bisection with Sturm counts, and their vectors by inverse iteration; vectors of eigenvalues that lie
close together are made orthogonal again. The few components then go to every task, which projects
its rows on them.

Entries are first rounded down to whole steps, so that sums are exact in any order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

#: An entry c becomes the whole number floor(STEPS * c) + SHIFT.
STEPS, SHIFT = 1024, 100_000
#: Larger entries can't be added up exactly; their vectors are left out like those with a NaN.
LARGEST = float(1 << 20)
#: Eigenvalues closer than this share of the largest belong to one cluster.
CLOSE = 1e-3


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, side diagonal and Householder vectors that bring a symmetric matrix to that form."""
    rest, mirrors = matrix.astype(np.float64).copy(), []
    side = np.zeros(max(len(rest) - 1, 0))
    for i in range(len(rest) - 1):
        column = rest[i + 1:, i].copy()
        length = np.linalg.norm(column)
        side[i] = -np.copysign(length, column[0])
        column[0] -= side[i]
        size = np.linalg.norm(column)
        mirror = column / size if size else column
        part = rest[i + 1:, i + 1:]
        moved = part @ mirror
        moved -= (mirror @ moved) * mirror
        part -= 2 * (np.outer(mirror, moved) + np.outer(moved, mirror))
        mirrors.append(mirror)
    return np.diag(rest).copy(), side, mirrors


def leading_eigenvalues(diagonal: np.ndarray, side: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues of a tridiagonal matrix, largest first.

    A Sturm count tells how many eigenvalues lie below a value; each interval is halved by it until
    no double lies inside.
    """
    reach = np.abs(np.concatenate([[0], side])) + np.abs(np.concatenate([side, [0]]))
    tiny = np.finfo(np.float64).tiny / np.finfo(np.float64).eps
    low, high = np.full(count, (diagonal - reach).min()), np.full(count, (diagonal + reach).max())
    wanted = len(diagonal) - np.arange(count)  # eigenvalues up to and with the one sought
    while True:
        middle = low + (high - low) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        below, pivot = np.zeros(count, np.int64), np.ones(count)
        for d, e in zip(diagonal, np.concatenate([[0], side])):
            pivot = d - middle - e * e / pivot
            pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
            below += pivot < 0
        high, low = np.where(below >= wanted, middle, high), np.where(below >= wanted, low, middle)


def eigenvectors(diagonal: np.ndarray, side: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors (rows) of a tridiagonal matrix for eigenvalues in falling order."""
    matrix = np.diag(diagonal) + np.diag(side, 1) + np.diag(side, -1)
    scale = max(np.abs(matrix).max(), np.finfo(np.float64).tiny)
    rng, found = np.random.default_rng(0), []
    cluster = 0
    for i, value in enumerate(values):
        if i and values[i - 1] - value > CLOSE * scale:
            cluster = i
        # Equal eigenvalues are set apart a little, and none is hit exactly.
        shifted = matrix - (value + (i - cluster + 1) * 4 * np.finfo(np.float64).eps * scale) * np.eye(len(matrix))
        vector = rng.standard_normal(len(matrix))
        for _ in range(4):
            vector = np.linalg.solve(shifted, vector / np.linalg.norm(vector))
            vector /= np.linalg.norm(vector)
            for _ in range(2):
                for other in found[cluster:]:
                    vector -= (vector @ other) * other
                vector /= np.linalg.norm(vector)
        found.append(vector)
    return np.array(found).reshape(len(values), len(matrix))


def principal_components(covariance: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The leading eigenvalues of a covariance matrix and their unit eigenvectors (rows).

    Directions without variance, up to rounding, are left out.
    """
    diagonal, side, mirrors = tridiagonal(covariance)
    values = leading_eigenvalues(diagonal, side, min(count, len(diagonal)))
    values = values[values > len(diagonal) * 1e-13 * max(values.max(initial=0), 0)]
    vectors = eigenvectors(diagonal, side, values)
    for i in range(len(mirrors) - 1, -1, -1):
        vectors[:, i + 1:] -= 2 * np.outer(vectors[:, i + 1:] @ mirrors[i], mirrors[i])
    return values, vectors


@dataclass
class Whitening:
    """What whitens a vector: the sums it is centred by, and components with their variances."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def apply(self, whole: np.ndarray) -> np.ndarray:
        """Whitened rows: one value for each component."""
        return (whole - self.sums / self.n) @ (self.components / np.sqrt(self.variances)[:, None]).T

    def deviations(self, whole: np.ndarray) -> list[int]:
        """For each row, the exact sum over its places of (n * x - sum of x)^2."""
        apart = self.n * whole - self.sums
        if np.abs(apart).max(initial=0) >= (2**62 / apart.shape[1]) ** 0.5:
            apart = apart.astype(object)  # the squares need more than 64 bits
        return (apart * apart).sum(axis=1).tolist()


def whole_rows(vectors: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors can be used, and these as rows of whole numbers."""
    entries = vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, size).astype(np.float64)
    usable = (np.abs(entries) < LARGEST).all(axis=1)  # false for NaN, which also stands for null
    return usable, np.floor(STEPS * entries[usable]).astype(np.int64) + SHIFT


def _totals(rows: DataFrame, size: int, add: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """``add`` of all rows of vectors: every task adds up its batches, and Spark adds up the tasks."""
    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(add(whole_rows(batch.column(0), size)[1]) for batch in batches if batch.num_rows)
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "total"])

    parts = rows.select("vector").mapInArrow(of_task, f"place long, total {kind}")
    summed = parts.groupBy("place").agg(F.sum("total")).toPandas().sort_values("place")
    return summed.iloc[:, 1].to_numpy()


def _products(values: np.ndarray) -> np.ndarray:
    return (values.T @ values).ravel()


def usable_vectors(docs: DataFrame, vector_column: str) -> tuple[DataFrame, int]:
    """The rows whose vector has the most common length (the longest of these), and that length."""
    rows = docs.withColumn("vector", F.col(vector_column).cast("array<double>"))
    lengths = rows.where(F.size("vector") > 0).groupBy(F.size("vector").alias("size")).count()
    common = lengths.orderBy(F.desc("count"), F.desc("size")).first()
    size = common["size"] if common else 0
    return rows.where((F.size("vector") == size) & (F.size("vector") > 0)), size


def learn_whitening(rows: DataFrame, size: int, components: int) -> Whitening | None:
    """The whitening of all usable rows; None if there are none."""
    sums = _totals(rows, size, lambda x: np.append(x.sum(axis=0), len(x)), "long")
    if not len(sums) or not sums[-1]:
        return None
    n, sums = int(sums[-1]), sums[:-1]
    mean = sums / n
    covariance = _totals(rows, size, lambda x: _products(x - mean), "double").reshape(size, size) / n
    variances, vectors = principal_components((covariance + covariance.T) / 2, components)
    return Whitening(n, sums, vectors, variances, float(np.trace(covariance)))


def identity_error(rows: DataFrame, size: int, learned: Whitening) -> float:
    """How far the covariance of the whitened rows, measured over all of them, is from the identity."""
    kept = len(learned.variances)
    products = _totals(rows, size, lambda x: _products(learned.apply(x)), "double").reshape(kept, kept)
    return float(np.abs(products / learned.n - np.eye(kept)).max())


def whiten(docs: DataFrame, components: int = 8, id_column: str = "vec_id",
           vector_column: str = "embedding") -> DataFrame:
    """Whitened vectors: a row for each usable row and component, numbered from 1 by falling variance.

    Columns: the id, component, n (usable rows), deviation (exact; see ``Whitening.deviations``),
    whitened, explained (the component's share of all variance) and identity_error (one value: how far
    the result is from uncorrelated). A vector is left out if it is null or empty, if an entry is null,
    not finite or beyond ``LARGEST``, or if its length isn't the most common one. Repeated rows count
    each time. Directions without variance give no component: equal vectors alone give no rows.
    """
    rows, size = usable_vectors(docs, vector_column)
    id_type = docs.schema[id_column].dataType
    schema = (f"id {id_type.simpleString()}, component int, n long, deviation decimal(38,0), whitened double, "
              "explained double, identity_error double")
    learned = learn_whitening(rows, size, components) if size else None
    if learned is None or not len(learned.variances):
        return docs.sparkSession.createDataFrame([], schema).withColumnRenamed("id", id_column)
    sent = docs.sparkSession.sparkContext.broadcast(learned)
    kept = len(learned.variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            usable, whole = whole_rows(batch.column(1), size)
            places = np.repeat(np.flatnonzero(usable), kept)
            deviations = pa.array(map(Decimal, sent.value.deviations(whole)), pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(places)), pa.array(np.tile(np.arange(kept), len(whole)), pa.int32()),
                deviations.take(pa.array(np.repeat(np.arange(len(whole)), kept))),
                pa.array(sent.value.apply(whole).ravel())], ["id", "place", "deviation", "whitened"])

    projected = rows.select(F.col(id_column).alias("id"), "vector").mapInArrow(
        project, f"id {id_type.simpleString()}, place int, deviation decimal(38,0), whitened double")
    shares = F.array(*(F.lit(float(v / learned.total_variance)) for v in learned.variances))
    return projected.select(
        F.col("id").alias(id_column), (F.col("place") + 1).alias("component"), F.lit(learned.n).cast("long").alias("n"),
        "deviation", "whitened", F.get(shares, "place").alias("explained"),
        F.lit(identity_error(rows, size, learned)).alias("identity_error"))
