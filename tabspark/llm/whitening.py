"""Whitening of embeddings: leading principal components, scaled to unit variance.

The covariance is summed in the tasks. Its size is the square of the dimensions,
whatever the number of rows, so the driver solves for its eigenvectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabspark.llm.common import save
from tabspark.workers import ship_by_value

ship_by_value(__name__)

STEPS = 64              # entries become whole steps of 1 / STEPS
OFFSET = 1_000_000
LARGEST = 2.0**52       # entries of more steps can't be told apart in a double
NO_VARIANCE = 1e-12     # of the total: rounding errors make up the rest
CLUSTER = 1e-3          # eigenvalues this close, relative to the largest, need their vectors orthogonalised
WORDS = 1 << 26         # from this distance on, squares may leave 64 bits


# ---------------------------------------------------------------- eigenvectors

def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Householder reduction of a symmetric ``matrix``: diagonal, off-diagonal and reflectors."""
    a = np.array(matrix, float)
    reflectors = []
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        length = -np.copysign(np.linalg.norm(v), v[0])
        v[0] -= length
        if length:
            v /= np.linalg.norm(v)
        rest = a[k + 1:, k + 1:]
        p = rest @ v
        p -= (v @ p) * v
        rest -= 2 * (np.outer(v, p) + np.outer(p, v))
        a[k + 1, k] = length
        reflectors.append(v)
    return a.diagonal().copy(), a.diagonal(-1).copy(), reflectors


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues of a tridiagonal matrix, falling, by bisection over Sturm counts."""
    reach = np.abs(np.append(off, 0)) + np.abs(np.append(0, off))
    low, high = np.full(k, (diagonal - reach).min()), np.full(k, (diagonal + reach).max())
    tiny = np.finfo(float).eps ** 2 * max(np.abs(diagonal).max(), 1e-200)
    while True:
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high)).all():
            return high
        pivot, above = diagonal[0] - middle, np.zeros(k, int)
        above += pivot > 0
        for d, e in zip(diagonal[1:], off):
            pivot = d - middle - e * e / np.where(np.abs(pivot) < tiny, -tiny, pivot)
            above += pivot > 0
        more = above > np.arange(k)     # more than the wanted number lie above the middle
        low, high = np.where(more, middle, low), np.where(more, high, middle)


def eigenvectors(diagonal: np.ndarray, off: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors of a tridiagonal matrix, one row for each of its falling ``values``, by inverse iteration."""
    n, scale = len(diagonal), max(np.abs(values).max(), np.abs(diagonal).max())
    matrix = np.diag(diagonal) + np.diag(off, 1) + np.diag(off, -1)
    rng = np.random.default_rng(0)
    vectors = np.zeros((len(values), n))
    for i, value in enumerate(values):
        near = vectors[:i][values[:i] - value < CLUSTER * scale]
        shifted = matrix - (value + (i + 1) * np.finfo(float).eps * scale) * np.eye(n)
        v = rng.standard_normal(n)
        for _ in range(6):
            v = np.linalg.solve(shifted, v)
            for _ in range(2):
                v /= np.linalg.norm(v)
                v -= near.T @ (near @ v)
            v /= np.linalg.norm(v)
        vectors[i] = v
    return vectors


def leading_components(covariance: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``k`` falling eigenvalues of ``covariance`` and their unit eigenvectors as rows, without those of no variance."""
    total = np.trace(covariance)
    if not total > 0:
        return np.zeros(0), np.zeros((0, len(covariance)))
    diagonal, off, reflectors = tridiagonal(covariance / total)
    values = leading_eigenvalues(diagonal, off, min(k, len(diagonal)))
    values = values[values > NO_VARIANCE]
    vectors = eigenvectors(diagonal, off, values)
    for v in reversed(reflectors):
        tail = vectors[:, -len(v):]
        tail -= 2 * np.outer(tail @ v, v)
    return values * total, vectors


# ---------------------------------------------------------------- sums over the rows

def vectors_of(column: pa.Array) -> np.ndarray:
    """A list column without nulls, all of one length, as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def dimension_sums(fit: DataFrame) -> tuple[int, list[int]]:
    """The number of vectors ``x`` and their exact sum in each dimension."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums = 0, 0
        for batch in batches:
            x = vectors_of(batch.column(0))
            high, low = (x >> 32).sum(axis=0).astype(object), (x & 0xFFFFFFFF).sum(axis=0).astype(object)
            n, sums = n + len(x), sums + (high * 2**32 + low)
        if n:
            totals = pa.array([Decimal(s) for s in sums], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([pa.array(range(len(sums)), pa.int32()), pa.array([n] * len(sums), pa.int64()), totals], ["i", "n", "s"])

    rows = fit.select("x").mapInArrow(run, "i int, n long, s decimal(38,0)").groupBy("i").agg(F.sum("n"), F.sum("s")).orderBy("i").collect()
    return (rows[0][1] if rows else 0), [int(r[2]) for r in rows]


def covariance(fit: DataFrame, n: int, centre: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Covariance, with divisor ``n``, of the vectors ``x`` less ``centre``, projected on the columns of ``axes``."""
    k = axes.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, k))
        for batch in batches:
            z = (vectors_of(batch.column(0)) - centre) @ axes
            total += z.T @ z
        yield pa.RecordBatch.from_arrays([pa.array(range(k * k), pa.int32()), pa.array(total.ravel())], ["cell", "s"])

    cells = fit.select("x").mapInArrow(run, "cell int, s double").groupBy("cell").agg(F.sum("s").alias("s")).orderBy("cell").collect()
    return np.array([r.s for r in cells]).reshape(k, k) / n


def deviations(x: np.ndarray, n: int, sums: np.ndarray) -> list[int]:
    """For each row of ``x`` the exact sum over dimensions of ``(n * x - sums)**2``.

    With ``y`` the distance from the rounded mean and ``rest`` what its rounding
    left over, that is ``n**2 * sum(y**2) - 2 * n * sum(y * rest) + sum(rest**2)``.
    """
    mean = np.array([round(s / n) for s in map(int, sums)], np.int64)
    rest = np.array([int(s) - n * int(m) for s, m in zip(sums, mean)], object)
    y = x - mean
    if n * np.abs(y).max(initial=0) * y.shape[1] < 2**62 and np.abs(y).max(initial=0) < WORDS:
        squares, products = (y * y).sum(axis=1), y @ rest.astype(np.int64)
    else:
        y = y.astype(object)
        squares, products = (y * y).sum(axis=1), y @ rest
    constant = int((rest * rest).sum())
    return [n * n * int(a) - 2 * n * int(b) + constant for a, b in zip(squares, products)]


# ---------------------------------------------------------------- the operator

@dataclass
class Whitening:
    """Fitted components: ``axes`` projects a vector less the mean on them, scaled to unit variance."""

    n: int
    sums: list[int]
    axes: np.ndarray
    explained: list[float]
    identity_error: float


def steps(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """``vec_id`` and the vector in whole steps, ``x``, without rows that have no such vector."""
    usable = F.forall(column, lambda c: F.coalesce(F.abs(c.cast("double")) < LARGEST / STEPS, F.lit(False)))
    x = F.transform(column, lambda c: F.floor(c.cast("double") * STEPS) + OFFSET)
    return vectors.where(F.col(column).isNotNull() & (F.size(column) > 0) & usable).select("vec_id", x.alias("x"))


def fit(rows: DataFrame, components: int = 16) -> Whitening | None:
    """Fit the leading ``components`` over each distinct vector ``x`` of ``rows`` once; None without rows.

    Vectors of another length than most distinct ones have are left out.
    """
    distinct = save(rows.select("x").distinct())
    length = distinct.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    if not length:
        return None
    distinct = distinct.where(F.size("x") == length.d)
    n, sums = dimension_sums(distinct)
    centre = np.array([s / n for s in sums])
    spread = covariance(distinct, n, centre, np.eye(length.d))
    values, vectors = leading_components(spread, components)
    axes = (vectors / np.sqrt(values)[:, None]).T
    error = np.abs(covariance(distinct, n, centre, axes) - np.eye(len(values))).max() if len(values) else 0.0
    return Whitening(n, sums, axes, [float(v) for v in values / max(np.trace(spread), 1e-300)], float(error))


def whiten(vectors: DataFrame, components: int = 16, column: str = "embedding") -> DataFrame:
    """One row per vector and component: the vector's whitened coordinate and how well the fit holds.

    ``deviation`` is ``n**2`` times the squared distance from the mean, in steps, or NULL beyond 38 digits.
    Left out are vectors that are null, empty or of another length than most, and
    those with an entry that is null, not finite or beyond 2**46. Repeated rows stay but count once in the fit.
    Directions without variance give no component, so there are fewer rows if vectors are few or constant. No column but
    ``vec_id`` and ``column`` is read.
    """
    rows = steps(vectors, column)
    schema = "vec_id long, deviation decimal(38,0), whitened array<double>"
    model = fit(rows, components)
    if model is None:
        model = Whitening(1, [], np.zeros((0, 0)), [], 0.0)
    n, sums, axes = model.n, np.array(model.sums, object), model.axes
    centre = np.array([s / n for s in model.sums])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = vectors_of(batch.column(1))
            if len(x):
                far = pa.array([Decimal(d) if d < 10**38 else None for d in deviations(x, n, sums)], pa.decimal128(38, 0))
                yield pa.RecordBatch.from_arrays([batch.column(0), far, pa.array(list((x - centre) @ axes), pa.list_(pa.float64()))], ["vec_id", "deviation", "whitened"])

    found = rows.where(F.size("x") == len(model.sums)).select(F.col("vec_id").cast("long"), "x").mapInArrow(run, schema)
    explained = F.array(*map(F.lit, model.explained)).cast("array<double>")
    return found.select("vec_id", "deviation", F.posexplode("whitened").alias("i", "whitened")).select(
        "vec_id", (F.col("i") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("i")).alias("explained"), F.lit(model.identity_error).alias("identity_error"))
