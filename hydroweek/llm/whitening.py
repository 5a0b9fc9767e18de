"""Whitening of embeddings: projections on the principal components, each with variance 1.

Means and the centred covariance are computed where the vectors are; only one matrix with
the dimensions of a vector reaches the driver. There it is brought to tridiagonal form, its
leading eigenvalues are found by bisection and their vectors by inverse iteration. The
components are then sent to the tasks, which project all vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydroweek.llm.batches import schema_of, stored
from hydroweek.sources.tables import read_table

STEPS = 64
INVERSE_STEPS = 5
Vectors = Callable[[pa.RecordBatch], np.ndarray]


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal and Q with ``matrix`` = Q T Q', by Householder reflections."""
    a = matrix.astype(np.float64).copy()
    size = len(a)
    q = np.eye(size)
    for i in range(size - 2):
        v = a[i + 1:, i].copy()
        norm = np.linalg.norm(v)
        if norm == 0 or not v[1:].any():
            continue
        v[0] += np.copysign(norm, v[0])
        v /= np.linalg.norm(v)
        # Both sides at once: A - 2 v w' - 2 w v'.
        part = a[i + 1:, i + 1:]
        w = part @ v
        w -= (v @ w) * v
        part -= 2 * (np.outer(v, w) + np.outer(w, v))
        a[i + 1:, i] -= 2 * v * (v @ a[i + 1:, i])
        a[i, i + 1:] = a[i + 1:, i]
        q[:, i + 1:] -= 2 * np.outer(q[:, i + 1:] @ v, v)
    return a.diagonal().copy(), a.diagonal(1).copy(), q


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, number: int) -> np.ndarray:
    """The ``number`` largest eigenvalues of a tridiagonal matrix, falling, by bisection.

    The signs in a Sturm sequence at x tell how many eigenvalues lie below x.
    """
    reach = np.abs(np.r_[off, 0]) + np.abs(np.r_[0, off])
    low = np.full(number, (diagonal - reach).min())
    high = np.full(number, (diagonal + reach).max())
    scale = max(np.abs(low[0]), np.abs(high[0]), np.finfo(float).tiny)
    least = np.finfo(float).eps * scale * 1e-3
    high += 2 * np.finfo(float).eps * scale
    below = len(diagonal) - np.arange(number)  # the wanted one is the last of so many
    squares = np.r_[0, off ** 2]
    for _ in range(200):
        middle = (low + high) / 2
        if ((middle == low) | (middle == high)).all():
            break
        count = np.zeros(number, int)
        pivot = np.ones(number)
        for d, square in zip(diagonal, squares):
            pivot = d - middle - square / pivot
            pivot = np.where(np.abs(pivot) < least, -least, pivot)
            count += pivot < 0
        above = count < below
        low, high = np.where(above, middle, low), np.where(above, high, middle)
    return (low + high) / 2


def _solve(diagonal: np.ndarray, off: np.ndarray, value: float, right: np.ndarray) -> np.ndarray:
    """(T - value) x = right for a tridiagonal T, by elimination with row exchanges."""
    size = len(diagonal)
    least = np.finfo(float).eps * max(np.abs(diagonal).max(), np.abs(off).max(initial=0), np.finfo(float).tiny)
    rows = np.zeros((size, 3))
    x = right.copy()
    now = [diagonal[0] - value, off[0] if size > 1 else 0.0, 0.0]
    for i in range(size - 1):
        below = [off[i], diagonal[i + 1] - value, off[i + 1] if i + 2 < size else 0.0]
        if abs(below[0]) > abs(now[0]):
            now, below = below, now
            x[i], x[i + 1] = x[i + 1], x[i]
        if abs(now[0]) < least:
            now[0] = least
        rows[i] = now
        factor = below[0] / now[0]
        x[i + 1] -= factor * x[i]
        now = [below[1] - factor * now[1], below[2] - factor * now[2], 0.0]
    rows[-1] = now if abs(now[0]) >= least else [least, 0.0, 0.0]
    for i in range(size - 1, -1, -1):
        tail = rows[i, 1] * x[i + 1] if i + 1 < size else 0.0
        tail += rows[i, 2] * x[i + 2] if i + 2 < size else 0.0
        x[i] = (x[i] - tail) / rows[i, 0]
    return x


def principal_components(covariance: np.ndarray, number: int) -> tuple[np.ndarray, np.ndarray]:
    """The leading eigenvalues of a covariance, falling, and their unit vectors as columns.

    Eigenvalues that can't be told from 0 have no component. Vectors of eigenvalues that lie
    close together are kept orthogonal while they are found.
    """
    diagonal, off, q = tridiagonal(covariance)
    values = leading_eigenvalues(diagonal, off, min(number, len(diagonal)))
    size = max(np.abs(diagonal).max(), np.abs(off).max(initial=0))
    values = values[values > len(diagonal) * np.finfo(float).eps * size]
    draw = np.random.default_rng(1)
    found: list[np.ndarray] = []
    cluster = 0  # where the present run of close eigenvalues begins
    for i, value in enumerate(values):
        if i and values[i - 1] - value > 1e-3 * size:
            cluster = i
        x = draw.standard_normal(len(diagonal))
        for _ in range(INVERSE_STEPS):
            x = _solve(diagonal, off, value, x / np.linalg.norm(x))
            x /= np.linalg.norm(x)
            for _ in range(2):
                for other in found[cluster:]:
                    x -= (other @ x) * other
        found.append(x / np.linalg.norm(x))
    vectors = q @ np.array(found).T if found else np.empty((len(diagonal), 0))
    return values, vectors


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def squared_distances(x: np.ndarray, n: int, total: np.ndarray) -> list[int]:
    """The sum over a row's whole numbers x of (n x - total) squared, exactly."""
    fits = n * (int(np.abs(x).max(initial=0)) + 1) < 1 << 62
    apart = x.astype(np.int64 if fits else object) * n - total.astype(np.int64 if fits else object)
    if fits and int(np.abs(apart).max(initial=0)) ** 2 * x.shape[1] >= 1 << 62:
        apart = apart.astype(object)
    return (apart ** 2).sum(1).tolist()


def _sums(rows: DataFrame, vectors: Vectors, kind: str) -> dict[int, float]:
    """Sums over all rows of the numbers that ``vectors`` makes of a batch, by their place.

    Tasks add up their own rows first, so each of them sends as many numbers as there are places.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (vectors(batch).ravel() for batch in batches if batch.num_rows)
        total = next(parts, None)
        if total is not None:
            for part in parts:
                total = total + part
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size, dtype=np.int32)), pa.array(total)],
                                             ["place", "part"])

    total = F.sum(F.col("part").cast("decimal(38,0)" if kind == "long" else kind))
    return dict(rows.mapInArrow(add, f"place int, part {kind}").groupBy("place").agg(total).collect())


def covariance_of(rows: DataFrame, column: str, means: np.ndarray, n: int) -> np.ndarray:
    """The covariance of a column of vectors with the given means, centred before multiplying."""
    width = len(means)

    def products(batch: pa.RecordBatch) -> np.ndarray:
        centred = _matrix(batch.column(column), width) - means
        return centred.T @ centred

    sums = _sums(rows.select(column), products, "double")
    return np.array([sums[i] for i in range(width * width)]).reshape(width, width) / n


def whiten(vectors: DataFrame, number: int = 32, steps: int = STEPS, key: str = "vec_id",
           column: str = "embedding") -> DataFrame:
    """A row for each vector and component: the vector's ``key``, ``component`` (from 1), ``n``,
    ``deviation``, ``whitened``, ``explained`` and ``identity_error``.

    Entries are taken as whole numbers of 1/``steps``, rounded down, so sums are exact in any
    order. ``whitened`` has variance 1 over all vectors. ``deviation`` is the squared distance
    from the mean, times n squared, in those steps; ``explained`` is the component's share of the
    variance; ``identity_error`` is the largest entry of the whitened covariance minus
    the identity. Null vectors and those with a null or non-finite entry are left out; a
    repeated row counts and appears as often as it occurs. Vectors must have one length, and
    entries lie below 2^40 steps. There are fewer components if the vectors span fewer
    dimensions, and no rows if all vectors are equal.
    """
    spark = vectors.sparkSession
    bad = F.exists(column, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    grid = F.transform(column, lambda x: F.floor(x.cast("double") * steps))
    rows = stored(vectors.filter((F.size(column) > 0) & ~bad).select(F.col(key).alias("key"), grid.alias("x")), "vectors")
    n, width, least = rows.agg(F.count("*"), F.max(F.size("x")), F.min(F.size("x"))).first()
    if width != least:
        raise ValueError(f"vectors have {least} to {width} entries")
    kept = f"{schema_of(vectors, [key])}, "
    if not n:
        return spark.createDataFrame([], f"{kept}component int, n long, deviation decimal(38,0), whitened double, "
                                         "explained double, identity_error double")
    sums = _sums(rows.select("x"), lambda batch: _matrix(batch.column("x"), width).sum(0), "long")
    total = np.array([int(sums[i]) for i in range(width)], object)
    means = np.array([float(x // n) + float(x % n) / n for x in total])
    covariance = covariance_of(rows, "x", means, n)
    values, components = principal_components(covariance, number)
    explained = values / covariance.trace()
    sent = spark.sparkContext.broadcast((total, means, components / np.sqrt(values)))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, means, scaled = sent.value
        for batch in batches:
            x = _matrix(batch.column("x"), width)
            placed = (x - means) @ scaled
            ends = np.arange(len(x) + 1, dtype=np.int32) * placed.shape[1]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(squared_distances(x, n, total), pa.decimal128(38, 0)),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(placed.ravel()))], ["key", "deviation", "whitened"])

    found = stored(rows.mapInArrow(project, f"{schema_of(rows, ['key'])}, deviation decimal(38,0), whitened array<double>"),
                   "whitened")
    error = 0.0
    if len(values):
        sums = _sums(found.select("whitened"), lambda batch: _matrix(batch.column("whitened"), len(values)).sum(0), "double")
        centre = np.array([sums[i] for i in range(len(values))]) / n
        error = float(np.abs(covariance_of(found, "whitened", centre, n) - np.eye(len(values))).max())
    shares = F.array(*map(F.lit, explained.tolist())).cast("array<double>")
    return (found.select("key", "deviation", F.posexplode("whitened").alias("place", "value"))
            .select(F.col("key").alias(key), (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"),
                    "deviation", F.col("value").alias("whitened"), F.get(shares, F.col("place")).alias("explained"),
                    F.lit(error).alias("identity_error")))


def run_whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings on their 32 leading components. A deviation beyond 64 bits is null."""
    found = whiten(read_table(spark, data_dir, "embeddings"))
    return found.withColumn("deviation", F.expr("try_cast(deviation as long)"))
