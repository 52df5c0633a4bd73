"""Whitened embeddings: uncorrelated leading components, each with variance 1.

Three passes over the vectors: sums, the centred covariance, and the projection. Each task
adds up its own rows, and only sums are shuffled. The covariance has one row per dimension,
so it fits the driver, which finds the leading eigenvectors: Householder reflections make the
matrix tridiagonal, counting sign changes along its Sturm sequence brackets each eigenvalue,
and inverse iteration gives the vectors, made orthogonal again where eigenvalues lie close.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nightwatt.llm.words import to_batch
from nightwatt.sources.scratch import ScratchTables

_SUMS = T.StructType([T.StructField("row", T.IntegerType()), T.StructField("count", T.LongType()),
                      T.StructField("sums", T.ArrayType(T.DoubleType()))])


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(diagonal, off-diagonal, q) with q @ T @ q.T equal to the symmetric ``matrix``."""
    a, n = matrix.copy(), len(matrix)
    q = np.eye(n)
    for k in range(n - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        if length:
            v /= length
            a[k + 1:, k:] -= 2 * np.outer(v, v @ a[k + 1:, k:])
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ v, v)
            q[:, k + 1:] -= 2 * np.outer(q[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), q


def count_below(diagonal: np.ndarray, off: np.ndarray, x: np.ndarray) -> np.ndarray:
    """How many eigenvalues of the tridiagonal matrix lie below each ``x``: the negative
    terms of its Sturm sequence."""
    tiny = np.finfo(float).tiny / np.finfo(float).eps
    term = diagonal[0] - x
    below = (term < 0).astype(int)
    for d, e in zip(diagonal[1:], off):
        term = d - x - e * e / np.where(np.abs(term) < tiny, -tiny, term)
        below += term < 0
    return below


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` greatest eigenvalues, falling, each halved in until floats lie side by side."""
    n = len(diagonal)
    reach = np.abs(np.concatenate([off, [0]])) + np.abs(np.concatenate([[0], off]))
    low, high = np.full(k, (diagonal - reach).min()), np.full(k, (diagonal + reach).max())
    rank = n - 1 - np.arange(k)
    while True:
        middle = low + (high - low) / 2
        if np.all((middle <= low) | (middle >= high)):
            return middle
        above = count_below(diagonal, off, middle) <= rank
        low, high = np.where(above, middle, low), np.where(above, high, middle)


def solve_shifted(diagonal: np.ndarray, off: np.ndarray, shift: float, b: np.ndarray, least: float) -> np.ndarray:
    """x with (T - shift) x = b, by elimination with row exchanges; pivots are at least ``least``."""
    n = len(diagonal)
    d, upper, second, x = diagonal - shift, np.append(off, 0.0), np.zeros(n), b.copy()
    for i in range(n - 1):
        below, after = off[i], d[i + 1]
        if abs(below) > abs(d[i]):  # the next row has the larger pivot
            factor = d[i] / below
            d[i], d[i + 1] = below, upper[i] - factor * after
            upper[i], second[i], upper[i + 1] = after, upper[i + 1], -factor * upper[i + 1]
            x[i], x[i + 1] = x[i + 1], x[i] - factor * x[i + 1]
        else:
            factor = below / (d[i] if abs(d[i]) > least else least)
            d[i + 1] -= factor * upper[i]
            x[i + 1] -= factor * x[i]
    d = np.where(np.abs(d) > least, d, least)
    for i in range(n - 1, -1, -1):
        x[i] -= (upper[i] * x[i + 1] if i + 1 < n else 0) + (second[i] * x[i + 2] if i + 2 < n else 0)
        x[i] /= d[i]
    return x


def leading_components(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(values, vectors): the ``k`` greatest eigenvalues and, as columns, their unit vectors.

    The largest entry of each vector is positive. Values that are zero up to rounding are
    left out, so there may be fewer than ``k``.
    """
    diagonal, off, q = tridiagonal(matrix)
    values = leading_eigenvalues(diagonal, off, min(k, len(matrix)))
    scale = max(np.abs(diagonal).max(), np.abs(off).max(initial=0.0))
    values = values[values > len(matrix) * np.finfo(float).eps * scale]
    rng, found = np.random.default_rng(0), []
    for i, value in enumerate(values):
        close = [v for v, other in zip(found, values) if other - value < 1e-3 * scale]
        x = rng.normal(size=len(matrix))
        for _ in range(4):
            x = solve_shifted(diagonal, off, value, x / np.linalg.norm(x), np.finfo(float).eps * scale)
            for _ in range(2):
                x /= np.linalg.norm(x)
                for v in close:
                    x -= (v @ x) * v
        found.append(x / np.linalg.norm(x))
    vectors = q @ np.array(found).reshape(-1, len(matrix)).T
    return values, vectors * np.where(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(values))] < 0, -1, 1)


def matrix_of(vectors: pa.Array) -> np.ndarray:
    """Equally long vectors as the rows of a matrix of doubles."""
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(vectors), -1)


def summed(vectors: DataFrame, column: str, rows_of) -> tuple[int, np.ndarray]:
    """(number of vectors, matrix): the sum of ``rows_of`` over all blocks of vectors.

    Tasks send one row per row of their sum. Those are added up as they stream past, each
    row of the result in one task.
    """
    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = 0, 0.0
        for batch in batches:
            if len(batch):
                count, total = count + len(batch), total + rows_of(matrix_of(batch.column(0)))
        if count:
            yield to_batch([list(range(len(total))), [count] * len(total), total.tolist()], _SUMS)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, tuple[int, np.ndarray]] = {}
        for batch in batches:
            for row, count, sums in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), matrix_of(batch.column(2))):
                before = held.get(row, (0, 0.0))
                held[row] = before[0] + count, before[1] + sums
        if held:
            yield to_batch([list(held), [c for c, _ in held.values()], [s.tolist() for _, s in held.values()]], _SUMS)

    rows = (vectors.select(column).mapInArrow(part, _SUMS).repartition("row").mapInArrow(add, _SUMS)
            .orderBy("row").collect())
    return (rows[0]["count"] if rows else 0), np.array([r["sums"] for r in rows])


@dataclass
class Whitening:
    """What ``fit`` learned; ``apply`` projects vectors of the same length."""

    count: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    variance: float

    def apply(self, column: str) -> Column:
        """The whitened components of a vector column, as an array of doubles."""
        centre, scaled = self.sums / max(1, self.count), self.vectors / np.sqrt(self.values)

        @F.arrow_udf("array<double>")
        def whitened(vectors: pa.Array) -> pa.Array:
            found = (matrix_of(vectors) - centre) @ scaled
            ends = np.arange(len(vectors) + 1, dtype=np.int32) * found.shape[1]
            return pa.ListArray.from_arrays(pa.array(ends), pa.array(found.ravel()))

        return whitened(column)


def fit(vectors: DataFrame, column: str, k: int = 8) -> Whitening:
    """The ``k`` leading components of all ``vectors``, which must be equally long and
    without NULL. An empty table, or one whose vectors are all equal, has no components."""
    count, sums = summed(vectors, column, lambda x: x.sum(axis=0, keepdims=True))
    if not count or not sums.size:
        return Whitening(count, np.zeros(0), np.zeros(0), np.zeros((0, 0)), 0.0)
    centre = sums[0] / count

    def products(x: np.ndarray) -> np.ndarray:
        x = x - centre
        return x.T @ x

    covariance = summed(vectors, column, products)[1] / count
    values, components = leading_components((covariance + covariance.T) / 2, k)
    return Whitening(count, sums[0], values, components, float(np.trace(covariance)))


def finite(column: str) -> Column:
    """Whether a vector is there and holds finite numbers only."""
    return F.col(column).isNotNull() & F.forall(column, lambda c: c.isNotNull() & ~F.isnan(c.cast("double"))
                                                & (F.abs(c.cast("double")) < float("inf")))


def equally_long(table: DataFrame, column: str) -> DataFrame:
    """Rows whose vector has the most frequent length (of equally frequent ones the greatest)."""
    usual = table.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return table.where(F.size(column) == usual["length"]) if usual else table


def exact_deviation(column: str, count: int, sums: np.ndarray) -> Column:
    """The sum of (count * x - sum)^2 over the dimensions of whole vectors x, exact; NULL
    where it exceeds a long."""
    @F.arrow_udf("bigint")
    def deviation(vectors: pa.Array) -> pa.Array:
        x = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
        gap = count * x - sums  # wraps around like the total, which is right whenever it fits
        about = (((x - sums / count) * count) ** 2).sum(axis=1)
        return pa.array((gap * gap).sum(axis=1), mask=about > 9.2e18)

    return deviation(column)


def identity_error(table: DataFrame, column: str) -> float:
    """How far the covariance of whitened vectors is from the identity, at most. Their mean
    is zero, being distances from the mean."""
    count, products = summed(table, column, lambda x: x.T @ x)
    return float(np.abs(products / count - np.eye(len(products))).max()) if count else 0.0


def whitened_embeddings(spark: SparkSession, source_dir: str, k: int = 8) -> DataFrame:
    """All embeddings in whole numbers, whitened; one row per embedding and component.

    ``deviation`` is exact, and NULL where it exceeds a long. ``explained`` is the component's
    share of the variance.
    """
    table = spark.read.parquet(f"{source_dir}/embeddings.parquet")
    whole = equally_long(ScratchTables(spark, "whitening").keep(table.where(finite("embedding")).select(
        "vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * 1024) + 100000).alias("x"))), "x")
    model = fit(whole, "x", k)
    if not len(model.values):
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, "
                                         "explained double, identity_error double")
    whitened = whole.withColumn("whitened", model.apply("x"))
    error = identity_error(whitened, "whitened")
    shares = F.array(*[F.lit(float(v / model.variance)) for v in model.values])
    deviation = exact_deviation("x", model.count, model.sums.astype(np.int64))
    return (whitened.select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"), "deviation",
                    "whitened", F.get(shares, "at").alias("explained"), F.lit(error).alias("identity_error")))
