"""Whiten embeddings: project them on their principal components, each scaled to variance 1.

Tasks add up sums and then centred products of their own vectors; only a matrix as wide as a
vector is long reaches the driver.  There it is reduced to a tridiagonal one by Householder
reflections.  Sturm counts tell how many eigenvalues lie below a value, so bisection finds the
leading ones, and inverse iteration their vectors, made orthogonal again where eigenvalues are close.
The components are small and travel to the tasks, which project every vector.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COMPONENTS = 32
STEPS = 64
OFFSET = 1_000_000
# Entries beyond this can't be told apart in steps of 1/64.
LARGEST = 2.0**40
LEAST_SHARE = 1e-12


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, side diagonal and the orthogonal Q with ``matrix`` = Q T Q', by Householder reflections."""
    t, size = np.array(matrix, float), len(matrix)
    q = np.eye(size)
    for k in range(size - 2):
        v = t[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        if length == 0:
            continue
        v /= length
        t[k + 1:] -= 2 * np.outer(v, v @ t[k + 1:])
        t[:, k + 1:] -= 2 * np.outer(t[:, k + 1:] @ v, v)
        q[:, k + 1:] -= 2 * np.outer(q[:, k + 1:] @ v, v)
    return np.diag(t).copy(), np.diag(t, -1).copy(), q


def count_below(diagonal: np.ndarray, side: np.ndarray, values: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix are below each value: the negative pivots of its Sturm sequence."""
    tiny = np.finfo(float).tiny / np.finfo(float).eps
    below, pivot = np.zeros(len(values), np.int64), np.ones(len(values))
    for i, d in enumerate(diagonal):
        pivot = d - values - (side[i - 1] ** 2 / pivot if i else 0.0)
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        below += pivot < 0
    return below


def leading_eigenvalues(diagonal: np.ndarray, side: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues, falling, by bisection until the bounds are neighbours."""
    reach = np.abs(np.append(side, 0)) + np.abs(np.append(0, side))
    low, high = np.full(count, (diagonal - reach).min()), np.full(count, (diagonal + reach).max())
    wanted = len(diagonal) - 1 - np.arange(count)
    width = np.finfo(float).eps * max(abs(low[0]), abs(high[0]))
    high = high + width
    while (high - low).max(initial=0) > width:
        middle = (low + high) / 2
        if ((middle == low) | (middle == high)).all():
            break
        above = count_below(diagonal, side, middle) <= wanted
        low, high = np.where(above, middle, low), np.where(above, high, middle)
    return (low + high) / 2


def _solve(diagonal: np.ndarray, side: np.ndarray, value: float, right: np.ndarray, tiny: float) -> np.ndarray:
    """Solve (T - value) x = right for a tridiagonal T, exchanging rows for the larger pivot."""
    n = len(diagonal)
    main, upper, second = diagonal - value, np.append(side, 0.0), np.zeros(n)
    x = right.copy()
    for i in range(n - 1):
        lower = side[i]
        if abs(lower) > abs(main[i]):
            main[i], lower = lower, main[i]
            upper[i], main[i + 1] = main[i + 1], upper[i]
            second[i], upper[i + 1] = upper[i + 1], 0.0
            x[i], x[i + 1] = x[i + 1], x[i]
        factor = lower / (main[i] if abs(main[i]) > tiny else tiny)
        main[i + 1] -= factor * upper[i]
        upper[i + 1] -= factor * second[i]
        x[i + 1] -= factor * x[i]
    for i in range(n - 1, -1, -1):
        rest = x[i] - (upper[i] * x[i + 1] if i + 1 < n else 0.0) - (second[i] * x[i + 2] if i + 2 < n else 0.0)
        x[i] = rest / (main[i] if abs(main[i]) > tiny else np.copysign(tiny, main[i]))
    return x


def eigenvectors(diagonal: np.ndarray, side: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors of a tridiagonal matrix, one row for each of the falling ``values``, by inverse iteration.

    A vector is kept orthogonal to those of the same cluster, whose eigenvalues are close to its own.
    """
    scale = np.abs(diagonal).max(initial=0) + 2 * np.abs(side).max(initial=0) or 1.0
    found, rng, first, shift = np.zeros((len(values), len(diagonal))), np.random.default_rng(0), 0, np.inf
    for k, value in enumerate(values):
        if k and values[k - 1] - value > 1e-3 * scale:
            first = k
        # Equal eigenvalues are moved apart a little, or each would give the same vector.
        shift = min(value, shift - 4 * np.finfo(float).eps * scale) if k > first else value
        x = rng.standard_normal(len(diagonal))
        for _ in range(5):
            x = _solve(diagonal, side, shift, x / np.linalg.norm(x), np.finfo(float).eps * scale)
            x /= np.abs(x).max()
            for _ in range(2):
                x -= found[first:k].T @ (found[first:k] @ x)
        found[k] = x / np.linalg.norm(x)
    return found


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as rows."""
    diagonal, side, q = tridiagonal(matrix)
    values = leading_eigenvalues(diagonal, side, min(count, len(matrix)))
    return values, eigenvectors(diagonal, side, values) @ q.T


class Whitening(NamedTuple):
    """What is needed to whiten a vector of whole numbers: see ``fit_whitening``."""

    count: int
    sums: np.ndarray
    trace: float
    values: np.ndarray
    components: np.ndarray

    def centred(self, rows: np.ndarray) -> np.ndarray:
        """Rows less the mean, to full precision: the whole part of the mean goes first."""
        whole = self.sums // max(self.count, 1)
        return (rows - whole) - (self.sums - whole * self.count) / max(self.count, 1)

    def whitened(self, rows: np.ndarray) -> np.ndarray:
        return self.centred(rows) @ self.components.T / np.sqrt(self.values)


def usable(vector: Column) -> Column:
    """Whether a vector is there, isn't empty, and has neither null nor non-finite entries, nor any beyond 2**40."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda c: F.coalesce(F.abs(c) <= LARGEST, F.lit(False))), F.lit(False))


def _whole(column: pa.Array, size: int) -> np.ndarray:
    """Vectors as rows of whole numbers: steps of 1/64, moved by ``OFFSET``."""
    entries = pc.list_flatten(column).to_numpy(zero_copy_only=False).astype(float)
    return np.floor(entries.reshape(-1, size) * STEPS).astype(np.int64) + OFFSET


def _added(vectors: DataFrame, size: int, table: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all vectors of ``table``, which gives one for the rows of a batch.

    Each task adds up its own batches, and line by line the tasks' results are added too, so the driver gets one table.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                own = table(_whole(batch.column(0), size))
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total)), pa.int32()), pa.array(list(total))], ["line", "entries"])

    def merge(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(np.array(line) for batch in batches for line in batch.column("entries").to_pylist())
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([total])], ["line", "entries"])

    schema = f"line int, entries array<{kind}>"
    lines = vectors.mapInArrow(add, schema).groupBy("line").applyInArrow(merge, schema).collect()
    return np.array([r.entries for r in sorted(lines, key=lambda r: r.line)])


def fit_whitening(vectors: DataFrame, size: int, components: int = COMPONENTS) -> Whitening:
    """Means and leading components of all ``vectors``, a table whose only column has arrays of ``size`` usable entries.

    Components whose variance is nothing but rounding are left out, so there may be fewer than asked for.
    """
    counted = _added(vectors, size, lambda x: np.concatenate([[len(x)], x.sum(0)])[None], "long")
    if not len(counted):
        return Whitening(0, np.zeros(size, np.int64), 0.0, np.zeros(0), np.zeros((0, size)))
    fit = Whitening(int(counted[0, 0]), counted[0, 1:], 0.0, np.zeros(0), np.zeros((0, size)))

    def products(rows: np.ndarray) -> np.ndarray:
        centred = fit.centred(rows)
        return centred.T @ centred

    covariance = _added(vectors, size, products, "double") / fit.count
    values, found = leading_components(covariance, components)
    real = values > LEAST_SHARE * max(np.trace(covariance), np.finfo(float).tiny)
    return fit._replace(trace=float(np.trace(covariance)), values=values[real], components=found[real])


def whiten(embeddings: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Vectors on their leading principal components: (vec_id, n, deviation, whitened, explained, identity_error).

    Entries are first turned into whole numbers, floor(64 c) + 1,000,000.  ``whitened`` has a figure for each component in order of
    falling variance; ``explained`` is each one's share of all variance.  ``n`` is the number of vectors; ``deviation`` is
    the sum over dimensions of (n x - sum)**2, exact, and null if it doesn't fit in 64 bits.  ``identity_error`` is
    how far the covariance of all whitened vectors is from the identity matrix at most.

    Left out are null and empty vectors, those with a null, non-finite or excessive entry, and those not as long as most are (the
    longer, if two lengths are equally common).  Every row counts, repeated ones and those without an id too.  If the vectors vary in fewer
    directions than components are asked for, only those directions are returned.  An empty table gives no rows.
    """
    rows = embeddings.select("vec_id", F.col(column).cast("array<double>").alias("vector")).where(usable(F.col("vector")))
    common = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = common["size"] if common else 1
    rows = rows.where(F.size("vector") == size)
    fit = fit_whitening(rows.select("vector"), size, components)

    def spread(x: np.ndarray) -> np.ndarray:
        found = fit.whitened(x)
        return np.vstack([found.T @ found, found.sum(0)])

    spreads = _added(rows.select("vector"), size, spread, "double") / max(fit.count, 1) if len(fit.values) else np.zeros((1, 0))
    error = float(np.abs(spreads[:-1] - np.outer(spreads[-1], spreads[-1]) - np.eye(len(fit.values))).max(initial=0))
    explained = (fit.values / fit.trace).tolist() if fit.trace else []

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _whole(batch.column("vector"), size)
            apart = fit.count * x - fit.sums
            wide = np.abs(apart).astype(float).max(initial=0) ** 2 * size > 2.0**62
            exact = [sum(int(c) ** 2 for c in row) for row in apart] if wide else (apart**2).sum(1).tolist()
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array([d if d < 2**63 else None for d in exact], pa.int64()),
                 pa.array(list(fit.whitened(x)), pa.list_(pa.float64()))], ["vec_id", "deviation", "whitened"])

    kind = rows.schema["vec_id"].dataType.simpleString()
    found = rows.mapInArrow(project, f"vec_id {kind}, deviation long, whitened array<double>")
    return found.select("vec_id", F.lit(fit.count).cast("long").alias("n"), "deviation", "whitened",
                        F.lit(explained).cast("array<double>").alias("explained"), F.lit(error).alias("identity_error"))
