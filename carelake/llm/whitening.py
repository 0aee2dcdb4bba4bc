"""Whitening of vectors by the leading components of their covariance.

Spark sums the covariance; the matrix itself is only as large as the vectors
are long.  Its spectrum is then sliced: the signs of the pivots in the LDL'
factorization of the shifted matrix tell how many eigenvalues lie above the
shift, so bisection isolates each leading eigenvalue by its number.  Rayleigh
quotient iteration converges on it, and two more counts certify the number.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EPS = np.finfo(float).eps


@dataclass(frozen=True)
class Whitening:
    """Centre and leading components of ``n`` vectors, in falling order of variance."""

    n: int
    mean: np.ndarray
    variances: np.ndarray
    axes: np.ndarray
    total_variance: float


# ---------------------------------------------------------------------------
# Spectrum slicing
# ---------------------------------------------------------------------------

def _tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the same eigenvalues, by Householder reflections."""
    a = matrix.copy()
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        v[0] += math.copysign(np.linalg.norm(v), v[0])
        norm = np.linalg.norm(v)
        if norm:
            v /= norm
            a[k + 1 :, k:] -= 2 * np.outer(v, v @ a[k + 1 :, k:])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ v, v)
    return a.diagonal().copy(), a.diagonal(1).copy()


class _Spectrum:
    """Counts eigenvalues of a symmetric matrix; the reflections above keep the inertia of every shift."""

    def __init__(self, matrix: np.ndarray):
        diagonal, off = _tridiagonal(matrix)
        self.diagonal, self.squares = diagonal.tolist(), [0.0, *(off * off).tolist()]
        self.scale = float(np.abs(matrix).sum(axis=1).max())

    def above(self, shift: float) -> int:
        """Number of eigenvalues above ``shift``: the positive pivots D of LDL' = matrix - shift."""
        count, pivot = 0, 1.0
        for entry, square in zip(self.diagonal, self.squares):
            pivot = entry - shift - square / pivot
            if abs(pivot) < EPS * EPS * self.scale:
                pivot = -EPS * EPS * self.scale
            count += pivot > 0
        return count


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a covariance, falling, and their unit eigenvectors as rows.

    Components without variance are left out.  Equal eigenvalues get an
    orthonormal basis of their common space.
    """
    width = len(matrix)
    values, axes = [], np.zeros((0, width))
    if not matrix.any():
        return np.array(values), axes
    spectrum, unit, rng = _Spectrum(matrix), np.eye(width), np.random.default_rng(0)
    near = 8 * width * EPS * spectrum.scale
    for number in range(1, min(count, width) + 1):
        low, high = -near, spectrum.scale + near

        def halve() -> None:
            nonlocal low, high
            middle = (low + high) / 2
            if spectrum.above(middle) >= number:
                low = middle
            else:
                high = middle

        while high - low > near and (spectrum.above(low), spectrum.above(high)) != (number, number - 1):
            halve()
        if high <= 2 * near:
            break
        axis, shift, settled = rng.standard_normal(width), (low + high) / 2, False
        for _ in range(200):
            try:
                axis = np.linalg.solve(matrix - shift * unit, axis)
            except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
                shift += EPS * spectrum.scale
                continue
            for _ in range(2):
                axis -= axes.T @ (axes @ axis)
                axis /= np.linalg.norm(axis)
            value = float(axis @ matrix @ axis)
            inside = low - near <= value <= high + near
            if settled and inside:
                break
            settled = inside and np.linalg.norm(matrix @ axis - value * axis) <= near
            if not settled:
                halve()
            shift = value if inside else (low + high) / 2
        if value <= near:
            break
        if not spectrum.above(value + 2 * near) < number <= spectrum.above(value - 2 * near):
            raise ArithmeticError(f"component {number} is not certified")
        values.append(value)
        axes = np.vstack([axes, axis])
    return np.array(values), axes


# ---------------------------------------------------------------------------
# Sums over all vectors
# ---------------------------------------------------------------------------

def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of equal length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _lines(numbers: list[int], values: np.ndarray) -> pa.RecordBatch:
    ends = np.arange(len(numbers) + 1) * (values.shape[1] if len(numbers) else 0)
    return pa.record_batch(
        [pa.array(numbers, pa.int32()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values.ravel(), pa.float64()))],
        names=["line", "values"],
    )


def _total(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of the matrices that ``part`` makes of blocks of vectors.

    Each task adds up its own blocks; the lines of these sums are then dealt
    over tasks by number.  Only the final matrix comes to the driver.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                made = part(_matrix(batch.column(0)))
                total = made if total is None else total + made
        if total is not None:
            yield _lines(list(range(len(total))), total)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines: dict[int, np.ndarray] = {}
        for batch in batches:
            if batch.num_rows:
                for line, values in zip(batch.column(0).to_pylist(), _matrix(batch.column(1))):
                    lines[line] = lines.get(line, 0.0) + values
        if lines:
            yield _lines(list(lines), np.array(list(lines.values())))

    schema = "line int, values array<double>"
    rows = vectors.mapInArrow(blocks, schema).repartition("line").mapInArrow(add, schema).collect()
    return np.array([r["values"] for r in sorted(rows, key=lambda r: r["line"])])


def covariance(vectors: DataFrame, mean: np.ndarray, n: int) -> np.ndarray:
    """Covariance (divisor ``n``) of the one column of ``vectors``, centred before multiplying."""

    def products(x: np.ndarray) -> np.ndarray:
        x = x - mean
        return x.T @ x

    return _total(vectors, products) / n


# ---------------------------------------------------------------------------
# Whitening
# ---------------------------------------------------------------------------

def usable_vectors(table: DataFrame, vector: str = "embedding") -> DataFrame:
    """Rows whose vector is there and has only finite entries; of several lengths, the commonest stays (ties: the longest)."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = table.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & finite)
    length = kept.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return kept.where(F.size(vector) == (length["length"] if length else 0))


def fit(vectors: DataFrame, components: int = 32, vector: str = "embedding") -> Whitening:
    """Learn the whitening of ``vectors``, which hold only what ``usable_vectors`` keeps."""
    values = vectors.select(F.col(vector).cast("array<double>"))
    sums = _total(values, lambda x: np.append(x.sum(axis=0), len(x))[None, :])
    if not len(sums):
        return Whitening(0, np.zeros(0), np.zeros(0), np.zeros((0, 0)), 0.0)
    n = int(sums[0, -1])
    mean = sums[0, :-1] / n
    matrix = covariance(values, mean, n)
    variances, axes = leading_components((matrix + matrix.T) / 2, components)
    return Whitening(n, mean, variances, axes, float(np.trace(matrix)))


def whiten(vectors: DataFrame, model: Whitening, vector: str = "embedding", into: str = "whitened") -> DataFrame:
    """Replace ``vector`` by ``into``: its projections on the model's axes, each with variance one.

    The other columns stay.  Vectors must have the length the model learned.
    """
    scaled = (model.axes / np.sqrt(model.variances)[:, None]).T if len(model.axes) else np.zeros((len(model.mean), 0))
    mean = model.mean
    others = [c for c in vectors.columns if c not in (vector, into)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                made = _lines([0] * batch.num_rows, (_matrix(batch.column(len(others))) - mean) @ scaled).column(1)
                yield pa.record_batch([*batch.columns[: len(others)], made], names=[*others, into])

    rows = vectors.select(*others, F.col(vector).cast("array<double>"))
    return rows.mapInArrow(run, rows.select(*others, F.col(vector).alias(into)).schema)
