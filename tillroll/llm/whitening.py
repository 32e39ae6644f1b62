"""Whitening of vectors along their leading principal components.

The components are eigenvectors of the vectors' covariance.  They are found by
the Jacobi-Davidson method, which never forms that matrix: all it needs are
products of the covariance with a few vectors at a time, and each of these is
one pass of Spark over the table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.embeddings import dimension, scaled, summed

SCALE = 64
COMPONENTS = 32
#: Passes over the table for each set of correction equations.
INNER_STEPS = 6
MAX_ROUNDS = 100
_EPS = np.finfo(np.float64).eps
_LONG = 2**63


def _orthonormal(block: np.ndarray, to: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``block`` adds to the orthonormal ``to``."""
    sizes = np.linalg.norm(block, axis=0)
    block = block[:, sizes > 0] / sizes[sizes > 0]
    for _ in range(2):
        block = block - to @ (to.T @ block)
        # Directions that are already covered but for rounding add nothing.
        u, s, _ = np.linalg.svd(block, full_matrices=False)
        block = u[:, s > 1e-10]
    return block


def smallest_residual(apply: Callable[[np.ndarray], np.ndarray], right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of apply(x) = right, each column an equation of its own with a symmetric operator.

    The minimal residual method: Lanczos steps, one call of ``apply`` for all
    equations each, then per equation the combination of its Lanczos vectors
    that leaves the smallest residual.
    """
    size = np.linalg.norm(right, axis=0)
    basis = [right / np.where(size > 0, size, 1)]
    matrix = np.zeros((right.shape[1], steps + 1, steps))
    for i in range(steps):
        following = apply(basis[i])
        for _ in range(2):
            for j, vector in enumerate(basis):
                along = (vector * following).sum(axis=0)
                following = following - vector * along
                matrix[:, j, i] += along
        rest = np.linalg.norm(following, axis=0)
        rest[rest <= 1e-13 * np.abs(matrix[:, : i + 1, i]).max(axis=1)] = 0
        matrix[:, i + 1, i] = rest
        basis.append(np.where(rest > 0, following / np.where(rest > 0, rest, 1), 0))
    result = np.zeros_like(right)
    for k in range(right.shape[1]):
        weights = np.linalg.lstsq(matrix[k], np.eye(steps + 1)[0] * size[k], rcond=1e-14)[0]
        result[:, k] = sum(w * vector[:, k] for w, vector in zip(weights, basis))
    return result


def leading_eigenpairs(product: Callable[[np.ndarray], np.ndarray], size: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and unit eigenvectors of a symmetric positive matrix.

    ``product`` multiplies the matrix by a block of columns.  Pairs whose
    residual is down to rounding are locked, largest first; the others are
    improved by solving their projected correction equations together and
    taking the solutions into the search space.
    """
    wanted = min(wanted, size)
    locked, values = np.empty((size, 0)), np.empty(0)
    space = np.linalg.qr(np.random.default_rng(0).normal(size=(size, wanted)))[0]
    image = product(space)
    for _ in range(MAX_ROUNDS):
        inner = space.T @ image
        ritz, turn = np.linalg.eigh((inner + inner.T) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        space, image = space @ turn, image @ turn
        missing = wanted - len(values)
        residual = image[:, :missing] - space[:, :missing] * ritz[:missing]
        residual -= locked @ (locked.T @ residual)
        largest = max(ritz[0], *values[:1], 0.0)
        exact = np.linalg.norm(residual, axis=0) <= size * _EPS * largest
        if space.shape[1] + len(values) == size:
            exact[:] = True  # The space is complete, so only rounding is left.
        n = missing if exact.all() else int(exact.argmin())
        locked, values = np.concatenate([locked, space[:, :n]], axis=1), np.append(values, ritz[:n])
        if len(values) == wanted:
            order = np.argsort(-values, kind="stable")
            return values[order], locked[:, order]
        space, image, ritz, residual = space[:, n:], image[:, n:], ritz[n:], residual[:, n:]
        missing -= n
        near = np.concatenate([locked, space[:, :missing]], axis=1)

        def projected(block: np.ndarray) -> np.ndarray:
            return block - near @ (near.T @ block)

        corrections = smallest_residual(
            lambda block: projected(product(block) - block * ritz[:missing]), -projected(residual), INNER_STEPS
        )
        if space.shape[1] > 4 * wanted:
            space, image = space[:, : 2 * wanted], image[:, : 2 * wanted]
        known = np.concatenate([locked, space], axis=1)
        added = _orthonormal(corrections, known)
        if not added.shape[1]:
            added = _orthonormal(np.random.default_rng(len(values)).normal(size=(size, min(wanted, size - known.shape[1]))), known)
        space, image = np.concatenate([space, added], axis=1), np.concatenate([image, product(added)], axis=1)
    raise RuntimeError(f"{wanted - len(values)} components did not reach double precision in {MAX_ROUNDS} rounds")


@dataclass
class Whitening:
    """What is needed to whiten vectors of ``len(sums)`` entries, each taken as floor(SCALE * x)."""

    n: int
    sums: list[int]
    variances: np.ndarray
    components: np.ndarray
    explained: np.ndarray

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors less their mean, without losing digits to large sums."""
        whole = np.array([s // self.n for s in self.sums], np.int64)
        return (vectors - whole) - np.array([s % self.n / self.n for s in self.sums])

    def deviations(self, vectors: np.ndarray) -> list[int | None]:
        """Sum over the entries of (n * x - sum)^2, in whole numbers; null if it exceeds a long."""
        furthest = max(self.n * int(abs(v).max()) + abs(s) for v, s in zip(vectors.T, self.sums)) if len(vectors) else 0
        if furthest**2 * len(self.sums) < _LONG:
            return ((self.n * vectors - np.array(self.sums, np.int64)) ** 2).sum(axis=1).tolist()
        exact = ((self.n * vectors.astype(object) - np.array(self.sums, object)) ** 2).sum(axis=1)
        return [d if d < _LONG else None for d in exact]

    def whitened(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ self.components / np.sqrt(self.variances)


def _totals(vectors: DataFrame, length: int) -> tuple[int, list[int], list[int]]:
    """Number of finite vectors, and per entry the sums of the scaled values and of their squares."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, x in scaled(batch.column(0), length, SCALE):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(length, dtype=np.int32)), pa.array(np.full(length, len(x))), pa.array(x.sum(axis=0)),
                     pa.array([str(int(s)) for s in ((x.astype(object) if np.abs(x).max(initial=0) > 1 << 24 else x) ** 2).sum(axis=0)])],
                    ["entry", "n", "total", "squares"],
                )

    totals = [F.sum("n").alias("n"), F.sum("total").alias("total"), F.sum(F.col("squares").cast("decimal(28,0)")).alias("squares")]
    rows = vectors.mapInArrow(run, "entry int, n long, total long, squares string").groupBy("entry").agg(*totals).orderBy("entry").collect()
    return (rows[0]["n"] if rows else 0), [r["total"] for r in rows], [int(r["squares"]) for r in rows]


def fit_whitening(table: DataFrame, wanted: int = COMPONENTS) -> Whitening | None:
    """Fit on all finite vectors of the commonest length; None if there are none."""
    length = dimension(table)
    vectors = table.select("embedding")
    n, sums, squares = _totals(vectors, length) if length else (0, [], [])
    if not n:
        return None
    total_variance = sum(Fraction(q, n) - Fraction(s, n) ** 2 for q, s in zip(squares, sums))
    fitted = Whitening(n, sums, np.empty(0), np.empty((length, 0)), np.empty(0))
    width = min(wanted, length)

    def product(block: np.ndarray) -> np.ndarray:
        full = np.zeros((length, width))
        full[:, : block.shape[1]] = block

        def partial(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
            for _, x in scaled(batch.column(0), length, SCALE):
                centred = fitted.centred(x)
                yield centred.T @ (centred @ full)

        return summed(vectors, partial, length, width)[:, : block.shape[1]] / n

    values, components = leading_eigenpairs(product, length, wanted)
    # Directions in which the vectors do not vary cannot be scaled to variance 1.
    real = values > length * _EPS * max(values[0], 0.0)
    fitted.variances, fitted.components = values[real], components[:, real]
    fitted.explained = np.array([float(Fraction(v) / total_variance) for v in values[real]])
    return fitted


def identity_error(table: DataFrame, fitted: Whitening) -> float:
    """Largest absolute difference between the whitened vectors' covariance and the identity."""
    length, width = len(fitted.sums), len(fitted.variances)
    if not width:
        return 0.0

    def partial(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for _, x in scaled(batch.column(0), length, SCALE):
            whitened = fitted.whitened(x)
            yield np.concatenate([whitened.T @ whitened, whitened.sum(axis=0)[None]])

    sums = summed(table.select("embedding"), partial, width + 1, width) / fitted.n
    return float(np.abs(sums[:-1] - np.outer(sums[-1], sums[-1]) - np.eye(width)).max())


def whiten_vectors(table: DataFrame, wanted: int = COMPONENTS) -> DataFrame:
    """Every finite vector's coordinates along the leading components, each scaled to variance 1.

    Returns vec_id, component (from 1, by falling variance), n (vectors fitted
    on), deviation (squared distance from the mean times n^2, exact; null if it
    exceeds a long), whitened, explained (the component's share of all
    variance) and identity_error.  Vectors that are null, hold null or
    non-finite entries or are not of the commonest length have no rows and
    count nowhere; repeated rows count each time.  There are at most as many
    components as directions in which the vectors vary: none for a single
    vector or equal ones.
    """
    kind = table.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    fitted = fit_whitening(table, wanted)
    if fitted is None:
        return table.sparkSession.createDataFrame([], schema)
    error, length, width = identity_error(table, fitted), len(fitted.sums), len(fitted.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, x in scaled(batch.column("embedding"), length, SCALE):
                each = np.repeat(np.arange(len(rows)), width)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id").take(pa.array(rows[each])), pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), len(rows))),
                     pa.array(np.full(len(each), fitted.n)), pa.array(fitted.deviations(x), pa.int64()).take(pa.array(each)),
                     pa.array(fitted.whitened(x).ravel()), pa.array(np.tile(fitted.explained, len(rows))), pa.array(np.full(len(each), error))],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
                )

    return table.select("vec_id", "embedding").mapInArrow(run, schema)
