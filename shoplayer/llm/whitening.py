"""Whitening embeddings: uncorrelated directions of unit variance.

Tasks reduce the centred vectors to triangular factors by blockwise QR, and the
factors are joined in a tree.  Householder reflections make the last one
bidiagonal, the differential qd algorithm finds its singular values to high
relative accuracy, and twisted factorisations give the directions.  No
covariance matrix is formed, which would lose the small variances.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplayer.llm.common import stored

EPS = float(np.finfo(float).eps)
#: Bytes of triangular factors that one task joins.
JOINED_BYTES = 1 << 26


@dataclass
class Whitening:
    """The fit over ``n`` distinct vectors: ``sums`` by dimension, and directions (columns) with their ``variances``, largest first."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        """Whitened coordinates of rows; NaN in directions without variance."""
        scale = np.sqrt(np.where(self.variances > 0, self.variances, np.nan))
        return (vectors - self.sums / self.n) @ self.directions / scale


def bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, superdiagonal and right factor V of a square matrix U B V'."""
    a, size = matrix.copy(), len(matrix)
    right = np.eye(size)

    def mirror(x: np.ndarray) -> np.ndarray:
        """Unit normal of the reflection that turns ``x`` to its first axis, or zeros."""
        largest = np.abs(x).max()
        if not largest:
            return x
        normal = x / largest  # squares of tiny entries would vanish
        normal[0] += np.copysign(np.linalg.norm(normal), normal[0])
        return normal / np.linalg.norm(normal)

    for k in range(size):
        u = mirror(a[k:, k])
        a[k:, k:] -= 2 * np.outer(u, u @ a[k:, k:])
        if k + 2 < size:
            v = mirror(a[k, k + 1:])
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ v, v)
            right[:, k + 1:] -= 2 * np.outer(right[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def qd_step(q: np.ndarray, e: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray] | None:
    """One differential qd transform with a shift, or None if the shift is above the smallest eigenvalue."""
    new_q, new_e, d = np.empty_like(q), np.empty_like(e), q[0] - shift
    for k in range(len(e)):
        if d < 0:
            return None
        new_q[k] = d + e[k]
        if new_q[k] > 0:
            ratio = q[k + 1] / new_q[k]
            new_e[k], d = e[k] * ratio, d * ratio - shift
        else:
            new_e[k], d = 0.0, q[k + 1] - shift
    if d < 0:
        return None
    new_q[-1] = d
    return new_q, new_e


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Of a bidiagonal matrix, largest first, by qd transforms with shifts."""
    found, blocks = [], [(diagonal ** 2, above ** 2, 0.0)]
    while blocks:
        q, e, shifted = blocks.pop()
        while len(q) > 1:
            # An entry this small beside its neighbours splits the matrix without changing its eigenvalues.
            splits = np.flatnonzero(e <= EPS ** 2 * (shifted + np.minimum(q[:-1], q[1:])))
            if len(splits):
                k = int(splits[-1]) + 1
                blocks.append((q[:k], e[:k - 1], shifted))
                q, e = q[k:], e[k:]
                continue
            if q[0] * 1.5 < q[-1]:  # small values leave at the end
                q, e = q[::-1], e[::-1]
            # The last two rows alone have a smallest eigenvalue just above the whole matrix's.
            half, corner = (q[-2] + e[-1] + q[-1]) / 2, q[-2] * q[-1]
            guess = corner / (half + np.sqrt(max(half * half - corner, 0.0))) if half else 0.0
            for shift in (guess, guess * (1 - 1e-3), guess / 2, guess / 8, 0.0):
                step = qd_step(q, e, shift)
                if step:
                    (q, e), shifted = step, shifted + shift
                    break
        found.append(shifted + q[0])
    return np.sort(np.array(found))[::-1]


def twisted_solver(diagonal: np.ndarray, above: np.ndarray, value: float) -> tuple[int, Callable[[np.ndarray], np.ndarray]]:
    """Solve (B'B - value) x = y by a twisted factorisation; also the axis where the twist is.

    The matrix is factored from the top and from the bottom at once, and the twist
    goes where they meet with the smallest pivot: there an eigenvector is large.
    """
    size, q, e, product = len(diagonal), diagonal ** 2, above ** 2, diagonal[:-1] * above
    tiny = EPS * EPS * (q.max() + e.max(initial=0.0)) + np.finfo(float).tiny
    down, up, first, last = np.empty(size), np.empty(size), np.empty(size), np.empty(size)
    first[0] = -value
    for k in range(size - 1):
        down[k] = first[k] + q[k] or tiny
        first[k + 1] = first[k] * e[k] / down[k] - value
    last[-1] = q[-1] - value
    for k in range(size - 2, -1, -1):
        up[k + 1] = e[k] + last[k + 1] or tiny
        last[k] = last[k + 1] * q[k] / up[k + 1] - value
    pivots = first + last + value
    twist = int(np.where(np.isfinite(pivots), np.abs(pivots), np.inf).argmin())
    pivot = pivots[twist] if abs(pivots[twist]) > tiny else tiny

    def solve(y: np.ndarray) -> np.ndarray:
        x = y.copy()
        for k in range(twist):
            x[k + 1] -= product[k] / down[k] * x[k]
        for k in range(size - 1, twist, -1):
            x[k - 1] -= product[k - 1] / up[k] * x[k]
        x[twist] /= pivot
        for k in range(twist - 1, -1, -1):
            x[k] = (x[k] - product[k] * x[k + 1]) / down[k]
        for k in range(twist + 1, size):
            x[k] = (x[k] - product[k - 1] * x[k - 1]) / up[k]
        return x / np.linalg.norm(x / np.abs(x).max()) / np.abs(x).max()

    return twist, solve


def singular_directions(factor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared singular values, largest first, and right singular vectors (columns) of a square matrix."""
    diagonal, above, right = bidiagonal(factor)
    values = squared_singular_values(diagonal, above)
    square = np.diag(diagonal) + np.diag(above, 1)
    # Entries of the size of rounding errors would join what has nothing in common.
    joined = np.where(np.abs(above) > 8 * EPS * np.minimum(np.abs(diagonal[:-1]), np.abs(diagonal[1:])), above, 0.0)
    vectors, start, draw = np.empty_like(right), 0, np.random.default_rng(5)
    for k, value in enumerate(values):
        twist, solve = twisted_solver(diagonal, joined, value)
        # Vectors of nearly equal values are kept orthogonal, and turned to their own values together.
        group = vectors[:, start:k]
        vector = draw.standard_normal(len(values)) if k > start else np.eye(len(values))[twist]
        for _ in range(3):
            vector = solve(vector)
            for _ in range(2):
                vector = vector - group @ (group.T @ vector)
                vector /= np.linalg.norm(vector)
        vectors[:, k] = vector
        if k + 1 == len(values) or value - values[k + 1] > 1e-5 * value + 1e-11 * values[0]:
            if k > start:
                vectors[:, start:k + 1] = vectors[:, start:k + 1] @ np.linalg.svd(square @ vectors[:, start:k + 1])[2].T
            start = k + 1
    return values, right @ vectors


def fit(vectors: DataFrame, column: str = "embedding") -> Whitening | None:
    """Fit on the distinct vectors in ``column``, arrays of one length without nulls and non-finite numbers.

    Each distinct vector counts once, so that copies don't bend the directions.
    Sums of whole numbers are exact.  None without any vector.  Directions and
    variances are a matrix of the vectors' length, which the driver holds.
    """
    distinct = stored(vectors.select(F.col(column).alias("v")).groupBy("v").count().select("v"), "distinct-vectors")
    kind = vectors.schema[column].dataType.elementType.simpleString()

    def sums(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, n = 0, 0
        for frame in frames:
            if len(frame):
                total, n = total + np.stack(frame["v"].to_numpy()).sum(axis=0), n + len(frame)
        if n:
            yield pd.DataFrame({"total": [total], "n": [n]})

    parts = stored(distinct.mapInPandas(sums, f"total array<{kind}>, n long"), "vector-sums")
    n = parts.agg(F.sum("n")).first()[0]
    if not n:
        return None
    rows = parts.select(F.posexplode("total")).groupBy("pos").agg(F.sum("col").alias("s")).orderBy("pos").collect()
    total = np.array([r.s for r in rows])
    mean, size = total / n, len(total)

    def triangle(blocks: list[np.ndarray]) -> np.ndarray:
        upper = np.linalg.qr(np.vstack(blocks), mode="r")
        return np.vstack([upper, np.zeros((size - len(upper), size))])

    def reduced(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        upper = None
        for frame in frames:
            if len(frame):
                upper = triangle([np.stack(frame["v"].to_numpy()) - mean] + ([] if upper is None else [upper]))
        if upper is not None:
            yield pd.DataFrame({"node": [TaskContext.get().partitionId()], "factor": [upper.ravel()]})

    def joined(frame: pd.DataFrame) -> pd.DataFrame:
        upper = triangle([x.reshape(size, size) for x in frame.sort_values("node")["factor"]])
        return pd.DataFrame({"node": [frame["node"].iloc[0] // fan], "factor": [upper.ravel()]})

    fan = max(2, JOINED_BYTES // (8 * size * size))
    factors = stored(distinct.mapInPandas(reduced, "node long, factor array<double>"), "vector-factors")
    while factors.count() > 1:
        factors = stored(factors.groupBy(F.floor(F.col("node") / fan)).applyInPandas(joined, factors.schema), "vector-factors")
    factor = np.array(factors.first().factor).reshape(size, size)
    values, directions = singular_directions(factor)
    # What rounding leaves of a direction without variance is none.
    values = np.where(values > (EPS * size) ** 2 * values[0] + (EPS * np.abs(mean).max()) ** 2 * n, values, 0.0)
    return Whitening(n, total, directions, values / n, float((factor ** 2).sum() / n))


def leading(model: Whitening, count: int) -> Whitening:
    """The fit with its first ``count`` directions only."""
    return Whitening(model.n, model.sums, model.directions[:, :count], model.variances[:count], model.total_variance)


def identity_error(vectors: DataFrame, model: Whitening, column: str = "embedding") -> float | None:
    """Largest entry by which the whitened covariance of the distinct vectors differs from the identity.

    Directions without variance are left out; None if no other is left.
    """
    used = int((model.variances > 0).sum())
    if not used:
        return None
    some = leading(model, used)

    def products(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((used + 1, used))
        for frame in frames:
            if len(frame):
                scores = some.scores(np.stack(frame["v"].to_numpy()))
                total += np.vstack([scores.T @ scores, scores.sum(axis=0)])
        yield pd.DataFrame({"total": [total.ravel()]})

    distinct = vectors.select(F.col(column).alias("v")).groupBy("v").count().select("v")
    cells = distinct.mapInPandas(products, "total array<double>").select(F.posexplode("total")).groupBy("pos").agg(F.sum("col").alias("s"))
    total = np.array([r.s for r in cells.orderBy("pos").collect()]).reshape(used + 1, used) / model.n
    return float(np.abs(total[:-1] - np.outer(total[-1], total[-1]) - np.eye(used)).max())


def whiten(vectors: DataFrame, model: Whitening, column: str = "embedding") -> DataFrame:
    """All columns of ``vectors`` and ``whitened``, a number for each direction of ``model``.

    An existing column ``whitened`` is replaced.  Entries are null in directions
    without variance.
    """
    @F.pandas_udf("array<double>")
    def scores(batch: pd.Series) -> pd.Series:
        return pd.Series(list(model.scores(np.stack(batch.to_numpy()))) if len(batch) else [], dtype=object)

    return vectors.withColumn("whitened", F.transform(scores(column), lambda x: F.when(~F.isnan(x), x)))
