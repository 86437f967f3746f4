"""Whiten vectors: decorrelate them and give every component unit variance.

Spark sums the moments. The covariance matrix, of the size of one vector squared, is then
split on its own: the polar factor of the shifted matrix (by dynamically weighted Halley
steps, QDWH) gives the projector on the eigenvalues above the shift, and so two smaller
problems, down to single components. These are broadcast to whiten every vector.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_EPS = np.finfo(float).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a square matrix, by QR-based weighted Halley steps."""
    n = len(a)
    x, low = a / np.linalg.norm(a), _EPS  # low: a bound under the smallest singular value
    for _ in range(30):
        g = np.cbrt(4 * (1 - low**2) / low**4)
        h = np.sqrt(1 + g)
        p = h + np.sqrt(8 - 4 * g + 8 * (2 - low**2) / (low**2 * h)) / 2
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        basis, _ = np.linalg.qr(np.vstack([np.sqrt(r) * x, np.eye(n)]))
        new = q / r * x + (p - q / r) / np.sqrt(r) * basis[:n] @ basis[n:].T
        low = min(low * (p + q * low**2) / (1 + r * low**2), 1.0)
        moved, x = np.linalg.norm(new - x), new
        if low > 1 - 1e-9 and moved < 1e-9 * np.sqrt(n):  # steps converge with the third power
            break
    return x


def _split(a: np.ndarray, size: float) -> tuple[np.ndarray, int] | None:
    """An orthogonal basis whose first ``k`` columns span the eigenvectors of ``a`` above a
    shift near its mean eigenvalue, and ``k``; None if all eigenvalues are equal."""
    n = len(a)
    mean = np.trace(a) / n
    spread = np.linalg.norm(a - mean * np.eye(n)) / np.sqrt(n)
    if n == 1 or spread <= 4 * _EPS * size:
        return None
    for nudge in (0, 1, -1, 2, -2, 3, -3, 4, -4):  # an eigenvalue at the shift belongs to neither side
        above = (polar_factor(a - (mean + 0.1 * nudge / n * spread) * np.eye(n)) + np.eye(n)) / 2
        k = round(np.trace(above))
        if 0 < k < n and np.linalg.norm(above @ above - above) < 1e-10 * n:
            start = np.random.default_rng(0).normal(size=(n, k))
            for _ in range(2):
                basis, _ = np.linalg.qr(above @ start, mode="complete")
                start = basis[:, :k]
            return basis, k
    return None


def eigen(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, largest first, and unit eigenvectors as columns."""
    size, found, open_ = np.linalg.norm(a), [], [np.eye(len(a))]
    while open_:
        basis = open_.pop()
        part = basis.T @ a @ basis
        halves = _split((part + part.T) / 2, size)
        if halves:
            turn, k = halves
            open_ += [basis @ turn[:, :k], basis @ turn[:, k:]]
        else:
            found.append(basis)
    vectors = np.hstack(found)
    values = np.einsum("ij,ij->j", vectors, a @ vectors)
    order = np.argsort(-values, kind="stable")
    vectors = vectors[:, order]
    return values[order], vectors * np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(a))])


@dataclass(frozen=True)
class Moments:
    """Count, sums, and covariance (divisor ``n``) of a column of vectors."""

    n: int
    sums: list
    covariance: np.ndarray


@dataclass(frozen=True)
class Whitening:
    """What whitens a vector: ``(vector - sums / n) @ directions / sqrt(variances)``."""

    n: int
    sums: list
    variances: np.ndarray
    directions: np.ndarray
    total_variance: float


def complete_vectors(rows: DataFrame, column: str) -> DataFrame:
    """Rows whose vector is neither NULL nor empty and holds finite numbers only. Where lengths
    differ, those of the most frequent length (of several, the longest)."""
    rows = rows.where(F.col(column).isNotNull() & ~F.exists(column, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
    sizes = rows.groupBy(F.size(column).alias("size")).count().where("size > 0").orderBy(F.desc("count"), F.desc("size")).first()
    return rows.where(F.size(column) == (sizes["size"] if sizes else -1))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _totals(rows: DataFrame, column: str, kind: str, sums: Callable[[np.ndarray], np.ndarray]) -> list:
    """Entry by entry, ``sums`` of each batch of vectors added up over all of them."""
    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for part in parts:
            if len(part):
                total = total + sums(_matrix(part.column(0)))
        if not np.isscalar(total):
            yield pa.RecordBatch.from_pydict({"part": [total.ravel()]})

    parts = rows.select(column).mapInArrow(batches, f"part array<{kind}>")
    found = parts.select(F.posexplode("part")).groupBy("pos").agg(F.sum("col").alias("total")).collect()
    return [r.total for r in sorted(found)]


def moments(rows: DataFrame, column: str) -> Moments:
    """Moments of vectors of one length. Vectors are centred before they are multiplied.

    Whole numbers are summed exactly, so the result doesn't depend on how rows are dealt to tasks
    (for the covariance, while the sums of centred products stay under 2**53).
    """
    kind = rows.schema[column].dataType.elementType.typeName()
    whole = kind in ("long", "integer")
    n = rows.count()
    if n == 0:
        return Moments(0, [], np.zeros((0, 0)))
    sums = _totals(rows, column, "long" if whole else "double",
                   lambda x: x.sum(axis=0, dtype=np.int64 if whole else np.float64))
    centre = np.array([(2 * s + n) // (2 * n) for s in sums] if whole else [s / n for s in sums])
    rest = np.array([s - n * int(c) for s, c in zip(sums, centre)] if whole else np.zeros(len(sums)), dtype=float)

    def products(x: np.ndarray) -> np.ndarray:
        x = (x - centre).astype(float)
        return x.T @ x

    flat = np.array(_totals(rows, column, "double", products))
    return Moments(n, sums, flat.reshape(len(sums), -1) / n - np.outer(rest / n, rest / n))


def fit(rows: DataFrame, column: str, components: int) -> Whitening:
    """Learn the ``components`` directions of largest variance (all, if fewer)."""
    found = moments(rows, column)
    if found.n == 0:
        return Whitening(0, [], np.zeros(0), np.zeros((0, 0)), 0.0)
    values, vectors = eigen(found.covariance)
    return Whitening(found.n, found.sums, values[:components], vectors[:, :components], float(np.trace(found.covariance)))


def whiten(rows: DataFrame, column: str, by: Whitening) -> DataFrame:
    """``rows`` with ``whitened``: one double per component of ``by``.

    A component along which the vectors of the fit don't differ can't be scaled to unit variance; it is NaN.
    """
    centre = [int(s) // by.n if isinstance(s, int) else s / by.n for s in by.sums]
    rest = np.array([(s - by.n * c) / by.n for s, c in zip(by.sums, centre)])
    varies = by.variances > 1e-12 * max(by.total_variance, 1e-300)
    turn = by.directions / np.sqrt(np.where(varies, by.variances, np.nan))
    own = [name for name in rows.columns if name != "whitened"]
    at = own.index(column)

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            if len(part):
                out = ((_matrix(part.column(at)) - np.array(centre)).astype(float) - rest) @ turn
                ends = np.arange(len(part) + 1, dtype=np.int32) * out.shape[1]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.ListArray.from_arrays(ends, out.ravel())], [*own, "whitened"])

    rows = rows.select(own)
    schema = rows.withColumn("whitened", F.array(F.lit(0.0))).schema
    return rows.mapInArrow(batches, schema)


def identity_error(whitened: DataFrame) -> float:
    """The largest entry by which the covariance of ``whitened`` differs from the identity,
    components without variance aside; 0 if there is none."""
    found = moments(whitened, "whitened").covariance
    real = ~np.isnan(found.diagonal()) if found.size else np.zeros(0, bool)
    return float(np.abs(found[real][:, real] - np.eye(real.sum())).max(initial=0.0))
