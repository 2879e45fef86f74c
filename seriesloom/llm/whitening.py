"""Whitened embeddings: the strongest components, each with variance 1 and free of the others.

Sums and the scatter around the mean are added up on Spark in whole numbers, so the
covariance has no rounding error and doesn't depend on how rows are spread. It has
one entry per pair of dimensions, whatever the number of rows. Its components come
from a pivoted Cholesky factor: Jacobi rotations make the factor's columns
orthogonal, their squared lengths are then the eigenvalues and their directions the
eigenvectors. The covariance itself is never squared or inverted, which keeps small
eigenvalues accurate.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .grid_vectors import exact_product, grid_rows, matrix
from .scratch import stored

SCALE = 1024
SHIFT = 100_000
TINY = 1e-15
WHOLE = pa.decimal128(38, 0)


def add_up(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of ``part`` (a small table of whole numbers) over blocks of the vectors ``x``, exact."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = part(matrix(batch["x"])).astype(object)
                total = found if total is None else total + found
        if total is not None:
            i, j = np.indices(total.shape).reshape(2, -1)
            values = pa.array([Decimal(int(v)) for v in total.ravel()], WHOLE)
            yield pa.record_batch([pa.array(i, pa.int32()), pa.array(j, pa.int32()), values], ["i", "j", "v"])

    sums = rows.select("x").mapInArrow(run, "i int, j int, v decimal(38,0)").groupBy("i", "j").agg(F.sum("v").cast("decimal(38,0)").alias("v"))
    cells = sums.collect()
    out = np.zeros((max((c.i for c in cells), default=-1) + 1, max((c.j for c in cells), default=-1) + 1), object)
    for c in cells:
        out[c.i, c.j] = int(c.v)
    return out


def cholesky(a: np.ndarray) -> np.ndarray:
    """Columns L with L L' = a, for a symmetric matrix without negative eigenvalues.

    The largest remaining diagonal entry is the next pivot. Rows stay in their
    order, so L is triangular up to the order of its rows. Stops when nothing but
    rounding is left: L has as many columns as ``a`` has rank.
    """
    rest, columns = np.array(a, float), []
    least = TINY * len(a) * max(np.diag(rest).max(initial=0.0), 0.0)
    for _ in range(len(a)):
        pivot = int(np.argmax(np.diag(rest)))
        if rest[pivot, pivot] <= least:
            break
        column = rest[:, pivot] / np.sqrt(rest[pivot, pivot])
        columns.append(column)
        rest -= np.outer(column, column)
        rest[pivot], rest[:, pivot] = 0.0, 0.0
    return np.array(columns).reshape(-1, len(a)).T


def _rounds(n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of n columns as rounds of pairs without a common column (a round-robin)."""
    seats = np.arange(n + n % 2)
    half = len(seats) // 2
    for _ in range(len(seats) - 1):
        a, b = seats[:half], seats[half:][::-1]
        real = (a < n) & (b < n)
        yield a[real], b[real]
        seats = np.concatenate((seats[:1], seats[-1:], seats[1:-1]))


def orthogonal_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """``factor`` with its columns rotated against each other until all are orthogonal."""
    u = factor.copy()
    for _ in range(sweeps):
        worst = 0.0
        for a, b in _rounds(u.shape[1]):
            x, y = u[:, a], u[:, b]
            xx, yy, xy = (x * x).sum(0), (y * y).sum(0), (x * y).sum(0)
            size = np.sqrt(xx * yy)
            turn = np.abs(xy) > TINY * size
            worst = max(worst, float(np.max(np.abs(xy[turn]) / size[turn], initial=0.0)))
            half = (yy - xx) / np.where(turn, 2 * xy, 1.0)
            tangent = np.where(turn, np.where(half < 0, -1.0, 1.0) / (np.abs(half) + np.hypot(1.0, half)), 0.0)
            cosine = 1 / np.hypot(1.0, tangent)
            u[:, a], u[:, b] = cosine * (x - tangent * y), cosine * (y + tangent * x)
        if worst <= 4 * TINY:
            break
    return u


@dataclass
class Whitening:
    """What a row needs to be whitened."""

    n: int
    centre: np.ndarray  # whole numbers next to the mean
    rest: np.ndarray  # n times what the mean lies above them
    axes: np.ndarray  # unit eigenvectors, one per column, by falling eigenvalue
    variances: np.ndarray
    explained: np.ndarray

    def __call__(self, column: pa.Array) -> pa.Array:
        x = matrix(column) - self.centre
        scores = (x - self.rest.astype(float) / self.n) @ self.axes / np.sqrt(self.variances)
        squares, crossed = (x * x).sum(1), exact_product(x, self.rest[:, None]).ravel()
        own = int((self.rest.astype(object) ** 2).sum())
        deviation = [Decimal(self.n * self.n * int(s) - 2 * self.n * int(c) + own) for s, c in zip(squares, crossed, strict=True)]
        lists = pa.FixedSizeListArray.from_arrays(pa.array(scores.ravel()), scores.shape[1]) if scores.shape[1] else pa.array([[]] * len(x))
        return pa.StructArray.from_arrays([pa.array(deviation, WHOLE), lists.cast(pa.list_(pa.float64()))], ["deviation", "scores"])


def fit_whitening(rows: DataFrame, components: int) -> Whitening | None:
    """The whitening of the vectors ``x`` (array<int>), or None without rows."""
    sums = add_up(rows, lambda x: np.concatenate(([len(x)], x.sum(0)))[None, :])
    if not sums.size:
        return None
    n, total = int(sums[0, 0]), sums[0, 1:]
    centre = total // n
    near = centre.astype(np.int64)
    products = add_up(rows, lambda x: exact_product((x - near).T, x - near))
    rest = total - n * centre
    exact = n * products - np.outer(rest, rest)
    covariance = np.array([[float(Fraction(v, n * n)) for v in line] for line in exact])
    columns = orthogonal_columns(cholesky(covariance))
    variances = (columns * columns).sum(0)
    order = np.argsort(-variances, kind="stable")[:components]
    return Whitening(n, near, rest.astype(np.int64), columns[:, order] / np.sqrt(variances[order]), variances[order], variances[order] / max(np.trace(covariance), TINY))


def identity_error(scored: DataFrame, components: int) -> float:
    """Largest difference between the covariance of ``scores`` and the identity matrix."""
    score = [F.col("scores")[i] for i in range(components)]
    pairs = list(combinations_with_replacement(range(components), 2))
    covariances: list[Column] = [F.covar_pop(score[i], score[j]) for i, j in pairs]
    found = scored.agg(*[c.alias(f"c{k}") for k, c in enumerate(covariances)]).first() if pairs else ()
    return max((abs(c - (i == j)) for c, (i, j) in zip(found, pairs, strict=True)), default=0.0)


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """vec_id, component, n, deviation, whitened, explained and identity_error.

    One row per usable vector of ``vectors`` (vec_id, embedding) and component, from
    1 by falling variance. Components without variance are left out, so equal
    vectors, a single one or an empty table give no rows. ``deviation`` is the
    exact squared distance from the mean, times n squared.
    """
    rows = stored(grid_rows(vectors, SCALE).withColumn("x", F.transform("x", lambda x: x + SHIFT)), "grid_vectors")
    fitted = fit_whitening(rows, components)
    if fitted is None:
        return vectors.where("false").selectExpr(
            "vec_id", "0 component", "0L n", "cast(0 as decimal(38,0)) deviation", "0d whitened", "0d explained", "0d identity_error"
        )
    score = F.arrow_udf(fitted.__call__, "struct<deviation:decimal(38,0),scores:array<double>>")
    scored = stored(rows.select("vec_id", score("x").alias("s")).select("vec_id", "s.*"), "whitened")
    error = identity_error(scored, len(fitted.variances))
    explained = F.array(*[F.lit(float(e)) for e in fitted.explained]).cast("array<double>")
    return scored.select("vec_id", "deviation", F.posexplode("scores").alias("i", "whitened")).select(
        "vec_id", (F.col("i") + 1).alias("component"), F.lit(fitted.n).cast("bigint").alias("n"), "deviation", "whitened",
        explained[F.col("i")].alias("explained"), F.lit(error).alias("identity_error"),
    )
