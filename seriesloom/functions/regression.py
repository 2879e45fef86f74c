"""Per-row least squares of a yearly series on two regressor series.

The fit ``N = ic + coef_l * L + coef_r * R`` runs row by row on three aligned
arrays (one element per year). Arrow hands the rows to NumPy in batches, which
works on many series at once: no shuffle, no densified long table and no loop
per n-gram.

With centred moments scaled by the series length ``n``
(``c_xy = n * sum(x*y) - sum(x) * sum(y)``):

* full rank: the slopes by projection, see ``_slopes``;
* L and R collinear (or one constant): the minimum-norm slopes
  ``coef_l = (c_ll c_ly + c_lr c_ry) / t^2``, ``coef_r = (c_lr c_ly + c_rr c_ry) / t^2``
  with ``t = c_ll + c_rr``; both 0 when L and R are constant;
* ``ic = mean(N) - coef_l mean(L) - coef_r mean(R)``.

With integer counts (``exact=True``) every moment is an exact integer, and
the rank is decided without any tolerance: L and R are collinear exactly when
all points ``(L_i, R_i)`` lie on the line through two points of different L,
a test on exact products of differences. The fitted series is constant
exactly when ``c_ly = c_ry = 0``, the original when ``c_yy = 0``; both give
NULL z-scores and error. With floating-point regressors (refits on fitted
series) the same decisions use relative tolerances.

Z-scores use the population deviation; the error is the root mean square
difference of the two z-scored series, which equals ``sqrt(2 (1 - R))`` for a
least-squares fit (``R`` the multiple correlation).

Sums run over the years in order, so a result does not depend on which rows
share a batch.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

# The batch functions travel to the Python workers by value, so executors do
# not need this package installed; NumPy and Arrow are imported there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Relative tolerances for floating-point regressors.
COLLINEAR_TOL = 1e-12
CONSTANT_TOL = 1e-20
# Series computed at once: the matrices of one step stay small.
ROWS = 512
FITTED = "coef_l double, coef_r double, ic double, full_rank boolean, approx array<double>, r_squared double"
SCORES = "rmse double, zscore_n array<double>, zscore_a array<double>"


def _dense(offsets: np.ndarray, years: np.ndarray, frequency: np.ndarray, start_year: int, end_year: int) -> pa.Array:
    """Zero-filled series of rows whose years and counts lie one after the other, between ``offsets``."""
    rows, length = len(offsets) - 1, end_year - start_year + 1
    row = np.repeat(np.arange(rows), np.diff(offsets))
    year = years - start_year
    inside = (year >= 0) & (year < length)
    counts = np.zeros((rows, length), np.int64)
    counts[row[inside], year[inside]] = frequency[inside]
    return pa.ListArray.from_arrays(pa.array(np.arange(rows + 1, dtype=np.int32) * length), pa.array(counts.ravel()))


def dense_array(map_col: str, start_year: int, end_year: int) -> F.Column:
    """Zero-filled yearly array from a year -> count map column (absent or NULL is 0)."""

    def run(maps: pa.Array) -> pa.Array:
        offsets = maps.offsets.to_numpy()
        entries = slice(offsets[0], offsets[-1])
        return _dense(offsets, maps.keys.to_numpy()[entries], maps.items.fill_null(0).to_numpy()[entries], start_year, end_year)

    return F.arrow_udf(run, "array<bigint>")(map_col)


def dense_counts(years_col: str, frequency_col: str, start_year: int, end_year: int) -> F.Column:
    """As ``dense_array``, from a column of years and one of their counts (aligned arrays)."""

    def run(years: pa.Array, frequency: pa.Array) -> pa.Array:
        counts = frequency.flatten().fill_null(0).to_numpy()
        return _dense(years.offsets.to_numpy(), years.flatten().to_numpy(), counts, start_year, end_year)

    return F.arrow_udf(run, "array<bigint>")(years_col, frequency_col)


def _total(x: np.ndarray) -> np.ndarray:
    """Sum over the years, in their order, which NumPy keeps for rows side by side but not for a single one."""
    return x.sum(axis=0) if x.shape[1] > 1 else np.cumsum(x, axis=0)[-1]


def _moment(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return len(x) * _total(x * y) - _total(x) * _total(y)


def _exactly(measure: Callable[..., tuple], *counts: np.ndarray) -> tuple:
    """``measure`` of whole counts without overflow: series with large counts are measured as Python integers."""
    found = measure(*counts)
    largest = np.max([np.abs(x.astype(np.float64)).max(axis=0) for x in counts], axis=0)
    large = largest * len(counts[0]) >= 2**31
    if large.any():
        for values, exact in zip(found, measure(*[x[:, large].astype(object) for x in counts]), strict=True):
            values[..., large] = exact
    return found


def _own(y: np.ndarray) -> tuple:
    """Sum, c_yy and the centred series times n."""
    return tuple(x.astype(np.float64) for x in (_total(y), _moment(y, y), len(y) * y - _total(y)))


def _exact_moments(y: np.ndarray, l: np.ndarray, r: np.ndarray) -> tuple:
    """Sums of L and R, c_ll, c_rr, c_lr, c_ly, c_ry and whether L and R are linearly independent."""
    l_off, r_off = l - l[0], r - r[0]
    other = (l_off != 0).argmax(axis=0), np.arange(l.shape[1])  # the first year of another L; year 0 if L is constant
    full_rank = (l_off * r_off[other] != r_off * l_off[other]).any(axis=0)
    moments = [_moment(*pair) for pair in ((l, l), (r, r), (l, r), (l, y), (r, y))]
    return *[x.astype(np.float64) for x in (_total(l), _total(r), *moments)], full_rank


def _float_moments(yc: np.ndarray, l: np.ndarray, r: np.ndarray) -> tuple:
    """As ``_exact_moments``, for a centred N and regressors with rounding errors."""
    n, sl, sr = len(l), _total(l), _total(r)
    lc, rc = l - sl / n, r - sr / n
    ll, rr, lr, ly, ry = (n * _total(a * b) for a, b in ((lc, lc), (rc, rc), (lc, rc), (lc, yc), (rc, yc)))
    ll = np.where(ll <= CONSTANT_TOL * (n * _total(l * l)), 0.0, ll)
    rr = np.where(rr <= CONSTANT_TOL * (n * _total(r * r)), 0.0, rr)
    full_rank = (ll > 0) & (rr > 0) & (ll * rr - lr * lr > COLLINEAR_TOL * ll * rr)
    return sl, sr, ll, rr, lr, ly, ry, full_rank


def _slopes(yz: np.ndarray, lz: np.ndarray, rz: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slopes of independent regressors, all series centred.

    By projection, not by the determinant of the moments: that cancels when the
    children are nearly equal. The parts of R and N that L explains are taken out
    twice, as the first pass leaves rounding errors behind.
    """
    lz2 = _total(lz * lz)
    r_on_l, y_on_l = _total(rz * lz) / lz2, _total(yz * lz) / lz2
    r1, y1 = rz - r_on_l * lz, yz - y_on_l * lz
    r_more, y_more = _total(r1 * lz) / lz2, _total(y1 * lz) / lz2
    r2, y2 = r1 - r_more * lz, y1 - y_more * lz
    r22 = _total(r2 * r2)
    slope_r = np.where(r22 > 0, _total(y2 * r2) / r22, 0.0)
    return y_on_l + y_more - slope_r * (r_on_l + r_more), slope_r


def _fit(counts: np.ndarray, l: np.ndarray, r: np.ndarray, exact: bool, scores: bool) -> dict[str, tuple]:
    """Each result column as (values, rows that have one) for (years, rows) matrices."""
    n = len(counts)
    sy, yy, yc = _exactly(_own, counts)
    y = counts.astype(np.float64)
    sl, sr, ll, rr, lr, ly, ry, full_rank = _exactly(_exact_moments, counts, l, r) if exact else _float_moments(y - sy / n, l, r)
    l, r = l.astype(np.float64), r.astype(np.float64)
    lz, rz = n * l - sl, n * r - sr
    free_l, free_r = _slopes(n * y - sy, lz, rz)
    t = ll + rr
    coef_l = np.where(full_rank, free_l, np.where(t > 0, (ll * ly + lr * ry) / (t * t), 0.0))
    coef_r = np.where(full_rank, free_r, np.where(t > 0, (lr * ly + rr * ry) / (t * t), 0.0))
    ic = sy / n - coef_l * (sl / n) - coef_r * (sr / n)
    ac = coef_l * lz + coef_r * rz
    deviation = np.sqrt(_total(ac * ac) / n)
    explained = (ly != 0) | (ry != 0) if exact else np.abs(coef_l * ly + coef_r * ry) > COLLINEAR_TOL * yy
    varied = (yy != 0) & explained & (deviation > 0)
    always = np.ones(len(ic), bool)
    found = {name: (x, always) for name, x in (("coef_l", coef_l), ("coef_r", coef_r), ("ic", ic), ("full_rank", full_rank))}
    found |= {"approx": (ic + coef_l * l + coef_r * r, always), "r_squared": (np.minimum(1.0, deviation * deviation / yy), varied)}
    if scores:
        zn, za = yc / np.sqrt(yy), ac / deviation
        found |= {"rmse": (np.sqrt(_total((zn - za) * (zn - za)) / n), varied), "zscore_n": (zn, varied), "zscore_a": (za, varied)}
    return found


def _column(values: np.ndarray, present: np.ndarray) -> pa.Array:
    if values.ndim == 1:
        return pa.array(values, mask=~present)
    years, rows = values.shape
    offsets = pa.array(np.arange(rows + 1, dtype=np.int32) * years)
    return pa.ListArray.from_arrays(offsets, pa.array(values.T.ravel()), mask=pa.array(~present))


def _runs(series: pa.Array) -> list[tuple[int, int]]:
    """Start and number of neighbouring rows with series of one length, at most ``ROWS``."""
    length = pc.list_value_length(series).to_numpy(zero_copy_only=False)
    cuts = np.flatnonzero(length[1:] != length[:-1]) + 1
    starts = np.union1d(cuts, np.arange(0, len(series), ROWS)).astype(int).tolist()
    return [(start, end - start) for start, end in zip(starts, [*starts[1:], len(series)], strict=True)]


def _matrix(series: pa.Array) -> np.ndarray:
    """(years, rows), so that one step works on a year of all rows."""
    return np.ascontiguousarray(series.flatten().to_numpy(zero_copy_only=False).reshape(len(series), -1).T)


def fit_series(
    df: DataFrame, n_col: str, l_col: str, r_col: str, exact: bool = True, scores: bool = True, yearly: bool = True
) -> DataFrame:
    """Fit ``n_col`` on ``l_col`` and ``r_col`` (aligned arrays), which the result holds no more.

    Adds: coef_l, coef_r, ic (double), full_rank (boolean), approx
    (array<double>), r_squared (double, NULL when a series is constant) and with
    ``scores`` also rmse (double), zscore_n, zscore_a (array<double>), NULL likewise.
    Without ``yearly`` the result has neither these arrays nor ``n_col``.
    """
    series = [n_col, l_col, r_col]
    kept = [c for c in df.columns if c not in (l_col, r_col) and (yearly or c != n_col)]
    added = StructType.fromDDL(f"{FITTED}, {SCORES}" if scores else FITTED).fields
    added = [f for f in added if yearly or not isinstance(f.dataType, ArrayType)]
    names = [f.name for f in added]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, rows in _runs(batch[n_col]):
                part = batch.slice(start, rows)
                with np.errstate(all="ignore"):
                    found = _fit(*[_matrix(part[c]) for c in series], exact, scores)
                yield pa.RecordBatch.from_arrays([part[c] for c in kept] + [_column(*found[c]) for c in names], names=[*kept, *names])

    return df.mapInArrow(run, StructType(df.select(kept).schema.fields + added))
