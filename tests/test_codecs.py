"""Size and error of compressed series against a direct transform and inverse in NumPy."""

from __future__ import annotations

import numpy as np
import pytest

from seriesloom.operators.codecs import THRESHOLDS, fit_curve, wavelet_curve
from seriesloom.operators.wavelet import dense_rows
from seriesloom.plans import codec_jobs, fit_jobs
from seriesloom.plans.corpus_jobs import parse_lines_window_wide
from seriesloom.session import WORK_DIR_CONF


def direct(z: np.ndarray, t: float) -> tuple[int, float]:
    """Values stored and error of a matrix that is transformed, thresholded and inverted."""
    x = np.pad(z, ((0, z.shape[0] % 2), (0, z.shape[1] % 2)), mode="edge")
    a, b, c, d = x[::2, ::2], x[::2, 1::2], x[1::2, ::2], x[1::2, 1::2]
    bands = [(a + b + c + d) / 2, (a + b - c - d) / 2, (a - b + c - d) / 2, (a - b - c + d) / 2]
    p, q, r, s = (np.sign(v) * np.maximum(np.abs(v) - t, 0) for v in bands)
    y = np.empty_like(x)
    y[::2, ::2], y[::2, 1::2], y[1::2, ::2], y[1::2, 1::2] = (p + q + r + s) / 2, (p + q - r - s) / 2, (p - q + r - s) / 2, (p - q - r + s) / 2
    return 2 * sum(np.count_nonzero(v) for v in (p, q, r, s)), float(np.sqrt(np.mean((z - y[: z.shape[0], : z.shape[1]]) ** 2)))


@pytest.mark.parametrize("shape", [(4, 6), (5, 6), (4, 7), (5, 7), (1, 1)])
def test_wavelet_curve_equals_direct_transform(spark, shape):
    z = np.round(np.random.default_rng(5).normal(size=shape), 1)  # some coefficients equal a threshold
    matrix = spark.createDataFrame([(i, row) for i, row in enumerate(z.tolist())], "id bigint, cells array<double>")
    found = {r.threshold: r for r in wavelet_curve(dense_rows(matrix, "id", "cells", shape[1]), *shape).collect()}
    assert sorted(found) == THRESHOLDS
    for t, r in found.items():
        size, off = direct(z, t)
        assert (r.stored_values, r.rmse) == (size, pytest.approx(off, abs=1e-12))
        assert r.ratio == (pytest.approx(z.size / size) if size else None)


def test_comparison_on_a_small_corpus(spark, tmp_path):
    """Made-up lines; one n-gram is constant and one has no counts."""
    rng = np.random.default_rng(2)
    words = {w: rng.integers(1, 90, 40) for w in "abc"}
    pairs = {f"{v} {w}": words[v] + words[w] * rng.integers(0, 3) + rng.integers(0, 60, 40) for v in "abc" for w in "abc"}
    counts = words | pairs | {"flat": np.zeros(40, int)}
    rows = [(i, "\t".join([g, *[f"{1900 + y},{n},1" for y, n in enumerate(c)]])) for i, (g, c) in enumerate(counts.items())]
    table = spark.createDataFrame([*rows, (99, "none")], "line_id bigint, line string").selectExpr("*", "timestamp'2026-03-01' as landed_at")
    table.write.parquet(f"{tmp_path}/gram_lines.parquet")
    spark.conf.set(WORK_DIR_CONF, f"{tmp_path}/work")
    try:
        found = {(r.method, r.threshold): r for r in codec_jobs.codec_comparison(spark, str(tmp_path)).collect()}
        series = np.array([r.counts for r in parse_lines_window_wide(spark, str(tmp_path)).orderBy("ngram").collect()], float)
        fits = {r.ngram: r for r in fit_jobs.ngram_fit(spark, str(tmp_path)).collect()}
    finally:
        spark.conf.unset(WORK_DIR_CONF)
    deviation = series.std(axis=1, keepdims=True)
    z = np.where(deviation > 0, (series - series.mean(axis=1, keepdims=True)) / np.where(deviation > 0, deviation, 1), 0)
    assert len(found) == 30
    for t in THRESHOLDS:
        size, off = direct(z, t)
        assert (found["wavelet", t].stored_values, found["wavelet", t].rmse) == (size, pytest.approx(off))
        good = [f for f in fits.values() if f.rmse is not None and f.rmse <= t]
        lost = sum(np.sum((np.array(f.zscore_n) - np.array(f.zscore_a)) ** 2) for f in good)
        fit = found["fit", t]
        assert fit.stored_values == 5 * len(good) + 201 * (len(z) - len(good))
        assert (fit.ratio, fit.rmse) == (pytest.approx(z.size / fit.stored_values), pytest.approx(np.sqrt(lost / z.size)))


def test_curve_of_an_empty_corpus(spark):
    matrix = spark.createDataFrame([], "r bigint, x array<double>")
    for curve in (fit_curve(spark.createDataFrame([], "rmse double"), 0, 201), wavelet_curve(matrix, 0, 201)):
        found = curve.collect()
        assert {(r.stored_values, r.ratio, r.rmse) for r in found} == {(0, None, None)} and len(found) == 15
