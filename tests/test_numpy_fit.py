"""The NumPy batch fit and the closed-form fit give the same coefficients."""

from __future__ import annotations

import numpy as np

from seriesloom.operators.pandas_fit import ols_by_numpy
from seriesloom.plans import fit_jobs as fj


def test_numpy_fit_matches_closed_form_on_odd_tables(spark, odd):
    got = {r["ngram"]: r for r in fj.ols_numpy(spark, odd).collect()}
    exp = {r["ngram"]: r for r in fj.ols_coefficients(spark, odd).collect()}
    assert got.keys() == exp.keys() and got
    for key, e in exp.items():
        for c in ("coef_l", "coef_r", "ic"):
            a, b = got[key][c], e[c]
            assert abs(a - b) <= 1e-6 * max(1.0, abs(a), abs(b)), (key, c, a, b)


def test_numpy_fit_degenerate_shapes(spark):
    years = np.arange(201)
    l = (years % 7).tolist()
    r = ((years * 3) % 11).tolist()
    rows = [
        ("regular", [2 * a + 3 * b + 5 for a, b in zip(l, r)], l, r),
        ("same_children", [a + 1 for a in l], l, l),
        ("left_zero", [3 * b for b in r], [0] * 201, r),
        ("both_zero", [4] * 201, [0] * 201, [0] * 201),
    ]
    df = spark.createDataFrame(
        rows, "ngram string, frequency_n array<bigint>, frequency_l array<bigint>, frequency_r array<bigint>"
    )
    got = {r["ngram"]: (r["coef_l"], r["coef_r"], r["ic"]) for r in ols_by_numpy(df).collect()}
    assert np.allclose(got["regular"], (2, 3, 5))
    # Collinear children share the slope equally (minimum norm).
    assert np.allclose(got["same_children"], (0.5, 0.5, 1))
    assert np.allclose(got["left_zero"], (0, 3, 0))
    assert np.allclose(got["both_zero"], (0, 0, 4))
