"""Operators on small hand-made inputs, checked against brute force or exact values."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from seriesloom.functions.ranking import global_rank, row_at
from seriesloom.functions.regression import fit_series
from seriesloom.operators import children as ch
from seriesloom.operators import wavelet as wv
from seriesloom.sources.gram_lines import corpus_rows
from seriesloom.sources.triples import yearly_triples

T0 = dt.datetime(2026, 3, 1)


def _lines(spark, rows):
    data = [(i, T0 + dt.timedelta(days=d), line) for i, (d, line) in enumerate(rows)]
    return spark.createDataFrame(data, "line_id bigint, landed_at timestamp, line string")


def test_parser_edge_rows(spark):
    # Invented n-gram lines covering the odd cases of the format.
    rows = [
        (0, "a b\t1800,1,1\t1801,2,1"),
        (0, '"q x\\\t1799,5,2'),
        (0, ""),
        (0, "   \r"),
        (0, "c\t1900,7,3\t1900,8,3"),
        (0, "d\t1900,x,3\t1901\t1902,4"),
        (0, "e"),
        (0, "f\t19o6,2,1\t,,\t1907,+3,-"),
        (1, "  a   b \t1800,9,9\r"),
        (0, "g\t1950,1,1\t1940,2,2"),
    ]
    got = {r["ngram"]: r["triples"] for r in corpus_rows(_lines(spark, rows)).collect()}
    as_t = lambda ts: [(t["year"], t["frequency"], t["book_frequency"]) for t in ts]
    assert as_t(got["a b"]) == [(1800, 9, 9)]  # later delivery wins, CR stripped
    assert as_t(got['"q x\\']) == [(1799, 5, 2)]
    assert as_t(got["c"]) == [(1900, 8, 3)]  # repeated year: last triple
    assert as_t(got["d"]) == [(1900, None, 3), (1901, None, None), (1902, 4, None)]
    assert as_t(got["e"]) == []
    assert as_t(got["f"]) == [(1907, 3, None)]
    assert as_t(got["g"]) == [(1940, 2, 2), (1950, 1, 1)]
    assert "" not in got and len(got) == 7


def test_ties_on_landing_time_take_larger_line_id(spark):
    data = [(5, T0, "x\t1900,1,1"), (9, T0, "x\t1900,2,2"), (7, T0, "x\t1900,3,3")]
    df = spark.createDataFrame(data, "line_id bigint, landed_at timestamp, line string")
    (row,) = corpus_rows(df).collect()
    assert row["line_id"] == 9 and row["triples"][0]["frequency"] == 2


def test_children_and_orphans(spark):
    ngrams = spark.createDataFrame([(n,) for n in ["a", "b", "c", "x", "a b", "b c", "a b c", "a a", "x y"]], "ngram string")
    kids = {r["ngram"]: (r["left_child"], r["right_child"]) for r in ch.child_table(ngrams).collect()}
    assert kids == {"a b": ("a", "b"), "b c": ("b", "c"), "a b c": ("a b", "b c"), "a a": ("a", "a")}
    orphans = {r["ngram"]: (r["left_missing"], r["right_missing"]) for r in ch.orphans(ngrams).collect()}
    assert orphans == {"x y": (False, True)}


def _pinv_fit(n, l, r):
    y = np.asarray(n, float)
    x = np.column_stack([np.asarray(l, float), np.asarray(r, float)])
    xc = x - x.mean(axis=0)
    slopes = np.linalg.pinv(xc) @ (y - y.mean())
    ic = y.mean() - slopes @ x.mean(axis=0)
    fitted = ic + x @ slopes
    if np.ptp(y) == 0 or np.ptp(fitted) < 1e-9 * max(1.0, np.abs(fitted).max()):
        return slopes, ic, None
    z = lambda v: (v - v.mean()) / v.std()
    return slopes, ic, float(np.sqrt(np.mean((z(y) - z(fitted)) ** 2)))


SHAPES = {
    "regular": lambda t: (3 * t + (t % 7) ** 2, t % 11 + 2 * t, (t * t) % 13),
    "l_equals_r": lambda t: (t % 5 + 2 * t, t % 9, t % 9),
    "l_zero": lambda t: (t % 5 + t, 0 * t, t % 9 + 1),
    "l_twice_r": lambda t: (t % 5 + t, 2 * (t % 9), t % 9),
    "both_zero": lambda t: (t % 5 + t, 0 * t, 0 * t),
    "l_twice_r_plus_7": lambda t: (t % 5 + t, 2 * (t % 9) + 7, t % 9),
    "y_constant": lambda t: (0 * t + 4, t % 9, t % 7),
    "y_zero": lambda t: (0 * t, t % 9, t % 7),
}


@pytest.mark.parametrize("shape", sorted(SHAPES))
def test_closed_form_matches_pinv(spark, shape):
    t = np.arange(201)
    n, l, r = (np.asarray(v, dtype=np.int64) for v in SHAPES[shape](t))
    df = spark.createDataFrame(
        [(n.tolist(), l.tolist(), r.tolist())], "n array<bigint>, l array<bigint>, r array<bigint>"
    )
    got = fit_series(df, "n", "l", "r", exact=True).collect()[0]
    slopes, ic, rmse = _pinv_fit(n, l, r)
    assert got["coef_l"] == pytest.approx(slopes[0], rel=1e-7, abs=1e-9)
    assert got["coef_r"] == pytest.approx(slopes[1], rel=1e-7, abs=1e-9)
    assert got["ic"] == pytest.approx(ic, rel=1e-7, abs=1e-7)
    if rmse is None:
        assert got["rmse"] is None and got["zscore_n"] is None
    else:
        assert got["rmse"] == pytest.approx(rmse, rel=1e-7, abs=1e-9)
        assert 0 <= got["rmse"] <= math.sqrt(2) + 1e-12
        closed = math.sqrt(max(0.0, 2 * (1 - math.sqrt(got["r_squared"]))))
        assert closed == pytest.approx(got["rmse"], rel=1e-6, abs=1e-9)
    expected_rank = shape in ("regular", "y_constant", "y_zero")
    assert got["full_rank"] is expected_rank


@pytest.mark.parametrize("collinear", [False, True])
def test_exact_fit_survives_bigint_overflow(spark, collinear):
    # Counts near 3e9: their squares and products overflow bigint, so the
    # moments and the rank test take the decimal path.
    t = np.arange(201, dtype=object)
    base = 3_000_000_000
    l = [base + int(x % 9) * 1_000_003 for x in t]
    r = [2 * v + 7 for v in l] if collinear else [base + int((x * x) % 13) * 999_983 for x in t]
    n = [3 * a + 5 * b + int(x % 4) for a, b, x in zip(l, r, t)]
    df = spark.createDataFrame([(n, l, r)], "n array<bigint>, l array<bigint>, r array<bigint>")
    got = fit_series(df, "n", "l", "r", exact=True).collect()[0]
    assert got["full_rank"] is (not collinear)
    slopes, ic, rmse = _pinv_fit(np.array(n, dtype=float), np.array(l, dtype=float), np.array(r, dtype=float))
    assert got["coef_l"] == pytest.approx(slopes[0], rel=1e-6, abs=1e-6)
    assert got["coef_r"] == pytest.approx(slopes[1], rel=1e-6, abs=1e-6)


def test_fit_does_not_depend_on_the_other_rows(spark):
    # Large counts are summed as Python integers, small ones as machine integers; lengths differ.
    t = np.arange(201)
    rows = []
    for k in range(1300):
        size, scale = (201, 1) if k % 7 else (50, 3_000_000_000)
        rows.append([(scale * ((t[:size] * (k + a)) % 17 + 1)).tolist() for a in (3, 5, 9)])
    df = spark.createDataFrame([(k, *row) for k, row in enumerate(rows)], "k int, n array<bigint>, l array<bigint>, r array<bigint>")
    together = {r["k"]: r for r in fit_series(df.coalesce(1), "n", "l", "r").collect()}
    assert len(together) == 1300
    for k in (0, 1, 7, 600, 1299):
        assert fit_series(df.where(f"k = {k}"), "n", "l", "r").collect() == [together[k]]


@pytest.mark.parametrize(
    "line,expected",
    [
        ("a b\t1903,5,3\t1901,7,1\t1903,6,2", [(1901, 7, 1), (1903, 6, 2)]),
        ("a\t1903,x,3\t1904\t1905,7,\t,,\t19o6,2,1\t\t1907,,4,9", [(1903, None, 3), (1904, None, None), (1905, 7, None), (1907, None, 4)]),
        ("a\t+1900,-2,007\t-5,1,1\t 1901,1,1\t1902, 1,1", [(-5, 1, 1), (1900, -2, 7), (1902, None, 1)]),
        ("a\t2147483648,1,1\t1900,9223372036854775807,9223372036854775808", [(1900, 2**63 - 1, None)]),
        ("a", []),
        ("", []),
        (None, []),
    ],
)
def test_yearly_triples_of_a_line(spark, line, expected):
    lines = spark.createDataFrame([(line,)], "body string")
    assert [tuple(t) for t in lines.select(yearly_triples(F.col("body"))).first()[0]] == expected


def test_float_refit_agrees_with_exact_on_integer_values(spark):
    t = np.arange(201)
    n, l, r = (np.asarray(v, dtype=np.int64) for v in SHAPES["regular"](t))
    df = spark.createDataFrame(
        [(n.tolist(), l.astype(float).tolist(), r.astype(float).tolist())],
        "n array<bigint>, l array<double>, r array<double>",
    )
    got = fit_series(df, "n", "l", "r", exact=False).collect()[0]
    slopes, ic, rmse = _pinv_fit(n, l, r)
    assert got["coef_l"] == pytest.approx(slopes[0], rel=1e-7)
    assert got["rmse"] == pytest.approx(rmse, rel=1e-7)


def _haar(spark, matrix, t=0.0):
    rows = len(matrix)
    cols = max(len(x) for x in matrix)
    df = spark.createDataFrame([(i, [float(v) for v in x]) for i, x in enumerate(matrix)], "row_id bigint, cells array<double>")
    pairs = wv.row_pairs(wv.dense_rows(df, "row_id", "cells", cols))
    return wv.forward(pairs), pairs, rows, cols


def test_haar_two_by_two(spark):
    coeffs, _, _, _ = _haar(spark, [[1, 2], [3, 4]])
    (row,) = coeffs.collect()
    assert (row["ca"], row["ch"], row["cv"], row["cd"]) == (5.0, -2.0, -1.0, 0.0)


@pytest.mark.parametrize("matrix", [[[1, 2, 3], [4, 5, 6], [7, 8, 9]], [[1.5, -2.0], [0.25, 8.0], [3.0, 3.0]], [[1, 2, 3, 4, 5]]])
def test_haar_round_trip_is_exact_at_zero(spark, matrix):
    coeffs, pairs, rows, cols = _haar(spark, matrix)
    cells = {(r["r"], r["c"]): r["value"] for r in wv.inverse_cells(wv.threshold(coeffs, 0.0), rows, cols).collect()}
    assert len(cells) == rows * cols
    for i, row in enumerate(matrix):
        for j, v in enumerate(row):
            assert cells[(i, j)] == pytest.approx(v, abs=1e-12)
    xy = wv.original_and_rebuilt(pairs, 0.0, rows, cols).collect()
    assert all(abs(r["x"] - r["y"]) < 1e-12 for r in xy) and len(xy) == rows * cols


def test_haar_odd_edge_repeats_last_row_and_column(spark):
    coeffs, _, _, _ = _haar(spark, [[1, 2, 3], [4, 5, 6], [7, 8, 9]])
    got = {(r["i"], r["j"]): r["ca"] for r in coeffs.collect()}
    assert got[(1, 1)] == pytest.approx((9 + 9 + 9 + 9) / 2)
    assert got[(0, 1)] == pytest.approx((3 + 3 + 6 + 6) / 2)


def test_soft_threshold(spark):
    df = spark.createDataFrame([(0, 0, 1.2, -0.3, -2.0, 0.5)], "i bigint, j int, ca double, ch double, cv double, cd double")
    (row,) = wv.threshold(df, 0.5).collect()
    assert (row["ca"], row["ch"], row["cv"], row["cd"]) == pytest.approx((0.7, 0.0, -1.5, 0.0))


def test_global_rank_ignores_partitioning(spark):
    base = spark.range(0, 500).select((F.col("id") * 7919 % 500).alias("v"), F.col("id").cast("string").alias("k"))
    expected = sorted(base.collect(), key=lambda r: (-r["v"], r["k"]))
    for parts in (1, 3, 7):
        ranked = global_rank(base.repartition(parts), [F.col("v").desc(), F.col("k")], "rank", partitions=parts + 2)
        got = sorted(ranked.collect(), key=lambda r: r["rank"])
        assert [r["rank"] for r in got] == list(range(1, 501))
        assert [(r["v"], r["k"]) for r in got] == [(r["v"], r["k"]) for r in expected]
    (one,) = row_at(base, [F.col("k")], 10).collect()
    assert one["k"] == sorted(r["k"] for r in expected)[10]
    assert row_at(base, [F.col("k")], 500).count() == 0


def test_fits_without_yearly_values_are_the_same(spark):
    series = [(1, [3, 1, 4, 1, 5], [2, 7, 1, 8, 2], [1, 6, 1, 8, 0]), (2, [5, 5, 5, 5, 5], [1, 2, 3, 4, 5], [0, 0, 0, 0, 1])]
    df = spark.createDataFrame(series, "k int, n array<bigint>, l array<bigint>, r array<bigint>")
    short = fit_series(df, "n", "l", "r", yearly=False)
    assert short.columns == ["k", "coef_l", "coef_r", "ic", "full_rank", "r_squared", "rmse"]
    assert short.orderBy("k").collect() == fit_series(df, "n", "l", "r").select(short.columns).orderBy("k").collect()
