"""Whitening, clusters and exact search on small made-up vectors, against plain NumPy."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from seriesloom.llm import centroids, top_products, whitening
from seriesloom.llm.grid_vectors import exact_product

SCHEMA = "vec_id bigint, embedding array<double>, x string, cluster int"  # the last two clash with names used inside
NAN, INF = float("nan"), float("inf")
ODD = [(9001, None), (9002, [None] + [0.5] * 63), (9003, [NAN] + [0.5] * 63), (9004, [INF] * 64)]


def table(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [x if x is None else float(x) for x in v], "a", 1) for i, v in rows], SCHEMA)


@pytest.fixture(scope="module")
def vectors() -> np.ndarray:
    """Loose vectors, one group around a point, and one vector repeated 300 times."""
    rng = np.random.default_rng(7)
    loose, point = rng.normal(size=(500, 64)) / 8, rng.normal(size=64) / 8
    return np.concatenate((loose, point + rng.normal(size=(200, 64)) / 80, np.repeat(point[None, :], 300, axis=0)))


def test_whitening_equals_numpy(spark, vectors):
    found = whitening.whiten(table(spark, [*enumerate(vectors), *ODD])).toPandas()
    x = np.floor(1024 * vectors).astype(np.int64) + 100_000
    n, total = len(x), x.sum(0)
    deviation = ((n * x.astype(object) - total) ** 2).sum(1)
    assert len(found) == 8 * n and set(found.n) == {n}
    assert all(int(d) == deviation[i] for i, d in zip(found.vec_id, found.deviation, strict=True))
    centred = x - total / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    scores = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    expected = centred @ axes[:, :8] / np.sqrt(values[:8])
    signs = np.sign((scores * expected).sum(0))
    assert scores * signs == pytest.approx(expected, abs=1e-8)
    share = found.drop_duplicates("component").sort_values("component").explained.to_numpy()
    assert share == pytest.approx(values[:8] / values.sum(), rel=1e-10)
    assert found.identity_error.max() < 1e-10


def test_whitening_leaves_out_directions_without_variance(spark):
    line = [(i, [i, 2 * i, 5]) for i in range(10)]
    found = whitening.whiten(table(spark, line)).collect()
    assert {r.component for r in found} == {1} and len(found) == 10
    assert all(r.explained == pytest.approx(1) for r in found)
    for rows in ([], ODD, [(1, [0.5] * 4)], [(1, [])], [(i, [0.5] * 4) for i in range(5)]):
        assert whitening.whiten(table(spark, rows)).count() == 0


def test_jacobi_rotations_keep_small_eigenvalues():
    rng = np.random.default_rng(1)
    axes, _ = np.linalg.qr(rng.normal(size=(9, 9)))
    values = 10.0 ** np.arange(4, -5, -1)
    factor = whitening.orthogonal_columns(whitening.cholesky(axes * values @ axes.T))
    assert sorted((factor**2).sum(0), reverse=True) == pytest.approx(values, rel=1e-6)


def test_clusters_equal_plain_search(spark, vectors):
    found = centroids.cluster_vectors(table(spark, [*enumerate(vectors), *ODD, (9005, [0.5] * 63)])).toPandas()
    x = np.floor(256 * vectors).astype(np.int64)
    places = x[sorted(range(len(x)), key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:40]]
    for _ in range(5):
        number = ((x[:, None, :] - places[None]) ** 2).sum(2).argmin(1)
        places = np.array([x[number == c].sum(0) // (number == c).sum() if (number == c).any() else places[c] for c in range(40)])
    squares = ((x[:, None, :] - places[None]) ** 2).sum(2)
    number, distance = squares.argmin(1), squares.min(1)
    assert len(found) == len(x)
    for r in found.itertuples():
        assert (r.cluster, r.distance) == (number[r.vec_id], distance[r.vec_id])
        assert (r.cluster_inertia, r.inertia) == (distance[number == r.cluster].sum(), distance.sum())
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, places[r.cluster])).encode()).hexdigest()


def test_equal_centroids_and_few_vectors(spark):
    same = [(i, [0.5] * 64) for i in range(50)]
    found = centroids.cluster_vectors(table(spark, same)).collect()
    assert len(found) == 50 and {(r.cluster, r.distance) for r in found} == {(0, 0)}
    assert {r.inertia for r in centroids.cluster_vectors(table(spark, same[:1])).collect()} == {0}
    assert centroids.cluster_vectors(table(spark, ODD)).count() == 0


def test_search_skips_far_centroids():
    """Vectors close to the first centroids never look at the far ones."""
    places = np.arange(30)[:, None] * np.array([[1000, 0]])
    search = centroids.Centroids(places)
    computed = []
    search._squares = lambda x, number: (computed.append(len(x)), ((x - places[number]) ** 2).sum(1))[1]
    x = np.repeat(places[:3], 10, axis=0) + 3
    number, _ = search.nearest(x)
    assert (number == np.repeat(np.arange(3), 10)).all()
    assert sum(computed) <= len(x) * 4


@pytest.mark.parametrize("block", [40, 8192])
def test_top_products_equal_brute_force(spark, vectors, monkeypatch, block):
    monkeypatch.setattr(top_products, "BLOCK", block)
    scaled = vectors * (1 + np.arange(len(vectors))[:, None] % 5)  # lengths differ
    rows = table(spark, [*enumerate(scaled), *ODD, (None, [0.5] * 64)])
    found = top_products.top_products(rows, F.col("vec_id") % 50 == 0).collect()
    x = np.floor(256 * scaled).astype(np.int64)
    ids = np.arange(len(x))
    expected = set()
    for q in range(0, len(x), 50):
        scores = x @ x[q]
        order = [i for i in np.lexsort((ids, -scores)) if i != q][:5]
        expected |= {(q, rank, i, scores[i]) for rank, i in enumerate(order, 1)}
    assert {(r.query_id, r["rank"], r.vec_id, r.score) for r in found} == expected and len(found) == len(expected)


def test_top_products_of_few_rows(spark):
    def search(rows):
        return sorted(tuple(r) for r in top_products.top_products(table(spark, rows), F.col("vec_id") % 2 == 0).collect())

    assert search([]) == search(ODD) == search([(2, [1.0])]) == []
    assert search([(2, [1.0]), (3, [1.0, 5.0]), (5, [-1.0, 0.0])]) == [(2, 1, 3, 65536), (2, 2, 5, -65536)]
    assert search([(2, [1.0]), (2, [1.0]), (3, [0.0]), (3, [0.0])]) == [(2, 1, 3, 0), (2, 2, 3, 0)]


def test_products_beyond_doubles_are_exact():
    a, b = np.array([[2**40 + 1, 3]]), np.array([[2**20 + 1], [1]])
    assert int(exact_product(a, b)[0, 0]) == (2**40 + 1) * (2**20 + 1) + 3
