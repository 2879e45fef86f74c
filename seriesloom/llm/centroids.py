"""Clusters of embeddings around moving centroids, with few distances per vector.

The nearest centroid is found by Orchard's search. Every centroid has a list of the
others, nearest first. A vector walks the list of the closest centroid known so far,
goes over to the list of a closer one as soon as it finds it, and never looks at a
centroid twice. It stops when the next centroid is more than twice as far from the
current one as the vector is: by the triangle inequality none that follows is as
close. Components are whole numbers, so distances, sums and ties are exact and
reruns agree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .grid_vectors import matrix, on_grid, usable
from .scratch import stored

SCALE = 256


class Centroids:
    """Numbered centroids (one row each) with their neighbour lists."""

    def __init__(self, places: np.ndarray):
        self.places = places
        self.gaps = ((places[:, None, :] - places[None, :, :]) ** 2).sum(2)  # squared
        own = np.eye(len(places), dtype=bool)
        self.lists = np.argsort(np.where(own, -1, self.gaps), axis=1, kind="stable")  # each begins with itself

    def nearest(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid of each row and the squared distance; ties go to the smaller number."""
        n, k = len(x), len(self.places)
        best, place = np.zeros(n, np.int64), np.ones(n, np.int64)
        distance = self._squares(x, best)
        seen = np.zeros((n, k), bool)
        seen[:, 0] = True
        walking = np.arange(n) if k > 1 else np.empty(0, np.int64)
        while len(walking):
            here = best[walking]
            other = self.lists[here, place[walking]]
            near = self.gaps[here, other] <= 4 * distance[walking]
            walking, other = walking[near], other[near]
            place[walking] += 1
            new = ~seen[walking, other]
            row, number = walking[new], other[new]
            seen[row, number] = True
            found = self._squares(x[row], number)
            closer = (found < distance[row]) | ((found == distance[row]) & (number < best[row]))
            row = row[closer]
            best[row], distance[row], place[row] = number[closer], found[closer], 1
            walking = walking[place[walking] < k]
        return best, distance

    def _squares(self, x: np.ndarray, number: np.ndarray) -> np.ndarray:
        apart = x - self.places[number]
        return np.einsum("ij,ij->i", apart, apart)


def first_centroids(rows: DataFrame, k: int, seed: int) -> np.ndarray:
    """The ``k`` vectors whose ids have the smallest hashes, in that order."""
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    return np.array([r.x for r in rows.select(key.alias("key"), "x").orderBy(F.col("key").asc_nulls_last(), "x").limit(k).collect()], np.int64)


def _sums(centroids: Centroids):
    k = len(centroids.places)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(k, np.int64), np.zeros_like(centroids.places)
        for batch in batches:
            x = matrix(batch["x"])
            number, _ = centroids.nearest(x)
            counts += np.bincount(number, minlength=k)
            np.add.at(sums, number, x)
        for c in np.flatnonzero(counts):
            values = [np.full(sums.shape[1], c, np.int32), np.arange(sums.shape[1], dtype=np.int32), sums[c], np.full(sums.shape[1], counts[c])]
            yield pa.record_batch([pa.array(v) for v in values], ["cluster", "i", "total", "members"])

    return run


def moved(rows: DataFrame, centroids: Centroids) -> Centroids:
    """Centroids at the rounded-down means of their vectors; those without vectors stay."""
    sums = rows.select("x").mapInArrow(_sums(centroids), "cluster int, i int, total bigint, members bigint")
    places = centroids.places.copy()
    for cell in sums.groupBy("cluster", "i").agg(F.sum("total").alias("total"), F.sum("members").alias("members")).collect():
        places[cell.cluster, cell.i] = cell.total // cell.members
    return Centroids(places)


def cluster_vectors(vectors: DataFrame, k: int = 40, rounds: int = 5, dimensions: int = 64, seed: int = 2) -> DataFrame:
    """vec_id, cluster, distance, cluster_inertia, inertia and centroid_sha256 of every vector.

    ``vectors``: vec_id and embedding. Vectors with another number of dimensions and
    those that are not usable have no row. With fewer vectors than ``k`` each starts
    as a centroid; without any the result is empty.
    """
    fits = usable("embedding") & (F.size("embedding") == dimensions)
    rows = stored(vectors.where(fits).select("vec_id", on_grid("embedding", SCALE).alias("x")), "grid_vectors")
    places = first_centroids(rows, k, seed)
    centroids = Centroids(places.reshape(-1, dimensions))
    for _ in range(rounds if len(places) else 0):
        centroids = moved(rows, centroids)

    def assign(column: pa.Array) -> pa.Array:
        number, distance = centroids.nearest(matrix(column))
        return pa.StructArray.from_arrays([pa.array(number.astype(np.int32)), pa.array(distance)], ["cluster", "distance"])

    placed = rows.select("vec_id", F.arrow_udf(assign, "struct<cluster:int,distance:bigint>")("x").alias("found")).select("vec_id", "found.*")
    placed = stored(placed, "clusters")
    inertia = {r.cluster: r.total for r in placed.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, place)).encode()).hexdigest() for place in centroids.places.tolist()]
    table = [(c, total, sum(inertia.values()), digests[c]) for c, total in inertia.items()]
    described = vectors.sparkSession.createDataFrame(table, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return placed.join(F.broadcast(described), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
