"""Exact search for the vectors with the largest inner products.

Every vector gets one more component that brings all to the same length. The larger
an inner product, the nearer are the two vectors then, so that bounds on distances
are bounds on scores. Vectors are keyed by their nearest pivot and their distance to
it, sorted by that key and cut into blocks: each block holds one ring around a pivot
or a few.

A query first searches the block it lies in. Its best scores so far give a radius
outside which nothing can be better, and it goes on to those rings alone that
the triangle inequality lets into the radius. Queries and rings meet block by block, so no task
holds more than two blocks, and equal vectors fill blocks like any others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ranking import ordered_ids
from .grid_vectors import exact_product, grid_rows, matrix
from .scratch import stored

SCALE = 256
PIVOTS = 64
SAMPLE = 1024  # rows that pivots are chosen from
BLOCK = 8192  # vectors or queries
SLICE = 256  # queries compared at a time
SLACK = 1e-9  # relative; covers rounding of distances


def _level(x: np.ndarray, longest: float) -> np.ndarray:
    """Rows with the component that brings them to the squared length ``longest``."""
    lacking = np.sqrt(np.maximum(longest - (x * x).sum(1), 0.0))
    return np.concatenate((x, lacking[:, None]), axis=1)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a * a).sum(1)[:, None] + (b * b).sum(1)[None, :] - 2 * a @ b.T
    return np.sqrt(np.maximum(squares, 0.0))


def choose_pivots(rows: DataFrame, longest: float) -> np.ndarray:
    """Up to ``PIVOTS`` vectors of a bounded sample, each the farthest from those before."""
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id", "x").limit(SAMPLE).select("x").toArrow()["x"]
    places = np.unique(_level(matrix(sample, np.float64), longest), axis=0)
    chosen, gap = [0], _distances(places, places[:1])[:, 0]
    while len(chosen) < PIVOTS and gap.max() > 0:
        chosen.append(int(np.argmax(gap)))
        gap = np.minimum(gap, _distances(places, places[chosen[-1:]])[:, 0])
        gap[chosen] = 0.0
    return places[chosen]


def _keys(pivots: np.ndarray, longest: float) -> Column:
    """Number of the nearest pivot and the distance to it."""

    def run(column: pa.Array) -> pa.Array:
        away = _distances(_level(matrix(column, np.float64), longest), pivots)
        near = away.argmin(1)
        return pa.StructArray.from_arrays([pa.array(near.astype(np.int32)), pa.array(away[np.arange(len(near)), near])], ["pivot", "distance"])

    return F.arrow_udf(run, "struct<pivot:int,distance:double>")("x")


def best_of(queries: np.ndarray, query_ids: np.ndarray, x: np.ndarray, ids: np.ndarray, k: int, least: np.ndarray) -> tuple[np.ndarray, ...]:
    """(query, vector, score) of the ``k`` best rows of ``x`` for each query, not below its ``least`` score.

    Ties go to the smaller id. A vector is no answer to its own query.
    """
    found = []
    for at in range(0, len(queries), SLICE):
        part = slice(at, at + SLICE)
        scores = exact_product(queries[part], x.T).astype(np.int64)
        q, v = np.nonzero((scores >= least[part, None]) & (query_ids[part, None] != ids[None, :]))
        score = scores[q, v]
        order = np.lexsort((ids[v], -score, q))
        q, v, score = q[order], v[order], score[order]
        first = np.searchsorted(q, q)  # where the query's rows begin
        kept = np.arange(len(q)) - first < k
        found.append((q[kept] + at, v[kept], score[kept]))
    return tuple(np.concatenate([f[i] for f in found]) if found else np.empty(0, np.int64) for i in range(3))


LOWEST = np.iinfo(np.int64).min


def _reach(k: int, pivots: np.ndarray, longest: float):
    """For the queries of a block: the score that answers must reach, and the rings that may hold some."""

    def run(table: pa.Table) -> pa.Table:
        x, ids = matrix(table["x"]), table["vec_id"].to_numpy()
        asked = np.flatnonzero(table["asked"].to_numpy(zero_copy_only=False))
        q, _, score = best_of(x[asked], ids[asked], x, ids, k, np.full(len(asked), LOWEST))
        least, last = np.full(len(asked), LOWEST), np.flatnonzero(np.bincount(q, minlength=len(asked)) == k)
        least[last] = score[np.searchsorted(q, last, "right") - 1]
        queries = x[asked].astype(float)
        own = (queries * queries).sum(1)
        radius = np.sqrt(np.maximum(own + longest - 2.0 * np.where(least > LOWEST, least, -np.inf), 0.0))
        away = _distances(np.concatenate((queries, np.zeros((len(asked), 1))), axis=1), pivots)
        slack = SLACK * (away + np.sqrt(longest) + 1.0) + np.sqrt(SLACK * (own + longest))[:, None] * 1e-2
        lists = [pa.array(list(v), pa.list_(pa.float64())) for v in (away - radius[:, None] - slack, away + radius[:, None] + slack)]
        return pa.table([table["vec_id"].take(asked), table["x"].take(asked), pa.array(least), *lists], ["query_id", "q", "least", "low", "high"])

    return run


def _compare(k: int):
    def run(queries: pa.Table, rows: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not queries.num_rows or not rows.num_rows:
            return pa.table([pa.array([], pa.int64())] * 3, names)
        query_ids, ids = queries["query_id"].to_numpy(), rows["vec_id"].to_numpy()
        q, v, score = best_of(matrix(queries["q"]), query_ids, matrix(rows["x"]), ids, k, queries["least"].to_numpy())
        return pa.table([pa.array(query_ids[q]), pa.array(ids[v]), pa.array(score)], names)

    return run


def top_products(vectors: DataFrame, asked: Column, k: int = 5) -> DataFrame:
    """query_id, rank, vec_id and score: the ``k`` largest inner products of every query with the other rows.

    ``vectors``: vec_id and embedding; rows where ``asked`` (a condition on vec_id) is
    true are queries, all rows are possible answers. Components count in 256ths,
    rounded down. Rows without an id and vectors that are not usable take no part; a
    shorter vector counts as one that ends in zeros. A query has fewer rows where
    fewer vectors exist. Ids should be unique: a repeated row is one query but several
    possible answers.
    """
    ids = F.col("vec_id").cast("bigint")
    rows = stored(grid_rows(vectors.where("vec_id is not null"), SCALE).select(ids.alias("vec_id"), "x", F.coalesce(asked, F.lit(False)).alias("asked")), "grid_vectors")
    length = F.aggregate("x", F.lit(0.0), lambda total, v: total + v.cast("double") * v)
    longest = rows.agg(F.max(length)).first()[0]
    if longest is None:
        return rows.selectExpr("vec_id query_id", "0 rank", "vec_id", "0L score")
    pivots = choose_pivots(rows, longest)
    keyed = rows.withColumn("key", _keys(pivots, longest)).select("vec_id", "x", "asked", "key.*")
    order = [F.col(c) for c in ("pivot", "distance", "vec_id")]
    blocks = stored(ordered_ids(keyed, order, "place").withColumn("block", F.floor(F.col("place") / BLOCK)).drop("place"), "rings")

    reached = "query_id bigint, q array<int>, least bigint, low array<double>, high array<double>"
    queries = blocks.groupBy("block").applyInArrow(_reach(k, pivots, longest), reached).dropDuplicates(["query_id", "q"])
    queries = stored(ordered_ids(queries, [F.col("query_id")], "place").withColumn("group", F.floor(F.col("place") / BLOCK)).drop("place"), "queries")
    reach = queries.select("group", F.posexplode(F.arrays_zip("low", "high")).alias("pivot", "r"))
    reach = reach.groupBy("group", "pivot").agg(F.min("r.low").alias("low"), F.max("r.high").alias("high"))
    rings = blocks.groupBy("block", "pivot").agg(F.min("distance").alias("near"), F.max("distance").alias("far"))
    meetings = stored(reach.join(rings, "pivot").where("far >= low and near <= high").select("group", "block").distinct(), "meetings")

    left = queries.select("group", "query_id", "q", "least").join(meetings, "group").groupBy("group", "block")
    right = blocks.select("block", "vec_id", "x").join(meetings, "block").groupBy("group", "block")
    found = left.cogroup(right).applyInArrow(_compare(k), "query_id bigint, vec_id bigint, score bigint")
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
