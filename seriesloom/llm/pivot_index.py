"""Near-duplicate vectors through a pivot-permutation index.

A vector is described by its nearest reference points (pivots), in order. Near
duplicates see the same pivots near them, so candidates are vectors that share
enough of them. Every vector stands in the list of each of its pivots; lists are
cut into blocks, and one task compares two blocks: it counts shared pivots, takes
pairs with enough of them, and checks their cosine in double precision. A pair
that meets in several lists counts in the first one only.

Pivots come from a bounded sample (``SAMPLE_PER_PIVOT`` vectors for each). Each is
the vector farthest from those before it, so that one large group doesn't take them
all, and vectors that point roughly the same way are still told apart.
Every vector is indexed. Equal vectors are one entry with a count.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import components
from .scratch import stored

NEAREST = 10  # pivots that describe a vector
SHARED = 2
BLOCK = 1024
SAMPLE_PER_PIVOT = 4
MOST_PIVOTS = 4096  # bounds the sample; beyond it the lists get longer
EQUAL = 1 - 1e-9


def usable(vector: Column | str) -> Column:
    """Whether a vector has a direction: numbers only, and not all zero."""
    v = F.col(vector) if isinstance(vector, str) else vector
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(math.inf)))
    return F.coalesce(~bad & F.exists(v, lambda x: x != 0), F.lit(False))


def _unit(column: pa.Array) -> np.ndarray:
    rows = np.asarray(column.flatten(), np.float64).reshape(len(column), -1)
    largest = np.abs(rows).max(1, keepdims=True)
    rows = rows / largest
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def choose_pivots(vectors: DataFrame, n: int) -> np.ndarray:
    """Up to ``n`` different unit vectors of a sample by hash, each the farthest from those before it."""
    sample = vectors.orderBy("key", "key2").limit(SAMPLE_PER_PIVOT * n).select("vector").toArrow()["vector"].combine_chunks()
    unit = _unit(sample)
    chosen, closest = [0], unit @ unit[0]
    while len(chosen) < n and closest.min() < EQUAL:
        chosen.append(int(closest.argmin()))
        np.maximum(closest, unit @ unit[chosen[-1]], out=closest)
    return unit[chosen]


def nearest_pivots(pivots: np.ndarray) -> Column:
    def run(column: pa.Array) -> pa.Array:
        out = []
        for at in range(0, len(column), BLOCK):
            cosines = _unit(column.slice(at, BLOCK)) @ pivots.T
            out += list(np.argsort(-cosines, axis=1, kind="stable")[:, :NEAREST].astype(np.int32))
        return pa.array(out, pa.list_(pa.int32()))

    return F.arrow_udf(run, "array<int>")("vector")


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest member of each node's component among ``n`` nodes linked by a-b."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _compare(n_pivots: int, least: float):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        one_block = table["first"][0].as_py() == table["second"][0].as_py()
        pivot, side = table["pivot"][0].as_py(), table["block"].to_numpy() == table["first"][0].as_py()
        ids, copies = table["id"].to_numpy(), table["copies"].to_numpy()
        near = np.asarray(table["near"].combine_chunks().flatten()).reshape(len(ids), -1)
        has = np.zeros((len(ids), n_pivots), np.float32)
        has[np.arange(len(ids))[:, None], near] = 1
        unit = _unit(table["vector"].combine_chunks())
        left, right = np.flatnonzero(side), np.flatnonzero(side if one_block else ~side)
        shared = has[left] @ has[right].T
        a, b = np.nonzero(shared >= min(SHARED, near.shape[1]))
        a, b = left[a], right[b]
        if one_block:
            a, b = a[a < b], b[a < b]
        found = []
        for k in range(0, len(a), 1 << 16):
            x, y = a[k : k + (1 << 16)], b[k : k + (1 << 16)]
            link = np.einsum("ij,ij->i", unit[x], unit[y]) >= least
            x, y = x[link], y[link]
            both = (near[x][:, :, None] == near[y][:, None, :]).any(2)
            first = np.where(both, near[x], n_pivots).min(1) == pivot
            found.append((x[first], y[first]))
        x, y = (np.concatenate([f[i] for f in found] + [np.empty(0, np.int64)]).astype(np.int64) for i in (0, 1))
        n = np.bincount(x, copies[y], len(ids)) + np.bincount(y, copies[x], len(ids))
        root, some = _roots(len(ids), x, y), n > 0
        return pa.table({"id": ids[some], "n": n[some].astype(np.int64), "root": ids[root[some]]})

    return run


def near_duplicates(vectors: DataFrame, least: float = 0.9) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of ``vectors`` (vec_id, embedding).

    Rows link at a cosine of ``least`` or more. component_id is the smallest
    vec_id reachable by links, kept is true for that row. Vectors that are null,
    zero or hold null or non-finite numbers have no links; vectors of different
    lengths don't link.
    """
    fits = usable("embedding")
    rows = vectors.select(
        F.col("vec_id").cast("bigint").alias("vec_id"), F.when(fits, F.xxhash64("embedding")).alias("key"), F.when(fits, F.xxhash64(F.lit(1), "embedding")).alias("key2"),
        F.when(fits, F.col("embedding").cast("array<double>")).alias("vector"),
    )
    known = rows.where("vector is not null and vec_id is not null")
    entries = stored(known.groupBy("key", "key2").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.any_value("vector").alias("vector")), "vectors")
    counts, links = [], []
    for length, n in entries.groupBy(F.size("vector")).count().collect():
        same = entries.where(F.size("vector") == length)
        pivots = choose_pivots(same, min(math.isqrt(n) + 1, MOST_PIVOTS))
        near = stored(same.select("id", "copies", "vector", nearest_pivots(pivots).alias("near")), "nearest_pivots")
        listed = near.select("*", F.explode("near").alias("pivot"))
        blocks = near.select(F.explode("near").alias("pivot")).groupBy("pivot").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
        placed = listed.join(F.broadcast(blocks), "pivot").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
        meets = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        meets = meets.withColumn("first", F.least("block", "other")).withColumn("second", F.greatest("block", "other"))
        compared = meets.groupBy("pivot", "first", "second").applyInArrow(_compare(len(pivots), least), "id bigint, n bigint, root bigint")
        compared = stored(compared, "vector_links")
        counts.append(compared.groupBy("id").agg(F.sum("n").alias("n")))
        links.append(compared.where("id <> root").select("id", "root"))
    if not counts:
        return vectors.select(F.col("vec_id").cast("bigint"), F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").cast("bigint").alias("component_id"), F.lit(True).alias("kept"))
    all_counts, all_links = counts[0], links[0]
    for c, x in zip(counts[1:], links[1:], strict=True):
        all_counts, all_links = all_counts.union(c), all_links.union(x)
    labels = components(all_links).withColumnRenamed("node", "id")
    summed = entries.select("key", "key2", "id", "copies").join(all_counts, "id", "left").join(labels, "id", "left")
    summed = summed.select("key", "key2", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    out = rows.drop("vector").join(summed, ["key", "key2"], "left")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")).withColumn("kept", F.col("vec_id") == F.col("component_id"))
