"""Embeddings as vectors of whole numbers, so that sums, distances and products are exact.

A component x becomes floor(scale * x). Vectors that are null or hold a null, a
NaN, an infinity or a number of ``LARGEST`` or more in size are not usable.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LARGEST = 2.0**16  # keeps the squares of up to 512 components within 64 bits
EXACT = 2.0**53  # doubles hold every whole number below


def usable(vector: Column | str) -> Column:
    """Whether every component is a number of moderate size."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < LARGEST)), F.lit(False))


def on_grid(vector: Column | str, scale: int) -> Column:
    """The components as whole numbers (array<int>)."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("int"))


def grid_rows(vectors: DataFrame, scale: int) -> DataFrame:
    """vec_id and ``x`` (array<int>) of the usable rows of ``vectors`` (vec_id, embedding).

    All rows get the length of the longest vector; shorter ones end in zeros.
    """
    rows = vectors.where(usable("embedding")).select("vec_id", on_grid("embedding", scale).alias("x"))
    longest = max(rows.agg(F.max(F.size("x"))).first()[0] or 0, 1)
    return rows.withColumn("x", F.concat("x", F.array_repeat(F.lit(0), F.lit(longest) - F.size("x"))))


def matrix(column: pa.Array | pa.ChunkedArray, kind: type = np.int64) -> np.ndarray:
    """One row per vector of an Arrow list column; all vectors have the same length."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return np.asarray(column.flatten(), kind).reshape(len(column), -1)


def exact_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` of whole numbers without rounding; Python integers where doubles might round."""
    if a.size and b.size and float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] >= EXACT:
        return a.astype(object) @ b.astype(object)
    return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
