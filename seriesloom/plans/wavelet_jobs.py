"""Wavelet jobs on the exported series matrix: each takes (spark, data_dir).

The matrix is ``series_matrix`` (row_id, label, cells); its row order is
row_id order. Only the matrix shape (two numbers) reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import wavelet as wv
from ..sources.store import data_size_bytes, write_attempt
from ..session import fingerprint, work_dir
from .common import table_path

DEFAULT_T = 0.5


def _matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "series_matrix"))


def matrix_shape(matrix: DataFrame) -> tuple[int, int]:
    row = matrix.agg(F.count(F.lit(1)).alias("rows"), F.max(F.size("cells")).alias("cols")).first()
    return int(row["rows"] or 0), int(row["cols"] or 0)


def _pairs(spark: SparkSession, data_dir: str):
    matrix = _matrix(spark, data_dir)
    rows, cols = matrix_shape(matrix)
    pairs = wv.row_pairs(wv.dense_rows(matrix, "row_id", "cells", max(cols, 1)))
    return pairs, rows, cols


def haar2d(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs, _, _ = _pairs(spark, data_dir)
    return wv.forward(pairs).select(
        F.col("i").cast("long").alias("i"), F.col("j").cast("int").alias("j"), *wv.BANDS
    )


def haar2d_threshold(spark: SparkSession, data_dir: str, t: float = DEFAULT_T) -> DataFrame:
    return wv.threshold(haar2d(spark, data_dir), t)


def haar2d_inverse(spark: SparkSession, data_dir: str, t: float = DEFAULT_T) -> DataFrame:
    pairs, rows, cols = _pairs(spark, data_dir)
    coeffs = wv.threshold(wv.forward(pairs), t)
    return wv.inverse_cells(coeffs, rows, cols)


def column_zscore_rmse(spark: SparkSession, data_dir: str, t: float = DEFAULT_T) -> DataFrame:
    pairs, rows, cols = _pairs(spark, data_dir)
    return wv.column_rmse(wv.original_and_rebuilt(pairs, t, rows, cols))


def wavelet_compression(spark: SparkSession, data_dir: str, t: float = DEFAULT_T) -> DataFrame:
    """Transform, threshold, write coefficients and the rebuilt matrix, report error."""
    pairs, rows, cols = _pairs(spark, data_dir)
    root = work_dir(spark, "wavelet", fingerprint(spark, table_path(data_dir, "series_matrix")))
    coeffs = wv.threshold(wv.forward(pairs), t)
    coeff_path = write_attempt(coeffs, f"{root}/coefficients_t{t}")
    stored = spark.read.parquet(coeff_path)
    write_attempt(wv.inverse_cells(stored, rows, cols), f"{root}/rebuilt_t{t}")
    nonzero = F.sum(sum((F.col(b) != 0).cast("long") for b in wv.BANDS))
    counts = stored.agg((F.count(F.lit(1)) * 4).alias("n_coefficients"), nonzero.alias("n_nonzero"))
    mean_rmse = wv.column_rmse(wv.original_and_rebuilt(pairs, t, rows, cols)).agg(
        F.avg("rmse").alias("mean_column_rmse")
    )
    sizes = spark.createDataFrame(
        [(data_size_bytes(spark, table_path(data_dir, "series_matrix")), data_size_bytes(spark, coeff_path))],
        "bytes_input bigint, bytes_coefficients bigint",
    )
    write_attempt(sizes, f"{root}/sizes_t{t}")
    c = counts.first()
    m = mean_rmse.first()
    return spark.createDataFrame(
        [(rows, cols, int(c["n_coefficients"] or 0), int(c["n_nonzero"] or 0), m["mean_column_rmse"])],
        "rows bigint, cols int, n_coefficients bigint, n_nonzero bigint, mean_column_rmse double",
    )


def matrix_row_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the matrix that are short, hold NULL/NaN cells or are flat."""
    matrix = _matrix(spark, data_dir)
    _, cols = matrix_shape(matrix)
    good = F.filter("cells", lambda v: v.isNotNull() & ~F.isnan(v))
    checked = matrix.select(
        "row_id",
        F.size("cells").alias("n_cells"),
        (F.size("cells") - F.size(good)).alias("n_null"),
        (F.size("cells") < F.lit(cols)).alias("short"),
        (F.size(F.array_distinct(good)) <= 1).alias("flat"),
    )
    return checked.where((F.col("n_null") > 0) | F.col("short") | F.col("flat"))
