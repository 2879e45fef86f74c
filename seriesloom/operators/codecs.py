"""Size and error of two ways to compress z-scored yearly series, per error threshold.

Both are scored for all thresholds in one pass. The wavelet transform keeps lengths,
so thresholding a coefficient x at t adds min(|x|, t)^2 to the squared error of the
rebuilt matrix: counts and sums of squares per band between two thresholds tell the
error and size at each of them, and no matrix is rebuilt. The last row or column of
a matrix of odd size stands twice in its blocks but once in the result, so its
coefficients count half (a quarter in the corner).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .wavelet import BANDS, forward, row_pairs

THRESHOLDS = [round(i * 0.1, 1) for i in range(1, 16)]
FIT_VALUES = 5  # three coefficients and two children
COEFFICIENT_VALUES = 2  # a wavelet coefficient and its position


def _scores(method: str, rows: int, cols: int, stored: Column, squares: Column) -> list[Column]:
    cells = F.lit(rows * cols)
    return [
        F.lit(method).alias("method"), "threshold", stored.cast("bigint").alias("stored_values"),
        F.try_divide(cells, stored).cast("double").alias("ratio"), F.sqrt(F.try_divide(squares, cells)).alias("rmse"),
    ]


def _per_threshold(df: DataFrame, thresholds: list[float]) -> DataFrame:
    return df.withColumn("threshold", F.explode(F.array(*[F.lit(t) for t in thresholds])))


def wavelet_curve(matrix: DataFrame, rows: int, cols: int, thresholds: list[float] = THRESHOLDS) -> DataFrame:
    """method, threshold, stored_values, ratio and rmse of soft-thresholded Haar coefficients.

    ``matrix``: r (row number from 0) and x (the cells, the last one twice if ``cols`` is odd).
    """
    half = F.lit(0.5)
    edge_row = F.when(F.lit(rows % 2 == 1) & (F.col("i") == rows // 2), half).otherwise(1.0)
    edge_col = F.when(F.lit(cols % 2 == 1) & (F.col("j") == cols // 2), half).otherwise(1.0)
    blocks = forward(row_pairs(matrix)).withColumn("weight", edge_row * edge_col)
    sizes = blocks.select("weight", F.explode(F.array(*[F.abs(b) for b in BANDS])).alias("size"))
    band = sum((F.col("size") > t).cast("int") for t in thresholds)  # thresholds below the coefficient
    bands = sizes.groupBy(band.alias("band")).agg(
        F.count("*").alias("n"), F.sum("weight").alias("weight"), F.sum(F.col("weight") * F.col("size") * F.col("size")).alias("squares")
    )
    bands = bands.union(matrix.sparkSession.range(1).selectExpr("0", "0L", "0d", "0d"))  # so that every threshold has a row
    larger = F.col("band") > F.array_position(F.array(*[F.lit(t) for t in thresholds]), F.col("threshold")) - 1
    lost = F.when(larger, F.col("weight") * F.col("threshold") * F.col("threshold")).otherwise(F.col("squares"))
    sums = _per_threshold(bands, thresholds).groupBy("threshold").agg(F.sum(F.when(larger, F.col("n")).otherwise(0)).alias("kept"), F.sum(lost).alias("lost"))
    return sums.select(*_scores("wavelet", rows, cols, COEFFICIENT_VALUES * F.col("kept"), F.col("lost")))


def fit_curve(fits: DataFrame, rows: int, cols: int, thresholds: list[float] = THRESHOLDS) -> DataFrame:
    """The same columns for series that are replaced by the fit on their children.

    ``fits``: rmse of every n-gram that has a fit. Series without a fit within the
    threshold are stored as they are.
    """
    within = F.coalesce(F.col("rmse") <= F.col("threshold"), F.lit(False))
    none = fits.sparkSession.range(1).selectExpr("cast(null as double)")  # so that every threshold has a row
    sums = _per_threshold(fits.select("rmse").union(none), thresholds).groupBy("threshold").agg(
        F.count_if(within).alias("fitted"), F.sum(F.when(within, F.col("rmse") * F.col("rmse") * cols).otherwise(0.0)).alias("lost")
    )
    return sums.select(*_scores("fit", rows, cols, FIT_VALUES * F.col("fitted") + cols * (rows - F.col("fitted")), F.col("lost")))
