"""One level of the 2D Haar transform on a matrix stored as rows of cells.

Matrix rows are ordered by a key and numbered from 0 (a distributed global
rank); each row is a zero-filled array of ``cols`` values. Rows are paired
by ``r div 2`` - every group holds at most two rows, so no group grows with
the data - and each pair gives one row of 2x2 blocks. An odd last row or
column is repeated once. For block (i, j) with ``a b / c d``::

    ca = (a+b+c+d)/2   ch = (a+b-c-d)/2   cv = (a-b+c-d)/2   cd = (a-b-c+d)/2

and the inverse is the same butterfly again. Soft thresholding maps every
coefficient x to ``sign(x) * max(|x| - t, 0)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.ranking import global_rank

BANDS = ("ca", "ch", "cv", "cd")


def dense_rows(matrix: DataFrame, key: str, cells: str, cols: int) -> DataFrame:
    """(r, x): row number from 0 in key order and cells as doubles, NULL -> 0.

    ``x`` has an even length: when ``cols`` is odd the last column is repeated.
    """
    padded = cols + (cols % 2)
    ranked = global_rank(matrix.select(key, cells), [F.col(key)], rank_col="r", start=0)
    x = F.transform(
        F.sequence(F.lit(0), F.lit(padded - 1)),
        lambda c: F.coalesce(F.get(F.col(cells), F.least(c, F.lit(cols - 1))).cast("double"), F.lit(0.0)),
    )
    return ranked.select("r", x.alias("x"))


def row_pairs(rows: DataFrame) -> DataFrame:
    """(i, top, bottom) with rows 2i and 2i+1; an odd last row pairs with itself."""
    return rows.groupBy((F.col("r") / 2).cast("long").alias("i")).agg(
        F.min_by("x", "r").alias("top"), F.max_by("x", "r").alias("bottom")
    )


def _coef(t: Column, b: Column, j: Column, sb: int, sc: int, sd: int) -> Column:
    a_, b_ = F.get(t, 2 * j), F.get(t, 2 * j + 1)
    c_, d_ = F.get(b, 2 * j), F.get(b, 2 * j + 1)
    return (a_ + sb * b_ + sc * c_ + sd * d_) / 2


def block_array(top: Column, bottom: Column) -> Column:
    """Array of (j, ca, ch, cv, cd) for the blocks of one row pair."""
    return F.transform(
        F.sequence(F.lit(0), (F.size(top) / 2).cast("int") - 1),
        lambda j: F.struct(
            j.alias("j"),
            _coef(top, bottom, j, 1, 1, 1).alias("ca"),
            _coef(top, bottom, j, 1, -1, -1).alias("ch"),
            _coef(top, bottom, j, -1, 1, -1).alias("cv"),
            _coef(top, bottom, j, -1, -1, 1).alias("cd"),
        ),
    )


def forward(pairs: DataFrame) -> DataFrame:
    """Haar coefficients, one row per block (i, j)."""
    return pairs.select("i", F.inline(block_array(F.col("top"), F.col("bottom"))))


def soft(x: Column, t: float) -> Column:
    return F.signum(x) * F.greatest(F.abs(x) - F.lit(t), F.lit(0.0))


def threshold(coefficients: DataFrame, t: float) -> DataFrame:
    return coefficients.select("i", "j", *[soft(F.col(b), t).alias(b) for b in BANDS])


def _butterfly(ca: Column, ch: Column, cv: Column, cd: Column) -> list[Column]:
    """Cells a, b, c, d of a block from its four coefficients."""
    return [
        (ca + ch + cv + cd) / 2,
        (ca + ch - cv - cd) / 2,
        (ca - ch + cv - cd) / 2,
        (ca - ch - cv + cd) / 2,
    ]


def inverse_cells(coefficients: DataFrame, rows: int, cols: int) -> DataFrame:
    """Rebuilt cells (r, c, value), cropped to ``rows`` x ``cols``."""
    a, b, c, d = _butterfly(*(F.col(x) for x in BANDS))
    i2, j2 = F.col("i") * 2, F.col("j") * 2
    cells = F.array(
        F.struct(i2.alias("r"), j2.alias("c"), a.alias("value")),
        F.struct(i2.alias("r"), (j2 + 1).alias("c"), b.alias("value")),
        F.struct((i2 + 1).alias("r"), j2.alias("c"), c.alias("value")),
        F.struct((i2 + 1).alias("r"), (j2 + 1).alias("c"), d.alias("value")),
    )
    return (
        coefficients.select(F.inline(cells))
        .where((F.col("r") < rows) & (F.col("c") < cols))
        .select(F.col("r").cast("long").alias("r"), F.col("c").cast("int").alias("c"), "value")
    )


def original_and_rebuilt(pairs: DataFrame, t: float, rows: int, cols: int) -> DataFrame:
    """(r, c, x, y): input cell beside its value after threshold and inverse.

    The pair's blocks are thresholded and inverted inside the pair's row, so
    the input and the rebuilt matrix line up without any join.
    """
    blocks = F.transform(
        block_array(F.col("top"), F.col("bottom")),
        lambda k: F.struct(*[soft(k[x], t).alias(x) for x in BANDS]),
    )
    staged = pairs.withColumn("_b", blocks)
    top_y = F.flatten(F.transform("_b", lambda k: F.array(*_butterfly(*(k[x] for x in BANDS))[:2])))
    bottom_y = F.flatten(F.transform("_b", lambda k: F.array(*_butterfly(*(k[x] for x in BANDS))[2:])))
    rows_xy = staged.select(
        F.inline(
            F.array(
                F.struct((F.col("i") * 2).alias("r"), F.arrays_zip(F.col("top").alias("x"), top_y.alias("y")).alias("xy")),
                F.struct(
                    (F.col("i") * 2 + 1).alias("r"),
                    F.arrays_zip(F.col("bottom").alias("x"), bottom_y.alias("y")).alias("xy"),
                ),
            )
        )
    ).where(F.col("r") < rows)
    return (
        rows_xy.select(F.col("r").cast("long").alias("r"), F.posexplode("xy").alias("c", "v"))
        .where(F.col("c") < cols)
        .select("r", F.col("c").cast("int").alias("c"), F.col("v.x").alias("x"), F.col("v.y").alias("y"))
    )


def column_rmse(pairs_xy: DataFrame) -> DataFrame:
    """Per column: RMSE of the z-scored input and rebuilt values.

    For z-scored columns, mean((zx - zy)^2) = 2 - 2 * corr(x, y), so one
    aggregation per column suffices. NULL when either column is constant.
    """
    stats = pairs_xy.groupBy("c").agg(
        F.covar_pop("x", "y").alias("cov"),
        F.stddev_pop("x").alias("sx"),
        F.stddev_pop("y").alias("sy"),
    )
    return stats.select(
        F.col("c").cast("int").alias("c"),
        F.when(
            (F.col("sx") > 0) & (F.col("sy") > 0),
            F.sqrt(F.greatest(F.lit(0.0), 2 - 2 * F.col("cov") / (F.col("sx") * F.col("sy")))),
        ).alias("rmse"),
    )
