"""Model each n-gram's yearly series from the series of its two children.

Input is the corpus array or data table (one row per n-gram, counts as arrays or as a year map).
Each row's counts become a zero-filled array of the year window once, before the child
joins; after the two joins every modelled n-gram is one row holding the three
arrays N, L and R, and the fit, the z-scores and the
error are computed on that row (``functions.regression``). There is no
cartesian product with a year table and no per-year long table: the work per
n-gram is a fixed number of passes over 201 values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.regression import dense_array, dense_counts, fit_series
from .children import attach_children, parents_of

START_YEAR = 1800
END_YEAR = 2000


def map_total(map_col: str) -> F.Column:
    """Sum of a count map's values, NULL counting nothing."""
    return F.expr(
        f"aggregate(map_values({map_col}), cast(0 as bigint), (acc, v) -> acc + coalesce(v, 0))"
    )


def model_inputs(
    data: DataFrame, start_year: int = START_YEAR, end_year: int = END_YEAR, only: DataFrame | None = None
) -> DataFrame:
    """One row per n-gram with both children: names, ids, totals and N, L, R arrays.

    ``data`` has ``ngram``, ``frequency`` (year -> count map) and optionally
    ``ngram_id``; ids of the n-gram and its children are carried when present.
    Rows of the array table do as well: ``years``, ``frequency`` (aligned arrays) and ``total``.
    With ``only`` (a table of n-grams) no other n-gram gets a row.
    """
    has_id = "ngram_id" in data.columns
    if "years" in data.columns:
        total, series = F.col("total"), dense_counts("years", "frequency", start_year, end_year)
    else:
        total, series = map_total("frequency"), dense_array("frequency", start_year, end_year)
    base = data.select(
        "ngram",
        *(["ngram_id"] if has_id else []),
        total.alias("total"),
        series.alias("series"),
    )
    carried = ["series"] + (["ngram_id"] if has_id else [])
    parents = parents_of(base)
    if only is not None:
        parents = parents.join(only.select("ngram"), "ngram", "left_semi")
    joined = attach_children(parents, base.select("ngram", *carried), carried)
    ids = (
        [F.col("ngram_id"), F.col("ngram_id_l").alias("left_id"), F.col("ngram_id_r").alias("right_id")]
        if has_id
        else []
    )
    return joined.select(
        "ngram",
        *ids,
        "left_child",
        "right_child",
        "n_tokens",
        "total",
        F.col("series").alias("frequency_n"),
        F.col("series_l").alias("frequency_l"),
        F.col("series_r").alias("frequency_r"),
    )


def fit_ngrams(
    data: DataFrame,
    start_year: int = START_YEAR,
    end_year: int = END_YEAR,
    only: DataFrame | None = None,
    scores: bool = True,
    yearly: bool = True,
) -> DataFrame:
    """Level-1 fit of every modelled n-gram, or of those in ``only`` (exact integer moments).

    Without ``scores`` no z-scored series and no error are computed. Without ``yearly``
    the result holds coefficients, totals and the error, but no series.
    """
    inputs = model_inputs(data, start_year, end_year, only).withColumns(
        {
            "total_window": F.expr("aggregate(frequency_n, cast(0 as bigint), (a, v) -> a + v)"),
            "all_zero": F.expr(
                "not exists(frequency_n, v -> v <> 0) or not exists(frequency_l, v -> v <> 0)"
                " or not exists(frequency_r, v -> v <> 0)"
            ),
        }
    )
    return fit_series(inputs, "frequency_n", "frequency_l", "frequency_r", exact=True, scores=scores, yearly=yearly)


def refit_on_children(
    parents: DataFrame, previous: DataFrame, level: int
) -> DataFrame:
    """Fit of level ``level`` from the children's fitted series of the level before.

    ``parents``: ngram, left_child, right_child, frequency_n (the n-gram's own
    zero-filled counts). ``previous``: ngram, approx (fitted series of the
    previous level). Only n-grams whose two children both have a previous-level
    fit take part.
    """
    joined = attach_children(parents, previous.select("ngram", "approx"), ["approx"])
    fitted = fit_series(joined, "frequency_n", "approx_l", "approx_r", exact=False)
    return fitted.select(
        "ngram",
        F.lit(level).alias("level"),
        "left_child",
        "right_child",
        "coef_l",
        "coef_r",
        "ic",
        "full_rank",
        "r_squared",
        "rmse",
        "approx",
    )
