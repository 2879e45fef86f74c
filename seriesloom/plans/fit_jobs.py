"""Fit jobs and their views: each function takes (spark, data_dir).

The level-1 final table (``common.fit_table``) is computed once per input and
stored; the views below read it, or its form without yearly series (``common.fit_scores``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ranking import global_rank
from ..operators import children as ch
from ..operators.fit import fit_ngrams, map_total, model_inputs
from ..operators.pandas_fit import ols_by_numpy
from ..sources.store import write_and_read
from .common import END_YEAR, START_YEAR, corpus, fit_scores, fit_table, input_root


def _years_zip(*arrays: str) -> F.Column:
    return F.arrays_zip(F.sequence(F.lit(START_YEAR), F.lit(END_YEAR)).alias("year"), *arrays)


def child_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every n-gram of two or more tokens whose two children exist."""
    return ch.child_table(corpus(spark, data_dir).series)


def child_table_by_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same links found on token ids, with the ids of all three n-grams."""
    stored = corpus(spark, data_dir)
    return ch.child_table_by_ids(stored.contains, stored.series)


def orphan_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """N-grams of two or more tokens with a missing child, and which one."""
    return ch.orphans(corpus(spark, data_dir).series)


def trigram_children_by_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """3-grams with both 2-gram children and the totals of all three."""
    totals = corpus(spark, data_dir).data.select("ngram", map_total("frequency").alias("total"))
    trigrams = ch.parents_of(totals).where(F.col("n_tokens") == 3)
    linked = ch.attach_children(trigrams, totals, ["total"])
    return linked.select(
        "ngram",
        "left_child",
        "right_child",
        F.col("total").alias("total_n"),
        F.col("total_l").alias("total_l"),
        F.col("total_r").alias("total_r"),
    )


def dense_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled series of each modelled n-gram and its children, per year."""
    inputs = model_inputs(corpus(spark, data_dir).counted, START_YEAR, END_YEAR)
    return inputs.select(
        "ngram", F.inline(_years_zip("frequency_n", "frequency_l", "frequency_r"))
    )


def ols_numpy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per n-gram least squares solved by NumPy over Arrow batches (a check of the closed form)."""
    return ols_by_numpy(model_inputs(corpus(spark, data_dir).counted, START_YEAR, END_YEAR))


def ngram_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final table: coefficients, error and z-scored series per n-gram."""
    return fit_table(spark, data_dir).select(
        "ngram", "total", "coef_l", "coef_r", "ic", "rmse", "zscore_n", "zscore_a"
    )


def ols_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    return fit_scores(spark, data_dir).select("ngram", "coef_l", "coef_r", "ic", "full_rank")


def approx_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted value beside the original count, per n-gram and year."""
    return fit_table(spark, data_dir).select(
        "ngram", F.inline(_years_zip("frequency_n", "approx"))
    )


def approx_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per n-gram and year: the coefficients and what each child adds to the fitted count.

    The intercept counts with the left child, so approx = l_multi + r_multi.
    """
    coefficients = fit_scores(spark, data_dir).select("ngram", "coef_l", "coef_r", "ic")
    series = model_inputs(corpus(spark, data_dir).counted, START_YEAR, END_YEAR)
    rows = series.join(coefficients, "ngram").select(
        "ngram", "coef_l", "coef_r", "ic", F.inline(_years_zip("frequency_n", "frequency_l", "frequency_r"))
    )
    parts = rows.withColumn("l_multi", F.col("frequency_l") * F.col("coef_l") + F.col("ic")).withColumn(
        "r_multi", F.col("frequency_r") * F.col("coef_r")
    )
    return parts.select(
        "ngram", "year", "frequency_n", "coef_l", "coef_r", "ic", "l_multi", "r_multi",
        (F.col("l_multi") + F.col("r_multi")).alias("approx"),
    )


def _zscores(arr: str, constant: str) -> F.Column:
    # One-element arrays bind the mean m and the deviation s once per series.
    mean = f"aggregate({arr}, 0d, (a, v) -> a + v) / size({arr})"
    sd = f"sqrt(aggregate({arr}, 0d, (a, v) -> a + (v - m) * (v - m)) / size({arr}))"
    scored = f"transform(array({mean}), m -> transform(array({sd}), s -> transform({arr}, v -> (v - m) / s))[0])[0]"
    return F.expr(f"case when {constant} then array_repeat(cast(null as double), size({arr})) else {scored} end")


def zscore_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scores of the original and fitted series per n-gram and year.

    Each series is z-scored on its own; a constant series gives NULLs. The
    fitted series is constant exactly when both slopes are 0.
    """
    fit = fit_table(spark, data_dir).select(
        "ngram",
        F.coalesce(
            "zscore_n",
            _zscores("frequency_n", "not exists(frequency_n, v -> v <> frequency_n[0])"),
        ).alias("zn"),
        F.coalesce("zscore_a", _zscores("approx", "coef_l = 0 and coef_r = 0")).alias("za"),
    )
    return fit.select("ngram", F.inline(_years_zip("zn", "za"))).select(
        "ngram", "year", F.col("zn").alias("zscore_n"), F.col("za").alias("zscore_a")
    )


def rmse_explicit(spark: SparkSession, data_dir: str) -> DataFrame:
    return fit_scores(spark, data_dir).select("ngram", "rmse")


def rmse_closed_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error from the explained share alone: sqrt(2 (1 - sqrt(R^2))).

    Only the slopes and the explained share are computed, no z-scored series.
    """
    return fit_ngrams(corpus(spark, data_dir).counted, START_YEAR, END_YEAR, scores=False, yearly=False).select(
        "ngram",
        "r_squared",
        F.expr("if(r_squared is not null, sqrt(greatest(0d, 2 * (1 - sqrt(r_squared)))), null)").alias("rmse"),
    )


def compress_with_error(spark: SparkSession, data_dir: str, error: float = 0.05) -> DataFrame:
    """Fits under an error bound: kept flag, all scores, z-scores of kept rows."""
    fit = fit_table(spark, data_dir).where(~F.col("all_zero") & F.col("rmse").isNotNull())
    kept = F.col("rmse") <= F.lit(error)
    return fit.select(
        "ngram",
        "rmse",
        "total_window",
        kept.alias("kept"),
        F.when(kept, F.col("zscore_n")).alias("zscore_n"),
        F.when(kept, F.col("zscore_a")).alias("zscore_a"),
    )


def zscore_matrix_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scored originals of scored n-grams as a float32 matrix, written as Parquet."""
    scored = fit_table(spark, data_dir).where(F.col("rmse").isNotNull()).select(
        "ngram", F.transform("zscore_n", lambda v: v.cast("float")).alias("cells")
    )
    ranked = global_rank(scored, [F.col("ngram")], rank_col="row_index", start=0)
    out = f"{input_root(spark, data_dir)}/zscore_matrix"
    return write_and_read(spark, ranked.select("row_index", "ngram", "cells"), out)


def line_data(spark: SparkSession, data_dir: str, q: str | None = None) -> DataFrame:
    """Plot data of one modelled n-gram (default: the one with the largest total)."""
    fit = fit_table(spark, data_dir)
    if q is None:
        first = fit.orderBy(F.col("total").desc(), "ngram").select("ngram").limit(1).collect()
        q = first[0]["ngram"] if first else ""
    one = fit.where(F.col("ngram") == F.lit(q)).select(
        "zscore_n",
        "zscore_a",
        _years_zip("frequency_n", "approx").alias("z"),
    )
    return one.select(
        F.posexplode("z").alias("i", "r"), "zscore_n", "zscore_a"
    ).select(
        F.col("r.year").alias("year"),
        F.col("r.frequency_n").alias("frequency_n"),
        F.col("r.approx").alias("approx"),
        F.get("zscore_n", F.col("i")).alias("zscore_n"),
        F.get("zscore_a", F.col("i")).alias("zscore_a"),
    )
