"""Comparison of codecs on the z-scored corpus: each function takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.regression import dense_array
from ..functions.zscores import zscores
from ..operators.codecs import fit_curve, wavelet_curve
from ..operators.wavelet import dense_rows
from .common import END_YEAR, START_YEAR, corpus, fit_scores

YEARS = END_YEAR - START_YEAR + 1


def codec_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored values, ratio and error of the children fit and of wavelets, per threshold.

    Both compress the same matrix: one z-scored series per n-gram in text order,
    0 throughout where the counts are constant.
    """
    data = corpus(spark, data_dir).data
    counts = data.select("ngram_id", dense_array("frequency", START_YEAR, END_YEAR).alias("counts"))  # ids are in text order
    matrix = counts.select("ngram_id", F.coalesce(zscores("counts"), F.array_repeat(F.lit(0.0), YEARS)).alias("cells"))
    rows = data.count()
    curves = fit_curve(fit_scores(spark, data_dir), rows, YEARS)
    return curves.unionByName(wavelet_curve(dense_rows(matrix, "ngram_id", "cells", YEARS), rows, YEARS))
