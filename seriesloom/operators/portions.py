"""A fit in portions that goes on where it stopped.

N-grams are dealt out to portions by a hash of their text. A portion counts as finished
once Spark has marked its table as complete; what a broken write leaves behind is never
read. A new start reads the finished portions and computes only the others. The series are
dealt out once, each to the portions that fit it or a parent of it, so that a portion
reads its own share and not the whole corpus.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.store import load_or_create
from .fit import fit_ngrams
from .refit import FIT, parent_index

PORTIONS = 8


def portion_dir(root: str, k: int, portions: int = PORTIONS) -> str:
    return f"{root}/portions={portions}/portion={k}"


def _portion(portions: int) -> Column:
    return F.pmod(F.xxhash64("ngram"), F.lit(portions)).cast("int")


def _dealt(series: DataFrame, portions: int) -> DataFrame:
    """``series`` (ngram, frequency) with each ``portion`` that needs a row: the n-gram's own and those of its parents."""
    own = series.select("ngram", _portion(portions).alias("portion"))
    children = parent_index(series.select("ngram")).select(F.col("child").alias("ngram"), _portion(portions).alias("portion"))
    return series.join(own.union(children).distinct(), "ngram")


def dealt_series(series: DataFrame, root: str, portions: int = PORTIONS) -> DataFrame:
    """The series as dealt out to the portions, stored below ``root`` with one folder for each."""
    return load_or_create(series.sparkSession, f"{root}/series={portions}", lambda: _dealt(series, portions), partition_by=["portion"])


def fit_portion(series: DataFrame, k: int, run: int, portions: int = PORTIONS) -> DataFrame:
    """The fits of one portion of ``series`` (dealt or not), marked with the number of the run."""
    read = (series if "portion" in series.columns else _dealt(series, portions)).where(F.col("portion") == k).drop("portion")
    mine = read.select("ngram").where(_portion(portions) == k)
    return fit_ngrams(read, only=mine, yearly=False).select(*FIT, F.lit(run).alias("run"))


def fit_in_portions(series: DataFrame, root: str, run: int, portions: int = PORTIONS) -> DataFrame:
    """All fits of ``series``; ``run`` tells which run computed a row."""
    spark = series.sparkSession
    series = dealt_series(series, root, portions)
    tables = [
        load_or_create(spark, portion_dir(root, k, portions), lambda k=k: fit_portion(series, k, run, portions)) for k in range(portions)
    ]
    return reduce(DataFrame.unionByName, tables)
