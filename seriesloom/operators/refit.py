"""Bring the fits of a corpus up to date after new and corrected lines.

A fit depends on three series: the n-gram's own and its two children's. So a changed
series calls for a new fit of that n-gram and of its parents, and of nothing else.
Parents are found through an index from children to parents, which holds n-grams
that can't be modelled yet, too: a new line may bring their missing child. Lines that
repeat known counts, or change only years outside the window or book counts, cause
no fit.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import left_child, right_child
from ..sources.gram_lines import corpus_rows
from ..sources.store import load_or_create
from .fit import END_YEAR, START_YEAR, fit_ngrams

FIT = ["ngram", "coef_l", "coef_r", "ic", "rmse"]


@dataclass(frozen=True)
class FittedCorpus:
    """Stored series with their fits."""

    series: DataFrame  # ngram, frequency (year -> count); at least one year each
    parents: DataFrame  # child, ngram
    fits: DataFrame  # the columns FIT


def delivered_series(lines: DataFrame) -> DataFrame:
    """ngram and frequency of the line that counts for each n-gram; the map may be empty."""
    return corpus_rows(lines).select("ngram", F.map_from_arrays("triples.year", "triples.frequency").alias("frequency"))


def parent_index(ngrams: DataFrame) -> DataFrame:
    """child and ngram for both children of every n-gram of two or more tokens."""
    tokens = F.split("ngram", " ")
    children = F.array_distinct(F.array(left_child(tokens), right_child(tokens)))
    return ngrams.where(F.size(tokens) > 1).select(F.explode(children).alias("child"), "ngram")


def first_fit(lines: DataFrame, root: str) -> FittedCorpus:
    """Load and fit delivered lines; all three tables are written below ``root``."""
    spark = lines.sparkSession
    delivered = load_or_create(spark, f"{root}/series", lambda: delivered_series(lines))
    series = delivered.where(F.size("frequency") > 0)  # after storing: pushed into the parsing, it would repeat it
    parents = load_or_create(spark, f"{root}/parents", lambda: parent_index(series))
    fits = load_or_create(spark, f"{root}/fits", lambda: fit_ngrams(series, yearly=False).select(*FIT))
    return FittedCorpus(series, parents, fits)


def _counted(frequency: Column | str) -> Column:
    """Years of the window with their counts, without zeros, in a form that can be compared."""
    inside = F.map_filter(frequency, lambda year, n: year.between(START_YEAR, END_YEAR) & (n != 0))
    return F.sort_array(F.map_entries(inside))


def changed_ngrams(before: DataFrame, delivered: DataFrame) -> DataFrame:
    """N-grams that came, went or have other counts in the window than before."""
    known = before.select("ngram", F.col("frequency").alias("old"))
    both = delivered.join(known, "ngram", "left")
    was, now = F.col("old").isNotNull(), F.size("frequency") > 0
    return both.where((was != now) | (was & (_counted("frequency") != _counted("old")))).select("ngram")


def update_fits(corpus: FittedCorpus, late_lines: DataFrame, root: str) -> tuple[FittedCorpus, DataFrame]:
    """The corpus after ``late_lines``, and the n-grams whose fit was due anew.

    Every late line counts as newer than what ``corpus`` holds. Written below
    ``root`` are the late series, the n-grams to refit and the updated fits; the
    series of the other n-grams stay where they are.
    """
    spark = late_lines.sparkSession
    late = load_or_create(spark, f"{root}/late_series", lambda: delivered_series(late_lines))
    present = late.where(F.size("frequency") > 0)
    series = corpus.series.join(late.select("ngram"), "ngram", "left_anti").unionByName(present)
    parents = corpus.parents.unionByName(parent_index(present)).distinct()

    def due() -> DataFrame:
        changed = changed_ngrams(corpus.series, late)
        above = parents.join(changed.select(F.col("ngram").alias("child")), "child", "left_semi").select("ngram")
        return changed.union(above).distinct()

    affected = load_or_create(spark, f"{root}/affected", due)

    def updated() -> DataFrame:
        read = affected.union(parent_index(affected).select("child")).distinct()
        refitted = fit_ngrams(series.join(read, "ngram", "left_semi"), only=affected, yearly=False).select(*FIT, F.lit(True).alias("refit"))
        kept = corpus.fits.select(*FIT).join(affected, "ngram", "left_anti").withColumn("refit", F.lit(False))
        return kept.unionByName(refitted)

    fits = load_or_create(spark, f"{root}/fits", updated)
    return FittedCorpus(series, parents, fits), affected
