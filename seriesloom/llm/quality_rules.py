"""Quality rules whose cutoffs come with a guarantee.

A rule rejects a text when one of its rates (symbols per word, share of repeated
lines, ...) is above a cutoff. Nobody sets the cutoffs by hand: per stratum they
are tested on labelled good documents, all rules together. ``STEPS`` tightens the
rules in turn, from the loosest cutoffs to the strictest; after each step an exact
binomial test asks whether the rules as they stand, taken together, reject more
than the allowed share of good documents. Testing stops at the first step that
doesn't pass; the cutoffs before it stand. Only the error level is divided, among
the strata (Bonferroni; the fixed order of the steps needs no further correction).
So with probability ``1 - error`` no stratum loses more than ``allowed`` of its good
documents to these rules, and some 220 labelled ones are enough for cutoffs in each
of four strata. A stratum with too few labels to test any step has no cutoffs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .scratch import stored
from .text_stats import text_stats

CUTOFFS = [3.0, 2.0, 1.5, 1.0, 0.8, 0.6, 0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.1, 0.07, 0.05]
RATES = {
    "symbols": ("n_symbols", "n_words"),
    "marks": ("n_marks", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "twin_words": ("n_twins", "n_words"),
    "capitals": ("n_upper", "n_letters"),
}

# Ordinary prose has a mark every few words, and headings or refrains that come again.
# The cutoffs of these rates are tightened later than equal ones of other rates, so
# that they don't end the testing while the other rules are still loose.
USUAL = {"marks": 5, "repeated_lines": 5, "repeated_words": 3}

# Rule and new cutoff of each step.
STEPS = sorted(((name, cutoff) for name in RATES for cutoff in CUTOFFS), key=lambda step: -step[1] / USUAL.get(step[0], 1))


def _rate(part: str, whole: str) -> Column:
    return F.col(f"stats.{part}") / F.greatest(F.col(f"stats.{whole}"), F.lit(1))


def rates() -> dict[str, Column]:
    return {name: _rate(part, whole) for name, (part, whole) in RATES.items()}


def base_failed() -> Column:
    """Under 20 words, or over 30 % of the words in repeated passages."""
    return (F.col("stats.n_words") < 20) | (100 * F.col("stats.n_repeat_words") > 30 * F.col("stats.n_words"))


def rejects_few(k: int, n: int, share: float, error: float) -> bool:
    """Whether k rejections among n show, at level ``error``, a rate of at most ``share``.

    Exact: P(X <= k) for n draws at rate ``share`` must not exceed ``error``.
    """
    if n == 0 or k >= share * n:
        return False
    term = math.exp(math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) + k * math.log(share) + (n - k) * math.log1p(-share))
    total = 0.0
    while k >= 0 and term > 1e-18:  # the terms shrink towards 0 rejections
        total += term
        term *= k * (1 - share) / ((n - k + 1) * share)
        k -= 1
    return total <= error


def _certify(share: float, error: float):
    names = list(RATES)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for row in frame.to_dict("records"):
                certified = {"stratum": row["stratum"]} | dict.fromkeys(names)
                for i, (name, cutoff) in enumerate(STEPS):
                    if not rejects_few(row[f"step_{i}"], row["n"], share, error / row["strata"]):
                        break
                    certified[name] = cutoff
                out.append(certified)
            yield pd.DataFrame(out, columns=["stratum", *names]).astype(dict.fromkeys(names, float))

    return run


def certified_cutoffs(rated: DataFrame, labels: DataFrame, allowed: float, error: float) -> DataFrame:
    """One row per stratum with the certified cutoff of each rule, or null.

    ``rated``: doc_id, stratum and ``stats``. ``labels``: doc_id and quality;
    only rows with quality 1 count. Base failures are left out: the cutoffs
    answer for what they reject themselves.
    """
    good = labels.where("quality = 1").select("doc_id").distinct()
    held = rated.where(~base_failed()).join(good, "doc_id", "left_semi")
    rate = rates()
    first = F.coalesce(*[F.when(rate[name] > cutoff, i) for i, (name, cutoff) in enumerate(STEPS)])
    rejected = [F.count_if(F.col("first") <= i).alias(f"step_{i}") for i in range(len(STEPS))]
    counts = held.select("stratum", first.alias("first")).groupBy("stratum").agg(F.count("*").alias("n"), *rejected)
    counts = counts.crossJoin(held.agg(F.count_distinct(F.coalesce("stratum", F.lit(""))).alias("strata")))
    return counts.mapInPandas(_certify(allowed, error), "stratum string, " + ", ".join(f"{name} double" for name in RATES))


def judged(rated: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to rows with ``stratum`` and ``stats``."""
    limits = cutoffs.select(F.col("stratum").alias("_stratum"), F.struct(*rates()).alias("_limits"))
    over = [F.coalesce(rate > F.col(f"_limits.{name}"), F.lit(False)) for name, rate in rates().items()]
    rejected = over[0]
    for x in over[1:]:
        rejected |= x
    out = rated.join(limits, F.col("stratum").eqNullSafe(F.col("_stratum")), "left")
    return out.withColumn("base_failed", base_failed()).withColumn("kept", ~base_failed() & ~rejected).drop("_stratum", "_limits")


def judge_documents(docs: DataFrame, labels: DataFrame, allowed: float = 0.02, error: float = 0.05) -> DataFrame:
    """doc_id, stratum (the language), stats, base_failed and kept for every row of ``docs``.

    Null and empty texts have no words and fail the base rule. Documents
    without a language are a stratum of their own.
    """
    rated = stored(docs.select("doc_id", F.col("lang").cast("string").alias("stratum"), text_stats("text").alias("stats")), "text_stats")
    return judged(rated, certified_cutoffs(rated, labels, allowed, error))


def keep_good(docs: DataFrame, labels: DataFrame, allowed: float = 0.02, error: float = 0.05) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with their columns."""
    row = F.struct("*").alias("row")
    rated = docs.select(row, "doc_id", F.col("lang").cast("string").alias("stratum"), text_stats("text").alias("stats"))
    rated = stored(rated, "rated_documents")  # or the texts would be analysed again for every use of their stats
    return judged(rated, stored(certified_cutoffs(rated, labels, allowed, error), "cutoffs")).where("kept").select("row.*")
