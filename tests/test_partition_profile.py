"""The partition profile accounts for every n-gram and sparse row exactly once."""

from __future__ import annotations

from pyspark.sql import functions as F

from seriesloom.plans import corpus_jobs as cj


def test_profile_sums_to_table_totals(spark, odd):
    profile = cj.partition_profile(spark, odd).collect()
    array = cj.corpus_load(spark, odd)
    n_ngrams, n_rows = array.agg(F.count(F.lit(1)), F.sum(F.size("years"))).first()
    assert sum(r["ngrams"] for r in profile) == n_ngrams
    assert sum(r["sparse_rows"] for r in profile) == n_rows
    assert len({r["partition"] for r in profile}) == len(profile)
