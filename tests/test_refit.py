"""Updates of a small fitted corpus of made-up lines."""

from __future__ import annotations

from datetime import datetime, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from seriesloom.operators.portions import dealt_series
from seriesloom.operators.refit import changed_ngrams, parent_index
from seriesloom.plans import fit_jobs, update_jobs
from seriesloom.session import WORK_DIR_CONF

EARLY, CUTOFF, LATE = (datetime(2026, 3, day, tzinfo=timezone.utc) for day in (1, 24, 25))


def line(gram: str, counts: dict, books: int = 1) -> str:
    return "\t".join([gram, *[f"{y},{n},{books}" for y, n in counts.items()]])


def counts(gram: str, shift: int = 0) -> dict[int, int]:
    rng = np.random.default_rng(sum(map(ord, gram)) + shift)
    return {1900 + y: int(n) for y, n in enumerate(rng.integers(1, 99, 20))}


@pytest.fixture(scope="module")
def updated(spark, tmp_path_factory):
    words = ["a", "b", "c", "d", "e", "g"]
    pairs = ["a b", "b c", "c d", "d e", "e a", "g g", "new a", "a gone"]
    early = [*words, "gone", *pairs, "a b c", "b c d"]
    lines = [(EARLY, line(g, counts(g))) for g in early]
    lines += [
        (LATE, line("b", counts("b", 1))),  # corrected: a b and b c follow
        (LATE, line("c", counts("c"))),  # delivered again
        (LATE, line("d", counts("d"), books=9)),  # other book counts only
        (LATE, line("e", {1700: 5} | counts("e") | {1850: 0})),  # other years and a zero only
        (LATE, line("c d", counts("c d", 1))),  # corrected: b c d follows
        (LATE, line("new", counts("new"))),  # new a has both children now
        (LATE, "gone"),  # no counts any more: a gone can't be modelled
        (LATE, line("e g", counts("e g"))),  # new pair
    ]
    folder = tmp_path_factory.mktemp("refit")
    table = spark.createDataFrame([(i, at, text) for i, (at, text) in enumerate(lines)], "line_id bigint, landed_at timestamp, line string")
    table.write.parquet(f"{folder}/gram_lines.parquet")
    spark.conf.set(WORK_DIR_CONF, f"{folder}/work")
    yield str(folder)
    spark.conf.unset(WORK_DIR_CONF)


def test_only_affected_ngrams_are_fitted_again(spark, updated):
    found = {r.ngram: r for r in update_jobs.incremental_fit_update(spark, updated).collect()}
    assert {g for g, r in found.items() if r.refit} == {"a b", "b c", "c d", "b c d", "new a", "e g"}
    assert {g for g, r in found.items() if not r.refit} == {"d e", "e a", "g g", "a b c"}
    whole = {r.ngram: r for r in fit_jobs.ngram_fit(spark, updated).collect()}
    assert set(whole) == set(found)
    for g, r in found.items():
        assert (r.coef_l, r.coef_r, r.ic, r.rmse) == pytest.approx((whole[g].coef_l, whole[g].coef_r, whole[g].ic, whole[g].rmse))


def test_without_early_or_late_lines(spark, updated):
    whole = {r.ngram for r in fit_jobs.ngram_fit(spark, updated).collect()}
    for cutoff, refit in ((datetime(2026, 1, 1, tzinfo=timezone.utc), True), (datetime(2027, 1, 1, tzinfo=timezone.utc), False)):
        found = update_jobs.incremental_fit_update(spark, updated, cutoff).collect()
        assert {r.ngram for r in found} == whole and {r.refit for r in found} == {refit}


def test_changes_are_those_of_counts_in_the_window(spark):
    schema = "ngram string, frequency map<int,bigint>"
    before = spark.createDataFrame([("same", {1900: 1}), ("more", {1900: 1}), ("null", {1900: None, 1901: 2}), ("went", {1900: 1}), ("kept", {1900: 1})], schema)
    now = [("same", {1900: 1, 1799: 4}), ("more", {1900: 1, 2000: 1}), ("null", {1901: 2}), ("went", {}), ("came", {1700: 1}), ("never", {})]
    assert {r.ngram for r in changed_ngrams(before, spark.createDataFrame(now, schema)).collect()} == {"more", "went", "came"}


def test_parent_index_lists_a_repeated_child_once(spark):
    found = parent_index(spark.createDataFrame([("a",), ("a a",), ("a b c",)], "ngram string")).collect()
    assert sorted(tuple(r) for r in found) == [("a", "a a"), ("a b", "a b c"), ("b c", "a b c")]


def test_a_portion_reads_its_own_share(spark, tmp_path):
    names = [*"abcdefgh", "a b", "b c", "g g", "a b c", "h gone"]
    series = spark.createDataFrame([(n, {1900: 1}) for n in names], "ngram string, frequency map<int,bigint>")
    own = {r.ngram: r.portion for r in series.select("ngram", F.pmod(F.xxhash64("ngram"), F.lit(4)).alias("portion")).collect()}
    needed = {(n, own[n]) for n in names}
    for n in names:
        words = n.split(" ")
        children = {" ".join(words[:-1]), " ".join(words[1:])} & set(names) if len(words) > 1 else set()
        needed |= {(child, own[n]) for child in children}
    dealt = dealt_series(series, str(tmp_path), portions=4)
    assert sorted((r.ngram, r.portion) for r in dealt.collect()) == sorted(needed)
    assert len(list(tmp_path.glob("series=4/*/portion=*"))) == len({k for _, k in needed})
