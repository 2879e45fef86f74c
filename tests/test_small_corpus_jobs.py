"""Jobs over a small corpus of made-up lines, with expected values worked out in plain Python."""

from __future__ import annotations

import itertools
import math
import threading
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
import xxhash

from seriesloom.functions.regression import dense_array, dense_counts
from seriesloom.plans import corpus_jobs, fit_jobs, report_jobs, validation_jobs
from seriesloom.session import WORK_DIR_CONF
from seriesloom.sources.gram_lines import read_text_lines
from seriesloom.sources.store import load_or_create

WORDS = ["ta", "se", "ju"]
YEARS = range(1900, 1930)


def counts_of(gram: str) -> dict[int, int]:
    seed = sum(map(ord, gram)) + len(gram)
    return {y: (y * seed) % 97 + seed % 7 for y in YEARS if (y + seed) % 5}


@pytest.fixture(scope="module")
def grams() -> dict[str, dict[int, int]]:
    """1- to 5-grams whose children all exist, an orphan, one without counts and one that is always 0."""
    found = list(WORDS)
    for size in range(2, 6):
        found += [" ".join(WORDS[(start + step * i) % 3] for i in range(size)) for start in range(3) for step in range(3)]
    return {g: counts_of(g) for g in [*found, "ta missing"]} | {"empty": {}, "ta ta ta": {1950: 0}}


@pytest.fixture(scope="module")
def small(spark, grams, tmp_path_factory):
    folder = tmp_path_factory.mktemp("small")
    lines = [(i, "\t".join([g, *[f"{y},{n},1" for y, n in c.items()]])) for i, (g, c) in enumerate(grams.items())]
    lines.append((len(lines), "gap\t1904,,3\t1905,0,2"))
    table = spark.createDataFrame(lines, "line_id bigint, line string").selectExpr("*", "timestamp'2026-03-01' as landed_at")
    table.write.parquet(f"{folder}/gram_lines.parquet")
    spark.conf.set(WORK_DIR_CONF, f"{folder}/work")
    yield str(folder)
    spark.conf.unset(WORK_DIR_CONF)


def test_zero_fill(spark):
    maps = [({1899: 4, 1903: 7, 1901: None, 1905: 2, 1906: 9},), ({},), (None,), ({1900: 1},)]
    table = spark.createDataFrame(maps, "m map<int,bigint>")
    found = [r[0] for r in table.select(dense_array("m", 1900, 1905)).collect()]
    assert found == [[0, 0, 0, 7, 0, 2], [0] * 6, [0] * 6, [1, 0, 0, 0, 0, 0]]


def test_zero_fill_from_years_and_counts(spark):
    rows = [([1899, 1901, 1903], [4, None, 7]), ([], []), (None, None), ([1905, 1906], [2, 9])]
    table = spark.createDataFrame(rows, "years array<int>, frequency array<bigint>").coalesce(1)
    found = [r[0] for r in table.select(dense_counts("years", "frequency", 1900, 1905)).collect()]
    assert found == [[0, 0, 0, 7, 0, 0], [0] * 6, [0] * 6, [0, 0, 0, 0, 0, 2]]


def test_series_are_filled_without_maps(spark, small):
    for job in (corpus_jobs.parse_lines_window_wide, fit_jobs.dense_series, fit_jobs.rmse_closed_form):
        plan = job(spark, small)._jdf.queryExecution().optimizedPlan().toString()
        assert "years" in plan and "map_from_arrays" not in plan


def test_children_by_ids_are_those_by_text(spark, small):
    by_id = fit_jobs.child_table_by_ids(spark, small).collect()
    by_text = fit_jobs.child_table(spark, small).collect()
    assert sorted((r.ngram, r.left_child, r.right_child) for r in by_id) == sorted((r.ngram, r.left_child, r.right_child) for r in by_text)
    ids = {r.ngram: r.ngram_id for r in corpus_jobs.corpus_load(spark, small).collect()}
    tokens = {r.token: r.token_id for r in corpus_jobs.token_table(spark, small).collect()}
    for r in by_id:
        assert (r.ngram_id, r.left_child_id, r.right_child_id) == (ids[r.ngram], ids[r.left_child], ids[r.right_child])
        assert r.token_ids == [tokens[t] for t in r.ngram.split(" ")]


def test_lookup_by_id(spark, small, grams):
    ids = {r.ngram: r.ngram_id for r in corpus_jobs.corpus_load(spark, small).collect()}
    assert [(r.ngram, r.frequency) for r in corpus_jobs.ngram_by_id(spark, small, ids["ta se"]).collect()] == [("ta se", grams["ta se"])]
    for unknown in (None, -1, ids["empty"]):
        assert corpus_jobs.ngram_by_id(spark, small, unknown).count() == 0
    top = min(grams, key=lambda g: (-sum(grams[g].values()), g))
    assert [r.ngram for r in corpus_jobs.most_frequent_by_id(spark, small).collect()] == [top]


def test_yearly_share(spark, small, grams):
    totals = defaultdict(int)
    for g, c in grams.items():
        for y, n in c.items():
            totals[y, len(g.split(" "))] += n
    found = {(r.ngram, r.year): (r.year_total, r.share) for r in corpus_jobs.yearly_share(spark, small).collect()}
    assert len(found) == sum(map(len, grams.values())) + 1
    for (g, y), (total, share) in found.items():
        if g != "gap":
            n = len(g.split(" "))
            assert total == totals[y, n]
            assert share == (pytest.approx(grams[g][y] / total) if total else None)


def test_text_export_reads_back(spark, small, grams):
    found = {r.ngram: r for r in corpus_jobs.corpus_text_export(spark, small).collect()}
    assert found["gap"].line == "gap\t1904,,3\t1905,0,2"
    assert found["empty"].line == "empty"
    for g, c in grams.items():
        assert found[g].line == "\t".join([g, *[f"{y},{n},1" for y, n in c.items()]])
    files = f"{small}/work/seriesloom/derived/*/text_export/lines/*/n_tokens=*"
    assert sorted(r.line for r in read_text_lines(spark, files).select("line").collect()) == sorted(r.line for r in found.values())


def test_fit_in_row_form_and_closed_error(spark, small):
    approx = {(r.ngram, r.year): r.approx for r in fit_jobs.approx_series(spark, small).collect()}
    rows = fit_jobs.approx_window(spark, small).collect()
    assert len(rows) == len(approx) > 0
    for r in rows:
        assert r.approx == pytest.approx(approx[r.ngram, r.year], abs=1e-6)
        assert r.approx == pytest.approx(r.l_multi + r.r_multi)
    explicit = {r.ngram: r.rmse for r in fit_jobs.rmse_explicit(spark, small).collect()}
    closed = {r.ngram: r.rmse for r in fit_jobs.rmse_closed_form(spark, small).collect()}
    assert closed.pop("ta ta ta") is explicit.pop("ta ta ta") is None
    assert closed == pytest.approx(explicit, abs=1e-6)


def test_zscores_have_mean_0_and_deviation_1(spark, small):
    series = defaultdict(list)
    for r in fit_jobs.zscore_series(spark, small).collect():
        series[r.ngram].append((r.zscore_n, r.zscore_a))
    for rows in series.values():
        assert len(rows) == 201
        for values in zip(*rows, strict=True):
            if values[0] is not None:
                assert math.fsum(values) == pytest.approx(0, abs=1e-6)
                assert math.fsum(v * v for v in values) == pytest.approx(201)


def test_buckets_hold_whole_ngrams(spark, small, grams):
    buckets = defaultdict(set)
    rows = corpus_jobs.corpus_bucketed_write(spark, small).collect()
    for r in rows:
        buckets[r.ngram].add(r.bucket)
    assert all(len(b) == 1 for b in buckets.values())
    assert sorted((r.ngram, r.year, r.frequency) for r in rows if r.ngram != "gap") == sorted((g, y, n) for g, c in grams.items() for y, n in c.items())


def test_ngram_at_a_position(spark, small, grams):
    stored = sorted([g for g in grams if grams[g]] + ["gap"])
    for r in (0, 7, len(stored) - 1):
        assert [(x.ordinal, x.ngram) for x in corpus_jobs.ngram_by_ordinal(spark, small, r).collect()] == [(r, stored[r])]
    assert corpus_jobs.ngram_by_ordinal(spark, small, len(stored)).count() == 0


def dense(counts: dict[int, int]) -> np.ndarray:
    return np.array([counts.get(y, 0) for y in range(1800, 2001)], float)


def standard(x: np.ndarray) -> np.ndarray:
    return (x - x.mean()) / x.std()


def least_squares(target: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, float | None]:
    """The fitted series and its error, None where a series is constant."""
    x = np.column_stack([np.ones(len(target)), left, right])
    fitted = x @ np.linalg.lstsq(x, target, rcond=None)[0]
    if np.ptp(target) == 0 or np.ptp(fitted) < 1e-9:
        return fitted, None
    return fitted, float(np.sqrt(np.mean((standard(target) - standard(fitted)) ** 2)))


@pytest.fixture(scope="module")
def levels(grams) -> list[dict[str, tuple[np.ndarray, float | None]]]:
    """Fits of level 1 to 4 by NumPy: at each level the children's series of the level before."""
    series = {g: dense(c) for g, c in grams.items() if c}
    out, known = [], series
    for _ in range(4):
        children = {g: (g.rsplit(" ", 1)[0], g.split(" ", 1)[1]) for g in series if " " in g}
        fits = {g: least_squares(series[g], known[a], known[b]) for g, (a, b) in children.items() if a in known and b in known}
        out.append(fits)
        known = {g: fitted for g, (fitted, _) in fits.items()}
    return out


def errors(fits: dict) -> dict[str, float]:
    return {g: e for g, (_, e) in fits.items() if e is not None}


def test_matrix_exports(spark, small, grams, levels):
    rows = fit_jobs.zscore_matrix_export(spark, small).orderBy("row_index").collect()
    assert [(r.row_index, r.ngram) for r in rows] == list(enumerate(sorted(errors(levels[0]))))
    for r in rows:
        assert r.cells == pytest.approx(list(standard(dense(grams[r.ngram]))), abs=1e-5)
    wide = corpus_jobs.count_matrix_export(spark, small)
    years = [f"y{y}" for y in range(1800, 2001)]
    assert wide.columns == ["ngram", *years]
    expected = {g: [int(n) for n in dense(c)] for g, c in grams.items() if c} | {"gap": [0] * 201}
    assert {r[0]: list(r[1:]) for r in wide.collect()} == expected
    folder = next(Path(small).glob("work/seriesloom/derived/*/count_matrix/csv/v=*"))
    read = spark.read.csv(str(folder), header=True, inferSchema=True)
    assert read.columns == wide.columns and {r[0]: list(r[1:]) for r in read.collect()} == expected


def test_plot_data_and_quantiles(spark, small, grams, levels):
    rows = fit_jobs.line_data(spark, small, "ta se").orderBy("year").collect()
    fitted, target = levels[0]["ta se"][0], dense(grams["ta se"])
    assert [r.year for r in rows] == list(range(1800, 2001))
    for name, values in {"frequency_n": target, "approx": fitted, "zscore_n": standard(target), "zscore_a": standard(fitted)}.items():
        assert [r[name] for r in rows] == pytest.approx(list(values), abs=1e-6)
    ordered = sorted(errors(levels[0]).values())
    found = {r.p: r.value for r in report_jobs.rmse_quantiles_approx(spark, small).collect()}
    assert found == pytest.approx({p: ordered[max(math.ceil(p * len(ordered)) - 1, 0)] for p in report_jobs.QUANTILES}, abs=1e-6)


def test_sample_holds_whole_ngrams(spark, small, grams):
    def chosen(g: str) -> bool:
        return xxhash.xxh64_intdigest(g.encode(), 42) % 4 == 0

    found = sorted((r.ngram, r.year, r.frequency) for r in corpus_jobs.sample_by_hash(spark, small, 4).collect() if r.ngram != "gap")
    assert found == sorted((g, y, n) for g, c in grams.items() if chosen(g) for y, n in c.items()) != []


def test_stage_counts(spark, small, grams, levels):
    stored = {g: c for g, c in grams.items() if c}
    found = {r.stage: r.rows for r in validation_jobs.stage_counts(spark, small).collect()}
    longer = sum(" " in g for g in stored)
    assert found == {
        "lines": len(grams) + 1, "ngrams": len(grams) + 1, "sparse_rows": sum(map(len, stored.values())) + 2, "modelled": len(levels[0]),
        "orphans": longer - len(levels[0]), "scored": len(errors(levels[0])), "level2": len(levels[1]),
    }


def test_threads_build_a_table_once(spark, tmp_path):
    built = []

    def build():
        built.append(1)
        return spark.range(10)

    counts = []
    threads = [threading.Thread(target=lambda: counts.append(load_or_create(spark, f"{tmp_path}/table", build).count())) for _ in range(4)]
    for t in threads:
        t.start()
    for t in threads:
        t.join()
    assert counts == [10] * 4 and len(built) == 1 and len(list(tmp_path.glob("table/v=*"))) == 1


def test_reports_on_errors_store_no_series(spark, small, tmp_path):
    before = spark.conf.get(WORK_DIR_CONF)
    spark.conf.set(WORK_DIR_CONF, str(tmp_path))
    try:
        summary = report_jobs.summary_stats(spark, small).collect()
        scores = fit_jobs.ols_coefficients(spark, small).join(fit_jobs.rmse_explicit(spark, small), "ngram").orderBy("ngram").collect()
        stored = {p.parent.parent.name: str(p.parent) for p in tmp_path.rglob("fit/*/*/_SUCCESS")}
        assert list(stored) == ["scores"]
        assert not any(kind.startswith("array") for _, kind in spark.read.parquet(stored["scores"]).dtypes)
        # The table with all series gives the same rows, and is read once it is there.
        fit_jobs.ngram_fit(spark, small)
        assert report_jobs.summary_stats(spark, small).collect() == summary
        again = fit_jobs.ols_coefficients(spark, small).join(fit_jobs.rmse_explicit(spark, small), "ngram").orderBy("ngram")
        assert again.collect() == scores
        assert all("/fit/level1/" in name for name in fit_jobs.rmse_explicit(spark, small).inputFiles())
    finally:
        spark.conf.set(WORK_DIR_CONF, before)
