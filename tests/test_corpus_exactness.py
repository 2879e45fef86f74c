"""Results that must not depend on rounding, file splits, partitions or white space."""

from __future__ import annotations

from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from seriesloom.functions.regression import fit_series
from seriesloom.functions.text import as_integer, strip_trailing_cr
from seriesloom.session import WORK_DIR_CONF
from seriesloom.sources.gram_lines import corpus_rows, read_text_lines


def least_squares(n, left, right):
    """Slopes of n on both children in exact fractions."""
    size = len(n)
    c = [[Fraction(v) - Fraction(sum(x), size) for v in x] for x in (left, right, n)]
    dot = lambda a, b: sum(x * y for x, y in zip(a, b, strict=True))
    ll, rr, lr, ly, ry = dot(c[0], c[0]), dot(c[1], c[1]), dot(c[0], c[1]), dot(c[0], c[2]), dot(c[1], c[2])
    det = ll * rr - lr * lr
    return float((rr * ly - lr * ry) / det), float((ll * ry - lr * ly) / det)


def test_slopes_of_nearly_equal_children(spark):
    rows, expected = [], {}
    for power in range(4, 10):
        s = 10**power
        left = [s + (i * i * 7919 % 1009) * s // 1000 for i in range(201)]
        right = [x + {50: 1, 120: 2}.get(i, 0) for i, x in enumerate(left)]
        n = [x // 3 + (5 if i == 50 else 0) for i, x in enumerate(left)]
        rows.append((power, n, left, right))
        expected[power] = least_squares(n, left, right)
    table = spark.createDataFrame(rows, "p int, n array<bigint>, l array<bigint>, r array<bigint>")
    for row in fit_series(table, "n", "l", "r").collect():
        assert (row.coef_l, row.coef_r) == pytest.approx(expected[row.p], abs=1e-6)
        assert 0 <= row.r_squared <= 1


def test_last_copy_of_a_line_wins_in_any_split(spark, tmp_path):
    folder = tmp_path / "1"
    folder.mkdir()
    lines = [f"w{i % 50}\t1900,{i},1" for i in range(4000)]
    (folder / "part.txt").write_text("\n".join(lines) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        found = []
        for size in (before, "4096"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            rows = corpus_rows(read_text_lines(spark, str(folder))).select("ngram", F.col("triples")[0]["frequency"])
            found.append(sorted(map(tuple, rows.collect())))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found[0] == found[1] == sorted((f"w{i % 50}", i) for i in range(3950, 4000))


def test_one_carriage_return_is_a_line_end(spark):
    texts = spark.createDataFrame([("abc\r\r",), ("5\r",), ("5\n",), ("5",)], "t string")
    assert [r[0] for r in texts.select(strip_trailing_cr(F.col("t"))).collect()] == ["abc\r", "5", "5\n", "5"]
    assert [r[0] for r in texts.select(as_integer(F.col("t"))).collect()] == [None, None, None, 5]


@pytest.fixture
def small_corpus(spark, tmp_path):
    """Made-up lines whose tokens end in control characters or hold quotes."""
    tokens = ["ta", "se\r", 'q"x', "b\\"]
    series = lambda k: "\t".join(f"{y},{(y * k) % 97 + k},1" for y in range(1900, 1950))
    grams = tokens + [f"{a} {b}" for a in tokens for b in tokens]
    rows = [(i, f"{g}\t{series(i + 3)}") for i, g in enumerate(grams)]
    table = spark.createDataFrame(rows, "line_id bigint, line string").withColumn("landed_at", F.lit("2026-03-01").cast("timestamp"))
    table.write.parquet(str(tmp_path / "gram_lines.parquet"))
    spark.conf.set(WORK_DIR_CONF, str(tmp_path / "work"))
    yield str(tmp_path), {g for g in grams if " " in g}
    spark.conf.unset(WORK_DIR_CONF)
