"""Input validation and stage accounting: each function takes (spark, data_dir)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import INTEGER_PATTERN
from ..operators import children as ch
from ..sources.gram_lines import data_fields, with_tokens
from ..sources.scan import spread
from ..sources.store import write_and_read
from .common import corpus, fit_table, input_root, lines
from .level_jobs import level_tables

TRIPLE_PATTERN = r"^[+-]?[0-9]+,[+-]?[0-9]+,[+-]?[0-9]+\z"


def line_problems(raw: DataFrame) -> DataFrame:
    """One row per line and defect: blank, no_data, bad_triple, duplicate_year,
    order_mismatch, superseded."""
    tok = with_tokens(spread(raw))
    fields = data_fields(F.col("body"))
    years = F.transform(
        F.filter(fields, lambda f: F.split(f, ",")[0].rlike(INTEGER_PATTERN)),
        lambda f: F.split(f, ",")[0].try_cast("int"),
    )
    # The winning delivery of each n-gram, found by an aggregation with
    # map-side combining, then joined back (hot n-grams are split by the
    # adaptive skew join, not gathered into one task).
    winners = (
        tok.where(F.col("n_tokens") > 0)
        .groupBy("ngram")
        .agg(F.max(F.struct("landed_at", "line_id")).alias("_win"))
    )
    # Blank lines have no n-gram. Each gets a key of its own (no n-gram holds a
    # TAB), so that they don't all meet in one task.
    key = F.when(F.col("n_tokens") > 0, F.col("ngram")).otherwise(F.concat(F.lit("\t"), F.col("line_id").cast("string")))
    keyed = tok.withColumn("_key", key)
    flagged = keyed.join(winners.withColumnRenamed("ngram", "_key"), "_key", "left").withColumn(
        "_superseded",
        (F.col("n_tokens") > 0) & (F.struct("landed_at", "line_id") != F.col("_win")),
    )
    checks = [
        ("blank", F.col("n_tokens") == 0),
        ("no_data", (F.col("n_tokens") > 0) & (F.size(fields) == 0)),
        ("bad_triple", F.exists(fields, lambda f: ~f.rlike(TRIPLE_PATTERN))),
        ("duplicate_year", F.size(years) != F.size(F.array_distinct(years))),
        ("order_mismatch", F.coalesce(F.col("n_order") != F.col("n_tokens"), F.lit(True))),
        ("superseded", F.col("_superseded")),
    ]
    problems = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda p: p.isNotNull()
    )
    # explode_outer and a NULL filter: a plain explode would make the
    # optimizer evaluate every check a second time in a pushed-down
    # non-empty filter.
    return flagged.select(
        "line_id", F.explode_outer(problems).alias("problem"), "file_name", "line"
    ).where(F.col("problem").isNotNull())


def line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every defective raw line by kind, written to the quarantine table."""
    out = f"{input_root(spark, data_dir)}/line_quarantine"
    return write_and_read(spark, line_problems(lines(spark, data_dir)), out)


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts at each stage of the load and fit job."""
    c = corpus(spark, data_dir)
    fit = fit_table(spark, data_dir)
    level2 = level_tables(spark, data_dir, max_level=2)[1]
    stages = [
        ("lines", lines(spark, data_dir).agg(F.count(F.lit(1)))),
        ("ngrams", c.array.agg(F.count(F.lit(1)))),
        ("sparse_rows", c.array.agg(F.sum(F.size("years")))),
        ("modelled", fit.agg(F.count(F.lit(1)))),
        ("orphans", ch.orphans(c.data).agg(F.count(F.lit(1)))),
        ("scored", fit.agg(F.count("rmse"))),
        ("level2", level2.agg(F.count(F.lit(1)))),
    ]
    parts = [
        df.select(F.lit(name).alias("stage"), F.coalesce(F.col(df.columns[0]), F.lit(0)).cast("long").alias("rows"))
        for name, df in stages
    ]
    return reduce(DataFrame.unionByName, parts)
