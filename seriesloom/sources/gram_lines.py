"""Raw n-gram lines: reading, parsing and choosing one line per n-gram.

A line is ``tokens TAB year,frequency,book_frequency TAB ...``. The same
n-gram can be delivered several times (re-deliveries, late corrections); per
n-gram only the line that landed last counts, ties broken by the place in the
file where that is known, else by the larger ``line_id``.

Tokens are found by column expressions inside the scan stage, the yearly triples
of the winning lines by Arrow (``sources.triples``). The choice of the winning line
is the only shuffle, keyed by the n-gram text; Spark inserts a partial
per-group limit before that shuffle, so re-deliveries of a hot n-gram collapse
to one row per map task before they are sent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .scan import spread
from .triples import yearly_triples
from ..functions.text import (
    join_tokens,
    split_tokens,
    strip_trailing_cr,
    token_field,
)


def read_gram_lines(spark: SparkSession, path: str) -> DataFrame:
    """The delivered-lines table (line_id, shard, n_order, file_name, landed_at, line)."""
    return spark.read.parquet(path)


def read_text_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Raw n-gram text files (plain or gzip) as a delivered-lines table.

    ``paths`` may be files, directories (read with all folders in them) or globs.
    Only a line feed ends a line. ``landed_at`` is the file's modification
    time, ``n_order`` the name of the file's directory if that is a number, and
    ``place`` (file, start of the split, position in it) orders lines that landed
    together, so the last copy of a line in a file wins, however the file is
    split. One gzip file is one task.
    """
    raw = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(paths)
    return raw.select(
        F.monotonically_increasing_id().alias("line_id"),
        F.lit(None).cast("string").alias("shard"),
        F.regexp_extract(F.col("_metadata.file_path"), r"/([0-9]+)/[^/]+$", 1)
        .try_cast("int")
        .alias("n_order"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.make_valid_utf8("value").alias("line"),
        F.struct("_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id()).alias("place"),
    )


def with_tokens(lines: DataFrame) -> DataFrame:
    """Add ``body`` (line without trailing CR), ``tokens``, ``ngram``, ``n_tokens``."""
    body = strip_trailing_cr(F.col("line"))
    return (
        lines.withColumn("body", body)
        .withColumn("tokens", split_tokens(token_field(F.col("body"))))
        .withColumn("ngram", join_tokens(F.col("tokens")))
        .withColumn("n_tokens", F.size("tokens"))
    )


def data_fields(body: Column) -> Column:
    """Non-empty TAB fields after the token field."""
    return F.filter(F.split(body, "\t"), lambda f, i: (i > 0) & (f != F.lit("")))


def latest_per_ngram(tokenized: DataFrame) -> DataFrame:
    """One line per n-gram: latest ``landed_at``, ties by larger ``line_id``.

    Lines without tokens are dropped first.
    """
    last = ["landed_at", "place", "line_id"] if "place" in tokenized.columns else ["landed_at", "line_id"]
    order = Window.partitionBy("ngram").orderBy(*[F.col(c).desc() for c in last])
    return (
        tokenized.where(F.col("n_tokens") > 0)
        .withColumn("_pick", F.row_number().over(order))
        .where(F.col("_pick") == 1)
        .drop("_pick")
    )


def chosen_lines(lines: DataFrame) -> DataFrame:
    """The line that counts for each n-gram: ngram, tokens, n_tokens, line_id, landed_at and its ``body``."""
    columns = [c for c in ("line_id", "landed_at", "line", "place") if c in lines.columns]
    chosen = latest_per_ngram(with_tokens(spread(lines.select(*columns))))
    return chosen.select("ngram", "tokens", "n_tokens", "line_id", "landed_at", "body")


def corpus_rows(lines: DataFrame) -> DataFrame:
    """One row per n-gram of the chosen line, with its triples.

    Columns: ngram, tokens, n_tokens, line_id, landed_at, triples
    (array of year, frequency, book_frequency; years ascending and unique).
    Triples are parsed only for winning lines.
    """
    return chosen_lines(lines).withColumn("triples", yearly_triples(F.col("body"))).drop("body")
