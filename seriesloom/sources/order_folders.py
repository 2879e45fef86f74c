"""Raw n-gram text trees: one numbered folder per n-gram length below a root.

The files of an order may be plain or gzip and lie in folders of their own. Other
folders of the root (``2old``, ``logs``) are left alone. Only a line feed ends a line.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .gram_lines import read_text_lines, with_tokens
from .store import file_system, write_attempt
from .triples import yearly_triples

COUNTS = "n_order int, ngram string, frequency map<int,bigint>, book_frequency map<int,bigint>"


def order_folders(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    """(order, path) of every folder directly below ``root`` whose name is a number."""
    fs, path = file_system(spark, root)
    names = [s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory()]
    return sorted((int(name), f"{root.rstrip('/')}/{name}") for name in names if name.isascii() and name.isdigit())


def read_text_tree(spark: SparkSession, root: str) -> DataFrame | None:
    """The delivered lines of all order folders, or None if there is no such folder."""
    orders = [read_text_lines(spark, path).withColumn("n_order", F.lit(n)) for n, path in order_folders(spark, root)]
    return reduce(DataFrame.unionByName, orders) if orders else None


def yearly_maps(lines: DataFrame) -> DataFrame:
    """n_order, ngram and its counts per year for every line with a token.

    No line replaces another. A line without counts has empty maps.
    """
    yearly = with_tokens(lines).where(F.col("n_tokens") > 0).select("n_order", "ngram", yearly_triples(F.col("body")).alias("yearly"))

    def by_year(count: str) -> Column:
        return F.map_from_arrays("yearly.year", f"yearly.{count}").alias(count)

    return yearly.select("n_order", "ngram", by_year("frequency"), by_year("book_frequency"))


def text_tree_to_parquet(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Turn a text tree into a Parquet tree with one folder per order, and read that back."""
    lines = read_text_tree(spark, root)
    if lines is None:
        return spark.createDataFrame([], COUNTS)
    written = write_attempt(yearly_maps(lines), out_dir, partition_by=["n_order"])
    return spark.read.schema(COUNTS).parquet(written).select("n_order", "ngram", "frequency", "book_frequency")
