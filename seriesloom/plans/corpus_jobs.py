"""Load jobs and corpus views: each function takes (spark, data_dir).

``data_dir`` is the folder that holds ``gram_lines.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.ranking import global_rank, row_at
from ..functions.regression import dense_counts
from ..operators.fit import map_total
from ..sources.store import write_and_read, write_attempt
from .common import CSV_OPTIONS, END_YEAR, START_YEAR, corpus, input_root


def parsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One sparse row per n-gram and stored year of the winning line."""
    array = corpus(spark, data_dir).array
    return array.select(
        "ngram",
        "tokens",
        F.inline(F.arrays_zip("years", "frequency", "book_frequency")),
    ).select(
        "ngram",
        "tokens",
        F.col("years").alias("year"),
        "frequency",
        "book_frequency",
    )


def corpus_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole load job; returns the array table (all four tables are stored)."""
    return corpus(spark, data_dir).created().array.select(
        "ngram_id", "ngram", "tokens", "n_tokens", "years", "frequency", "book_frequency"
    )


def ngram_map_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly counts of each n-gram as year -> count maps."""
    return corpus(spark, data_dir).data.select("ngram", "frequency", "book_frequency", "stored_years")


def token_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus(spark, data_dir).tokens.select("token", "token_id", "ngram_count")


def contains_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored inverted index, with ids resolved to text."""
    c = corpus(spark, data_dir)
    return (
        c.contains.join(c.array.select("ngram_id", "ngram"), "ngram_id")
        .join(c.tokens.select("token_id", "token"), "token_id")
        .select("ngram", "position", "token")
    )


def window_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total over all stored years beside the total inside 1800..2000."""
    data = corpus(spark, data_dir).data
    return data.select(
        "ngram",
        map_total("frequency").alias("total_all"),
        F.expr(
            f"aggregate(map_entries(frequency), cast(0 as bigint), (acc, e) -> acc + "
            f"case when e.key between {START_YEAR} and {END_YEAR} then coalesce(e.value, 0) else 0 end)"
        ).alias("total_window"),
        "stored_years",
    )


def parse_lines_window_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per n-gram: counts for each year of the window, 0 if absent."""
    return corpus(spark, data_dir).counted.select("ngram", dense_counts("years", "frequency", START_YEAR, END_YEAR).alias("counts"))


def count_matrix_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dense count matrix with one column per year, y1800 to y2000.

    Written as CSV with a header and as Parquet, for tools that don't read arrays;
    returns the stored Parquet rows.
    """
    years = range(START_YEAR, END_YEAR + 1)
    cells = [F.get("counts", F.lit(i)).alias(f"y{year}") for i, year in enumerate(years)]
    wide = parse_lines_window_wide(spark, data_dir).select("ngram", *cells)
    root = f"{input_root(spark, data_dir)}/count_matrix"
    stored = write_and_read(spark, wide, f"{root}/parquet")
    write_attempt(stored, f"{root}/csv", fmt="csv", options=CSV_OPTIONS)
    return stored


def _totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus(spark, data_dir).array.where(F.size("years") > 0).select("ngram", "total")


def ngrams_by_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every n-gram ranked by total descending (ties by text), written in rank order."""
    ranked = global_rank(
        _totals(spark, data_dir), [F.col("total").desc(), F.col("ngram")], rank_col="rank"
    )
    # global_rank leaves the rows range-partitioned and sorted by rank, so the
    # files are written in rank order.
    out = f"{input_root(spark, data_dir)}/ngrams_by_total"
    return write_and_read(spark, ranked.select("ngram", "total", "rank"), out)


def _top(spark: SparkSession, data_dir: str, k: int, descending: bool) -> DataFrame:
    totals = _totals(spark, data_dir)
    order = [F.col("total").desc() if descending else F.col("total").asc(), F.col("ngram")]
    # orderBy + limit runs as a per-partition top-k merged once: k rows move,
    # so numbering them in one window partition is bounded by k.
    top = totals.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("bigint")).select(
        "ngram", "total", "rank"
    )


def top_ngrams(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k most frequent n-grams by total frequency."""
    return _top(spark, data_dir, k, descending=True)


def rarest_ngrams(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k least frequent n-grams by total frequency."""
    return _top(spark, data_dir, k, descending=False)


def ngram_by_ordinal(spark: SparkSession, data_dir: str, r: int = 1000) -> DataFrame:
    """The n-gram at 0-based position ``r`` in binary text order, with its map.

    Ids are in text order, so only they are ranked; one series is fetched by id.
    """
    found = row_at(corpus(spark, data_dir).data.select("ngram_id"), [F.col("ngram_id")], r).first()
    one = ngram_by_id(spark, data_dir, found["ngram_id"] if found else None)
    return one.select(F.lit(r).cast("bigint").alias("ordinal"), "ngram", "frequency")


def most_frequent_id(spark: SparkSession, data_dir: str) -> int | None:
    """The id of the n-gram with the largest total (ties by text)."""
    totals = corpus(spark, data_dir).data.select("ngram_id", "ngram", map_total("frequency").alias("total"))
    first = totals.orderBy(F.col("total").desc(), "ngram").select("ngram_id").first()
    return first["ngram_id"] if first else None


def ngram_by_id(spark: SparkSession, data_dir: str, ngram_id: int | None) -> DataFrame:
    """Text and yearly counts of the n-gram with this id, or no row.

    The stored table is in id order, so Parquet skips all but one row group.
    """
    data = corpus(spark, data_dir).data.select("ngram_id", "ngram", "frequency", "book_frequency")
    return data.where(F.col("ngram_id") == F.lit(ngram_id).cast("bigint"))


def most_frequent_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most frequent n-gram, fetched by its id."""
    return ngram_by_id(spark, data_dir, most_frequent_id(spark, data_dir))


def yearly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each n-gram's share of all n-grams with as many tokens, per stored year.

    The totals are one row per year and token count. They are summed before they
    are joined, so a year with very many n-grams is never one task's work.
    """
    counts = (
        corpus(spark, data_dir)
        .array.select("ngram", "n_tokens", F.inline(F.arrays_zip("years", "frequency")))
        .where(F.col("frequency").isNotNull())
        .withColumnRenamed("years", "year")
    )
    totals = counts.groupBy("year", "n_tokens").agg(F.sum("frequency").alias("year_total"))
    return counts.join(totals, ["year", "n_tokens"]).select(
        "ngram", "year", "n_tokens", "frequency", "year_total", F.try_divide("frequency", "year_total").alias("share")
    )


def corpus_text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus as clean text lines, each n-gram's text rebuilt from its token ids.

    Writes text files below the work folder, one folder per token count, and
    returns the lines with their n-grams.
    """
    stored = corpus(spark, data_dir)
    words = stored.contains.join(stored.tokens.select("token_id", "token"), "token_id")
    placed = words.groupBy("ngram_id").agg(F.sort_array(F.collect_list(F.struct("position", "token"))).alias("placed"))
    texts = placed.select("ngram_id", F.array_join("placed.token", " ").alias("ngram"))
    triples = F.transform(
        F.arrays_zip("years", "frequency", "book_frequency"),
        lambda t: F.concat_ws(
            ",", t["years"].cast("string"), *[F.coalesce(t[c].cast("string"), F.lit("")) for c in ("frequency", "book_frequency")]
        ),
    )
    lines = stored.array.select("ngram_id", "n_tokens", triples.alias("triples")).join(texts, "ngram_id")
    lines = lines.select("ngram", "n_tokens", F.array_join(F.concat(F.array("ngram"), "triples"), "\t").alias("line"))
    root = f"{input_root(spark, data_dir)}/text_export"
    lines = write_and_read(spark, lines, f"{root}/rows")
    write_attempt(lines.select("n_tokens", "line"), f"{root}/lines", fmt="text", partition_by=["n_tokens"])
    return lines


def corpus_bucketed_write(spark: SparkSession, data_dir: str, buckets: int = 64, writers: int = 32) -> DataFrame:
    """Sparse rows written partitioned by a hash bucket of the n-gram text.

    Up to ``writers`` tasks share a bucket, each with its own n-grams.
    """
    rows = parsed_lines(spark, data_dir).select(
        "ngram",
        "year",
        "frequency",
        F.expr(f"cast(pmod(xxhash64(ngram), {buckets}) as int)").alias("bucket"),
    )
    out = f"{input_root(spark, data_dir)}/bucketed_k{buckets}"
    # Cluster rows by bucket first: each task then writes few bucket folders.
    writer = F.pmod(F.hash("ngram"), F.lit(writers))
    return write_and_read(spark, rows.repartition("bucket", writer), out, partition_by=["bucket"])


def sample_by_hash(spark: SparkSession, data_dir: str, k: int = 16) -> DataFrame:
    """All rows of about one n-gram in ``k``, chosen by a hash of the text."""
    return parsed_lines(spark, data_dir).where(
        F.expr(f"pmod(xxhash64(ngram), {k}) = 0")
    ).select("ngram", "year", "frequency")


def partition_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """N-grams and sparse rows per scan partition of the stored array table.

    A skew check before a fit: one partition far above the others means the
    stored files are uneven. One aggregation, one row per partition.
    """
    array = corpus(spark, data_dir).array
    return (
        array.select(F.spark_partition_id().alias("partition"), F.size("years").alias("n_years"))
        .groupBy("partition")
        .agg(F.count(F.lit(1)).alias("ngrams"), F.sum("n_years").cast("long").alias("sparse_rows"))
    )
