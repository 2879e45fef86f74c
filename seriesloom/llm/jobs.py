"""Jobs over a folder of tables: each function takes (spark, data_dir) and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import bpe, centroids, jaccard, license_scan, mixing, pivot_index, quality_model, quality_rules
from . import token_counts, top_products, toxicity, whitening

TOKENIZER_DIR = "TOKENIZER_DIR"  # environment variable with the folder of tokenizer files


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ[TOKENIZER_DIR], name)


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    judged = quality_rules.judge_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *[f"stats.{name}" for name in counts], "base_failed", "kept")


def bpe_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded again: token counts and digests."""
    return bpe.encode_report(_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def token_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of unigram tokens of every document."""
    return token_counts.count_tokens(_table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    return mixing.mix_report(_table(spark, data_dir, "documents"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of near-duplicate embeddings."""
    return pivot_index.near_duplicates(_table(spark, data_dir, "embeddings").select("vec_id", "embedding"))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return license_scan.license_report(_table(spark, data_dir, "documents"))


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents with nearly the same word shingles."""
    return jaccard.document_links(_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    return toxicity.score_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document."""
    return quality_model.score_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight strongest components of every embedding, scaled to variance 1."""
    found = whitening.whiten(_table(spark, data_dir, "embeddings").select("vec_id", "embedding"))
    return found.withColumn("deviation", F.expr("try_cast(deviation as bigint)"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every embedding and how tight the clusters are."""
    return centroids.cluster_vectors(_table(spark, data_dir, "embeddings").select("vec_id", "embedding"))


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return top_products.top_products(_table(spark, data_dir, "embeddings").select("vec_id", "embedding"), F.col("vec_id") % 50 == 0)
