"""From raw documents to packed training tokens, in five stages.

``STAGES`` lists the stages in order: a name and a function that takes (spark,
docs, sf_dir) and returns the documents that go on. ``run`` applies them to the
documents of a folder and stores each stage's result before the next one reads
it, so that a failure costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesloom.llm import bpe, jaccard, mixing, quality_rules, toxicity
from seriesloom.llm.jobs import tokenizer_file
from seriesloom.llm.scratch import stored


def _labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/labels.parquet")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality_rules.keep_good(docs, _labels(spark, sf_dir))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are likelier toxic than not."""
    return toxicity.without_toxic(docs, _labels(spark, sf_dir))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return jaccard.without_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents, some twice, so that sources reach their target weights."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, source, token ids (packed, 4 bytes each) and their number, and whether decoding restores the text."""
    encoder = bpe.encoder_for(docs, tokenizer_file("byte_bpe_50k.json"))
    encoded = encoder.encode(docs.select("doc_id", "source", "text"))
    restored = F.col("decoded").eqNullSafe(F.coalesce("text", F.lit("")))
    return encoded.select("doc_id", "source", "ids", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), restored.alias("restored"))


STAGES = [
    ("quality rules", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("token encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
