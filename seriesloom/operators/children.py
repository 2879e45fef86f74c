"""Link every n-gram of two or more tokens to its two (n-1)-gram children.

For tokens ``t1 .. tk`` the left child is ``t1 .. t(k-1)`` and the right child
``t2 .. tk``, both joined by one space and compared byte for byte. Children
are found by two equi-joins on the child text. A frequent word is the left
child of a large share of 2-grams, so these joins are skewed on purpose:
adaptive execution splits an oversized partition of the parent side and
replicates the single matching child row, and it turns a join into a
broadcast only after it has measured the child side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import left_child, right_child


def parents_of(ngrams: DataFrame) -> DataFrame:
    """N-grams with at least two tokens, with their child keys and n_tokens."""
    tokens = F.split(F.col("ngram"), " ")
    return (
        ngrams.withColumn("_tokens", tokens)
        .where(F.size("_tokens") >= 2)
        .withColumn("n_tokens", F.size("_tokens"))
        .withColumn("left_child", left_child(F.col("_tokens")))
        .withColumn("right_child", right_child(F.col("_tokens")))
        .drop("_tokens")
    )


def attach_children(
    parents: DataFrame, lookup: DataFrame, columns: list[str], how: str = "inner"
) -> DataFrame:
    """Join ``lookup`` (keyed by ``ngram``) to each parent's left and right child.

    Each column ``c`` of ``columns`` arrives as ``c_l`` and ``c_r``. With
    ``how='left'`` missing children give NULLs and ``_has_l`` / ``_has_r``
    flags tell which child exists.
    """
    left = lookup.select(
        F.col("ngram").alias("left_child"),
        F.lit(True).alias("_has_l"),
        *[F.col(c).alias(f"{c}_l") for c in columns],
    )
    right = lookup.select(
        F.col("ngram").alias("right_child"),
        F.lit(True).alias("_has_r"),
        *[F.col(c).alias(f"{c}_r") for c in columns],
    )
    return parents.join(left, "left_child", how).join(right, "right_child", how)


def child_links(ngrams: DataFrame) -> DataFrame:
    """Every n-gram of two or more tokens with ``left_missing``/``right_missing``.

    ``ngrams`` holds one row per corpus n-gram (column ``ngram``).
    """
    keys = ngrams.select("ngram")
    linked = attach_children(parents_of(keys), keys, [], how="left")
    return linked.select(
        "ngram",
        "left_child",
        "right_child",
        "n_tokens",
        F.col("_has_l").isNull().alias("left_missing"),
        F.col("_has_r").isNull().alias("right_missing"),
    )


def child_table(ngrams: DataFrame) -> DataFrame:
    """N-grams whose two children both exist."""
    keys = ngrams.select("ngram")
    return attach_children(parents_of(keys), keys, []).select(
        "ngram", "left_child", "right_child", "n_tokens"
    )


def orphans(ngrams: DataFrame) -> DataFrame:
    """N-grams of two or more tokens with a missing child."""
    return (
        child_links(ngrams)
        .where(F.col("left_missing") | F.col("right_missing"))
        .select("ngram", "left_child", "right_child", "left_missing", "right_missing")
    )


def token_id_lists(contains: DataFrame) -> DataFrame:
    """Each n-gram's token ids by position, repeated tokens included."""
    placed = contains.groupBy("ngram_id").agg(F.sort_array(F.collect_list(F.struct("position", "token_id"))).alias("placed"))
    return placed.select("ngram_id", F.col("placed.token_id").alias("token_ids"))


def child_table_by_ids(contains: DataFrame, ngrams: DataFrame) -> DataFrame:
    """N-grams whose two children both exist, linked on token ids.

    ``contains``: ngram_id, position, token_id. ``ngrams``: ngram_id and ngram
    of the n-grams that take part.
    """
    known = token_id_lists(contains).join(ngrams.select("ngram_id", "ngram"), "ngram_id")

    def children(side: str) -> DataFrame:
        return known.select(
            F.col("token_ids").alias(f"{side}_ids"),
            F.col("ngram_id").alias(f"{side}_child_id"),
            F.col("ngram").alias(f"{side}_child"),
        )

    fewer = F.size("token_ids") - 1
    parents = known.where(fewer >= 1).select(
        "*",
        F.slice("token_ids", F.lit(1), fewer).alias("left_ids"),
        F.slice("token_ids", F.lit(2), fewer).alias("right_ids"),
    )
    linked = parents.join(children("left"), "left_ids").join(children("right"), "right_ids")
    return linked.select("ngram_id", "left_child_id", "right_child_id", "token_ids", "ngram", "left_child", "right_child")
