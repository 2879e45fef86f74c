"""Find licence texts by diagonal voting.

Every pair of neighbouring words of every text is joined with the places where
the templates have that pair. A match votes for the diagonal "place in the text
minus place in the template": a phrase that stands in the text word by word has
all its votes on one diagonal, and one with words put in or left out has them on
neighbouring diagonals. So short phrases are checked on single diagonals, where
all votes together prove the phrase. Longer notices are looked for on merged
neighbours, and then verified: the matches have to follow each other in the
notice's own order, with little else between them.

All of it is DataFrame functions. The template table is a constant of this
module, so it is broadcast; no pair of words is shuffled before it matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .scratch import stored

# Phrase and label. Each place where the words stand consecutively counts.
PHRASES = [
    ("gnu general public license", "gpl"),
    ("apache license", "apache"),
    ("cc by", "cc-by"),
    ("mit license", "mit"),
]

# Characteristic sentences of licence notices, found also with small changes.
NOTICES = [
    ("licensed under the apache license version 2 0", "apache"),
    ("unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis", "apache"),
    ("permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "mit"),
    ("redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", "bsd"),
    ("this program is free software you can redistribute it and or modify it under the terms of the gnu general public license", "gpl"),
    ("this source code form is subject to the terms of the mozilla public license", "mpl"),
    ("this work is licensed under a creative commons attribution", "cc-by"),
    ("this is free and unencumbered software released into the public domain", "unlicense"),
    ("the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software", "mit"),
    ("permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "isc"),
    ("in no event will the authors be held liable for any damages arising from the use of this software", "zlib"),
    ("neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products", "bsd"),
    ("under the terms of the gnu lesser general public license", "lgpl"),
    ("under the terms of the gnu affero general public license", "agpl"),
    ("made available under the terms of the eclipse public license", "epl"),
    ("waived all copyright and related or neighboring rights to this work", "cc0"),
]
COVERED = 0.8  # least share of word pairs in order, of the notice and of its place in the text
# A notice with a share of COVERED has its matches on diagonals at most this far apart.
DRIFT = int(max(text.count(" ") for text, _ in NOTICES) * (1 - COVERED) / COVERED)

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text: Column | str) -> Column:
    lowered = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0))


def _pairs(words: str) -> Column:
    """Neighbouring words; the last word has none."""
    following = F.slice(words, F.lit(2), F.greatest(F.size(words) - 1, F.lit(0)))
    return F.arrays_zip(F.col(words).alias("word"), following.alias("next"))


def _templates(spark: SparkSession) -> DataFrame:
    """One row per word pair of a template: template, label, phrase or notice, place, hash, pairs in all."""
    rows = [F.struct(F.lit(text).alias("text"), F.lit(label).alias("label"), F.lit(whole).alias("is_phrase")) for found, whole in ((PHRASES, True), (NOTICES, False)) for text, label in found]
    texts = spark.range(1).select(F.inline(F.array(*rows))).withColumn("words", F.split("text", " "))
    pairs = texts.select("text", "label", "is_phrase", (F.size("words") - 1).alias("length"), F.posexplode(_pairs("words")).alias("place", "pair"))
    pairs = pairs.where("pair.next is not null")
    return pairs.select("text", "label", "is_phrase", "length", "place", F.xxhash64("pair.word", "pair.next").alias("hash"), F.col("pair.word").alias("first"), F.col("pair.next").alias("second"))


def _merged(diagonals: DataFrame) -> DataFrame:
    """Places of notices that may hold one: neighbouring diagonals with enough different matches.

    ``matches`` are (at, back) in order; ``back`` is the place in the notice,
    negative, so that of several places for one word pair the last comes first.
    Their number is bounded by the notice's length and DRIFT.
    """
    ahead = Window.partitionBy("key", "text").orderBy("diagonal").rangeBetween(0, DRIFT)
    near = diagonals.where("not is_phrase").withColumn("near", F.collect_list(F.struct("diagonal", "places")).over(ahead))
    places = F.array_distinct(F.flatten("near.places"))
    matches = F.flatten(F.transform("near", lambda d: F.transform(d["places"], lambda p: F.struct((d["diagonal"] + p).alias("at"), (-p).alias("back")))))
    return near.where(F.size(places) >= COVERED * F.col("length")).select("key", "label", "length", F.sort_array(matches).alias("matches"))


def _share_in_order(matches: str, length: str) -> Column:
    """The largest share of word pairs that match in order, of the notice or of its place in the text, whichever is longer.

    For each match taken as the first one, the longest run in order is built up
    per place of the notice.
    """
    none = F.struct(F.array_repeat(F.lit(0), F.col(length)).alias("best"), F.lit(0.0).alias("share"))

    def extended(start: Column):
        def step(known: Column, match: Column) -> Column:
            place = -match["back"]
            run = F.coalesce(F.array_max(F.slice(known["best"], F.lit(1), place)), F.lit(0)) + 1
            best = F.transform(known["best"], lambda n, i: F.when(i == place, F.greatest(n, run)).otherwise(n))
            share = run / F.greatest(F.col(length).cast("bigint"), match["at"] - start["at"] + 1)
            return F.struct(best.alias("best"), F.greatest(known["share"], share).alias("share"))

        return step

    return F.array_max(F.transform(matches, lambda start: F.aggregate(F.filter(matches, lambda m: m["at"] >= start["at"]), none, extended(start), lambda x: x["share"])))


def find_licenses(texts: DataFrame) -> DataFrame:
    """One row per key with a match: places, labels and score.

    ``texts`` has ``key`` and ``text``. Rows that repeat a key and its text
    count once. A notice counts if at least COVERED of it stands in the text in
    order, within a place that is hardly longer. The score is 1 for a phrase,
    else the share of the best notice.
    """
    spark = texts.sparkSession
    split = texts.select("key", _words("text").alias("words"))
    pairs = split.select("key", F.posexplode(_pairs("words")).alias("at", "pair"))
    pairs = pairs.select("key", "at", F.col("pair.word").alias("word"), F.col("pair.next").alias("next"), F.xxhash64("pair.word", "pair.next").alias("hash"))
    votes = pairs.join(F.broadcast(_templates(spark)), "hash").where("word = first and next = second")
    votes = votes.select("key", "text", "label", "is_phrase", "length", "place", (F.col("at") - F.col("place")).cast("bigint").alias("diagonal"))
    diagonals = stored(votes.groupBy("key", "text", "label", "is_phrase", "length", "diagonal").agg(F.collect_set("place").alias("places")), "diagonals")

    exact = diagonals.where("is_phrase and size(places) = length")
    bases = exact.groupBy("key").agg(
        F.count("*").alias("n_base"), F.min("diagonal").alias("first_word"), F.max("diagonal").alias("last_word"), F.collect_set("label").alias("base_labels")
    )
    verified = _merged(diagonals).select("key", "label", _share_in_order("matches", "length").alias("share"))
    notices = verified.groupBy("key").agg(F.max("share").alias("share"), F.collect_set(F.when(F.col("share") >= COVERED, F.col("label"))).alias("labels"))
    no_labels = F.array().cast("array<string>")
    return bases.join(notices, "key", "full").select(
        "key", "n_base", "first_word", "last_word",
        F.array_join(F.array_sort("base_labels"), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(F.coalesce("base_labels", no_labels), F.coalesce("labels", no_labels))), ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.col("share")).alias("score"),
    )


def license_report(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` with its words, phrase places, labels and score.

    Texts without a match, empty and null ones have no places and the empty
    string as labels.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    found = find_licenses(keyed.select("key", "text"))
    sizes = keyed.select("doc_id", "key", F.size(_words("text")).cast("bigint").alias("n_words"))
    return sizes.join(found, "key", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("bigint").alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
