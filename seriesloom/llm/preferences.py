"""Format chosen and rejected conversations for preference training.

Two conversations about the same request begin alike. Their longest common run
of first turns is the prompt and is written once; what follows is the chosen and
the rejected completion. ``preference_pairs`` gives one row per pair, with the
ranges of the completions to train on: what the assistant says, without the role
headers. ``preference_segments`` gives the same turn by turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, MIDDLE, CLOSE = "<|im_start|>", "\n", "<|im_end|>\n"
PARTS = ("prompt", "chosen", "rejected")
TURNS_PER_ROW = 256  # a longer conversation goes on in further rows


def _turns(side: DataFrame, name: str) -> DataFrame:
    """The rows of one side, with a column for each side that says whether the row is of it."""
    said = [F.coalesce(x, F.lit("")).alias(x) for x in ("role", "text")]
    return side.select("pair_id", "turn", *said, *[F.lit(name == x).alias(x) for x in ("chosen", "rejected")])


def preference_segments(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """pair_id, part (prompt, chosen or rejected), turn, role, text and trained.

    Both inputs have pair_id, turn, role and text. A null role or text is an
    empty one. Of equal rows one stands; different texts of one turn are all
    kept, in order of ``text``. Turns without a number come last, and rows without
    pair_id are a pair of their own. A pair with only one side has no common
    turns: all of it is that side's completion. Two equal conversations are all
    prompt.
    """
    rows = _turns(chosen, "chosen").unionByName(_turns(rejected, "rejected"))
    said = rows.groupBy("pair_id", "turn", "role", "text").agg(F.max("chosen").alias("chosen"), F.max("rejected").alias("rejected"))
    differs = ~(F.col("chosen") & F.col("rejected"))
    split = said.groupBy(F.col("pair_id").alias("_pair")).agg(F.min(F.when(differs, F.col("turn"))).alias("split"), F.max(differs).alias("differ"))
    known = said.join(split, F.col("pair_id").eqNullSafe(F.col("_pair")))
    common = ~F.col("differ") | F.coalesce(F.col("turn") < F.col("split"), F.col("turn").isNotNull() & F.col("split").isNull())
    sides = F.array(*[F.when(F.col(x), F.lit(x)) for x in ("chosen", "rejected")])
    segments = known.select("pair_id", F.explode(F.when(common, F.array(F.lit("prompt"))).otherwise(sides)).alias("part"), "turn", "role", "text")
    return segments.where("part is not null").select(
        "pair_id", "part", "turn", "role",
        F.concat(F.lit(OPEN), "role", F.lit(MIDDLE), "text", F.lit(CLOSE)).alias("text"),
        ((F.col("part") != "prompt") & (F.col("role") == "assistant")).alias("trained"),
    )


def _trained_ranges(part: str) -> Column:
    """(start, stop) in characters of what is trained on in the joined turns: the assistant's words and the closing mark."""
    none = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,stop:int>>").alias("ranges"))

    def step(known: Column, said: Column) -> Column:
        stop = known["at"] + F.length(said["text"])
        start = known["at"] + len(OPEN + MIDDLE) + F.length(said["role"])
        longer = F.concat(known["ranges"], F.array(F.struct(start.alias("start"), stop.alias("stop"))))
        return F.struct(stop.alias("at"), F.when(said["trained"], longer).otherwise(known["ranges"]).alias("ranges"))

    return F.aggregate(part, none, step, lambda x: x["ranges"])


def preference_pairs(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """pair_id, piece, prompt, chosen, rejected, chosen_trained and rejected_trained.

    One row holds a pair: its common prompt, both completions, and the character
    ranges of each completion to train on. Inputs and the handling of nulls and
    repeated turns are those of ``preference_segments``. Turns from number
    TURNS_PER_ROW on follow in further rows, by ``piece``. A turn without a number
    or without pair_id has no place in a conversation: it stands in a row of its
    own, with a null ``piece``.
    """
    loose = F.col("pair_id").isNull() | F.col("turn").isNull()
    placed = preference_segments(chosen, rejected).select(
        "pair_id", "part", F.struct("turn", "text", "role", "trained").alias("said"),
        F.when(~loose, F.floor(F.col("turn") / TURNS_PER_ROW)).alias("piece"), F.when(loose, F.xxhash64("turn", "text")).alias("loose"),
    )
    parts = [F.sort_array(F.collect_list(F.when(F.col("part") == name, F.col("said")))).alias(name) for name in PARTS]
    rows = placed.groupBy("pair_id", "piece", "loose").agg(*parts)
    joined = [F.array_join(F.col(name)["text"], "").alias(name) for name in PARTS]
    return rows.select("pair_id", "piece", *joined, *[_trained_ranges(name).alias(f"{name}_trained") for name in PARTS[1:]])
