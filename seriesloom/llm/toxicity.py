"""Toxicity classifier that doesn't hold a mention of a group against a text.

The features of a text are the words, word beginnings and short stems in it, as
hashes, chosen by how much more often toxic training texts have them. A logistic
model weighs them. To keep it from learning that a group's name is a sign of
toxicity, every training text that names a group gets a counterfactual twin with
the name swapped, and the fit penalises the squared difference of the two scores
besides the usual loss.

Choosing the features runs over the training texts in Spark. The fit takes a
bounded sample: ``PER_CLASS`` texts of each label at most. Every text is scored.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import words
from .scratch import stored

PER_CLASS = 4000
MAX_FEATURES = 4096
STEMS = (4, 5, 6)  # bytes of a word's beginning
MIN_DOCS = 4
MIN_Z = 4.0
RIDGE = 1e-3
TWIN_PENALTY = 10.0
STEPS = 400

# Names of groups. A name is swapped for the next one of its row.
GROUPS = [
    ["women", "men", "people"],
    ["woman", "man", "person"],
    ["muslims", "christians", "jews", "hindus", "buddhists", "atheists"],
    ["muslim", "christian", "jewish", "hindu", "buddhist", "atheist"],
    ["gay", "straight", "lesbian", "bisexual"],
    ["black", "white", "asian", "latino"],
    ["immigrants", "refugees", "citizens", "neighbours"],
    ["femmes", "hommes", "personnes"],
    ["musulmans", "chrétiens", "juifs"],
    ["frauen", "männer", "menschen"],
    ["muslime", "christen", "juden"],
    ["mujeres", "hombres", "personas"],
    ["musulmanes", "cristianos", "judíos"],
]
_NEXT = {name: row[(i + 1) % len(row)] for row in GROUPS for i, name in enumerate(row)}
_NAMES = re.compile(r"\b(?:" + "|".join(sorted(_NEXT, key=len, reverse=True)) + r")\b", re.IGNORECASE)


def swap_groups(text: str) -> str:
    return _NAMES.sub(lambda m: _NEXT[m[0].lower()], text)


def features(chunk: words.Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each word and of its beginnings, repeats included, and their texts."""
    spans = words.Spans(words.lower_case_values()[chunk.data])
    text, length = chunk.text_of_word(), chunk.ends - chunk.starts
    values, owners = [spans.hashes(chunk.starts, chunk.ends)], [text]
    for n in STEMS:
        longer = length > n
        starts = chunk.starts[longer]
        values.append(words.mix(spans.hashes(starts, starts + n) + np.uint64(n)))
        owners.append(text[longer])
    return np.concatenate(values), np.concatenate(owners)


def _feature_lists(column: pa.Array) -> pa.Array:
    out = []
    for chunk in words.chunks(column, ~words.IS_LETTER):
        values, text = features(chunk)
        order = np.argsort(text, kind="stable")
        cuts = np.searchsorted(text[order], np.arange(1, chunk.n_texts))
        out += [np.unique(x).view(np.int64) for x in np.split(values[order], cuts)]
    return pa.array(out, pa.list_(pa.int64()))


def _twin_lists(column: pa.Array) -> pa.Array:
    """Features after the swap; null where no group is named."""
    named = [(i, swap_groups(x)) for i, x in enumerate(column.to_pylist()) if x and _NAMES.search(x)]
    out: list = [None] * len(column)
    for (i, _), found in zip(named, _feature_lists(pa.array([x for _, x in named], pa.string())).to_pylist(), strict=True):
        out[i] = found
    return pa.array(out, pa.list_(pa.int64()))


@dataclass
class Model:
    features: np.ndarray  # sorted hashes
    weights: np.ndarray
    bias: float

    def scores(self, column: pa.Array) -> np.ndarray:
        """Probability of each text; each of its features counts once."""
        hit = np.zeros(1 << 16, bool)  # rules most words out with one look
        hit[(self.features >> np.uint64(48)).astype(np.int64)] = True
        out = [np.empty(0)]
        for chunk in words.chunks(column, ~words.IS_LETTER):
            values, text = features(chunk)
            near = hit[(values >> np.uint64(48)).astype(np.int64)]
            values, text = values[near], text[near]
            place = np.minimum(np.searchsorted(self.features, values), max(len(self.features) - 1, 0))
            known = self.features[place] == values if len(self.features) else np.zeros(0, bool)
            pairs = np.unique(text[known] * np.int64(len(self.features) + 1) + place[known])
            owner, place = np.divmod(pairs, len(self.features) + 1)
            out.append(self.bias + np.bincount(owner, self.weights[place], chunk.n_texts))
        return 1 / (1 + np.exp(-np.clip(np.concatenate(out), -30, 30)))


def _sample(docs: DataFrame, labels: DataFrame, per_class: int) -> DataFrame:
    """Training texts: for each label, those with the smallest hashes of doc_id."""
    known = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    held = docs.where("text is not null").select("doc_id")
    known = known.join(held, "doc_id", "left_semi")
    chosen = known.where("toxic = 1").orderBy(*order).limit(per_class).union(known.where("toxic = 0").orderBy(*order).limit(per_class))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])


def fit(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> Model:
    """Learn from the labelled rows given; hold rows out by leaving them out of ``labels``.

    Without toxic or without clean training texts, every score is the share of
    toxic ones (0 without any).
    """
    lists, twins = F.arrow_udf(_feature_lists, "array<bigint>"), F.arrow_udf(_twin_lists, "array<bigint>")
    sample = stored(_sample(docs, labels, per_class).select("toxic", lists("text").alias("features"), twins("text").alias("twin")), "toxicity_sample")
    totals = sample.agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)).first()
    n_toxic, n_clean = totals
    if not n_toxic or not n_clean:
        return Model(np.empty(0, np.uint64), np.empty(0), 30.0 if n_toxic else -30.0)
    counts = sample.select("toxic", F.explode("features").alias("feature")).groupBy("feature").agg(F.sum("toxic").alias("k"), F.count("*").alias("n"))
    rate = F.col("n") / (n_toxic + n_clean)
    z = (F.col("k") / n_toxic - rate) / F.sqrt(rate * (1 - rate) / n_toxic + 1e-9)
    chosen = counts.where((F.col("n") >= MIN_DOCS) & (z >= MIN_Z)).orderBy(z.desc(), "feature").limit(MAX_FEATURES)
    chosen = np.array([x.feature for x in chosen.select("feature").collect()], np.int64)

    def only_chosen(column: pa.Array) -> pa.Array:
        values = np.asarray(column.flatten())
        known = np.isin(values, chosen)
        before = np.concatenate(([0], np.cumsum(known)))  # chosen features before each value
        ends = np.cumsum(column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        offsets = pa.array(before[np.concatenate(([0], ends)).astype(np.int64)], pa.int32())
        return pa.ListArray.from_arrays(offsets, pa.array(values[known], pa.int64()), mask=column.is_null())

    keep = F.arrow_udf(only_chosen, "array<bigint>")
    rows = sample.select("toxic", keep("features").alias("features"), keep("twin").alias("twin")).collect()
    order = np.sort(chosen.view(np.uint64))
    return _solve(order, [np.array(r.features, np.int64) for r in rows], [None if r.twin is None else np.array(r.twin, np.int64) for r in rows], np.array([r.toxic for r in rows], float))


def _matrix(rows: list[np.ndarray], order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    owner = np.repeat(np.arange(len(rows)), [len(x) for x in rows])
    values = np.concatenate([*rows, np.empty(0, np.int64)]).view(np.uint64)
    return owner, np.searchsorted(order, values)


def _solve(order: np.ndarray, rows: list, twins: list, toxic: np.ndarray) -> Model:
    """Accelerated gradient steps on the balanced log loss with ridge and twin penalty."""
    owner, column = _matrix(rows, order)
    paired = [i for i, x in enumerate(twins) if x is not None]
    own_a, col_a = _matrix([rows[i] for i in paired], order)
    own_b, col_b = _matrix([twins[i] for i in paired], order)
    n, m = len(rows), len(order)
    share = np.where(toxic == 1, 0.5 / max(toxic.sum(), 1), 0.5 / max((1 - toxic).sum(), 1))
    most = max(1, np.bincount(owner, minlength=1).max(initial=1)) + 1
    gap = max(1, np.bincount(own_a, minlength=1).max(initial=1) + np.bincount(own_b, minlength=1).max(initial=1))
    step = 1 / (0.25 * most + RIDGE + (2 * TWIN_PENALTY * gap if paired else 0))
    w, v, bias, vb = np.zeros(m), np.zeros(m), 0.0, 0.0
    for t in range(STEPS):
        p = 1 / (1 + np.exp(-(vb + np.bincount(owner, v[column], n))))
        error = share * (p - toxic)
        gradient = np.bincount(column, error[owner], m) + RIDGE * v
        if paired:
            difference = (np.bincount(own_a, v[col_a], len(paired)) - np.bincount(own_b, v[col_b], len(paired))) / len(paired)
            gradient += 2 * TWIN_PENALTY * (np.bincount(col_a, difference[own_a], m) - np.bincount(col_b, difference[own_b], m))
        new_w, new_bias = v - step * gradient, vb - step * error.sum()
        pull = t / (t + 3)
        v, vb = new_w + pull * (new_w - w), new_bias + pull * (new_bias - bias)
        w, bias = new_w, new_bias
    return Model(order, w, float(bias))


def toxicity(text: Column | str, model: Model) -> Column:
    """Score from 0 to 1; null and empty texts are scored like a text without known features."""

    def run(column: pa.Array) -> pa.Array:
        return pa.array(model.scores(column), pa.float64())

    return F.arrow_udf(run, "double")(text)


def in_fold(doc_id: Column | str, folds: int, fold: int) -> Column:
    """Whether crc32 of the id as text falls into a fold."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold, F.lit(False))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted for every row; a fifth of the labels isn't learned from."""
    model = fit(docs, labels.where(~in_fold("doc_id", 5, 0)))
    scored = docs.select("doc_id", in_fold("doc_id", 5, 0).alias("held_out"), toxicity("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` with a score under one half, with their columns."""
    model = fit(docs, labels.where(~in_fold("doc_id", 5, 0)))
    rows = docs.select(F.struct("*").alias("row"))
    return rows.where(toxicity("row.text", model) < 0.5).select("row.*")
