"""Quality classifier: ridge on random Fourier features, with isotonic calibration.

A text is described by a dozen rates of ``text_stats``. Random cosine features of
these approximate a Gaussian kernel, so that a linear fit can follow any smooth
boundary. The normal equations of that fit are sums over the labelled rows: each
task sums its own, groups of tasks are summed next, and only a few small matrices
reach the driver. Ridge scores of other labelled rows, which the fit hasn't seen,
then give the isotonic curve that turns a score into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .scratch import stored
from .text_stats import text_stats
from .toxicity import in_fold

N_FEATURES = 256
WIDTH = 3.0  # of the kernel, in standard deviations
RIDGE = 1e-3
BINS = 400
LOW, HIGH = -0.5, 1.5  # range of ridge scores that the bins cut
SUM_GROUPS = 16


def _ratio(part: str, whole: str) -> Column:
    return F.col(f"stats.{part}") / F.greatest(F.col(f"stats.{whole}"), F.lit(1))


def measures() -> Column:
    """The rates of a text as an array, from its ``stats``."""
    return F.array(
        F.log1p("stats.n_words"), F.log1p("stats.n_lines"), _ratio("word_chars", "n_words"), _ratio("n_symbols", "n_words"),
        _ratio("n_marks", "n_words"), _ratio("n_dup_lines", "n_lines"), _ratio("n_repeat_words", "n_words"), _ratio("n_upper", "n_letters"),
        _ratio("n_digits", "word_chars"), _ratio("n_once", "n_words"), _ratio("n_twins", "n_words"), _ratio("n_letters", "word_chars"),
    )


N_MEASURES = 12


@dataclass
class Model:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray | None = None
    curve: tuple[np.ndarray, np.ndarray] | None = None
    rate: float = 0.5  # of label 1, the score where there is nothing to learn from

    def features(self, x: np.ndarray) -> np.ndarray:
        rng = np.random.default_rng(7)
        directions = rng.normal(size=(N_MEASURES, N_FEATURES)) / WIDTH
        phases = rng.uniform(0, 2 * np.pi, N_FEATURES)
        z = np.clip((x - self.mean) / self.scale, -8, 8)
        return np.hstack([np.cos(z @ directions + phases) * np.sqrt(2 / N_FEATURES), z, np.ones((len(x), 1))])

    def raw(self, x: np.ndarray) -> np.ndarray:
        return self.features(x) @ self.weights

    def scores(self, x: np.ndarray) -> np.ndarray:
        if self.weights is None:
            return np.full(len(x), self.rate)
        raw = self.raw(x)
        return np.clip(raw, 0, 1) if self.curve is None else np.interp(raw, *self.curve)


def _rows(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten(), float).reshape(-1, N_MEASURES)


def _partition_sums(model: Model):
    """One row per task: its part of the normal equations."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram, moment, task = 0.0, 0.0, 0
        for batch in batches:
            if batch.num_rows:
                f = model.features(_rows(batch.column("x")))
                gram, moment = gram + f.T @ f, moment + f.T @ np.asarray(batch.column("quality"), float)
                task = batch.column("task")[0].as_py()
        if np.ndim(gram):
            yield pa.RecordBatch.from_pydict({"task": pa.array([task % SUM_GROUPS], pa.int32()), "gram": [gram.tobytes()], "moment": [moment.tobytes()]})

    return run


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    gram, moment = 0.0, 0.0
    for batch in batches:
        for g, m in zip(batch.column("gram"), batch.column("moment"), strict=True):
            gram, moment = gram + np.frombuffer(g.as_py()), moment + np.frombuffer(m.as_py())
    if np.ndim(gram):
        yield pa.RecordBatch.from_pydict({"gram": [gram.tobytes()], "moment": [moment.tobytes()]})


def isotonic(value: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The rising sequence nearest to ``value`` (weighted squares): pool neighbours that fall."""
    blocks: list[list[float]] = []
    for v, w in zip(value, weight, strict=True):
        blocks.append([v, w, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            v2, w2, n2 = blocks.pop()
            v1, w1, n1 = blocks.pop()
            blocks.append([(v1 * w1 + v2 * w2) / (w1 + w2), w1 + w2, n1 + n2])
    return np.repeat([b[0] for b in blocks], [int(b[2]) for b in blocks])


def raw_scores(model: Model) -> Column:
    def run(column: pa.Array) -> pa.Array:
        return pa.array(model.raw(_rows(column)), pa.float64())

    return F.arrow_udf(run, "double")("x")


def fit(rated: DataFrame, labels: DataFrame) -> Model:
    """Learn from labelled rows; a third of the labels given is kept for the calibration.

    ``rated`` has doc_id and stats. Without both labels the score is the share
    of label 1 (one half without labels).
    """
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    known = stored(rated.select("doc_id", measures().alias("x")).join(known, "doc_id").select("x", "quality", in_fold("doc_id", 4, 3).alias("later")), "quality_rows")
    each = [F.col("x")[i] for i in range(N_MEASURES)]
    row = known.agg(F.count("*"), F.avg("quality"), *map(F.avg, each), *map(F.stddev_pop, each)).first()
    if not row[0]:
        return Model(np.zeros(N_MEASURES), np.ones(N_MEASURES))
    mean, scale = np.array(row[2 : 2 + N_MEASURES]), np.array(row[2 + N_MEASURES :])
    model = Model(mean, np.where(scale > 1e-9, scale, 1.0), rate=row[1])
    if row[1] in (0.0, 1.0):
        return model
    first = known.where("not later").select("x", "quality", F.spark_partition_id().alias("task"))
    sums = first.mapInArrow(_partition_sums(model), "task int, gram binary, moment binary")
    parts = sums.repartition(SUM_GROUPS, "task").mapInArrow(_add_up, "gram binary, moment binary").collect()
    if not parts:
        return model
    moment = sum(np.frombuffer(p.moment) for p in parts)
    gram = sum(np.frombuffer(p.gram) for p in parts).reshape(len(moment), -1)
    model.weights = np.linalg.solve(gram + RIDGE * gram[-1, -1] / N_FEATURES * np.eye(len(moment)), moment)
    place = F.least(F.greatest(F.floor((raw_scores(model) - LOW) / (HIGH - LOW) * BINS), F.lit(0)), F.lit(BINS - 1))
    bins = known.where("later").groupBy(place.alias("bin")).agg(F.avg("quality").alias("rate"), F.count("*").alias("n")).orderBy("bin").collect()
    if len(bins) > 1:
        curve = isotonic(np.array([b.rate for b in bins]), np.array([b.n for b in bins], float))
        model.curve = (LOW + (np.array([b.bin for b in bins]) + 0.5) * (HIGH - LOW) / BINS, curve)
    return model


def quality(model: Model) -> Column:
    """Probability of label 1, from the ``stats`` column."""

    def run(column: pa.Array) -> pa.Array:
        return pa.array(model.scores(_rows(column)), pa.float64())

    return F.arrow_udf(run, "double")(measures())


def score_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """doc_id, held_out, score and predicted for every row; a quarter of the labels isn't learned from.

    Null and empty texts are scored like any text, from rates of zero.
    """
    rated = stored(docs.select("doc_id", text_stats("text").alias("stats")), "text_stats")
    model = fit(rated, labels.where(~in_fold("doc_id", 4, 2)))
    scored = rated.select("doc_id", in_fold("doc_id", 4, 2).alias("held_out"), quality(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
