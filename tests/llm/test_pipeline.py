"""All stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import os

import numpy as np
import pytest

import corpus_pipeline
from seriesloom.llm.scratch import stored

DOCUMENTS = "doc_id bigint, text string, lang string, source string, row string, stats int"  # the last two clash with names used inside
LABELS = "doc_id bigint, quality int, toxic int"
WORDS = [a + b for a in ("ka", "lo", "mi", "nu", "pe", "ri", "so") for b in ("st", "nd", "ra", "le", "tu", "wo")]

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def folder(spark, path, documents, labels) -> str:
    spark.createDataFrame(documents, DOCUMENTS).repartition(4).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, LABELS).write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_every_stage_takes_effect(spark, tmp_path):
    """Clean texts stay, junk, insults (an invented word) and near copies go."""
    rng = np.random.default_rng(4)
    documents, labels = [], []

    def add(text, quality=None, toxic=None):
        documents.append((len(documents), text, "en", "book", "x", 1))
        labels.append((len(labels), quality, toxic))

    for i in range(900):
        insult = ["blorfing"] * 3 if i % 5 == 0 else []
        add(" ".join(rng.permutation([*rng.choice(WORDS, 60), *insult])), 1, int(i % 5 == 0))
    base = documents[1][1].split(" ")
    for i in range(20):
        add(" ".join([*base[:i], "new", *base[i + 1 :]]) if i % 2 else " ".join(base))
    junk = [len(documents) + i for i in range(5)]
    for text in ("short", "", None, "again " * 90, " \n\t"):
        add(text, 0, 0)
    docs = spark.read.parquet(folder(spark, tmp_path, documents, labels) + "/documents.parquet")
    left = [{r.doc_id for r in docs.select("doc_id").collect()}]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, str(tmp_path)), "stage")
        assert docs.columns == [c.split(" ")[0] for c in DOCUMENTS.split(", ")]
        left.append({r.doc_id for r in docs.select("doc_id").collect()})
    insulting, same = {i for i in range(900) if i % 5 == 0}, {1, *range(900, 920)}
    rejected = left[0] - left[1]
    assert set(junk) <= rejected and len(rejected) <= len(junk) + 0.02 * 920
    assert left[1] - left[2] == left[1] & insulting
    assert left[2] - left[3] == (left[2] & same) - {min(left[2] & same)}
    final = corpus_pipeline.encode(spark, docs, str(tmp_path)).collect()
    assert {r.doc_id for r in final} == left[4] and all(r.restored and r.n_tokens == len(r.ids) / 4 for r in final)


def test_no_documents_give_no_tokens(spark, tmp_path):
    found = corpus_pipeline.run(spark, folder(spark, tmp_path, [], []))
    assert found.count() == 0 and "n_tokens" in found.columns
