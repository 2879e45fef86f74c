"""Vectors, conversations and link tables on small made-up rows."""

from __future__ import annotations

import numpy as np

from seriesloom.llm.components import components
from seriesloom.llm.pivot_index import choose_pivots, near_duplicates
from seriesloom.llm.preferences import TURNS_PER_ROW, preference_pairs, preference_segments


def test_pivot_index_finds_the_links_of_brute_force(spark):
    rng = np.random.default_rng(0)
    base = rng.normal(size=(400, 32))
    close = base[:200] + 0.3 * rng.normal(size=(200, 32))
    vectors = np.vstack([base, close, np.repeat(base[:1], 30, axis=0)])
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 32), (902, [float("nan")] + [1.0] * 31), (903, [1.0, 2.0]), (904, [None] + [1.0] * 31)]
    found = {r.vec_id: r for r in near_duplicates(spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(1) - 1
    got = np.array([found[i].n_links for i in range(len(rows))])
    assert (got <= links).all() and got.sum() >= 0.9 * links.sum()
    assert found[600].component_id == 0 and not found[600].kept
    assert all(found[i].n_links == 0 and found[i].component_id == i for i, _ in odd)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 20)] + [(100, x) for x in range(101, 140)] + [(7, 7), (None, 3)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "x bigint, y bigint")).collect()}
    assert found == {i: 1 for i in range(1, 21)} | {i: 100 for i in range(100, 140)}
    assert components(spark.createDataFrame([], "x bigint, y bigint")).count() == 0


def test_preference_pairs_share_their_prompt(spark):
    """Made-up chat turns."""
    schema = "pair_id bigint, turn bigint, role string, text string"
    chosen = [(1, 0, "user", "hi"), (1, 1, "assistant", "good"), (2, 0, "user", "same"), (3, 0, "user", None), (3, 0, "user", None)]
    rejected = [(1, 0, "user", "hi"), (1, 1, "assistant", "bad"), (1, 2, "user", "why"), (2, 0, "user", "same")]
    found = preference_segments(spark.createDataFrame(chosen, schema), spark.createDataFrame(rejected, schema))
    assert {(r.pair_id, r.part, r.turn, r.trained) for r in found.collect()} == {
        (1, "prompt", 0, False), (1, "chosen", 1, True), (1, "rejected", 1, True), (1, "rejected", 2, False), (2, "prompt", 0, False), (3, "chosen", 0, False),
    }
    assert found.count() == 6


def test_preference_pairs_keep_every_text(spark):
    """Made-up chat turns: a repeated turn, turns without a number and rows without a pair."""
    schema = "pair_id bigint, turn bigint, role string, text string"
    both = [(1, 0, "user", "hi"), (1, 0, "user", ""), (1, 0, "user", "hi"), (1, None, "user", "bye"), (2, 0, "user", "so"), (2, None, "user", "end")]
    chosen = [*both, (1, 1, "assistant", "good"), (None, 0, "user", "lost")]
    rejected = [*both, (1, 1, "assistant", "bad"), (2, None, "assistant", "well")]
    found = preference_segments(spark.createDataFrame(chosen, schema), spark.createDataFrame(rejected, schema)).collect()
    assert sorted((str(r.pair_id), r.part, str(r.turn), r.text.split("\n")[1][: -len("<|im_end|>")]) for r in found) == sorted([
        ("1", "prompt", "0", "hi"), ("1", "prompt", "0", ""), ("1", "chosen", "1", "good"), ("1", "rejected", "1", "bad"),
        ("1", "chosen", "None", "bye"), ("1", "rejected", "None", "bye"), ("2", "prompt", "0", "so"),
        ("2", "chosen", "None", "end"), ("2", "rejected", "None", "end"), ("2", "rejected", "None", "well"), ("None", "chosen", "0", "lost"),
    ])


def test_preference_pairs_hold_prompt_and_masked_completions(spark):
    """Made-up chat turns; pair 4 is longer than one row holds."""
    schema = "pair_id bigint, turn bigint, role string, text string"
    start = [(1, 0, "user", "hi"), (1, 1, "assistant", "yes?")]
    long = [(4, i, "assistant", str(i)) for i in range(TURNS_PER_ROW + 1)]
    chosen = [*start, (1, 2, "user", "why"), (1, 3, "assistant", "so é"), (1, None, "user", "bye"), *long]
    rejected = [*start, (1, 2, "user", "why"), (1, 3, "assistant", "no"), (1, 4, "user", "oh"), (1, 5, "assistant", "")]
    found = {(r.pair_id, r.piece, r.prompt == ""): r for r in preference_pairs(spark.createDataFrame(chosen, schema), spark.createDataFrame(rejected, schema)).collect()}
    pair = found[1, 0, False]
    assert pair.prompt == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nyes?<|im_end|>\n<|im_start|>user\nwhy<|im_end|>\n"
    assert pair.chosen == "<|im_start|>assistant\nso é<|im_end|>\n"
    assert [pair.chosen[a:b] for a, b in pair.chosen_trained] == ["so é<|im_end|>\n"]
    assert [pair.rejected[a:b] for a, b in pair.rejected_trained] == ["no<|im_end|>\n", "<|im_end|>\n"]
    assert found[1, None, True].chosen == "<|im_start|>user\nbye<|im_end|>\n" and found[1, None, True].chosen_trained == []
    assert [len(found[4, i, True].chosen_trained) for i in (0, 1)] == [TURNS_PER_ROW, 1] and found[4, 0, True].rejected == ""
    assert len(found) == 4
    nothing = spark.createDataFrame([], schema)
    assert preference_pairs(nothing, nothing).count() == 0


def test_pivot_index_tells_vectors_of_one_direction_apart(spark):
    """Vectors with a mean cosine of about 0.65 get as many pivots as others, and their links are found."""
    rng = np.random.default_rng(4)
    base = rng.normal(size=(1500, 48)) + 1.36 * np.ones(48)
    vectors = np.vstack([base, base[:500] + 0.35 * rng.normal(size=(500, 48))])
    table = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    sample = table.selectExpr("vec_id as key", "0 as key2", "embedding as vector")
    assert len(choose_pivots(sample, 45)) == 45
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(1) - 1
    got = np.array([r.n_links for r in near_duplicates(table).orderBy("vec_id").collect()])
    assert (got <= links).all() and got.sum() >= 0.9 * links.sum() > 0
    assert near_duplicates(table.limit(0)).count() == 0
