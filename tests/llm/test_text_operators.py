"""Text operators against brute force, exact round trips and held-out labels, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from seriesloom.llm import bpe, jaccard, license_scan, mixing, quality_model, quality_rules, token_counts, toxicity, transducer

SCHEMA = "doc_id bigint, text string, lang string, source string, size string"
WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "nu", "pe", "ri") for b in ("st", "nd", "ra", "é", "tu", "wo", "x")]


def passage(rng, n: int) -> str:
    return " ".join(rng.choice(WORDS, n))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: random ones, exact and near copies, and odd ones. ``size`` clashes with columns of the operators."""
    rng = np.random.default_rng(3)
    texts = [passage(rng, int(n)) for n in rng.integers(1, 120, 60)]
    base = passage(rng, 80).split()
    for _ in range(25):
        copy = list(base)
        for i in rng.integers(0, 80, rng.integers(0, 4)):
            copy[i] = str(rng.choice(WORDS))
        texts.append(" ".join(copy))
    texts += [texts[0]] * 5 + ["", None, " \n\t ", "One two\nOne two\n\nthree", "x" * 50_000, "a b c", "A B c", "<|endoftext|> it's 's 　 end", passage(rng, 3000)]
    out = [(i, text, ["en", None][i % 2], ["web", "book", "news", None][i % 4], "x") for i, text in enumerate(texts)]
    return out + [out[1]]  # a repeated row


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


def as_dict(df, *columns):
    return {r[0]: tuple(r)[1:] for r in df.select("doc_id", *columns).collect()}


def test_shingle_links_equal_brute_force(docs, rows):
    sets = {}
    for doc_id, text, *_ in rows:
        w = (text or "").encode().lower().split()
        sets[doc_id] = {tuple(w[i : i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set())
    root = {i: i for i in sets}
    for _ in range(len(sets)):
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[i]] == root[i] for i in root):
            break
    found = jaccard.document_links(docs)
    assert found.count() == len(rows)
    assert as_dict(found, "n_shingles", "component_id") == {i: (len(sets[i]), root[i]) for i in sets}
    kept = {r.doc_id for r in jaccard.without_near_copies(docs).collect()}
    assert kept == {i for i in root if root[i] == i}


def test_counts_of_the_quality_rules(docs, rows, spark):
    labels = spark.createDataFrame([(1, 1)], "doc_id bigint, quality int")
    found = as_dict(quality_rules.judge_documents(docs, labels).select("doc_id", "stats.*", "kept"), "n_words", "word_chars", "n_dup_lines", "n_repeat_words", "kept")
    for doc_id, text, *_ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = Counter(tuple(w[i : i + 8]) for i in range(len(w) - 7))
        again = {j for i in range(len(w) - 7) if windows[tuple(w[i : i + 8])] > 1 for j in range(i, i + 8)}
        failed = len(w) < 20 or 100 * len(again) > 30 * len(w)
        assert found[doc_id] == (len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(again), not failed)


def test_binomial_test_is_exact():
    assert quality_rules.rejects_few(0, 300, 0.01, 0.05)  # 0.99 ** 300 = 0.049
    assert not quality_rules.rejects_few(0, 298, 0.01, 0.05)
    assert not quality_rules.rejects_few(1, 300, 0.01, 0.05)


def test_certified_cutoffs_spare_good_documents(spark):
    rng = np.random.default_rng(5)
    clean = [(i, passage(rng, 60), "en") for i in range(3000)]
    junk = [(3000 + i, " ".join(f"{w}###" for w in passage(rng, 60).split()), "en") for i in range(50)]
    docs = spark.createDataFrame(clean + junk, "doc_id bigint, text string, lang string")
    labels = spark.createDataFrame([(i, int(i < 3000)) for i in range(3050)], "doc_id bigint, quality int")
    kept = {r.doc_id for r in quality_rules.keep_good(docs, labels, allowed=0.05).collect()}
    assert not kept & set(range(3000, 3050))
    assert len(kept) >= 0.95 * 3000


def test_a_language_with_few_labels_has_cutoffs(spark):
    """Made-up texts: 400 labelled good ones in each of two languages."""
    rng = np.random.default_rng(6)
    clean = [(i, passage(rng, 60), ["en", "fr"][i % 2]) for i in range(800)]
    junk = [(800 + i, " ".join(f"{w}###" for w in passage(rng, 60).split()), ["en", "fr"][i % 2]) for i in range(40)]
    docs = spark.createDataFrame(clean + junk, "doc_id bigint, text string, lang string")
    labels = spark.createDataFrame([(i, int(i < 800)) for i in range(840)], "doc_id bigint, quality int")
    kept = {r.doc_id for r in quality_rules.keep_good(docs, labels).collect()}
    assert not kept & set(range(800, 840))
    assert len(kept) >= 0.98 * 800


def test_mix_reaches_its_targets(docs, rows, spark):
    report = mixing.mix_report(docs.dropDuplicates(["doc_id"])).collect()
    total = sum(r.size for r in report)
    assert all(r.taken in (0, r.size, 2 * r.size) for r in report)
    targets = {r.source_size: r.target for r in report}
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    assert abs(sum(r.taken for r in report) - 1.5 * total) <= 2 * max(r.size for r in report)
    again = mixing.mix_report(docs.dropDuplicates(["doc_id"]).repartition(2)).collect()
    assert sorted(map(str, again)) == sorted(map(str, report))
    assert mixing.mixed_documents(docs).columns == docs.columns


def test_bpe_equals_the_tokenizers_library(docs, rows):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    other = tokenizers.Tokenizer.from_file(path)
    found = as_dict(bpe.encode_report(docs, path), "n_tokens", "ids_sha256", "decoded_sha256")
    for doc_id, text, *_ in rows:
        ids = other.encode(text or "", add_special_tokens=False).ids
        digest = hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert found[doc_id] == (len(ids), digest, hashlib.sha256((text or "").encode()).hexdigest())


def test_encoded_texts_leave_in_stretches(spark):
    """A large batch never waits as a whole in the memory of one process."""
    texts = [f"text {i} " + "über alles 漢字 " * 200 for i in range(1500)]
    encoder = bpe.encoder_for(spark.createDataFrame([(texts[0],)], "text string"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    batch = pa.RecordBatch.from_pydict({"text": texts})
    parts = list(encoder.encode_batches(iter([batch])))
    assert max(part["text"].nbytes for part in parts) <= 2 * bpe.STRETCH < batch.nbytes
    assert [text for part in parts for text in part["decoded"].to_pylist()] == texts
    assert [text for part in parts for text in part["text"].to_pylist()] == texts


def test_word_counts_add_up_over_all_texts(spark):
    texts = [(i, f"so rare {'y' * 3000}") for i in range(12)]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string").repartition(12, "doc_id")
    parts = spark.createDataFrame([(0, "once")], "doc_id bigint, text string")
    for i in range(6):
        parts = parts.union(docs.where(f"doc_id % 6 = {i}").coalesce(1))
    assert bpe.frequent_words(parts) == [b" rare", b"so"]


def test_transducer_gives_each_word_its_place():
    words = sorted({w.encode() for w in WORDS})
    table, classes = transducer.compile_words(words)
    asked = [*words, b"ka", b"zzz", b"kastx"]
    data, ends = np.frombuffer(b"".join(asked), np.uint8), np.cumsum([len(w) for w in asked])
    found = transducer.look_up(table, classes, data, ends - [len(w) for w in asked], ends)
    assert found.tolist() == [*range(len(words)), -1, -1, -1]
    assert len(table) < sum(map(len, words)) / 2  # endings are shared


def test_token_counts_equal_the_unigram_model():
    """Made-up texts with unknown characters, runs of spaces, line breaks and repeated words."""
    tokenizers = pytest.importorskip("tokenizers")
    rng = np.random.default_rng(1)
    pieces = {w[i:j]: -float(rng.integers(1, 9)) for w in (f"▁{x}" for x in WORDS) for i in range(len(w)) for j in range(i + 1, len(w) + 1)}
    pieces |= {"▁▁": -2.0, "\n": -3.0, "a\nk": -1.0}
    pieces = {p: s for p, s in pieces.items() if p != "x"}  # x is an unknown character
    spelled = [(f"<0x{i:02X}>", 0.0) for i in range(256)]
    other = tokenizers.Tokenizer(tokenizers.models.Unigram([("<unk>", 0.0), *spelled, *pieces.items()], unk_id=0, byte_fallback=True))
    texts = ["", " ", "   ", "x", "€ 𝄞x ka", "ka ", " ka", "ka   ka  ", "\n\nkara\nkax\t", "ka▁ka", "x" * 3000]
    for _ in range(300):
        parts = [str(rng.choice([*WORDS, "é", "ü", "€", "𝄞", "x"])) + str(rng.choice([" ", " ", "  ", "\n", "     ", ""])) for _ in range(rng.integers(1, 12))]
        texts.append("".join(parts))
    found = token_counts.Counting(pieces).counts(pa.array([None, *texts]))
    assert found.tolist() == [0] + [len(other.encode("▁" + text.replace(" ", "▁")).ids) if text else 0 for text in texts]


def test_license_phrases_and_changed_notices(spark):
    changed = "Permission is hereby granted, free of any charge, to any person obtaining a copy of this software and its associated documentation files"
    texts = ["the MIT License and the mit-license", "gnu general license public", changed, "", None, "GNU General Public License, CC BY"]
    found = license_scan.license_report(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    assert as_dict(found, "n_base", "first_word", "last_word", "base_labels", "labels") == {
        0: (2, 1, 5, "mit", "mit"), 1: (0, None, None, "", ""), 2: (0, None, None, "", "mit"),
        3: (0, None, None, "", ""), 4: (0, None, None, "", ""), 5: (2, 0, 4, "cc-by,gpl", "cc-by,gpl"),
    }


def test_license_notices_are_verified(spark):
    """Made-up texts: the notice changed a little, torn apart, backwards, cut, and twice in a long text."""
    notice = "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files".split()
    pairs = list(zip(notice, notice[1:]))
    changed = [w for w in notice if w != "hereby"] + ["more"]
    texts = {
        "mit": [" ".join(notice), " ".join(changed), "ka lo " * 500 + " ".join(notice) + " mi nu" * 500 + " ".join(changed)],
        "": [" filler ".join(f"{a} {b}" for a, b in pairs), " ".join(f"{a} {b}" for a, b in reversed(pairs)), " ".join(notice[:12]), "of this " * 3000],
    }
    rows = [(i, text, labels) for i, (text, labels) in enumerate((t, k) for k, v in texts.items() for t in v)]
    found = {r.doc_id: r for r in license_scan.license_report(spark.createDataFrame(rows, "doc_id bigint, text string, score string")).collect()}
    assert {i: found[i].labels for i, _, _ in rows} == {i: labels for i, _, labels in rows}
    assert found[0].score == 1.0 and all(found[i].score < license_scan.COVERED for i, _, labels in rows if not labels)


def test_license_phrases_equal_brute_force(spark):
    """Random rows of the phrases' own words, in mixed case and with marks between them."""
    rng = np.random.default_rng(6)
    some = sorted({w for phrase, _ in license_scan.PHRASES for w in phrase.split()}) + ["é", "MIT License", "cc-BY", "GNU general public license"]
    rows = [(i, "".join(str(rng.choice(some)) + str(rng.choice([" ", ", ", "\n", "-"])) for _ in range(rng.integers(0, 60)))) for i in range(300)]
    expected = {}
    for i, text in rows:
        found = re.findall(license_scan.WORD, text.lower())
        at = [(k, label) for phrase, label in license_scan.PHRASES for k in range(len(found)) if found[k : k + len(phrase.split())] == phrase.split()]
        starts = [k for k, _ in at]
        expected[i] = (len(found), len(at), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in at})))
    report = license_scan.license_report(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert as_dict(report, "n_words", "n_base", "first_word", "last_word", "base_labels") == expected


def test_toxicity_learns_insults_and_not_groups(spark):
    """Made-up labels: an invented insult makes a text toxic; toxic texts also name a group more often."""
    rng = np.random.default_rng(8)
    rows = []
    for i in range(1200):
        toxic = i % 4 == 0
        words = [passage(rng, 30), "blorfing" if toxic else "", "muslims" if rng.random() < (0.6 if toxic else 0.1) else ""]
        rows.append((i, " ".join(words), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    found = toxicity.score_documents(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    held = [r for r in found.join(table, "doc_id").where("held_out").collect()]
    assert np.mean([r.predicted == r.toxic for r in held]) > 0.97
    model = toxicity.fit(table, table)
    neutral = spark.createDataFrame([("muslims " + passage(rng, 20),)], "text string")
    assert neutral.select(toxicity.toxicity("text", model)).first()[0] < 0.5


def test_quality_model_on_held_out_labels(spark):
    """Made-up labels: texts of one repeated word are bad."""
    rng = np.random.default_rng(9)
    rows = [(i, " ".join([str(rng.choice(WORDS))] * 40) if i % 5 == 0 else passage(rng, 40), int(i % 5 > 0)) for i in range(1000)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    found = quality_model.score_documents(table.select("doc_id", "text"), table.select("doc_id", "quality"))
    held = found.join(table, "doc_id").where("held_out").collect()
    assert np.mean([r.predicted == r.quality for r in held]) > 0.97
    assert quality_model.isotonic(np.array([1.0, 3.0, 2.0]), np.ones(3)).tolist() == [1.0, 2.5, 2.5]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    for result in (
        jaccard.document_links(docs), quality_rules.judge_documents(docs, labels), mixing.mix_report(docs), bpe.encode_report(docs, path),
        license_scan.license_report(docs), toxicity.score_documents(docs, labels), quality_model.score_documents(docs, labels),
    ):
        assert result.count() == 0
