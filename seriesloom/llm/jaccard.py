"""Similarity join of documents on word shingles, by vertical partitioning.

All shingle hashes have one global order, the order of their values. That order
is cut into fragments, and each fragment is one group that holds the matching
piece of every document's shingle set:

1. *Fragments.* A fragment finds the shingles that two or more documents have.
   The pieces that remain are summed per document. A document of which less
   than the threshold is shared can't have a partner and drops out; most do.
2. *Keys.* For a partner, a document needs one of its first
   ``shared - threshold * size + 1`` shared shingles in common with it.
3. *Hubs.* Large groups of near copies would give all their pairs. So each
   document is first compared only with the fullest document of a few of its
   keys, which links such groups up in one step.
4. *The rest.* Documents that share a key and are still in different components
   are compared if their sizes and their parity bitmaps allow the threshold.
   (The bits in which two bitmaps differ are a lower bound for the number of
   shingles in which the sets differ.) Nothing else is left out.

A pair's intersection is the sum of its partial overlaps in ``PARTS`` ranges of
the order. Exact copies take part once, through their smallest id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import words
from .components import components
from .scratch import stored

FRAGMENT_BYTES = 10 << 20  # text whose shingles make up one fragment
FLUSH_BYTES = 5 << 20
PARTS = 8
FIRST_PARTS = 2  # ranges that are looked at before the others
BITMAP_WORDS = 16
HUB_KEYS = 8

PIECES = pa.schema([("fragment", pa.int32()), ("salt", pa.int64()), ("docs", pa.binary()), ("counts", pa.binary()), ("hashes", pa.binary()), ("common", pa.binary())])
SUMS = pa.schema([("block", pa.int32()), ("docs", pa.binary()), ("own", pa.binary()), ("counts", pa.binary()), ("hashes", pa.binary())])
SETS = "doc_id bigint, size bigint, n_shared bigint, digest bigint, digest2 bigint, parts array<array<bigint>>, bitmap array<bigint>"


def shingles(chunk: words.Chunk, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of a chunk (repeats included) and the text of each.

    A text with fewer than ``width`` words has its whole word sequence as one.
    """
    hashes = chunk.word_hashes(words.lower_case_values())
    found, first = words.window_hashes(chunk, hashes, width)
    text = chunk.text_of_word()
    values, owners = [found], [text[first]]
    for n in range(1, width):
        if (chunk.n_words == n).any():
            found, first = words.window_hashes(chunk, hashes, n)
            whole = chunk.n_words[text[first]] == n
            values.append(words.mix(found[whole] + np.uint64(n)))
            owners.append(text[first[whole]])
    return np.concatenate(values), np.concatenate(owners)


def _runs(values: np.ndarray) -> np.ndarray:
    """Where runs of equal neighbours begin."""
    return np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1]))) if len(values) else np.empty(0, np.int64)


def _per_doc(docs: np.ndarray) -> tuple[bytes, bytes]:
    """Documents and lengths of the runs of a sorted column."""
    at = _runs(docs)
    return docs[at].tobytes(), np.diff(np.append(at, len(docs))).astype(np.int32).tobytes()


def _cut(values: np.ndarray, n_fragments: int) -> np.ndarray:
    return ((values >> np.uint64(32)) * np.uint64(n_fragments) >> np.uint64(32)).astype(np.int32)


def _pieces(values: np.ndarray, docs: np.ndarray, n_fragments: int) -> pa.RecordBatch:
    """The pieces of some documents' shingle sets for each fragment.

    Shingles that several of these documents have are known to be shared: they
    skip the fragment's group (their rows have a salt) and leave one copy there
    in ``common``. So the commonest shingle reaches its fragment once per piece
    and not once per document.
    """
    order = np.lexsort((docs, values))
    values, docs = values[order], docs[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (docs[1:] != docs[:-1])
    values, docs = values[new], docs[new]
    at = _runs(values)
    several = np.repeat(np.diff(np.append(at, len(values))) > 1, np.diff(np.append(at, len(values))))
    common = values[at][several[at]] if len(at) else values
    fragment = _cut(values, n_fragments)
    rows = {name: [] for name in PIECES.names}
    salt = int(words.mix(values[:1] + np.uint64(len(values)))[0] >> np.uint64(2)) + 1 if len(values) else 1
    for shared in (False, True):
        v, d, f = values[several == shared], docs[several == shared], fragment[several == shared]
        order = np.lexsort((d, f))
        v, d, f = v[order], d[order], f[order]
        bounds = np.searchsorted(f, np.arange(n_fragments + 1))
        commons = np.searchsorted(_cut(common, n_fragments), np.arange(n_fragments + 1))
        for k in range(n_fragments):
            own, extra = slice(bounds[k], bounds[k + 1]), slice(commons[k], commons[k + 1])
            if bounds[k] == bounds[k + 1] and (shared or commons[k] == commons[k + 1]):
                continue
            ids, counts = _per_doc(d[own])
            for name, x in zip(rows, (k, salt if shared else 0, ids, counts, v[own].tobytes(), b"" if shared else common[extra].tobytes()), strict=True):
                rows[name].append(x)
    return pa.RecordBatch.from_pydict(rows, schema=PIECES)


def _to_fragments(width: int, n_fragments: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, docs, held = [], [], 0
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for chunk in words.chunks(batch.column("text")):
                found, text = shingles(chunk, width)
                values.append(found)
                docs.append(ids[chunk.first_row + text])
                held += len(chunk.data)
                if held >= FLUSH_BYTES:
                    yield _pieces(np.concatenate(values), np.concatenate(docs), n_fragments)
                    values, docs, held = [], [], 0
        if values:
            yield _pieces(np.concatenate(values), np.concatenate(docs), n_fragments)

    return run


def _column(table: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(x.as_py() for x in table.column(name)), kind)


def _share(n_blocks: int):
    """Keep a fragment's shared shingles, count the others, deal both out by document."""

    def run(table: pa.Table) -> pa.Table:
        words.give_back_memory()
        docs = np.repeat(_column(table, "docs", np.int64), _column(table, "counts", np.int32))
        values = _column(table, "hashes", np.uint64)
        if table.column("salt")[0].as_py():
            shared = np.ones(len(values), bool)
        else:
            common = _column(table, "common", np.uint64)
            order = np.lexsort((docs, values))  # a repeated document counts once
            values, docs = values[order], docs[order]
            new = np.ones(len(values), bool)
            new[1:] = (values[1:] != values[:-1]) | (docs[1:] != docs[:-1])
            values, docs = values[new], docs[new]
            at = _runs(values)
            n = np.diff(np.append(at, len(values)))
            shared = np.repeat((n > 1) | np.isin(values[at], common), n)
        block = (words.mix(docs.view(np.uint64)) % np.uint64(n_blocks)).astype(np.int32)
        order = np.lexsort((docs, block))
        values, docs, shared, block = values[order], docs[order], shared[order], block[order]
        bounds = np.searchsorted(block, np.arange(n_blocks + 1))
        rows = {name: [] for name in SUMS.names}
        for k in np.flatnonzero(np.diff(bounds)):
            part = slice(bounds[k], bounds[k + 1])
            at = _runs(docs[part])
            total = np.diff(np.append(at, len(docs[part])))
            counts = np.add.reduceat(shared[part].astype(np.int32), at)
            for name, x in zip(rows, (int(k), docs[part][at].tobytes(), (total - counts).astype(np.int32).tobytes(), counts.astype(np.int32).tobytes(), values[part][shared[part]].tobytes()), strict=True):
                rows[name].append(x)
        return pa.table(rows, schema=SUMS)

    return run


def _gather(numerator: int, denominator: int):
    """Per document: its size, and its shared shingles if they can reach the threshold."""

    def run(table: pa.Table) -> pa.Table:
        words.give_back_memory()
        docs, counts = _column(table, "docs", np.int64), _column(table, "counts", np.int32)
        ids, place = np.unique(docs, return_inverse=True)
        own = np.bincount(place, _column(table, "own", np.int32), len(ids)).astype(np.int64)
        owner, values = np.repeat(place, counts), _column(table, "hashes", np.uint64)
        order = np.lexsort((values, owner))
        owner, values = owner[order], values[order]
        new = np.ones(len(values), bool)
        new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
        owner, values = owner[new], values[new]
        n_shared = np.bincount(owner, minlength=len(ids))
        size, bounds = own + n_shared, np.append(0, np.cumsum(n_shared))
        parts, bitmaps, digests = [], [], []
        for i in range(len(ids)):
            if denominator * n_shared[i] < numerator * size[i]:
                parts.append(None), bitmaps.append(None), digests.append((None, None))
                continue
            mine = values[bounds[i] : bounds[i + 1]]
            cuts = np.searchsorted(mine, np.arange(1, PARTS, dtype=np.uint64) << np.uint64(64 - PARTS.bit_length() + 1))
            parts.append([x.view(np.int64) for x in np.split(mine, cuts)])
            bits = np.bincount((mine % np.uint64(64 * BITMAP_WORDS)).astype(np.int64), minlength=64 * BITMAP_WORDS) & 1
            bitmaps.append(np.packbits(bits.astype(np.uint8)).view(np.int64))
            whole = n_shared[i] == size[i]  # else no other document has this set
            pair = (np.sum(words.mix(mine)), np.sum(words.mix(mine ^ np.uint64(0x5DEECE66D)))) if whole else (ids[i].view(np.uint64), np.uint64(1))
            digests.append(tuple(int(np.uint64(x).view(np.int64)) for x in pair))
        return pa.table(
            {
                "doc_id": ids, "size": size, "n_shared": n_shared.astype(np.int64),
                "digest": pa.array([x[0] for x in digests], pa.int64()), "digest2": pa.array([x[1] for x in digests], pa.int64()),
                "parts": pa.array(parts, pa.list_(pa.list_(pa.int64()))), "bitmap": pa.array(bitmaps, pa.list_(pa.int64())),
            }
        )

    return run


def shingle_sets(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Per document with words: its set size and, if it can have partners, what it shares."""
    texts = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("bigint"), "text")
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = int(n_bytes // FRAGMENT_BYTES) + 1
    ddl = "fragment int, salt bigint, docs binary, counts binary, hashes binary, common binary"
    pieces = texts.mapInArrow(_to_fragments(width, n), ddl)
    sums = pieces.groupBy("fragment", "salt").applyInArrow(_share(n), "block int, docs binary, own binary, counts binary, hashes binary")
    return sums.groupBy("block").applyInArrow(_gather(percent, 100), SETS)


def _could_link(percent: int) -> Column:
    """What sizes, shared counts and bitmaps of ``x`` and ``y`` allow, without their sets."""
    sizes = F.col("x.size") + F.col("y.size")
    near = (100 + percent) * F.least("x.n_shared", "y.n_shared") >= percent * sizes
    differing = sum((F.bit_count(F.col("x.bitmap")[k].bitwiseXOR(F.col("y.bitmap")[k])) for k in range(BITMAP_WORDS)), F.lit(0))
    unshared = sizes - F.col("x.n_shared") - F.col("y.n_shared")
    alike = (100 + percent) * (differing + unshared) <= (100 - percent) * sizes
    return (percent * F.greatest("x.size", "y.size") <= 100 * F.least("x.size", "y.size")) & near & alike


def _promising(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs that can still reach the threshold after the overlap in the first ranges.

    Bitmaps say little about long documents. A quarter of their shingles settles
    nearly all pairs, and only that quarter is moved.
    """
    start = F.slice("parts", 1, FIRST_PARTS)
    some = sets.select("doc_id", "size", start.alias("start"), (F.col("n_shared") - F.size(F.flatten(start))).alias("left"))
    both = pairs.join(some.alias("x"), F.col("a") == F.col("x.doc_id")).join(some.alias("y"), F.col("b") == F.col("y.doc_id"))
    overlap = sum((F.size(F.array_intersect(F.col("x.start")[k], F.col("y.start")[k])) for k in range(FIRST_PARTS)), F.lit(0))
    most = overlap + F.least("x.left", "y.left")
    return both.where((100 + percent) * most >= percent * (F.col("x.size") + F.col("y.size"))).select("a", "b")


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs that reach the threshold: partial overlaps per range of the order, summed."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    needed = sets.select("doc_id", "size", "parts").join(wanted, "doc_id", "left_semi")
    x, y = needed.alias("x"), needed.alias("y")
    both = pairs.join(x, F.col("a") == F.col("x.doc_id")).join(y, F.col("b") == F.col("y.doc_id"))
    overlap = sum((F.size(F.array_intersect(F.col("x.parts")[k], F.col("y.parts")[k])) for k in range(PARTS)), F.lit(0))
    return both.where((100 + percent) * overlap.cast("bigint") >= percent * (F.col("x.size") + F.col("y.size"))).select("a", "b")


def link_documents(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """(doc_id, n_shingles, component_id): one row per different doc_id with words.

    Two documents are linked when ``100 * intersection >= percent * union`` of
    their sets of ``width``-word shingles (A-Z in lower case). component_id is
    the smallest doc_id reachable by links. Rows that repeat a doc_id count as
    one document with the shingles of all of them; rows without doc_id, text or
    words have no row here.
    """
    sets = stored(shingle_sets(docs, width, percent), "shingles")
    able = sets.where("parts is not null")
    classes = able.groupBy("digest", "digest2", "size").agg(F.min("doc_id").alias("first_id"))
    members = stored(able.select("doc_id", "digest", "digest2", "size").join(classes, ["digest", "digest2", "size"]).select("doc_id", "first_id"), "copies")
    firsts = members.where("doc_id = first_id").select("doc_id")
    needed = F.col("n_shared") - F.ceil(F.col("size") * percent / 100).cast("bigint") + 1
    prefix = able.select("doc_id", "size", "n_shared", F.slice(F.flatten("parts"), F.lit(1), needed.cast("int")).alias("prefix"))
    keys = prefix.join(firsts, "doc_id", "left_semi").select("doc_id", "size", "n_shared", F.posexplode("prefix").alias("nth", "key"))
    keys = stored(keys, "keys")
    hubs = keys.groupBy("key").agg(F.max(F.struct(F.col("n_shared") / F.col("size"), -F.col("doc_id"))).alias("top"), F.count("*").alias("n"))
    to_hub = keys.where(F.col("nth") < HUB_KEYS).join(hubs.where("n > 1").select("key", (-F.col("top.col2")).alias("hub")), "key")
    pairs = to_hub.where("doc_id <> hub").select(F.greatest("doc_id", "hub").alias("a"), F.least("doc_id", "hub").alias("b")).distinct()
    pairs = stored(pairs, "hub_pairs")
    links = stored(_verified(pairs, able, percent), "hub_links")

    labels = components(links)
    placed = keys.join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left").select("key", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    counts = placed.groupBy("key", "component").agg(F.count("*").alias("n"))
    main = counts.groupBy("key").agg(F.max(F.struct("n", "component")).alias("main"), F.count("*").alias("n")).where("n > 1").select("key", F.col("main.component").alias("main"))
    open_keys = placed.join(main, "key").join(able.select("doc_id", "size", "n_shared", "bitmap"), "doc_id")
    open_keys = stored(open_keys, "open_keys")
    x, y = open_keys.where("component <> main").alias("x"), open_keys.alias("y")
    once = (F.col("y.component") == F.col("y.main")) | (F.col("x.doc_id") < F.col("y.doc_id"))
    apart = F.col("x.component") != F.col("y.component")
    rest = x.join(y, (F.col("x.key") == F.col("y.key")) & apart & once & _could_link(percent))
    rest = stored(rest.select(F.greatest("x.doc_id", "y.doc_id").alias("a"), F.least("x.doc_id", "y.doc_id").alias("b")).distinct(), "other_pairs")
    rest = stored(_promising(rest, able, percent), "promising_pairs")
    more = stored(_verified(rest, able, percent), "other_links")
    labels = components(links.union(more)) if more.take(1) else labels

    place = members.join(labels.withColumnRenamed("node", "first_id"), "first_id", "left").select("doc_id", F.coalesce("component", "first_id").alias("component_id"))
    return sets.select("doc_id", F.col("size").alias("n_shingles")).join(place, "doc_id", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))


def document_links(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """``link_documents`` for every row of ``docs``: doc_id, n_shingles, component_id.

    Texts without words have 0 shingles and a component of their own; rows
    without a doc_id have null in the other columns.
    """
    linked = link_documents(docs, width, percent)
    rows = docs.select(F.col("doc_id").cast("bigint")).join(linked, "doc_id", "left")
    known = F.col("doc_id").isNotNull()
    return rows.select("doc_id", F.when(known, F.coalesce("n_shingles", F.lit(0))).alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def without_near_copies(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """The rows of ``docs`` with one document of each component, the one with the smallest doc_id.

    Rows without a doc_id stay, as nothing links them.
    """
    linked = link_documents(docs, width, percent)
    dropped = stored(linked.where("doc_id <> component_id").select(F.col("doc_id").alias("_dropped")), "near_copies")
    return docs.join(dropped, F.col("doc_id") == F.col("_dropped"), "left_anti")
