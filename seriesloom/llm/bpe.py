"""Byte-level BPE encoding and decoding with a compiled word list.

Most words of a corpus are few different ones. Their token ids are worked out
once and compiled into a minimal acyclic transducer (``transducer``), a file
that Spark hands to every executor and that its processes map into memory. A
text is cut into words as the tokenizer's split pattern does, the different words
of a stretch of text are looked up together, and those that the list lacks are
merged pair by pair, all at once. Ids never depend on what is in the list.

Ids are packed: 4 bytes each, little endian, as training loaders read them.
"""

from __future__ import annotations

import heapq
import json
import os
import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..session import new_token
from . import transducer, words
from .scratch import stored

# The tokenizer's own split into words; white space as Unicode defines it.
SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
SPACE, LETTER, NUMBER, OTHER = range(4)
WIDEST = 64  # bytes of a word that is merged together with others
NO_MERGE = np.int64(1) << 60
LEXICON_SIZE = 30_000
STRETCH = 1 << 20  # bytes of text whose words are handled together
LEVELS = 16  # steps of the histogram of word counts, for each doubling
COUNT_LEAST = 4  # occurrences in all texts that make a word worth a place in the list
LONGEST = 500  # bytes of a listed word; compiling the list takes a nested call for each


def _byte_characters() -> dict[str, int]:
    """The character that stands for each byte in vocabulary files: itself if printable, else from 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Tokens and merges of a byte-level BPE tokenizer file."""

    def __init__(self, text: str):
        spec, of = json.loads(text), _byte_characters()
        ids = {token: i for token, i in spec["model"]["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens: dict[int, bytes] = {i: bytes(of[c] for c in token) for token, i in ids.items()}
        self.tokens |= {i: text.encode() for text, i in self.special.items()}
        self.byte_ids = [0] * 256
        for c, b in of.items():
            self.byte_ids[b] = ids[c]
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            self.merges.setdefault((ids[a], ids[b]), (rank, ids[a + b]))

        # Merges by pair, as rank and new id in one number, for whole arrays of pairs.
        pairs = sorted((a << 20 | b, rank << 20 | new) for (a, b), (rank, new) in self.merges.items()) or [(-1, 0)]
        self.pairs, self.results = (np.array(x, np.int64) for x in zip(*pairs))
        first = np.array(self.byte_ids, np.int64)
        self.byte_results = self._results(np.repeat(first, 256), np.tile(first, 256)).reshape(256, 256)

    def merge(self, word: bytes) -> tuple[int, ...]:
        """Token ids of one word: join the pair of lowest rank, leftmost first, until none is left."""
        ids: list[int | None] = [self.byte_ids[b] for b in word]
        following, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        queue: list[tuple[int, int, int, int]] = []  # rank, place, and the two ids as they were

        def offer(i: int) -> None:
            if i >= 0 and following[i] < len(ids) and (found := self.merges.get((ids[i], ids[following[i]]))):
                heapq.heappush(queue, (found[0], i, ids[i], ids[following[i]]))

        for i in range(len(ids)):
            offer(i)
        while queue:
            _, i, left, right = heapq.heappop(queue)
            j = following[i]
            if ids[i] != left or j >= len(ids) or ids[j] != right:
                continue  # one of the two has been merged since
            ids[i], ids[j] = self.merges[left, right][1], None
            following[i] = following[j]
            if following[i] < len(ids):
                before[following[i]] = i
            offer(i)
            offer(before[i])
        return tuple(x for x in ids if x is not None)

    def _results(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 20 | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where((self.pairs[at] == key) & (right >= 0), self.results[at], NO_MERGE)

    def merge_all(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``merge`` for many words: ids of all, one after the other, and how many each has."""
        length = ends - starts
        count, found = np.zeros(len(starts), np.int64), []
        for width in range(1, WIDEST + 1):
            rows = np.flatnonzero(length == width)
            if not len(rows):
                continue
            own = data[starts[rows, None] + np.arange(width)]
            ids = np.array(self.byte_ids, np.int64)[own]
            results = np.full((len(rows), width), NO_MERGE)  # of each id with the next one
            results[:, :-1] = self.byte_results[own[:, :-1], own[:, 1:]]
            while len(rows):
                best = results.argmin(1)
                line = np.arange(len(rows))
                result = results[line, best]
                done = result == NO_MERGE
                if done.any():
                    count[rows[done]] = ids.shape[1]
                    found.append((rows[done], ids[done].ravel()))
                    rows, ids, results, best, result = (x[~done] for x in (rows, ids, results, best, result))
                    line = line[: len(rows)]
                if not len(rows):
                    break
                # Every word left has one id less after this merge.
                ids[line, best] = result & 0xFFFFF
                stay = np.ones(ids.shape, bool)
                stay[line, best + 1] = False
                ids, results = ids[stay].reshape(len(rows), -1), results[stay].reshape(len(rows), -1)
                following = np.where(best + 1 < ids.shape[1], ids[line, np.minimum(best + 1, ids.shape[1] - 1)], -1)
                results[line, best] = self._results(ids[line, best], following)
                some = np.flatnonzero(best)
                results[some, best[some] - 1] = self._results(ids[some, best[some] - 1], ids[some, best[some]])
        for i in np.flatnonzero(length > WIDEST):
            ids = self.merge(data[starts[i] : ends[i]].tobytes())
            count[i] = len(ids)
            found.append((np.array([i]), np.array(ids)))
        bounds, out = np.concatenate(([0], np.cumsum(count))), np.empty(count.sum(), np.uint32)
        for rows, ids in found:
            out[_spread(bounds[rows], count[rows])] = ids
        return out, count


def _spread(starts: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Positions starts[i], starts[i] + 1, ... (count[i] of them) for all i."""
    first = np.cumsum(count) - count
    return np.arange(count.sum()) + np.repeat(starts - first, count)


def _classes() -> np.ndarray:
    """The class of every code point in the split pattern."""
    out = np.full(0x110000, OTHER, np.uint8)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for kind, members in ((SPACE, r"\p{White_Space}+"), (LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+")):
        found = "".join(regex.findall(members, every))
        out[np.frombuffer(found.encode("utf-32-le"), np.uint32)] = kind
    return out


def split_words(points: np.ndarray, bounds: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """First code point of each word, for texts ``points[bounds[i]:bounds[i + 1]]``; same words as ``SPLIT``."""
    n = len(points)
    kind = classes[points]
    begins = np.zeros(n + 3, bool)  # a few more, so that looking ahead stays inside
    edge = begins.copy()
    edge[bounds] = True
    begins[:n] = edge[:n]
    begins[1:n] |= kind[1:] != kind[:-1]
    # The last of several white space characters before a word stands alone, or goes with it if it is a space.
    after = np.flatnonzero((kind[1:] != SPACE) & (kind[:-1] == SPACE) & ~edge[1:n]) + 1
    begins[after - 1] = True
    begins[after[points[after - 1] == 0x20]] = False
    # 's and its like: an apostrophe that begins a word, with the letters after it.
    quote = np.flatnonzero((points == 0x27) & begins[:n])
    padded = np.concatenate((points, np.zeros(3, points.dtype)))
    one, two = padded[quote + 1], padded[quote + 2]
    inside = ~edge[quote + 1]
    short = inside & np.isin(one, [ord(c) for c in "stmd"])
    long = inside & ~edge[quote + 2] & np.any([(one == ord(a)) & (two == ord(b)) for a, b in ("re", "ve", "ll")], axis=0)
    for which, length in ((short, 1), (long, 2)):
        begins[quote[which] + 1] = False
        begins[quote[which] + 1 + length] = True
    return np.flatnonzero(begins[:n])


def _frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Letter runs with the space before them, and how often they occur, per stretch of text."""
    for batch in batches:
        for chunk in words.chunks(batch.column("text"), ~words.IS_LETTER, STRETCH):
            starts = chunk.starts - ((chunk.starts > 0) & (chunk.data[chunk.starts - 1] == 0x20))
            hashes = words.Spans(words.BYTE_VALUES[chunk.data]).hashes(starts, chunk.ends)
            _, first, count = np.unique(hashes, return_index=True, return_counts=True)
            listed = np.flatnonzero(chunk.ends[first] - starts[first] <= LONGEST)
            raw = chunk.data.tobytes()
            yield pa.RecordBatch.from_pydict(
                {"word": pa.array([raw[starts[first[i]] : chunk.ends[first[i]]] for i in listed], pa.binary()), "n": pa.array(count[listed], pa.int64())}
            )


def frequent_words(docs: DataFrame, size: int = LEXICON_SIZE) -> list[bytes]:
    """About ``size`` of the commonest words of all texts, sorted, without those that hardly occur again.

    A histogram of the counts shows how common a word must be. Only words beyond
    that go to the driver, and of those just at the limit a part by hash, so
    neither more texts nor more tasks send it more.
    """
    counts = docs.select("text").mapInArrow(_frequent, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    level, place = F.floor(F.log2("n") * LEVELS), F.pmod(F.xxhash64("word"), F.lit(1 << 20))
    listed = stored(counts.where(F.col("n") >= COUNT_LEAST).select("word", level.alias("level"), place.alias("place")), "word_counts")
    left, chosen = size, F.lit(True)
    for limit, n in sorted(listed.groupBy("level").count().collect(), reverse=True):
        if n > left:
            chosen = (F.col("level") > limit) | ((F.col("level") == limit) & (F.col("place") < (left << 20) // n))
            break
        left -= n
    return sorted(bytes(r.word) for r in listed.where(chosen).select("word").collect())


class Encoder:
    """Encodes texts and decodes them again; made on the driver, sent to the tasks."""

    def __init__(self, spark: SparkSession, tokenizer: str, lexicon: list[bytes]):
        self.vocabulary = Vocabulary(tokenizer)
        whole = [w for w in lexicon if self._is_word(w)]
        table, self.classes = transducer.compile_words(whole)
        ids = [self.vocabulary.merge(w) for w in whole]
        self.ids = np.array([i for x in ids for i in x], np.uint32)
        self.bounds = np.cumsum([0, *map(len, ids)])
        tokens = [self.vocabulary.tokens.get(i, b"") for i in range(max(self.vocabulary.tokens) + 1)]
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.token_bounds = np.cumsum([0, *map(len, tokens)])
        self.file = f"lexicon-{new_token()}.npy"
        folder = tempfile.mkdtemp(prefix="lexicon-")  # read by addFile only, which serves it to the executors
        np.save(os.path.join(folder, self.file), table)
        spark.sparkContext.addFile(os.path.join(folder, self.file))
        self._state: tuple | None = None

    @staticmethod
    def _is_word(word: bytes) -> bool:
        try:
            return SPLIT.fullmatch(word.decode()) is not None and len(SPLIT.findall(word.decode())) == 1
        except UnicodeDecodeError:
            return False

    def __getstate__(self):
        return self.__dict__ | {"_state": None}

    def _opened(self) -> tuple[np.ndarray, np.ndarray]:
        if self._state is None:
            self._state = np.load(SparkFiles.get(self.file), mmap_mode="r"), _classes()
        return self._state

    def _cut(self, text: str) -> list[tuple[str, int | None]]:
        """Parts of a text between special tokens, and the special tokens."""
        special = self.vocabulary.special
        pattern = "(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")"
        return [(part, special.get(part)) for part in regex.split(pattern, text) if part]

    def _encode_chunk(self, chunk: words.Chunk) -> list[bytes]:
        raw = chunk.data.tobytes()
        if any(s.encode() in raw for s in self.vocabulary.special):
            return [self._encode_parts(raw[a:b].decode()) for a, b in zip(chunk.bounds, chunk.bounds[1:])]
        return self._encode_plain(chunk.data, chunk.bounds)

    def _encode_parts(self, text: str) -> bytes:
        out = []
        for part, special in self._cut(text):
            data = np.frombuffer(part.encode(), np.uint8)
            out += [np.array([special], "<u4").tobytes()] if special is not None else self._encode_plain(data, np.array([0, len(data)]))
        return b"".join(out)

    def _encode_plain(self, data: np.ndarray, bounds: np.ndarray) -> list[bytes]:
        table, classes = self._opened()
        if not len(data):
            return [b""] * (len(bounds) - 1)
        characters = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data)).astype(np.int32 if len(data) < 1 << 31 else np.int64)
        points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        starts = characters[split_words(points, np.searchsorted(characters, bounds), classes)].astype(np.int64)
        del points, characters
        ends = np.append(starts[1:], len(data))
        hashes = words.Spans(words.BYTE_VALUES[data]).hashes(starts, ends)
        _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        begin, end = starts[first], ends[first]
        place = transducer.look_up(table, self.classes, data, begin, end)
        known = place >= 0
        merged, n_merged = self.vocabulary.merge_all(data, begin[~known], end[~known])
        pool = np.concatenate((self.ids, merged))
        at, count = np.empty(len(first), np.int64), np.empty(len(first), np.int64)
        at[known], count[known] = self.bounds[place[known]], self.bounds[place[known] + 1] - self.bounds[place[known]]
        at[~known], count[~known] = len(self.ids) + np.cumsum(n_merged) - n_merged, n_merged
        ids = pool[_spread(at[which], count[which])].astype("<u4")
        until = np.concatenate(([0], np.cumsum(count[which])))[np.searchsorted(starts, bounds)]
        return [ids[a:b].tobytes() for a, b in zip(until, until[1:])]

    def _decode_all(self, ids: list[bytes]) -> list[str]:
        packed = np.frombuffer(b"".join(ids), "<u4").astype(np.int64)
        size = self.token_bounds[packed + 1] - self.token_bounds[packed]
        raw = self.token_bytes[_spread(self.token_bounds[packed], size)].tobytes()
        texts = np.cumsum([0, *(len(x) // 4 for x in ids)])
        bounds = np.concatenate(([0], np.cumsum(size)))[texts].tolist()
        return [raw[a:b].decode("utf-8", "replace") for a, b in zip(bounds, bounds[1:])]

    def encode_batches(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add ``ids`` and ``decoded``; each stretch of ``text`` leaves as soon as it is done."""
        for batch in batches:
            for chunk in words.chunks(batch.column("text"), chunk_bytes=STRETCH):
                ids = self._encode_chunk(chunk)
                part = batch.slice(chunk.first_row, chunk.n_texts)
                added = [pa.array(ids, pa.binary()), pa.array(self._decode_all(ids), pa.string())]
                yield pa.RecordBatch.from_arrays([*part.columns, *added], names=[*part.schema.names, "ids", "decoded"])

    def encode(self, docs: DataFrame) -> DataFrame:
        """``docs`` with the packed token ids of each ``text``, and ``decoded``, the text that they stand for.

        A null is encoded as an empty text. Special tokens are decoded too;
        bytes that aren't UTF-8 become U+FFFD.
        """
        added = StructType.fromDDL("ids binary, decoded string").fields
        return docs.mapInArrow(self.encode_batches, StructType([*docs.schema.fields, *added]))


def encoder_for(docs: DataFrame, tokenizer_path: str) -> Encoder:
    """An encoder for the tokenizer file, with a word list of ``docs``."""
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = file.read()
    return Encoder(docs.sparkSession, tokenizer, frequent_words(docs))


def encode_report(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """doc_id, number of tokens and digests of the ids and of the text decoded from them."""
    encoder = encoder_for(docs, tokenizer_path)
    return encoder.encode(docs.select("doc_id", "text")).select(
        "doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
