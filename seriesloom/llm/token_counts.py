"""Token counts under a unigram vocabulary, without making the tokens.

An Aho-Corasick automaton lists every vocabulary piece in a word; dynamic
programming over the ends of the pieces carries the best score and the number of
pieces that reach it. The rules are those of SentencePiece's unigram model: of
equal scores the longest last piece wins, and a character without a piece of its
own costs 10 more than the worst piece and is written as its UTF-8 bytes.

White space can only begin a piece, so the best split of a text is the best split
of each word with the spaces before it, and each different word of a chunk is split once.
"""

from __future__ import annotations

import math
import re

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import words

SPACE = "▁"  # stands for a space in the vocabulary
IS_BLANK = np.zeros(256, bool)
IS_BLANK[0x20] = True
UNKNOWN_COST = 10.0
CACHE_SIZE = 200_000
CHUNK_BYTES = 1 << 21


def read_pieces(model_path: str) -> dict[str, float]:
    """Pieces of a SentencePiece model file with their scores, without control and byte pieces."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    ids = (i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))
    return {model.id_to_piece(i): model.get_score(i) for i in ids}


class Counting:
    """Counts pieces; sent to the tasks as a word list, the automaton is built there."""

    def __init__(self, pieces: dict[str, float]):
        crossing = [p for p in pieces if re.search(f"[^{SPACE}]{SPACE}", p)]
        if crossing:
            raise ValueError(f"pieces that go on after a space aren't supported: {crossing[:3]}")
        self.pieces, self._built = pieces, None
        self.letters = {p for p in pieces if len(p) == 1}

    def __getstate__(self):
        return self.__dict__ | {"_built": None}

    def _automaton(self) -> tuple[ahocorasick.Automaton, float, dict[str, int]]:
        if self._built is None:
            automaton = ahocorasick.Automaton()
            for piece, score in self.pieces.items():
                automaton.add_word(piece, (len(piece), score))
            automaton.make_automaton()
            self._built = automaton, min(self.pieces.values(), default=0.0) - UNKNOWN_COST, {}
        return self._built

    def word(self, text: str) -> int:
        """Pieces in the best split of one word."""
        automaton, unknown, _ = self._automaton()
        if self.letters.issuperset(text):  # every end has a match, and matches come by end, the longest first
            best, count = [0.0] + [-math.inf] * len(text), [0] * (len(text) + 1)
            for last, (length, score) in automaton.iter(text):
                before = last + 1 - length
                total = best[before] + score
                if total > best[last + 1]:
                    best[last + 1], count[last + 1] = total, count[before] + 1
            return count[-1]
        return self._with_unknown(text, automaton, unknown)

    def _with_unknown(self, text: str, automaton: ahocorasick.Automaton, unknown: float) -> int:
        matches: list[list] = [[] for _ in text]
        for last, match in automaton.iter(text) if self.pieces else ():
            matches[last].append(match)
        best = [(0.0, 0)]
        for end, found in enumerate(matches, 1):
            top = None
            for length, score in sorted(found, reverse=True):  # the longest first: it wins ties
                before = best[end - length]
                if top is None or before[0] + score > top[0]:
                    top = before[0] + score, before[1] + 1
            if all(length > 1 for length, _ in found):
                before = best[end - 1]
                if top is None or before[0] + unknown > top[0]:
                    top = before[0] + unknown, before[1] + len(text[end - 1].encode())
            best.append(top)
        return best[-1][1]

    def _of(self, word: str) -> int:
        cache = self._automaton()[2]
        pieces = cache.get(word)
        if pieces is None:
            if len(cache) >= CACHE_SIZE:
                cache.clear()
            pieces = cache[word] = self.word(word)
        return pieces

    def _chunk(self, chunk: words.Chunk) -> np.ndarray:
        """Pieces of each text: different words are split once, found by the hashes of their bytes."""
        text = chunk.text_of_word()
        first = np.ones(len(text), bool)
        first[1:] = text[1:] != text[:-1]
        begins = np.where(first, chunk.bounds[text], np.concatenate(([0], chunk.ends))[: len(text)])
        hashes = words.Spans(words.BYTE_VALUES[chunk.data]).hashes(begins, chunk.ends)
        _, example, which = np.unique(np.where(first, ~hashes, hashes), return_index=True, return_inverse=True)
        data = chunk.data.tobytes()
        spelled = (data[begins[i] : chunk.ends[i]].decode().replace(" ", SPACE) for i in example)
        pieces = np.array([self._of(SPACE * bool(first[i]) + word) for i, word in zip(example, spelled, strict=True)], np.int64)
        counts = np.bincount(text, pieces[which], chunk.n_texts).astype(np.int64) if len(text) else np.zeros(chunk.n_texts, np.int64)
        # Spaces after the last word, or a text of spaces alone.
        filled = chunk.n_words > 0
        last = chunk.bounds[:-1].copy()
        last[filled] = chunk.ends[chunk.first_word[1:][filled] - 1]
        spaces = chunk.bounds[1:] - last
        for i in np.flatnonzero(spaces):
            counts[i] += self._of(SPACE * int(spaces[i] + (not filled[i])))
        return counts

    def counts(self, column: pa.Array) -> np.ndarray:
        """Pieces of each text with the usual space before it; 0 for null and empty texts."""
        column = pc.replace_substring(column.fill_null(""), SPACE, " ")  # both stand for a space
        found = [self._chunk(chunk) for chunk in words.chunks(column, IS_BLANK, CHUNK_BYTES)]
        return np.concatenate(found) if found else np.zeros(0, np.int64)


def token_count(text: Column | str, pieces: dict[str, float]) -> Column:
    counting = Counting(pieces)

    def run(column: pa.Array) -> pa.Array:
        return pa.array(counting.counts(column), pa.int64())

    return F.arrow_udf(run, "bigint")(text)


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """doc_id and n_tokens for every row of ``docs``."""
    return docs.select("doc_id", token_count("text", read_pieces(model_path)).alias("n_tokens"))
