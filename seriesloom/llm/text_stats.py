"""Counts that describe a whole text, as one struct column.

``text_stats(text)`` is a column expression: rows keep their other columns, and
only the text goes to Python, one Arrow batch at a time. Texts without words
and nulls have zero everywhere.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from . import words

REPEAT_WINDOW = 8
SYMBOLS = b"[#*$%&|<>]"[1:-1]

COUNTS = [
    "n_words",
    "word_chars",  # code points in words
    "n_symbols",
    "n_lines",  # lines with a word
    "n_dup_lines",  # of these, equal to an earlier one
    "n_repeat_words",  # in windows of 8 words found twice or more
    "n_upper",
    "n_letters",
    "n_digits",
    "n_marks",  # other printable ASCII characters
    "n_once",  # different words
    "n_twins",  # words equal to the word before
]
STATS_DDL = "struct<" + ",".join(f"{name}:bigint" for name in COUNTS) + ">"


def _table(members) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(members)] = True
    return out


_CHARS = ~words.IS_SPACE & ~_table(range(0x80, 0xC0))
_BYTES = {
    "word_chars": _CHARS,
    "n_symbols": _table(SYMBOLS),
    "n_upper": _table(range(0x41, 0x5B)),
    "n_letters": words.IS_LETTER & _CHARS,
    "n_digits": _table(range(0x30, 0x3A)),
    "n_marks": _table(x for x in range(0x21, 0x7F) if not chr(x).isalnum()),
}


def _in_text(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Hashes that are equal only inside one text."""
    return words.mix(hashes ^ words.mix(text.astype(np.uint64)))


def _line_counts(chunk: words.Chunk, spans: words.Spans) -> tuple[np.ndarray, np.ndarray]:
    breaks = np.flatnonzero(chunk.data == 0x0A)
    starts = np.unique(np.concatenate((chunk.bounds[:-1], breaks + 1)))
    ends = np.minimum(np.append(starts[1:], len(chunk.data)), len(chunk.data))
    ends = np.where((ends > starts) & (chunk.data[np.maximum(ends, 1) - 1] == 0x0A), ends - 1, ends) if len(chunk.data) else ends
    filled = np.searchsorted(chunk.starts, ends) > np.searchsorted(chunk.starts, starts)
    starts, ends = starts[filled], ends[filled]
    text = np.searchsorted(chunk.bounds, starts, "right") - 1
    _, first = np.unique(_in_text(spans.hashes(starts, ends), text), return_index=True)
    lines = np.bincount(text, minlength=chunk.n_texts)
    return lines, lines - np.bincount(text[first], minlength=chunk.n_texts)


def _repeat_words(chunk: words.Chunk, hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    found, first = words.window_hashes(chunk, hashes, REPEAT_WINDOW)
    _, place, count = np.unique(_in_text(found, text[first]), return_inverse=True, return_counts=True)
    again = first[count[place] > 1] if len(found) else first
    edges = np.bincount(again, minlength=len(text) + REPEAT_WINDOW + 1).astype(np.int64)
    edges[REPEAT_WINDOW:] -= edges[: len(edges) - REPEAT_WINDOW].copy() if len(again) else 0
    return np.bincount(text, np.cumsum(edges)[: len(text)] > 0, chunk.n_texts).astype(np.int64)


def chunk_stats(chunk: words.Chunk) -> dict[str, np.ndarray]:
    out = {name: chunk.count_bytes(table) for name, table in _BYTES.items()}
    spans = words.Spans(words.BYTE_VALUES[chunk.data])
    hashes, text = spans.hashes(chunk.starts, chunk.ends), chunk.text_of_word()
    out["n_words"] = chunk.n_words
    out["n_lines"], out["n_dup_lines"] = _line_counts(chunk, spans)
    out["n_repeat_words"] = _repeat_words(chunk, hashes, text)
    _, first = np.unique(_in_text(hashes, text), return_index=True)
    out["n_once"] = np.bincount(text[first], minlength=chunk.n_texts)
    same = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])
    out["n_twins"] = np.bincount(text[1:][same], minlength=chunk.n_texts)
    return out


def stats_array(column: pa.Array) -> pa.StructArray:
    found = [chunk_stats(chunk) for chunk in words.chunks(column)]
    joined = [np.concatenate([x[name] for x in found]) if found else np.empty(0) for name in COUNTS]
    return pa.StructArray.from_arrays([pa.array(x.astype(np.int64)) for x in joined], COUNTS)


def text_stats(text: Column | str) -> Column:
    def run(column: pa.Array) -> pa.Array:
        return stats_array(column)

    return F.arrow_udf(run, STATS_DDL)(text)
