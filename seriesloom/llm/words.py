"""Words and word windows of Arrow text columns, as flat NumPy arrays.

Text operators that need every word of every text would spend most of their
time on one Python object per word. Here the UTF-8 buffer of an Arrow string
column is read in place: words are (start, end) positions in that buffer,
hashes of words and of word windows come from prefix sums over the bytes, and
all texts of a chunk are handled by the same array operations.

A word is a maximal run of bytes other than space and ``\\t\\n\\v\\f\\r``; bytes of
multi-byte characters are always part of a word. Nulls are texts without words.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 19  # arrays over a chunk's bytes take about 50 times as much memory

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
IS_LETTER = np.zeros(256, bool)
IS_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_WORD = np.uint64
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a bijection)."""
    x = values.astype(_WORD, copy=True)
    x ^= x >> _WORD(30)
    x *= _WORD(0xBF58476D1CE4E5B9)
    x ^= x >> _WORD(27)
    x *= _WORD(0x94D049BB133111EB)
    x ^= x >> _WORD(31)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=_WORD)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


@dataclass
class Chunk:
    """Consecutive rows of a text column: bytes, text bounds and words."""

    first_row: int
    data: np.ndarray  # bytes of all texts of the chunk
    bounds: np.ndarray  # text i is data[bounds[i]:bounds[i + 1]]
    starts: np.ndarray  # of each word, in data
    ends: np.ndarray
    first_word: np.ndarray  # text i has words first_word[i] to first_word[i + 1]

    @property
    def n_texts(self) -> int:
        return len(self.bounds) - 1

    @property
    def n_words(self) -> np.ndarray:
        return np.diff(self.first_word)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.n_texts), self.n_words)

    def count_bytes(self, wanted: np.ndarray) -> np.ndarray:
        """Bytes per text for which the 256-entry table ``wanted`` is true."""
        sums = np.concatenate(([0], np.cumsum(wanted[self.data], dtype=np.int64)))
        return sums[self.bounds[1:]] - sums[self.bounds[:-1]]

    def word_hashes(self, table: np.ndarray = BYTE_VALUES) -> np.ndarray:
        """A 64-bit hash of each word's bytes; ``table`` gives the value of a byte."""
        return Spans(table[self.data]).hashes(self.starts, self.ends)


class Spans:
    """Hashes of spans of a value sequence; equal spans have equal hashes.

    A hash is the sum of value times power of the base, taken from prefix sums
    and shifted back to position 0, all modulo 2**64.
    """

    def __init__(self, values: np.ndarray):
        terms = values * _powers(_BASE, len(values))
        self._sums = np.concatenate((np.zeros(1, _WORD), np.cumsum(terms, dtype=_WORD)))
        self._back = _powers(_BASE_INVERSE, len(values) + 1)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._back[starts] + (ends - starts).astype(_WORD))


def lower_case_values() -> np.ndarray:
    """Byte values under which A-Z hash as a-z."""
    return BYTE_VALUES[LOWER]


def window_hashes(chunk: Chunk, hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``width`` words inside one text, and their first words."""
    n = len(hashes)
    if n < width:
        return np.empty(0, _WORD), np.empty(0, np.int64)
    total = np.zeros(n - width + 1, _WORD)
    for k, factor in enumerate(_powers(_BASE, width)):
        total += hashes[k : n - width + 1 + k] * factor
    texts = chunk.text_of_word()
    whole = np.flatnonzero(texts[: n - width + 1] == texts[width - 1 :])
    return mix(total[whole]), whole


def _buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions of each text and the bytes; nulls have no bytes."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    if not wide and not pa.types.is_string(column.type):
        column, wide = column.cast(pa.large_string()), True
    _, offsets, data = column.buffers()
    kind = np.int64 if wide else np.int32
    if offsets is None or not len(column):
        return np.zeros(1, np.int64), np.empty(0, np.uint8)
    at = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return at, np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)


def give_back_memory() -> None:
    """Return free memory to the system, so that waiting Python workers leave it to the others."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only in the GNU C library
    if trim is not None:
        trim(0)


def chunks(column: pa.Array | pa.ChunkedArray, breaks: np.ndarray = IS_SPACE, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Cut a text column into chunks of about ``chunk_bytes``; a longer text is a chunk of its own.

    ``breaks`` is a 256-entry table of the bytes that separate words.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    at, data = _buffers(column)
    row, n = 0, len(at) - 1
    while row < n:
        stop = max(row + 1, int(np.searchsorted(at, at[row] + chunk_bytes, "right")) - 1)
        stop = min(stop, n)
        yield _chunk(row, data[at[row] : at[stop]], at[row : stop + 1] - at[row], breaks)
        row = stop
    give_back_memory()


def _chunk(row: int, data: np.ndarray, bounds: np.ndarray, breaks: np.ndarray) -> Chunk:
    inside = ~breaks[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    edges = bounds[1:-1]  # a word never crosses the bound of two texts
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[edges]
    stops[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    return Chunk(row, data, bounds, starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, bounds))
