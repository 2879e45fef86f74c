"""The yearly triples of n-gram lines, parsed by Arrow for many lines at once."""

from __future__ import annotations

import re
import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# The batch functions travel to the Python workers by value, so executors do
# not need this package installed; NumPy and Arrow are imported there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LINES = 1024  # parsed at once: a line holds up to some hundred triples
SURE_DIGITS = 18  # so many digits always fit into 64 bits
INTEGER = re.compile(r"[+-]?[0-9]+")
TRIPLES = "array<struct<year:int,frequency:bigint,book_frequency:bigint>>"
SERIES = "struct<years:array<int>,frequency:array<bigint>,book_frequency:array<bigint>>"


def _integers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The integer written in each text, and where there is one that fits into 64 bits."""
    plain = pc.and_(pc.ascii_is_decimal(texts), pc.less_equal(pc.binary_length(texts), SURE_DIGITS)).to_numpy(zero_copy_only=False)
    values, valid = np.zeros(len(texts), np.int64), plain.copy()
    values[plain] = texts.filter(pa.array(plain)).cast(pa.int64()).to_numpy()
    others = np.flatnonzero(~plain)
    for i, text in zip(others, texts.take(pa.array(others)).to_pylist(), strict=True):
        if INTEGER.fullmatch(text) and -(2**63) <= int(text) < 2**63:
            values[i], valid[i] = int(text), True
    return values, valid


def _split(texts: pa.Array, mark: str) -> tuple[pa.Array, np.ndarray]:
    """All parts one after the other, and where those of each text begin and end."""
    parts = pc.split_pattern(texts, mark)
    return parts.flatten(), np.concatenate(([0], np.cumsum(pc.list_value_length(parts).to_numpy())))


def _parsed(lines: pa.Array) -> tuple[pa.Array, list[pa.Array]]:
    """Where the triples of each line begin and end, and the years and counts of all lines."""
    fields, bounds = _split(lines, "\t")
    line = np.repeat(np.arange(len(lines)), np.diff(bounds))
    data = pc.not_equal(fields, "").to_numpy(zero_copy_only=False)
    data[bounds[:-1]] = False  # the tokens
    line = line[data]
    parts, bounds = _split(fields.filter(pa.array(data)), ",")
    values, valid = _integers(parts)

    def part(k: int) -> tuple[np.ndarray, np.ndarray]:
        at = bounds[:-1] + k
        there = at < bounds[1:]
        at = np.where(there, at, 0)
        return values[at], there & valid[at]

    (year, dated), *counts = part(0), part(1), part(2)
    dated &= (year >= -(2**31)) & (year < 2**31)
    rows = np.flatnonzero(dated)
    key = (line[rows] << 32) + year[rows] + 2**31
    order = np.argsort(key, kind="stable")
    key = key[order]
    rows = rows[order[np.append(key[1:] != key[:-1], True)[: len(key)]]]  # the last triple of a year wins
    offsets = np.searchsorted(line[rows], np.arange(len(lines) + 1)).astype(np.int32)
    return pa.array(offsets), [pa.array(year[rows].astype(np.int32))] + [pa.array(x[rows], mask=~known[rows]) for x, known in counts]


def _triples(lines: pa.Array) -> pa.Array:
    offsets, columns = _parsed(lines)
    return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(columns, names=["year", "frequency", "book_frequency"]))


def _series(lines: pa.Array) -> pa.Array:
    offsets, columns = _parsed(lines)
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(offsets, c) for c in columns], names=["years", "frequency", "book_frequency"])


def _by_lines(parse: Callable[[pa.Array], pa.Array], kind: str, body: Column) -> Column:
    def run(lines: pa.Array) -> pa.Array:
        lines = lines.fill_null("")
        return pa.concat_arrays([parse(lines.slice(i, LINES)) for i in range(0, len(lines), LINES)])

    return F.arrow_udf(run, kind)(body)


def yearly_triples(body: Column) -> Column:
    """Triples of a line, one per year, in ascending year order.

    A field whose year is not an integer is dropped; a missing or non-integer
    frequency or book count is NULL. When a year repeats inside the line its
    last triple wins.
    """
    return _by_lines(_triples, TRIPLES, body)


def yearly_series(body: Column) -> Column:
    """The same triples as three aligned arrays, which Spark stores without taking structs apart."""
    return _by_lines(_series, SERIES, body)
