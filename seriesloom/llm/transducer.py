"""A word list as a minimal acyclic transducer, looked up for whole arrays of words.

States with the same continuations are one state, so words share their endings
as well as their beginnings. Each edge carries the number of words that sort
before those behind it; the sum along a word's path is the word's place in the
sorted list. The edges form one table that processes can map from a file.
"""

from __future__ import annotations

import numpy as np


def compile_words(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(table, classes) for sorted, different, non-empty words.

    ``classes`` numbers the byte values in use from 1. ``table[state, class]``
    is (next state or -1, words skipped); class 0 holds (1 if a word ends here, 0).
    State 0 is the start.
    """
    used = sorted({b for word in words for b in word})
    classes = np.zeros(256, np.int64)
    classes[used] = np.arange(1, len(used) + 1)
    known: dict[tuple, int] = {}
    states: list[tuple] = []

    def state(low: int, high: int, depth: int) -> int:
        """The state from which words[low:high] continue at ``depth``."""
        final = len(words[low]) == depth
        at, edges = low + final, []
        while at < high:
            byte, stop = words[at][depth], at
            while stop < high and words[stop][depth] == byte:
                stop += 1
            edges.append((byte, state(at, stop, depth + 1), at - low))
            at = stop
        key = (final, *edges)
        if key not in known:
            known[key] = len(states)
            states.append(key)
        return known[key]

    if words:
        state(0, len(words), 0)
    else:
        states.append((False,))
    last = len(states) - 1  # the start is finished last; it gets number 0
    table = np.full((len(states), len(used) + 1, 2), -1, np.int32)
    for i, (final, *edges) in enumerate(states):
        table[last - i, 0] = int(final), 0
        for byte, to, skipped in edges:
            table[last - i, classes[byte]] = last - to, skipped
    return table, classes


def look_up(table: np.ndarray, classes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Place in the word list of each span of ``data``, -1 for others; all spans step together."""
    place = np.full(len(starts), -1, np.int64)
    alive, at = np.arange(len(starts)), starts.astype(np.int64)
    state, skipped, ends = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64), ends.astype(np.int64)
    while len(alive):
        over = at == ends
        final = over & (table[state, 0, 0] == 1)
        place[alive[final]] = skipped[final]
        alive, at, state, skipped, ends = (x[~over] for x in (alive, at, state, skipped, ends))
        symbol = classes[data[at]]
        edge = table[state, symbol]
        going = (symbol > 0) & (edge[:, 0] >= 0)
        alive, at, ends = alive[going], at[going] + 1, ends[going]
        state, skipped = edge[going, 0].astype(np.int64), skipped[going] + edge[going, 1]
    return place
