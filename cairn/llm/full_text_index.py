"""A compressed full-text index over sequences of numbers.

The index holds the Burrows-Wheeler transform of a text in a wavelet
matrix: one bit vector for each bit of the alphabet, with counts at every
64th place. Backward search extends a pattern to the left, one symbol a
step, and keeps the range of suffixes that begin with it; here many
patterns are searched at once.
"""

from __future__ import annotations

import numpy as np


_ONE, _SIX, _LOW = np.uint64(1), np.uint64(6), np.uint64(63)


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of the suffixes in order, by doubling the compared length."""
    rank, length = text.astype(np.int64) + 1, 1
    while True:
        after = np.zeros(len(rank), np.int64)
        after[:-length] = rank[length:]
        key = rank * (int(rank.max()) + 1) + after
        order = np.argsort(key, kind="stable")
        steps = np.concatenate(([0], np.cumsum(key[order][1:] != key[order][:-1])))
        rank = np.empty(len(text), np.int64)
        rank[order] = steps + 1
        length *= 2
        if steps[-1] == len(text) - 1 or length >= len(text):
            return order


class TextIndex:
    """Index of ``text``, whose symbols are 0 .. ``symbols`` - 1. It must
    end in 0, which no pattern may hold."""

    def __init__(self, text: np.ndarray, symbols: int):
        self.size = len(text)
        last = text[suffix_array(text) - 1].astype(np.int64)
        self.first = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=symbols))))
        self.levels = []
        for bit in reversed(range(max(1, (symbols - 1).bit_length()))):
            ones = (last >> bit & 1).astype(bool)
            padded = np.zeros((len(ones) // 64 + 1) * 64, bool)
            padded[:len(ones)] = ones
            blocks = np.packbits(padded, bitorder="little").view(np.uint64)
            before = np.concatenate(([0], np.cumsum(np.bitwise_count(blocks), dtype=np.uint64)))[:-1].astype(np.uint64)
            self.levels.append((bit, blocks, before, np.uint64(len(ones) - int(ones.sum()))))
            last = np.concatenate((last[~ones], last[ones]))
        everyone = np.arange(symbols)
        self.base = self._trace(np.zeros(symbols, np.int64), everyone)

    def _trace(self, at: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        at = at.astype(np.uint64)
        for bit, blocks, before, zeros in self.levels:
            block = (at >> _SIX).view(np.int64)
            ones = before[block] + np.bitwise_count(blocks[block] & ((_ONE << (at & _LOW)) - _ONE))
            at = np.where(symbol & (1 << bit), ones + zeros, at - ones)
        return at.view(np.int64)

    def extend(self, low: np.ndarray, high: np.ndarray, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ranges after putting ``symbol`` in front of each pattern."""
        start = self.first[symbol] - self.base[symbol]
        both = self._trace(np.concatenate((low, high)), np.concatenate((symbol, symbol)))
        return start + both[:len(low)], start + both[len(low):]


def first_unique(index: TextIndex, text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each stretch ``starts`` .. ``ends`` (inclusive) of the indexed
    text: the place from which on to its end it occurs only once, found
    going left from the end; ``starts`` - 1 if all of it occurs again."""
    out, live = starts - 1, np.arange(len(starts))
    low, high, at = np.zeros(len(starts), np.int64), np.full(len(starts), index.size, np.int64), ends.copy()
    while len(live):
        low, high = index.extend(low, high, text[at])
        once = high - low < 2
        out[live[once]] = at[once]
        on = ~once & (at > starts[live])
        live, low, high, at = live[on], low[on], high[on], at[on] - 1
    return out


def repeated_windows(index: TextIndex, text: np.ndarray, first: np.ndarray, last: np.ndarray, length: int) -> np.ndarray:
    """Which places of ``text`` begin a window of ``length`` symbols that
    occurs elsewhere too, of the windows beginning at ``first`` .. ``last``
    of each stretch. A unique part rules out every window around it, and a
    repeated stretch settles every window inside it, so most windows are
    never searched on their own."""
    marks = np.zeros(len(text) + 1, np.int64)
    first, last = first.copy(), last.copy()
    live = np.flatnonzero(first <= last)
    while len(live):
        unique = first_unique(index, text, first[live], first[live] + length - 1)
        found = unique < first[live]
        hit = live[found]
        np.add.at(marks, first[hit], 1)
        np.add.at(marks, first[hit] + 1, -1)
        first[live] = np.where(found, first[live], unique) + 1
        hit = hit[first[hit] <= last[hit]]
        unique = first_unique(index, text, first[hit], last[hit] + length - 1)
        some = unique < last[hit]
        np.add.at(marks, unique[some] + 1, 1)
        np.add.at(marks, last[hit[some]] + 1, -1)
        last[hit] = np.where(some, unique, last[hit] - 1)
        live = live[first[live] <= last[live]]
    return np.cumsum(marks[:-1]) > 0
