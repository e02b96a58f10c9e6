"""Words of whole texts, as codes that numpy can work on.

A word is a run of code points other than the space and the control
characters 9 to 13. Texts are handled as UTF-8 bytes, where
``bytes.split()`` splits at exactly those characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

WORD_SEPARATORS = r"[ \t-\r]+"

# Bytes of text whose words are held in memory at once.
SLICE_BYTES = 1 << 20


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[list[bytes]]:
    """The texts in order as UTF-8, null as empty, in lists of about
    ``limit`` bytes (one text may be longer)."""
    part, size = [], 0
    for value in texts.cast(pa.binary()):
        text = value.as_py() or b""
        if part and size + len(text) > limit:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    if part:
        yield part


def codes_of(words: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit codes of all words, one text after another, and the offset
    at which each text starts (with the total as last entry)."""
    ends = np.zeros(len(words) + 1, np.int64)
    np.cumsum([len(w) for w in words], out=ends[1:])
    return np.fromiter(map(xxh3_64_intdigest, chain.from_iterable(words)), np.uint64, int(ends[-1])), ends


def mix(codes: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit codes that spreads every bit."""
    x = codes ^ (codes >> np.uint64(31))
    x = x * np.uint64(0x9E3779B97F4A7C15)
    x = x ^ (x >> np.uint64(29))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def window_codes(codes: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit code for every run of ``length`` codes, by its start."""
    n = len(codes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(length):
        out = out * np.uint64(0x100000001B3) + codes[i:i + n]
    return mix(out)


def starts_within(ends: np.ndarray, length: int) -> np.ndarray:
    """Which starts of ``length``-word runs lie in one text; ``ends`` are
    the offsets from :func:`codes_of`."""
    n = max(0, int(ends[-1]) - length + 1)
    ok = np.ones(n, bool)
    for end in ends[1:-1]:
        ok[max(0, end - length + 1):end] = False
    return ok


def covered(starts: np.ndarray, length: int, total: int) -> np.ndarray:
    """Which of ``total`` words lie in a run of ``length`` words that
    begins at one of ``starts``."""
    edge = np.zeros(total + 1, np.int32)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + length, -1)
    return np.cumsum(edge[:-1]) > 0
