"""Hash the words of many texts at once, on the raw UTF-8 bytes of an Arrow column.

A word is a run of bytes that are no ASCII white space (or, if asked for, no ASCII sign either). Its hash is a polynomial
over a random byte table, read off one running sum for a whole slice of texts, so
no Python string is made for any word. Equal words hash alike in every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Texts are hashed in slices of about so many bytes, which keeps the arrays in the CPU cache.
#: A longer text forms a slice of its own.
SLICE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
#: Bytes that part words: ASCII white space, or that and all ASCII signs.
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
SPACE_AND_SIGNS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (the finaliser of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _byte_values() -> np.ndarray:
    values = mixed(np.arange(1, 257, dtype=np.uint64) * _BASE) | np.uint64(1)
    values[65:91] = values[97:123]
    return values


#: A random value for each byte; A-Z have those of a-z.
_VALUES = _byte_values()
_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, SLICE_BYTES + 1)
        _powers, _inverses = np.full(size, _BASE), np.full(size, _BASE_INVERSE)
        _powers[0] = _inverses[0] = 1
        np.multiply.accumulate(_powers, out=_powers)
        np.multiply.accumulate(_inverses, out=_inverses)
    return _powers[:n], _inverses[:n]


class Words(NamedTuple):
    """Words of texts ``first`` to ``first + len(bounds) - 1``: text i has words bounds[i] to bounds[i + 1]."""

    first: int
    hashes: np.ndarray
    bounds: np.ndarray
    data: np.ndarray  # the bytes of all texts
    offsets: np.ndarray  # of the texts in them
    starts: np.ndarray  # of the words in them
    ends: np.ndarray

    @property
    def texts(self) -> np.ndarray:
        """For each word, the index of its text within the slice."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def hashed_words(texts: pa.Array, parting: np.ndarray = SPACE) -> Iterator[Words]:
    """The hashes of every text's words, lower-cased for A-Z, in slices of whole texts (null: no words)."""
    texts = texts.cast(pa.large_string())
    if not len(texts):
        return
    if texts.null_count:
        texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield _slice_words(data[offsets[first]: offsets[last]], offsets[first: last + 1] - offsets[first], first, parting)
        first = last


def _slice_words(data: np.ndarray, offsets: np.ndarray, first: int, parting: np.ndarray) -> Words:
    n = len(data)
    inside = ~parting[data]
    breaks = np.zeros(n + 1, dtype=bool)
    breaks[offsets] = True
    before = np.concatenate(([False], inside[:-1])) if n else inside
    after = np.concatenate((inside[1:], [False])) if n else inside
    starts = np.flatnonzero(inside & (~before | breaks[:-1]))
    ends = np.flatnonzero(inside & (~after | breaks[1:])) + 1
    powers, inverses = _power_tables(n)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_VALUES[data] * powers, out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * inverses[starts]) if len(starts) else np.zeros(0, np.uint64)
    bounds = np.searchsorted(starts, offsets)
    return Words(first, hashes, bounds, data, offsets, starts, ends)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words and the index of its text within the slice.

    A text with fewer words has its whole sequence as one shingle; without words it has none.
    """
    counts = np.diff(words.bounds)
    n = len(words.hashes)
    text = words.texts
    if not n:
        return np.zeros(0, np.uint64), text
    left = words.bounds[1:][text] - np.arange(n)  # words from here to the end of the text
    padded = np.concatenate((words.hashes, np.zeros(size - 1, np.uint64)))
    hashes = np.zeros(n, np.uint64)
    for k in range(size):
        hashes = mixed(hashes * _BASE + np.where(left > k, padded[k: n + k], np.uint64(k + 1)))
    keep = (left >= size) | ((counts[text] < size) & (left == counts[text]))
    return hashes[keep], text[keep]


def distinct_by_text(hashes: np.ndarray, text: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct hashes in ascending order, one text after the other, and their bounds."""
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], np.searchsorted(text[new], np.arange(texts + 1))
