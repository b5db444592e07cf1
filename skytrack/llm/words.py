"""Hashes of the words and word shingles of an Arrow text column, in numpy.

A word is a run of letters and digits, compared without case. In scripts written
without spaces each character is a word. Word hashes are differences of one running
polynomial sum over the bytes, so a batch costs a few array passes and no
Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEGMENT_BYTES = 1 << 19
# Beyond ASCII: what is no part of a word, and letters of scripts without spaces.
_SEPARATOR = r"[^\x00-\x7F\p{L}\p{M}\p{N}\p{Cf}]|\x{200B}"
_WORD_LETTER = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]\p{M}*)"
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def _folded() -> np.ndarray:
    """Byte -> itself in lower case, or 0 where it separates words."""
    table = np.zeros(256, np.uint8)
    for i in range(256):
        if i >= 128 or chr(i).isalnum():
            table[i] = ord(chr(i).lower()) if i < 128 else i
    return table


FOLDED = _folded()
_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)
_POWERS: dict[int, np.ndarray] = {}


def powers(base: int, size: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64; kept between batches."""
    if base not in _POWERS or len(_POWERS[base]) < size:
        steps = np.full(max(size, SEGMENT_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _POWERS[base] = np.cumprod(steps)
    return _POWERS[base][:size]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and where each text begins; NULL is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


def slices(column: pa.Array, size: int = 2 * SEGMENT_BYTES) -> Iterator[pa.Array]:
    """Parts of a column with about ``size`` bytes of text each, to bound a task's memory."""
    bounds = text_bytes(column)[1]
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1)
        yield column.slice(first, last - first)
        first = last


class Words(NamedTuple):
    """Hashes, first and last byte (exclusive) of all words of all texts.

    ``bounds[i]:bounds[i + 1]`` are the words of text i; ``data`` has the bytes.
    """

    hashes: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    data: np.ndarray


def with_ascii_spaces(column: pa.Array, letters: bool) -> pa.Array:
    """Texts whose words are separated by ASCII characters alone."""
    if not (text_bytes(column)[0] >= 128).any():
        return column
    column = pc.replace_substring_regex(column, _SEPARATOR, " ")
    return pc.replace_substring_regex(column, _WORD_LETTER, r" \1 ") if letters else column


def hash_stretches(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes of each stretch; stretches are in order and do not overlap."""
    hashes = np.empty(len(begins), np.uint64)
    i = 0
    while i < len(begins):
        low = begins[i]
        j = max(i + 1, int(np.searchsorted(ends, low + SEGMENT_BYTES, "right")))
        part = data[low:ends[j - 1]]
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[part] * powers(_BASE, len(part)), out=total[1:])
        at = begins[i:j] - low
        hashes[i:j] = ((total[ends[i:j] - low] - total[at])
                       * powers(_BASE_INVERSE, len(part) + 1)[at])
        i = j
    return mix(hashes)


def hash_words(column: pa.Array, letters: bool = True) -> Words:
    """Words of every text; byte positions are those in ``data``, which is in lower case.

    Without ``letters``, scripts without spaces have runs of letters as words too.
    """
    data, bounds = text_bytes(with_ascii_spaces(pc.utf8_lower(pc.fill_null(column.cast(pa.large_string()), "")), letters))
    folded = FOLDED[data]
    inside = np.concatenate(([False], folded != 0, [False]))
    change = inside[1:] != inside[:-1]
    begin, end = change & inside[1:], change & inside[:-1]
    seams = bounds[inside[bounds] & inside[bounds + 1]]
    begin[seams] = end[seams] = True
    begins, ends = np.flatnonzero(begin), np.flatnonzero(end)
    return Words(hash_stretches(folded, begins, ends), begins, ends, np.searchsorted(begins, bounds), data)


def hash_shingles(words: Words, size: int = 5) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hashes, first word, bounds per text) of all runs of ``size`` words.

    A text of fewer words has one shingle: all its words. One without words has none.
    """
    count = np.diff(words.bounds)
    left = np.repeat(words.bounds[1:], count) - np.arange(len(words.hashes))
    total = words.hashes.copy()
    for j in range(1, size):
        factor = np.uint64(pow(_BASE, j * 7919, 1 << 64))
        total[:-j] += np.where(left[:-j] > j, words.hashes[j:] * factor, np.uint64(0))
    keep = left >= size
    keep[words.bounds[:-1][count > 0]] = True
    first = np.flatnonzero(keep)
    return mix(total[first]), first, np.searchsorted(first, words.bounds)
