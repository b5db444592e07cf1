"""Document fingerprints from closed syncmers.

A substring of ``KMER`` bytes is an anchor when the least of the ``SMER``-byte
strings inside it stands at one of its two ends. Whether it is chosen depends
on its own bytes alone, so a passage keeps its anchors wherever it is copied
to. A fingerprint holds the ``SKETCH`` smallest anchor hashes of a text; two
fingerprints tell how much of their texts is shared, without the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from skytrack.llm.words import _BASE, _BASE_INVERSE, _BYTE_VALUES, SEGMENT_BYTES, mix, powers, text_bytes

KMER = 20
SMER = 12
SKETCH = 64
_DIGITS = 8


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every run of ``width`` values."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:len(values) - (width - span)], values[width - span:])


def closed_syncmers(data: np.ndarray, k: int = KMER, s: int = SMER) -> tuple[np.ndarray, np.ndarray]:
    """(position, hash) of every closed syncmer of a byte string, in order."""
    places, hashes = [], []
    for low in range(0, len(data) - k + 1, SEGMENT_BYTES):
        part = data[low:low + SEGMENT_BYTES + k - 1]
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[part] * powers(_BASE, len(part)), out=total[1:])
        undo = powers(_BASE_INVERSE, len(part) + 1)
        inner = (total[s:] - total[:-s]) * undo[:len(total) - s]
        least = _least(inner, k - s + 1)
        at = np.flatnonzero((inner[:len(least)] == least) | (inner[k - s:] == least))
        places.append(at + low)
        hashes.append(mix((total[at + k] - total[at]) * undo[at]))
    if not places:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate(places), np.concatenate(hashes)


def _anchors(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Anchors of each text; a text without any has one for the whole of it, an empty one none."""
    data, bounds = text_bytes(column)
    group = 0
    while group < len(column):
        last = max(group + 1, int(np.searchsorted(bounds, bounds[group] + SEGMENT_BYTES, "right")) - 1)
        part = data[bounds[group]:bounds[last]]
        places, hashes = closed_syncmers(part)
        for i in range(group, last):
            begin, end = bounds[i] - bounds[group], bounds[i + 1] - bounds[group]
            a, b = np.searchsorted(places, (begin, end - KMER + 1))
            if a < b:
                yield places[a:b] - begin, hashes[a:b]
            elif begin < end:
                text = part[begin:end]
                whole = (_BYTE_VALUES[text] * powers(_BASE, len(text))).sum(dtype=np.uint64)
                yield np.zeros(1, np.int64), mix(np.array([whole]))
            else:
                yield np.zeros(0, np.int64), np.zeros(0, np.uint64)
        group = last


@F.arrow_udf(ArrayType(StructType().add("position", LongType()).add("hash", LongType())))
def anchors(text: pa.Array) -> pa.Array:
    """All anchors of a text with their byte positions, for aligning copied passages."""
    found = list(_anchors(text))
    ends = np.cumsum([0, *(len(p) for p, _ in found)])
    pairs = pa.StructArray.from_arrays(
        [pa.array(np.concatenate([np.zeros(0, np.int64), *(p for p, _ in found)])),
         pa.array(np.concatenate([np.zeros(0, np.uint64), *(h for _, h in found)]).view(np.int64))],
        ["position", "hash"])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs)


@F.arrow_udf(StringType())
def fingerprint(text: pa.Array) -> pa.Array:
    """The smallest anchor hashes of a text in ascending order, eight hex digits each.

    Equal texts have equal fingerprints; a NULL or empty text has an empty one.
    """
    sketches = []
    for _, hashes in _anchors(text):
        top = np.unique((hashes >> np.uint64(32)).astype(">u4"))[:SKETCH]
        sketches.append(top.tobytes().hex())
    return pa.array(sketches, pa.string())


def likeness(one: Column, other: Column) -> Column:
    """Share of two texts' anchors that both have, 0 to 1, estimated from their fingerprints.

    The smallest hashes of the two sketches together are a random draw from
    all anchors of both texts; the part found in both estimates the overlap j,
    and 2j / (1 + j) is the common part relative to the mean text. Two empty
    fingerprints are alike.
    """
    tokens = [F.regexp_extract_all(c, F.lit(f".{{{_DIGITS}}}"), F.lit(0)) for c in (one, other)]
    union = F.slice(F.array_sort(F.array_union(*tokens)), 1, SKETCH)
    shared = F.size(F.array_intersect(union, F.array_intersect(*tokens)))
    j = shared / F.size(union)
    return F.when(one == other, 1.0).otherwise(2 * j / (1 + j))
