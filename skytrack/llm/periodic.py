"""Periodic runs of words: the same few words said over and over.

Each text is compressed by Re-Pair: a pair of neighbouring symbols that occurs
again in the text becomes a new symbol, frequent pairs first, until no pair
repeats; what remains is joined two by two. Every run then crosses the seam of
some symbol that contains it. Runs across a seam are computed once a symbol, in
the words that it stands for, and carried to all places where the symbol was
put; those that neighbouring words extend are parts of longer runs and go.

All texts of a slice are compressed together, in numpy passes over all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytrack.llm.words import _BASE, _BASE_INVERSE, SEGMENT_BYTES, hash_stretches, mix, powers, slices, text_bytes

LEAST_WORDS = 6
LEAST_PERIODS = 4
SEAM_TESTS = 1 << 20  # pairs of seam and period tested at once
_INSIDE = np.ones(256, bool)
_INSIDE[[9, 10, 11, 12, 13, 32]] = False


def blank_separated(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words between ASCII blanks, and where each text's words begin."""
    data, bounds = text_bytes(column)
    inside = np.concatenate(([False], _INSIDE[data], [False]))
    begin, end = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    seams = bounds[inside[bounds] & inside[bounds + 1]]
    begin[seams] = end[seams] = True
    begins, ends = np.flatnonzero(begin), np.flatnonzero(end)
    return hash_stretches(data, begins, ends), np.searchsorted(begins, bounds)


class Comparison:
    """How far words stay equal to those some places later."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.total = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(words * powers(_BASE, len(words)), out=self.total[1:])
        self.undo = powers(_BASE_INVERSE, len(words) + 1)

    def _same(self, a: np.ndarray, b: np.ndarray, size: np.ndarray) -> np.ndarray:
        return ((self.total[a + size] - self.total[a]) * self.undo[a]) == ((self.total[b + size] - self.total[b]) * self.undo[b])

    def reach(self, a: np.ndarray, b: np.ndarray, most: np.ndarray, back: bool = False) -> np.ndarray:
        """Number of equal words from a and b on, or before them; at most ``most``."""
        low, high = np.zeros(len(a), np.int64), most.copy()
        while (low < high).any():
            half = (low + high + 1) // 2
            same = self._same(a - half, b - half, half) if back else self._same(a, b, half)
            low, high = np.where(same, half, low), np.where(same, high, half - 1)
        return low


def seam_runs(text: Comparison, begin: np.ndarray, seam: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Rows (symbol, begin, end, period) of all runs within ``begin:end`` that cross ``seam``.

    A run has two periods or more on one side of the seam, so the words next to
    the seam are those one period further on that side.
    """
    found = [np.zeros((0, 4), np.int64)]
    periods = (end - begin) // LEAST_PERIODS
    edges = np.concatenate(([0], np.cumsum(periods)))
    first = 0
    words = text.words
    while first < len(begin):
        last = max(first + 1, int(np.searchsorted(edges, edges[first] + SEAM_TESTS, "right")) - 1)
        symbol = np.repeat(np.arange(first, last), periods[first:last])
        q = np.arange(len(symbol)) - (edges[symbol] - edges[first]) + 1
        at = seam[symbol]
        fits = np.flatnonzero(at + 2 * q <= end[symbol])
        right = fits[words[at[fits]] == words[at[fits] + q[fits]]]
        second = np.minimum(1, q[right] - 1)
        right = right[words[at[right] + second] == words[at[right] + second + q[right]]]
        fits = np.flatnonzero(at - 2 * q >= begin[symbol])
        left = fits[words[at[fits]] == words[at[fits] - q[fits]]]
        left = left[words[at[left] - 1] == words[at[left] - 1 - q[left]]]
        start = np.concatenate((at[right], at[left] - q[left]))
        chosen = np.concatenate((right, left))
        symbol, q = symbol[chosen], q[chosen]
        ahead = text.reach(start, start + q, end[symbol] - start - q)
        behind = text.reach(start, start + q, start - begin[symbol], back=True)
        runs = np.stack((symbol, start - behind, start + ahead + q, q), axis=1)
        length = runs[:, 2] - runs[:, 1]
        found.append(runs[length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * q)])
        first = last
    return np.concatenate(found)


def replaced_pairs(symbols: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of the pairs to replace, a number for each different pair, and the texts that have any.

    A pair is replaced where it occurs more often than the pairs it overlaps;
    of pairs that overlap their like, every other one.
    """
    pairs = (symbols[:-1] << 32) | symbols[1:]
    different, number, count = np.unique(pairs, return_inverse=True, return_counts=True)
    rank = np.empty(len(different), np.int64)
    rank[np.lexsort((mix(different.view(np.uint64)), count))] = np.arange(1, len(different) + 1)
    rank = np.where((count[number] > 1) & (text[1:] == text[:-1]), rank[number], 0)
    edges = np.flatnonzero(np.concatenate(([True], rank[1:] != rank[:-1])))
    height = np.concatenate(([0], rank[edges], [0]))
    top = (height[1:-1] > height[:-2]) & (height[1:-1] > height[2:])
    streak = np.repeat(np.arange(len(edges)), np.diff(np.concatenate((edges, [len(rank)]))))
    at = np.flatnonzero(top[streak] & ((np.arange(len(rank)) - edges[streak]) % 2 == 0))
    return at, number[at], np.unique(text[at])


def text_runs(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Rows (begin, end, period) of all runs of all texts, in order."""
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    compared = Comparison(words)
    found = [np.zeros((0, 3), np.int64)]
    symbols = np.unique(mix(words + text.astype(np.uint64) * np.uint64(_BASE)), return_inverse=True)[1].astype(np.int64)
    begin, owner = np.arange(len(words)), text
    end = begin + 1
    done: list[np.ndarray] = []
    unused = len(words)
    while len(symbols) > 1:
        at, number, busy = replaced_pairs(symbols, owner)
        resting = ~np.isin(owner, busy)
        done.append(np.stack((begin[resting], end[resting]), axis=1))
        if not len(at):
            break
        long = np.flatnonzero(end[at + 1] - begin[at] >= LEAST_WORDS)
        _, one, kind = np.unique(number[long], return_index=True, return_inverse=True)
        place = at[long]
        runs = seam_runs(compared, begin[place[one]], begin[place[one] + 1], end[place[one] + 1])
        if len(runs):
            # Carry the runs of each symbol to every place where it was put.
            order = np.argsort(kind, kind="stable")
            low = np.searchsorted(kind[order], runs[:, 0])
            times = np.searchsorted(kind[order], runs[:, 0], "right") - low
            run = np.repeat(np.arange(len(runs)), times)
            put = order[np.arange(len(run)) - np.repeat(np.cumsum(times) - times, times) + low[run]]
            moved = begin[place[put]] - begin[place[one]][runs[run, 0]]
            found.append(np.stack((runs[run, 1] + moved, runs[run, 2] + moved, runs[run, 3]), axis=1))
        symbols[at] = unused + number
        unused += int(number.max()) + 1
        end[at] = end[at + 1]
        keep = ~resting
        keep[at + 1] = False
        symbols, begin, end, owner = symbols[keep], begin[keep], end[keep], owner[keep]
    else:
        done.append(np.stack((begin, end), axis=1))
    rest = np.concatenate([np.zeros((0, 2), np.int64), *done])
    rest = rest[np.argsort(rest[:, 0])]
    while len(rest) > len(np.unique(text[rest[:, 0]])):
        owner = text[rest[:, 0]]
        place = np.arange(len(rest)) - np.searchsorted(owner, owner)
        left = np.flatnonzero((place[:-1] % 2 == 0) & (owner[1:] == owner[:-1]))
        long = left[rest[left + 1, 1] - rest[left, 0] >= LEAST_WORDS]
        found.append(seam_runs(compared, rest[long, 0], rest[long + 1, 0], rest[long + 1, 1])[:, 1:])
        rest[left, 1] = rest[left + 1, 1]
        rest = np.delete(rest, left + 1, axis=0)
    return _whole(np.concatenate(found), words, bounds)


def _whole(runs: np.ndarray, words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Runs that no neighbouring word extends, each with its smallest period."""
    begin, end, q = runs.T
    low = bounds[np.searchsorted(bounds, begin, "right") - 1]
    high = bounds[np.searchsorted(bounds, begin, "right")]
    before, after = np.maximum(begin - 1, 0), np.minimum(end, len(words) - 1)
    longer = ((begin > low) & (words[before] == words[before + q])) | ((end < high) & (words[after] == words[after - q]))
    runs = runs[~longer]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    again = np.concatenate(([False], (runs[1:, :2] == runs[:-1, :2]).all(axis=1)))[:len(runs)]
    runs = runs[~again]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _parts(column: pa.Array) -> Iterator[tuple[list[int], np.ndarray, list[str]]]:
    """Runs per text, the runs of all, and what is left of each text."""
    for part in slices(column, SEGMENT_BYTES):
        words, bounds = blank_separated(part)
        runs = text_runs(words, bounds)
        owner = np.searchsorted(bounds, runs[:, 0], "right") - 1
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 1], -1)
        keep = np.cumsum(change)[:-1] == 0
        data, at = text_bytes(part)
        left = []
        for i in range(len(part)):
            own = data[at[i]:at[i + 1]].tobytes().split()
            kept = keep[bounds[i]:bounds[i + 1]]
            left.append(b" ".join(own if kept.all() else [w for w, k in zip(own, kept.tolist()) if k]).decode())
        runs[:, 1] -= runs[:, 0]
        runs[:, 0] -= bounds[owner]
        yield np.bincount(owner, minlength=len(part)).tolist(), runs, left


def periodic_runs(text: Column) -> Column:
    """Struct of ``runs``, an array of (start, length, period), and ``collapsed``.

    Words are separated by ASCII blanks and numbered from 0. A run is a stretch of
    words that repeats with a smallest period, four times and over six words at
    least, and is as long as it can be. ``collapsed`` has the words, joined by
    single blanks, without those that repeat the first period of a run. NULL and
    empty texts have no run and an empty rest.
    """

    @F.arrow_udf("runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")
    def find(column: pa.Array) -> pa.Array:
        parts = list(_parts(column))
        ends = np.cumsum([0, *(n for p in parts for n in p[0])])
        rows = np.concatenate([np.zeros((0, 3), np.int64), *(p[1] for p in parts)])
        runs = pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in rows.T], ["start", "length", "period"])
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), runs), pa.array([t for p in parts for t in p[2]], pa.string())],
            ["runs", "collapsed"])

    return find(text)


def run_report(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Number of runs of every document, its longest one, and digests of all runs and of what collapsing leaves.

    Of equally long runs the first counts, then that of the smaller period.
    """
    found = docs.select(F.col(key), periodic_runs(F.col(text)).alias("f"))
    best = F.array_max(F.transform("f.runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("before"),
                                                                (-r["period"]).alias("short"))))
    lines = F.transform("f.runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (found.withColumn("best", best).select(
        F.col(key), F.size("f.runs").cast("bigint").alias("n_runs"), (-F.col("best.before")).alias("start"), F.col("best.length"),
        (-F.col("best.short")).alias("period"),
        F.floor(1000 * F.col("best.length") / -F.col("best.short")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("f.collapsed", 256).alias("collapsed_sha256")))
