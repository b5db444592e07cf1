"""Benchmark decontamination: find passages of benchmark items inside documents.

For an item of m words every m-word window of a document gets a SimHash of its
five-word shingles. Fingerprints are cut into ``RADIUS + 1`` blocks; two that
differ in at most ``RADIUS`` bits agree in a block, so looking up each block
finds every item within the radius. Each window found is then compared on the
full weighted shingle sets: a shingle weighs the less, the more different items
have it, and one that is new weighs as much as the item's own do on average. A
document shorter than an item is compared as a whole. Windows that share no
shingle with an item of their size have similarity 0 and are not fingerprinted.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from skytrack.llm.stored import stored
from skytrack.llm.words import hash_shingles, hash_words, slices

SHINGLE = 5
SIMILARITY = 0.8
RADIUS = 18
GROUP_SHINGLES = 2_000_000  # shingles of the items sent to the tasks together, about
_LANES = 16
_SPREAD = np.array([sum(((i >> b) & 1) << (16 * b) for b in range(4)) for i in range(16)], np.uint64)
MATCHES = "array<struct<item_id: bigint, first_word: bigint, words: int, similarity: double>>"


def simhash_windows(hashes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """64-bit SimHash of ``size`` consecutive shingles from each start.

    Running counts of the set bits are packed four to a 64-bit word; the
    difference of two of them counts a window of up to 65,535 shingles.
    """
    prints = np.zeros(len(starts), np.uint64)
    for lane in range(_LANES):
        total = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(_SPREAD[(hashes >> np.uint64(4 * lane)) & np.uint64(15)], out=total[1:])
        counts = total[starts + size] - total[starts]
        for b in range(4):
            one = ((counts >> np.uint64(16 * b)) & np.uint64(0xFFFF)) * np.uint64(2) > size
            prints |= one.astype(np.uint64) << np.uint64(4 * lane + b)
    return prints


def block_values(prints: np.ndarray, radius: int) -> np.ndarray:
    """The radius + 1 blocks of each fingerprint, tagged with their place."""
    edges = np.linspace(0, 64, radius + 2).astype(np.uint64)
    return np.stack([((prints >> low) & ((np.uint64(1) << (high - low)) - np.uint64(1)))
                     | np.uint64(i << 40)
                     for i, (low, high) in enumerate(zip(edges[:-1], edges[1:]))], axis=1)


class Item(NamedTuple):
    """An item's different shingles in order, how often it has each, and their weights."""

    ids: list[int]
    shingles: np.ndarray
    counts: np.ndarray
    weights: np.ndarray

    def likeness(self, window: np.ndarray) -> float:
        """Weighted Jaccard similarity to the shingles of a window."""
        found, count = np.unique(window, return_counts=True)
        at = np.minimum(np.searchsorted(self.shingles, found), len(self.shingles) - 1)
        same = self.shingles[at] == found
        both = (np.minimum(self.counts[at], count) * self.weights[at])[same].sum()
        own = (self.counts * self.weights).sum()
        new = own / self.counts.sum()
        other = (count * np.where(same, self.weights[at], new)).sum()
        return float(both / (own + other - both))


class BenchmarkIndex:
    """Shingles and fingerprints of benchmark items, by item size.

    ``rows`` have the ids of an item, its shingles, and a weight for each.
    """

    def __init__(self, rows: list[tuple[list[int], np.ndarray, np.ndarray]], radius: int = RADIUS,
                 similarity: float = SIMILARITY):
        self.radius, self.similarity = radius, similarity
        self.items: dict[int, dict] = {}
        keys, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
        for ids, own, weights in rows:
            group = self.items.setdefault(len(own), {"items": [], "prints": []})
            shingles, first, counts = np.unique(own, return_index=True, return_counts=True)
            group["items"].append(Item(ids, shingles, counts, weights[first]))
            group["prints"].append(simhash_windows(own, np.zeros(1, np.int64), len(own))[0])
            keys.append(shingles)
            sizes.append(np.full(len(shingles), len(own), np.uint64))
        pairs = np.unique(np.stack([np.concatenate(keys), np.concatenate(sizes)]), axis=1)
        self.keys, self.sizes = pairs[0], pairs[1].astype(np.int64)
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.keys & np.uint64((1 << 20) - 1)] = True
        for group in self.items.values():
            group["prints"] = np.array(group["prints"], np.uint64)
            blocks = block_values(group["prints"], radius)
            order = np.argsort(blocks.ravel(), kind="stable")
            group["blocks"], group["owner"] = blocks.ravel()[order], order // (radius + 1)

    def search(self, hashes: np.ndarray) -> list[dict]:
        """The best window of each item found in one document's shingles."""
        hits = np.flatnonzero(self.maybe[hashes & np.uint64((1 << 20) - 1)])
        low = np.searchsorted(self.keys, hashes[hits], "left")
        high = np.searchsorted(self.keys, hashes[hits], "right")
        found = []
        which = np.repeat(np.arange(len(hits)), high - low)
        size = self.sizes[np.arange(len(which)) - np.repeat(np.cumsum(high - low) - high, high - low)]
        for m in np.unique(size):
            width = min(int(m), len(hashes))
            change = np.zeros(len(hashes) + 1, np.int64)
            np.add.at(change, np.maximum(hits[which[size == m]] - width + 1, 0), 1)
            np.add.at(change, hits[which[size == m]] + 1, -1)
            starts = np.flatnonzero(np.cumsum(change)[:len(hashes) - width + 1])
            if len(starts):
                found += self._near(hashes, starts, self.items[int(m)], width)
        return sorted(found, key=lambda x: (x["first_word"], x["item_id"]))

    def _near(self, hashes: np.ndarray, starts: np.ndarray, group: dict, width: int) -> list[dict]:
        base = int(starts[0])
        prints = simhash_windows(hashes[base:int(starts[-1]) + width], starts - base, width)
        blocks = block_values(prints, self.radius).ravel()
        low = np.searchsorted(group["blocks"], blocks, "left")
        reach = np.searchsorted(group["blocks"], blocks, "right") - low
        window = np.repeat(np.arange(len(blocks)) // (self.radius + 1), reach)
        item = group["owner"][np.arange(len(window)) + np.repeat(low - np.cumsum(reach) + reach, reach)]
        pair = np.unique(item * len(starts) + window)
        item, window = pair // len(starts), pair % len(starts)
        apart = np.bitwise_count(prints[window] ^ group["prints"][item])
        near = apart <= self.radius
        best: dict[int, dict] = {}
        for i, w in zip(item[near].tolist(), starts[window[near]].tolist()):
            alike = group["items"][i].likeness(hashes[w:w + width])
            if alike >= self.similarity and alike > best.get(i, {"similarity": 0})["similarity"]:
                best[i] = {"first_word": w, "words": width + SHINGLE - 1, "similarity": alike}
        return [{"item_id": x, **match} for i, match in best.items() for x in group["items"][i].ids]


@F.arrow_udf(ArrayType(LongType()))
def _shingles(text: pa.Array) -> pa.Array:
    """Shingles of each text, in order; none for a text of fewer than five words."""
    words = hash_words(text)
    hashes, _, bounds = hash_shingles(words, SHINGLE)
    long = np.diff(words.bounds) >= SHINGLE
    return pa.array([hashes[a:b].view(np.int64) if x else [] for a, b, x in zip(bounds[:-1], bounds[1:], long)], pa.list_(pa.int64()))


def weighted_items(benchmark: DataFrame, item_id: str, item_text: str) -> DataFrame:
    """``ids, shingles``: every different item with its shingles and their weights, in order."""
    items = stored(benchmark.where(F.col(item_id).isNotNull()).groupBy(_shingles(item_text).alias("hashes"))
                   .agg(F.collect_list(F.col(item_id).cast("bigint")).alias("ids"))
                   .where(F.size("hashes").between(1, 0xFFFF)).withColumn("item", F.monotonically_increasing_id()), "items")
    in_items = items.select(F.explode(F.array_distinct("hashes")).alias("hash")).groupBy("hash").agg((1 / F.count("*")).alias("weight"))
    rows = items.select("item", F.posexplode("hashes").alias("at", "hash")).join(in_items, "hash")
    return (rows.groupBy("item").agg(F.array_sort(F.collect_list(F.struct("at", "hash", "weight"))).alias("shingles"))
            .join(items.select("item", "ids"), "item").select("ids", "shingles"))


def benchmark_matches(spark: SparkSession, benchmark: DataFrame, text: Column,
                      item_id: str = "item_id", item_text: str = "text") -> Column:
    """Array column of the benchmark items a text contains, with their best window.

    Items of fewer than five words, or of none, cannot be told from ordinary
    prose and never match; nor does a NULL or empty text. Repeated items all
    match. The items reach the tasks in groups of about ``GROUP_SHINGLES``, each
    a broadcast of bounded size.
    """
    found, group, size = [], [], 0
    for row in weighted_items(benchmark, item_id, item_text).toLocalIterator():
        hashes = np.array([x.hash for x in row.shingles], np.int64).view(np.uint64)
        group.append((row.ids, hashes, np.array([x.weight for x in row.shingles])))
        size += len(hashes)
        if size >= GROUP_SHINGLES:
            found.append(_matches_of(spark, BenchmarkIndex(group), text))
            group, size = [], 0
    if group or not found:
        found.append(_matches_of(spark, BenchmarkIndex(group), text))
    return F.concat(*found)


def _matches_of(spark: SparkSession, index: BenchmarkIndex, text: Column) -> Column:
    shared = spark.sparkContext.broadcast(index)

    @F.arrow_udf(MATCHES)
    def matches(column: pa.Array) -> pa.Array:
        found = []
        for part in slices(column):
            hashes, _, bounds = hash_shingles(hash_words(part), SHINGLE)
            hit = np.concatenate(([0], np.cumsum(shared.value.maybe[hashes & np.uint64((1 << 20) - 1)])))
            some = hit[bounds[1:]] > hit[bounds[:-1]]
            found += [shared.value.search(hashes[a:b]) if x else []
                      for a, b, x in zip(bounds[:-1].tolist(), bounds[1:].tolist(), some.tolist())]
        return pa.array(found, pa.list_(pa.struct([("item_id", pa.int64()), ("first_word", pa.int64()),
                                                   ("words", pa.int32()), ("similarity", pa.float64())])))

    return matches(text)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document: where, and how similar the passage is."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return (docs.select("doc_id", F.explode(benchmark_matches(spark, benchmark, F.col("text"))).alias("m"))
            .select("doc_id", "m.*"))
