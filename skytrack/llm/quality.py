"""Quality selection by importance resampling.

Two generative models of hashed n-grams are counted: one over texts labelled
good (the target), one over all texts. The log ratio of the probabilities they
give a text, for a passage of ``PASSAGE`` n-grams, is its importance weight, so
length neither helps nor harms a text. Documents are then drawn without
replacement in proportion to their weights: the Gumbel top-k rule adds a random
Gumbel number to each log weight and keeps the k largest sums.

N-grams are pairs of neighbouring words and runs of character classes (capital,
small letter, digit, blank, or the mark itself), so layout debris shows as well
as wording.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrack.llm.stored import stored
from skytrack.llm.words import hash_words, mix, slices, text_bytes

BUCKETS = 1 << 15
PRIOR = 10_000  # n-grams by which the target model is smoothed towards the other
TARGET_TEXTS = 20_000  # labelled good texts the target model is counted on, at most
WORD_BUCKETS = 1 << 10  # few, so that each is well filled by a small corpus too
CLASS_RUN = 5  # character classes in an n-gram
PASSAGE = 50  # n-grams in the passage that a log weight stands for
FEW = 30  # different n-grams at which a text counts half: less says little about it
LEAST_LOG_WEIGHT = -10.0  # k is the number of documents above this log weight
SLICE_BYTES = 1 << 20  # text scored at once in a task
_STEPS = 1000  # resolution of the k-th largest sum


def _classes() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    for low, high in (("A", "Z"), ("a", "z"), ("0", "9")):
        table[ord(low):ord(high) + 1] = ord(low)
    table[128:] = ord("a")
    return table


_CLASS = _classes()


def ngram_buckets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bucket, text number) of every n-gram of the texts, in no special order."""
    words = hash_words(column)
    text = np.repeat(np.arange(len(column)), np.diff(words.bounds))
    same = text[1:] == text[:-1]
    pairs = mix(words.hashes[:-1] + words.hashes[1:] * np.uint64(3)) % np.uint64(WORD_BUCKETS - 1) + np.uint64(1)
    # A word said twice in a row is one n-gram whatever the word is.
    pairs[words.hashes[1:] == words.hashes[:-1]] = 0
    data, bounds = text_bytes(column)
    kind = _CLASS[data]
    begins = np.concatenate(([True], kind[1:] != kind[:-1]))[:len(kind)]
    begins[bounds[:-1][np.diff(bounds) > 0]] = True
    changed = np.flatnonzero(begins)
    kind, owner = kind[changed].astype(np.uint64), np.searchsorted(bounds, changed, "right") - 1
    runs = kind.copy()
    for j in range(1, CLASS_RUN):
        runs[:-j] = runs[:-j] * np.uint64(257) + np.where(owner[j:] == owner[:-j], kind[j:], np.uint64(0))
    runs = mix(runs) % np.uint64(BUCKETS - WORD_BUCKETS) + np.uint64(WORD_BUCKETS)
    return np.concatenate([pairs[same], runs]).astype(np.int64), np.concatenate([text[:-1][same], owner])


def count_ngrams(texts: DataFrame) -> np.ndarray:
    """N-grams per bucket over the single text column; one row per bucket reaches the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for part in slices(batch.column(0), SLICE_BYTES):
                total += np.bincount(ngram_buckets(part)[0], minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = np.zeros(BUCKETS)
    for row in texts.mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n")).toLocalIterator():
        counts[row[0]] = row[1]
    return counts


def learn_quality(spark: SparkSession, docs: DataFrame, labels: DataFrame, key: str = "doc_id",
                  text: str = "text") -> Callable[[Column], Column]:
    """Count both models; returns the function from a text column to its log weight.

    At most ``TARGET_TEXTS`` rows of ``labels(key, quality)`` with quality 1
    define the target. Without any, every log weight is 0.
    """
    good = (labels.where((F.col("quality") == 1) & F.col(key).isNotNull()).select(key)
            .orderBy(F.xxhash64(F.lit("quality"), key), key).limit(TARGET_TEXTS))
    texts = docs.where(F.length(text) > 0)
    target = count_ngrams(texts.join(F.broadcast(good), key, "left_semi").select(text))
    raw = count_ngrams(texts.select(text))
    share = (raw + 1) / (raw.sum() + BUCKETS)
    # The target is smoothed towards the raw model, so rare n-grams say little.
    ratio = np.log((target + PRIOR * share) / (target.sum() + PRIOR) / share)
    shared = spark.sparkContext.broadcast(ratio if target.sum() else np.zeros(BUCKETS))

    @F.arrow_udf("double")
    def log_weight(column: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *(passage_weights(part, shared.value) for part in slices(column, SLICE_BYTES))]))

    return log_weight


def passage_weights(column: pa.Array, ratio: np.ndarray) -> np.ndarray:
    """Log weight of each text: its mean log ratio, for a passage of ``PASSAGE`` n-grams.

    The mean is drawn towards 0 in texts of few different n-grams; a text said
    ten times over weighs what it weighs once.
    """
    bucket, owner = ngram_buckets(column)
    total = np.bincount(owner, ratio[bucket], len(column))
    count = np.bincount(owner, minlength=len(column))
    different = np.bincount(np.unique(owner * BUCKETS + bucket) // BUCKETS, minlength=len(column))
    return PASSAGE * total / np.maximum(count, 1) * different / (different + FEW)


def gumbel(key: Column, seed: int) -> Column:
    """A standard Gumbel number that depends on the key and seed alone."""
    u = (F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return -F.log(-F.log(u))


def top_k_from(sums: DataFrame, k: int) -> float:
    """Least value of column ``sum`` among the k largest, to 1/``_STEPS``."""
    cells = sums.groupBy(F.floor(F.greatest(F.least("sum", F.lit(100.0)), F.lit(-100.0)) * _STEPS).alias("cell")).count()
    seen = 0
    for cell, n in sorted(cells.collect(), reverse=True):
        seen += n
        if seen >= k:
            return cell / _STEPS if cell > -100 * _STEPS else float("-inf")
    return float("-inf")


class Draw(NamedTuple):
    """``scored`` has ``row, log_weight, noise`` of every document; those are drawn whose sum reaches ``edge``."""

    scored: DataFrame
    edge: float
    log_weight: Callable[[Column], Column]


def draw(docs: DataFrame, labels: DataFrame, keep: list[str], key: str = "doc_id", text: str = "text",
         least: float = LEAST_LOG_WEIGHT, seed: int = 1) -> Draw:
    """Draw documents by their weight; ``row`` has their columns ``keep``.

    Rows that repeat key and text are judged alike; an empty or NULL text has
    weight 0 and is drawn like any other.
    """
    weight = learn_quality(docs.sparkSession, docs, labels, key, text)
    scored = stored(docs.select(F.struct(*keep).alias("row"), weight(F.col(text)).alias("log_weight"),
                                gumbel(F.col(key), seed).alias("noise")), "scored")
    k = scored.where(F.col("log_weight") >= least).count()
    edge = top_k_from(scored.select((F.col("log_weight") + F.col("noise")).alias("sum")), k) if k else float("inf")
    return Draw(scored, edge, weight)


def resample(docs: DataFrame, labels: DataFrame, keep: list[str], key: str = "doc_id", text: str = "text",
             least: float = LEAST_LOG_WEIGHT, seed: int = 1) -> DataFrame:
    """``row, log_weight, kept`` of every document; see ``draw``."""
    drawn = draw(docs, labels, keep, key, text, least, seed)
    return drawn.scored.select("row", "log_weight", (F.col("log_weight") + F.col("noise") >= drawn.edge).alias("kept"))


def drawn_documents(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                    least: float = LEAST_LOG_WEIGHT, seed: int = 1) -> DataFrame:
    """The documents that are drawn, with all their columns.

    Texts are scored again as they are written, which is cheaper than to store
    or shuffle them all once more.
    """
    drawn = draw(docs, labels, [key], key, text, least, seed)
    return docs.where(drawn.log_weight(F.col(text)) + gumbel(F.col(key), seed) >= drawn.edge)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Log importance weight of every document and whether the resampling keeps it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return (resample(docs, spark.read.parquet(f"{folder}/labels.parquet"), ["doc_id"])
            .select("row.doc_id", "log_weight", "kept"))
