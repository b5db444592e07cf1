"""Remove long passages that occur more than once in a corpus.

A byte goes if any string of ``LENGTH`` bytes that covers it also starts
somewhere else. Comparing every such string would shuffle every byte of the
corpus many times over, so strings are first grouped by content: each has an
anchor, the ``GRAM``-byte part of it with the least hash. Equal strings have
equal anchors at equal offsets. Neighbouring strings with one anchor form a run.
Where a text says one short phrase over and over, equal runs follow each other;
they are one row, with their number.

1. Runs whose anchor occurs once in the corpus hold nothing repeated.
2. Runs that occur more than once as a whole are repeated as a whole.
3. Of the others, around the ends of repeated passages, one of each kind is
   compared string by string. Their bytes are sent to groups of whole anchors;
   an anchor with very many kinds of runs is split over several groups, whose
   different strings meet in a last step.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from skytrack.llm.stored import Steps
from skytrack.llm.syncmers import _least
from skytrack.llm.words import _BASE, _BASE_INVERSE, _BYTE_VALUES, SEGMENT_BYTES, mix, powers, text_bytes

LENGTH = 400
GRAM = 100
_PLACE = np.uint64((1 << 22) - 1)
RUNS = "array<struct<anchor: bigint, content: bigint, begin: int, width: int, times: int>>"
GROUP_RUNS = 1024  # runs compared together in a task, about
ANCHOR_RUNS = 8192  # kinds of runs with one anchor compared together; more are split


class Runs:
    """Runs of the strings of one stretch of bytes; strings do not cross ``bounds``."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, length: int, gram: int):
        self.length = length
        self.total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * powers(_BASE, len(data)), out=self.total[1:])
        self.undo = powers(_BASE_INVERSE, len(data) + 1)
        self.begin = self.end = self.at = np.zeros(0, np.int64)
        if len(data) < length:
            return
        grams = (self.total[gram:] - self.total[:-gram]) * self.undo[:len(data) + 1 - gram]
        keys = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
        at = (_least(keys, length - gram + 1) & _PLACE).astype(np.int64)
        owner = np.searchsorted(bounds, np.arange(len(at)), "right")
        inside = bounds[np.minimum(owner, len(bounds) - 1)] >= np.arange(len(at)) + length
        edge = np.flatnonzero((at[1:] != at[:-1]) | (owner[1:] != owner[:-1]) | (inside[1:] != inside[:-1])) + 1
        begin = np.concatenate(([0], edge))
        end = np.concatenate((edge, [len(at)]))
        keep = inside[begin]
        self.begin, self.end, self.at = begin[keep], end[keep], at[begin[keep]]
        self.anchor = mix(grams[self.at])

    def content(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.total[end] - self.total[begin]) * self.undo[begin])


def _stretches(data: np.ndarray, length: int) -> Iterator[tuple[int, np.ndarray]]:
    """Stretches of a long text whose strings together are all of its strings."""
    for low in range(0, max(1, len(data) - length + 1), SEGMENT_BYTES):
        yield low, data[low:low + SEGMENT_BYTES + length - 1]


def find_runs(text: Column, length: int = LENGTH, gram: int = GRAM) -> Column:
    """All runs of a text; ``begin`` is its first string, ``width`` one less than its strings.

    ``times`` equal runs follow each other from ``begin`` on.
    """

    @F.arrow_udf(RUNS)
    def runs(column: pa.Array) -> pa.Array:
        data, bounds = text_bytes(column)
        found, counts, first = [], np.zeros(len(column), np.int64), 0
        while first < len(column):
            last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + SEGMENT_BYTES, "right")) - 1)
            part = data[bounds[first]:bounds[last]]
            own = bounds[first:last + 1] - bounds[first]
            for low, stretch in _stretches(part, length) if last == first + 1 else [(0, part)]:
                r = Runs(stretch, own[1:] if last > first + 1 else np.array([len(stretch)]), length, gram)
                if len(r.begin):
                    # The place of the anchor in the run is part of its content.
                    content = r.content(r.begin, r.end - 1 + length) + (r.at - r.begin).astype(np.uint64)
                    again = (r.begin[1:] == r.end[:-1]) & (r.anchor[1:] == r.anchor[:-1]) & (content[1:] == content[:-1])
                    new = np.flatnonzero(np.concatenate(([True], ~again)))
                    begin, times = r.begin[new], np.diff(np.append(new, len(content)))
                    text_no = np.searchsorted(own, begin + low, "right") - 1
                    counts += np.bincount(text_no + first, minlength=len(column))
                    found.append((r.anchor[new], content[new], begin + low - own[text_no], r.end[new] - begin - 1, times))
            first = last
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 5
        rows = pa.StructArray.from_arrays(
            [pa.array(columns[0].view(np.int64)), pa.array(columns[1].view(np.int64)),
             *(pa.array(c.astype(np.int32)) for c in columns[2:])], ["anchor", "content", "begin", "width", "times"])
        return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32()), rows)

    return runs(text)


def hash_strings(data: np.ndarray, bounds: np.ndarray, length: int) -> np.ndarray:
    """A hash of each string of each run, in order; some runs at a time, to bound the memory."""
    found, first = [np.zeros(0, np.uint64)], 0
    while first < len(bounds) - 1:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + SEGMENT_BYTES, "right")) - 1)
        part = data[bounds[first]:bounds[last]]
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[part] * powers(_BASE, len(part)), out=total[1:])
        every = mix((total[length:] - total[:-length]) * powers(_BASE_INVERSE, len(part) + 1)[:len(part) + 1 - length])
        ends = bounds[first + 1:last + 1] - bounds[first]
        across = np.zeros(len(every) + 1, np.int8)  # strings that begin in one run and end in the next
        across[ends[:-1] - length + 1] = 1
        across[ends[:-1]] -= 1
        found.append(every[np.cumsum(across[:-1]) == 0])
        first = last
    return np.concatenate(found)


def same_strings(length: int) -> Callable[[pa.Table], pa.Table]:
    """Compares the strings of the runs in a group: ``bytes`` of each run, from ``begin`` on.

    Returns stretches of repeated strings. For split anchors also one of each
    different string, with its hash as ``string``, to meet those of other groups.
    """

    def compare(group: pa.Table) -> pa.Table:
        parts = group["bytes"].combine_chunks().cast(pa.large_binary())
        bounds = np.frombuffer(parts.buffers()[1], np.int64)[parts.offset:parts.offset + len(parts) + 1]
        data = np.frombuffer(parts.buffers()[2], np.uint8)[bounds[0]:bounds[-1]]
        bounds = bounds - bounds[0]
        size = np.diff(bounds) - length + 1
        run = np.repeat(np.arange(len(size), dtype=np.int32), size)
        at = (np.arange(len(run)) - np.repeat(np.cumsum(size) - size, size)).astype(np.int32)
        strings = hash_strings(data, bounds, length)
        _, one, kind, count = np.unique(strings, return_index=True, return_inverse=True, return_counts=True)
        again = count[kind] > 1
        edge = np.diff(np.concatenate(([False], again, [False])).astype(np.int8))
        seams = np.concatenate(([False], (run[1:] != run[:-1]) & again[1:] & again[:-1], [False]))
        first, last = np.flatnonzero((edge > 0) | seams), np.flatnonzero((edge < 0) | seams) - 1
        open_ = one[group["split"].to_numpy()[run[one]]]
        owner = np.concatenate((run[first], run[open_]))
        begin = group["begin"].to_numpy()[owner]
        return pa.table({
            "key": group["key"].take(pa.array(owner)), "print": group["print"].take(pa.array(owner)),
            "begin": pa.array((begin + np.concatenate((at[first], at[open_]))).astype(np.int32)),
            "end": pa.array((begin + np.concatenate((at[last], at[open_])) + length).astype(np.int32)),
            "string": pa.array(np.concatenate((np.zeros(len(first), np.int64), strings[open_].view(np.int64))),
                               mask=np.arange(len(owner)) < len(first))})

    return compare


def keyed(docs: DataFrame, key: str, text: str, **more: Column) -> DataFrame:
    """``key, print, text``: a document is known by its key and a hash of its text.

    So keys may repeat or be missing. Rows alike in both have the same repeats.
    """
    return docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("print"), F.col(text).alias("text"),
                       *(c.alias(n) for n, c in more.items()))


def of_document(one: DataFrame, other: DataFrame) -> Column:
    return one["key"].eqNullSafe(other["key"]) & (one["print"] == other["print"])


def repeated_spans(docs: DataFrame, key: str = "doc_id", text: str = "text",
                   length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """``key, print, begins, ends``: stretches of bytes of each text that are repeated.

    Stretches may overlap. Texts without any are left out; matches never cross texts.
    """
    steps = Steps(docs.sparkSession)
    texts = keyed(docs, key, text).where(F.octet_length("text") >= length)
    every = steps.store(texts.select("key", "print", F.explode(find_runs(F.col("text"), length, gram)).alias("r"))
                        .select("key", "print", "r.*"), "runs")
    anchors = steps.store(every.groupBy("anchor").agg(F.sum("times").alias("n")).where("n > 1").select("anchor"), "anchors")
    runs = steps.store(every.join(anchors, "anchor"), "runs-with-common-anchor")
    steps.drop("runs", "anchors")
    kinds = steps.store(runs.groupBy("anchor", "content").agg(
        F.sum("times").alias("n"), *(F.first(c).alias(c) for c in ("key", "print", "begin", "width"))), "kinds-of-runs")
    mixed = steps.store(kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.min("n").alias("least"))
                        .where("kinds > 1 and least = 1").select("anchor", "kinds"), "anchors-to-compare")
    compare = steps.store(kinds.join(mixed, "anchor"), "runs-to-compare")
    groups = max(1, compare.count() // GROUP_RUNS)
    parts = F.ceil(F.col("kinds") / ANCHOR_RUNS)
    wanted = (compare.withColumn("split", parts > 1)
              .withColumn("group", F.struct(F.pmod("anchor", F.lit(groups)).alias("anchors"),
                                            F.pmod(F.xxhash64("content"), parts).alias("part")))
              .groupBy("key", "print").agg(F.collect_list(F.struct("group", "split", "begin", "width")).alias("runs")))
    bytes_ = F.substring(F.col("text").cast("binary"), F.col("r.begin") + 1, F.col("r.width") + length)
    found = steps.store(texts.join(wanted, of_document(texts, wanted))
                   .select(texts["key"], texts["print"], "text", F.explode("runs").alias("r"))
                   .select("key", "print", "r.group", "r.split", "r.begin", bytes_.alias("bytes"))
                   .groupBy("group").applyInArrow(same_strings(length), StructType(
                       [*runs.select("key", "print", "begin", F.col("begin").alias("end")).schema,
                        StructField("string", LongType())])), "repeated-strings")
    steps.drop("anchors-to-compare", "runs-to-compare")
    partly = found.where("string is null").unionByName(
        found.where("string is not null").withColumn("n", F.count("*").over(Window.partitionBy("string"))).where("n > 1").drop("n"))
    whole = (runs.join(kinds.where("n > 1").select("anchor", "content"), ["anchor", "content"])
             .select("key", "print", "begin", (F.col("begin") + F.expr("times * (width + 1)") - 1 + length).alias("end")))
    # A set, as rows alike in key and text each bring the same stretches.
    return (partly.drop("string").unionByName(whole).groupBy("key", "print")
            .agg(F.collect_set(F.struct("begin", "end")).alias("spans"))
            .select("key", "print", F.col("spans.begin").alias("begins"), F.col("spans.end").alias("ends")))


def without_spans(text: Column, begins: Column, ends: Column) -> Column:
    """Struct ``kept`` (remaining bytes), ``n_removed`` and ``n_spans`` (maximal removed stretches).

    A later filter on the result does not make Spark cut every text once more,
    in further Python workers.
    """

    @F.arrow_udf("kept binary, n_removed bigint, n_spans bigint")
    def cut(column: pa.Array, begins: pa.Array, ends: pa.Array) -> pa.Array:
        kept, removed, stretches = [], [], []
        for text, begin, end in zip(column, begins, ends):
            data = (text.as_py() or "").encode()
            if not begin.is_valid:
                kept.append(data)
                removed.append(0)
                stretches.append(0)
                continue
            change = np.zeros(len(data) + 1, np.int64)
            np.add.at(change, begin.values.to_numpy(), 1)
            np.add.at(change, end.values.to_numpy(), -1)
            gone = np.cumsum(change)[:-1] > 0
            kept.append(np.frombuffer(data, np.uint8)[~gone].tobytes())
            removed.append(int(gone.sum()))
            stretches.append(int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()))
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(removed, pa.int64()),
                                           pa.array(stretches, pa.int64())], ["kept", "n_removed", "n_spans"])

    # Spark repeats only deterministic functions.
    return cut.asNondeterministic()(text, begins, ends)


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", keep: list[str | Column] | None = None,
                   length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """``row, cut`` of every document: its columns ``keep`` (all, unless given), and what remains of its text."""
    spans = repeated_spans(docs, key, text, length, gram)
    rows = keyed(docs, key, text, row=F.struct(*(keep or docs.columns)))
    return (rows.join(spans, of_document(rows, spans), "left")
            .select("row", without_spans(F.col("text"), F.col("begins"), F.col("ends")).alias("cut")))


def repeat_report(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is repeated elsewhere, and a digest of what remains."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs, keep=["doc_id"]).select(
        "row.doc_id", (F.octet_length("cut.kept") + F.col("cut.n_removed")).cast("bigint").alias("n_bytes"),
        "cut.n_removed", "cut.n_spans", F.sha2("cut.kept", 256).alias("kept_sha256"))
