"""N-gram Jaccard join: documents whose word shingles are at least 80 % the same.

MinHash values of the five-word shingles are cut into bands; texts that agree in
a whole band are candidates. Bands and rows follow from the wanted recall.
Texts with the same shingles are one text from the start. In a band's bucket of
few texts every pair is compared. In a larger one each text is first compared
with two leaders: the text that meets most others over all bands, which in a
group of edited copies is the one they were made from, and one drawn anew for
every band. Pairs are verified on their full shingle sets, and linked texts form
classes. Texts of a large bucket that are then still outside its largest class
are compared with all texts of the bucket, in blocks, so no class is left in
parts. Links are counted last, over every pair of texts of a class.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrack.llm.stored import Steps
from skytrack.llm.words import hash_shingles, hash_words, mix, slices
from skytrack.operators.graph import connected_components

SIMILARITY = 0.8
RECALL = 0.999
MOST_HASHES = 160
SMALL_BUCKET = 8  # texts up to which all pairs of a bucket are compared
BLOCK_BYTES = 1 << 18  # text in a block of a large bucket, about
CLASS_BLOCK_BYTES = 1 << 22  # text in a block of a class, about
TEXT_BYTES = 1 << 10  # added to each text's size there, which bounds the texts of a block
SHINGLES_AT_ONCE = 1 << 11


def choose_bands(similarity: float = SIMILARITY, recall: float = RECALL, most: int = MOST_HASHES) -> tuple[int, int]:
    """(bands, rows): most rows whose bands find a pair at ``similarity`` with this recall."""
    best = (most, 1)
    for rows in range(1, 20):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - similarity ** rows))
        if bands * rows <= most:
            best = (bands, rows)
    return best


def signature(text: Column, bands: int, rows: int) -> Column:
    """Struct of ``content``, a hash of the shingles, and ``bands``, the band hashes.

    Both are NULL for a text without words: there is nothing to compare.
    """

    @F.arrow_udf("content bigint, bands array<bigint>")
    def sign(column: pa.Array) -> pa.Array:
        parts = [_signatures(part, bands, rows) for part in slices(column)]
        full = np.concatenate([np.zeros(0, bool), *(p[0] for p in parts)])
        content = np.zeros(len(column), np.uint64)
        values = np.concatenate([np.zeros((0, bands + 1), np.uint64), *(p[1] for p in parts)])
        content[full] = values[:, 0]
        ends = np.concatenate(([0], np.cumsum(full * bands)))
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                         pa.array(np.ascontiguousarray(values[:, 1:]).view(np.int64).ravel()))
        return pa.StructArray.from_arrays([pa.array(content.view(np.int64), mask=~full), lists], ["content", "bands"])

    return sign(text)


def _signatures(column: pa.Array, bands: int, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Which texts have words; and for those the content hash and band hashes, one row each."""
    hashes, _, bounds = hash_shingles(hash_words(column))
    full = np.diff(bounds) > 0
    starts = bounds[:-1][full]
    out = np.zeros((len(starts), bands + 1), np.uint64)
    if len(starts):
        out[:, 0] = mix(np.add.reduceat(hashes, starts))
        factors = np.random.default_rng(5).integers(1, 1 << 63, bands * rows, np.uint64) | np.uint64(1)
        for i, factor in enumerate(factors):
            band = 1 + i // rows
            out[:, band] = mix(out[:, band] + np.minimum.reduceat(hashes * factor, starts))
    return full, out


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    for part in slices(column):
        hashes, _, bounds = hash_shingles(hash_words(part))
        for begin, end in zip(bounds[:-1], bounds[1:]):
            yield np.unique(hashes[begin:end])


def jaccard(one: Column, other: Column) -> Column:
    """Jaccard similarity of two texts' shingle sets."""

    @F.arrow_udf("double")
    def compare(a: pa.Array, b: pa.Array) -> pa.Array:
        found = []
        for left, right in zip(shingle_sets(a), shingle_sets(b)):
            both = len(np.intersect1d(left, right, assume_unique=True))
            found.append(both / max(1, len(left) + len(right) - both))
        return pa.array(found, pa.float64())

    return compare(one, other)


def shared_buckets(texts: DataFrame) -> DataFrame:
    """``id, value, n`` of ``texts(id, bands)`` in every bucket of n > 1 texts.

    The value of a bucket differs between bands. Counting ids, not rows, lets
    the count and the join read one shuffle.
    """
    members = texts.select("id", F.explode("bands").alias("value")).repartition("value")
    return members.join(members.groupBy("value").agg(F.count("id").alias("n")).where("n > 1"), "value")


def candidate_pairs(members: DataFrame) -> DataFrame:
    """Pairs ``a < b`` of texts to compare first, from the members of shared buckets."""
    reach = members.groupBy("id").agg(F.sum("n").alias("reach"))
    small = (members.where(F.col("n") <= SMALL_BUCKET).groupBy("value")
             .agg(F.collect_list("id").alias("ids"))
             .select("ids", F.explode("ids").alias("a")).select("a", F.explode("ids").alias("b")))
    large = members.where(F.col("n") > SMALL_BUCKET)
    leaders = (large.join(reach, "id").groupBy("value")
               .agg(F.max(F.struct("reach", "id"))["id"].alias("central"),
                    F.min(F.struct(F.xxhash64("id", "value"), "id"))["id"].alias("drawn")))
    large = (large.join(leaders, "value")
             .select(F.col("id").alias("a"), F.explode(F.array("central", "drawn")).alias("b")))
    return (small.unionByName(large).where("a != b")
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def links_between_classes(members: DataFrame, classes: DataFrame, words: DataFrame,
                          similarity: float) -> DataFrame:
    """Links that join different classes within large buckets: ``a, b, class_a, class_b``.

    ``classes(id, size, class)`` are the classes so far, ``words(id, text)`` the texts.
    Every text outside the largest class of its bucket is compared with the whole
    bucket. Both sides are dealt into blocks of about ``BLOCK_BYTES``, and each
    pair of blocks is a group of its own. One link a text and class is returned.
    """
    large = members.where(F.col("n") > SMALL_BUCKET).join(classes, "id")
    held = large.groupBy("value", "class").agg(F.count("*").alias("n"), F.sum("size").alias("size"))
    mixed = (held.groupBy("value")
             .agg(F.max(F.struct("n", "class", "size")).alias("top"), F.sum("size").alias("all"), F.count("*").alias("kinds"))
             .where("kinds > 1")
             .select("value", F.col("top.class").alias("main"),
                     F.ceil(F.col("all") / BLOCK_BYTES).alias("blocks"),
                     F.ceil((F.col("all") - F.col("top.size")) / BLOCK_BYTES).alias("asking_blocks")))
    rows = large.drop("n").join(mixed, "value")

    def dealt(number: str) -> Column:
        return F.pmod(F.xxhash64("id"), F.col(number))

    def each(number: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(number) - 1))

    asking = rows.where("class != main").select(
        "value", "id", "class", F.lit(True).alias("asks"), dealt("asking_blocks").alias("i"), each("blocks").alias("j"))
    asked = rows.select(
        "value", "id", "class", F.lit(False).alias("asks"), each("asking_blocks").alias("i"), dealt("blocks").alias("j"))

    def compare(group: pa.Table) -> pa.Table:
        asks = group["asks"].to_numpy()
        ids, kinds = group["id"].to_numpy(), group["class"].to_numpy()
        texts = group["text"].combine_chunks()
        ours, theirs = np.flatnonzero(asks), np.flatnonzero(~asks)
        sets = list(shingle_sets(texts.take(pa.array(ours))))
        sizes = np.array([len(x) for x in sets])
        every = np.concatenate([np.zeros(0, np.uint64), *sets])
        order = np.argsort(every)
        every, owner = every[order], np.repeat(np.arange(len(ours)), sizes)[order]
        found = {}
        for other, own in zip(theirs, shingle_sets(texts.take(pa.array(theirs)))):
            low, high = np.searchsorted(every, own, "left"), np.searchsorted(every, own, "right")
            reach = high - low
            at = np.arange(reach.sum()) + np.repeat(low - np.cumsum(reach) + reach, reach)
            both = np.bincount(owner[at], minlength=len(ours))
            near = (both >= similarity * (sizes + len(own) - both)) & (kinds[ours] != kinds[other])
            for asker in ours[near]:
                found.setdefault((ids[asker], kinds[other]), (ids[asker], ids[other], kinds[asker], kinds[other]))
        links = np.array(list(found.values()), np.int64).reshape(-1, 4)
        return pa.table([pa.array(x) for x in links.T], ["a", "b", "class_a", "class_b"])

    return (asking.unionByName(asked).join(words, "id").groupBy("value", "i", "j")
            .applyInArrow(compare, "a bigint, b bigint, class_a bigint, class_b bigint"))


def shared_shingles(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many shingles each text of ``left`` has in common with each of ``right``."""
    _, number, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    several = count > 1
    owner, number = owner[several[number]], (np.cumsum(several) - 1)[number[several[number]]]
    order = np.argsort(number)
    owner, number = owner[order], number[order]
    both = np.zeros((len(left), len(right)), np.float32)
    for first in range(0, int(several.sum()), SHINGLES_AT_ONCE):
        low, high = np.searchsorted(number, [first, first + SHINGLES_AT_ONCE])
        has = np.zeros((len(sets), SHINGLES_AT_ONCE), np.float32)
        has[owner[low:high], number[low:high] - first] = 1
        both += has[left] @ has[right].T
    return both


def count_links(classes: DataFrame, words: DataFrame, similarity: float) -> DataFrame:
    """``id, links``: the number of similar texts of every text that has any.

    ``classes(id, size, class)`` are whole, so similar texts share a class.
    Each class is dealt into blocks, and each pair of blocks is a group of its
    own that returns one sum a text.
    """
    blocks = F.ceil(F.sum(F.col("size") + TEXT_BYTES) / CLASS_BLOCK_BYTES)
    rows = classes.join(classes.groupBy("class").agg(F.count("*").alias("n"), blocks.alias("blocks")).where("n > 1"), "class")
    dealt = (rows.where("n > 2").withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
             .select("class", "id", "own", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))

    def count(group: pa.Table) -> pa.Table:
        ids, own = group["id"].to_numpy(), group["own"].to_numpy()
        i, j = group["i"][0].as_py(), group["j"][0].as_py()
        sets = list(shingle_sets(group["text"].combine_chunks()))
        sizes = np.array([len(x) for x in sets])
        left, right = np.flatnonzero(own == i), np.flatnonzero(own == j)
        links = np.zeros(len(ids), np.int64)
        for a, both in zip(left, shared_shingles(sets, left, right).astype(np.int32)):
            near = both / (sizes[a] + sizes[right] - both) >= similarity
            links[a] += near.sum() - (i == j)  # a text is similar to itself
            if i != j:
                links[right] += near
        return pa.table({"id": ids, "links": links})

    counted = dealt.join(words, "id").groupBy("class", "i", "j").applyInArrow(count, "id bigint, links bigint")
    # Two texts are a class only by their link.
    return (counted.unionByName(rows.where("n = 2").select("id", F.lit(1).cast("bigint").alias("links")))
            .groupBy("id").agg(F.sum("links").alias("links")))


def similar_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = SIMILARITY,
                  recall: float = RECALL, with_links: bool = True) -> DataFrame:
    """Class and links of every document: ``key, class_id, n_links, text_id``.

    ``text_id`` is the smallest key among documents with the same shingles,
    ``class_id`` the smallest key of the class; ``n_links`` counts the other
    documents of the same text and the different texts similar to it, and is left
    out without ``with_links``. A document without words is a class of its own.
    Keys are integers; rows that repeat a key and text count once.
    """
    steps = Steps(docs.sparkSession)
    bands, rows = choose_bands(similarity, recall)
    texts = docs.select(F.col(key).cast("bigint").alias("id"), F.col(text).alias("text")).where(F.col("id").isNotNull())
    signed = steps.store(texts.select("id", F.octet_length("text").cast("bigint").alias("size"),
                                 signature(F.col("text"), bands, rows).alias("s"))
                    .select("id", "size", "s.*"), "signatures")
    different = steps.store(signed.where(F.col("content").isNotNull()).groupBy("content")
                       .agg(F.min(F.struct("id", "size", "bands")).alias("first"), F.count("*").alias("copies"))
                       .select("content", "copies", "first.*"), "texts")
    members = steps.store(shared_buckets(different), "members")
    pairs = steps.store(candidate_pairs(members), "pairs")
    # Stored, its size is known, and Spark can choose the join by it.
    wanted = steps.store(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "compared-ids")
    words = steps.store(texts.join(wanted, "id").dropDuplicates(["id"]), "compared")
    links = steps.store(pairs.join(words.select(F.col("id").alias("a"), F.col("text").alias("one")), "a")
                   .join(words.select(F.col("id").alias("b"), F.col("text").alias("other")), "b")
                   .select("a", "b", jaccard(F.col("one"), F.col("other")).alias("similarity"))
                   .where(F.col("similarity") >= similarity).select("a", "b"), "links")
    found = connected_components(links.select(F.explode(F.array("a", "b")).alias("node")).distinct(),
                                 links.select(F.col("a").alias("src"), F.col("b").alias("dst")))
    classes = steps.store(different.select("id", "size").join(found.withColumnRenamed("node", "id"), "id", "left")
                     .select("id", "size", F.coalesce("component", "id").alias("class")), "classes")
    more = steps.store(links_between_classes(members, classes, words, similarity), "links-between-classes")
    steps.drop("members", "pairs", "compared-ids")
    joined = connected_components(more.select(F.explode(F.array("class_a", "class_b")).alias("node")).distinct(),
                                  more.select(F.col("class_a").alias("src"), F.col("class_b").alias("dst")))
    whole = (classes.join(joined.withColumnRenamed("node", "class"), "class", "left")
             .select("id", "size", F.coalesce("component", "class").alias("class")))
    named = different.select("id", "content", "copies").join(whole.drop("size"), "id")
    if with_links:
        named = named.join(count_links(whole, words, similarity), "id", "left")
    else:
        named = named.withColumn("links", F.lit(0))
        steps.drop("compared")
    named = named.select("content", F.col("id").alias("text_id"), F.col("class").alias("class_id"),
                         (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    found = signed.select("id", "content").join(named, "content", "left").select(
        F.col("id").alias(key), F.coalesce("class_id", "id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), F.coalesce("text_id", "id").alias("text_id"))
    return found if with_links else found.drop("n_links")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near copies of every document, and how many others it is linked to."""
    return similar_texts(spark.read.parquet(f"{folder}/documents.parquet"))
