"""Mix text sources to target weights, in blocks of a fixed number of words.

The words of each source form one stream, cut into blocks. Every output shard
draws how many of its slots each source fills from a multinomial distribution;
the few slots by which the draws miss a source's target are handed over at the
end. A source's n-th slot takes the block that a pseudorandom permutation of the
source's block numbers puts n-th, so each pass over a source uses every block
once. Only block numbers are shuffled; texts are joined to them last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytrack.llm.stored import stored

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 512
SHARD_SLOTS = 1024
TOTAL_SHARE = 1.5  # of all words, taken by the mix
MOST_REPEATS = 2  # times a source may be used up
WEIGHTS = (3, 1, 2)
_PARTS = 4096  # pieces in which the positions of a source's texts are summed
_CELLS = 4096
_ROUNDS = 3


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = TOTAL_SHARE,
                   repeats: int = MOST_REPEATS) -> DataFrame:
    """Target words of each source: ``source, source_no, source_size, target``.

    ``sizes(source, size)``. Sources in code-point order, NULL last, take the
    weights in turn. A source stops at ``repeats`` times its size, and the
    others share what it leaves by weight. In ascending order of the level at
    which they stop, a source is full if its fair part of what the earlier ones
    left exceeds its limit.
    """
    names = Window.orderBy(F.col("source").asc_nulls_last())
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("source_no", F.row_number().over(names) - 1)
               .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                  (F.col("source_no") % len(weights) + 1).cast("int")))
               .withColumn("most", F.col("source_size") * float(repeats)))
    every = Window.partitionBy()
    order = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(every) * share - F.coalesce(F.sum("most").over(earlier), F.lit(0.0))
    rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    full = sources.withColumn("level", left / rest).withColumn(
        "full", F.col("level") * F.col("weight") >= F.col("most"))
    first_open = F.min_by(F.when(~F.col("full"), F.col("level")), F.when(
        ~F.col("full"), F.col("most") / F.col("weight"))).over(every)
    return full.select("source", "source_no", "source_size", F.when(F.col("full"), F.col("most")).otherwise(
        F.col("weight") * first_open).alias("target"))


def pack(rows: DataFrame, block: int) -> DataFrame:
    """Pieces of texts per block: ``source_no, block, key, first_word, at, words``.

    ``rows(key, source_no, size)``. Texts follow each other by hash part and
    key; positions are sums of the parts before plus a sum within the part, so a
    source with most rows is still summed by many tasks. ``at`` is the piece's
    place in its block.
    """
    rows = rows.where("size > 0").withColumn("part", F.pmod(F.xxhash64("key"), F.lit(_PARTS)))
    before = Window.partitionBy("source_no").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (rows.groupBy("source_no", "part").agg(F.sum("size").alias("n"))
             .select("source_no", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base")))
    within = Window.partitionBy("source_no", "part").orderBy("key", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = (rows.withColumn("inside", F.coalesce(F.sum("size").over(within), F.lit(0)))
              .join(parts, ["source_no", "part"])
              .withColumn("begin", F.col("base") + F.col("inside"))
              .withColumn("block", F.explode(F.sequence(F.floor(F.col("begin") / block),
                                                        F.floor((F.col("begin") + F.col("size") - 1) / block)))))
    low = F.greatest("begin", F.col("block") * block)
    high = F.least(F.col("begin") + F.col("size"), (F.col("block") + 1) * block)
    return placed.select("source_no", "block", "key", (low - F.col("begin")).alias("first_word"),
                         (low - F.col("block") * block).alias("at"), (high - low).alias("words"))


def permuted(index: Column, size: Column, seed: list[Column]) -> Column:
    """Place of ``index`` in a pseudorandom permutation of [0, size).

    Each round writes the index as a pair (x, y) and shifts x by a hash of y,
    then y by a hash of x, which can be undone; what does not fit the pairs is
    moved into them by a rotation.
    """
    a = F.greatest(F.lit(1), F.floor(F.sqrt(size)))
    b = F.floor(size / a)

    def shifted(i: Column, r: Column) -> Column:
        y = i % b
        x = (F.floor(i / b) + F.pmod(F.xxhash64(r, *seed, y), a)) % a
        pair = x * b + (y + F.pmod(F.xxhash64(r, *seed, x), b)) % b
        return (F.when(i < a * b, pair).otherwise(i) + F.floor(size / 3) + r + 1) % size

    return F.aggregate(F.sequence(F.lit(1), F.lit(_ROUNDS)), index, shifted)


def draw_slots(spark: SparkSession, targets: DataFrame, block: int, shard_slots: int, seed: int) -> DataFrame:
    """Which block each slot of each shard takes: ``shard, slot, source_no, block, take``."""
    t, n = F.round("target").cast("bigint"), F.col("source_size")
    quotas = (targets.where("source_size > 0").withColumn("words", t)
              .withColumn("pass_slots", F.ceil(n / block))
              .withColumn("quota", F.floor(F.col("words") / n) * F.col("pass_slots")
                          + F.ceil(F.col("words") % n / block))
              .withColumn("end", F.sum("quota").over(Window.orderBy("source_no")))
              .select("source_no", "source_size", "words", "pass_slots", "quota", "end"))
    quotas = stored(quotas, "quotas")
    total = quotas.agg(F.coalesce(F.max("end"), F.lit(0))).first()[0]
    cell = lambda x: F.floor(x * _CELLS / max(total, 1))
    spans = quotas.where("quota > 0").select("source_no", "end", "quota", F.explode(F.sequence(
        cell(F.col("end") - F.col("quota")), cell(F.col("end") - 1))).alias("cell"))
    draws = (spark.range(total).select(F.floor(F.col("id") / shard_slots).alias("shard"),
                                       F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(max(total, 1))).alias("u"))
             .withColumn("cell", cell(F.col("u"))).join(spans, "cell")
             .where("u < end and u >= end - quota")
             .groupBy("shard", "source_no").agg(F.count("*").alias("drawn")))
    counts = stored(draws.withColumn("until", F.sum("drawn").over(
        Window.partitionBy("source_no").orderBy("shard"))).join(quotas, "source_no"), "draws")
    ranged = lambda low, high: F.explode(F.when(high > low, F.sequence(low, high - 1)))
    kept = counts.select("shard", "source_no", ranged(
        F.col("until") - F.col("drawn"), F.least("until", "quota")).alias("n"))
    # Slots drawn beyond a source's quota go to the sources drawn too seldom.
    over = counts.withColumn("extra", F.least("drawn", F.col("until") - F.col("quota"))).where("extra > 0")
    over = over.withColumn("to", F.sum("extra").over(Window.orderBy("shard", "source_no"))).select(
        "shard", ranged(F.col("to") - F.col("extra"), F.col("to")).alias("i"))
    under = (quotas.join(counts.groupBy("source_no").agg(F.sum("drawn").alias("got")), "source_no", "left")
             .withColumn("got", F.coalesce("got", F.lit(0))).withColumn("lack", F.col("quota") - F.col("got"))
             .where("lack > 0").withColumn("to", F.sum("lack").over(Window.orderBy("source_no")))
             .select("source_no", "got", (F.col("to") - F.col("lack")).alias("from"),
                     ranged(F.col("to") - F.col("lack"), F.col("to")).alias("i")))
    repaired = over.join(under, "i").select("shard", "source_no", (F.col("got") + F.col("i") - F.col("from")).alias("n"))
    slots = (kept.unionByName(repaired).join(quotas, "source_no")
             .withColumn("turn", F.floor(F.col("n") / F.col("pass_slots")))
             .withColumn("block", F.col("n") % F.col("pass_slots")))
    until = F.least("source_size", F.col("words") - F.col("turn") * F.col("source_size"))
    slots = slots.withColumn("take", F.least(F.lit(block), until - F.col("block") * block))
    # The last, shorter block of a source keeps its place at the end of each pass.
    whole = F.floor(F.col("source_size") / block)
    place = F.when(F.col("block") < whole, permuted(
        F.col("block"), whole, [F.lit(seed), F.col("source_no"), F.col("turn")])).otherwise(F.col("block"))
    return slots.select("shard", F.xxhash64(F.lit(seed), "source_no", "n").alias("slot"), "source_no",
                        place.alias("block"), "take")


def mix_sources(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text",
                block: int = BLOCK_WORDS, shard_slots: int = SHARD_SLOTS, seed: int = 1,
                **targets) -> tuple[DataFrame, DataFrame]:
    """The mix and the sizes it was made from.

    The mix has a row for each piece of a text in an output block: ``shard,
    slot, at, key, first_word, words``; slots within a shard are ordered by a
    hash. Sizes have ``key, source, size, source_size, target``. Texts that are
    NULL or have no word have size 0 and are never taken; NULL is a source of
    its own. Rows that repeat a key share its pieces. An empty table gives an
    empty mix.
    """
    rows = stored(docs.select(F.col(key).alias("key"), F.col(source).alias("source"), F.coalesce(
        F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint").alias("size")), "sizes")
    goals = stored(source_targets(rows, **targets), "targets")
    sizes = rows.join(goals.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
    slots = draw_slots(docs.sparkSession, goals, block, shard_slots, seed)
    mix = (slots.join(pack(sizes, block), ["source_no", "block"]).where("at < take")
           .select("shard", "slot", "at", "key", "first_word",
                   F.least("words", F.col("take") - F.col("at")).alias("words")))
    return mix, sizes.drop("name", "source_no")


def mixed_blocks(docs: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The mix as text: one row per output block with ``shard, slot, doc_ids, n_words, text``."""
    mix, _ = mix_sources(docs, key=key, text=text, **options)
    words = F.slice(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), (F.col("first_word") + 1).cast("int"),
                    F.col("words").cast("int"))
    pieces = (mix.join(docs.select(F.col(key).alias("key"), F.col(text).alias("text")).dropDuplicates(["key"]), "key")
              .select("shard", "slot", "words", F.struct("at", "key", F.array_join(words, " ").alias("text")).alias("piece")))
    return (pieces.groupBy("shard", "slot")
            .agg(F.sum("words").alias("n_words"), F.array_sort(F.collect_list("piece")).alias("pieces"))
            .select("shard", "slot", F.col("pieces.key").alias("doc_ids"), "n_words",
                    F.array_join("pieces.text", " ").alias("text")))


def mixing_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix takes, repeats counted."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text")
    mix, sizes = mix_sources(docs)
    taken = mix.groupBy("key").agg(F.sum("words").alias("taken"))
    return sizes.join(taken, "key", "left").select(
        F.col("key").alias("doc_id"), "size", "source_size", "target",
        F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken"))
