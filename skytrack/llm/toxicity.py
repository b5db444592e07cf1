"""Toxicity scores from a learned lexicon, its misspellings and their context.

The lexicon holds words that labelled toxic texts use far more often than other
texts. Its trie is walked together with the Levenshtein automaton of a word, so
a word within one edit of a term is found without comparing it to every term.
Hits are summed over windows of neighbouring words, and apart when they stand
inside quotation marks, so that reported words count as the labels say they do.
A logistic regression over these sums gives the score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrack.llm.words import hash_words, slices

LABELLED_TEXTS = 10_000  # labelled texts learned from, at most
LEXICON_TERMS = 300  # strongest terms kept
MIN_TOXIC_CONTEXTS = 5  # different words before a term in toxic texts
MIN_LOG_ODDS = 1.0  # at two standard errors below the estimate
WINDOW = 20  # words that count as one context
FUZZY_LENGTH = 5  # shortest term whose misspellings count, in bytes
TOXIC_FROM = 0.7
_FEATURES = 5
# Quotation marks around words of one line; a mark after a letter or digit, as of inches, opens nothing.
_QUOTATION = r"""(^|[^\pL\pN])["“”„«»]([^"“”„«»\n]*[^"“”„«»\s])["“”«»]"""
_OPENS, _CLOSES = "\x02", "\x03"  # stand for the marks of a pair
_CACHED_WORDS = 1 << 20


def with_paired_marks(column: pa.Array) -> pa.Array:
    """Texts whose quotations stand between ``_OPENS`` and ``_CLOSES``, which occur nowhere else."""
    plain = pc.replace_substring_regex(column.cast(pa.large_string()), f"[{_OPENS}{_CLOSES}]", " ")
    return pc.replace_substring_regex(plain, _QUOTATION, rf"\1{_OPENS}\2{_CLOSES}")


class Trie:
    """Lexicon terms by their letters; ``""`` marks the end of a term."""

    def __init__(self, terms: dict[str, float]):
        self.root: dict = {}
        for term, weight in terms.items():
            node = self.root
            for c in term:
                node = node.setdefault(c, {})
            node[""] = weight

    def within_one_edit(self, word: str) -> float:
        """Largest weight of the terms at edit distance 1 from the word, or 0.

        A state is (trie node, letters read, edited yet): the product of the
        trie with the word's automaton. After its one edit a state can only
        follow the word letter by letter.
        """
        best, node = 0.0, self.root
        for i in range(len(word) + 1):
            rest = word[i + 1:]
            if i < len(word):
                best = max(best, self._follow(node, rest))
            for c, child in node.items():
                if c:
                    best = max(best, self._follow(child, word[i:]))
                    if i < len(word) and c != word[i]:
                        best = max(best, self._follow(child, rest))
            node = node.get(word[i]) if i < len(word) else None
            if node is None:
                break
        return best

    @staticmethod
    def _follow(node: dict, letters: str) -> float:
        for c in letters:
            node = node.get(c)
            if node is None:
                return 0.0
        return node.get("", 0.0)


class ToxicLexicon:
    """Finds lexicon terms in Arrow text columns and sums them up per text."""

    def __init__(self, terms: dict[str, float]):
        names = sorted(terms)
        hashed = hash_words(pa.array(names, pa.string()), letters=False)
        order = np.argsort(hashed.hashes)
        self.hashes = hashed.hashes[order]
        self.weights = np.array([terms[n] for n in names])[order]
        long = {t: w for t, w in terms.items() if len(t.encode()) >= FUZZY_LENGTH}
        self.trie = Trie(long)
        # One edit leaves the first or the second half of a term as it was.
        halves = {(side, min(4, half), size + change, int.from_bytes(part))
                  for b in (term.encode() for term in long) for size in [len(b)]
                  for change in range(-4, 5)
                  for side, half, part in ((0, size // 2, b[:min(4, size // 2)]),
                                           (1, size - size // 2, b[-min(4, size - size // 2):]))}
        self.halves = {(side, half): np.array(sorted(s << 32 | v for a, h, s, v in halves
                                                     if (a, h) == (side, half) and s > 3), np.int64)
                       for side, half in {x[:2] for x in halves}}
        self.seen: dict[int, float] = {}

    def _misspelled(self, words) -> tuple[np.ndarray, np.ndarray]:
        """(word number, weight) of words one edit away from a term."""
        if not len(words.hashes) or not self.trie.root:
            return np.zeros(0, np.int64), np.zeros(0)
        some = np.flatnonzero(words.ends - words.begins > 3)
        begins, ends = words.begins[some], words.ends[some]
        maybe = np.zeros(len(some), bool)
        for (side, half), known in self.halves.items():
            value = (ends - begins) << 32
            for i in range(half):
                value |= words.data[(ends - half if side else begins) + i].astype(np.int64) << 8 * (half - 1 - i)
            at = np.minimum(np.searchsorted(known, value), len(known) - 1)
            maybe |= known[at] == value
        some = some[maybe]
        different, at, back = np.unique(words.hashes[some], return_index=True, return_inverse=True)
        if len(self.seen) > _CACHED_WORDS:
            self.seen.clear()
        weight = np.zeros(len(different))
        for i, (h, w) in enumerate(zip(different.tolist(), some[at].tolist())):
            if h not in self.seen:
                word = words.data[words.begins[w]:words.ends[w]].tobytes().decode("utf-8", "replace")
                self.seen[h] = self.trie.within_one_edit(word)
            weight[i] = self.seen[h]
        found = weight[back] > 0
        return some[found], weight[back][found]

    def features(self, column: pa.Array) -> np.ndarray:
        """Per text: all hits, the densest window, different terms, misspelled, quoted."""
        words = hash_words(with_paired_marks(column), letters=False)
        out = np.zeros((len(column), _FEATURES))
        if not len(self.hashes) or not len(words.hashes):
            return out
        at = np.minimum(np.searchsorted(self.hashes, words.hashes), len(self.hashes) - 1)
        exact = np.flatnonzero(self.hashes[at] == words.hashes)
        near, near_weight = self._misspelled(words)
        near, near_weight = near[~np.isin(near, exact)], near_weight[~np.isin(near, exact)]
        place = np.concatenate([exact, near])
        order = np.argsort(place)
        weight = np.concatenate([self.weights[at[exact]], near_weight])[order]
        fuzzy = (np.arange(len(place)) >= len(exact))[order]
        place = place[order]
        text = np.searchsorted(words.bounds, place, "right") - 1
        opened, closed = (np.searchsorted(np.flatnonzero(words.data == ord(mark)), words.begins[place])
                          for mark in (_OPENS, _CLOSES))
        quoted = opened > closed
        plain = np.where(fuzzy | quoted, 0, weight)
        total = np.concatenate(([0], np.cumsum(plain)))
        reach = np.minimum(np.searchsorted(place, place + WINDOW), np.searchsorted(text, text, "right"))
        np.add.at(out[:, 0], text, plain)
        np.maximum.at(out[:, 1], text, total[reach] - total[:-1])
        kinds = np.unique(np.stack([text, at[place]])[:, plain > 0], axis=1)
        np.add.at(out[:, 2], kinds[0], 1)
        np.add.at(out[:, 3], text, np.where(fuzzy, weight, 0))
        np.add.at(out[:, 4], text, np.where(quoted & ~fuzzy, weight, 0))
        return np.log1p(out)


def learn_lexicon(labelled: DataFrame) -> dict[str, float]:
    """Log odds of the words that toxic texts prefer; from columns text and toxic (0 or 1).

    A word counts once for each different word before it, so the many copies
    of one toxic text do not turn all its words into terms.
    """
    words = F.split(F.lower("text"), r"[^\p{L}\p{N}]+")
    contexts = (labelled.select("toxic", words.alias("term"))
                .select("toxic", F.explode(F.arrays_zip("term", F.concat(F.array(F.lit("")), "term").alias("before"))).alias("c"))
                .select("toxic", "c.term", "c.before").where(F.length("term") > 2).distinct())
    uses = (contexts.groupBy("term").agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c")).cache())
    toxic, clean = uses.agg(F.coalesce(F.sum("t"), F.lit(0)), F.coalesce(F.sum("c"), F.lit(0))).first()
    t, c = F.col("t") + 0.5, F.col("c") + 0.5
    terms = (uses.where(F.col("t") >= MIN_TOXIC_CONTEXTS)
             .withColumn("weight", F.log(t / (toxic + 1)) - F.log(c / (clean + 1)))
             .where(F.col("weight") - 2 * F.sqrt(1 / t + 1 / c) >= MIN_LOG_ODDS)
             .orderBy(F.desc(F.col("weight") * F.col("t")), "term").limit(LEXICON_TERMS)
             .select("term", "weight").collect())
    uses.unpersist()
    return {r["term"]: r["weight"] for r in terms}


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 30) -> np.ndarray:
    """Weights and, last, the intercept of a ridge logistic regression, by Newton's method."""
    x = np.hstack([x, np.ones((len(x), 1))])
    ridge = penalty * np.diag([1.0] * (x.shape[1] - 1) + [1e-6])
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge, x.T @ (y - p) - ridge @ w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def learn_toxicity(spark: SparkSession, docs: DataFrame, labels: DataFrame, text: str = "text",
                   key: str = "doc_id") -> callable:
    """Fit the lexicon and its regression; returns the function from a text column to its score.

    Learns from at most ``LABELLED_TEXTS`` rows of ``labels(key, toxic)``, drawn
    by a hash of the key, so the rows joined to the texts fit every task. Rows
    with a NULL label or text teach nothing. Where all labels agree, every score
    is that label; without any, 0.
    """
    drawn = (labels.where(F.col("toxic").isNotNull() & F.col(key).isNotNull()).select(key, "toxic")
             .orderBy(F.xxhash64(F.lit("toxicity"), key), key).limit(LABELLED_TEXTS))
    rows = (docs.where(F.col(text).isNotNull()).select(key, F.col(text).alias("text"))
            .join(F.broadcast(drawn), key).select("text", "toxic"))
    shared = spark.sparkContext.broadcast(ToxicLexicon(learn_lexicon(rows)))

    @F.arrow_udf("array<double>")
    def features(column: pa.Array) -> pa.Array:
        found = np.vstack([np.zeros((0, _FEATURES)), *map(shared.value.features, slices(column))])
        return pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1) * _FEATURES, pa.int32()),
                                        pa.array(found.ravel()))

    train = np.array([[*r[0], r[1]] for r in rows.select(features("text"), "toxic").toLocalIterator()])
    if not len(train) or len(set(train[:, -1])) < 2:
        return lambda column: F.lit(float(train[0, -1]) if len(train) else 0.0)
    *weights, intercept = fit_logistic(train[:, :-1], train[:, -1]).tolist()

    def score(column: Column) -> Column:
        terms = F.zip_with(features(column), F.array(*[F.lit(w) for w in weights]), lambda x, w: x * w)
        return 1 / (1 + F.exp(-F.aggregate(terms, F.lit(intercept), lambda a, b: a + b)))

    return score


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels; the rest is held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    score = learn_toxicity(spark, docs, labels.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int")))
