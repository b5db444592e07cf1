"""Language identification by cross-parsing against labelled text.

For every language a suffix automaton of a bounded sample of its labelled text
accepts exactly the strings that occur in that sample. A text is cut greedily
into the longest phrases each automaton accepts; the cross-entropy estimate is
phrases * log2(sample length) / text length, and the language with the least
wins. Texts are scored whole. Cuts of ``PIECE`` characters run side by side as
lanes of one numpy state vector, at the cost of at most one phrase per cut.
"""

from __future__ import annotations

import math
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNDETERMINED = "und"
SAMPLE_CHARS = 40_000  # learned from each language
SAMPLE_TEXTS = 60  # expected texts drawn from each language
PIECE = 256
_SLICE_CHARS = 1 << 21


@cache
def _letters() -> np.ndarray:
    """Code point -> itself as a lower-case letter, or a space."""
    table = np.full(0x110000, 32, np.int32)
    for i in range(0x110000):
        c = chr(i)
        if c.isalpha():
            low = c.lower()
            table[i] = ord(low) if len(low) == 1 else i
    return table


def _points(text: str) -> np.ndarray:
    """Letters of a text as code points; each gap between words is one space."""
    points = _letters()[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)]
    gap = points == 32
    return points[~(gap & np.concatenate(([True], gap[:-1])))]


def suffix_automaton(symbols: list[int], width: int) -> np.ndarray:
    """Transition table of the automaton that accepts every substring of ``symbols``.

    Entry [state, symbol] is the next state, or -1; state 0 is the start.
    """
    moves: list[dict[int, int]] = [{}]
    link, length = [-1], [0]
    last = 0
    for s in symbols:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and s not in moves[p]:
            moves[p][s] = new
            p = link[p]
        if p >= 0:
            q = moves[p][s]
            if length[p] + 1 == length[q]:
                link[new] = q
            else:
                copy = len(moves)
                moves.append(dict(moves[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and moves[p].get(s) == q:
                    moves[p][s] = copy
                    p = link[p]
                link[q] = link[new] = copy
        last = new
    table = np.full((len(moves), width), -1, np.int32)
    for state, out in enumerate(moves):
        for s, to in out.items():
            table[state, s] = to
    return table


class CrossParser:
    """The automata of all languages in one table; learned from text samples."""

    def __init__(self, samples: dict[str, list[str]], chars: int = SAMPLE_CHARS):
        joined = {lang: np.concatenate([_points(t + " ") for t in sorted(texts)] or [np.zeros(0, np.int32)])[:chars]
                  for lang, texts in sorted(samples.items())}
        joined = {lang: points for lang, points in joined.items() if (points != 32).any()}
        self.langs = list(joined)
        self.alphabet = np.unique(np.concatenate([*joined.values(), np.array([32], np.int32)]))
        width = len(self.alphabet) + 1  # the last symbol stands for unseen letters
        tables, self.starts, base = [], [], 0
        for points in joined.values():
            table = suffix_automaton(np.searchsorted(self.alphabet, points).tolist(), width)
            tables.append(np.where(table < 0, -1, (table + base) * width).astype(np.int32).ravel())
            self.starts.append(base * width)
            base += len(table)
        self.moves = np.concatenate(tables) if tables else np.zeros(0, np.int32)
        self.bits = np.array([math.log2(len(points) + 1) for points in joined.values()])

    def phrases(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Phrases of each text (rows) in each language (columns)."""
        sizes = np.diff(bounds)
        pieces = -(-sizes // PIECE)
        text = np.repeat(np.arange(len(sizes)), pieces)
        within = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        at = bounds[text] + within * PIECE
        size = np.minimum(PIECE, bounds[text + 1] - at)
        order = np.argsort(-size, kind="stable")
        at, size, text = at[order], size[order], text[order]
        live = np.searchsorted(-size, -np.arange(PIECE), "left")  # lanes longer than each step
        found = np.zeros((len(sizes), len(self.langs)))
        for k, start in enumerate(self.starts):
            restart = np.maximum(self.moves[start:start + len(self.alphabet) + 1], start)
            state = np.full(len(at), start, np.int32)
            count = np.ones(len(at), np.int32)
            for step in range(int(size[0]) if len(size) else 0):
                n = live[step]
                symbol = symbols[at[:n] + step]
                to = self.moves[state[:n] + symbol]
                ended = to < 0
                count[:n] += ended
                state[:n] = np.where(ended, restart[symbol], to)
            found[:, k] = np.bincount(text, count, len(sizes))
        return found

    def predict(self, column: pa.Array) -> pa.Array:
        """A struct of the language and its score for every text."""
        lang, score = [], []
        texts = pc.fill_null(column, "")
        sizes = np.cumsum(pc.utf8_length(texts).to_numpy(zero_copy_only=False))
        first = 0
        while first < len(texts):
            before = sizes[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(sizes, before + _SLICE_CHARS, "right")))
            points = [_points(t) for t in texts[first:last].to_pylist()]
            bounds = np.concatenate(([0], np.cumsum([len(p) for p in points])))
            every = np.concatenate(points)
            symbols = np.minimum(np.searchsorted(self.alphabet, every), len(self.alphabet) - 1)
            symbols = np.where(self.alphabet[symbols] == every, symbols, len(self.alphabet))
            bits = self.phrases(symbols.astype(np.int32), bounds) * self.bits
            for p, row in zip(points, bits):
                if not len(p) or not len(row):
                    lang.append(UNDETERMINED)
                    score.append(0.0)
                    continue
                best = int(row.argmin())
                lang.append(self.langs[best])
                score.append(float(1 / np.exp2(np.maximum(row[best] - row, -1000)).sum()))
            first = last
        return pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(score, pa.float64())],
                                          ["lang", "score"])


def learn_languages(labelled: DataFrame, text: str = "text", lang: str = "lang",
                    key: str = "doc_id", texts: int = SAMPLE_TEXTS,
                    chars: int = SAMPLE_CHARS) -> CrossParser:
    """Learn from about ``texts`` texts and at most ``chars`` characters of each language.

    Rows without a language or text are left out; the draw depends on the
    row's key alone. ``labelled`` names a few hundred languages at most, so the
    sample stays small enough for one process.
    """
    rows = labelled.where(F.col(lang).isNotNull() & (F.length(text) > 0))
    counts = {r[0]: r[1] for r in rows.groupBy(lang).count().collect()}
    if not counts:
        return CrossParser({})
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, texts / n)])
    drawn = F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 20)) / float(1 << 20) < share[F.col(lang)]
    # Languages of few texts are taken whole: their share is 1 or more.
    samples: dict[str, list[str]] = {}
    for row in rows.where(drawn).select(F.col(lang), F.left(text, F.lit(chars))).toLocalIterator():
        samples.setdefault(row[0], []).append(row[1])
    return CrossParser(samples, chars)


def predict_language(spark: SparkSession, parser: CrossParser, text: Column) -> Column:
    """Struct column (lang, score): the likeliest language, and its share of the likelihood.

    ``und`` with score 0 where the text is NULL or has no letter, or nothing was learned.
    """
    shared = spark.sparkContext.broadcast(parser)

    @F.arrow_udf("lang string, score double")
    def predict(column: pa.Array) -> pa.Array:
        return shared.value.predict(column)

    return predict(text)


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two thirds of them; the rest is held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    parser = learn_languages(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"),
                        predict_language(spark, parser, F.col("text")).alias("p"))
            .select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score")))
