"""Licence notices in documents.

A multinomial logistic regression over word n-grams is trained on short licence
notices and on all ordinary paragraphs, and names the licence family of a
paragraph. Names below a probability that ordinary paragraphs stay under become
``unknown``, and a name is confirmed where the paragraph shares enough words
with a notice of that family, the licence's name among them. Every paragraph is
scored, however common its words are in the corpus.
"""

from __future__ import annotations

import re
from collections import Counter

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrack.llm.stored import stored

# Usual short notices of common licence families.
NOTICES = {
    "Apache": ["Licensed under the Apache License, Version 2.0.",
               "You may not use this file except in compliance with the Apache License."],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted.",
            "Use of this source code is governed by a BSD-style license."],
    "CC": ["This work is licensed under a Creative Commons Attribution 4.0 International License.",
           "Licensed under CC BY-SA 4.0.", "Licensed under CC BY-NC 4.0.", "Text is available under CC BY 3.0."],
    "GPL": ["This program is free software: you can redistribute it under the terms of the GNU General Public License.",
            "This work is licensed under the GNU General Public License, version 3.",
            "Released under the GNU GPL version 2 or later."],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT license.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software."],
    "MPL": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "Public domain": ["This is free and unencumbered software released into the public domain.",
                      "To the extent possible under law, the author has waived all copyright under CC0."],
}
# Words that name a licence: a notice with any of them stands only for passages that share one.
LICENCE_NAMES = {"apache", "bsd", "cc", "commons", "gnu", "gpl", "mit", "mozilla", "mpl", "cc0"}
UNKNOWN = "unknown"
# A line break inside a sentence: before a small letter, or after a word that needs another.
# Marks of comments before the next line go with it.
WRAP = (r"\n[ \t]*(?:[#*/;%]+[ \t]*)?(?:(?<=[^.!?:;\s][ \t\r]{0,2}\n[ \t#*/;%]{0,8})(?=\p{Ll})"
        r"|(?<=\b(?:the|of|an?|to|and|or|under|by|in|with|for)[ \t\r]{0,2}\n[ \t#*/;%]{0,8})(?=\p{Lu}))")
# A paragraph with one of these may be a notice, so it is no example of ordinary text.
LICENCE_WORDS = (r"(?i)\b(?:licen[cs]\w*|copyright\w*|redistribut\w*|permission|permitted|warrant(?:y|ies)|unencumbered"
                 r"|public domain|creative commons|rights reserved|cc by|cc0|gnu|[al]?gpl|mozilla|spdx)\b")
# The pattern is tried only where one of these words stands.
LICENCE_FORMS = """licence licences licenced licencing licencee licencor license licenses licensed licensing licensee
licensees licensor licensors copyright copyrights copyrighted redistribute redistributed redistributes redistributing
redistribution redistributions permission permitted warranty warranties unencumbered domain commons reserved cc cc0
gnu gpl agpl lgpl mozilla spdx""".split()
VARIANTS = 20  # of each notice, with some words left out
ORDINARY_WEIGHT = 10  # of all ordinary paragraphs together in the training; the notices weigh 1
FALSE_ALARMS = 0.001  # ordinary paragraphs that may get a name
CONFIRMED_FROM = 0.5  # words shared with a notice
LONGEST = 8  # power of two from which on paragraphs count as equally long
_STEPS = 1000  # resolution of the least probability


def _grams() -> list[str]:
    notices = [re.findall(r"\w+", notice.lower()) for family in NOTICES.values() for notice in family]
    words = {word for notice in notices for word in notice}
    pairs = {" ".join(pair) for notice in notices for pair in zip(notice, notice[1:])}
    return [*sorted(words | pairs), *(f"#{i}" for i in range(LONGEST + 1))]


GRAMS = _grams()  # what the model looks at


def lines_of(text: Column) -> Column:
    """Lines of a text, with sentences that were wrapped over several lines in one."""
    return F.split(F.regexp_replace(text, WRAP, " "), "\n")


def says_licence(line: Column) -> Column:
    """Whether a line has one of the licence words."""
    return F.arrays_overlap(words_of(line), F.array(*map(F.lit, LICENCE_FORMS))) & line.rlike(LICENCE_WORDS)


def words_of(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))


def gram_counts(rows: DataFrame) -> DataFrame:
    """``rows(words, ...)`` with ``features`` in place of the words.

    These tell which words and pairs of neighbouring words of the notices a
    paragraph has, and how long it is, by powers of two.
    """
    length = F.least(F.floor(F.log2(F.size("words"))), F.lit(LONGEST)).cast("string")
    rows = NGram(n=2, inputCol="words", outputCol="pairs").transform(rows)
    rows = rows.withColumn("grams", F.concat("words", "pairs", F.array(F.concat(F.lit("#"), length))))
    counted = CountVectorizerModel.from_vocabulary(GRAMS, inputCol="grams", outputCol="features", binary=True)
    return counted.transform(rows).drop("words", "pairs", "grams")


def paragraphs_of(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Every paragraph with a word: ``key, paragraph, says, n_words, features``; ``n_words`` are different ones."""
    lines = docs.select(key, F.posexplode(lines_of(F.col(text))).alias("paragraph", "line"))
    return gram_counts(lines.select(key, "paragraph", says_licence(F.col("line")).alias("says"), words_of(F.col("line")).alias("words"))
                       .where(F.size("words") > 0).withColumn("n_words", F.size(F.array_distinct("words"))))


class LicenceModel:
    """Trained on the notices and on all ordinary paragraphs of a corpus.

    Paragraphs with the same features count as one row of their number. There are
    two models, each trained without one half of these rows. The least probability
    is set where each model scores the half it has not seen, so every ordinary
    paragraph counts in both; names are given by the mean of the two.
    """

    def __init__(self, docs: DataFrame, key: str = "doc_id", text: str = "text"):
        spark = docs.sparkSession
        self.key = key
        self.paragraphs = stored(paragraphs_of(docs, key, text), "paragraphs")
        ordinary = stored(self.paragraphs.where(~F.col("says")).groupBy("features").agg(F.count("*").alias("n"))
                          .withColumn("half", F.pmod(F.xxhash64("features"), F.lit(2))), "ordinary")
        rows = [(float(i), notice) for i, notices in enumerate(NOTICES.values(), 1) for notice in notices]
        notices = (spark.createDataFrame(rows, "label double, notice string").coalesce(1).withColumn("words", words_of(F.col("notice")))
                   .withColumn("v", F.explode(F.sequence(F.lit(1), F.lit(VARIANTS))))
                   .select("label", F.lit(1.0).alias("weight"), F.filter("words", lambda w, i: (
                       F.pmod(F.hash(w, i, "v"), F.lit(8)) > 0) | (F.col("v") == 1)).alias("words")))
        notices = stored(gram_counts(notices), "notices")
        self.labels = [UNKNOWN, *NOTICES]
        sizes = dict(ordinary.groupBy("half").agg(F.sum("n")).collect())
        learner = LogisticRegression(family="multinomial", regParam=1e-3, maxIter=30, weightCol="weight")
        self.models, cells = [], Counter()
        for half in (0, 1):
            weight = F.col("n") * (ORDINARY_WEIGHT * len(rows) * VARIANTS / sizes.get(1 - half, 1))
            seen = ordinary.where(F.col("half") != half).select(F.lit(0.0).alias("label"), weight.alias("weight"), "features")
            self.models.append(learner.fit(seen.unionByName(notices)))
            named = (self._scored(ordinary.where(F.col("half") == half), self.models[-1:])
                     .withColumn("cell", F.floor(F.array_max(F.slice("p", 2, len(NOTICES))) * _STEPS)))
            cells.update(dict(named.groupBy("cell").agg(F.sum("n")).collect()))
        self.least, alarms = 0.5, FALSE_ALARMS * sum(sizes.values())
        for cell in sorted(cells, reverse=True):
            alarms -= cells[cell]
            if alarms < 0:
                self.least = max(self.least, cell / _STEPS)
                break
        self.notices = {f: [re.findall(r"\w+", n.lower()) for n in ns] for f, ns in NOTICES.items()}

    @staticmethod
    def _scored(rows: DataFrame, models: list[LogisticRegressionModel]) -> DataFrame:
        """The rows with ``p``, the mean probability of each label."""
        columns = rows.columns
        for i, model in enumerate(models):
            rows = (model.copy({model.rawPredictionCol: "", model.predictionCol: "", model.probabilityCol: "probability"})
                    .transform(rows).withColumn(f"p{i}", vector_to_array("probability")).drop("probability"))
        p = F.col("p0") if len(models) == 1 else F.zip_with("p0", "p1", lambda a, b: (a + b) / 2)
        return rows.select(*columns, p.alias("p"))

    def scan(self, docs: DataFrame | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
        """Possible notices: ``key, paragraph, family, probability, likeness, confirmed``.

        These are the paragraphs that get a name, and as ``unknown`` the others
        with licence words. A paragraph is a line, or the lines of a sentence that
        was wrapped. NULL and empty texts have none; repeated rows are
        scanned each. Without ``docs``, the corpus of the training is scanned.
        """
        key = self.key if docs is None else key
        paragraphs = self.paragraphs if docs is None else paragraphs_of(docs, key, text)
        scored = self._scored(paragraphs, self.models).withColumn("probability", F.array_max("p"))
        best = F.element_at(F.array(*[F.lit(x) for x in self.labels]), F.array_position("p", F.col("probability")).cast("int"))
        scored = scored.withColumn("family", F.when(F.col("probability") >= self.least, best).otherwise(UNKNOWN))
        scored = scored.where(F.col("says") | (F.col("family") != UNKNOWN)).withColumn("has", vector_to_array("features"))

        def shared(notice: list[str]) -> Column:
            def number(words: set[str]) -> Column:
                return sum((F.col("has")[GRAMS.index(w)] for w in sorted(words)), F.lit(0.0))

            both, names = number(set(notice)), LICENCE_NAMES.intersection(notice)
            named = number(names) > 0 if names else F.lit(True)
            return F.when(named, both / (F.col("n_words") + len(set(notice)) - both)).otherwise(0.0)

        likeness = F.lit(0.0)
        for family, notices in self.notices.items():
            likeness = F.when(F.col("family") == family, F.greatest(F.lit(0.0), *map(shared, notices))).otherwise(likeness)
        # A passage that shares no name with its family is of another licence.
        return (scored.select(key, "paragraph", "family", "probability", likeness.alias("likeness"))
                .withColumn("family", F.when(F.col("likeness") > 0, F.col("family")).otherwise(UNKNOWN))
                .withColumn("confirmed", F.col("likeness") >= CONFIRMED_FROM))


def licence_report(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in all documents, by family."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return LicenceModel(docs).scan()
