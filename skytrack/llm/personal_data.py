"""Personal data in texts: e-mail and network addresses, card and phone numbers.

Candidates are found by patterns. What matches the strict pattern of its kind
and passes its check is always reported. The others, such as an address written
out in words or a number without country code, are judged by weak supervision:
labelers vote for or against each candidate (its form, a gazetteer of known
codes, the words around it), expectation-maximisation finds from all votes how
far each labeler can be trusted, and a logistic regression learns the resulting
judgement from the candidate's votes and shape.

Patterns try each run of characters once, however long it is.
"""

from __future__ import annotations

from collections.abc import Callable
from math import exp

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from skytrack.llm.stored import Steps

KINDS = ("email", "ip", "card", "phone")
STRICT = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}+",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"(?i)(?<![\w.%+-])[\w.%+-]{1,64}+\s?[(\[{]\s?at\s?[)\]}]\s?[a-z0-9-]{1,63}+(?:\s?(?:\.|[(\[{]\s?dot\s?[)\]}])\s?[a-z0-9-]{1,63}+){1,5}+",
    "phone": r"(?<![\w+.-])(?:\([0-9]{2,5}\)|[0-9]{2,5})[\x20./-](?:[0-9]{2,5}[\x20./-]?){1,4}(?<=[0-9])(?!\w)",
}
MAY_HOLD_ANY = r"[0-9@]|(?i)[(\[{]\s?at\s?[)\]}]"
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
# Top-level domains, first digits of card issuers and of country codes, and networks that belong to nobody.
KNOWN = {
    "email": r"(?i)\.\s?(?:com|org|net|edu|gov|info|io|eu|uk|de|fr|es|it|nl|ch|at|be|pt|pl|se|us|ca|au|in|jp|cn|br|mx|ru)$",
    "ip": r"^(?!0+\.|127\.|2[3-5][0-9]\.|22[4-9]\.)",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6[05])",
    "phone": r"^(?:\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])|\(|0)",
}
# Words in English, German, French and Spanish that announce each kind, and words that announce other numbers.
CUES = {
    "email": r"(?i)\b(?:e-?mail|mail|contact|kontakt|write|courriel|correo)\W{1,3}(?:\w+\W{1,3}){0,2}$",
    "ip": r"(?i)\b(?:ip|host|server|address|adresse|login|client|direcci[oó]n)\W{1,3}(?:\w+\W{1,3}){0,2}$",
    "card": r"(?i)\b(?:card|visa|mastercard|amex|karte|kreditkarte|carte|tarjeta)\W{1,3}(?:\w+\W{1,3}){0,2}$",
    "phone": r"(?i)\b(?:phone|tel|telephone|telefon|t[eé]l[eé]phone|tel[eé]fono|call|mobile|handy|fax|whatsapp)\W{1,3}(?:\w+\W{1,3}){0,2}$",
}
OTHER_NUMBERS = r"(?i)\b(?:isbn|issn|doi|version|v|order|invoice|part|page|pages|no|nr|id|ref|section|chapter|\$|€|£)\W{0,3}$"
CONTEXT = 48  # characters looked at before a candidate
LABELERS = ("form", "known", "context")
BLOCK = 64  # matches added up at once
SURE = 0.9  # probability from which a candidate is reported
# How often labelers vote for, not at all and against real candidates, before any is seen; for others the reverse.
TRUST = {1: 0.7, 0: 0.2, -1: 0.1}
TRUST_WEIGHT = 50  # candidates that this counts for


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def total(lengths: Column) -> Column:
    return F.aggregate(lengths, F.lit(0), lambda a, x: a + x)


def find_all(text: Column, pattern: str) -> Column:
    """Array of (start, end, found, before, after) of all matches, in code points."""
    pieces = F.struct(F.split(text, pattern, -1).alias("between"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"))

    def placed(p: Column) -> Column:
        sizes = F.transform(p["found"], lambda m, i: F.length(m) + F.length(F.get(p["between"], i)))
        blocks = bound(sizes, lambda s: F.struct(s.alias("sizes"), F.transform(
            F.sequence(F.lit(0), F.floor(F.size(s) / BLOCK).cast("int")),
            lambda b: total(F.slice(s, b * BLOCK + 1, F.lit(BLOCK)))).alias("blocks")))
        return bound(blocks, lambda s: F.transform(p["found"], lambda m, i: bound(
            total(F.slice(s["blocks"], F.lit(1), F.floor(i / BLOCK).cast("int")))
            + total(F.slice(s["sizes"], F.floor(i / BLOCK).cast("int") * BLOCK + 1, i % BLOCK + 1)),
            lambda end: F.struct((end - F.length(m)).alias("start"), end.alias("end"), m.alias("found"),
                                 F.right(F.get(p["between"], i), F.lit(CONTEXT)).alias("before"),
                                 F.left(F.get(p["between"], i + 1), F.lit(1)).alias("after")))))

    return bound(pieces, placed)


def digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def passes(kind: str, found: Column) -> Column:
    """Whether a match of the strict pattern is one of its kind."""
    if kind == "ip":
        return found.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")
    if kind == "card":
        return F.length(digits(found)).between(14, 19) & F.call_function("luhn_check", digits(found))
    if kind == "phone":
        return F.length(digits(found)).between(10, 15)
    return F.lit(True)


def judged(kind: str, matches: Column, strict: bool) -> Column:
    """Candidates of a kind with the labelers' votes: 1 for, -1 against, 0 for none."""

    def votes(m: Column) -> Column:
        sure = passes(kind, m["found"]) if strict else F.lit(False)
        known = F.when(m["found"].rlike(KNOWN[kind]), 1).otherwise(-1)
        context = F.when(m["before"].rlike(CUES[kind]), 1).when(m["before"].rlike(OTHER_NUMBERS), -1).otherwise(0)
        return F.struct(
            m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), m["end"].alias("end"), sure.alias("sure"),
            F.when(sure, 1).otherwise(-1 if strict else 0).alias("form"), known.alias("known"), context.alias("context"),
            F.least(F.length(digits(m["found"])), F.lit(20)).alias("digits"),
            (m["before"].rlike(r"\w$") | m["after"].rlike(r"^\w")).alias("glued"))

    # Two digits are a match of the card pattern, but nobody's number.
    worth = matches if kind != "card" else F.filter(matches, lambda m: F.length(m["found"]) >= 12)
    return F.transform(worth, votes)


def candidates(text: Column) -> Column:
    """All candidates of a text, by start."""
    found = [judged(k, find_all(text, STRICT[k]), True) for k in KINDS] + [judged(k, find_all(text, LOOSE[k]), False) for k in LOOSE]
    return F.array_sort(F.concat(*found))


def vote_reliability(rows: list[Row], rounds: int = 100) -> dict[tuple, float]:
    """Probability that a candidate is real, for each (kind, votes), by expectation-maximisation.

    ``rows`` count the candidates of each kind and votes. A labeler votes in its own way on real
    and on other candidates; how it does, and the share of real ones of each kind, are
    estimated together with the probabilities.
    """
    keys = [(r.kind, *(r[x] for x in LABELERS)) for r in rows]
    real = [1 / (1 + exp(-sum(k[1:]))) for k in keys]
    for _ in range(rounds):
        ways = {(j, v, y): TRUST_WEIGHT * TRUST[v if y else -v] for j in range(len(LABELERS)) for v in TRUST for y in (0, 1)}
        share: dict[int, list[float]] = {}
        for key, p, r in zip(keys, real, rows):
            for j, vote in enumerate(key[1:]):
                for y, w in ((1, p), (0, 1 - p)):
                    ways[j, vote, y] = ways.get((j, vote, y), 0.0) + w * r["count"]
            own = share.setdefault(key[0], [1.0, 1.0])
            own[0] += (1 - p) * r["count"]
            own[1] += p * r["count"]
        sums = [sum(w for (j, _, y), w in ways.items() if j == 0 and y == x) for x in (0, 1)]
        new = []
        for key in keys:
            odds = share[key[0]][1] / share[key[0]][0]
            for j, vote in enumerate(key[1:]):
                odds *= ways[j, vote, 1] / sums[1] / (ways[j, vote, 0] / sums[0])
            new.append(odds / (1 + odds))
        real = new
    return dict(zip(keys, real))


def features(c: Column) -> list[Column]:
    """Votes and shape of a candidate, as numbers."""
    votes = [(c[x] == v).cast("double") for x in LABELERS for v in (-1, 1)]
    size = [(c["digits"].between(a, b)).cast("double") for a, b in ((0, 6), (7, 9), (10, 13), (14, 19))]
    return [*votes, *((c["kind"] == k).cast("double") for k in range(len(KINDS))), *size, c["glued"].cast("double")]


def learn_spans(found: DataFrame) -> Callable[[Column], Column]:
    """Train the span classifier on the candidates of all texts; returns candidate -> probability.

    What reaches the driver is a count for each combination of votes. Without
    both real and other candidates nothing is added to the sure ones.
    """
    every = found.select(F.explode("candidates").alias("c"))
    kinds = every.select("c.*").groupBy("kind", *LABELERS).count().collect()
    real = vote_reliability(kinds)
    if len({p >= 0.5 for p in real.values()}) < 2:
        return lambda c: F.lit(0.0)
    table = found.sparkSession.createDataFrame([(*k, p) for k, p in real.items()], f"kind int, {', '.join(f'{x} int' for x in LABELERS)}, p double")
    shapes = every.select("c.kind", *(f"c.{x}" for x in LABELERS), array_to_vector(F.array(*features(F.col("c")))).alias("features"))
    shapes = shapes.groupBy(*shapes.columns).agg(F.count("*").alias("n")).join(F.broadcast(table), ["kind", *LABELERS])
    weighed = shapes.select("features", F.explode(F.array(
        F.struct(F.lit(1.0).alias("label"), (F.col("n") * F.col("p")).alias("weight")),
        F.struct(F.lit(0.0).alias("label"), (F.col("n") * (1 - F.col("p"))).alias("weight")))).alias("y")).select("features", "y.*")
    model = LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=50).fit(weighed)
    slopes, start = [float(x) for x in model.coefficients], float(model.intercept)

    def probability(c: Column) -> Column:
        score = F.lit(start)
        for slope, x in zip(slopes, features(c)):
            score = score + slope * x
        return 1 / (1 + F.exp(-score))

    return probability


def personal_data(docs: DataFrame, text: str = "text", keep: list[str | Column] | None = None) -> DataFrame:
    """``row, spans`` of every document: its columns ``keep`` (all, unless given), and its personal data.

    Spans are (start, kind, end, sure) in code points, by start, then kind as
    in ``KINDS``. Sure ones may overlap between kinds; one that was judged
    overlaps no sure one. NULL and empty texts have none; repeated rows are read each.
    """
    body = F.col(text)
    some = F.when(body.rlike(MAY_HOLD_ANY), candidates(body))
    found = Steps(docs.sparkSession).store(docs.select(F.struct(*(keep or docs.columns)).alias("row"), some.alias("candidates")), "candidates")
    probability = learn_spans(found)

    def reported(all_: Column) -> Column:
        sure = F.filter(all_, lambda c: c["sure"])
        return bound(sure, lambda known: F.filter(all_, lambda c: c["sure"] | ((probability(c) >= SURE) & ~F.exists(
            known, lambda k: (k["start"] < c["end"]) & (c["start"] < k["end"])))))

    spans = F.transform(reported(F.col("candidates")), lambda c: F.struct(*(c[x].alias(x) for x in ("start", "kind", "end", "sure"))))
    return found.select("row", F.when(F.size("candidates") > 0, spans).otherwise(F.array().cast(
        "array<struct<start: int, kind: int, end: int, sure: boolean>>")).alias("spans"))


def written(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*(F.lit(k) for k in KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts and a digest of the sure spans, and all spans."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = personal_data(docs, keep=["doc_id"]).withColumn("sure", F.filter("spans", lambda s: s["sure"]))
    kinds = F.transform("sure", lambda s: s["kind"])
    counts = [(F.size("sure") - F.size(F.array_remove(kinds, i))).cast("bigint").alias(f"n_{kind}") for i, kind in enumerate(KINDS)]
    return found.select("row.doc_id", *counts, F.sha2(written(F.col("sure")), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
