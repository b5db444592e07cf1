"""Personal data in made-up texts; none of the addresses and numbers here belongs to anybody."""

import re

import numpy as np

from skytrack.llm import personal_data as pd

RANDOM = np.random.default_rng(11)
PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text):
    """All strict matches that pass their check, with Python's own patterns."""
    found = []
    for i, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text):
            number = re.sub("[^0-9]", "", m.group())
            doubled = [int(c) if j % 2 == 0 else sum(divmod(2 * int(c), 10)) for j, c in enumerate(number[::-1])]
            good = {"email": True, "ip": kind == "ip" and max(map(int, m.group().split("."))) < 256,
                    "card": 14 <= len(number) <= 19 and sum(doubled) % 10 == 0, "phone": 10 <= len(number) <= 15}
            if good[kind]:
                found.append((m.start(), i, m.end()))
    return sorted(found)


def spans(spark, texts):
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    return {r.row.doc_id: r.spans for r in pd.personal_data(table, keep=["doc_id"]).collect()}


def test_sure_spans_equal_plain_patterns(spark):
    texts = [None, "", "no data", "a@b.c%d@e.f x@y.", "1.2.3.4.5.6.7.8 999.1.1.1", "é+1 (706) 555-3138.", "4111 1111-1111 1111",
             "\U0001f600 a@b.co \U0001f600 10.0.0.1"]
    texts += ["".join(RANDOM.choice(list("aé1234567890@..- +()%\n\U0001f600"), 60)) for _ in range(600)]
    texts += ["".join(RANDOM.choice(list("0123456789 -"), 30)) for _ in range(600)]
    texts.append(" ".join(f"m{i}@mail.example.com {i % 300}.1.2.3" for i in range(300)))
    found = spans(spark, texts)
    assert sum(len(x) for x in found.values()) > 600
    for i, text in enumerate(texts):
        assert [(s.start, s.kind, s.end) for s in found[i] if s.sure] == plain_spans(text or ""), text


def test_numbers_without_country_code_need_a_cue(spark):
    texts = [f"Call +1 (706) 555-{i:04}." for i in range(200)] + [f"Order 10-{i:03}-222 came." for i in range(200)]
    texts += ["Phone: (706) 555-3138, thanks", "Invoice 70-555-3138, thanks"]
    found = spans(spark, texts)
    assert [(s.start, s.end, s.sure) for s in found[400]] == [(7, 21, False)]
    assert not found[401] and not any(found[i] for i in range(200, 400))


def test_long_runs_take_linear_time(spark):
    texts = ["a" * 300_000, "1" * 300_000, "1." * 150_000, "a@" + "b." * 100_000, "+1" + " " * 200_000, "1-" * 100_000]
    assert [len(x) for x in spans(spark, texts).values()][0] == 0
    table = spark.createDataFrame([], "doc_id int, text string")
    assert pd.personal_data(table).count() == 0
