"""Periodic runs against trying every period at every word of small made-up texts."""

import hashlib

import numpy as np
import pytest

from skytrack.llm import periodic

RANDOM = np.random.default_rng(7)


def brute_force(words):
    runs = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(6, 4 * q):
                runs.setdefault((i, j + q), q)
            i = j + 1
    return sorted((a, b - a, q) for (a, b), q in runs.items())


def made_up_texts():
    texts = [None, "", " \t\n", "one", "a " * 5, "a " * 6, "a b " * 4, "a b " * 300 + "a", "x y z " * 9]
    for i in range(150):
        letters = list("ab" if i % 3 else "abcdefgh")
        texts.append(" ".join(RANDOM.choice(letters, RANDOM.integers(1, 90))))
        root = list(RANDOM.choice(letters, RANDOM.integers(1, 12)))
        texts.append("\n".join([*RANDOM.choice(letters, 9), *(root * 9)[:RANDOM.integers(1, 100)], *RANDOM.choice(letters, 9)]))
    words = ["ab"[bin(i).count("1") % 2] for i in range(1 << 10)]
    return [*texts, " ".join(words), texts[-1], "  ".join(texts[10].split())]


def test_runs_equal_brute_force(spark):
    texts = made_up_texts()
    rows = list(enumerate(texts)) + [(3, "one"), (None, "a " * 7)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    found = table.select("text", periodic.periodic_runs(table.text).alias("f"))
    assert found.count() == len(rows)
    for row in found.collect():
        words = (row.text or "").encode().split()
        expected = brute_force(words)
        assert [tuple(r) for r in row.f.runs] == expected, row.text
        gone = {i for a, n, q in expected for i in range(a + q, a + n)}
        assert row.f.collapsed.encode() == b" ".join(w for i, w in enumerate(words) if i not in gone)


def test_report(spark):
    table = spark.createDataFrame([(1, "x " + "a b " * 4 + "c " * 8), (2, None)], "doc_id int, text string")
    one, two = periodic.run_report(table).orderBy("doc_id").collect()
    assert one[:6] == (1, 2, 1, 8, 2, 4000)
    assert one.runs_sha256 == hashlib.sha256(b"1,8,2\n9,8,1\n").hexdigest()
    assert one.collapsed_sha256 == hashlib.sha256(b"x a b c").hexdigest()
    assert two[:6] == (2, 0, None, None, None, None) and two.runs_sha256 == hashlib.sha256(b"").hexdigest()
    assert periodic.run_report(table.limit(0)).count() == 0


@pytest.mark.parametrize("text", ["w " * 200_000, " ".join(f"w{i % 1000}" for i in range(100_000))])
def test_long_runs(text):
    words, bounds = periodic.blank_separated(periodic.pa.array([text]))
    n = len(words)
    assert periodic.text_runs(words, bounds).tolist() == [[0, n, 1 if text.startswith("w ") else 1000]]
