"""Text operators on small made-up tables, against brute force or exact expectations."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from skytrack.llm import (decontaminate, language, licences, mixing, near_copies, quality, quotes,
                          repeats, syncmers, toxicity, words)

RANDOM = np.random.default_rng(1)
VOCABULARY = ["".join(RANDOM.choice(list("abcdefghij"), 5)) for _ in range(400)]


def prose(words: int) -> str:
    return " ".join(RANDOM.choice(VOCABULARY, words))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: copies, an edited copy, a shared passage, an empty and a NULL text."""
    base, shared = prose(300), prose(120)
    edited = base.split()
    edited[100] = "changed"
    texts = [base, base, " ".join(edited), prose(50) + " " + shared, shared + " " + prose(70), prose(200), "", None, "é"]
    rows = [(i, t, "a" if i % 3 else None, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, key string")


def check_repeats(table):
    """Compare with counting every 400-byte string of every row."""
    texts = [(r.doc_id, (r.text or "").encode()) for r in table.collect()]
    seen = Counter(t[i:i + 400] for _, t in texts for i in range(len(t) - 399))
    expected = []
    for key, text in texts:
        gone = bytearray(len(text))
        for i in range(len(text) - 399):
            if seen[text[i:i + 400]] > 1:
                gone[i:i + 400] = b"\1" * 400
        expected.append((key or -1, bytes(b for b, g in zip(text, gone) if not g), sum(gone),
                         len([x for x in bytes(gone).split(b"\0") if x])))
    found = repeats.remove_repeats(table, keep=["doc_id"]).select("row.doc_id", "cut.*").collect()
    assert sorted((-1 if r.doc_id is None else r.doc_id or -1, bytes(r.kept), r.n_removed, r.n_spans) for r in found) == sorted(expected)


def test_repeats_equal_brute_force(docs):
    check_repeats(docs)


def test_repeats_with_a_very_common_passage(spark, monkeypatch):
    """One passage in many made-up contexts, so its anchors are split over groups; repeated and missing ids."""
    monkeypatch.setattr(repeats, "ANCHOR_RUNS", 4)
    passage = prose(90)
    rows = [(i // 2 if i % 5 else None, " ".join([prose(40), *passage.split()[i % 7:80 + i % 9], prose(40)])) for i in range(30)]
    check_repeats(spark.createDataFrame([*rows, rows[3], rows[5]], "doc_id bigint, text string"))
    check_repeats(spark.createDataFrame([], "doc_id bigint, text string"))


def test_repeats_of_a_short_phrase(spark):
    """Made-up texts that say one phrase over and over: few runs each, however often they say it."""
    rows = [(i, prose(60) + " so it is." * (100 + i) + prose(60)) for i in range(6)]
    rows += [(6, "-" * 3000), (7, "-" * 401), (8, prose(30) + "ab" * 250), (9, "xyz" * 133 + "x"), (10, "uvw" * 134)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    check_repeats(table)
    assert max(r.n for r in table.select(F.size(repeats.find_runs(F.col("text"))).alias("n")).collect()) < 25


def test_repeats_of_equal_rows_are_listed_once(spark):
    """Made-up rows alike in id and text: each has the stretches of one, not those of all."""
    text = prose(200)
    sizes = []
    for copies in (2, 40):
        table = spark.createDataFrame([(None, text)] * copies, "doc_id bigint, text string")
        check_repeats(table)
        sizes.append(len(repeats.repeated_spans(table).first().begins))
    assert sizes[0] == sizes[1]


def test_near_copies_form_one_class(docs):
    found = {r.doc_id: (r.class_id, r.n_links) for r in near_copies.similar_texts(docs).collect()}
    assert [found[i][0] for i in range(9)] == [0, 0, 0, 3, 4, 5, 6, 7, 8]
    assert found[0] == (0, 2) and found[2] == (0, 1) and found[6] == (6, 0)


def test_classes_in_large_buckets_equal_brute_force(spark):
    """Chains of edits: late copies are similar to their neighbours, but not to any leader."""
    def shingles(text):
        words = text.split()
        return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}

    words, texts = prose(200).split(), []
    for step in range(40):
        words[5 * step] = f"edit{step}"
        texts.append(" ".join(words))
    sets = [shingles(t) for t in texts]
    classes = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                classes = [min(classes[i], classes[j]) if c in (classes[i], classes[j]) else c for c in classes]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: r.class_id for r in near_copies.similar_texts(table).collect()}
    assert [found[i] for i in range(len(texts))] == classes


@pytest.mark.parametrize("block_bytes", [1 << 22, 1 << 14])
def test_links_of_a_large_group_equal_brute_force(spark, monkeypatch, block_bytes):
    """Different copies of one text, one to four words changed in each: many, but not all, are similar."""
    monkeypatch.setattr(near_copies, "CLASS_BLOCK_BYTES", block_bytes)
    words, texts = prose(300).split(), []
    for i in range(60):
        copy = list(words)
        for k in range(1 + i % 4):
            copy[(37 * i + 31 * k) % 300] = f"edit{i}x{k}"
        texts.append(" ".join(copy))
    sets = {t: {tuple(t.split()[i:i + 5]) for i in range(296)} for t in texts}
    expected = [sum(len(sets[t] & sets[u]) >= 0.8 * len(sets[t] | sets[u]) for u in texts) - 1 for t in texts]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: r.n_links for r in near_copies.similar_texts(table).collect()}
    assert [found[i] for i in range(60)] == expected and 9 < min(expected) < 59


def test_links_between_classes_are_found(spark):
    """Two classes of one bucket that only their last and first texts join."""
    words = prose(100).split()
    texts = [" ".join([*words[:90 - i], *(f"new{k}" for k in range(i))]) for i in range(0, 24, 2)]
    ids = list(range(len(texts)))
    members = spark.createDataFrame([(i, 7, len(texts)) for i in ids], "id bigint, value bigint, n bigint")
    classes = spark.createDataFrame([(i, len(texts[i]), 0 if i < 8 else 8) for i in ids],
                                    "id bigint, size bigint, class bigint")
    table = spark.createDataFrame(list(zip(ids, texts)), "id bigint, text string")
    found = near_copies.links_between_classes(members, classes, table, 0.8).collect()
    assert {(r.class_a, r.class_b) for r in found} == {(8, 0)}
    assert near_copies.links_between_classes(members, classes.withColumn("class", F.lit(0).cast("bigint")), table, 0.8).isEmpty()


def test_bands_reach_the_recall():
    bands, rows = near_copies.choose_bands(0.8, 0.999)
    assert 1 - (1 - 0.8 ** rows) ** bands >= 0.999


def test_mix_meets_targets(docs):
    mix, sizes = mixing.mix_sources(docs, block=16, shard_slots=8)
    taken = {r[0]: r[1] for r in mix.groupBy("key").agg(F.sum("words")).collect()}
    rows = sizes.collect()
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(taken.get(r.key, 0) for r in own) - own[0].target) <= 1
    assert all(taken.get(r.key, 0) <= 2 * r.size for r in rows)
    assert mixing.mix_sources(docs.limit(0))[0].count() == 0


def test_permutation_is_one_to_one(spark):
    for n in (1, 2, 7, 100):
        rows = spark.range(n).select(mixing.permuted(F.col("id"), F.lit(n).cast("bigint"), [F.lit(3)])).collect()
        assert sorted(r[0] for r in rows) == list(range(n))


def test_fingerprints(docs):
    rows = {r.doc_id: r for r in docs.select("doc_id", syncmers.fingerprint("text").alias("f"), syncmers.anchors("text").alias("a")).collect()}
    assert rows[0].f == rows[1].f != rows[5].f and rows[6].f == rows[7].f == ""
    inside = {a.hash for a in rows[4].a if a.position < 600}
    assert len(inside & {a.hash for a in rows[3].a}) > 0.9 * len(inside)


def test_benchmark_passages(spark, docs):
    item = " ".join(docs.where("doc_id = 5").first().text.split()[50:80])
    items = spark.createDataFrame([(1, item), (2, prose(30)), (3, "two words"), (4, None)], "item_id bigint, text string")
    found = docs.select("doc_id", F.explode(decontaminate.benchmark_matches(spark, items, F.col("text"))).alias("m")).collect()
    assert [(r.doc_id, r.m.item_id, r.m.first_word, r.m.words) for r in found] == [(5, 1, 50, 30)]


def test_near_copies_of_benchmark_items(spark):
    """A made-up item listed twice, and another like it: edits and a missing end do not hide a copy."""
    item, near = prose(60).split(), prose(60).split()
    near[:30] = item[:30]
    edited = [*item[:31], "changed", *item[32:]]
    texts = [" ".join(x) for x in ([*prose(40).split(), *edited, *prose(40).split()], item[:-1], item[1:-1], item[:25])]
    items = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(item)), (3, " ".join(near)), (1, "few words")], "item_id bigint, text string")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = docs.select("doc_id", F.explode(decontaminate.benchmark_matches(spark, items, F.col("text"))).alias("m")).collect()
    assert sorted((r.doc_id, r.m.item_id) for r in found) == [(i, j) for i in (0, 1, 2) for j in (1, 2)]
    none = docs.select(F.size(decontaminate.benchmark_matches(spark, items.limit(0), F.col("text"))).alias("n"))
    assert none.agg(F.max("n")).first()[0] == 0


def test_fingerprints_find_similar_windows():
    """Of all made-up windows that are similar enough, at least 99 % are found through their fingerprints."""
    found = similar = 0
    for _ in range(400):
        shingles = RANDOM.integers(0, 1 << 63, RANDOM.integers(20, 200)).astype(np.uint64) * np.uint64(2) + np.uint64(RANDOM.integers(2))
        changed = shingles.copy()
        size = int(len(shingles) * RANDOM.uniform(0, 0.12))
        at = RANDOM.integers(0, len(shingles) - size)
        changed[at:at + size] = RANDOM.integers(0, 1 << 63, size)
        index = decontaminate.BenchmarkIndex([([1], shingles, np.ones(len(shingles)))])
        if index.items[len(shingles)]["items"][0].likeness(changed) >= decontaminate.SIMILARITY:
            similar += 1
            found += bool(index.search(changed))
    assert similar > 300 and found >= 0.99 * similar


def test_words_end_at_unicode_marks_and_spaces():
    def hashed(text):
        return words.hash_words(pa.array([text])).hashes.tolist()

    assert hashed("\u201cRotten\u201d\u00a0apples\u2014caf\u00e9\u3000bar") == hashed("rotten apples caf\u00e9 bar")
    assert len(hashed("\u4eca\u65e5\u306f\u3001\u96e8\u3002")) == 4
    assert hashed("\u4eca\u65e5\u306f\u3001\u96e8\u3002")[1:3] == hashed("\u65e5\u306f")
    assert len(words.hash_words(pa.array(["\u4eca\u65e5\u3001\u96e8"]), letters=False).hashes) == 2


def test_suffix_automaton_accepts_substrings_only():
    text = [0, 1, 0, 0, 1, 2, 0, 1]
    moves = language.suffix_automaton(text, 3)

    def accepts(part):
        state = 0
        for s in part:
            state = moves[state, s]
            if state < 0:
                return False
        return True

    known = {tuple(text[i:j]) for i in range(8) for j in range(i, 9)}
    for n in range(5):
        for part in np.ndindex(*[3] * n):
            assert accepts(part) == (part in known)


def test_language_needs_letters():
    parser = language.CrossParser({"aa": ["abc abd abc"], "zz": ["xyz xyy zyx"]})
    assert [r["lang"] for r in parser.predict(pa.array(["abc", "xyz xyz", "12 !", None])).to_pylist()] == ["aa", "zz", "und", "und"]


def test_trie_finds_one_edit():
    trie = toxicity.Trie({"rotten": 2.0, "foul": 1.0})
    words = ["roten", "rottten", "rotton", "rotten", "fou", "ofoul", "fool", "full", "rot"]
    assert [trie.within_one_edit(w) for w in words] == [2, 2, 2, 0, 1, 1, 1, 0, 0]


def test_quality_rejects_debris(spark):
    """Debris here is made-up symbol noise."""
    rows = [(i, prose(80) if i % 5 else " ".join(w + "$$%" for w in prose(80).split()), int(i % 5 > 0)) for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    kept = quality.resample(table, table.where("doc_id < 100").select("doc_id", "quality"), ["quality"])
    assert all(r.kept == bool(r.quality) for r in kept.select("row.quality", "kept").collect())


def test_quality_does_not_depend_on_length(spark):
    """Made-up corpus whose target lacks one topic: its long texts are judged as its short ones."""
    rare = ["".join(RANDOM.choice(list("klmnopq"), 5)) for _ in range(200)]
    rows = [(i, prose(80), 1) for i in range(100)]
    for i in range(20):
        text = " ".join(RANDOM.choice(rare, 120)) + " $$$ &&&" * (i % 2) * 30
        rows += [(1000 + i, text, None), (2000 + i, " ".join([text] * 10), None)]
    rows += [(3000, "", None), (3001, None, None), (3001, None, None), (None, prose(10), None)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    found = quality.resample(table, table.select("doc_id", "quality"), ["doc_id", "text"]).collect()
    assert len(found) == len(rows)
    weight = {r.row.doc_id: r.log_weight for r in found}
    for i in range(20):
        assert abs(weight[1000 + i] - weight[2000 + i]) < 0.1 * abs(weight[1000 + i]) + 0.1
    assert weight[3000] == weight[3001] == 0
    assert quality.resample(table.limit(0), table.select("doc_id", "quality"), ["doc_id"]).count() == 0


def test_quotations_link_replies(spark):
    """Made-up messages; the last quotes only its grandparent."""
    rows = [(1, 10, 1, "user", "How are you?"), (1, 11, 2, "assistant", "Fine.\n> How are you?"),
            (1, 12, 3, "user", "Good.\n> Fine.\n>> How are you?"), (1, 13, 4, None, "Late.\n> > how  are you?"), (1, 14, 5, "user", None)]
    found = quotes.link_conversations(spark.createDataFrame(rows, "thread_id int, message_id bigint, sent int, role string, text string"))
    assert [(r.message_id, r.parent_id, r.root_id, r.depth) for r in found.orderBy("message_id").collect()] == [
        (10, None, 10, 0), (11, 10, 10, 1), (12, 11, 10, 2), (13, 10, 10, 1), (14, None, 14, 0)]
    assert found.where("message_id = 12").first().turn == "<|user|>\nGood."


def test_quotations_link_to_the_latest_writer(spark):
    """Made-up messages: a repeated short turn, a quotation wrapped anew, and one of a single line."""
    rows = [(1, 1, "Continue."), (2, 2, "First part\nof the story.\n> Continue."), (3, 3, "Continue.\n> First part of\n> the story."),
            (4, 4, "Second part.\n> Continue."), (5, 5, "Why?\n> of the story.")]
    table = spark.createDataFrame(rows, "message_id bigint, sent int, text string").withColumn("thread_id", F.lit(1))
    assert {r.message_id: r.parent_id for r in quotes.quoted_links(table).collect()} == {2: 1, 3: 2, 4: 3, 5: 2}


def test_repeated_message_ids_form_no_loop(spark):
    """Made-up messages: 1 is sent again, quoting its own reply; the last has no id."""
    rows = [(1, 1, "Hello there."), (2, 2, "Hi.\n> Hello there."), (1, 3, "Again.\n> Hi."), (3, 4, "Yes.\n> Again."), (None, 5, "No.\n> Hi.")]
    table = spark.createDataFrame(rows, "message_id bigint, sent int, text string").withColumns(
        {"thread_id": F.lit(1), "role": F.lit("user")})
    found = quotes.link_conversations(table).orderBy("sent").collect()
    assert [(r.message_id, r.parent_id, r.root_id, r.depth) for r in found] == [
        (1, None, 1, 0), (2, 1, 1, 1), (1, None, 1, 0), (3, 1, 1, 1), (None, None, None, 0)]


def test_words_inside_quotation_marks(spark):
    """Made-up lexicon and texts: which hits count as quoted."""
    lexicon = toxicity.ToxicLexicon({"blurgh": 2.0})
    texts = ['you blurgh', 'he said "you blurgh" to me', 'he said “you blurgh” to me', 'a 6" pipe, you blurgh "ok"',
             '"you blurgh', '"Well" he said, you blurgh', '„du blurgh“', None]
    found = lexicon.features(pa.array(texts))
    assert (found[:, 4] > 0).tolist() == [False, True, True, False, False, False, True, False]
    assert (found[:, 0] > 0).tolist() == [True, False, False, True, True, True, False, False]


def test_licences_over_several_lines(spark):
    """Notices as they stand in files, among made-up prose."""
    notices = {
        1: ("This program is free software: you can redistribute it\nunder the terms of the\nGNU General Public License.", "GPL"),
        2: ("# Permission is hereby granted, free of charge,\n# to any person obtaining a copy\n# of this software.", "MIT"),
        3: ("You may not use this file except in\ncompliance with the Apache License.", "Apache"),
        4: ("Licensed under the Eclipse Public License 2.0.", None)}
    rows = [(100 + i, prose(30) + ".\n" + prose(30)) for i in range(80)] + [(i, prose(20) + ".\n" + n) for i, (n, _) in notices.items()]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = licences.LicenceModel(table).scan(table).collect()
    assert {r.doc_id: r.family for r in found if r.confirmed} == {i: f for i, (_, f) in notices.items() if f}
    assert [r.family for r in found if r.doc_id == 4] == ["unknown"]
    assert [r.paragraph for r in found if r.doc_id == 1] == [1]


def test_licence_notices(spark):
    rows = [(i, prose(30) + "\n" + prose(30)) for i in range(60)] + [(90, prose(20) + "\nReleased under the MIT License."), (91, None)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = licences.LicenceModel(table).scan(table).where("confirmed").collect()
    assert [(r.doc_id, r.paragraph, r.family) for r in found] == [(90, 1, "MIT")]


def test_common_licence_notices_are_found(spark):
    """A third of the made-up documents carry the same notice."""
    rows = [(i, prose(30) + ("\nReleased under the MIT License." if i % 3 == 0 else "\n" + prose(30))) for i in range(150)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = licences.LicenceModel(table).scan(table).where("confirmed and family = 'MIT'").collect()
    assert sorted((r.doc_id, r.paragraph) for r in found) == [(i, 1) for i in range(0, 150, 3)]


def test_strings_are_hashed_in_parts(monkeypatch):
    monkeypatch.setattr(repeats, "SEGMENT_BYTES", 100)
    draw = np.random.default_rng(1)
    bounds = np.concatenate(([0], np.cumsum(draw.integers(5, 60, 100))))
    data = draw.integers(97, 99, bounds[-1]).astype(np.uint8)
    strings = [data[i:i + 5].tobytes() for a, b in zip(bounds[:-1], bounds[1:]) for i in range(a, b - 4)]
    hashes = repeats.hash_strings(data, bounds, 5).tolist()
    assert len(hashes) == len(strings)
    assert len(set(zip(strings, hashes))) == len(set(strings)) == len(set(hashes))


def test_every_ordinary_paragraph_counts_for_licences(spark):
    """Made-up texts: wording near that of a notice is ordinary here, and stands in one document of many."""
    near = "\n".join(["Consent is hereby granted, free of charge, to any person obtaining a copy of this software."] * 200)
    rows = [(i, near if i == 7 else f"The river rose by {i} inches.\nNobody in the village was harmed.") for i in range(900)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert licences.LicenceModel(table).scan(table).where("family != 'unknown'").count() == 0
