"""Operators on single texts against brute force, exact round trips and held-out accuracy.

All texts are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
from collections import Counter

import pytest
import tiktoken
from pyspark.sql import functions as F

from tessera.llm import bpe, decontamination, labelled, licences, private_data, quality_model, repetition, toxicity

ODD = [None, "", " \n\t ", "a", "a b c a b c a b c", "Ünï cödé 北京 😀", "x" * 300_000, "one line\none line\n\none line", "\n".join(["same words here again"] * 40)]


def frame(spark, texts, **more):
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words string")


def test_repetition_counts(spark):
    rng = random.Random(3)
    texts = ODD + [" ".join(rng.choice(["a", "b", "cé", "#d\n", "a"]) for _ in range(rng.randrange(120))) for _ in range(60)]
    got = {r.doc_id: r for r in repetition.repetition_rules(frame(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        grams = Counter(zip(words, words[1:], words[2:]))
        covered = {k + j for k in range(len(words) - 2) if grams[tuple(words[k : k + 3])] > 1 for j in range(3)}
        seen, again = set(), 0
        for line in (text or "").split("\n"):
            if line.encode().split():
                again += line in seen
                seen.add(line)
        want = (len(words), sum(len(w.decode()) for w in words), sum((text or "").count(c) for c in "#*$%&|<>"), again, len(covered))
        assert (got[i].n_words, got[i].word_chars, got[i].n_symbols, got[i].n_dup_lines, got[i].n_repeat_words) == want
        assert got[i].base_failed == (len(words) < 50 or 2 * len(covered) > len(words))


def test_bpe_equals_the_library_and_round_trips(spark):
    path = bpe.default_ranks_path()
    with open(path, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    known = tiktoken.Encoding("test", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(5)
    texts = ODD[:6] + ["it's we'll 's", "a" * 3000, "中" * 500, "<|endoftext|>"]
    texts += ["".join(rng.choice("ab  \n\t's’é中😀012AA") for _ in range(rng.randrange(90))) for _ in range(300)]
    docs = frame(spark, texts)
    encoded = bpe.encode_texts(docs, keep=["doc_id"])
    ids = {r.doc_id: r.ids for r in encoded.collect()}
    back = {r.doc_id: bytes(r.decoded) for r in bpe.decode_ids(encoded).collect()}
    digests = {r.doc_id: r for r in bpe.round_trip_digests(docs, keep=["doc_id"]).collect()}
    for i, text in enumerate(texts):
        want = known.encode_ordinary(text or "")
        assert ids[i] == want and back[i] == (text or "").encode() and digests[i].n_tokens == len(want)
        assert digests[i].ids_sha256 == hashlib.sha256(" ".join(map(str, want)).encode()).hexdigest()
        assert digests[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def luhn(digits: str) -> bool:
    doubled = [int(c) * (1 + k % 2) for k, c in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def fixed_formats(text: str) -> str:
    formats = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m, d: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m, d: all(int(x) <= 255 for x in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m, d: 14 <= len(d) <= 19 and luhn(d)),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m, d: 10 <= len(d) <= 15),
    ]
    found = [(m.start(), k, kind, m.end()) for k, (kind, p, ok) in enumerate(formats) for m in re.finditer(p, text) if ok(m[0], re.sub("[^0-9]", "", m[0]))]
    return ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found))


def test_private_data_spans_and_redaction(spark):
    rng = random.Random(9)
    texts = ODD[:6] + ["a@b.com_x@d.org a@b@c.de", "1.2.3.4.5.6.7.8 999.1.1.1", "é 4111 1111 1111 1111-", "+1 (017) 555-7713+49 30 1234567", "1" * 3000]
    texts += ["".join(rng.choice("0123456789.+- @ab()") for _ in range(60)) for _ in range(200)]
    texts += [f"note {k} passcode: {'ab12' * 4}{k:04x}" for k in range(5)] + ["the passcode: zz-9-Secret_77 stays"]
    docs = frame(spark, texts)
    rows = private_data.personal_data(docs, keep=["doc_id"]).select("doc_id", private_data.span_list(F.col("base")).alias("base"), "learned").collect()
    for r in rows:
        assert r.base == fixed_formats(texts[r.doc_id] or ""), texts[r.doc_id]
    learned = {r.doc_id: [x.value for x in r.learned] for r in rows}
    assert learned[len(texts) - 1] == ["zz-9-Secret_77"]  # of a format not known, found by its context
    clean = {r.doc_id: r.text for r in private_data.redact(docs).collect()}
    assert len(clean) == len(texts) and clean[0] is None and clean[5] == texts[5]
    assert clean[len(texts) - 1] == "the passcode: <secret> stays" and clean[8] == "é <card>-"


def test_numbers_are_found_by_learned_contexts(spark):
    """All numbers are made up for the test."""
    known = [f"phone: +1 (017) 555-77{k}" for k in range(10, 40)] + ["card: 4111 1111 1111 1111, card: 5500 0000 0000 0004, card: 3400 0000 0000 009"]
    local = ["555-0142", "(017) 555-0143", "555 01 44", "078-05-1120", "5550145"]
    texts = known + [f"my phone: {n}, call me" for n in local] + ["built in 1234567890123456 steps, 555-0142 of them"]
    docs = frame(spark, texts)
    learned = {r.doc_id: [x.value for x in r.learned] for r in private_data.personal_data(docs, keep=["doc_id"]).collect()}
    assert learned == {k: [local[k - len(known)]] if len(known) <= k < len(texts) - 1 else [] for k in range(len(texts))}
    clean = {r.doc_id: r.text for r in private_data.redact(docs).collect()}
    assert all(clean[len(known) + k] == "my phone: <secret>, call me" for k in range(len(local))) and clean[len(texts) - 1] == texts[-1]


def test_patterns_cannot_vouch_for_themselves(spark):
    """Scores worked by hand; all values are made up."""
    rows = [("half: ", f"known{i}", i < 5) for i in range(11)]  # 5 known values of 11
    rows += [("sure: ", f"s{i}", True) for i in range(9)] + [("sure: ", "shared", False)]  # 0.9
    rows += [("near: ", v, v != "shared") for v in ("n0", "n1", "shared")]  # 2/3 at first, then (1 + 1 + 0.9) / 3
    rows += [("few: ", "f0", True), ("few: ", "f1", True), ("", "s0", True)]
    edges = spark.createDataFrame(rows * 2, "pattern string, value string, seed boolean")
    spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    assert {r.pattern for r in private_data.confident_patterns(edges).collect()} == {"sure: ", "near: "}


def test_licences(spark):
    texts = [None, "Licensed under the Apache License, Version 2.0.", "x CC-BY all rights reserved cc by", "licensed under the moon", "x " * 5000 + "released under the MIT license"]
    got = [(r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in licences.licence_notices(frame(spark, texts)).orderBy("doc_id").collect()]
    assert got == [(0, None, None, "", ""), (0, None, None, "", "apache"), (3, 1, 6, "cc-by,reserved", "cc-by,reserved"), (0, None, None, "", ""), (0, None, None, "", "mit")]


def test_benchmark_items_are_found_in_long_texts(spark):
    rng = random.Random(1)
    word = lambda: "".join(rng.choice("aeioubdgklmnprst") for _ in range(rng.randrange(2, 8)))
    say = lambda n: " ".join(word() for _ in range(n))
    items = [f"{say(rng.randrange(8, 40))}. {say(6)}." for _ in range(120)]
    texts = [None, ""] + [say(400) for _ in range(40)]
    held = {k: {k % 120, (k * 7) % 120} for k in range(2, 30)}
    for k, some in held.items():
        cut = rng.randrange(len(texts[k]))
        parts = [texts[k][:cut], *(items[i].upper() for i in some), texts[k][cut:]]
        texts[k] = "\n".join(parts)
    benchmark = spark.createDataFrame([(i, t) for i, t in enumerate(items)] + [(900, None), (901, "")], "item_id long, text string")
    got = {r.doc_id: {int(x["item"]) for x in r["items"]} for r in decontamination.contamination(frame(spark, texts), benchmark).collect()}
    assert got == {k: held.get(k, set()) for k in range(len(texts))}
    none = decontamination.contamination(frame(spark, texts), benchmark.limit(0))
    assert none.where("size(items) > 0").count() == 0


def test_benchmark_items_with_short_answers_are_found(spark):
    """The questions are made up for the test."""
    items = ["Which river runs through the old town of Velmora? Tarn.", "Who built the first lighthouse on Skarn island? Ada Brell.", "Why? Because the tall copper kettle was left empty overnight."]
    texts = [f"some words before {item} and others after it" for item in items] + ["Which river runs through the old town of Velmora? Nobody knows.", "Tarn", "Ada Brell"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {r.doc_id: [tuple(x) for x in r["items"]] for r in decontamination.contamination(frame(spark, texts), benchmark).collect()}
    assert got == {0: [("0", 1.0, 1.0)], 1: [("1", 1.0, 1.0)], 2: [("2", 1.0, 1.0)], 3: [], 4: [], 5: []}


@pytest.mark.parametrize("others", [0, 1, 30, 300])
def test_repeated_benchmark_items_are_each_found(spark, others):
    """With 300 other items, the copies are more than one in 25."""
    rng = random.Random(others)
    say = lambda n: " ".join(f"w{rng.randrange(9000)}" for _ in range(n))
    item, copies = f"{say(12)}. {say(4)}.", 2 if others < 50 else 20
    items = [item] * copies + [f"{say(12)}. {say(4)}." for _ in range(others)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    texts = [f"{say(100)} {item} {say(100)}", say(200)]
    got = {r.doc_id: {int(x["item"]) for x in r["items"]} for r in decontamination.contamination(frame(spark, texts), benchmark).collect()}
    assert got == {0: set(range(copies)), 1: set()}


@pytest.mark.parametrize("n", [1, 7, 50])
def test_items_beyond_one_index_are_found(spark, monkeypatch, n):
    """Many small indexes, of which some are empty, and copies that share one entry."""
    monkeypatch.setattr(decontamination, "INDEX_ITEMS", 4)
    rng = random.Random(n)
    say = lambda k: " ".join(f"w{rng.randrange(9000)}" for _ in range(k))
    items = [f"{say(10)}. {say(4)}." for _ in range(n)]
    benchmark = spark.createDataFrame([(f"{i}-{copy}", t) for i, t in enumerate(items) for copy in range(1 + i % 4)], "item_id string, text string")
    documents = spark.createDataFrame([(i, f"{say(50)} {t} {say(50)}", "kept") for i, t in enumerate(items)], "doc_id long, text string, items_0 string")
    got = {r.doc_id: ([x["item"] for x in r["items"]], r.items_0) for r in decontamination.contamination(documents, benchmark).collect()}
    assert got == {i: ([f"{i}-{copy}" for copy in range(1 + i % 4)], "kept") for i in range(n)}


@pytest.mark.parametrize("train, apply, column, least", [(toxicity.train_toxicity, toxicity.toxicity, "toxic", 0.95), (quality_model.train_quality, quality_model.quality, "quality", 0.95)])
def test_held_out_accuracy(spark, train, apply, column, least):
    rng = random.Random(2)
    plain = ["river", "stone", "green", "walk", "house", "light", "slow", "paper", "north", "music"]
    rows, labels = [], []
    for i in range(900):
        marked = i % 3 == 0
        words = [rng.choice(plain) + rng.choice("aeiou") for _ in range(80)]
        if marked:  # invented words stand in for what the labels mark
            for _ in range(8):
                words[rng.randrange(80)] = rng.choice(["grublet", "snarfing", "blortish"])
        rows.append((i, " ".join(words)))
        labels.append((i, int(marked)))
    docs, marks = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, f"doc_id long, {column} int")
    model = train(labelled.training_texts(docs, marks, column, 500))
    scored = apply(docs, model).where(labelled.held_out()).join(marks, "doc_id").select("score", column).collect()
    assert sum((r.score >= 0.6) == bool(r[column]) for r in scored) >= least * len(scored)
    empty = [r.score for r in apply(frame(spark, [None, ""]), model).collect()]
    assert all(0 <= s <= 1 for s in empty)


def test_empty_tables(spark):
    docs = frame(spark, ["a"]).limit(0)
    assert repetition.repetition_rules(docs).count() == licences.licence_notices(docs).count() == 0
    assert private_data.redact(docs).count() == bpe.encode_texts(docs).count() == 0
