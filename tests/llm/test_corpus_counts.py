"""Source divergence, tokenizer alignment and shared lines against plain Python versions.

All texts are made up for these tests.
"""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tessera.llm import line_dedup, source_divergence, token_alignment
from tessera.llm.cuckoo import CuckooFilter
from tessera.llm.perfect_hash import PerfectHash

LOWER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
ODD_TEXTS = [None, "", " ", "  a", "\n\n", "a\x00b <s> <|endoftext|> ▁", "ﬁ é É 🎉🎉 日本語テキスト", "x" * 30000, "日本" * 3000, "same", "same", "\r\n" * 300, "<0x41>"]


def keys(n, seed=1):
    drawn = np.unique(np.random.default_rng(seed).integers(0, 1 << 63, n).astype(np.uint64))
    np.random.default_rng(seed).shuffle(drawn)
    return drawn


def test_perfect_hash_is_minimal_and_survives_saving():
    for n in (0, 1, 2, 5000):
        known = keys(n) if n else np.zeros(0, np.uint64)
        function = PerfectHash.load(PerfectHash.of(known).dump())
        assert sorted(function(known)) == list(range(len(known)))


def test_cuckoo_filter_takes_and_gives_up_keys():
    known = keys(30_000)
    filled = CuckooFilter.of(known[:20_000])
    assert filled.contains(known[:20_000]).all() and not filled.contains(known[20_000:]).any()
    filled.remove(known[:10_000])
    filled = CuckooFilter.load(filled.dump())
    assert filled.contains(known[10_000:20_000]).all() and not filled.contains(known[:10_000]).any()
    assert filled.insert(known[20_000:]) and filled.contains(known[10_000:]).all()
    assert not CuckooFilter(np.zeros(4, np.uint32)).insert(known[:5])


def test_skyband_keeps_points_with_few_betters():
    rng = np.random.default_rng(3)
    n, lang_n, term = rng.integers(0, 30, 1500), rng.integers(0, 30, 1500), rng.permutation(1500)
    betters = [((n >= n[i]) & (lang_n <= lang_n[i]) & (term < term[i])).sum() for i in range(1500)]
    for step in (64, 2048):
        assert sorted(source_divergence.skyband(n, lang_n, term, 7, step)) == [i for i, x in enumerate(betters) if x < 7]


def test_points_to_the_lower_left_are_counted():
    rng = np.random.default_rng(4)
    x, y, at_x, at_y = (rng.integers(0, 20, size) for size in (300, 300, 90, 90))
    wanted = [((x <= a) & (y < b)).sum() for a, b in zip(at_x, at_y)]
    for stripe in (7, 300, 1024):
        assert list(source_divergence.lower_left(x, y, at_x, at_y, stripe)) == wanted
    assert list(source_divergence.lower_left(x[:0], y[:0], at_x, at_y)) == [0] * 90


def divergence_rows(rows, least, top):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        words = [w.translate(LOWER) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(words)
        docs[lang or ""].update(set(words))
    out = []
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= least]

        def rates(c):
            total = sum(c[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (c[t] + 1) // total for t in kept}

        mine = {s: rates(c) for (g, s), c in counts.items() if g == lang}
        whole = rates(sum((c for (g, _), c in counts.items() if g == lang), Counter()))
        for s, p in mine.items():
            pairs = [(-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), o.encode(), o) for o, q in mine.items() if o != s]
            terms = [(-((p[t] - whole[t]) ** 2 // whole[t]), t.encode(), t) for t in kept if counts[lang, s][t] and p[t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, s, part, item, -value, i + 1) for i, (value, _, item) in enumerate(found)]
    return sorted(out)


@pytest.mark.parametrize("blocks", ["one block", "many blocks"])
def test_divergence_equals_plain_counting(spark, monkeypatch, blocks):
    if blocks == "many blocks":
        monkeypatch.setattr(source_divergence, "BLOCK_TERMS", 3)
        monkeypatch.setattr(source_divergence, "PAIR_TERMS", 4)
        monkeypatch.setattr(source_divergence, "BLOCK_SOURCES", 2)
    rng = random.Random(5)
    words = [f"{a}{b}" for a in "aBcdÉ日" for b in "xyzw"]
    rows = [(" ".join(rng.choices(words, weights=range(1, 25), k=rng.randint(0, 30))), rng.choice(["en", "de", None]), f"s{rng.randint(0, 4)}") for _ in range(120)]
    rows += [(t, "en", "odd") for t in ODD_TEXTS] + [(None, "fr", None), ("alone", "it", "a"), ("one word", "it", "b")]
    documents = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, source string, value int")
    got = sorted(tuple(r) for r in source_divergence.source_divergence(documents, top=5).collect())
    assert got == divergence_rows(rows, 3, 5)


def test_divergence_of_nothing_is_nothing(spark):
    assert source_divergence.source_divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0


def cleaned_rows(rows, least):
    lines = [(t or "").split("\n") for _, t in rows]
    of = [[x.strip(" \t\n\v\f\r").translate(LOWER) for x in text] for text in lines]
    docs = Counter(k for text in of for k in set(text) if k)
    out = []
    for (i, _), text, k in zip(rows, lines, of):
        kept = [x for x, key in zip(text, k) if not key or docs[key] < least]
        out.append((i, "\n".join(kept), len(text), len(text) - len(kept)))
    return sorted(out)


def drawn_lines(seed, n):
    rng = random.Random(seed)
    pool = ["", " ", "Menu", "  menu\t", "MENU", "É menu", "é menu", "Share this", *(f"line {i}" for i in range(40))]
    return [(seed * 1000 + i, "\n".join(rng.choices(pool, k=rng.randint(1, 8)))) for i in range(n)]


def cleaned(frame):
    return sorted(tuple(r) for r in frame.select("doc_id", "text", "n_lines", "n_dropped").collect())


def test_common_lines_leave_and_removed_documents_no_longer_count(spark):
    first = drawn_lines(1, 60) + list(enumerate(ODD_TEXTS))
    second = drawn_lines(2, 50)
    a, b = (spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, n_lines string") for rows in (first, second))
    index = line_dedup.index_lines(a, least_docs=8)
    assert cleaned(line_dedup.drop_common_lines(a, index)) == cleaned_rows(first, 8)
    both = line_dedup.update_index(index, added=b)
    assert cleaned(line_dedup.drop_common_lines(a.unionAll(b), both)) == cleaned_rows(first + second, 8)
    assert cleaned(line_dedup.drop_common_lines(a.unionAll(b), both, filter_bytes=0)) == cleaned_rows(first + second, 8)
    left = line_dedup.update_index(both, removed=a)
    assert cleaned(line_dedup.drop_common_lines(b, left)) == cleaned_rows(second, 8)
    assert line_dedup.update_index(left, removed=b).counts(spark).where("docs > 0").count() == 0


def test_keys_that_a_filter_mistakes_stay(spark, monkeypatch):
    """Filters that hold every key, common or not: the exact counts still decide."""
    rows = drawn_lines(3, 60)
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    index = line_dedup.index_lines(documents, least_docs=9)
    held = defaultdict(list)
    for row in index.counts(spark).collect():
        held[row.shard].append(row.key)
    filters = [(shard, CuckooFilter.of(np.array(k, np.int64).view(np.uint64)).dump()) for shard, k in held.items()]
    monkeypatch.setattr(line_dedup.LineIndex, "filters", lambda self, spark: spark.createDataFrame(filters, "shard int, filter binary"))
    assert cleaned(line_dedup.drop_common_lines(documents, index)) == cleaned_rows(rows, 9)


def test_no_documents_have_no_lines(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert line_dedup.drop_common_lines(none, line_dedup.index_lines(none)).count() == 0


def alignment_rows(rows):
    """Both libraries' own encodings, cut and counted one token at a time."""
    folder = os.environ["TOKENIZER_DIR"]
    a_model = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
    a_bytes = {i: bytes(byte.get(c, 0) for c in t) for t, i in a_model.get_vocab().items()}

    def b_bytes(i):
        piece = b_model.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if b_model.is_byte(i) else piece.replace("▁", " ").encode()

    groups, docs = [], Counter()
    for _, text in rows:
        found = []
        if text:
            a, b = a_model.encode(" " + text, add_special_tokens=False).ids, b_model.encode(text)
            if b"".join(map(b_bytes, b)) == (" " + text).encode():
                at_a = at_b = 0
                left, right = iter(a), iter(b)
                while at_a < len((" " + text).encode()):
                    of_a, of_b = [], []
                    while not of_a or at_a != at_b:
                        if at_a <= at_b:
                            of_a.append(next(left))
                            at_a += len(a_bytes[of_a[-1]])
                        else:
                            of_b.append(next(right))
                            at_b += len(b_bytes(of_b[-1]))
                    found.append((of_a, of_b))
        groups.append(found)
        docs.update({(x, y) for a, b in found for x in a for y in b})
    best = Counter()
    for (x, _), n in docs.items():
        best[x] = max(best[x], n)
    out = []
    for (i, _), found in zip(rows, groups):
        links = [(x, y) for a, b in found for x in a for y in b]
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in found)
        sums = len(links), sum(docs[p] == best[p[0]] for p in links), sum(docs[p] for p in links)
        out.append((i, sum(len(a) for a, _ in found), sum(len(b) for _, b in found), len(found), *sums, hashlib.sha256(text.encode()).hexdigest() if found else ""))
    return sorted(out)


@pytest.mark.parametrize("table_bytes", [token_alignment.TABLE_BYTES, 0])
def test_alignment_equals_a_walk_over_the_tokens(spark, monkeypatch, table_bytes):
    monkeypatch.setattr(token_alignment, "FUNCTION_KEYS", 50)
    texts = [*ODD_TEXTS, "The cat sat on the mat.", "The catastrophe, unbelievably!", "Straßenbahnhaltestelle und Übermut"]
    rows = list(enumerate(texts)) + [(99, "The cat sat on the mat.")]
    documents = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, n_a int")
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    got = token_alignment.align_tokenizers(documents, table_bytes=table_bytes).select(columns)
    assert sorted(tuple(r) for r in got.collect()) == alignment_rows(rows)


def test_no_documents_have_no_alignment(spark):
    assert token_alignment.align_tokenizers(spark.createDataFrame([], "doc_id long, text string")).count() == 0
