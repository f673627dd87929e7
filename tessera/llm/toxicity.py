"""Toxic passages by maximum-scoring segment search.

Each word, and each word stem, has a log-odds of standing in a toxic rather than a clean
text, smoothed by a Dirichlet prior with the shape of the whole sample and lowered by its
uncertainty.  A word scores by its most telling form, so inflections of a known word
count too.  All other words cost a little, so a passage scores high only where telling words stand close
together.  One linear scan finds every maximal-scoring passage of a text.

How high a passage scores by chance in clean text follows an extreme-value law whose rate
is fixed by the word scores and whose size is fitted on the clean sample.  The expected
number of such chance passages in a text of that length turns its passages into one score.

Training takes a bounded sample of labelled texts; scoring is one pass without a shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm import wordhash
from tessera.llm.columns import with_text_columns

#: Word hashes are counted in this many slots; the model is one number for each.
SLOTS = 1 << 18
#: Labelled texts taken of each class.
PER_CLASS = 4000
#: Weight of the prior, in words, and the standard errors by which a log-odds is lowered:
#: among this many slots some stray far by chance.
PRIOR_WORDS, CAUTION = 500.0, 3.5
#: What a word without a telling log-odds costs a passage.
COST = 0.05
#: Chance passages are weighed as if this many clean texts were judged for each toxic one.
CLEAN_PER_TOXIC = 1000.0

#: Lengths in bytes of the word beginnings that count as stems.
STEMS = (4, 5, 6, 7)
#: Words end at anything in ASCII that is no letter or digit.
BREAKS = wordhash.separators(bytes(b for b in range(128) if not chr(b).isalnum()))
FOLDED = np.frombuffer(bytes(range(256)).lower(), np.uint8).astype(np.uint64)

SCHEMA = "score double, passages array<struct<first_word: long, last_word: long, score: double>>"


@dataclass
class ToxicityModel:
    """Score of each word slot, and the extreme-value law of chance passages."""

    weight: np.ndarray
    rate: float
    size: float


def split(texts: pa.Array) -> tuple[wordhash.Text, wordhash.Pieces, np.ndarray]:
    """The words of some texts, and the slots of each word's forms (one row a form)."""
    text = wordhash.text_bytes(texts)
    words = wordhash.pieces(text, BREAKS, fold_case=True)
    data = np.concatenate([text.data, np.zeros(max(STEMS), np.uint8)])
    forms, stem = [words.hash], np.zeros(len(words), np.uint64)
    for k in range(max(STEMS)):
        stem |= FOLDED[data[words.start + k]] << np.uint64(8 * k)
        if k + 1 in STEMS:  # a shorter word has no such stem
            forms.append(np.where(words.end - words.start > k, wordhash.mix(stem), words.hash))
    return text, words, (np.stack(forms) & np.uint64(SLOTS - 1)).astype(np.int64)


def maximal_segments(gain: list[float], left: list[float]) -> list[tuple[int, int]]:
    """All maximal-scoring segments (first and last index of a gain), in linear time.

    ``gain`` holds the positive scores of a sequence, ``left`` the running total before each.
    """
    found: list[tuple[int, int, float, float]] = []  # first, last, total before, total after
    for k, (g, before) in enumerate(zip(gain, left)):
        first, after = k, before + g
        while found:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= before:
                j -= 1
            if j < 0 or found[j][3] >= after:
                break
            first, before = found[j][0], found[j][2]
            del found[j:]
        found.append((first, k, before, after))
    return [(a, b) for a, b, _, _ in found]


def passages(texts: pa.Array, weight: np.ndarray) -> tuple[np.ndarray, list[list[tuple[int, int, float]]]]:
    """Word count of each text, and its maximal passages as first word, last word and score."""
    text, words, slots = split(texts)
    score = weight[slots].max(0)
    total = np.concatenate([[0.0], np.cumsum(score)])
    begin = np.searchsorted(words.text, np.arange(len(text) + 1))
    telling = np.flatnonzero(score > 0)
    of = np.searchsorted(telling, begin)
    out = []
    for i, at in enumerate(begin[:-1].tolist()):
        p = telling[of[i] : of[i + 1]]
        ends = maximal_segments(score[p].tolist(), total[p].tolist()) if len(p) else []
        out.append([(int(p[a]) - at, int(p[b]) - at, float(total[p[b] + 1] - total[p[a]])) for a, b in ends])
    return np.diff(begin), out


def train_toxicity(sample: DataFrame) -> ToxicityModel:
    """Fit the word scores and the chance law on ``sample`` (columns ``text``, ``label``).

    Only one count for each word slot and one row for each clean sample text reach the
    driver.  Without texts of both labels no word tells anything and every score is 0.
    """

    def count(batches):
        for batch in wordhash.slices(batches, "text"):
            _, words, slots = split(batch.column("text"))
            toxic = np.asarray(batch.column("label"))[words.text].astype(np.int64)
            once = np.unique((words.text * SLOTS + slots) * 2 + toxic)  # a text that repeats a word counts once
            key, n = np.unique(once % (2 * SLOTS), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(n.astype(np.int64))], ["key", "n"])

    counted = sample.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(2 * SLOTS)
    counts[np.asarray(counted["key"])] = np.asarray(counted["n"])
    clean, toxic = counts[::2], counts[1::2]
    if not clean.sum() or not toxic.sum():
        return ToxicityModel(np.full(SLOTS, -COST), 1.0, 1.0)
    prior = PRIOR_WORDS * (clean + toxic + 1 / SLOTS) / (clean + toxic + 1 / SLOTS).sum()
    a, b = toxic + prior, clean + prior
    odds = np.log(a / (a.sum() - a)) - np.log(b / (b.sum() - b))
    weight = np.maximum(odds - CAUTION * np.sqrt(1 / a + 1 / b), 0) - COST

    share, low, high = b / b.sum(), 1e-6, 1.0
    excess = lambda x: float((share * np.exp(np.minimum(x * weight, 700))).sum()) - 1
    while excess(high) < 0 and high < 1e3:
        high *= 2
    for _ in range(60):  # the rate at which chance passages of growing score thin out
        rate = (low + high) / 2
        low, high = (rate, high) if excess(rate) < 0 else (low, rate)

    def clean_best(batches):
        for batch in wordhash.slices(batches, "text"):
            n, found = passages(batch.column("text"), weight)
            best = [max((s for _, _, s in x), default=0.0) for x in found]
            yield pa.RecordBatch.from_arrays([pa.array(n.astype(np.int64)), pa.array(best, pa.float64())], ["n", "best"])

    best = sample.where("label = 0").mapInArrow(clean_best, "n long, best double").toArrow()
    n, best = np.asarray(best["n"]), np.asarray(best["best"])
    hit = best > 0
    # chance passages above a score s number size * words * exp(-rate * s)
    size = float(hit.sum() / max(1.0, (n * np.exp(-rate * best))[hit].sum())) if hit.any() else 1e-3
    return ToxicityModel(weight, rate, min(1.0, size))


def toxicity(documents: DataFrame, model: ToxicityModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``documents`` with ``score`` (0 to 1, higher is more toxic) and ``passages``.

    ``passages`` lists every maximal-scoring passage by its first and last word (counted
    from 0) and its score.  Null and empty texts score 0 and have none.  Input columns
    with these names give way.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(model)

    def compute(texts: pa.Array) -> list:
        m = shared.value
        n, found = passages(texts, m.weight)
        score = []
        for words, spans in zip(n.tolist(), found):
            # each passage adds evidence beyond what a text of this length holds by chance
            chance = math.log(max(m.size * words, 1e-9))
            surplus = sum(max(0.0, m.rate * s - max(chance, 0.0)) for _, _, s in spans)
            score.append(math.exp(-CLEAN_PER_TOXIC * math.exp(-surplus)) if surplus else 0.0)
        kind = pa.list_(pa.struct([("first_word", pa.int64()), ("last_word", pa.int64()), ("score", pa.float64())]))
        rows = [[{"first_word": a, "last_word": b, "score": s} for a, b, s in spans] for spans in found]
        return [score, pa.array(rows, kind)]

    return with_text_columns(documents, text, compute, SCHEMA, keep)
