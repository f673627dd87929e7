"""Text quality by a factorisation machine.

A text is a sparse vector: its distinct hashed words, and one feature for the range in
which each of its measures falls (length, share of capitals, of repeated words, ...).  The
machine weighs every feature and, by products of low-rank vectors, every pair of features.
All pairs together cost linear time: half of (square of the sum minus sum of the squares).

Training takes a bounded sample of labelled texts; scoring is one pass without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tessera.llm import wordhash
from tessera.llm.columns import with_text_columns

#: Slots for hashed words, ranges for each measure, length of a feature's vector.
SLOTS, RANGES, RANK = 1 << 15, 10, 8
#: Labelled texts taken of each class.
PER_CLASS = 3000
EPOCHS, BATCH, STEP, DECAY = 12, 128, 0.02, 1e-4

_SETS = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "marks": b".,;:!?'\"()-",
    "symbols": b"#*$%&|<>@=_{}[]\\^~+/",
    "lines": b"\n",
}
MEASURES = 5 + len(_SETS)
FEATURES = SLOTS + MEASURES * RANGES


@dataclass
class FactorisationMachine:
    """Constant, weight and vector of each feature."""

    bias: float
    weight: np.ndarray
    vector: np.ndarray


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature indexes and values of all texts in a row, and where each text begins."""
    text = wordhash.text_bytes(texts)
    words = wordhash.pieces(text)
    n = len(text)
    key = np.unique(words.text << 15 | (words.hash & np.uint64(SLOTS - 1)).astype(np.int64))
    of, slot = key >> 15, key & (SLOTS - 1)
    distinct = np.bincount(of, minlength=n)[:n]
    count = np.bincount(words.text, minlength=n)[:n]
    size = np.diff(text.offsets)
    length = words.end - words.start
    same = np.bincount(words.text[1:], (words.hash[1:] == words.hash[:-1]) & (words.text[1:] == words.text[:-1]), n)[:n] if len(words) else np.zeros(n)
    per_word = np.maximum(1, count)
    shares = [text.per_text(np.flatnonzero(wordhash.separators(s)[text.data])) / np.maximum(1, size) for s in _SETS.values()]
    measures = [np.log2(1 + count) / 16, distinct / per_word, same / per_word, np.bincount(words.text, length, n)[:n] / per_word / 16]
    measures += [np.sqrt(s) for s in shares] + [np.bincount(words.text, length > 20, n)[:n] / per_word]
    stat = [SLOTS + i * RANGES + np.minimum((m * RANGES).astype(np.int64), RANGES - 1) for i, m in enumerate(measures)]
    index = np.concatenate([slot, *stat])
    value = np.concatenate([1 / np.sqrt(np.maximum(1, distinct))[of], np.full(n * MEASURES, 1 / np.sqrt(MEASURES))])
    order = np.argsort(np.concatenate([of, *[np.arange(n)] * MEASURES]), kind="stable")
    return index[order], value[order].astype(np.float32), np.cumsum(distinct + MEASURES) - distinct - MEASURES


def margin(m: FactorisationMachine, index: np.ndarray, value: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds of high quality of each text, and its summed vectors."""
    scaled = m.vector[index] * value[:, None]
    total = np.add.reduceat(scaled, begin)
    pairs = 0.5 * ((total**2).sum(1) - np.add.reduceat((scaled**2).sum(1), begin))
    return m.bias + np.add.reduceat(m.weight[index] * value, begin) + pairs, total


def train_quality(sample: DataFrame, seed: int = 7) -> FactorisationMachine:
    """Fit the machine on ``sample`` (columns ``text``, ``label``; 1 is high quality).

    Features are taken on the executors; only those of the bounded sample reach the
    driver, which runs Adam over small batches.  Both labels weigh the same.  An empty
    sample gives a machine that scores every text 0.5.
    """

    def extract(batches):
        for batch in wordhash.slices(batches, "text"):
            index, value, begin = features(batch.column("text"))
            ends = [*begin[1:].tolist(), len(index)]
            parts = [(index[a:b].astype(np.int32).tobytes(), value[a:b].tobytes()) for a, b in zip(begin.tolist(), ends)]
            columns = [batch.column("label"), pa.array([p[0] for p in parts], pa.binary()), pa.array([p[1] for p in parts], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["label", "index", "value"])

    rows = sample.mapInArrow(extract, "label int, index binary, value binary").toArrow().to_pylist()
    rng = np.random.default_rng(seed)
    m = FactorisationMachine(0.0, np.zeros(FEATURES, np.float32), rng.normal(0, 0.01, (FEATURES, RANK)).astype(np.float32))
    rows.sort(key=lambda r: r["index"])  # the order in which tasks end must not matter
    label = np.array([r["label"] for r in rows])
    if len(set(label.tolist())) < 2:
        m.vector[:] = 0
        return m
    weigh = np.where(label == 1, 0.5 / label.mean(), 0.5 / (1 - label.mean()))
    index = [np.frombuffer(r["index"], np.int32) for r in rows]
    value = [np.frombuffer(r["value"], np.float32) for r in rows]
    state = [np.zeros_like(x) for x in (m.weight, m.weight, m.vector, m.vector)]
    step = 0
    for _ in range(EPOCHS):
        for some in np.array_split(rng.permutation(len(rows)), max(1, len(rows) // BATCH)):
            step += 1
            i, x = np.concatenate([index[k] for k in some]), np.concatenate([value[k] for k in some])
            size = np.array([len(index[k]) for k in some])
            score, total = margin(m, i, x, np.cumsum(size) - size)
            error = ((1 / (1 + np.exp(-score)) - label[some]) * weigh[some] / len(some)).astype(np.float32)
            each = np.repeat(error, size) * x
            used, back = np.unique(i, return_inverse=True)
            pull = each[:, None] * (np.repeat(total, size, 0) - m.vector[i] * x[:, None])
            grads = [np.bincount(back, each), np.stack([np.bincount(back, pull[:, f]) for f in range(RANK)], 1)]
            m.bias -= STEP * float(error.sum())
            for param, grad, first, second in ((m.weight, grads[0], *state[:2]), (m.vector, grads[1], *state[2:])):
                grad = grad + DECAY * param[used]
                first[used] = 0.9 * first[used] + 0.1 * grad
                second[used] = 0.99 * second[used] + 0.01 * grad**2
                rate = STEP * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
                param[used] -= rate * first[used] / (np.sqrt(second[used]) + 1e-8)
    return m


def quality(documents: DataFrame, model: FactorisationMachine, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``documents`` with ``score``: the probability (0 to 1) that the text is of high quality.

    Null and empty texts are scored by their measures alone (all zero).  An input column
    named ``score`` gives way.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def compute(texts: pa.Array) -> list:
        if not len(texts):
            return [[]]
        score, _ = margin(shared.value, *features(texts))
        return [1 / (1 + np.exp(-np.clip(score.astype(np.float64), -50, 50)))]

    return with_text_columns(documents, text, compute, "score double", keep)
