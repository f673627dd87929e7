"""Quality rules on repetition: how much of a text stands inside repeated n-grams and lines.

Rolling hashes of several n-gram lengths mark every word that belongs to an n-gram found
twice or more in the same text.  A text is rejected when the share of its characters in
such n-grams, or in repeated lines, passes a limit; longer n-grams have lower limits.
A text that is too short, or that mostly repeats its own three-word windows, is rejected
before that.

All of it happens in one pass over each text: no shuffle, and no key can be hot.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tessera.llm import wordhash
from tessera.llm.columns import with_text_columns

#: Largest share of characters inside repeated n-grams, by n-gram length.  The limits leave
#: room for a short text that repeats one of its lines, such as a title or a refrain.
NGRAM_LIMITS = {5: 0.40, 7: 0.36, 10: 0.32}
#: Largest share of characters inside lines that repeat an earlier one.
LINE_LIMIT = 0.20
MIN_WORDS = 50
SYMBOLS = wordhash.separators(b"#*$%&|<>")

SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, repeat_share double, dup_line_share double, kept boolean"
)


def repeated(groups: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each hash, whether its group holds it twice or more, and whether it came earlier."""
    key = hashes ^ wordhash.mix(groups.astype(np.uint64) + np.uint64(1))
    order = np.argsort(key, kind="stable")
    same = key[order[1:]] == key[order[:-1]]
    often, again = np.zeros(len(key), bool), np.zeros(len(key), bool)
    again[order[1:]] = same
    often[order[1:]] |= same
    often[order[:-1]] |= same
    return often, again


def covered(words: wordhash.Pieces, n: int) -> np.ndarray:
    """Which words stand in an n-word window that their text holds twice or more."""
    hashes, first = wordhash.ngrams(words, n)
    edge = np.zeros(len(words) + 1, np.int32)
    if len(hashes):
        often, _ = repeated(words.text[first], hashes)
        edge[first[often]] += 1
        np.subtract.at(edge, first[often] + n, 1)
    return np.cumsum(edge[:-1]) > 0


def measure(texts: pa.Array) -> list:
    """The columns of ``SCHEMA`` for some texts."""
    text = wordhash.text_bytes(texts)
    words = wordhash.pieces(text)
    lines = wordhash.pieces(text, wordhash.LINE_BREAKS)
    n = len(text)

    follow = np.flatnonzero((text.data & 0xC0) == 0x80)  # bytes that continue a character
    def chars(p: wordhash.Pieces) -> np.ndarray:
        return p.end - p.start - (np.searchsorted(follow, p.end) - np.searchsorted(follow, p.start))

    def total(p: wordhash.Pieces, values: np.ndarray) -> np.ndarray:
        return np.bincount(p.text, values, n)[:n]

    size = chars(words)
    n_words = np.bincount(words.text, minlength=n)[:n]
    word_chars = total(words, size)
    symbols = text.per_text(np.flatnonzero(SYMBOLS[text.data]))
    filled = np.searchsorted(words.start, lines.end) > np.searchsorted(words.start, lines.start)
    _, again = repeated(lines.text, lines.hash)
    again &= filled
    repeat_words = total(words, covered(words, 3))
    line_share = total(lines, again * chars(lines)) / np.maximum(1, total(lines, filled * chars(lines)))

    worst, over = np.zeros(n), np.zeros(n, bool)
    for length, limit in NGRAM_LIMITS.items():
        share = total(words, covered(words, length) * size) / np.maximum(1, word_chars)
        worst = np.maximum(worst, share)
        over |= share > limit
    failed = (n_words < MIN_WORDS) | (100 * repeat_words > 50 * n_words)
    kept = ~failed & ~over & (line_share <= LINE_LIMIT)
    whole = [x.astype(np.int64) for x in (n_words, word_chars, symbols, total(lines, again), repeat_words)]
    return [*whole, failed, worst, line_share, kept]


def repetition_rules(documents: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``documents`` with repetition counts and the verdict ``kept``.

    Added columns: ``n_words``; ``word_chars`` (characters in words); ``n_symbols``;
    ``n_dup_lines`` (lines with a word that equal an earlier line); ``n_repeat_words``
    (words in three-word windows found twice or more, the first included);
    ``base_failed`` (under 50 words, or over half of them in such windows);
    ``repeat_share`` and ``dup_line_share`` (largest share of characters in repeated
    n-grams, and share in repeated lines); ``kept``.

    Words end at ASCII white space.  Null and empty texts have no words and are not
    kept.  Repeated rows are each judged alone; an empty table gives an empty result; an
    input column with the name of an added one gives way to it.
    """
    return with_text_columns(documents, text, measure, SCHEMA, keep)
