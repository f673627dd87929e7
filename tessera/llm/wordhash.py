"""Vectorised word splitting and hashing of whole text columns.

Texts are read as the UTF-8 bytes of an Arrow string column.  Every run of bytes
outside a separator set is one piece (a word, or a line), hashed as a polynomial over
random 64-bit byte values, so equal pieces hash alike wherever they stand.  n-gram
hashes roll over the piece hashes.  Hashes have 64 bits; two different pieces share
one with a probability of about 1 in 10^19.

Null texts count as empty.  Hashing goes block by block, so temporary arrays stay small
whatever the length of a text or a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18
SPACES = b" \t\n\v\f\r"

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int) -> np.ndarray:
    steps = np.full(BLOCK_BYTES + 1, np.uint64(base))
    steps[0] = 1
    return np.multiply.accumulate(steps)


_POWER = _powers(_BASE)
_INVERSE = _powers(pow(_BASE, -1, 1 << 64))


def byte_values(fold_case: bool) -> np.ndarray:
    """The random value of each byte; with ``fold_case`` A-Z have the values of a-z."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    if fold_case:
        values[65:91] = values[97:123]
    return values


_VALUES = {fold: byte_values(fold) for fold in (False, True)}


def separators(of: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(of)] = True
    return table


WORD_BREAKS = separators(SPACES)
LINE_BREAKS = separators(b"\n")


@dataclass
class Text:
    """The bytes of a string column and where each text starts (one more entry than texts)."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def per_text(self, positions: np.ndarray) -> np.ndarray:
        """How many of the byte positions lie in each text."""
        at = np.searchsorted(positions, self.offsets)
        return np.diff(at)


@dataclass
class Pieces:
    """Pieces in order: the text each belongs to, its byte range and its hash."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray

    def __len__(self) -> int:
        return len(self.text)


def text_bytes(column: pa.Array) -> Text:
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    first, last = int(offsets[0]), int(offsets[-1])
    data = np.frombuffer(data, np.uint8)[first:last] if last > first else np.zeros(0, np.uint8)
    return Text(data, offsets - first)


def hash_ranges(data: np.ndarray, start: np.ndarray, end: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """Hashes of byte ranges that are not empty, do not overlap and come in order."""
    values, sums = _VALUES[fold_case], np.zeros(len(start), np.uint64)
    i = 0
    while i < len(start):
        at = int(start[i])
        j = int(np.searchsorted(end, at + BLOCK_BYTES, "right"))
        if j <= i:  # one range longer than a block
            for k in range(at, int(end[i]), BLOCK_BYTES):
                part = values[data[k : min(k + BLOCK_BYTES, int(end[i]))]]
                sums[i] += np.uint64(int((part * _POWER[: len(part)]).sum()) * pow(_BASE, k - at, 1 << 64) & _MASK)
            i += 1
            continue
        block = data[at : int(end[j - 1])]
        product = np.zeros(len(block) + 1, np.uint64)
        np.multiply(values[block], _POWER[: len(block)], out=product[:-1])
        bounds = np.empty(2 * (j - i), np.int64)
        bounds[::2], bounds[1::2] = start[i:j] - at, end[i:j] - at
        sums[i:j] = np.add.reduceat(product, bounds)[::2] * _INVERSE[bounds[::2]]
        i = j
    return mix(sums + (end - start).astype(np.uint64))


def pieces(text: Text, breaks: np.ndarray = WORD_BREAKS, fold_case: bool = False) -> Pieces:
    """Split every text at the separator bytes and hash what lies between."""
    inside = np.zeros(len(text.data) + 2, bool)
    np.logical_not(breaks[text.data], out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    start, end = edges[::2], edges[1::2]
    cuts = text.offsets[1:-1]
    cuts = np.unique(cuts[inside[cuts] & inside[cuts + 1]])  # one text ends in a piece, the next begins with one
    if len(cuts):
        start, end = np.sort(np.concatenate([start, cuts])), np.sort(np.concatenate([end, cuts]))
    return Pieces(np.searchsorted(text.offsets, start, "right") - 1, start, end, hash_ranges(text.data, start, end, fold_case))


def ngrams(words: Pieces, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Rolling hashes of n consecutive pieces of one text, and the index of each first piece."""
    count = len(words) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.full(count, np.uint64(n))
    for i in range(n):
        total *= np.uint64(_BASE)
        total += words.hash[i : i + count]
    first = np.flatnonzero(words.text[:count] == words.text[n - 1 :])
    return mix(total[first]), first


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts of each hold about ``most`` bytes, one row at least."""
    for batch in batches:
        sizes = text_bytes(batch.column(column)).offsets
        at = 0
        while at < len(batch):
            end = max(at + 1, int(np.searchsorted(sizes, sizes[at] + most, "right")) - 1)
            yield batch.slice(at, end - at)
            at = end
