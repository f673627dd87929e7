"""Byte-level BPE: texts to token ids and back.

The distinct words of many texts are encoded together, so a word costs its merges once,
however often it occurs.  An index leads from each pair of neighbouring tokens to the
places where it stands; merges are replayed in rank order, and each one looks up anew
only the pairs with its two neighbours.  Short words go through this side by side, each
wave applying the next merge of every word; long ones (text without spaces) share one
queue of pairs, whose cost grows with n log n.

Encoding needs no shuffle.  The ranks file is read once by each Python worker.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import heapq
import os
from collections import defaultdict
from collections.abc import Iterable
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.columns import with_text_columns
from tessera.llm.wordhash import hash_ranges, text_bytes

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"
#: Words of more bytes than this go through the queue of pairs.
LONG_WORD = 64
NO_MERGE = (1 << 31) - 1


def default_ranks_path() -> str:
    """The ranks file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


_split = regex.compile(PATTERN).findall
_contraction = regex.compile("'(?:[stmd]|re|ve|ll)").search


@functools.cache
def character_classes() -> np.ndarray:
    """For each code point: 1 letter, 2 number, 3 white space, 0 anything else."""
    classes = np.zeros(0x110000, np.uint8)
    every = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x110000))))
    for of, name in ((1, r"\p{L}+"), (2, r"\p{N}+"), (3, r"\s+")):
        for m in regex.finditer(name, every):
            classes[[ord(c) for c in m[0]]] = of
    return classes


def first_characters(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the joined texts, and whether a match of the split pattern begins at each.

    A match is a run of one class.  The last white space before a word stands alone, or
    joins the word if it is a space.  Texts with contractions go through the pattern.
    """
    points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    sizes = np.array([len(t) for t in texts], np.int64)
    begin = np.cumsum(sizes) - sizes
    opens = np.zeros(len(points) + 1, bool)  # where a text begins
    opens[begin] = True
    kind = character_classes()[points]
    first = opens[:-1].copy()
    first[1:] |= kind[1:] != kind[:-1]
    last = np.flatnonzero((kind[:-1] == 3) & (kind[1:] != 3) & ~opens[1:-1])
    first[last] = True
    first[last[points[last] == 32] + 1] = False
    for t, at in zip(texts, begin.tolist()):
        if "'" in t and _contraction(t):
            ends = np.cumsum([len(w) for w in _split(t)])
            first[at : at + len(t)] = False
            first[at + np.concatenate([[0], ends[:-1]])] = True
    return points, first


def take(values: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The runs of ``values`` that begin at ``start``, one after the other."""
    return values[np.repeat(start - (np.cumsum(size) - size), size) + np.arange(size.sum())]


class Vocabulary:
    """Ranks of byte strings, which are also their ids."""

    def __init__(self, path: str):
        with open(path, "rb") as f:
            self.rank = {base64.b64decode(t): int(r) for t, r in (line.split() for line in f if line.strip())}
        self.token = {r: t for t, r in self.rank.items()}
        self.decimal = {r: str(r) for r in self.token}
        self.byte = np.array([self.rank[bytes([b])] for b in range(256)], np.int64)
        pairs = {}
        for whole, r in self.rank.items():
            for k in range(1, len(whole)):
                left, right = self.rank.get(whole[:k]), self.rank.get(whole[k:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = r
        self.pairs = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[p] for p in self.pairs.tolist()], np.int64)
        end = np.cumsum([len(t) for t in self.rank])
        hashes = hash_ranges(np.frombuffer(b"".join(self.rank), np.uint8), np.concatenate([[0], end[:-1]]), end)
        order = np.argsort(hashes)
        self.hashes, self.of_hash = hashes[order], np.array(list(self.rank.values()))[order]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in a row, and how many each has; none for null or empty."""
        texts = texts.fill_null("")
        text = text_bytes(texts)
        if not len(text.data):
            return np.zeros(0, np.int64), np.zeros(len(text), np.int64)
        points, first = first_characters([t for t in texts.to_pylist() if t])
        lead = (text.data & 0xC0) != 0x80
        start = np.flatnonzero(lead)[first]
        end = np.append(start[1:], len(text.data))
        _, one, which = np.unique(hash_ranges(text.data, start, end), return_index=True, return_inverse=True)
        ids, size = self.encode_words(text.data, start[one], end[one])
        begin = np.cumsum(size) - size
        per_word = size[which]
        total = np.concatenate([[0], np.cumsum(per_word)])
        counts = np.diff(total[np.searchsorted(start, text.offsets)])
        return take(ids, begin[which], per_word), counts

    def encode_words(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of distinct words, given as byte ranges, and how many each has."""
        order = np.argsort(start)
        hashes = np.empty(len(start), np.uint64)
        hashes[order] = hash_ranges(data, start[order], end[order])
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        whole = self.hashes[at] == hashes  # a word that is a token needs no merges
        long = ~whole & (end - start > LONG_WORD)
        short = np.flatnonzero(~whole & ~long)
        parts = [(np.flatnonzero(whole), self.of_hash[at[whole]], np.ones(whole.sum(), np.int64))]
        if len(short):
            parts += self.replay_waves(short, self.byte[take(data, start[short], (end - start)[short])], (end - start)[short])
        if long.any():
            found = self.replay_queue([data[a:b].tobytes() for a, b in zip(start[long], end[long])])
            parts.append((np.flatnonzero(long), np.array(list(chain.from_iterable(found))), np.array([len(x) for x in found])))
        word, ids, size = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(word)
        return take(ids, (np.cumsum(size) - size)[order], size[order]), size[order]

    def result(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that each pair merges into, or NO_MERGE."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.merged[at], NO_MERGE)

    def replay_waves(self, word: np.ndarray, ids: np.ndarray, size: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Merge the bytes of many words; every wave applies the lowest-ranked merge left in each.

        Returns words, their token ids in a row, and how many each has, as words finish.
        """
        rank = np.full(len(ids), NO_MERGE)
        rank[:-1] = self.result(ids[:-1], ids[1:])
        rank[np.cumsum(size) - 1] = NO_MERGE  # no pair crosses words
        out = []
        while len(word):
            start = np.cumsum(size) - size
            best = np.minimum.reduceat(rank << 32 | np.arange(len(rank)), start)
            done = best >> 32 == NO_MERGE
            live = np.repeat(~done, size)
            if done.any():
                out.append((word[done], ids[~live], size[done]))
            at = (best & 0xFFFFFFFF)[~done]
            ids[at] = rank[at]
            rank[at] = rank[at + 1]  # NO_MERGE if the pair ended its word, else looked up below
            live[at + 1] = False
            at = (np.cumsum(live) - 1)[at]
            ids, rank = ids[live], rank[live]
            word, size = word[~done], size[~done] - 1
            start = np.cumsum(size) - size
            after = at[at + 1 < start + size]
            before = at[at > start] - 1
            rank[after] = self.result(ids[after], ids[after + 1])
            rank[before] = self.result(ids[before], ids[before + 1])
        return out

    def replay_queue(self, words: list[bytes]) -> list[tuple[int, ...]]:
        """Token ids of each word, from one queue of the pairs of all words in rank order."""
        token, rank = self.token, self.rank
        ids: list[int] = []  # token at each place; -1 where a merge took it into the one before
        after: list[int] = []  # next live place in the same word, or -1
        before: list[int] = []
        starts = []
        for w in words:
            at = len(ids)
            starts.append(at)
            ids += self.byte[list(w)].tolist()
            before += [-1, *range(at, at + len(w) - 1)]
            after += [*range(at + 1, at + len(w)), -1]
        places: dict[tuple[int, int, int], list[int]] = defaultdict(list)  # (rank, left, right) -> places
        for i, j in enumerate(after):
            if j >= 0 and (r := rank.get(token[ids[i]] + token[ids[j]])) is not None:
                places[r, ids[i], ids[j]].append(i)
        queue = list(places)
        heapq.heapify(queue)
        while queue:
            pair = heapq.heappop(queue)
            r, a, b = pair
            todo = sorted(places.pop(pair))
            for k, i in enumerate(todo):
                j = after[i]
                if ids[i] != a or j < 0 or ids[j] != b:
                    continue  # an earlier merge changed this place
                ids[i], ids[j] = r, -1
                after[i] = after[j]
                if after[j] >= 0:
                    before[after[j]] = i
                sooner = False
                for left, right in ((before[i], i), (i, after[i])):
                    if left >= 0 and right >= 0 and (x := rank.get(token[ids[left]] + token[ids[right]])) is not None:
                        key = (x, ids[left], ids[right])
                        if key not in places:
                            heapq.heappush(queue, key)
                        places[key].append(left)
                        sooner |= x <= r
                if sooner and k + 1 < len(todo):  # the new pair comes before the places left
                    if pair not in places:
                        heapq.heappush(queue, pair)
                    places[pair] += todo[k + 1 :]
                    break
        out = []
        for at in starts:
            word = []
            while at >= 0:
                word.append(ids[at])
                at = after[at]
            out.append(tuple(word))
        return out

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.token.__getitem__, ids))


@functools.lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


def encode(texts: pa.Array, path: str) -> pa.ListArray:
    """Token ids of each text; none for a null or empty one."""
    ids, counts = vocabulary(path).encode(texts)
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pa.array(ids, pa.int32()))


def encode_texts(documents: DataFrame, ranks_path: str | None = None, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``documents`` with the column ``ids`` (array of int): the token ids of each text.

    Null and empty texts have an empty list; strings that look like special tokens are
    ordinary text.  An input column named ``ids`` gives way.  The ranks file must be
    readable under the same path on every machine.
    """
    path = ranks_path or default_ranks_path()
    return with_text_columns(documents, text, lambda texts: [encode(texts, path)], "ids array<int>", keep)


def decode_ids(tokens: DataFrame, ranks_path: str | None = None, ids: str = "ids") -> DataFrame:
    """``tokens`` with its token ids replaced by ``decoded``: the bytes they stand for.

    A null list gives null, an empty one no bytes.
    """
    path = ranks_path or default_ranks_path()

    @F.pandas_udf("binary")
    def decoded(column):
        known = vocabulary(path)
        return column.map(lambda x: None if x is None else known.decode(x))

    return tokens.withColumn("decoded", decoded(F.col(ids))).drop(ids)


def round_trip_digests(documents: DataFrame, ranks_path: str | None = None, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``documents`` with token counts and digests of its ids and of the decoded bytes.

    ``n_tokens``; ``ids_sha256`` of the decimal ids joined by one space; ``decoded_sha256``
    of the bytes that the ids decode to.  Both digests are taken where the text is
    encoded, so the ids themselves are never shipped.
    """
    path = ranks_path or default_ranks_path()

    def digests(texts: pa.Array) -> list:
        known = vocabulary(path)
        ids, counts = known.encode(texts)
        ids, end = ids.tolist(), np.cumsum(counts).tolist()
        each = [ids[a:b] for a, b in zip([0, *end], end)]
        return [
            counts,
            [hashlib.sha256(" ".join(map(known.decimal.__getitem__, x)).encode()).hexdigest() for x in each],
            [hashlib.sha256(known.decode(x)).hexdigest() for x in each],
        ]

    return with_text_columns(documents, text, digests, "n_tokens long, ids_sha256 string, decoded_sha256 string", keep)
