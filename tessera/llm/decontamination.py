"""Training texts that hold benchmark items.

Every text is cut into overlapping passages, and each passage queries a BM25 index of the
items.  Scores are taken as a share of an item's score for itself, so one threshold suits
short and long items.  The index keeps the items in blocks, with the highest weight of each
word in each block, and bounds what the words common among the items can add there.  Only
the rarer words of a passage are looked up at first; where their block maxima and that
bound stay below the threshold, no item of the block is looked at (block-max WAND).  Where
common words alone could reach the threshold for an item, its heaviest ones are looked up
like rarer words, so every item can be found.  A hit
counts once the text is seen to hold enough of the item's
question and of its answer, word for word in runs.

The index covers a bounded number of items; a larger benchmark is searched part by part.
Texts are never shuffled.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm import wordhash
from tessera.llm.columns import with_text_columns

#: BM25 constants, and the share of its own score at which an item is retrieved.
K1, B, RETRIEVE = 1.2, 0.75, 0.6
#: Share of the word runs of question and answer that a text must hold.
OVERLAP, RUN = 0.6, 3
#: Items in a block, and items in one index (a bound on what is sent to every task).
BLOCK, INDEX_ITEMS = 8, 20_000
#: Share of the items from which a word counts as common.
COMMON = 0.04
#: Words end at anything in ASCII that is no letter or digit.
BREAKS = wordhash.separators(bytes(b for b in range(128) if not chr(b).isalnum()))


def words_of(texts: pa.Array) -> tuple[int, wordhash.Pieces]:
    text = wordhash.text_bytes(pc.utf8_lower(texts))
    return len(text), wordhash.pieces(text, BREAKS)


def runs(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of n words."""
    words = wordhash.Pieces(np.zeros(len(hashes), np.int64), hashes, hashes, hashes)
    return np.unique(wordhash.ngrams(words, n)[0])


def question_and_answer(item: str) -> tuple[str, str]:
    """An item's last sentence is its answer; a single sentence is halved."""
    parts = re.split(r"(?<=[.!?])\s+", item.strip())
    if len(parts) > 1:
        return " ".join(parts[:-1]), parts[-1]
    words = item.split()
    return " ".join(words[: (len(words) + 1) // 2]), " ".join(words[(len(words) + 1) // 2 :])


@dataclass
class ItemIndex:
    """Postings by word, with block maxima; weights are shares of an item's own score."""

    ids: list[list[str]]  # of all copies of each item
    words: np.ndarray  # sorted word hashes
    begin: np.ndarray  # where each word's postings begin
    item: np.ndarray
    weight: np.ndarray
    block_begin: np.ndarray  # where the block maxima of each word begin
    block: np.ndarray
    block_max: np.ndarray
    rest: np.ndarray  # most that words without block maxima add to an item of each block, below RETRIEVE
    longest: int
    parts: list[list[tuple[int, np.ndarray]]]  # words in a run, and the runs, of question and answer


def part_runs(part: str) -> tuple[int, np.ndarray]:
    """How many words a run of a question or answer has, RUN or all where there are fewer, and its runs."""
    words = words_of(pa.array([part]))[1].hash
    size = max(1, min(RUN, len(words)))
    return size, runs(words, size)


def light_words(item: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Marks the lightest words of each item, as many as stay below RETRIEVE together."""
    order = np.lexsort((weight, item))
    item, weight = item[order], np.minimum(weight[order], 1 + RETRIEVE)
    total = np.append(0.0, np.cumsum(weight))
    light = np.zeros(len(order), bool)
    light[order] = total[1:] - total[np.searchsorted(item, item)] < RETRIEVE - 1e-6
    return light


def build_index(ids: list[list[str]], items: list[str]) -> ItemIndex:
    n, words = words_of(pa.array(items, pa.string()))
    vocabulary, word = np.unique(words.hash, return_inverse=True)
    key, count = np.unique(word * n + words.text, return_counts=True)
    word, item = key // n, key % n
    length = np.bincount(words.text, minlength=n)
    df = np.bincount(word, minlength=len(vocabulary))
    idf = np.log(1 + (n - df + 0.5) / (df + 0.5))
    weight = idf[word] * count * (K1 + 1) / (count + K1 * (1 - B + B * length[item] / max(1.0, length.mean())))
    own = np.bincount(item, weight, n)
    weight /= np.maximum(own[item], 1e-9)
    light = light_words(item, np.where((df > max(1, COMMON * n))[word], weight, np.inf))
    rest = np.zeros(-(-n // BLOCK))
    np.maximum.at(rest, np.arange(n) // BLOCK, np.bincount(item[light], weight[light], n))
    key, back = np.unique(word[~light] * len(rest) + item[~light] // BLOCK, return_inverse=True)
    top = np.zeros(len(key))
    np.maximum.at(top, back, weight[~light])
    block_begin = np.searchsorted(key // len(rest), np.arange(len(vocabulary) + 1))
    parts = [[part_runs(x) for x in question_and_answer(item)] for item in items]
    return ItemIndex(ids, vocabulary, np.searchsorted(word, np.arange(len(vocabulary) + 1)), item, weight, block_begin, key % len(rest), top, rest, int(length.max(initial=1)), parts)


def spread(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of some ranges in a row, and which range each comes from."""
    size = end - start
    which = np.repeat(np.arange(len(size)), size)
    return np.arange(size.sum()) + (start - (np.cumsum(size) - size))[which], which


def retrieve(index: ItemIndex, text: np.ndarray, word: np.ndarray) -> set[tuple[int, int]]:
    """Pairs of text and item where a passage scores RETRIEVE or more.

    ``word`` holds the index's number of each word, -1 for words that no item has.
    Passages are twice as long as the longest item and start every half of that, so an
    item always lies whole inside one.
    """
    place = np.arange(len(text)) - np.searchsorted(text, text)
    known = np.flatnonzero(word >= 0)
    word, half = word[known], text[known] * (1 << 32) + place[known] // index.longest
    if not len(known):
        return set()

    # bounds of (half passage, block) from the rarer words
    at, which = spread(index.block_begin[word], index.block_begin[word + 1])
    blocks = len(index.rest)
    halves, number = np.unique(half, return_inverse=True)
    number += number  # leaves a gap after each half ...
    number -= np.cumsum(np.append(False, halves[1:] == halves[:-1] + 1))[number // 2]  # ... but where the next one adjoins
    key, back = np.unique(number[which] * blocks + index.block[at], return_inverse=True)
    bound = np.bincount(back, index.block_max[at], len(key))
    after = np.minimum(np.searchsorted(key, key + blocks), len(key) - 1) if len(key) else key
    both = bound + np.where(key[after] == key + blocks, bound[after], 0) + index.rest[key % blocks]
    reach = key[both >= RETRIEVE]
    if not len(reach):
        return set()

    # score the items of those blocks with all words of the passage
    begin = np.searchsorted(number, np.arange(number[-1] + 3))
    passage = reach // blocks
    at, which = spread(begin[passage], begin[passage + 2])
    key = np.unique(which * len(index.words) + word[at])  # a word counts once in a passage
    which, held = key // len(index.words), key % len(index.words)
    at, of = spread(index.begin[held], index.begin[held + 1])
    which, item = which[of], index.item[at]
    inside = item // BLOCK == (reach % blocks)[which]
    key, back = np.unique(which[inside] * len(index.ids) + item[inside], return_inverse=True)
    score = np.bincount(back, index.weight[at[inside]], len(key))
    hit = key[score >= RETRIEVE]
    owner = text[known][begin[passage]]
    return set(zip(owner[hit // len(index.ids)].tolist(), (hit % len(index.ids)).tolist()))


def contamination(documents: DataFrame, benchmark: DataFrame, text: str = "text", keep: list[str] | None = None, item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """``documents`` with ``items``: the benchmark items that each text holds.

    ``items`` is an array of structs of the item's key as text, ``question`` and ``answer``
    (shares of their word runs found in the text), in the order of the items.  An item
    counts when both shares reach ``OVERLAP``.  Null and empty texts hold none, and null
    or empty items are in no text; repeated items are each reported.  Repeated rows of
    ``documents`` each have their items, an empty table gives no rows, and no benchmark
    gives empty arrays.  An input column named ``items`` gives way.
    """
    rows = benchmark.select(F.col(item_key).cast("string").alias("id"), F.trim(F.col(item_text)).alias("text")).where("text rlike '[^\\\\x00-\\\\x2F\\\\x3A-\\\\x40\\\\x5B-\\\\x60\\\\x7B-\\\\x7F]'")
    items = rows.groupBy("text").agg(F.sort_array(F.collect_list("id")).alias("ids"))  # copies share one entry
    parts = max(1, -(-items.count() * 2 // INDEX_ITEMS))
    base = [c for c in (documents.columns if keep is None else keep) if c != "items"]
    out = documents.select(F.struct(*(F.col(f"`{c}`") for c in base)).alias("row"), F.col(f"`{text}`").alias("text"))
    names = []
    for part in range(parts):
        chosen = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).orderBy("ids", "text").collect()
        name = f"items_{part}"
        out = _search(out, [r["ids"] for r in chosen], [r["text"] for r in chosen], name, ["row", "text", *names])
        names.append(name)
    return out.select("row.*", F.array_sort(F.concat(*names)).alias("items"))


def _search(documents: DataFrame, ids: list[list[str]], items: list[str], name: str, keep: list[str]) -> DataFrame:
    shared = documents.sparkSession.sparkContext.broadcast(build_index(ids, items) if items else None)
    kind = pa.list_(pa.struct([("item", pa.string()), ("question", pa.float64()), ("answer", pa.float64())]))

    def compute(texts: pa.Array) -> list:
        index: ItemIndex | None = shared.value
        n, words = words_of(texts)
        found: list[list[dict]] = [[] for _ in range(n)]
        if index is not None and len(words):
            at = np.minimum(np.searchsorted(index.words, words.hash), len(index.words) - 1)
            hits = retrieve(index, words.text, np.where(index.words[at] == words.hash, at, -1))
            begin = np.searchsorted(words.text, np.arange(n + 1))
            held, last = {}, -1
            for t, i in sorted(hits):
                if t != last:
                    own, held, last = words.hash[begin[t] : begin[t + 1]], {}, t
                shares = []
                for size, part in index.parts[i]:
                    if size not in held:
                        held[size] = runs(own, size)
                    shares.append(float(np.isin(part, held[size]).mean()) if len(part) else 1.0)
                if min(shares) >= OVERLAP:
                    found[t] += [{"item": one, "question": shares[0], "answer": shares[1]} for one in index.ids[i]]
        return [pa.array(found, kind)]

    return with_text_columns(documents, "text", compute, f"{name} array<struct<item: string, question: double, answer: double>>", keep)
