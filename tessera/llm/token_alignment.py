"""Which tokens of two tokenizers stand for the same text, over a whole corpus.

Each text is cut where tokens of both tokenizers end at the same byte; all tokens of one
piece are linked with each other.  For every pair of ids the corpus is asked how many
documents link it, and each document then reports how usual its own links are.

Texts are encoded once.  A first pass over the tokens yields the distinct pairs, which get
a minimal perfect hash, and every task adds its counts to one dense vector; the vectors are
summed as a tree.  A second pass aligns the documents again and looks their links up; the
key kept at each place tells a pair that was never counted.  The number of pairs is
bounded by the two vocabularies; where their table exceeds ``TABLE_BYTES``, links and
counts are joined instead.
"""

from __future__ import annotations

import functools
import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

from tessera.llm import bpe
from tessera.llm.columns import with_text_columns
from tessera.llm.perfect_hash import PerfectHash
from tessera.session import fresh_dir

PIECES_FILE = "piece_bpe_32k.model"
#: Most bytes of keys and counts sent to every task.
TABLE_BYTES = 256 << 20
#: Keys of one hash function, places of one block of a count vector, and vectors summed by one task.
FUNCTION_KEYS, BLOCK, FAN_IN = 1 << 20, 1 << 16, 16
#: Bytes of text that are encoded, and of packed ids that are aligned, at a time.
SLICE_BYTES = 1 << 20
#: Groups with more links than this are counted by distinct ids first.
LARGE_GROUP = 1 << 12


class Tokenizers:
    """A byte-level BPE (A) and a piece model (B), with the bytes of each of their tokens."""

    def __init__(self, ranks_path: str, pieces_path: str):
        self.a = bpe.vocabulary(ranks_path)
        self.b = sentencepiece.SentencePieceProcessor(model_file=pieces_path)
        pieces = map(self.b.id_to_piece, range(len(self.b)))
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.sizes = np.array([len(self.a.token.get(i, b"")) for i in range(max(self.a.token) + 1)]), np.array([len(x) for x in self.b_bytes])
        self.pairs = len(self.sizes[0]) * len(self.b_bytes)

    @functools.cached_property
    def written(self) -> np.ndarray:
        """Ids as text with what follows them: ``,`` or ``|`` after those of A, then ``,`` ``;`` or nothing after those of B."""
        a, b = map(len, self.sizes)
        return np.array([f"{i}{x}" for i in range(a) for x in ",|"] + [f"{i}{x}" for i in range(b) for x in (",", ";", "")], object)

    def encode(self, texts: pa.Array) -> list[pa.Array]:
        """Token ids of each text with a space before it, as 32-bit numbers; none where B does not spell the text."""
        texts = texts.fill_null("")
        spaced = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
        ids, counts = self.a.encode(spaced)
        ends = np.cumsum(counts)
        a = [ids[i - n : i] for i, n in zip(ends, counts)]
        b = self.b.encode(texts.to_pylist(), num_threads=1)
        same = [b"".join(map(self.b_bytes.__getitem__, y)) == x for x, y in zip(spaced.cast(pa.binary()).to_pylist(), b)]
        return [pa.array([np.asarray(x, np.int32).tobytes() if s else b"" for x, s in zip(of, same)], pa.binary()) for of in (a, b)]


@functools.lru_cache(maxsize=1)
def tokenizers(ranks_path: str, pieces_path: str) -> Tokenizers:
    return Tokenizers(ranks_path, pieces_path)


def ids_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The ids packed in a binary column, and how many each row has."""
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int32)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if offsets[-1] > offsets[0] else np.zeros(0, np.uint8)
    return data.view(np.int32), np.diff(offsets) // 4


@dataclass
class Alignment:
    """Tokens of some texts in groups: the ids, and how many ids each group has and how many groups and ids each text has."""

    a: np.ndarray
    b: np.ndarray
    in_group: tuple[np.ndarray, np.ndarray]
    last: tuple[np.ndarray, np.ndarray]  # whether a token ends its group
    groups: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray

    @property
    def text(self) -> np.ndarray:
        """The text of each group."""
        return np.repeat(np.arange(len(self.groups)), self.groups)


def align(known: Tokenizers, a_column: pa.Array, b_column: pa.Array) -> Alignment:
    """Cut both token rows of each text where a token of each ends at the same byte."""
    (a, n_a), (b, n_b) = ids_of(a_column), ids_of(b_column)
    a_end, b_end = np.cumsum(known.sizes[0][a]), np.cumsum(known.sizes[1][b])
    at = np.zeros(int(a_end[-1]) + 1 if len(a) else 1, np.uint8)
    at[a_end] = 1
    at[b_end] += 1
    last = at[a_end] == 2, at[b_end] == 2
    sizes = tuple(np.diff(np.flatnonzero(x), prepend=-1) for x in last)
    until = np.concatenate([[0], np.cumsum(last[0])])[np.concatenate([[0], np.cumsum(n_a)])]
    return Alignment(a, b, sizes, last, np.diff(until), n_a, n_b)


def links(of: Alignment, n_pieces: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Linked pairs (A's id times ``n_pieces`` plus B's), the group of each and how often it stands there."""
    na, nb = of.in_group
    a_from, b_from = np.cumsum(na) - na, np.cumsum(nb) - nb
    large = na * nb > LARGE_GROUP
    group = np.flatnonzero(~large)
    many = (na * nb)[group]
    nth = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
    group = np.repeat(group, many)
    left, right = np.divmod(nth, nb[group])
    found = [(of.a[a_from[group] + left].astype(np.int64) * n_pieces + of.b[b_from[group] + right], group, np.ones(len(group), np.int64))]
    for g in np.flatnonzero(large).tolist():
        (a, times_a), (b, times_b) = (np.unique(x[s : s + n], return_counts=True) for x, s, n in ((of.a, a_from[g], na[g]), (of.b, b_from[g], nb[g])))
        pair = (a.astype(np.int64)[:, None] * n_pieces + b).ravel()
        found.append((pair, np.full(len(pair), g), np.outer(times_a, times_b).ravel()))
    return tuple(np.concatenate(x) for x in zip(*found))


def groups_text(known: Tokenizers, of: Alignment) -> list[str]:
    """The groups of each text as ``a1,a2|b1;a3|b2,b3``; empty without tokens."""
    (na, nb), (a_last, b_last) = of.in_group, of.last
    codes = np.empty(len(of.a) + len(of.b), np.int64)
    codes[np.arange(len(of.a)) + np.repeat(np.cumsum(nb) - nb, na)] = of.a * 2 + a_last
    follows = b_last.astype(np.int64)
    ends = np.cumsum(of.n_b)[of.n_b > 0] - 1
    follows[ends] = 2
    codes[np.arange(len(of.b)) + np.repeat(np.cumsum(na), nb)] = 2 * len(known.sizes[0]) + of.b * 3 + follows
    words = known.written[codes].tolist()
    ends = np.cumsum(of.n_a + of.n_b).tolist()
    return ["".join(words[x:y]) for x, y in zip([0, *ends], ends)]


class PairCounts:
    """Number of documents for each pair, found by its perfect hash."""

    def __init__(self, functions: list[bytes], keys: list[bytes], counts: np.ndarray, n_pieces: int):
        self.functions = [PerfectHash.load(f) for f in functions]
        self.first = np.concatenate([[0], np.cumsum([f.size for f in self.functions])])
        self.keys = np.concatenate([np.zeros(0, np.int64), *(np.frombuffer(k, np.int64) for k in keys)])
        self.counts = counts
        self.n_pieces = n_pieces

    def __len__(self) -> int:
        return len(self.keys)

    def places(self, pairs: np.ndarray) -> np.ndarray:
        """Where each pair has its count; -1 for one that was never counted."""
        if not len(self):
            return np.full(len(pairs), -1, np.int64)
        part = function_of(pairs, len(self.functions))
        place = np.empty(len(pairs), np.int64)
        for k, function in enumerate(self.functions):
            mine = part == k if len(self.functions) > 1 else slice(None)
            place[mine] = function(pairs[mine].view(np.uint64)) + self.first[k]
        return np.where(self.keys[place] == pairs, place, -1)

    @functools.cached_property
    def best(self) -> np.ndarray:
        """The highest count among the pairs of each id of A."""
        ids = self.keys // self.n_pieces
        best = np.zeros(int(ids.max(initial=0)) + 1, np.int64)
        np.maximum.at(best, ids, self.counts)
        return best


def function_of(pairs: np.ndarray, functions: int) -> np.ndarray:
    return pairs % functions


def encode_twice(documents: DataFrame, ranks_path: str, pieces_path: str, text: str = "text") -> DataFrame:
    """``documents`` with the packed token ids ``a_ids`` and ``b_ids`` of each text, written to the shared folder."""
    path = fresh_dir(documents.sparkSession, "two-tokenizers")
    keep = [c for c in documents.columns if c != text]
    encoded = with_text_columns(documents, text, lambda texts: tokenizers(ranks_path, pieces_path).encode(texts), "a_ids binary, b_ids binary", keep, SLICE_BYTES)
    encoded.write.parquet(path)
    return documents.sparkSession.read.parquet(path)


def token_slices(batches: Iterator[pa.RecordBatch], most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``most`` bytes of packed ids of A, one row at least."""
    for batch in batches:
        sizes = np.concatenate([[0], np.cumsum(pc.binary_length(batch.column("a_ids")).to_numpy(zero_copy_only=False))])
        at = 0
        while at < len(batch):
            end = max(at + 1, int(np.searchsorted(sizes, sizes[at] + most, "right")) - 1)
            yield batch.slice(at, end - at)
            at = end


def linked_documents(tokens: DataFrame, ranks_path: str, pieces_path: str) -> DataFrame:
    """``pair`` and ``docs``, the documents that link it: one row for each pair of a slice of documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = tokenizers(ranks_path, pieces_path)
        for batch in token_slices(batches):
            aligned = align(known, *batch.columns)
            pair, group, _ = links(aligned, len(known.b_bytes))
            once = np.unique(aligned.text[group] * known.pairs + pair)  # each pair once a document
            pair, docs = np.unique(once % known.pairs, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(docs)], ["pair", "docs"])

    return tokens.select("a_ids", "b_ids").mapInArrow(count, "pair long, docs long")


def count_table(linked: DataFrame, n_pieces: int, table_bytes: int = TABLE_BYTES) -> PairCounts | None:
    """The counts of all pairs of ``linked`` by perfect hash; None if they would take more than ``table_bytes``."""
    spark = linked.sparkSession
    folder = fresh_dir(spark, "pair-counts")
    linked.select("pair").distinct().write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    size = pairs.count()
    if size * 16 > table_bytes:
        return None
    functions = max(1, -(-size // FUNCTION_KEYS))

    def build(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        keys = table["pair"].to_numpy()
        function = PerfectHash.of(keys.view(np.uint64))
        placed = np.empty(len(keys), np.int64)
        placed[function(keys.view(np.uint64))] = keys
        return pa.table({"part": pa.array([key[0].as_py()], pa.int64()), "function": [function.dump()], "keys": [placed.tobytes()]})

    parts = pairs.groupBy(F.pmod("pair", F.lit(functions)).cast("long").alias("part")).applyInArrow(build, "part long, function binary, keys binary")
    parts = {r.part: r for r in parts.collect()}
    empty = PerfectHash([]).dump()
    built = [(bytes(parts[k].function), bytes(parts[k].keys)) if k in parts else (empty, b"") for k in range(functions)]
    table = PairCounts([f for f, _ in built], [k for _, k in built], np.zeros(0, np.int64), n_pieces)
    sent = spark.sparkContext.broadcast(table)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = sent.value
        total = np.zeros(len(table), np.int64)
        for batch in batches:
            np.add.at(total, table.places(batch.column(0).to_numpy()), batch.column(1).to_numpy())
        for at in range(0, len(total), BLOCK):
            if (part := total[at : at + BLOCK]).any():
                yield pa.RecordBatch.from_arrays([pa.array([at // BLOCK]), pa.array([part.tobytes()])], ["block", "counts"])

    def merge(vectors: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(v.as_buffer(), np.int64) for v in vectors["counts"])
        return pa.table({"block": vectors["block"][:1], "counts": [total.tobytes()], "task": vectors["task"][:1]})

    tasks = spark.sparkContext.defaultParallelism  # one vector for each core, not for each split of the input
    sums = linked.coalesce(tasks).mapInArrow(add, "block long, counts binary").withColumn("task", F.spark_partition_id())
    while True:
        tasks = -(-tasks // FAN_IN)
        sums = sums.withColumn("task", F.pmod("task", F.lit(tasks)).cast("int")).groupBy("block", "task").applyInArrow(merge, "block long, counts binary, task int")
        if tasks == 1:
            break
    table.counts = np.zeros(size, np.int64)
    for row in sums.collect():
        part = np.frombuffer(row.counts, np.int64)
        table.counts[row.block * BLOCK : row.block * BLOCK + len(part)] = part
    return table


SUMMARY = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
SUMMARY_NAMES = [column.split()[0] for column in SUMMARY.split(", ")]


def summary(known: Tokenizers, aligned: Alignment, group: np.ndarray, times: np.ndarray) -> list[pa.Array]:
    n_links = np.bincount(aligned.text[group], times, len(aligned.groups)).astype(np.int64)
    digests = [hashlib.sha256(x.encode()).hexdigest() if x else "" for x in groups_text(known, aligned)]
    return [pa.array(x, t) for x, t in zip((aligned.n_a, aligned.n_b, aligned.groups, n_links, digests), (*[pa.int64()] * 4, pa.string()))]


def align_tokenizers(documents: DataFrame, ranks_path: str | None = None, pieces_path: str | None = None, text: str = "text", table_bytes: int = TABLE_BYTES) -> DataFrame:
    """``documents`` without its texts, with a summary of how the two tokenizers line up on each.

    ``n_a``, ``n_b`` tokens; ``n_groups``; ``n_links`` between tokens of one group;
    ``n_best`` links whose pair no other pair of the same A id beats in documents;
    ``count_sum`` of the documents of all links; ``groups_sha256`` of the ids by group.
    Input columns of these names give way.

    A text that is null or empty, or that the piece model cannot spell, has no tokens: all
    numbers are 0 and the digest is an empty string.  Repeated rows count as documents of
    their own.  An empty table gives no rows.  Both files must be readable under the same
    path on every machine; by default they lie in the folder named by TOKENIZER_DIR.
    """
    spark = documents.sparkSession
    ranks_path = ranks_path or bpe.default_ranks_path()
    pieces_path = pieces_path or os.path.join(os.environ["TOKENIZER_DIR"], PIECES_FILE)
    new = [*SUMMARY_NAMES, "n_best", "count_sum"]
    tokens = encode_twice(documents.drop(*new), ranks_path, pieces_path, text)
    path = fresh_dir(spark, "linked-documents")
    linked_documents(tokens, ranks_path, pieces_path).write.parquet(path)
    linked = spark.read.parquet(path)
    n_pieces = len(tokenizers(ranks_path, pieces_path).b_bytes)
    table = count_table(linked, n_pieces, table_bytes)
    carried = [c for c in tokens.columns if c not in ("a_ids", "b_ids")]
    rows = tokens.select(F.struct(*(F.col(f"`{c}`") for c in carried)).alias("row"), "a_ids", "b_ids")
    row_type = rows.schema["row"].dataType
    if table is None:
        return _look_up_by_join(rows, row_type, linked, n_pieces, ranks_path, pieces_path).select("row.*", *new)
    sent = spark.sparkContext.broadcast(table)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, table = tokenizers(ranks_path, pieces_path), sent.value
        for batch in token_slices(batches):
            aligned = align(known, batch.column("a_ids"), batch.column("b_ids"))
            pair, group, times = links(aligned, n_pieces)
            place = table.places(pair)
            count = np.where(place >= 0, table.counts[place], 0)
            of = aligned.text[group]
            best = np.bincount(of, times * (count == table.best[pair // n_pieces]), len(batch)).astype(np.int64)
            total = np.zeros(len(batch), np.int64)
            np.add.at(total, of, times * count)
            yield pa.RecordBatch.from_arrays([batch.column("row"), *summary(known, aligned, group, times), pa.array(best), pa.array(total)], ["row", *new])

    schema = StructType([StructField("row", row_type), *_parse_datatype_string(f"{SUMMARY}, n_best long, count_sum long").fields])
    return rows.mapInArrow(look_up, schema).select("row.*", *new)


def _look_up_by_join(rows: DataFrame, row_type: StructType, linked: DataFrame, n_pieces: int, ranks_path: str, pieces_path: str) -> DataFrame:
    """The same through joins: the links of each document, one row for each pair, meet the counts."""
    spark = rows.sparkSession

    def list_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = tokenizers(ranks_path, pieces_path)
        for batch in token_slices(batches):
            aligned = align(known, batch.column("a_ids"), batch.column("b_ids"))
            pair, group, times = links(aligned, n_pieces)
            key = aligned.text[group] * known.pairs + pair
            key, which = np.unique(key, return_inverse=True)
            times_of = np.bincount(which, times, len(key)).astype(np.int64)
            ends = np.searchsorted(key, np.arange(len(batch) + 1) * known.pairs)
            each = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x)) for x in (key % known.pairs, times_of)]
            yield pa.RecordBatch.from_arrays([batch.column("row"), *summary(known, aligned, group, times), *each], ["row", *SUMMARY_NAMES, "pairs", "times"])

    schema = StructType([StructField("row", row_type), *_parse_datatype_string(f"{SUMMARY}, pairs array<long>, times array<long>").fields])
    path = fresh_dir(spark, "document-links")
    rows.mapInArrow(list_links, schema).withColumn("id", F.monotonically_increasing_id()).write.parquet(path)
    listed = spark.read.parquet(path)
    counts = linked.groupBy("pair").agg(F.sum("docs").alias("docs")).withColumn("a", F.floor(F.col("pair") / n_pieces))
    counts = counts.join(counts.groupBy("a").agg(F.max("docs").alias("best")), "a").select("pair", "docs", (F.col("docs") == F.col("best")).alias("is_best"))
    each = listed.select("id", F.explode(F.arrays_zip("pairs", "times")).alias("x")).select("id", F.col("x.pairs").alias("pair"), F.col("x.times").alias("times"))
    sums = each.join(counts, "pair").groupBy("id").agg(F.sum(F.when(F.col("is_best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("docs")).alias("count_sum"))
    return listed.drop("pairs", "times").join(sums, "id", "left").fillna(0, ["n_best", "count_sum"])
