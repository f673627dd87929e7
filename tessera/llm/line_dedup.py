"""Dropping lines that many documents share, with an index that can take documents back out.

The index counts for every line key how many documents hold it.  A key is the 64-bit hash
of a line without outer white space, A-Z in lower case.  The counts are exact and lie in a
table dealt over shards; beside them each shard keeps a cuckoo filter of the keys held by
enough documents.  Adding or removing documents adds their counts, and only keys that
pass the limit either way move into or out of the filters.

Texts are cleaned in one pass that looks lines up in the filters.  The few keys that a
filter takes for members by mistake are found beforehand, from the exact counts.  If the
filters grow beyond ``FILTER_BYTES``, lines and counts are joined instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.columns import with_text_columns
from tessera.llm.cuckoo import CuckooFilter
from tessera.llm.wordhash import WORD_BREAKS, Text, hash_ranges, slices, text_bytes
from tessera.session import fresh_dir

#: Most bytes of filters, and of keys they mistake, that are sent to every task.
FILTER_BYTES = 64 << 20
SHARDS = 64


@dataclass
class Lines:
    """The lines of some texts in order: text, byte range, and the place and hash of those with a key."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    keyed: np.ndarray
    hash: np.ndarray


def split_lines(text: Text, least_chars: int) -> Lines:
    """Every text has at least one line; lines whose key has fewer than ``least_chars`` characters have no key."""
    breaks = np.flatnonzero(text.data == 10)
    start = np.sort(np.concatenate([text.offsets[:-1], breaks + 1]))
    end = np.sort(np.concatenate([text.offsets[1:], breaks]))
    solid = np.flatnonzero(~WORD_BREAKS[text.data])
    a, b = np.searchsorted(solid, start), np.searchsorted(solid, end)
    keyed = np.flatnonzero(b > a)
    first, last = solid[a[keyed]], solid[b[keyed] - 1] + 1
    if least_chars > 1:
        chars = np.concatenate([[0], np.cumsum((text.data & 0xC0) != 0x80)])
        enough = chars[last] - chars[first] >= least_chars
        keyed, first, last = keyed[enough], first[enough], last[enough]
    which = np.repeat(np.arange(len(text)), 1 + text.per_text(breaks))
    return Lines(which, start, end, keyed, hash_ranges(text.data, first, last, fold_case=True))


def line_counts(documents: DataFrame, text: str = "text", least_chars: int = 1) -> DataFrame:
    """``key`` of every line and the number of documents (``docs``) that hold it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 16 << 20):
            lines = split_lines(text_bytes(batch.column(0)), least_chars)
            order = np.argsort(lines.hash, kind="stable")
            key, of = lines.hash[order], lines.text[lines.keyed][order]
            new = np.append(True, key[1:] != key[:-1])[: len(key)]
            held = (new | np.append(True, of[1:] != of[:-1])[: len(key)]).astype(np.int64)
            first = np.flatnonzero(new)
            if len(first):
                yield pa.RecordBatch.from_arrays([pa.array(key[first].view(np.int64)), pa.array(np.add.reduceat(held, first))], ["key", "docs"])

    counted = documents.select(F.col(f"`{text}`").cast("string").alias("text")).mapInArrow(count, "key long, docs long")
    return counted.groupBy("key").agg(F.sum("docs").alias("docs"))


@dataclass(frozen=True)
class LineIndex:
    """A saved state of the index: its folder and the rules it was made with."""

    folder: str
    least_docs: int = 10
    least_chars: int = 1

    def counts(self, spark: SparkSession) -> DataFrame:
        """``shard``, ``key`` and ``docs`` of every line key that some document holds; ``before`` is the count in the state before."""
        return spark.read.parquet(f"{self.folder}/counts")

    def filters(self, spark: SparkSession) -> DataFrame:
        """``shard`` and ``filter``, for shards with keys held by ``least_docs`` documents."""
        return spark.read.parquet(f"{self.folder}/filters")


def index_lines(documents: DataFrame, least_docs: int = 10, least_chars: int = 1, text: str = "text") -> LineIndex:
    """An index of the lines of all ``documents``."""
    return _save(documents.sparkSession, line_counts(documents, text, least_chars), LineIndex("", least_docs, least_chars))


def update_index(index: LineIndex, added: DataFrame | None = None, removed: DataFrame | None = None, text: str = "text") -> LineIndex:
    """The index after adding and removing documents; the one given stays as it is.

    Removed documents must have been added before, with the same text.
    """
    changes = [line_counts(rows, text, index.least_chars).withColumn("docs", F.col("docs") * sign) for rows, sign in ((added, 1), (removed, -1)) if rows is not None]
    if not changes:
        return index
    change = changes[0] if len(changes) == 1 else changes[0].unionAll(changes[1])
    return _save(change.sparkSession, change, index)


def _save(spark: SparkSession, change: DataFrame, old: LineIndex) -> LineIndex:
    new = LineIndex(fresh_dir(spark, "line-index"), old.least_docs, old.least_chars)
    change = change.withColumn("before", F.lit(0).cast("long"))
    if old.folder:
        change = change.unionAll(old.counts(spark).where("docs > 0").select("key", "docs", F.col("docs").alias("before")))
        change = change.groupBy("key").agg(F.sum("docs").alias("docs"), F.sum("before").alias("before"))
    change.select(F.pmod("key", F.lit(SHARDS)).cast("int").alias("shard"), "key", "docs", "before").where("docs > 0 or before > 0").write.parquet(f"{new.folder}/counts")

    limit = F.lit(new.least_docs)
    common = new.counts(spark).where((F.col("docs") >= limit) | (F.col("before") >= limit)).select("shard", "key", (F.col("before") >= limit).alias("was"), (F.col("docs") >= limit).alias("now"))
    schema = "shard int, filter binary"
    saved = old.filters(spark) if old.folder else spark.createDataFrame([], schema)

    def refresh(key: tuple[pa.Scalar], keys: pa.Table, stored: pa.Table) -> pa.Table:
        codes, was, now = keys["key"].to_numpy().view(np.uint64), keys["was"].to_numpy(), keys["now"].to_numpy()
        found = CuckooFilter.load(stored["filter"][0].as_py()) if len(stored) else None
        if found:
            found.remove(codes[was & ~now])
        if not found or not found.insert(codes[now & ~was]):  # too full: made anew from the exact counts
            found = CuckooFilter.of(codes[now])
        rows = [{"shard": key[0].as_py(), "filter": found.dump()}] if now.any() else []
        return pa.Table.from_pylist(rows, pa.schema([("shard", pa.int32()), ("filter", pa.binary())]))

    common.groupBy("shard").cogroup(saved.groupBy("shard")).applyInArrow(refresh, schema).write.parquet(f"{new.folder}/filters")
    return new


class Members:
    """Keys held by enough documents: the filters of all shards without the keys they mistake."""

    def __init__(self, filters: dict[int, bytes]):
        self.filters = {shard: CuckooFilter.load(data) for shard, data in filters.items()}
        self.mistaken = np.zeros(0, np.uint64)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        found = np.zeros(len(keys), bool)
        shard = keys.view(np.int64) % SHARDS
        order = np.argsort(shard, kind="stable")
        ends = np.searchsorted(shard[order], np.arange(SHARDS + 1))
        for s, known in self.filters.items():
            at = order[ends[s] : ends[s + 1]]
            found[at] = known.contains(keys[at])
        return found & ~np.isin(keys, self.mistaken) if len(self.mistaken) else found


def cut_lines(texts: pa.Array, lines: Lines, text: Text, drop: np.ndarray) -> list:
    """Texts without the lines marked in ``drop``, the number of lines each had, and of lines dropped."""
    n_lines = np.bincount(lines.text, minlength=len(text))
    n_dropped = np.bincount(lines.text[drop], minlength=len(text))
    if not drop.any():
        return [texts.fill_null(""), n_lines, n_dropped]
    kept = np.flatnonzero(~drop)
    first = np.append(True, lines.text[kept][1:] != lines.text[kept][:-1])[: len(kept)]
    start, end = lines.start[kept] - ~first, lines.end[kept]  # a line brings the break before it, unless it is the first left
    some = start < end
    edge = np.zeros(len(text.data) + 1, np.int8)
    edge[start[some]] += 1
    edge[end[some]] -= 1
    size = np.bincount(lines.text[kept], end - start, len(text)).astype(np.int64)
    offsets = np.concatenate([[0], np.cumsum(size)])
    data = text.data[np.cumsum(edge[:-1], dtype=np.int8).view(bool)]
    return [pa.LargeStringArray.from_buffers(len(text), pa.py_buffer(offsets), pa.py_buffer(data)).cast(pa.string()), n_lines, n_dropped]


CUT = "text string, n_lines long, n_dropped long"


def drop_common_lines(documents: DataFrame, index: LineIndex, text: str = "text", keep: list[str] | None = None, filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """``documents`` whose texts lost every line that enough indexed documents hold.

    Adds ``text`` (the lines left, joined by a line break), ``n_lines`` before dropping and
    ``n_dropped``; input columns of these names give way.  ``documents`` must be in the
    index.  A null text counts as an empty one, which is one line without a key; lines of
    white space have no key and always stay.  Each repeated row counts as a document.  An
    empty table gives no rows.
    """
    spark = documents.sparkSession
    filters, least_docs, least_chars = index.filters(spark), index.least_docs, index.least_chars
    if (filters.agg(F.sum(F.length("filter"))).first()[0] or 0) > filter_bytes:
        return _drop_by_join(documents, index, text, keep)
    sent = spark.sparkContext.broadcast({r.shard: bytes(r.filter) for r in filters.collect()})

    def mistaken(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = Members(sent.value)
        for batch in batches:
            yield batch.filter(pa.array(members.contains(batch.column(0).to_numpy().view(np.uint64))))

    wrong = index.counts(spark).where((F.col("docs") > 0) & (F.col("docs") < least_docs)).select("key").mapInArrow(mistaken, "key long")
    wrong = [r.key for r in wrong.limit(filter_bytes // 8 + 1).collect()]
    if len(wrong) > filter_bytes // 8:
        return _drop_by_join(documents, index, text, keep)
    made = []

    def clean(texts: pa.Array) -> list:
        if not made:
            made.append(Members(sent.value))
            made[0].mistaken = np.array(wrong, np.int64).view(np.uint64)
        parts = text_bytes(texts)
        lines = split_lines(parts, least_chars)
        drop = np.zeros(len(lines.text), bool)
        drop[lines.keyed] = made[0].contains(lines.hash)
        return cut_lines(texts, lines, parts, drop)

    return with_text_columns(documents, text, clean, CUT, keep)


def _drop_by_join(documents: DataFrame, index: LineIndex, text: str, keep: list[str] | None) -> DataFrame:
    """The same through joins: distinct texts get the list of their common keys, however many there are in all."""
    keep = documents.columns if keep is None else keep
    body = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    rows = documents.select(F.struct(*(F.col(f"`{c}`") for c in keep)).alias("row"), body.alias("body"), F.sha2(body, 256).alias("digest"))
    least_chars = index.least_chars

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "body"):
            lines = split_lines(text_bytes(batch.column("body")), least_chars)
            yield pa.RecordBatch.from_arrays([batch.column("digest").take(pa.array(lines.text[lines.keyed])), pa.array(lines.hash.view(np.int64))], ["digest", "key"])

    held = rows.select("digest", "body").mapInArrow(keys, "digest string, key long").distinct()
    common = index.counts(documents.sparkSession).where(F.col("docs") >= index.least_docs).select("key")
    listed = held.join(common, "key").groupBy("digest").agg(F.collect_list("key").alias("keys"))
    joined = rows.join(listed, "digest", "left").select("row", F.struct("body", "keys").alias("both"))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                one = batch.slice(at, 1)
                texts, common = one.column("both").flatten()
                parts = text_bytes(texts)
                lines = split_lines(parts, least_chars)
                drop = np.zeros(len(lines.text), bool)
                drop[lines.keyed] = np.isin(lines.hash.view(np.int64), common.flatten().to_numpy())
                found = cut_lines(texts, lines, parts, drop)
                yield pa.RecordBatch.from_arrays([one.column("row"), *(x if isinstance(x, pa.Array) else pa.array(x) for x in found)], ["row", "text", "n_lines", "n_dropped"])

    row_type = joined.schema["row"].dataType.simpleString()
    out = joined.mapInArrow(clean, f"row {row_type}, {CUT}")
    return out.select(*(F.col(f"row.`{c}`").alias(c) for c in keep if c not in ("text", "n_lines", "n_dropped")), "text", "n_lines", "n_dropped")
