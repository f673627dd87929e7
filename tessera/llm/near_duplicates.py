"""Groups of near-duplicate texts, by an exact similarity join on word shingles.

Two texts are linked when their sets of five-word shingles have a Jaccard similarity of
``SIMILAR`` percent or more.  No link that joins two groups is lost:

1. *Shared shingles.*  A text can only have a link if that share of its shingles also
   stands in other texts.  Shingles are dealt over tasks as packed arrays to count where
   each occurs; most texts drop out here.
2. *Candidates.*  Shingles are ordered from rare to frequent.  Linked texts share one of
   the first few of that order, so texts are joined into candidate groups by those alone.
3. *T-occurrence search.*  Within a group, inverted lists of an index block are searched
   for texts that share enough shingles with each query: short lists are merged, long ones
   only probed for the candidates left (DivideSkip).
4. Linked texts form connected components.

Very large candidate groups are not compared pair by pair.  Their first block holds a
random part of the group; as its links join most texts into one component, only texts
outside of it still need comparing, and they are, with the whole group.  Shingles that
stand in a large part of all texts are combined where they are read, so none fills a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm import wordhash
from tessera.llm.graph import components
from tessera.session import ensure_checkpoint_dir

SHINGLE, SIMILAR = 5, 80
#: Texts in an index block, and queries compared with it in one task.
BLOCK, QUERIES = 512, 2048
#: Bits of the filter that tells which texts are still open.
FILTER_BITS = 1 << 25
#: Probing one list for one text costs as much as merging so many entries.
PROBE = 32
LOW = np.uint64(0xFFFFFFFF)


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of some texts, and the text each belongs to, in the order of texts."""
    text = wordhash.text_bytes(texts)
    words = wordhash.pieces(text, fold_case=True)
    hashes, first = wordhash.ngrams(words, SHINGLE)
    owner = words.text[first]
    count = np.bincount(words.text, minlength=len(text))
    for n in range(1, SHINGLE):  # shorter texts count whole
        some = count[words.text] == n
        if some.any():
            part = wordhash.Pieces(*(x[some] for x in (words.text, words.start, words.end, words.hash)))
            more, first = wordhash.ngrams(part, n)
            hashes, owner = np.concatenate([hashes, more]), np.concatenate([owner, part.text[first]])
    order = np.argsort(hashes ^ wordhash.mix(owner.astype(np.uint64) + np.uint64(1)), kind="stable")
    again = np.zeros(len(hashes), bool)
    again[order[1:]] = (hashes[order[1:]] == hashes[order[:-1]]) & (owner[order[1:]] == owner[order[:-1]])
    hashes, owner = hashes[~again], owner[~again]
    order = np.argsort(owner, kind="stable")
    return hashes[order], owner[order]


def fingerprints(hashes: np.ndarray, owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Size and a hash of the whole set of each text (0 for an empty set)."""
    size = np.bincount(owner, minlength=n)
    whole = np.zeros(n, np.uint64)
    held = np.flatnonzero(size)
    if len(held):
        whole[held] = wordhash.mix(np.add.reduceat(wordhash.mix(hashes), np.searchsorted(owner, held)) + size[held].astype(np.uint64))
    return size, whole.view(np.int64)


def needed(size: np.ndarray | int) -> np.ndarray | int:
    """Fewest shingles of a set that any linked set shares."""
    return -(-SIMILAR * size // 100)


def _runs(x: np.ndarray) -> np.ndarray:
    """Where runs of equal values begin, and the end."""
    return np.append(np.flatnonzero(np.append(True, x[1:] != x[:-1])), len(x)) if len(x) else np.zeros(1, np.int64)


def shared_counts(documents: DataFrame, key: str, text: str) -> DataFrame:
    """Per row its key, set size, set and text hashes, and number of shared shingles.

    A shingle is shared if another row holds it too.  One that several texts of a slice
    hold is counted there and sent on once.
    """
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kind = dict(documents.select(F.col(f"`{key}`").alias("key")).dtypes)["key"]
    names = ["part", "row", "key", "text_hash", "size", "whole", "shared", "owners", "hashes", "often", "times"]
    schema = f"part int, row long, key {kind}, text_hash long, size long, whole long, shared long, owners binary, hashes binary, often binary, times binary"

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in wordhash.slices(batches, "text"):
            rows, n = np.asarray(batch.column("row")), len(batch)
            hashes, owner = shingles(batch.column("text"))
            size, whole = fingerprints(hashes, owner, n)
            order = np.argsort(hashes)
            run = _runs(hashes[order])
            times = np.diff(run)
            several = np.zeros(len(hashes), bool)
            several[order] = np.repeat(times > 1, times)
            here = np.bincount(owner[several], minlength=n)
            none = pa.nulls(n, pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows % parts, pa.int32()), batch.column("row"), batch.column("key"), batch.column("text_hash"), pa.array(size), pa.array(whole), pa.array(here), none, none, none, none], names
            )
            often, times = hashes[order[run[:-1]]][times > 1], times[times > 1]
            hashes, owner = hashes[~several], owner[~several]
            to = ((hashes >> np.uint64(32)) % np.uint64(parts)).astype(np.int32)
            order = np.argsort(to, kind="stable")
            hashes, owner, begin = (hashes & LOW).astype(np.uint32)[order], rows[owner[order]], np.searchsorted(to[order], np.arange(parts + 1))
            to = ((often >> np.uint64(32)) % np.uint64(parts)).astype(np.int32)
            order = np.argsort(to, kind="stable")
            often, times, begin_often = (often & LOW).astype(np.uint32)[order], times[order].astype(np.uint32), np.searchsorted(to[order], np.arange(parts + 1))
            packed = []
            for p in np.flatnonzero((np.diff(begin) > 0) | (np.diff(begin_often) > 0)).tolist():
                a, b, c, d = begin[p], begin[p + 1], begin_often[p], begin_often[p + 1]
                run = _runs(owner[a:b])
                owners = np.stack([owner[a:b][run[:-1]], np.diff(run)])
                packed.append((p, owners.tobytes(), hashes[a:b].tobytes(), often[c:d].tobytes(), times[c:d].tobytes()))
            if packed:
                p, *binary = zip(*packed)
                empty = [pa.nulls(len(p), batch.schema.field(c).type if c in ("key",) else pa.int64()) for c in ("row", "key", "text_hash", "size", "whole", "shared")]
                yield pa.RecordBatch.from_arrays([pa.array(p, pa.int32()), *empty, *(pa.array(x, pa.binary()) for x in binary)], names)

    info = ["row", "key", "text_hash", "size", "whole", "shared"]
    out_names = ["home", *info, "owners", "counts"]
    reply = f"home int, row long, key {kind}, text_hash long, size long, whole long, shared long, owners binary, counts binary"

    def rows_of(n: int, key_type: pa.DataType, **given: pa.Array) -> pa.RecordBatch:
        """Rows with the given columns, the others null."""
        types = {"home": pa.int32(), "key": key_type, "owners": pa.binary(), "counts": pa.binary()}
        return pa.RecordBatch.from_arrays([given[c] if c in given else pa.nulls(n, types.get(c, pa.int64())) for c in out_names], out_names)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed, kind = [], None
        for batch in batches:
            rows = batch.filter(pa.compute.is_valid(batch.column("row")))
            kind = batch.schema.field("key").type
            if len(rows):
                yield rows_of(len(rows), kind, home=rows.column("part"), **{c: rows.column(c) for c in info})
            sent = batch.filter(pa.compute.is_valid(batch.column("hashes")))
            packed += zip(*(sent.column(c).to_pylist() for c in ("part", "owners", "hashes", "often", "times")))
        for part in sorted({p for p, *_ in packed}):  # one, unless tasks were merged
            own = [x for x in packed if x[0] == part]
            hashes = np.frombuffer(b"".join(x[2] for x in own), np.uint32)
            often = np.frombuffer(b"".join(x[3] for x in own), np.uint32)
            times = np.frombuffer(b"".join(x[4] for x in own), np.uint32)
            owners = np.concatenate([np.frombuffer(x[1], np.int64).reshape(2, -1) for x in own], 1)
            every = np.concatenate([hashes, often])
            order_of_tokens = np.argsort(every, kind="stable")
            runs_of_tokens = _runs(every[order_of_tokens])
            total = np.add.reduceat(np.concatenate([np.ones(len(hashes), np.int64), times])[order_of_tokens], runs_of_tokens[:-1])
            several = np.empty(len(every), bool)
            several[order_of_tokens] = np.repeat(total > 1, np.diff(runs_of_tokens))
            shared = np.add.reduceat(several[: len(hashes)].astype(np.int64), np.cumsum(owners[1]) - owners[1]) if len(hashes) else np.zeros(0, np.int64)
            owner, shared = owners[0][shared > 0], shared[shared > 0]
            order = np.argsort(owner % parts, kind="stable")
            owner, shared = owner[order], shared[order]
            run = _runs(owner % parts)
            if len(owner):
                packed_rows = [[x[a:b].tobytes() for a, b in zip(run[:-1], run[1:])] for x in (owner, shared)]
                yield rows_of(len(run) - 1, kind, home=pa.array(owner[run[:-1]] % parts, pa.int32()), owners=pa.array(packed_rows[0]), counts=pa.array(packed_rows[1]))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows with the shared shingles that all tasks found of them."""
        rows, owners, counts = [], [], []
        for batch in batches:
            rows.append(batch.filter(pa.compute.is_valid(batch.column("row"))).select(info))
            sent = batch.filter(pa.compute.is_valid(batch.column("owners")))
            owners += sent.column("owners").to_pylist()
            counts += sent.column("counts").to_pylist()
        if rows:
            table = pa.Table.from_batches(rows).combine_chunks()
            row, shared = table["row"].to_numpy(), table["shared"].to_numpy().copy()
            order = np.argsort(row)
            at = order[np.searchsorted(row[order], np.frombuffer(b"".join(owners), np.int64))]
            np.add.at(shared, at, np.frombuffer(b"".join(counts), np.int64))
            yield from table.set_column(5, "shared", pa.array(shared)).to_batches(max_chunksize=10_000)

    rows = documents.select(
        F.monotonically_increasing_id().alias("row"), F.col(f"`{key}`").alias("key"), F.xxhash64(F.col(f"`{text}`").cast("string")).alias("text_hash"), F.col(f"`{text}`").cast("string").alias("text")
    )
    dealt = rows.mapInArrow(deal, schema).repartitionById(parts, F.col("part"))
    counted = dealt.mapInArrow(count, reply).repartitionById(parts, F.col("home"))
    return counted.mapInArrow(add, f"row long, key {kind}, text_hash long, size long, whole long, shared long").checkpoint()


def candidate_groups(sets: DataFrame) -> DataFrame:
    """``node`` and ``root``: texts joined by any of their rarest shingles.

    Shingles are dealt over tasks, which count the sets that hold each.  The counts go back
    to tasks that hold all of a set, where its rarest shingles are picked: so many that any
    linked set must share one.  Those that no other set holds come first and join nothing.
    """
    parts = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            held = [np.frombuffer(h, np.uint64) for h in b.column("hashes").to_pylist()]
            if not held:
                continue
            node, token = np.repeat(np.asarray(b.column("node")), [len(x) for x in held]), np.concatenate(held)
            to = ((token >> np.uint64(32)) % np.uint64(parts)).astype(np.int32)
            order = np.argsort(to, kind="stable")
            to, node, token = to[order], node[order], (token & LOW).astype(np.uint32)[order]
            cut = _runs(to)
            rows = []
            for i, j in zip(cut[:-1], cut[1:]):
                run = _runs(node[i:j])
                rows.append((node[i:j][run[:-1]].tobytes(), np.diff(run).tobytes(), token[i:j].tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array(to[cut[:-1]]), *(pa.array(x, pa.binary()) for x in zip(*rows))], ["part", "nodes", "runs", "tokens"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed = [x for b in batches for x in zip(*(b.column(c).to_pylist() for c in ("part", "nodes", "runs", "tokens")))]
        for part in sorted({x[0] for x in packed}):  # one, unless tasks were merged
            nodes, runs, token = (np.frombuffer(b"".join(x[k] for x in packed if x[0] == part), t) for k, t in ((1, np.int64), (2, np.int64), (3, np.uint32)))
            node = np.repeat(nodes, runs)
            order = np.lexsort((node, token))
            node, token = node[order], token[order]
            new = np.append(True, (node[1:] != node[:-1]) | (token[1:] != token[:-1]))  # equal sets may come more than once
            node, token = node[new], token[new]
            length = np.diff(_runs(token))
            times = np.minimum(np.repeat(length, length), 65_535).astype(np.uint16)
            order = np.lexsort((node, node % parts))
            node, token, times = node[order], token[order], times[order]
            cut = _runs(node % parts)
            rows = []
            for i, j in zip(cut[:-1], cut[1:]):
                run, shared = _runs(node[i:j]), times[i:j] > 1
                n = np.add.reduceat(shared.astype(np.int64), run[:-1])
                rows.append((node[i:j][run[:-1]].tobytes(), n.tobytes(), (np.diff(run) - n).tobytes(), token[i:j][shared].tobytes(), times[i:j][shared].tobytes()))
            home = pa.array((node % parts)[cut[:-1]], pa.int32())
            yield pa.RecordBatch.from_arrays([home, pa.array([part] * len(rows), pa.int32()), *(pa.array(x, pa.binary()) for x in zip(*rows))], ["home", "part", "nodes", "runs", "alone", "tokens", "times"])

    def stars(token: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Each token with its smallest node, and an edge to that from every other one."""
        by = np.lexsort((node, token))
        token, node = token[by], node[by]
        run = _runs(token)
        least = np.repeat(node[run[:-1]], np.diff(run))
        edges = np.unique(np.stack([node, least])[:, node != least], axis=1)
        return token[run[:-1]], node[run[:-1]], *edges

    def batch(part, token, a, b) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), pa.array(token, pa.int64()), pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["part", "token", "a", "b"])

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed = [x for b in batches for x in zip(*(b.column(c).to_pylist() for c in ("part", "nodes", "runs", "alone", "tokens", "times")))]
        if not packed:
            return
        nodes, runs, alone, low, times = (np.frombuffer(b"".join(x[k] for x in packed), t) for k, t in enumerate((np.int64, np.int64, np.int64, np.uint32, np.uint16), 1))
        token = np.repeat([x[0] << 32 for x in packed], [len(x[4]) // 4 for x in packed]) | low.astype(np.int64)
        _, at = np.unique(nodes, return_inverse=True)
        single = np.bincount(at, alone).astype(np.int64)
        size = single + np.bincount(at, runs).astype(np.int64)
        take = size - needed(size) + 1 - single
        node, at = np.repeat(nodes, runs), np.repeat(at, runs)
        order = np.lexsort((token, times, at))
        node, at, token = node[order], at[order], token[order]
        rarest = np.arange(len(at)) - np.searchsorted(at, at) < take[at]
        token, least, a, c = stars(token[rarest], node[rarest])
        yield batch(a % parts, pa.nulls(len(a), pa.int64()), a, c)
        yield batch(token % parts, token, least, least)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, nodes = [], []
        for b in batches:
            edge = b.filter(pa.compute.is_null(b.column("token")))
            if len(edge):
                yield edge.select(["a", "b"])
            rest = b.filter(pa.compute.is_valid(b.column("token")))
            tokens.append(np.asarray(rest.column("token")))
            nodes.append(np.asarray(rest.column("a")))
        if tokens:
            _, _, a, c = stars(np.concatenate(tokens), np.concatenate(nodes))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(c)], ["a", "b"])

    dealt = sets.select("node", "hashes").mapInArrow(deal, "part int, nodes binary, runs binary, tokens binary").repartitionById(parts, F.col("part"))
    counted = dealt.mapInArrow(count, "home int, part int, nodes binary, runs binary, alone binary, tokens binary, times binary").repartitionById(parts, F.col("home"))
    met = counted.mapInArrow(prefixes, "part int, token long, a long, b long").repartitionById(parts, F.col("part"))
    return components(met.mapInArrow(meet, "a long, b long"))


class InvertedLists:
    """Shingles of an index block, each with the sorted list of texts that hold it."""

    def __init__(self, sets: list[np.ndarray]):
        self.size = np.array([len(s) for s in sets])
        token = np.concatenate(sets)
        owner = np.repeat(np.arange(len(sets)), self.size)
        order = np.argsort(token, kind="stable")
        self.owner = owner[order]
        run = _runs(token[order])
        self.token, self.begin = token[order[run[:-1]]], run
        self.entry = np.repeat(np.arange(len(self.token)), np.diff(run)) * len(sets) + self.owner

    def search(self, query: np.ndarray) -> np.ndarray:
        """Texts linked to the query: those with enough occurrences in its lists."""
        at = np.minimum(np.searchsorted(self.token, query), len(self.token) - 1)
        lists = at[self.token[at] == query]
        need = -(-SIMILAR * (len(query) + self.size) // (100 + SIMILAR))  # depends on both sizes
        least = int(needed(len(query)))
        if len(lists) < least:
            return np.zeros(0, np.int64)
        length = self.begin[lists + 1] - self.begin[lists]
        lists, length = lists[np.argsort(length, kind="stable")], np.sort(length)
        short = len(lists) - (least - 1)  # a match must stand in one of these
        count = self.merge(lists[:short], length[:short])
        left = np.flatnonzero((count > 0) & (count + len(lists) - short >= need))
        if len(left) * (len(lists) - short) * PROBE < length[short:].sum():
            probe = lists[short:, None] * len(self.size) + left
            at = np.minimum(np.searchsorted(self.entry, probe), len(self.entry) - 1)
            total = count[left] + (self.entry[at] == probe).sum(0)
        else:  # so many are left that reading the long lists is cheaper
            total = count[left] + self.merge(lists[short:], length[short:])[left]
        return left[total >= need[left]]

    def merge(self, lists: np.ndarray, length: np.ndarray) -> np.ndarray:
        """How many of the lists hold each text."""
        start = self.begin[lists] - (np.cumsum(length) - length)
        return np.bincount(self.owner[np.repeat(start, length) + np.arange(length.sum())], minlength=len(self.size))


def _search_tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by task; index rows and queries of each are compared, links go out as stars."""

    def links(index: list, queries: list) -> pa.RecordBatch:
        parent: dict[int, int] = {}

        def root(x: int) -> int:
            while parent.setdefault(x, x) != x:
                parent[x] = x = parent[parent[x]]
            return x

        if index and queries:
            lists = InvertedLists([s for _, s in index])
            for node, query in queries:
                for i in lists.search(query).tolist():
                    a, b = root(node), root(index[i][0])
                    parent[max(a, b)] = min(a, b)
        ends = [(x, root(x)) for x in parent if root(x) != x]
        return pa.RecordBatch.from_arrays([pa.array([a for a, _ in ends], pa.int64()), pa.array([b for _, b in ends], pa.int64())], ["a", "b"])

    task, index, queries = None, [], []
    for b in batches:
        for now, node, indexed, asked, hashes in zip(*(b.column(c).to_pylist() for c in ("task", "node", "indexed", "asked", "hashes"))):
            if now != task:
                if index:
                    yield links(index, queries)
                task, index, queries = now, [], []
            row = (node, np.frombuffer(hashes, np.uint64))
            if indexed:
                index.append(row)
            if asked:
                queries.append(row)
    if index:
        yield links(index, queries)


def _compare(rows: DataFrame) -> DataFrame:
    """Links found between ``rows`` that are ``indexed`` and ``asked``, in each block of a group.

    An indexed text goes to all tasks that ask for its block, a query to all blocks.
    """
    chunk = F.pmod(F.xxhash64("node", F.lit(3)), F.col("chunks"))
    tasks = F.array_distinct(F.concat(
        F.when(F.col("indexed"), F.transform(F.sequence(F.lit(0), F.col("chunks") - 1), lambda c: F.struct(F.col("block").alias("block"), c.cast("long").alias("chunk")))).otherwise(F.array().cast("array<struct<block: long, chunk: long>>")),
        F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: F.struct(b.cast("long").alias("block"), chunk.alias("chunk"))),
    ))
    each = rows.withColumn("at", F.explode(tasks)).select(
        F.xxhash64("root", "at.block", "at.chunk").alias("task"),
        "node",
        (F.col("indexed") & (F.col("at.block") == F.col("block"))).alias("indexed"),
        (chunk == F.col("at.chunk")).alias("asked"),
        "hashes",
    )
    return each.repartition("task").sortWithinPartitions("task").mapInArrow(_search_tasks, "a long, b long")


def bit_filter(rows: DataFrame, column: str) -> Broadcast:
    """A bitmap of fixed size (4 MB) with a bit set for every value of a column of hashes."""
    bit = f"pmod({column}, {FILTER_BITS})"
    words = rows.groupBy(F.expr(f"cast({bit} div 64 as int)").alias("word")).agg(F.expr(f"bit_or(shiftleft(1L, cast({bit} % 64 as int)))").alias("bits")).toArrow()
    table = np.zeros(FILTER_BITS // 64, np.int64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy()
    return rows.sparkSession.sparkContext.broadcast(table)


def let_through(batches: Iterator[pa.RecordBatch], column: str, table: Broadcast) -> Iterator[pa.RecordBatch]:
    """Rows whose hash has its bit set: all those wanted, and a few others."""
    for batch in batches:
        bit = batch.column(column).to_numpy() % FILTER_BITS
        yield batch.filter(pa.array(table.value[bit // 64] >> (bit % 64) & 1 == 1))


def with_sets(nodes: DataFrame, sets: DataFrame) -> DataFrame:
    """``nodes`` with their ``hashes``; only sets that may be wanted are shuffled."""
    wanted = bit_filter(nodes, "node")
    return nodes.join(sets.mapInArrow(lambda batches: let_through(batches, "node", wanted), "node long, hashes binary"), "node")


def linked_components(sets: DataFrame, groups: DataFrame) -> DataFrame:
    """``node`` and ``root`` of the components that links form among candidate groups."""
    size = groups.groupBy("root").agg(F.count("*").alias("n"))
    members = groups.join(size, "root").where("n > 1").withColumn("order", F.pmod(F.xxhash64("node", F.lit(1)), F.lit(1 << 20)) / (1 << 20)).checkpoint()
    chunks = F.ceil(F.col("n") / QUERIES).alias("chunks")
    first = members.select("root", "node", (F.col("order") * F.col("n") <= BLOCK).alias("indexed"), F.lit(0).cast("long").alias("block"), F.lit(1).cast("long").alias("blocks"), chunks)
    links = _compare(with_sets(first, sets)).checkpoint()

    # texts of large groups that the first block left outside the group's main component
    large = members.where(F.col("n") > BLOCK)
    if large.isEmpty():
        return components(links)
    joined = large.join(components(links).withColumnRenamed("root", "part"), "node", "left").withColumn("part", F.coalesce("part", "node"))
    main = joined.groupBy("root", "part").agg(F.count("*").alias("k")).groupBy("root").agg(F.max_by("part", F.struct("k", "part")).alias("main"))
    outside = (F.col("part") != F.col("main")) & (F.col("order") * F.col("n") > BLOCK)
    marked = joined.join(main, "root").withColumn("indexed", outside).checkpoint()
    left = marked.where("indexed").groupBy("root").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    second = marked.join(left, "root").select("root", "node", "indexed", F.pmod(F.xxhash64("node", F.lit(2)), F.col("blocks")).alias("block"), "blocks", chunks)
    return components(links.unionAll(_compare(with_sets(second, sets))))


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: its ``key``, ``text_hash``, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest key among the texts reachable by links, the row's own
    included.  Words end at ASCII white space and A-Z count as a-z; a text of fewer than
    five words is one shingle.  Null and empty texts have none, and link with nothing.
    Repeated rows belong together like any equal texts; null keys are passed over when
    the smallest is taken.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    rows = shared_counts(documents, key, text)
    alike = rows.where("size > 0").groupBy("whole").agg(F.min("key").alias("least"), F.min("text_hash").alias("text_hash"), F.max("shared").alias("shared"), F.max("size").alias("size"))
    open_ones = alike.where(F.col("shared") * 100 >= F.col("size") * SIMILAR)
    # texts are not shuffled: the filter lets the open ones pass, and a few others that do no harm
    passing = bit_filter(open_ones, "text_hash")

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met: set[int] = set()  # of equal texts in a task one is enough; others do no harm
        for batch in wordhash.slices(let_through(batches, "text_hash", passing), "text"):
            hashes, owner = shingles(batch.column("text"))
            begin = np.searchsorted(owner, np.arange(len(batch) + 1)).tolist()
            nodes = fingerprints(hashes, owner, len(batch))[1].tolist()
            new = {node: i for i, node in enumerate(nodes) if node not in met and begin[i] < begin[i + 1]}
            met.update(new)
            sets = [np.sort(hashes[begin[i] : begin[i + 1]]).tobytes() for i in new.values()]
            yield pa.RecordBatch.from_arrays([pa.array(list(new), pa.int64()), pa.array(sets, pa.binary())], ["node", "hashes"])

    texts = documents.select(F.col(f"`{text}`").cast("string").alias("text")).where("text is not null").withColumn("text_hash", F.xxhash64("text"))
    sets = texts.mapInArrow(gather, "node long, hashes binary").checkpoint()
    linked = linked_components(sets, candidate_groups(sets))
    named = alike.select("whole", "least").join(linked.withColumnRenamed("node", "whole"), "whole", "left").withColumn("root", F.coalesce("root", "whole"))
    ids = named.groupBy("root").agg(F.min("least").alias("component_id"))
    of_set = named.join(ids, "root").select("whole", "component_id")
    out = rows.join(of_set, "whole", "left")
    return out.select(F.col("key").alias(key), "text_hash", F.col("size").alias("n_shingles"), F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("key")).alias("component_id"))


def keep_one_of_each(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` with one row of each group of near duplicates, the one with the smallest key.

    Rows without words all stay.  Of repeated rows one stays.
    """
    found = near_duplicates(documents, key, text).where("n_shingles > 0")
    same = found.groupBy(F.col(key).alias("key"), "text_hash").agg(F.count("*").alias("n"), F.min("component_id").alias("least")).where("n > 1 or key <> least or key is null and least is not null")
    marks = same.withColumn("first", F.col("key").eqNullSafe(F.col("least"))).select("key", "text_hash", "first").checkpoint()
    rows = documents.select(F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("row"), F.col(f"`{key}`").alias("key"), F.xxhash64(F.col(f"`{text}`").cast("string")).alias("text_hash"))
    met = lambda how: rows.join(marks, rows["key"].eqNullSafe(marks["key"]) & (rows["text_hash"] == marks["text_hash"]), how)
    once = met("inner").where("first").select(rows["row"], rows["key"], rows["text_hash"]).dropDuplicates(["key", "text_hash"])
    return met("left_anti").select("row").unionAll(once.select("row")).select("row.*")
