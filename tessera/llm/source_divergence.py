"""How the wording of each source differs from the other sources of its language.

Terms are counted per language and source, and each source's smoothed term rates are set
against those of its language and of every other source.  Rates are whole parts of
``SCALE`` and all arithmetic is on integers, so results do not depend on the order of
addition.

The terms a source uses most above its language are found through a skyband: a term whose
count in the source is lower, whose count in the language is higher and which sorts later
than another can never rank before it.  Blocks of terms keep those with fewer than
``top`` such betters, blocks are merged the same way, and only the terms left are ranked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.bpe import take
from tessera.llm.wordhash import mix, pieces, separators, slices, text_bytes
from tessera.session import fresh_dir

SCALE = 1_000_000_000
#: A term is a run of letters A-Z, a-z and characters outside ASCII.
TERM_BREAKS = separators(bytes(b for b in range(128) if not chr(b).isalpha()))
#: Terms of one source among which a single task finds the skyband.
BLOCK_TERMS = 1 << 16
#: Terms and sources of one language whose rates a single task holds as a matrix.
PAIR_TERMS, BLOCK_SOURCES = 1 << 13, 64
#: How many blocks of terms are merged into one.
MERGED_BLOCKS = 16
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def term_counts(documents: DataFrame, lang: str = "lang", source: str = "source", text: str = "text") -> DataFrame:
    """``lang``, ``source``, ``term``, how often it stands there (``n``) and in how many documents (``docs``).

    Each Arrow slice is counted in numpy first, so Spark shuffles one row for each term and
    source of a slice, however frequent the term is.
    """
    rows = documents.select(*(F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")).alias(a) for c, a in ((lang, "lang"), (source, "source"), (text, "text"))))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 16 << 20):
            words = text_bytes(batch.column("text"))
            data, words = words.data, pieces(words, TERM_BREAKS, fold_case=True)
            if not len(words):
                continue
            langs, sources = batch.column("lang").dictionary_encode(), batch.column("source").dictionary_encode()
            group = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
            key = words.hash ^ mix(group.astype(np.uint64) + np.uint64(1))[words.text]
            order = np.argsort(key, kind="stable")  # places of one term stay in the order of documents
            key, of = key[order], words.text[order]
            new = np.append(True, key[1:] != key[:-1])
            first = np.flatnonzero(new)
            one = order[first]
            size = words.end[one] - words.start[one]
            terms = _LOWER[take(data, words.start[one], size)]
            ends = np.concatenate([[0], np.cumsum(size)]).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    langs.dictionary.take(pa.array(group[words.text[one]] // len(sources.dictionary))),
                    sources.dictionary.take(pa.array(group[words.text[one]] % len(sources.dictionary))),
                    pa.LargeStringArray.from_buffers(len(one), pa.py_buffer(ends), pa.py_buffer(terms)).cast(pa.string()),
                    pa.array(np.diff(np.append(first, len(key)))),
                    pa.array(np.add.reduceat((new | np.append(True, of[1:] != of[:-1])).astype(np.int64), first)),
                ],
                ["lang", "source", "term", "n", "docs"],
            )

    counted = rows.mapInArrow(count, "lang string, source string, term string, n long, docs long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def rate(n: Column, total: Column, kept: Column) -> Column:
    """Smoothed share of a term in whole parts of ``SCALE``, plus one; 1 if no term is kept."""
    scaled = (n + 1).cast("decimal(28,0)") * F.lit(SCALE).cast("decimal(10,0)")
    whole = F.call_function("div", scaled, F.greatest(total + kept, F.lit(1)).cast("decimal(20,0)"))
    return F.when(kept > 0, whole + 1).otherwise(F.lit(1)).cast("long")


def divergence(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def lower_left(x: np.ndarray, y: np.ndarray, at_x: np.ndarray, at_y: np.ndarray, stripe: int = 1024) -> np.ndarray:
    """For each place, how many of the points ``(x, y)`` have ``x <= at_x`` and ``y < at_y``.

    Points are cut into stripes by ``x``.  Those in stripes to the left are counted by
    binary search among their sorted ``y``, only those in a place's own stripe one by one.
    """
    order = np.argsort(x, kind="stable")
    y, left = y[order], np.searchsorted(x[order], at_x, "right")
    found = np.zeros(len(at_x), np.int64)
    for start in range(0, len(x) + 1, stripe):
        who = np.flatnonzero(left // stripe == start // stripe)
        if len(who):
            own = y[start : start + stripe]
            inside = np.arange(len(own)) < left[who, None] - start
            found[who] = np.searchsorted(np.sort(y[:start]), at_y[who]) + (inside & (own < at_y[who, None])).sum(1)
    return found


def skyband(n: np.ndarray, lang_n: np.ndarray, term: np.ndarray, k: int, step: int = 2048) -> np.ndarray:
    """Positions of the points with fewer than ``k`` betters, in no set order.

    A better has ``n`` no lower, ``lang_n`` no higher and ``term`` lower.  Terms are distinct.
    If a point has ``k`` betters, ``k`` of these are in the result themselves, so each
    point is compared with points already kept only.
    """
    order = np.lexsort((term, lang_n, -n))
    lang_n, term = lang_n[order], term[order]
    kept = np.zeros(0, np.int64)
    for at in range(0, len(order), step):
        points = np.arange(at, min(at + step, len(order)))
        betters = lower_left(lang_n[kept], term[kept], lang_n[points], term[points])
        points, betters = points[betters < k], betters[betters < k]
        earlier = np.tri(len(points), k=-1, dtype=bool)
        betters += (earlier & (lang_n[points] <= lang_n[points, None]) & (term[points] < term[points, None])).sum(1)
        kept = np.concatenate([kept, points[betters < k]])
    return order[kept]


def top_terms(terms: DataFrame, top: int, blocks: int) -> DataFrame:
    """The ``top`` terms of each source by ``value``, found through skybands of blocks of terms."""

    def keep(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        place = np.empty(len(table), np.int64)
        place[pc.sort_indices(table["term"].cast(pa.binary())).to_numpy()] = np.arange(len(table))
        return table.take(pa.array(skyband(table["n"].to_numpy(), table["lang_n"].to_numpy(), place, top)))

    left = terms.withColumn("block", F.pmod(F.xxhash64("term"), F.lit(blocks)))
    while True:
        left = left.groupBy("lang", "source", "block").applyInArrow(keep, left.schema)
        if blocks == 1:
            break
        blocks = -(-blocks // MERGED_BLOCKS)
        left = left.withColumn("block", F.pmod("block", F.lit(blocks)))
    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "term")
    return left.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top)


def source_pairs(terms: DataFrame, groups: DataFrame, blocks: int) -> DataFrame:
    """``value`` for every ordered pair of sources of a language: the divergence summed over all kept terms.

    A task holds the rates of a block of terms in two blocks of sources as a matrix.
    Terms that stand in none of these sources all add the same amount, which is added last.
    """
    of_source = F.pmod(F.xxhash64("source"), F.col("source_blocks")).cast("int")
    every = groups.select("lang", "source", "source_blocks", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(None).cast("string").alias("term"), F.col("p0").alias("p"))
    rows = terms.select("lang", "source", "source_blocks", F.pmod(F.xxhash64("term"), F.lit(blocks)).cast("int").alias("block"), "term", "p").unionAll(every)
    rows = rows.withColumn("mine", of_source).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("source_blocks").cast("int") - 1)))
    rows = rows.select("lang", "source", "term", "p", "block", "mine", F.least("mine", "other").alias("a"), F.greatest("mine", "other").alias("b"))

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        lang, (a, b) = table["lang"][0].as_py(), (table[c][0].as_py() for c in "ab")
        absent = table["term"].is_null().to_numpy()
        sources = table["source"].combine_chunks().dictionary_encode()
        column, p = sources.indices.to_numpy(), table["p"].to_numpy()
        names = sources.dictionary
        zero, mine = np.zeros(len(names), np.int64), np.zeros(len(names), np.int64)
        zero[column[absent]] = p[absent]
        mine[column] = table["mine"].to_numpy()
        term = table["term"].filter(pa.array(~absent)).combine_chunks().dictionary_encode()
        rates = np.repeat(zero[:, None], len(term.dictionary), 1)
        rates[column[~absent], term.indices.to_numpy()] = p[~absent]
        found = []
        for i in range(len(names)):
            with_i = np.flatnonzero((mine != mine[i]) | (a == b))
            gap, gap0 = rates[i] - rates[with_i], zero[i] - zero[with_i]
            more = gap * gap // rates[with_i] - (gap0 * gap0 // zero[with_i])[:, None]
            found.append((np.full(len(with_i), i), with_i, more.sum(1)))
        i, j, value = (np.concatenate(x) for x in zip(*found))
        other = i != j
        return pa.table({"lang": pa.array([lang] * other.sum(), pa.string()), "source": names.take(pa.array(i[other])), "item": names.take(pa.array(j[other])), "more": value[other]})

    compared = rows.groupBy("lang", "block", "a", "b").applyInArrow(compare, "lang string, source string, item string, more long")
    compared = compared.groupBy("lang", "source", "item").agg(F.sum("more").alias("more"))
    mine = groups.select("lang", "source", "terms", "p0")
    other = groups.select("lang", F.col("source").alias("item"), F.col("p0").alias("q0"))
    return compared.join(mine, ["lang", "source"]).join(other, ["lang", "item"]).select(
        "lang", "source", "item", (F.col("more") + F.col("terms") * divergence(F.col("p0"), F.col("q0"))).alias("value")
    )


def source_divergence(documents: DataFrame, least_docs: int = 3, top: int = 200) -> DataFrame:
    """Per language and source: the distance to every other source, and the terms used above the language's rate.

    Columns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.  In part
    ``pair`` the items are all other sources of the language; in part ``term`` the
    ``top`` terms.  A language keeps the terms found in ``least_docs`` of its documents.
    Equal values rank by item in UTF-8 order.

    Nulls in ``lang``, ``source`` and ``text`` count as empty strings.  A source without
    any term still has its pairs; a source alone in its language has none.  Repeated rows
    count again, other columns of ``documents`` are not read, and an empty table gives no rows.
    """
    spark = documents.sparkSession
    folder = fresh_dir(spark, "source-divergence")
    per_term = Window.partitionBy("lang", "term")
    counts = term_counts(documents).withColumn("lang_docs", F.sum("docs").over(per_term)).withColumn("lang_n", F.sum("n").over(per_term))
    counts.where(F.col("lang_docs") >= least_docs).select("lang", "source", "term", "n", "lang_n").write.parquet(f"{folder}/terms")
    terms = spark.read.parquet(f"{folder}/terms")

    named = documents.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source"))).distinct()
    totals = terms.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    distinct = terms.groupBy("lang", "term").agg(F.first("lang_n").alias("lang_n")).groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    sizes = named.groupBy("lang").agg(F.ceil(F.count("*") / BLOCK_SOURCES).alias("source_blocks"))
    groups = named.join(sizes, "lang").join(totals, ["lang", "source"], "left").join(distinct, "lang", "left").fillna(0, ["total", "terms", "lang_total"])
    groups.withColumn("p0", rate(F.lit(0), F.col("total"), F.col("terms"))).write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")

    most = groups.agg(F.max("terms")).first()[0] or 0
    blocks = max(1, -(-most // BLOCK_TERMS))
    rated = terms.join(groups, ["lang", "source"])
    rated = rated.withColumn("p", rate(F.col("n"), F.col("total"), F.col("terms"))).withColumn("q", rate(F.col("lang_n"), F.col("lang_total"), F.col("terms")))
    above = rated.where("p > q").select("lang", "source", "term", "n", "lang_n", divergence(F.col("p"), F.col("q")).alias("value"))
    per_source = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = source_pairs(rated, groups, max(1, -(-most // PAIR_TERMS))).withColumn("rank", F.row_number().over(per_source))
    return pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", "rank").unionAll(
        top_terms(above, top, blocks).select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value", "rank")
    )
