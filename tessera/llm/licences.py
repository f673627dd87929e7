"""Licence notices in texts, by an exact set-similarity join with templates.

A template matches where a run of as many words as it has holds at least ``CONTAINMENT``
of its distinct words.  Template words are ordered from the rarest in the corpus to the
most common.  A matching run must then hold one of the template's first few words (prefix
filter), have enough distinct words (length filter), and enough words left after the
first shared one (positional filter), so only the surroundings of rare template words are
compared at all.

Counting the template words is one aggregation over all texts; the scan needs no shuffle.
"""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm import wordhash
from tessera.llm.columns import with_text_columns

CONTAINMENT = 0.9
#: Phrases that name a licence wherever their words stand in a row.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Notices as their licences word them, with a label for each.
TEMPLATES = [
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("mit", "Released under the MIT License"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
]
#: Words are runs of ASCII letters and digits and of any other characters beyond ASCII.
BREAKS = wordhash.separators(bytes(b for b in range(128) if not chr(b).isalnum()))

SCHEMA = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"


def words_of(texts: pa.Array) -> tuple[int, wordhash.Pieces]:
    text = wordhash.text_bytes(texts)
    return len(text), wordhash.pieces(text, BREAKS, fold_case=True)


def phrase_hashes(phrase: str) -> list[int]:
    return words_of(pa.array([phrase]))[1].hash.tolist()


def word_counts(documents: DataFrame, words: list[int], text: str = "text") -> dict[int, int]:
    """How often each of the given word hashes occurs in all texts."""
    wanted = np.array(sorted(words), np.uint64)

    def count(batches):
        for batch in wordhash.slices(batches, "text"):
            found = words_of(batch.column("text"))[1].hash
            at = np.minimum(np.searchsorted(wanted, found), len(wanted) - 1)
            n = np.bincount(at[wanted[at] == found], minlength=len(wanted))
            hit = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array(hit), pa.array(n[hit])], ["word", "n"])

    rows = documents.select(F.col(text).cast("string").alias("text")).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n")).collect()
    return {int(wanted[word]): n for word, n in rows}


class TemplateIndex:
    """Templates by the rare words that any match must hold."""

    def __init__(self, templates: list[tuple[str, str]], counts: dict[int, int], containment: float = CONTAINMENT):
        self.prefix: dict[int, list[tuple[int, int]]] = defaultdict(list)  # word -> template, rank of the word in it
        self.templates = []
        for t, (label, notice) in enumerate(templates):
            run = phrase_hashes(notice)
            order = sorted(set(run), key=lambda w: (counts.get(w, 0), w))
            need = math.ceil(containment * len(order))
            self.templates.append((label, len(run), set(order), need))
            for k in range(len(order) - need + 1):
                self.prefix[order[k]].append((t, k))
        self.rare = np.array(sorted(self.prefix), np.uint64)

    def matches(self, words: np.ndarray) -> dict[int, float]:
        """The best containment of each template that matches somewhere in a text's words."""
        if not len(self.rare) or not len(words):
            return {}
        at = np.minimum(np.searchsorted(self.rare, words), len(self.rare) - 1)
        found: dict[int, float] = {}
        seen: dict[int, int] = {}  # windows of a template are compared once
        for p in np.flatnonzero(self.rare[at] == words).tolist():
            for t, k in self.prefix[int(words[p])]:
                _, length, members, need = self.templates[t]
                if len(words) < need or len(members) - k < need and found.get(t, 0) == 1:
                    continue
                for start in range(max(0, p - length + 1, seen.get(t, -1) + 1), min(p, max(0, len(words) - length)) + 1):
                    seen[t] = start
                    hit = len(members.intersection(words[start : start + length].tolist()))
                    if hit >= need:
                        found[t] = max(found.get(t, 0.0), hit / len(members))
        return found


def licence_notices(documents: DataFrame, text: str = "text", keep: list[str] | None = None, templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """``documents`` with the licences that each text names.

    Added columns: ``n_words``; ``n_base``, ``first_word`` and ``last_word`` (places of the
    fixed phrases, and where the first and last begin, counted in words from 0; null
    without any); ``base_labels`` (their labels); ``labels`` (those and the labels of
    matching templates), both sorted and joined by commas; ``score`` (share of words
    that the text holds of the best matching template or phrase, 0 without a match).

    Null and empty texts name nothing.  Input columns with these names give way.
    """
    every = sorted({w for _, notice in templates for w in phrase_hashes(notice)})
    index = TemplateIndex(templates, word_counts(documents, every, text) if every else {})
    phrases = [(label, phrase_hashes(phrase)) for phrase, label in PHRASES.items()]

    def scan(texts: pa.Array) -> list:
        n, words = words_of(texts)
        begin = np.searchsorted(words.text, np.arange(n + 1))
        base: list[list[tuple[int, str]]] = [[] for _ in range(n)]
        for label, run in phrases:
            last = len(words) - len(run) + 1
            if last <= 0:
                continue
            hit = words.text[:last] == words.text[len(run) - 1 :]
            for k, w in enumerate(run):
                hit &= words.hash[k : k + last] == np.uint64(w)
            for p in np.flatnonzero(hit).tolist():
                base[words.text[p]].append((p - int(begin[words.text[p]]), label))
        rare = np.isin(words.hash, index.rare)
        worth = set(words.text[rare].tolist())
        rows = []
        for i, places in enumerate(base):
            found = index.matches(words.hash[begin[i] : begin[i + 1]]) if i in worth else {}
            named = {label for _, label in places}
            starts = [p for p, _ in places]
            rows.append((
                int(begin[i + 1] - begin[i]),
                len(places),
                min(starts, default=None),
                max(starts, default=None),
                ",".join(sorted(named)),
                ",".join(sorted(named | {index.templates[t][0] for t in found})),
                max([*found.values(), 1.0 * bool(places)]),
            ))
        return [list(c) for c in zip(*rows)] if rows else [[]] * 7

    return with_text_columns(documents, text, scan, SCHEMA, keep)
