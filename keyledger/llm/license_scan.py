"""Find licence notices in texts with an exact set-similarity join against templates.

A text is looked at in blocks: overlapping stretches of words that run across
line breaks, since notices are often wrapped.  A block meets a template when
it holds at least nine tenths of the template's distinct words, close enough
together to be the notice rather than words of a longer passage.  The join
never compares a block with a template it cannot meet:

* words are ordered by how many documents hold them, rarest first, over the
  whole corpus; a block that meets a template holds one of the template's
  first words (prefix filter);
* a block with too few words is out (length filter);
* so is one that has too few words from its first shared word on (positional
  filter).

What is left is counted exactly.  Templates are a parameter of bounded size,
so they go to every task, and documents are read in place without a shuffle.
Fixed phrases are found beside that, wherever their words stand in a row.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyledger.llm.text_arrays import NOT_ALPHANUMERIC, Words, chunks, texts_of

#: Share of a template's distinct words that a block must hold.
LEAST_CONTAINMENT = 0.9

#: A notice may stretch over this many times the words of its template.
LONGEST_STRETCH = 1.5

#: Words of a block, or twice the stretch of the longest template if that is more.  Blocks start half a block apart, so one holds all of a notice.
BLOCK_WORDS = 128

#: Phrases that name a licence by themselves, by label.
PHRASES = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}

#: Licence notices by label.
TEMPLATES = {
    "apache": "Licensed under the Apache License, Version",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "cc": "This work is licensed under a Creative Commons Attribution International License",
    "gpl": "This work is licensed under the GNU General Public License, version",
    "gpl-notice": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
    "mit": "Released under the MIT License",
    "mit-notice": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License",
    "public-domain": "This is free and unencumbered software released into the public domain",
}

_BLOCKS = "array<struct<label: string, first_word: long, containment: double>>"
_PLACES = "array<struct<label: string, first_word: long>>"


def _words(texts: list[str]) -> Words:
    return texts_of(pa.array(texts, pa.string())).lowered().words(NOT_ALPHANUMERIC)


def _document_counts(docs: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """In how many documents each word (ascending hashes) occurs, over all of ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), dtype=np.int64)
        for _, texts in chunks(batches, "text"):
            words = texts.lowered().words(NOT_ALPHANUMERIC)
            at, known = _look_up(words.hashes(), vocabulary)
            pairs = np.unique(words.text_index()[known] * len(vocabulary) + at[known])
            total += np.bincount(pairs % len(vocabulary), minlength=len(vocabulary))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["word", "n"])

    rows = docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    out = np.zeros(len(vocabulary), dtype=np.int64)
    for row in rows:  # as many as the templates have words
        out[row.word] = row.n
    return out


def _look_up(hashes: np.ndarray, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    return at, vocabulary[at] == hashes


class _Templates:
    """Word sets of the templates, their words numbered from the rarest on."""

    def __init__(self, templates: Mapping[str, str], least: float) -> None:
        self.labels, words = list(templates), _words(list(templates.values()))
        hashes, owner = words.hashes(), words.text_index()
        self.stretch = np.floor(LONGEST_STRETCH * words.counts()).astype(np.int64)
        self.step = max(BLOCK_WORDS // 2, int(self.stretch.max(initial=0)))
        self.vocabulary = np.unique(hashes)
        self.holds = np.zeros((len(self.labels), len(self.vocabulary)), dtype=bool)
        self.holds[owner, np.searchsorted(self.vocabulary, hashes)] = True
        self.size = self.holds.sum(axis=1)
        self.least = np.array([max(1, math.ceil(least * n - 1e-9)) for n in self.size])

    def ordered(self, counts: np.ndarray) -> None:
        """Fix the global order of words and with it each template's prefix."""
        self.rank = np.empty(len(counts), dtype=np.int64)
        self.rank[np.lexsort((self.vocabulary, counts))] = np.arange(len(counts))
        self.by_rank = np.zeros_like(self.holds)
        self.by_rank[:, self.rank] = self.holds
        place = np.cumsum(self.by_rank, axis=1)
        self.prefix = self.by_rank & (place <= (self.size - self.least + 1)[:, None])

    def _densest(self, ranks: np.ndarray, template: int) -> tuple[int, int]:
        """(place, number) of the most distinct template words within its stretch; ``ranks`` is -1 for other words."""
        places = np.flatnonzero((ranks >= 0) & self.by_rank[template][ranks])
        ends = np.searchsorted(places, places + self.stretch[template])
        held = [len(set(ranks[places[i:j]].tolist())) for i, j in enumerate(ends)]
        best = int(np.argmax(held))
        return int(places[best]), held[best]

    def join(self, words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(first word of the notice, template, share held), for every block and template that meet."""
        lengths = words.counts()
        pieces = np.where(lengths > 0, np.maximum(1, -(-(lengths - self.step) // self.step)), 0)
        nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        first = np.repeat(words.bounds[:-1], pieces) + nth * self.step
        size = np.minimum(np.repeat(words.bounds[1:], pieces) - first, 2 * self.step)

        at, known = _look_up(hashes, self.vocabulary)
        rare = self.prefix.any(axis=0)[self.rank[at]] & known
        seen = np.append(0, np.cumsum(rare))
        near = seen[first + size] > seen[first]  # holds the prefix of some template
        first, size = first[near], size[near]
        block = np.repeat(np.arange(len(first)), size)
        word = np.arange(size.sum()) + np.repeat(first - np.cumsum(size) + size, size)
        block, word = block[known[word]], word[known[word]]
        held = np.zeros((len(first), len(self.vocabulary)), dtype=bool)
        held[block, self.rank[at[word]]] = True

        meets = (held[:, None, :] & self.prefix[None]).any(axis=2) & (size[:, None] >= self.least[None])
        b, t = np.nonzero(meets)
        both = held[b] & self.by_rank[t]
        from_first = np.arange(held.shape[1])[None] >= both.argmax(axis=1)[:, None]
        room = np.minimum((held[b] & from_first).sum(axis=1), (self.by_rank[t] & from_first).sum(axis=1))
        b, t, both = b[room >= self.least[t]], t[room >= self.least[t]], both[room >= self.least[t]]
        shared = both.sum(axis=1)
        b, t = b[shared >= self.least[t]], t[shared >= self.least[t]]
        ranks = np.where(known, self.rank[at], -1)
        notices = [self._densest(ranks[first[i] : first[i] + size[i]], k) for i, k in zip(b, t)]
        place, shared = np.array(notices, dtype=np.int64).reshape(-1, 2).T
        found = shared >= self.least[t]
        return first[b[found]] + place[found], t[found], shared[found] / self.size[t[found]]


def _lists(owner: np.ndarray, texts: int, fields: dict[str, pa.Array]) -> pa.Array:
    """One list of structs for each text; ``owner`` ascends."""
    bounds = np.searchsorted(owner, np.arange(texts + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(bounds), pa.StructArray.from_arrays(list(fields.values()), names=list(fields)))


def license_notices(
    docs: DataFrame,
    templates: Mapping[str, str] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    least: float = LEAST_CONTAINMENT,
) -> DataFrame:
    """Per row of ``docs``: doc_id, n_words, blocks (met templates), places (of phrases).

    Words are runs of digits, small letters (A-Z are lowered) and characters
    beyond ASCII, counted from 0.  ``blocks`` has an entry for each block and
    template that meet, ``places`` one for each place where the words of a
    phrase stand in a row.  A null text counts as empty and gives empty
    lists.  Null ids and repeated rows are kept; other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    known = _Templates(templates, least)
    known.ordered(_document_counts(docs, known.vocabulary))
    said = {label: _words([text]).hashes() for label, text in phrases.items()}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in chunks(batches, "text"):
            words = texts.lowered().words(NOT_ALPHANUMERIC)
            hashes, owner = words.hashes(), words.text_index()
            at, label = [], []
            for name, phrase in said.items():
                here = np.flatnonzero(hashes[: max(0, len(hashes) - len(phrase) + 1)] == phrase[0])
                for k in range(1, len(phrase)):
                    here = here[hashes[here + k] == phrase[k]]
                here = here[owner[here] == owner[here + len(phrase) - 1]]
                at.append(here)
                label += [name] * len(here)
            at = np.concatenate(at)
            order = np.argsort(at, kind="stable")
            at, label = at[order], np.array(label, dtype=object)[order]
            block, template, share = known.join(words, hashes)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    pa.array(words.counts()),
                    _lists(owner[block], len(texts), {
                        "label": pa.array([known.labels[t] for t in template], pa.string()),
                        "first_word": pa.array(block - words.bounds[owner[block]]),
                        "containment": pa.array(share, pa.float64()),
                    }),
                    _lists(owner[at], len(texts), {"label": pa.array(label, pa.string()), "first_word": pa.array(at - words.bounds[owner[at]])}),
                ],
                names=["doc_id", "n_words", "blocks", "places"],
            )

    return docs.mapInArrow(scan, f"doc_id long, n_words long, blocks {_BLOCKS}, places {_PLACES}")


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the licences it names: places of fixed phrases, labels, and how sure the best match is."""
    found = license_notices(spark.read.parquet(f"{data_dir}/documents.parquet"))
    names = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.first_word").alias("first_word"),
        F.array_max("places.first_word").alias("last_word"),
        names(F.col("places.label")).alias("base_labels"),
        names(F.concat("places.label", "blocks.label")).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce(F.array_max("blocks.containment"), F.lit(0.0))).alias("score"),
    )
