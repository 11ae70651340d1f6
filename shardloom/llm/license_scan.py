"""Licence notices in texts, found through a positional index of rare words.

The words of all notices are indexed with their positions. How many documents
hold each word is counted in Spark over the whole table, so that rarity is that of
the corpus at hand. A notice is looked up only where the rarest word of its key
phrases stands: no text without that word can hold the notice, so nothing is
missed. There the notice's other words must stand near the same relative
positions; their rarity adds up to the share of the notice that is in place.
Last, every key phrase must stand there word for word.

Short phrases that name a family of licences count wherever they stand.

Null and empty texts have no words and no notices. Repeated rows get equal
results, and an empty table an empty one. Only ``doc_id`` and ``text`` are read,
so other columns cannot clash.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardloom.llm.hashed_words import PUNCTUATION, text_blocks, word_hashes


class Notice(NamedTuple):
    """``keys`` are the phrases of ``text`` without which it is no such notice."""

    label: str
    text: str
    keys: tuple[str, ...]


#: Phrases that name a family of licences, by label.
PHRASES = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}

#: Usual wordings of licence notices.
NOTICES = (
    Notice("agpl-3.0", "licensed under the GNU Affero General Public License, version 3", ("affero general public license",)),
    Notice("apache-2.0", "Licensed under the Apache License, Version 2.0", ("apache license", "version 2 0")),
    Notice("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted",
           ("redistribution and use in source and binary forms",)),
    Notice("bsd", "Use of this source code is governed by a BSD-style license", ("bsd style license",)),
    Notice("cc-by-4.0", "Licensed under CC BY 4.0", ("cc by 4 0",)),
    Notice("cc-by-4.0", "licensed under a Creative Commons Attribution 4.0 International License",
           ("creative commons attribution 4 0",)),
    Notice("cc-by-nc", "Licensed under CC BY-NC 4.0", ("cc by nc",)),
    Notice("cc-by-nc", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
           ("creative commons attribution noncommercial",)),
    Notice("cc-by-sa", "Licensed under CC BY-SA 4.0", ("cc by sa",)),
    Notice("cc-by-sa", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
           ("creative commons attribution sharealike",)),
    Notice("gpl-2.0", "licensed under the GNU General Public License, version 2", ("general public license", "version 2")),
    Notice("gpl-3.0", "licensed under the GNU General Public License, version 3", ("general public license", "version 3")),
    Notice("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee"
           " is hereby granted", ("permission to use copy modify", "with or without fee")),
    Notice("lgpl", "licensed under the GNU Lesser General Public License", ("lesser general public license",)),
    Notice("mit", "Released under the MIT License", ("mit license",)),
    Notice("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
           ("permission is hereby granted free of charge",)),
    Notice("mpl-2.0", "subject to the terms of the Mozilla Public License, v. 2.0", ("mozilla public license",)),
    Notice("unlicense", "This is free and unencumbered software released into the public domain", ("unencumbered software",)),
)
#: Words by which a notice's words may stand off their places.
SLACK = 2


def split_hashes(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    return word_hashes(data, np.array([0, len(data)]), PUNCTUATION)[0]


class NoticeIndex:
    """The words of phrases and notices, numbered, with the positions at which notices have them."""

    def __init__(self, phrases: Mapping[str, str], notices: Sequence[Notice]):
        texts = [*phrases.values(), *(n.text for n in notices), *(k for n in notices for k in n.keys)]
        self.words = np.unique(np.concatenate([split_hashes(t) for t in texts] or [np.empty(0, np.uint64)]))
        self.phrases = [(label, self.number(split_hashes(text))) for label, text in sorted(phrases.items())]
        self.notices = [(n.label, self.number(split_hashes(n.text)), [self.number(split_hashes(k)) for k in n.keys])
                        for n in notices]

    def number(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each word, -1 for words that no notice has."""
        if not len(self.words):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, at, -1)


def _stands(words: np.ndarray, phrase: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether ``phrase`` stands at each of the places ``at``."""
    fits = (at >= 0) & (at + len(phrase) <= len(words))
    for k, word in enumerate(phrase):
        fits[fits] = words[at[fits] + k] == word
    return fits


def _phrase_places(words: np.ndarray, text: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    at = np.flatnonzero(words == phrase[0])
    at = at[_stands(words, phrase, at)]
    return at[text[at] == text[at + len(phrase) - 1]]


def _notice_places(words: np.ndarray, text: np.ndarray, notice: np.ndarray, keys: Sequence[np.ndarray],
                   rarity: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Where ``notice`` begins, and the share of it that is in place there."""
    anchor = max({int(w) for key in keys for w in key}, key=lambda w: (rarity[w], w))
    hits = np.flatnonzero(words == anchor)
    starts = np.concatenate([hits - p for p in np.flatnonzero(notice == anchor)])
    owner = np.concatenate([text[hits]] * int((notice == anchor).sum()))

    def near(phrase: np.ndarray, offset: int) -> np.ndarray:
        found = np.zeros(len(starts), dtype=bool)
        for off in range(-SLACK, SLACK + 1):
            at = starts + offset + off
            stands = _stands(words, phrase, at)
            stands[stands] = (text[at[stands]] == owner[stands]) & (text[at[stands] + len(phrase) - 1] == owner[stands])
            found |= stands
        return found

    share = sum(rarity[w] * near(notice[k : k + 1], k) for k, w in enumerate(notice)) / rarity[notice].sum()
    holds = share >= least
    for key in keys:
        holds &= near(key, int(_phrase_places(notice, np.zeros(len(notice)), key)[0]))
    return np.maximum(starts[holds], np.searchsorted(text, owner[holds])), share[holds]


def document_frequencies(docs: DataFrame, index: NoticeIndex) -> tuple[int, np.ndarray]:
    """The number of documents, and how many of them hold each word of ``index``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = np.zeros(len(index.words) + 1, dtype=np.int64), len(index.words) + 1
        for batch in batches:
            held[-1] += batch.num_rows
            for _, data, edges in text_blocks(batch.column("text")):
                hashes, first = word_hashes(data, edges, PUNCTUATION)
                words = index.number(hashes)
                text = np.repeat(np.arange(len(edges) - 1), np.diff(first))[words >= 0]
                seen = np.unique(text * size + words[words >= 0]) % size
                held += np.bincount(seen, minlength=size)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(held)], names=["word", "n"])

    out = np.zeros(len(index.words) + 1, dtype=np.int64)
    for r in docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect():
        out[r["word"]] = r["n"]
    return int(out[-1]), out[:-1]


def _lists(texts: int, first: np.ndarray, labels: Sequence[str], found: list[tuple[int, np.ndarray, np.ndarray]]) -> pa.Array:
    """For each text the places found in it as ``label, word, share``, in order."""
    label = np.concatenate([np.full(len(at), n) for n, at, _ in found] or [np.empty(0, int)]).astype(int)
    at, share = (np.concatenate([f[k] for f in found] or [np.empty(0)]) for k in (1, 2))
    order = np.lexsort((label, at))
    at, label = at[order].astype(np.int64), label[order]
    text = np.searchsorted(first, at, side="right") - 1
    places = pa.StructArray.from_arrays(
        [pa.array([labels[n] for n in label], pa.string()), pa.array(at - first[text]), pa.array(share[order].astype(float))],
        names=["label", "word", "share"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(texts + 1)), pa.int32()), places)


def scan_licenses(docs: DataFrame, phrases: Mapping[str, str] = PHRASES, notices: Sequence[Notice] = NOTICES,
                  least_share: float = 0.6) -> DataFrame:
    """``doc_id, n_words, phrases, notices`` of every row.

    The last two list every place as ``label, word, share``: the word, counted from
    0, at which it begins, and the share of a notice's rarity that is in place,
    at least ``least_share``.
    """
    index = NoticeIndex(phrases, notices)
    documents, held = document_frequencies(docs, index)
    rarity = np.log((documents + 1.0) / (held + 1.0)) + 1e-6
    places = "array<struct<label:string,word:long,share:double>>"

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for _, data, edges in text_blocks(batch.column("text")):
                hashes, first = word_hashes(data, edges, PUNCTUATION)
                words, n = index.number(hashes), len(edges) - 1
                text = np.repeat(np.arange(n), np.diff(first))
                named = [(k, at, np.ones(len(at))) for k, (_, phrase) in enumerate(index.phrases)
                         for at in [_phrase_places(words, text, phrase)]]
                whole = [(k, *_notice_places(words, text, notice, keys, rarity, least_share))
                         for k, (_, notice, keys) in enumerate(index.notices)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, n), pa.array(np.diff(first), pa.int64()),
                     _lists(n, first, [p[0] for p in index.phrases], named),
                     _lists(n, first, [p[0] for p in index.notices], whole)],
                    names=["doc_id", "n_words", "phrases", "notices"])
                row += n

    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id long, n_words long, phrases {places}, notices {places}")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Label every row of ``documents`` with the licences that its text names, to filter a corpus by them.

    ``score`` is 1 where a phrase stands, else the largest share of a notice in
    place, 0 without any.
    """
    found = scan_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"), F.array_max("phrases.word").alias("last_word"),
        joined(F.col("phrases.label")).alias("base_labels"),
        joined(F.concat("phrases.label", "notices.label")).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.share"), F.lit(0.0))).alias("score"))
