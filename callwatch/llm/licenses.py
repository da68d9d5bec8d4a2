"""Find licence notices in files with a positional index of rare words.

The index holds every word of the licence templates and where it stands in them. Of the
words that a file shares with a template, the file's rarest ones (by how many of
the scanned files hold them) are looked up. Each of their occurrences points at a place
where the template would begin; places on which several words agree are read
against the template and must hold one of its key phrases.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from callwatch.llm import textblocks as tb
from callwatch.llm.tables import read


class Template(NamedTuple):
    """A licence notice and the phrases of which one must stand in it."""

    label: str
    text: str
    key_phrases: tuple[str, ...]


#: Phrases that name a licence wherever they stand.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Opening or characteristic sentences of common licences and their usual notices.
TEMPLATES = [
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), to deal in the Software without restriction", ("deal in the software without restriction",)),
    Template("mit", "Released under the MIT License", ("under the mit license",)),
    Template("apache-2", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License", ("apache license version 2",)),
    Template("gpl-3", "This work is licensed under the GNU General Public License, version 3", ("gnu general public license version 3",)),
    Template("gpl-3", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License", ("either version 3 of the license",)),
    Template("gpl-2", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License", ("either version 2 of the license",)),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met", ("redistribution and use in source and binary forms",)),
    Template("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted", ("for any purpose with or without fee",)),
    Template("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", ("mozilla public license v 2", "mozilla public license version 2")),
    Template("unlicense", "This is free and unencumbered software released into the public domain", ("free and unencumbered software",)),
    Template("cc-by", "licensed under a Creative Commons Attribution 4.0 International License", ("creative commons attribution 4", "creative commons attribution international")),
    Template("cc-by-nc", "Licensed under CC BY-NC 4.0", ("cc by nc",)),
    Template("cc-by-sa", "Licensed under CC BY-SA 4.0", ("cc by sa",)),
]

#: Words of a file that are looked up for a template, the rarest first, and how many of them must agree on its place.
RARE_WORDS, AGREEING = 8, 2
#: Share of a template's words that must stand in place around a key phrase.
LEAST_COVER = 0.4

_WORD_BYTES = tb.byte_table((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))


def _words(block: tb.Block) -> tuple[np.ndarray, tb.Spans]:
    """Hashes and spans of the words: ASCII letters (lower-cased), digits and other characters."""
    data = tb.lowered(block.data)
    words = tb.word_spans(block, _WORD_BYTES[data])
    return tb.span_hashes(data, words.starts, words.ends), words


def _hashes(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    return _words(tb.Block(data, np.array([0, len(data)])))[0]


def _places(hashes: np.ndarray, owner: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """First words of the phrase's occurrences that lie in one text."""
    at = np.flatnonzero(hashes[: max(0, len(hashes) - len(phrase) + 1)] == phrase[0])
    for k, word in enumerate(phrase[1:], 1):
        at = at[hashes[at + k] == word]
    return at[owner[at] == owner[at + len(phrase) - 1]]


class Index(NamedTuple):
    """All template words. The posting lists of word ``words.values[i]`` are ``starts[i]:starts[i + 1]``
    of ``template`` and ``place``; ``rarity`` numbers the words from the rarest on."""

    words: tb.HashSet
    rarity: np.ndarray
    starts: np.ndarray
    template: np.ndarray
    place: np.ndarray
    templates: list[np.ndarray]
    keys: list[list[np.ndarray]]
    labels: list[str]


def word_frequencies(files: DataFrame, text: str, words: np.ndarray) -> dict[int, int]:
    """How many texts hold each of the given words (hashes), counted over all texts."""
    known = tb.HashSet.of(words)
    found = StructType([StructField("word", LongType()), StructField("texts", LongType())])

    def count(batches):
        for batch in batches:
            for _, block in tb.blocks(batch.column(0)):
                hashes, spans = _words(block)
                at, index = known.find(hashes)
                held = np.unique(index * len(block) + spans.owner[at]) // len(block)
                word, texts = np.unique(held, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(texts)], names=found.names)

    counted = files.select(tb.quoted(text).cast("string")).mapInArrow(count, found)
    totals = {int(w): 0 for w in known.values}
    # At most one row per word of the templates.
    for row in counted.groupBy("word").agg(F.sum("texts").alias("texts")).collect():
        totals[int(known.values[row["word"]])] = row["texts"]
    return totals


def build_index(files: DataFrame, text: str = "text", templates: list[Template] = TEMPLATES) -> Index:
    """Index the templates' words with their positions; how rare a word is follows from all ``files``."""
    wordings = [_hashes(t.text) for t in templates]
    words = tb.HashSet.of(np.concatenate(wordings))
    held = word_frequencies(files, text, words.values)
    rarity = np.empty(len(words.values), np.int64)
    rarity[np.lexsort((words.values, [held[int(w)] for w in words.values]))] = np.arange(len(rarity))
    word = np.searchsorted(words.values, np.concatenate(wordings))
    order = np.argsort(word, kind="stable")
    template = np.repeat(np.arange(len(wordings)), [len(w) for w in wordings])[order]
    place = np.concatenate([np.arange(len(w)) for w in wordings])[order]
    keys = [[_hashes(k) for k in t.key_phrases] for t in templates]
    return Index(words, rarity, np.searchsorted(word[order], np.arange(len(rarity) + 1)), template, place, wordings, keys, [t.label for t in templates])


def _candidates(index: Index, hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Rows of (text, template, start): where a template would begin by several of the text's rarest licence words.

    Only templates of which a key phrase stands in the text are looked for."""
    templates, words = len(index.templates), len(index.rarity)
    named = [owner[_places(hashes, owner, key)] * templates + t for t, keys in enumerate(index.keys) for key in keys]
    named = np.unique(np.concatenate(named))
    at, word = index.words.find(hashes)
    at, word = (x[np.isin(owner[at], named // templates)] for x in (at, word))
    length = index.starts[word + 1] - index.starts[word]
    posting = tb.gathered(index.starts[word], length)
    at, rarity = np.repeat(at, length), np.repeat(index.rarity[word], length)
    asked = owner[at] * templates + index.template[posting]
    # For each text and template its distinct words, the rarest first.
    pairs = np.unique(asked * words + rarity)
    first = np.searchsorted(pairs, pairs // words * words)
    pairs = pairs[np.arange(len(pairs)) - first < RARE_WORDS]
    chosen = np.isin(asked, named) & np.isin(asked * words + rarity, pairs)
    rows = np.stack([asked, at - index.place[posting], rarity])[:, chosen]
    places, agreeing = np.unique(np.unique(rows, axis=1)[:2], axis=1, return_counts=True)
    places = places[:, agreeing >= AGREEING]
    return np.stack([places[0] // templates, places[0] % templates, places[1]], axis=1)


def _notices(index: Index, hashes: np.ndarray, spans: tb.Spans) -> list[tuple[int, str, float]]:
    """(text, label, share of the template in place) of every verified template."""
    found = []
    for owner, template, start in _candidates(index, hashes, spans.owner).tolist():
        wording = index.templates[template]
        first, last = np.searchsorted(spans.owner, [owner, owner + 1])
        low, high = max(start, first), min(start + len(wording), last)
        here, own = hashes[low:high], spans.owner[low:high]
        if any(len(_places(here, own, key)) for key in index.keys[template]):
            cover = float(np.mean(here == wording[low - start : high - start]) * len(here) / len(wording))
            if cover >= LEAST_COVER or len(here) == len(index.keys[template][0]):
                found.append((owner, index.labels[template], cover))
    return found


def scan(files: DataFrame, index: Index, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """One row per row of ``files``: ``row``, ``n_words``, the places of the naming phrases
    (``places``, ascending word positions), their labels, the labels of the verified
    templates, and ``score``: the best template's share found in place, 1 for a naming
    phrase, 0 without a licence. A null text counts as empty."""
    phrases = [(_hashes(phrase), label) for phrase, label in PHRASES.items()]

    def look(block: tb.Block) -> list:
        hashes, spans = _words(block)
        n_words = spans.per_text(block)
        first = np.cumsum(n_words) - n_words
        n = len(block)
        places, named, noticed, score = [[] for _ in range(n)], [set() for _ in range(n)], [set() for _ in range(n)], np.zeros(n)
        for phrase, label in phrases:
            for at in _places(hashes, spans.owner, phrase).tolist():
                owner = int(spans.owner[at])
                places[owner].append(at - int(first[owner]))
                named[owner].add(label)
                score[owner] = 1
        for owner, label, cover in _notices(index, hashes, spans):
            noticed[owner].add(label)
            score[owner] = max(score[owner], cover)
        strings = pa.list_(pa.string())
        return [
            n_words, pa.array([sorted(x) for x in places], pa.list_(pa.int64())),
            pa.array([sorted(x) for x in named], strings), pa.array([sorted(x) for x in noticed], strings), score,
        ]

    fields = [
        StructField("n_words", LongType()), StructField("places", ArrayType(LongType())),
        StructField("named", ArrayType(StringType())), StructField("noticed", ArrayType(StringType())),
        StructField("score", DoubleType()),
    ]
    return tb.map_texts(files, text, keep or files.columns, fields, look)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that every document names or carries a notice of, and where it names them."""
    documents = read(spark, tables_dir, "documents")
    found = scan(documents, build_index(documents), keep=["doc_id"])
    return found.select(
        "row.doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places").alias("first_word"), F.array_max("places").alias("last_word"),
        F.concat_ws(",", "named").alias("base_labels"),
        F.concat_ws(",", F.array_sort(F.array_union("named", "noticed"))).alias("labels"),
        "score",
    )
