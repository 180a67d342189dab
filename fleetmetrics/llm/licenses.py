"""Licence names and licence notices in documents.

Names are phrases found word by word. Notices are found as an exact set-similarity join
between templates and blocks of text: a block matches when it holds at least ``CONTAINED``
of a template's distinct words. Words are ordered by how many documents use them. A block
that misses all of a template's rarest words, as many as may be missing and one more, cannot
match, so only blocks around those rare words are looked at; blocks that are too short, or
whose first shared word stands too late in the order, are left out before counting.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmetrics.llm import words

#: Licence names as they stand in texts, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Openings of common licence notices, and their labels.
TEMPLATES = {
    "apache-notice": "Licensed under the Apache License, Version 2.0 (the License); you may not use this file "
    "except in compliance with the License. You may obtain a copy of the License at",
    "bsd-notice": "Redistribution and use in source and binary forms, with or without modification, are permitted "
    "provided that the following conditions are met",
    "cc-notice": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "gpl-notice": "This program is free software: you can redistribute it and/or modify it under the terms of the "
    "GNU General Public License as published by the Free Software Foundation",
    "mit-notice": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
    "and associated documentation files, to deal in the software without restriction",
    "mpl-notice": "This Source Code Form is subject to the terms of the Mozilla Public License",
}

CONTAINED = 0.8


def _words(text: str) -> list[str]:
    return words.split(words.translate(words.texts(pa.array([text])), words.LOWER_ALPHANUMERIC))[1].to_pylist()


def document_frequencies(docs: DataFrame, vocabulary: list[str]) -> dict[str, int]:
    """How many documents use each word of a fixed vocabulary."""
    known = pa.array(vocabulary, pa.large_string())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary) + 1, np.int64)
        for batch in words.slices(batches, "text"):
            starts, flat = words.split(words.translate(words.texts(batch.column("text")), words.LOWER_ALPHANUMERIC))
            ids = pc.fill_null(pc.index_in(flat, value_set=known), len(vocabulary)).to_numpy().astype(np.int64)
            text_of = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
            known_only = ids < len(vocabulary)
            used = np.unique(text_of[known_only] * len(vocabulary) + ids[known_only]) % len(vocabulary)
            total[:-1] += np.bincount(used, minlength=len(vocabulary))
        yield pa.RecordBatch.from_arrays([known.cast(pa.string()), pa.array(total[:-1])], ["word", "documents"])

    counted = docs.select("text").mapInArrow(count, "word string, documents long")
    return {r.word: r.documents for r in counted.groupBy("word").agg(F.sum("documents").alias("documents")).collect()}


class Scanner:
    def __init__(self, templates: dict[str, str], frequencies: dict[str, int], contained: float = CONTAINED):
        names = [(_words(phrase), label) for phrase, label in PHRASES.items()]
        wanted = {label: _words(text) for label, text in templates.items()}
        vocabulary = {w for phrase, _ in names for w in phrase} | {w for t in wanted.values() for w in t}
        order = sorted(vocabulary, key=lambda w: (frequencies.get(w, 0), w))
        rank = {w: k for k, w in enumerate(order)}
        self.order = pa.array(order, pa.large_string())
        self.phrases = [([rank[w] for w in phrase], label) for phrase, label in names]
        self.templates = []
        for label, text in wanted.items():
            ranks = sorted({rank[w] for w in text})
            needed = int(np.ceil(contained * len(ranks) - 1e-9))
            self.templates.append((label, len(text), np.array(ranks), needed))

    def scan(self, column: pa.LargeStringArray) -> dict[str, list]:
        starts, flat = words.split(words.translate(column, words.LOWER_ALPHANUMERIC))
        n = len(column)
        ranks = pc.fill_null(pc.index_in(flat, value_set=self.order), -1).to_numpy()
        places = np.flatnonzero(ranks >= 0)
        known = ranks[places]
        base, first, last = np.zeros(n, np.int64), np.full(n, -1), np.full(n, -1)
        base_labels, labels, scores = [set() for _ in range(n)], [set() for _ in range(n)], np.zeros(n)
        hits = []
        for phrase, label in self.phrases:
            at = places[known == phrase[0]]
            at = at[at + len(phrase) <= len(ranks)]
            for k, word in enumerate(phrase):
                at = at[ranks[at + k] == word]
            text = np.searchsorted(starts, at, side="right") - 1
            inside = at + len(phrase) <= starts[text + 1]
            hits += [(t, a - starts[t], label) for t, a in zip(text[inside].tolist(), at[inside].tolist(), strict=True)]
        for text, at, label in hits:
            base[text] += 1
            first[text] = at if first[text] < 0 else min(first[text], at)
            last[text] = max(last[text], at)
            base_labels[text].add(label)
            scores[text] = 1.0
        for label, length, template, needed in self.templates:
            rare = template[: len(template) - needed + 1]
            at = places[np.isin(known, rare)]
            text = np.searchsorted(starts, at, side="right") - 1
            # Blocks of twice the template's length start every length words, so each place is in two.
            block = (at - starts[text]) // length
            candidates = np.unique(np.stack([np.repeat(text, 2), np.stack([block, np.maximum(block - 1, 0)], 1).ravel()], 1), axis=0)
            for t, b in candidates.tolist():
                start = starts[t] + b * length
                held = np.unique(ranks[start : min(start + 2 * length, starts[t + 1])])
                if len(held) < needed:
                    continue
                shared = np.searchsorted(template, held[np.isin(held, template)])
                if len(shared) and len(template) - shared[0] >= needed and len(shared) >= needed:
                    labels[t].add(label)
                    scores[t] = max(scores[t], len(shared) / len(template))
        return {
            "n_words": np.diff(starts), "n_base": base,
            "first_word": pa.array(first, mask=first < 0), "last_word": pa.array(last, mask=last < 0),
            "base_labels": [",".join(sorted(x)) for x in base_labels],
            "labels": [",".join(sorted(x | y)) for x, y in zip(base_labels, labels, strict=True)], "score": scores,
        }


def find_licenses(docs: DataFrame, templates: dict[str, str] = TEMPLATES, contained: float = CONTAINED) -> DataFrame:
    """One row per document with its licence names and notices.

    ``n_base`` places hold a name; ``first_word`` and ``last_word`` number the first and
    last of them in words, null if there are none. ``labels`` has those of names and of
    notices, ``score`` is 1 with a name, else the largest contained share of a notice, else
    0. A null text is empty and has no words; other columns are ignored.
    """
    vocabulary = sorted({w for text in templates.values() for w in _words(text)})
    scanner = Scanner(templates, document_frequencies(docs, vocabulary), contained)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches, "text"):
            found = scanner.scan(words.texts(batch.column("text")))
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), **{k: v if isinstance(v, pa.Array) else pa.array(v) for k, v in found.items()}})

    return docs.select("doc_id", "text").mapInArrow(
        scan,
        "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double",
    )


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence names and notices in every stored document."""
    return find_licenses(spark.read.parquet(f"{root}/documents.parquet"))
