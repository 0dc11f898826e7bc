"""Find licence texts by their rarest words, and verify them by mandatory phrases."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# phrase: label; every place counts
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
# label: (characteristic passage, phrases without which a match doesn't count)
TEMPLATES = {
    "apache-2.0": ("licensed under the apache license version 2 0 you may not use this file except in compliance "
                   "with the license", ("apache license",)),
    "bsd": ("redistribution and use in source and binary forms with or without modification are permitted "
            "provided that the following conditions are met", ("redistribution and use",)),
    "cc-by": ("this work is licensed under a creative commons attribution 4 0 international license",
              ("creative commons attribution",)),
    "gpl": ("this program is free software you can redistribute it and or modify it under the terms of the gnu "
            "general public license as published by the free software foundation", ("general public license",)),
    "mit": ("permission is hereby granted free of charge to any person obtaining a copy of this software and "
            "associated documentation files", ("permission is hereby granted",)),
    "mpl-2.0": ("this source code form is subject to the terms of the mozilla public license v 2 0",
                ("mozilla public license",)),
}
AGREEING = 0.5  # share of a template's words that must stand at the same relative position
SEPARATORS = bytes(i if i >= 128 or chr(i) in "0123456789abcdefghijklmnopqrstuvwxyz" else 32 for i in range(256))
VOCABULARY = frozenset(w.encode() for passage, _ in TEMPLATES.values() for w in passage.split())


def words_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, with A-Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").lower().translate(SEPARATORS).split()


def places(words: list[bytes], phrase: str) -> list[int]:
    """Positions at which the phrase's words stand one after another."""
    wanted = phrase.encode().split()
    found, at = [], -1
    try:
        while True:
            at = words.index(wanted[0], at + 1)
            if words[at:at + len(wanted)] == wanted:
                found.append(at)
    except ValueError:
        return found


class LicenceIndex:
    """Postings (template, position) of each template's rarest words.

    They cover so many positions that two of them at least are in place wherever a share of ``AGREEING`` is.
    """

    def __init__(self, idf: dict[bytes, float]):
        self.templates = {label: passage.encode().split() for label, (passage, _) in TEMPLATES.items()}
        self.postings: dict[bytes, list[tuple[str, int]]] = defaultdict(list)
        for label, passage in self.templates.items():
            ranked = sorted(enumerate(passage), key=lambda x: (-idf.get(x[1], 0.0), x))
            for i, word in ranked[:math.floor(len(passage) * (1 - AGREEING)) + 2]:
                self.postings[word].append((label, i))

    def match(self, words: list[bytes]) -> dict[str, float]:
        """Share of each verified template that the text holds in place."""
        votes = Counter()
        for at, word in enumerate(words):
            if word in self.postings:
                votes.update((label, at - i) for label, i in self.postings[word])
        best: dict[str, float] = {}
        for (label, start), agreeing in votes.items():
            if agreeing < 2:
                continue
            passage = self.templates[label]
            same = sum(0 <= start + i < len(words) and words[start + i] == w for i, w in enumerate(passage))
            best[label] = max(best.get(label, 0.0), same / len(passage))
        return {label: share for label, share in best.items()
                if share >= AGREEING and all(places(words, p) for p in TEMPLATES[label][1])}


def word_weights(documents: DataFrame) -> dict[bytes, float]:
    """Inverse document frequency of every licence word, counted over all documents."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, total = Counter(), 0
        for rows in batches:
            total += len(rows)
            for text in rows["text"]:
                seen.update(VOCABULARY.intersection(words_of(text)))
        yield pd.DataFrame({"word": [b"", *seen], "n": [total, *seen.values()]})

    rows = documents.select("text").mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counts = {bytes(r.word): r.n for r in rows.collect()}  # at most the licence vocabulary
    total = counts.pop(b"", 0)
    return {w: math.log((1 + total) / (1 + counts.get(w, 0))) for w in VOCABULARY}


def licence_scan(documents: DataFrame) -> DataFrame:
    """Licence phrases and templates of every document.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of the fixed phrases), ``first_word`` and
    ``last_word`` (their first and last start; NULL if there is none), ``base_labels``, ``labels``
    (with the templates' labels) and ``score`` (1 for a phrase, else the best template's share
    of words in place). NULL and empty texts have no words; other columns are ignored.
    """
    index = LicenceIndex(word_weights(documents))

    @F.pandas_udf("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
                  "score double")
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = words_of(text)
            at = {label: places(words, phrase) for phrase, label in PHRASES.items()}
            starts = [x for found in at.values() for x in found]
            base, more = {label for label, found in at.items() if found}, index.match(words)
            rows.append((len(words), len(starts), min(starts, default=None), max(starts, default=None),
                         ",".join(sorted(base)), ",".join(sorted(base | more.keys())),
                         1.0 if base else max(more.values(), default=0.0)))
        frame = pd.DataFrame(rows, columns=["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])
        return frame.astype({"first_word": "Int64", "last_word": "Int64"})

    return documents.select("doc_id", scan("text").alias("found")).select("doc_id", "found.*")


def licence_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence phrases and labels of every document."""
    return licence_scan(spark.read.parquet(f"{sf_dir}/documents.parquet"))
