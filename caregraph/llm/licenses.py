"""Find licences in texts with a positional index of rare words.

Each licence template is indexed under its rarest words, with their places in it; how rare a word
is, is counted over all texts. A text looks up its words in the index, and each hit says where the
template would start. Starts on which enough of the rare words agree are verified: the
template's key phrases must stand there word for word.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregraph.llm.text_tables import alnum_words, map_texts


class Template(NamedTuple):
    """Text of a licence notice, and the phrases in it that a match must have."""

    label: str
    text: str
    keys: tuple[str, ...]


#: Names of licences: any place where the words stand together counts.
NAMES = tuple(Template(label, phrase, (phrase,)) for label, phrase in (
    ("gpl", "gnu general public license"), ("apache", "apache license"), ("cc-by", "cc by"), ("mit", "mit license")))

#: Versions named in a short statement, and the standard notices of common licences.
NOTICES = tuple(Template(label, text, keys or (text,)) for label, text, *keys in (
    ("apache-2.0", "apache license version 2 0"),
    ("gpl-2", "gnu general public license version 2"),
    ("gpl-3", "gnu general public license version 3"),
    ("cc-by-nc", "cc by nc"),
    ("cc-by-nd", "cc by nd"),
    ("cc-by-sa", "cc by sa"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
            "documentation files the software to deal in the software without restriction", "permission is hereby granted free of charge"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the "
            "following conditions are met", "redistribution and use in source and binary forms"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    ("lgpl", "gnu lesser general public license"),
    ("agpl", "gnu affero general public license"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
     "permission to use copy modify"),
))


class Match(NamedTuple):
    """A template found: where its first word would stand, and the share of its rare words in place."""

    template: int
    start: int
    score: float


class RareWordIndex:
    """Templates under their ``rare`` rarest words, with the word's place in the template."""

    def __init__(self, templates: Sequence[Template], idf: dict[bytes, float], rare: int = 6):
        self.templates = templates
        self.keys: list[list[tuple[int, list[bytes]]]] = []
        self.size: list[int] = []
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        for t, template in enumerate(templates):
            words = alnum_words(template.text.encode())
            keys = [alnum_words(k.encode()) for k in template.keys]
            self.keys.append([(next(i for i in range(len(words)) if words[i:i + len(k)] == k), k) for k in keys])
            chosen = sorted(range(len(words)), key=lambda i: (-idf.get(words[i], math.inf), words[i], i))[:rare]
            self.size.append(len(chosen))
            for i in chosen:
                self.postings[words[i]].append((t, i))

    def matches(self, words: list[bytes], agree: float = 0.5) -> Iterator[Match]:
        """Verified matches by template and start; ``agree`` is the least share of rare words in place."""
        votes = Counter((t, at - i) for at, w in enumerate(words) if w in self.postings for t, i in self.postings[w])
        for (t, start), n in sorted(votes.items()):
            if n >= agree * self.size[t] and all(start + i >= 0 and words[start + i:start + i + len(k)] == k for i, k in self.keys[t]):
                yield Match(t, start, n / self.size[t])


def rare_word_scores(docs: DataFrame, templates: Sequence[Template]) -> dict[bytes, float]:
    """Inverse document frequency of each template word over all of ``docs``; one number a word."""
    vocabulary = frozenset(w for t in templates for w in alnum_words(t.text.encode()))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = Counter(), 0
        for batch in batches:
            for text in batch.column(0).cast(pa.binary()).to_pylist():
                held.update(vocabulary.intersection(alnum_words(text or b"")))
            rows += batch.num_rows
        yield pa.RecordBatch.from_arrays([pa.array([b"", *held], pa.binary()), pa.array([rows, *held.values()], pa.int64())],
                                         names=["word", "held"])

    sums = docs.select("text").mapInArrow(counted, "word binary, held long").groupBy("word").agg(F.sum("held").alias("held")).collect()
    held = {bytes(r.word): r.held for r in sums}
    return {w: math.log((1 + held.get(b"", 0)) / (1 + held.get(w, 0))) for w in vocabulary}


def find_licenses(docs: DataFrame, names: Sequence[Template] = NAMES, notices: Sequence[Template] = NOTICES) -> DataFrame:
    """Licences named or quoted in each row of ``docs (doc_id, text)``.

    Per row: ``doc_id``, ``n_words``, ``places`` (first words of all places of ``names``, from 0),
    ``name_labels`` and ``labels`` (sorted; the second with those of ``notices``), and ``score``, the best
    share of a template's rare words in place (0 without a match). Null texts have no words.
    """
    templates = [*names, *notices]
    index = docs.sparkSession.sparkContext.broadcast(RareWordIndex(templates, rare_word_scores(docs, templates)))

    def scanned(texts: list[bytes]) -> dict:
        columns: dict[str, list] = {k: [] for k in ("n_words", "places", "name_labels", "labels", "score")}
        for text in texts:
            words = alnum_words(text)
            found = list(index.value.matches(words))
            named = [m for m in found if m.template < len(names)]
            columns["n_words"].append(len(words))
            columns["places"].append(sorted(m.start for m in named))
            for column, some in (("name_labels", named), ("labels", found)):
                columns[column].append(sorted({templates[m.template].label for m in some}))
            columns["score"].append(max((m.score for m in found), default=0.0))
        types = {"n_words": pa.int64(), "places": pa.list_(pa.int64()), "name_labels": pa.list_(pa.string()),
                 "labels": pa.list_(pa.string()), "score": pa.float64()}
        return {k: pa.array(v, types[k]) for k, v in columns.items()}

    return map_texts(docs, scanned, "n_words long, places array<long>, name_labels array<string>, labels array<string>, score double")
