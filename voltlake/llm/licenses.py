"""Finding licence notices in documents, line by line and across adjacent lines.

A logistic regression over word n-grams names the licence family of a paragraph or
says that there is none. It learns from parts of usual notices and, as unknown,
from paragraphs of the corpus and from wording that all licences share. How sure it
must be is set by paragraphs that it has not seen. A comparison with the family's
own notices then confirms the finding.

Notices that are wrapped are put together from adjacent lines first. Sentences that
only name a licence, such as a heading or an SPDX tag, are looked up in a list.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.sources.tables import read_input

# Workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Usual notices of each licence family.
NOTICES = {
    "agpl": ["licensed under the gnu affero general public license version 3"],
    "apache": [
        "licensed under the apache license version 2.0",
        "you may not use this file except in compliance with the license you may obtain a copy of the license at http www.apache.org licenses license-2.0",
    ],
    "bsd": [
        "released under the bsd 3-clause license",
        "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    ],
    "cc-by": [
        "licensed under cc by 4.0",
        "licensed under a creative commons attribution 4.0 international license",
    ],
    "cc-by-nc": [
        "licensed under cc by-nc 4.0",
        "licensed under a creative commons attribution-noncommercial 4.0 international license",
    ],
    "cc-by-sa": [
        "licensed under cc by-sa 4.0",
        "licensed under a creative commons attribution-sharealike 4.0 international license",
    ],
    "gpl": [
        "this work is licensed under the gnu general public license version 3",
        "you can redistribute it and/or modify it under the terms of the gnu general public license as published by the free software foundation",
    ],
    "lgpl": ["licensed under the gnu lesser general public license version 2.1"],
    "mit": [
        "released under the mit license",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
    ],
    "mpl": ["this source code form is subject to the terms of the mozilla public license v. 2.0"],
    "public-domain": [
        "this is free and unencumbered software released into the public domain",
        "dedicated to the public domain under cc0 1.0 universal",
    ],
}
#: Names that are notices when a sentence holds nothing else, without versions.
NAMES = {
    "agpl": ["agpl", "gnu agpl", "gnu affero general public", "affero general public"],
    "apache": ["apache", "apache software"],
    "bsd": ["bsd", "0bsd", "new bsd", "modified bsd", "simplified bsd", "revised bsd",
            *[f"{n} clause bsd" for n in (2, 3, 4)], *[f"bsd {n} clause" for n in (2, 3, 4)]],
    "cc-by": ["cc by", "creative commons attribution"],
    "cc-by-nc": [
        f"{name}{more}" for name, ends in (
            ("cc by nc", ("", " sa", " nd")), ("creative commons attribution noncommercial", ("", " sharealike", " noderivatives")),
        ) for more in ends
    ],
    "cc-by-sa": ["cc by sa", "creative commons attribution sharealike"],
    "gpl": ["gpl", "gnu gpl", "gnu general public"],
    "lgpl": ["lgpl", "gnu lgpl", "gnu lesser general public", "lesser general public"],
    "mit": ["mit", "mit mit", "expat"],
    "mpl": ["mpl", "mozilla public"],
    "public-domain": ["cc0", "unlicense", "public domain", "cc0 universal"],
}
FAMILY_OF = {name: family for family, own in NAMES.items() for name in own}
#: These mean a licence only next to the word.
AMBIGUOUS = {"apache", "apache software", "bsd", "expat", "mit", "mit mit", "mozilla public", "public domain"}
LICENSE_WORDS = {"license", "licence", "licensed", "licenced", "spdx-license-identifier"}
FILLERS = LICENSE_WORDS | {"the", "a", "under", "version", "international", "unported", "only", "or", "later", "any"}
#: A line without any of these names no licence.
HINT = re.compile(r"licen[sc]|gpl|mpl[ v-]?\d|\bcc[ -]?(?:by|0)|creative commons|clause")
VERSION = re.compile(r"(?:^|-|v)\d[\d.]*\+?$")
SENTENCE_END = re.compile(r"[.;|]\s|\s[-\u2013\u2014]\s")
SPDX = re.compile(r"spdx-license-identifier:?(.*)")
SPDX_END = re.compile(r"[()]|\s(?:and|or|with)\s")
UNKNOWN = "unknown"
#: The unknown class learns from paragraphs of at most about so many documents.
SAMPLE_DOCUMENTS = 2000
#: Share of unknown paragraphs that may pass the classifier.
FALSE_ALARMS = 0.001
#: Share of a notice's word triples that a paragraph must have.
MATCH = 0.5
WORD = re.compile(r"[a-z0-9](?:[a-z0-9.+/-]*[a-z0-9])?")


def tokens(paragraph: str) -> list[str]:
    return WORD.findall(paragraph.lower())


def grams(words: list[str], sizes: tuple[int, ...] = (1, 2, 3)) -> set[str]:
    return {" ".join(words[i:i + n]) for n in sizes for i in range(len(words) - n + 1)}


def named(line: str) -> list[str]:
    """Families that a lower-case line names in sentences, or in an SPDX expression,
    that hold nothing else."""
    tag = SPDX.search(line)
    sentences = [f"license {s}" for s in SPDX_END.split(tag[1])] if tag else SENTENCE_END.split(line)
    found = []
    for sentence in sentences:
        words = tokens(sentence)
        if len(words) > 12:
            continue
        kept = [VERSION.sub("", re.sub("-(?:only|or-later)$", "", w)) for w in words if w not in FILLERS]
        name = " ".join(w for w in kept if w).replace("-", " ")
        if (family := FAMILY_OF.get(name)) and (name not in AMBIGUOUS or not LICENSE_WORDS.isdisjoint(words)):
            found.append(family)
    return list(dict.fromkeys(found))


def likeness(words: list[str], notices: list[str]) -> float:
    """The largest share of a notice's word triples found in ``words``."""
    own = grams(words, (3,))
    return max(len(own & wanted) / len(wanted) for wanted in (grams(tokens(n), (3,)) for n in notices))


def _triples() -> dict[tuple[str, ...], list[tuple[int, int]]]:
    """For each word triple, the notices that have it and how many triples they have."""
    places: dict[tuple[str, ...], list[tuple[int, int]]] = {}
    for number, notice in enumerate(n for own in NOTICES.values() for n in own):
        own = grams(tokens(notice), (3,))
        for triple in own:
            places.setdefault(tuple(triple.split(" ")), []).append((number, len(own)))
    return places


TRIPLES = _triples()


def wrapped(lines: list[str]) -> list[tuple[int, int, list[str]]]:
    """First and last line and the words of each part of ``lines`` that runs over
    more than one and has enough of a notice's triples; the fullest parts first."""
    words = tokens("\n".join(lines))
    hits = [(i, t) for i, t in enumerate(zip(words, words[1:], words[2:])) if t in TRIPLES]
    if not hits:
        return []
    line_of = [i for i, line in enumerate(lines) for _ in tokens(line)]
    parts: list[tuple[float, int, int]] = []
    # Per notice: first and last place, the triples seen, how many there are.
    started: dict[int, tuple[int, int, set[tuple[str, ...]], int]] = {}

    def close(number: int) -> None:
        start, end, seen, size = started.pop(number)
        if len(seen) >= MATCH * size and line_of[start] < line_of[end + 2]:
            parts.append((-len(seen) / size, start, end + 3))

    for i, triple in hits:
        for number, size in TRIPLES[triple]:
            if number in started:
                _, end, seen, _ = started[number]
                # Too far apart for one notice, or the next copy of it.
                if i - end > size + 2 or (triple in seen and len(seen) >= MATCH * size):
                    close(number)
            start, _, seen, _ = started.get(number, (i, i, set(), size))
            started[number] = (start, i, seen | {triple}, size)
    for number in list(started):
        close(number)
    return [(line_of[start], line_of[end - 1], words[start:end]) for _, start, end in sorted(parts)]


class Model(NamedTuple):
    """Classes, weights per n-gram (one for each class), constants, and how sure
    a finding must be."""

    families: list[str]
    weights: dict[str, np.ndarray]
    constants: np.ndarray
    cutoff: float

    def chances(self, words: list[str]) -> np.ndarray:
        score = self.constants.copy()
        for g in grams(words):
            if (w := self.weights.get(g)) is not None:
                score += w
        score = np.exp(score - score.max())
        return score / score.sum()

    def find(self, words: list[str]) -> tuple[str, float, float] | None:
        """Family, its chance, and how much of its closest notice is there."""
        chances = self.chances(words)
        best = int(chances[1:].argmax()) + 1
        if chances[best] < self.cutoff:
            return None
        match = likeness(words, NOTICES[self.families[best]])
        return (self.families[best], float(chances[best]), match) if match >= MATCH else None


def _examples() -> Iterator[tuple[int, list[str]]]:
    """Notices with up to a third cut off at either end; as class 0, their words in
    reverse and what most families begin with."""
    for label, notices in enumerate(NOTICES.values(), 1):
        for notice in notices:
            words = tokens(notice)
            spare = len(words) // 3
            for start in range(spare + 1):
                # Short notices end with what tells them apart.
                yield label, words[start:]
                if len(words) > 15:
                    yield label, words[:len(words) - start]
            yield 0, words[::-1]
    for common in ("licensed under the", "released under the", "license", "version 2.0", "you may obtain a copy", "public", "4.0"):
        yield 0, tokens(common)


def fit(paragraphs: list[str], steps: int = 1500, rate: float = 0.5, penalty: float = 5e-5) -> Model:
    """A model that takes ``paragraphs`` as unknown, but for those that repeat a
    notice; half of them set the cutoff.

    Proximal gradient steps keep weights that aren't needed at zero.
    """
    families = [UNKNOWN, *NOTICES]
    notices = [n for own in NOTICES.values() for n in own]
    paragraphs = [p for p in paragraphs if likeness(tokens(p), notices) < MATCH]
    known = list(_examples())
    columns = {g: i for i, g in enumerate(sorted(set().union(*(grams(w) for label, w in known if label))))}
    rows: dict[tuple[int, tuple[int, ...]], float] = {}
    for weight, examples in ((1.0, known), (20.0 / max(1, len(paragraphs)), [(0, tokens(p)) for p in paragraphs[::2]])):
        for label, words in examples:
            at = tuple(sorted(columns[g] for g in grams(words) if g in columns))
            rows[label, at] = rows.get((label, at), 0.0) + weight
    x, y = np.zeros((len(rows), len(columns))), np.zeros((len(rows), len(families)))
    for i, (label, at) in enumerate(rows):
        x[i, list(at)], y[i, label] = 1.0, 1.0
    weight = np.array(list(rows.values()))[:, None]
    weight /= weight.sum()
    w, constants = np.zeros((len(columns), len(families))), np.zeros(len(families))
    for _ in range(steps):
        score = x @ w + constants
        chance = np.exp(score - score.max(axis=1, keepdims=True))
        wrong = weight * (chance / chance.sum(axis=1, keepdims=True) - y)
        w -= rate * (x.T @ wrong)
        w = np.sign(w) * np.maximum(0, np.abs(w) - rate * penalty)
        constants -= rate * wrong.sum(axis=0)
    model = Model(families, {g: w[i] for g, i in columns.items() if w[i].any()}, constants, 0.0)
    unseen = [1 - model.chances(tokens(p))[0] for p in paragraphs[1::2]] or [0.0]
    return model._replace(cutoff=max(0.4, float(np.quantile(unseen, 1 - FALSE_ALARMS))))


def sample_paragraphs(docs: DataFrame, text: str = "text", documents: int = SAMPLE_DOCUMENTS) -> list[str]:
    """One paragraph of each of about ``documents`` rows, drawn by a hash."""
    total = max(1, docs.count())
    draw = F.xxhash64(F.col(text), F.lit(3))
    lines = F.split(F.col(text), "\n")
    chosen = docs.where(F.pmod(draw, F.lit(1 << 30)) < int((1 << 30) * min(1.0, documents / total))).where(
        F.col(text).isNotNull()
    )
    return sorted(r[0] for r in chosen.select(F.get(lines, F.pmod(draw, F.size(lines)).cast("int"))).collect())


def find_licenses(docs: DataFrame, model: Model, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_paragraphs, found`` for every row of ``docs``: ``found`` lists
    ``paragraph`` (from 0), ``family``, ``chance`` and ``match`` of each notice.

    Paragraphs end at a line feed. Null and empty texts have one, empty, with no
    notice. A paragraph without any word that the model weighs is unknown. A notice
    that runs over adjacent paragraphs, none of them blank, is listed with its first.
    Where a licence is only named, ``chance`` and ``match`` are 1.
    """
    schema = "doc_id long, n_paragraphs long, found array<struct<paragraph:int,family:string,chance:double,match:double>>"
    found_type = pa.list_(pa.struct([
        ("paragraph", pa.int32()), ("family", pa.string()), ("chance", pa.float64()), ("match", pa.float64())
    ]))
    # No family reaches the cutoff without a word that speaks for one.
    telling = {g for g, w in model.weights.items() if " " not in g and w[1:].max() > 0}
    alone = 1 - model.chances([])[0] < model.cutoff

    def notices(lines: list[str]) -> list[tuple[int, str, float, float]]:
        hits, run = [], []
        for i, line in enumerate([*lines, ""]):
            low = line.lower()
            own = []
            if not (alone and telling.isdisjoint(low.split()) and telling.isdisjoint(WORD.findall(low))):
                own = [(i, *hit) for hit in [model.find(tokens(line))] if hit]
            if not own and HINT.search(low):
                own = [(i, family, 1.0, 1.0) for family in named(low)]
            hits += own
            if line.strip() and not own:
                run.append(line)
                continue
            if len(run) > 1:
                taken: set[int] = set()
                for first, last, words in wrapped(run):
                    if taken.isdisjoint(range(first, last + 1)) and (hit := model.find(words)) is not None:
                        taken.update(range(first, last + 1))
                        hits.append((i - len(run) + first, *hit))
            run = []
        return sorted(hits)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, results = [], []
            for body in batch.column("text").to_pylist():
                lines = (body or "").split("\n")
                counts.append(len(lines))
                results.append([dict(zip(("paragraph", "family", "chance", "match"), hit)) for hit in notices(lines)])
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "n_paragraphs": pa.array(counts, pa.int64()),
                "found": pa.array(results, found_type),
            })

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(scan, schema)


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the licence families whose notices it holds."""
    docs = read_input(spark, root, "documents").select("doc_id", "text")
    return find_licenses(docs, fit(sample_paragraphs(docs))).select(
        "doc_id", "n_paragraphs", F.array_sort(F.array_distinct("found.family")).alias("families"), "found"
    )
