"""Licence notices in documents: a passage classifier whose answers a template must confirm.

A multinomial logistic regression on sparse hashed words and word pairs tells a
passage's licence family or that it is none. It is trained on the notices
below, cut and mixed with ordinary paragraphs, and its confidence is calibrated
on examples kept from training. A predicted family only counts if the passage
also holds most of one of the family's notices. Passages are windows of words in
a paragraph, so a notice may be wrapped over lines or stand amid other text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankcast.llm import text_arrays as ta

BUCKETS = 1 << 11
NONE = "none"
PARAGRAPH_SAMPLE = 1000
CONFIRMED = 0.7
#: Words of a window for each word of the template, as comment signs and added words take room.
ROOM = 1.25

#: Common short notices of each licence family.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:", "Released under the BSD License.", "Use of this source code is governed by a BSD-style license."],
    "CC-BY": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-NC": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC-BY-SA": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "GPL": ["This work is licensed under the GNU General Public License, version 3.", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"],
    "LGPL": ["This library is licensed under the GNU Lesser General Public License, version 3."],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License.", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "proprietary": ["All rights reserved."],
    "public domain": ["This work is dedicated to the public domain.", "This is free and unencumbered software released into the public domain."],
}
FAMILIES = [NONE, *NOTICES]


def grams(paragraphs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each paragraph's words and word pairs, and how many each has."""
    data, at = ta.utf8(paragraphs)
    plain = ta.ASCII_LOWER[data]
    plain = np.where(np.isin(plain, np.frombuffer(b".,;:()\"'", np.uint8)), np.uint8(0x20), plain)
    words, counts = ta.word_hashes(plain, at)
    pairs = ta.mix(words * ta.GOLDEN + np.concatenate([words[1:], words[:1]]))
    last = (np.cumsum(counts) - 1)[counts > 0]
    pairs[last] = words[last]
    return np.stack([words, pairs], axis=1).reshape(-1), 2 * counts


def gram_sets(paragraphs: list[str]) -> list[set[int]]:
    hashes, counts = grams(pa.array(paragraphs, pa.string()))
    return [set(part.tolist()) for part in np.split(hashes, np.cumsum(counts)[:-1])]


@dataclass(frozen=True)
class LicenceModel:
    """Weights for each bucket and family, and the temperature that calibrates confidence."""

    weights: np.ndarray
    bias: np.ndarray
    temperature: float

    @staticmethod
    def features(paragraphs: list[set[int]]) -> np.ndarray:
        out = np.zeros((len(paragraphs), BUCKETS), np.float32)
        for row, own in zip(out, paragraphs, strict=True):
            row[np.fromiter((g % BUCKETS for g in own), np.int64, len(own))] = 1
        return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1)

    @staticmethod
    def fit(ordinary: list[str], steps: int = 80, seed: int = 0) -> LicenceModel:
        """Train on notices with words left out or put around them; ``ordinary`` paragraphs are the class of none."""
        random = np.random.default_rng(seed)
        filler = np.array([w for p in ordinary for w in p.split()] or ["text"])
        examples = [(p, 0) for p in ordinary]
        for label, notices in enumerate(NOTICES.values(), 1):
            for i in range(60):
                words = notices[i % len(notices)].split()
                kept = [w for w in words if len(words) < 5 or random.random() > 0.1]
                around = random.choice(filler, random.integers(0, 6)).tolist() if i >= len(notices) else []
                examples.append((" ".join([*around, *kept]), label))
                examples.append((" ".join([*random.choice(words, max(1, len(words) // 4)).tolist(), *random.choice(filler, 8).tolist()]), 0))
        x = LicenceModel.features(gram_sets([p for p, _ in examples]))
        y = np.eye(len(FAMILIES), dtype=np.float32)[[label for _, label in examples]]
        held = random.random(len(x)) < 0.2
        w, b = np.zeros((BUCKETS, len(FAMILIES)), np.float32), np.zeros(len(FAMILIES), np.float32)
        weight = (1 / np.maximum(y[~held].sum(axis=0), 1))[y[~held].argmax(axis=1)][:, None]
        weight /= weight.mean()
        for _ in range(steps):
            gap = weight * (y[~held] - softmax(x[~held] @ w + b)) / (~held).sum()
            w, b = w + 20 * (x[~held].T @ gap - 1e-5 * w), b + 2 * gap.sum(axis=0)
        scores = x[held] @ w + b
        options = np.geomspace(0.2, 5, 30)
        loss = [-np.log(np.maximum((softmax(scores / t) * y[held]).sum(axis=1), 1e-12)).mean() for t in options]
        return LicenceModel(w, b, float(options[int(np.argmin(loss))]))

    def predict(self, paragraphs: list[set[int]]) -> tuple[np.ndarray, np.ndarray]:
        chances = softmax((self.features(paragraphs) @ self.weights + self.bias) / self.temperature)
        return chances.argmax(axis=1), chances.max(axis=1)


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(docs: DataFrame, sample: int = PARAGRAPH_SAMPLE) -> LicenceModel:
    """Fit with up to ``sample`` of the corpus' paragraphs that resemble no notice."""
    first = docs.where("text is not null").select(F.explode(F.split(F.col("text").cast("string"), "\n")).alias("p")).limit(sample)
    known = set().union(*gram_sets([n for notices in NOTICES.values() for n in notices]))
    paragraphs = sorted({r.p for r in first.collect()})
    return LicenceModel.fit([p for p, own in zip(paragraphs, gram_sets(paragraphs), strict=True) if len(own & known) < 2]) if paragraphs else LicenceModel.fit([])


def notice_windows(place: np.ndarray, gram: np.ndarray, paragraph: np.ndarray, templates: list[tuple[np.ndarray, int]]) -> list[tuple[int, int]]:
    """First and last word of passages that hold most of a template; of overlapping ones the fullest, then shortest.

    Known grams come in text order with their word's ``place`` and its
    ``paragraph``. A template is a flag for each known gram and a number of words.
    """
    found = []
    for member, words in templates:
        size, reach = int(member.sum()), int(ROOM * words) + 1
        need = int(np.ceil(CONFIRMED * size - 1e-9))
        own = np.flatnonzero(member[gram])
        if len(own) < need:
            continue
        at, what, where = place[own], gram[own], paragraph[own]
        begin = np.flatnonzero((at[need - 1 :] - at[: len(at) - need + 1] < reach) & (where[need - 1 :] == where[: len(at) - need + 1]))
        ends = np.minimum(np.searchsorted(at, at[begin] + reach), np.searchsorted(where, where[begin], side="right"))
        for a, b in zip(begin.tolist(), ends.tolist(), strict=True):
            first = {g: p for g, p in zip(what[a:b][::-1].tolist(), at[a:b][::-1].tolist(), strict=True)}
            if len(first) >= need:
                stop = max(first.values())
                found.append((-len(first) / size, stop - int(at[a]), int(at[a]), stop))
    taken: set[int] = set()
    out = []
    for _, _, start, stop in sorted(found):
        if taken.isdisjoint(range(start, stop + 1)):
            taken.update(range(start, stop + 1))
            out.append((start, stop))
    return out


def find_licences(docs: DataFrame, model: LicenceModel) -> DataFrame:
    """Licence families that each document names.

    Returns one row per input row: ``doc_id``, ``licences`` (families in
    alphabetical order), ``n_notices`` (confirmed passages), ``n_unknown``
    (lines outside them that the classifier takes for a notice, but no template
    confirms) and ``confidence`` (the surest confirmed one's calibrated
    probability, null without any). A null text has none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates = [gram_sets(notices) for notices in NOTICES.values()]
        known = np.sort(np.array(list(set().union(*(t for own in templates for t in own))), np.uint64))
        flags = [(np.isin(known, np.array(list(t), np.uint64)), len(n.split())) for own, notices in zip(templates, NOTICES.values(), strict=True) for t, n in zip(own, notices, strict=True)]
        for part in ta.slices(batches):
            lines = pc.split_pattern(pc.fill_null(part.column("text"), ""), "\n")
            doc = np.repeat(np.arange(part.num_rows), np.diff(lines.offsets.to_numpy()))
            flat = lines.flatten()
            hashes, counts = grams(flat)
            hits = np.isin(hashes, known)
            total = np.diff(np.concatenate([[0], np.cumsum(hits)])[np.concatenate([[0], np.cumsum(counts)])])
            line = np.repeat(np.arange(len(counts)), counts // 2)
            paragraph = np.cumsum((counts == 0) | np.diff(doc, prepend=-1).astype(bool))[line]
            wrapped = np.flatnonzero((line[1:] != line[:-1]) & (paragraph[1:] == paragraph[:-1]))
            hashes[2 * wrapped + 1] = ta.mix(hashes[2 * wrapped] * ta.GOLDEN + hashes[2 * wrapped + 2])
            hits[2 * wrapped + 1] = np.isin(hashes[2 * wrapped + 1], known)
            at = np.flatnonzero(hits)
            windows = notice_windows(at // 2, np.searchsorted(known, hashes[at]), paragraph[at // 2], flags)
            licences: list[set[str]] = [set() for _ in range(part.num_rows)]
            notices, unknown = np.zeros(part.num_rows, np.int64), np.zeros(part.num_rows, np.int64)
            sure = np.zeros(part.num_rows)
            if windows:
                own = [set(hashes[2 * start : 2 * stop + 2].tolist()) for start, stop in windows]
                for (start, stop), grams_here, label, chance in zip(windows, own, *shared.value.predict(own), strict=True):
                    if label and max(len(t & grams_here) / len(t) for t in templates[label - 1]) >= CONFIRMED:
                        i = doc[line[start]]
                        licences[i].add(FAMILIES[label])
                        notices[i] += 1
                        sure[i] = max(sure[i], chance)
                        total[line[start] : line[stop] + 1] = 0
            rows = np.flatnonzero(total >= 4)  # a notice's words alone
            if len(rows):
                labels, _ = shared.value.predict(gram_sets(flat.take(pa.array(rows)).to_pylist()))
                np.add.at(unknown, doc[rows[labels > 0]], 1)
            confidence = pa.array(sure, mask=notices == 0)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array([sorted(x) for x in licences], pa.list_(pa.string())), pa.array(notices), pa.array(unknown), confidence], ["doc_id", "licences", "n_notices", "n_unknown", "confidence"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(find, "doc_id long, licences array<string>, n_notices long, n_unknown long, confidence double")
