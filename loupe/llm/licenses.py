"""Licence notices in documents.

Every line goes through a multinomial logistic regression over hashed
single words and word pairs.  It is trained here on known notices, some shortened or
set among other words, and on a bounded sample of the corpus's own paragraphs as the
class without a licence.  Probabilities are calibrated on examples kept from training.
A predicted family counts only if the line also holds most word pairs of one of
the family's notices; licence language that fits no family is ``unknown``.

Notices are often wrapped.  From a line that looks like one, a notice extends over the
neighbouring lines, up to a blank one, for as long as they add word pairs of it.

Odd rows: a null text counts as an empty one and has no notice.  Every row gives one
row, whether its id is null, repeated or neither.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loupe.llm.text_arrays import IN_WORD, hash_spans, runs, text_blocks
from loupe.session import read_table

#: Common short notices and opening words of licences, by SPDX-like family.
NOTICES = {
    "MIT": ["Released under the MIT License.", "Licensed under the MIT license.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", "Released under the Apache 2.0 license.",
                   "you may not use this file except in compliance with the License"],
    "GPL": ["This work is licensed under the GNU General Public License, version 3.", "Released under the GNU GPL version 2 or later.",
            "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"],
    "LGPL": ["Licensed under the GNU Lesser General Public License, version 2.1.", "Released under the LGPL.",
             "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"],
    "AGPL": ["Licensed under the GNU Affero General Public License, version 3.", "Released under the AGPL.",
             "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation"],
    "BSD": ["Released under the BSD 3-Clause License.", "Licensed under the BSD license.",
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "Licensed under the Mozilla Public License 2.0."],
    "CC0": ["This work is dedicated to the public domain under CC0 1.0.", "Released into the public domain."],
    "CC-BY": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-NC": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC-BY-ND": ["Licensed under CC BY-ND 4.0.", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."],
    "proprietary": ["All rights reserved.", "Copyright. All rights reserved. No part of this publication may be reproduced without permission."],
    "unknown": ["This work is licensed under the terms of a custom license.", "See the license file for the terms of use.",
                "Use of this software is governed by its own license agreement.", "Released under a permissive license."],
}
NONE = len(NOTICES)
FAMILIES = list(NOTICES)

FEATURE_BITS = 14
SAMPLED_DOCUMENTS = 1_000
MOST_PARAGRAPHS = 3_000
VARIANTS = 40
#: Share of a notice's word pairs that a paragraph must hold to confirm its family.
CONFIRMING_SHARE = 0.6
#: A wrapped notice reaches at most so many lines up and down; the longest known one has fewer words.
MOST_LINES = 30


@dataclass
class LicenseModel:
    weights: np.ndarray  # features x classes; the last class is no licence
    bias: np.ndarray
    temperature: float


def _paragraphs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Word and word-pair hashes (two columns, pairs end a paragraph with 0), each paragraph's first word, text, start and end."""
    starts, ends, _ = runs(IN_WORD[data], offsets)
    opens, closes, _ = runs(data != 0x0A, offsets)
    words = hash_spans(data, starts, ends)
    owner = np.searchsorted(opens, starts, side="right") - 1
    first = np.flatnonzero(np.diff(owner, prepend=-1))
    pairs = np.zeros(len(words), dtype=np.uint64)
    pairs[:-1] = words[:-1] * np.uint64(3) + words[1:]
    pairs[np.append(first[1:], len(words))[:len(first)] - 1] = 0
    held = owner[first]
    return np.stack([words, pairs]), first, np.searchsorted(offsets, opens[held], side="right") - 1, opens[held], closes[held]


def _logits(model: LicenseModel, features: np.ndarray, first: np.ndarray) -> np.ndarray:
    if not len(first):
        return np.empty((0, NONE + 1))
    places = features >> np.uint64(64 - FEATURE_BITS)
    return np.add.reduceat(model.weights[places[0]] + model.weights[places[1]], first) + model.bias


def _probabilities(logits: np.ndarray) -> np.ndarray:
    raised = np.exp(logits - logits.max(axis=1, keepdims=True))
    return raised / raised.sum(axis=1, keepdims=True)


def train(paragraphs: list[str], seed: int = 7, steps: int = 80) -> LicenseModel:
    """Fit the classifier to variants of the known notices against ``paragraphs``, taken to hold no licence."""
    rng = np.random.default_rng(seed)
    plain = [text for text in paragraphs if max(_similarities(text)) < CONFIRMING_SHARE]
    filler = " ".join(plain[:500]).split() or ["text"]
    texts, classes = list(plain), [NONE] * len(plain)
    for family, notices in enumerate(NOTICES.values()):
        for notice in notices:
            words = notice.split()
            for variant in range(VARIANTS):
                kept = [word for word in words if variant == 0 or len(words) < 4 or rng.random() > 0.1]
                around = rng.integers(0, 12, 2) if variant % 2 else (0, 0)
                texts.append(" ".join([*rng.choice(filler, around[0]), *kept, *rng.choice(filler, around[1])]))
                classes.append(family)
    order = rng.permutation(len(texts))
    column = pa.array([texts[at].replace("\n", " ") for at in order], pa.large_string())
    features, first, owner = [np.concatenate(parts, axis=-1) for parts in zip(*(
        (found[0], found[1], found[2]) for found in [_paragraphs(data, offsets) for _, _, data, offsets in text_blocks(column, 1 << 40)]), strict=True)]
    labels = np.array(classes)[order][owner]
    kept = np.arange(len(labels)) % 5 > 0
    wanted = np.eye(NONE + 1)[labels]
    scale = (kept / np.bincount(labels, minlength=NONE + 1)[labels] ** 0.5)[:, None]
    places = (features >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
    sizes = np.diff(first, append=features.shape[1])
    model = LicenseModel(np.zeros((1 << FEATURE_BITS, NONE + 1), dtype=np.float32), np.zeros(NONE + 1, dtype=np.float32), 1.0)
    squares = np.full(model.weights.shape, 1e-4)
    for _ in range(steps):
        slope = (_probabilities(_logits(model, features, first)) - wanted) * scale / scale.sum() * (NONE + 1)
        by_word = np.repeat(slope, sizes, axis=0)
        change = np.stack([np.bincount(places.ravel(), np.tile(by_word[:, kind], 2), len(model.weights)) for kind in range(NONE + 1)], axis=1)
        squares += change ** 2
        model.weights -= (0.5 * change / np.sqrt(squares)).astype(np.float32)
        model.bias -= (0.5 * slope.sum(axis=0)).astype(np.float32)
    logits = _logits(model, features, first)[~kept]
    choices = np.geomspace(0.5, 20, 40)
    losses = [-np.log(_probabilities(logits / choice)[np.arange(len(logits)), labels[~kept]] + 1e-12).mean() for choice in choices]
    model.temperature = float(choices[int(np.argmin(losses))])
    return model


def _pairs(text: str) -> set[tuple[str, str]]:
    words = "".join(char.lower() if char.isalnum() else " " for char in text).split()
    return set(zip(words, words[1:], strict=False))


_NOTICE_PAIRS = [[_pairs(notice) for notice in notices] for notices in NOTICES.values()]


def _similarities(text: str) -> list[float]:
    """For each family, the largest share of a notice's word pairs that the text holds."""
    held = _pairs(text)
    return [max(len(wanted & held) / len(wanted) for wanted in notices) for notices in _NOTICE_PAIRS]


def _extent(lines: list[str], at: int) -> tuple[float, int, int, int]:
    """The notice that line ``at`` and its neighbours hold the largest share of: share, family, first line, end line."""
    pairs = _pairs(lines[at])
    best = (0.0, 0, at, at + 1)
    for family, notices in enumerate(_NOTICE_PAIRS):
        for wanted in notices:
            held, low, high = len(wanted & pairs), at, at + 1
            while held:
                # One pair more can be chance, as "of the" is.
                wider = [(len(wanted & _pairs("\n".join(lines[start:end]))), start, end)
                         for start, end in ((low, high + 1), (low - 1, high)) if start >= 0 and end <= len(lines)]
                most = max(wider, key=lambda run: run[0], default=(0, 0, 0))
                if most[0] < held + 2:
                    break
                held, low, high = most
            if held / len(wanted) > best[0]:
                best = (held / len(wanted), family, low, high)
    return best


def fit(docs: DataFrame) -> LicenseModel:
    """Train with the paragraphs of at most ``SAMPLED_DOCUMENTS`` documents as examples without a licence."""
    chosen = docs.where("text IS NOT NULL").orderBy(F.xxhash64("doc_id", F.substring("text", 1, 64))).limit(SAMPLED_DOCUMENTS)
    lines = chosen.select(F.explode(F.split("text", "\n")).alias("line")).where("line <> ''").orderBy(F.xxhash64("line")).limit(MOST_PARAGRAPHS)
    return train([row["line"] for row in lines.collect()])


def _notices(model: LicenseModel, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, dict]]:
    """All notices in order, each with the number of its text."""
    features, first, owner, starts, ends = _paragraphs(data, offsets)
    logits = _logits(model, features, first)
    # Lines up to the next blank one, or the end of the text, belong together.
    opens = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (starts[1:] != ends[:-1] + 1))) if len(first) else first
    bounds, word_bounds, done = np.append(opens, len(first)), np.append(first, features.shape[1]), 0
    for at in np.flatnonzero(logits.argmax(axis=1) != NONE) if len(logits) else ():
        if at < done:
            continue
        block = np.searchsorted(opens, at, side="right") - 1
        low = max(int(bounds[block]), done, at - MOST_LINES)
        lines = [data[starts[line]:ends[line]].tobytes().decode() for line in range(low, min(int(bounds[block + 1]), at + MOST_LINES + 1))]
        similarity, family, begin, end = _extent(lines, at - low)
        begin, end = low + begin, low + end
        wrapped = end - begin > 1 and similarity >= CONFIRMING_SHARE
        if not wrapped:
            begin, end = at, at + 1
        words = slice(word_bounds[begin], word_bounds[end])
        likely = _probabilities(_logits(model, features[:, words], np.array([0])) / model.temperature)[0]
        paragraph = data[starts[begin]:ends[end - 1]].tobytes().decode()
        if not wrapped:
            family = int(likely[:NONE].argmax())
            similarity = _similarities(paragraph)[family]
        confirmed = similarity >= CONFIRMING_SHARE
        if not confirmed and not {"license", "licensed", "licence", "licenced", "copyright"} & {word for pair in _pairs(paragraph) for word in pair}:
            continue
        done = end
        yield int(owner[at]), {"license": FAMILIES[family] if confirmed else "unknown", "probability": float(likely[family]),
                               "similarity": similarity, "paragraph": paragraph}


def _rank(notice: dict) -> tuple[int, float]:
    """Named licences come first; "All rights reserved." also stands above texts that grant one."""
    return {"unknown": 0, "proprietary": 1}.get(notice["license"], 2), notice["probability"]


def find_licenses(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text), with its likeliest notice: license (null if it has none), probability,
    similarity with the family's nearest notice, the notice's paragraph, how many notices there are, and all of them in order."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kinds = {"license": pa.string(), "probability": pa.float64(), "similarity": pa.float64(), "paragraph": pa.string()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[list[dict]] = [[] for _ in range(len(batch))]
            for row, _, data, offsets in text_blocks(batch["text"]):
                for text, notice in _notices(shared.value, data, offsets):
                    found[row + text].append(notice)
            best = [max(notices, key=_rank, default={}) for notices in found]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array([notice.get(name) for notice in best], kind) for name, kind in kinds.items()),
                                              pa.array(map(len, found), pa.int64()), pa.array(found, pa.list_(pa.struct(list(kinds.items()))))],
                                             names=["doc_id", *kinds, "notices", "all_notices"])

    fields = "license string, probability double, similarity double, paragraph string"
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id long, {fields}, notices long, all_notices array<struct<{fields.replace(' ', ':').replace(',:', ', ')}>>")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notices of every document."""
    docs = read_table(spark, data_dir, "documents")
    return find_licenses(docs, fit(docs))
