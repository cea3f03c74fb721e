"""Find licence notices in documents with a trained classifier of passages.

A logistic regression over hashed words and word pairs gives each passage the
probability of every licence family and of none. It learns from varied copies
of the notices below and from ordinary lines of the corpus. A family
counts only if the passage also has most of the word pairs of one of that family's notices.

Passages are the lines of a text and overlapping windows of words, so a notice
is found inside a long line too. Windows run over line breaks up to the next
empty line, as notices are often wrapped.
"""

from __future__ import annotations

import random
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.linear import LinearModel, Part, feature_shares, train
from fleetpulse.llm.words import ALPHANUMERIC_LOWER, LINES, Words, find_words, scrambled, slices, text_bytes, word_hashes

# Customary wordings of each licence family's notice. Any number stands for all numbers.
NOTICES = {
    "agpl": ["under the terms of the GNU Affero General Public License", "licensed under the AGPL version 3", "the GNU Affero General Public License", "the GNU AGPL", "under AGPL"],
    "apache": ["Licensed under the Apache License, Version 2.0", "released under the Apache 2.0 license", "the Apache License", "the Apache 2.0 license", "under Apache 2.0"],
    "bsd": ["Use of this source code is governed by a BSD-style license", "Redistribution and use in source and binary forms, with or without modification, are permitted", "released under the BSD license", "the BSD license", "a BSD license", "BSD 3-Clause license"],
    "cc-by": ["licensed under a Creative Commons Attribution 4.0 International License", "Licensed under CC BY 4.0", "Creative Commons Attribution 4.0", "CC BY 4.0"],
    "cc-by-nc": ["licensed under a Creative Commons Attribution-NonCommercial 4.0 International License", "Licensed under CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0", "CC BY-NC 4.0"],
    "cc-by-sa": ["licensed under a Creative Commons Attribution-ShareAlike 4.0 International License", "Licensed under CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0", "CC BY-SA 4.0"],
    "cc0": ["dedicated to the public domain under CC0 1.0 Universal", "released into the public domain", "CC0 1.0 Universal", "in the public domain", "under CC0"],
    "gpl": ["under the terms of the GNU General Public License", "licensed under the GNU General Public License, version 3", "licensed under the GPL version 2", "the GNU General Public License", "the GNU GPL", "under the GPL", "GPL version 3"],
    "lgpl": ["under the terms of the GNU Lesser General Public License", "licensed under the LGPL version 2.1", "the GNU Lesser General Public License", "the GNU LGPL", "under the LGPL"],
    "mit": ["Released under the MIT License", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software", "the MIT License", "an MIT license", "under MIT"],
    "mpl": ["subject to the terms of the Mozilla Public License, v. 2.0", "licensed under the MPL 2.0", "the Mozilla Public License", "the MPL 2.0", "under MPL 2.0"],
    "proprietary": ["All rights reserved", "may not be reproduced or distributed without prior written permission"],
}
# Lines that are a notice only if nothing else stands in them.
TITLES = {
    "agpl": ["GNU Affero General Public License", "SPDX-License-Identifier: AGPL-3.0-only"],
    "apache": ["Apache License", "Apache License Version 2.0", "SPDX-License-Identifier: Apache-2.0"],
    "bsd": ["BSD 3-Clause License", "The BSD License", "SPDX-License-Identifier: BSD-3-Clause"],
    "cc-by": ["Creative Commons Attribution 4.0 International", "SPDX-License-Identifier: CC-BY-4.0"],
    "cc-by-nc": ["Creative Commons Attribution-NonCommercial 4.0 International", "SPDX-License-Identifier: CC-BY-NC-4.0"],
    "cc-by-sa": ["Creative Commons Attribution-ShareAlike 4.0 International", "SPDX-License-Identifier: CC-BY-SA-4.0"],
    "cc0": ["CC0 1.0 Universal", "SPDX-License-Identifier: CC0-1.0"],
    "gpl": ["GNU General Public License", "GNU General Public License Version 3", "SPDX-License-Identifier: GPL-3.0-or-later"],
    "lgpl": ["GNU Lesser General Public License", "SPDX-License-Identifier: LGPL-2.1-only"],
    "mit": ["MIT License", "The MIT License", "SPDX-License-Identifier: MIT"],
    "mpl": ["Mozilla Public License", "Mozilla Public License Version 2.0", "SPDX-License-Identifier: MPL-2.0"],
}
NONE = "none"
SAMPLE_PARAGRAPHS = 2000
LEAST_PROBABILITY = 0.5
LEAST_COMMON = 0.7
# Words that a title's line may have besides it.
TITLE_ROOM = 3
# Words in a window, and from one window to the next: every run of 5 and of 17 words lies in one whole.
WINDOWS = ((8, 4), (24, 8))

_BITS = 16
_NOTICE = "array<struct<paragraph:bigint,family:string,probability:double>>"


def _read(texts: pa.Array) -> tuple[Words, Words, np.ndarray, np.ndarray, np.ndarray]:
    """The non-empty lines and the words of all texts, the first word of each line (one more at the end), and hashed words and word pairs.

    Pair number k is that of words k and k + 1.
    """
    data, offsets = text_bytes(texts)
    lines, words = find_words(data, offsets, LINES), find_words(data, offsets, ALPHANUMERIC_LOWER)
    hashes = word_hashes(words, ALPHANUMERIC_LOWER)
    first = np.append(np.searchsorted(words.starts, lines.starts), len(hashes))
    pairs = scrambled(hashes[:-1] * np.uint64(31) + hashes[1:])
    top = np.uint64(64 - _BITS)
    return lines, words, first, (hashes >> top).astype(np.int64), (pairs >> top).astype(np.int64) + (1 << _BITS)


def _training_parts(texts: pa.Array) -> list[Part]:
    """Hashed words and word pairs of texts of one line each."""
    _, _, first, words, pairs = _read(texts)
    inside = np.ones(len(pairs), bool)
    inside[first[1:-1][first[1:-1] <= len(pairs)] - 1] = False
    return [(words, first), (pairs[inside], np.append(0, np.cumsum(inside))[np.minimum(first, len(pairs))])]


def _passages(lines: Words, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last word (exclusive) of each line and window that has words."""
    full = np.diff(first) > 0
    joined = np.zeros(len(full), bool)
    joined[1:] = (lines.starts[1:] - lines.ends[:-1] == 1) & full[:-1] & (np.diff(lines.text_of()) == 0)
    blocks = first[:-1][full & ~joined]
    ends = np.append(blocks[1:], first[-1])[: len(blocks)]
    found = [(first[:-1][full], first[1:][full])]
    for size, step in WINDOWS:
        count = np.maximum(-((size - ends + blocks) // step), 0) + 1
        number = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        begin = np.repeat(blocks, count) + number * step
        found.append((begin, np.minimum(begin + size, np.repeat(ends, count))))
    return np.concatenate([begin for begin, _ in found]), np.concatenate([end for _, end in found])


def _varied(notice: str, ordinary: list[str], rng: random.Random) -> str:
    """A notice as it may stand in a text: some words lost, other text around it."""
    notice = re.sub(r"\d+", lambda _: str(rng.randrange(1, 6)), notice)
    words = [word for word in notice.split() if rng.random() > 0.05 or len(notice) < 30]
    around = rng.choice(ordinary).split() if ordinary else []
    cut = rng.randrange(min(len(around), 12) + 1)
    before = ["Copyright", "(c)", str(rng.randrange(1990, 2030)), *around[:2]] if rng.random() < 0.3 else around[:cut] if rng.random() < 0.4 else []
    return " ".join(before + words + (around[cut : cut + rng.randrange(12)] if rng.random() < 0.4 else []))


def train_licence_model(docs: DataFrame, sample_paragraphs: int = SAMPLE_PARAGRAPHS) -> LinearModel:
    """Learn the families from varied notices, and `none` from at most `sample_paragraphs` lines of the corpus, those with the smallest hashes."""
    lines = docs.where("text is not null").select("doc_id", F.explode(F.split("text", "\n")).alias("line")).where("trim(line) != ''")
    ordinary = [row.line for row in lines.orderBy(F.xxhash64("doc_id", "line"), "line").limit(sample_paragraphs).collect()]
    known = [_pairs(notice) for own in NOTICES.values() for notice in own]
    ordinary = [line for line in ordinary if not any(len(pairs & _pairs(line)) >= 0.5 * len(pairs) for pairs in known)]
    rng = random.Random(1)
    examples = [(line, 0) for line in ordinary + ["the license of a driver", "public notice", "rights and duties", "a free copy of the book"] * 5]
    for number, (family, own) in enumerate(NOTICES.items(), 1):
        examples += [(_varied(rng.choice(own), ordinary, rng), number) for _ in range(150)]
        examples += [(_varied(title, [], rng), number) for title in TITLES.get(family, []) for _ in range(10)]
    rng.shuffle(examples)
    examples = [(line, family) for line, family in examples if line.strip()]
    parts = _training_parts(pa.array([line.replace("\n", " ") for line, _ in examples]))
    return train(feature_shares(parts), np.array([family for _, family in examples]), 2 << _BITS, len(NOTICES) + 1)


def _tokens(text: str) -> list[str]:
    return ["0" if token.isdigit() else token for token in re.findall(r"[^\W\d]+|\d+", text.lower())]


def _pairs(text: str) -> set[tuple[str, str]]:
    words = _tokens(text)
    return set(zip(words, words[1:]))


def _place(words: Words, begin: int, end: int, notices: list[set[tuple[str, str]]]) -> tuple[int, int] | None:
    """First and last word (exclusive) of what a passage has of a notice, if it has most of its word pairs."""
    tokens = [(token, k) for k in range(begin, end) for token in _tokens(words.data[words.starts[k] : words.ends[k]].tobytes().decode())]
    pairs = [((one, two), k, after) for (one, k), (two, after) in zip(tokens, tokens[1:])]
    for notice in notices:
        common = [(pair, k, after) for pair, k, after in pairs if pair in notice]
        if len({pair for pair, _, _ in common}) >= LEAST_COMMON * len(notice):
            return common[0][1], common[-1][2] + 1
    return None


def _marked(model: LinearModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    families = list(NOTICES)
    known = {family: [_pairs(notice) for notice in own] for family, own in NOTICES.items()}
    titles = {family: [_pairs(title) for title in own] for family, own in TITLES.items()}

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            lines, words, first, hashed, pairs = _read(batch.column("text"))
            begins, ends = _passages(lines, first)
            n_lines = int((np.diff(first) > 0).sum())
            chances = model.range_probabilities([(hashed, begins, ends), (pairs, np.minimum(begins, len(pairs)), ends - 1)])
            best = chances[:, 1:].argmax(axis=1)
            likely = np.flatnonzero(chances[:, 0] <= 1 - LEAST_PROBABILITY)
            found, text, taken = [[] for _ in range(len(batch))], lines.text_of(), np.zeros(len(hashed), bool)
            # Of passages that show the same words as a notice, the most probable one decides.
            for k in likely[np.argsort(-chances[likely, 1 + best[likely]], kind="stable")].tolist():
                family = families[best[k]]
                begin, end = int(begins[k]), int(ends[k])
                short = [title for title in titles.get(family, []) if k < n_lines and end - begin <= len(title) + 1 + TITLE_ROOM]
                place = _place(words, begin, end, known[family] + short)
                if place and not taken[slice(*place)].any():
                    taken[slice(*place)] = True
                    line = int(np.searchsorted(first, place[0], "right")) - 1
                    found[text[line]].append((place[0], {"paragraph": line - int(lines.first[text[line]]), "family": family, "probability": float(chances[k, 1 + best[k]])}))
            notices = [[notice for _, notice in sorted(own, key=lambda pair: pair[0])] for own in found]
            kind = pa.list_(pa.struct([("paragraph", pa.int64()), ("family", pa.string()), ("probability", pa.float64())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(notices, kind)], names=["doc_id", "notices"])

    return mark


def find_licence_notices(docs: DataFrame) -> DataFrame:
    """The licence notices of each document: `doc_id` and `notices`.

    `docs` needs `doc_id` and `text`; other columns are left aside. Paragraphs are
    the non-empty lines of a text, counted from 0. Each notice has the
    `paragraph` it begins in, licence `family` and `probability`. There is one row per input
    row; null texts have no notices.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs.mapInArrow(_marked(train_licence_model(docs)), f"doc_id long, notices {_NOTICE}")
