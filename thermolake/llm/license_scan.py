"""Finds licence notices in texts and names their family.

A text is read in paragraphs of 32 words that overlap by half, so that every
short notice stands whole in one of them. Logistic regression over hashed
words and word pairs gives each paragraph the probability of each family, of
an unknown licence and of no licence. In a paragraph that may hold a licence,
every family counts of which it holds most of a notice. If the words outside
these notices still read like a licence, the text also has an unknown one.

The model learns from notices set among words of the corpus, with words left
out, and from a bounded number of lines of the corpus itself. A quarter of
these examples is kept back to set how sure its probabilities may be.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermolake.llm.tables import stored_table
from thermolake.llm.textbytes import SpanHashes, byte_class, flat, in_slices, mixed, spans

NONE, UNKNOWN = "none", "unknown"
PARAGRAPH_WORDS = 32
BINS = 1 << 15
# Lines of the corpus that training may use, and their greatest length.
SAMPLE_LINES = 4000
SAMPLE_LINE_CHARS = 2000
EXAMPLES_PER_NOTICE = 60
# A paragraph is compared with notices from the first probability of a licence
# on; without a match it needs the second one to count as an unknown licence.
MIN_PROBABILITY = 0.2
MIN_UNKNOWN_PROBABILITY = 0.99
MIN_NOTICE_SHARE = 0.7

# Usual short notices of common licences.
NOTICES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0",
        "you may not use this file except in compliance with the License",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "mit": [
        "Released under the MIT License",
        "Licensed under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        "SPDX-License-Identifier: MIT",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3",
        "under the terms of the GNU General Public License as published by the Free Software Foundation",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ],
    "lgpl": [
        "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
        "SPDX-License-Identifier: LGPL-3.0-or-later",
    ],
    "bsd": [
        "Use of this source code is governed by a BSD-style license",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "SPDX-License-Identifier: MPL-2.0",
    ],
    "cc-by": [
        "Licensed under CC BY 4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
    ],
    "cc-by-sa": [
        "Licensed under CC BY-SA 4.0",
        "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "cc-by-nc": [
        "Licensed under CC BY-NC 4.0",
        "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "public-domain": [
        "This work has been dedicated to the public domain",
        "Released under CC0 1.0 Universal",
        "This is free and unencumbered software released into the public domain",
    ],
}
# Notices of licences without a family; {} is any name.
OTHER_NOTICES = ["Licensed under the {} License", "Released under the terms of the {} {} license agreement, version {}"]
# Sentences that follow a notice and name no licence of their own. In a text
# with a named licence they are no sign of another one.
TERMS = [
    "You may obtain a copy of the License at",
    "Unless required by applicable law or agreed to in writing, software distributed under the License",
    "is distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied",
    "See the License for the specific language governing permissions and limitations under the License",
    "you can redistribute it and/or modify it",
    "either version 3 of the License, or (at your option) any later version",
    "is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY",
    "without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE",
    "See the GNU General Public License for more details",
    "You should have received a copy of the GNU General Public License along with this program",
    "If a copy of the MPL was not distributed with this file, You can obtain one at",
    "and associated documentation files, to deal in the Software without restriction",
    "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    "The above copyright notice and this permission notice shall be included in all copies",
    "must retain the above copyright notice, this list of conditions and the following disclaimer",
    "that can be found in the LICENSE file",
    "http://www.apache.org/licenses/LICENSE-2.0",
    "http://www.gnu.org/licenses/",
    "http://mozilla.org/MPL/2.0/",
    "http://creativecommons.org/licenses/by/4.0/",
]
SHORTEST_NOTICE = min(len(notice.split()) for notice in OTHER_NOTICES)

FAMILIES = list(NOTICES)
CLASSES = [NONE, UNKNOWN, *FAMILIES]

_IN_WORD = byte_class(bytes([*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class _Words:
    """Hashes of the lower-cased words of all texts, and of neighbouring words."""

    def __init__(self, column: pa.Array):
        data, offsets = flat(column)
        begins, ends = spans(_IN_WORD[data], offsets)
        words = SpanHashes(_LOWER[data]).of(begins, ends)
        self.firsts = np.searchsorted(begins, offsets)
        self.pairs = mixed(words * np.uint64(3) + np.r_[words[1:], np.zeros(min(1, len(words)), np.uint64)])
        shift = np.uint64(64 - 15)
        self.bins = [(words >> shift).astype(np.int64), (self.pairs >> shift).astype(np.int64)]

    def paragraphs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First and last word, and text number, of each paragraph."""
        half = PARAGRAPH_WORDS // 2
        sizes = np.diff(self.firsts)
        count = np.where(sizes > 0, np.maximum(1, -(-sizes // half) - 1), 0)
        owner = np.repeat(np.arange(len(sizes)), count)
        first = self.firsts[owner] + half * (np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count))
        return first, np.minimum(first + PARAGRAPH_WORDS, self.firsts[owner + 1]), owner

    def score_of(self, weights: np.ndarray, word: np.ndarray) -> np.ndarray:
        """``scores`` of the words at these places, with the pairs that are whole."""
        pair = word[:-1][np.diff(word) == 1]
        return weights[:, -1] + weights[:, self.bins[0][word]].sum(axis=1) + weights[:, BINS + self.bins[1][pair]].sum(axis=1)

    def scores(self, weights: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The sum of the weights of all words and pairs from first to last.
        ``weights`` has a row for each class: words, then pairs, then a constant."""
        out = np.empty((len(first), len(weights)))
        for k, row in enumerate(weights):
            out[:, k] = row[-1]
            for bins, part, end in zip(self.bins, (row[:BINS], row[BINS : 2 * BINS]), (last, np.maximum(first, last - 1))):
                sums = np.r_[0, np.cumsum(part[bins])]
                out[:, k] += sums[end] - sums[first]
        return out


def _notice_pairs(known: dict[str, list[str]]) -> list[tuple[str, set[int]]]:
    named = [(family, notice) for family, notices in known.items() for notice in notices]
    found = _Words(pa.array([notice for _, notice in named]))
    parts = zip(found.firsts[:-1].tolist(), found.firsts[1:].tolist())
    return [(family, set(found.pairs[a : b - 1].tolist())) for (family, _), (a, b) in zip(named, parts)]


def _compared(found: _Words, first: int, last: int, notices: list[tuple[str, set[int]]]) -> dict[str, float]:
    """For each family, the largest share of one of its notices that the
    paragraph holds."""
    held = set(found.pairs[first : max(first, last - 1)].tolist())
    shares: dict[str, float] = {}
    for family, pairs in notices:
        shares[family] = max(shares.get(family, 0.0), len(pairs & held) / len(pairs))
    return shares


def _held_notices(found: _Words, first: int, last: int, notices: list[tuple[str, set[int]]]) -> Iterator[tuple[str, int, int]]:
    """The family, first word and end of each notice in the paragraph. Families
    share phrases, so the most complete notice comes first and the words that
    matched it count for no other."""
    free = dict(enumerate(found.pairs[first : max(first, last - 1)].tolist(), first))
    while True:
        left = set(free.values())
        family, pairs = max(notices, key=lambda one: (len(one[1] & left) / len(one[1]), len(one[1])))
        held = pairs & left
        if len(held) / len(pairs) < MIN_NOTICE_SHARE:
            return
        # The shortest stretch with all the pairs that are held.
        latest: dict[int, int] = {}
        start, end = first, last
        for at, pair in free.items():
            if pair in held:
                latest[pair] = at
                if len(latest) == len(held) and at - min(latest.values()) < end - start:
                    start, end = min(latest.values()), at
        yield family, start, end + 2
        free = {at: pair for at, pair in free.items() if pair not in held or not start <= at <= end}


def _outside(first: int, last: int, confirmed: np.ndarray) -> np.ndarray:
    """The paragraph's words outside confirmed notices. Between these, fewer
    words in a row than any notice has are no licence of their own."""
    word = first + np.flatnonzero(~confirmed[first:last])
    runs = np.split(word, np.flatnonzero(np.diff(word) > 1) + 1)
    return word if len(word) == last - first else np.concatenate([run if len(run) >= SHORTEST_NOTICE else run[:0] for run in runs])


def _softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class LicenseModel:
    weights: np.ndarray
    # Scores are multiplied by this before they become probabilities.
    sureness: float


def _examples(lines: list[str]) -> tuple[list[str], list[int]]:
    rng = random.Random(4)
    notices = _notice_pairs(NOTICES)
    found = _Words(pa.array(lines, pa.string()))
    texts, labels = [], []
    for k, line in enumerate(lines):
        shares = _compared(found, int(found.firsts[k]), int(found.firsts[k + 1]), notices)
        best = max(shares, key=shares.get)
        label = best if shares[best] >= MIN_NOTICE_SHARE else NONE
        words = line.split()
        at = rng.randrange(max(1, len(words) - PARAGRAPH_WORDS + 1)) if label == NONE else 0
        texts.append(" ".join(words[at : at + PARAGRAPH_WORDS] if label == NONE else words))
        labels.append(CLASSES.index(label))
    pool = " ".join(lines).split() or ["word"]
    kinds = [*((UNKNOWN, notice) for notice in OTHER_NOTICES for _ in range(3)), *((f, n) for f in NOTICES for n in NOTICES[f])]
    for label, notice in kinds:
        for _ in range(EXAMPLES_PER_NOTICE):
            words = notice.format(*rng.choices(pool, k=notice.count("{}"))).split()
            if len(words) > 6 and rng.random() < 0.3:
                words.pop(rng.randrange(len(words)))
            around = max(0, rng.randrange(PARAGRAPH_WORDS) - len(words))
            before, at = rng.randrange(around + 1), rng.randrange(len(pool))
            texts.append(" ".join([*pool[at : at + before], *words, *pool[at + before : at + around]]))
            labels.append(CLASSES.index(label))
    return texts, labels


def fit(lines: list[str], rounds: int = 80) -> LicenseModel:
    """Learns from notices and from ``lines`` of the corpus, which may be none."""
    texts, labels = _examples(lines)
    found, y = _Words(pa.array(texts)), np.array(labels)
    first, last = found.firsts[:-1], found.firsts[1:]
    kept_back = np.arange(len(y)) % 4 == 3
    learned = np.eye(len(CLASSES))[y] * ~kept_back[:, None]
    owner = np.repeat(np.arange(len(y)), last - first)
    not_last = np.ones(len(owner), bool)
    not_last[last[last > first] - 1] = False
    weights = np.zeros((len(CLASSES), 2 * BINS + 1))
    met = np.full_like(weights, 1e-6)
    for _ in range(rounds):
        wrong = _softmax(found.scores(weights, first, last)) * ~kept_back[:, None] - learned
        for k in range(len(CLASSES)):
            share = wrong[owner, k]
            slope = np.r_[np.bincount(found.bins[0], share, BINS), np.bincount(found.bins[1], share * not_last, BINS), wrong[:, k].sum()]
            slope = slope + 0.1 * weights[k]
            met[k] += slope**2
            weights[k] -= 0.2 * slope / np.sqrt(met[k])
    scores = found.scores(weights, first, last)[kept_back]
    right = np.arange(len(scores)), y[kept_back]
    loss = lambda sureness: -np.log(_softmax(scores * sureness)[right] + 1e-12).mean()
    return LicenseModel(weights, min(np.geomspace(0.1, 10, 41).tolist(), key=loss))


def train(docs: DataFrame) -> LicenseModel:
    """A model with at most ``SAMPLE_LINES`` lines of ``docs``, chosen by a hash
    of document and place; longer lines than ``SAMPLE_LINE_CHARS`` are not used
    for training."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("place", "line"))
    lines = lines.where((F.length("line") <= SAMPLE_LINE_CHARS) & (F.trim("line") != ""))
    some = lines.orderBy(F.xxhash64("doc_id", "place"), "line").limit(SAMPLE_LINES)
    return fit([row.line for row in some.select("line").collect()])


def find_licenses(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """doc_id, ``licenses`` (the families found, sorted; ``unknown`` for a
    licence without a confirmed family) and ``score`` (the highest probability
    that a paragraph holds a licence) for every row of ``docs``. A text without
    words, or a null one, has no licence and score 0. Columns other than doc_id
    and text are not read."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        notices = _notice_pairs({**NOTICES, UNKNOWN: TERMS})
        for batch in batches:
            for piece in in_slices(batch, "text"):
                found = _Words(piece.column(1))
                first, last, owner = found.paragraphs()
                chances = _softmax(sent.value.sureness * found.scores(sent.value.weights, first, last))
                licenses: list[set[str]] = [set() for _ in range(piece.num_rows)]
                flagged = np.flatnonzero(1 - chances[:, 0] >= MIN_PROBABILITY).tolist()
                held = [(owner[k], *one) for k in flagged for one in _held_notices(found, int(first[k]), int(last[k]), notices)]
                for text, family, _, _ in held:
                    if family != UNKNOWN:
                        licenses[text].add(family)
                confirmed = np.zeros(len(found.pairs), bool)
                for text, _, start, end in held:
                    confirmed[start:end] |= bool(licenses[text])
                for k in flagged:
                    rest = _outside(int(first[k]), int(last[k]), confirmed)
                    scores = sent.value.sureness * found.score_of(sent.value.weights, rest)
                    if len(rest) and 1 - _softmax(scores[None])[0, 0] >= MIN_UNKNOWN_PROBABILITY:
                        licenses[owner[k]].add(UNKNOWN)
                named = [sorted(one) for one in licenses]
                score = np.zeros(piece.num_rows)
                np.maximum.at(score, owner, 1 - chances[:, 0])
                yield pa.RecordBatch.from_arrays(
                    [piece.column(0), pa.array(named, pa.list_(pa.string())), pa.array(score)], names=["doc_id", "licenses", "score"]
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, "doc_id long, licenses array<string>, score double")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every stored document names."""
    docs = stored_table(spark, folder, "documents")
    return find_licenses(docs, train(docs))
