"""Licence notices in texts: phrases, and blocks that hold most words of a notice, by an exact set-similarity join."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logrefinery.llm.common import map_texts

# Labels of phrases whose words stand one after the other.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Notices as their licences word them, without names and dates, and the short forms that name a licence.
NOTICES = [
    ("apache", "apache license version 2"),
    ("apache", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
        on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for
        the specific language governing permissions and limitations under the License."""),
    ("bsd", "bsd license"),
    ("bsd", """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
        the following conditions are met: Redistributions of source code must retain the above copyright notice, this list
        of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright
        notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
        with the distribution."""),
    ("cc-by", "creative commons attribution"),
    ("cc-by-nc", "cc by nc"),
    ("cc-by-nc", "creative commons attribution noncommercial"),
    ("gpl", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option)
        any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;
        without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."""),
    ("isc", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("mit", "mit license"),
    ("mit", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
        rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to
        permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright
        notice and this permission notice shall be included in all copies or substantial portions of the Software."""),
    ("mpl", "mozilla public license"),
    ("mpl", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
        not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""),
]

# Words are runs of letters, digits and characters beyond ASCII.  In UTF-8 all bytes of the latter are above 127,
# so one table lower-cases A-Z and turns every other byte into a space.
_WORD_BYTES = bytes(
    b if 48 <= b < 58 or 97 <= b < 123 or b > 127 else b + 32 if 65 <= b < 91 else 32 for b in range(256)
)


def words(text: str | None) -> list[bytes]:
    """Lower-case words of a text as UTF-8."""
    return (text or "").encode().translate(_WORD_BYTES).split()


def _numbers(text: str | None, number: dict[bytes, int]) -> np.ndarray:
    """The number of each word, -1 for words without one."""
    found = words(text)
    return np.fromiter(map(number.get, found, repeat(-1)), np.int32, len(found))


def word_counts(docs: DataFrame, vocabulary: Iterable[bytes], text: str = "text") -> dict[bytes, int]:
    """How often each word of a vocabulary occurs in all texts; one row per word reaches the driver."""
    known = sorted(vocabulary)
    number = {word: i for i, word in enumerate(known)}

    def count(batches):
        total = np.zeros(len(known), np.int64)
        for batch in batches:
            for t in batch.column(0):
                found = _numbers(t.as_py(), number)
                total += np.bincount(found[found >= 0], minlength=len(known))
        yield pa.RecordBatch.from_arrays([pa.array(range(len(known)), pa.int32()), pa.array(total)], names=["word", "n"])

    counted = docs.select(text).mapInArrow(count, "word int, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    occurring = {row.word: row.n for row in counted.collect()}
    return {word: occurring.get(i, 0) for i, word in enumerate(known)}


class NoticeIndex:
    """Prefix index over the word sets of notices, rarest words first.

    A block meets a notice of ``n`` different words if it holds at least
    ``need = ceil(threshold * n)`` of them.  It then holds one of the
    ``n - need + 1`` rarest, so only those are indexed.

    A block is a run of twice as many words as the longest notice of its size
    class (a power of two), and starts at every multiple of that length.  So
    some block holds any passage as long as the notice.
    """

    def __init__(self, notices: list[tuple[str, str]], counts: dict[bytes, int], threshold: float):
        self.number = {w: i for i, w in enumerate(sorted(counts, key=lambda w: (counts[w], w)))}
        self.labels = [label for label, _ in notices]
        self.sets, self.need = [], []
        self.classes: dict[int, dict[int, list[tuple[int, int]]]] = {}
        for notice, (_, text) in enumerate(notices):
            listed = words(text)
            ranks = sorted({self.number[w] for w in listed})
            need = next(n for n in range(1, len(ranks) + 1) if n >= threshold * len(ranks) - 1e-9)
            self.sets.append(frozenset(ranks))
            self.need.append(need)
            index = self.classes.setdefault(1 << (len(listed) - 1).bit_length(), {})
            for place, rank in enumerate(ranks[: len(ranks) - need + 1]):
                index.setdefault(rank, []).append((notice, place))
        self.indexed = {}
        for size, index in self.classes.items():
            self.indexed[size] = np.zeros(len(self.number) + 1, bool)  # the last place stands for -1
            self.indexed[size][list(index)] = True

    def blocks(self, found: np.ndarray) -> list[tuple[str, int, int, float]]:
        """``label, first word, end word, share`` of every block of a text that meets a notice."""
        out = []
        for size, index in self.classes.items():
            hits = np.flatnonzero(self.indexed[size][found]) // size
            if not len(hits):
                continue
            for at in np.unique(np.concatenate([hits, np.maximum(hits - 1, 0)])).tolist():
                held = np.unique(found[at * size : (at + 2) * size])
                held = held[held >= 0].tolist()
                met = set()
                for place, rank in enumerate(held):
                    for notice, before in index.get(rank, ()):
                        # From the first common word on, neither side may run out of words too early.
                        left = min(len(self.sets[notice]) - before, len(held) - place)
                        if notice in met or left < self.need[notice]:
                            continue
                        met.add(notice)
                        common = len(self.sets[notice].intersection(held))
                        if common >= self.need[notice]:
                            share = common / len(self.sets[notice])
                            out.append((self.labels[notice], at * size, min((at + 2) * size, len(found)), share))
        return sorted(out, key=lambda block: (block[1], block[2], block[0]))


def _phrase_finder(number: dict[bytes, int]) -> Callable[[np.ndarray], list[tuple[int, str]]]:
    """Finds ``start, label`` of every place of the phrases in a numbered text."""
    phrases = [([number[w] for w in words(phrase)], label) for phrase, label in PHRASES.items()]

    def find(found: np.ndarray) -> list[tuple[int, str]]:
        out = []
        for ranks, label in phrases:
            starts = np.flatnonzero(found[: max(0, len(found) - len(ranks) + 1)] == ranks[0])
            for after, rank in enumerate(ranks[1:], 1):
                starts = starts[found[starts + after] == rank]
            out += [(start, label) for start in starts.tolist()]
        return out

    return find


def find_licences(
    docs: DataFrame,
    notices: list[tuple[str, str]] = NOTICES,
    threshold: float = 0.8,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Licence labels of every document, from phrases and from blocks of words like a notice.

    Per row: ``key``; ``n_words``; ``n_base``, ``first_word``, ``last_word`` and
    ``base_labels`` for the places of the phrases; ``labels``, also those of
    ``notices`` (label and text); ``score``, the largest share of a notice's
    different words that one block holds (1 for a phrase, 0 without a label);
    and ``blocks``, every block with at least ``threshold`` of a notice's words.

    Words are ordered by how often they occur in all of ``docs``, so the words
    that lead to a closer look are rare in this corpus.  The order changes the
    work, never the result.  Null and empty texts have no words and no label;
    repeated rows are scanned one by one; other columns are ignored.
    """
    vocabulary = {w for _, notice in notices for w in words(notice)} | {w for phrase in PHRASES for w in words(phrase)}
    counts = word_counts(docs, vocabulary, text)

    def start():
        index = NoticeIndex(notices, counts, threshold)
        find_phrases = _phrase_finder(index.number)

        def compute(texts: list) -> dict:
            made = {name: [] for name in ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "blocks")}
            for t in texts:
                found = _numbers(t, index.number)
                places, blocks = find_phrases(found), index.blocks(found)
                starts, labels = [start for start, _ in places], {label for _, label in places}
                made["n_words"].append(len(found))
                made["n_base"].append(len(places))
                made["first_word"].append(min(starts, default=None))
                made["last_word"].append(max(starts, default=None))
                made["base_labels"].append(",".join(sorted(labels)))
                made["labels"].append(",".join(sorted(labels.union(block[0] for block in blocks))))
                made["score"].append(1.0 if places else max((block[3] for block in blocks), default=0.0))
                made["blocks"].append([dict(zip(("label", "first", "end", "share"), block)) for block in blocks])
            return made

        return compute

    added = (
        "n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string, "
        "score double, blocks array<struct<label: string, first: bigint, end: bigint, share: double>>"
    )
    return map_texts(docs.select(key, text), added, start, text)
