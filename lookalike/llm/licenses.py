"""License notices in documents.

A generalised suffix automaton over the words of known notices reads every text once. At
each word it knows the longest stretch ending there that stands in some notice. Long
stretches are chained in order into a span that covers one notice, so a notice with
changed names or added words is still recognised. Short names such as "MIT License" are
found on the way, where the automaton's state ends with them.

Only stretches in which every two neighbouring words stand side by side in some notice
are walked through. All others can't hold a match of two words. Nothing is shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lookalike.llm import texts as tx
from lookalike.llm.tables import read_table

# Phrases whose places are counted.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Names that tell the license by themselves.
NAMES = {
    "apache license": "apache",
    "bsd license": "bsd",
    "cc0": "cc0",
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "creative commons attribution": "cc-by",
    "eclipse public license": "epl",
    "isc license": "isc",
    "lesser general public license": "lgpl",
    "mit license": "mit",
    "mozilla public license": "mpl",
}

# Notices as their authors ask to print them.
NOTICES = {
    "apache": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
        on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for
        the specific language governing permissions and limitations under the License.""",
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
        the following conditions are met: Redistributions of source code must retain the above copyright notice, this list
        of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright
        notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
        with the distribution.""",
    "cc-by": """This work is licensed under a Creative Commons Attribution 4.0 International License. To view a copy of this
        license, visit http://creativecommons.org/licenses/by/4.0/""",
    "gpl": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option)
        any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;
        without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.""",
    "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
        rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to
        permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright
        notice and this permission notice shall be included in all copies or substantial portions of the Software.""",
    "mpl": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
        distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "public-domain": """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
        publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for
        any purpose, commercial or non-commercial, and by any means.""",
}

LONG_MATCH = 3  # words
LARGEST_GAP = 30  # words of text between two chained matches
LEAST_COVERAGE = 0.5

_SEPARATORS = np.zeros(256, dtype=bool)
_SEPARATORS[:128] = True
_SEPARATORS[[*b"0123456789abcdefghijklmnopqrstuvwxyz"]] = False


class NoticeAutomaton:
    """The suffix automaton of several word sequences.

    A state stands for stretches of words that end at the same ``places`` (sequence and
    position) of the sequences; ``size`` is the longest of them and ``parent`` the state of
    the longest shorter stretch that also ends elsewhere.
    """

    def __init__(self, sequences: list[list[int]]) -> None:
        self.after: list[dict[int, int]] = [{}]
        self.parent, self.size = [-1], [0]
        self.places: list[set[tuple[int, int]]] = [set()]
        for number, sequence in enumerate(sequences):
            state = 0
            for position, word in enumerate(sequence):
                state = self._append(state, word)
                self.places[state].add((number, position))
        for state in sorted(range(1, len(self.size)), key=self.size.__getitem__, reverse=True):
            self.places[self.parent[state]] |= self.places[state]

    def _state(self, size: int, after: dict[int, int], parent: int) -> int:
        self.after.append(after)
        self.parent.append(parent)
        self.size.append(size)
        self.places.append(set())
        return len(self.size) - 1

    def _append(self, last: int, word: int) -> int:
        """The state of the stretch of ``last`` and one more word, made if it is new."""
        if word in self.after[last]:
            return self._longest(last, word)
        state, at = self._state(self.size[last] + 1, {}, 0), last
        while at >= 0 and word not in self.after[at]:
            self.after[at][word] = state
            at = self.parent[at]
        if at >= 0:
            self.parent[state] = self._longest(at, word)
        return state

    def _longest(self, at: int, word: int) -> int:
        """The state after ``word`` for the stretches of ``at`` alone; longer ones are split off into their own state."""
        there = self.after[at][word]
        if self.size[there] == self.size[at] + 1:
            return there
        split = self._state(self.size[at] + 1, dict(self.after[there]), self.parent[there])
        self.parent[there] = split
        while at >= 0 and self.after[at].get(word) == there:
            self.after[at][word] = split
            at = self.parent[at]
        return split

    def walk(self, words: list[int]) -> Iterator[tuple[int, int]]:
        """For each word, the state and the number of words of the longest stretch that ends there."""
        state = size = 0
        for word in words:
            while state and word not in self.after[state]:
                state = self.parent[state]
                size = self.size[state]
            if word in self.after[state]:
                state = self.after[state][word]
                size += 1
            yield state, size


def _words(text: str) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())


class LicenseScanner:
    """Finds names and notices in texts laid end to end."""

    def __init__(self) -> None:
        phrases = [(words, label, True) for words, label in BASE_PHRASES.items()]
        phrases += [(words, label, False) for words, label in NAMES.items()]
        self.notices = [(label, len(_words(text))) for label, text in NOTICES.items()]
        sequences = [_words(text) for text in NOTICES.values()] + [words.split() for words, _, _ in phrases]
        self.vocabulary = pa.array(sorted({word.encode() for words in sequences for word in words}), pa.binary())
        number = {word.decode(): i for i, word in enumerate(self.vocabulary.to_pylist())}
        coded = [[number[word] for word in words] for words in sequences]
        self.automaton = NoticeAutomaton(coded)
        self.neighbours = np.zeros((len(number) + 1, len(number) + 1), dtype=bool)
        for words in coded:
            self.neighbours[words[:-1], words[1:]] = True
        self.single = np.zeros(len(number) + 1, dtype=bool)
        # For each state, the phrases that its stretches end with.
        self.endings: list[list[tuple[int, str, bool]]] = [[] for _ in self.automaton.size]
        for words, (_, label, base) in zip(coded[len(NOTICES) :], phrases, strict=True):
            own = [state for state, _ in self.automaton.walk(words)][-1]
            self.endings[own].append((len(words), label, base))
            self.single[words[0]] |= len(words) == 1
        for state in sorted(range(1, len(self.endings)), key=self.automaton.size.__getitem__):
            self.endings[state] = self.endings[state] + self.endings[self.automaton.parent[state]]

    def scan(self, pieces: tx.Pieces) -> list[list[tuple[int, int, str, bool, float]]]:
        """For each text the spans found: first word, end, label, whether it is a base phrase, and the share of the notice."""
        found: list[list[tuple[int, int, str, bool, float]]] = [[] for _ in range(len(pieces.bounds) - 1)]
        if not len(pieces.codes):
            return found
        known = pc.fill_null(pc.index_in(pieces.distinct, self.vocabulary), len(self.vocabulary)).to_numpy()
        words = known[pieces.codes]
        joined = self.neighbours[words[:-1], words[1:]]
        inner = pieces.bounds[1:-1]
        joined[inner[(inner > 0) & (inner < len(words))] - 1] = False
        joined = np.concatenate([[False], joined, [False]])
        starts = np.flatnonzero(~joined[:-1] & (joined[1:] | self.single[words]))
        ends = np.flatnonzero(~joined[1:] & (joined[:-1] | self.single[words])) + 1
        owners = np.searchsorted(pieces.bounds, starts, side="right") - 1
        matches: dict[int, list[tuple[int, int, int]]] = {}
        for start, end, owner in zip(starts.tolist(), ends.tolist(), owners.tolist(), strict=True):
            first = start - int(pieces.bounds[owner])
            before, last = 0, 0
            for at, (state, size) in enumerate(self.automaton.walk(words[start:end].tolist()), first + 1):
                for length, label, base in self.endings[state]:
                    if length <= size:
                        found[owner].append((at - length, at, label, base, 1.0))
                if size <= before >= LONG_MATCH:
                    matches.setdefault(owner, []).append((at - 1, before, last))
                before, last = size, state
            if before >= LONG_MATCH:
                matches.setdefault(owner, []).append((end - start + first, before, last))
        for owner, own in matches.items():
            found[owner] = sorted(found[owner] + self.chain(own))
        return found

    def chain(self, matches: list[tuple[int, int, int]]) -> list[tuple[int, int, str, bool, float]]:
        """Join matches (end, words, state) that follow each other in both a notice and the text."""
        open_: dict[int, list[list[int]]] = {}
        closed = []
        for end, size, state in matches:
            for notice, position in sorted(self.automaton.places[state]):
                if notice >= len(self.notices):
                    continue
                chains = open_.setdefault(notice, [])
                closed += [(notice, *chain) for chain in chains if end - size - chain[1] > LARGEST_GAP]
                chains[:] = [chain for chain in chains if end - size - chain[1] <= LARGEST_GAP]
                fitting = [chain for chain in chains if chain[2] < position and chain[1] < end]
                if fitting:
                    best = max(fitting, key=lambda chain: chain[3])
                    best[3] += min(size, position - best[2], end - best[1])
                    best[1], best[2] = end, position
                else:
                    chains.append([end - size, end, position, size])
        closed += [(notice, *chain) for notice, chains in open_.items() for chain in chains]
        return [
            (start, end, self.notices[notice][0], False, covered / self.notices[notice][1])
            for notice, start, end, _, covered in closed
        ]


@lru_cache(maxsize=1)
def license_scanner() -> LicenseScanner:
    """One scanner for each worker process."""
    return LicenseScanner()


def find_licenses(docs: DataFrame) -> DataFrame:
    """Add ``n_words`` and ``license_spans`` to ``docs``; columns of these names are replaced, all others and all rows stay.

    A span has ``first`` and ``end`` (word numbers from 0, end exclusive), ``label``, ``base``
    (one of the counted phrases) and ``coverage``, the share of the notice's words found in
    it, 1 for phrases and names. Spans of little coverage are listed too; see
    ``LEAST_COVERAGE``. A-Z count as lower case, and words are runs of letters, digits and
    characters outside ASCII. A null or empty text has no words and no spans.
    """
    docs = docs.select(*(F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("n_words", "license_spans")))
    span = pa.struct([("first", pa.int64()), ("end", pa.int64()), ("label", pa.string()), ("base", pa.bool_()), ("coverage", pa.float64())])
    names = [field.name for field in span]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = license_scanner()
        for batch in batches:
            for rows, texts in tx.slices(batch):
                pieces = tx.words(tx.lower(texts), _SEPARATORS)
                spans = [[dict(zip(names, one, strict=True)) for one in own] for own in scanner.scan(pieces)]
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(np.diff(pieces.bounds)), pa.array(spans, pa.list_(span))],
                    [*rows.schema.names, "n_words", "license_spans"],
                )

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    found = "array<struct<first:bigint,end:bigint,label:string,base:boolean,coverage:double>>"
    return docs.mapInArrow(find, f"{columns}, n_words bigint, license_spans {found}")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counted phrases and license labels of every document; ``score`` is the best coverage of any notice or name."""
    found = find_licenses(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    base = F.filter("license_spans", lambda s: s.base)
    sure = F.filter("license_spans", lambda s: s.coverage >= LEAST_COVERAGE)
    starts = F.transform(base, lambda s: s.first)

    return found.select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        *(
            F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s.label))), ",").alias(name)
            for name, spans in (("base_labels", base), ("labels", sure))
        ),
        F.least(F.lit(1.0), F.coalesce(F.array_max(F.transform("license_spans", lambda s: s.coverage)), F.lit(0.0))).alias("score"),
    )
