"""License notices in texts, found with a generalised suffix automaton.

The automaton holds every run of words of every template. Streaming a text
through it gives, at each word, the longest run ending there that some template
contains (the matching statistics). Long runs of one template that lie close
together are chained into a span, and a span that covers enough of the template
names its license. Reworded, wrapped or cut notices are thus still found.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.text_batches import raw_texts, text_slices

#: Lower-cases A-Z and turns every other ASCII character that is no digit or letter into a space.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))

#: Phrases whose plain occurrence names a license.
PHRASES = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}

#: Names and versions of the GNU licenses, dates of their texts; a notice without a version has the plain label.
GNU = {
    "gpl": ("General", "", ""),
    "gpl-2": ("General", "2", "June 1991"),
    "gpl-3": ("General", "3", "29 June 2007"),
    "lgpl": ("Lesser General", "", ""),
    "lgpl-2": ("Library General", "2", "June 1991"),
    "lgpl-2.1": ("Lesser General", "2.1", "February 1999"),
    "lgpl-3": ("Lesser General", "3", "29 June 2007"),
    "agpl": ("Affero General", "", ""),
    "agpl-3": ("Affero General", "3", "19 November 2007"),
}
GNU_PLAIN = ("This work is licensed under the GNU {0} Public License", "it under the terms of the GNU {0} Public License as published by the Free Software Foundation")
GNU_NOTICES = (
    "This work is licensed under the GNU {0} Public License, version {1}.",
    "it under the terms of the GNU {0} Public License as published by the Free Software Foundation, either version {1} of the License",
    "it under the terms of the GNU {0} Public License version {1} as published by the Free Software Foundation",
    "it under the terms of version {1} of the GNU {0} Public License as published by the Free Software Foundation",
    "GNU {0} Public License Version {1}, {2}",
)

#: Names of the Creative Commons licenses.
COMMONS = {
    "cc-by": "Attribution",
    "cc-by-sa": "Attribution-ShareAlike",
    "cc-by-nc": "Attribution-NonCommercial",
    "cc-by-nd": "Attribution-NoDerivatives",
    "cc-by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "cc-by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}

#: Notices that the licenses ask for, or that authors commonly put in files, and the beginnings of full texts.
TEMPLATES = {
    "mit": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ],
    "apache-2": [
        "Licensed under the Apache License, Version 2.0.",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
        "Apache License Version 2.0, January 2004",
    ],
    "ecl-2": ["Licensed under the Educational Community License, Version 2.0 (the License); you may not use this file except in compliance with the License. You may obtain a copy of the License at"],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"],
    "isc": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"],
    "0bsd": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."],
    "hpnd": ["Permission to use, copy, modify, and distribute this software and its documentation for any purpose and without fee is hereby granted, provided that the above copyright notice appear in all copies"],
    "zlib": ["Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely"],
    "bsl-1": ["Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license"],
    "unlicense": ["This is free and unencumbered software released into the public domain."],
    "mpl-1.1": ["The contents of this file are subject to the Mozilla Public License Version 1.1"],
    "mpl-2": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "Mozilla Public License Version 2.0"],
    "cddl": ["The contents of this file are subject to the terms of the Common Development and Distribution License"],
    "epl-1": ["made available under the terms of the Eclipse Public License v1.0"],
    "epl-2": ["made available under the terms of the Eclipse Public License 2.0"],
    "cc0": ["To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"],
    **{label: [t.format(*own) for t in (GNU_NOTICES if own[1] else GNU_PLAIN)] for label, own in GNU.items()},
    **{
        label: [
            f"This work is licensed under a Creative Commons {name} 4.0 International License",
            f"This work is licensed under a Creative Commons {name.replace('Derivatives', 'Derivs')} 3.0 Unported License",
            f"Licensed under {label.upper().replace('-', ' ')} 4.0.",
        ]
        for label, name in COMMONS.items()
    },
}

#: Words that tell a license from its siblings. A notice must have them where its template does; spellings are parted by a bar.
TELLING = {
    "mit": ["mit"],
    "apache-2": ["apache"],
    "ecl-2": ["educational"],
    "isc": ["appear"],
    "hpnd": ["documentation"],
    "bsl-1": ["organization"],
    "mpl-1.1": ["mozilla", "1|v1"],
    "mpl-2": ["mozilla", "2|v2"],
    "cddl": ["development"],
    "epl-1": ["eclipse", "1|v1"],
    "epl-2": ["eclipse", "2|v2"],
    **{label: [*name.lower().split()[:-1], *([f"{version[0]}|v{version[0]}"] if version else [])] for label, (name, version, _) in GNU.items()},
    **{label: [w.replace("noderivatives", "noderivatives|noderivs") for w in name.lower().split("-")[1:]] + [w for w in label.split("-")[2:]] for label, name in COMMONS.items()},
}


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


@dataclass
class SuffixAutomaton:
    """States of the automaton of all templates: transitions, suffix link, longest run and the templates that contain it."""

    step: list[dict[int, int]] = field(default_factory=lambda: [{}])
    link: list[int] = field(default_factory=lambda: [-1])
    length: list[int] = field(default_factory=lambda: [0])
    owners: list[set[int]] = field(default_factory=lambda: [set()])

    def _state(self, length: int, step: dict[int, int], link: int) -> int:
        self.step.append(step)
        self.link.append(link)
        self.length.append(length)
        self.owners.append(set())
        return len(self.step) - 1

    def _branch(self, at: int, word: int) -> int:
        """The state of exactly ``at``'s run and ``word``, split off a longer one if need be."""
        to = self.step[at][word]
        if self.length[to] == self.length[at] + 1:
            return to
        twin = self._state(self.length[at] + 1, dict(self.step[to]), self.link[to])
        self.link[to] = twin
        while at >= 0 and self.step[at].get(word) == to:
            self.step[at][word] = twin
            at = self.link[at]
        return twin

    def add(self, words: Sequence[int], owner: int) -> None:
        last, ends = 0, []
        for word in words:
            if word in self.step[last]:
                last = self._branch(last, word)
            else:
                new, at = self._state(self.length[last] + 1, {}, 0), last
                while at >= 0 and word not in self.step[at]:
                    self.step[at][word] = new
                    at = self.link[at]
                if at >= 0:
                    self.link[new] = self._branch(at, word)
                last = new
            ends.append(last)
        self._ends = [*getattr(self, "_ends", []), *((state, owner) for state in ends)]

    def finish(self) -> SuffixAutomaton:
        """Give every run its templates: a run occurs wherever a longer run ending in it does."""
        for state, owner in self._ends:
            while state > 0 and owner not in self.owners[state]:
                self.owners[state].add(owner)
                state = self.link[state]
        return self

    def longest_runs(self, words: Sequence[int]) -> Iterator[tuple[int, int, int]]:
        """(start, end, state) of the runs that can't be made longer to the right, and are longest to the left."""
        state = length = 0
        for i, word in enumerate(words):
            if word not in self.step[state]:
                if length:
                    yield i - length, i, state
                while state > 0 and word not in self.step[state]:
                    state = self.link[state]
                length = self.length[state]
            if word in self.step[state]:
                state, length = self.step[state][word], length + 1
        if length:
            yield len(words) - length, len(words), state


class LicenseMatcher:
    """Finds template spans in one text after another."""

    def __init__(self, templates: Mapping[str, Sequence[str]], least_run: int, least_cover: float, gap: int, telling: Mapping[str, Sequence[str]]):
        self.least_run, self.least_cover, self.gap = least_run, least_cover, gap
        self.number: dict[bytes, int] = {}
        self.labels, self.sizes, self.needed, self.automaton, pairs = [], [], [], SuffixAutomaton(), set()
        for label, texts in templates.items():
            for text in texts:
                words = words_of(text.encode())
                own = [self.number.setdefault(w, len(self.number)) for w in words]
                spellings = [set(w.encode().split(b"|")) for w in telling.get(label, ())]
                self.needed.append([w for w in spellings if not w.isdisjoint(words)])
                self.automaton.add(own, len(self.labels))
                self.labels.append(label)
                self.sizes.append(len(own))
                pairs |= set(zip(own, own[1:]))
        self.automaton.finish()
        self.width = len(self.number) + 1
        self.pairs = np.zeros(self.width * self.width, bool)
        self.pairs[[a * self.width + b for a, b in pairs]] = True

    def spans(self, words: list[bytes]) -> list[tuple[int, int, str, float]]:
        """(first word, end, label, share of the template) of every covered template, by first word.

        Of overlapping spans with different labels, the one with the most covered words stays.
        """
        ids = np.fromiter(map(self.number.get, words, repeat(self.width - 1)), np.int64, len(words))
        # Only stretches made of word pairs that some template has can hold a run; the rest need no streaming.
        known = np.flatnonzero(np.diff(np.concatenate([[False], self.pairs[ids[:-1] * self.width + ids[1:]], [False]]).astype(np.int8))) if len(words) > 1 else []
        runs: dict[int, list[tuple[int, int]]] = {}
        for a, b in zip(known[::2], known[1::2]):
            if b - a + 1 >= self.least_run:
                for start, end, state in self.automaton.longest_runs(ids[a : b + 1].tolist()):
                    if end - start >= self.least_run:
                        for owner in self.automaton.owners[state]:
                            runs.setdefault(owner, []).append((int(a) + start, int(a) + end))
        found = []
        for owner, own in runs.items():
            chain: list[int] = []
            for start, end in [*own, (1 << 60, 1 << 60)]:
                if chain and start - chain[1] > self.gap:
                    needed = self.needed[owner]
                    if chain[2] >= self.least_cover * self.sizes[owner] and all(not w.isdisjoint(words[chain[0] : chain[1] + self.gap]) for w in needed):
                        covered = min(chain[2], self.sizes[owner])
                        found.append(((covered, len(needed)), (chain[0], chain[1], self.labels[owner], covered / self.sizes[owner])))
                    chain = []
                chain = [chain[0], end, chain[2] + end - max(start, chain[1])] if chain else [start, end, end - start]
        return sorted(set(best_spans(found)))


def best_spans(found: list[tuple[tuple, tuple]]) -> Iterator[tuple]:
    """Of (rank, span) pairs, the spans that overlap none of a higher rank with another label."""
    group, upto = [], 0
    for rank, span in [*sorted(found, key=lambda f: f[1]), ((), (1 << 60,))]:
        if span[0] >= upto:
            kept: list[tuple] = []
            for _, (a, b, label, cover) in sorted(group, reverse=True):
                if all(label == other or b <= start or end <= a for start, end, other, _ in kept):
                    kept.append((a, b, label, cover))
            yield from kept
            group = []
        group.append((rank, span))
        upto = max(upto, span[1]) if len(span) > 1 else upto


def phrase_starts(words: list[bytes], phrases: Mapping[str, list[bytes]]) -> list[tuple[int, str]]:
    """Word positions at which a phrase's words stand one after the other."""
    found = []
    for label, phrase in phrases.items():
        rarest = max(phrase, key=len)
        ahead, at = phrase.index(rarest), -1
        for _ in range(words.count(rarest)):
            at = words.index(rarest, at + 1)
            if at >= ahead and words[at - ahead : at - ahead + len(phrase)] == phrase:
                found.append((at - ahead, label))
    return sorted(found)


def find_licenses(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    least_run: int = 3,
    least_cover: float = 0.75,
    gap: int = 4,
    telling: Mapping[str, Sequence[str]] = TELLING,
) -> DataFrame:
    """Licenses named in every whole text.

    Returns ``id_col``, ``n_words``, ``phrases`` (array of start and label) and
    ``spans`` (array of first word, end, label and cover). Runs of fewer than
    ``least_run`` words don't count; runs at most ``gap`` words apart belong to one
    span, which must have the ``telling`` words of its label. A null or empty text has no words and empty lists. Other columns are not
    read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = LicenseMatcher(templates, least_run, least_cover, gap, telling)
        plain = {label: words_of(p.encode()) for label, p in phrases.items()}
        for batch in text_slices(batches, "text"):
            count, starts, spans = [], [], []
            for text in raw_texts(batch.column("text")):
                words = words_of(text)
                count.append(len(words))
                starts.append([{"start": s, "label": x} for s, x in phrase_starts(words, plain)])
                spans.append([dict(zip(("start", "end", "label", "cover"), s)) for s in matcher.spans(words)])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array(count, pa.int64()),
                    pa.array(starts, pa.list_(pa.struct({"start": pa.int64(), "label": pa.string()}))),
                    pa.array(spans, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64(), "label": pa.string(), "cover": pa.float64()}))),
                ],
                ["id", "n_words", "phrases", "spans"],
            )

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    out = f"id {kind}, n_words long, phrases array<struct<start: long, label: string>>, spans array<struct<start: long, end: long, label: string, cover: double>>"
    return rows.mapInArrow(run, out).withColumnRenamed("id", id_col)
