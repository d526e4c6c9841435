"""Licence notices in documents, found with one suffix automaton of licence templates.

The automaton knows every run of words of every template. It reads a document once and gives,
at each word, how long a run ending there occurs in a template (the matching statistics). Runs
of the same template that follow each other in order are chained, so a notice is found although
names, years or single words differ, and a chain that covers enough of its template is a match.
Short phrases count only where they stand complete.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame

from .common import map_texts, words

# Phrases that name a licence by themselves, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Usual notices of common licences, and their labels.
TEMPLATES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files to deal in the software without restriction": "mit",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under a creative commons attribution noncommercial 4 0 international license": "cc-by-nc",
    "licensed under a creative commons attribution 4 0 international license": "cc-by",
    "licensed under a creative commons attribution sharealike 4 0 international license": "cc-by-sa",
    "licensed under the gnu general public license version 3": "gpl-3",
    "licensed under the gnu general public license version 2": "gpl-2",
    "under the terms of the gnu lesser general public license": "lgpl",
    "under the terms of the gnu affero general public license": "agpl",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met": "bsd",
    "subject to the terms of the mozilla public license v 2 0": "mpl-2.0",
    "this is free and unencumbered software released into the public domain": "unlicense",
}


class LicenceIndex:
    """A generalised suffix automaton over the words of phrases and templates."""

    def __init__(
        self, phrases: Mapping[str, str] = PHRASES, templates: Mapping[str, str] = TEMPLATES,
        least_run: int = 2, gap: int = 6, coverage: float = 0.85,
    ):
        self.least_run, self.gap, self.coverage = least_run, gap, coverage
        self.word_ids: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[list[tuple[int, int]]] = [[]]  # (template, words up to the run's end) of each state
        self.templates = [(label, self._add(text, k)) for k, (text, label) in enumerate(templates.items())]
        phrase_states = []
        for text, label in phrases.items():
            size = self._add(text, None)
            state = 0
            for word in words(text.encode()):
                state = self.next[state][self.word_ids[word]]
            phrase_states.append((state, size, label))
        # From short to long runs, each state also ends the phrases that its suffixes end.
        self.phrase_ends: list[list[tuple[int, str]]] = [[] for _ in self.link]
        order = sorted(range(1, len(self.link)), key=self.length.__getitem__)
        for state, size, label in phrase_states:
            self.phrase_ends[state].append((size, label))
        for state in order:
            self.phrase_ends[state] = self.phrase_ends[state] + self.phrase_ends[self.link[state]]
        for state in reversed(order):
            self.ends[self.link[state]] = sorted({*self.ends[self.link[state]], *self.ends[state]})

    def _add(self, text: str, template: int | None) -> int:
        found = words(text.encode())
        last = 0
        for at, word in enumerate(found, 1):
            last = self._extend(last, self.word_ids.setdefault(word, len(self.word_ids)))
            if template is not None:
                self.ends[last].append((template, at))
        return len(found)

    def _extend(self, last: int, word: int) -> int:
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        if known is not None:
            return self._split(last, word, known)
        state = self._state({}, self.length[last] + 1)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = state
            last = self.link[last]
        if last < 0:
            self.link[state] = 0
        elif self.length[known := self.next[last][word]] == self.length[last] + 1:
            self.link[state] = known
        else:
            self.link[state] = self._split(last, word, known)
        return state

    def _split(self, last: int, word: int, known: int) -> int:
        """A copy of a state for its runs that are no longer than the one ending at ``last``."""
        copy = self._state(dict(self.next[known]), self.length[last] + 1)
        self.link[copy], self.link[known] = self.link[known], copy
        while last >= 0 and self.next[last].get(word) == known:
            self.next[last][word] = copy
            last = self.link[last]
        return copy

    def _state(self, following: dict[int, int], length: int) -> int:
        self.next.append(following)
        self.link.append(0)
        self.length.append(length)
        self.ends.append([])
        return len(self.link) - 1

    def scan(self, text: bytes) -> tuple[int, list[tuple[int, int, str]], list[tuple[int, int, str, float]]]:
        """Word count, phrases as (first word, words, label), notices as (first word, words, label, coverage)."""
        found = words(text)
        get = self.word_ids.get
        ids = np.array([get(w, -1) for w in found], dtype=np.int64)
        known = np.concatenate([[False], ids >= 0, [False]])
        starts, stops = np.flatnonzero(known[1:] & ~known[:-1]), np.flatnonzero(known[:-1] & ~known[1:])
        phrases: list[tuple[int, int, str]] = []
        runs: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
        long = stops - starts >= self.least_run
        for a, b in zip(starts[long].tolist(), stops[long].tolist(), strict=True):
            state = length = 0
            for at, word in enumerate(ids[a:b].tolist(), a):
                if word not in self.next[state]:
                    self._report(state, length, at, runs)
                    while state and word not in self.next[state]:
                        state = self.link[state]
                        length = self.length[state]
                state = self.next[state][word]
                length += 1
                phrases += [(at + 1 - n, n, label) for n, label in self.phrase_ends[state] if n <= length]
            self._report(state, length, b, runs)
        notices = [x for k, own in runs.items() for x in self._chains(k, own)]
        return len(found), phrases, sorted(notices)

    def _report(self, state: int, length: int, end: int, runs: dict) -> None:
        """Notes the run that ends before word ``end`` at each place where a template has it."""
        if length >= self.least_run:
            for template, upto in self.ends[state]:
                runs[template].append((end - length, end, upto - length))

    def _chains(self, template: int, runs: list[tuple[int, int, int]]) -> list[tuple[int, int, str, float]]:
        """Places where runs in the template's order cover enough of it, best first, none overlapping."""
        label, size = self.templates[template]
        runs = sorted(runs)
        best: list[tuple[int, int]] = []  # words covered up to each run, and the chain's first word
        for i, (start, end, at) in enumerate(runs):
            top = (end - start, start)
            for j in range(i - 1, -1, -1):
                before, till, old = runs[j]
                if start - before > size + self.gap:
                    break
                shared = max(0, till - start, old + till - before - at)
                if start - till <= self.gap and before < start and old < at and shared < end - start:
                    top = max(top, (best[j][0] + end - start - shared, best[j][1]), key=lambda x: x[0])
            best.append(top)
        taken: list[tuple[int, int, str, float]] = []
        found = sorted(((n, first, runs[i][1]) for i, (n, first) in enumerate(best) if n >= self.coverage * size), reverse=True)
        used: set[int] = set()
        for n, first, end in found:
            if used.isdisjoint(range(first, end)):
                used.update(range(first, end))
                taken.append((first, end - first, label, min(1.0, n / size)))
        return taken


def find_licences(
    docs: DataFrame, index: LicenceIndex | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per document: word count, complete phrases, licence notices with the words they span, and a score.

    Words count from 0. ``score`` is 1 with a complete phrase, else the best notice's coverage of
    its template, else 0. NULL and empty texts have no words; repeated rows get a result each; an
    empty table gives no rows.
    """
    index = index or LicenceIndex()

    def score(texts: list[bytes]) -> list:
        rows = [index.scan(t) for t in texts]
        return [
            [n for n, _, _ in rows],
            [[{"first": a, "words": n, "label": x} for a, n, x in phrases] for _, phrases, _ in rows],
            [[{"first": a, "words": n, "label": x, "coverage": c} for a, n, x, c in notices] for *_, notices in rows],
            [1.0 if phrases else max((c for *_, c in notices), default=0.0) for _, phrases, notices in rows],
        ]

    fields = (
        "n_words bigint, phrases array<struct<first: bigint, words: bigint, label: string>>, "
        "notices array<struct<first: bigint, words: bigint, label: string, coverage: double>>, score double"
    )
    return map_texts(docs, id_col, text_col, fields, score)
