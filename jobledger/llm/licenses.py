"""License scan: template texts with optional and replaceable parts as word automata.

Templates use a small markup: ``[[words]]`` may be missing, and ``<<n>>`` stands for up to n
words of any kind, such as a holder's name.  All other words must follow in order.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

from jobledger.llm.storage import small_batches
from jobledger.llm.words import FOLD

#: Short phrases and the labels they give.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: License texts and notices, with the labels they give.
TEMPLATES = {
    "mit-notice": "[[this work is]] released under the mit license",
    "apache-2.0": "licensed under the apache license version 2.0 [[the license]]",
    "gpl-3.0": "[[this work is]] licensed under the gnu general public license version 3 [[or any later version]]",
    "gpl-2.0": "[[this work is]] licensed under the gnu general public license version 2 [[or any later version]]",
    "cc-by-4.0": "licensed under cc by 4.0",
    "cc-by-sa-4.0": "licensed under cc by sa 4.0",
    "cc-by-nc-4.0": "licensed under cc by nc 4.0",
    "mit-text": (
        "permission is hereby granted free of charge to any person obtaining a copy of this software and "
        "associated documentation files [[the software]] to deal in the software without restriction including "
        "without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies "
        "of the software and to permit persons to whom the software is furnished to do so subject to the "
        "following conditions the above copyright notice and this permission notice [[including the next "
        "paragraph]] shall be included in all copies or substantial portions of the software"),
    "isc-text": (
        "permission to use copy modify and [[or]] distribute this software for any purpose with or without fee is "
        "hereby granted provided that the above copyright notice and this permission notice appear in all copies"),
    "bsd-text": (
        "redistribution and use in source and binary forms with or without modification are permitted provided "
        "that the following conditions are met [[1]] redistributions of source code must retain the above "
        "copyright notice this list of conditions and the following disclaimer [[2]] redistributions in binary "
        "form must reproduce the above copyright notice this list of conditions and the following disclaimer in "
        "the documentation and or other materials provided with the distribution [[3 neither the name of <<12>> "
        "nor the names of its contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission]]"),
    "gpl-2.0-only-header": (
        "[[this <<1>> is free software you can]] redistribute it and or modify it under the terms of the gnu general "
        "public license version 2 as published by the free software foundation"),
    "mpl-1.1-header": "[[the contents of this file are]] subject to the mozilla public license version 1.1 [[the license]]",
    "mpl-2.0-header": (
        "[[this source code form is]] subject to the terms of the mozilla public license [[v]] [[version]] 2.0 [[if a "
        "copy of the mpl was not distributed with this file you can obtain one at <<2>> mozilla org mpl 2.0]]"),
}
#: File headers of the GNU licenses.
TEMPLATES |= {
    f"{label}-header": (
        "[[this <<1>> is free software you can]] redistribute it and or modify it under the terms of the gnu "
        f"{name} public license as published by the free software foundation [[either]] version {version} "
        "[[of the license]] [[or at your option any later version]]")
    for label, name, version in [
        ("gpl-2.0", "general", "2"), ("gpl-3.0", "general", "3"), ("lgpl-2.0", "library general", "2"),
        ("lgpl-2.1", "lesser general", "2.1"), ("lgpl-3.0", "lesser general", "3"), ("agpl-3.0", "affero general", "3")]}
#: Creative Commons licenses by their full names, with a version or just as "... License".
TEMPLATES |= {
    f"cc-{label}-{version}-name" if version else f"cc-{label}-name": (
        f"[[this work is]] [[licensed under a]] creative commons attribution {name} "
        + (f"{version} [[international]] [[unported]] [[license]]" if version else "license"))
    for label, name in [
        ("by", ""), ("by-sa", "sharealike"), ("by-nc", "noncommercial"), ("by-nd", "noderivatives"),
        ("by-nc-sa", "noncommercial sharealike"), ("by-nc-nd", "noncommercial noderivatives")]
    for version in ("", "2.0", "2.5", "3.0", "4.0")}


def words(text: str | None) -> list[bytes]:
    """Runs of ASCII digits and letters (A-Z lower-cased) and other characters."""
    return (text or "").encode().translate(FOLD).split()


class Automaton:
    """All templates in one automaton that reads a text's words from left to right."""

    def __init__(self, templates: dict[str, str]):
        self.step: list[dict[bytes, int]] = []  # per state: the next state for a word
        self.any: list[int | None] = []  # per state: the next state for whatever word
        self.free: list[set[int]] = []  # per state: states that need no word
        self.label: dict[int, str] = {}
        self.starts: dict[bytes, set[int]] = {}
        for label, template in templates.items():
            first = state = self._state()
            opened = None
            for part in re.findall(r"\[\[|\]\]|<<\d+>>|[^\s\[\]<>]+", template):
                if part == "[[":
                    opened = state
                elif part == "]]":
                    self.free[opened].add(state)
                elif part.startswith("<<"):
                    skipped = [state]
                    for _ in range(int(part[2:-2])):
                        after = self._state()
                        self.any[state] = after
                        state = after
                        skipped.append(state)
                    for early in skipped[:-1]:
                        self.free[early].add(state)
                else:
                    for word in words(part):
                        after = self._state()
                        self.step[state][word] = after
                        state = after
            self.label[state] = label
            for early in self._closed({first}):
                for word in self.step[early]:
                    self.starts.setdefault(word, set()).add(early)

    def _state(self) -> int:
        self.step.append({})
        self.any.append(None)
        self.free.append(set())
        return len(self.step) - 1

    def _closed(self, states: set[int]) -> set[int]:
        todo, seen = list(states), set(states)
        while todo:
            for state in self.free[todo.pop()] - seen:
                seen.add(state)
                todo.append(state)
        return seen

    def matches(self, text: list[bytes]) -> Iterator[tuple[str, int, int]]:
        """Label, first word and end of the longest match of each template at each place."""
        for at, word in enumerate(text):
            if word not in self.starts:
                continue
            states, place, found = self.starts[word], at, {}
            while states:
                found.update((self.label[s], place) for s in states if s in self.label)
                if place == len(text):
                    break
                word = text[place]
                after = {self.step[s].get(word) for s in states} | {self.any[s] for s in states}
                states = self._closed(after - {None})
                place += 1
            yield from ((label, at, end) for label, end in found.items())


@lru_cache(maxsize=4)
def _compiled(templates: tuple) -> Automaton:
    return Automaton(dict(templates))


def scan_licenses(docs: DataFrame, templates: dict[str, str] = TEMPLATES, phrases: dict[str, str] = PHRASES,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its license phrases and matched templates.

    ``n_words``; ``n_base``, the places where a phrase stands; ``first_word`` and
    ``last_word``, the smallest and largest of them, counted in words from 0 (null without any);
    ``base_labels`` from phrases and ``labels`` from phrases and templates, distinct, sorted and
    comma-joined; ``matches``, one per template and place with its range of words; ``score``,
    the share of the text's words inside phrases and templates, so a bare license has 1.
    Null texts count as empty; repeated rows each give a row.
    """
    small_batches(docs.sparkSession)
    chosen = tuple(templates.items())
    base = [(phrase.split(), label) for phrase, label in phrases.items()]
    base = [([w.encode() for w in phrase], label) for phrase, label in base]
    schema = pa.schema([
        (id_col, pa.int64()), ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()),
        ("last_word", pa.int64()), ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()),
        ("matches", pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))])

    def scan(doc: int | None, text: str | None) -> tuple:
        automaton, found, places = _compiled(chosen), words(text), []
        present = set(found)
        for phrase, label in base:
            if present.issuperset(phrase):
                places += [(label, i, i + len(phrase)) for i, word in enumerate(found)
                           if word == phrase[0] and found[i:i + len(phrase)] == phrase]
        matches = [] if present.isdisjoint(automaton.starts) else list(automaton.matches(found))
        covered = set().union(*(range(a, b) for _, a, b in places + matches))
        starts, labels = [a for _, a, _ in places], {label for label, _, _ in places}
        return (doc, len(found), len(places), min(starts, default=None), max(starts, default=None),
                ",".join(sorted(labels)), ",".join(sorted(labels | {m[0] for m in matches})),
                len(covered) / max(1, len(found)),
                [{"label": label, "start": a, "end": b} for label, a, b in matches])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [scan(*row) for row in zip(*(c.to_pylist() for c in batch.columns))]
            columns = list(zip(*rows)) or [[] for _ in schema]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    return docs.selectExpr(f"cast(`{id_col}` as bigint) as id", f"`{text_col}` as text").mapInArrow(
        run, f"`{id_col}` bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
             "base_labels string, labels string, score double, "
             "matches array<struct<label string, start bigint, end bigint>>")
