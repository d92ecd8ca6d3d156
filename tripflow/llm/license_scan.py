"""Find licence notices in documents by patience alignment with their templates.

Words that occur once in a passage and once in a template anchor the alignment;
the longest increasing run of anchors is kept and the gaps between them are
aligned in the same way.  The share of template words that align is the notice's
coverage, so reworded and reflowed notices are found too.  The words that tell a
licence from others (its name, version and variant) must be there as they are.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.common import WordCodes, map_batches, text_chunks

# Notices as their licences word them, by SPDX identifier and form.  Square brackets hold the words that tell the licence.
NOTICES = {
    "MIT short": "Released under the [MIT License].",
    "MIT grant": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to [deal in the Software] without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"
    ),
    "Apache-2.0 short": "Licensed under the [Apache License, Version 2.0].",
    "Apache-2.0 header": (
        "Licensed under the [Apache License, Version 2.0] (the \"License\"); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"
    ),
    "CC-BY-NC-4.0 short": "Licensed under [CC BY-NC 4.0].",
    "CC-BY-4.0 short": "This work is licensed under a [Creative Commons Attribution 4.0] International License.",
    "BSD grant": (
        "[Redistribution and use in source and binary forms], with or without modification, are permitted provided that the "
        "following conditions are met"
    ),
    "BSD-3-Clause endorsement": (
        "[Neither the name of] the copyright holder nor the names of its contributors may be used to [endorse or promote products] "
        "derived from this software without specific prior written permission"
    ),
    "ISC grant": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose [with or without fee] is hereby granted, "
        "[provided that the above copyright notice] and this permission notice appear in all copies"
    ),
    "MPL-2.0 header": (
        "This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0]. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/"
    ),
    "Unlicense grant": "This is free and unencumbered software [released into the public domain].",
}
NAMES = {
    "MIT": ["MIT Licence"],
    "Apache-2.0": ["Apache License 2.0", "Apache License v2.0", "Apache 2.0 License"],
    "BSD": ["BSD License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"],
    "ISC": ["ISC License"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, version 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License v2.0"],
    "MPL-1.1": ["Mozilla Public License 1.1", "Mozilla Public License, version 1.1"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License, version 2.0", "Eclipse Public License v2.0"],
    "EPL-1.0": ["Eclipse Public License 1.0", "Eclipse Public License, version 1.0", "Eclipse Public License v1.0"],
    "BSL-1.0": ["Boost Software License 1.0", "Boost Software License, version 1.0"],
    "Zlib": ["zlib License"],
    "Unlicense": ["Unlicense License"],
}
GNU = [("GPL-2.0", "", "2"), ("GPL-3.0", "", "3"), ("LGPL-2.1", "Lesser ", "2.1"), ("LGPL-3.0", "Lesser ", "3"), ("AGPL-3.0", "Affero ", "3")]
for _id, _kind, _version in GNU:
    _name = f"GNU {_kind}General Public License"
    NOTICES[f"{_id} short"] = f"This work is licensed under the [{_name}, version {_version}]."
    NOTICES[f"{_id} header"] = (
        f"This program is free software: you can redistribute it and/or modify it under the terms of the [{_name}] as published by "
        f"the Free Software Foundation, either [version {_version} of the License], or (at your option) any later version."
    )
    _numbers = dict.fromkeys([_version, _id.split("-")[1]])
    NAMES[_id] = [f"{_name}{before}{number}" for number in _numbers for before in (", version ", " v", " ")]
    NAMES[_id] += [f"GNU {_id.split('-')[0]}{before}{number}" for number in _numbers for before in (" version ", " v", "v", " ")]
for _code, _kind in {
    "BY": "", "BY-SA": "-ShareAlike", "BY-ND": "-NoDerivatives", "BY-NC": "-NonCommercial",
    "BY-NC-SA": "-NonCommercial-ShareAlike", "BY-NC-ND": "-NonCommercial-NoDerivatives",
}.items():
    for _version, _scope in (("4.0", "International"), ("3.0", "Unported")):
        _id = f"CC-{_code}-{_version}"
        _full = f"This work is licensed under a [Creative Commons Attribution{_kind} {_version}] {_scope} License."
        NOTICES.setdefault(f"{_id} short" if _id == "CC-BY-4.0" else f"{_id} full", _full)
        NOTICES.setdefault(f"{_id} code" if _id == "CC-BY-4.0" else f"{_id} short", f"Licensed under [CC {_code} {_version}].")
NOTICES |= {f"{_id} name {_at}": f"Released under the [{_name}]." for _id, _names in NAMES.items() for _at, _name in enumerate(_names, 1)}
# Short ways to name a licence: its identifier in a header line or after "under", and its name alone, as in a heading
for _id in sorted({name.split()[0] for name in NOTICES}):
    _variants = [_id, f"{_id}-only", f"{_id}-or-later"] if "GPL" in _id else [_id]
    _lines = [f"{before} {variant}" for variant in _variants for before in ("SPDX-License-Identifier:", "License:", "under", "under the")]
    NOTICES |= {f"{_id} line {_at}": f"[{_line}]" for _at, _line in enumerate([*_lines, *NAMES.get(_id, [])], 1)}
NOTICES["MIT heading"] = "[MIT License]"
NEGATIONS = {"not", "never", "no", "without", "isn't", "aren't", "wasn't", "weren't", "cannot", "unlike"}
NEGATED_WITHIN = 5  # words before a notice
EDGES = ".,;:!?\"'()[]{}<>*_#&|…«»“”‘’%$"


def plain(word: bytes) -> str:
    return word.decode().strip(EDGES).lower()


def is_negated(text: list[bytes], first: int) -> bool:
    """Whether the words of the same sentence just before ``first`` deny what follows."""
    for word in reversed(text[max(first - NEGATED_WITHIN, 0) : first]):
        if word.endswith((b".", b"!", b"?", b";")):
            return False
        if plain(word) in NEGATIONS:
            return True
    return False


def longest_increasing(values: list[int]) -> list[int]:
    """Positions of a longest strictly increasing subsequence."""
    tops: list[int] = []
    ends: list[int] = []
    before = [-1] * len(values)
    for at, value in enumerate(values):
        pile = bisect_left(tops, value)
        tops[pile : pile + 1] = [value]
        ends[pile : pile + 1] = [at]
        before[at] = ends[pile - 1] if pile else -1
    found = []
    at = ends[-1] if ends else -1
    while at >= 0:
        found.append(at)
        at = before[at]
    return found[::-1]


def align(text: list[str], template: list[str]) -> list[tuple[int, int]]:
    """Matched (text, template) positions, in order."""
    found = []
    gaps = [(0, len(text), 0, len(template))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and text[a] == template[c]:
            found.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            found.append((b, d))
        once = {word for word, n in Counter(text[a:b]).items() if n == 1}
        in_template = {word: at for at, word in enumerate(template[c:d], c)}
        counts = Counter(template[c:d])
        anchors = [(at, in_template[word]) for at, word in enumerate(text[a:b], a) if word in once and counts[word] == 1]
        anchors = [anchors[i] for i in longest_increasing([at for _, at in anchors])]
        found += anchors
        if anchors:
            ends = [(a - 1, c - 1), *anchors, (b, d)]
            gaps += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(ends, ends[1:]) if k > i + 1 and m > j + 1]
    return sorted(found)


class Template:
    """A notice with its telling words; the longest of the first such run is the sign by which passages are found."""

    def __init__(self, name: str, text: str, least: float):
        self.name, self.least = name, least
        self.words: list[str] = []
        self.telling: list[tuple[int, int]] = []
        for word in text.encode().split():
            if b"[" in word:
                first = len(self.words)
            self.words.append(plain(word))
            if b"]" in word:
                self.telling.append((first, len(self.words)))
        if not self.telling:
            raise ValueError(f"notice {name!r} has no telling words in square brackets")
        self.place = max(range(*self.telling[0]), key=lambda at: (len(self.words[at]), self.words[at]))
        self.sign = self.words[self.place]

    def align_around(self, text: list[str], start: int) -> list[tuple[int, int]]:
        """Matched positions when the first telling words are at ``start``; none where others are missing."""
        pairs: list[tuple[int, int]] = []
        a = c = 0
        for first, end in self.telling:
            run = self.words[first:end]
            at = next((i for i in range(a if pairs else start, len(text) - len(run) + 1) if text[i : i + len(run)] == run), None)
            if at is None:
                return []
            pairs += [(a + i, c + j) for i, j in align(text[a:at], self.words[c:first])]
            pairs += zip(range(at, at + len(run)), range(first, end))
            a, c = at + len(run), end
        return pairs + [(a + i, c + j) for i, j in align(text[a:], self.words[c:])]

    def passages(self, text: list[bytes], signs: list[int]) -> list[tuple[str, float, int, int]]:
        """(notice, coverage, first and last word) of passages around the sign at ``signs``, without overlap."""
        made, done = [], 0
        slack = len(self.words) // 4 + 1
        begin, end = self.telling[0]
        for at in signs:
            start = at - self.place + begin
            if start < done or [plain(word) for word in text[start : start + end - begin]] != self.words[begin:end]:
                continue
            first = max(at - self.place - slack, done)
            own = [plain(word) for word in text[first : at - self.place + len(self.words) + slack]]
            pairs = self.align_around(own, start - first)
            if len(pairs) >= self.least * len(self.words) and not is_negated(text, first + pairs[0][0]):
                done = first + pairs[-1][0] + 1
                made.append((self.name, len(pairs) / len(self.words), first + pairs[0][0], done - 1))
        return made


def find_notices(docs: DataFrame, notices: Mapping[str, str] = NOTICES, least: float = 0.75) -> DataFrame:
    """Licence notices in documents: doc_id, notice, coverage, first_word and last_word.

    ``notices`` have the words that must be there unchanged in square brackets.  One row per passage;
    where passages of several notices overlap, the one with most aligned words stays.  What is denied
    just before ("not under the ...") is no notice.  Texts without a notice, null texts among them, give no row; repeated rows give theirs each.
    """
    templates = [Template(name, text, least) for name, text in notices.items() if text.split()]
    signs = frozenset(template.sign for template in templates)
    names = ("doc_id", "notice", "coverage", "first_word", "last_word")

    def scan(batch: pa.RecordBatch) -> dict:
        made = []
        for keys, found, firsts in text_chunks(batch.column(0), batch.column(1)):
            hits = np.flatnonzero(_sign_codes(signs).of(found))
            ends = [*firsts[1:], len(found)]
            owners = np.searchsorted(firsts, hits, "right") - 1
            for text in np.unique(owners):
                own = found[firsts[text] : ends[text]]
                places: dict[str, list[int]] = {}
                for at in (hits[owners == text] - firsts[text]).tolist():
                    places.setdefault(plain(own[at]), []).append(at)
                passages = [row for template in templates if template.sign in places for row in template.passages(own, places[template.sign])]
                taken: list[tuple] = []
                for row in sorted(passages, key=lambda row: (row[2] - row[3], -row[1], row[0])):
                    if all(row[3] < other[2] or row[2] > other[3] for other in taken):
                        taken.append(row)
                made += [(keys[text], *row) for row in sorted(taken, key=lambda row: row[2])]
        return dict(zip(names, zip(*made))) if made else {name: [] for name in names}

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return map_batches(rows, scan, "doc_id long, notice string, coverage double, first_word long, last_word long")


_by_signs: dict[frozenset, WordCodes] = {}


def _sign_codes(signs: frozenset) -> WordCodes:
    if signs not in _by_signs:
        _by_signs[signs] = WordCodes(lambda word: int(plain(word) in signs))
    return _by_signs[signs]
