"""Finds licence notices and whole licences in texts by their overlap with templates.

Text and templates are normalised to lower-case words without punctuation and
compared by the Dice coefficient over word pairs. Compared are the lines,
sentences and paragraphs of a text, and every window of a template's length, so
that a notice is found wherever it begins. A passage that is similar enough has
at least one of a template's rarer pairs; so only the surroundings of these are
compared.
"""

from __future__ import annotations

import functools
import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator
from importlib.resources import files
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def gnu_notices(name: str, version: str) -> tuple[str, ...]:
    """What the GNU licences tell authors to put on their files, with and without later versions."""
    given = "This program is free software: you can redistribute it and/or modify it under the terms of the"
    issued = "Public License as published by the Free Software Foundation"
    later = f"{given} {name} {issued}, either version {version} of the License, or (at your option) any later version."
    hope = f"This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} Public License for more details."
    return later, f"{later} {hope}", f"{given} {name} {issued}, version {version}."


#: Notices that authors put on their works, by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
        'software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or '
        "implied. See the License for the specific language governing permissions and limitations under the License.",
    ),
    "MIT": (
        "Licensed under the MIT License.",
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        '(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, '
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
        "subject to the following conditions:",
    ),
    "BSD-3-Clause": (
        "Licensed under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ),
    "GPL-2.0": ("This work is licensed under the GNU General Public License, version 2.", *gnu_notices("GNU General", "2")),
    "GPL-3.0": ("This work is licensed under the GNU General Public License, version 3.", *gnu_notices("GNU General", "3")),
    "LGPL-3.0": ("This work is licensed under the GNU Lesser General Public License, version 3.", *gnu_notices("GNU Lesser General", "3")),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",),
    "LGPL-2.1": gnu_notices("GNU Lesser General", "2.1"),
    "CC0-1.0": ("Licensed under CC0 1.0.", "To the extent possible under law, the author has waived all copyright and related rights to this work."),
    "CC-BY-4.0": ("Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    "CC-BY-ND-4.0": ("Licensed under CC BY-ND 4.0.", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."),
    "all-rights-reserved": ("All rights reserved.",),
}
WORD = re.compile(r"[^\W_]+(?:\.[0-9]+)*")
#: The ends of lines, sentences and paragraphs.
ENDS = (re.compile(r"[\r\n]+"), re.compile(r"[.!?][\"')]*\s+"), re.compile(r"\n[ \t\r]*\n"))
RESULT = "array<struct<license:string,score:double,start:int,end:int>>"


class Template(NamedTuple):
    license: str
    words: int
    pairs: frozenset[tuple[str, str]]


class Match(NamedTuple):
    """A licence found in the words from first to last; common is how many pairs it shares with its template."""

    common: int
    score: float
    license: str
    first: int
    last: int


@functools.cache
def whole_licenses() -> tuple[tuple[str, str], ...]:
    """Names and texts of the licences kept beside this module."""
    kept = sorted((f for f in (files(__package__) / "licenses").iterdir() if f.name.endswith(".txt")), key=lambda f: f.name)
    return tuple((f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in kept)


def pairs(words: list[str]) -> set[tuple[str, str]]:
    """Pairs of neighbouring words, with the borders of the passage as words."""
    words = ["", *words, ""]
    return set(zip(words, words[1:], strict=False)) if len(words) > 2 else set()


def anchored(templates: list[Template], least: float) -> dict[tuple[str, str], list[int]]:
    """Numbers of templates by those of their pairs of which every similar passage has one.

    A Dice coefficient of `least` needs least / (2 - least) of a template's pairs,
    so one more than may be missing are enough; long words make rare pairs.
    """
    seen = Counter(pair for t in templates for pair in t.pairs)
    found = defaultdict(list)
    for k, t in enumerate(templates):
        spare = len(t.pairs) - math.ceil(least / (2 - least) * len(t.pairs) - 1e-9)
        inner = sorted((p for p in t.pairs if all(p)), key=lambda p: (-min(map(len, p)), -len(p[0] + p[1]), seen[p], p))
        for pair in inner[: spare + 1] or t.pairs:
            found[pair].append(k)
    return dict(found)


def window_matches(words: list[str], near: list[int], t: Template, least: float) -> Iterator[Match]:
    """Windows of the template's length around the places `near` that are similar enough to it."""
    begins = sorted({(max(0, i - t.words + 2), min(i, len(words) - t.words)) for i in near})
    done = -1
    held: Counter[tuple[str, str]] = Counter()
    common = 0
    for low, high in begins:
        for at in range(max(low, done + 1), high + 1):
            if at != done + 1 or not held:
                held = Counter(zip(words[at : at + t.words - 1], words[at + 1 : at + t.words], strict=True))
                common = len(held.keys() & t.pairs)
            else:
                gone, new = (words[at - 1], words[at]), (words[at + t.words - 2], words[at + t.words - 1])
                common += new in t.pairs and not held[new]
                held[new] += 1
                held[gone] -= 1
                if not held[gone]:
                    del held[gone]
                    common -= gone in t.pairs
            done = at
            both = common + (("", words[at]) in t.pairs) + ((words[at + t.words - 1], "") in t.pairs)
            score = 2 * both / (len(held) + 2 + len(t.pairs))
            if score >= least:
                yield Match(both, score, t.license, at, at + t.words - 1)


def notices(text: str, templates: list[Template], anchors: dict, least: float) -> list[dict]:
    """The matches of a text in order; of those that overlap, the one with most pairs in common, then the most similar."""
    plain = WORD.findall(text.lower())
    if anchors.keys().isdisjoint(zip(plain, plain[1:], strict=False)):
        return []
    spans = [m.span() for m in WORD.finditer(text)]
    words = [text[a:b].lower() for a, b in spans]
    near = defaultdict(list)
    for i, pair in enumerate(zip(words, words[1:], strict=False)):
        for k in anchors.get(pair, ()):
            near[k].append(i)
    begins = [a for a, _ in spans]
    cuts = [[0, *sorted({bisect_left(begins, m.end()) for m in end.finditer(text)} - {0, len(words)}), len(words)] for end in ENDS]
    own, passages, found = set(zip(words, words[1:], strict=False)), {}, []
    for k, places in near.items():
        t = templates[k]
        if len(own & t.pairs) + 2 < least / (2 - least) * len(t.pairs) - 1e-9:
            continue
        if t.words <= len(words):
            found += window_matches(words, places, t, least)
        for a, b in {(c[j - 1], c[j]) for c in cuts for j in {bisect_right(c, i) for i in places}}:
            if (a, b) not in passages:
                passages[a, b] = pairs(words[a:b])
            mine = passages[a, b]
            common = len(mine & t.pairs)
            if 2 * common >= least * (len(mine) + len(t.pairs)):
                found.append(Match(common, 2 * common / (len(mine) + len(t.pairs)), t.license, a, b - 1))
    taken, out = [], []
    for m in sorted(found, key=lambda m: (-m.common, -m.score, m.first)):
        at = bisect_left(taken, (m.first, m.last))
        if (at == 0 or taken[at - 1][1] < m.first) and (at == len(taken) or m.last < taken[at][0]):
            taken.insert(at, (m.first, m.last))
            end = re.compile(r"\S*").match(text, spans[m.last][1]).end()
            out.append({"license": m.license, "score": m.score, "start": spans[m.first][0], "end": end})
    return sorted(out, key=lambda x: x["start"])


def find_licenses(text: Column | str, templates: dict[str, tuple[str, ...]] | None = None, least: float = 0.8) -> Column:
    """Licence notices of each whole text: array of struct(license, score, start, end).

    Without templates, TEMPLATES and the whole licences are looked for. Positions
    are code points, end exclusive. A null or empty text has none.
    """
    forms = [(name, form) for name, forms in (TEMPLATES if templates is None else templates).items() for form in forms]
    split = [(name, WORD.findall(form.lower())) for name, form in forms + list(whole_licenses() if templates is None else ())]
    known = [Template(name, len(words), frozenset(pairs(words))) for name, words in split if words]
    anchors = anchored(known, least)

    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("license", pa.string()), ("score", pa.float64()), ("start", pa.int32()), ("end", pa.int32())]))
        for texts in batches:
            yield pa.array([notices(t.as_py() or "", known, anchors, least) for t in texts], kind)

    return F.arrow_udf(scan, RESULT)(text)
