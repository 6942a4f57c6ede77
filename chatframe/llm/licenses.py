"""License notices by word alignment and conditional compression.

The text around every mention of a license is aligned, word by word, with each
template notice whose wording can occur there. Places that have the template's
names and numbers, and add none of another license, are compressed twice: alone,
and with the template as zstandard's raw dictionary. The more bytes the template
saves, the more wording they share; of overlapping places the one that saves most
is reported.

Short licenses are known by their full text, long ones by their title and by the
header that source files carry, and SPDX tags by their identifiers, whichever
these are. A notice may run over several lines. Null and empty texts have no notices. A
notice that a text repeats is reported each time, as are repeated rows; an empty
table gives no rows.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MENTION = re.compile(r"licen[sc]|creative commons|public domain|permission is hereby granted|permission to use|redistribution and use|free and unencumbered|spdx", re.I)
WORD = re.compile(r"[a-z]+?(?=v[0-9])|[a-z]+|[0-9]+(?:\.[0-9]+)*", re.I)
#: Characters read on either side of a mention; no notice is longer.
AROUND = 2_500
#: Words aligned at once, and how many of them the next piece repeats.
PIECE, REPEATED = 4_000, 800
#: The share of a template's words that must occur. Of a text of LONG words or more,
#: so many may be other words, such as the holder's name.
SHARED = 0.75
LONG, OTHER = 30, 0.1
SPDX = re.compile(r"SPDX-License-Identifier:[ \t]*((?:[(]*[a-z0-9][a-z0-9.+:-]*[)]*[ \t]+(?-i:AND|OR|WITH)[ \t]+)*[(]*[a-z0-9][a-z0-9.+:-]*)", re.I)
SPDX_ID = re.compile(r"(?:(?-i:(WITH))[ \t]+)?([a-z0-9][a-z0-9.+:-]*)", re.I)

_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE
LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION
WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files
(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so"""
_MIT_TERMS = """, subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software. """
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions
are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
documentation and/or other materials provided with the distribution."""
_BSD_NAMES = """ Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived
from this software without specific prior written permission."""
_ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
_ISC_TERMS = ", provided that the above copyright notice and this permission notice appear in all copies."
_GNU = """This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software
Foundation; either version {} of the License, or (at your option) any later version."""
_CC = {"BY": "", "BY-SA": "-ShareAlike", "BY-NC": "-NonCommercial", "BY-ND": "-NoDerivatives", "BY-NC-SA": "-NonCommercial-ShareAlike", "BY-NC-ND": "-NonCommercial-NoDerivatives"}

#: Notices by SPDX identifier.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This work is subject to the terms of the Mozilla Public License, version 2.0."),
    ("CC0-1.0", "Released into the public domain under CC0 1.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("ISC", "Released under the ISC License."),
    ("MIT", _MIT + _MIT_TERMS + _WARRANTY),
    ("MIT-0", _MIT + ". " + _WARRANTY),
    ("BSD-2-Clause", _BSD),
    ("BSD-3-Clause", _BSD + _BSD_NAMES),
    ("ISC", _ISC + _ISC_TERMS),
    ("0BSD", _ISC + "."),
    ("GPL-2.0", _GNU.format("General Public License", "2")),
    ("GPL-3.0", _GNU.format("General Public License", "3")),
    ("LGPL-2.0", _GNU.format("Library General Public License", "2")),
    ("LGPL-2.1", _GNU.format("Lesser General Public License", "2.1")),
    ("LGPL-3.0", _GNU.format("Lesser General Public License", "3")),
    ("AGPL-3.0", _GNU.format("Affero General Public License", "3")),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal"),
]
#: Short forms, as in a list of facts about a project or a badge.
SHORT = [
    ("MIT", ["MIT License", "License: MIT", "MIT licensed", "Licensed under MIT"]),
    ("Apache-2.0", ["Apache License 2.0", "Apache 2.0 License", "License: Apache 2.0", "Licensed under Apache 2.0"]),
    ("BSD-3-Clause", ["BSD 3-Clause License", "License: BSD 3-Clause"]),
    ("BSD-2-Clause", ["BSD 2-Clause License", "License: BSD 2-Clause"]),
    ("ISC", ["ISC License", "License: ISC"]),
    ("MPL-2.0", ["MPL 2.0 License", "License: MPL 2.0", "Licensed under MPL 2.0"]),
]
for _gnu, _version in (("GPL", "2.0"), ("GPL", "3.0"), ("LGPL", "2.1"), ("LGPL", "3.0"), ("AGPL", "3.0")):
    for _form in (f"{_gnu} v{_version}", f"GNU {_gnu} v{_version}"):
        SHORT.append((f"{_gnu}-{_version}", [f"{_form} License", f"License: {_form}", f"Licensed under the {_form}"]))
for _code in _CC:
    for _version in ("4.0", "3.0", "2.5", "2.0"):
        SHORT.append((f"CC-{_code}-{_version}", [f"CC {_code} {_version} License", f"License: CC {_code} {_version}"]))
TEMPLATES += [(_name, _form) for _name, _forms in SHORT for _form in _forms]
for _code, _terms in _CC.items():
    for _version, _reach in (("4.0", "International"), ("3.0", "Unported"), ("2.5", "Generic"), ("2.0", "Generic")):
        TEMPLATES.append((f"CC-{_code}-{_version}", f"Licensed under CC {_code} {_version}."))
        TEMPLATES.append((f"CC-{_code}-{_version}", f"This work is licensed under a Creative Commons Attribution{_terms} {_version} {_reach} License."))
#: Words that a notice may leave out or replace without meaning another license.
FREE_WORDS = {"a", "the", "this", "work", "is", "licensed", "license", "released", "under", "version", "to", "terms", "of", "subject", "into", "international", "unported", "generic", "v"}


#: Words that tell licenses apart, as numbers do.
NAMES = set(
    "sa nc nd sharealike noncommercial noderivatives noderivs cc cc0 commons gnu gpl lgpl agpl lesser library affero mit apache bsd isc mpl mozilla "
    "unlicense eclipse epl boost artistic zlib eupl".split()
)


class Notice(NamedTuple):
    begin: int
    end: int
    license: str
    saved: int
    lacking: list[str]
    added: list[str]


def plain(word: str) -> str:
    """A word or number as it is compared: 3.0 is 3."""
    return word.lower().removesuffix(".0")


def telling(word: str) -> bool:
    """Whether a word or number names a license."""
    return word in NAMES or word[0].isdigit()


@lru_cache(maxsize=1)
def _templates() -> list[tuple[str, str, list[str], set[str]]]:
    """License, wording, words, and the words that a notice cannot lack."""
    out = []
    for name, text in TEMPLATES:
        words = [plain(w) for w in WORD.findall(text)]
        out.append((name, text, words, set(words) - FREE_WORDS))
    return out


@lru_cache(maxsize=20_000)
def savings(block: str, template: str) -> int:
    """Bytes saved when the block is compressed with the template."""
    raw = block.encode()
    known = zstandard.ZstdCompressionDict(template.encode() * 2, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return len(zstandard.ZstdCompressor(level=3).compress(raw)) - len(zstandard.ZstdCompressor(level=3, dict_data=known).compress(raw))


def align(own: np.ndarray, wanted: list[int], worth: list[int]) -> tuple[int, list[tuple[int, int]]]:
    """Best local alignment: its score and the pairs of equal words, in order.
    A shared word counts its worth, an added word -1, a lacking one half its worth."""
    steps = np.arange(len(own) + 1)
    table = np.zeros((len(wanted) + 1, len(own) + 1), np.int32)
    for i, (word, value) in enumerate(zip(wanted, worth)):
        row = np.maximum(table[i] - value // 2, 0)
        row[1:] = np.maximum(row[1:], np.where(own == word, table[i, :-1] + value, 0))
        table[i + 1] = np.maximum.accumulate(row + steps) - steps
    i, j = (int(x) for x in np.unravel_index(np.argmax(table), table.shape))
    score, pairs = int(table[i, j]), []
    while i and j and table[i, j] > 0:
        if own[j - 1] == wanted[i - 1] and table[i, j] == table[i - 1, j - 1] + worth[i - 1]:
            i, j = i - 1, j - 1
            pairs.append((i, j))
        elif table[i, j] == table[i, j - 1] - 1:
            j -= 1
        else:
            i -= 1
    return score, pairs[::-1]


def matches(text: str, spans: list[tuple[int, int]]) -> Iterator[Notice]:
    """Every place among the given words that a template confirms."""
    words = [plain(text[a:b]) for a, b in spans]
    number = {w: k for k, w in enumerate(dict.fromkeys(words))}
    for name, template, wanted, needed in _templates():
        names = {w for w in needed if telling(w)}
        others = int(OTHER * len(wanted)) if len(wanted) >= LONG else 0
        if not names <= number.keys() or len(needed - number.keys()) > others:
            continue
        own = np.array([number[w] for w in words])
        worth = [4 if w in FREE_WORDS else 12 for w in wanted]
        least = sum(worth) - (1 + 6 * (1 - SHARED)) * len(wanted) - 18 * others  # no place below it passes the checks
        while True:
            score, pairs = align(own, [number.get(w, -1) for w in wanted], worth)
            if score < least:
                break
            low, high = pairs[0][1], pairs[-1][1] + 1
            shared, inside = {i for i, _ in pairs}, {j for _, j in pairs}
            lacking = [w for i, w in enumerate(wanted) if i not in shared]
            added = [words[j] for j in range(low, high) if j not in inside]
            own[low] = -2  # the next round aligns other words
            if names & set(lacking) or sum(w not in FREE_WORDS for w in lacking) > others or len(lacking) > (1 - SHARED) * len(wanted) or len(added) > len(wanted):
                continue
            if names and any(map(telling, added)):
                continue
            own[low:high] = -2
            begin, end = spans[low][0], spans[high - 1][1]
            if (saved := savings(text[begin:end], template)) > 0:
                yield Notice(begin, end, name, saved, lacking, added)


def tags(text: str) -> Iterator[Notice]:
    """Every license that an SPDX tag names; exceptions to one are none."""
    for tag in SPDX.finditer(text):
        for part in SPDX_ID.finditer(text, *tag.span(1)):
            if not part[1] and part[2] not in ("AND", "OR", "WITH"):
                saved = savings(tag[0], f"SPDX-License-Identifier: {part[2]}")
                yield Notice(*part.span(2), part[2], saved, [], [])


def regions(text: str) -> Iterator[tuple[int, int]]:
    """The parts of a text near mentions of a license; close ones are joined."""
    begin = end = 0
    for mention in MENTION.finditer(text):
        if end and mention.start() - AROUND > end:
            yield begin, end
            end = 0
        if not end:
            begin = max(0, mention.start() - AROUND)
        end = min(len(text), mention.end() + AROUND)
    if end:
        yield begin, end


def find_notices(text: str) -> list[Notice]:
    """The notices of a text in order, none overlapping another."""
    found = {(-n.saved, 0, *n[:3], (), ()) for n in tags(text)}
    for begin, end in regions(text):
        spans = [m.span() for m in WORD.finditer(text, begin, end)]
        for at in range(0, max(1, len(spans) - REPEATED), PIECE - REPEATED):
            found.update((-n.saved, len(n.lacking) + len(n.added), *n[:3], tuple(n.lacking), tuple(n.added)) for n in matches(text, spans[at : at + PIECE]))
    kept: list[Notice] = []
    for saved, _, begin, end, name, lacking, added in sorted(found):
        at = bisect_left(kept, (begin,))
        if (at == 0 or kept[at - 1].end <= begin) and (at == len(kept) or end <= kept[at].begin):
            kept.insert(at, Notice(begin, end, name, -saved, list(lacking), list(added)))
    return kept


def license_notices(documents: DataFrame) -> DataFrame:
    """One row for each notice: ``doc_id``, ``license``, ``start`` and ``end``
    (characters), ``saved_bytes``, ``lacking`` and ``added`` words."""
    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, license string, start long, end long, saved_bytes long, lacking array<string>, added array<string>"
    names = ["doc_id", "license", "start", "end", "saved_bytes", "lacking", "added"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                rows += [(doc, n.license, n.begin, n.end, n.saved, n.lacking, n.added) for n in find_notices(text)]
            types = [batch.column("doc_id").type, pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.string()), pa.list_(pa.string())]
            yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(list(zip(*rows)) or [[]] * len(names), types)], names)

    mentioned = documents.select("doc_id", "text").where(F.col("text").rlike(f"(?i){MENTION.pattern}"))
    return mentioned.mapInArrow(run, schema)
