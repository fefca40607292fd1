"""License notices in texts, ranked by conditional compression.

A passage around each word that hints at a license is compressed on its own and
again with every known notice as a raw zstandard dictionary.  All notices that
save bytes are candidates, and the one whose wording differs least is confirmed
if the differences are within a small share of its words.  "Licensed under", its
variants and tags such as "SPDX-License-Identifier:" count as one opening, which
may serve several names.
"""

from __future__ import annotations

import re
from collections import Counter
from difflib import SequenceMatcher

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

#: Kinds of Creative Commons licenses, with their names in full.
CC = [
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
]
GNU = [
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
]
#: Names that notices call licenses by, with the SPDX identifier of each.
NAMES = [
    ("MIT", "MIT License"),
    ("MIT", "MIT"),
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("Apache-2.0", "Apache 2.0"),
    *((f"BSD-{n}-Clause", name) for n in (2, 3) for name in (f"BSD {n}-Clause", f"BSD {n}-Clause License", f"{n}-Clause BSD")),
    ("MPL-2.0", "Mozilla Public License, Version 2.0"),
    ("MPL-2.0", "MPL 2.0"),
    ("EPL-2.0", "Eclipse Public License, Version 2.0"),
    ("EPL-2.0", "EPL 2.0"),
    ("ISC", "ISC License"),
    ("ISC", "ISC"),
    ("BSL-1.0", "Boost Software License, Version 1.0"),
    ("BSL-1.0", "BSL 1.0"),
    ("CC0-1.0", "CC0 1.0"),
    ("CC0-1.0", "CC0"),
    *(
        (f"CC-{kind}-{version}", f"{name} {version}")
        for version in ("2.0", "2.5", "3.0", "4.0")
        for kind, full in CC
        for name in (f"CC {kind}", f"Creative Commons {full}")
    ),
    *((spdx, f"{name}, version {version}") for spdx, name, version in GNU),
    *((spdx, f"{spdx.split('-')[0]}{v}{version}") for spdx, _, version in GNU for v in (" ", "v")),
]
BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following"
    " conditions are met"
)
BSD_CONDITIONS = (
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."
    " Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer"
    " in the documentation and/or other materials provided with the distribution."
)
#: Wording of common notices by SPDX identifier; what has none takes a name of the form that SPDX leaves to users.
NOTICES = [
    *((spdx, f"Licensed under the {name}.") for spdx, name in NAMES),  # in place of every OPENING
    *(
        (
            spdx,
            f"you can redistribute it and/or modify it under the terms of the {name} as published by the Free Software Foundation,"
            f" either version {version} of the License, or (at your option) any later version.",
        )
        for spdx, name, version in GNU
    ),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation"
        " files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy,"
        " modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    (
        "Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
    ),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided"
        " that the above copyright notice and this permission notice appear in all copies.",
    ),
    (
        "BSD-2-Clause",
        f"{BSD}: {BSD_CONDITIONS} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED"
        " WARRANTIES",
    ),
    (
        "BSD-3-Clause",
        f"{BSD}: {BSD_CONDITIONS} Neither the name of the copyright holder nor the names of its contributors may be used to endorse or"
        " promote products derived from this software without specific prior written permission.",
    ),
    ("LicenseRef-BSD", BSD),  # the sentence alone does not tell which of the BSD licenses follows
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    (
        "LicenseRef-All-Rights-Reserved",
        "No part of this publication may be reproduced, distributed, or transmitted in any form or by any means, without the prior"
        " written permission of the publisher",
    ),
]
#: Words that tell one license from another, besides numbers.
TELLING = frozenset(
    "mit apache bsd clause general lesser library affero gpl lgpl agpl gplv lgplv agplv mozilla mpl eclipse epl isc boost bsl cc creative"
    " commons attribution noncommercial sharealike noderivatives nc sa nd no".split()
)
#: Words that come and go in short notices without changing what they say.
SMALL = frozenset("a an the this these is are work licensed released distributed terms of version v gnu osi approved".split())
#: Words between two names that share an opening, ends of a name among them.
JOINING = frozenset("and or the a an either under 0 later only any version license licence international unported generic".split())
HINT = re.compile(r"licen[cs]e|permission (?:is hereby|to use)|redistribut|reserved|reproduced|source code form|\bcc\b|\bgnu\b", re.IGNORECASE)
#: What introduces the name of a license: a grant, or the tag of a file header or package description.
OPENING = (
    r"(?:this\W+work\W+is\W+)?(?:licen[cs]ed|released|distributed|published|available|provided|offered)\W+under\b"
    r"(?:\W+(?:the|a|an|either|both|terms|conditions|of)\b)*"
    r"|(?:spdx-)?licen[cs]e(?:-identifier)?[\"']?\s*[:=]"
)
WORD = re.compile(rf"(?P<opening>{OPENING})|[^\W\d_]+|\d+", re.IGNORECASE)
#: Before a notice, words that deny it; after it, what makes its name that of another license.
DENIED = re.compile(r"(?:\b(?:not|never|nor|no\s+longer|cannot)|n['\u2019]t)(?:\s+(?:be|been|yet|currently))*\s+$", re.IGNORECASE)
GOES_ON = re.compile(r"-\d|(?<=\d)\.\d*[1-9]|[-\s](?:style|like|compatible)\b", re.IGNORECASE)
SENTENCE_END = re.compile(r"[.!?;]\s|\n\s*\n")
FOUND = ArrayType(
    StructType().add("license", StringType()).add("start", IntegerType()).add("end", IntegerType()).add("changes", ArrayType(StringType()))
)


class Words:
    """The words of a stretch of text in lower case, with their places; every opening reads "licensed under"."""

    def __init__(self, text: str, start: int = 0, end: int | None = None) -> None:
        self.text = text
        self.words: list[str] = []
        self.places: list[tuple[int, int]] = []
        for m in WORD.finditer(text, start, len(text) if end is None else end):
            words = ["licensed", "under"] if m["opening"] else [m[0].lower()]
            self.words += words
            self.places += [m.span()] * len(words)

    def denied(self, first: int) -> bool:
        start = self.places[first][0]
        return bool(DENIED.search(self.text[max(0, start - 40) : start]))

    def goes_on(self, end: int) -> bool:
        return bool(GOES_ON.match(self.text, self.places[end - 1][1]))

    def next_name(self, end: int) -> int | None:
        """The word after ``end`` at which another name may follow in the same sentence."""
        for k in range(end, len(self.words)):
            if SENTENCE_END.search(self.text, self.places[k - 1][1], self.places[k][0]):
                return None
            if self.words[k] not in JOINING:
                return k
        return None


class NoticeFinder:
    """Finds notices in one text after another."""

    def __init__(self, notices: list[tuple[str, str]], tolerance: float) -> None:
        import zstandard

        self.plain = zstandard.ZstdCompressor(level=3)
        self.notices = []
        for name, text in notices:
            words = Words(text).words
            raw = zstandard.ZstdCompressionDict(" ".join(words).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            self.notices.append((name, words, zstandard.ZstdCompressor(level=3, dict_data=raw)))
        self.reach = max(len(words) for _, words, _ in self.notices)
        self.counts = [Counter(words) for _, words, _ in self.notices]
        self.tolerance = tolerance

    def find(self, text: str) -> list[tuple[str, int, int, list[str]]]:
        out: list[tuple[str, int, int, list[str]]] = []
        for start, end in self._passages(text):
            passage = Words(text, start, end)
            places = passage.places
            out += [(name, places[a][0], places[b - 1][1], changes) for name, a, b, changes in self._confirm(passage)]
        return out

    def _passages(self, text: str) -> list[tuple[int, int]]:
        """Stretches of text that reach one long notice to either side of a hint, merged."""
        out: list[tuple[int, int]] = []
        chars = 12 * self.reach
        for m in HINT.finditer(text):
            a, b = max(0, m.start() - chars), min(len(text), m.end() + chars)
            if out and a <= out[-1][1]:
                out[-1] = (out[-1][0], b)
            else:
                out.append((a, b))
        return out

    def _confirm(self, passage: Words) -> list[tuple[str, int, int, list[str]]]:
        """Notices within the passage as (name, first word, end, changes), best first at each place."""
        out = []
        words = passage.words
        taken = 0
        for spot in [i for i, w in enumerate(words) if HINT.match(w) or w in ("permission", "source")]:
            if spot < taken:
                continue
            low, high = max(taken, spot - self.reach), min(len(words), spot + self.reach)
            fits = [f for f in self._fits(words[low:high], spot - low) if not passage.goes_on(low + f[2])]
            if not fits:
                continue
            name, a, b, changes = fits[0]
            found = [(name, low + a, low + b, changes)]
            taken = low + b
            if words[low + a : low + a + 2] == ["licensed", "under"]:
                found += self._further_names(passage, taken)
                taken = found[-1][2]
            if not passage.denied(low + a):
                out += found
        return out

    def _further_names(self, passage: Words, end: int) -> list[tuple[str, int, int, list[str]]]:
        """Names after a notice that share its opening, each read as if the opening stood before it."""
        out: list[tuple[str, int, int, list[str]]] = []
        while (first := passage.next_name(end)) is not None:
            words = ["licensed", "under", *passage.words[first : first + self.reach]]
            fits = [f for f in self._fits(words, 0) if f[2] > 2 and not passage.goes_on(first + f[2] - 2)]
            if not fits:
                break
            name, _, b, changes = fits[0]
            end = first + b - 2
            out.append((name, first, end, changes))
        return out

    def _fits(self, words: list[str], spot: int) -> list[tuple[str, int, int, list[str]]]:
        """Notices around word ``spot`` that save bytes and keep their wording, the longest and then the closest first."""
        fitting: set[int] = set()
        # Short notices stand out in a narrow window, and notices that share their middle in a wide one.
        for before, after in ((6, 6), (12, 40)):
            near = " ".join(words[max(0, spot - before) : spot + after]).encode()
            alone = len(self.plain.compress(near))
            fitting |= {k for k, (_, _, c) in enumerate(self.notices) if len(c.compress(near)) < alone}
        fits = []
        present = Counter(words)
        for k in sorted(fitting):
            name, notice, _ = self.notices[k]
            # No wording can leave out fewer words than those that are not there at all.
            if (self.counts[k] - present).total() > most_changes(notice, self.tolerance):
                continue
            a, b, changes = wording(words, notice, spot)
            if a <= spot < b and same_license(notice, changes, self.tolerance):
                fits.append((-len(notice), len(changes), name, a, b, changes))
        return [tuple(fit[2:]) for fit in sorted(fits)]


def same_license(notice: list[str], changes: list[str], tolerance: float) -> bool:
    """Whether a notice with these changed words still names the same license.

    Up to ``tolerance`` of its words may differ, and in notices that call a license by
    name or are short also a third (at least two) that are small.  Its numbers stay, and no word of
    a license's name comes or goes where the notice gives a name.
    """
    named = not TELLING.isdisjoint(notice)
    if any(c[1:].isdigit() and (named or c[0] == "-") or named and c[1:] in TELLING for c in changes):
        return False
    small = sum(c[1:] in SMALL for c in changes) if named or tolerance * len(notice) < 1 else 0
    return small <= small_changes(notice) and len(changes) - small <= tolerance * len(notice)


def small_changes(notice: list[str]) -> int:
    return max(2, len(notice) // 3)


def most_changes(notice: list[str], tolerance: float) -> float:
    """No notice is confirmed with more changed words than this."""
    return small_changes(notice) + tolerance * len(notice)


def wording(words: list[str], notice: list[str], spot: int) -> tuple[int, int, list[str]]:
    """Where the notice stands around word ``spot``, and each word that differs: "-" left out, "+" put in."""
    # The notice may begin at any place that lets one of its words fall on the spot.
    starts = {spot - k for k, w in enumerate(notice) if w == words[spot]} or {spot}
    best: tuple[int, int, int, list[str]] | None = None
    for start in sorted(starts):
        a = max(0, start - 2)
        part = words[a : max(a, start + len(notice) + 2)]
        matches = [m for m in SequenceMatcher(None, part, notice, autojunk=False).get_matching_blocks() if m.size]
        if not matches:
            continue
        first, last = matches[0], matches[-1]
        changes = [f"-{w}" for w in notice[: first.b]]
        for one, two in zip(matches, matches[1:], strict=False):
            changes += [f"-{w}" for w in notice[one.b + one.size : two.b]] + [f"+{w}" for w in part[one.a + one.size : two.a]]
        changes += [f"-{w}" for w in notice[last.b + last.size :]]
        if best is None or len(changes) < best[0]:
            best = (len(changes), a + first.a, a + last.a + last.size, changes)
    return best[1:] if best else (spot, spot + 1, [f"-{w}" for w in notice])


def license_notices(notices: list[tuple[str, str]] | None = None, tolerance: float = 0.1):
    """A function of a text column that gives the notices found: license, start, end (characters) and changed words.

    A notice is confirmed if at most ``tolerance`` of its words differ, and none that tells
    its license from another; see ``same_license``.  Names that share one opening are
    notices of their own, and a notice that the text denies ("not licensed under") is none.
    Null and empty texts have none.
    """
    finders: list[NoticeFinder] = []

    @F.pandas_udf(FOUND)
    def find(text: pd.Series) -> pd.Series:
        if not finders:
            finders.append(NoticeFinder(notices or NOTICES, tolerance))
        return text.map(lambda t: [dict(zip(FOUND.elementType.names, f, strict=True)) for f in finders[0].find(t)] if t else [])

    return find


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per document (doc_id, text): doc_id, licenses (distinct names, sorted), n_notices and notices."""
    found: Column = license_notices()("text")
    return docs.select("doc_id", found.alias("notices")).select(
        "doc_id", F.array_sort(F.array_distinct("notices.license")).alias("licenses"), F.size("notices").cast("long").alias("n_notices"), "notices"
    )
