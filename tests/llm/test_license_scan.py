"""License notices: exact, altered and foreign wording."""

from __future__ import annotations

from assetflow.llm.license_scan import BSD, BSD_CONDITIONS, NOTICES, NoticeFinder, scan_licenses

TEXTS = {
    1: ("Words first.\nReleased under the MIT License.\nMore words.", ["MIT"]),
    2: ("x LICENSED!! UNDER!! THE!! APACHE!! LICENSE,!! VERSION!! 2.0.!!", ["Apache-2.0"]),
    3: ("This | work | is | licensed | under | the | GNU | General | Public | License, | version | 3. | end", ["GPL-3.0"]),
    4: ("This work is licensed under the GNU General Public License, version 9.", []),
    5: ("Licensed under CC BY-NC 4.0.\n" + "filler " * 900 + "\nLicensed under CC BY 4.0.", ["CC-BY-4.0", "CC-BY-NC-4.0"]),
    6: ("My driving license was issued under the old rules.", []),
    7: (None, []),
    8: ("", []),
    9: (
        "Permission is hereby granted, free of charge, to any person getting a copy of this software and associated documentation files"
        " (the Software), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge,"
        " publish, distribute, sublicense, and/or sell copies of the Software",
        ["MIT"],
    ),
}


def test_notices(spark):
    docs = spark.createDataFrame([(d, t, "clash") for d, (t, _) in TEXTS.items()], "doc_id long, text string, notices string")
    got = {r.doc_id: r for r in scan_licenses(docs).collect()}
    assert {d: r.licenses for d, r in got.items()} == {d: names for d, (_, names) in TEXTS.items()}
    first = got[1].notices[0]
    assert TEXTS[1][0][first.start : first.end] == "Released under the MIT License" and first.changes == []
    assert got[9].notices[0].changes == ["-obtaining", "+getting"]
    assert scan_licenses(docs.limit(0)).count() == 0


LINES = {
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
}


def test_every_kind_of_line_in_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    got = {r.doc_id: r.licenses for r in scan_licenses(docs).collect()}
    expected = {d: {name for line, name in LINES.items() if line in text} for d, text in texts.items()}
    assert set().union(*expected.values()) == set(LINES.values())
    assert {d: names - set(got[d]) for d, names in expected.items() if names - set(got[d])} == {}


def test_reserved_rights(spark):
    texts = ["Copyright (c) 2024 Example Ltd. All rights reserved.", "The table is reserved for all.", "Some rights reserved."]
    got = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.licenses for r in got] == [["LicenseRef-All-Rights-Reserved"], [], []]


GNU = "you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, either version {}"
GNU += " of the License, or (at your option) any later version."
DISCLAIMER = 'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED.'
ENDORSEMENT = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from"
    " this software without specific prior written permission."
)
WORDINGS = [
    ("Released under MIT License", ["MIT"]),
    ("Distributed under the terms of the MIT License.", ["MIT"]),
    ("Licensed under the Apache License 2.0", ["Apache-2.0"]),
    ("Licensed under the Apache License, v2.0", ["Apache-2.0"]),
    ("Released under CC BY 4.0", ["CC-BY-4.0"]),
    ("Licensed under a CC BY-NC-SA 4.0 license", ["CC-BY-NC-SA-4.0"]),
    ("Licensed under CC BY 3.0", ["CC-BY-3.0"]),
    ("Licensed under CC BY 7.0", []),
    ("Licensed under the MIT-0 License.", []),
    ("An article on the MIT License and the Apache License.", []),
    ("Licensed under the Mozilla Public License, Version 2.0.", ["MPL-2.0"]),
    ("Licensed under the Mozilla Public License, Version 7.0.", []),
    ("Distributed under the Boost Software License, Version 1.0.", ["BSL-1.0"]),
    ("Released under the ISC license.", ["ISC"]),
    ("This work is licensed under CC0 1.0 Universal.", ["CC0-1.0"]),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.", ["CC-BY-SA-3.0"]),
    ("Licensed under the MIT License and the Apache License 2.0.", ["Apache-2.0", "MIT"]),
    ("Dual licensed under the MIT and GPL version 2 licenses.", ["GPL-2.0", "MIT"]),
    ("Licensed under GPL-2.0-or-later, MIT/Apache-2.0 or the BSD 3-Clause License.", ["Apache-2.0", "BSD-3-Clause", "GPL-2.0", "MIT"]),
    ("Licensed under the MIT License. The Apache License 2.0 is longer.", ["MIT"]),
    ("SPDX-License-Identifier: MIT", ["MIT"]),
    ("# SPDX-License-Identifier: (GPL-2.0-only OR BSD-2-Clause)", ["BSD-2-Clause", "GPL-2.0"]),
    ('"license": "ISC",', ["ISC"]),
    ("License: GPLv3", ["GPL-3.0"]),
    ("Licensed under GPL-3.0", ["GPL-3.0"]),
    ("This file is not licensed under the MIT License or the Apache License 2.0.", []),
    ("It isn't released under the GNU General Public License, version 3.", []),
    ("Do not copy. Licensed under the MIT License.", ["MIT"]),
    ("Released under an MIT-style license.", []),
    ("This work is licensed under the GNU Free Documentation License, version 3.", []),
    ("This work is licensed under the GNU Lesser General Public License, version 3.", ["LGPL-3.0"]),
    ("This work is licensed under the GNU Affero General Public License, version 3.", ["AGPL-3.0"]),
    (GNU.format("General Public License", "2"), ["GPL-2.0"]),
    (GNU.format("Lesser General Public License", "2.1"), ["LGPL-2.1"]),
    (GNU.format("Affero General Public License", "3"), ["AGPL-3.0"]),
    (f"{BSD}: {BSD_CONDITIONS} {DISCLAIMER}", ["BSD-2-Clause"]),
    (f"{BSD}: {BSD_CONDITIONS} {ENDORSEMENT} {DISCLAIMER}", ["BSD-3-Clause"]),
    (f"All rights reserved. {BSD}: {BSD_CONDITIONS} {DISCLAIMER}", ["BSD-2-Clause", "LicenseRef-All-Rights-Reserved"]),
    (f"{BSD}.", ["LicenseRef-BSD"]),
]


def test_small_words_differ_but_names_do_not(spark):
    docs = spark.createDataFrame([(i, f"{t} More words follow.") for i, (t, _) in enumerate(WORDINGS)], "doc_id long, text string")
    got = {r.doc_id: r.licenses for r in scan_licenses(docs).collect()}
    assert [(t, got[i]) for i, (t, _) in enumerate(WORDINGS)] == WORDINGS


def test_every_template_that_fits_is_confirmed():
    """A notice is found beside another one, although many templates compress the words around it."""
    text = "All rights reserved. Released under the MIT License. See the license file for the full license text."
    found = {name for name, *_ in NoticeFinder(NOTICES, 0.1).find(text)}
    assert found == {"LicenseRef-All-Rights-Reserved", "MIT"}
    lost = [name for name, notice in NOTICES if name not in {n for n, *_ in NoticeFinder(NOTICES, 0.1).find(f"All rights reserved.\n{notice}")}]
    assert lost == []


def test_names_that_share_an_opening_have_places_of_their_own():
    text = "Released under the MIT License and the Apache License 2.0."
    assert [(name, text[a:b]) for name, a, b, _ in NoticeFinder(NOTICES, 0.1).find(text)] == [
        ("MIT", "Released under the MIT License"),
        ("Apache-2.0", "Apache License 2.0"),
    ]
