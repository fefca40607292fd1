"""Personal data: pattern spans against plain regular expressions, and spans that only the model finds.

All addresses and numbers are made up for the test.
"""

from __future__ import annotations

import hashlib
import random
import re

from assetflow.llm.personal_data import luhn, pattern_spans, personal_data_report, spelled

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def expected(text: str) -> str:
    out = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            fits = {
                "email": True,
                "ip": all(int(p) <= 255 for p in m.group().split(".")) if kind == "ip" else False,
                "card": 16 <= len(digits) <= 19 and luhn(digits),
                "phone": 8 <= len(digits) <= 15,
            }
            if fits[kind]:
                out.append(f"{kind}:{m.start()}:{m.end()}")
    return ",".join(out)


def test_patterns_equal_plain_expressions():
    rng = random.Random(6)
    parts = ["a.b", "@", "x-y", ".com", "..", "+1", "+", "4111 1111 1111 1111", "4111111111111111", "10.0.0.1", "256.1.1.1", "1.2.3.4.5.6.7.8", " ", "-", "(030)", "555-01", "é", "\n", "7", "12", "0001.2.3.4"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randrange(1, 10)))
        assert spelled(pattern_spans(text)) == expected(text), text


def test_report(spark):
    rng = random.Random(1)
    number = lambda n: "".join(rng.choices("0123456789", k=n))

    def card():
        start = number(15)
        return next(start + c for c in "0123456789" if luhn(start + c))

    rows = []
    for i in range(400):
        piece = rng.choice([f"+1 ({number(3)}) 555-{number(4)}", f"u.{number(2)}@mail{number(1)}.example.com", f"{rng.randrange(256)}.7.1.{rng.randrange(256)}", card(), number(16), f"v{number(1)}.{number(1)}"])
        rows.append((i, f"some words {piece} and more", "clash"))
    one, two = card(), card()
    odd = {1000: f"pair {one} {two} here", 1001: None, 1002: "", 1003: "no data at all", 1004: "call (212) 555-0199 now", 1005: "1" * 50_000 + "a" * 50_000 + "@"}
    docs = spark.createDataFrame(rows + [(d, t, None) for d, t in odd.items()], "doc_id long, text string, spans string")
    got = {r.doc_id: r for r in personal_data_report(docs).collect()}
    for doc_id, text, _ in rows:
        base = expected(text)
        assert got[doc_id].base_sha256 == hashlib.sha256(base.encode()).hexdigest()
        assert got[doc_id].n_phone == base.count("phone:") and set(filter(None, base.split(","))) <= set(got[doc_id].spans.split(","))
    # Two card numbers in a row are one run of digits for the pattern.
    assert (got[1000].n_card, got[1000].spans) == (0, "card:5:21,card:22:38")
    assert [got[d].spans for d in (1001, 1002, 1003, 1005)] == [""] * 4
    assert got[1004].spans == "phone:5:19"
    assert personal_data_report(docs.limit(0)).count() == 0
