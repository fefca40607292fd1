"""Benchmark overlap against a plain search for every window in every text."""

from __future__ import annotations

import hashlib
import random
import re

from assetflow.llm.benchmark_overlap import benchmark_overlap, overlap_report

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def expected(text, items):
    own, hit, names = words(text), set(), set()
    for name, item in items:
        w = words(item)
        n = min(13, len(w))
        windows = {tuple(w[i : i + n]) for i in range(len(w) - n + 1)} if n else set()
        for i in range(len(own) - n + 1):
            if n and tuple(own[i : i + n]) in windows:
                hit.update(range(i, i + n))
                names.add(str(name))
    digest = hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
    return len(own), len(hit), len(names), digest, bool(hit) and 20 * len(hit) >= len(own)


def tables(spark):
    rng = random.Random(2)
    make = lambda n: " ".join(rng.choice(["Uno", "zwei", "drei3", "vïer", "fünf", "six", "É"]) + rng.choice(["", ",", ".", "'s"]) for _ in range(n))
    items = [(i, make(rng.choice([1, 3, 12, 13, 14, 40]) + 0 if i % 3 else 30)) for i in range(1, 12)] + [(12, None), (13, "..."), (2, make(20)), (14, "Ünique Short")]
    docs = [(1, None, "x"), (2, "", "x"), (3, "-- !!", None), (4, "a ünique, SHORT one", "x"), (4, "a ünique, SHORT one", "x")]
    for i in range(10, 60):
        parts = [" ".join(f"q{rng.randrange(99)}" for _ in range(rng.choice([0, 5, 300]))) for _ in range(3)]
        piece = words(rng.choice(items)[1] or "x")
        at = rng.randrange(len(piece) + 1) if i % 2 else 0
        docs.append((i, "\n".join([parts[0], "; ".join(piece[at:]).upper(), parts[1], " ".join(piece[: at + 13]), parts[2]]), "x"))
    return docs, items, spark.createDataFrame(docs, "doc_id long, text string, items string"), spark.createDataFrame(items, "item_id long, text string")


def test_report_equals_plain_search(spark):
    docs, items, docs_df, items_df = tables(spark)
    got = sorted((r.doc_id, r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in overlap_report(docs_df, items_df).collect())
    low = "".maketrans({c: chr(ord(c) + 32) for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
    assert got == sorted((d, *expected(t.translate(low) if t else t, items)) for d, t, _ in docs)


def test_blocks_give_the_same_result(spark):
    _, _, docs, items = tables(spark)
    one = benchmark_overlap(docs, items).select("doc_id", "overlap").collect()
    many = benchmark_overlap(docs, items, block_chars=400).select("doc_id", "overlap").collect()
    assert sorted(map(str, one)) == sorted(map(str, many))


def test_empty_tables(spark):
    _, _, docs, items = tables(spark)
    assert overlap_report(docs.limit(0), items).count() == 0
    assert {r.n_items for r in overlap_report(docs, items.limit(0)).collect()} == {0}
