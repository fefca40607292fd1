"""Near-duplicate groups against a brute-force comparison of all sets."""

from __future__ import annotations

import random

import pytest

from assetflow.llm.components import connected_components
from assetflow.llm.near_duplicates import Signatures, near_duplicates

SCHEMA = "doc_id long, text string, source string"


def expected_groups(rows: list[tuple], width: int, percent: int) -> dict[int, tuple[int, int]]:
    """doc_id -> (set size, smallest reachable doc_id), comparing every pair."""
    sets = {}
    for doc_id, text, *_ in rows:
        words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
        n = min(width, len(words))
        sets[doc_id] = {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if words else set()
    group = {d: d for d in sets}

    def root(d):
        while group[d] != d:
            d = group[d]
        return d

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                group[high] = low
    return {d: (len(s), root(d)) for d, s in sets.items()}


def edited(rng: random.Random, words: list[str], share: float) -> str:
    return " ".join(f"w{rng.randrange(10**6)}" if rng.random() < share else w for w in words)


@pytest.mark.parametrize("width", [2, 5])
def test_groups_equal_brute_force(spark, width):
    rng = random.Random(width)
    rows = [(1, None, "a"), (2, "", "a"), (3, "  \n\t", None), (4, "One", "a"), (5, "one", "a"), (6, "Ärger", "b"), (7, "ärger", "b")]
    for base in range(12):
        words = [f"b{rng.randrange(400)}" for _ in range(rng.choice([3, 40, 150, 600]))]
        for copy in range(rng.choice([1, 2, 3, 40])):
            rows.append((100 * base + 10 + copy, edited(rng, words, rng.choice([0, 0.01, 0.03, 0.06])), "c"))
    got = {r.doc_id: r for r in near_duplicates(spark.createDataFrame(rows, SCHEMA), width, 80).collect()}
    want = expected_groups(rows, width, 80)
    assert {d: (r.n_shingles, r.component_id) for d, r in got.items()} == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())


def test_null_and_repeated_ids(spark):
    rows = [(None, "a b c d e f", "x"), (5, "a b c d e f", "x"), (5, "a b c d e f", "x"), (9, "a b c d e f", "x"), (5, "q r s t u v", None), (12, "q r s t u v", None)]
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in got) == [
        (0, None, True), (5, 5, True), (5, 5, True), (5, 5, True), (9, 5, False), (12, 5, False),
    ]


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_plan_keeps_the_pigeonhole_promise():
    rng = random.Random(3)
    how = Signatures(symbols=24, chunks=6, max_distance=8)
    for _ in range(2000):
        wrong = set(rng.sample(range(24), 8))
        assert any(not wrong & set(key) for key in how.plan())


def test_components_of_a_long_chain(spark):
    chain = list(range(60))
    random.Random(1).shuffle(chain)
    links = [*zip(chain, chain[1:], strict=False), (100, 101), (101, 100), (7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{n: 0 for n in range(60)}, 100: 100, 101: 100}
