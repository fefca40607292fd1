"""Source mixing: targets against step-by-step resharing, copies against the promises of the method."""

from __future__ import annotations

import random
import re

import pytest

from assetflow.llm.source_mixing import mix_sources, source_targets

SCHEMA = "doc_id long, text string, source string, target string"


def reshared(sizes: list[int], weights: list[int], limit: int) -> list[float]:
    """Targets found by handing the excess on until no source is above its limit."""
    full: set[int] = set()
    while True:
        left = sum(sizes) - sum(limit * sizes[i] for i in full)
        weight = sum(w for i, w in enumerate(weights) if i not in full)
        out = [limit * s if i in full else left * weights[i] / weight for i, s in enumerate(sizes)]
        over = {i for i, t in enumerate(out) if i not in full and t > limit * sizes[i]}
        if not over:
            return out
        full |= over


@pytest.mark.parametrize("sizes", [[10, 10, 10], [1, 1000, 1000, 5], [0, 7], [3], [5, 500, 2, 900, 10, 1, 1]])
def test_targets_equal_resharing(spark, sizes):
    names = [*(f"s{i}" for i in range(len(sizes) - 1)), None]
    rows = spark.createDataFrame(list(zip(names, sizes, strict=True)), "source string, source_size long")
    got = {r.source: r.target for r in source_targets(rows, (5, 2, 1), 3).collect()}
    want = reshared(sizes, [(5, 2, 1)[i % 3] for i in range(len(sizes))], 3)
    assert [got[n] for n in names] == pytest.approx(want)


def test_mix_keeps_near_targets(spark):
    rng = random.Random(5)
    rows = [(i, "w " * rng.choice([1, 5, 30, 80]), rng.choice(["a", "a", "a", "b", "c", "é", None]), "clash") for i in range(4000)]
    rows += [(7, "twice \x0b given", "b", None), (7, "twice \x0b given", "b", None), (None, None, "c", None), (9001, "", None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = mix_sources(docs).collect()
    assert len(got) == len(rows)
    assert sorted((r.doc_id or 0, r.size) for r in got) == sorted((r[0] or 0, len(re.findall(r"[^ \t-\r]+", r[1] or ""))) for r in rows)
    for source in {r.source for r in got}:
        own = [r for r in got if r.source == source]
        assert own[0].source_size == sum(r.size for r in own)
        assert abs(sum(r.taken for r in own) - own[0].target) <= 2 * 80
    assert all(0 <= r.copies <= 3 and r.taken == r.copies * r.size for r in got)
    again = mix_sources(docs.repartition(7)).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))


def test_empty_table_and_tables_without_words(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = mix_sources(spark.createDataFrame([(1, "", "a", ""), (2, None, None, "")], SCHEMA)).collect()
    assert [(r.size, r.target, r.taken) for r in rows] == [(0, 0.0, 0)] * 2
