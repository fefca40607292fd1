"""Toxicity: held-out accuracy on invented texts in which made-up words mark the toxic ones."""

from __future__ import annotations

import random
import zlib

from assetflow.llm.toxicity import score_toxicity


def test_held_out_accuracy(spark):
    rng = random.Random(3)
    rows, labels, truth = [], [], {}
    for i in range(3000):
        words = [f"{rng.choice('abcdefg')}{rng.randrange(300)}" for _ in range(rng.choice([5, 50, 400]))]
        truth[i] = rng.random() < 0.12
        if truth[i]:
            for _ in range(rng.choice([2, 4, 8])):
                words.insert(rng.randrange(len(words)), rng.choice(["zorkface", "blargh", "qqvile" + rng.choice("xyz")]))
        rows.append((i, " ".join(words), "clash"))
        if rng.random() < 0.5:
            labels.append((i, int(truth[i])))
    rows += [(9000, None, None), (9001, "", None), (None, "zorkface blargh", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    marks = spark.createDataFrame([*labels, (9001, None)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in score_toxicity(docs, marks).collect()}
    assert len(got) == len(rows) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in got.values())
    assert all(r.held_out == (zlib.crc32(str(d).encode()) % 3 == 1) for d, r in got.items() if d is not None)
    held = [d for d in truth if got[d].held_out]
    caught = sum(got[d].predicted for d in held if truth[d]) / sum(truth[d] for d in held)
    wrong = sum(got[d].predicted for d in held if not truth[d]) / len(held)
    assert caught > 0.9 and wrong < 0.01
    assert got[9000].score == got[9001].score and got[9000].predicted == 0 and got[None].predicted == 1


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "text")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r.predicted for r in score_toxicity(docs, none).collect()] == [0]
    assert score_toxicity(docs.limit(0), none).count() == 0
