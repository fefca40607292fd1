"""Language identification: held-out accuracy on invented texts, and texts without a language."""

from __future__ import annotations

import random
import zlib

from assetflow.llm.language_id import fit_language_model, predict_languages

SYLLABLES = {"aa": ["ka", "lo", "ti", "mu"], "bb": ["sch", "ung", "eit", "ver"], "cc": ["ção", "não", "lh", "ê"]}


def test_held_out_accuracy(spark):
    rng = random.Random(4)
    rows = []
    for i in range(600):
        lang = rng.choice(list(SYLLABLES))
        text = " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(rng.choice([2, 30, 400])))
        rows.append((i, text, lang if i % 9 else None, lang))
    odd = [(1000, None, "aa", "und"), (1001, "", "aa", "und"), (1002, "12 - 34 !", "bb", "und"), (None, "schung verheit", None, "bb")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, lang_pred string")
    got = {r.doc_id: r for r in predict_languages(docs).collect()}
    assert len(got) == len(rows) + len(odd)
    assert all(got[d].held_out == (zlib.crc32(str(d).encode()) % 4 == 2) for d in got if d is not None)
    right = [got[d].lang_pred == truth for d, _, _, truth in rows if got[d].held_out]
    assert len(right) > 100 and sum(right) / len(right) > 0.99
    assert [(got[d].lang_pred, truth) for d, _, _, truth in odd if got[d].lang_pred != truth] == []
    assert all(0 <= r.score <= 1 for r in got.values())


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string")
    assert [(r.lang_pred, r.score) for r in predict_languages(docs).collect()] == [("und", 0.0)]
    assert predict_languages(docs.limit(0)).count() == 0


def test_rare_languages_are_learned(spark):
    rows = [(i, "common words", "aa") for i in range(20_000)] + [(100_000 + i, "rare", f"r{i % 5}") for i in range(15)]
    model = fit_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"), max_docs=500)
    assert model.languages == ["aa", "r0", "r1", "r2", "r3", "r4"]
