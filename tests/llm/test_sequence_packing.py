"""Packing: every token once, full windows, BM25 as a plain formula gives it, similar documents side by side."""

from __future__ import annotations

import math
import os
import random
import struct
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from assetflow.llm.sequence_packing import Index, document_frequencies, fill_windows, pack_documents, packed_pieces
from assetflow.llm.word_tokens import WordEncoder


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_words_equal_whole_texts(path):
    rng = random.Random(3)
    parts = ["Word", "Ünï", "don't", "'s", "we'll", " ", "  ", "\n", "\t", "\xa0", "...", "12", "3.5", "日本", "🙂", "a1b", "<|endoftext|>", "\x1c", "²", "_", "É", "×", "ß.", "-x", "́", "Σ", "İ", "'"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(5000)]
    whole = Tokenizer.from_file(path)
    got = list(WordEncoder(path).encode(texts))
    assert [g.tolist() for g in got] == [e.ids for e in whole.encode_batch(texts, add_special_tokens=False)]


def test_index_ranks_as_the_formula():
    rng = np.random.default_rng(5)
    tokens = [rng.integers(0, 40, size=rng.integers(1, 30)) for _ in range(60)]
    frequency = np.array([sum(term in t for t in tokens) for term in range(40)]) + 1
    n, mean = 90, 14.5
    index, unused = Index(tokens, n, mean, frequency), np.ones(60, dtype=bool)
    for seed in (3, 17, 44):
        unused[seed] = False
        score = np.zeros(60)
        for other in np.flatnonzero(unused):
            for term in set(tokens[seed].tolist()):
                rarity = math.log((n - frequency[term] + 0.5) / (frequency[term] + 0.5))
                count = (tokens[other] == term).sum()
                if rarity > 0:
                    score[other] += rarity * count * 2.2 / (count + 1.2 * (0.25 + 0.75 * len(tokens[other]) / mean))
        got = index.neighbours(seed, unused)
        assert sorted(got.tolist()) == np.flatnonzero(score).tolist()
        assert np.allclose(score[got], np.sort(score[score > 0])[::-1])
        unused[: 10 * seed // 4] = False  # later searches pass over an index filed anew


def test_windows_hold_similar_documents():
    rng = np.random.default_rng(6)
    topic = rng.permutation(np.repeat(np.arange(8), 16))
    tokens = [100 * t + rng.integers(0, 12, size=16) for t in topic]
    frequency = np.bincount(np.concatenate([np.unique(t) for t in tokens]), minlength=800)
    windows = list(fill_windows(Index(tokens, 128, 16.0, frequency), np.full(128, 16), 64))
    assert all(sum(p[2] for p in w) == 64 for w in windows) and len(windows) == 32
    assert all(len({topic[p[0]] for p in w}) == 1 for w in windows)


def check_packed(pieces, docs, path, window=4096):
    """``pieces``: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset."""
    whole = Tokenizer.from_file(path)
    ids = {i: [*whole.encode(t or "", add_special_tokens=False).ids, 2] for i, t in docs}
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
        own = ids[p.doc_id][p.start : p.start + p.length]
        assert p.doc_tokens == len(ids[p.doc_id]) and len(own) == p.length > 0
        assert p.ids_crc32 == zlib.crc32(struct.pack(f"<{len(own)}I", *own))
    assert set(by_doc) == set(ids)
    for group, key in ((by_doc, "start"), (by_sequence, "offset")):
        for own in group.values():
            at = 0
            for p in sorted(own, key=lambda p: getattr(p, key)):
                assert getattr(p, key) == at
                at += p.length
    assert all(sum(p.length for p in by_doc[i]) == len(ids[i]) for i in ids)
    lengths = [sum(p.length for p in own) for own in by_sequence.values()]
    assert all(n <= window and n & (n - 1) == 0 for n in lengths)
    return lengths


def test_table(spark, path):
    rng = random.Random(8)
    words = ["alpha", "Beta", "gamma,", "delta", "naïve", "12", "we'll"]
    docs = [(i, " ".join(rng.choices(words, k=rng.randrange(400)))) for i in range(300)]
    docs += [(1000, None), (1001, ""), (1002, "long " * 150_000), (1003, "same text"), (1004, "same text")]
    frame = spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, tokens string").repartition(4)
    lengths = check_packed(packed_pieces(frame, path).collect(), docs, path)
    assert lengths.count(4096) >= sum(lengths) // 4096 - 2
    small = pack_documents(frame.where("doc_id < 300"), path, window=64, shard_tokens=5000).selectExpr("sequence_id >> 32 AS shard", "size(tokens) AS n")
    assert small.where("n > 64").count() == 0 and small.select("shard").distinct().count() > 5


def test_document_frequencies(spark, monkeypatch):
    from assetflow.llm import sequence_packing

    monkeypatch.setattr(sequence_packing, "SORTED_TOKENS", 7)
    rows = [([1, 2, 2, 3],), ([2] * 20,), ([5],), ([3, 1],), ([1] * 7,)]
    n, mean, frequency = document_frequencies(spark.createDataFrame(rows, "tokens array<int>").repartition(2))
    assert (n, mean, frequency.tolist()) == (5, 34 / 5, [0, 3, 2, 2, 0, 1])


def test_odd_tables(spark, path):
    schema = "doc_id long, text string"
    assert packed_pieces(spark.createDataFrame([], schema), path).collect() == []
    rows = [(None, "a b"), (None, "a b"), (7, "a b"), (7, "a b")]
    sums = packed_pieces(spark.createDataFrame(rows, schema), path).groupBy("doc_id", "doc_tokens").sum("length").collect()
    assert sorted((doc_id or 0, tokens, n) for doc_id, tokens, n in sums) == [(0, 3, 6), (7, 3, 6)]
