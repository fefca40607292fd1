"""Token store: ids equal the tokenizer's own, and the files read back whole and in order."""

from __future__ import annotations

import os
import random
import struct
import zlib

import pytest
from tokenizers import Tokenizer

from assetflow.llm.token_store import PieceEncoder, new_store_path, read_token_store, token_digests, write_token_store


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def odd_texts(n: int) -> list[str]:
    rng = random.Random(9)
    parts = ["word", "Ünï", "don't", "'s", "we'll", " ", "  ", "\n", "\n \n", "\t", "\xa0", "...", "!?", "12", "3.5", "日本", "🙂", "a1b", "<|endoftext|>", "\x1c", "\r\n", " ", "²", "_", "é", "×", "÷", "ß.", "«", "-x", "́"]
    return ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(n)]


def test_pieces_equal_whole_texts(path):
    texts = odd_texts(4000)
    whole = Tokenizer.from_file(path)
    encoder = PieceEncoder(path)
    for _ in range(2):  # the second time from memory
        got = list(encoder.encode(texts))
        assert [g.tolist() for g in got] == [e.ids for e in whole.encode_batch(texts, add_special_tokens=False)]


def test_store_round_trip(spark, path):
    texts = [*odd_texts(300), None, "", "long " * 50_000]
    rows = [(i * 7 % 1009, t, "clash") for i, t in enumerate(texts)] + [(3000, "same", None), (3000, "same", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(5)
    whole, start, want = Tokenizer.from_file(path), 0, []
    for doc_id, text, _ in sorted(rows, key=lambda r: r[0]):
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 2]
        want.append((doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))))
        start += len(ids)
    assert sorted(map(tuple, token_digests(docs, path).collect())) == want


def test_empty_table_and_selective_read(spark, path):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    assert token_digests(docs.limit(0), path).count() == 0
    folder = new_store_path(spark)
    write_token_store(docs, folder, path)
    plan = read_token_store(spark, folder).where("doc_id = 2").select("n_tokens")
    assert [r.n_tokens for r in plan.collect()] == [1]
    scan = plan._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(doc_id,2)" in scan and "tokens:array" not in scan
