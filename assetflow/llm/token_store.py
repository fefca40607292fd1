"""Token ids as Parquet list columns that can be read selectively.

A token store is a folder of Parquet files in ascending doc_id order.  Each row
is one document: its id, its number of tokens, its place in the stream of all
tokens, and the list of its ids.  Ids are dictionary encoded with delta encoding
behind it, row groups and pages have set sizes, and the page indexes written
beside them let a reader skip to the rows and columns it asks for.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from assetflow.config import checkpoint_dir
from assetflow.llm.shingles import released, slice_hashes

END_ID = 2
#: Texts encoded at once.
CALL_TEXTS = 150
#: Pieces whose ids a task remembers (about 40 bytes each) before it starts afresh.
MEMORY_PIECES = 1_500_000
#: Pieces given to the tokenizer in one call, whose result objects are large.
CALL_PIECES = 10_000
WRITE_OPTIONS = {
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "true",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "compression": "snappy",
}

_byte = np.arange(256)
_WHITE = np.isin(_byte, [32, 10])
# ASCII letters; those of the Latin-1 range are the bytes after 0xC3, but for the signs of times and division.
_LETTER = ((_byte | 32) >= 97) & ((_byte | 32) <= 122)
_PUNCT = (_byte > 32) & (_byte < 127) & ~_LETTER & ~((_byte >= 48) & (_byte <= 57))
#: White space other than blanks and line ends, controls, and the end-of-text mark: such texts are encoded in one piece.
_UNUSUAL = re.compile(r"[\x00-\x09\x0b-\x1f\x7f-\xa0\u1680\u180e\u2000-\u200f\u2028-\u202f\u205f-\u206f\u3000\ufeff]")
_MARK = "<|"


class PieceEncoder:
    """Encodes texts with a byte-level BPE tokenizer, each distinct piece of text once.

    Such a tokenizer never merges across the start of a blank run after a visible
    character, nor between a Latin-1 letter and a following ASCII punctuation mark.
    Texts are cut there, and the ids of each piece are remembered under its hash.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self._forget()

    def _forget(self) -> None:
        self.known = np.empty(0, dtype=np.uint64)
        self.at = np.empty(0, dtype=np.int64)
        self.size = np.empty(0, dtype=np.int64)
        self.ids = np.empty(0, dtype=np.int32)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, values: np.ndarray, pieces: list[str]) -> None:
        ids, sizes = [self.ids], []
        for k in range(0, len(pieces), CALL_PIECES):
            found = self._encode(pieces[k : k + CALL_PIECES])
            sizes += map(len, found)
            ids.append(np.fromiter(chain.from_iterable(found), dtype=np.int32))
        size = np.array(sizes, dtype=np.int64)
        at = len(self.ids) + np.cumsum(size) - size
        self.ids = np.concatenate(ids)
        where = np.searchsorted(self.known, values)
        self.known, self.at, self.size = (
            np.insert(old, where, new) for old, new in ((self.known, values), (self.at, at), (self.size, size))
        )

    def _usual(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in one array, and their number per text."""
        joined = "\n".join(texts).encode() + b"\n"
        raw = np.frombuffer(joined, dtype=np.uint8)
        white = _WHITE[raw]
        cut = np.zeros(len(raw) + 1, dtype=bool)
        letter = _LETTER[raw]
        letter[1:] |= (raw[:-1] == 0xC3) & (raw[1:] != 0x97) & (raw[1:] != 0xB7)
        cut[1:-1] = (~white[:-1] & white[1:]) | (letter[:-1] & _PUNCT[raw[1:]])
        bounds = np.cumsum([0, *(len(t.encode()) + 1 for t in texts)])
        cut[bounds] = True
        cut[bounds[1:] - 1] = True
        starts = np.flatnonzero(cut[:-1])
        ends = np.append(starts[1:], len(raw))
        real = np.ones(len(raw), dtype=bool)
        real[bounds[1:] - 1] = False  # the separators
        keep = real[starts]
        starts, ends = starts[keep], ends[keep]
        values = slice_hashes(raw, starts, ends)
        order = np.argsort(values)
        ordered = values[order]
        change = np.ones(len(values), dtype=bool)
        change[1:] = ordered[1:] != ordered[:-1]
        distinct, one = ordered[change], order[change]  # any piece of a hash stands for the others
        back = np.empty(len(values), dtype=np.int64)
        back[order] = np.cumsum(change) - 1
        if len(self.known) > MEMORY_PIECES:
            self._forget()
        new = np.ones(len(distinct), dtype=bool)
        if len(self.known):
            new = self.known.take(np.searchsorted(self.known, distinct), mode="clip") != distinct
        if new.any():
            self._learn(distinct[new], [joined[a:b].decode() for a, b in zip(starts[one[new]], ends[one[new]], strict=True)])
        slot = np.searchsorted(self.known, distinct)[back]
        size, at = self.size[slot], self.at[slot]
        upto = np.cumsum(size)
        ids = self.ids[np.repeat(at - upto + size, size) + np.arange(upto[-1] if len(upto) else 0)]
        total = np.concatenate([[0], upto])[np.searchsorted(starts, bounds)]
        return ids, np.diff(total)

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text, as the tokenizer gives them without special tokens."""
        unusual = [_MARK in t or bool(_UNUSUAL.search(t)) for t in texts]
        usual = [t for t, odd in zip(texts, unusual, strict=True) if not odd]
        ids, sizes = self._usual(usual) if usual else (np.empty(0, np.int32), np.empty(0, np.int64))
        parts = iter(np.split(ids, np.cumsum(sizes)[:-1]) if usual else [])
        for text, odd in zip(texts, unusual, strict=True):
            yield np.array(self._encode([text])[0], dtype=np.int32) if odd else next(parts)


_ENCODERS: dict[str, PieceEncoder] = {}


def _encoder(path: str) -> PieceEncoder:
    """One encoder per Python worker, which serves many tasks."""
    if path not in _ENCODERS:
        _ENCODERS[path] = PieceEncoder(path)
    return _ENCODERS[path]


def _tokenize(path: str, end_id: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        encoder = _encoder(path)
        for batch in released(batches):
            for at in range(0, batch.num_rows, CALL_TEXTS):
                texts = batch.column("text").slice(at, CALL_TEXTS).to_pylist()
                found = [np.append(ids, np.int32(end_id)) for ids in encoder.encode([t or "" for t in texts])]
                sizes = np.array([len(f) for f in found], dtype=np.int64)
                ends = np.cumsum(sizes)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(at, len(texts)),
                        pa.array(np.full(len(found), part, dtype=np.int32)),
                        pa.array(start + ends - sizes),
                        pa.array(sizes),
                        pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(np.concatenate(found))),
                    ],
                    ["doc_id", "part", "start_in_part", "n_tokens", "tokens"],
                )
                start += int(ends[-1])

    return rows


def write_token_store(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Encode the texts of (doc_id, text) and write them as a token store at ``path``.

    ``tokenizer`` is a file of the tokenizers library that holds a byte-level BPE model
    and is readable on every executor.  A null text is encoded as an empty one.  Rows with a null doc_id
    come first; rows that repeat a doc_id stand side by side, ordered by text.
    """
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    schema = "doc_id long, part int, start_in_part long, n_tokens long, tokens array<int>"
    ordered.mapInArrow(_tokenize(tokenizer, end_id), schema).write.options(**WRITE_OPTIONS).parquet(path)


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Rows (doc_id, start, n_tokens, tokens) of a store; unread columns and filtered rows are skipped.

    ``start`` is the number of ids of all documents before this one.
    """
    store = spark.read.parquet(path)
    parts = store.groupBy("part").agg(F.sum("n_tokens").alias("n")).collect()  # one row per task of the writer
    before, sums = 0, {}
    for part, n in sorted(map(tuple, parts)):
        sums[part] = before
        before += n
    offsets = spark.createDataFrame(list(sums.items()), "part int, before long")
    joined = store.join(F.broadcast(offsets), "part")
    return joined.select("doc_id", (F.col("before") + F.col("start_in_part")).alias("start"), "n_tokens", "tokens")


@F.arrow_udf(LongType())
def ids_crc32(tokens: pa.Array) -> pa.Array:
    """Unsigned CRC-32 of each list of ids, taken as little-endian 32-bit integers."""
    offsets = tokens.offsets.to_numpy()
    flat = memoryview(np.ascontiguousarray(tokens.values.to_numpy(zero_copy_only=False), dtype="<u4")).cast("B")
    return pa.array([zlib.crc32(flat[4 * a : 4 * b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)], pa.int64())


def new_store_path(spark: SparkSession) -> str:
    """A fresh folder for a token store beside the session's other shared files."""
    return f"{checkpoint_dir(spark).rstrip('/')}/tokens/{uuid.uuid4().hex}"


def token_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Write a token store, read it back, and digest each document: doc_id, start, n_tokens, ids_crc32."""
    spark = docs.sparkSession
    path = new_store_path(spark)
    write_token_store(docs, path, tokenizer)
    return read_token_store(spark, path).select("doc_id", "start", "n_tokens", ids_crc32("tokens").alias("ids_crc32"))
