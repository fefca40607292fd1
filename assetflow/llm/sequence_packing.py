"""Packing documents into training sequences beside lexically similar ones.

Documents are encoded once and dealt evenly to shards of a set number of tokens.  A
shard holds an inverted index with BM25 weights, whose document frequencies and mean
length are those of the whole table.  One document at a time becomes a seed: the index
returns the unused documents most similar to it, and they fill the seed's window in that
order.  The last one is cut where the window ends, and what is left of it is the next
seed.  So windows are full, and a document and its neighbours stand in one context.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assetflow.config import materialize
from assetflow.llm.shingles import released
from assetflow.llm.token_store import CALL_TEXTS, END_ID
from assetflow.llm.word_tokens import WordEncoder

WINDOW = 4096
#: Tokens of one row of encoded text; longer documents take several rows, so that none fills a shard.
ROW_TOKENS = 16 * WINDOW
#: Tokens that a shard holds on average.
SHARD_TOKENS = 1 << 20
#: Tokens whose terms are counted at once.
SORTED_TOKENS = 1 << 19
#: The usual BM25 settings: how soon repeats of a term stop to count, and how much length matters.
K1, B = 1.2, 0.75

_ENCODERS: dict[str, WordEncoder] = {}


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32)), pa.array(values.astype(np.int32)))


def _encode(path: str, end_id: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if path not in _ENCODERS:
            _ENCODERS[path] = WordEncoder(path)
        spot = TaskContext.get().partitionId() << 40
        for batch in released(batches):
            for at in range(0, batch.num_rows, CALL_TEXTS):
                texts = [t or "" for t in batch.column("text").slice(at, CALL_TEXTS).to_pylist()]
                found = [np.append(ids, np.int32(end_id)) for ids in _ENCODERS[path].encode(texts)]
                lengths = np.array([len(f) for f in found])
                pieces = -(-lengths // ROW_TOKENS)
                own = np.repeat(np.arange(len(found)), pieces)
                start = (np.arange(len(own)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * ROW_TOKENS
                columns = [
                    batch.column("doc_id").slice(at, CALL_TEXTS).take(pa.array(own)),
                    pa.array(lengths[own]),
                    pa.array(start),
                    pa.array(spot + np.arange(len(own))),
                    _lists(np.concatenate(found), np.minimum(lengths[own] - start, ROW_TOKENS)),
                ]
                spot += len(own)
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "doc_tokens", "start", "spot", "tokens"])

    return rows


def term_counts(document: np.ndarray, term: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct (document, term) pairs, sorted, and how often each occurs."""
    width = int(term.max(initial=0)).bit_length()
    short = width + int(document.max(initial=0)).bit_length() <= 32  # such keys are sorted faster
    pairs = (document.astype(np.int64) << width) | term
    keys, counts = np.unique(pairs.astype(np.uint32) if short else pairs, return_counts=True)
    keys = keys.astype(np.int64)
    return keys >> width, keys & ((1 << width) - 1), counts


def document_frequencies(encoded: DataFrame) -> tuple[int, float, np.ndarray]:
    """Over all encoded rows: their number, their mean length, and in how many of them each term occurs."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1, dtype=np.int64)
        for batch in released(batches):
            tokens, at = batch.column("tokens"), 0
            offsets = tokens.offsets.to_numpy()
            while at < len(tokens):  # some rows at a time, for sorting takes many times their memory
                to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SORTED_TOKENS)) - 1)
                some = tokens.slice(at, to - at)
                document = np.repeat(np.arange(to - at), np.diff(offsets[at : to + 1]))
                found = np.bincount(term_counts(document, some.flatten().to_numpy())[1])
                if len(found) > len(total):
                    found, total = total, found
                total[: len(found)] += found
                at = to
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["term", "n"])

    rows = encoded.select("tokens").mapInArrow(counts, "term long, n long").groupBy("term").agg(F.sum("n")).collect()  # at most the vocabulary
    frequency = np.zeros(max((term for term, _ in rows), default=0) + 1, dtype=np.int64)
    for term, n in rows:
        frequency[term] = n
    n, tokens = encoded.agg(F.count("*"), F.sum(F.size("tokens"))).first()
    return n, (tokens or 0) / max(n, 1), frequency


class Index:
    """An inverted index over the documents of a shard.

    A term that occurs in half of all documents or more has no positive weight and is left out.
    """

    def __init__(self, tokens: list[np.ndarray], n: int, mean: float, frequency: np.ndarray) -> None:
        self.size = len(tokens)
        lengths = np.array([len(t) for t in tokens])
        document, term, count = term_counts(np.repeat(np.arange(self.size), lengths), np.concatenate(tokens))
        rarity = np.log((n - frequency + 0.5) / (frequency + 0.5))
        told = rarity[term] > 0
        document, term, count = document[told], term[told], count[told]
        weight = rarity[term] * count * (K1 + 1) / (count + K1 * (1 - B + B * lengths[document] / mean))
        #: Terms by document.
        self.terms, self.first = term, np.searchsorted(document, np.arange(self.size + 1))
        order = np.argsort(term, kind="stable")
        self.vocabulary = len(frequency)
        self._file(term[order], document[order], weight[order])
        self.filed = self.size

    def _file(self, term: np.ndarray, document: np.ndarray, weight: np.ndarray) -> None:
        self.term, self.document, self.weight = term, document, weight
        self.postings = np.searchsorted(term, np.arange(self.vocabulary + 1))

    def neighbours(self, seed: int, unused: np.ndarray) -> np.ndarray:
        """The unused documents that share a term with ``seed``, most similar first, ties by number."""
        if 2 * unused.sum() < self.filed:  # postings of used documents only cost time
            kept = unused[self.document]
            self._file(self.term[kept], self.document[kept], self.weight[kept])
            self.filed = int(unused.sum())
        terms = self.terms[self.first[seed] : self.first[seed + 1]]
        start, size = self.postings[terms], self.postings[terms + 1] - self.postings[terms]
        upto = np.cumsum(size)
        at = np.repeat(start - upto + size, size) + np.arange(upto[-1] if len(upto) else 0)
        score = np.bincount(self.document[at], self.weight[at], minlength=self.size)
        score[~unused] = 0
        found = np.flatnonzero(score)
        return found[np.argsort(-score[found], kind="stable")]


def fill_windows(index: Index, lengths: np.ndarray, window: int) -> Iterator[list[tuple[int, int, int]]]:
    """Sequences as lists of (document, start, length) that together hold every token once.

    All are ``window`` tokens long but the last ones, whose lengths are falling powers of two.
    """
    unused, done = np.ones(len(lengths), dtype=bool), np.zeros(len(lengths), dtype=np.int64)
    following, seed = 0, None
    while True:
        if seed is None:
            while following < len(lengths) and not unused[following]:
                following += 1
            if following == len(lengths):
                return
            seed = following
        unused[seed] = False
        pieces, room = [], window

        def take(document: int) -> int | None:
            """Add what fits of a document; returns it when some is left."""
            nonlocal room
            size = int(min(room, lengths[document] - done[document]))
            pieces.append((document, int(done[document]), size))
            done[document] += size
            room -= size
            unused[document] = False
            return document if done[document] < lengths[document] else None

        rest = take(seed)
        if room:
            for document in index.neighbours(seed, unused).tolist():
                rest = take(document)
                if not room:
                    break
        while room and unused.any():  # no neighbours are left
            rest = take(int(unused.argmax()))
        seed = rest
        if not room:
            yield pieces
            continue
        while pieces:
            size = 1 << (sum(p[2] for p in pieces).bit_length() - 1)
            own = []
            while size:
                document, start, length = pieces.pop(0)
                own.append((document, start, min(length, size)))
                if length > size:
                    pieces.insert(0, (document, start + size, length - size))
                size -= own[-1][2]
            yield own


def pack_documents(
    docs: DataFrame, tokenizer: str, window: int = WINDOW, shard_tokens: int = SHARD_TOKENS, end_id: int = END_ID
) -> DataFrame:
    """Pack the texts of (doc_id, text) into sequences of ``window`` tokens, similar documents together.

    ``tokenizer`` is a file of the tokenizers library with a BPE model that marks the ends of words, readable on
    every executor; ``end_id`` follows each document.  Returns one row per piece of a document: doc_id, start (its place
    in the document), doc_tokens (the document's length), sequence_id, offset (its place in the sequence), tokens and
    ids_crc32 (the unsigned CRC-32 of the tokens as little-endian 32-bit integers, to check written sequences by).
    Every token lies in one piece.  Sequences need no padding: the last ones of each shard are shorter, with lengths that
    are powers of two.  A null text is an empty document, of which only the end is packed; each repeated row is packed.
    """
    schema = "doc_id long, doc_tokens long, start long, spot long, tokens array<int>"
    encoded = materialize(docs.select("doc_id", "text").mapInArrow(_encode(tokenizer, end_id), schema))
    n, mean, frequency = document_frequencies(encoded)
    shards = max(1, math.ceil(n * mean / shard_tokens))

    def pack(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("spot").combine_chunks()
        column = shard.column("tokens").combine_chunks()
        offsets = column.offsets.to_numpy()
        flat = column.values.to_numpy()
        tokens = [flat[a:b] for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        index = Index(tokens, n, mean, frequency)
        own, start, sequence, offset, ids = [], [], [], [], []
        for number, pieces in enumerate(fill_windows(index, np.diff(offsets), window)):
            at = 0
            for document, begin, length in pieces:
                own.append(document)
                start.append(begin)
                sequence.append(number)
                offset.append(at)
                ids.append(tokens[document][begin : begin + length])
                at += length
        row = pa.array(own)
        first = shard.column("shard")[0].as_py() << 32
        return pa.table(
            {
                "doc_id": shard.column("doc_id").take(row),
                "start": pa.array(shard.column("start").take(row).to_numpy() + np.array(start)),
                "doc_tokens": shard.column("doc_tokens").take(row),
                "sequence_id": pa.array(first + np.array(sequence, dtype=np.int64)),
                "offset": pa.array(offset, pa.int64()),
                "tokens": _lists(np.concatenate(ids), np.array([len(i) for i in ids])),
                "ids_crc32": pa.array([zlib.crc32(i.astype("<u4").tobytes()) for i in ids], pa.int64()),
            }
        )

    dealt = encoded.withColumn("shard", F.pmod(F.xxhash64("spot"), F.lit(shards)))
    result = "doc_id long, start long, doc_tokens long, sequence_id long, offset long, tokens array<int>, ids_crc32 long"
    return dealt.groupBy("shard").applyInArrow(pack, result)


def packed_pieces(docs: DataFrame, tokenizer: str) -> DataFrame:
    """The plan of ``pack_documents``: its rows with the length of each piece in place of the tokens."""
    length = F.size("tokens").cast("long").alias("length")
    return pack_documents(docs, tokenizer).select("doc_id", "start", length, "ids_crc32", "doc_tokens", "sequence_id", "offset")
