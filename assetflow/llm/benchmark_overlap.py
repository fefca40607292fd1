"""Benchmark decontamination: find passages of test items inside training texts.

The items' word windows become a hash set that is broadcast to all tasks.  Each
text is cut into the same windows, looked up, and every hit is verified word by
word, so hash collisions report nothing.  A test set too large for one
broadcast is taken in blocks of bounded size, one after the other.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructType

from assetflow.config import materialize
from assetflow.llm.shingles import ALPHANUMERIC, slice_hashes, window_hashes, word_hashes, word_spans

#: Characters of item text that one broadcast may hold; about 30 bytes of index each.
BLOCK_CHARS = 8_000_000
WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UPPER = {c: c + 32 for c in range(65, 91)}
HITS = (
    StructType()
    .add("n_words", LongType())
    .add("starts", ArrayType(IntegerType()))
    .add("ends", ArrayType(IntegerType()))
    .add("items", ArrayType(StringType()))
)


class WindowIndex:
    """Hash set of the items' windows, with the words of each for the final check."""

    def __init__(self, items: list[tuple[str, str]], width: int) -> None:
        self.windows: dict[int, dict[tuple[str, ...], list[str]]] = defaultdict(dict)
        hashes: dict[int, set[int]] = defaultdict(set)
        for (name, text), words in zip(items, word_hashes([t for _, t in items], ALPHANUMERIC), strict=True):
            own = WORDS.findall(text.translate(UPPER))
            n = min(width, len(own))
            if n:
                for at, value in enumerate(window_hashes(words, n).tolist()):
                    self.windows[value].setdefault(tuple(own[at : at + n]), []).append(name)
                    hashes[n].add(value)
        self.hashes = {n: np.array(sorted(v), dtype=np.uint64) for n, v in hashes.items()}
        # A table of leading hash bits, mostly empty, turns nearly all windows away.
        self.shifts = {n: np.uint64(64 - max(16, 5 + len(v).bit_length())) for n, v in self.hashes.items()}
        self.filters = {}
        for n, values in self.hashes.items():
            self.filters[n] = np.zeros(1 << (64 - int(self.shifts[n])), dtype=bool)
            self.filters[n][values >> self.shifts[n]] = True

    def find(self, texts: Sequence[str | None]) -> Iterator[tuple[int, list[tuple[int, int]], set[str]]]:
        """Per text its number of words, the word ranges inside windows, merged, and the names of their items."""
        done = 0
        for raw, starts, ends, bounds in word_spans(texts, ALPHANUMERIC):
            words = slice_hashes(raw, starts, ends)
            spans: dict[int, list[tuple[int, int]]] = defaultdict(list)
            names: dict[int, set[str]] = defaultdict(set)
            for n, known in self.hashes.items():
                values = window_hashes(words, n)
                near = np.flatnonzero(self.filters[n][values >> self.shifts[n]])
                place = np.minimum(np.searchsorted(known, values[near]), len(known) - 1)
                near = near[known[place] == values[near]]
                owner = np.searchsorted(bounds, near, "right") - 1
                inside = near + n <= bounds[owner + 1]
                hits: dict[int, list[int]] = defaultdict(list)
                for at, text in zip(near[inside].tolist(), owner[inside].tolist(), strict=True):
                    hits[text].append(at)
                for text, places in hits.items():
                    own = WORDS.findall(texts[done + text].translate(UPPER))
                    for at in places:
                        first = at - int(bounds[text])
                        found = self.windows[int(values[at])].get(tuple(own[first : first + n]))
                        if found:
                            spans[text].append((first, first + n))
                            names[text].update(found)
            for text, n_words in enumerate(np.diff(bounds).tolist()):
                yield n_words, merged(spans.get(text, [])), names.get(text, set())
            done += len(bounds) - 1


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _hits(index) -> Column:
    @F.pandas_udf(HITS)
    def hits(text: pd.Series) -> pd.DataFrame:
        found = index.value.find(text.tolist())
        rows = [(n, [a for a, _ in spans], [b for _, b in spans], sorted(names)) for n, spans, names in found]
        return pd.DataFrame(rows, columns=["n_words", "starts", "ends", "items"])

    return hits


@F.pandas_udf(HITS)
def _joined(old: pd.DataFrame, new: pd.DataFrame) -> pd.DataFrame:
    rows = []
    for a, b in zip(old.itertuples(index=False), new.itertuples(index=False), strict=True):
        spans = merged([*zip(a.starts, a.ends, strict=True), *zip(b.starts, b.ends, strict=True)])
        rows.append((a.n_words, [s for s, _ in spans], [e for _, e in spans], sorted({*a.items, *b.items})))
    return pd.DataFrame(rows, columns=["n_words", "starts", "ends", "items"])


@F.pandas_udf(StringType())
def _names_sha256(items: pd.Series) -> pd.Series:
    return items.map(lambda names: hashlib.sha256(",".join(names).encode()).hexdigest())


def benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, width: int = 13, percent: int = 5, column: str = "overlap", block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """Add to ``docs`` a struct ``column`` that says which words of ``text`` repeat items of ``benchmark`` (item_id, text).

    Words are runs of letters, digits and characters beyond ASCII, A-Z lower-cased.
    Fields: n_words, starts and ends (word ranges inside windows, merged), items
    (names, sorted as strings), n_hit (words inside the ranges), n_items and
    contaminated (some word is hit, and at least ``percent`` of all).  An item
    shorter than the window is one window; items without words match nothing.  A null
    text has no words.  An item without an id is named "null".
    """
    items = benchmark.where("text IS NOT NULL").select(F.coalesce(F.col("item_id").cast("string"), F.lit("null")).alias("name"), "text")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, -(-chars // block_chars))
    context = docs.sparkSession.sparkContext
    out = docs
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("name", "text"), F.lit(blocks)) == block)
        index = context.broadcast(WindowIndex([tuple(r) for r in part.collect()], width))
        found = _hits(index)(F.col("text"))
        if block:
            # The written copy keeps at most one block in a task's memory.
            out = materialize(out).withColumn(column, _joined(F.col(column), found))
        else:
            out = out.withColumn(column, found)
    hit = F.aggregate(F.zip_with(f"{column}.ends", f"{column}.starts", lambda e, s: e - s), F.lit(0), lambda a, b: a + b).cast("long")
    out = out.withColumn(column, F.col(column).withField("n_hit", hit).withField("n_items", F.size(f"{column}.items").cast("long")))
    bad = (F.col(f"{column}.n_hit") > 0) & (100 * F.col(f"{column}.n_hit") >= percent * F.col(f"{column}.n_words"))
    return out.withColumn(column, F.col(column).withField("contaminated", bad))


def overlap_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document with the counts of its overlap and a digest of the items found."""
    hit = F.col("overlap")
    return benchmark_overlap(docs.select("doc_id", "text"), benchmark).select(
        "doc_id", hit["n_words"].alias("n_words"), hit["n_hit"].alias("n_hit"), hit["n_items"].alias("n_items"),
        _names_sha256(hit["items"]).alias("items_sha256"), hit["contaminated"].alias("contaminated"),
    )
