"""Personal data in texts: fixed patterns, extended by a semi-Markov conditional random field.

Four kinds of spans are found by pattern.  A semi-Markov CRF then reads the
stretches of text around digits and "@" again.  It scores whole candidate spans
(checksums, group structure, borders) and picks boundaries and kinds together by
dynamic programming over spans of bounded length, which also finds spans written
in ways the patterns do not allow for.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL_END = re.compile(r"[A-Za-z0-9._%+-]")
# A run of digits that fails from its first digit fails from every later one.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: A word with a digit or "@".
MARKED = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*")
TOKEN = re.compile(r"[A-Za-z]+|[0-9]+|\s+|[^A-Za-z0-9\s]")
#: Tokens that a span may hold at most, and characters of a single word that are read on.
MAX_TOKENS = 16
Span = tuple[int, int, int]  # kind, start, end


def luhn(digits: str) -> bool:
    total = 0
    for k, c in enumerate(reversed(digits)):
        d = int(c) * (1 + k % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def small_octet(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) < 4 and int(part or 0) <= 255


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right; looking back from each "@" keeps long words without one cheap."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and LOCAL_END.match(text[start - 1]):
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", max(at + 1, done))


def pattern_spans(text: str) -> list[Span]:
    """Spans found by pattern, by kind and start."""
    out = [(0, a, b) for a, b in emails(text)]
    out += [(1, *m.span()) for m in IP.finditer(text) if all(map(small_octet, m.group().split(".")))]
    for m in CARD.finditer(text):
        digits = m.group().replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and luhn(digits):
            out.append((2, *m.span()))
    for m in PHONE.finditer(text):
        if 8 <= sum(c.isdigit() for c in m.group()) <= 15:
            out.append((3, *m.span()))
    return out


def stretches(text: str) -> list[tuple[int, int]]:
    """Neighbouring words that hold digits or "@", as character ranges."""
    out: list[tuple[int, int]] = []
    for m in MARKED.finditer(text):
        if out and m.start() - out[-1][1] <= 1:
            out[-1] = (out[-1][0], m.end())
        else:
            out.append(m.span())
    return out


def span_features(text: str, start: int, end: int) -> list[int]:
    """Indices of the binary features of a candidate span, seen as a whole."""
    span = text[start:end]
    digits = re.sub("[^0-9]", "", span)
    n = len(digits)
    groups = re.findall("[0-9]+", span)
    before, after = text[start - 1 : start], text[end : end + 1]
    tests = (
        True,
        "@" in span,
        bool(re.fullmatch(r"[\w.%+-]+@[\w-]+(\.[\w-]+)+", span)),
        len(groups) == 4 and span == ".".join(groups),
        len(groups) == 4 and all(map(small_octet, groups)),
        16 <= n <= 19,
        16 <= n <= 19 and luhn(digits),
        8 <= n <= 15,
        n == 10,
        n < 8,
        span[0] == "+",
        "(" in span and ")" in span,
        ("(" in span) != (")" in span),
        len(groups) in (3, 4) and len(groups[-1]) == 4,
        bool(re.search("[A-Za-z]", span)),
        before.isalnum() or before in ("+", "@", "(") or (before != "" and before in ".-_" and text[start - 2 : start - 1].isalnum()),
        after.isalnum() or after == "@" or (after != "" and after in ".-_" and text[end + 1 : end + 2].isalnum()),
        bool(re.search(r"\s\s|[^\w\s]{3}", span)),
        len(set(re.findall("[^A-Za-z0-9]", span))) > 4,
    )
    return [k for k, yes in enumerate(tests) if yes]


N_FEATURES = 19


def _inside_word(text: str, at: int) -> bool:
    return 0 < at < len(text) and text[at - 1].isalnum() and text[at].isalnum()


def candidates(text: str, start: int, end: int) -> tuple[list[int], list[tuple[int, int, list[int]]]]:
    """Token borders of a stretch, and the candidate spans as (first border, last border, features)."""
    borders = [start, *(m.end() for m in TOKEN.finditer(text, start, end))]
    found = []
    for i in range(len(borders) - 1):
        if not (text[borders[i]].isalnum() or text[borders[i]] in "+(") or _inside_word(text, borders[i]):
            continue
        marks = 0
        for j in range(i + 1, min(i + MAX_TOKENS, len(borders) - 1) + 1):
            piece = text[borders[j - 1] : borders[j]]
            marks += len(piece) if piece[0].isdigit() else 7 * (piece == "@")
            if _inside_word(text, borders[j]):
                continue
            if marks >= 7 and piece[-1].isalnum() or marks >= 4 and piece[0].isdigit() and text.count(".", borders[i], borders[j]) == 3:
                found.append((i, j, span_features(text, borders[i], borders[j])))
            if marks > 60:
                break
    return borders, found


@dataclass
class SpanModel:
    """Weights of the span features per kind; a token outside spans scores 0."""

    weights: np.ndarray  # (kinds, features)

    def scores(self, found: list[tuple[int, int, list[int]]]) -> np.ndarray:
        return np.array([self.weights[:, f].sum(axis=1) for _, _, f in found]).reshape(-1, len(KINDS))

    def best(self, text: str, start: int, end: int) -> list[Span]:
        """The highest-scoring division of a stretch into spans and single tokens."""
        borders, found = candidates(text, start, end)
        if not found:
            return []
        scores = self.scores(found)
        ending: dict[int, list[int]] = {}
        for k, (_, j, _) in enumerate(found):
            ending.setdefault(j, []).append(k)
        value, came = [0.0] * len(borders), [-1] * len(borders)
        for j in range(1, len(borders)):
            value[j] = value[j - 1]
            for k in ending.get(j, ()):
                total = value[found[k][0]] + scores[k].max()
                if total > value[j]:
                    value[j], came[j] = total, k
        out, j = [], len(borders) - 1
        while j > 0:
            k = came[j]
            if k < 0:
                j -= 1
            else:
                out.append((int(scores[k].argmax()), borders[found[k][0]], borders[j]))
                j = found[k][0]
        return out[::-1]


def fit_span_model(examples: list[tuple[str, list[Span]]], steps: int = 60, rate: float = 0.3, decay: float = 0.01) -> SpanModel:
    """Maximise the conditional likelihood of the marked spans, by forward and backward sums over all divisions."""
    cases = []
    for text, gold in examples:
        borders, found = candidates(text, 0, len(text))
        index = {(borders[i], borders[j]): k for k, (i, j, _) in enumerate(found)}
        marked = [(kind, index[a, b]) for kind, a, b in gold if (a, b) in index]
        if found:
            x = np.zeros((len(found), N_FEATURES))
            for k, (_, _, f) in enumerate(found):
                x[k, f] = 1
            cases.append((len(borders), [(i, j) for i, j, _ in found], x, marked))
    weights, squares = np.zeros((len(KINDS), N_FEATURES)), np.full((len(KINDS), N_FEATURES), 1e-6)
    weights[:, 0] = -1.0
    for _ in range(steps if cases else 0):
        slope = -decay * weights * len(cases)
        for n, places, x, marked in cases:
            score = x @ weights.T
            whole = np.logaddexp.reduce(score, axis=1)
            forward, backward = np.zeros(n), np.zeros(n)
            order = sorted(range(len(places)), key=lambda k: places[k][1])
            at = 0
            for j in range(1, n):
                forward[j] = forward[j - 1]
                while at < len(order) and places[order[at]][1] == j:
                    forward[j] = np.logaddexp(forward[j], forward[places[order[at]][0]] + whole[order[at]])
                    at += 1
            order.sort(key=lambda k: -places[k][0])
            at = 0
            for i in range(n - 2, -1, -1):
                backward[i] = backward[i + 1]
                while at < len(order) and places[order[at]][0] == i:
                    backward[i] = np.logaddexp(backward[i], whole[order[at]] + backward[places[order[at]][1]])
                    at += 1
            first, last = np.array(places).T
            chance = np.exp(score + (forward[first] + backward[last] - forward[-1])[:, None])
            slope -= chance.T @ x
            for kind, k in marked:
                slope[kind] += x[k]
        squares += slope * slope
        weights += rate * slope / np.sqrt(squares)
    return SpanModel(weights)


def variants(text: str, kind: int) -> list[str]:
    """Other common ways to write a span of a kind, taught as the same kind."""
    digits = re.sub("[^0-9]", "", text)
    if kind == KINDS.index("phone") and len(digits) == 11:
        a, b, c = digits[1:4], digits[4:7], digits[7:]
        return [f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"1-{a}-{b}-{c}"]
    if kind == KINDS.index("card") and len(digits) == 16:
        return [sep.join(digits[k : k + 4] for k in range(0, 16, 4)) for sep in ("/", ".")]
    return []


#: Numbers that are no personal data, taught as such.
PLAIN = ["2024-05-06 12:33", "06.05.2024 10:15:30", "1,234,567.89", "1999-2004", "2023-11-30", "10.0.0-12345", "00:15:30.123456"]


def _examples(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        rows = []
        for text in frame["text"]:
            spans = pattern_spans(text)
            for a, b in stretches(text):
                if b - a <= 200:
                    own = [s for s in spans if a <= s[1] and s[2] <= b]
                    rows.append((text[a:b], [k for k, _, _ in own], [s - a for _, s, _ in own], [e - a for _, _, e in own]))
        yield pd.DataFrame(rows, columns=["text", "kinds", "starts", "ends"])


def learn_spans(docs: DataFrame, max_docs: int = 20_000, max_examples: int = 1_500) -> SpanModel:
    """Learn from the pattern spans of a sample of documents (doc_id, text), and from variants of them.

    The sample holds about ``max_docs`` documents, chosen by a hash of doc_id, and gives
    at most ``max_examples`` stretches.
    """
    share = min(1.0, max_docs / max(docs.count(), 1))
    chosen = docs.where(F.col("text").isNotNull() & (F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)))
    found = chosen.select("text").mapInPandas(_examples, "text string, kinds array<int>, starts array<int>, ends array<int>")
    rows = found.distinct().orderBy(F.size("kinds") == 0, F.xxhash64("text"), "text").limit(max_examples).collect()
    examples = []
    for text, kinds, starts, ends in rows:
        spans = list(zip(kinds, starts, ends, strict=True))
        examples.append((text, spans))
        if len(spans) == 1:
            kind, a, b = spans[0]
            for v in variants(text[a:b], kind):
                examples.append((text[:a] + v + text[b:], [(kind, a, a + len(v))]))
                if kind == KINDS.index("card"):  # one digit off breaks the checksum
                    examples.append((text[:a] + v[:-1] + str((int(v[-1]) + 1) % 10) + text[b:], []))
    examples += [(text, []) for text in PLAIN for _ in range(5)]
    return fit_span_model(examples)


def all_spans(text: str, model: SpanModel) -> tuple[list[Span], list[Span]]:
    """The spans found by pattern, and those with the model's further ones, both by kind and start."""
    places = stretches(text)
    if not places:
        return [], []
    base = pattern_spans(text)
    taken = bytearray(len(text))
    for _, a, b in base:
        taken[a:b] = b"x" * (b - a)
    more = [span for a, b in places for span in model.best(text, a, b) if taken.find(b"x", span[1], span[2]) < 0]
    return base, sorted(base + more)


def spelled(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in spans)


def personal_data(spark, model: SpanModel) -> Callable[..., Column]:
    """A function of a text column that gives struct(base, spans), each ``kind:start:end`` joined by commas.

    Positions count characters from 0, ends are exclusive, and spans stand by kind, then
    start.  Null and empty texts have none.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("base string, spans string")
    def find(text: pd.Series) -> pd.DataFrame:
        rows = [tuple(map(spelled, all_spans(t or "", shared.value))) for t in text]
        return pd.DataFrame(rows, columns=["base", "spans"])

    return find


def personal_data_report(docs: DataFrame) -> DataFrame:
    """One row per document (doc_id, text): how many spans of each kind the patterns find, their digest, and all spans."""
    found = docs.select("doc_id", personal_data(docs.sparkSession, learn_spans(docs))("text").alias("f"))
    counts = [F.regexp_count("f.base", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(F.col("f.base").cast("binary"), 256).alias("base_sha256"), F.col("f.spans").alias("spans"))
