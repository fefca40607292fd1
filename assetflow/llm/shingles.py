"""Vectorised word and shingle hashing for batches of texts.

Words are runs of characters other than ASCII white space, compared with A-Z
lower-cased.  A batch of texts becomes one byte buffer, and every word gets a
64-bit hash from differences of a running polynomial sum, so no Python code
runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

SEED = 20240701
#: Bytes of text hashed at once; a single longer text forms a buffer of its own.
BUFFER_BYTES = 500_000



def released(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pass batches on, giving the memory of finished ones back: Python workers live on and would keep it."""
    for batch in batches:
        yield batch
        del batch
        pa.default_memory_pool().release_unused()


_rng = np.random.default_rng(SEED)
_BYTE_VALUES = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_PAIR = np.uint64(0xD6E8FEB86659FD93)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class _PowerTable:
    """Powers of the base and of its inverse, grown to the longest buffer seen."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up, self.down = _powers(_BASE, n), _powers(_BASE_INVERSE, n)
        return self.up, self.down


_TABLE = _PowerTable()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (in place of a second hash function)."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0x7FB5D329728EA185)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the runs ``values[start:end]``; equal runs hash alike wherever they stand."""
    up, down = _TABLE.upto(len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def slice_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """``run_hashes`` of slices of a byte buffer."""
    return run_hashes(_BYTE_VALUES[raw], starts, ends)


def window_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all windows of ``n`` consecutive words."""
    starts = np.arange(max(0, len(words) - n + 1))
    return run_hashes(words, starts, starts + n)


def _byte_set(chars: bytes) -> np.ndarray:
    out = np.zeros(256, dtype=bool)
    out[list(chars)] = True
    return out


#: Bytes of words that white space ends, and of words of letters, digits and all characters beyond ASCII.
SPACED = ~_byte_set(b" \t\n\x0b\x0c\r")
ALPHANUMERIC = _byte_set(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ" + bytes(range(128, 256)))


def _spans(texts: list[bytes], word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    joined = b"\n".join(texts).lower() + b"\n"  # bytes.lower() touches A-Z only
    raw = np.frombuffer(joined, dtype=np.uint8)
    edge = np.flatnonzero(np.diff(word_bytes[raw], prepend=False))
    starts, ends = edge[0::2], edge[1::2]
    return raw, starts, ends, np.searchsorted(starts, np.cumsum([0, *(len(t) + 1 for t in texts)]))


def word_spans(texts: Sequence[str | None], word_bytes: np.ndarray = SPACED) -> Iterator[tuple[np.ndarray, ...]]:
    """Buffers of texts as (bytes, word starts, word ends, first word of each text and the end)."""
    held: list[bytes] = []
    size = 0
    for text in texts:
        held.append((text or "").encode("utf-8", "replace"))
        size += len(held[-1])
        if size >= BUFFER_BYTES:
            yield _spans(held, word_bytes)
            held, size = [], 0
    if held:
        yield _spans(held, word_bytes)


def word_hashes(texts: Sequence[str | None], word_bytes: np.ndarray = SPACED) -> Iterator[np.ndarray]:
    """Per text, the 64-bit hashes of its words in order; a null text has none."""
    for raw, starts, ends, bounds in word_spans(texts, word_bytes):
        words = slice_hashes(raw, starts, ends)
        for lo, hi in zip(bounds[:-1], bounds[1:], strict=True):
            yield words[lo:hi]


def shingle_set(words: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of ``width``-word shingles; fewer words form one shingle, none form none."""
    if not len(words):
        return words
    width = min(width, len(words))
    n = len(words) - width + 1
    value = words[:n].copy()
    for k in range(1, width):
        value = mix(value * _PAIR + words[k : k + n])
    value.sort()
    return value[np.concatenate([[True], value[1:] != value[:-1]])]
