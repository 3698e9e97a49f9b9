"""Words and window hashes of whole texts, computed with numpy on Arrow batches."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD1342543DE82EF95)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_hashes(texts: list[str | None], lower: bool = False) -> list[np.ndarray]:
    """Per text a 64-bit hash for each white-space separated word; null has none.

    ``lower`` takes A-Z for a-z.  Texts are hashed together, which spares short
    ones the cost of a call each.
    """
    raw = [(t or "").encode() for t in texts]
    data = np.frombuffer(b" ".join(raw), np.uint8)
    if not len(data):
        return [np.empty(0, np.uint64) for _ in texts]
    if lower:
        data = data + np.uint8(32) * ((data >= 65) & (data <= 90))
    inside = np.concatenate(([False], ~_SPACE[data], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    out = (ends - starts).astype(np.uint64)
    # One pass per letter position, over the words that are long enough for it.
    live, at = np.arange(len(starts)), 0
    while len(live):
        out[live] = (out[live] ^ data[starts[live] + at]) * _BASE
        out[live] ^= out[live] >> np.uint64(29)
        at += 1
        live = live[ends[live] - starts[live] > at]
    begins = np.cumsum([len(r) + 1 for r in raw])[:-1]
    return np.split(mix(out), np.searchsorted(starts, begins))


def window_hashes(words: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """A 64-bit hash for each run of ``length`` consecutive words."""
    count = len(words) - length + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out = np.full(count, seed, np.uint64)
    for j in range(length):
        out = out * _STEP + (words[j : j + count] ^ np.uint64(seed))
        out ^= out >> np.uint64(32)
    return mix(out)


def rows_of(batches: Iterator[pa.RecordBatch], size: int = 500) -> Iterator[list[dict]]:
    """Small lists of rows, so that memory follows a few texts and not a whole batch."""
    for batch in batches:
        for at in range(0, batch.num_rows, size):
            yield batch.slice(at, size).to_pylist()
