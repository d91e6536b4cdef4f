"""Words of Arrow text batches as numpy arrays: where they are, and 64-bit hashes of them.

A word is a run of bytes other than space, tab, LF, VT, FF and CR. Everything
works on the UTF-8 buffer of a whole batch at once, so no Python object is made
for a word. Texts are taken whole; null texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
# Text that is hashed at once: the running sums over its bytes take many times its size.
HASHED_BYTES = 1 << 17

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


class Words(NamedTuple):
    """``start``/``end``: byte range of each word in ``data``; ``first``: index of each text's first word, and the total."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def text(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds about ``limit`` bytes in each; a longer text gets a batch of its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(batch[column]), 0), np.int64))
        cuts = [0, *(np.flatnonzero(np.diff(ends // limit)) + 1), batch.num_rows]
        for low, high in zip(cuts, cuts[1:]):
            yield batch.slice(low, high - low)


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Words of every text; ``lower`` folds A-Z first."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[bounds[0] : bounds[-1]] if raw is not None else np.zeros(0, np.uint8)
    bounds = bounds - bounds[0]
    data = _LOWER[data] if lower else data
    solid = np.zeros(len(data) + 2, bool)
    solid[1:-1] = ~_SPACE[data]
    begins, ends = solid[1:-1] & ~solid[:-2], solid[1:-1] & ~solid[2:]
    inner = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(data))]  # texts touch without a space between them
    begins[inner] |= solid[1:-1][inner]
    ends[inner - 1] |= solid[1:-1][inner - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(data, start, end, np.searchsorted(start, bounds))


def _mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        size = max(n, 2 * HASHED_BYTES)
        for k, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps)
    return _powers[0][:n], _powers[1][:n]


def hash_words(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes: differences of one running polynomial sum for each HASHED_BYTES of text."""
    hashes = np.empty(len(words.start), np.uint64)
    cuts = np.searchsorted(words.start, np.arange(0, len(words.data) + HASHED_BYTES, HASHED_BYTES))
    for a, b in zip(cuts[:-1], cuts[1:]):
        if a == b:
            continue
        low, high = words.start[a], words.end[b - 1]
        up, down = _powers_to(high - low + 1)
        total = np.zeros(high - low + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[words.data[low:high]] * up[:-1], out=total[1:])
        start, end = words.start[a:b] - low, words.end[a:b] - low
        hashes[a:b] = (total[end] - total[start]) * down[start]
    return _mix(hashes)


def hash_shingles(hashes: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words inside one text, and the index of the first word of each."""
    count = max(len(hashes) - n + 1, 0)
    total = np.zeros(count, np.uint64)
    for k in range(n):
        total = total * np.uint64(_BASE) + hashes[k : k + count]
    room = np.repeat(first[1:], np.diff(first))[:count]
    at = np.flatnonzero(np.arange(count) + n <= room)
    return _mix(total[at] + np.uint64(n)), at
