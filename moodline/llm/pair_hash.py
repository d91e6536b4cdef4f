"""Minimal perfect hashing of integer keys in buckets, with numpy: about four bits a key, and no key stored.

Each level has a field of bits. A key sets its bit where no other key of the
bucket falls on it, and else goes on to the next level. The number of set bits
before a key's own is its index, so indexes are gapless.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


def _spread(keys: np.ndarray, level: int) -> np.ndarray:
    h = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(level * 0xD6E8FEB86659FD93 % 2**64)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    return (h ^ (h >> np.uint64(29))) >> np.uint64(8)


def build_fields(keys: np.ndarray) -> tuple[list[int], np.ndarray]:
    """The length of each level in 64-bit words, and the bits of all levels, for one bucket of distinct ``keys``."""
    lengths, fields = [], []
    while len(keys):
        words = len(keys) // 32 + 1
        at = (_spread(keys, len(lengths)) % np.uint64(64 * words)).astype(np.int64)
        alone = np.bincount(at, minlength=64 * words) == 1
        lengths.append(words)
        fields.append(np.packbits(alone, bitorder="little").view("<u8"))
        keys = keys[~alone[at]]
    return lengths, np.concatenate(fields) if fields else np.zeros(0, np.uint64)


class PairHash(NamedTuple):
    """``lengths`` and ``starts`` (in words) by bucket and level; ``bits`` and the number of set bits before each word."""

    lengths: np.ndarray
    starts: np.ndarray
    bits: np.ndarray
    before: np.ndarray

    @classmethod
    def of(cls, buckets: list[tuple[list[int], np.ndarray]]) -> PairHash:
        """One hash over the fields of all buckets, in their order."""
        lengths = np.zeros((len(buckets), max([1, *(len(n) for n, _ in buckets)])), np.int64)
        for k, (own, _) in enumerate(buckets):
            lengths[k, : len(own)] = own
        bits = np.concatenate([np.zeros(0, np.uint64), *(b for _, b in buckets)])
        before = np.cumsum(np.concatenate([[0], np.bitwise_count(bits).astype(np.int64)]))
        return cls(lengths, np.cumsum([0, *lengths.ravel()])[:-1].reshape(lengths.shape), bits, before)

    def first(self, bucket: int) -> int:
        """The lowest index of a bucket's keys."""
        return int(self.before[self.starts[bucket, 0]])

    def index(self, keys: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        """The index of each key; of one that was not built in, -1 or that of another key."""
        found, left = np.full(len(keys), -1), np.arange(len(keys))
        for level in range(self.lengths.shape[1]):
            words = self.lengths[buckets[left], level]
            left, words = left[words > 0], words[words > 0]
            at = (_spread(keys[left], level) % (np.uint64(64) * words.astype(np.uint64))).astype(np.int64)
            word, bit = self.starts[buckets[left], level] + at // 64, (at % 64).astype(np.uint64)
            own = self.bits[word] >> bit
            hit = own & np.uint64(1) == 1
            below = np.bitwise_count(self.bits[word] & ((np.uint64(1) << bit) - np.uint64(1)))
            found[left[hit]] = (self.before[word] + below)[hit]
            left = left[~hit]
        return found
