"""Static binary-fuse filters over 64-bit keys, in numpy.

A key is in the filter if the fingerprints in its three slots combine to its own.
All keys of the set pass; about one in 256 others does.  A filter takes about
nine bits per key and cannot change once built.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

HEADER = np.dtype([("seed", "<u8"), ("segment", "<u4"), ("starts", "<u4")])


def mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """Well-spread 64-bit hashes of the keys, other ones for each seed."""
    h = keys + np.uint64(seed * 0x9E3779B97F4A7C15 % 2**64)
    h = (h ^ h >> np.uint64(33)) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ h >> np.uint64(33)) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ h >> np.uint64(33)


@dataclass(frozen=True)
class FuseFilter:
    """``starts`` slots can begin a key's window of three neighbouring segments of ``segment`` slots."""

    seed: int
    segment: int
    starts: int
    fingerprints: np.ndarray

    def slots(self, hashes: np.ndarray) -> np.ndarray:
        """The three slots of each hash, one in each segment of its window."""
        first = ((hashes >> np.uint64(32)) * np.uint64(self.starts) >> np.uint64(32)).astype(np.int64)
        within = np.int64(self.segment - 1)
        low = hashes.astype(np.int64)
        return np.stack([first, (first + self.segment) ^ (low >> 18 & within), (first + 2 * self.segment) ^ (low & within)])

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Which keys may be in the set; no key of the set is missed."""
        if not len(self.fingerprints):
            return np.zeros(len(keys), bool)
        hashes = mixed(keys, self.seed)
        a, b, c = self.fingerprints[self.slots(hashes)]
        return a ^ b ^ c == fingerprint(hashes)

    def to_bytes(self) -> bytes:
        return np.array([(self.seed, self.segment, self.starts)], HEADER).tobytes() + self.fingerprints.tobytes()

    @staticmethod
    def from_bytes(data: bytes) -> FuseFilter:
        seed, segment, starts = np.frombuffer(data[: HEADER.itemsize], HEADER)[0].tolist()
        return FuseFilter(seed, segment, starts, np.frombuffer(data, np.uint8, offset=HEADER.itemsize))


def fingerprint(hashes: np.ndarray) -> np.ndarray:
    return (hashes ^ hashes >> np.uint64(32)).astype(np.uint8)


def build_filter(keys: np.ndarray) -> FuseFilter:
    """A filter of the distinct keys; a seed whose slots cannot be resolved is replaced by the next."""
    keys = np.unique(keys.astype(np.uint64))
    n = len(keys)
    if not n:
        return FuseFilter(0, 1, 0, np.zeros(0, np.uint8))
    segment = 1 << max(2, int(math.log(n) / math.log(3.33) + 2.25)) if n > 1 else 4
    slots = n * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(max(n, 2)))
    starts = max(1, math.ceil(slots / segment) - 2) * segment
    for seed in range(1, 1000):
        hashes = mixed(keys, seed)
        empty = FuseFilter(seed, segment, starts, np.zeros(starts + 2 * segment, np.uint8))
        places = empty.slots(hashes)
        order = peel(places, len(empty.fingerprints))
        if order is None:
            continue
        table, own = empty.fingerprints, fingerprint(hashes)
        for some, place in reversed(order):
            a, b, c = table[places[:, some]]
            table[place] = own[some] ^ a ^ b ^ c
        return empty
    raise RuntimeError("no seed gave a filter")


def peel(places: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Rounds of (keys, slots) in which each key is alone in its slot once earlier rounds are gone; None if some never are."""
    n = places.shape[1]
    count = np.bincount(places.ravel(), minlength=size)
    total = np.bincount(places.ravel(), np.tile(np.arange(n), 3), size).astype(np.int64)
    rounds, left, lone = [], n, np.flatnonzero(count == 1)
    while len(lone):
        some, first = np.unique(total[lone], return_index=True)
        rounds.append((some, lone[first]))
        touched = places[:, some]
        np.subtract.at(count, touched.ravel(), 1)
        np.subtract.at(total, touched.ravel(), np.tile(some, 3))
        left -= len(some)
        near = np.unique(touched)
        lone = near[count[near] == 1]
    return None if left else rounds
