"""A minimal perfect hash: maps n known 64-bit keys to 0 .. n-1 without storing them."""

from __future__ import annotations

import numpy as np

from tidemark.llm.text import mix


class PerfectHash:
    """Bit levels: a key rests at the first level where it meets no other; later ones go on.

    Two bits a key per level, about 3.5 in total.  A key that was not in the set gets
    some number, or -1, so callers compare a fingerprint.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels, self.ranks, first = levels, [], 0
        for bits in levels:
            ranks = np.cumsum(bits, dtype=np.int64) + (first - 1)
            self.ranks.append(ranks)
            first = int(ranks[-1]) + 1
        self.size = first

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """``keys``: distinct uint64 values."""
        levels = []
        while len(keys):
            size = max(8, 2 * len(keys))
            places = cls._places(keys, len(levels), size)
            alone = np.bincount(places, minlength=size) == 1
            levels.append(alone)
            keys = keys[~alone[places]]
        return cls(levels)

    def find(self, keys: np.ndarray) -> np.ndarray:
        found, open_keys = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, (bits, ranks) in enumerate(zip(self.levels, self.ranks, strict=True)):
            places = self._places(keys[open_keys], level, len(bits))
            hit = bits[places]
            found[open_keys[hit]] = ranks[places[hit]]
            open_keys = open_keys[~hit]
        return found
