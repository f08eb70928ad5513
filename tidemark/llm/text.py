"""Words and word sequences of whole Arrow text columns, hashed without a loop over words.

A word is a run of bytes other than ``space \\t \\n \\v \\f \\r``.  Hashes are 64-bit
and depend only on the word's bytes, so they agree between tasks and runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

_BYTE_VALUES = np.random.default_rng(20240301).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_CHUNK = 1 << 20
_LONG_WORD = 1 << 16
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 .. n-1, modulo 2**64."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        steps = np.full(max(n, _CHUNK + _LONG_WORD), base, np.uint64)
        steps[0] = 1
        table = np.cumprod(steps, dtype=np.uint64)
        if len(table) <= 4 * _CHUNK:
            _powers[base] = table
    return table[:n]


def spans_hash(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A polynomial hash of ``values[start:end]`` for every span, from one running sum."""
    n = len(values)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(values * _power_table(_BASE, n), out=total[1:])
    return mix((total[ends] - total[starts]) * _power_table(_INVERSE, n + 1)[starts])


class Words:
    """The words of several texts: byte spans, hashes, and where each text's words begin."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.data, self.bounds = data, bounds
        solid = ~IS_SPACE[data]
        first, last = solid.copy(), solid.copy()
        first[1:] &= ~solid[:-1]
        last[:-1] &= ~solid[1:]
        filled = bounds[1:] > bounds[:-1]
        begins, stops = bounds[:-1][filled], bounds[1:][filled] - 1
        first[begins] = solid[begins]
        last[stops] = solid[stops]
        self.starts, self.ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        self.of = np.searchsorted(self.starts, bounds)  # words of text i: of[i] .. of[i + 1]

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.of)

    def hashes(self) -> np.ndarray:
        """One hash per word; very long words are hashed on their own to bound memory."""
        out = np.empty(len(self.starts), np.uint64)
        long = np.append(np.flatnonzero(self.ends - self.starts > _LONG_WORD), len(out))
        i = 0
        while i < len(out):
            stop = long[np.searchsorted(long, i)]
            if stop == i:
                out[i] = xxhash.xxh3_64_intdigest(self.data[self.starts[i] : self.ends[i]].tobytes())
                i += 1
                continue
            zero = self.starts[i]
            j = min(stop, max(i + 1, np.searchsorted(self.starts, zero + _CHUNK)))
            out[i:j] = spans_hash(
                _BYTE_VALUES[self.data[zero : self.ends[j - 1]]], self.starts[i:j] - zero, self.ends[i:j] - zero
            )
            i = j
        return out


def runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` consecutive values, by first position; the caller drops runs across texts."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    first = np.arange(n)
    return spans_hash(hashes, first, first + size)


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the offsets between its rows; null counts as empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def in_slices(batches: Iterator[pa.RecordBatch], text: str, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so each holds about ``most`` bytes of text, or one longer text."""
    for batch in batches:
        _, bounds = text_buffer(batch.column(text))
        i = 0
        while i < len(batch):
            j = max(i + 1, int(np.searchsorted(bounds, bounds[i] + most, side="right")) - 1)
            yield batch.slice(i, j - i)
            i = j
