"""Word hashes of whole Arrow text columns, without a Python loop over documents.

A word is a run of bytes other than space, tab, newline, vertical tab, form
feed and carriage return.  ``WordBatch`` finds every word of a column at once
and gives it a 64-bit hash that depends on its bytes alone, so equal words
have equal hashes in every task.  A null text has no words.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (the finalizer of splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    out = []
    for b in (BASE, INVERSE):
        p = np.full(size, b, np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a text column and each row's bounds in them (one more than rows)."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column) or bounds[0] == bounds[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[bounds[0]:bounds[-1]]
    return data, bounds - bounds[0]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each byte span; equal spans hash alike wherever they stand."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    up, down = _powers(1 << max(16, int(len(data)).bit_length()))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


class WordBatch:
    """Every word of a text column: ``starts``, ``ends``, ``hashes`` and ``row_of`` its row.

    ``first`` holds each row's first word (one more entry than rows).
    """

    def __init__(self, column: pa.Array, lower: bool = True):
        self.data, self.bounds = utf8(column)
        if lower:
            self.data = LOWER[self.data]
        inside = ~SPACE[self.data]
        opens = inside.copy()
        opens[1:] &= ~inside[:-1]
        cuts = self.bounds[:-1][self.bounds[:-1] < len(self.data)]
        opens[cuts] = inside[cuts]  # a row's first byte never continues the row before
        closes = inside.copy()
        closes[:-1] &= ~inside[1:] | opens[1:]
        self.starts, self.ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        self.hashes = span_hashes(self.data, self.starts, self.ends)
        self.first = np.searchsorted(self.starts, self.bounds)
        self.counts = np.diff(self.first)
        self.row_of = np.repeat(np.arange(len(self.counts)), self.counts)

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of each run of n words within a row, and the index of its first word."""
        if len(self.hashes) < n:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        size = len(self.hashes) - n + 1
        out = self.hashes[:size].copy()
        for k in range(1, n):
            out = out * BASE + self.hashes[k:k + size]
        at = np.flatnonzero(self.row_of[:size] == self.row_of[n - 1:])
        return mix(out[at]), at


def in_slices(batches, rows: int = 128):
    """Cut Arrow batches into slices of few rows, so that long texts need little memory at once."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def tally(key_arrays, held: int = 1_000_000):
    """Count 64-bit keys over many arrays; yields (sorted keys, counts), usually once.

    Keys are combined as they come; when over ``held`` distinct keys gather, what
    has been counted so far is passed on, so a key may come again.
    """
    parts, size = [], 0

    def combined():
        keys, counts = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        return keys[first], np.add.reduceat(counts[order], first)

    for keys in key_arrays:
        if len(keys):
            parts.append(np.unique(keys, return_counts=True))
            size += len(parts[-1][0])
        if size > held:
            parts = [combined()]
            size = len(parts[0][0])
            if size > held // 2:
                yield parts.pop()
                size = 0
    if parts:
        yield combined()


def count_rows(key_arrays):
    """Arrow batches (key long, n long) of :func:`tally`."""
    for keys, counts in tally(key_arrays):
        for at in range(0, len(keys), 100_000):
            yield pa.RecordBatch.from_arrays([pa.array(keys[at:at + 100_000].view(np.int64)),
                                              pa.array(counts[at:at + 100_000].astype(np.int64))], names=["key", "n"])
