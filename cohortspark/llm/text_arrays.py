"""Word and window hashes of many texts at once, as numpy arrays over an Arrow string column.

A word is a maximal run of bytes other than space and the control characters 9 to 13, which is the
same for bytes and characters because UTF-8 never uses those bytes inside a character.  Hashes are
64-bit and the same in every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers: dict[int, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (the splitmix64 finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _power_table(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below at least ``n``, kept for later calls."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        size = max(n, SLICE_BYTES * 2)
        table = np.full(size, base, np.uint64)
        table[0] = 1
        _powers[base] = table = np.multiply.accumulate(table)
    return table


def run_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = _BASE) -> np.ndarray:
    """Polynomial hash of ``codes[start:end]`` for every pair of bounds, from one prefix sum."""
    n = len(codes)
    inverse = pow(base, -1, 1 << 64)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(codes * _power_table(base, n + 1)[:n], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power_table(inverse, n + 1)[starts])


def rolling_hashes(codes: np.ndarray, k: int, base: int = _BASE) -> np.ndarray:
    """Hash of ``codes[i:i + k]`` for every i."""
    n = len(codes)
    if n < k:
        return np.zeros(0, np.uint64)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(codes * _power_table(base, n + 1)[:n], out=sums[1:])
    return mix((sums[k:] - sums[:-k]) * _power_table(pow(base, -1, 1 << 64), n + 1)[: n - k + 1])


class Texts:
    """A run of texts as one byte array: ``data`` and the ``offsets`` of each text in it."""

    def __init__(self, column: pa.Array, lower: bool = False):
        column = pc.fill_null(column.cast(pa.large_string()), "")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
        body = column.buffers()[2]
        data = np.frombuffer(body, np.uint8) if body is not None else np.zeros(0, np.uint8)
        self.data = data[offsets[0] : offsets[-1]]
        self.offsets = offsets - offsets[0]
        if lower:
            self.data = _LOWER[self.data]

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def split_words(self) -> None:
        """Set ``starts`` and ``ends`` of every word and ``first``, the index of each text's first word."""
        n = len(self.data)
        inside = ~_SPACE[self.data]
        opens = inside.copy()
        opens[1:] &= ~inside[:-1]
        heads = self.offsets[:-1][self.offsets[:-1] < n]
        opens[heads] = inside[heads]
        closes = inside.copy()
        closes[:-1] &= ~inside[1:]
        tails = self.offsets[1:]
        tails = tails[tails > 0] - 1
        closes[tails] = inside[tails]
        self.starts = np.flatnonzero(opens)
        self.ends = np.flatnonzero(closes) + 1
        self.first = np.searchsorted(self.starts, self.offsets)

    def word_hashes(self) -> np.ndarray:
        """One hash per word; splits the words first."""
        self.split_words()
        return run_hashes(_BYTE_CODES[self.data], self.starts, self.ends)


def per_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` within each text, given the texts' offsets into them."""
    sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def repeats(keys: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: does it occur twice or more in its text, and did it occur earlier there?"""
    order = np.argsort(keys ^ mix(text.astype(np.uint64) + np.uint64(1)), kind="stable")
    same = np.zeros(len(keys), bool)
    same[1:] = (keys[order][1:] == keys[order][:-1]) & (text[order][1:] == text[order][:-1])
    later = np.zeros(len(keys), bool)
    later[order] = same
    shared = same.copy()
    shared[:-1] |= same[1:]
    several = np.zeros(len(keys), bool)
    several[order] = shared
    return several, later


def covered(n: int, at: np.ndarray, k: int) -> np.ndarray:
    """Which of ``n`` positions lie in a window of ``k`` that starts at one of ``at``."""
    edges = np.zeros(n + k + 1, np.int64)
    np.add.at(edges, at, 1)
    np.subtract.at(edges, at + k, 1)
    return np.cumsum(edges)[:n] > 0


def window_hashes(words: np.ndarray, first: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``k`` consecutive words that stay inside one text.

    Returns the hashes and the position of each window's first word, in text order.
    """
    n = len(words) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    inside = np.ones(n, bool)
    for back in range(1, k):
        at = first[1:-1] - back
        inside[at[(at >= 0) & (at < n)]] = False
    at = np.flatnonzero(inside)
    return run_hashes(words, at, at + k, 0xD6E8FEB86659FD93), at


def slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about a megabyte of text each, so that arrays stay small.

    ``column`` is the text, or a number that gives its size.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = batch.column(column)
        sizes = sizes if pa.types.is_integer(sizes.type) else pc.binary_length(sizes)
        sizes = pc.fill_null(sizes, 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes.astype(np.int64)) // SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)
