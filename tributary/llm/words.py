"""Words of whole texts as numpy arrays, read straight from Arrow buffers.

A word is a longest run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return.  Words and windows of words get 64-bit
codes, equal for equal words in every process and on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

#: Text scanned at once; its arrays then stay within the processor's caches.
SLICE_BYTES = 1 << 20

BYTE_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x94D049BB133111EB
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 of the hash base and of its inverse, modulo 2**64."""
    global _powers, _inverses
    if len(_powers) < n:
        size = 1 << n.bit_length()
        steps = np.repeat(np.array([[_BASE], [pow(_BASE, -1, 1 << 64)]], np.uint64), size, axis=1)
        steps[:, 0] = 1
        _powers, _inverses = np.cumprod(steps, axis=1, dtype=np.uint64)
    return _powers[:n], _inverses[:n]


def mix(codes: np.ndarray) -> np.ndarray:
    """Spread 64-bit codes so that any of their bits can serve as a hash."""
    codes = (codes ^ (codes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    codes = (codes ^ (codes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return codes ^ (codes >> np.uint64(31))


def span_codes(items: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One code for each span ``items[start:end]`` of 64-bit item codes."""
    powers, inverses = _powers_to(len(items) + 1)
    sums = np.zeros(len(items) + 1, np.uint64)
    np.cumsum(items * powers[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and the offsets where each begins."""
    if pa.types.is_string(texts.type):
        kind = np.int32
    else:
        texts, kind = texts.cast(pa.large_string()), np.int64
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    if data is None:
        return np.zeros(0, np.uint8), at - at[0]
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``size`` bytes of text each; a longer text stands alone."""
    if not batch.num_rows:
        return
    _, at = text_bytes(batch.column(column))
    low = 0
    while low < batch.num_rows:
        high = max(low + 1, int(np.searchsorted(at, at[low] + size, "right")) - 1)
        yield batch.slice(low, high - low)
        low = high


@dataclass
class Words:
    """The words of some texts: byte spans in ``data`` and the count in each text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    @property
    def first(self) -> np.ndarray:
        """Number of the first word of each text."""
        return np.cumsum(self.counts) - self.counts

    def codes(self) -> np.ndarray:
        return span_codes(BYTE_CODES[self.data], self.starts, self.ends)


def scan(texts: pa.Array, lower: bool = False) -> Words:
    """Find the words of every text; ``lower`` lower-cases A-Z first."""
    data, at = text_bytes(texts)
    if lower:
        data = LOWER[data]
    word = ~SPACE[data]
    begins, stops = word.copy(), word.copy()
    begins[1:] &= ~word[:-1]
    stops[:-1] &= ~word[1:]
    inner = at[(at > 0) & (at < len(data))]  # a word never crosses two texts
    begins[inner] = word[inner]
    stops[inner - 1] = word[inner - 1]
    starts = np.flatnonzero(begins)
    return Words(data, starts, np.flatnonzero(stops) + 1, np.diff(np.searchsorted(starts, at)))


def windows(codes: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word number and code of each run of ``size`` words within one text."""
    left = np.repeat(np.cumsum(counts), counts) - np.arange(len(codes))
    starts = np.flatnonzero(left >= size)
    return starts, span_codes(codes, starts, starts + size)
