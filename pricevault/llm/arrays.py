"""Words and hashes of many texts at once, as NumPy arrays over the UTF-8 bytes of an Arrow column.

Words are maximal runs of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return, and never cross from one text to the next.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_KEYS = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0xD1342543DE82EF95)
_BACK = np.uint64(pow(int(_STEP), -1, 2**64))
_GRAM = np.uint64(0x9E3779B97F4A7C15)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_tables = [_powers(_STEP, SLICE_BYTES + 1), _powers(_BACK, SLICE_BYTES + 1)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the step and of its inverse; longer than usual only while a very long text needs it."""
    if n <= len(_tables[0]):
        return _tables[0], _tables[1]
    return _powers(_STEP, n), _powers(_BACK, n)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with at most ``most`` text bytes each (a longer text stands alone)."""
    sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    at = 0
    while at < len(sizes):
        before = ends[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield batch.slice(at, stop - at)
        at = stop


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts joined, and the offsets at which each begins (nulls are empty)."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data and at[-1] > at[0] else np.empty(0, np.uint8)
    return raw, at - at[0]


@dataclass
class Words:
    """Words of several texts: where each starts and ends in ``raw``, and the first word of every text."""

    raw: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.firsts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word's bytes."""
        if not len(self.starts):
            return np.empty(0, np.uint64)
        up, down = _power_tables(len(self.raw) + 1)
        sums = np.zeros(len(self.raw) + 1, np.uint64)
        np.cumsum(_BYTE_KEYS[self.raw] * up[: len(self.raw)], out=sums[1:])
        return mix((sums[self.ends] - sums[self.starts]) * down[self.starts] + (self.ends - self.starts).astype(np.uint64))


def words(column: pa.Array, lower: bool = False) -> Words:
    """Find the words of every text; ``lower`` turns A-Z to a-z first."""
    raw, offsets = utf8(column)
    if lower:
        raw = _LOWER[raw]
    inside = np.zeros(len(raw) + 2, bool)
    inside[1:-1] = ~_SPACE[raw]
    cut = np.zeros(len(raw) + 1, bool)
    cut[offsets] = True
    starts = np.flatnonzero(inside[1:] & (cut | ~inside[:-1]))
    ends = np.flatnonzero(inside[:-1] & (cut | ~inside[1:]))
    return Words(raw, starts, ends, np.searchsorted(starts, offsets))


def gram_hashes(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` words, by the position of its first word (text ends are not observed)."""
    m = len(word_hashes) - n + 1
    if m <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(m, np.uint64)
    for k in range(n):
        out *= _GRAM
        out += word_hashes[k : k + m]
    return mix(out + np.uint64(n))


def gram_places(counts: np.ndarray, firsts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """First-word positions of all runs of ``n`` words inside one text, and the text each belongs to."""
    runs = np.maximum(counts - n + 1, 0)
    text = np.repeat(np.arange(len(counts)), runs)
    within = np.arange(len(text)) - np.repeat(np.cumsum(runs) - runs, runs)
    return firsts[:-1][text] + within, text


def as_blobs(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Cut one array into binary cells at ``bounds`` (element positions, first 0 and last the length)."""
    offsets = (np.asarray(bounds, np.int64) * values.dtype.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def joined(column: pa.Array | pa.ChunkedArray, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """The values of all binary cells in order, and how many each cell holds."""
    cells = [x for x in column.to_pylist()]
    counts = np.fromiter((len(x or b"") for x in cells), np.int64, len(cells)) // np.dtype(dtype).itemsize
    return np.frombuffer(b"".join(x or b"" for x in cells), dtype), counts
