"""Words of Arrow text columns as numpy arrays.

Tasks see a text column as one run of UTF-8 bytes plus offsets.  The helpers
here find word boundaries and hash words over that run directly, so no Python
string is made per word.  Work goes in slices of a few MB: memory follows the
slice, or the longest single document where that is larger.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
_BLOCK = 1 << 18
_U = np.uint64

#: ASCII white space: 0x20 and 0x09 to 0x0D.  Every other byte is part of a word.
SPACE_SEPARATED = np.ones(256, bool)
SPACE_SEPARATED[[0x20, *range(0x09, 0x0E)]] = False
#: ASCII letters, digits and every non-ASCII byte; the rest separates words.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, _U)
    out[0] = 1
    return np.multiply.accumulate(out)


_BASE = 0x9E3779B97F4A7C15
_POW = _powers(_BASE, _BLOCK + 1)
_INV = _powers(pow(_BASE, -1, 1 << 64), _BLOCK + 1)
_BYTE = np.random.Generator(np.random.PCG64(20240607)).integers(1, 1 << 63, 256, dtype=_U) * _U(2) + _U(1)


def mix(h: np.ndarray) -> np.ndarray:
    """Bijective 64-bit finaliser: every input bit reaches every output bit."""
    h = h ^ (h >> _U(33))
    h = h * _U(0xFF51AFD7ED558CCD)
    h ^= h >> _U(33)
    h *= _U(0xC4CEB9FE1A85EC53)
    h ^= h >> _U(33)
    return h


@dataclass
class Words:
    """Words of several texts: ``data[start[i]:end[i]]`` is word i, and text t
    has the words ``first[t]`` to ``first[t + 1]``; ``bounds`` cuts ``data``
    into texts."""

    data: np.ndarray
    bounds: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.start)

    @property
    def per_text(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        """Index of the text of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.per_text)

    def hashes(self) -> np.ndarray:
        """One 64-bit hash per word, equal for equal bytes."""
        out = np.empty(len(self), _U)
        i = 0
        while i < len(self):
            a = int(self.start[i])
            j = max(i + 1, int(np.searchsorted(self.end, a + _BLOCK, side="right")))
            b = int(self.end[j - 1])
            if b - a > _BLOCK:  # one very long word
                out[i] = _long_hash(self.data[a:b])
            else:
                sums = np.zeros(b - a + 1, _U)
                np.cumsum(_BYTE[self.data[a:b]] * _POW[: b - a], out=sums[1:])
                s = self.start[i:j] - a
                out[i:j] = (sums[self.end[i:j] - a] - sums[s]) * _INV[s]
            i = j
        return mix(out)


def _long_hash(data: np.ndarray) -> np.uint64:
    total, scale = 0, 1
    for a in range(0, len(data), _BLOCK):
        part = data[a : a + _BLOCK]
        total += scale * int(np.sum(_BYTE[part] * _POW[: len(part)], dtype=_U))
        scale = scale * pow(_BASE, len(part), 1 << 64) % (1 << 64)
    return _U(total % (1 << 64))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and text bounds of a string column; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def find_words(data: np.ndarray, bounds: np.ndarray, word_bytes: np.ndarray, lower: bool = False) -> Words:
    """Maximal runs of ``word_bytes`` within each text."""
    if lower:
        data = _LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = word_bytes[data]
    starts = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    cuts = bounds[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    met = cuts[inside[cuts] & inside[cuts + 1]]  # a word on both sides of a text's end
    starts[met] = True
    ends[met] = True
    start, end = np.flatnonzero(starts), np.flatnonzero(ends)
    return Words(data, bounds, start, end, np.searchsorted(start, bounds))


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of whole texts of about ``size`` bytes:
    (index of the first text, bytes, bounds)."""
    data, bounds = utf8(column)
    i, n = 0, len(bounds) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(bounds, bounds[i] + size, side="right")) - 1)
        yield i, data[bounds[i] : bounds[j]], bounds[i : j + 1] - bounds[i]
        i = j


def window_hashes(words: Words, size: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words within one text, and the index of
    each run's first word."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, _U), np.zeros(0, np.int64)
    total = np.zeros(n, _U)
    for j in range(size):
        total += hashes[j : j + n] * _POW[j + 1]
    text = words.text_of
    whole = np.flatnonzero(text[:n] == text[size - 1 :])
    return mix(total[whole]), whole
