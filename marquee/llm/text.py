"""Vectorised splitting and hashing of text columns inside Arrow tasks.

A batch of texts becomes one byte array in which a line break stands before
each text and after the last one, so no word or line crosses two texts.
Words are runs of bytes other than the six ASCII white-space characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text that are held in NumPy arrays at once, unless one text is longer.
SLICE_BYTES = 1 << 19

GAP = np.zeros(256, bool)
GAP[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_powers: dict[int, np.ndarray] = {}


def _power(base: np.uint64, n: int) -> np.ndarray:
    """``base ** 0 … base ** (n - 1)`` modulo 2**64."""
    known = _powers.get(int(base))
    if known is None or len(known) < n:
        known = np.full(max(n, SLICE_BYTES + 4096), base, np.uint64)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        _powers[int(base)] = known
    return known[:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Polynomial sums from which ``span_from_sums`` has the hash of any span."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power(_BASE, len(values)), out=sums[1:])
    return sums


def span_from_sums(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mix((sums[ends] - sums[starts]) * _power(_INVERSE, len(sums))[starts] + (ends - starts).astype(np.uint64))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for every span."""
    return span_from_sums(prefix_sums(values), starts, ends)


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash of every ``width`` values in a row."""
    n = max(len(values) - width + 1, 0)
    sums = np.zeros(n, np.uint64)
    for at, weight in enumerate(_power(_BASE, width)):
        sums += values[at : at + n] * weight
    return mix(sums)


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in their order."""
    values = np.sort(values)
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    return values[new]


def byte_codes(data: np.ndarray) -> np.ndarray:
    """A random odd number for each byte, to hash bytes by."""
    return _CODES[data]


def totals(flags: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum of ``flags[start:end]`` for every span."""
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return sums[ends] - sums[starts]


@dataclass
class Texts:
    """Some consecutive texts of a batch: ``data[starts[i]:ends[i]]`` is text ``i``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of each word, and the number of the first word of each text (one more at the end)."""
        inside = ~GAP[self.data]
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        starts, ends = edges[::2], edges[1::2]
        return starts, ends, np.searchsorted(starts, np.append(self.starts, len(self.data)))

    def word_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of words in which ASCII capitals equal small letters.

        Eight bytes are taken in at a time; words over 64 bytes are hashed as spans.
        """
        data, size = LOWER[self.data], ends - starts
        eights = np.ndarray(len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,))
        out = mix((eights[starts] & _FIRST_BYTES[np.minimum(size, 8)]) + size.astype(np.uint64) * _BASE)
        rest = np.flatnonzero(size > 8)
        for at in range(8, 64, 8):
            out[rest] = mix(out[rest] * _BASE + (eights[starts[rest] + at] & _FIRST_BYTES[np.minimum(size[rest] - at, 8)]))
            rest = rest[size[rest] > at + 8]
            if not len(rest):
                break
        if len(rest):
            out[rest] = span_hashes(byte_codes(data), starts[rest], ends[rest])
        return out


def slices(column: pa.Array) -> Iterator[tuple[int, Texts]]:
    """The texts of a column in slices of bounded size, each with its first row."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        own = offsets[row : end + 1] - offsets[row]
        gaps = np.arange(end - row)
        starts, ends = own[:-1] + gaps + 1, own[1:] + gaps + 1
        padded = np.full(own[-1] + end - row + 1, 10, np.uint8)
        held = np.ones(len(padded), bool)
        held[starts - 1] = held[-1] = False
        padded[held] = data[offsets[row] : offsets[end]]
        yield row, Texts(padded, starts, ends)
        row = end


def lists(values: np.ndarray, bounds: np.ndarray, kind: pa.DataType) -> pa.Array:
    """An Arrow list column whose row ``i`` holds ``values[bounds[i]:bounds[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values, kind))
