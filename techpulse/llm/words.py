"""Words of many texts at once: boundaries and 64-bit hashes as numpy arrays.

Text reaches the workers as Arrow columns, whose UTF-8 bytes numpy reads in
place. A text's words are its maximal runs of bytes outside tab to carriage
return and space. A word's hash is a polynomial over its bytes, taken from one
running sum over the whole slice, so no Python object is made for any word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; longer texts form a slice of their own.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE = np.random.default_rng(20240229).integers(1, 1 << 64, 256, np.uint64)
_BYTE_FOLDED = _BYTE.copy()
_BYTE_FOLDED[65:91] = _BYTE[97:123]
_powers: dict[int, np.ndarray] = {}


class Slice(NamedTuple):
    """Rows ``first`` to ``last`` of a column and their bytes; text i is
    ``data[offsets[i]:offsets[i + 1]]``."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words of a slice; those of text i are ``bounds[i]`` to ``bounds[i + 1]``."""

    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a text column into slices of about ``size`` bytes. Null reads as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield Slice(first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a one-to-one finaliser)."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _power(base: int, n: int) -> np.ndarray:
    if len(_powers.get(base, ())) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def hash_spans(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans ``start`` to ``end`` of a sequence of random 64-bit values."""
    if not len(start):
        return np.empty(0, np.uint64)
    n = len(values)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(values * _power(_BASE, n), out=total[1:])
    spans = (total[end] - total[start]) * _power(_BASE_INVERSE, n)[start]
    return mix(spans + (end - start).astype(np.uint64))


def words(part: Slice, fold_case: bool = False) -> Words:
    """Boundaries and hashes of all words; ``fold_case`` treats A-Z as a-z."""
    data, offsets = part.data, part.offsets
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(_SPACE[data], out=inside[1:-1])
    edge = inside[1:] != inside[:-1]
    cut = offsets[(offsets > 0) & (offsets < len(data))]
    cut = np.unique(cut[inside[cut] & inside[cut + 1]])  # a text ends where the next begins without a space
    at = np.flatnonzero(edge)
    if len(cut):
        at = np.sort(np.concatenate([at, cut, cut]))
    start, end = at[::2], at[1::2]
    hashes = hash_spans((_BYTE_FOLDED if fold_case else _BYTE)[data], start, end)
    return Words(start, end, hashes, np.searchsorted(start, offsets))
