"""Vectorised work on the UTF-8 bytes of many texts at once.

An Arrow string column is one byte buffer with offsets, so words, lines and
windows of thousands of texts can be found and fingerprinted with a few numpy
operations.  Everything works in slices: memory follows the slice, not the text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE = 1 << 19
_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)

WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a string or binary column; a null counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def spans_of_texts(offsets: np.ndarray, most: int = 4 * SLICE) -> Iterator[tuple[int, int]]:
    """Index ranges of whole texts holding about ``most`` bytes each, at least one text."""
    low, n = 0, len(offsets) - 1
    while low < n:
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + most, "right")) - 1)
        yield low, min(high, n)
        low = high


def mix(keys: np.ndarray) -> np.ndarray:
    """Spread 64-bit keys evenly over their range, one to one."""
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


@lru_cache(maxsize=4)
def _tables(seed: int, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random values of the bytes, and the powers of the multiplier and of its inverse."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(2 * seed + 3))
    step = np.full((2, size), _MULTIPLIERS[seed], np.uint64)
    step[1] = pow(_MULTIPLIERS[seed], -1, 1 << 64)
    step[:, 0] = 1
    powers = np.cumprod(step, axis=1, dtype=np.uint64)
    return values, powers[0], powers[1]


def fingerprints(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
    """64-bit fingerprints of the byte ranges ``[start, end)``; ``starts`` ascend.

    Equal ranges get equal fingerprints wherever they lie.  Ranges up to a
    slice long come from one running polynomial sum; longer ones are digested.
    """
    out = np.empty(len(starts), np.uint64)
    values, powers, inverse = _tables(seed, 2 * SLICE + 1)
    long = ends - starts > SLICE
    for k in np.flatnonzero(long):
        digest = hashlib.blake2b(data[starts[k]:ends[k]], digest_size=8, salt=bytes([seed]))
        out[k] = int.from_bytes(digest.digest(), "little")
    low = 0
    while low < len(starts):
        base = starts[low]
        high = int(np.searchsorted(starts, base + SLICE))
        short = ~long[low:high]
        a, b = starts[low:high][short] - base, ends[low:high][short] - base
        if len(a):
            part = data[base:base + b.max()]
            sums = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(values[part] * powers[:len(part)], out=sums[1:])
            keys = (sums[b] - sums[a]) * inverse[a] + (b - a).astype(np.uint64)
            out[low:high][short] = mix(keys)
        low = high
    return out


def totals(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``flags`` (one per byte) in each text."""
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def words(data: np.ndarray, offsets: np.ndarray,
          letters: np.ndarray = ~WHITE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, text index) of every run of ``letters``: by default, all but ASCII white space."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = letters[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def shingles(keys: np.ndarray, owner: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(fingerprint, index of first word) of each ``size`` consecutive words of one text."""
    n = len(keys) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    first = np.flatnonzero(owner[:n] == owner[size - 1:])
    total = np.zeros(len(first), np.uint64)
    for k in range(size):
        total = mix(total + keys[first + k])
    return total, first


def within(keys: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Keys that are equal only for equal keys of the same text."""
    return mix(keys ^ mix(owner.astype(np.uint64) + np.uint64(1)))


def repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two flags per key: it occurs more than once; it equals an earlier one."""
    order = np.argsort(keys, kind="stable")
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = keys[order[1:]] == keys[order[:-1]]
    several, later = np.empty(len(keys), bool), np.empty(len(keys), bool)
    several[order] = same[1:] | same[:-1]
    later[order] = same[:-1]
    return several, later
