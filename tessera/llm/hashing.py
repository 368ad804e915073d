"""64-bit hashes of words and sliding windows over many texts at once.

The operators that compare texts (near duplicates, repeated passages) hash a
slice of whole documents with a handful of numpy passes instead of one Python
step per word. Equal input always gives equal hashes, on any machine.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text hashed in one go; temporary arrays take about ten times as much per array.
SLICE_BYTES = 1 << 19

_PRIME = 0x9E3779B97F4A7C15


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_UP = _powers(_PRIME, SLICE_BYTES + 1)
_DOWN = _powers(pow(_PRIME, -1, 1 << 64), SLICE_BYTES + 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of each 64-bit value over all of its bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_PRIME))

#: Bytes that separate words: blank, tab, line feed, vertical tab, form feed, carriage return.
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def text_slices(batch: pa.RecordBatch, column: str,
                size: int = SLICE_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Whole texts of an Arrow batch as UTF-8 bytes, about ``size`` bytes at a time.

    Yields the row number of the first text and the texts; null counts as empty.
    """
    texts = pc.fill_null(batch.column(column), "").cast(pa.large_binary())
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(texts):
        done = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + size, "right")))
        yield first, texts.slice(first, last - first).to_pylist()
        first = last


def words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the words of several texts.

    Returns ``hashes`` (one per word), ``bounds`` (the words of text ``i`` are
    ``bounds[i]`` to ``bounds[i + 1]``) and ``spans`` (first and end byte of
    each word within its text).
    """
    data = np.frombuffer(b" ".join([*texts, b""]), dtype=np.uint8)
    edges = np.flatnonzero(np.diff(_SPACE[data], prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    hashes = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        base = starts[i]
        j = int(np.searchsorted(ends, base + SLICE_BYTES, "right"))
        if j <= i:  # one word longer than a slice
            digest = hashlib.blake2b(data[base:ends[i]].tobytes(), digest_size=8).digest()
            hashes[i], i = int.from_bytes(digest, "little"), i + 1
            continue
        sums = np.zeros(ends[j - 1] - base + 1, dtype=np.uint64)
        np.cumsum(_BYTE[data[base:ends[j - 1]]] * _UP[:len(sums) - 1], out=sums[1:])
        hashes[i:j] = (sums[ends[i:j] - base] - sums[starts[i:j] - base]) * _DOWN[starts[i:j] - base]
        i = j
    offsets = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])]).astype(np.int64)
    bounds = np.searchsorted(starts, offsets)
    origin = np.repeat(offsets[:-1], np.diff(bounds))
    return mix(hashes), bounds, np.stack([starts - origin, ends - origin], axis=1)


def byte_units(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit value per byte of several texts, and the texts' bounds."""
    bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
    return _BYTE[np.frombuffer(b"".join(texts), dtype=np.uint8)], bounds


def window_hashes(units: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive units, by its first unit."""
    n = len(units) - width + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    part, size, out, done = units, 1, None, 0
    while True:
        if width & size:
            take = part[done:done + n]
            out = take if out is None else out * np.uint64(pow(_PRIME, size, 1 << 64)) + take
            done += size
        if done == width:
            return mix(out)
        part = part[:-size] * np.uint64(pow(_PRIME, size, 1 << 64)) + part[size:]
        size *= 2


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` consecutive values."""
    n = len(values) - width + 1
    if n <= 0:
        return values[:0]
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:n], values[width - size:width - size + n])
