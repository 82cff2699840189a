"""Hashes of the words of many texts at once, with numpy over Arrow's own buffers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text that one numpy pass takes together; a longer text is a pass of its own. A pass needs
#: many times as much memory, which a Python worker may keep while it runs later tasks.
PASS_BYTES = 1 << 19

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15 | 1


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of 64-bit values (the finishing step of splitmix64)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_CODE = mix(np.arange(1, 257, dtype=np.uint64))
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``n`` of each."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, PASS_BYTES + 1)
        inverse = pow(_BASE, -1, 1 << 64)
        tables = []
        for b in (_BASE, inverse):
            factors = np.full(size, b, np.uint64)
            factors[0] = 1
            tables.append(np.cumprod(factors))
        _powers = tables[0], tables[1]
    return _powers


def text_passes(texts: pa.Array, limit: int = PASS_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of ``texts`` holding at most ``limit`` bytes, or one longer text."""
    offsets = _buffers(texts)[0]
    start = 0
    while start < len(texts):
        stop = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
        stop = min(max(stop, start + 1), len(texts))
        yield start, stop
        start = stop


def text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``batches`` cut into passes by the texts in their second column.

    What is made of a pass can then leave the worker before the next one begins.
    """
    for batch in batches:
        for start, stop in text_passes(batch.column(1)):
            yield batch.slice(start, stop - start)


def _buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of a string array without nulls."""
    kind = np.int64 if pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    return offsets, np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)


def word_hashes(texts: pa.Array, start: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words of rows ``start`` to ``stop``, and where each row's words begin.

    Words are runs of bytes other than ASCII white space, with A-Z lower-cased. Row ``i``
    of the range owns ``hashes[begins[i]:begins[i + 1]]``.
    """
    offsets, data = _buffers(texts)
    offsets = offsets[start:stop + 1]
    data = _LOWER[data[offsets[0]:offsets[-1]]]
    offsets = offsets - offsets[0]
    n = len(data)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(stop - start + 1, np.int64)
    inside = np.empty(n + 2, bool)
    inside[0] = inside[-1] = False
    np.logical_not(_SPACE[data], out=inside[1:-1])
    first, last = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    cuts = offsets[(offsets > 0) & (offsets < n)]  # a row's end also ends its last word
    first[cuts] |= inside[cuts + 1]
    last[cuts - 1] |= inside[cuts]
    begin, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    power, inverse = power_tables(n + 1)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_CODE[data] * power[:n], out=total[1:])
    hashes = mix((total[end] - total[begin]) * inverse[begin] + (end - begin).astype(np.uint64))
    return hashes, np.searchsorted(begin, offsets)
