"""Words, shingles and hashes of whole text columns, computed with numpy per Arrow batch.

Texts are handled as UTF-8 bytes.  Splitting and hashing work on whole
blocks of rows at once, so no Python code runs per word.  A null text
counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18

_RANDOM = np.random.default_rng(20240229)
_BYTE_CODES = _RANDOM.integers(1, 2**64, 256, dtype=np.uint64) | np.uint64(1)
_PLACES = _RANDOM.integers(1, 2**64, 64, dtype=np.uint64) | np.uint64(1)
_BASE = int(_PLACES[-1])
_BASE_INVERSE = pow(_BASE, -1, 2**64)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def members(*ranges: tuple[int, int]) -> np.ndarray:
    """A table telling for every byte whether it lies in one of the inclusive ranges."""
    table = np.zeros(256, dtype=bool)
    for first, last in ranges:
        table[first : last + 1] = True
    return table


#: Everything but space and the control characters tab to carriage return.
NOT_SPACE = ~members((0x09, 0x0D), (0x20, 0x20))
#: Digits, lower-case ASCII letters and all bytes of non-ASCII characters.
ALPHANUMERIC = members((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, so that every output bit depends on all input bits."""
    v = values ^ (values >> np.uint64(30))
    v = v * np.uint64(0xBF58476D1CE4E5B9)
    v ^= v >> np.uint64(27)
    v *= np.uint64(0x94D049BB133111EB)
    return v ^ (v >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, _BASE, np.uint64), np.full(size, _BASE_INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def blocks(column: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, bytes, row bounds in the bytes), about ``max_bytes`` at a time.

    A longer text makes a block of its own; no text is ever cut.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    if len(column) == 0:
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    body = column.buffers()[2]
    data = np.frombuffer(body, np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_spans(data: np.ndarray, bounds: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every maximal run of ``inside`` bytes; no run crosses a row bound."""
    member = inside[data]
    first, last = member.copy(), member.copy()
    first[1:] &= ~member[:-1]
    last[:-1] &= ~member[1:]
    opening = bounds[:-1][bounds[:-1] < len(data)]
    closing = bounds[1:][bounds[1:] > 0] - 1
    first[opening] = member[opening]
    last[closing] = member[closing]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(bounds, starts, "right") - 1


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes, the same wherever the span stands."""
    size = max(BLOCK_BYTES, 1 << int(len(data)).bit_length())
    up, down = _powers(size)
    prefix = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * up[: len(data)], out=prefix[1:])
    return mix((prefix[ends] - prefix[starts]) * down[starts])


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For each row, the sorted distinct hashes of its ``words``-word shingles.

    Words are runs of non-space bytes with A-Z lower-cased.  A text with
    fewer words is one shingle of all its words; one without words has none.
    """
    for first, end, data, bounds in blocks(column):
        data = LOWER[data]
        starts, ends, rows = word_spans(data, bounds, NOT_SPACE)
        hashes = span_hashes(data, starts, ends)
        edges = np.searchsorted(rows, np.arange(end - first + 1))
        n = len(hashes) - words + 1
        full = sum((hashes[j : j + n] * _PLACES[j] for j in range(words)), np.zeros(max(n, 0), np.uint64)) if n > 0 else hashes[:0]
        full = mix(full)
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
            if b - a >= words:
                found = np.sort(full[a : b - words + 1])
                keep = np.ones(len(found), bool)
                np.not_equal(found[1:], found[:-1], out=keep[1:])
                yield found[keep]
            elif b > a:
                yield mix(np.sum(hashes[a:b] * _PLACES[: b - a], keepdims=True) + np.uint64(b - a))
            else:
                yield hashes[:0]


def signed(values: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's bigint."""
    return values.view(np.int64)
