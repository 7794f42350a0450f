"""Vectorised words of Arrow text columns.

A word is a run of bytes other than space and the control characters 0x09 to
0x0D; the letters A to Z count as a to z. Words are represented by 64-bit
hashes of their UTF-8 bytes, made for a whole slice of documents at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEPARATORS = b" \t\n\x0b\x0c\r"
SLICE_BYTES = 1 << 21
_POWERS = 1 << 16


class Slice(NamedTuple):
    """Neighbouring rows of a text column: ``data[offsets[i]:offsets[i + 1]]`` is row ``first + i``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a text column into runs of whole rows of about ``limit`` bytes; null counts as empty.

    A row longer than ``limit`` gets a slice of its own.
    """
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Slice(first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Is a byte a separator; a random number per byte, equal for A-Z and a-z; powers of an odd number."""
    values = np.random.default_rng(0x5EED).integers(1, 2**63, 256, dtype=np.uint64)
    values[65:91] = values[97:123]
    separator = np.zeros(256, bool)
    separator[list(SEPARATORS)] = True
    values[separator] = 0
    powers = np.full(_POWERS, 0x9E3779B97F4A7C15, np.uint64)
    powers[0] = 1
    return separator, values, np.multiply.accumulate(powers)


def word_starts(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions where words start, and for each row the index of its first word (one more at the end)."""
    separator = _tables()[0][part.data]
    opens = ~separator
    opens[1:] &= separator[:-1]
    inner = part.offsets[(part.offsets > 0) & (part.offsets < len(part.data))]
    opens[inner] = ~separator[inner]
    starts = np.flatnonzero(opens)
    return starts, np.searchsorted(starts, part.offsets)


def word_hashes(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every word of the slice in order, and for each row the index of its first word."""
    _, values, powers = _tables()
    starts, rows = word_starts(part)
    if not len(starts):
        return np.zeros(0, np.uint64), rows
    hashes = np.empty(len(starts), np.uint64)
    ends = np.append(starts[1:], len(part.data))
    # Words are taken in runs, so that a single very long document needs no more memory than a slice.
    cuts = np.unique(np.append(np.searchsorted(starts, np.arange(0, len(part.data), SLICE_BYTES)), len(starts)))
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        begin, end = starts[a], ends[b - 1]
        local = starts[a:b] - begin
        inside = np.arange(end - begin) - np.repeat(local, ends[a:b] - starts[a:b])
        inside &= _POWERS - 1
        terms = values[part.data[begin:end]]
        terms *= powers[inside]
        hashes[a:b] = np.add.reduceat(terms, local)
    return mix(hashes), rows


def last_bytes(part: Slice) -> np.ndarray:
    """The last three bytes of every word in lower case, as one number; shorter words are filled with 0."""
    separator = _tables()[0][part.data]
    closes = ~separator
    closes[:-1] &= separator[1:]
    inner = part.offsets[(part.offsets > 0) & (part.offsets < len(part.data))]
    closes[inner - 1] = ~separator[inner - 1]
    ends = np.flatnonzero(closes)
    lengths = ends - word_starts(part)[0]
    letters = part.data + np.where((part.data >= 65) & (part.data <= 90), 32, 0).astype(np.uint8)
    result = letters[ends].astype(np.int64)
    for back in (1, 2):
        result = result * 256 + np.where(lengths >= back, letters[np.maximum(ends - back, 0)], 0)
    return result


def word_counts(column: pa.Array) -> np.ndarray:
    """Number of words of each row."""
    counts = np.zeros(len(column), np.int64)
    for part in text_slices(column):
        rows = word_starts(part)[1]
        counts[part.first:part.first + len(rows) - 1] = np.diff(rows)
    return counts
