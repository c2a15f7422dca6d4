"""Arrow text batches as numpy byte arrays: chunks, word spans and hashes.

Texts are handled in chunks of about a megabyte, so a worker's memory depends
on the longest single text and not on the batch or partition size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_LEFT, _RIGHT = np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9)


def byte_set(*members: int | range) -> np.ndarray:
    """A 256-entry lookup table that is true at the given byte values."""
    table = np.zeros(256, dtype=bool)
    for member in members:
        table[list(member) if isinstance(member, range) else member] = True
    return table


# Words between ASCII white space.
NON_SPACE = ~byte_set(0x20, range(0x09, 0x0E))
# Words of digits, letters and all non-ASCII characters.
ALPHANUMERIC = byte_set(range(0x30, 0x3A), range(0x41, 0x5B), range(0x61, 0x7B), range(0x80, 0x100))
ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[0x41:0x5B] += 32


def text_chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield ``(first, last, data, offsets)`` for runs of texts of about ``limit`` bytes.

    Text ``first + i`` is ``data[offsets[i]:offsets[i + 1]]`` in UTF-8.  A null
    text is empty.  A text is never cut.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, positions, content = texts.buffers()
    offsets = np.frombuffer(positions, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(content, dtype=np.uint8) if content is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray, members: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of ``members`` bytes, and where each text's words begin.

    Words of text ``i`` are ``bounds[i]`` to ``bounds[i + 1]``; no word crosses texts.
    """
    inside = members[data]
    before = np.empty_like(inside)
    before[:1] = False
    before[1:] = inside[:-1]
    cuts = offsets[:-1][offsets[:-1] < len(data)]
    before[cuts] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.empty_like(inside)
    after[-1:] = False
    after[:-1] = inside[1:]
    after[cuts[cuts > 0] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    values = values ^ (values >> np.uint64(33))
    values *= np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(29)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    values ^= values >> np.uint64(32)
    return values


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    both = []
    for base in (_BASE, _INVERSE):
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        both.append(np.multiply.accumulate(steps))
    return both[0], both[1]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ``data[start:end]``, equal for equal bytes anywhere."""
    size = 1 << max(10, int(len(data)).bit_length())
    powers, inverses = _powers(size)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts])


def window_hashes(units: np.ndarray, width: int) -> np.ndarray:
    """Names of all runs of ``width`` units, by doubling: equal runs have equal names.

    A run's name is built from the names of its two (overlapping) halves, so
    ``width`` costs its logarithm in passes.
    """
    names, length = units, 1
    while length < width and len(names):
        offset = min(length, width - length)
        paired = names[:-offset] * _LEFT
        paired ^= paired >> np.uint64(31)
        paired += names[offset:] * _RIGHT
        paired ^= paired >> np.uint64(29)
        names, length = paired, length + offset
    return names


def text_of(counts_at: np.ndarray) -> np.ndarray:
    """The text index of each word, given where each text's words begin."""
    return np.repeat(np.arange(len(counts_at) - 1), np.diff(counts_at))
