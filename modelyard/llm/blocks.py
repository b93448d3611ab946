"""Texts of an Arrow batch as one flat byte array, with words and hashes found by numpy.

A block is a run of whole texts of a few megabytes, so that memory stays bounded
whatever the size of a batch.  A single longer text is a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20
SPACE = bytes([0x20, *range(0x09, 0x0E)])

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = np.ones(1, _U)
_inverses = np.ones(1, _U)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every bit (the finishing step of splitmix64)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=_U))


def byte_class(members: bytes | Iterable[int]) -> np.ndarray:
    """A table that is true at each given byte value."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


NOT_SPACE = ~byte_class(SPACE)


def text_blocks(batches: Iterable[pa.RecordBatch], column: str = "text",
                limit: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """(rows, bytes, offsets) for runs of whole texts of about ``limit`` bytes; null counts as empty."""
    for batch in batches:
        texts = pc.fill_null(batch.column(batch.schema.get_field_index(column)).cast(pa.large_string()), "")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
        if not len(texts):
            continue
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
            last = min(last, len(texts))
            yield (batch.slice(first, last - first), data[offsets[first]: offsets[last]],
                   offsets[first: last + 1] - offsets[first])
            first = last


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A-Z as a-z; all other bytes as they are."""
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)


def word_spans(data: np.ndarray, offsets: np.ndarray,
               members: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word (a longest run of member bytes inside one text), and per text the first word."""
    n = len(data)
    inside = members[data]
    before = np.zeros(n + 1, bool)
    before[1:] = inside
    after = np.zeros(n + 1, bool)
    after[:n] = inside
    before[offsets] = False
    starts = np.flatnonzero(inside & ~before[:n])
    after[offsets] = False
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def _grow(n: int) -> None:
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, 1 << 20)
        with np.errstate(over="ignore"):
            for name, base in (("_powers", _BASE), ("_inverses", _BASE_INVERSE)):
                values = np.full(size, base, _U)
                values[0] = 1
                globals()[name] = np.multiply.accumulate(values)


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of ``values[start:end]`` that depend on the content only, for all spans at once."""
    _grow(len(values) + 1)
    sums = np.zeros(len(values) + 1, _U)
    np.cumsum(values * _powers[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _inverses[starts])


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word."""
    return span_hashes(BYTE_VALUES[data], starts, ends)


def window_starts(first: np.ndarray, length: int) -> np.ndarray:
    """Indexes of all windows of ``length`` items that lie inside one text; ``first`` as from :func:`word_spans`."""
    total = int(first[-1])
    inside = np.ones(total, bool)
    for back in range(1, length):  # an item so near the end of its text begins no window
        ends = first[1:] - back
        inside[ends[ends >= first[:-1]]] = False
    return np.flatnonzero(inside)


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start, ``count`` values each, in one array."""
    counts = np.asarray(counts, np.int64)
    total = int(counts.sum())
    if not total:
        return np.zeros(0, np.int64)
    shift = np.asarray(starts, np.int64) - np.cumsum(counts) + counts
    kind = np.int32 if total < 1 << 31 and np.abs(shift).max() < 1 << 30 and total < 1 << 30 else np.int64
    return np.arange(total, dtype=kind) + np.repeat(shift.astype(kind), counts)


def covered(starts: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """True for each of ``n`` items inside any of the spans."""
    steps = np.bincount(starts, minlength=n + 1) - np.bincount(ends, minlength=n + 1)
    return np.cumsum(steps[:n]) > 0


def per_text(flags: np.ndarray, first: np.ndarray) -> np.ndarray:
    """How many flags are true in each text."""
    sums = np.concatenate([[0], np.cumsum(flags)])
    return sums[first[1:]] - sums[first[:-1]]
