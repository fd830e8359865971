"""Vectorised hashing over the raw bytes of a batch of texts.

A batch is one flat byte array plus offsets, exactly as Arrow stores a string column, so every
function here costs a handful of numpy passes per batch and no Python work per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SPACES = np.zeros(256, bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Finalise 64-bit values so that close inputs give unrelated outputs."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def _byte_values(fold_case: bool) -> np.ndarray:
    values = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * MULTIPLIER)
    if fold_case:
        values[65:91] = values[97:123]
    return values


EXACT, FOLDED = _byte_values(False), _byte_values(True)


def text_slices(column: pa.Array, most_bytes: int = 4 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole texts of about `most_bytes` bytes.

    Yields (first row, bytes, offsets into them). Nulls count as empty; a text longer than the
    limit makes a run of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most_bytes, "right")) - 1)
        end = min(end, len(column))
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def small_batches(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The batches in pieces, for steps whose results take many times the text in memory."""
    return (batch.slice(top, rows) for batch in batches for top in range(0, batch.num_rows, rows))


class RangeHash:
    """Hashes of any byte range of one flat array, from prefix sums of a polynomial."""

    _powers = np.ones(1, np.uint64)
    _inverse = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray, values: np.ndarray = EXACT):
        self._grow(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * self._powers[: len(data)], out=self.sums[1:])

    @classmethod
    def _grow(cls, size: int) -> None:
        if len(cls._powers) < size:
            size = 1 << max(20, (size - 1).bit_length())
            for name, base in (("_powers", int(MULTIPLIER)), ("_inverse", pow(int(MULTIPLIER), -1, 1 << 64))):
                table = np.full(size, base, np.uint64)
                table[0] = 1
                setattr(cls, name, np.cumprod(table, dtype=np.uint64))

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self._inverse[start])


def word_ranges(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words (runs without white space), and the first word of each text.

    The last array has one entry more than there are texts. Words never cross texts.
    """
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~_SPACES[data]
    before = np.concatenate(([False], inside[:-1]))
    first = offsets[:-1][np.diff(offsets) > 0]
    starts = inside & ~before
    starts[first] = inside[first]
    ends = before & ~inside
    ends[first] |= before[first]
    start = np.flatnonzero(starts)
    return start, np.flatnonzero(ends), np.searchsorted(start, offsets)
