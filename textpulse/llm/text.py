"""Words and rolling hashes over Arrow text columns, without a Python loop over words.

Texts are handled as UTF-8 bytes in chunks of bounded size; a single longer text
forms a chunk of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from textpulse.llm.workers import kept_in_worker

CHUNK_BYTES = 1 << 20
SPACES = b" \t\n\x0b\x0c\r"
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def _lower_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


LOWER = _lower_table()
#: Lower-case byte of each word byte, 0 for separators. Letters, digits and everything beyond ASCII.
ALPHANUMERIC = np.where((LOWER >= 128) | ((LOWER >= 97) & (LOWER <= 122)) | ((LOWER >= 48) & (LOWER <= 57)), LOWER, 0).astype(np.uint8)
#: The same for words that end only at white space. A NUL byte belongs to a word, so it takes a byte that UTF-8 never uses.
NONSPACE = np.where(np.isin(LOWER, np.frombuffer(SPACES, np.uint8)), 0, np.where(LOWER == 0, 255, LOWER)).astype(np.uint8)


def chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) for runs of rows that hold about ``limit`` bytes; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in parts whose ``column`` holds about ``limit`` bytes, one row at least."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for first, last in zip(edges, edges[1:]):
            if last > first:
                yield batch.slice(first, last - first)


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for factor in (_BASE, _INVERSE):
        steps = np.full(size, factor, np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


@dataclass
class Words:
    """The words of a chunk in order: byte range, document (row in the chunk) and, on request, hashes."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    first: np.ndarray  # of each document, and the total at the end

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        size = 1 << max(20, int(len(self.data)).bit_length())
        power, inverse = kept_in_worker(_powers, size)
        total = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(self.data * power[: len(self.data)], out=total[1:])
        return mix((total[self.end] - total[self.start]) * inverse[self.start])

    def text(self, i: int, j: int) -> bytes:
        """Words i to j - 1, joined by single spaces."""
        return b" ".join(self.data[a:b].tobytes() for a, b in zip(self.start[i:j], self.end[i:j]))


def words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> Words:
    """Split each document of a chunk into words of the bytes that ``table`` maps to something but 0."""
    data = table[data]
    inside = data != 0
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    starts[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    first = np.searchsorted(start, offsets)
    return Words(data, start, end, np.repeat(np.arange(len(offsets) - 1), np.diff(first)), first)


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of each ``width`` consecutive words; those of neighbouring documents are the caller's to leave out."""
    n = max(0, len(hashes) - width + 1)
    out = np.zeros(n, np.uint64)
    for k in range(width):
        out = out * np.uint64(0xA24BAED4963EE407) + hashes[k : k + n]
    return mix(out)


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order, by sorting; ``numpy.unique`` hashes, which takes many times as long for large arrays."""
    values = np.sort(values)
    keep = np.ones(len(values), bool)
    keep[1:] = values[1:] != values[:-1]
    return values[keep]


def grouped(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct values in order, where one of each is, and the number of each value's group.

    ``numpy.unique`` finds the first of each, for which it needs a slower sort.
    """
    order = np.argsort(values)
    ordered = values[order]
    new = np.ones(len(values), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    group = np.empty(len(values), np.int64)
    group[order] = np.cumsum(new) - 1
    return ordered[new], order[new], group


def count_pairs(group: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (group, value) pairs in order, and how often each occurs."""
    order = np.lexsort((value, group))
    group, value = group[order], value[order]
    keep = np.ones(len(value), bool)
    keep[1:] = (group[1:] != group[:-1]) | (value[1:] != value[:-1])
    return group[keep], value[keep], np.diff(np.append(np.flatnonzero(keep), len(value)))


def unique_by(group: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (group, value) pairs in order."""
    return count_pairs(group, value)[:2]
