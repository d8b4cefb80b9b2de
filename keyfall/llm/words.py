"""Words of many texts at once, as numpy arrays over the texts' UTF-8 bytes.

A word is a run of bytes other than space and the control characters 9 to 13.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Texts are taken together up to this many bytes; a longer text is taken alone.
BLOCK_BYTES = 1 << 21
# Bytes hashed at once.
HASH_BYTES = 1 << 19
MULTIPLIER = 0x9E3779B97F4A7C15

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
_BYTE_VALUES = np.random.default_rng(2024).integers(1, 1 << 63, 256, np.uint64)


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit hashes over all their bits."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def powers(count: int, base: int = MULTIPLIER) -> np.ndarray:
    """The first ``count`` powers of an odd number, modulo 2**64."""
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


@dataclass
class TextBlock:
    """Some rows' texts: ``data`` holds their bytes, row i from ``offsets[i]`` to ``offsets[i + 1]``."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    def word_spans(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end byte of every word, and the first word of each row (one more entry at the end)."""
        inside = ~IS_SPACE[self.data]
        begins, stops = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        stops[:-1] &= ~inside[1:]
        borders = self.offsets[1:-1]
        borders = borders[(borders > 0) & (borders < len(self.data))]
        begins[borders] = inside[borders]
        stops[borders - 1] = inside[borders - 1]
        starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        return starts, ends, np.searchsorted(starts, self.offsets)

    def line_edges(self) -> np.ndarray:
        """Start of every line and, at the end, the end of the last; lines end after a newline or with their row."""
        return np.unique(np.concatenate([self.offsets, np.flatnonzero(self.data == 10) + 1]))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the bytes of each span; spans are in order, not empty, and don't overlap."""
        out, at = np.empty(len(starts), np.uint64), 0
        while at < len(starts):
            to = max(at + 1, int(np.searchsorted(ends, starts[at] + HASH_BYTES)))
            first, lengths = starts[at:to], ends[at:to] - starts[at:to]
            firsts = np.cumsum(lengths) - lengths
            inner = np.arange(lengths.sum()) - np.repeat(firsts, lengths)
            values = _BYTE_VALUES[self.data[np.repeat(first, lengths) + inner]] * powers(int(lengths.max()))[inner]
            out[at:to] = np.add.reduceat(values, firsts)
            at = to
        return mixed(out)


def text_blocks(column: pa.Array) -> Iterator[TextBlock]:
    """Cut a string column into blocks of whole texts; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else []
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        to = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, "right")) - 1)
        yield TextBlock(row, data[offsets[row]:offsets[to]], offsets[row:to + 1] - offsets[row])
        row = to
