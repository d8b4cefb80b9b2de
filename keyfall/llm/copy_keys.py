"""Keys that near copies share: MinHash bands over word shingles.

A text's signature has the least value of each of many hash functions over its
shingles.  Two texts agree on a value as often as they share shingles, so those
that share most of them agree on a whole band of values almost surely.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from keyfall.llm.words import MULTIPLIER, TextBlock, mixed, powers, text_blocks

SHINGLE_WORDS = 5
# Texts with four fifths of their shingles in common miss each other in 4 of 10,000 cases.
BANDS, BAND_VALUES = 20, 5
_FACTORS = np.random.default_rng(7).integers(1 << 62, 1 << 63, BANDS * BAND_VALUES, np.uint64) | np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def band_keys(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """The rows with at least one shingle and, for each, the keys of its bands; A-Z count as a-z."""
    block = TextBlock(block.first_row, _LOWER[block.data], block.offsets)
    starts, ends, first = block.word_spans()
    counts = np.maximum(np.diff(first) - SHINGLE_WORDS + 1, 0)
    rows = np.flatnonzero(counts)
    if not len(rows):
        return rows, np.empty((0, BANDS), np.uint64)
    counts = counts[rows]
    begins = np.cumsum(counts) - counts
    at = np.arange(counts.sum()) + np.repeat(first[rows] - begins, counts)
    hashes = block.hashes(starts, ends)
    shingles = np.zeros(len(at), np.uint64)
    for i, power in enumerate(powers(SHINGLE_WORDS)):
        shingles += hashes[at + i] * power
    shingles = mixed(shingles)
    least = np.stack([np.minimum.reduceat(shingles * factor, begins) for factor in _FACTORS], axis=1)
    bands = (least.reshape(-1, BANDS, BAND_VALUES) * powers(BAND_VALUES)).sum(axis=2, dtype=np.uint64)
    return rows, mixed(mixed(bands) + np.arange(BANDS, dtype=np.uint64) * np.uint64(MULTIPLIER))


@F.arrow_udf(ArrayType(LongType()))
def _copy_keys(texts: pa.Array) -> pa.Array:
    sizes, keys = np.zeros(len(texts), np.int32), [np.empty(0, np.uint64)]
    for block in text_blocks(texts):
        rows, found = band_keys(block)
        sizes[rows + block.first_row] = BANDS
        keys.append(found.ravel())
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(keys).view(np.int64)))


def copy_keys(text_col: str = "text") -> Column:
    """Keys of a text, of which near copies share at least one; none for a text of under five words."""
    return _copy_keys(F.col(text_col))
