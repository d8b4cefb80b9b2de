"""Vector compression by product quantisation: each part of a vector becomes the number of its nearest codebook entry.

All arithmetic is in whole numbers, so the same table gives the same codes on
any cluster.  The codebooks are learned by Lloyd's rounds that only look at
what has moved: a part whose entry stayed where it was keeps its distance, and
only the entries that moved can come closer.  Parts whose own entry moved are
compared with all entries again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfall.llm.storage import staged
from keyfall.llm.vectors import usable, vector_length

PARTS = 16
ENTRIES = 64
ROUNDS = 2
# A component counts in steps of one over this.
STEPS = 256
# Components beyond this number of steps count as that many, so that no sum of squares passes 64 bits.
MOST_STEPS = 1 << 24


def assign(parts: np.ndarray, book: np.ndarray, moved: np.ndarray, codes: np.ndarray,
           distances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of ``book`` for each row of ``parts``, and its squared distance; ties go to the lower number.

    ``codes`` and ``distances`` are those from before the ``moved`` entries moved.
    """
    codes, distances = codes.copy(), distances.copy()
    lost = moved[codes]
    for rows, entries in ((np.flatnonzero(lost), np.arange(len(book))), (np.flatnonzero(~lost), np.flatnonzero(moved))):
        if not len(rows) or not len(entries):
            continue
        found = np.zeros((len(rows), len(entries)), np.int64)
        for position in range(parts.shape[1]):
            found += (parts[rows, position, None] - book[None, entries, position]) ** 2
        best = found.argmin(axis=1)
        code, distance = entries[best], found[np.arange(len(rows)), best]
        closer = lost[rows] | (distance < distances[rows]) | (distance == distances[rows]) & (code < codes[rows])
        codes[rows[closer]], distances[rows[closer]] = code[closer], distance[closer]
    return codes, distances


def _matrix(column: pa.ListArray, *shape: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), *shape).astype(np.int64)


def _lists(values: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    rows, width = values.shape
    return pa.ListArray.from_arrays(pa.array(np.arange(rows + 1, dtype=np.int32) * width),
                                    pa.array(values.ravel()).cast(kind))


def _whole(vectors: DataFrame, id_col: str, vector_col: str, length: int) -> DataFrame:
    """``id`` and ``steps``, the components in whole steps, of every usable vector."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, values = usable(batch.column(1), length)
            steps = np.clip(np.floor(values * STEPS), -MOST_STEPS, MOST_STEPS).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), _lists(steps, pa.int32())],
                                             ["id", "steps"])

    kind = vectors.schema[id_col].dataType.simpleString()
    return vectors.select(id_col, vector_col).mapInArrow(counted, f"id {kind}, steps array<int>")


def _assigned(rows: DataFrame, books: np.ndarray, moved: np.ndarray) -> DataFrame:
    """``rows`` with the codes and distances that hold for ``books``."""
    parts, entries, width = books.shape

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps = _matrix(batch.column(1), parts, width)
            codes, distances = (_matrix(batch.column(c), parts) for c in (2, 3))
            for part in range(parts):
                codes[:, part], distances[:, part] = assign(steps[:, part], books[part], moved[part], codes[:, part],
                                                            distances[:, part])
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], _lists(codes, pa.int32()),
                                              _lists(distances, pa.int64())], ["id", "steps", "codes", "distances"])

    return staged(rows.mapInArrow(compared, rows.schema), "vector_codes")


def _means(rows: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry replaced by the mean of its parts, rounded down; entries without parts stay.

    Every task sends one sum for each number in the codebooks, whatever it has read.
    """
    parts, entries, width = books.shape

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((parts * entries, width), np.int64), np.zeros(parts * entries, np.int64)
        for batch in batches:
            steps = _matrix(batch.column(0), parts, width)
            slots = (_matrix(batch.column(1), parts) + np.arange(parts) * entries).ravel()
            np.add.at(sums, slots, steps.reshape(-1, width))
            counts += np.bincount(slots, minlength=len(counts))
        places = np.arange(sums.size)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(sums.ravel()),
                                          pa.array(np.repeat(counts, width))], ["place", "total", "n"])

    found = (rows.select("steps", "codes").mapInArrow(summed, "place bigint, total bigint, n bigint").groupBy("place")
             .agg(F.sum("total").alias("total"), F.sum("n").alias("n")).where("n > 0").collect())
    new = books.ravel().copy()
    for row in found:
        new[row.place] = row.total // row.n
    return new.reshape(books.shape)


def compress(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = PARTS,
             entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks by part, entry and position.

    The table has the id column, ``codes`` (an entry number for each part) and
    ``distances`` (squared, in steps).  The codebooks start as the parts of the
    vectors with the smallest ids; fewer vectors than ``entries`` make smaller
    codebooks.  Null vectors, those with null or non-finite components and
    those of another length than the first are left out; repeated rows are
    coded each.  Raises ValueError if vectors can't be cut into equal parts.
    """
    length = vector_length(vectors, id_col, vector_col)
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    whole = staged(_whole(vectors, id_col, vector_col, length), "whole_vectors")
    firsts = whole.where(F.col("id").isNotNull()).orderBy("id", "steps").limit(entries).select("steps").collect()
    books = np.array([row.steps for row in firsts], np.int64).reshape(len(firsts), parts, -1 if firsts else 0)
    books = np.ascontiguousarray(books.transpose(1, 0, 2))
    none = F.array_repeat(F.lit(0), parts)
    rows = whole.withColumns({"codes": none, "distances": none.cast("array<bigint>")})
    moved = np.ones(books.shape[:2], bool)
    for _ in range(rounds):
        rows = _assigned(rows, books, moved)
        new = _means(rows, books)
        books, moved = new, (new != books).any(axis=2)
    rows = _assigned(rows, books, moved)
    return rows.select(F.col("id").alias(id_col), "codes", "distances"), books
