"""Near-duplicate documents by SimHash: fingerprints, exact comparison in tiles, and groups.

Every bit of a document's 64-bit fingerprint is the majority vote of its
shingles' hashes, so similar documents differ in few bits.  Fingerprints are
compared exactly, tile against tile, by exclusive-or and bit counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfall.llm.components import connected_components
from keyfall.llm.selection import split_by_keys
from keyfall.llm.storage import staged

HASH_SEED = 42
# Bytes of a text that are cut into words at once.
BLOCK_BYTES = 1 << 22
# Fingerprints on either side of one comparison, and in one group that a task gets.
TILE_ROWS = 512
GROUP_ROWS = 4096
_SPACE = b" \t\n\r\x0b\x0c"


def word_blocks(text: bytes, overlap: int) -> Iterator[list[bytes]]:
    """The words of a text in lists that share ``overlap`` words with the one before."""
    start, kept = 0, []
    while start < len(text):
        end = start + BLOCK_BYTES
        while end < len(text) and text[end] not in _SPACE:
            end += 1
        words = kept + text[start:end].split()
        start = end
        if start >= len(text) or len(words) > overlap:
            yield words
            kept = words[-overlap:] if overlap else []
        else:
            kept = words


def fingerprint(text: str, shingle_words: int) -> int:
    """SimHash of a text's word shingles, repeats included; A-Z count as a-z.

    A text with fewer words is one shingle, and one without words gives 0.
    """
    votes, total, seen = np.zeros(64, np.int64), 0, []
    for words in word_blocks(text.encode().lower(), shingle_words - 1):
        count = len(words) - shingle_words + 1
        if count < 1:
            seen = words
            continue
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", count)
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        votes += bits.sum(axis=0, dtype=np.int64)
        total += count
    if not total:
        return xxhash.xxh64_intdigest(b" ".join(seen), HASH_SEED) if seen else 0
    return int(np.packbits(2 * votes > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column and ``simhash``, the fingerprint as a signed long, of every row."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t.as_py() or "", shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], [id_col, "simhash"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, F.col(text_col).alias("_text")).mapInArrow(hashed, f"`{id_col}` {kind}, simhash bigint")


def tile_roots(values: np.ndarray, radius: int) -> np.ndarray:
    """For each of some distinct fingerprints, the index of one that stands for its group.

    Links are pairs that differ in at most ``radius`` bits.  Fingerprints are
    ordered by their number of set bits; tiles whose numbers are further apart
    than the radius hold no link and are skipped.
    """
    order = np.argsort(np.bitwise_count(values), kind="stable")
    sorted_values = values[order]
    ones = np.bitwise_count(sorted_values).astype(np.int64)
    tiles = [slice(i, i + TILE_ROWS) for i in range(0, len(values), TILE_ROWS)]
    linked = np.zeros(len(values), bool)
    for i, rows in enumerate(tiles):
        for columns in tiles[i:]:
            if ones[columns][0] - ones[rows][-1] > radius:
                break
            near = np.bitwise_count(sorted_values[rows, None] ^ sorted_values[None, columns]) <= radius
            if rows == columns:
                np.fill_diagonal(near, False)
            linked[rows] |= near.any(axis=1)
            linked[columns] |= near.any(axis=0)
    root, open_rows = np.arange(len(values)), linked.copy()
    for seed in np.flatnonzero(linked):
        if not open_rows[seed]:
            continue
        open_rows[seed], reached = False, np.array([seed])
        while len(reached):
            tile, reached = reached[:TILE_ROWS], reached[TILE_ROWS:]
            low = np.searchsorted(ones, ones[tile].min() - radius)
            high = np.searchsorted(ones, ones[tile].max() + radius, "right")
            rest = low + np.flatnonzero(open_rows[low:high])
            for at in range(0, len(rest), TILE_ROWS):
                other = rest[at:at + TILE_ROWS]
                near = np.bitwise_count(sorted_values[tile, None] ^ sorted_values[None, other]) <= radius
                found = other[near.any(axis=0)]
                open_rows[found], root[found] = False, seed
                reached = np.concatenate([reached, found])
    out = np.empty_like(root)
    out[order] = order[root]
    return out


def shared_part_masks(count: int, radius: int) -> list[int]:
    """Bit masks of which every link agrees on at least one.

    With the 64 bits cut into more parts than ``radius``, the differing bits
    leave some parts untouched.  More parts make longer masks and more of
    them; the number follows from ``count``, so that fingerprints that agree
    on a mask by chance stay few at any size.
    """
    parts = radius + 1
    while parts < 16 and count > GROUP_ROWS / 16 * 2 ** (64 * (parts - radius) // parts):
        parts += 1
    edges = [64 * i // parts for i in range(parts + 1)]
    bits = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(bits, parts - radius)]


def links(distinct: DataFrame, radius: int) -> DataFrame:
    """Links (``a``, ``b``) that connect the fingerprints within ``radius`` bits of each other.

    ``distinct`` has one row for each value of ``simhash``.  Only fingerprints
    that agree on a mask meet.  A mask's group that is too large for a task is
    dealt into chunks, and each pair of chunks is compared in a task of its
    own.  Each task sends on one link for each fingerprint it could connect,
    not all pairs.
    """
    masks = shared_part_masks(distinct.count(), radius)
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keyed = distinct.select("simhash", F.posexplode(F.array(*[F.col("simhash").bitwiseAND(F.lit(m)) for m in signed]))
                            .alias("mask", "part"))
    large = (keyed.groupBy("mask", "part").count().where(F.col("count") > GROUP_ROWS)
             .select("mask", "part", F.ceil(F.col("count") * 2 / GROUP_ROWS).alias("chunks")))
    chunk = F.pmod(F.xxhash64("simhash"), F.col("chunks"))
    others = F.filter(F.sequence(F.lit(0).cast("bigint"), F.col("chunks") - 1), lambda other: other != chunk)
    cells = F.when(F.col("chunks").isNull(), F.array(F.struct(F.lit(0).cast("bigint").alias("i"),
                                                              F.lit(0).cast("bigint").alias("j"))))
    cells = cells.otherwise(F.transform(others, lambda other: F.struct(F.least(chunk, other).alias("i"),
                                                                      F.greatest(chunk, other).alias("j"))))
    groups = (keyed.join(staged(large, "large_groups"), ["mask", "part"], "left")
              .select("mask", "part", "simhash", F.explode(cells).alias("cell"))
              .groupBy("mask", "part", "cell").agg(F.collect_list("simhash").alias("values"))
              .where(F.size("values") > 1).select("values"))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.empty((0, 2), np.int64)]
            for group in batch.column(0):
                values = group.values.to_numpy(zero_copy_only=False)
                roots = tile_roots(values.view(np.uint64), radius)
                moved = np.flatnonzero(roots != np.arange(len(values)))
                found.append(np.stack([values[moved], values[roots[moved]]], axis=1))
            pairs = np.concatenate(found)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return groups.mapInArrow(compared, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns the id column, ``simhash`` and ``component_id``, the smallest id in
    the row's group, for every row.  Texts without words have fingerprint 0
    and are linked like any other.
    """
    hashed = staged(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    firsts = staged(hashed.groupBy("simhash").agg(F.min(id_col).alias("first")), "distinct_fingerprints")
    groups = staged(connected_components(links(firsts.select("simhash"), max_distance))
                    .withColumnRenamed("node", "simhash"), "fingerprint_groups")
    smallest = staged(groups.join(firsts, "simhash").groupBy("component").agg(F.min("first").alias("smallest")),
                      "smallest_ids")
    linked = groups.join(smallest, "component").select("simhash", "smallest")
    labels = staged(firsts.join(linked, "simhash", "left")
                    .select("simhash", F.coalesce("smallest", "first").alias("component_id")), "component_ids")
    return hashed.join(labels, "simhash").select(id_col, "simhash", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """One row of each group of near duplicates, with all columns: the one with the smallest id.

    Rows without an id only stay if their group has no other.
    """
    row = F.xxhash64(id_col, text_col)
    keyed = docs.select(F.struct(F.col(id_col).isNull().alias("last"), F.col(id_col).alias("id"), row.alias("row"))
                        .alias("key"), F.col(text_col).alias("text"))
    grouped = near_duplicates(keyed, shingle_words, max_distance, "key", "text")
    rows = grouped.groupBy(F.col("key.row").alias("key")).agg(
        F.count("*").alias("copies"), F.max(F.col("key").eqNullSafe(F.col("component_id"))).alias("first"))
    # Only rows that go, and those that stand there several times, have to meet.
    concerned = staged(rows.where("copies > 1 or not first"), "near_duplicates")
    some, others = split_by_keys(docs, row, concerned.select("key"))
    some = some.select(F.struct("*").alias("row"), row.alias("key"))
    kept = some.join(concerned, "key", "left_anti").select("row").union(
        some.join(concerned.where("first"), "key", "left_semi").dropDuplicates(["key"]).select("row"))
    return kept.select("row.*").union(others)
