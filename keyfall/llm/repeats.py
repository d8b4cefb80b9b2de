"""Repeated passages, found with a sparse suffix array over all documents.

Only suffixes at positions that the text itself selects are kept: the smallest
hash in every run of positions.  Two copies of a passage select the same
positions, so sorting the suffixes brings the copies together, and comparing
neighbours finds them.  Around such suffixes the match is then extended to the
left and right, window by window, to the exact bounds of what is repeated.

A passage is repeated if it has at least ``min_words`` words that also stand,
one after the other, in another place.  White space does not matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyfall.llm.selection import split_by_keys
from keyfall.llm.storage import staged
from keyfall.llm.words import MULTIPLIER, TextBlock, mixed, powers, text_blocks

MIN_WORDS = 50
# Words whose hash decides whether a position is selected.
SELECTING_WORDS = 3


def rolling(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` hashes."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers(len(hashes)))])
    sums = total[length:] - total[:-length]
    return mixed(sums * powers(len(sums), pow(MULTIPLIER, -1, 1 << 64)))


def sorted_words(min_words: int) -> int:
    """How many words suffixes are sorted by: a window selects its suffix in its first half, so half are left."""
    return min_words // 2


def selected(hashes: np.ndarray, min_words: int) -> np.ndarray:
    """For each window, by its first word, the position that it selects: the smallest hash of its first half."""
    span = min_words - sorted_words(min_words) + 1
    order = rolling(hashes, SELECTING_WORDS)
    places = np.arange(len(order))
    best, reach = places, 1
    while reach < span:
        step = min(reach, span - reach)
        left, right = best[:-step], best[step:]
        best, reach = np.where(order[right] < order[left], right, left), reach + step
    return best


class Windows:
    """The windows of ``min_words`` words in a block's rows, by the block's word number of their first word."""

    def __init__(self, block: TextBlock, min_words: int):
        starts, ends, self.first_word = block.word_spans()
        self.hashes = block.hashes(starts, ends)
        self.row = np.repeat(np.arange(block.rows), np.diff(self.first_word))
        at = np.arange(len(starts))
        self.at = at[at + min_words <= self.first_word[1:][self.row]]
        self.suffix = selected(self.hashes, min_words)[self.at] if len(self.at) else self.at

    def place(self, words: np.ndarray) -> np.ndarray:
        """Number of each word in its own row."""
        return (words - self.first_word[self.row[words]]).astype(np.int32)


def with_neighbours(df: DataFrame, name: str) -> DataFrame:
    """Sort by ``key``, then ``id``, ``row`` and ``place``, and tell which rows have a neighbour with the same key.

    Adds ``earlier`` (the row before has the key) and ``later`` (the row after
    has it).  Equal rows count once.  The sort is spread over tasks by all
    columns, so a key that many rows share spans many tasks; the few rows at
    the tasks' borders are compared afterwards.
    """
    columns = ["key", "id", "row", "place"]
    kinds = df.select(*columns).schema
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(partitions, *columns).sortWithinPartitions(*columns)

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, first = None, True
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.table(batch.columns, names=columns)
            if waiting is not None:
                table = pa.concat_tables([waiting[0], table])
            key, row, place = (table[c].to_numpy() for c in ("key", "row", "place"))
            new = np.ones(len(key), bool)
            new[1:] = (key[1:] != key[:-1]) | (row[1:] != row[:-1]) | (place[1:] != place[:-1])
            table, key = table.filter(pa.array(new)), key[new]
            same = key[1:] == key[:-1]
            earlier = np.concatenate([[waiting[1] if waiting else False], same])
            later = np.concatenate([same, [False]])
            border = np.zeros(len(key), bool)
            border[0] = first
            if len(key) > 1:
                yield from _flagged(table[:-1], earlier[:-1], later[:-1], border[:-1])
                first = False
            waiting = (table[-1:] if len(key) > 1 else table, bool(earlier[-1]))
        if waiting is not None:
            yield from _flagged(waiting[0], np.array([waiting[1]]), np.array([False]), np.array([True]))

    flags = kinds.add("earlier", "boolean").add("later", "boolean").add("border", "boolean")
    found = staged(ordered.select(*columns).mapInArrow(compared, flags)
                   .where("earlier or later or border"), name)
    same_key = Window.partitionBy("key").orderBy("id", "row", "place")
    borders = found.where("border").select(
        *columns, (F.col("earlier") | F.lag("key").over(same_key).isNotNull()).alias("earlier"),
        (F.col("later") | F.lead("key").over(same_key).isNotNull()).alias("later"))
    return found.where("not border").drop("border").union(borders).where("earlier or later")


def _flagged(table: pa.Table, *flags: np.ndarray) -> Iterator[pa.RecordBatch]:
    for name, values in zip(("earlier", "later", "border"), flags):
        table = table.append_column(name, pa.array(values))
    yield from table.combine_chunks().to_batches()


def _mapped(df: DataFrame, rows_of, schema: str, min_words: int) -> DataFrame:
    """Rows ``key``, ``id``, ``row``, ``place`` from texts; ``rows_of`` gives word numbers and keys of a block."""

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(2)):
                windows = Windows(block, min_words)
                words, keys = rows_of(windows, batch, block.first_row)
                rows = pa.array(windows.row[words] + block.first_row)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.view(np.int64)), batch.column(0).take(rows), batch.column(1).take(rows),
                     pa.array(windows.place(words))], ["key", "id", "row", "place"])

    return df.mapInArrow(mapped, schema)


def repeated_windows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     min_words: int = MIN_WORDS) -> DataFrame:
    """Every window of ``min_words`` words that stands in two places or more.

    Returns ``key`` (a hash of its words), ``id``, ``row`` (a hash of id and
    text), ``place`` (number of the window's first word), ``earlier`` and
    ``later`` (whether it also stands earlier or later in the order of ids).
    """
    texts = docs.select(F.col(id_col).alias("id"), row_key(id_col, text_col).alias("row"),
                        F.col(text_col).alias("text"))
    schema = f"key bigint, id {docs.schema[id_col].dataType.simpleString()}, row bigint, place int"

    def suffixes(windows: Windows, batch, first_row):
        chosen = np.unique(windows.suffix)
        keys = rolling(windows.hashes, sorted_words(min_words))[chosen] if len(chosen) else np.empty(0, np.uint64)
        return chosen, keys

    def extended(windows: Windows, batch, first_row):
        places = batch.column(3).slice(first_row, len(windows.first_word) - 1)
        counts = np.diff(places.offsets.to_numpy())
        shared = places.flatten().to_numpy() + np.repeat(windows.first_word[:-1], counts)
        found = windows.at[np.isin(windows.suffix, shared)]
        return found, rolling(windows.hashes, min_words)[found] if len(found) else np.empty(0, np.uint64)

    chosen_suffixes = staged(_mapped(texts, suffixes, schema, min_words), "suffixes")
    sorted_suffixes = with_neighbours(chosen_suffixes, "shared_suffixes")
    shared = staged(sorted_suffixes.groupBy("row").agg(F.collect_set("place").alias("places")), "shared_places")
    concerned, _ = split_by_keys(texts, F.col("row"), shared.select("row"))
    candidates = concerned.join(shared, "row").select("id", "row", "text", "places")
    windows = staged(_mapped(candidates, extended, schema, min_words), "windows")
    return with_neighbours(windows, "shared_windows")


def row_key(id_col: str, text_col: str):
    return F.xxhash64(F.col(id_col), F.col(text_col))


def _spans(places: np.ndarray, keys: np.ndarray, min_words: int) -> list[dict]:
    """Join overlapping or adjoining windows to spans of words; a span's passage is its smallest key."""
    order = np.argsort(places)
    places, keys = places[order], keys[order]
    firsts = np.concatenate([[0], np.flatnonzero(np.diff(places) > min_words) + 1])
    ends = places[np.append(firsts[1:], 0) - 1] + min_words
    return [{"start": int(a), "end": int(b), "passage": int(c)}
            for a, b, c in zip(places[firsts], ends, np.minimum.reduceat(keys, firsts))]


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_words: int = MIN_WORDS) -> DataFrame:
    """One row for each longest repeated passage of each document.

    Returns the id column, ``row``, ``start`` and ``end`` (numbers of the first
    word and of the word after the last), ``passage`` and ``earlier``: true if
    all of it stands earlier too, in a document with a smaller id or further
    up.  The first copy of a passage has a row with ``earlier`` false.  Copies
    that begin and end with the same words have the same ``passage``.  Rows
    with equal id and text are one document.
    """
    windows = repeated_windows(docs, id_col, text_col, min_words).groupBy("id", "row", "earlier").agg(
        F.collect_list(F.struct("place", "key")).alias("windows"))

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [_spans(*(windows.values.field(c).to_numpy() for c in ("place", "key")), min_words)
                     for windows in batch.column(3)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(spans, pa.list_(pa.struct(
                [("start", pa.int32()), ("end", pa.int32()), ("passage", pa.int64())])))],
                ["id", "row", "earlier", "spans"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (windows.mapInArrow(joined, f"id {kind}, row bigint, earlier boolean, "
                                       "spans array<struct<start: int, end: int, passage: bigint>>")
            .select(F.col("id").alias(id_col), "row", "earlier", F.inline("spans")))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   min_words: int = MIN_WORDS) -> DataFrame:
    """Cut every repeated passage out of all texts but the first that has it; other columns stay.

    Texts without such a passage stay as they are, null ones too.
    """
    spans = (repeated_passages(docs, id_col, text_col, min_words).where("earlier").groupBy(F.col("row").alias("key"))
             .agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")))
    spans = staged(spans, "repeats")
    concerned, others = split_by_keys(docs, row_key(id_col, text_col), spans.select("key"))
    marked = concerned.select(F.struct("*").alias("row"), row_key(id_col, text_col).alias("key")).join(spans, "key", "left")

    @F.pandas_udf("string")
    def cut(texts, all_spans):
        return texts.combine(all_spans, cut_words)

    row = F.col("row")
    text = F.when(F.col("spans").isNull(), row[text_col]).otherwise(cut(row[text_col], "spans"))
    return marked.select(*((text if c == text_col else row[c]).alias(c) for c in docs.columns)).union(others)


def cut_words(text: str | None, spans) -> str | None:
    """The text without the words of the spans and the white space after them."""
    if text is None or spans is None:
        return text
    [block] = text_blocks(pa.array([text]))
    starts, _, _ = block.word_spans()
    starts = np.append(starts, len(block.data))
    kept = np.ones(len(block.data), bool)
    for span in spans:
        kept[starts[span["start"]]:starts[span["end"]]] = False
    return block.data[kept].tobytes().decode()
