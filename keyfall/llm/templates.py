"""Line dedup: lines of many documents that follow one template, found with a tree of fixed depth.

A line descends by its number of words, then by its leading words, to a leaf.
In a leaf, words with digits are variable, and so may be one stretch of up to
a quarter of the other words.  What is left is the line's template.  Each of
the few templates that a line can have is one hash, so counting them needs
one pass and no comparison of lines.

In leaves that many documents share, the distinct lines are compared as well.
A leaf is divided by the words at the places where most of its lines agree, as
many as a template needs.  Each part is a template, and the other words are
variable, wherever they stand.  Lines that are left alone try again without the
others.  Every line is in one part at any time, so large leaves cost no more.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfall.llm.selection import split_by_keys
from keyfall.llm.storage import staged
from keyfall.llm.words import TextBlock, mixed, powers, text_blocks

MIN_DOCS = 5
LEADING_WORDS = 2
# Stretches that can be variable, and the words a line needs for that.
STRETCHES = 4
MIN_WORDS = 8
# Places in which the lines of a template have the same word: so many, and this share of those without digits.
COMMON_WORDS, COMMON_SHARE = 3, 0.6
# How often a leaf's lines are divided.
ROUNDS = 3


class LineTemplates:
    """Templates of the lines with words of a block's rows.

    ``row`` and ``number`` tell where each line stands; ``keys`` has its
    templates, first the one whose only variable words are those with digits.
    Keys are even and leaves odd; a line too short for comparison has its first
    key as leaf.  ``words`` has a hash for each word, 0 for those with digits.
    """

    def __init__(self, block: TextBlock):
        starts, ends, _ = block.word_spans()
        digits = np.concatenate([[0], np.cumsum((block.data >= 48) & (block.data <= 57))])
        hashes = block.hashes(starts, ends)
        hashes[digits[ends] > digits[starts]] = 0
        edges = block.line_edges()
        before = np.searchsorted(starts, edges)
        words = np.diff(before)
        used = words > 0
        line_row = np.searchsorted(block.offsets, edges[:-1], "right") - 1
        self.row = line_row[used]
        self.number = (np.arange(len(line_row)) - np.searchsorted(line_row, line_row))[used]
        first, words = before[:-1][used], words[used]
        place = np.arange(len(hashes)) - np.repeat(first, words)
        scaled = hashes * powers(int(words.max(initial=0)) + 1)[place]
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(scaled)])
        whole = total[first + words] - total[first]
        keys = [mixed(mixed(words.astype(np.uint64)) + whole)]
        lead, free = first + LEADING_WORDS, np.maximum(words - LEADING_WORDS, 0)
        for stretch in range(STRETCHES):
            start, end = lead + free * stretch // STRETCHES, lead + free * (stretch + 1) // STRETCHES
            general = words >= MIN_WORDS
            start, end = np.where(general, start, first), np.where(general, end, first)
            masked = whole - (total[end] - total[start])
            keys.append(np.where(general, mixed(mixed((words * STRETCHES + stretch + (1 << 40)).astype(np.uint64))
                                                + masked), keys[0]))
        self.keys = np.stack(keys, axis=1) & ~np.uint64(1)
        leading = total[first + np.minimum(words, LEADING_WORDS)] - total[first]
        leaf = mixed(mixed((words + (1 << 41)).astype(np.uint64)) + leading) | np.uint64(1)
        self.leaf = np.where(words > COMMON_WORDS, leaf, self.keys[:, 0])
        self.words = pa.ListArray.from_arrays(pa.array(np.append(first, len(hashes)).astype(np.int32)),
                                              pa.array((hashes >> np.uint64(32)).astype(np.uint32).view(np.int32)))


def _compared_lines(docs: DataFrame, text_col: str, leaves: DataFrame, min_docs: int) -> DataFrame:
    """Templates (``template``) of the lines (``key``) in some leaves, found by comparing the lines."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                lines = LineTemplates(block)
                yield pa.RecordBatch.from_arrays([pa.array(lines.leaf.view(np.int64)),
                                                  pa.array(lines.keys[:, 0].view(np.int64)), lines.words],
                                                 ["leaf", "key", "words"])

    lines = docs.select(text_col).mapInArrow(listed, "leaf bigint, key bigint, words array<int>")
    lines, _ = split_by_keys(lines.where("leaf % 2 != 0"), F.col("leaf"), leaves)
    lines = staged(lines.groupBy("leaf", "key").agg(F.first("words").alias("words"), F.count("*").alias("n")), "leaf_lines")
    found = []
    for _ in range(ROUNDS):
        words = lines.select("leaf", F.posexplode("words").alias("at", "word")).groupBy("leaf", "at", "word").agg(
            F.count("*").alias("lines"))
        places = words.groupBy("leaf", "at").agg(
            F.sum(F.col("lines") * F.col("lines")).alias("agreeing"), F.max(F.col("word") == 0).alias("digits"))
        ranked = F.collect_list(F.when(~F.col("digits"), F.struct("agreeing", (-F.col("at")).alias("before"))))
        leaves = places.groupBy("leaf").agg(F.sort_array(ranked, asc=False).alias("places"))
        need = F.greatest(F.lit(COMMON_WORDS), F.ceil(F.size("places") * F.lit(COMMON_SHARE))).cast("int")
        best = F.transform(F.slice("places", F.lit(1), need), lambda place: -place["before"])
        leaves = leaves.where(F.size("places") >= need).select("leaf", best.alias("best"))
        common = F.transform("best", lambda at: F.get("words", at))
        parted = staged(lines.join(leaves, "leaf").select(F.xxhash64("leaf", common).alias("template"), *lines.columns),
                        "parted_lines")
        # A part with one line has nothing variable, and one that stands in few documents can't recur.
        recurring = staged(parted.groupBy("template").agg(F.count("*").alias("lines"), F.sum("n").alias("n"))
                           .where((F.col("lines") > 1) & (F.col("n") >= min_docs)).select("template"), "parts")
        found.append(parted.join(recurring, "template", "left_semi").select("key", "template"))
        lines = parted.join(recurring, "template", "left_anti").select(*lines.columns)
    return reduce(DataFrame.union, found)


def drop_recurring_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_docs: int = MIN_DOCS,
                         count_col: str | None = None) -> DataFrame:
    """Drop lines whose template stands in at least ``min_docs`` documents from all of them but the first.

    The document with the smallest id keeps its lines, so nothing that only
    copies share is lost.  Lines without words stay.  Other columns stay as
    they are; ``count_col`` names a column for the number of dropped lines.
    Rows without an id keep lines that no document with an id has.
    """

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                lines = LineTemplates(block)
                keys = np.column_stack([lines.keys, lines.leaf])
                row, keys = np.repeat(lines.row, keys.shape[1]), keys.ravel()
                order = np.lexsort((keys, row))
                row, keys = row[order], keys[order]
                new = np.ones(len(keys), bool)
                new[1:] = (keys[1:] != keys[:-1]) | (row[1:] != row[:-1])
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row[new] + block.first_row)),
                                                  pa.array(keys[new].view(np.int64))], ["id", "key"])

    kind = docs.schema[id_col].dataType.simpleString()
    keyed = staged(docs.select(id_col, text_col).mapInArrow(listed, f"id {kind}, key bigint"), "line_templates")
    recurring = staged(keyed.groupBy("key").agg(F.count("*").alias("n"), F.min("id").alias("first"))
                       .where((F.col("n") >= min_docs) & F.col("first").isNotNull()).drop("n"), "recurring_templates")
    compared_lines = _compared_lines(docs, text_col, recurring.where("key % 2 != 0").select("key"), min_docs)
    following = staged(keyed.join(compared_lines, "key"), "compared_lines")
    general = (following.select("template", "id").distinct().groupBy("template")
               .agg(F.count("*").alias("n"), F.min("id").alias("first"))
               .where((F.col("n") >= min_docs) & F.col("first").isNotNull()).drop("n"))
    repeated = keyed.join(recurring.where("key % 2 = 0"), "key").select("id", "key", "first").union(
        following.join(general, "template").select("id", "key", "first"))
    unwanted = staged(repeated.where(~F.col("id").eqNullSafe(F.col("first")))
                      .groupBy(F.xxhash64("id").alias("id")).agg(F.collect_set("key").alias("keys")), "unwanted_lines")
    concerned, others = split_by_keys(docs, F.xxhash64(id_col), unwanted.select("id"))

    @F.pandas_udf("text string, dropped int")
    def cleaned(texts, keys):
        import pandas as pd
        return pd.DataFrame(without_lines(texts.tolist(), keys.tolist()), columns=["text", "dropped"])

    row = F.col("row")
    marked = (concerned.select(F.struct("*").alias("row"), F.xxhash64(id_col).alias("id")).join(unwanted, "id", "left")
              .withColumn("clean", F.when(F.col("keys").isNotNull(), cleaned(row[text_col], "keys"))))
    kept = [c for c in docs.columns if c != count_col]
    columns = [(F.coalesce("clean.text", row[c]) if c == text_col else row[c]).alias(c) for c in kept]
    others = others.select(*kept)
    if count_col:
        columns.append(F.coalesce("clean.dropped", F.lit(0)).alias(count_col))
        others = others.withColumn(count_col, F.lit(0))
    return marked.select(*columns).union(others)


def without_lines(texts: list[str | None], keys: list) -> list[tuple[str | None, int]]:
    """Each text without the lines that have one of its unwanted templates, and their number."""
    out = [(text, 0) for text in texts]
    rows = [i for i, (text, unwanted) in enumerate(zip(texts, keys)) if text is not None and unwanted is not None]
    for block in text_blocks(pa.array([texts[i] for i in rows], pa.large_string())):
        lines = LineTemplates(block)
        edges = np.searchsorted(lines.row, np.arange(block.rows + 1))
        for row, start, end in zip(rows[block.first_row:], edges, edges[1:]):
            found = np.isin(lines.keys[start:end], np.asarray(keys[row], np.int64).view(np.uint64)).any(axis=1)
            drop = set(lines.number[start:end][found].tolist())
            out[row] = "\n".join(line for i, line in enumerate(texts[row].split("\n")) if i not in drop), len(drop)
    return out
